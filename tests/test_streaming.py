"""Streams: restarts, replays and the laws of the table-keeping jobs.

Customer names, emails, account numbers and encryption keys below are made up
for the tests.
"""

from __future__ import annotations

import tempfile
from collections import Counter
from unittest.mock import MagicMock

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.helpers import at, envelope, log_df
from tidepool.operators.maintenance import decrypt_with_keys, encrypt_by_subject
from tidepool.plans import purchases, risk, transit
from tidepool.plans._run import read_json_topic
from tidepool.sinks.topics import keyed_json, publish
from tidepool.sources.log import stream_log
from tidepool.streaming.runner import run_available, start_foreach_batch, start_to_files
from tidepool.streaming.state import table_changes
from tidepool.streaming.tables import changelog_writer, rebuild_table, write_batch


def _customer(i):
    return {"customerName": f"C {i}", "email": f"c{i}@example.org", "birthDay": f"19{60 + i}-01-02",
            "accountNumber": str(1000 + i), "location": "Vik"}


def test_stream_restart_equals_one_run(spark):
    """Two drops of input, the second after a restart from the checkpoint,
    give the same joined rows as one batch over everything; the second drop
    holds a customer whose risk events came in the first."""
    folder = tempfile.mkdtemp(prefix="tidepool-in-")
    first_changes = [(None, envelope("Customer", _customer(i)), "redis-server", 0, i, at(i)) for i in range(3)]
    later_changes = [(None, envelope("Customer", _customer(i)), "redis-server", 0, i, at(i)) for i in range(3, 5)]
    first_events = [(None, {"customer": f"c{i % 5}@example.org", "score": float(i)}, "risk-events", 1, i, at(i)) for i in range(10)]
    later_events = [(None, {"customer": f"c{i % 5}@example.org", "score": float(i)}, "risk-events", 1, i, at(i)) for i in range(10, 14)]
    log_df(spark, first_changes + first_events).coalesce(1).write.parquet(f"{folder}/log")
    run = tempfile.mkdtemp(prefix="tidepool-run-")

    def run_once():
        changes = stream_log(spark, f"{folder}/log")
        events = stream_log(spark, f"{folder}/log")
        joined = risk.risk_by_birth_year(changes, events)
        run_available(publish(keyed_json(joined, "customer"), f"{run}/topics", "risk-by-birth-year", f"{run}/checkpoint"))

    run_once()
    log_df(spark, later_changes + later_events).coalesce(1).write.mode("append").parquet(f"{folder}/log")
    run_once()
    streamed = read_json_topic(spark, f"{run}/topics", "risk-by-birth-year", risk.RISK_JOIN_SCHEMA)
    everything = log_df(spark, first_changes + first_events + later_changes + later_events)
    batch = risk.risk_by_birth_year(everything, everything)
    assert Counter(map(tuple, streamed.collect())) == Counter(map(tuple, batch.collect()))
    assert streamed.count() == 14


def test_replayed_batch_adds_no_copies(spark):
    path = tempfile.mkdtemp(prefix="tidepool-tbl-") + "/t"
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n int")
    write_batch(rows, 0, path)
    write_batch(rows, 1, path)
    write_batch(rows.filter("k = 'a'"), 1, path)
    back = spark.read.parquet(path)
    assert sorted((r["k"], r["batch_id"]) for r in back.collect()) == [("a", 0), ("a", 1), ("b", 0)]
    current = rebuild_table(spark, path, "k")
    assert sorted((r["k"], r["n"]) for r in current.collect()) == [("a", 1), ("b", 2)]


def test_forgetting_a_key_makes_only_its_rows_unreadable(spark):
    rows = spark.createDataFrame([("1001", "deposit one"), ("1002", "deposit two"), ("1003", "no key")],
                                 "accountNumber string, value string")
    keys = spark.createDataFrame(
        [(1, "1001", bytes(range(32)), at(0)), (2, "1002", bytes(range(1, 33)), at(0)), (3, "1002", bytes(range(2, 34)), at(5))],
        "key_id long, subject string, secret binary, created timestamp",
    )
    stored = encrypt_by_subject(rows, keys, "accountNumber", "value")
    assert "value" not in stored.columns
    path = tempfile.mkdtemp(prefix="tidepool-enc-") + "/t"
    stored.write.parquet(path)
    full = {r["accountNumber"]: (r["readable"], r["value"]) for r in decrypt_with_keys(spark.read.parquet(path), keys).collect()}
    assert full == {"1001": (True, "deposit one"), "1002": (True, "deposit two"), "1003": (False, None)}
    without = keys.filter(F.col("subject") != "1001")
    less = {r["accountNumber"]: (r["readable"], r["value"]) for r in decrypt_with_keys(spark.read.parquet(path), without).collect()}
    assert less == {"1001": (False, None), "1002": (True, "deposit two"), "1003": (False, None)}


def test_incremental_load_emits_each_row_once(spark):
    base = tempfile.mkdtemp(prefix="tidepool-inc-")
    rows = spark.createDataFrame([(i, f" user{i}", "USD", i * 10) for i in range(1, 6)], "id long, username string, currency string, amount int")
    first = purchases.purchase_rows_incremental(spark, rows, f"{base}/state", f"{base}/topics")
    again = purchases.purchase_rows_incremental(spark, rows, f"{base}/state", f"{base}/topics")
    more = rows.unionByName(spark.createDataFrame([(6, "u6", None, 5)], "id long, username string, currency string, amount int"))
    third = purchases.purchase_rows_incremental(spark, more, f"{base}/state", f"{base}/topics")
    assert sorted(r["id"] for r in first.collect()) == [1, 2, 3, 4, 5]
    assert again.count() == 0
    assert [tuple(r) for r in third.collect()] == [(6, "u6", None, 5)]
    assert first.filter(F.col("username") == " user1").count() == 1


def test_materialized_table_is_not_rebuilt(spark):
    folder = tempfile.mkdtemp(prefix="tidepool-ts-")
    rows = [(None, {"station_id": 40000 + (i % 3), "station_name": "S", "line": None}, "transit.station.turnstile", 0, i, at(i))
            for i in range(9)]
    log_df(spark, rows).write.parquet(f"{folder}/log")
    path = tempfile.mkdtemp(prefix="tidepool-mat-") + "/counts"
    first = transit.materialize_turnstile_counts(spark, stream_log(spark, f"{folder}/log"), path)
    assert sorted(tuple(r) for r in first.collect()) == [(40000, 3), (40001, 3), (40002, 3)]
    log_df(spark, [(None, {"station_id": 40000, "station_name": "S"}, "transit.station.turnstile", 0, 99, at(99))]).write.mode(
        "append").parquet(f"{folder}/log")
    second = transit.materialize_turnstile_counts(spark, stream_log(spark, f"{folder}/log"), path)
    assert sorted(tuple(r) for r in second.collect()) == [(40000, 3), (40001, 3), (40002, 3)]


def test_user_changelog_rebuilds_the_table(spark):
    folder = tempfile.mkdtemp(prefix="tidepool-users-")
    rows = [
        ("ana", {"username": "ana", "email": "a@example.org"}, "users", 0, 1, at(0)),
        ("bo", {"username": "bo", "email": "b@example.org"}, "users", 0, 2, at(1)),
        ("ana", {"username": "ana", "email": "a2@example.org"}, "users", 0, 3, at(2)),
        ("bo", None, "users", 0, 4, at(3)),
    ]
    log_df(spark, rows[:2]).write.parquet(f"{folder}/log")
    changelog = tempfile.mkdtemp(prefix="tidepool-cl-") + "/changes"
    checkpoint = tempfile.mkdtemp(prefix="tidepool-ck-")

    def run_once():
        q = start_foreach_batch(purchases.user_writes(stream_log(spark, f"{folder}/log")), changelog_writer(changelog),
                                checkpoint, mode="update")
        run_available(q)

    run_once()
    log_df(spark, rows[2:]).write.mode("append").parquet(f"{folder}/log")
    run_once()
    rebuilt = rebuild_table(spark, changelog, "username", deleted="deleted")
    assert [(r["username"], r["email"]) for r in rebuilt.collect()] == [("ana", "a2@example.org")]
    assert [tuple(r) for r in purchases.user_table(log_df(spark, rows)).collect()] == [("ana", "a2@example.org", None, None)]


def test_streaming_running_total_equals_batch(spark):
    """Three micro-batches of in-order events give the batch running sums."""
    from tidepool.operators.windows import running_total
    from tidepool.streaming.state import running_total_stream

    folder = tempfile.mkdtemp(prefix="tidepool-rt-")
    schema = "acct string, t long, amount double"
    rows = [(a, t, float(t % 7 - 3)) for t in range(60) for a in ("x", "y") if (t + len(a)) % 3]
    for part, chunk in enumerate((rows[:20], rows[20:45], rows[45:])):
        spark.createDataFrame(chunk, schema).coalesce(1).write.mode("append").parquet(f"{folder}/in")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/in")
    out = tempfile.mkdtemp(prefix="tidepool-rt-out-")
    q = (running_total_stream(stream, "acct", ["t"], "amount", "balance").writeStream.format("parquet")
         .option("checkpointLocation", f"{out}/ck").trigger(availableNow=True).start(f"{out}/t"))
    run_available(q)
    got = {(r["acct"], r["t"]): r["balance"] for r in spark.read.parquet(f"{out}/t").collect()}
    batch = running_total(spark.createDataFrame(rows, schema), "acct", ["t"], "amount", F.floor(F.col("t") / 10), "balance")
    want = {(r["acct"], r["t"]): r["balance"] for r in batch.collect()}
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_streaming_windows_drop_purchases_behind_the_watermark(spark):
    """With a one-hour watermark, a purchase that arrives in a later batch
    more than an hour behind the latest record is dropped; the window it
    would have joined keeps its earlier total."""
    from tidepool.plans.purchases import late_purchase_windows_stream

    def p(off, minutes, amount):
        return ("u", {"username": "u", "currency": "USD", "amount": amount}, "purchases", 0, off, at(minutes))

    folder = tempfile.mkdtemp(prefix="tidepool-late-")
    log_df(spark, [p(1, 10, 1), p(2, 200, 2)]).coalesce(1).write.parquet(f"{folder}/log")
    out = tempfile.mkdtemp(prefix="tidepool-late-out-")

    def run_once():
        windows = late_purchase_windows_stream(stream_log(spark, f"{folder}/log"))
        q = (windows.writeStream.outputMode("update").foreachBatch(changelog_writer(f"{out}/changes"))
             .option("checkpointLocation", f"{out}/ck").trigger(availableNow=True).start())
        run_available(q)

    run_once()
    log_df(spark, [p(3, 20, 100), p(4, 190, 4)]).coalesce(1).write.mode("append").parquet(f"{folder}/log")
    run_once()
    table = rebuild_table(spark, f"{out}/changes", ["currency", "window_start"])
    got = {r["window_start"].hour: (r["purchases"], r["amount_total"]) for r in table.collect()}
    assert got == {0: (1, 1), 3: (2, 6)}


def test_streaming_top_k_equals_batch(spark):
    """Top amounts per user and day over a stream of two drops equal the
    batch top-k."""
    from tidepool.operators.aggregates import top_k, top_k_streaming

    schema = "user string, ts timestamp, amount long"
    rows = [(u, at(m), (m * 7) % 50) for m in range(0, 3 * 24 * 60, 37) for u in ("a", "b")]
    folder = tempfile.mkdtemp(prefix="tidepool-topk-")
    half = len(rows) // 2
    spark.createDataFrame(rows[:half], schema).coalesce(1).write.parquet(f"{folder}/in")
    out = tempfile.mkdtemp(prefix="tidepool-topk-out-")

    def run_once():
        stream = spark.readStream.schema(schema).parquet(f"{folder}/in").withWatermark("ts", "1 day")
        tops = top_k_streaming(stream.withColumn("w", F.window("ts", "1 day")), ["user", "w"], "amount", 3, "top")
        q = (tops.select("user", F.col("w.start").alias("window_start"), "top").writeStream.outputMode("update")
             .foreachBatch(changelog_writer(f"{out}/changes")).option("checkpointLocation", f"{out}/ck")
             .trigger(availableNow=True).start())
        run_available(q)

    run_once()
    spark.createDataFrame(rows[half:], schema).coalesce(1).write.mode("append").parquet(f"{folder}/in")
    run_once()
    streamed = {(r["user"], r["window_start"]): r["top"] for r in rebuild_table(spark, f"{out}/changes", ["user", "window_start"]).collect()}
    batch_df = spark.createDataFrame(rows, schema).withColumn("w", F.window("ts", "1 day"))
    batch = {(r["user"], r["w"]["start"]): r["top"] for r in top_k(batch_df, ["user", "w"], "amount", 3, "top").collect()}
    assert streamed == batch


def test_text_file_stream_reads_each_file_once(spark):
    """Files arriving in two drops come out once each, whole, with padding,
    carriage returns and empty lines kept; the restart does not reread the
    first file."""
    from tidepool.plans.text import stream_text_files, write_text_files

    lines = [("a.txt", 1, "alpha"), ("a.txt", 2, ""), ("a.txt", 3, "  padded\r"),
             ("b.txt", 1, "beta"), ("b.txt", 2, "gamma")]
    schema = "file string, line_no int, value string"
    incoming = tempfile.mkdtemp(prefix="tidepool-txt-") + "/in"
    out = tempfile.mkdtemp(prefix="tidepool-txt-out-")

    def run_once():
        run_available(start_to_files(stream_text_files(spark, incoming), f"{out}/t", f"{out}/ck"))

    write_text_files(spark.createDataFrame(lines[:3], schema), incoming)
    run_once()
    write_text_files(spark.createDataFrame(lines[3:], schema), incoming)
    run_once()
    got = Counter(tuple(r) for r in spark.read.parquet(f"{out}/t").select("file", "line_no", "value").collect())
    assert got == Counter(lines)


def test_only_keys_with_several_writes_are_sorted(monkeypatch):
    """Made-up writes: offset, partition, row."""
    writes = MagicMock(schema=StructType().add("key", "string").add("offset", "long").add("partition", "integer").add("value", "string"))
    writes.select.return_value = writes
    table_changes(writes, "key", ["offset", "partition"], "value")
    change = writes.groupBy.return_value.applyInPandasWithState.call_args.args[0]
    sort, lengths = pd.DataFrame.sort_values, []
    monkeypatch.setattr(pd.DataFrame, "sort_values", lambda frame, by: lengths.append(len(frame)) or sort(frame, by))

    def changed(old, *rows):
        state = MagicMock(exists=old is not None, get=old)
        frame = pd.DataFrame(rows, columns=["offset", "partition", "value"]).astype({"value": object})
        found = [tuple(r) for f in change(("ann",), iter([frame]), state) for r in f.itertuples(index=False)]
        return found, state.update.call_args.args[0]

    assert changed(None, (5, 1, "a")) == ([("ann", "a")], (5, 1, "a"))
    assert changed((5, 1, "a"), (6, 0, None)) == ([("ann", None)], (6, 0, None))
    assert changed((5, 1, "a"), (5, 1, "a")) == changed((5, 1, "a"), (4, 9, "b")) == ([], (5, 1, "a"))
    assert changed(None, (3, 0, None)) == ([], (3, 0, None))
    assert lengths == []
    assert changed((5, 1, "a"), (7, 2, "c"), (7, 1, "b"), (6, 3, None)) == ([("ann", "c")], (7, 2, "c"))
    assert lengths == [3]
