"""Published topics read back whole, tables complete after a broken first
run, and jobs that go on where they stopped."""

from __future__ import annotations

import json
import shutil

import pytest
from pyspark.sql import functions as F

from tests.helpers import at, log_df
from tidepool.plans import logs, purchases, transit
from tidepool.sinks.topics import as_log_records, publish, read_latest, read_topic_folder
from tidepool.sources.log import RECORD_ID, stream_log
from tidepool.streaming.runner import run_available, start_foreach_batch
from tidepool.streaming.tables import materialize
from tidepool.tables import load_log


@pytest.fixture
def runs(spark, tmp_path):
    spark.conf.set("spark.tidepool.runs", str(tmp_path / "runs"))
    yield tmp_path
    spark.conf.unset("spark.tidepool.runs")


def test_published_records_are_all_read_again(spark, tmp_path):
    path = str(tmp_path / "topics")
    rows = spark.range(50).select(F.when(F.col("id") % 5 > 0, F.col("id") % 7).cast("string").alias("key"), F.lit("same").alias("value"))
    publish(rows, path, "out")
    publish(rows.limit(10), path, "out")
    back = read_topic_folder(spark, path, "out")
    assert back.count() == 60 == back.select(*RECORD_ID).distinct().count()
    stream = logs.read_topic_records(stream_log(spark, path), "out")
    query = stream.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "c")).trigger(availableNow=True).start(str(tmp_path / "t"))
    run_available(query)
    assert spark.read.parquet(str(tmp_path / "t")).count() == 60


def test_last_record_of_a_key_counts_and_null_deletes(spark, tmp_path):
    path, schema = str(tmp_path / "topics"), "key string, value string"
    for rows in ([("a", "z"), ("b", "1")], [("a", "b"), ("b", None)]):
        publish(spark.createDataFrame(rows, schema), path, "t")
    assert [tuple(r) for r in read_latest(spark, path, "t").collect()] == [("a", "b")]


def test_batches_far_into_a_stream_keep_their_order(spark):
    """One more than a million batches, and a thousand times as many."""
    row = spark.createDataFrame([("a", "1"), ("b", "2")], "key string, value string").coalesce(1)
    offsets = [r.offset for n in (0, 1, 1 << 20, 1 << 29) for r in as_log_records(row, "t", batch_id=n).collect()]
    assert offsets == sorted(set(offsets))


def test_table_is_completed_after_a_broken_first_run(spark, tmp_path):
    entry = lambda n: log_df(spark, [("k", {"station_id": 1, "station_name": "A"}, transit.TURNSTILE, 0, n, at(n))])
    for n in range(3):
        entry(n).coalesce(1).write.mode("append").parquet(str(tmp_path / "log"))
    path = str(tmp_path / "table")
    counts = lambda: transit.turnstile_summary(stream_log(spark, str(tmp_path / "log"), files_per_trigger=1))

    def breaks(batch, batch_id):
        from tidepool.streaming.tables import write_batch

        if batch_id == 1:
            raise RuntimeError("made-up failure")
        write_batch(batch, batch_id, f"{path}/changelog")

    with pytest.raises(Exception, match="made-up failure"):
        run_available(start_foreach_batch(counts(), breaks, f"{path}/checkpoint", mode="update"))
    assert [r["count"] for r in materialize(spark, counts(), path, key="station_id").collect()] == [3]


def test_a_query_out_of_time_raises(spark, tmp_path):
    slow = spark.readStream.format("rate").load().writeStream.format("noop").option("checkpointLocation", str(tmp_path)).start()
    with pytest.raises(TimeoutError):
        run_available(slow, timeout_s=1)
    assert not slow.isActive


def test_a_follower_starts_at_the_end_and_goes_on_where_it_stopped(spark, tmp_path):
    """Partition 0 is stored before the start, partition 1 only after it; one
    late record has an old timestamp and one is a replay."""
    path, run = str(tmp_path / "log"), str(tmp_path / "run")
    append = lambda *rows: log_df(spark, [("k", "v", "t", p, o, at(m)) for p, o, m in rows]).coalesce(1).write.mode("append").parquet(path)
    follow = lambda: sorted((r.partition, r.offset) for r in logs.follow_from_latest(spark, path, run).collect())
    append((0, 3, 1), (0, 9, 2))
    assert follow() == []
    append((0, 10, 0), (0, 12, 3), (0, 12, 3), (1, 1, 1))
    assert follow() == follow() == [(0, 10), (0, 12), (1, 1)]
    append((0, 9, 2), (0, 12, 3), (0, 20, 9), (1, 5, 9))
    assert follow() == [(0, 10), (0, 12), (0, 20), (1, 1), (1, 5)]


def test_only_real_changes_of_the_user_table_are_published(spark, tmp_path):
    """Batches of made-up writes: offset, user, email (None deletes)."""
    path = str(tmp_path / "log")
    for batch in ([(1, "ann", "a"), (2, "bob", "b"), (3, "cid", None)], [(4, "ann", "a"), (5, "bob", "c"), (1, "ann", "a")],
                  [(3, "bob", "old"), (6, "ann", None)], [(7, "ann", None), (8, "bob", "d"), (9, "bob", "c")], [(10, "ann", "a")]):
        log_df(spark, [(u, e and {"username": u, "email": e}, "users", 0, o, at(o)) for o, u, e in batch]).coalesce(1).write.mode("append").parquet(path)
        changes = purchases.user_changes(stream_log(spark, path))
        run_available(publish(changes, str(tmp_path / "out"), "changes", str(tmp_path / "checkpoint")))
    rows = read_topic_folder(spark, str(tmp_path / "out"), "changes").orderBy("offset", "partition").collect()
    email = lambda r: r.value and json.loads(r.value)["email"]
    found = [(r.key.decode(), email(r)) for r in rows]
    assert [e for u, e in found if u == "ann"] == ["a", None, "a"]
    assert [e for u, e in found if u == "bob"] == ["b", "c"]
    assert len(found) == 5


def test_quarantine_and_typed_tables_hold_every_record(spark, data_dir, tmp_path):
    log = load_log(spark, f"{data_dir}/sf0.001", "transit_log")
    status = transit.quarantine_transit_records(spark, log, str(tmp_path))
    bad = spark.read.parquet(str(tmp_path / "quarantine"))
    assert {"key", "value", "status"} <= set(bad.columns)
    valid = {k: spark.read.parquet(str(tmp_path / "valid" / k)) for k in ("arrival", "turnstile", "weather")}
    assert bad.count() + sum(v.count() for v in valid.values()) == status.count()
    assert dict(valid["weather"].dtypes)["temperature"] == "int" and valid["turnstile"].where("station_id is null").count() == 0


def test_entity_tables_cover_all_types(spark, data_dir, tmp_path):
    typed = logs.split_entities(load_log(spark, f"{data_dir}/sf0.001", "change_log"))
    logs.write_entity_tables(typed, str(tmp_path))
    tables = {k: spark.read.parquet(str(tmp_path / k)) for k in logs.ENTITY_COLUMNS}
    assert sum(t.count() for t in tables.values()) == typed.count() and tables["other"].count() > 0
    kinds = dict(tables["payment"].dtypes)
    assert kinds["amount"] == "decimal(18,2)" and kinds["date"] == "timestamp"
    assert tables["payment"].where("amount is null or date is null").count() == 0
    assert tables["customer"].where("birthDay is not null").count() > 0


def test_topic_patterns_keep_their_meaning(spark):
    from tidepool.sources.log import matching_topics

    names = ["a.b.c", "a.bb", "axb.c", "ab", "b"]
    df = spark.createDataFrame([(n,) for n in names], "topic string")
    found = lambda p: [r.topic for r in matching_topics(df, p).collect()]
    assert found(r"a\.b.*") == ["a.b.c", "a.bb"] and found("ab?") == ["ab"]
    assert found(r"^a.b\.c$") == ["a.b.c", "axb.c"] and found("[ab]+") == ["ab", "b"]
