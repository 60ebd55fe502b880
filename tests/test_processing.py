"""Jobs without a fixed answer, checked against what they must preserve."""

from __future__ import annotations

import os

import duckdb
from pyspark.sql import functions as F

from tests.helpers import at, log_df
from tidepool.plans import processing
from tidepool.sources.log import stream_log


def _duck(path: str, sql: str):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW broker_log AS SELECT * FROM read_parquet('{path}/broker_log.parquet')")
    return con.execute(sql).fetchall()


def test_bounded_groups_cover_every_record_once(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    groups = processing.process_in_batches_job(spark, tables)
    rows = groups.collect()
    assert all(r["records"] <= 100 for r in rows)
    distinct = _duck(tables, 'SELECT count(*) FROM (SELECT DISTINCT topic, "partition", "offset" FROM broker_log)')[0][0]
    assert sum(r["records"] for r in rows) == distinct
    spans = _duck(tables, """
        SELECT topic, "partition", min("offset"), max("offset"), count(*) FROM (
          SELECT DISTINCT topic, "partition", "offset", epoch_us("timestamp") // 3600000000 AS h FROM broker_log)
        GROUP BY topic, "partition", h""")
    by_window = {}
    for r in rows:
        key = (r["topic"], r["partition"], r["window_start"])
        lo, hi, n = by_window.get(key, (None, None, 0))
        lo = r["first_offset"] if lo is None else min(lo, r["first_offset"])
        hi = r["last_offset"] if hi is None else max(hi, r["last_offset"])
        by_window[key] = (lo, hi, n + r["records"])
    assert sorted(v for v in by_window.values()) == sorted((lo, hi, n) for _, _, lo, hi, n in spans)


def test_groups_go_on_over_micro_batches(spark, tmp_path):
    """40 records in drops of 1 to 13, with a replay in each drop."""
    log, cuts = str(tmp_path / "log"), [0, 1, 4, 17, 18, 29, 40]
    rows = [("k", "v", "t", i % 2, 3 * i, at(i * 4)) for i in range(40)]
    for a, b in zip(cuts, cuts[1:]):
        log_df(spark, rows[a:b] + rows[:1]).coalesce(1).write.mode("append").parquet(log)
        got = processing.process_in_batches(spark, stream_log(spark, log), str(tmp_path / "run"), 3, "1 hour")
    whole = processing.bounded_groups(log_df(spark, rows), 3, "1 hour").select(got.columns)
    assert sorted(got.collect()) == sorted(whole.collect())
    assert max(r.records for r in got.collect()) == 3


def test_small_log_files_share_a_micro_batch(spark, tmp_path, monkeypatch):
    rows = [("k", "v", "t", 0, i, at(i)) for i in range(12)]
    for i in range(0, 12, 3):
        log_df(spark, rows[i:i + 3]).coalesce(1).write.mode("append").parquet(str(tmp_path / "broker_log.parquet"))
    together = processing.process_in_batches_job(spark, str(tmp_path))
    monkeypatch.setattr(processing, "BATCH_BYTES", 1)
    apart = processing.process_in_batches_job(spark, str(tmp_path))
    batches = [len({f.split("batch_id=")[1].split("/")[0] for f in groups.inputFiles()}) for groups in (together, apart)]
    assert batches == [1, 4]
    assert sum(r.records for r in together.collect()) == 12
    assert sorted(together.collect()) == sorted(apart.collect())


def test_seen_records_are_kept_on_disk(spark, tmp_path, monkeypatch):
    log_df(spark, [("k", "v", "t", 0, i, at(i)) for i in range(3)]).write.parquet(str(tmp_path / "broker_log.parquet"))
    queries, run = [], processing.run_available
    monkeypatch.setattr(processing, "run_available", lambda query: queries.append(run(query)))
    settings = dict(spark.conf.getAll)
    processing.process_in_batches_job(spark, str(tmp_path))
    assert "rocksdb" in queries[0].recentProgress[0].json
    assert dict(spark.conf.getAll) == settings


def test_processor_chain_keeps_every_click_and_adds_its_fields(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    out = processing.apply_processors_job(spark, tables)
    clicks = _duck(tables, """SELECT count(*) FROM (SELECT DISTINCT topic, "partition", "offset", value FROM broker_log
                              WHERE topic = 'clickevents' AND try(json_type(decode(value))) = 'OBJECT')""")[0][0]
    assert out.count() == clicks
    assert out.filter((F.col("score") < 0) | (F.col("score") >= 1)).count() == 0
    assert out.filter(F.col("large") != F.coalesce(F.col("number") > 500, F.lit(False))).count() == 0
    again = processing.flag_large(processing.add_score(processing.decode_clicks(
        spark.read.parquet(os.path.join(tables, "broker_log.parquet")))))
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, again.collect()))


def test_sql_function_normalises_every_purchase(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    out = processing.sql_function_job(spark, tables)
    want = _duck(tables, """SELECT count(*) FROM (SELECT DISTINCT topic, "partition", "offset" FROM broker_log
                            WHERE topic = 'purchases' AND try(json_type(decode(value))) = 'OBJECT')""")[0][0]
    assert out.count() == want
    assert out.filter(F.col("currency_code") != F.upper(F.trim(F.col("currency")))).count() == 0
