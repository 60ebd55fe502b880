"""Smaller library functions on made-up rows (the emails, reservations and
payments are invented for the tests)."""

from __future__ import annotations

import tempfile
from datetime import timedelta

from pyspark.sql import functions as F

from tests.helpers import T0, at, log_df
from tidepool.functions.columns import array_field, csv_field, fill_defaults, humanize, lookup_label, round_and_clamp, split_item
from tidepool.operators.aggregates import histogram, list_values, preview, top_k
from tidepool.operators.records import sanitize, transcode, typed_values
from tidepool.operators.windows import current_window, tumbling
from tidepool.sinks.topics import store_log
from tidepool.sources.log import of_topic, read_log
from tidepool.streaming.runner import run_available


def test_typed_values_and_transcode(spark):
    rows = [("u1", {"email": "a@example.org", "uri": "/p/1", "number": 3}, "clickevents", 0, 1, at(0)),
            ("u2", {"email": "b,c@example.org", "uri": "/p/2"}, "clickevents", 0, 2, at(1))]
    typed = typed_values(log_df(spark, rows), "email string, uri string, number int")
    assert sorted((r["key"], r["uri"], r["number"]) for r in typed.collect()) == [("u1", "/p/1", 3), ("u2", "/p/2", None)]
    csv = transcode(log_df(spark, rows), "email string, uri string, number int", "json", "csv")
    assert sorted(r["value"] for r in csv.collect()) == ['"b,c@example.org",/p/2,', "a@example.org,/p/1,3"]


def test_histogram_lists_and_top_k(spark):
    df = spark.createDataFrame([("u", "USD", 5, 1), ("u", "usd", 7, 2), ("u", "USD", 7, 3), ("v", "EUR", 1, 4)],
                               "user string, cur string, amount long, seq int")
    h = {r["user"]: r["h"] for r in histogram(df, "user", "cur", "h").collect()}
    assert h == {"u": {"USD": 2, "usd": 1}, "v": {"EUR": 1}}
    lists = {r["user"]: r["amounts"] for r in list_values(df, "user", "amount", ["seq"], "amounts").collect()}
    assert lists == {"u": [5, 7, 7], "v": [1]}
    top = {r["user"]: r["top"] for r in top_k(df, ["user"], "amount", 2, "top").collect()}
    assert top == {"u": [7, 7], "v": [1]}
    assert [r["seq"] for r in preview(df, 2, [F.col("seq").desc()]).collect()] == [4, 3]


def test_current_window_and_sanitize(spark):
    df = spark.createDataFrame([("USD", T0 + timedelta(minutes=m), 1) for m in (5, 70, 75)], "c string, ts timestamp, n int")
    win = tumbling(df, ["c"], "ts", "1 hour", [F.sum("n").alias("n")])
    cur = current_window(win, "c", ["window_start", "n"]).first()
    assert cur["n"] == 2 and cur["window_start"].hour == 1
    clean = sanitize(spark.createDataFrame([("a@example.org", "/p", 1)], "email string, uri string, n int"), ["email"], "uri")
    assert clean.columns == ["uri", "n", "key"] and clean.first()["key"] == "/p"


def test_column_helpers(spark):
    df = spark.createDataFrame([("1971-02-03", [{"element": "x"}], None, 2.5, 'say "hi"', "partly_cloudy")],
                               "d string, a array<struct<element:string>>, n int, f double, q string, w string")
    r = df.select(
        split_item("d", "-", 0).alias("y"), split_item("d", "-", 5).alias("none"), array_field("a", 0, "element").alias("e"),
        array_field("a", 3, "element").alias("e3"), round_and_clamp("f", 0, 2).alias("rc"), csv_field("q").alias("c"),
        humanize("w").alias("h"), lookup_label("w", {"sunny": "S"}, "other").alias("l"),
    ).first()
    assert tuple(r) == ("1971", None, "x", None, 2.0, '"say ""hi"""', "Partly Cloudy", "other")
    assert fill_defaults(df.select("n"), {"n": 0}).first()["n"] == 0


def test_stored_log_prunes_by_topic(spark):
    rows = [(None, f"v{i}", t, i % 2, i, at(i)) for i, t in enumerate(["a", "b", "a", "c"])]
    path = tempfile.mkdtemp(prefix="tidepool-store-") + "/log"
    store_log(log_df(spark, rows), path)
    back = of_topic(read_log(spark, path), "a")
    assert sorted(r["offset"] for r in back.collect()) == [0, 2]
    plan = back._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(topic" in plan
