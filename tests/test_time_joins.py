"""Joins within a time bound, neighbours in time and exact medians, against
answers written by hand."""

from __future__ import annotations

from statistics import median

from pyspark.sql import functions as F

from tidepool.operators.aggregates import median_by_key
from tidepool.operators.joins import join_within
from tidepool.operators.windows import neighbor


def at(spark, rows, names):
    return spark.createDataFrame(rows, f"{names[0]} string, ts string, {names[1]} int").select(
        names[0], F.to_timestamp("ts").alias(names[1] + "_ts"), names[1])


def test_join_within_an_hour_includes_both_ends(spark):
    left = at(spark, [("t", "2025-06-02 10:20:00", 1), ("u", "2025-06-02 10:20:00", 2), (None, "2025-06-02 10:20:00", 3)], ["k", "a"])
    right = at(spark, [("t", "2025-06-02 09:20:00", 1), ("t", "2025-06-02 09:19:59", 2), ("t", "2025-06-02 09:59:59", 3),
                       ("t", "2025-06-02 10:20:00", 4), ("t", "2025-06-02 10:20:01", 5), (None, "2025-06-02 10:20:00", 6)], ["q", "b"])
    out = join_within(left, right, "k", "q", "a_ts", "b_ts", "-1 hour", "0 seconds", how="left")
    assert out.columns == ["k", "a_ts", "a", "q", "b_ts", "b"]
    assert sorted((r.a, r.b or 0) for r in out.collect()) == [(1, 1), (1, 3), (1, 4), (2, 0), (3, 0)]


def test_neighbor_reaches_over_empty_days(spark):
    rows = at(spark, [("t", "2025-06-02 10:00:00", 1), ("t", "2025-06-02 11:00:00", 2), ("t", "2025-06-09 10:00:00", 3), ("u", "2025-06-03 10:00:00", 4)], ["k", "a"])
    day = F.to_date("a_ts")
    before = neighbor(rows, ["k"], ["a_ts", "a"], F.struct("a"), day, "near")
    assert {r.a: r.near and r.near.a for r in before.collect()} == {1: None, 2: 1, 3: 2, 4: None}
    after = neighbor(rows, ["k"], ["a_ts", "a"], F.struct("a"), day, "near", after=True)
    assert {r.a: r.near and r.near.a for r in after.collect()} == {1: 2, 2: 3, 3: None, 4: None}


def test_median_is_exact_with_ties_and_even_counts(spark):
    values = {"odd": [5, 1, 900], "even": [10, 20, 20, 70], "apart": [1, 1000], "one": [7], "same": [4] * 6}
    rows = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs], "k string, v long")
    assert {r.k: r["median"] for r in median_by_key(rows, ["k"], "v", 10).collect()} == {k: median(vs) for k, vs in values.items()}
