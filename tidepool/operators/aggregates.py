"""Keyed aggregates, sets, lists, top-k and sketches.

Counts, sums and extremes are partial-aggregated before the shuffle, so a
key holding a third of all rows costs one small row per task, not a hot
task. Lists and maps that are the result itself (a user's purchase list)
are built from pre-aggregated rows where the result allows it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_matching_lines(df: DataFrame, col: str, needles: list[str]) -> DataFrame:
    """Per needle, the number of rows whose text contains it (one pass)."""
    aggs = [F.count_if(F.col(col).contains(n)).alias(n) for n in needles]
    row = df.agg(*aggs)
    return row.select(F.explode(F.array(*[F.struct(F.lit(n).alias("needle"), F.col(n).alias("lines")) for n in needles])).alias("r")).select("r.*")


def count_occurrences(df: DataFrame, col: str, needles: list[str]) -> DataFrame:
    """Per needle, its total number of occurrences across all rows."""
    aggs = [F.coalesce(F.sum(F.regexp_count(F.col(col), F.lit(_re_quote(n)))), F.lit(0)).alias(n) for n in needles]
    row = df.agg(*aggs)
    return row.select(F.explode(F.array(*[F.struct(F.lit(n).alias("needle"), F.col(n).alias("occurrences")) for n in needles])).alias("r")).select("r.*")


def _re_quote(s: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in s)


def count_by_key(df: DataFrame, key: str | list[str], name: str = "count") -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def sum_by_key(df: DataFrame, key: str | list[str], col: str, name: str | None = None) -> DataFrame:
    return df.groupBy(key).agg(F.sum(col).alias(name or f"{col}_total"))


def min_max_by_key(df: DataFrame, key: str | list[str], col: str) -> DataFrame:
    return df.groupBy(key).agg(F.min(col).alias(f"min_{col}"), F.max(col).alias(f"max_{col}"))


def histogram(df: DataFrame, key: str, col: str, name: str = "histogram") -> DataFrame:
    """Per key, a map from each distinct value of ``col`` to its count.

    Counted by (key, value) first, so only one row per distinct value
    reaches the map.
    """
    counts = df.groupBy(key, col).agg(F.count(F.lit(1)).alias("__n"))
    return counts.groupBy(key).agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct(F.col(col), F.col("__n"))))).alias(name)
    )


def distinct_values(df: DataFrame, key: str | list[str] | None, col: str, name: str = "values") -> DataFrame:
    """Per key, the sorted set of distinct non-null values."""
    g = df.groupBy(key) if key else df.groupBy()
    return g.agg(F.array_sort(F.collect_set(col)).alias(name))


def list_values(df: DataFrame, key: str, col: str, order: list[str], name: str = "values") -> DataFrame:
    """Per key, every value in the given order, repeats kept."""
    packed = F.struct(*[F.col(c).alias(f"__o{i}") for i, c in enumerate(order)], F.col(col).alias("__v"))
    return df.groupBy(key).agg(F.transform(F.array_sort(F.collect_list(packed)), lambda s: s["__v"]).alias(name))


def first_by_key(df: DataFrame, key: str | list[str], order: Column, cols: list[str]) -> DataFrame:
    """Per key, the columns of its row smallest by ``order``."""
    picked = F.min_by(F.struct(*[F.col(c) for c in cols]), order).alias("__r")
    return df.groupBy(key).agg(picked).select(*([key] if isinstance(key, str) else key), "__r.*")


def latest_by_key(df: DataFrame, key: str | list[str], order: Column, cols: list[str]) -> DataFrame:
    """Per key, the columns of its row greatest by ``order`` (last write
    wins). ``max_by`` is partial-aggregated, so it also runs in update mode
    over a stream with one small state row per key."""
    picked = F.max_by(F.struct(*[F.col(c) for c in cols]), order).alias("__r")
    return df.groupBy(key).agg(picked).select(*([key] if isinstance(key, str) else key), "__r.*")


def top_k(df: DataFrame, group: list[str], col: str, k: int, name: str = "top", salts: int = 32) -> DataFrame:
    """The ``k`` largest values per group, descending, repeats kept.

    Two phases, so a hot group is never ranked in one task: rows are
    spread over ``salts`` sub-groups by a hash of the whole row, each
    sub-group keeps its ``k`` largest, and the final ranking sees at most
    ``k * salts`` candidates per group. Equal values are interchangeable, so
    the result does not depend on how ties are broken.
    """
    salted = df.withColumn("__salt", F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salts)))
    w1 = Window.partitionBy(*group, "__salt").orderBy(F.col(col).desc())
    cands = salted.withColumn("__rk", F.row_number().over(w1)).filter(F.col("__rk") <= k).drop("__rk", "__salt")
    w2 = Window.partitionBy(*group).orderBy(F.col(col).desc())
    ranked = cands.withColumn("__rk", F.row_number().over(w2)).filter(F.col("__rk") <= k)
    return ranked.groupBy(*group).agg(F.sort_array(F.collect_list(col), asc=False).alias(name))


def top_k_streaming(df: DataFrame, group: list, col: str, k: int, name: str = "top") -> DataFrame:
    """Top-k for streaming aggregates, where window functions are not
    available: sort the collected values and keep ``k``. Give the stream a
    time window and a watermark so the state is bounded."""
    return df.groupBy(*group).agg(F.slice(F.sort_array(F.collect_list(col), asc=False), 1, k).alias(name))


def approx_distinct(col: str | Column, lg_k: int = 14) -> Column:
    """Mergeable distinct-count estimate (HLL sketch, 2^lg_k buckets).

    Exact while few values are seen, about 0.8% relative error at lg_k 14
    beyond; the fixed-size sketches are merged across tasks, so a huge group
    costs no more memory than a small one.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def sort_rows(df: DataFrame, cols: list, tie_break: list[str]) -> DataFrame:
    """Order rows by ``cols`` and then by unique ``tie_break`` columns, so the
    order is total and repeatable."""
    return df.orderBy(*cols, *tie_break)


def preview(df: DataFrame, n: int, order: list | None = None) -> DataFrame:
    """The first ``n`` rows, in ``order`` when given (a top-n per task, then
    one merge of ``n`` rows per task)."""
    return (df.orderBy(*order) if order else df).limit(n)


def median_by_key(df: DataFrame, keys: list[str], value: str, width: int) -> DataFrame:
    """Exact median of an integer column per key, as ``median``.

    Counts per slice of ``width`` values tell which slices hold the middle
    ranks; only the rows of those are sorted. Null keys and values are left out.
    """
    rows = df.select(*keys, value, F.floor(F.col(value) / width).alias("__s"))
    key = Window.partitionBy(*keys)
    slices = rows.groupBy(*keys, "__s").agg(F.count(value).alias("__n"))
    slices = slices.select(*keys, "__s", (F.sum("__n").over(key.orderBy("__s")) - F.col("__n")).alias("__before"), "__n", F.sum("__n").over(key).alias("__all"))
    low, high = F.floor((F.col("__all") - 1) / 2), F.floor(F.col("__all") / 2)
    middle = slices.filter((F.col("__before") <= high) & (F.col("__before") + F.col("__n") > low))
    ranked = rows.join(middle, [*keys, "__s"]).withColumn("__rank", F.col("__before") + F.row_number().over(Window.partitionBy(*keys, "__s").orderBy(value)) - 1)
    return ranked.filter((F.col("__rank") == low) | (F.col("__rank") == high)).groupBy(*keys).agg(F.avg(value).alias("median"))
