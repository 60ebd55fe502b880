"""Time windows, sessions, trailing windows and running totals.

Tumbling and hopping windows use Spark's ``window``, aligned to the Unix
epoch in UTC, and sessions use ``session_window``; both work on streams with
a watermark. Trailing windows, sessions and running totals would naively
need all rows of a key in one task; here they are split by time buckets so
each task holds a bounded slice of one key, whatever the key's share of the
data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS = {"second": 1_000_000, "minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000}


def duration_micros(text: str) -> int:
    """'15 minutes', '1 hour', '2 days' to microseconds."""
    n, unit = text.split()
    return int(n) * MICROS[unit.rstrip("s")]


def tumbling(df: DataFrame, keys: list[str], ts: str, size: str, aggs: list[Column]) -> DataFrame:
    """Fixed windows without gaps or overlap: ``window_start``, ``window_end``."""
    out = df.groupBy(*keys, F.window(ts, size).alias("w")).agg(*aggs)
    return out.select(*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *[a for a in out.columns if a not in keys and a != "w"])


def hopping(df: DataFrame, keys: list[str], ts: str, size: str, step: str, aggs: list[Column]) -> DataFrame:
    """Windows of ``size`` starting every ``step``.

    With ``step > size`` the windows have gaps: rows in a gap belong to no
    window. Spark's ``window`` needs ``step <= size``, so gapped windows are
    computed as tumbling windows of ``step`` over the rows in the first
    ``size`` of each step, reported with ``end = start + size``.
    """
    size_us, step_us = duration_micros(size), duration_micros(step)
    if step_us <= size_us:
        out = df.groupBy(*keys, F.window(ts, size, step).alias("w")).agg(*aggs)
        return out.select(*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *[a for a in out.columns if a not in keys and a != "w"])
    inside = df.filter(F.pmod(F.unix_micros(F.col(ts)), F.lit(step_us)) < F.lit(size_us))
    out = inside.groupBy(*keys, F.window(ts, step).alias("w")).agg(*aggs)
    return out.select(
        *keys,
        F.col("w.start").alias("window_start"),
        (F.col("w.start") + F.expr(f"INTERVAL {size}")).alias("window_end"),
        *[a for a in out.columns if a not in keys and a != "w"],
    )


def sessions(df: DataFrame, keys: list[str], ts: str, gap: str, aggs: list[Column]) -> DataFrame:
    """Per key, sessions that end after more than ``gap`` of silence.

    A session ends at its last event plus ``gap``; an event exactly ``gap``
    after the previous one joins its session. Spark merges sessions with a
    sort per key rather than holding a key's events in memory.
    """
    out = df.groupBy(*keys, F.session_window(ts, gap).alias("s")).agg(*aggs)
    return out.select(*keys, F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"), *[a for a in out.columns if a not in keys and a != "s"])


def expire_windows(df: DataFrame, ts: str, expires: str) -> DataFrame:
    """Let a stream forget window state, and drop events, older than the
    latest event time minus ``expires``."""
    return df.withWatermark(ts, expires)


def trailing_window(df: DataFrame, key: str, ts: str, span: str, sums: dict[str, str],
                    count_name: str = "count", step: str | None = None) -> DataFrame:
    """For each row, aggregates over the rows of its key with time in
    ``(t - span, t]``, the row itself and rows of equal time included.

    The span is cut into ``step`` slices (a minute for an hour). For a row in
    slice ``m`` the window is: rows of slice ``m`` up to ``t``; the whole
    slices ``m - n + 1 .. m - 1``, taken from per-slice totals; and the rows
    of slice ``m - n`` later than ``t - span``, which are carried forward one
    span into slice ``m``. Only two slices of one key are ever sorted in one
    task, and the per-slice totals are partial aggregates. ``sums`` maps an
    output name to the column summed (nulls count as 0).
    """
    span_us = duration_micros(span)
    step_us = duration_micros(step) if step else (span_us // 60 if span_us % 60 == 0 else span_us)
    if span_us % step_us:
        raise ValueError("span must be a whole number of steps")
    n = span_us // step_us
    vals = list(sums.values())
    base = df.withColumn("__t", F.unix_micros(F.col(ts))).withColumn("__m", F.floor(F.col("__t") / F.lit(step_us)))

    own = base.withColumn("__own", F.lit(True))
    carried = base.select(key, (F.col("__m") + n).alias("__m"), (F.col("__t") + span_us).alias("__t"),
                          F.lit(False).alias("__own"), *vals)
    w = Window.partitionBy(key, "__m").orderBy("__t")
    upto = w.rangeBetween(Window.unboundedPreceding, 0)
    after = w.rangeBetween(1, Window.unboundedFollowing)

    def part(col, own_side: bool, frame):
        pick = F.col("__own") if own_side else ~F.col("__own")
        value = F.lit(1) if col is None else F.coalesce(F.col(col), F.lit(0))
        return F.coalesce(F.sum(F.when(pick, value).otherwise(F.lit(0))).over(frame), F.lit(0))

    edges = own.unionByName(carried, allowMissingColumns=True).select(
        *df.columns, "__own", "__m",
        (part(None, True, upto) + part(None, False, after)).alias("__c"),
        *[(part(c, True, upto) + part(c, False, after)).alias(f"__s{i}") for i, c in enumerate(vals)],
    ).filter("__own")

    per_slice = base.groupBy(key, "__m").agg(
        F.count(F.lit(1)).alias("__sc"), *[F.coalesce(F.sum(c), F.lit(0)).alias(f"__ss{i}") for i, c in enumerate(vals)]
    )
    inner = Window.partitionBy(key).orderBy("__m").rangeBetween(-(n - 1), -1)
    per_slice = per_slice.select(
        key, "__m", F.coalesce(F.sum("__sc").over(inner), F.lit(0)).alias("__fc"),
        *[F.coalesce(F.sum(f"__ss{i}").over(inner), F.lit(0)).alias(f"__fs{i}") for i in range(len(vals))],
    )
    out = edges.join(per_slice, [key, "__m"], "inner")
    return out.select(
        *df.columns, (F.col("__c") + F.col("__fc")).alias(count_name),
        *[(F.col(f"__s{i}") + F.col(f"__fs{i}")).alias(name) for i, name in enumerate(sums)],
    )


def running_total(df: DataFrame, key: str, order: list[str], value: str, bucket: Column, name: str = "total") -> DataFrame:
    """Cumulative sum of ``value`` per key in ``order``, for every row.

    A distributed prefix sum: totals per (key, bucket) are summed across the
    earlier buckets of the key (a window over bucket totals, a few rows per
    key), and the running sum inside each (key, bucket) is added. ``bucket``
    must rise with ``order`` (such as the day of the ordering time), so no
    task ever holds more than one bucket of one key.
    """
    with_b = df.withColumn("__bucket", bucket)
    totals = with_b.groupBy(key, "__bucket").agg(F.sum(value).alias("__bt"))
    wb = Window.partitionBy(key).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.withColumn("__before", F.coalesce(F.sum("__bt").over(wb), F.lit(0))).drop("__bt")
    wi = Window.partitionBy(key, "__bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    inner = with_b.withColumn("__inner", F.sum(value).over(wi))
    out = inner.join(before, [key, "__bucket"], "inner")
    return out.withColumn(name, F.col("__before") + F.col("__inner")).drop("__bucket", "__before", "__inner")


def current_window(windowed: DataFrame, key: str | list[str], cols: list[str]) -> DataFrame:
    """Per key, the row of the window with the greatest start."""
    picked = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("window_start")).alias("__r")
    keys = [key] if isinstance(key, str) else key
    return windowed.groupBy(*keys).agg(picked).select(*keys, "__r.*")


def running_max_before(df: DataFrame, part: list[str], order: str, value: str, bucket: Column, name: str) -> DataFrame:
    """For each row, the largest ``value`` among earlier rows (by ``order``)
    of its partition ``part``; null for the first.

    Same bucketed prefix as ``running_total``: bucket maxima carry the
    earlier buckets, a window inside each (part, bucket) the rest, and
    ``bucket`` must rise with ``order``.
    """
    b = df.withColumn("__b", bucket)
    maxima = b.groupBy(*part, "__b").agg(F.max(value).alias("__bm"))
    earlier = Window.partitionBy(*part).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    carried = maxima.withColumn("__prev", F.max("__bm").over(earlier)).drop("__bm")
    inside = Window.partitionBy(*part, "__b").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    rows = b.withColumn("__inner", F.max(value).over(inside))
    out = rows.join(carried, [*part, "__b"], "inner")
    return out.withColumn(name, F.greatest("__prev", "__inner")).drop("__b", "__prev", "__inner")


def neighbor(df: DataFrame, keys: list[str], order: list[str], value: Column, bucket: Column, name: str, after: bool = False) -> DataFrame:
    """Add ``value`` (a struct) of the row before each row (or after it) by ``order``
    within ``keys``; null for the first (last) row.

    ``bucket`` must rise with ``order``, such as the day of the ordering time:
    rows are sorted per (key, bucket), and the row at a bucket's edge takes its
    neighbour from the nearest other bucket of its key. Rows with a null key
    are dropped.
    """
    near, edge = (F.lead, F.min_by) if after else (F.lag, F.max_by)
    rows = df.withColumn("__b", bucket)
    edges = rows.groupBy(*keys, "__b").agg(edge(value, F.struct(*order)).alias("__edge"))
    edges = edges.select(*keys, "__b", near("__edge").over(Window.partitionBy(*keys).orderBy("__b")).alias("__far"))
    rows = rows.withColumn(name, near(value).over(Window.partitionBy(*keys, "__b").orderBy(*order)))
    return rows.join(edges, [*keys, "__b"]).withColumn(name, F.coalesce(name, "__far")).drop("__b", "__far")


def sessions_bucketed(df: DataFrame, keys: list[str], ts: str, gap: str, distinct_of: str | None = None,
                      bucket: str = "1 hour", list_of: Column | None = None) -> DataFrame:
    """Per key, sessions split by more than ``gap`` of silence, without
    sorting all events of a key in one task.

    Sessions are first built inside each (key, time bucket) with
    ``session_window``. Only the first session of a bucket can continue the
    last session of the previous non-empty bucket of its key, so chaining
    runs over two rows per (key, bucket): each bucket's last session takes
    the start of the chain it belongs to, carried forward with a window over
    the key's buckets. Returns ``session_start``, ``session_end`` (last event
    plus ``gap``), ``events`` and, with ``distinct_of``, ``distinct_values``;
    with ``list_of``, its non-null values in rising order as ``listed``.
    """
    gap_us = duration_micros(gap)
    b_us = duration_micros(bucket)
    t = F.unix_micros(F.col(ts))
    rows = df.withColumn("__b", F.floor(t / F.lit(b_us)))
    aggs = [F.min(ts).alias("__s"), F.max(ts).alias("__l"), F.count(F.lit(1)).alias("__n")]
    if distinct_of:
        aggs.append(F.collect_set(distinct_of).alias("__v"))
    if list_of is not None:
        aggs.append(F.collect_list(list_of).alias("__list"))
    part = rows.groupBy(*keys, "__b", F.session_window(ts, gap)).agg(*aggs).drop("session_window")

    ends = part.groupBy(*keys, "__b").agg(
        F.min("__s").alias("__fs"), F.max_by("__l", "__s").alias("__fl"),
        F.max("__s").alias("__ls"), F.max("__l").alias("__ll"), F.count(F.lit(1)).alias("__k"),
    )
    w = Window.partitionBy(*keys).orderBy("__b")
    prev_last = F.lag("__ll").over(w)
    ends = ends.withColumn(
        "__link", prev_last.isNotNull() & (F.unix_micros("__fs") - F.unix_micros(prev_last) <= F.lit(gap_us))
    )
    known = F.when(F.col("__k") > 1, F.col("__ls")).when(~F.col("__link"), F.col("__fs"))
    ends = ends.withColumn("__anchor", known)
    ends = ends.withColumn("__root_last", F.last("__anchor", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    ends = ends.withColumn(
        "__root_first", F.when(F.col("__link"), F.lag("__root_last").over(w)).otherwise(F.col("__fs"))
    ).select(*keys, "__b", "__fs", "__ls", "__root_first", "__root_last")

    tagged = part.join(ends, [*keys, "__b"], "inner").withColumn(
        "__root",
        F.when(F.col("__s") == F.col("__fs"), F.col("__root_first"))
        .when(F.col("__s") == F.col("__ls"), F.col("__root_last"))
        .otherwise(F.col("__s")),
    )
    final = [F.min("__s").alias("session_start"), (F.max("__l") + F.expr(f"INTERVAL {gap}")).alias("session_end"),
             F.sum("__n").alias("events")]
    if distinct_of:
        final.append(F.size(F.array_distinct(F.flatten(F.collect_list("__v")))).cast("bigint").alias("distinct_values"))
    if list_of is not None:
        final.append(F.sort_array(F.flatten(F.collect_list("__list"))).alias("listed"))
    return tagged.groupBy(*keys, "__root").agg(*final).drop("__root")
