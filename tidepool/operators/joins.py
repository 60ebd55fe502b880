"""Equality joins of streams and tables.

All joins here are equi-joins, so Spark plans them as hash or sort-merge
joins on the key; with adaptive execution on, a side that turns out small at
run time is broadcast and, in batch joins, a skewed key's partitions are
split; ``join_streams`` splits keys on streams. Nothing is broadcast on a guess: ``broadcast_small`` is only for inputs whose size is
bounded independently of the data (a station list, one row per topic
partition).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.operators.windows import duration_micros


def join_streams(large: DataFrame, small: DataFrame, large_key: str, small_key: str, salts: int = 8) -> DataFrame:
    """Inner many-to-many join on equal keys, unbounded in time.

    On streams both sides stay in state, and Spark can't split a busy key at
    run time as it does for tables. So each row of the larger side goes to one
    of ``salts`` parts of its key, by a hash of the whole row, and rows of the
    other side are repeated for every part. Each pair still meets once.
    """
    if not (large.isStreaming or small.isStreaming):
        return large.join(small, large[large_key] == small[small_key])
    parted = large.withColumn("__part", F.pmod(F.xxhash64(*large.columns), F.lit(salts)).cast("int"))
    repeated = small.withColumn("__each", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return parted.join(repeated, (parted[large_key] == repeated[small_key]) & (F.col("__part") == F.col("__each"))).drop("__part", "__each")


def join_within(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                left_ts: str, right_ts: str, lower: str, upper: str, how: str = "inner",
                watermark: str | None = None) -> DataFrame:
    """Join on key equality when ``right_ts`` lies in
    ``[left_ts + lower, left_ts + upper]`` (interval literals such as
    ``'-1 hour'``, ``'2 days'``; both ends inclusive).

    With ``watermark`` set on streams, Spark derives from the bound how long
    each side must be kept and frees older state; outer rows without a
    partner are emitted once the watermark passes the bound.

    Both sides are also cut into slices as long as the bound: a left row lies
    in its own slice and a right row in the one or two slices that it can
    reach. Each pair meets once, and only rows of near times are compared,
    however many a key has.
    """
    if watermark and left.isStreaming:
        left = left.withWatermark(left_ts, watermark)
    if watermark and right.isStreaming:
        right = right.withWatermark(right_ts, watermark)
    length = max(1, duration_micros(upper) - duration_micros(lower))
    slice_of = lambda ts: F.floor(F.unix_micros(ts) / F.lit(length))
    left = left.withColumn("__slice", slice_of(F.col(left_ts)))
    reach = F.sequence(slice_of(F.col(right_ts) - F.expr(f"INTERVAL {upper}")), slice_of(F.col(right_ts) - F.expr(f"INTERVAL {lower}")))
    right = right.withColumn("__reached", F.explode(reach))
    cond = (
        (left[left_key] == right[right_key])
        & (left["__slice"] == right["__reached"])
        & (right[right_ts] >= left[left_ts] + F.expr(f"INTERVAL {lower}"))
        & (right[right_ts] <= left[left_ts] + F.expr(f"INTERVAL {upper}"))
    )
    return left.join(right, cond, how).drop("__slice", "__reached")


def enrich(stream: DataFrame, table: DataFrame, key: str | list[str], how: str = "inner") -> DataFrame:
    """Stream-to-table join (inner or left)."""
    return stream.join(table, key, how)


def keep_known(events: DataFrame, dim: DataFrame, key: str | list[str]) -> DataFrame:
    """Events whose key occurs in ``dim``; each event once however many
    ``dim`` rows match (a left semi join)."""
    return events.join(dim, key, "left_semi")


def find_unmatched(left: DataFrame, right: DataFrame, key: str | list[str]) -> DataFrame:
    """Left rows without a partner (a left anti join; a null key never has
    one, so it is kept)."""
    if isinstance(key, str):
        cond = left[key].eqNullSafe(right[key]) & left[key].isNotNull()
        return left.join(right, cond, "left_anti")
    return left.join(right, key, "left_anti")


def broadcast_small(df: DataFrame) -> DataFrame:
    """Broadcast an input whose size is bounded independently of the data:
    a fixed table (stations, an hourly curve) or one row per configured
    topic partition or consumer group."""
    return F.broadcast(df)


def version_intervals(versions: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Turn versioned rows into validity intervals.

    Each version of ``key`` is valid from its ``order[0]`` time up to the next
    version's; ``valid_to`` is null for the latest. Versions with an equal
    time get an empty interval except the last of them, so the greatest
    version by ``order`` wins. The window runs per key over its versions only,
    which stay few even when the events of that key are many.
    """
    w = Window.partitionBy(key).orderBy(*[F.col(c) for c in order])
    return versions.withColumn("valid_from", F.col(order[0])).withColumn(
        "valid_to", F.lead(F.col(order[0])).over(w)
    )


def as_of_join(events: DataFrame, versions: DataFrame, key: str, event_ts: str, how: str = "inner") -> DataFrame:
    """Each event with the version of its key current at the event's time.

    ``versions`` carries ``valid_from``/``valid_to`` from
    ``version_intervals``. It is an equi-join on the key plus a range
    condition, so a hot key is handled by adaptive skew splitting of the
    event side rather than by sorting all its events in one task.
    """
    v = versions.withColumnRenamed(key, "__vkey")
    cond = (
        (events[key] == v["__vkey"])
        & (v["valid_from"] <= events[event_ts])
        & (v["valid_to"].isNull() | (events[event_ts] < v["valid_to"]))
    )
    return events.join(v, cond, how).drop("__vkey", "valid_from", "valid_to")


def join_tables(left: DataFrame, right: DataFrame, key: str | list[str], how: str = "inner") -> DataFrame:
    """Inner, left or full outer join of two keyed tables (snapshots of
    latest-value tables), on the key."""
    return left.join(right, key, {"full": "full_outer"}.get(how, how))


def enrich_left(stream: DataFrame, table: DataFrame, key: str | list[str]) -> DataFrame:
    """Stream-to-table join keeping events without a table row."""
    return stream.join(table, key, "left")
