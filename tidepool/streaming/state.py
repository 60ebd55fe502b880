"""Custom per-key state for streams: running totals after every event, 
changes of a keyed table, and groups bounded by a count.

Spark's streaming aggregates emit one row per key and batch, not one per
event, and window functions over unbounded frames are not available on
streams. ``running_total_stream`` keeps each key's total in state with
``applyInPandasWithState``: every micro-batch hands a key's new rows to a
pandas function as Arrow batches, which sorts them, adds the stored total to
their cumulative sum and stores the new total. Work per call is bounded by
the key's rows in one micro-batch, which ``maxOffsetsPerTrigger`` or
``maxFilesPerTrigger`` bound.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import DoubleType, LongType, StructField, StructType


def running_total_stream(df: DataFrame, key: str, order: list[str], value: str, name: str = "total") -> DataFrame:
    """Each row with the running sum of ``value`` of its key after it.

    Rows of one micro-batch are summed in ``order``; rows of a later batch
    continue from the stored total, so events are assumed to arrive in order
    across batches (the last write is the running state, as in a keyed
    table's changelog).
    """
    out_schema = StructType(df.schema.fields + [StructField(name, DoubleType())])
    state_schema = StructType([StructField("total", DoubleType())])
    columns = [f.name for f in df.schema.fields]

    def add_totals(_key, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        total = state.get[0] if state.exists else 0.0
        batch = pd.concat(list(frames), ignore_index=True).sort_values(order, kind="stable")
        sums = batch[value].fillna(0.0).astype("float64").cumsum() + total
        batch = batch[columns].assign(**{name: sums.to_numpy()})
        state.update((float(sums.iloc[-1]) if len(sums) else total,))
        yield batch

    return df.groupBy(key).applyInPandasWithState(
        add_totals, out_schema, state_schema, "append", GroupStateTimeout.NoTimeout
    )


def table_changes(writes: DataFrame, key: str, order: list[str], row: str) -> DataFrame:
    """``key, row`` each time the table described by a stream of keyed writes changes.

    The write that is last by ``order`` (whole numbers) sets the key's row,
    and a null row removes it. State keeps that write for each key, so writes
    that repeat the row, arrive late or are replayed emit nothing, and nor
    does removing a key that had no row. A batch emits at most one change per key.
    """
    state_schema = ", ".join([*(f"o{i} long" for i in range(len(order))), "row string"])

    def last_change(name, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        old = state.get if state.exists else None
        last = tuple(old) if old else None
        for frame in frames:
            top = frame.sort_values(order) if len(frame) > 1 else frame  # most keys have one write in a batch
            *place, value = (top[c].iat[-1] for c in (*order, row))
            write = (*map(int, place), None if pd.isna(value) else value)
            if last is None or write[:-1] > last[:-1]:
                last = write
        state.update(last)
        if last[-1] != (old[-1] if old else None):
            yield pd.DataFrame({key: [name[0]], row: [last[-1]]})

    narrow = writes.select(key, *order, row)
    out = StructType([narrow.schema[key], narrow.schema[row]])
    return narrow.groupBy(key).applyInPandasWithState(last_change, out, state_schema, "append", GroupStateTimeout.NoTimeout)


GROUP = ["span", "chunk", "records", "first_offset", "last_offset"]


def counted_groups(rows: DataFrame, keys: list[str], span: str, offset: str, most: int) -> DataFrame:
    """Deal the rows of each key and ``span`` (a whole number) into groups of
    ``most``, in the order in which they arrive.

    Returns ``keys, span, chunk, records, first_offset, last_offset`` for every
    group that a micro-batch begins or goes on with; a later row for the same
    group replaces the earlier one. State holds the last group of each span,
    so a group goes on over any number of batches. Choose keys with a bounded
    number of spans, but not so few that most calls see only a handful of rows.
    """
    def deal(name, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        new = pd.concat(list(frames)).sort_values([span, offset])
        last = pd.DataFrame(dict(zip(GROUP, state.get if state.exists else ([],) * 5, strict=True)), dtype="int64")
        seen = (last["chunk"] * most + last["records"]).set_axis(last["span"])
        place = new.groupby(span).cumcount() + new[span].map(seen).fillna(0).astype("int64")
        dealt = new.assign(chunk=place // most).groupby([span, "chunk"])[offset].agg(["size", "min", "max"]).reset_index().set_axis(GROUP, axis=1)
        again = last["span"].isin(dealt["span"])
        parts = pd.concat([last[again & (last["records"] < most)], dealt])
        groups = parts.groupby(["span", "chunk"], as_index=False).agg({"records": "sum", "first_offset": "min", "last_offset": "max"})
        state.update(tuple(pd.concat([last[~again], groups.groupby("span").tail(1)])[c].tolist() for c in GROUP))
        yield groups.rename(columns={"span": span}).assign(**dict(zip(keys, name, strict=True)))

    narrow = rows.select(*keys, span, offset)
    out = StructType([narrow.schema[k] for k in keys] + [StructField(c, LongType()) for c in (span, *GROUP[1:])])
    return narrow.groupBy(*keys).applyInPandasWithState(
        deal, out, ", ".join(f"{c} array<long>" for c in GROUP), "append", GroupStateTimeout.NoTimeout)
