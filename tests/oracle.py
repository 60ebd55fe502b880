"""Comparing a job's rows with its expected answer in DuckDB SQL."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ["broker_log", "change_log", "transit_log", "stops", "ridership_seed", "ridership_curve",
          "purchase_rows", "text_lines", "offset_commits", "subject_keys"]


def norm(v):
    """Make Spark and DuckDB values comparable: round floats, drop time
    zones, turn maps, rows and lists into tuples."""
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if hasattr(v, "quantize"):
        return round(float(v), 6)
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def duck_rows(tables_dir: str, sql: str) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return Counter(tuple(norm(x) for x in r) for r in con.execute(sql).fetchall())
