"""Relational tables read incrementally by a rising id.

A run reads only rows whose id is above the stored high-water mark, so the
database filters them (the predicate is pushed into the JDBC query), and the
read is split into id ranges across tasks. Rows updated or deleted after
they were emitted are not seen, as with any incrementing-id capture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def read_jdbc_above(spark: SparkSession, url: str, table: str, id_col: str, last_id: int | None,
                    upper_id: int, partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """Rows of ``table`` with ``id_col`` above ``last_id``, read in
    ``partitions`` id ranges up to ``upper_id``."""
    low = (last_id or 0) + 1
    df = spark.read.jdbc(url, table, column=id_col, lowerBound=low, upperBound=max(upper_id, low + 1),
                         numPartitions=partitions, properties=properties or {})
    return df if last_id is None else df.filter(F.col(id_col) > F.lit(last_id))


def read_mark(spark: SparkSession, path: str) -> int | None:
    """The stored high-water mark, or None before the first run."""
    try:
        row = spark.read.parquet(path).agg(F.max("mark")).first()
    except AnalysisException:
        return None
    return None if row is None else row[0]


def save_mark(spark: SparkSession, path: str, emitted: DataFrame, id_col: str) -> int | None:
    """Record the largest emitted id as the new mark; a run that emitted
    nothing keeps the old one. Call it only after the emit succeeded.
    Marks are appended, never rewritten, and the mark is their maximum, so
    a failed run cannot lose the previous one."""
    top = emitted.agg(F.max(id_col).alias("mark"))
    if top.first()["mark"] is None:
        return read_mark(spark, path)
    top.write.mode("append").parquet(path)
    return read_mark(spark, path)


def rows_above(rows: DataFrame, id_col: str, mark: int | None) -> DataFrame:
    return rows if mark is None else rows.filter(F.col(id_col) > F.lit(mark))
