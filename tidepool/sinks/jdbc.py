"""Saving stream results to a relational table over JDBC, idempotently.

``replace_table_writer`` makes the table hold exactly the latest batch's
rows (a table that always shows the current state, such as a status board):
a retried batch rewrites the same rows, so it leaves neither duplicates nor
stale rows. ``tagged_append_writer`` keeps history instead, tagging rows
with the batch id so readers can drop a retried batch's second copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def replace_table_writer(url: str, table: str, properties: dict | None = None):
    """A ``foreachBatch`` function that replaces ``table``'s rows with the
    batch (overwrite with truncate keeps the table definition)."""
    props = dict(properties or {})

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").option("truncate", "true").jdbc(url, table, properties=props)

    return write


def tagged_append_writer(url: str, table: str, batch_col: str = "batch_id", properties: dict | None = None):
    """A ``foreachBatch`` function appending the batch tagged with its id."""
    props = dict(properties or {})

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(batch_col, F.lit(batch_id)).write.mode("append").jdbc(url, table, properties=props)

    return write
