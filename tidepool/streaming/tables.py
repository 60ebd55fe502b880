"""Streaming into tables that can be queried, with idempotent batches.

``foreachBatch`` hands each micro-batch to ordinary batch writers. Every
batch is written under its own ``batch_id=<n>`` folder with dynamic partition
overwrite, so a batch replayed after a failure replaces its earlier attempt
instead of adding copies. Update-mode aggregates become a changelog: readers
rebuild the current table by keeping each key's row from the latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tidepool.streaming.runner import run_available, start_foreach_batch, start_to_files


def write_batch(batch: DataFrame, batch_id: int, path: str, fmt: str = "parquet", within: list[str] | None = None) -> None:
    """Write one micro-batch to ``path/batch_id=<n>`` (below folders of the
    ``within`` columns), replacing any earlier attempt of the same batch."""
    (
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .format(fmt)
        .partitionBy(*(within or []), "batch_id")
        .save(path)
    )


def changelog_writer(path: str):
    """A ``foreachBatch`` function writing each batch's changed rows."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, path)

    return write


def rebuild_table(spark: SparkSession, path: str, key: str | list[str], deleted: str | None = None) -> DataFrame:
    """Current table from a changelog folder: each key's row of its latest
    batch; rows flagged in the ``deleted`` column are removals."""
    keys = [key] if isinstance(key, str) else key
    log = spark.read.parquet(path)
    cols = [c for c in log.columns if c != "batch_id" and c not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("batch_id")).alias("r"))
    out = latest.select(*keys, "r.*")
    if deleted:
        out = out.filter(~F.col(deleted)).drop(deleted)
    return out


def fan_out_writer(writers):
    """A ``foreachBatch`` function giving one persisted batch to several
    idempotent writers, so every sink sees the same rows from one read."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for w in writers:
                w(batch, batch_id)
        finally:
            batch.unpersist()

    return write


def console_and_table_writer(path: str, rows: int = 20, truncate: bool = False):
    """Print a preview of each batch (a console sink) and keep the batch in a
    table."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            print(f"-------- batch {batch_id} --------")
            batch.show(rows, truncate=truncate)
            write_batch(batch, batch_id, path)
        finally:
            batch.unpersist()

    return write


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path)
    except AnalysisException:
        return False
    return True


def materialize(spark: SparkSession, stream: DataFrame, path: str, key: str | list[str] | None = None) -> DataFrame:
    """Create a persistent table from ``stream`` unless it already exists,
    then read it. Without ``key`` rows are appended (a table of events);
    with ``key`` the stream is an update-mode aggregate kept as a changelog
    and read back as its current rows. A finished table is left alone and no
    second writer is started; one whose first run broke off is completed from
    that run's checkpoint."""
    built = table_exists(spark, f"{path}/built")
    if key is None:
        if not built:
            run_available(start_to_files(stream, f"{path}/table", f"{path}/checkpoint"))
            spark.range(1).write.mode("overwrite").parquet(f"{path}/built")
        return spark.read.schema(stream.schema).parquet(f"{path}/table")
    if not built:
        run_available(start_foreach_batch(stream, changelog_writer(f"{path}/changelog"), f"{path}/checkpoint", mode="update"))
        spark.range(1).write.mode("overwrite").parquet(f"{path}/built")
    return rebuild_table(spark, f"{path}/changelog", key)
