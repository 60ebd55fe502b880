"""Writing intermediate tables to the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidepool.streaming.runner import new_run_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the shared checkpoint folder.

    Later steps read the table instead of repeating the work behind it, and a
    lost executor costs only the reads it had under way.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
