"""Shared steps of the ready-made jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidepool.sinks.topics import publish, read_published
from tidepool.streaming.runner import job_dir, run_available, start_to_files


def stream_to_table(spark: SparkSession, job: str, stream: DataFrame, mode: str = "append") -> DataFrame:
    """Drain ``stream`` into the job's file table and read the table back."""
    run = job_dir(spark, job)
    run_available(start_to_files(stream, f"{run}/table", f"{run}/checkpoint", mode=mode))
    return spark.read.schema(stream.schema).parquet(f"{run}/table")


def stream_to_topic(spark: SparkSession, job: str, keyed: DataFrame, topic: str) -> str:
    """Drain keyed ``key, value`` rows into the job's offline topic folder."""
    run = job_dir(spark, job)
    run_available(publish(keyed, f"{run}/topics", topic, f"{run}/checkpoint"))
    return f"{run}/topics"


def read_json_topic(spark: SparkSession, path: str, topic: str, schema: StructType | str) -> DataFrame:
    """Read a published topic back and decode its JSON values."""
    df = read_published(spark, path, topic)
    return df.select(F.from_json("value", schema).alias("r")).select("r.*")
