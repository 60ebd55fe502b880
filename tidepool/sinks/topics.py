"""Publishing rows as keyed topic records.

``keyed_json`` and ``keyed_text`` shape a DataFrame into ``key, value`` text
columns. ``as_log_records`` turns those into log records; written under a
folder partitioned by ``topic`` they form an offline topic that
``tidepool.sources.log`` reads back, and with the Kafka connector the same
columns go to a broker (``write_kafka_stream``), whose sink reads the
``topic`` column of each row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tidepool.sources.log import LOG_COLUMNS, LOG_SCHEMA
from tidepool.streaming.runner import start_foreach_batch
from tidepool.streaming.tables import table_exists, write_batch

# Bits of an offset that number a batch's rows within one task; those above hold the batch.
ROW_BITS = 33


def keyed_json(df: DataFrame, key: str | Column | None, columns: list[str] | None = None) -> DataFrame:
    """Rows to ``key`` text and a JSON ``value`` of the given columns.

    ``to_json`` leaves out null members, as a compact producer would.
    """
    cols = columns or df.columns
    key_col = F.lit(None).cast("string") if key is None else (F.col(key) if isinstance(key, str) else key)
    return df.select(key_col.cast("string").alias("key"), F.to_json(F.struct(*[F.col(c) for c in cols])).alias("value"))


def keyed_text(df: DataFrame, key: str, value: str) -> DataFrame:
    return df.select(F.col(key).cast("string").alias("key"), F.col(value).cast("string").alias("value"))


def as_log_records(df: DataFrame, topic: str | Column, batch_id: int = 0) -> DataFrame:
    """``key, value`` text rows to log records of ``topic``, without a shuffle.

    Each task's rows form a partition and are numbered in it behind those of
    earlier batches, so (topic, partition, offset) names a record and later
    batches have higher offsets in every partition. Rows of one batch have no
    order between tasks: a keyed table is published with one row per key and
    batch.
    """
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    return df.select(
        F.encode("key", "UTF-8").alias("key"), F.encode("value", "UTF-8").alias("value"),
        (F.lit(topic) if isinstance(topic, str) else topic).alias("topic"), F.spark_partition_id().alias("partition"),
        (row + F.lit(batch_id << ROW_BITS)).alias("offset"), F.current_timestamp().alias("timestamp"))


def publish(df: DataFrame, path: str, topic: str | Column, checkpoint: str | None = None, mode: str = "append"):
    """Append keyed records to the offline topic folder ``path``.

    A streaming ``df`` needs ``checkpoint`` and returns the started query; a
    batch ``df`` is written at once, behind what the folder holds, and returns
    None. Each batch has its own folder, so writing it again adds no copies.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(as_log_records(batch, topic, batch_id=batch_id), batch_id, path, within=["topic"])

    if df.isStreaming:
        return start_foreach_batch(df, write, checkpoint, mode=mode)
    last = df.sparkSession.read.parquet(path).agg(F.max("batch_id")).first()[0] if table_exists(df.sparkSession, path) else None
    write(df, 0 if last is None else last + 1)
    return None


def read_topic_folder(spark: SparkSession, path: str, topic: str | None = None) -> DataFrame:
    """Log records of an offline topic folder; none if nothing was published."""
    try:
        df = spark.read.schema(LOG_SCHEMA).parquet(path).select(*LOG_COLUMNS)
    except AnalysisException:
        return spark.createDataFrame([], LOG_SCHEMA)
    return df if topic is None else df.filter(F.col("topic") == topic)


def read_published(spark: SparkSession, path: str, topic: str | None = None) -> DataFrame:
    """An offline topic folder as ``key, value`` text (and topic)."""
    return read_topic_folder(spark, path, topic).select(
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"), "topic"
    )


def read_latest(spark: SparkSession, path: str, topic: str) -> DataFrame:
    """The table that a keyed topic describes: each key's last ``value``;
    a null value deletes its key."""
    last = read_topic_folder(spark, path, topic).groupBy("key").agg(F.max_by(F.struct("value"), F.struct("offset", "partition")).alias("r"))
    return last.select(F.col("key").cast("string").alias("key"), F.col("r.value").cast("string").alias("value")).filter("value is not null")


def write_kafka_stream(df: DataFrame, servers: str, topic: str | None, checkpoint: str):
    """Publish ``key, value`` rows to Kafka; with ``topic`` None each row's
    ``topic`` column routes it."""
    writer = (
        df.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("checkpointLocation", checkpoint)
    )
    if topic is not None:
        writer = writer.option("topic", topic)
    return writer.start()


def store_log(log: DataFrame, path: str, offsets_per_file: int = 1 << 20) -> None:
    """Write log records as a table partitioned by topic, so a job's topic
    filter prunes whole folders instead of reading every record. Rows are
    grouped by topic, partition and offset range (so one busy partition is
    written by many tasks) and sorted by offset within each file, which lets
    offset predicates skip row groups."""
    rng = F.floor(F.col("offset") / F.lit(offsets_per_file))
    (
        log.repartition("topic", "partition", rng)
        .sortWithinPartitions("topic", "partition", "offset")
        .write.partitionBy("topic")
        .parquet(path)
    )
