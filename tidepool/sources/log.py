"""Message-log source.

A log table holds broker records with the columns of Spark's Kafka source:
``key binary, value binary, topic string, partition int, offset bigint,
timestamp timestamp``. ``(topic, partition, offset)`` names a record; a stored
log may hold replayed copies of one record, which every job counts once.

The same functions serve batch tables and streams: ``read_log`` and
``stream_log`` return DataFrames with one schema, and the filters and the
de-duplication below are plain DataFrame operators that Catalyst pushes into
the scan (topic equality becomes a parquet ``PushedFilter``).
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

LOG_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
    ]
)
LOG_COLUMNS = [f.name for f in LOG_SCHEMA.fields]
RECORD_ID = ["topic", "partition", "offset"]


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a log table stored as parquet (a file or a folder)."""
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def stream_log(spark: SparkSession, path: str, files_per_trigger: int | None = None, bytes_per_trigger: int | None = None) -> DataFrame:
    """Stream a parquet log from its oldest record.

    The file source picks up each new file once and records what it has read
    in the query's checkpoint, so a restarted query continues where it
    stopped. A path naming one file streams its folder filtered to that name.
    On a cluster with a broker, ``stream_kafka`` is the equivalent.
    ``files_per_trigger`` or ``bytes_per_trigger`` (of the files, at least one
    of which is read) bound a micro-batch.
    """
    reader = spark.readStream.schema(LOG_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", bytes_per_trigger)
    if _is_single_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_single_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names one file rather than a folder, on any file
    system Spark can list."""
    files = spark.read.schema(LOG_SCHEMA).parquet(path).inputFiles()
    name = path.rstrip("/").rsplit("/", 1)[-1]
    return len(files) == 1 and files[0].rstrip("/").endswith("/" + name)


def stream_kafka(spark: SparkSession, servers: str, topics: str | None = None,
                 pattern: str | None = None, starting: str = "earliest") -> DataFrame:
    """Stream topics from a Kafka cluster (needs the Kafka connector jar).

    ``topics`` is a comma-separated list, ``pattern`` a subscription regex.
    ``starting`` is ``earliest``, ``latest`` or a JSON offset map.
    ``failOnDataLoss`` belongs to the reader, so it is set here.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("startingOffsets", starting)
        .option("failOnDataLoss", "true")
    )
    reader = reader.option("subscribePattern", pattern) if pattern else reader.option("subscribe", topics)
    return reader.load().select(*LOG_COLUMNS)


def of_topic(log: DataFrame, topic: str) -> DataFrame:
    """Records of one topic; the equality reaches the parquet scan."""
    return log.filter(F.col("topic") == F.lit(topic))


def of_topics(log: DataFrame, topics: list[str]) -> DataFrame:
    return log.filter(F.col("topic").isin(topics))


def end_positions(log: DataFrame, since: str | None = None) -> DataFrame:
    """Per stored (topic, partition), the offset ``start`` at which a consumer
    begins that wants only new records: one past the last.

    With ``since`` (an ISO instant with a zone) the consumer is taken to have
    started then: it begins at the first offset stored since.
    """
    end = F.max("offset") + 1
    if since is not None:
        end = F.coalesce(F.min(F.when(F.col("timestamp") >= F.lit(since).cast("timestamp"), F.col("offset"))), end)
    return log.groupBy("topic", "partition").agg(end.alias("start"))


def matching_topics(log: DataFrame, pattern: str) -> DataFrame:
    """Records whose whole topic name matches a regular expression. The
    literal text it begins with is also compared on its own, since a scan can
    skip row groups by it but not by an expression."""
    anchored = pattern if pattern.startswith("^") else "^" + pattern
    anchored = anchored if anchored.endswith("$") else anchored + "$"
    literal = re.match(r"\^((?:[\w-]|\\[.-])*)(?![*?+{|])", anchored)
    prefix = "" if "|" in anchored or not literal else literal[1].replace("\\", "")
    return log.filter(F.col("topic").startswith(prefix) & F.col("topic").rlike(anchored))


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    Copies of a record are identical, and every column a job derives from a
    record is a deterministic function of it, so de-duplicating whole rows
    equals de-duplicating by record id. Whole-row ``distinct`` runs as a hash
    aggregate with map-side partial aggregation (copies mostly vanish before
    the exchange), where ``dropDuplicates`` on the id would keep the other
    columns in a slower sort-based ``first`` aggregate. Apply it after
    narrowing the columns, so only the decoded fields are shuffled; the key
    is the record id, so no payload value can make one task hot. Streams
    keep seen ids in state, so they de-duplicate by the id alone (the
    narrowest state key), as do rows with columns that cannot be grouped.
    """
    groupable = all(not isinstance(f.dataType, (VariantType, MapType)) for f in df.schema.fields)
    return df.distinct() if groupable and not df.isStreaming else df.dropDuplicates(RECORD_ID)


def filter_materialized(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on columns that earlier projections computed, evaluating them
    once.

    Catalyst pushes an ordinary filter below the projections it reads from
    and substitutes each referenced column by its whole expression, so a
    filter on a decoded payload would decode it again for every condition
    (and grow the generated code past what the JIT compiles). Passing the
    rows through a one-element ``inline`` generator keeps the projection
    below it, computed once per row; later filters stop at the generator.
    """
    packed = F.array(F.struct(*[F.col(c) for c in df.columns], condition.alias("__keep")))
    return df.select(F.inline(F.filter(packed, lambda r: r["__keep"]))).drop("__keep")
