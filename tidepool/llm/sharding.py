"""Shards that hardly change when their number does.

Rendezvous hashing gives every pair of record key and shard its own random
draw, scaled by the shard's weight, and the record goes to the highest. A new
shard therefore only takes records into itself, and a removed one gives its
records to the others in proportion to their weights. Key and weights decide
alone, so any job finds a record's shard without a lookup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.storage import written
from tidepool.tables import load

ROWS_PER_RUN = 100_000


def draw(key: Column, shard: int, weight: float) -> Column:
    """The draw of one shard for a key: an exponential variable of rate
    ``weight``, negated, so that the chance of the highest is in proportion."""
    even = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11).cast("double") + F.lit(0.5)) / F.lit(float(1 << 53))
    return F.log(even) / F.lit(float(weight))


def shard_of(key: Column, weights: list[float]) -> Column:
    """The shard of ``key`` among ``len(weights)`` shards, from 0."""
    draws = F.array(*(F.struct(draw(key, i, w).alias("draw"), F.lit(i).alias("shard")) for i, w in enumerate(weights)))
    return F.array_max(draws)["shard"]


def assign_shards(docs: DataFrame, weights: list[float]) -> DataFrame:
    """Add ``shard`` and ``slot`` (from 0 without gaps in each shard) to all
    rows of ``docs``; columns of these names are replaced.

    Rows with equal or null ``doc_id`` share a shard and get slots of their
    own. No task sorts a whole shard: slots are numbered in runs of bounded
    size, each of which starts where the runs before it end.
    """
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    runs = max(1, -(-docs.count() // (ROWS_PER_RUN * len(weights))))
    run = F.pmod(F.xxhash64(key, F.lit("run")), F.lit(runs)).cast("long")
    placed = docs.select(*kept, shard_of(key, weights).alias("shard"), run.alias("_run"))
    sizes = written(placed.groupBy("shard", "_run").count(), "shard_sizes")
    before = sizes.select("shard", "_run", (F.sum("count").over(Window.partitionBy("shard").orderBy("_run")) - F.col("count")).alias("_before"))
    numbered = placed.withColumn("_place", F.row_number().over(Window.partitionBy("shard", "_run").orderBy("doc_id")))
    return numbered.join(before, ["shard", "_run"]).select(*kept, "shard", (F.col("_before") + F.col("_place") - 1).alias("slot"))


def write_shards(docs: DataFrame, weights: list[float], path: str) -> None:
    """Write all documents under ``path``, one folder per shard."""
    assign_shards(docs, weights).write.partitionBy("shard").parquet(path)


def sharding_job(spark: SparkSession, tables: str, shards: int = 40) -> DataFrame:
    """Shard, size and checksum of every document, and its shard if there were
    one shard more."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16
    docs = load(spark, tables, "documents").select("doc_id", size.alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    grown = shard_of(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), [1.0] * (shards + 1))
    return assign_shards(docs, [1.0] * shards).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", grown.alias("grown_shard"))
