"""Storage policies of a message log, run as jobs over a log table.

Compaction keeps the latest record per key, retention drops old records or
those past a per-partition size budget, and per-subject encryption makes a
subject's records unreadable once its key is deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.operators.joins import broadcast_small
from tidepool.sources.log import LOG_COLUMNS, distinct_records


def compact(log: DataFrame) -> DataFrame:
    """Latest record per (topic, partition, key); a latest null value (a
    tombstone) removes the key. Records without a key are all kept, once.

    ``max_by`` is partial-aggregated per task, so a key with a third of all
    records costs one row per task before the shuffle. Compacting the result
    again returns it unchanged.
    """
    keyed = log.filter(F.col("key").isNotNull())
    latest = keyed.groupBy("topic", "partition", "key").agg(
        F.max_by(F.struct(*[F.col(c) for c in LOG_COLUMNS]), F.col("offset")).alias("r")
    )
    kept = latest.select("r.*").filter(F.col("value").isNotNull())
    unkeyed = distinct_records(log.filter(F.col("key").isNull()))
    return kept.unionByName(unkeyed)


def record_size(key: str = "key", value: str = "value") -> Column:
    return F.coalesce(F.octet_length(key), F.lit(0)) + F.coalesce(F.octet_length(value), F.lit(0))


def retain(log: DataFrame, as_of: str, max_age: str | None, max_bytes: int | None,
           bucket_offsets: int = 1 << 20) -> DataFrame:
    """Records at or after ``as_of - max_age`` (``as_of`` an ISO instant with a
    zone) whose running size in their
    (topic, partition), counted from the newest offset down and including
    themselves, is at most ``max_bytes``.

    The running size is a distributed prefix sum over offset buckets: bucket
    totals give the bytes of all newer buckets, buckets already past the
    budget are dropped without a per-row pass, and only the remaining ones
    are summed row by row, one bucket per window group. Only record ids and
    sizes are shuffled for that. It gives the first offset to keep in each
    partition, one row per stored partition, which is broadcast to the log.
    """
    if max_age is not None:
        young = F.col("timestamp") >= F.lit(as_of).cast("timestamp") - F.expr(f"INTERVAL {max_age}")
    if max_bytes is None:
        return distinct_records((log if max_age is None else log.filter(young)).select(*LOG_COLUMNS))
    part = ["topic", "partition"]
    sized = distinct_records(log.select(*part, "offset", record_size().alias("__size"))).withColumn(
        "__b", F.floor(F.col("offset") / F.lit(bucket_offsets))
    )
    totals = sized.groupBy(*part, "__b").agg(F.sum("__size").alias("__bt"))
    newer = Window.partitionBy(*part).orderBy(F.col("__b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("__newer", F.coalesce(F.sum("__bt").over(newer), F.lit(0)))
    live = totals.filter(F.col("__newer") <= F.lit(max_bytes)).drop("__bt")
    rows = sized.join(live, [*part, "__b"], "inner")
    w = Window.partitionBy(*part, "__b").orderBy(F.col("offset").desc()).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("__run", F.col("__newer") + F.sum("__size").over(w))
    first = rows.filter(F.col("__run") <= F.lit(max_bytes)).groupBy(*part).agg(F.min("offset").alias("__first"))
    kept = log.join(broadcast_small(first), part).filter(F.col("offset") >= F.col("__first"))
    if max_age is not None:
        kept = kept.filter(young)
    return distinct_records(kept.select(*LOG_COLUMNS))


def current_keys(keys: DataFrame, subject: str = "subject") -> DataFrame:
    """Per subject, its key row with the latest ``created`` (ties: larger
    ``key_id``)."""
    return keys.groupBy(subject).agg(
        F.max_by(F.struct("key_id", "secret"), F.struct("created", "key_id")).alias("k")
    ).select(subject, "k.key_id", "k.secret")


def encrypt_by_subject(rows: DataFrame, keys: DataFrame, subject: str, value: str) -> DataFrame:
    """Replace ``value`` by its AES-GCM ciphertext under the subject's
    current key; rows of subjects without a key keep no value at all.

    Returns the rows with ``key_id`` and ``ciphertext`` and without the
    plain value, ready to be stored.
    """
    cur = current_keys(keys).withColumnRenamed("subject", "__subject")
    joined = rows.join(cur, rows[subject] == cur["__subject"], "left")
    enc = F.when(F.col("secret").isNotNull(), F.aes_encrypt(F.encode(F.col(value), "UTF-8"), F.col("secret"), F.lit("GCM")))
    return joined.withColumn("ciphertext", enc).drop(value, "secret", "__subject")


def decrypt_with_keys(stored: DataFrame, keys: DataFrame) -> DataFrame:
    """Read stored ciphertext back with the key table: ``value`` is the plain
    text where the key still exists, else null, and ``readable`` says which."""
    k = keys.select(F.col("key_id").alias("__kid"), F.col("secret"))
    joined = stored.join(k, stored["key_id"] == k["__kid"], "left")
    plain = F.try_aes_decrypt(F.col("ciphertext"), F.col("secret"), F.lit("GCM")).cast("string")
    return joined.withColumn("value", plain).withColumn("readable", F.col("value").isNotNull()).drop(
        "__kid", "secret", "ciphertext"
    )


def dedupe(log: DataFrame) -> DataFrame:
    """One row per record id, all log columns."""
    return distinct_records(log.select(*LOG_COLUMNS)).select(*LOG_COLUMNS)

