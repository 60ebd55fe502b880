"""Choosing labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept aside for testing: a fifth of all, by a
    checksum of the id, so that every run and every model agrees."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_texts(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``text, label`` of at most ``most`` labelled documents that are not
    held out, chosen by a hash of their ids. Labels other than 0 and 1 are
    ignored; an id with both labels keeps each."""
    chosen = labels.where(~held_out(F.col("doc_id")) & F.col(label).isin(0, 1)).select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("label")).distinct()
    # The sample has a bounded number of (id, label) rows, so it may be broadcast.
    chosen = F.broadcast(chosen.orderBy(F.xxhash64("_id"), "label").limit(most))
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).join(chosen, F.col("doc_id") == F.col("_id")).select("text", "label")
