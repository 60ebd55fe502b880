"""From raw documents to packed training sequences.

STAGES names the steps in order. Each takes the session, the documents that
the step before it kept, and the folder with the other tables, and returns a
table with the columns of ``documents``; the last returns the packed pieces.
Every step's result is written to the cluster's shared folder and read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.decontamination import without_benchmark_items
from tidepool.llm.near_duplicates import near_duplicates
from tidepool.llm.packing import pack_documents
from tidepool.llm.private_data import redact_private_data
from tidepool.llm.quality import score_quality, train_quality
from tidepool.llm.storage import written
from tidepool.llm.tokens import vocabulary
from tidepool.tables import load


def good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    model = train_quality(docs, load(spark, tables, "labels"))
    return score_quality(docs, model, "_score").where("_score >= 0.3").select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies: five-word shingles that
    overlap by 80 % or more. Documents without an id stay."""
    copies = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no benchmark question."""
    return without_benchmark_items(docs, load(spark, tables, "benchmark"))


def redacted(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with personal data and secrets replaced in their texts."""
    out = redact_private_data(docs)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents' tokens in training sequences of 2048."""
    return pack_documents(docs, vocabulary("word_bpe_49k.json"))


STAGES = [
    ("quality", good_quality),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("personal data", redacted),
    ("packing", packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents in ``tables``."""
    docs = load(spark, tables, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables), name.replace(" ", "_"))
    return docs
