"""Text files: letter counts over lines, and streams of new files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.aggregates import count_matching_lines, count_occurrences
from tidepool.tables import load

LETTERS = ["a", "b"]


def letter_line_counts(lines: DataFrame, letters: list[str] = LETTERS) -> DataFrame:
    """Per letter, the lines that contain it (case-sensitive), in one pass."""
    out = count_matching_lines(lines, "value", letters)
    return out.select(F.col("needle").alias("letter"), "lines")


def letter_occurrences(lines: DataFrame, letters: list[str] = LETTERS) -> DataFrame:
    """Per letter, every occurrence across all lines (case-sensitive), in one
    pass."""
    out = count_occurrences(lines, "value", letters)
    return out.select(F.col("needle").alias("letter"), F.col("occurrences").cast("bigint").alias("occurrences"))


def stream_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """A stream of ``file, line_no, value`` rows from text files arriving in
    ``folder`` (one sub-folder ``file=<name>`` per file).

    Each file is read whole, once, so line numbers come from its own lines;
    the source's checkpoint remembers which files were seen. Lines keep
    padding and carriage returns; the newline that ends the file does not
    make an extra line.
    """
    files = spark.readStream.text(folder, wholetext=True)
    pieces = F.split(F.col("value"), "\n", -1)
    trimmed = F.when(F.element_at(pieces, -1) == "", F.slice(pieces, 1, F.size(pieces) - 1)).otherwise(pieces)
    return files.select("file", F.posexplode(trimmed).alias("pos", "line")).select(
        "file", (F.col("pos") + 1).cast("int").alias("line_no"), F.col("line").alias("value")
    )


def write_text_files(lines: DataFrame, folder: str) -> None:
    """Write ``file, line_no, value`` rows as text files, one per file name,
    lines in order."""
    ordered = lines.repartition("file").sortWithinPartitions("file", "line_no")
    ordered.select("file", "value").write.mode("append").partitionBy("file").text(folder)


def letter_line_counts_job(spark: SparkSession, tables: str) -> DataFrame:
    return letter_line_counts(load(spark, tables, "text_lines"))


def letter_occurrences_job(spark: SparkSession, tables: str) -> DataFrame:
    return letter_occurrences(load(spark, tables, "text_lines"))


LETTER_LINE_COUNTS_SQL = """
SELECT 'a' AS letter, count(*) FILTER (WHERE contains(value, 'a')) AS lines FROM text_lines
UNION ALL SELECT 'b', count(*) FILTER (WHERE contains(value, 'b')) FROM text_lines
"""

LETTER_OCCURRENCES_SQL = """
SELECT 'a' AS letter, CAST(coalesce(sum(length(value) - length(replace(value, 'a', ''))), 0) AS BIGINT) AS occurrences FROM text_lines
UNION ALL SELECT 'b', CAST(coalesce(sum(length(value) - length(replace(value, 'b', ''))), 0) AS BIGINT) FROM text_lines
"""
