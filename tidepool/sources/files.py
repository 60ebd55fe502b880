"""Text, CSV and arriving-file sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_text(spark: SparkSession, path: str, cache: bool = True) -> DataFrame:
    """Lines of text files as a ``value`` column, cached when several
    counts will read them."""
    df = spark.read.text(path)
    return df.cache() if cache else df


#: Stands for a missing field while a file is parsed. It is no character, so no text holds it.
_MISSING = "\uffff"


def read_csv(spark: SparkSession, path: str, schema: StructType | str, trim: bool = False) -> DataFrame:
    """CSV files with a header line under a declared schema.

    A field without anything is null and a pair of quotes is empty text;
    quotes inside a quoted field are doubled, and such a field may hold line
    breaks. The header must name the schema's columns, and a field that
    doesn't fit its type is an error. With ``trim``, spaces around fields
    don't count, so that ``1, 2`` reads as numbers. A file is read by one
    task, since a line break doesn't tell where a row ends.
    """
    return (
        spark.read.option("header", "true")
        .option("enforceSchema", "false")
        .option("mode", "FAILFAST")
        .option("multiLine", "true")
        .option("escape", '"')
        .option("nullValue", _MISSING)
        .option("ignoreLeadingWhiteSpace", trim)
        .option("ignoreTrailingWhiteSpace", trim)
        .schema(schema)
        .csv(path)
    )


def stream_files(spark: SparkSession, folder: str, whole: bool = False, files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the text files arriving in ``folder``: one row per line,
    or one row per file with ``whole``. Each file is read once; appends to a
    file already seen are not picked up."""
    reader = spark.readStream
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.text(folder, wholetext=whole)
