"""Locating the input tables of a job.

Jobs take the folder that holds their tables; each table is one parquet file
or folder named ``<table>.parquet`` inside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.sources.log import read_log


def table_path(tables: str, name: str) -> str:
    return f"{tables.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables, name))


def load_log(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return read_log(spark, table_path(tables, name))
