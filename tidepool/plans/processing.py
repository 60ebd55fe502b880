"""Stream processing patterns: fan-out to several sinks, bounded batches,
chains of record processors and user functions callable from SQL.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from tidepool.functions import json as J
from tidepool.operators.records import apply_processors, json_records, sql_over_view
from tidepool.plans._run import stream_to_table
from tidepool.plans.risk import RISK_JOIN_SCHEMA, risk_by_birth_year
from tidepool.sinks.topics import as_log_records, keyed_json
from tidepool.sources.log import RECORD_ID, distinct_records, stream_log
from tidepool.streaming.runner import job_dir, new_run_dir, run_available, start_foreach_batch, state_on_disk
from tidepool.streaming.state import counted_groups
from tidepool.streaming.tables import changelog_writer, fan_out_writer, rebuild_table, write_batch
from tidepool.tables import table_path

#: Bytes of log files in a micro-batch, so that many small files don't each cost one.
BATCH_BYTES = 128 << 20


def topic_batch_writer(path: str, topic: str, key: str):
    """Idempotent per-batch writer of keyed JSON records to a topic folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(as_log_records(keyed_json(batch, key), topic, batch_id=batch_id), batch_id, path, within=["topic"])

    return write


def table_batch_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, path)

    return write


def fan_out_risk(spark: SparkSession, change_log: DataFrame, broker_log: DataFrame, run: str) -> DataFrame:
    """Deliver the customer-risk join to a keyed topic and to a table from
    one read of the inputs. Each micro-batch is persisted once and written to
    both sinks under its batch id, so a replayed batch replaces its own
    output in each sink. Returns the rows read back from the table."""
    joined = risk_by_birth_year(change_log, broker_log)
    writers = [topic_batch_writer(f"{run}/topics", "risk-by-birth-year", "customer"), table_batch_writer(f"{run}/table")]
    run_available(start_foreach_batch(joined, fan_out_writer(writers), f"{run}/checkpoint"))
    return spark.read.schema(RISK_JOIN_SCHEMA + ", batch_id bigint").parquet(f"{run}/table").drop("batch_id")


def fan_out_risk_job(spark: SparkSession, tables: str) -> DataFrame:
    run = job_dir(spark, "fan_out_risk")
    return fan_out_risk(
        spark,
        stream_log(spark, table_path(tables, "change_log")),
        stream_log(spark, table_path(tables, "broker_log")),
        run,
    )


def bounded_groups(events: DataFrame, max_records: int, within: str) -> DataFrame:
    """Split events into groups of at most ``max_records`` records spanning
    less than ``within`` of record time, per topic partition in offset order.

    Returns one row per group: topic, partition, window_start, chunk,
    records, first_offset, last_offset. Groups are cut by time first, so a
    busy partition's window never holds more than one time span.
    """
    w = F.window("timestamp", within)
    rows = events.withColumn("window_start", w.start)
    rank = Window.partitionBy("topic", "partition", "window_start").orderBy("offset")
    rows = rows.withColumn("chunk", F.floor((F.row_number().over(rank) - 1) / F.lit(max_records)).cast("int"))
    return rows.groupBy("topic", "partition", "window_start", "chunk").agg(
        F.count(F.lit(1)).alias("records"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset")
    )


def process_in_batches(spark: SparkSession, log: DataFrame, run: str, max_records: int = 100,
                       within: str = "1 hour") -> DataFrame:
    """Handle a stream in the groups of ``bounded_groups``. A group stays open
    until it is full, however many micro-batches that takes, so the groups of
    records that arrive in offset order don't depend on how the stream is cut.
    Each batch writes the groups it added to (idempotent on replay). Returns
    every group as it stands."""
    start = F.unix_micros(F.window("timestamp", within)["start"]).alias("start")
    week = F.floor(F.unix_micros("timestamp") / F.lit(7 * 86_400_000_000)).alias("week")
    events = distinct_records(log.select(*RECORD_ID, "timestamp")).select(*RECORD_ID, week, start)
    groups = counted_groups(events, ["topic", "partition", "week"], "start", "offset", max_records).drop("week")
    run_available(start_foreach_batch(groups, changelog_writer(f"{run}/groups"), f"{run}/checkpoint"))
    latest = rebuild_table(spark, f"{run}/groups", ["topic", "partition", "start", "chunk"])
    return latest.select("topic", "partition", F.timestamp_micros("start").alias("window_start"), F.col("chunk").cast("int").alias("chunk"),
                         "records", "first_offset", "last_offset")


def process_in_batches_job(spark: SparkSession, tables: str) -> DataFrame:
    run = new_run_dir(spark, "process_in_batches")
    with state_on_disk(spark):  # it holds the id of every record
        return process_in_batches(spark, stream_log(spark, table_path(tables, "broker_log"), bytes_per_trigger=BATCH_BYTES), run)


# ---- processor chain over click events ---------------------------------------------


def decode_clicks(log: DataFrame) -> DataFrame:
    recs = json_records(log, "clickevents")
    return distinct_records(
        recs.select(*RECORD_ID, "timestamp", J.as_text("v", "email").alias("email"), J.as_text("v", "uri").alias("uri"),
                    J.integer("v", "number").alias("number"))
    )


def add_score(df: DataFrame) -> DataFrame:
    """A deterministic score in [0, 1) from the user and the page."""
    return df.withColumn("score", F.pmod(F.xxhash64("email", "uri"), F.lit(1000)) / F.lit(1000.0))


def flag_large(df: DataFrame, threshold: int = 500) -> DataFrame:
    return df.withColumn("large", F.coalesce(F.col("number") > F.lit(threshold), F.lit(False)))


def apply_processors_job(spark: SparkSession, tables: str) -> DataFrame:
    """Run decode, score and flag over the click stream, in that order."""
    stream = apply_processors(stream_log(spark, table_path(tables, "broker_log")), decode_clicks, add_score, flag_large)
    return stream_to_table(spark, "apply_processors", stream)


# ---- a user function callable from SQL ----------------------------------------------


@pandas_udf(StringType())
def normalize_currency(codes: pd.Series) -> pd.Series:
    """Currency code trimmed and upper-cased (Arrow batches, not rows)."""
    return codes.str.strip().str.upper()


def register_sql_functions(spark: SparkSession) -> None:
    spark.udf.register("normalize_currency", normalize_currency)


def purchases_with_normalized_currency(log: DataFrame) -> DataFrame:
    """SQL over the purchase stream calling the registered function."""
    register_sql_functions(log.sparkSession)
    recs = json_records(log, "purchases")
    rows = distinct_records(
        recs.select(*RECORD_ID, J.as_text("v", "username").alias("username"), J.as_text("v", "currency").alias("currency"),
                    J.integer("v", "amount").alias("amount"))
    )
    return sql_over_view(
        rows, "purchase_rows_view",
        "SELECT topic, partition, offset, username, currency, normalize_currency(currency) AS currency_code, amount "
        "FROM purchase_rows_view",
    )


def sql_function_job(spark: SparkSession, tables: str) -> DataFrame:
    stream = purchases_with_normalized_currency(stream_log(spark, table_path(tables, "broker_log")))
    return stream_to_table(spark, "sql_function", stream)
