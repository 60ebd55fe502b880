"""Purchases and users: filters, maps, sets, lists, top-k, windows, tables.

``purchases`` carries ``username, currency, amount`` keyed by username and
``users`` carries the user record keyed by username, where a null value
deletes the user. ``purchase_rows`` is the same kind of data in a relational
table, captured incrementally by id.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions import json as J
from tidepool.operators.aggregates import first_by_key, histogram, list_values, top_k
from tidepool.operators.records import json_records
from tidepool.operators.windows import current_window, running_max_before, tumbling
from tidepool.plans import _sql as Q
from tidepool.sinks.topics import keyed_json, publish, read_latest, read_published, store_log
from tidepool.sources.files import read_csv
from tidepool.sources.jdbc import read_mark, rows_above, save_mark
from tidepool.sources.log import LOG_COLUMNS, RECORD_ID, distinct_records, of_topic, read_log, stream_log
from tidepool.streaming.runner import job_dir, new_run_dir, run_available
from tidepool.streaming.state import table_changes
from tidepool.tables import load, load_log, table_path

PURCHASES = "purchases"
USERS = "users"
CLICKS = "clickevents"
RISK_EVENTS = "risk-events"
PURCHASE_ROW = "id bigint, username string, currency string, amount int"
USER_FIELDS = ["email", "phone_number", "address"]


def purchase_records(log: DataFrame) -> DataFrame:
    recs = json_records(log, PURCHASES)
    return distinct_records(
        recs.select(
            *RECORD_ID, "timestamp",
            J.as_text("v", "username").alias("username"),
            J.as_text("v", "currency").alias("currency"),
            J.integer("v", "amount").alias("amount"),
        )
    )


def large_usd_purchases(log: DataFrame, threshold: int = 100000) -> DataFrame:
    """Purchases in USD (exact text) with an integer amount above the
    threshold."""
    p = purchase_records(log).filter((F.col("currency") == "USD") & (F.col("amount") > F.lit(threshold)))
    return p.select("topic", "partition", "offset", "username", "currency", "amount")


def currency_histogram(log: DataFrame) -> DataFrame:
    """Per user, a map from each currency to its number of purchases."""
    p = purchase_records(log).filter(F.col("username").isNotNull() & F.col("currency").isNotNull())
    return histogram(p, "username", "currency", "currencies")


def hourly_currencies(log: DataFrame) -> DataFrame:
    """Per UTC hour, the sorted distinct currencies and the number of
    purchases."""
    p = purchase_records(log).filter(F.col("currency").isNotNull())
    return tumbling(p, [], "timestamp", "1 hour",
                    [F.array_sort(F.collect_set("currency")).alias("currencies"), F.count(F.lit(1)).alias("purchases")])


def purchase_amount_lists(log: DataFrame) -> DataFrame:
    """Per user, every integer amount in record order (timestamp, partition,
    offset)."""
    p = purchase_records(log).filter(F.col("username").isNotNull() & F.col("amount").isNotNull())
    return list_values(p, "username", "amount", ["timestamp", "partition", "offset"], "amounts")


def top_purchase_amounts(log: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` largest amounts per user and UTC day, descending."""
    p = purchase_records(log).filter(F.col("username").isNotNull() & F.col("amount").isNotNull())
    p = p.withColumn("w", F.window("timestamp", "1 day"))
    out = top_k(p, ["username", "w"], "amount", k, "top_amounts")
    return out.select("username", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "top_amounts")


def _priced(log: DataFrame) -> DataFrame:
    return purchase_records(log).filter(F.col("currency").isNotNull() & F.col("amount").isNotNull())


def tumbling_purchase_totals(log: DataFrame) -> DataFrame:
    """Purchases and amount per currency in tumbling one-hour windows."""
    return tumbling(_priced(log), ["currency"], "timestamp", "1 hour",
                    [F.count(F.lit(1)).alias("purchases"), F.sum("amount").alias("amount_total")])


def late_purchase_windows(log: DataFrame, allowed: str = "1 hour", offsets_per_bucket: int = 1 << 20) -> DataFrame:
    """Hourly totals without late purchases, and how many were dropped.

    A purchase is late when its timestamp is more than ``allowed`` before the
    largest timestamp of the earlier records (lower offsets) of its topic
    partition, the per-partition event-time watermark. The running maximum
    is a bucketed prefix over offsets, so no task reads a whole partition.
    """
    recs = json_records(log, PURCHASES, objects_only=False)
    is_obj = F.col("v").isNotNull() & (F.schema_of_variant("v").startswith("OBJECT"))
    everything = distinct_records(recs.select(
        *RECORD_ID, "timestamp",
        F.when(is_obj, J.as_text("v", "currency")).alias("currency"),
        F.when(is_obj, J.integer("v", "amount")).alias("amount"),
    ))
    seen = running_max_before(everything, ["topic", "partition"], "offset", "timestamp",
                              F.floor(F.col("offset") / F.lit(offsets_per_bucket)), "__seen")
    is_late = F.coalesce(F.col("__seen") - F.expr(f"INTERVAL {allowed}") > F.col("timestamp"), F.lit(False))
    rows = seen.filter(F.col("currency").isNotNull() & F.col("amount").isNotNull()).withColumn("late", is_late)
    totals = tumbling(rows, ["currency"], "timestamp", "1 hour", [
        F.count_if(~F.col("late")).alias("purchases"), F.sum(F.when(~F.col("late"), F.col("amount"))).alias("amount_total"),
        F.count_if("late").alias("dropped")])
    return totals.filter(F.col("purchases") > 0)


def late_purchase_windows_stream(log: DataFrame, allowed: str = "1 hour") -> DataFrame:
    """Streaming form: hourly totals whose state is freed once the window end
    is more than ``allowed`` behind the latest record time; later purchases
    are dropped by the watermark."""
    rows = _priced(log.withWatermark("timestamp", allowed))
    return tumbling(rows, ["currency"], "timestamp", "1 hour",
                    [F.count(F.lit(1)).alias("purchases"), F.sum("amount").alias("amount_total")])


def current_window_totals(log: DataFrame) -> DataFrame:
    """Per currency, the hourly window of its latest purchase with that
    window's totals."""
    return current_window(tumbling_purchase_totals(log), "currency",
                          ["window_start", "window_end", "purchases", "amount_total"])


def first_purchase_per_user(log: DataFrame) -> DataFrame:
    """Each user's first purchase by (timestamp, partition, offset)."""
    p = purchase_records(log).filter(F.col("username").isNotNull()).withColumn("first_time", F.col("timestamp"))
    return first_by_key(p, "username", F.struct("timestamp", "partition", "offset"), ["currency", "amount", "first_time"])


def user_writes(log: DataFrame) -> DataFrame:
    """Each username's last write by (offset, partition), with a flag for a
    deletion (null value) or an unreadable value."""
    recs = of_topic(log, USERS).filter(F.col("key").isNotNull())
    recs = recs.select(F.col("key").cast("string").alias("username"), "offset", "partition",
                       F.col("value").cast("string").alias("value"))
    last = recs.groupBy("username").agg(F.max_by(F.col("value"), F.struct("offset", "partition")).alias("value"))
    v = J.parse("value")
    return last.select(
        "username",
        (~J.is_object(F.col("value"), v) | F.col("value").isNull()).alias("deleted"),
        *[J.as_text(v, f).alias(f) for f in USER_FIELDS],
    )


def user_table(log: DataFrame) -> DataFrame:
    """Current users: last write per username; deletions give no row."""
    return user_writes(log).filter(~F.col("deleted")).drop("deleted")


def record_subject() -> Column:
    """Whom a record is about, as ``kind:text``: the user of ``users`` and
    ``purchases`` records (their key or, without one, the ``username`` member)
    and the email of clicks and risk events; null for anyone or anything else."""
    text, topic = F.col("value").cast("string"), F.col("topic")
    v = J.parse(text)
    member = lambda name: F.when(J.is_object(text, v), J.as_text(v, name))
    user = F.coalesce(F.col("key").cast("string"), member("username"))
    return (
        F.when(topic.isin(USERS, PURCHASES), F.concat(F.lit("user:"), user))
        .when(topic == CLICKS, F.concat(F.lit("email:"), member("email")))
        .when(topic == RISK_EVENTS, F.concat(F.lit("email:"), member("customer")))
    )


def deleted_subjects(log: DataFrame) -> DataFrame:
    """``subject`` of every deleted user and of the emails that only deleted
    users had. A user is deleted when the last write of their key is null."""
    users = of_topic(log, USERS)
    last = users.filter(F.col("key").isNotNull()).groupBy("key").agg(
        F.max_by(F.col("value").isNull(), F.struct("offset", "partition")).alias("deleted"))
    names = last.filter("deleted").select(F.concat(F.lit("user:"), F.col("key").cast("string")).alias("subject"))
    v = J.parse(F.col("value").cast("string"))
    emails = users.select(record_subject().alias("subject"), F.when(J.is_object("value", v), J.as_text(v, "email")).alias("email"))
    theirs = emails.filter(F.col("email").isNotNull()).join(names, "subject", "left_semi").select("email").distinct()
    free = theirs.join(user_table(log).select("email"), "email", "left_anti")
    return names.unionByName(free.select(F.concat(F.lit("email:"), F.col("email")).alias("subject")))


def without_deleted_users(log: DataFrame) -> DataFrame:
    """The log's distinct records without those about deleted users. Null
    values of ``users`` stay, since they tell other readers of the deletion.

    Topics that name no user pass by without a join. In the others, a record
    about nobody gets a subject of its own, so that such records, however
    many, do not meet in one task.
    """
    named = F.col("topic").isin(USERS, PURCHASES, CLICKS, RISK_EVENTS)
    kept = (F.col("topic") == USERS) & F.col("value").isNull()
    subject = F.when(~kept, record_subject())
    own = F.concat_ws(":", F.lit("record"), "topic", "partition", "offset")
    personal = log.filter(named).withColumn("subject", F.coalesce(subject, own))
    left = personal.join(deleted_subjects(log), "subject", "left_anti").select(*LOG_COLUMNS)
    return distinct_records(log.filter(~named).select(*LOG_COLUMNS).unionByName(left))


def purge_deleted_users(spark: SparkSession, log: DataFrame, path: str) -> DataFrame:
    """Write the log anew under ``path`` without the records of deleted users
    and read it back. The old log can then be removed."""
    store_log(without_deleted_users(log), path)
    return read_log(spark, path).select(*LOG_COLUMNS)


def users_with_purchase_totals(log: DataFrame) -> DataFrame:
    """Full outer join of the current user table with per-user purchase counts
    and totals."""
    users = user_table(log).select("username", "email")
    totals = purchase_records(log).filter(F.col("username").isNotNull()).groupBy("username").agg(
        F.count(F.lit(1)).alias("purchases"), F.coalesce(F.sum("amount"), F.lit(0).cast("bigint")).alias("amount_total")
    )
    j = users.join(totals, "username", "full_outer")
    return j.select(
        "username", "email",
        F.coalesce("purchases", F.lit(0).cast("bigint")).alias("purchases"),
        F.coalesce("amount_total", F.lit(0).cast("bigint")).alias("amount_total"),
    )


def load_purchase_csv(spark: SparkSession, files: str, table: str) -> DataFrame:
    """Load purchase files with a header line into the typed table ``table``,
    in place of what it held, and return the table."""
    read_csv(spark, files, PURCHASE_ROW).write.mode("overwrite").parquet(table)
    return spark.read.schema(PURCHASE_ROW).parquet(table)


# ---- jobs over a folder of tables -------------------------------------------------


def large_usd_purchases_job(spark: SparkSession, tables: str) -> DataFrame:
    return large_usd_purchases(load_log(spark, tables, "broker_log"))


def currency_histogram_job(spark: SparkSession, tables: str) -> DataFrame:
    return currency_histogram(load_log(spark, tables, "broker_log"))


def hourly_currencies_job(spark: SparkSession, tables: str) -> DataFrame:
    return hourly_currencies(load_log(spark, tables, "broker_log"))


def purchase_amount_lists_job(spark: SparkSession, tables: str) -> DataFrame:
    return purchase_amount_lists(load_log(spark, tables, "broker_log"))


def top_purchase_amounts_job(spark: SparkSession, tables: str) -> DataFrame:
    return top_purchase_amounts(load_log(spark, tables, "broker_log"))


def tumbling_purchase_totals_job(spark: SparkSession, tables: str) -> DataFrame:
    return tumbling_purchase_totals(load_log(spark, tables, "broker_log"))


def late_purchase_windows_job(spark: SparkSession, tables: str) -> DataFrame:
    return late_purchase_windows(load_log(spark, tables, "broker_log"))


def current_window_totals_job(spark: SparkSession, tables: str) -> DataFrame:
    return current_window_totals(load_log(spark, tables, "broker_log"))


def first_purchase_per_user_job(spark: SparkSession, tables: str) -> DataFrame:
    return first_purchase_per_user(load_log(spark, tables, "broker_log"))


def user_table_job(spark: SparkSession, tables: str) -> DataFrame:
    return user_table(load_log(spark, tables, "broker_log"))


def purge_deleted_users_job(spark: SparkSession, tables: str) -> DataFrame:
    return purge_deleted_users(spark, load_log(spark, tables, "broker_log"), new_run_dir(spark, "purge_deleted_users"))


def users_with_purchase_totals_job(spark: SparkSession, tables: str) -> DataFrame:
    return users_with_purchase_totals(load_log(spark, tables, "broker_log"))


def user_changes(log: DataFrame) -> DataFrame:
    """Stream of the user table's changes as ``key, value``: the username and
    the new row as JSON, null for a deletion."""
    v = J.parse(F.col("value").cast("string"))
    row = F.when(J.is_object("value", v), F.to_json(F.struct(*[J.as_text(v, f).alias(f) for f in USER_FIELDS])))
    writes = of_topic(log, USERS).filter(F.col("key").isNotNull()).select(F.col("key").cast("string").alias("key"), "offset", "partition", row.alias("value"))
    return table_changes(writes, "key", ["offset", "partition"], "value")


def user_changelog_job(spark: SparkSession, tables: str) -> DataFrame:
    """Publish every change of the user table as a record keyed by username (a
    retried batch overwrites its own folder); the table is rebuilt from them."""
    run = job_dir(spark, "user_changelog")
    changes = user_changes(stream_log(spark, table_path(tables, "broker_log")))
    run_available(publish(changes, f"{run}/topics", "user-changes", f"{run}/checkpoint"))
    rows = read_latest(spark, f"{run}/topics", "user-changes")
    return rows.select(F.col("key").alias("username"), F.from_json("value", "email string, phone_number string, address string").alias("r")).select("username", "r.*")


def purchase_rows_incremental(spark: SparkSession, rows: DataFrame, state: str, topics: str,
                              prefix: str = "relational.", table: str = "purchase_rows") -> DataFrame:
    """Publish rows above the stored mark as JSON to ``prefix + table``; save
    the new mark only after the write succeeded. Returns the emitted rows
    read back from this run's output."""
    mark = read_mark(spark, f"{state}/mark")
    new = rows_above(rows, "id", mark)
    run_out = f"{topics}/run={uuid.uuid4().hex}"
    publish(keyed_json(new, None), run_out, prefix + table)
    emitted = read_published(spark, run_out).select(
        F.from_json("value", PURCHASE_ROW).alias("r")
    ).select("r.*")
    save_mark(spark, f"{state}/mark", emitted, "id")
    return emitted


def purchase_rows_incremental_job(spark: SparkSession, tables: str) -> DataFrame:
    run = job_dir(spark, "purchase_rows_incremental")
    return purchase_rows_incremental(spark, load(spark, tables, "purchase_rows"), f"{run}/state", f"{run}/topics")


# ---- expected answers in DuckDB SQL over the same tables -----------------------------

_PURCHASES = f"""
SELECT topic, "partition", "offset", "timestamp", {Q.text('username')} AS username, {Q.text('currency')} AS currency,
       {Q.integer('amount')} AS amount
FROM ({Q.json_objects('broker_log', PURCHASES)})
"""

_HOUR = 'make_timestamptz(epoch_us("timestamp") // 3600000000 * 3600000000)'

LARGE_USD_PURCHASES_SQL = f"""
SELECT topic, "partition", "offset", username, currency, amount FROM ({_PURCHASES})
WHERE currency = 'USD' AND amount > 100000
"""

CURRENCY_HISTOGRAM_SQL = f"""
SELECT username, map_from_entries(list((currency, n) ORDER BY currency)) AS currencies FROM (
  SELECT username, currency, count(*) AS n FROM ({_PURCHASES})
  WHERE username IS NOT NULL AND currency IS NOT NULL GROUP BY ALL) GROUP BY username
"""

HOURLY_CURRENCIES_SQL = f"""
SELECT {_HOUR} AS window_start, {_HOUR} + INTERVAL 1 HOUR AS window_end,
       list_sort(list(DISTINCT currency)) AS currencies, count(*) AS purchases
FROM ({_PURCHASES}) WHERE currency IS NOT NULL GROUP BY ALL
"""

PURCHASE_AMOUNT_LISTS_SQL = f"""
SELECT username, list(amount ORDER BY "timestamp", "partition", "offset") AS amounts
FROM ({_PURCHASES}) WHERE username IS NOT NULL AND amount IS NOT NULL GROUP BY username
"""

TOP_PURCHASE_AMOUNTS_SQL = f"""
SELECT username, make_timestamptz(d) AS window_start, make_timestamptz(d + 86400000000) AS window_end,
       list(amount ORDER BY amount DESC)[1:3] AS top_amounts
FROM (SELECT *, epoch_us("timestamp") // 86400000000 * 86400000000 AS d FROM ({_PURCHASES})
      WHERE username IS NOT NULL AND amount IS NOT NULL) GROUP BY username, d
"""

TUMBLING_PURCHASE_TOTALS_SQL = f"""
SELECT currency, {_HOUR} AS window_start, {_HOUR} + INTERVAL 1 HOUR AS window_end,
       count(*) AS purchases, CAST(sum(amount) AS BIGINT) AS amount_total
FROM ({_PURCHASES}) WHERE currency IS NOT NULL AND amount IS NOT NULL GROUP BY ALL
"""

LATE_PURCHASE_WINDOWS_SQL = f"""
WITH allr AS (
  SELECT topic, "partition", "offset", "timestamp",
         max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM ({Q.topic_records('broker_log', PURCHASES)})
), r AS (
  SELECT p.*, coalesce(a.seen - INTERVAL 1 HOUR > p."timestamp", false) AS late
  FROM ({_PURCHASES}) p JOIN allr a USING (topic, "partition", "offset")
  WHERE p.currency IS NOT NULL AND p.amount IS NOT NULL
)
SELECT currency, {_HOUR} AS window_start, {_HOUR} + INTERVAL 1 HOUR AS window_end,
       count(*) FILTER (WHERE NOT late) AS purchases, CAST(sum(amount) FILTER (WHERE NOT late) AS BIGINT) AS amount_total,
       count(*) FILTER (WHERE late) AS dropped
FROM r GROUP BY ALL HAVING count(*) FILTER (WHERE NOT late) > 0
"""

CURRENT_WINDOW_TOTALS_SQL = f"""
SELECT currency, window_start, window_end, purchases, amount_total FROM (
  SELECT *, row_number() OVER (PARTITION BY currency ORDER BY window_start DESC) AS rn FROM ({TUMBLING_PURCHASE_TOTALS_SQL})
) WHERE rn = 1
"""

FIRST_PURCHASE_PER_USER_SQL = f"""
SELECT username, currency, amount, "timestamp" AS first_time FROM (
  SELECT *, row_number() OVER (PARTITION BY username ORDER BY "timestamp", "partition", "offset") AS rn
  FROM ({_PURCHASES}) WHERE username IS NOT NULL
) WHERE rn = 1
"""

USER_TABLE_SQL = f"""
SELECT k AS username, {Q.text('email')} AS email, {Q.text('phone_number')} AS phone_number, {Q.text('address')} AS address
FROM (
  SELECT *, row_number() OVER (PARTITION BY k ORDER BY "offset" DESC, "partition" DESC) AS rn
  FROM ({Q.topic_records('broker_log', USERS)}) WHERE k IS NOT NULL
) WHERE rn = 1 AND v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT'
"""

USER_CHANGELOG_SQL = USER_TABLE_SQL

PURGE_DELETED_USERS_SQL = f"""
WITH records AS (
  SELECT DISTINCT ON (topic, "partition", "offset") *, try(decode(key)) AS k, try(decode(value)) AS t,
         CASE WHEN json_valid(try(decode(value))) AND json_type(try(decode(value))) = 'OBJECT' THEN try(decode(value)) END AS v
  FROM broker_log
), named AS (
  SELECT *, coalesce(k, {Q.text('username')}) AS username FROM records WHERE topic IN ('users', 'purchases')
), deleted AS (
  SELECT k AS username FROM (
    SELECT *, row_number() OVER (PARTITION BY k ORDER BY "offset" DESC, "partition" DESC) AS rn
    FROM records WHERE topic = 'users' AND k IS NOT NULL) WHERE rn = 1 AND value IS NULL
), emails AS (
  SELECT DISTINCT {Q.text('email')} AS email FROM named WHERE topic = 'users' AND username IN (SELECT username FROM deleted)
), lost AS (
  SELECT email FROM emails WHERE email IS NOT NULL AND email NOT IN (SELECT email FROM ({USER_TABLE_SQL}) WHERE email IS NOT NULL)
), gone AS (
  SELECT topic, "partition", "offset" FROM named
  WHERE username IN (SELECT username FROM deleted) AND (topic = 'purchases' OR value IS NOT NULL)
  UNION ALL
  SELECT topic, "partition", "offset" FROM records
  WHERE (topic = 'clickevents' AND {Q.text('email')} IN (SELECT email FROM lost))
     OR (topic = 'risk-events' AND {Q.text('customer')} IN (SELECT email FROM lost))
)
SELECT key, value, topic, "partition", "offset", "timestamp" FROM records ANTI JOIN gone USING (topic, "partition", "offset")
"""

USERS_WITH_PURCHASE_TOTALS_SQL = f"""
SELECT coalesce(u.username, t.username) AS username, u.email, coalesce(t.purchases, 0) AS purchases,
       CAST(coalesce(t.amount_total, 0) AS BIGINT) AS amount_total
FROM ({USER_TABLE_SQL}) u
FULL OUTER JOIN (SELECT username, count(*) AS purchases, sum(amount) AS amount_total
                 FROM ({_PURCHASES}) WHERE username IS NOT NULL GROUP BY username) t
  ON u.username = t.username
"""

PURCHASE_ROWS_INCREMENTAL_SQL = "SELECT id, username, currency, amount FROM purchase_rows"
