"""Banking: ATM visits, deposits, withdrawals, customers and their locations.

Deposits and withdrawals are JSON topics keyed by account; bank customers
and location reports are entities of the change-event topic. Account
numbers link them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions import changes as C
from tidepool.functions import json as J
from tidepool.functions.columns import month_form_utc, utc_day
from tidepool.operators.aggregates import latest_by_key
from tidepool.operators.joins import as_of_join, find_unmatched, version_intervals
from tidepool.operators.maintenance import decrypt_with_keys, encrypt_by_subject
from tidepool.operators.records import json_records, sql_over_view
from tidepool.operators.windows import running_total
from tidepool.plans import _sql as Q
from tidepool.plans._run import read_json_topic, stream_to_topic
from tidepool.plans.fleet import plain_topic
from tidepool.plans.risk import birth_year
from tidepool.sinks.topics import keyed_json, publish, read_published
from tidepool.sources.log import RECORD_ID, distinct_records, of_topic, stream_log
from tidepool.streaming.runner import new_run_dir
from tidepool.tables import load, load_log, table_path

DEPOSITS = "bank-deposits"
WITHDRAWALS = "bank-withdrawals"
ATM_WITHDRAWALS = "atm-withdrawals"


def atm_visits(log: DataFrame) -> DataFrame:
    """ATM visits relayed through a SQL view as key and value text."""
    plain = plain_topic(log, "atm-visits")
    return sql_over_view(plain, "atm_visits", "SELECT key, value FROM atm_visits")


def deposit_records(log: DataFrame) -> DataFrame:
    recs = json_records(log, DEPOSITS)
    return distinct_records(
        recs.select(
            *RECORD_ID, "timestamp",
            J.string("v", "accountNumber").alias("accountNumber"),
            J.number("v", "amount", "float").alias("amount"),
            J.string("v", "dateAndTime").alias("dateAndTime"),
        )
    )


def bank_deposits(log: DataFrame) -> DataFrame:
    """Deposits decoded into account number, amount (a 32-bit float when the
    JSON member is a number) and date text."""
    return deposit_records(log).select("accountNumber", "amount", "dateAndTime")


def bank_customer_records(change_log: DataFrame) -> DataFrame:
    """Bank customers: change-event entities with a birthDay."""
    ents = C.entities(of_topic(change_log, C.CHANGE_TOPIC)).filter(J.present("e", "birthDay"))
    return distinct_records(
        ents.select(
            *RECORD_ID, "timestamp",
            J.as_text("e", "customerName").alias("customerName"),
            J.as_text("e", "accountNumber").alias("accountNumber"),
            J.as_text("e", "location").alias("location"),
            birth_year(J.as_text("e", "birthDay")).alias("birthYear"),
        )
    )


def customer_deposits(log: DataFrame, change_log: DataFrame, threshold: float = 200.0) -> DataFrame:
    """Deposits above ``threshold`` with the depositing customer's name and
    number (many-to-many on account number)."""
    d = bank_deposits(log).filter(F.col("amount") > F.lit(threshold))
    c = bank_customer_records(change_log).select("customerName", F.col("accountNumber").alias("customerNumber"))
    return d.join(c, d["accountNumber"] == c["customerNumber"], "inner").select(
        "accountNumber", "amount", "dateAndTime", "customerName", "customerNumber"
    )


def located_withdrawals(log: DataFrame) -> DataFrame:
    """Bank withdrawals with the ATM record of the same transaction and that
    record's time."""
    w = json_records(log, WITHDRAWALS)
    w = distinct_records(
        w.select(
            *RECORD_ID,
            J.string("v", "accountNumber").alias("accountNumber"),
            J.number("v", "amount").alias("amount"),
            J.string("v", "dateAndTime").alias("dateAndTime"),
            J.integer("v", "transactionId").alias("transactionId"),
        )
    ).drop(*RECORD_ID)
    a = json_records(log, ATM_WITHDRAWALS)
    a = distinct_records(
        a.select(
            *RECORD_ID,
            F.col("timestamp").alias("atm_time"),
            J.string("v", "transactionDate").alias("transactionDate"),
            J.integer("v", "transactionId").alias("atmTransactionId"),
            J.string("v", "atmLocation").alias("atmLocation"),
        )
    ).drop(*RECORD_ID)
    return w.join(a, w["transactionId"] == a["atmTransactionId"], "inner").select(
        "accountNumber", "amount", "dateAndTime", "transactionId", "transactionDate", "atmLocation", "atm_time"
    )


def withdrawal_locations(log: DataFrame) -> DataFrame:
    """Bank withdrawals with the date and place of their ATM record."""
    return located_withdrawals(log).drop("atm_time")


def location_records(change_log: DataFrame) -> DataFrame:
    """Location reports: entities with an accountNumber and no birthDay."""
    ents = C.entities(of_topic(change_log, C.CHANGE_TOPIC))
    ents = ents.filter(J.present("e", "accountNumber") & ~J.present("e", "birthDay"))
    return distinct_records(
        ents.select(
            *RECORD_ID, "timestamp",
            J.as_text("e", "accountNumber").alias("accountNumber"),
            J.as_text("e", "location").alias("location"),
        )
    )


def customer_locations(change_log: DataFrame) -> DataFrame:
    """Location reports from change events: account number and where the
    customer is now."""
    return location_records(change_log).select("accountNumber", "location")


def customer_attributes(change_log: DataFrame) -> DataFrame:
    return bank_customer_records(change_log).select("accountNumber", "location", "birthYear")


def current_country(change_log: DataFrame) -> DataFrame:
    """Every location report with the customer's home and birth year."""
    loc = customer_locations(change_log).select(F.col("accountNumber").alias("locationAccountNumber"), "location")
    cust = customer_attributes(change_log).select(
        F.col("accountNumber").alias("customerAccountNumber"), F.col("location").alias("homeLocation"), "birthYear"
    )
    return loc.join(cust, loc["locationAccountNumber"] == cust["customerAccountNumber"], "inner")


def traveling_customers(change_log: DataFrame) -> DataFrame:
    """Location reports placing the customer away from the home location (both
    known)."""
    cc = current_country(change_log)
    return cc.filter(F.col("location") != F.col("homeLocation"))


def customers_currently_away(change_log: DataFrame) -> DataFrame:
    """Latest location table joined to the latest customer table; accounts
    whose latest report differs from the latest home location."""
    order = F.struct("timestamp", "partition", "offset")
    loc = latest_by_key(location_records(change_log).filter(F.col("accountNumber").isNotNull()), "accountNumber", order, ["location"])
    cust = latest_by_key(
        bank_customer_records(change_log).filter(F.col("accountNumber").isNotNull()),
        "accountNumber", order, ["location", "birthYear"],
    ).withColumnRenamed("location", "homeLocation")
    j = loc.join(cust, "accountNumber", "inner")
    return j.filter(F.col("location") != F.col("homeLocation")).select("accountNumber", "location", "homeLocation", "birthYear")


def account_movements(log: DataFrame) -> DataFrame:
    """Deposits (+) and withdrawals (-) with a string account, a numeric
    amount and a readable ``dateAndTime`` (read as UTC)."""
    recs = json_records(log, [DEPOSITS, WITHDRAWALS])
    sign = F.when(F.col("topic") == DEPOSITS, F.lit(1.0)).otherwise(F.lit(-1.0))
    rows = recs.select(
        *RECORD_ID,
        J.string("v", "accountNumber").alias("accountNumber"),
        month_form_utc(J.string("v", "dateAndTime")).alias("event_time"),
        (sign * J.number("v", "amount")).alias("amount"),
    )
    rows = rows.filter(F.col("accountNumber").isNotNull() & F.col("event_time").isNotNull() & F.col("amount").isNotNull())
    return distinct_records(rows)


def running_account_balance(log: DataFrame) -> DataFrame:
    """Balance per account after every movement, in event-time order.

    A distributed prefix sum by UTC day: a busy account's history is never
    gathered into one task, only one day of it.
    """
    mv = account_movements(log)
    out = running_total(mv, "accountNumber", ["event_time", "topic", "partition", "offset"], "amount",
                        utc_day("event_time"), name="balance")
    return out.select("topic", "partition", "offset", "accountNumber", "event_time", "amount", "balance")


def daily_account_flows(log: DataFrame) -> DataFrame:
    """Per account and UTC day of the event: counts and positive totals of
    deposits and withdrawals, and the net flow."""
    mv = account_movements(log).withColumn("day", utc_day("event_time"))
    return mv.groupBy("accountNumber", "day").agg(
        F.count_if(F.col("topic") == DEPOSITS).alias("deposits"),
        F.count_if(F.col("topic") == WITHDRAWALS).alias("withdrawals"),
        F.coalesce(F.sum(F.when(F.col("topic") == DEPOSITS, F.col("amount"))), F.lit(0.0)).alias("deposit_total"),
        F.coalesce(F.sum(F.when(F.col("topic") == WITHDRAWALS, -F.col("amount"))), F.lit(0.0)).alias("withdrawal_total"),
    ).withColumn("net", F.col("deposit_total") - F.col("withdrawal_total")).select(
        "accountNumber", "day", "deposits", "withdrawals", "deposit_total", "withdrawal_total", "net"
    )


def deposit_payloads(log: DataFrame) -> DataFrame:
    """Deposit records with a non-null account and their raw value text."""
    recs = json_records(log, DEPOSITS, with_value=True).filter(J.present("v", "accountNumber"))
    return distinct_records(recs.select(*RECORD_ID, J.as_text("v", "accountNumber").alias("accountNumber"), "value"))


def forget_subjects(spark: SparkSession, log: DataFrame, keys: DataFrame, store: str) -> DataFrame:
    """Store deposit payloads encrypted under each account's current key at
    ``store`` (no plain value is written), then read them back with the key
    table. Deleting an account's keys makes its rows unreadable."""
    enc = encrypt_by_subject(deposit_payloads(log), keys, "accountNumber", "value")
    enc.write.parquet(store)
    back = decrypt_with_keys(spark.read.parquet(store), keys)
    return back.select("topic", "partition", "offset", "accountNumber", "readable", "value")

def withdrawals_away_from_customer(log: DataFrame, change_log: DataFrame) -> DataFrame:
    """ATM withdrawals made elsewhere than the customer's last reported
    location at that time, to check for card misuse."""
    reports = location_records(change_log).filter(F.col("accountNumber").isNotNull() & F.col("location").isNotNull())
    reports = version_intervals(reports, "accountNumber", ["timestamp", "partition", "offset"]).select(
        "accountNumber", "location", F.col("timestamp").alias("reported_time"), "valid_from", "valid_to")
    rows = as_of_join(located_withdrawals(log).filter(F.col("atmLocation").isNotNull()), reports, "accountNumber", "atm_time")
    return rows.filter(F.col("atmLocation") != F.col("location")).select(
        "accountNumber", "amount", "transactionId", "atmLocation", "atm_time", "location", "reported_time")


# ---- jobs over a folder of tables -------------------------------------------------


def atm_visits_job(spark: SparkSession, tables: str) -> DataFrame:
    """Relay ATM visits to ``atm-visit-updates`` from a checkpointed stream."""
    rows = atm_visits(stream_log(spark, table_path(tables, "broker_log")))
    path = stream_to_topic(spark, "atm_visits", rows, "atm-visit-updates")
    return read_published(spark, path, "atm-visit-updates").select("key", "value")


def bank_deposits_job(spark: SparkSession, tables: str) -> DataFrame:
    return bank_deposits(load_log(spark, tables, "broker_log"))


def customer_deposits_job(spark: SparkSession, tables: str) -> DataFrame:
    return customer_deposits(load_log(spark, tables, "broker_log"), load_log(spark, tables, "change_log"))


def withdrawal_locations_job(spark: SparkSession, tables: str) -> DataFrame:
    """Publish to ``withdrawals-location`` keyed by transaction id and return
    the published rows."""
    rows = withdrawal_locations(load_log(spark, tables, "broker_log"))
    run = new_run_dir(spark, "withdrawal_locations")
    publish(keyed_json(rows, "transactionId"), f"{run}/topics", "withdrawals-location")
    schema = "accountNumber string, amount double, dateAndTime string, transactionId bigint, transactionDate string, atmLocation string"
    return read_json_topic(spark, f"{run}/topics", "withdrawals-location", schema)


def customer_locations_job(spark: SparkSession, tables: str) -> DataFrame:
    return customer_locations(load_log(spark, tables, "change_log"))


def customer_attributes_job(spark: SparkSession, tables: str) -> DataFrame:
    """Publish customer attributes keyed by account from a stream."""
    rows = customer_attributes(stream_log(spark, table_path(tables, "change_log")))
    path = stream_to_topic(spark, "customer_attributes", keyed_json(rows, "accountNumber"), "customer-attributes")
    return read_json_topic(spark, path, "customer-attributes", "accountNumber string, location string, birthYear string")


def current_country_job(spark: SparkSession, tables: str) -> DataFrame:
    return current_country(load_log(spark, tables, "change_log"))


def traveling_customers_job(spark: SparkSession, tables: str) -> DataFrame:
    return traveling_customers(load_log(spark, tables, "change_log"))


def customers_currently_away_job(spark: SparkSession, tables: str) -> DataFrame:
    return customers_currently_away(load_log(spark, tables, "change_log"))


def running_account_balance_job(spark: SparkSession, tables: str) -> DataFrame:
    return running_account_balance(load_log(spark, tables, "broker_log"))


def daily_account_flows_job(spark: SparkSession, tables: str) -> DataFrame:
    return daily_account_flows(load_log(spark, tables, "broker_log"))


def forget_subjects_job(spark: SparkSession, tables: str) -> DataFrame:
    run = new_run_dir(spark, "forget_subjects")
    return forget_subjects(spark, load_log(spark, tables, "broker_log"), load(spark, tables, "subject_keys"), f"{run}/encrypted")


def withdrawals_away_from_customer_job(spark: SparkSession, tables: str) -> DataFrame:
    return withdrawals_away_from_customer(load_log(spark, tables, "broker_log"), load_log(spark, tables, "change_log"))


# ---- expected answers in DuckDB SQL over the same tables -----------------------------

_MONTH_FORM = "%b %-d, %Y, %-I:%M:%S %p"


def _month_form_sql(expr: str) -> str:
    return f"timezone('UTC', try_strptime({expr}, '{_MONTH_FORM}'))"


ATM_VISITS_SQL = f"SELECT k AS key, v AS value FROM ({Q.topic_records('broker_log', 'atm-visits')})"

BANK_DEPOSITS_SQL = f"""
SELECT {Q.string('accountNumber')} AS accountNumber, {Q.number('amount', dtype='FLOAT')} AS amount,
       {Q.string('dateAndTime')} AS dateAndTime
FROM ({Q.json_objects('broker_log', DEPOSITS)})
"""

_BANK_CUSTOMERS = f"""
SELECT "timestamp", "partition", "offset", {Q.text('customerName', 'e')} AS customerName, {Q.text('accountNumber', 'e')} AS accountNumber,
       {Q.text('location', 'e')} AS location, split_part({Q.text('birthDay', 'e')}, '-', 1) AS birthYear
FROM ({Q.ENTITIES}) WHERE {Q.present('birthDay', 'e')}
"""

_LOCATIONS = f"""
SELECT "timestamp", "partition", "offset", {Q.text('accountNumber', 'e')} AS accountNumber, {Q.text('location', 'e')} AS location
FROM ({Q.ENTITIES}) WHERE {Q.present('accountNumber', 'e')} AND NOT {Q.present('birthDay', 'e')}
"""

CUSTOMER_DEPOSITS_SQL = f"""
SELECT d.accountNumber, d.amount, d.dateAndTime, c.customerName, c.accountNumber AS customerNumber
FROM ({BANK_DEPOSITS_SQL}) d JOIN ({_BANK_CUSTOMERS}) c ON d.accountNumber = c.accountNumber
WHERE d.amount > 200
"""

WITHDRAWAL_LOCATIONS_SQL = f"""
SELECT w.accountNumber, w.amount, w.dateAndTime, w.transactionId, a.transactionDate, a.atmLocation
FROM (SELECT {Q.string('accountNumber')} AS accountNumber, {Q.number('amount')} AS amount,
             {Q.string('dateAndTime')} AS dateAndTime, {Q.integer('transactionId')} AS transactionId
      FROM ({Q.json_objects('broker_log', WITHDRAWALS)})) w
JOIN (SELECT {Q.string('transactionDate')} AS transactionDate, {Q.integer('transactionId')} AS transactionId,
             {Q.string('atmLocation')} AS atmLocation
      FROM ({Q.json_objects('broker_log', ATM_WITHDRAWALS)})) a
  ON w.transactionId = a.transactionId
"""

CUSTOMER_LOCATIONS_SQL = f"SELECT accountNumber, location FROM ({_LOCATIONS})"

CUSTOMER_ATTRIBUTES_SQL = f"SELECT accountNumber, location, birthYear FROM ({_BANK_CUSTOMERS})"

CURRENT_COUNTRY_SQL = f"""
SELECT l.accountNumber AS locationAccountNumber, l.location, c.accountNumber AS customerAccountNumber,
       c.location AS homeLocation, c.birthYear
FROM ({_LOCATIONS}) l JOIN ({_BANK_CUSTOMERS}) c ON l.accountNumber = c.accountNumber
"""

TRAVELING_CUSTOMERS_SQL = f"SELECT * FROM ({CURRENT_COUNTRY_SQL}) WHERE location <> homeLocation"

CUSTOMERS_CURRENTLY_AWAY_SQL = f"""
WITH l AS (SELECT accountNumber, location FROM (
  SELECT *, row_number() OVER (PARTITION BY accountNumber ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) rn
  FROM ({_LOCATIONS}) WHERE accountNumber IS NOT NULL) WHERE rn = 1),
c AS (SELECT accountNumber, location AS homeLocation, birthYear FROM (
  SELECT *, row_number() OVER (PARTITION BY accountNumber ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) rn
  FROM ({_BANK_CUSTOMERS}) WHERE accountNumber IS NOT NULL) WHERE rn = 1)
SELECT l.accountNumber, l.location, c.homeLocation, c.birthYear FROM l JOIN c USING (accountNumber)
WHERE l.location <> c.homeLocation
"""

_MOVEMENTS = f"""
SELECT * FROM (
  SELECT topic, "partition", "offset", {Q.string('accountNumber')} AS accountNumber,
         {_month_form_sql(Q.string('dateAndTime'))} AS event_time,
         CASE WHEN topic = '{DEPOSITS}' THEN 1.0 ELSE -1.0 END * {Q.number('amount')} AS amount
  FROM ({Q.json_objects('broker_log', where=f"topic IN ('{DEPOSITS}', '{WITHDRAWALS}')")})
) WHERE accountNumber IS NOT NULL AND event_time IS NOT NULL AND amount IS NOT NULL
"""

RUNNING_ACCOUNT_BALANCE_SQL = f"""
SELECT topic, "partition", "offset", accountNumber, event_time, amount,
       sum(amount) OVER (PARTITION BY accountNumber ORDER BY event_time, topic, "partition", "offset"
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance
FROM ({_MOVEMENTS})
"""

DAILY_ACCOUNT_FLOWS_SQL = f"""
SELECT accountNumber, {Q.utc_day('event_time')} AS day,
       count(*) FILTER (WHERE topic = '{DEPOSITS}') AS deposits,
       count(*) FILTER (WHERE topic = '{WITHDRAWALS}') AS withdrawals,
       coalesce(sum(amount) FILTER (WHERE topic = '{DEPOSITS}'), 0.0) AS deposit_total,
       coalesce(-sum(amount) FILTER (WHERE topic = '{WITHDRAWALS}'), 0.0) AS withdrawal_total,
       coalesce(sum(amount) FILTER (WHERE topic = '{DEPOSITS}'), 0.0) - coalesce(-sum(amount) FILTER (WHERE topic = '{WITHDRAWALS}'), 0.0) AS net
FROM ({_MOVEMENTS}) GROUP BY ALL
"""

FORGET_SUBJECTS_SQL = f"""
SELECT d.topic, d."partition", d."offset", {Q.text('accountNumber', 'd.v')} AS accountNumber,
       k.subject IS NOT NULL AS readable, CASE WHEN k.subject IS NOT NULL THEN d.v END AS value
FROM ({Q.json_objects('broker_log', DEPOSITS)}) d
LEFT JOIN (SELECT DISTINCT subject FROM subject_keys) k ON {Q.text('accountNumber', 'd.v')} = k.subject
WHERE {Q.present('accountNumber', 'd.v')}
"""


def orphan_atm_withdrawals(log: DataFrame) -> DataFrame:
    """ATM withdrawal records whose transaction id matches no bank
    withdrawal (null ids included), for reconciliation."""
    w = json_records(log, WITHDRAWALS).select(J.integer("v", "transactionId").alias("transactionId"))
    w = w.filter(F.col("transactionId").isNotNull())
    a = json_records(log, ATM_WITHDRAWALS)
    a = distinct_records(
        a.select(
            *RECORD_ID,
            J.integer("v", "transactionId").alias("transactionId"),
            J.string("v", "transactionDate").alias("transactionDate"),
            J.string("v", "atmLocation").alias("atmLocation"),
        )
    )
    return find_unmatched(a, w, "transactionId").select(
        "topic", "partition", "offset", "transactionId", "transactionDate", "atmLocation"
    )


def orphan_atm_withdrawals_job(spark: SparkSession, tables: str) -> DataFrame:
    return orphan_atm_withdrawals(load_log(spark, tables, "broker_log"))


ORPHAN_ATM_WITHDRAWALS_SQL = f"""
SELECT topic, "partition", "offset", {Q.integer('transactionId')} AS transactionId,
       {Q.string('transactionDate')} AS transactionDate, {Q.string('atmLocation')} AS atmLocation
FROM ({Q.json_objects('broker_log', ATM_WITHDRAWALS)}) a
WHERE {Q.integer('transactionId')} IS NULL OR {Q.integer('transactionId')} NOT IN (
  SELECT {Q.integer('transactionId')} FROM ({Q.json_objects('broker_log', WITHDRAWALS)})
  WHERE {Q.integer('transactionId')} IS NOT NULL)
"""

WITHDRAWALS_AWAY_FROM_CUSTOMER_SQL = f"""
WITH w AS (SELECT {Q.string('accountNumber')} AS accountNumber, {Q.number('amount')} AS amount, {Q.integer('transactionId')} AS transactionId
           FROM ({Q.json_objects('broker_log', WITHDRAWALS)})),
a AS (SELECT "timestamp" AS atm_time, {Q.integer('transactionId')} AS transactionId, {Q.string('atmLocation')} AS atmLocation
      FROM ({Q.json_objects('broker_log', ATM_WITHDRAWALS)}))
SELECT w.accountNumber, w.amount, w.transactionId, a.atmLocation, a.atm_time, l.location, l."timestamp" AS reported_time
FROM w JOIN a ON w.transactionId = a.transactionId
JOIN LATERAL (SELECT location, "timestamp" FROM ({_LOCATIONS}) l
              WHERE l.accountNumber = w.accountNumber AND l.location IS NOT NULL AND l."timestamp" <= a.atm_time
              ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC LIMIT 1) l ON true
WHERE a.atmLocation <> l.location
"""
