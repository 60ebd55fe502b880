"""Customer risk: customers from change events joined to risk scores.

The customer side comes from the change-event topic (entities with an
``email``); ``birthYear`` is the text of ``birthDay`` before its first ``-``.
The score side is the ``risk-events`` topic. Both sides work on batch tables
and on streams; the streaming job keeps both join sides in state, so a
customer record that arrives after its risk events still pairs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions import changes as C
from tidepool.functions import json as J
from tidepool.functions.columns import utc_day
from tidepool.operators.joins import join_streams
from tidepool.operators.records import json_records
from tidepool.operators.windows import neighbor, running_total
from tidepool.plans import _sql as Q
from tidepool.plans._run import read_json_topic, stream_to_table, stream_to_topic
from tidepool.sinks.topics import keyed_json
from tidepool.sources.log import RECORD_ID, distinct_records, of_topic, stream_log
from tidepool.tables import load_log, table_path

RISK_TOPIC = "risk-events"
RISK_OUT_TOPIC = "risk-by-birth-year"
CUSTOMER_DETAILS = ["customerName", "phone", "birthDay", "accountNumber", "location"]
RISK_JOIN_SCHEMA = "email string, birthYear string, customer string, score double"


def birth_year(birth_day):
    """Text before the first '-' (all of it when there is none)."""
    return F.substring_index(birth_day, "-", 1)


def customer_records(change_log: DataFrame) -> DataFrame:
    """Customer entities that carry an email, one row per distinct record,
    with the record id and timestamp."""
    ents = C.entities(of_topic(change_log, C.CHANGE_TOPIC))
    ents = ents.filter(J.present("e", "email"))
    out = ents.select(
        *RECORD_ID,
        "timestamp",
        J.as_text("e", "email").alias("email"),
        birth_year(J.as_text("e", "birthDay")).alias("birthYear"),
    )
    return distinct_records(out)


def customer_birth_years(change_log: DataFrame) -> DataFrame:
    """``email, birthYear`` for every customer record with an email."""
    return customer_records(change_log).select("email", "birthYear")


def risk_records(broker_log: DataFrame) -> DataFrame:
    """Risk events with a customer, one row per distinct record: customer
    text as sent, score as a double when it is a JSON number, riskDate."""
    recs = json_records(broker_log, RISK_TOPIC).filter(J.present("v", "customer"))
    out = recs.select(
        *RECORD_ID,
        "timestamp",
        J.as_text("v", "customer").alias("customer"),
        J.number("v", "score").alias("score"),
        J.as_text("v", "riskDate").alias("riskDate"),
    )
    return distinct_records(out)


def risk_scores(broker_log: DataFrame) -> DataFrame:
    """Risk events with a customer: the email text as sent and the score when
    it is a JSON number."""
    return risk_records(broker_log).select("customer", "score")


def join_risk(customers: DataFrame, risk: DataFrame) -> DataFrame:
    """Inner, many-to-many join on exact email text."""
    return join_streams(risk, customers, "customer", "email").select("email", "birthYear", "customer", "score")


def risk_by_birth_year(change_log: DataFrame, broker_log: DataFrame) -> DataFrame:
    """Every (customer record, risk record) pair with equal email."""
    return join_risk(customer_birth_years(change_log), risk_scores(broker_log))


def risk_by_birth_year_daily(change_log: DataFrame, broker_log: DataFrame) -> DataFrame:
    """Per birth year and UTC day of ``riskDate``: events, distinct customers
    and mean score. Each email takes the birth year of its latest customer
    record, so re-sent customers do not multiply events."""
    cust = customer_records(change_log)
    latest = cust.groupBy("email").agg(
        F.max_by("birthYear", F.struct("timestamp", "partition", "offset")).alias("birthYear")
    )
    risk = risk_records(broker_log)
    risk = risk.withColumn("risk_time", _iso_instant(F.col("riskDate"))).filter(F.col("risk_time").isNotNull())
    joined = risk.join(latest, risk["customer"] == latest["email"], "inner")
    day = F.date_from_unix_date(F.floor(F.unix_micros("risk_time") / F.lit(86_400_000_000)).cast("int"))
    return (
        joined.groupBy(F.col("birthYear"), day.alias("risk_day"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("customer").alias("customers"),
            F.avg("score").alias("avg_score"),
        )
    )


def _iso_instant(col):
    from tidepool.functions.columns import iso_instant

    return iso_instant(col)

def missing_risk_points(change_log: DataFrame, broker_log: DataFrame) -> DataFrame:
    """Risk events that give no scored row in ``risk_by_birth_year``, with the
    first reason that applies: unreadable, no_score, near_match (a customer's
    email differs only by case or outer spaces) or no_customer."""
    emails = customer_birth_years(change_log).select("email").distinct()
    plain = lambda c: F.lower(F.trim(c))
    near = emails.select(plain(F.col("email")).alias("near_email")).distinct()
    recs = json_records(broker_log, RISK_TOPIC, objects_only=False, with_value=True)
    recs = recs.select(*RECORD_ID, F.when(J.is_object(F.col("value"), F.col("v")), F.col("v")).alias("v"))
    events = distinct_records(recs.select(*RECORD_ID, J.as_text("v", "customer").alias("customer"), J.number("v", "score").alias("score")))
    joined = events.join(emails, F.col("customer") == F.col("email"), "left").join(near, plain(F.col("customer")) == F.col("near_email"), "left")
    reason = (
        F.when(F.col("customer").isNull(), "unreadable")
        .when(F.col("score").isNull(), "no_score")
        .when(F.col("email").isNotNull(), F.lit(None))
        .when(F.col("near_email").isNotNull(), "near_match")
        .otherwise("no_customer")
    )
    return joined.select("partition", "offset", "customer", reason.alias("reason")).filter(F.col("reason").isNotNull())


def customer_history(change_log: DataFrame) -> DataFrame:
    """Every version of each customer's details with the time it was valid.

    A record starts a version when a detail differs from the customer's record
    before it; neighbours are found per day, so a customer with very many
    records is spread over tasks.
    """
    ents = C.entities(of_topic(change_log, C.CHANGE_TOPIC)).filter(J.present("e", "email"))
    rows = distinct_records(ents.select(*RECORD_ID, "timestamp", J.as_text("e", "email").alias("email"), *C.text_members(F.col("e"), CUSTOMER_DETAILS)))
    order = ["timestamp", "partition", "offset"]
    details, day = F.struct(*CUSTOMER_DETAILS), utc_day("timestamp")
    versions = neighbor(rows, ["email"], order, details, day, "before").filter(~F.col("before").eqNullSafe(details)).withColumn("one", F.lit(1))
    versions = neighbor(versions, ["email"], order, F.struct("timestamp"), day, "next", after=True)
    versions = running_total(versions, "email", order, "one", day, name="version")
    return versions.select("email", F.col("version").cast("int").alias("version"), *CUSTOMER_DETAILS,
                           F.col("timestamp").alias("valid_from"), F.col("next.timestamp").alias("valid_to"))


# ---- jobs over a folder of tables -------------------------------------------------


def customer_birth_years_job(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the change topic from its oldest record into a table."""
    stream = customer_birth_years(stream_log(spark, table_path(tables, "change_log")))
    return stream_to_table(spark, "customer_birth_years", stream)


def risk_scores_job(spark: SparkSession, tables: str) -> DataFrame:
    return risk_scores(load_log(spark, tables, "broker_log"))


def risk_by_birth_year_job(spark: SparkSession, tables: str) -> DataFrame:
    """Stream both topics from their oldest records, publish each joined row
    as JSON keyed by customer to ``risk-by-birth-year`` (checkpointed, so a
    restart resumes), and return the rows read back from that topic."""
    joined = risk_by_birth_year(
        stream_log(spark, table_path(tables, "change_log")),
        stream_log(spark, table_path(tables, "broker_log")),
    )
    path = stream_to_topic(spark, "risk_by_birth_year", keyed_json(joined, "customer"), RISK_OUT_TOPIC)
    return read_json_topic(spark, path, RISK_OUT_TOPIC, RISK_JOIN_SCHEMA)


def risk_by_birth_year_daily_job(spark: SparkSession, tables: str) -> DataFrame:
    return risk_by_birth_year_daily(load_log(spark, tables, "change_log"), load_log(spark, tables, "broker_log"))


def missing_risk_points_job(spark: SparkSession, tables: str) -> DataFrame:
    return missing_risk_points(load_log(spark, tables, "change_log"), load_log(spark, tables, "broker_log"))


def customer_history_job(spark: SparkSession, tables: str) -> DataFrame:
    return customer_history(load_log(spark, tables, "change_log"))


# ---- expected answers in DuckDB SQL over the same tables -----------------------------

CUSTOMER_ENTITIES_SQL = """
WITH env AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp",
         try(decode(value)) AS v
  FROM change_log WHERE topic = 'redis-server'
), el AS (
  SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT'
                  AND json_type(v, '$.zSetEntries[0].element') = 'VARCHAR'
            THEN try(decode(try(from_base64(json_extract_string(v, '$.zSetEntries[0].element'))))) END AS entity
  FROM env
)
SELECT topic, "partition", "offset", "timestamp", entity FROM el
WHERE entity IS NOT NULL AND json_valid(entity) AND json_type(entity) = 'OBJECT'
"""

CUSTOMER_BIRTH_YEARS_SQL = f"""
WITH ent AS ({CUSTOMER_ENTITIES_SQL})
SELECT json_extract_string(entity, '$.email') AS email,
       split_part(json_extract_string(entity, '$.birthDay'), '-', 1) AS birthYear
FROM ent WHERE coalesce(json_type(entity, '$.email'), 'NULL') <> 'NULL'
"""

RISK_SCORES_SQL = """
WITH r AS (
  SELECT DISTINCT ON (topic, "partition", "offset") try(decode(value)) AS v
  FROM broker_log WHERE topic = 'risk-events'
)
SELECT json_extract_string(v, '$.customer') AS customer,
       CASE WHEN json_type(v, '$.score') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
            THEN CAST(json_extract(v, '$.score') AS DOUBLE) END AS score
FROM r WHERE json_valid(v) AND json_type(v) = 'OBJECT'
  AND coalesce(json_type(v, '$.customer'), 'NULL') <> 'NULL'
"""

RISK_BY_BIRTH_YEAR_SQL = f"""
SELECT c.email, c.birthYear, r.customer, r.score
FROM ({CUSTOMER_BIRTH_YEARS_SQL}) c JOIN ({RISK_SCORES_SQL}) r ON c.email = r.customer
"""

_ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})$"

RISK_BY_BIRTH_YEAR_DAILY_SQL = f"""
WITH c AS (
  SELECT email, birthYear FROM (
    SELECT json_extract_string(entity, '$.email') AS email,
           split_part(json_extract_string(entity, '$.birthDay'), '-', 1) AS birthYear,
           row_number() OVER (PARTITION BY json_extract_string(entity, '$.email')
                              ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
    FROM ({CUSTOMER_ENTITIES_SQL}) WHERE coalesce(json_type(entity, '$.email'), 'NULL') <> 'NULL'
  ) WHERE rn = 1
), r AS (
  SELECT customer, score,
         CASE WHEN regexp_matches(riskDate, '{_ISO_INSTANT}') THEN TRY_CAST(riskDate AS TIMESTAMPTZ) END AS rt
  FROM (
    SELECT DISTINCT ON (topic, "partition", "offset") try(decode(value)) AS v FROM broker_log WHERE topic = 'risk-events'
  ), LATERAL (SELECT json_extract_string(v, '$.customer') AS customer,
                     CASE WHEN json_type(v, '$.score') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
                          THEN CAST(json_extract(v, '$.score') AS DOUBLE) END AS score,
                     json_extract_string(v, '$.riskDate') AS riskDate)
  WHERE json_valid(v) AND json_type(v) = 'OBJECT' AND coalesce(json_type(v, '$.customer'), 'NULL') <> 'NULL'
)
SELECT c.birthYear, CAST(timezone('UTC', r.rt) AS DATE) AS risk_day, count(*) AS events,
       count(DISTINCT r.customer) AS customers, avg(r.score) AS avg_score
FROM r JOIN c ON r.customer = c.email WHERE r.rt IS NOT NULL GROUP BY ALL
"""

MISSING_RISK_POINTS_SQL = f"""
WITH c AS (SELECT DISTINCT email FROM ({CUSTOMER_BIRTH_YEARS_SQL})),
e AS (SELECT "partition", "offset", CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS v
      FROM ({Q.topic_records('broker_log', RISK_TOPIC)})),
r AS (SELECT "partition", "offset", {Q.text('customer')} AS customer, {Q.number('score')} AS score FROM e)
SELECT * FROM (SELECT "partition", "offset", customer,
  CASE WHEN customer IS NULL THEN 'unreadable' WHEN score IS NULL THEN 'no_score'
       WHEN customer IN (SELECT email FROM c) THEN NULL
       WHEN lower(trim(customer)) IN (SELECT lower(trim(email)) FROM c) THEN 'near_match' ELSE 'no_customer' END AS reason FROM r)
WHERE reason IS NOT NULL
"""

CUSTOMER_HISTORY_SQL = f"""
WITH r AS (SELECT "timestamp", "partition", "offset", {Q.text('email', 'entity')} AS email,
                  {', '.join(Q.text(f, 'entity') + ' AS ' + f for f in CUSTOMER_DETAILS)}
           FROM ({CUSTOMER_ENTITIES_SQL}) WHERE {Q.present('email', 'entity')}),
d AS (SELECT *, row({', '.join(CUSTOMER_DETAILS)}) AS details FROM r),
b AS (SELECT *, lag(details) OVER w AS before, row_number() OVER w AS n FROM d WINDOW w AS (PARTITION BY email ORDER BY "timestamp", "partition", "offset"))
SELECT email, CAST(row_number() OVER w AS INTEGER) AS version, {', '.join(CUSTOMER_DETAILS)}, "timestamp" AS valid_from, lead("timestamp") OVER w AS valid_to
FROM b WHERE n = 1 OR before IS DISTINCT FROM details
WINDOW w AS (PARTITION BY email ORDER BY "timestamp", "partition", "offset")
"""
