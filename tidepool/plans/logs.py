"""Jobs over whole message logs: reading, de-duplicating, subscribing by
pattern, resuming from committed offsets, consumer lag, compaction,
retention, payload shapes, time normalisation and change-event decoding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions import changes as C
from tidepool.functions import json as J
from tidepool.functions.columns import epoch_millis, event_time, seconds_between, utc_day
from tidepool.operators.joins import broadcast_small
from tidepool.operators.maintenance import compact, dedupe, retain
from tidepool.operators.records import json_records, merge_streams
from tidepool.plans import _sql as Q
from tidepool.plans._run import stream_to_table
from tidepool.sources.log import LOG_COLUMNS, RECORD_ID, distinct_records, end_positions, matching_topics, of_topic, of_topics, read_log, stream_log
from tidepool.streaming.runner import job_dir, new_run_dir, run_available, start_to_files
from tidepool.streaming.tables import table_exists
from tidepool.tables import load, load_log, table_path

ARRIVALS_PATTERN = r"^transit\.station\.arrivals\..+"
TURNSTILE = "transit.station.turnstile"
WEATHER = "transit.weather"

# Topics whose JSON values carry an event time, and the member holding it.
TIME_MEMBERS = {
    "risk-events": "riskDate",
    "bank-deposits": "dateAndTime",
    "bank-withdrawals": "dateAndTime",
    "atm-withdrawals": "transactionDate",
    "clickevents": "timestamp",
    "pages": "created",
}


def read_topic_records(log: DataFrame, topic: str) -> DataFrame:
    """Every record of one topic, once, with the log columns unchanged."""
    return distinct_records(of_topic(log, topic).select(*LOG_COLUMNS)).select(*LOG_COLUMNS)


def topic_pattern_records(log: DataFrame, pattern: str = ARRIVALS_PATTERN) -> DataFrame:
    """Per topic whose whole name matches ``pattern``: distinct records and
    the first and last record times."""
    recs = distinct_records(matching_topics(log, pattern).select(*RECORD_ID, "timestamp"))
    return recs.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time")
    )


def merge_transit_streams(log: DataFrame) -> DataFrame:
    """Arrival, turnstile and weather topics as one stream with a ``kind``
    label, from one scan; duplicates across topics are kept."""
    kind = F.when(F.col("topic") == TURNSTILE, "turnstile").when(F.col("topic") == WEATHER, "weather").when(F.col("topic").rlike(ARRIVALS_PATTERN), "arrival")
    rows = log.filter(F.col("topic").startswith("transit.")).select(kind.alias("kind"), *RECORD_ID, "timestamp", F.col("value").cast("string").alias("value"))
    return distinct_records(rows.filter(F.col("kind").isNotNull())).select("kind", "topic", "partition", "offset", "timestamp", "value")


def latest_commits(commits: DataFrame) -> DataFrame:
    """Per (group, topic, partition), the committed offset of the latest
    commit (ties: the larger offset)."""
    return commits.groupBy("group_id", "topic", "partition").agg(
        F.max_by("committed_offset", F.struct("commit_time", "committed_offset")).alias("committed_offset")
    )


def resume_from_commits(logs: list[DataFrame], commits: DataFrame, group: str) -> DataFrame:
    """Records of the group's topics at or after its committed position in
    each partition; partitions without a commit start from the earliest.

    The group's topic list is small (one name per subscribed topic), so it is
    collected and pushed into the log scans as ``topic IN (...)``. The
    positions have one row per partition the group reads, a bound set by the
    topics' configuration, and are broadcast: a shuffle join on (topic,
    partition) would send each whole partition to one task.
    """
    mine = latest_commits(commits.filter(F.col("group_id") == group))
    topics = [r["topic"] for r in mine.select("topic").distinct().collect()]
    recs = merge_streams(*[of_topics(lg, topics).select(*LOG_COLUMNS) for lg in logs])
    pos = mine.select("topic", "partition", F.col("committed_offset").alias("__pos"))
    j = recs.join(broadcast_small(pos), ["topic", "partition"], "left")
    kept = j.filter(F.col("__pos").isNull() | (F.col("offset") >= F.col("__pos")))
    return distinct_records(kept.select(*LOG_COLUMNS)).select(*LOG_COLUMNS)


def follow_from_latest(spark: SparkSession, path: str, run: str, since: str | None = None) -> DataFrame:
    """Records appended to the stored log ``path`` after this consumer's first
    start, handled so far.

    The first call fixes where each partition ended and keeps that in the
    folder ``run``, with the progress of the stream. Later calls go on behind
    the last record handled, so none is skipped or repeated. A partition that
    was not there at the start is read from its first record. The positions
    have one row per stored partition and are broadcast.
    """
    if not table_exists(spark, f"{run}/start"):
        end_positions(read_log(spark, path), since).write.mode("overwrite").parquet(f"{run}/start")
    start = spark.read.schema("topic string, partition int, start bigint").parquet(f"{run}/start")
    joined = stream_log(spark, path).join(broadcast_small(start), ["topic", "partition"], "left")
    new = joined.filter(F.col("start").isNull() | (F.col("offset") >= F.col("start"))).select(*LOG_COLUMNS)
    run_available(start_to_files(distinct_records(new), f"{run}/table", f"{run}/checkpoint"))
    return spark.read.schema(new.schema).parquet(f"{run}/table")


def consumer_lag(logs: list[DataFrame], commits: DataFrame, offsets_per_bucket: int = 1 << 20) -> DataFrame:
    """Per (group, topic, partition) in the commits: the committed offset,
    the end offset (last offset + 1) and the lag in records at or above the
    committed offset.

    Offsets are not dense, so lag counts records. Counting is bucketed:
    per-bucket record counts (a partial aggregate) cover the buckets above a
    commit, and only the records of the commit's own bucket are compared one
    by one, so a partition's records are never gathered in one task. The
    commits have one row per group and partition (a bound set by
    configuration, not by the data) and are broadcast to the record scan.
    """
    recs = distinct_records(merge_streams(*[lg.select(*RECORD_ID) for lg in logs]))
    recs = recs.withColumn("__b", F.floor(F.col("offset") / F.lit(offsets_per_bucket)))
    buckets = recs.groupBy("topic", "partition", "__b").agg(F.count(F.lit(1)).alias("__n"), F.max("offset").alias("__max"))
    ends = buckets.groupBy("topic", "partition").agg((F.max("__max") + 1).alias("end_offset"))
    cur = latest_commits(commits).withColumn("__cb", F.floor(F.col("committed_offset") / F.lit(offsets_per_bucket)))
    above = (
        cur.join(buckets, ["topic", "partition"], "inner")
        .filter(F.col("__b") > F.col("__cb"))
        .groupBy("group_id", "topic", "partition")
        .agg(F.sum("__n").alias("__above"))
    )
    inside = (
        recs.join(broadcast_small(cur.withColumnRenamed("__cb", "__b")), ["topic", "partition", "__b"], "inner")
        .filter(F.col("offset") >= F.col("committed_offset"))
        .groupBy("group_id", "topic", "partition")
        .agg(F.count(F.lit(1)).alias("__inside"))
    )
    out = (
        cur.join(ends, ["topic", "partition"], "left")
        .join(above, ["group_id", "topic", "partition"], "left")
        .join(inside, ["group_id", "topic", "partition"], "left")
    )
    lag = (F.coalesce("__above", F.lit(0)) + F.coalesce("__inside", F.lit(0))).cast("bigint")
    return out.select("group_id", "topic", "partition", "committed_offset", "end_offset", lag.alias("lag"))


def schema_drift(log: DataFrame) -> DataFrame:
    """Per topic, partition and payload shape: records, first and last
    offset.

    Per record only Spark's native ``schema_of_variant`` runs; records are
    counted per (topic, partition, schema), and the readable shape text is
    derived once per distinct schema from one sample value, then the counts
    are summed per shape (different number types share one shape).
    """
    recs = log.select(*RECORD_ID, F.col("value").cast("string").alias("value"))
    recs = recs.select("*", J.parse_whole("value").alias("v"))
    sig = F.when(F.col("value").isNull(), "null").when(F.col("v").isNull(), "not_json").otherwise(F.schema_of_variant("v"))
    recs = recs.select(*RECORD_ID, "value", sig.alias("sig"))
    counts = distinct_records(recs.select(*RECORD_ID, "sig")).groupBy("topic", "partition", "sig").agg(
        F.count(F.lit(1)).alias("records"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset")
    )
    samples = recs.groupBy("sig").agg(F.any_value("value").alias("value"))
    shapes = samples.select("sig", J.shape(F.col("value"), J.parse_whole("value")).alias("shape"))
    j = counts.join(shapes, "sig", "inner")
    return j.groupBy("topic", "partition", "shape").agg(
        F.sum("records").alias("records"), F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset")
    )


def topic_partition_sizes(logs: list[DataFrame]) -> DataFrame:
    """Records and bytes per topic, partition and UTC day, and the bytes left
    if all earlier days were deleted."""
    size = F.coalesce(F.octet_length("key"), F.lit(0)) + F.coalesce(F.octet_length("value"), F.lit(0))
    days = None
    for log in logs:
        rows = distinct_records(log.select(*RECORD_ID, utc_day("timestamp").alias("day"), size.cast("bigint").alias("size")))
        own = rows.groupBy("topic", "partition", "day").agg(F.count(F.lit(1)).alias("records"), F.sum("size").alias("bytes"))
        days = own if days is None else days.unionByName(own)
    days = days.groupBy("topic", "partition", "day").agg(F.sum("records").alias("records"), F.sum("bytes").alias("bytes"))
    later = Window.partitionBy("topic", "partition").orderBy(F.desc("day"))
    return days.withColumn("bytes_kept", F.sum("bytes").over(later))


def normalized_event_times(broker_log: DataFrame, transit_log: DataFrame) -> DataFrame:
    """The event time each record carries, in one timestamp type, and how
    far the record time trails it."""
    recs = json_records(broker_log, list(TIME_MEMBERS), objects_only=False, with_value=True)
    member = None
    for topic, name in TIME_MEMBERS.items():
        pick = J.as_text("v", name)
        member = F.when(F.col("topic") == topic, pick) if member is None else member.when(F.col("topic") == topic, pick)
    is_obj = J.is_object(F.col("value"), F.col("v"))
    broker = recs.select(*RECORD_ID, "timestamp", F.when(is_obj, member).alias("raw"))
    broker = broker.withColumn("event_time", event_time(F.col("raw")))
    key = transit_log.select(*RECORD_ID, "timestamp", F.col("key").cast("string").alias("k"))
    kv = J.parse("k")
    transit = key.select(*RECORD_ID, "timestamp", F.when(J.is_object(F.col("k"), kv), J.as_text(kv, "timestamp")).alias("raw"))
    transit = transit.withColumn("event_time", F.when(F.col("raw").rlike(r"^-?[0-9]{1,18}$"), epoch_millis(F.col("raw"))))
    both = distinct_records(broker.unionByName(transit))
    return both.select(*RECORD_ID, "raw", "event_time", seconds_between("timestamp", "event_time").alias("delay_seconds"))


def decode_change_events(change_log: DataFrame) -> DataFrame:
    """Every change record with its decode status, set name, member count and
    first entity."""
    out = C.decode_change_events(change_log)
    return distinct_records(out).select("topic", "partition", "offset", "status", "set_name", "members", "entity")


ENTITY_COLUMNS = {
    "reservation": ["reservationId", "customerId", "customerName", "truckNumber", "reservationDate",
                    "checkInStatus", "origin", "destination"],
    "payment": ["reservationId", "customerName", "date", "amount"],
    "customer": ["customerName", "email", "phone", "birthDay", "accountNumber", "location"],
    "customer_location": ["accountNumber", "location"],
    "other": [],
}
# Members that are not plain text.
ENTITY_TYPES = {
    "reservationDate": event_time,
    "date": event_time,
    "birthDay": lambda text: text.try_cast("date"),
    "amount": lambda text: text.try_cast("decimal(18,2)"),
}


def split_entities(change_log: DataFrame) -> DataFrame:
    """Each decodable change record with its entity type by marker fields."""
    ents = C.entities(change_log).withColumn("entity_type", C.entity_type(F.col("e")))
    return distinct_records(ents.select(*RECORD_ID, "entity_type", "entity"))


def write_entity_tables(typed: DataFrame, path: str) -> None:
    """One table per entity type, each with that entity's typed columns;
    entities of other types keep their JSON text."""
    e = J.parse("entity")
    for kind, cols in ENTITY_COLUMNS.items():
        rows = typed.filter(F.col("entity_type") == kind)
        typed_cols = [ENTITY_TYPES.get(c, lambda text: text)(J.as_text(e, c)).alias(c) for c in cols]
        rows = rows.select(*RECORD_ID, *typed_cols, *([] if cols else ["entity"]))
        rows.write.parquet(f"{path}/{kind}")


# ---- jobs over a folder of tables -------------------------------------------------


def read_topic_records_job(spark: SparkSession, tables: str, topic: str = "check-in") -> DataFrame:
    """Stream one topic from its oldest record into a table (checkpointed)."""
    stream = read_topic_records(stream_log(spark, table_path(tables, "broker_log")), topic)
    return stream_to_table(spark, "read_topic_records", stream)


def dedupe_records_job(spark: SparkSession, tables: str) -> DataFrame:
    run = new_run_dir(spark, "dedupe_records")
    dedupe(load_log(spark, tables, "broker_log")).write.parquet(f"{run}/table")
    return spark.read.parquet(f"{run}/table")


def topic_pattern_records_job(spark: SparkSession, tables: str) -> DataFrame:
    return topic_pattern_records(load_log(spark, tables, "transit_log"))


def merge_transit_streams_job(spark: SparkSession, tables: str) -> DataFrame:
    return merge_transit_streams(load_log(spark, tables, "transit_log"))


def resume_from_commits_job(spark: SparkSession, tables: str, group: str = "bank-audit") -> DataFrame:
    logs = [load_log(spark, tables, "broker_log"), load_log(spark, tables, "change_log")]
    return resume_from_commits(logs, load(spark, tables, "offset_commits"), group)


def topic_partition_sizes_job(spark: SparkSession, tables: str) -> DataFrame:
    return topic_partition_sizes([load_log(spark, tables, t) for t in ("broker_log", "change_log", "transit_log")])


def follow_from_latest_job(spark: SparkSession, tables: str) -> DataFrame:
    """Transit records appended since 16 June 2025, when the consumer starts."""
    return follow_from_latest(spark, table_path(tables, "transit_log"), job_dir(spark, "follow_from_latest"), "2025-06-16T00:00:00Z")


def consumer_lag_job(spark: SparkSession, tables: str) -> DataFrame:
    logs = [load_log(spark, tables, t) for t in ("broker_log", "change_log", "transit_log")]
    return consumer_lag(logs, load(spark, tables, "offset_commits"))


def compact_topic_job(spark: SparkSession, tables: str) -> DataFrame:
    run = new_run_dir(spark, "compact_topic")
    compact(load_log(spark, tables, "broker_log")).write.parquet(f"{run}/table")
    return spark.read.parquet(f"{run}/table")


def retain_topic_job(spark: SparkSession, tables: str) -> DataFrame:
    return retain(load_log(spark, tables, "broker_log"), "2025-06-30T00:00:00Z", "7 days", 1048576)


def schema_drift_job(spark: SparkSession, tables: str) -> DataFrame:
    return schema_drift(load_log(spark, tables, "broker_log"))


def normalized_event_times_job(spark: SparkSession, tables: str) -> DataFrame:
    return normalized_event_times(load_log(spark, tables, "broker_log"), load_log(spark, tables, "transit_log"))


def decode_change_events_job(spark: SparkSession, tables: str) -> DataFrame:
    return decode_change_events(load_log(spark, tables, "change_log"))


def split_entities_job(spark: SparkSession, tables: str) -> DataFrame:
    """Write one typed table per entity type and return the record types."""
    run = new_run_dir(spark, "split_entities")
    typed = split_entities(load_log(spark, tables, "change_log"))
    typed.write.parquet(f"{run}/typed")
    typed = spark.read.parquet(f"{run}/typed")
    write_entity_tables(typed, f"{run}/entities")
    return typed.select("topic", "partition", "offset", "entity_type")


# ---- expected answers in DuckDB SQL over the same tables -----------------------------

_LOG = 'SELECT DISTINCT ON (topic, "partition", "offset") key, value, topic, "partition", "offset", "timestamp" FROM {t} {w}'

READ_TOPIC_RECORDS_SQL = _LOG.format(t="broker_log", w="WHERE topic = 'check-in'")

TOPIC_PARTITION_SIZES_SQL = f"""
WITH r AS ({' UNION ALL '.join('(' + _LOG.format(t=t, w="") + ')' for t in ("broker_log", "change_log", "transit_log"))}),
d AS (SELECT topic, "partition", CAST("timestamp" AS DATE) AS day, count(*) AS records,
             CAST(sum(coalesce(octet_length(key), 0) + coalesce(octet_length(value), 0)) AS BIGINT) AS bytes FROM r GROUP BY ALL)
SELECT *, CAST(sum(bytes) OVER (PARTITION BY topic, "partition" ORDER BY day DESC) AS BIGINT) AS bytes_kept FROM d
"""

DEDUPE_RECORDS_SQL = _LOG.format(t="broker_log", w="")

TOPIC_PATTERN_RECORDS_SQL = f"""
SELECT topic, count(*) AS records, min("timestamp") AS first_time, max("timestamp") AS last_time
FROM ({Q.topic_records('transit_log', where="regexp_full_match(topic, 'transit\\.station\\.arrivals\\..+')")}) GROUP BY topic
"""

MERGE_TRANSIT_STREAMS_SQL = f"""
SELECT CASE WHEN starts_with(topic, 'transit.station.arrivals.') THEN 'arrival'
            WHEN topic = '{TURNSTILE}' THEN 'turnstile' ELSE 'weather' END AS kind,
       topic, "partition", "offset", "timestamp", v AS value
FROM ({Q.topic_records('transit_log', where=f"(regexp_full_match(topic, 'transit\\.station\\.arrivals\\..+') OR topic IN ('{TURNSTILE}', '{WEATHER}'))")})
"""

_LATEST_COMMITS = """
SELECT group_id, topic, "partition", arg_max(committed_offset, (commit_time, committed_offset)) AS committed_offset
FROM offset_commits GROUP BY ALL
"""

RESUME_FROM_COMMITS_SQL = f"""
WITH c AS ({_LATEST_COMMITS}), g AS (SELECT * FROM c WHERE group_id = 'bank-audit'),
r AS (SELECT * FROM ({_LOG.format(t='broker_log', w='')}) UNION ALL SELECT * FROM ({_LOG.format(t='change_log', w='')}))
SELECT DISTINCT ON (r.topic, r."partition", r."offset") r.key, r.value, r.topic, r."partition", r."offset", r."timestamp"
FROM r LEFT JOIN g ON r.topic = g.topic AND r."partition" = g."partition"
WHERE r.topic IN (SELECT topic FROM g) AND (g.committed_offset IS NULL OR r."offset" >= g.committed_offset)
"""

FOLLOW_FROM_LATEST_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") key, value, topic, "partition", "offset", "timestamp"
FROM transit_log JOIN (
  SELECT topic, "partition", min("offset") AS start FROM transit_log
  WHERE "timestamp" >= TIMESTAMPTZ '2025-06-16 00:00:00+00' GROUP BY ALL) USING (topic, "partition")
WHERE "offset" >= start
"""

CONSUMER_LAG_SQL = f"""
WITH c AS ({_LATEST_COMMITS}),
r AS (SELECT DISTINCT topic, "partition", "offset" FROM (
  SELECT topic, "partition", "offset" FROM broker_log UNION ALL SELECT topic, "partition", "offset" FROM change_log
  UNION ALL SELECT topic, "partition", "offset" FROM transit_log))
SELECT c.group_id, c.topic, c."partition", c.committed_offset,
       (SELECT max("offset") + 1 FROM r WHERE r.topic = c.topic AND r."partition" = c."partition") AS end_offset,
       (SELECT count(*) FROM r WHERE r.topic = c.topic AND r."partition" = c."partition" AND r."offset" >= c.committed_offset) AS lag
FROM c
"""

COMPACT_TOPIC_SQL = f"""
WITH d AS ({_LOG.format(t='broker_log', w='')})
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) AS rn FROM d WHERE key IS NOT NULL
) WHERE rn = 1 AND value IS NOT NULL
UNION ALL SELECT *, 1 FROM d WHERE key IS NULL
"""
COMPACT_TOPIC_SQL = f'SELECT key, value, topic, "partition", "offset", "timestamp" FROM ({COMPACT_TOPIC_SQL})'

RETAIN_TOPIC_SQL = f"""
SELECT key, value, topic, "partition", "offset", "timestamp" FROM (
  SELECT *, sum(coalesce(octet_length(key), 0) + coalesce(octet_length(value), 0))
            OVER (PARTITION BY topic, "partition" ORDER BY "offset" DESC ROWS UNBOUNDED PRECEDING) AS run
  FROM ({_LOG.format(t='broker_log', w='')})
) WHERE run <= 1048576 AND "timestamp" >= TIMESTAMPTZ '2025-06-30 00:00:00+00' - INTERVAL 7 DAY
"""


def _shape_type_sql(t: str) -> str:
    return (f"CASE {t} WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' "
            f"WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END")


SCHEMA_DRIFT_SQL = f"""
SELECT topic, "partition", shape, count(*) AS records, min("offset") AS first_offset, max("offset") AS last_offset FROM (
  SELECT topic, "partition", "offset",
    CASE WHEN v IS NULL THEN 'null' WHEN NOT json_valid(v) THEN 'not_json'
         WHEN json_type(v) = 'OBJECT' THEN array_to_string(list_sort(list_transform(json_keys(v),
              lambda k: k || ':' || {_shape_type_sql("json_type(v, '$.\"' || k || '\"')")})), ',')
         ELSE {_shape_type_sql('json_type(v)')} END AS shape
  FROM ({Q.topic_records('broker_log')})
) GROUP BY ALL
"""

_RAW_MEMBER = "CASE topic " + " ".join(f"WHEN '{t}' THEN {Q.text(m)}" for t, m in TIME_MEMBERS.items()) + " END"
_ISO = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})$"

NORMALIZED_EVENT_TIMES_SQL = f"""
WITH b AS (
  SELECT topic, "partition", "offset", "timestamp",
         CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN {_RAW_MEMBER} END AS raw
  FROM ({Q.topic_records('broker_log', where="topic IN (" + ", ".join(f"'{t}'" for t in TIME_MEMBERS) + ")")})
), bt AS (
  SELECT *, coalesce(CASE WHEN regexp_matches(raw, '{_ISO}') THEN TRY_CAST(raw AS TIMESTAMPTZ) END,
                     timezone('UTC', try_strptime(raw, '%b %-d, %Y, %-I:%M:%S %p'))) AS event_time FROM b
), t AS (
  SELECT topic, "partition", "offset", "timestamp",
         CASE WHEN json_valid(k) AND json_type(k) = 'OBJECT' THEN {Q.text('timestamp', 'k')} END AS raw
  FROM ({Q.topic_records('transit_log')})
), tt AS (
  SELECT *, CASE WHEN regexp_full_match(raw, '-?[0-9]{{1,18}}') THEN make_timestamptz(CAST(raw AS BIGINT) * 1000) END AS event_time FROM t
)
SELECT topic, "partition", "offset", raw, event_time,
       CAST(trunc((epoch_us("timestamp") - epoch_us(event_time)) / 1000000) AS BIGINT) AS delay_seconds
FROM (SELECT * FROM bt UNION ALL SELECT * FROM tt)
"""

DECODE_CHANGE_EVENTS_SQL = f"""
WITH r AS ({Q.topic_records('change_log')}),
o AS (SELECT *, coalesce(try(json_valid(v) AND json_type(v) = 'OBJECT'), false) AS obj FROM r),
e AS (
  SELECT *,
         CASE WHEN obj AND try(json_type(v, '$.zSetEntries')) = 'ARRAY'
              THEN try(json_array_length(v, '$.zSetEntries')) END AS members,
         CASE WHEN obj AND try(json_type(v, '$.zSetEntries[0].element')) = 'VARCHAR'
              THEN try(decode(try(from_base64(json_extract_string(v, '$.zSetEntries[0].element'))))) END AS ent,
         CASE WHEN obj AND try(json_type(v, '$.key')) = 'VARCHAR'
              THEN try(decode(try(from_base64(json_extract_string(v, '$.key'))))) END AS set_name
  FROM o
)
SELECT topic, "partition", "offset",
  CASE WHEN v IS NULL THEN 'null_value' WHEN NOT obj THEN 'bad_envelope'
       WHEN members IS NULL OR members = 0 THEN 'no_member' WHEN ent IS NULL THEN 'bad_element' ELSE 'ok' END AS status,
  set_name, CAST(members AS INTEGER) AS members,
  CASE WHEN obj AND members > 0 THEN ent END AS entity
FROM e
"""

SPLIT_ENTITIES_SQL = f"""
WITH d AS ({DECODE_CHANGE_EVENTS_SQL})
SELECT topic, "partition", "offset",
  CASE WHEN {Q.present('reservationDate', 'entity')} THEN 'reservation'
       WHEN {Q.present('amount', 'entity')} THEN 'payment'
       WHEN {Q.present('birthDay', 'entity')} THEN 'customer'
       WHEN {Q.present('email', 'entity')} THEN 'customer'
       WHEN {Q.present('accountNumber', 'entity')} THEN 'customer_location'
       ELSE 'other' END AS entity_type
FROM d WHERE status = 'ok' AND coalesce(try(json_valid(entity) AND json_type(entity) = 'OBJECT'), false)
"""


def replayed_records(log: DataFrame) -> DataFrame:
    """Per topic and partition: records stored more than once and the number
    of extra copies, to watch a log's replay rate. Counting by record id is a
    partial aggregate, so copies are never gathered in one task."""
    per_record = log.groupBy(*RECORD_ID).agg(F.count(F.lit(1)).alias("__n"))
    dup = per_record.filter(F.col("__n") > 1)
    return dup.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("replayed_records"), F.sum(F.col("__n") - 1).alias("extra_copies")
    )


def replayed_records_job(spark: SparkSession, tables: str) -> DataFrame:
    logs = [load_log(spark, tables, t) for t in ("broker_log", "change_log", "transit_log")]
    return replayed_records(merge_streams(*[lg.select(*RECORD_ID) for lg in logs]))


REPLAYED_RECORDS_SQL = """
SELECT topic, "partition", count(*) AS replayed_records, CAST(sum(n - 1) AS BIGINT) AS extra_copies FROM (
  SELECT topic, "partition", "offset", count(*) AS n FROM (
    SELECT topic, "partition", "offset" FROM broker_log UNION ALL SELECT topic, "partition", "offset" FROM change_log
    UNION ALL SELECT topic, "partition", "offset" FROM transit_log)
  GROUP BY ALL HAVING count(*) > 1
) GROUP BY ALL
"""
