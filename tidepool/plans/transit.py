"""Transit status: stations, train positions, turnstile counts, weather and
the status board, plus ridership expectations and per-station topics.

Inputs are the ``stops`` table (one row per platform, with red, blue and
green line flags), ``ridership_seed`` and ``ridership_curve``, and the
``transit_log`` topics: one arrivals topic per station, the turnstile topic
(one record per entry) and the weather topic. All three fixed tables are
small by construction; everything read from the log is aggregated with
partial aggregation before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions import json as J
from tidepool.functions.columns import first_true_label, humanize, lookup_label, slugify, utc_day, utc_hour, weekday
from tidepool.operators.aggregates import latest_by_key, median_by_key
from tidepool.operators.joins import broadcast_small, keep_known
from tidepool.operators.records import json_records, validate_records
from tidepool.operators.windows import neighbor
from tidepool.plans import _sql as Q
from tidepool.sinks.topics import keyed_json, publish, read_latest, read_published
from tidepool.sources.jdbc import read_mark, rows_above, save_mark
from tidepool.sources.log import RECORD_ID, distinct_records, matching_topics, stream_log
from tidepool.streaming.runner import job_dir, new_run_dir, run_available
from tidepool.streaming.tables import materialize
from tidepool.tables import load, load_log, table_path

ARRIVALS = r"^transit\.station\.arrivals\..+"
ARRIVALS_PREFIX = "transit.station.arrivals."
TURNSTILE = "transit.station.turnstile"
WEATHER = "transit.weather"
LINES = ["red", "blue", "green"]
# Board colour of each line.
LINE_COLORS = {"red": "#DC143C", "blue": "#1E90FF", "green": "#32CD32"}
# Order of lines on the board.
BOARD_LINE_ORDER = {"blue": 0, "green": 1, "red": 2}
# Allowed train statuses and weather statuses of the transit topics.
TRAIN_STATUSES = ["out_of_service", "in_service", "broken_down"]
WEATHER_STATUSES = ["sunny", "partly_cloudy", "cloudy", "windy", "precipitation"]
# Weather shown before any reading, and the board's mark for an empty slot.
DEFAULT_WEATHER = (70, "sunny")
NO_TRAIN = "---"
DAY_TYPES = {"weekday": "avg_weekday_rides", "saturday": "avg_saturday_rides", "sunday_holiday": "avg_sunday_holiday_rides"}
STEPS_PER_HOUR = 12


def stop_line(red: str = "red", blue: str = "blue", green: str = "green") -> Column:
    """The first line flag set, in the order red, blue, green; else NoLine."""
    return first_true_label([("red", red), ("blue", blue), ("green", green)], "NoLine")


def station_table(stops: DataFrame) -> DataFrame:
    """One row per station id from its stop row with the highest stop_id
    (rows arrive in stop_id order and the last write wins)."""
    rows = stops.withColumn("line", stop_line())
    return latest_by_key(rows, "station_id", F.col("stop_id"), ["station_name", "order", "line"])


def turnstile_entries(log: DataFrame) -> DataFrame:
    """Distinct turnstile records with an integer station id."""
    recs = json_records(log, TURNSTILE)
    return distinct_records(
        recs.select(*RECORD_ID, "timestamp", J.integer("v", "station_id", "int").alias("station_id"))
    ).filter(F.col("station_id").isNotNull())


def turnstile_summary(log: DataFrame) -> DataFrame:
    return turnstile_entries(log).groupBy("station_id").agg(F.count(F.lit(1)).alias("count"))


def arrival_records(log: DataFrame) -> DataFrame:
    recs = json_records(matching_topics(log, ARRIVALS))
    return distinct_records(
        recs.select(
            *RECORD_ID, "timestamp",
            J.integer("v", "station_id", "int").alias("station_id"),
            J.as_text("v", "train_id").alias("train_id"),
            J.as_text("v", "direction").alias("direction"),
            J.as_text("v", "line").alias("line"),
            J.as_text("v", "train_status").alias("train_status"),
            J.integer("v", "prev_station_id", "int").alias("prev_station_id"),
            J.as_text("v", "prev_direction").alias("prev_direction"),
        )
    )


def _slot_direction(col: Column) -> Column:
    return F.when(col == "a", "a").otherwise("b")


def train_positions(log: DataFrame, stations: DataFrame) -> DataFrame:
    """The train in each (line, station, direction) slot after all arrivals.

    Each arrival becomes a clear of its previous slot (phase 0, when both
    previous fields are set) and a fill of its new slot (phase 1); the slot
    keeps the action greatest by (timestamp, topic, partition, offset,
    phase). That is one partial aggregate per slot, and it gives the same
    answer as replaying the arrivals one by one.
    """
    arr = arrival_records(log).filter(F.col("line").isin(LINES))
    order = [F.col("timestamp"), F.col("topic"), F.col("partition"), F.col("offset")]
    clears = arr.filter(F.col("prev_station_id").isNotNull() & F.col("prev_direction").isNotNull()).select(
        "line", F.col("prev_station_id").alias("station_id"), _slot_direction(F.col("prev_direction")).alias("direction"),
        F.struct(*order, F.lit(0).alias("phase")).alias("o"),
        F.lit(None).cast("string").alias("train_id"), F.lit(None).cast("string").alias("train_status"),
    )
    fills = arr.filter(F.col("station_id").isNotNull()).select(
        "line", "station_id", _slot_direction(F.col("direction")).alias("direction"),
        F.struct(*order, F.lit(1).alias("phase")).alias("o"), "train_id", "train_status",
    )
    slots = latest_by_key(clears.unionByName(fills), ["line", "station_id", "direction"], F.col("o"),
                          ["train_id", "train_status"])
    known = keep_known(slots, broadcast_small(stations.select("station_id", "line")), ["station_id", "line"])
    return known.select("line", "station_id", "direction", "train_id", "train_status")


def weather_readings(log: DataFrame) -> DataFrame:
    """Distinct weather records with an integer temperature and a known status."""
    recs = json_records(log, WEATHER)
    return distinct_records(
        recs.select(*RECORD_ID, "timestamp", J.integer("v", "temperature", "int").alias("temperature"),
                    J.string("v", "status").alias("status"))
    ).filter(F.col("temperature").isNotNull() & F.col("status").isin(WEATHER_STATUSES))


def current_weather(log: DataFrame) -> DataFrame:
    """One row: the latest readable reading, or 70 and sunny before any."""
    latest = weather_readings(log).agg(F.max_by(F.struct("temperature", "status"), F.struct("timestamp", "partition", "offset")).alias("w"))
    return latest.select(
        F.coalesce(F.col("w.temperature"), F.lit(DEFAULT_WEATHER[0])).alias("temperature"),
        F.coalesce(F.col("w.status"), F.lit(DEFAULT_WEATHER[1])).alias("status"),
    )


def status_board(stations: DataFrame, positions: DataFrame, counts: DataFrame, weather: DataFrame) -> DataFrame:
    """Per line station: colour, name, train in each direction, entries and
    the current weather, ranked by line (blue, green, red), order, id.

    The weather is a one-row table read as scalar subqueries, so no join is
    needed for it; the station list is small, so the final ranking is one
    global window over it.
    """
    st = stations.filter(F.col("line").isin(LINES))
    trains = positions.groupBy("line", "station_id").agg(
        F.max(F.when(F.col("direction") == "a", F.col("train_id"))).alias("train_a"),
        F.max(F.when(F.col("direction") == "b", F.col("train_id"))).alias("train_b"),
    )
    board = st.join(trains, ["line", "station_id"], "left").join(counts, "station_id", "left")
    line_rank = lookup_label("line", {k: str(v) for k, v in BOARD_LINE_ORDER.items()}).cast("int")
    w = Window.orderBy(line_rank, F.col("order"), F.col("station_id"))
    return board.select(
        F.row_number().over(w).cast("int").alias("position"),
        "line",
        lookup_label("line", LINE_COLORS).alias("color"),
        "station_id",
        "station_name",
        F.coalesce("train_a", F.lit(NO_TRAIN)).alias("train_a"),
        F.coalesce("train_b", F.lit(NO_TRAIN)).alias("train_b"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("entries"),
        weather.select("temperature").scalar().alias("temperature"),
        humanize(weather.select("status").scalar()).alias("weather"),
    )


def expected_ridership(seed: DataFrame, curve: DataFrame) -> DataFrame:
    """Expected entries per station, day type and hour for a 5-minute step:
    ``floor(bround(rides) * ratio / 12)`` from each station's latest month.

    The curve is a fixed 25-row table; its hours 0-23 are attached to every
    station as an array column and exploded, which pairs each station with
    each hour without a join.
    """
    latest = latest_by_key(
        seed, "station_id", F.to_date(F.col("month_beginning"), "MM/dd/yyyy"), list(DAY_TYPES.values())
    )
    days = latest.select(
        "station_id",
        F.explode(F.array(*[F.struct(F.lit(k).alias("day_type"), F.col(v).alias("avg")) for k, v in DAY_TYPES.items()])).alias("d"),
    ).select("station_id", "d.day_type", F.bround("d.avg", 0).alias("rides"))
    hours = curve.filter((F.col("hour") >= 0) & (F.col("hour") <= 23)).agg(
        F.collect_list(F.struct("hour", "ridership_ratio")).alias("curve")
    )
    with_curve = days.withColumn("curve", hours.select("curve").scalar())
    out = with_curve.select("station_id", "day_type", "rides", F.explode("curve").alias("c"))
    return out.select(
        "station_id", "day_type", F.col("c.hour").alias("hour"),
        F.floor(F.col("rides") * F.col("c.ridership_ratio") / F.lit(STEPS_PER_HOUR)).cast("bigint").alias("expected_entries"),
    )


def route_neighbors(stops: DataFrame) -> DataFrame:
    """Each line's stations in route order with position and neighbours.

    A station on two lines is on both routes; its order is its smallest
    order on the line and its name that of its lowest stop_id there.
    """
    per_line = stops.select(
        "stop_id", "station_id", "station_name", "order",
        F.explode(F.array(*[F.when(F.col(ln), F.lit(ln)) for ln in LINES])).alias("line"),
    ).filter(F.col("line").isNotNull())
    stations = per_line.groupBy("line", "station_id").agg(
        F.min("order").alias("order"), F.min_by("station_name", F.col("stop_id")).alias("station_name")
    )
    w = Window.partitionBy("line").orderBy("order", "station_id")
    return stations.select(
        "line", "station_id", "station_name",
        (F.row_number().over(w) - 1).cast("int").alias("position"),
        F.lag("station_id").over(w).alias("prev_station_id"),
        F.lead("station_id").over(w).alias("next_station_id"),
    )


def keep_known_arrivals(log: DataFrame, stops: DataFrame) -> DataFrame:
    """Arrivals naming a station that occurs in the stops table, each record
    once."""
    arr = arrival_records(log).filter(F.col("station_id").isNotNull())
    kept = keep_known(arr, broadcast_small(stops.select("station_id")), "station_id")
    return kept.select("topic", "partition", "offset", "station_id", "train_id", "line")


def arrival_headways(log: DataFrame, stops: DataFrame) -> DataFrame:
    """Each arrival with the time since the train before it at the same
    platform (line, station and direction), except a platform's first.

    Neighbours are found per day, and a day's first arrival takes the last one
    of the platform's latest earlier day, so no task sorts all arrivals of a
    busy platform.
    """
    served = stops.select(F.explode(F.array(*(F.struct("station_id", F.when(F.col(x), x).alias("line")) for x in LINES))).alias("s")).select("s.*").distinct()
    arrivals = arrival_records(log).join(broadcast_small(served), ["station_id", "line"], "left_semi")
    slot = ["line", "station_id", "direction"]
    rows = arrivals.withColumn("direction", _slot_direction(F.col("direction")))
    rows = neighbor(rows, slot, ["timestamp", *RECORD_ID], F.struct("timestamp", "train_id"), utc_day("timestamp"), "before").filter(F.col("before").isNotNull())
    seconds = (F.unix_micros("timestamp") - F.unix_micros("before.timestamp")) / F.lit(1e6)
    return rows.select(*RECORD_ID, *slot, F.col("timestamp").alias("arrival_time"), "train_id", F.col("before.train_id").alias("previous_train_id"), seconds.alias("headway_seconds"))


def station_line_rows(stops: DataFrame) -> DataFrame:
    """Station rows per (station, line) served, from the flagged stop with the
    highest stop_id; line ``NoLine`` where none of the stops has a flag."""
    flags = F.filter(F.array(*(F.when(F.col(x), x) for x in LINES)), lambda x: x.isNotNull())
    rows = stops.select("station_id", "stop_id", "station_name", "order", F.explode(F.when(F.size(flags) > 0, flags).otherwise(F.array(F.lit("NoLine")))).alias("line"))
    return only_served_lines(latest_by_key(rows, ["station_id", "line"], F.col("stop_id"), ["station_name", "order"]))


def only_served_lines(rows: DataFrame) -> DataFrame:
    """Drop a station's ``NoLine`` row once it has a line."""
    served = rows.filter(F.col("line") != "NoLine").select("station_id", F.lit("NoLine").alias("line")).distinct()
    return rows.join(served, ["station_id", "line"], "left_anti").select("station_id", "line", "station_name", "order")


def station_topic_names(stops: DataFrame) -> DataFrame:
    """Each (station id, station name) with its slug and arrival topic name."""
    pairs = stops.select("station_id", "station_name").distinct()
    return pairs.select(
        "station_id", "station_name", slugify("station_name").alias("slug"),
        F.concat(F.lit(ARRIVALS_PREFIX), slugify("station_name")).alias("topic"),
    )


def hourly_station_entries(log: DataFrame) -> DataFrame:
    """Turnstile entries per station in tumbling one-hour windows of record
    time."""
    e = turnstile_entries(log)
    out = e.groupBy("station_id", F.window("timestamp", "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("entries"))
    return out.select("station_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "entries")


def station_entries_by_weekday_hour(log: DataFrame) -> DataFrame:
    """Entries per station, weekday (Monday 0) and hour, and on how many
    distinct days of that weekday the station had entries in that hour."""
    e = turnstile_entries(log).select(
        "station_id", weekday("timestamp").alias("weekday"), utc_hour("timestamp").alias("hour"),
        utc_day("timestamp").alias("day"),
    )
    per_day = e.groupBy("station_id", "weekday", "hour", "day").agg(F.count(F.lit(1)).alias("n"))
    return per_day.groupBy("station_id", "weekday", "hour").agg(
        F.sum("n").alias("entries"), F.count(F.lit(1)).alias("days")
    )


def busiest_stations(counts: DataFrame, stations: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` stations with most entries (ties by station id), ranked.

    ``orderBy(...).limit(k)`` runs as a per-task top-k and a final merge of
    ``k`` rows per task."""
    top = counts.orderBy(F.col("count").desc(), F.col("station_id")).limit(k)
    named = top.join(stations.select("station_id", "station_name"), "station_id", "left")
    w = Window.orderBy(F.col("count").desc(), F.col("station_id"))
    return named.select(F.row_number().over(w).cast("int").alias("rank"), "station_id", "station_name",
                        F.col("count").alias("entries"))


# Record schemas of the transit topics: required members, JSON types and
# allowed values.
TRANSIT_SPECS = {
    "arrival": {
        "required": ["station_id", "train_id", "direction", "line", "train_status"],
        "types": {"station_id": "integer", "train_id": "string", "direction": "string", "line": "string",
                  "train_status": "string", "prev_station_id": "integer", "prev_direction": "string"},
        "enums": {"direction": ["a", "b"], "line": LINES, "train_status": TRAIN_STATUSES, "prev_direction": ["a", "b"]},
    },
    "turnstile": {
        "required": ["station_id", "station_name"],
        "types": {"station_id": "integer", "station_name": "string", "line": "string"},
    },
    "weather": {
        "required": ["temperature", "status"],
        "types": {"temperature": "integer", "status": "string"},
        "enums": {"status": WEATHER_STATUSES},
    },
}


def validate_transit_records(log: DataFrame, whole: bool = False) -> DataFrame:
    """Each transit record labelled ``valid`` or by its first defect:
    ``malformed``, ``missing_field``, ``wrong_type`` or ``bad_enum``. With
    ``whole`` the rows also carry the record's kind, timestamp, key and value."""
    recs = json_records(log, objects_only=False, with_key=whole, with_value=True)
    kind = (
        F.when(F.col("topic").startswith(ARRIVALS_PREFIX), "arrival")
        .when(F.col("topic") == TURNSTILE, "turnstile")
        .when(F.col("topic") == WEATHER, "weather")
    )
    labelled = validate_records(recs, kind, TRANSIT_SPECS)
    return distinct_records(labelled.select(*RECORD_ID, "status", *(["kind", "timestamp", "key", "value"] if whole else [])))


def typed_transit_records(labelled: DataFrame, kind: str) -> DataFrame:
    """Valid records of one kind with the typed members of its schema."""
    readers = {"integer": lambda v, f: J.integer(v, f, "int"), "string": J.string}
    rows = labelled.filter((F.col("status") == "valid") & (F.col("kind") == kind)).select(*RECORD_ID, "timestamp", J.parse("value").alias("v"))
    return rows.select(*RECORD_ID, "timestamp", *(readers[t]("v", f).alias(f) for f, t in TRANSIT_SPECS[kind]["types"].items()))


def route_entries_by_station(log: DataFrame) -> DataFrame:
    """Turnstile entries with the per-station topic named after the station."""
    recs = json_records(log, TURNSTILE, with_key=True, with_value=True).filter(J.present("v", "station_name"))
    out = recs.select(
        *RECORD_ID,
        F.concat(F.lit("transit.station.entries."), slugify(J.as_text("v", "station_name"))).alias("topic_out"),
        "key", "value",
    )
    return distinct_records(out).select(F.col("topic_out").alias("topic"), "key", "value")

def segment_travel_times(log: DataFrame) -> DataFrame:
    """Per line and pair of stations that trains ran between: trips, and the
    median and longest time from one arrival to the next."""
    arrivals = arrival_records(log).filter(F.col("station_id").isNotNull() & F.col("train_id").isNotNull() & F.col("line").isin(LINES))
    rows = neighbor(arrivals, ["line", "train_id"], ["timestamp", *RECORD_ID], F.struct("timestamp", "station_id"), utc_day("timestamp"), "before")
    segment = ["line", "from_station_id", "to_station_id"]
    trips = rows.filter(F.col("prev_station_id") == F.col("before.station_id")).select(
        "line", F.col("prev_station_id").alias("from_station_id"), F.col("station_id").alias("to_station_id"),
        (F.unix_micros("timestamp") - F.unix_micros("before.timestamp")).alias("micros"))
    totals = trips.groupBy(*segment).agg(F.count(F.lit(1)).alias("trips"), (F.max("micros") / F.lit(1e6)).alias("max_seconds"))
    return totals.join(median_by_key(trips, segment, "micros", 1_000_000), segment).select(
        *segment, "trips", (F.col("median") / F.lit(1e6)).alias("median_seconds"), "max_seconds")


def weather_periods(log: DataFrame) -> DataFrame:
    """``weather, valid_from, valid_to`` for every readable reading, and the
    default weather before the first; ``valid_to`` is null for the last."""
    start = log.sparkSession.range(1).select(
        F.lit(DEFAULT_WEATHER[1]).alias("status"), F.timestamp_seconds(F.lit(0)).alias("timestamp"), F.lit(-1).alias("partition"), F.lit(-1).cast("long").alias("offset"))
    readings = weather_readings(log).select("status", "timestamp", "partition", "offset").unionByName(start)
    rows = neighbor(readings, [], ["timestamp", "partition", "offset"], F.struct("timestamp"), utc_day("timestamp"), "next", after=True)
    rows = rows.select(F.col("status").alias("weather"), F.col("timestamp").alias("valid_from"), F.col("next.timestamp").alias("valid_to"))
    return rows.filter(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))


def ridership_by_weather(log: DataFrame) -> DataFrame:
    """Entries per station and weather, how long that weather held between the
    first and the last entry of all stations, and the entries per hour of it."""
    entries = turnstile_entries(log)
    first, last = entries.agg(F.min(F.unix_micros("timestamp")), F.max(F.unix_micros("timestamp"))).first()
    hour = 3_600_000_000
    periods = weather_periods(log).select(
        "weather", F.unix_micros("valid_from").alias("begins"), F.coalesce(F.unix_micros("valid_to"), F.lit((last or 0) + 1)).alias("ends"))
    periods = periods.select("weather", F.greatest("begins", F.lit(first or 0)).alias("begins"), "ends").filter((F.col("ends") > F.col("begins")) & (F.col("begins") <= F.lit(last or 0)))
    lengths = periods.groupBy("weather").agg((F.sum(F.least("ends", F.lit(last or 0)) - F.col("begins")) / F.lit(float(hour))).alias("weather_hours"))
    # Entries and periods meet by the hour.
    hours = periods.withColumn("hour", F.explode(F.sequence(F.floor(F.col("begins") / hour), F.floor(F.least("ends", F.lit(last or 0)) / hour))))
    at = entries.select("station_id", F.unix_micros("timestamp").alias("at")).withColumn("hour", F.floor(F.col("at") / hour))
    counts = at.join(hours, "hour").filter((F.col("at") >= F.col("begins")) & (F.col("at") < F.col("ends"))).groupBy("station_id", "weather").agg(F.count(F.lit(1)).alias("entries"))
    return counts.join(lengths, "weather").select("station_id", "weather", "entries", "weather_hours", F.try_divide("entries", "weather_hours").alias("entries_per_hour"))


# ---- jobs over a folder of tables -------------------------------------------------


def station_table_job(spark: SparkSession, tables: str) -> DataFrame:
    """Load stop rows above the stored stop_id mark, reduce them to the
    station table and publish its changes keyed by station id; the table is
    rebuilt from the published changelog."""
    run = job_dir(spark, "station_table")
    stops = load(spark, tables, "stops")
    mark = read_mark(spark, f"{run}/mark")
    new = rows_above(stops, "stop_id", mark)
    changes = station_table(new)
    publish(keyed_json(changes, "station_id"), f"{run}/topics", "stations")
    save_mark(spark, f"{run}/mark", new.select(F.col("stop_id").alias("id")), "id")
    back = read_latest(spark, f"{run}/topics", "stations").select(
        F.from_json("value", "station_id int, station_name string, order int, line string").alias("r")
    )
    return back.select("r.*")


def station_line_table_job(spark: SparkSession, tables: str) -> DataFrame:
    """Load stop rows above the stored stop_id mark and publish their station
    rows keyed by station and line; the table is rebuilt from the topic."""
    run = job_dir(spark, "station_line_table")
    new = rows_above(load(spark, tables, "stops"), "stop_id", read_mark(spark, f"{run}/mark"))
    publish(keyed_json(station_line_rows(new), F.concat_ws("/", "station_id", "line")), f"{run}/topics", "station-lines")
    save_mark(spark, f"{run}/mark", new.select(F.col("stop_id").alias("id")), "id")
    rows = read_latest(spark, f"{run}/topics", "station-lines")
    return only_served_lines(rows.select(F.from_json("value", "station_id int, line string, station_name string, order int").alias("r")).select("r.*"))


def arrival_headways_job(spark: SparkSession, tables: str) -> DataFrame:
    return arrival_headways(load_log(spark, tables, "transit_log"), load(spark, tables, "stops"))


def turnstile_summary_job(spark: SparkSession, tables: str) -> DataFrame:
    """Counts kept current in update mode over the stream and published as
    records keyed by station; the table is rebuilt from them."""
    run = job_dir(spark, "turnstile_summary")
    counts = turnstile_summary(stream_log(spark, table_path(tables, "transit_log")))
    run_available(publish(keyed_json(counts, "station_id"), f"{run}/topics", "turnstile-summary", f"{run}/checkpoint", mode="update"))
    rows = read_latest(spark, f"{run}/topics", "turnstile-summary")
    return rows.select(F.from_json("value", "station_id int, count bigint").alias("r")).select("r.*")


def train_positions_job(spark: SparkSession, tables: str) -> DataFrame:
    return train_positions(load_log(spark, tables, "transit_log"), station_table(load(spark, tables, "stops")))


def current_weather_job(spark: SparkSession, tables: str) -> DataFrame:
    return current_weather(load_log(spark, tables, "transit_log"))


def save_snapshot(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write a table snapshot and read it back, cutting the lineage there."""
    df.write.parquet(path)
    return spark.read.parquet(path)


def status_board_job(spark: SparkSession, tables: str) -> DataFrame:
    """Save the station, position, count and weather tables as snapshots in
    the shared folder, then combine the snapshots into the board. Each
    refresh writes new snapshots, and a lost executor recomputes only from
    the last snapshot it needs."""
    run = new_run_dir(spark, "status_board")
    log = load_log(spark, tables, "transit_log")
    stations = save_snapshot(spark, station_table(load(spark, tables, "stops")), f"{run}/stations")
    positions = save_snapshot(spark, train_positions(log, stations), f"{run}/positions")
    counts = save_snapshot(spark, turnstile_summary(log), f"{run}/counts")
    weather = save_snapshot(spark, current_weather(log), f"{run}/weather")
    return status_board(stations, positions, counts, weather)


def expected_ridership_job(spark: SparkSession, tables: str) -> DataFrame:
    return expected_ridership(load(spark, tables, "ridership_seed"), load(spark, tables, "ridership_curve"))


def route_neighbors_job(spark: SparkSession, tables: str) -> DataFrame:
    return route_neighbors(load(spark, tables, "stops"))


def keep_known_arrivals_job(spark: SparkSession, tables: str) -> DataFrame:
    return keep_known_arrivals(load_log(spark, tables, "transit_log"), load(spark, tables, "stops"))


def station_topic_names_job(spark: SparkSession, tables: str) -> DataFrame:
    return station_topic_names(load(spark, tables, "stops"))


def hourly_station_entries_job(spark: SparkSession, tables: str) -> DataFrame:
    return hourly_station_entries(load_log(spark, tables, "transit_log"))


def station_entries_by_weekday_hour_job(spark: SparkSession, tables: str) -> DataFrame:
    return station_entries_by_weekday_hour(load_log(spark, tables, "transit_log"))


def busiest_stations_job(spark: SparkSession, tables: str) -> DataFrame:
    return busiest_stations(turnstile_summary(load_log(spark, tables, "transit_log")), station_table(load(spark, tables, "stops")))


def validate_transit_records_job(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantine invalid records with their status, pass valid ones on as
    typed rows, and return every record's status."""
    return quarantine_transit_records(spark, load_log(spark, tables, "transit_log"), new_run_dir(spark, "validate_transit_records"))


def quarantine_transit_records(spark: SparkSession, log: DataFrame, run: str) -> DataFrame:
    """Write ``run/quarantine`` (whole invalid records with their status) and
    ``run/valid/<kind>`` (typed rows); returns every record's status."""
    labelled = validate_transit_records(log, whole=True)
    labelled.write.parquet(f"{run}/labelled")
    labelled = spark.read.parquet(f"{run}/labelled")
    labelled.filter(F.col("status") != "valid").write.parquet(f"{run}/quarantine")
    for kind in TRANSIT_SPECS:
        typed_transit_records(labelled, kind).write.parquet(f"{run}/valid/{kind}")
    return labelled.select("topic", "partition", "offset", "status")


def route_entries_by_station_job(spark: SparkSession, tables: str) -> DataFrame:
    """Write each entry under the folder of its per-station topic."""
    run = new_run_dir(spark, "route_entries_by_station")
    rows = route_entries_by_station(load_log(spark, tables, "transit_log"))
    publish(rows, f"{run}/topics", F.col("topic"))
    return read_published(spark, f"{run}/topics").select("topic", "key", "value")


def materialize_turnstile_counts(spark: SparkSession, transit: DataFrame, path: str) -> DataFrame:
    """Create the persistent count table at ``path`` unless it exists, and
    read it back. An existing table is left alone and no second writer is
    started."""
    return materialize(spark, turnstile_summary(transit), path, key="station_id")


def materialize_turnstile_counts_job(spark: SparkSession, tables: str) -> DataFrame:
    run = job_dir(spark, "materialize_turnstile_counts")
    return materialize_turnstile_counts(spark, stream_log(spark, table_path(tables, "transit_log")), f"{run}/turnstile_counts")


def segment_travel_times_job(spark: SparkSession, tables: str) -> DataFrame:
    return segment_travel_times(load_log(spark, tables, "transit_log"))


def ridership_by_weather_job(spark: SparkSession, tables: str) -> DataFrame:
    return ridership_by_weather(load_log(spark, tables, "transit_log"))


# ---- expected answers in DuckDB SQL over the same tables -----------------------------

STATION_TABLE_SQL = """
SELECT station_id, station_name, "order", line FROM (
  SELECT *, CASE WHEN red THEN 'red' WHEN blue THEN 'blue' WHEN green THEN 'green' ELSE 'NoLine' END AS line,
         row_number() OVER (PARTITION BY station_id ORDER BY stop_id DESC) AS rn
  FROM stops
) WHERE rn = 1
"""

_TURNSTILE = f"""
SELECT topic, "partition", "offset", "timestamp", k, v, {Q.integer('station_id', dtype='INTEGER')} AS station_id
FROM ({Q.json_objects('transit_log', TURNSTILE)})
"""

STATION_LINE_TABLE_SQL = """
WITH f AS (SELECT station_id, stop_id, station_name, "order", unnest(['red', 'blue', 'green', 'NoLine']) AS line,
                  unnest([red, blue, green, NOT bool_or(red OR blue OR green) OVER (PARTITION BY station_id)]) AS flag FROM stops)
SELECT DISTINCT ON (station_id, line) station_id, line, station_name, "order" FROM f WHERE flag ORDER BY station_id, line, stop_id DESC
"""

TURNSTILE_SUMMARY_SQL = f'SELECT station_id, count(*) AS "count" FROM ({_TURNSTILE}) WHERE station_id IS NOT NULL GROUP BY station_id'

MATERIALIZE_TURNSTILE_COUNTS_SQL = TURNSTILE_SUMMARY_SQL

_ARRIVALS = f"""
SELECT topic, "partition", "offset", "timestamp",
       {Q.integer('station_id', dtype='INTEGER')} AS station_id, {Q.text('train_id')} AS train_id,
       {Q.text('direction')} AS direction, {Q.text('line')} AS line, {Q.text('train_status')} AS train_status,
       {Q.integer('prev_station_id', dtype='INTEGER')} AS prev_station_id, {Q.text('prev_direction')} AS prev_direction
FROM ({Q.json_objects('transit_log', where="starts_with(topic, 'transit.station.arrivals.')")})
"""

TRAIN_POSITIONS_SQL = f"""
WITH a AS (SELECT * FROM ({_ARRIVALS}) WHERE line IN ('red', 'blue', 'green')),
act AS (
  SELECT line, prev_station_id AS station_id, CASE WHEN prev_direction = 'a' THEN 'a' ELSE 'b' END AS direction,
         "timestamp", topic, "partition", "offset", 0 AS phase, NULL::VARCHAR AS train_id, NULL::VARCHAR AS train_status
  FROM a WHERE prev_station_id IS NOT NULL AND prev_direction IS NOT NULL
  UNION ALL
  SELECT line, station_id, CASE WHEN direction = 'a' THEN 'a' ELSE 'b' END, "timestamp", topic, "partition", "offset", 1,
         train_id, train_status
  FROM a WHERE station_id IS NOT NULL
),
last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY line, station_id, direction
                  ORDER BY "timestamp" DESC, topic DESC, "partition" DESC, "offset" DESC, phase DESC) AS rn FROM act)
  WHERE rn = 1
)
SELECT line, station_id, direction, train_id, train_status FROM last
WHERE (station_id, line) IN (SELECT (station_id, line) FROM ({STATION_TABLE_SQL}))
"""

CURRENT_WEATHER_SQL = f"""
WITH r AS (
  SELECT * FROM (SELECT "timestamp", "partition", "offset", {Q.integer('temperature', dtype='INTEGER')} AS t,
                        {Q.string('status')} AS s FROM ({Q.json_objects('transit_log', WEATHER)}))
  WHERE t IS NOT NULL AND s IN ('sunny', 'partly_cloudy', 'cloudy', 'windy', 'precipitation')
), top AS (SELECT t, s FROM r ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC LIMIT 1)
SELECT coalesce((SELECT t FROM top), 70) AS temperature, coalesce((SELECT s FROM top), 'sunny') AS status
"""

STATUS_BOARD_SQL = f"""
WITH st AS (SELECT * FROM ({STATION_TABLE_SQL}) WHERE line IN ('red', 'blue', 'green')),
tp AS (SELECT line, station_id, max(train_id) FILTER (WHERE direction = 'a') AS train_a,
              max(train_id) FILTER (WHERE direction = 'b') AS train_b FROM ({TRAIN_POSITIONS_SQL}) GROUP BY ALL),
c AS ({TURNSTILE_SUMMARY_SQL}),
w AS ({CURRENT_WEATHER_SQL})
SELECT CAST(row_number() OVER (ORDER BY CASE st.line WHEN 'blue' THEN 0 WHEN 'green' THEN 1 ELSE 2 END, st."order", st.station_id) AS INTEGER) AS position,
       st.line, CASE st.line WHEN 'red' THEN '#DC143C' WHEN 'blue' THEN '#1E90FF' ELSE '#32CD32' END AS color,
       st.station_id, st.station_name, coalesce(tp.train_a, '---') AS train_a, coalesce(tp.train_b, '---') AS train_b,
       coalesce(c."count", 0) AS entries, (SELECT temperature FROM w) AS temperature,
       (SELECT array_to_string(list_transform(string_split(replace(status, '_', ' '), ' '),
               lambda x: upper(x[1]) || lower(x[2:])), ' ') FROM w) AS weather
FROM st LEFT JOIN tp ON st.line = tp.line AND st.station_id = tp.station_id
LEFT JOIN c ON st.station_id = c.station_id
"""

EXPECTED_RIDERSHIP_SQL = """
WITH s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY strptime(month_beginning, '%m/%d/%Y') DESC) AS rn
                          FROM ridership_seed) WHERE rn = 1),
d AS (SELECT station_id, 'weekday' AS day_type, avg_weekday_rides AS a FROM s
      UNION ALL SELECT station_id, 'saturday', avg_saturday_rides FROM s
      UNION ALL SELECT station_id, 'sunday_holiday', avg_sunday_holiday_rides FROM s)
SELECT d.station_id, d.day_type, c.hour, CAST(floor(round_even(d.a, 0) * c.ridership_ratio / 12) AS BIGINT) AS expected_entries
FROM d JOIN ridership_curve c ON c.hour BETWEEN 0 AND 23
"""

ROUTE_NEIGHBORS_SQL = """
WITH pl AS (SELECT stop_id, station_id, station_name, "order", 'red' AS line FROM stops WHERE red
            UNION ALL SELECT stop_id, station_id, station_name, "order", 'blue' FROM stops WHERE blue
            UNION ALL SELECT stop_id, station_id, station_name, "order", 'green' FROM stops WHERE green),
st AS (SELECT line, station_id, min("order") AS "order", arg_min(station_name, stop_id) AS station_name FROM pl GROUP BY ALL)
SELECT line, station_id, station_name, CAST(row_number() OVER w - 1 AS INTEGER) AS position,
       lag(station_id) OVER w AS prev_station_id, lead(station_id) OVER w AS next_station_id
FROM st WINDOW w AS (PARTITION BY line ORDER BY "order", station_id)
"""

ARRIVAL_HEADWAYS_SQL = f"""
WITH a AS (
  SELECT topic, "partition", "offset", line, station_id, CASE WHEN direction = 'a' THEN 'a' ELSE 'b' END AS direction, "timestamp", train_id
  FROM ({_ARRIVALS}) x WHERE EXISTS (SELECT 1 FROM stops s WHERE s.station_id = x.station_id
    AND ((x.line = 'red' AND s.red) OR (x.line = 'blue' AND s.blue) OR (x.line = 'green' AND s.green)))),
b AS (SELECT *, lag("timestamp") OVER w AS t0, lag(train_id) OVER w AS previous_train_id FROM a
      WINDOW w AS (PARTITION BY line, station_id, direction ORDER BY "timestamp", topic, "partition", "offset"))
SELECT topic, "partition", "offset", line, station_id, direction, "timestamp" AS arrival_time, train_id, previous_train_id,
       (epoch_us("timestamp") - epoch_us(t0)) / 1e6 AS headway_seconds FROM b WHERE t0 IS NOT NULL
"""

KEEP_KNOWN_ARRIVALS_SQL = f"""
SELECT topic, "partition", "offset", station_id, train_id, line FROM ({_ARRIVALS})
WHERE station_id IN (SELECT station_id FROM stops)
"""


def _slug_sql(expr: str) -> str:
    return f"replace(replace(replace(replace(lower({expr}), '/', '_and_'), ' ', '_'), '-', '_'), '''', '')"


STATION_TOPIC_NAMES_SQL = f"""
SELECT station_id, station_name, {_slug_sql('station_name')} AS slug,
       'transit.station.arrivals.' || {_slug_sql('station_name')} AS topic
FROM (SELECT DISTINCT station_id, station_name FROM stops)
"""

HOURLY_STATION_ENTRIES_SQL = f"""
SELECT station_id, make_timestamptz(epoch_us("timestamp") // 3600000000 * 3600000000) AS window_start,
       make_timestamptz(epoch_us("timestamp") // 3600000000 * 3600000000 + 3600000000) AS window_end, count(*) AS entries
FROM ({_TURNSTILE}) WHERE station_id IS NOT NULL GROUP BY ALL
"""

STATION_ENTRIES_BY_WEEKDAY_HOUR_SQL = f"""
SELECT station_id, CAST(isodow(timezone('UTC', "timestamp")) - 1 AS INTEGER) AS weekday,
       CAST(hour(timezone('UTC', "timestamp")) AS INTEGER) AS hour, count(*) AS entries,
       count(DISTINCT CAST(timezone('UTC', "timestamp") AS DATE)) AS days
FROM ({_TURNSTILE}) WHERE station_id IS NOT NULL GROUP BY ALL
"""

BUSIEST_STATIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY c."count" DESC, c.station_id) AS INTEGER) AS rank, c.station_id, s.station_name,
       c."count" AS entries
FROM (SELECT * FROM ({TURNSTILE_SUMMARY_SQL}) ORDER BY "count" DESC, station_id LIMIT 10) c
LEFT JOIN ({STATION_TABLE_SQL}) s ON c.station_id = s.station_id
"""

_IS_INT = "IN ('BIGINT', 'UBIGINT', 'HUGEINT')"


def _validation_sql(required: list[str], types: list[tuple[str, str]], enums: list[tuple[str, list[str]]]) -> tuple[str, str, str]:
    """Missing, wrong-type and bad-enum conditions over ``vv``, the value
    when it is a JSON object and ``{}`` otherwise."""
    missing = " OR ".join(f"NOT {Q.present(f, 'vv')}" for f in required)
    wrong = " OR ".join(
        f"({Q.present(f, 'vv')} AND coalesce(json_type(vv, '$.{f}') {'IN' if t == 'int' else '='} "
        f"{_IS_INT[3:] if t == 'int' else chr(39) + 'VARCHAR' + chr(39)}, false) = false)"
        for f, t in types
    )
    bad = " OR ".join(
        f"({Q.present(f, 'vv')} AND coalesce({Q.string(f, 'vv')} IN ({', '.join(repr(x) for x in allowed)}), false) = false)"
        for f, allowed in enums
    ) or "false"
    return missing, wrong, bad


_A = _validation_sql(
    ["station_id", "train_id", "direction", "line", "train_status"],
    [("station_id", "int"), ("train_id", "str"), ("direction", "str"), ("line", "str"), ("train_status", "str"),
     ("prev_station_id", "int"), ("prev_direction", "str")],
    [("direction", ["a", "b"]), ("line", LINES), ("train_status", TRAIN_STATUSES), ("prev_direction", ["a", "b"])],
)
_T = _validation_sql(["station_id", "station_name"], [("station_id", "int"), ("station_name", "str"), ("line", "str")], [])
_W = _validation_sql(["temperature", "status"], [("temperature", "int"), ("status", "str")], [("status", WEATHER_STATUSES)])

VALIDATE_TRANSIT_RECORDS_SQL = f"""
WITH r AS (
  SELECT *, coalesce(try(json_valid(v) AND json_type(v) = 'OBJECT'), false) AS obj,
         CASE WHEN starts_with(topic, 'transit.station.arrivals.') THEN 'arrival'
              WHEN topic = '{TURNSTILE}' THEN 'turnstile' WHEN topic = '{WEATHER}' THEN 'weather' END AS kind
  FROM ({Q.topic_records('transit_log')})
)
SELECT topic, "partition", "offset",
  CASE WHEN NOT obj THEN 'malformed'
       WHEN kind = 'arrival' AND ({_A[0]}) THEN 'missing_field'
       WHEN kind = 'arrival' AND ({_A[1]}) THEN 'wrong_type'
       WHEN kind = 'arrival' AND ({_A[2]}) THEN 'bad_enum'
       WHEN kind = 'turnstile' AND ({_T[0]}) THEN 'missing_field'
       WHEN kind = 'turnstile' AND ({_T[1]}) THEN 'wrong_type'
       WHEN kind = 'weather' AND ({_W[0]}) THEN 'missing_field'
       WHEN kind = 'weather' AND ({_W[1]}) THEN 'wrong_type'
       WHEN kind = 'weather' AND ({_W[2]}) THEN 'bad_enum'
       ELSE 'valid' END AS status
FROM (SELECT *, CASE WHEN obj THEN v ELSE '{{}}' END AS vv FROM r WHERE kind IS NOT NULL)
"""

ROUTE_ENTRIES_BY_STATION_SQL = f"""
SELECT 'transit.station.entries.' || {_slug_sql(Q.text('station_name'))} AS topic, k AS key, v AS value
FROM ({Q.json_objects('transit_log', TURNSTILE)}) WHERE {Q.present('station_name')}
"""


def day_type(day: Column) -> Column:
    """Ridership day type of a date: weekday, saturday or sunday_holiday."""
    wd = F.weekday(day)
    return F.when(wd < 5, "weekday").when(wd == 5, "saturday").otherwise("sunday_holiday")


def ridership_gap(log: DataFrame, seed: DataFrame, curve: DataFrame) -> DataFrame:
    """Observed entries per 5-minute step next to the expected ones, per
    station, day type and hour.

    observed_per_step is the station's entries in that hour over all days of
    that type seen in the turnstile topic (days without entries count as
    zero), divided by the 12 steps of an hour; ratio is observed over
    expected, null when nothing is expected.
    """
    e = turnstile_entries(log).select("station_id", utc_day("timestamp").alias("day"), utc_hour("timestamp").alias("hour"))
    e = e.withColumn("day_type", day_type(F.col("day")))
    days = e.groupBy("day_type").agg(F.count_distinct("day").alias("days"))
    observed = e.groupBy("station_id", "day_type", "hour").agg(F.count(F.lit(1)).alias("entries"))
    observed = observed.join(days, "day_type", "inner").withColumn(
        "observed_per_step", F.col("entries") / F.col("days") / F.lit(STEPS_PER_HOUR)
    )
    expected = expected_ridership(seed, curve)
    j = expected.join(observed, ["station_id", "day_type", "hour"], "left")
    obs = F.coalesce(F.col("observed_per_step"), F.lit(0.0))
    return j.select(
        "station_id", "day_type", "hour", "expected_entries", obs.alias("observed_per_step"),
        F.when(F.col("expected_entries") > 0, obs / F.col("expected_entries")).alias("ratio"),
    )


def ridership_gap_job(spark: SparkSession, tables: str) -> DataFrame:
    return ridership_gap(load_log(spark, tables, "transit_log"), load(spark, tables, "ridership_seed"),
                         load(spark, tables, "ridership_curve"))


RIDERSHIP_GAP_SQL = f"""
WITH e AS (SELECT station_id, CAST(timezone('UTC', "timestamp") AS DATE) AS day,
                  CAST(hour(timezone('UTC', "timestamp")) AS INTEGER) AS hour FROM ({_TURNSTILE}) WHERE station_id IS NOT NULL),
t AS (SELECT *, CASE WHEN isodow(day) <= 5 THEN 'weekday' WHEN isodow(day) = 6 THEN 'saturday' ELSE 'sunday_holiday' END AS day_type FROM e),
d AS (SELECT day_type, count(DISTINCT day) AS days FROM t GROUP BY day_type),
o AS (SELECT t.station_id, t.day_type, t.hour, count(*) / any_value(d.days) / 12.0 AS observed_per_step
      FROM t JOIN d USING (day_type) GROUP BY ALL),
x AS ({EXPECTED_RIDERSHIP_SQL})
SELECT x.station_id, x.day_type, x.hour, x.expected_entries, coalesce(o.observed_per_step, 0.0) AS observed_per_step,
       CASE WHEN x.expected_entries > 0 THEN coalesce(o.observed_per_step, 0.0) / x.expected_entries END AS ratio
FROM x LEFT JOIN o ON x.station_id = o.station_id AND x.day_type = o.day_type AND x.hour = o.hour
"""


def transfer_stations(stops: DataFrame) -> DataFrame:
    """Stations whose stop rows carry more than one line: the lines served,
    sorted, and the line the station table keeps for them."""
    per_line = stops.select(
        "station_id", F.explode(F.array(*[F.when(F.col(ln), F.lit(ln)) for ln in LINES])).alias("line")
    ).filter(F.col("line").isNotNull())
    lines = per_line.groupBy("station_id").agg(F.array_sort(F.collect_set("line")).alias("lines"))
    multi = lines.filter(F.size("lines") > 1)
    kept = station_table(stops).select("station_id", "station_name", F.col("line").alias("kept_line"))
    return multi.join(kept, "station_id", "inner").select("station_id", "station_name", "lines", "kept_line")


def transfer_stations_job(spark: SparkSession, tables: str) -> DataFrame:
    return transfer_stations(load(spark, tables, "stops"))


TRANSFER_STATIONS_SQL = f"""
WITH pl AS (SELECT station_id, 'red' AS line FROM stops WHERE red UNION SELECT station_id, 'blue' FROM stops WHERE blue
            UNION SELECT station_id, 'green' FROM stops WHERE green),
m AS (SELECT station_id, list_sort(list(DISTINCT line)) AS lines FROM pl GROUP BY station_id HAVING count(DISTINCT line) > 1)
SELECT m.station_id, s.station_name, m.lines, s.line AS kept_line FROM m JOIN ({STATION_TABLE_SQL}) s USING (station_id)
"""

SEGMENT_TRAVEL_TIMES_SQL = f"""
WITH a AS (SELECT *, lag("timestamp") OVER w AS t0, lag(station_id) OVER w AS s0 FROM ({_ARRIVALS})
           WHERE station_id IS NOT NULL AND train_id IS NOT NULL AND line IN ('red', 'blue', 'green')
           WINDOW w AS (PARTITION BY line, train_id ORDER BY "timestamp", topic, "partition", "offset")),
t AS (SELECT line, s0, station_id, (epoch_us("timestamp") - epoch_us(t0)) / 1e6 AS seconds FROM a WHERE prev_station_id = s0)
SELECT line, s0 AS from_station_id, station_id AS to_station_id, count(*) AS trips, median(seconds) AS median_seconds, max(seconds) AS max_seconds
FROM t GROUP BY ALL
"""

RIDERSHIP_BY_WEATHER_SQL = f"""
WITH e AS (SELECT station_id, "timestamp" AS t FROM ({_TURNSTILE}) WHERE station_id IS NOT NULL),
r AS (SELECT "timestamp" AS t, "partition" AS p, "offset" AS o, {Q.string('status')} AS weather FROM ({Q.json_objects('transit_log', WEATHER)})
      WHERE {Q.integer('temperature', dtype='INTEGER')} IS NOT NULL AND {Q.string('status')} IN ('sunny', 'partly_cloudy', 'cloudy', 'windy', 'precipitation')
      UNION ALL SELECT to_timestamp(0), -1, -1, 'sunny'),
last AS (SELECT t, max_by(weather, (p, o)) AS weather FROM r GROUP BY t),
b AS (SELECT weather, t, lead(t) OVER (ORDER BY t) AS t1 FROM last),
h AS (SELECT weather, sum(greatest(0, epoch_us(least(coalesce(t1, z), z)) - epoch_us(greatest(t, a)))) / 3.6e9 AS weather_hours
      FROM b, (SELECT min(t) AS a, max(t) AS z FROM e) GROUP BY weather),
n AS (SELECT e.station_id, last.weather, count(*) AS entries FROM e ASOF JOIN last ON e.t >= last.t GROUP BY ALL)
SELECT station_id, n.weather, entries, weather_hours, entries / nullif(weather_hours, 0) AS entries_per_hour FROM n JOIN h ON n.weather = h.weather
"""
