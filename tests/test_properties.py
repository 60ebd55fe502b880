"""Properties of the building blocks on generated rows; the payloads include
deliberately cut and non-object JSON, made up for the tests."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import at, log_df
from tidepool.functions import json as J
from tidepool.sources.log import LOG_COLUMNS, RECORD_ID, distinct_records, filter_materialized

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

payloads = st.one_of(
    st.none(),
    st.sampled_from(['{"a": 1}', '{"a": "x"}', '{"a": null}', "[1]", "{cut", '{"b": 2.5}', '"s"']),
)
records = st.lists(
    st.tuples(st.sampled_from(["k1", "k2", None]), payloads, st.sampled_from(["t1", "t2"]), st.integers(0, 2),
              st.integers(0, 30)),
    min_size=1, max_size=40,
)


def _log(spark, rows, copies):
    seen, out = set(), []
    for k, v, t, p, o in rows:
        if (t, p, o) in seen:
            continue
        seen.add((t, p, o))
        out.append((k, v, t, p, o, at(o)))
    return log_df(spark, out + out[:copies]), out


@SETTINGS
@given(rows=records, copies=st.integers(0, 10))
def test_whole_row_distinct_equals_distinct_by_id(spark, rows, copies):
    log, unique = _log(spark, rows, copies)
    got = Counter(tuple(r) for r in distinct_records(log.select(*LOG_COLUMNS)).collect())
    by_id = Counter(tuple(r) for r in log.dropDuplicates(RECORD_ID).select(*LOG_COLUMNS).collect())
    assert got == by_id and sum(got.values()) == len(unique)


@SETTINGS
@given(rows=records)
def test_filter_materialized_equals_filter(spark, rows):
    log, _ = _log(spark, rows, 0)
    decoded = log.select(*RECORD_ID, F.col("value").cast("string").alias("value"))
    decoded = decoded.select("*", J.parse("value").alias("v")).select(*RECORD_ID, "value", J.integer("v", "a").alias("a"))
    cond = F.col("a").isNotNull() | F.col("value").startswith("[")
    assert Counter(map(tuple, filter_materialized(decoded, cond).collect())) == Counter(map(tuple, decoded.filter(cond).collect()))
