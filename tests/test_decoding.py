"""Decoding change events and JSON payloads, on hand-built records.

Names, emails and places below are made up for the tests.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tests.helpers import at, b64, envelope, log_df
from tidepool.functions import changes
from tidepool.functions import json as J
from tidepool.functions.columns import event_time, iso_instant, month_form_utc, slugify
from tidepool.plans import logs, risk

CUSTOMER = {"customerName": "Ana Lind", "email": "ana@example.org", "phone": "555", "birthDay": "1971-02-03",
            "accountNumber": "1001", "location": "Øster"}


def test_change_event_statuses(spark):
    rows = [
        (None, None, "redis-server", 0, 1, at(0)),
        (None, "{not json", "redis-server", 0, 2, at(1)),
        (None, "[1, 2]", "redis-server", 0, 3, at(2)),
        (None, '{"key": "Q3VzdG9tZXI=", "zSetEntries": []}', "redis-server", 0, 4, at(3)),
        (None, '{"key": "Q3VzdG9tZXI="}', "redis-server", 0, 5, at(4)),
        (None, envelope("Customer", raw_elements=["!!not base64!!"]), "redis-server", 0, 6, at(5)),
        (None, envelope("Customer", raw_elements=[b64(b"\xff\xfe")]), "redis-server", 0, 7, at(6)),
        (None, envelope("Customer", CUSTOMER, {"email": "second@example.org"}), "redis-server", 0, 8, at(7)),
        (None, envelope("Customer", CUSTOMER, {"email": "second@example.org"}), "redis-server", 0, 8, at(7)),
    ]
    out = {r["offset"]: r for r in logs.decode_change_events(log_df(spark, rows)).collect()}
    assert [out[i]["status"] for i in range(1, 9)] == [
        "null_value", "bad_envelope", "bad_envelope", "no_member", "no_member", "bad_element", "bad_element", "ok"]
    assert out[4]["members"] == 0 and out[5]["members"] is None
    assert out[8]["members"] == 2 and out[8]["set_name"] == "Customer"
    assert '"email":"ana@example.org"' in out[8]["entity"].replace(" ", "")
    assert len(out) == 8


def test_envelope_and_entity_are_each_parsed_once(spark):
    log = log_df(spark, [(None, envelope("Customer", CUSTOMER), "redis-server", 0, 1, at(0))])
    plan = changes.entities(log)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 2


def test_records_without_a_readable_entity_yield_none(spark):
    """Made-up records, some of them broken on purpose; the last comes twice."""
    values = [None, "", "{not json", "[1, 2]", '{"zSetEntries": null}', '{"zSetEntries": []}', '{"zSetEntries": [{"element": 12}]}',
              envelope("Customer", raw_elements=["!!"]), envelope("Customer", raw_elements=[b64(b"\xff\xfe")]), envelope("Customer", [1]),
              envelope("Customer", raw_elements=[b64(b"{broken")]), envelope("Customer", CUSTOMER)]
    rows = [(None, v, "redis-server", 0, i, at(i)) for i, v in enumerate(values)]
    found = changes.entities(log_df(spark, [*rows, rows[-1]])).select("offset", J.as_text("e", "email").alias("email")).collect()
    assert [tuple(r) for r in found] == [(11, "ana@example.org")] * 2


def test_customer_birth_years_rules(spark):
    base = dict(CUSTOMER)
    rows = [
        (None, envelope("Customer", dict(base, email="ana@example.org ")), "redis-server", 0, 1, at(0)),
        (None, envelope("Customer", dict(base, birthDay="1971")), "redis-server", 0, 2, at(1)),
        (None, envelope("Customer", dict(base, birthDay=None)), "redis-server", 0, 3, at(2)),
        (None, envelope("Customer", {"accountNumber": "1001", "location": "Vik"}), "redis-server", 0, 4, at(3)),
        (None, envelope("Customer", base), "redis-server", 1, 4, at(3)),
        (None, envelope("Customer", base), "redis-server", 1, 4, at(3)),
    ]
    got = Counter((r["email"], r["birthYear"]) for r in risk.customer_birth_years(log_df(spark, rows)).collect())
    assert got == Counter({("ana@example.org ", "1971"): 1, ("ana@example.org", "1971"): 2, ("ana@example.org", None): 1})


def test_risk_join_is_exact_and_many_to_many(spark):
    changes = log_df(spark, [
        (None, envelope("Customer", CUSTOMER), "redis-server", 0, 1, at(0)),
        (None, envelope("Customer", CUSTOMER), "redis-server", 0, 2, at(5)),
    ])
    events = log_df(spark, [
        (None, {"customer": "ana@example.org", "score": 1.5, "riskDate": "2025-06-02T00:00:00Z"}, "risk-events", 0, 1, at(1)),
        (None, {"customer": "ANA@example.org", "score": 2.0}, "risk-events", 0, 2, at(2)),
        (None, {"customer": "ana@example.org", "score": "3.5"}, "risk-events", 0, 3, at(3)),
        (None, {"score": 4.0}, "risk-events", 0, 4, at(4)),
    ])
    got = Counter((r["email"], r["score"]) for r in risk.risk_by_birth_year(changes, events).collect())
    assert got == Counter({("ana@example.org", 1.5): 2, ("ana@example.org", None): 2})


def test_json_kind_and_shape(spark):
    df = spark.createDataFrame([('{"b": 1, "a": "x", "c": null, "d": [1], "e": {"f": 1.5}, "g": true}',), ("12",),
                                ("nope",), (None,)], "s string")
    v = J.parse("s")
    got = [r[0] for r in df.select(J.shape(F.col("s"), v)).collect()]
    assert got == ["a:string,b:number,c:null,d:array,e:object,g:boolean", "number", "not_json", "null"]
    kinds = df.limit(1).select(J.kind(v, "a"), J.kind(v, "b"), J.kind(v, "c"), J.kind(v, "zz")).first()
    assert tuple(kinds) == ("string", "integer", "null", None)


def test_time_notations(spark):
    df = spark.createDataFrame([("Jun 14, 2025, 7:54:06 AM",), ("Jun 3, 2025, 12:05:00 PM",), ("2025-06-02T04:16:10.796Z",),
                                ("1749028145772",), ("2025-06-02 04:16:10",), ("junk",)], "s string")
    got = [r[0] for r in df.select(event_time("s")).collect()]
    assert [str(x) if x else None for x in got] == [
        "2025-06-14 07:54:06", "2025-06-03 12:05:00", "2025-06-02 04:16:10.796000", "2025-06-04 09:09:05.772000", None, None]
    assert df.select(month_form_utc("s")).first()[0] is not None
    assert df.select(iso_instant("s")).first()[0] is None


def test_slugify(spark):
    df = spark.createDataFrame([("Lumen/Honsal",), ("O'Hare Airport",), ("Skåne-Vik Park",)], "s string")
    assert [r[0] for r in df.select(slugify("s")).collect()] == ["lumen_and_honsal", "ohare_airport", "skåne_vik_park"]


def test_text_behind_a_json_value_makes_it_no_json(spark):
    texts = ["12 abc", '{"a":1} x', '{"a":1} {"a":2}', "1],[2", '"a', "1,2", "1.2.3", "12abc", "{} }", '{"a":"}"} 1', '{"a":"}" x}']
    good = ["12", ' {"a":1} ', "null", "[1,2]", '"x"', "true"]
    rows = [("t", t, "t", 0, i, at(i)) for i, t in enumerate(texts + good)] + [("t", None, "t", 0, 99, at(0))]
    shapes = {r["shape"]: r["records"] for r in logs.schema_drift(log_df(spark, rows)).collect()}
    assert shapes == {"not_json": len(texts), "number": 1, "a:number": 1, "null": 2, "array": 1, "string": 1, "boolean": 1}
