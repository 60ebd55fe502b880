"""Operators against brute-force Python versions on small made-up input
(keys, values and train ids are invented for the tests)."""

from __future__ import annotations

import random
from collections import Counter
from datetime import timedelta

from pyspark.sql import functions as F

from tests.helpers import T0, at, log_df
from tidepool.operators.aggregates import approx_distinct, top_k
from tidepool.operators.maintenance import compact, retain
from tidepool.operators.windows import hopping, running_max_before, running_total, sessions, sessions_bucketed, trailing_window
from tidepool.plans import logs, purchases, transit


def test_train_positions_equal_a_sequential_replay(spark):
    rng = random.Random(7)
    stops = spark.createDataFrame(
        [(i, "N", f"s{i}", f"Station {i // 2}", f"Station {i // 2}", 40000 + (i // 2) * 10, i // 8,
          (i // 2) % 4 == 0, (i // 2) % 4 == 1, (i // 2) % 4 == 2) for i in range(24)],
        "stop_id int, direction_id string, stop_name string, station_name string, station_descriptive_name string, "
        "station_id int, `order` int, red boolean, blue boolean, green boolean",
    )
    stations = transit.station_table(stops)
    known = {(r["station_id"], r["line"]) for r in stations.collect()}
    ids = [40000 + 10 * i for i in range(12)] + [49990]
    rows, last = [], {}
    for n in range(400):
        train = f"T{rng.randrange(8)}"
        line = rng.choice(["red", "blue", "green", "Red"])
        st = rng.choice(ids)
        d = rng.choice(["a", "b", "x"])
        prev = last.get(train)
        value = {"station_id": st, "train_id": train, "direction": d, "line": line, "train_status": "in_service",
                 "prev_station_id": prev[0] if prev else None, "prev_direction": prev[1] if prev else None}
        last[train] = (st, d)
        ts = T0 + timedelta(seconds=rng.randrange(200))
        rows.append(('{"timestamp": 1}', value, f"transit.station.arrivals.s{st}", rng.randrange(2), n, ts))
    got = {tuple(r) for r in transit.train_positions(log_df(spark, rows), stations).collect()}

    slots = {}

    def norm(d):
        return "a" if d == "a" else "b"

    for key, v, topic, part, off, ts in sorted(rows, key=lambda r: (r[5], r[2], r[3], r[4])):
        if v["line"] not in ("red", "blue", "green"):
            continue
        if v["prev_station_id"] is not None and v["prev_direction"] is not None:
            slots[(v["line"], v["prev_station_id"], norm(v["prev_direction"]))] = (None, None)
        slots[(v["line"], v["station_id"], norm(v["direction"]))] = (v["train_id"], v["train_status"])
    want = {(ln, st, d, t, s) for (ln, st, d), (t, s) in slots.items() if (st, ln) in known}
    assert got == want


def test_compact_is_latest_per_key_and_idempotent(spark):
    rng = random.Random(3)
    rows = []
    for off in range(300):
        key = rng.choice(["k1", "k2", "k3", None])
        value = None if rng.random() < 0.2 else f"v{off}"
        rows.append((key, value, "t", off % 2, off, at(off)))
    rows += rows[:20]
    log = log_df(spark, rows)
    once = compact(log)
    got = {(r["partition"], r["offset"]) for r in once.collect()}
    latest = {}
    for k, v, t, p, o, ts in rows:
        if k is None:
            continue
        if (p, k) not in latest or o > latest[(p, k)][0]:
            latest[(p, k)] = (o, v)
    want = {(p, o) for (p, k), (o, v) in latest.items() if v is not None}
    want |= {(p, o) for k, v, t, p, o, ts in rows if k is None}
    assert got == want
    assert {tuple(r) for r in compact(once).collect()} == {tuple(r) for r in once.collect()}


def test_running_total_and_max_match_brute_force(spark):
    rng = random.Random(11)
    data = [(rng.choice("ab"), rng.randrange(60), i, float(rng.randrange(-50, 50))) for i in range(200)]
    df = spark.createDataFrame(data, "k string, t int, i int, x double")
    out = running_total(df, "k", ["t", "i"], "x", F.floor(F.col("t") / 7), name="total")
    got = {(r["k"], r["i"]): r["total"] for r in out.collect()}
    for key in "ab":
        acc = 0.0
        for k, t, i, x in sorted((r for r in data if r[0] == key), key=lambda r: (r[1], r[2])):
            acc += x
            assert abs(got[(k, i)] - acc) < 1e-9
    mx = running_max_before(df, ["k"], "i", "t", F.floor(F.col("i") / 16), "seen")
    seen = {(r["k"], r["i"]): r["seen"] for r in mx.collect()}
    for key in "ab":
        best = None
        for k, t, i, x in sorted((r for r in data if r[0] == key), key=lambda r: r[2]):
            assert seen[(k, i)] == best
            best = t if best is None else max(best, t)


def test_trailing_window_bounds(spark):
    hour = 60
    times = [0, 30, 60, 60, 61, 119.99, 120, 300]
    rows = [(f"u{i % 2 if t < 300 else 0}", T0 + timedelta(minutes=t), i) for i, t in enumerate(times)]
    df = spark.createDataFrame([("/p", ts, n) for _, ts, n in rows], "uri string, ts timestamp, n bigint")
    out = trailing_window(df, "uri", "ts", "1 hour", {"total": "n"}, count_name="c")
    got = sorted((r["ts"], r["c"], r["total"]) for r in out.collect())
    want = []
    for _, ts, n in rows:
        inside = [m for _, t2, m in rows if ts - timedelta(minutes=hour) < t2 <= ts]
        want.append((ts, len(inside), sum(inside)))
    assert [(c, s) for _, c, s in got] == [(c, s) for _, c, s in sorted(want)]


def test_retain_matches_brute_force(spark):
    rng = random.Random(5)
    rows = [(f"k{o}", "x" * rng.randrange(0, 20), "t", o % 2, o, at(o * 60)) for o in range(120)]
    log = log_df(spark, rows)
    got = {r["offset"] for r in retain(log, "2025-06-06T00:00:00Z", "2 days", 150, bucket_offsets=8).collect()}
    cutoff = at(4 * 24 * 60 - 2 * 24 * 60)
    want = set()
    for p in (0, 1):
        run = 0
        for k, v, t, pp, o, ts in sorted((r for r in rows if r[3] == p), key=lambda r: -r[4]):
            run += len(k.encode()) + len(v.encode())
            if run <= 150 and ts >= cutoff:
                want.add(o)
    assert got == want


def test_hopping_windows_with_gaps_and_sessions(spark):
    df = spark.createDataFrame([("u", T0 + timedelta(minutes=m)) for m in (0, 5, 12, 20, 31)], "k string, ts timestamp")
    gapped = hopping(df, ["k"], "ts", "10 minutes", "15 minutes", [F.count(F.lit(1)).alias("n")])
    assert sorted((r["window_start"].minute, r["window_end"].minute, r["n"]) for r in gapped.collect()) == [(0, 10, 2), (15, 25, 1), (30, 40, 1)]
    s = sessions(df, ["k"], "ts", "7 minutes", [F.count(F.lit(1)).alias("n")])
    assert sorted(r["n"] for r in s.collect()) == [1, 1, 3]
    exact = spark.createDataFrame([("u", T0), ("u", T0 + timedelta(minutes=30))], "k string, ts timestamp")
    assert sessions(exact, ["k"], "ts", "30 minutes", [F.count(F.lit(1)).alias("n")]).first()["n"] == 2


def test_sketch_is_exact_for_small_counts(spark):
    df = spark.range(0, 250).select((F.col("id") % 90).alias("g"), F.concat(F.lit("user"), F.col("id").cast("string")).alias("e"))
    out = df.groupBy("g").agg(approx_distinct("e").alias("est"), F.count_distinct("e").alias("exact"))
    assert out.filter("est != exact").count() == 0


def test_consumer_lag_counts_records_across_buckets(spark):
    rows = [(None, "v", "t", 0, o, at(i)) for i, o in enumerate([1, 5, 9, 17, 33, 34, 35, 80])]
    commits = spark.createDataFrame(
        [("g", "t", 0, 9, T0, None), ("g", "t", 0, 34, T0 + timedelta(hours=1), None), ("h", "t", 0, 90, T0, None)],
        "group_id string, topic string, partition int, committed_offset long, commit_time timestamp, metadata string",
    )
    out = {r["group_id"]: (r["end_offset"], r["lag"]) for r in logs.consumer_lag([log_df(spark, rows)], commits, 4).collect()}
    assert out == {"g": (81, 3), "h": (81, 0)}


def test_late_purchases_are_dropped_per_partition(spark):
    def p(part, off, minutes, amount=10):
        return ("u", {"username": "u", "currency": "USD", "amount": amount}, "purchases", part, off, at(minutes))

    rows = [p(0, 1, 200), p(0, 2, 130), p(0, 3, 141), p(1, 1, 130)]
    got = {(r["window_start"].hour, r["purchases"], r["dropped"]) for r in purchases.late_purchase_windows(log_df(spark, rows)).collect()}
    assert got == {(3, 1, 0), (2, 2, 1)}


def test_bucketed_sessions_match_a_sequential_pass(spark):
    rng = random.Random(21)
    events = []
    for n in range(600):
        user = rng.choice(["a", "b", "c"])
        minutes = rng.choice([rng.randrange(0, 3 * 24 * 60), 24 * 60 - 10, 24 * 60 + 20, 24 * 60 + 50, 2 * 24 * 60 - 1])
        events.append((user, T0 + timedelta(minutes=minutes), rng.choice(["/x", "/y", None])))
    events += [("d", T0 + timedelta(minutes=m), "/z") for m in range(0, 4 * 24 * 60, 29)]
    df = spark.createDataFrame(events, "k string, ts timestamp, uri string")
    got = sorted((r["k"], r["session_start"], r["session_end"], r["events"], r["distinct_values"])
                 for r in sessions_bucketed(df, ["k"], "ts", "30 minutes", distinct_of="uri").collect())
    expected = []
    for user in sorted({e[0] for e in events}):
        times = sorted(((t, u) for k, t, u in events if k == user), key=lambda e: e[0])
        groups, cur = [], [times[0]]
        for t, u in times[1:]:
            if t - cur[-1][0] > timedelta(minutes=30):
                groups.append(cur)
                cur = []
            cur.append((t, u))
        groups.append(cur)
        for g in groups:
            start, end = g[0][0].replace(tzinfo=None), g[-1][0].replace(tzinfo=None) + timedelta(minutes=30)
            expected.append((user, start, end, len(g), len({u for _, u in g if u is not None})))
    assert got == sorted(expected)


def test_trailing_window_random_against_brute_force(spark):
    rng = random.Random(99)
    events = []
    for _ in range(400):
        sec = rng.choice([rng.randrange(0, 5 * 3600), 3600, 7200, 60 * rng.randrange(0, 300), 3599, 3601])
        events.append((rng.choice(["/a", "/b", "/hot", "/hot", "/hot"]), T0 + timedelta(seconds=sec, microseconds=rng.choice([0, 1, 999999])),
                       rng.choice([None, 1, 2, 5])))
    df = spark.createDataFrame(events, "uri string, ts timestamp, n long")
    out = trailing_window(df, "uri", "ts", "1 hour", {"total": "n"}, count_name="c")
    got = Counter((r["uri"], r["ts"], r["n"], r["c"], r["total"]) for r in out.collect())
    want = Counter()
    for uri, ts, n in events:
        inside = [(t2, m) for u2, t2, m in events if u2 == uri and ts - timedelta(hours=1) < t2 <= ts]
        want[(uri, ts.replace(tzinfo=None), n, len(inside), sum(m or 0 for _, m in inside))] += 1
    assert got == want


def test_salted_top_k_keeps_repeats_of_a_hot_group(spark):
    df = spark.createDataFrame([("hot", i % 10) for i in range(3000)] + [("cold", 4), ("cold", 4)], "g string, x long")
    got = {r["g"]: r["top"] for r in top_k(df, ["g"], "x", 3, "top", salts=16).collect()}
    assert got == {"hot": [9, 9, 9], "cold": [4, 4]}
