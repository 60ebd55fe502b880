from __future__ import annotations

import re
from collections import Counter

from tidepool.llm.host_rules import host_rates, judge_by_host
from tidepool.tables import load

SCHEMA = "doc_id long, text string, source string, words int, runs string"


def brute_force(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often, hit = Counter(runs), set()
    for i, run in enumerate(runs):
        if often[run] > 1:
            hit.update(range(i, i + 5))
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 10 or 100 * len(hit) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit), failed


def counts(r):
    return r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed


def test_counts_match_brute_force(spark, data_dir):
    docs = load(spark, f"{data_dir}/odd", "documents")
    texts = {r.doc_id: r.text for r in docs.collect()}
    got = {r.doc_id: r for r in judge_by_host(docs).collect()}
    assert {d: counts(r) for d, r in got.items()} == {d: brute_force(t) for d, t in texts.items()}
    assert all(r.kept == (not r.base_failed) for r in got.values())


def test_odd_rows(spark):
    rows = [(1, None, "a", 1, "x"), (2, "", None, 1, "x"), (3, "a b c d e " * 4000, "a", 1, "x"), (4, "\n a\n\n a\na\tb\x0bc\x85d e ", "a", None, None),
            (5, "1 1 1 1 1 1", "b", 1, "x"), (5, "1 1 1 1 1 1", "b", 1, "x"), (None, "a b c d e f a b c d e g c d e f a h", "b", 1, "x")]
    df = spark.createDataFrame(rows, SCHEMA)
    got = judge_by_host(df).collect()
    assert sorted(map(counts, got)) == sorted(brute_force(r[1]) for r in rows)
    assert judge_by_host(df.limit(0)).collect() == []


def test_bad_hosts_take_their_documents_along(spark):
    """Made-up hosts: a bad one, a good one, and one with a single failure."""
    good = " ".join(f"word{i}" for i in range(30))
    rows = [(i, good if i % 10 == 0 else "too short", "bad", 0, "") for i in range(200)]
    rows += [(1000 + i, good if i % 10 else "too short", f"good{i % 7}", 0, "") for i in range(700)]
    rows += [(5000, "too short", "small", 0, ""), (5001, good, "small", 0, ""), (6000, good, None, 0, "")]
    got = {r.doc_id: r for r in judge_by_host(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert not got[0].base_failed and not got[0].kept
    assert got[1001].kept and got[5001].kept and got[6000].kept and not got[5000].kept
    rates = {r.source: r.rate for r in host_rates(spark.createDataFrame([("a", True), ("b", False), ("b", False)], "source string, failed boolean")).collect()}
    assert 0 < rates["b"] < rates["a"] < 1
