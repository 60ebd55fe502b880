from __future__ import annotations

import random
import re

import pytest

from tidepool.llm.near_duplicates import connected_components, near_duplicates
from tidepool.tables import load

SCHEMA = "doc_id long, text string, family string, component_id long"


def brute_force(rows, size, percent):
    """Components over all pairs of full shingle sets."""
    sets = {}
    for doc, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        w = re.findall(r"[^\x20\x09-\x0D]+", lower)
        sets[doc] = {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()
    part = {d: d for d in sets}

    def top(d):
        while part[d] != d:
            d = part[d]
        return d

    by_shingle = {}
    for d, s in sets.items():
        for x in s:
            by_shingle.setdefault(x, []).append(d)
    pairs = {(a, b) for g in by_shingle.values() if len(g) < 500 for a in g for b in g if a < b}
    for a, b in pairs:
        shared = len(sets[a] & sets[b])
        if 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
            x, y = sorted((top(a), top(b)))
            part[y] = x
    return {d: (len(s), top(d)) for d, s in sets.items()}


def answer(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


def test_matches_brute_force_on_documents(spark, data_dir):
    docs = load(spark, f"{data_dir}/sf0.001", "documents")
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    got = near_duplicates(docs, 3, 85)
    assert answer(got) == brute_force(rows, 3, 85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.collect())


def test_copies_with_few_edits_in_one_large_group(spark, monkeypatch):
    """Made-up copies of one text, some linked only through others; small
    blocks make the group span several tasks."""
    monkeypatch.setattr("tidepool.llm.near_duplicates.BLOCK_DOCUMENTS", 25)
    rng = random.Random(4)
    base = [f"w{rng.randrange(500)}" for _ in range(120)]
    rows = []
    for d in range(150):
        words = list(base)
        for _ in range(rng.randrange(7)):
            words[rng.randrange(len(words))] = f"x{rng.randrange(40)}"
        rows.append((d, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert answer(near_duplicates(docs, 3, 85)) == brute_force(rows, 3, 85)


@pytest.mark.parametrize("size", [3, 5])
def test_odd_rows(spark, size):
    """Null and empty texts, short texts, repeated rows and clashing names."""
    rows = [(1, None, "a", 7), (2, "", "a", 7), (3, " \t\n", None, None), (4, "One two", "a", 1), (5, "one  TWO", "a", 1),
            (6, "one", "a", 1), (7, "two one", "a", 1), (8, "a b c d e f g", "a", 1), (8, "a b c d e f g", "a", 1),
            (None, "a b c d e f g", "a", 1), (9, "é " * 30_000, "a", 1), (10, "É " * 30_000, "a", 1)]
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA), size).collect()
    assert len(got) == len(rows)
    by = {r.doc_id: r for r in got}
    assert [by[d].component_id for d in (1, 2, 3, 4, 5, 6, 7, 8, 9, 10)] == [1, 2, 3, 4, 4, 6, 7, 8, 9, 10]
    assert by[1].n_shingles == by[3].n_shingles == 0 and by[4].n_shingles == 1 and by[9].n_shingles == 1
    assert by[None].component_id is None


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 200).selectExpr("id as a", "id - 1 as b").union(spark.createDataFrame([(900, 901)], "a long, b long"))
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {**dict.fromkeys(range(200), 0), 900: 900, 901: 900}
