from __future__ import annotations

import re
from collections import Counter

import duckdb
import numpy as np
import pytest

from tidepool.llm.phrase_trie import PhraseTrie
from tidepool.llm.phrases import PHRASES_SQL, collocations, phrases_job


def sql_answer(documents):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{documents}')")
    return sorted(con.execute(PHRASES_SQL).fetchall())


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_job_equals_its_sql(spark, data_dir, size):
    got = sorted(map(tuple, phrases_job(spark, f"{data_dir}/{size}").collect()))
    assert got and got == sql_answer(f"{data_dir}/{size}/documents.parquet")


def test_trie_counts_every_phrase():
    rng = np.random.default_rng(3)
    for vocabulary in (2, 40, 5000):
        codes = rng.integers(1, 1 << 62, vocabulary)[np.minimum(rng.zipf(1.2, 20_000) - 1, vocabulary - 1)]
        follows = rng.random(len(codes)) > 0.1
        counts = Counter()
        for i in range(len(codes) - 2):
            if follows[i + 1]:
                counts[codes[i], codes[i + 1], 0] += 1
                counts[codes[i], codes[i + 1], codes[i + 2]] += bool(follows[i + 2])
        phrases = [p for p in counts if p[0] % 3][:4000]
        got = PhraseTrie(np.array(phrases)).count(codes, follows, np.arange(len(codes) - 2), 3)
        assert got.tolist() == [counts[p] for p in phrases]


def plain_counts(rows):
    counts = Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            counts.update((lang or "und", " ".join(words[i:i + k])) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    return counts


def test_long_texts_several_tries_and_odd_rows(spark, monkeypatch):
    """Slices of 50 bytes and tries of a few phrases; made-up texts."""
    monkeypatch.setattr("tidepool.llm.phrases.TRIE_PHRASES", 3)
    rows = [("en", "New York City is big. the new york\tcity, É x " * 15), ("en", "new york"), (None, "a a a a a a a a a a a a!"), ("de", None), ("de", ""), ("", "x" * 300 + " y z")] + [("en", "to be or not to be")] * 12
    docs = spark.createDataFrame([(*r, i, "clash") for i, r in enumerate(rows)], "lang string, text string, n int, word string")
    got = collocations(docs, 100, slice_bytes=50).collect()
    counts = plain_counts(rows)
    assert {(r.lang, r.phrase) for r in got} >= {("en", "new york city"), ("en", "or not to"), ("und", "a a a")}
    for r in got:
        words = r.phrase.split(" ")
        cuts = [(10**6 * r.a**2 // (counts[r.lang, " ".join(words[:k])] * counts[r.lang, " ".join(words[k:])]), k) for k in range(1, len(words))]
        assert r.a == counts[r.lang, r.phrase] >= 10 and r.score == min(cuts)[0]
        assert (r.l, r.r) == (counts[r.lang, " ".join(words[:min(cuts)[1]])], counts[r.lang, " ".join(words[min(cuts)[1]:])])


def test_texts_are_read_as_often_for_many_phrases_as_for_few(spark, monkeypatch):
    """Hundreds of frequent phrases, tries of three."""
    monkeypatch.setattr("tidepool.llm.phrases.TRIE_PHRASES", 3)
    read = spark.sparkContext.accumulator(0)

    def noted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    docs = spark.createDataFrame([("en", " ".join(f"w{i}" for i in range(200)))] * 10, "lang string, text string")
    assert collocations(docs.mapInArrow(noted, docs.schema), 1000).count() == 198
    assert read.value == 3 * 10


def test_nothing_to_find(spark):
    schema = "lang string, text string"
    assert collocations(spark.createDataFrame([], schema), 5).collect() == []
    assert collocations(spark.createDataFrame([("en", "too few words"), (None, None)], schema), 5).collect() == []
