from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from tidepool.llm import toxicity
from tidepool.llm.toxicity import END, Lexicon, choose, fold, learn_lexicon, score_toxicity, text_weights, toxicity_job, weigh
from tidepool.tables import load


def test_held_out_documents_are_told_apart(spark, data_dir):
    rows = toxicity_job(spark, f"{data_dir}/sf0.1").collect()
    labels = {r.doc_id: r.toxic for r in load(spark, f"{data_dir}/sf0.1", "labels").collect()}
    aside = [(r.predicted, labels[r.doc_id]) for r in rows if r.held_out and r.doc_id in labels]
    assert len(rows) == 10_000
    assert np.mean([p for p, y in aside if y]) > 0.9 and np.mean([p for p, y in aside if not y]) < 0.01


def test_folding():
    assert [fold(w) for w in ("1d10t!!", "ІDІОТ", "Ídïot,", "st@r", "(2024)", "naïve", "…", "")] == ["idiot", "idiot", "idiot", "star", "", "naive", "", ""]


def test_exceptions_and_heaviest_entry():
    """Made-up entries."""
    automaton = Lexicon({"trash" + END: 3.0, "tras": 2.0, "mean": 1.0}, exceptions=("trash can",)).automaton()
    assert weigh(automaton, ["a", "trash", "can"]) == 0
    assert weigh(automaton, ["trash", "trash", "can", "trashy", "demean", "meaning"]) == 3 + 2 + 1
    assert weigh(Lexicon({}, exceptions=()).automaton(), ["a"]) == 0


def test_matching_equals_a_plain_search():
    """Made-up entries over random words of few letters."""
    rng = random.Random(6)
    word = lambda low=1, high=5: "".join(rng.choices("ab", k=rng.randint(low, high)))
    for _ in range(500):
        weights = {word() + rng.choice(("", END)): float(rng.randint(1, 9)) for _ in range(4)}
        phrase, words = [word(1, 2), word(1, 2)], [word() for _ in range(12)]
        spared = {i + k for i in range(len(words)) if words[i:i + 2] == phrase for k in (0, 1)}
        hits = [max((v for e, v in weights.items() if (w + END).startswith(e)), default=0.0) for w in words]
        expected = sum(h for i, h in enumerate(hits) if i not in spared)
        assert weigh(Lexicon(weights, exceptions=(" ".join(phrase),)).automaton(), words) == expected


def test_texts_weigh_as_their_words_do():
    """Made-up texts of odd letters, with made-up entries of which some have no or a negative weight."""
    rng = random.Random(7)
    parts = ["A", "a", "b", "İ", "Σ", "ß", "1", "!", "$", "é", "М", ".", "'", "ﬁ", "中", END, "tr", "ASH", "can", "\u00a0", *" " * 8]
    texts = [None, "", *("".join(rng.choices(parts, k=rng.randint(0, 40))).strip() for _ in range(3000))] * 2
    weights = {"a" + END: 1.0, "ab": -1.0, "tras": 2.0, "i": 3.0, "aa": -2.0, "σ": 1.5, "b" + END: 0.0}
    for exceptions in ((), ("trash can", "a b", "i")):
        automaton = Lexicon(weights, exceptions=exceptions).automaton()
        words = [list(map(fold, (t or "").split())) for t in texts]
        expected = [weigh(automaton, w) / np.log(np.e + len(w)) if any(weigh(automaton, [x]) > 0 for x in w) else 0.0 for w in words]
        assert text_weights(automaton, pa.array(texts)).tolist() == expected


def test_words_without_an_entry_are_searched_together(monkeypatch):
    """Made-up words, one of which is listed."""
    searched = []
    monkeypatch.setattr(toxicity, "weigh", lambda automaton, words: searched.append(words) or weigh(automaton, words))
    harmless = [f"{a}{b}{c}" for a in "bcdfg" for b in "aeiou" for c in "klmnp"]
    found = text_weights(Lexicon({"zaqqurb" + END: 2.0}).automaton(), pa.array([" ".join(harmless), "Zaqqurb, he said"]))
    assert found[0] == 0 < found[1]
    assert searched == [["zaqqurb"], ["zaqqurb", "he", "said"]]


def test_rare_but_decisive_words_are_learnt(spark):
    """Made-up insults, each in few documents, beside thousands of frequent harmless words."""
    rng = random.Random(8)
    words = ["".join(rng.choices("cdefghklmnoprstuvw", k=7)) for _ in range(8000)]
    rude = ["zaqqurb", "xibbolq", "jyrrazz"]
    rows = [(i, " ".join([*rng.sample(words, 60), *([rude[i % 3]] if i % 20 < 3 else [])]), int(i % 20 < 3)) for i in range(1500)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    assert {e.rstrip(END)[:4] for e in learn_lexicon(df.drop("toxic"), df.drop("text")).weights} == {r[:4] for r in rude}
    assert choose({"abc": 3.0, "abcd" + END: 2.0, "ab": 1.0, "b": 1.0}) == {"abc": 3.0, "b": 1.0}


def test_odd_tables(spark, data_dir):
    schema = "doc_id long, text string, score string, label int"
    docs = spark.createDataFrame([(1, None, "x", 1), (None, "", "x", 1), (3, "grr " * 50_000, "x", 1), (4, "GRR " * 3, "x", 1)], schema)
    lexicon = Lexicon({"grr" + END: 9.0}, 2.0, -3.0)
    got = [r.score for r in score_toxicity(docs, lexicon).collect()]
    assert got[0] == got[1] < 0.1 and got[2] > 0.9 and got[3] > 0.9
    assert score_toxicity(docs.limit(0), lexicon).collect() == []
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert learn_lexicon(docs, none).weights == {}
    assert learn_lexicon(load(spark, f"{data_dir}/odd", "documents"), load(spark, f"{data_dir}/odd", "labels")).weights
