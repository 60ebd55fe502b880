from __future__ import annotations

import numpy as np
import pyarrow as pa

from tidepool.llm.quality import FEATURES, fit, quality_job, score_quality, text_features, train_quality
from tidepool.tables import load


def test_held_out_documents_are_told_apart(spark, data_dir):
    rows = quality_job(spark, f"{data_dir}/sf0.01").collect()
    labels = {r.doc_id: r.quality for r in load(spark, f"{data_dir}/sf0.01", "labels").collect()}
    aside = [(r.score, r.predicted, labels[r.doc_id]) for r in rows if r.held_out and r.doc_id in labels]
    good, bad = ([s for s, _, y in aside if y == k] for k in (1, 0))
    assert len(rows) == 1000 and bad and np.mean([g > b for g in good for b in bad]) > 0.98
    assert np.mean([p == y for _, p, y in aside]) > 0.95


def test_model_learns_an_interaction():
    """Made-up rows whose label is the exclusive or of two features."""
    rng = np.random.default_rng(0)
    x = rng.random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(int)
    model = fit(x[:3000], y[:3000])
    assert np.mean((model.score(x[3000:]) > 0.5) == y[3000:]) > 0.9


def test_features_of_known_texts():
    rows = text_features(pa.array([None, "", "a a b\na a b\nC", "| 12 |"]))
    got = [dict(zip(FEATURES, r, strict=True)) for r in rows]
    assert not rows[0].any() and not rows[1].any()
    assert np.isclose(got[2]["repeated_lines"], 1 / 3) and np.isclose(got[2]["top_word"], 4 / 7) and np.isclose(got[2]["distinct_words"], 3 / 7)
    assert np.isclose(got[3]["single_symbols"], 2 / 3) and np.isclose(got[3]["digits"], 2 / 6)


def test_odd_tables(spark, data_dir):
    schema = "doc_id long, text string, score string, label int"
    docs = spark.createDataFrame([(1, None, "x", 1), (None, "", "x", 1), (3, "word " * 50_000, "x", 1), (3, "word " * 50_000, "x", 1)], schema)
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    model = train_quality(docs, none)
    got = score_quality(docs, model).collect()
    assert [r.score for r in got] == [0.5] * 4 and got[0].label == 1
    assert score_quality(docs.limit(0), model).collect() == []
    labels = load(spark, f"{data_dir}/odd", "labels")
    assert train_quality(load(spark, f"{data_dir}/odd", "documents"), labels).base > 0
