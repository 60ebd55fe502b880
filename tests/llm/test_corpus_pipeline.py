from __future__ import annotations

import sys
from pathlib import Path

sys.path.insert(0, str(Path(__file__).parents[2]))

import corpus_pipeline
from tidepool.tables import load


def test_each_stage_takes_what_the_last_kept(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        docs = load(spark, f"{data_dir}/{folder}", "documents")
        columns, before = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, f"{data_dir}/{folder}").cache()
            kept = {r.doc_id for r in docs.select("doc_id").collect()}
            assert docs.columns == columns and kept <= before and len(kept) > len(before) / 2
            before = kept
        pieces = corpus_pipeline.STAGES[-1][1](spark, docs, f"{data_dir}/{folder}")
        assert {r.doc_id for r in pieces.collect()} == before


def test_run(spark, data_dir):
    assert corpus_pipeline.run(spark, f"{data_dir}/sf0.001").count() > 100
