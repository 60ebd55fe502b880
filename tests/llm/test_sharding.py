from __future__ import annotations

import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tidepool.llm.sharding import assign_shards, shard_of, sharding_job, write_shards


def gapless(rows):
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    return all(sorted(x) == list(range(len(x))) for x in slots.values())


def test_job_keeps_every_document_and_its_bytes(spark, data_dir):
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{data_dir}/odd/documents.parquet").collect()}
    rows = sharding_job(spark, f"{data_dir}/odd").collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {d: (len(t) + 16, zlib.crc32(t)) for d, t in texts.items()}
    assert gapless(rows) and {r.shard for r in rows} <= set(range(40))
    assert all(r.grown_shard in (r.shard, 40) for r in rows)
    assert 0 < sum(r.grown_shard == 40 for r in rows) < len(rows) / 15


def test_weights_set_the_shares(spark):
    weights = [1.0, 2.0, 5.0]
    count = Counter(r[0] for r in spark.range(40_000).select(shard_of(F.col("id").cast("string"), weights)).collect())
    assert all(abs(count[i] / 40_000 - w / 8) < 0.01 for i, w in enumerate(weights))


def test_many_runs_repeated_null_and_clashing_rows(spark, monkeypatch, tmp_path):
    monkeypatch.setattr("tidepool.llm.sharding.ROWS_PER_RUN", 7)
    rows = [(i % 150 if i % 10 else None, "a", i, "old") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot int, shard string")
    got = assign_shards(docs, [1.0, 1.0]).collect()
    assert len(got) == 300 and gapless(got)
    assert len({(r.doc_id, r.shard) for r in got}) == len({r.doc_id for r in got})
    write_shards(docs, [1.0, 1.0], str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out")).count() == 300
    assert assign_shards(docs.limit(0), [1.0]).collect() == []
