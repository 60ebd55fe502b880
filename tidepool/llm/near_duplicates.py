"""Near-duplicate documents by MinHash.

Every document becomes the set of its distinct word shingles. Many universal
hash functions give each set a signature of minima; documents whose minima
agree in a whole band meet as candidates. Candidates that hang together form
a family, and inside a family signatures are compared first and then the full
sets, so every reported link is exact. Linked documents are grouped by
alternating large-star and small-star steps.

How the work stays spread out:

- Documents with equal sets count as one from the first step on, so copies
  cost one row each.
- A band's bucket yields one edge per member (to its smallest member), never
  one per pair.
- A family is dealt into blocks of bounded size. Each task compares two
  blocks and returns only links between parts that were not yet connected, at
  most one per document. The comparisons in one family of different texts
  grow with the square of its blocks, which is the price of losing no link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.storage import written
from tidepool.llm.words import PLACES, mix, split_words, text_slices
from tidepool.tables import load

ROWS_PER_BAND = 8
BANDS = 40
BLOCK_DOCUMENTS = 512
BLOCK_SHINGLES = 1_000_000

_random = np.random.default_rng(20250602)
_FACTOR = (_random.integers(0, 1 << 32, ROWS_PER_BAND * BANDS, np.uint32) | np.uint32(1))[:, None]
_SHIFT = _random.integers(0, 1 << 32, ROWS_PER_BAND * BANDS, np.uint32)[:, None]


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct 64-bit shingle hashes of each text.

    A text with fewer words than ``size`` has one shingle, the whole sequence;
    a text without words has none.
    """
    words = split_words(texts)
    hashes = words.hashes()
    joined = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for k in range(size):
        joined += hashes[k:k + len(joined)] * PLACES[k]
    joined = mix(joined)
    sets = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if b - a >= size:
            sets.append(np.unique(joined[a:b - size + 1]))
        elif b > a:
            sets.append(mix((hashes[a:b] * PLACES[:b - a]).sum(keepdims=True) + np.uint64(b - a)))
        else:
            sets.append(joined[:0])
    return sets


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each universal hash function over the set."""
    low = np.full(len(_FACTOR), 0xFFFFFFFF, np.uint32)
    folded = (shingles >> np.uint64(32)).astype(np.uint32)
    for a in range(0, len(folded), 1024):
        np.minimum(low, (_FACTOR * folded[a:a + 1024] + _SHIFT).min(axis=1), out=low)
    return low


def band_keys(minima: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of a signature."""
    rows = minima.astype(np.uint64).reshape(BANDS, ROWS_PER_BAND)
    return mix((rows * PLACES[:ROWS_PER_BAND]).sum(axis=1) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _fingerprints(size: int):
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()), ("set_b", pa.int64()),
                        ("bands", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch["text"]):
                sets = shingle_sets(batch["text"][a:b], size)
                bands = [band_keys(signature(s)) if len(s) else None for s in sets]
                yield pa.record_batch([
                    batch["doc_id"][a:b],
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(np.array([s.sum() for s in sets], np.uint64).view(np.int64)),
                    pa.array(np.array([mix(s + np.uint64(1)).sum() for s in sets], np.uint64).view(np.int64)),
                    pa.array(bands, pa.list_(pa.int64())),
                ], schema=schema)

    return run


def _sets_with_signatures(size: int):
    schema = pa.schema([("doc_id", pa.int64()), ("family", pa.int64()), ("block", pa.int32()), ("blocks", pa.int32()),
                        ("shingles", pa.binary()), ("signature", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch["text"]):
                sets = shingle_sets(batch["text"][a:b], size)
                yield pa.record_batch([
                    *(batch[c][a:b] for c in ("doc_id", "family", "block", "blocks")),
                    pa.array([s.tobytes() for s in sets], pa.binary()),
                    pa.array([signature(s).astype(np.uint8).tobytes() for s in sets], pa.binary()),
                ], schema=schema)

    return run


def _links(percent: int):
    """Compares the documents of two blocks (or of one) of a family."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])
    # Six standard errors below the limit; a link this far off in its signature is one in a billion.
    least = percent / 100 - 6 * (0.25 * 0.5 / (ROWS_PER_BAND * BANDS)) ** 0.5

    def run(key: tuple, table: pa.Table) -> pa.Table:
        _, i, j = (k.as_py() for k in key)
        ids = table["doc_id"].to_numpy()
        block = table["block"].to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
        marks = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(len(ids), -1)
        sizes = np.array([len(s) for s in sets])
        part, found = np.arange(len(ids)), []
        for p in np.flatnonzero(block == i).tolist():
            near = part != part[p]
            near &= (block == j) if i != j else (np.arange(len(ids)) > p)
            near &= 100 * np.minimum(sizes, sizes[p]) >= percent * np.maximum(sizes, sizes[p])
            near = np.flatnonzero(near)
            if not len(near):
                continue
            near = near[(marks[near] == marks[p]).mean(axis=1) >= least]
            for q in near.tolist():
                if part[q] == part[p]:
                    continue
                shared = _shared(sets[p], sets[q])
                if 100 * shared >= percent * (sizes[p] + sizes[q] - shared):
                    found.append((ids[p], ids[q]))
                    part[part == part[q]] = part[p]
        return pa.table([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], schema=schema)

    return run


def _shared(a: np.ndarray, b: np.ndarray) -> int:
    """Common values of two sorted arrays without repeats."""
    both = np.concatenate((a, b))
    both.sort(kind="stable")
    return int((both[1:] == both[:-1]).sum())


def connected_components(edges: DataFrame, name: str = "components") -> DataFrame:
    """``node, component`` for every node of ``edges (a, b)``; the component is
    its smallest node.

    Alternates large-star (every node passes its larger neighbours to the
    smallest one) and small-star (the same for smaller neighbours) until no
    edge changes. Only sums of the edges reach the driver.
    """
    edges = written(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), name)
    seen = None
    while True:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        edges = written(small.select("e.*").where("a <> b").distinct(), name)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        seen = state


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose shingle sets overlap by ``percent`` or more.

    Returns one row per row of ``docs``: ``doc_id, n_shingles, component_id,
    kept``. The component is the smallest ``doc_id`` that links lead to. Texts
    without words (also null ones) are linked with nothing. ``doc_id`` names a
    document: rows that repeat one are taken as the same document; a null one
    is never linked to another text. Other columns are not read.
    """
    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    prints = written(narrow.mapInArrow(_fingerprints(shingle), "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"), "fingerprints")
    same = ["n_shingles", "set_a", "set_b"]
    sets = written(prints.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(F.min_by(F.struct("doc_id", "bands"), "doc_id").alias("m"))
                   .select(*same, F.col("m.doc_id").alias("node"), F.col("m.bands").alias("bands")), "sets")

    meets = sets.select("node", F.explode("bands").alias("band"))
    first = meets.groupBy("band").agg(F.min("node").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    families = written(connected_components(meets.join(first, "band").where("node <> first").select(F.col("node").alias("a"), F.col("first").alias("b")), "families"), "family")
    members = families.join(sets.select("node", "n_shingles"), "node")
    blocks = members.groupBy("component").agg(F.ceil(F.greatest(F.count("*") / F.lit(BLOCK_DOCUMENTS), F.sum("n_shingles") / F.lit(BLOCK_SHINGLES))).cast("int").alias("blocks"))
    members = members.join(blocks, "component").select(
        F.col("node").alias("doc_id"), F.col("component").alias("family"), "blocks", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("block"))
    dealt = (narrow.join(members, "doc_id").mapInArrow(_sets_with_signatures(shingle), "doc_id long, family long, block int, blocks int, shingles binary, signature binary")
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("doc_id", "block", "shingles", "signature", "family", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")))
    links = dealt.groupBy("family", "i", "j").applyInArrow(_links(percent), "a long, b long")
    groups = connected_components(links, "links")

    named = sets.join(groups, "node", "left").select(*same, F.coalesce("component", "node").alias("component_id"))
    return (prints.drop("bands").join(named, same, "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
            .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))


def near_duplicates_job(spark: SparkSession, tables: str) -> DataFrame:
    """Near copies among all documents: three-word shingles, 85 % overlap."""
    return near_duplicates(load(spark, tables, "documents"), shingle=3, percent=85)
