from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from tidepool.llm.packing import best_fit, crossover, evolve, fewest_bins, pack, pack_documents, packed_sequences, replace
from tidepool.llm.tokens import vocabulary
from tidepool.tables import load


def check_sequences(rows, capacity):
    """Gapless offsets within the capacity; returns the number of sequences."""
    by = defaultdict(list)
    for r in rows:
        by[r.sequence_id].append((r.offset, r.length))
    for parts in by.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    return len(by)


def test_documents_round_trip_in_few_sequences(spark, data_dir):
    docs = load(spark, f"{data_dir}/sf0.001", "documents")
    path = vocabulary("word_bpe_49k.json")
    placed = pack_documents(docs, path).cache()
    rows = placed.collect()
    tokenizer = Tokenizer.from_file(path)
    ids = {r.doc_id: [*tokenizer.encode(r.text, add_special_tokens=False).ids, 0] for r in docs.collect()}
    assert Counter(r.doc_id for r in rows) == {d: -(-len(x) // 2048) for d, x in ids.items()}
    for r in rows:
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.doc_id][r.start:r.start + r.length], "<u4").tobytes())
        assert r.start == r.piece * 2048
    assert check_sequences(rows, 2048) <= -(-sum(map(len, ids.values())) // 2048) + 1
    joined = defaultdict(dict)
    places = {(r.sequence_id, r.offset): r for r in rows}
    for s in packed_sequences(docs, placed, path).collect():
        at = 0
        for length in s.lengths:
            r = places[s.sequence_id, at]
            joined[r.doc_id][r.start] = s.ids[at:at + length]
            at += length
    assert {d: [i for _, x in sorted(p.items()) for i in x] for d, p in joined.items()} == ids


def full_bins(rng, bins, parts, capacity):
    """Made-up pieces cut from full bins, which best fit alone leaves open."""
    cuts = (np.sort(rng.choice(np.arange(20, capacity - 20), parts - 1, replace=False)) for _ in range(bins))
    return rng.permutation(np.concatenate([np.diff([0, *c, capacity]) for c in cuts]))


def test_evolution_needs_fewer_sequences_than_best_fit():
    better = 0
    for seed in range(6):
        rng = np.random.default_rng(seed)
        lengths = full_bins(rng, 60, 4 + seed % 2, 1000)
        alone = best_fit(lengths, np.full(len(lengths), -1), np.arange(len(lengths)), 1000)
        found = evolve(lengths, [], 1000, seed)
        assert np.bincount(found, lengths).max() <= 1000 and 60 <= found.max() + 1 <= alone.max() + 1
        better += found.max() < alone.max()
        child = crossover(lengths, found, alone.copy(), 1000, rng)
        assert len(child) == len(lengths) and np.bincount(child, lengths).max() <= 1000 and child.min() == 0
    assert better >= 4


def test_replacement_fills_bins_and_keeps_every_piece():
    """Made-up lengths: 5 and 3 take the place of 6 in a bin of 10 with 2 left."""
    lengths = np.array([2, 6, 5, 3, 9])
    bin_of = np.array([0, 0, -1, -1, 1])
    assert replace(lengths, bin_of, 10, np.random.default_rng(0)).tolist() == [1] and bin_of.tolist() == [0, -1, 0, 0, 1]
    rng = np.random.default_rng(2)
    for _ in range(200):
        lengths, capacity = rng.integers(1, 20, 30), 20
        bin_of = best_fit(lengths, np.full(30, -1), np.arange(30), capacity)
        bin_of[rng.random(30) < 0.3] = -1
        before = lengths[bin_of >= 0].sum()
        loose = replace(lengths, bin_of, capacity, rng)
        assert lengths[bin_of >= 0].sum() >= before and set(loose) == set(np.flatnonzero(bin_of < 0))
        assert np.bincount(bin_of[bin_of >= 0], lengths[bin_of >= 0]).max() <= capacity


def test_fewest_bins_is_a_bound():
    """Equals the bound of the plain sum or exceeds it, never a solution."""
    assert fewest_bins(np.array([6, 6, 6, 1]), 10) == 3 and fewest_bins(np.array([7, 7, 4, 4, 4]), 10) == 4 and fewest_bins(np.array([10, 5, 5]), 10) == 2
    rng = np.random.default_rng(3)
    for _ in range(300):
        lengths, capacity = rng.integers(1, 21, 25), 20
        solved = best_fit(lengths, np.full(25, -1), np.arange(25), capacity).max() + 1
        assert -(-lengths.sum() // capacity) <= fewest_bins(lengths, capacity) <= solved
    assert fewest_bins(full_bins(rng, 50, 3, 1000), 1000) == 50


def test_many_problems_and_repeated_rows(spark, monkeypatch):
    monkeypatch.setattr("tidepool.llm.packing.PROBLEM_PIECES", 50)
    rows = [(i % 90, 1 + i * 13 % 64) for i in range(90)] * 3
    got = pack(spark.createDataFrame(rows, "doc_id long, length long"), 64).collect()
    assert Counter((r.doc_id, r.length) for r in got) == Counter(rows)
    assert check_sequences(got, 64) <= sum(n for _, n in rows) / 64 * 1.1 + 6


def test_null_empty_and_clashing_columns(spark):
    path, schema = vocabulary("word_bpe_49k.json"), "doc_id long, text string, length string, problem int"
    rows = [(1, None, "a", 1), (None, "", "a", 1), (3, "word " * 5000, None, None), (3, "word " * 5000, None, None)]
    got = pack_documents(spark.createDataFrame(rows, schema), path).collect()
    assert Counter(r.doc_id for r in got) == {1: 1, None: 1, 3: 6}
    assert check_sequences(got, 2048) == 5
    assert pack_documents(spark.createDataFrame([], schema), path).collect() == []
