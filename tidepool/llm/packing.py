"""Packing documents into training sequences of fixed length.

Documents become token pieces of at most one sequence each. Pieces are dealt
at random into problems of bounded size, and a grouping genetic algorithm
packs each problem: a solution is a set of bins (sequences); crossover puts
the well-filled bins of one parent into another and drops the bins that held
the same pieces. Displaced pieces first take the place of others where that
fills a bin better, and the rest is inserted by best fit. Several islands
evolve each problem with different random choices, and the best solution of
each moves on to the next island between epochs. A problem that reaches the
fewest sequences its pieces allow is finished at once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.storage import written
from tidepool.llm.tokens import ENCODED_BYTES, encoder, vocabulary
from tidepool.llm.words import text_slices
from tidepool.tables import load

CAPACITY = 2048
PROBLEM_PIECES = 8192
ISLANDS = 3
EPOCHS = 2
#: Generations that an island goes on without a better solution.
PATIENCE = 100
POPULATION = 6

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _cut(path: str, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch["text"], ENCODED_BYTES):
                out = []
                for doc, ids in zip(batch["doc_id"][a:b].to_pylist(), encoder(path).encode(batch["text"][a:b]), strict=True):
                    for start in range(0, len(ids), capacity):
                        part = ids[start:start + capacity]
                        out.append((doc, start // capacity, start, len(part), zlib.crc32(part.tobytes())))
                yield pa.record_batch([pa.array(column, kind) for column, kind in zip(
                    zip(*out, strict=True), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return run


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Cut the ids of each whole text (null: empty), closed by id 0, into
    pieces of ``capacity``; only the last piece may be shorter."""
    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return narrow.mapInArrow(_cut(tokenizer, capacity), PIECES)


class Bins:
    """Open bins found by free space: the fullest one that still fits is one
    bit search away."""

    def __init__(self, capacity: int):
        self.capacity, self.by_free, self.free_sizes = capacity, [[] for _ in range(capacity + 1)], 0

    def add(self, bin_: int, free: int) -> None:
        self.by_free[free].append(bin_)
        self.free_sizes |= 1 << free

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least free space of ``size`` or more."""
        fits = self.free_sizes >> size
        if not fits:
            return None
        free = size + (fits & -fits).bit_length() - 1
        bin_ = self.by_free[free].pop()
        if not self.by_free[free]:
            self.free_sizes ^= 1 << free
        return bin_, free


def best_fit(lengths: np.ndarray, bin_of: np.ndarray, loose: np.ndarray, capacity: int) -> np.ndarray:
    """Insert the ``loose`` pieces into the bins of ``bin_of`` (-1: in none),
    the longest first; returns gapless bin numbers."""
    placed = bin_of >= 0
    _, bin_of[placed] = np.unique(bin_of[placed], return_inverse=True)
    fill = np.bincount(bin_of[placed], lengths[placed]).astype(int)
    bins, count = Bins(capacity), len(fill)
    for b in np.flatnonzero(fill < capacity).tolist():
        bins.add(b, capacity - int(fill[b]))
    loose = loose[np.argsort(-lengths[loose], kind="stable")]
    for i, size in zip(loose.tolist(), lengths[loose].tolist(), strict=True):
        b, free = bins.take(size) or (count, capacity)
        count += b == count
        bin_of[i] = b
        if free > size:
            bins.add(b, free - size)
    return bin_of


def fitness(lengths: np.ndarray, bin_of: np.ndarray, capacity: int) -> float:
    """Falkenauer's measure: the mean squared fill, so that full bins beside a
    nearly empty one beat evenly filled ones. Fewer bins always score higher."""
    fill = np.bincount(bin_of, lengths) / capacity
    return -len(fill) + float((fill**2).mean())


class Loose:
    """Pieces in no bin, found by length; ``sizes`` has a bit for each length
    at hand, ``mirrored`` the same from the other end."""

    def __init__(self, lengths: np.ndarray, pieces: np.ndarray, capacity: int):
        self.capacity, self.by_length = capacity, [[] for _ in range(capacity + 1)]
        self.sizes = self.mirrored = 0
        for piece, length in zip(pieces.tolist(), lengths[pieces].tolist(), strict=True):
            self.put(piece, length)

    def put(self, piece: int, length: int) -> None:
        self.by_length[length].append(piece)
        self.sizes |= 1 << length
        self.mirrored |= 1 << self.capacity - length

    def take(self, length: int) -> int:
        piece = self.by_length[length].pop()
        if not self.by_length[length]:
            self.sizes ^= 1 << length
            self.mirrored ^= 1 << self.capacity - length
        return piece

    def filling(self, room: int) -> tuple[int, ...]:
        """Lengths of one or two pieces that fill ``room`` exactly, else of the longest that fits."""
        if self.sizes >> room & 1:
            return (room,)
        pairs = self.sizes & self.mirrored >> self.capacity - room
        while pairs:
            length = (pairs & -pairs).bit_length() - 1
            if 2 * length != room or len(self.by_length[length]) > 1:
                return length, room - length
            pairs ^= 1 << length
        longest = (self.sizes & (1 << room) - 1).bit_length() - 1
        return (longest,) if longest > 0 else ()


def replace(lengths: np.ndarray, bin_of: np.ndarray, capacity: int, rng: np.random.Generator) -> np.ndarray:
    """Let loose pieces (-1 in ``bin_of``, which changes) take the place of up
    to two others in a bin where that fills it better; returns the loose pieces."""
    loose = Loose(lengths, np.flatnonzero(bin_of < 0), capacity)
    placed = np.flatnonzero(bin_of >= 0)
    fill = np.bincount(bin_of[placed], lengths[placed]).astype(int)
    open_ = placed[fill[bin_of[placed]] < capacity]
    open_ = open_[np.argsort(bin_of[open_], kind="stable")]
    held = np.split(open_, np.flatnonzero(np.diff(bin_of[open_])) + 1) if len(open_) else []
    for i in rng.permutation(len(held)).tolist():
        members = held[i].tolist()
        own, sizes = int(bin_of[members[0]]), lengths[members].tolist()
        free = capacity - sum(sizes)
        choices = [((), 0), *(((k,), size) for k, size in enumerate(sizes))]
        # Bins of many short pieces fill well without pairs.
        if len(members) <= 12:
            choices += [((j, k), sizes[j] + sizes[k]) for j, k in combinations(range(len(members)), 2)]
        gain, best, chosen = 0, (), ()
        for out, left in choices:
            new = loose.filling(free + left)
            if sum(new) - left > gain:
                gain, best, chosen = sum(new) - left, new, out
                if gain == free:
                    break
        if gain:
            for length in best:
                bin_of[loose.take(length)] = own
            for k in chosen:
                bin_of[members[k]] = -1
                loose.put(members[k], sizes[k])
    return np.flatnonzero(bin_of < 0)


def mend(lengths: np.ndarray, bin_of: np.ndarray, capacity: int, rng: np.random.Generator) -> np.ndarray:
    """Place the loose pieces of ``bin_of``, first in place of others, then by best fit."""
    return best_fit(lengths, bin_of, replace(lengths, bin_of, capacity, rng), capacity)


def crossover(lengths: np.ndarray, giver: np.ndarray, taker: np.ndarray, capacity: int, rng: np.random.Generator) -> np.ndarray:
    """Whole well-filled bins of ``giver`` put into ``taker``."""
    fill = np.bincount(giver, lengths)
    chosen = (fill >= np.quantile(fill, rng.uniform(0.3, 0.9))) & (rng.random(len(fill)) < rng.uniform(0.2, 0.8))
    moved = chosen[giver]
    hit = np.zeros(taker.max() + 1, bool)
    hit[taker[moved]] = True
    child = np.where(hit[taker], -1, taker)
    child[moved] = taker.max() + 1 + giver[moved]
    return mend(lengths, child, capacity, rng)


def mutate(lengths: np.ndarray, bin_of: np.ndarray, capacity: int, rng: np.random.Generator) -> np.ndarray:
    """Empty the least filled bin and a few others, and place their pieces anew."""
    fill = np.bincount(bin_of, lengths)
    emptied = rng.random(len(fill)) < rng.uniform(0, 6) / len(fill) + 0.3 * (fill < capacity)
    emptied[fill.argmin()] = True
    return mend(lengths, np.where(emptied[bin_of], -1, bin_of), capacity, rng)


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A number of bins that no solution can go below (Martello and Toth).

    Pieces above half the capacity need a bin each. For each limit ``k``, those
    above ``capacity - k`` leave no room for pieces of ``k`` or more, so that
    these must fit beside the others.
    """
    count = np.bincount(lengths, minlength=capacity + 1)
    pieces, total = np.cumsum(count), np.cumsum(count * np.arange(capacity + 1))
    half, k = capacity // 2, np.arange(capacity // 2 + 1)
    large = pieces[-1] - pieces[half]
    beside = pieces[capacity - k] - pieces[half]
    room = beside * capacity - (total[capacity - k] - total[half])
    short = total[half] - np.where(k > 0, total[k - 1], 0)
    return int((large + np.maximum(0, -(-(short - room) // capacity))).max())


def evolve(lengths: np.ndarray, start: list[np.ndarray], capacity: int, seed: int) -> np.ndarray:
    """The best solution that one island finds from the given ones."""
    single = lengths + lengths.min() > capacity
    if single.any() and not single.all():
        # These leave no room for any other piece, so only the rest is a problem.
        out = np.zeros(len(lengths), int)
        out[~single] = evolve(lengths[~single], [np.unique(s[~single], return_inverse=True)[1] for s in start], capacity, seed)
        out[single] = out.max() + 1 + np.arange(single.sum())
        return out
    rng = np.random.default_rng(seed)
    least = fewest_bins(lengths, capacity)
    worth = lambda s: fitness(lengths, s, capacity)
    found = [s.copy() for s in start] or [best_fit(lengths, np.full(len(lengths), -1), np.arange(len(lengths)), capacity)]
    found.sort(key=worth, reverse=True)
    best, idle = worth(found[0]), 0
    while found[0].max() + 1 > least and idle < PATIENCE:
        if len(found) < POPULATION:
            found.append(mutate(lengths, found[0], capacity, rng))
        else:
            a, b = rng.choice(len(found), 2, replace=False)
            found += [mutate(lengths, crossover(lengths, found[a], found[b], capacity, rng), capacity, rng), mutate(lengths, found[rng.integers(POPULATION)], capacity, rng)]
        # Of equal solutions one stays, so that the others keep their variety.
        found = sorted({worth(s): s for s in found}.values(), key=worth, reverse=True)[:POPULATION]
        idle = 0 if worth(found[0]) > best else idle + 1
        best = worth(found[0])
    return found[0]


def _epoch(capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                lengths = batch["lengths"][row].values.to_numpy()
                start = [np.array(s) for s in batch["solutions"][row].as_py()]
                problem, island, epoch = (batch[c][row].as_py() for c in ("problem", "island", "epoch"))
                best = evolve(lengths, start, capacity, hash((problem, island, epoch)) & 0xFFFFFFFF)
                yield pa.record_batch({
                    "problem": pa.array([problem], pa.int64()), "island": pa.array([island], pa.int32()), "epoch": pa.array([epoch], pa.int32()),
                    "lengths": batch["lengths"][row:row + 1], "solution": pa.array([best], pa.list_(pa.int64())),
                    "fitness": pa.array([fitness(lengths, best, capacity)])})

    return run


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Place pieces in as few sequences of ``capacity`` as can be found.

    ``pieces`` has a ``length`` from 1 to ``capacity``; every row is placed
    once, also repeated ones. Adds ``sequence_id`` and ``offset``, the place in
    the sequence; the pieces of a sequence follow each other without gaps.
    """
    count = pieces.count()
    problems = max(1, -(-count // PROBLEM_PIECES))
    names = pieces.columns
    # A deal by row number bounds each problem, also for repeated rows, and mixes the lengths alike.
    dealt = pieces.withColumn("problem", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(problems)).cast("long"))
    dealt = written(dealt.groupBy("problem").agg(F.sort_array(F.collect_list(F.struct(*names))).alias("pieces")), "packing_problems")

    islands = dealt.select("problem", F.col("pieces.length").alias("lengths"), F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
                           F.expr("cast(array() as array<array<long>>)").alias("solutions"), F.lit(0).alias("epoch"))
    for epoch in range(EPOCHS):
        solved = written(islands.repartition("problem", "island").mapInArrow(
            _epoch(capacity), "problem long, island int, epoch int, lengths array<long>, solution array<long>, fitness double"), "packing_epoch")
        if epoch + 1 < EPOCHS:
            # Each island keeps its own best solution and takes in its neighbour's.
            moved = solved.withColumn("island", F.explode(F.array("island", F.pmod(F.col("island") + 1, F.lit(ISLANDS)))))
            islands = moved.groupBy("problem", "island").agg(F.first("lengths").alias("lengths"), F.collect_list("solution").alias("solutions"), F.lit(epoch + 1).alias("epoch"))
    best = solved.groupBy("problem").agg(F.max_by("solution", F.struct("fitness", F.col("island"))).alias("solution"))
    placed = dealt.join(best, "problem").select("problem", F.explode(F.arrays_zip("solution", "pieces")).alias("p"))
    placed = placed.select("problem", "p.solution", "p.pieces.*")
    # A sequence holds at most ``capacity`` pieces.
    bins = placed.groupBy("problem", "solution").agg(F.sort_array(F.collect_list(F.struct(*names))).alias("pieces"))
    starts = F.aggregate("pieces", F.expr("array(0L)"), lambda all_, p: F.concat(all_, F.array(F.element_at(all_, -1) + p["length"])))
    bins = bins.select((F.col("problem") * F.lit(1 << 20) + F.col("solution")).alias("sequence_id"),
                       F.explode(F.arrays_zip("pieces", F.slice(starts, 1, F.size("pieces")).alias("offset"))).alias("p"))
    return bins.select("p.pieces.*", "sequence_id", F.col("p.offset").alias("offset"))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Cut whole documents into token pieces and pack them.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``
    for every piece. Null and empty texts are packed as their end id alone;
    rows that repeat are packed as often as they occur. Other columns are not
    read.
    """
    return pack(written(token_pieces(docs, tokenizer, capacity), "token_pieces"), capacity)


def packed_sequences(docs: DataFrame, placed: DataFrame, tokenizer: str) -> DataFrame:
    """``sequence_id, ids, doc_ids, lengths``: the training sequences that
    ``placed`` (from ``pack_documents``) describes. ``doc_id`` must be unique."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch["text"], ENCODED_BYTES):
                yield pa.record_batch([batch["doc_id"][a:b], pa.array([x.astype(np.int32) for x in encoder(tokenizer).encode(batch["text"][a:b])], pa.list_(pa.int32()))],
                                      names=["doc_id", "ids"])

    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, "doc_id long, ids array<int>")
    parts = placed.join(ids, "doc_id").select("sequence_id", F.struct("offset", "doc_id", "length", F.expr("slice(ids, int(start) + 1, int(length))").alias("ids")).alias("p"))
    return parts.groupBy("sequence_id").agg(F.sort_array(F.collect_list("p")).alias("p")).select(
        "sequence_id", F.flatten("p.ids").alias("ids"), F.col("p.doc_id").alias("doc_ids"), F.col("p.length").alias("lengths"))


def packing_job(spark: SparkSession, tables: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return pack_documents(load(spark, tables, "documents"), vocabulary("word_bpe_49k.json"))
