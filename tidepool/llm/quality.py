"""A quality classifier that adds up lookup tables.

The model is a generalised additive model with pairwise interactions. Each
feature of a text falls into a bin, and the model holds a table of scores per
feature and per chosen pair of features. Tables are learnt by boosting in
cycles: one shallow tree per table at a time, fitted to what all tables
together still get wrong. Scoring a batch of documents is one table lookup
and one addition per table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tidepool.llm.labels import held_out, training_texts
from tidepool.llm.words import Words, byte_table, split_words, text_slices
from tidepool.tables import load

TRAINING_DOCUMENTS = 20_000
BINS = 24
ROUNDS = 120
PAIRS = 6
RATE = 0.15
SMOOTHING = 2.0

FEATURES = ("words", "word_length", "distinct_words", "repeated_neighbours", "top_word", "repeated_lines", "line_words", "capitals", "digits", "symbols", "marks",
            "single_symbols")

_KINDS = {"capitals": range(65, 91), "digits": range(48, 58), "symbols": b"#*$%&|<>=_~^\\{}[]", "marks": b"!?.,;:"}


def _share(flag: np.ndarray, edge: np.ndarray, of: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(flag)))
    return (total[edge[1:]] - total[edge[:-1]]) / np.maximum(of, 1)


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of FEATURES per text, computed over whole texts."""
    words = split_words(texts)
    size, bytes_ = np.diff(words.first), np.diff(words.text_start)
    hashes, doc = words.hashes(), np.repeat(np.arange(len(size)), size)
    out = {"words": np.log1p(size), "word_length": _share(words.end - words.start, words.first, size)}
    order = np.lexsort((hashes, doc))
    h, d = hashes[order], doc[order]
    fresh = np.concatenate(([True], (h[1:] != h[:-1]) | (d[1:] != d[:-1])))[:len(h)]
    at = np.flatnonzero(fresh)
    often = np.diff(np.append(at, len(h)))
    top = np.zeros(len(size))
    np.maximum.at(top, d[at], often)
    out["distinct_words"] = np.bincount(d[at], minlength=len(size)) / np.maximum(size, 1)
    out["top_word"] = top / np.maximum(size, 1)
    again = np.zeros(len(h), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (doc[1:] == doc[:-1])
    out["repeated_neighbours"] = _share(again, words.first, size)
    out["repeated_lines"], out["line_words"] = _line_features(words, hashes, doc, size)
    for name, kind in _KINDS.items():
        out[name] = _share(byte_table(kind)[words.data], words.text_start, bytes_)
    alone = words.end - words.start == 1
    alone[alone] = np.isin(words.data[words.start[alone]], np.frombuffer(_KINDS["symbols"], np.uint8))
    out["single_symbols"] = _share(alone, words.first, size)
    return np.column_stack([out[f] for f in FEATURES]).astype(float)


def _line_features(words: Words, hashes: np.ndarray, doc: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Share of lines seen before in the text; words per line."""
    if not len(hashes):
        return np.zeros(len(size)), np.zeros(len(size))
    breaks = np.concatenate(([0], np.cumsum(words.data == 10)))[words.start]
    begins = np.flatnonzero(np.concatenate(([True], (breaks[1:] != breaks[:-1]) | (doc[1:] != doc[:-1]))))
    place = np.arange(len(hashes)) - np.repeat(begins, np.diff(np.append(begins, len(hashes))))
    line = np.add.reduceat(hashes * (place.astype(np.uint64) * np.uint64(2) + np.uint64(1)), begins)
    of = doc[begins]
    lines = np.bincount(of, minlength=len(size))
    distinct = np.unique(np.column_stack((of.astype(np.uint64), line)), axis=0)[:, 0].astype(int)
    return (lines - np.bincount(distinct, minlength=len(size))) / np.maximum(lines, 1), size / np.maximum(lines, 1)


@dataclass
class AdditiveModel:
    """base: log odds; edges: bin limits per feature; tables: scores per
    feature and bin; pairs: for each pair of features, scores per two bins."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, features[:, i], "right") for i, e in enumerate(self.edges)])

    def score(self, features: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row."""
        bins = self.bins(features)
        odds = np.full(len(bins), self.base)
        for i, table in enumerate(self.tables):
            odds += table[bins[:, i]]
        for (i, j), table in self.pairs.items():
            odds += table[bins[:, i], bins[:, j]]
        return 1 / (1 + np.exp(-odds))


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g**2 / (h + SMOOTHING)


def _tree(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Values of a tree with up to three leaves over the bins of one feature,
    from the gradient and the weight in each bin."""
    parts = [(0, len(g))]
    for _ in range(2):
        best = (1e-9, None, 0)
        for part in parts:
            a, b = np.cumsum(g[slice(*part)]), np.cumsum(h[slice(*part)])
            gain = _gain(a[:-1], b[:-1]) + _gain(a[-1] - a[:-1], b[-1] - b[:-1]) - _gain(a[-1], b[-1])
            if len(gain) and gain.max() > best[0]:
                best = (gain.max(), part, part[0] + 1 + int(gain.argmax()))
        if best[1] is None:
            break
        parts.remove(best[1])
        parts += [(best[1][0], best[2]), (best[2], best[1][1])]
    out = np.zeros(len(g))
    for a, b in parts:
        out[a:b] = g[a:b].sum() / (h[a:b].sum() + SMOOTHING)
    return out


def _pair_tree(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and values of the best tree that cuts each of two features once."""
    if min(g.shape) < 2:
        return 0.0, np.zeros(g.shape)
    a, b = (np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (g, h))
    corner = lambda x: (x[1:-1, 1:-1], x[1:-1, -1:] - x[1:-1, 1:-1], x[-1:, 1:-1] - x[1:-1, 1:-1], x[-1, -1] - x[1:-1, -1:] - x[-1:, 1:-1] + x[1:-1, 1:-1])
    leaves = list(zip(corner(a), corner(b), strict=True))
    gain = sum(_gain(x, y) for x, y in leaves)
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    low, left = np.arange(g.shape[0])[:, None] <= i, np.arange(g.shape[1]) <= j
    values = [x[i, j] / (y[i, j] + SMOOTHING) for x, y in leaves]
    return float(gain.max()), np.where(low, np.where(left, values[0], values[1]), np.where(left, values[2], values[3]))


def fit(features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Learn the tables. Without labels the model scores 0.5; with labels of
    one kind it scores near that label."""
    rate = (labels.sum() + 0.5) / (len(labels) + 1)
    edges = [np.unique(np.quantile(f, np.arange(1, BINS) / BINS)) if len(f) else np.zeros(0) for f in features.T]
    model = AdditiveModel(float(np.log(rate / (1 - rate))), edges, [np.zeros(len(e) + 1) for e in edges], {})
    if not 0 < labels.sum() < len(labels):
        return model
    bins, odds = model.bins(features), np.full(len(labels), model.base)

    def left() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-odds))
        return labels - p, p * (1 - p)

    for _ in range(ROUNDS):
        for i, table in enumerate(model.tables):
            step = RATE * _tree(*(np.bincount(bins[:, i], x, len(table)) for x in left()))
            table += step
            odds += step[bins[:, i]]

    def pair(i: int, j: int) -> tuple[float, np.ndarray]:
        shape = len(model.tables[i]), len(model.tables[j])
        return _pair_tree(*(np.bincount(bins[:, i] * shape[1] + bins[:, j], x, shape[0] * shape[1]).reshape(shape) for x in left()))

    gains = {(i, j): pair(i, j)[0] for i, j in combinations(range(len(edges)), 2)}
    for i, j in sorted(gains, key=gains.get)[-PAIRS:]:
        model.pairs[i, j] = np.zeros((len(model.tables[i]), len(model.tables[j])))
    for _ in range(ROUNDS // 4):
        for (i, j), table in model.pairs.items():
            step = RATE * pair(i, j)[1]
            table += step
            odds += step[bins[:, i], bins[:, j]]
    return model


def _features_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in text_slices(batch["text"]):
            yield pa.record_batch([batch["label"][a:b], pa.array(list(text_features(batch["text"][a:b])), pa.list_(pa.float64()))], names=["label", "features"])


def train_quality(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> AdditiveModel:
    """Learn from at most ``most`` labelled documents that are not held out.
    Only their features, a few numbers each, come to the driver."""
    rows = training_texts(docs, labels, "quality", most).mapInArrow(_features_of, "label int, features array<double>").toArrow()
    features = np.array(rows["features"].to_pylist(), float).reshape(-1, len(FEATURES))
    # The same model whatever order the rows arrive in.
    order = np.lexsort((*features.T, rows["label"].to_numpy()))
    return fit(features[order], rows["label"].to_numpy()[order])


def score_quality(docs: DataFrame, model: AdditiveModel, column: str = "score") -> DataFrame:
    """``docs`` with the chance of good quality, from 0 to 1, in ``column``
    (replaced if there). Null texts score as empty ones."""
    kept = [c for c in docs.columns if c != column]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch["text"]):
                yield pa.record_batch([*(batch[c][a:b] for c in kept), pa.array(model.score(text_features(batch["text"][a:b])))], names=[*kept, column])

    frame = docs.select(*kept)
    return frame.mapInArrow(run, StructType([*frame.schema, StructField(column, DoubleType())]))


def quality_job(spark: SparkSession, tables: str) -> DataFrame:
    """Score all documents with a model of the ``quality`` labels."""
    docs = load(spark, tables, "documents").select("doc_id", "text")
    scored = score_quality(docs, train_quality(docs, load(spark, tables, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
