"""Toxicity from a weighted lexicon.

Words are folded first: accents go, look-alike letters of other scripts and
digits or signs that stand for letters become the letters. An Aho-Corasick
automaton then finds all lexicon entries, whole words and word beginnings, in
one pass. A document's weights are added up, hits inside exception phrases
left out, and normalised by its length; a logistic curve turns the result
into a score.

The lexicon is learnt from labelled documents. Near copies of a toxic text
count as one document, so that they do not bring its harmless words in.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tidepool.llm.labels import held_out, training_texts
from tidepool.llm.near_duplicates import band_keys, shingle_sets, signature
from tidepool.llm.storage import written
from tidepool.llm.words import text_slices
from tidepool.tables import load

TRAINING_DOCUMENTS = 20_000
#: Twice the log-likelihood ratio that an entry's link with toxicity must reach.
EVIDENCE = 20.0
BEGINNINGS = (4, 5, 6)
#: Documents are counted in these parts, so that sums do not depend on their order.
PARTS = 1 << 20

#: Digits and signs written for letters.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "i", "+": "t"}
#: Cyrillic and Greek letters that look like Latin ones.
LOOKALIKES = {"а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s",
              "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i", "ɑ": "a", "ɡ": "g"}
#: Harmless phrases around words that are insults elsewhere.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "pond scum", "stupid simple", "sore loser")

_LETTERS = str.maketrans(SUBSTITUTES | LOOKALIKES)
_EDGES = ".,;:!?\"'()[]{}<>*#%&|-_…«»„“”‘’"
END = "\0"


@lru_cache(200_000)
def fold(word: str) -> str:
    """The plain Latin letters a word stands for; empty for numbers."""
    word = word.strip(_EDGES)
    if word.isascii() and word.isalpha():
        return word.lower()
    if not any(map(str.isalpha, word)):
        return ""
    word = unicodedata.normalize("NFKD", word.lower()).translate(_LETTERS)
    return "".join(c for c in word if c.isalpha())


@dataclass
class Lexicon:
    """weights: by entry, a folded word closed by END or a word beginning
    without it; slope, base: the logistic curve; exceptions: phrases."""

    weights: dict[str, float]
    slope: float = 1.0
    base: float = -2.0
    exceptions: tuple[str, ...] = EXCEPTIONS

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(END + entry, (len(entry) + 1, weight))
        for phrase in self.exceptions:
            key = END + END.join(map(fold, phrase.split())) + END
            found.add_word(key, (len(key), None))
        if len(found):
            found.make_automaton()
        return found


def weigh(automaton: ahocorasick.Automaton, words: list[str]) -> float:
    """Summed weights of a text's folded words; a word counts once, by its
    heaviest entry, and not at all inside an exception phrase."""
    if not len(automaton):
        return 0.0
    hits: dict[int, float] = {}
    spared: list[tuple[int, int]] = []
    for end, (length, weight) in automaton.iter(END + END.join(words) + END):
        begin = end - length + 1
        if weight is None:
            spared.append((begin, end))
        else:
            hits[begin] = max(weight, hits.get(begin, 0.0))
    return sum(w for at, w in hits.items() if not any(a <= at < b for a, b in spared))


def listed(automaton: ahocorasick.Automaton, words: list[str]) -> np.ndarray:
    """Flags those of many folded words that have a weight, in one search."""
    flags = np.zeros(len(words), bool)
    if len(automaton):
        start = np.cumsum([0, *(len(w) + 1 for w in words)])
        hits = [end - length + 1 for end, (length, weight) in automaton.iter(END + END.join(words) + END) if weight is not None]
        for i in np.unique(np.searchsorted(start, hits)).tolist():
            flags[i] = weigh(automaton, [words[i]]) > 0
    return flags


def text_weights(automaton: ahocorasick.Automaton, texts: pa.Array) -> np.ndarray:
    """Weight of each whole text, over the logarithm of its length in words."""
    split = pc.utf8_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    raw = split.values.dictionary_encode()
    # Once edges and capitals are gone, plain words are folded already.
    coded = pc.ascii_lower(pc.utf8_trim(raw.dictionary, _EDGES)).dictionary_encode()
    folded = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
    for i in np.flatnonzero(~pc.ascii_is_alpha(coded.dictionary).to_numpy(zero_copy_only=False)).tolist():
        folded[i] = fold(folded[i])
    # Most distinct words have no entry; only texts with one that does are read in full.
    flagged = listed(automaton, folded)
    codes, first = coded.indices.to_numpy()[raw.indices.to_numpy()], np.asarray(split.offsets) - split.offsets[0].as_py()
    hits = np.concatenate(([0], np.cumsum(flagged[codes])))[first]
    out = np.zeros(len(texts))
    for i in np.flatnonzero(np.diff(hits)).tolist():
        out[i] = weigh(automaton, [folded[c] for c in codes[first[i]:first[i + 1]].tolist()])
    return out / np.log(np.e + np.diff(first))


def entries(text: str | None) -> set[str]:
    """All entries that would match in a text."""
    words = set(map(fold, set((text or "").split())))
    return {e for w in words if len(w) > 2 for e in (w + END, *(w[:n] for n in BEGINNINGS if len(w) > n))}


def _entry_counts(weights: dict[int, int]):
    """Documents with each entry, by label, in PARTS: one row per entry and task.
    ``weights`` has what each toxic document counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {0: Counter(), 1: Counter()}
        for batch in batches:
            for number, text, label in zip(*(batch[c].to_pylist() for c in ("number", "text", "label")), strict=True):
                part = weights[number] if label else PARTS
                for e in entries(text):
                    counts[label][e] += part
        every = list(counts[0].keys() | counts[1].keys())
        for a in range(0, len(every), 50_000):
            part = every[a:a + 50_000]
            yield pa.record_batch([pa.array(part, pa.string()), *(pa.array([counts[k][e] for e in part], pa.int64()) for k in (1, 0))], names=["entry", "toxic", "clean"])

    return run


def evidence(toxic: Column, clean: Column, toxic_all: float, clean_all: float) -> Column:
    """Twice the log-likelihood ratio of an entry being more frequent in toxic
    documents, 0 where it is not."""
    p, q, n = toxic / max(toxic_all, 1), clean / max(clean_all, 1), (toxic + clean) / max(toxic_all + clean_all, 1)
    part = lambda k, rate, every: F.when((k > 0) & (rate > 0) & (every > 0), k * F.log(rate / every)).otherwise(0.0)
    ratio = 2 * (part(toxic, p, n) + part(clean, q, n) + part(toxic_all - toxic, 1 - p, 1 - n) + part(clean_all - clean, 1 - q, 1 - n))
    return F.when(p > q, ratio).otherwise(0.0)


def copy_weights(bands: list[list[int]]) -> np.ndarray:
    """One over the number of near copies of each document, itself included.
    Documents that share a band key, also through others, are copies."""
    part, first = list(range(len(bands))), {}

    def top(i: int) -> int:
        while part[i] != i:
            part[i] = i = part[part[i]]
        return i

    for i, keys in enumerate(bands):
        for key in keys:
            part[top(i)] = top(first.setdefault(key, i))
    groups = np.array([top(i) for i in range(len(bands))], int)
    return 1 / np.bincount(groups, minlength=1)[groups]


def choose(odds: dict[str, float]) -> dict[str, float]:
    """Of entries in order of their worth, those that neither begin an earlier
    one nor are begun by it."""
    out: dict[str, float] = {}
    beginnings: set[str] = set()
    for entry, value in odds.items():
        own = {entry[:n] for n in range(1, len(entry) + 1)}
        if entry not in beginnings and own.isdisjoint(out):
            out[entry] = value
            beginnings |= own
    return out


def _curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and base of a logistic curve, by Newton's method with a small penalty."""
    a = np.column_stack((x, np.ones(len(x))))
    w = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-a @ w))
        w += np.linalg.solve((a.T * (p * (1 - p))) @ a + 0.01 * np.eye(2), a.T @ (y - p) - 0.01 * w)
    return float(w[0]), float(w[1])


def learn_lexicon(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> Lexicon:
    """Learn from at most ``most`` labelled documents that are not held out.

    Counts are made on the executors; the driver gets every entry with enough
    evidence, and the band keys of the sample's toxic documents. Without toxic
    labels the lexicon is empty. Null and empty texts count as documents without
    words; a document whose id repeats counts as often as it occurs.
    """
    sample = written(training_texts(docs, labels, "toxic", most).withColumn("number", F.monotonically_increasing_id()), "labelled_texts")
    kinds = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}

    def bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [band_keys(signature(s)) if len(s) else [] for s in shingle_sets(batch["text"], 3)]
            yield pa.record_batch([batch["number"], pa.array(keys, pa.list_(pa.int64()))], names=["number", "bands"])

    rows = sample.where("label = 1").select("number", "text").mapInArrow(bands, "number long, bands array<long>").orderBy("number").toArrow()
    parts = (copy_weights(rows["bands"].to_pylist()) * PARTS).round().astype(int)
    counts = sample.mapInArrow(_entry_counts(dict(zip(rows["number"].to_pylist(), parts.tolist(), strict=True))), "entry string, toxic long, clean long")
    counts = counts.groupBy("entry").agg((F.sum("toxic") / PARTS).alias("toxic"), (F.sum("clean") / PARTS).alias("clean"))
    toxic_all, clean_all = float(parts.sum() / PARTS), float(kinds.get(0, 0))
    odds = F.log((F.col("toxic") + 0.5) / (toxic_all + 1)) - F.log((F.col("clean") + 0.5) / (clean_all + 1))
    # Of nearly equal entries, a whole word says more than a word beginning.
    worth = evidence(F.col("toxic"), F.col("clean"), toxic_all, clean_all) * F.when(F.col("entry").endswith(END), 1.1).otherwise(1.0)
    telling = counts.select("entry", odds.alias("odds"), worth.alias("worth")).where((F.col("odds") > 2) & (F.col("worth") >= EVIDENCE)).toPandas()
    telling = telling.sort_values(["worth", "entry"], ascending=[False, True])
    weights = choose(dict(zip(telling["entry"], telling["odds"], strict=True)))
    lexicon = Lexicon(weights)
    if weights and kinds.get(0):
        rows = score_toxicity(sample, lexicon, raw=True).select("label", "score").toArrow()
        lexicon.slope, lexicon.base = _curve(rows["score"].to_numpy(), rows["label"].to_numpy())
    return lexicon


def score_toxicity(docs: DataFrame, lexicon: Lexicon, column: str = "score", raw: bool = False) -> DataFrame:
    """``docs`` with the chance of being toxic, from 0 to 1, in ``column``
    (replaced if there), or with the normalised weight for ``raw``. Null texts
    score as empty ones; repeated rows stay and score alike; an empty table stays
    empty; texts of any length are read whole."""
    kept = [c for c in docs.columns if c != column]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            for a, b in text_slices(batch["text"]):
                x = text_weights(automaton, batch["text"][a:b])
                yield pa.record_batch([*(batch[c][a:b] for c in kept), pa.array(x if raw else 1 / (1 + np.exp(-lexicon.slope * x - lexicon.base)))], names=[*kept, column])

    frame = docs.select(*kept)
    return frame.mapInArrow(run, StructType([*frame.schema, StructField(column, DoubleType())]))


def toxicity_job(spark: SparkSession, tables: str) -> DataFrame:
    """Score all documents with a lexicon learnt from the ``toxic`` labels."""
    docs = load(spark, tables, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, learn_lexicon(docs, load(spark, tables, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
