"""Mining collocations: phrases whose words attract each other.

A phrase can only be frequent if its parts are. So words are counted first,
then pairs of frequent words, then triples of overlapping frequent pairs: three
passes over the texts, however many phrases there are. Every task counts the
phrases that are common in its texts in a trie of bounded size, through which
it runs all places of a slice together. The counts of the tries and the phrases
that they do not hold are added up over all tasks.

What tells frequent parts from others is a bitmap of fixed size. A wrong bit
only lets a rare phrase through, which is dropped once it is counted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.phrase_trie import PhraseTrie
from tidepool.llm.storage import written
from tidepool.llm.words import byte_table, mix, split_words, text_slices
from tidepool.tables import load

LONGEST = 3
SLICE_BYTES = 1_000_000
FILTER_BITS = 1 << 27
#: A task's trie holds no more phrases than this; the others are counted without it.
TRIE_PHRASES = 400_000
#: First choices are made in this many groups per language, so that no task ranks a whole language.
RANKING_GROUPS = 64

_BREAKS = byte_table(b".,;:!?\x0A\x0B\x0C\x0D")
_GAPS = _BREAKS | byte_table(b" \t")
_WORD_END = re.compile(rb"[^ \t.,;:!?\x0A-\x0D]*")
_AHEAD = re.compile(rb"(?:[ \t.,;:!?\x0A-\x0D]+[^ \t.,;:!?\x0A-\x0D]+){0,%d}" % (LONGEST - 1))


class Places:
    """The words of some texts: their codes, which are own to a language,
    whether each continues the piece of the one before it, and how many are
    to be counted (the last may only be there to end a phrase)."""

    def __init__(self, texts: pa.Array, languages: list[str], own_bytes: int):
        self.words = split_words(texts, _GAPS)
        breaks = np.concatenate(([0], np.cumsum(_BREAKS[self.words.data], dtype=np.int32)))
        self.follows = np.zeros(len(self.words.start), bool)
        self.follows[1:] = breaks[self.words.start[1:]] == breaks[self.words.end[:-1]]
        self.follows[self.words.first[:-1][np.diff(self.words.first) > 0]] = False
        salts = {x: int.from_bytes(blake2b(x.encode(), digest_size=8).digest()) for x in set(languages)}
        salt = np.repeat(np.array([salts[x] for x in languages], np.uint64), np.diff(self.words.first))
        self.codes = mix(self.words.hashes() ^ salt).view(np.int64)
        self.own = int(np.searchsorted(self.words.start, own_bytes))
        self.text = np.repeat(np.arange(len(languages)), np.diff(self.words.first))

    def phrases(self, words: int) -> np.ndarray:
        """Places at which a phrase of so many words begins."""
        at = np.arange(min(self.own, max(0, len(self.codes) - words + 1)))
        for k in range(1, words):
            at = at[self.follows[at + k]]
        return at


def places(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[Places, list[str]]]:
    """Slices of ``most`` bytes of the ``lang, text`` rows of a task. A text longer than a slice
    is cut behind a word and read on from there; the words that a phrase may
    need from behind the cut are added to the slice before it."""
    for batch in batches:
        for a, b in text_slices(batch["text"], most):
            texts, languages = batch["text"][a:b], batch["lang"][a:b].to_pylist()
            if b - a > 1 or len(texts[0].as_buffer()) <= most:
                yield Places(texts, languages, 1 << 62), languages
                continue
            raw, begin = texts[0].as_buffer().to_pybytes(), 0
            while begin < len(raw):
                cut = _WORD_END.match(raw, begin + most).end() if begin + most < len(raw) else len(raw)
                yield Places(pa.array([raw[begin:_AHEAD.match(raw, cut).end()]]), languages, cut - begin), languages
                begin = cut


def _count_words(slice_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found, languages in places(batches, slice_bytes):
            codes, first, count = np.unique(found.codes[:found.own], return_index=True, return_counts=True)
            raw = found.words.data.tobytes().lower()
            words = [raw[a:b].decode() for a, b in zip(found.words.start[first].tolist(), found.words.end[first].tolist(), strict=True)]
            yield pa.record_batch([pa.array(codes), pa.array(languages, pa.string()).take(pa.array(found.text[first])), pa.array(words, pa.string()), pa.array(count)], names=["code", "lang", "word", "n"])

    return run


def filter_bit(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """The place in the bitmap of a word (``second`` is 0) or pair."""
    return (first ^ (second >> 7)) & (FILTER_BITS - 1)


def bitmap(frequent: DataFrame) -> np.ndarray:
    """A bit for each ``first, second`` of ``frequent``; of fixed size whatever their number."""
    bit = F.col("first").bitwiseXOR(F.shiftright("second", 7)).bitwiseAND(F.lit(FILTER_BITS - 1))
    groups = frequent.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).cast("int").alias("group")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[groups["group"].to_numpy()] = groups["bits"].to_numpy()
    return bits


def distinct_phrases(codes: np.ndarray, at: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The different phrases of ``words`` words at the places ``at``, filled up with 0, and how often each is there."""
    columns = [codes[at + k] for k in range(words)]
    whole = mix(sum((c.view(np.uint64) * np.uint64(2 * k + 3) for k, c in enumerate(columns)), np.zeros(len(at), np.uint64)))
    _, first, count = np.unique(whole, return_index=True, return_counts=True)
    return np.stack([c[first] for c in columns] + [np.zeros(len(first), np.int64)] * (LONGEST - words), axis=1), count


def _count_phrases(parts, words: int, slice_bytes: int, trie_phrases: int):
    """Phrases of ``words`` words whose parts, one word shorter, are in the
    bitmap, with their counts. Those that the first slice of a task repeats go
    into a trie, which counts them in all later slices; the others are given
    out with each slice."""

    def rows(phrases: np.ndarray, count: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([*map(pa.array, phrases.T), pa.array(count)], names=["first", "second", "third", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, trie, counts = parts.value, None, None
        for found, _ in places(batches, slice_bytes):
            codes = found.codes
            bit = filter_bit(codes, 0) if words == 2 else filter_bit(codes[:-1], codes[1:])
            frequent = (bits[bit >> 6] >> (bit & 63) & 1).astype(bool)
            at = found.phrases(words)
            at = at[frequent[at] & frequent[at + 1]]
            if trie:
                counted = np.zeros(len(codes), bool)
                counts += trie.count(codes, found.follows, at, words, counted)
                at = at[~counted[at]]
            phrases, count = distinct_phrases(codes, at, words)
            if not trie and (count > 1).any():
                common = np.argsort(-count, kind="stable")[:min(trie_phrases, np.count_nonzero(count > 1))]
                trie, counts = PhraseTrie(phrases[common]), count[common]
                phrases, count = np.delete(phrases, common, axis=0), np.delete(count, common)
            yield rows(phrases, count)
        if trie:
            yield rows(trie.phrases, counts)

    return run


def count_phrases(texts: DataFrame, frequent: DataFrame, words: int, least: int, slice_bytes: int) -> DataFrame:
    """``first, second, third, a`` of all phrases of ``words`` words that occur
    ``least`` times or more; ``frequent`` are those one word shorter."""
    parts = texts.sparkSession.sparkContext.broadcast(bitmap(frequent))
    found = texts.mapInArrow(_count_phrases(parts, words, slice_bytes, TRIE_PHRASES), "first long, second long, third long, n long")
    return written(found.groupBy("first", "second", "third").agg(F.sum("n").alias("a")).where(F.col("a") >= least), "phrase_counts")


def cut_score(a: str, left: str, right: str) -> Column:
    """Millionths of a * a / (left * right), rounded down, without leaving whole numbers."""
    return F.expr(f"(cast(1000000 as decimal(7,0)) * (cast({a} as decimal(15,0)) * cast({a} as decimal(15,0)))) div (cast({left} as decimal(19,0)) * cast({right} as decimal(19,0)))")


def scored_phrases(words: DataFrame, counts: DataFrame) -> DataFrame:
    """All frequent phrases with their lowest-scoring cut, without those that
    mostly occur inside a longer one."""
    def word(place: str) -> DataFrame:
        return words.select(F.col("code").alias(place), F.col("lang").alias(f"{place}_lang"), F.col("word").alias(f"{place}_word"), F.col("n").alias(f"{place}_n"))

    pairs = written(counts.where("third = 0").join(word("first"), "first").join(word("second"), "second").select(
        "first", "second", F.col("first_lang").alias("lang"), "first_word", "second_word", "first_n", "second_n", "a"), "frequent_pairs")
    begin = pairs.select("first", "second", "lang", F.concat_ws(" ", "first_word", "second_word").alias("begin"), "first_n", F.col("a").alias("begin_n"))
    end = pairs.select(F.col("first").alias("second"), F.col("second").alias("third"), F.col("second_word").alias("end"), F.col("second_n").alias("third_n"), F.col("a").alias("end_n"))
    triples = written(counts.where("third != 0").join(begin, ["first", "second"]).join(end, ["second", "third"]), "frequent_triples")
    cuts = F.array(F.struct(cut_score("a", "first_n", "end_n").alias("score"), F.lit(1).alias("k"), F.col("first_n").alias("l"), F.col("end_n").alias("r")),
                   F.struct(cut_score("a", "begin_n", "third_n").alias("score"), F.lit(2).alias("k"), F.col("begin_n").alias("l"), F.col("third_n").alias("r")))
    three = triples.select("lang", F.concat_ws(" ", "begin", "end").alias("phrase"), "a", F.array_min(cuts).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    inside = triples.select(F.explode(F.array(F.struct("first", "second"), F.struct(F.col("second").alias("first"), F.col("third").alias("second")))).alias("pair"), "a")
    longer = inside.groupBy("pair.first", "pair.second").agg(F.max("a").alias("longer"))
    two = pairs.join(longer, ["first", "second"], "left").where("longer is null or 2 * longer < a").select(
        "lang", F.concat_ws(" ", "first_word", "second_word").alias("phrase"), "a", F.col("first_n").alias("l"), F.col("second_n").alias("r"), cut_score("a", "first_n", "second_n").alias("score"))
    return three.unionByName(two)


def collocations(docs: DataFrame, top: int, least: int = 10, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """The ``top`` collocations of each language of ``docs`` (``lang, text``).

    Texts are lower-cased (A-Z) and cut into pieces at ``. , ; : ! ?`` and
    line breaks; words are parted by spaces and tabs. Phrases of two or three
    words within a piece count if they occur ``least`` times or more. A null
    language is ``und``; null and empty texts have no words; repeated rows
    count each time. Ties go to the more frequent phrase, then to the first in
    byte order. Other columns are not read, and without phrases the result is
    empty. Two words are told apart by 64 bits of hash.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    words = written(texts.mapInArrow(_count_words(slice_bytes), "code long, lang string, word string, n long").groupBy("code", "lang", "word").agg(F.sum("n").alias("n")), "word_counts")
    frequent = written(words.where(F.col("n") >= least), "frequent_words")
    pairs = count_phrases(texts, frequent.select(F.col("code").alias("first"), F.lit(0).cast("long").alias("second")), 2, least, slice_bytes)
    triples = count_phrases(texts, pairs, 3, least, slice_bytes)
    phrases = scored_phrases(frequent, pairs.unionByName(triples))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    group = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANKING_GROUPS)))
    best = phrases.withColumn("rank", F.row_number().over(group.orderBy(*order))).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    totals = F.broadcast(words.groupBy("lang").agg(F.sum("n").alias("n")))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def phrases_job(spark: SparkSession, tables: str) -> DataFrame:
    """The 2,000 strongest collocations of each language of the documents."""
    return collocations(load(spark, tables, "documents"), 2000)


PHRASES_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), words AS (
    SELECT lang, list_filter(regexp_split_to_array(piece, '[ \t]+'), lambda w: w != '') AS w FROM pieces
), places AS (
    SELECT lang, w, unnest(range(1, len(w) + 1)) AS i FROM words
), grams AS (
    SELECT lang, k, array_to_string(w[i:i + k - 1], ' ') AS phrase, count(*)::HUGEINT AS f
    FROM places, (VALUES (1), (2), (3)) AS sizes(k)
    WHERE i + k - 1 <= len(w)
    GROUP BY ALL
), totals AS (
    SELECT lang, sum(f) AS n FROM grams WHERE k = 1 GROUP BY lang
), candidates AS (
    SELECT lang, k, phrase, f AS a, string_split(phrase, ' ') AS w FROM grams WHERE k > 1 AND f >= 10
), parts AS (
    SELECT *, array_to_string(w[1:cut], ' ') AS head, array_to_string(w[cut + 1:], ' ') AS tail
    FROM (SELECT *, unnest(range(1, k)) AS cut FROM candidates)
), cuts AS (
    SELECT c.lang, c.k, c.phrase, c.a, c.cut, l.f AS l, r.f AS r, 1000000 * c.a * c.a // (l.f * r.f) AS score
    FROM parts c JOIN grams l ON l.lang = c.lang AND l.phrase = c.head JOIN grams r ON r.lang = c.lang AND r.phrase = c.tail
), scored AS (
    SELECT * FROM cuts QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, cut) = 1
), longer AS (
    SELECT lang, part AS phrase, max(a) AS longest
    FROM (SELECT lang, a, unnest([array_to_string(w[1:2], ' '), array_to_string(w[2:3], ' ')]) AS part FROM candidates WHERE k = 3)
    GROUP BY ALL
), kept AS (
    SELECT s.* FROM scored s LEFT JOIN longer USING (lang, phrase) WHERE s.k = 3 OR longest IS NULL OR 100 * longest < 50 * s.a
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank FROM kept
)
SELECT lang, rank, phrase, a::BIGINT AS a, l::BIGINT AS l, r::BIGINT AS r, n::BIGINT AS n, score::BIGINT AS score
FROM ranked JOIN totals USING (lang) WHERE rank <= 2000
"""
