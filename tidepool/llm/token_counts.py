"""Token counts of whole texts, huge ones counted in overlapping chunks.

A byte-level vocabulary first splits a text into words, from left to right
and without looking back, and encodes each word on its own. So when two
encodings of overlapping chunks both start a word at the same character, they
agree on everything behind it, and the tokens of one can be continued by
those of the other. The last few characters of a chunk are not trusted, since
what follows them may change how they split.

A huge document therefore becomes chunks that any task may encode. Each chunk
reads some way into the next and reports where words start in the overlap.
Where two chunks share no start (one word reaches across the overlap), the
overlap is widened to all of both, and the document is spliced anew.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidepool.llm.storage import written
from tidepool.llm.tokens import ENCODED_BYTES, encoder, vocabulary
from tidepool.llm.words import text_slices
from tidepool.tables import load

CHUNK_CHARS = 50_000
OVERLAP_CHARS = 500
#: The longest ending that an encoding may split otherwise once it sees the next characters ('re, 've, 'll).
UNSURE_CHARS = 3

COUNTED = "doc_id long, n_bytes long, n_tokens long, row long, part int, next int, text string, ahead string"
STARTS = "array<struct<at: int, tokens: int>>"
ENCODED = f"doc_id long, n_bytes long, row long, part int, next int, size int, head {STARTS}, tail {STARTS}"
_STARTS = pa.list_(pa.struct([("at", pa.int32()), ("tokens", pa.int32())]))


@cache
def plain_tokenizer(path: str) -> Tokenizer:
    """The vocabulary as its library loads it: special strings in a text are special tokens."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def special_strings(path: str) -> list[str]:
    return [t.content for t in plain_tokenizer(path).get_added_tokens_decoder().values()]


def text_sizes(texts: pa.Array, path: str) -> np.ndarray:
    """Number of tokens of each text. Known words are looked up; texts with
    special strings are encoded by the library as they are."""
    sizes = np.fromiter((len(ids) - 1 for ids in encoder(path).encode(texts)), np.int64, len(texts))
    special = np.zeros(len(texts), bool)
    for string in special_strings(path):
        special |= pc.match_substring(texts, string).to_numpy(zero_copy_only=False)
    for i in np.flatnonzero(special).tolist():
        sizes[i] = len(plain_tokenizer(path).encode(texts[i].as_py(), add_special_tokens=False))
    return sizes


def chunks(text: str, size: int, overlap: int) -> Iterator[tuple[int, int | None, str, str]]:
    """Number, number of the next, text and the characters ahead of each chunk."""
    begins = range(0, max(1, len(text) - overlap), size)
    for i, a in enumerate(begins):
        last = i + 1 == len(begins)
        b = len(text) if last else a + size
        yield i, None if last else i + 1, text[a:b], text[b:b + overlap]


def _count_or_cut(path: str, size: int, overlap: int):
    """Count the tokens of ordinary texts; cut the others into chunks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch["text"], ENCODED_BYTES):
                part = batch.slice(a, b - a)
                huge = pc.greater(pc.utf8_length(part["text"]), size + overlap)
                short = part.filter(pc.invert(huge))
                rows = [(*row, None, None, None, None) for row in zip(
                    short["doc_id"].to_pylist(), short["n_bytes"].to_pylist(), text_sizes(short["text"], path).tolist(), short["row"].to_pylist(), strict=True)]
                for doc in part.filter(huge).to_pylist():
                    rows += [(doc["doc_id"], doc["n_bytes"], None, doc["row"], *chunk) for chunk in chunks(doc["text"], size, overlap)]
                yield pa.record_batch([pa.array(column, kind) for column, kind in zip(
                    zip(*rows, strict=True), (*4 * [pa.int64()], *2 * [pa.int32()], *2 * [pa.large_string()]), strict=True)],
                    names=["doc_id", "n_bytes", "n_tokens", "row", "part", "next", "text", "ahead"])

    return run


def word_starts(path: str, text: str) -> tuple[np.ndarray, np.ndarray, int]:
    """Characters at which words start, the tokens before each, and the number of tokens."""
    found = plain_tokenizer(path).encode(text, add_special_tokens=False)
    first = np.flatnonzero(np.diff(np.array(found.word_ids, np.int64), prepend=-1))
    return np.array(found.offsets, np.int64).reshape(-1, 2)[first, 0], first, len(found)


def _encode_chunks(path: str, overlap: int):
    """Tokens of each chunk with what lies ahead, and the word starts of its
    overlaps: ``head`` with the tokens before a start, ``tail`` with those from it on."""
    unsure = max([UNSURE_CHARS, *map(len, special_strings(path))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batch.to_pylist():
                own = len(chunk["text"])
                at, before, size = word_starts(path, chunk["text"] + chunk["ahead"])
                head = at < overlap
                tail = (at >= own) & (at < own + len(chunk["ahead"]) - unsure)
                starts = [[{"at": a, "tokens": t} for a, t in zip(x.tolist(), y.tolist(), strict=True)]
                          for x, y in ((at[head], before[head]), (at[tail] - own, size - before[tail]))]
                row = [chunk["doc_id"], chunk["n_bytes"], chunk["row"], chunk["part"], chunk["next"], size, *starts]
                yield pa.record_batch([pa.array([v], kind) for v, kind in zip(
                    row, (*3 * [pa.int64()], *3 * [pa.int32()], _STARTS, _STARTS), strict=True)],
                    names=["doc_id", "n_bytes", "row", "part", "next", "size", "head", "tail"])

    return run


def tokens_at(starts: Column, at: Column) -> Column:
    return F.get(F.filter(starts, lambda s: s["at"] == at), F.lit(0))["tokens"]


def splice(encoded: DataFrame) -> DataFrame:
    """Each chunk with the tokens that the next one repeats (``twice``): those
    behind the first word start that both report, and those before it in the
    next. Null where they share none."""
    following = encoded.select(F.col("row").alias("_row"), F.col("part").alias("_part"), F.col("head").alias("_head"))
    both = encoded.join(following, (F.col("row") == F.col("_row")) & (F.col("next") == F.col("_part")), "left")
    shared = F.array_min(F.array_intersect("tail.at", "_head.at"))
    twice = tokens_at(F.col("tail"), F.col("shared")) + tokens_at(F.col("_head"), F.col("shared"))
    return both.withColumn("shared", shared).select("doc_id", "n_bytes", "row", "part", "next", "size", F.when(F.col("next").isNull(), 0).otherwise(twice).alias("twice"))


def widened(cut: DataFrame, spliced: DataFrame) -> DataFrame:
    """The chunks of documents that could not be spliced, with those that share
    no word start joined into one. Only chunk numbers are ordered per document."""
    failed = spliced.groupBy("row").agg(F.bool_or(F.col("twice").isNull()).alias("_failed")).where("_failed").select("row")
    # A chunk begins a new group where the one before it could be continued.
    before = F.lag("twice").over(Window.partitionBy("row").orderBy("part"))
    begins = F.when(F.col("part") == 0, 1).otherwise(before.isNotNull().cast("int"))
    groups = spliced.join(failed, "row").select("row", "part", begins.alias("_begins")).select(
        "row", "part", F.sum("_begins").over(Window.partitionBy("row").orderBy("part")).cast("int").alias("_group"))
    chunk = F.struct("part", "text", "next", "ahead")
    joined = cut.join(groups, ["row", "part"]).groupBy("doc_id", "n_bytes", "row", "_group").agg(F.array_sort(F.collect_list(chunk)).alias("c"))
    last = F.element_at("c", -1)
    return joined.select("doc_id", "n_bytes", "row", F.col("c")[0]["part"].alias("part"), last["next"].alias("next"), F.array_join("c.text", "").alias("text"), last["ahead"].alias("ahead"))


def count_tokens(docs: DataFrame, tokenizer: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every row of ``docs``.

    The count is that of the tokenizers library for the file ``tokenizer`` (a
    byte-level vocabulary without normaliser), with special strings inside a
    text as special tokens and none added. A null text counts as empty, with 0
    tokens. Rows with equal or null ids are counted one by one, and an empty
    table gives none. Other columns are not read. Texts longer than ``chunk``
    characters and an overlap are encoded in chunks; one word longer than a
    chunk is encoded whole, as its tokens depend on all of it.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), F.monotonically_increasing_id().alias("row"), text.alias("text"))
    counted = written(rows.mapInArrow(_count_or_cut(tokenizer, chunk, overlap), COUNTED), "token_counts")
    done = counted.where("part is null").select("doc_id", "n_bytes", "n_tokens")
    cut = counted.where("part is not null").drop("n_tokens")
    while not cut.isEmpty():
        spread = cut.repartition("row", "part")
        spliced = written(splice(written(spread.mapInArrow(_encode_chunks(tokenizer, overlap), ENCODED), "chunk_tokens")), "spliced_chunks")
        sums = spliced.groupBy("row", "doc_id", "n_bytes").agg(F.sum(F.col("size") - F.col("twice")).alias("n_tokens"), F.bool_and(F.col("twice").isNotNull()).alias("_done"))
        done = done.unionByName(sums.where("_done").select("doc_id", "n_bytes", "n_tokens"))
        cut = written(widened(cut, spliced), "widened_chunks")
    return done


def token_counts_job(spark: SparkSession, tables: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens."""
    counts = count_tokens(load(spark, tables, "documents"), vocabulary("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
