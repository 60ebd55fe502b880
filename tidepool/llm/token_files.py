"""Token ids of a corpus in compact files, and back.

A file is a parquet file whose rows are blocks of whole documents in rising
``doc_id`` order. A block ranks its token ids by how often it uses them and
stores ranks in one to four bytes: the data bytes lie together, and two bits
per id in separate control bytes say how many belong to it. Frequent ids take
one byte, and a block is decoded without loops by looking its control bytes up
in a table. Every block carries its own ranking, so it can be read alone and
the corpus is encoded in one pass.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.storage import written
from tidepool.llm.tokens import ENCODED_BYTES, encoder, vocabulary
from tidepool.llm.words import text_slices
from tidepool.streaming.runner import new_run_dir
from tidepool.tables import load

BLOCK_TOKENS = 2_000_000

BLOCKS = "file int, block int, doc_ids array<long>, n_tokens array<long>, ranking binary, control binary, data binary"

#: For each control byte, the bytes of its four ids.
_BYTES = 1 + (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3)


def encode_ids(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """``ranking, control, data`` of an array of token ids."""
    if ids.max(initial=0) < 1 << 20:
        # Ids of a vocabulary are small: counting them needs no sorting.
        count = np.bincount(ids)
        used, place = np.flatnonzero(count), ids
        count = count[used]
    else:
        used, place, count = np.unique(ids, return_inverse=True, return_counts=True)
    order = np.argsort(-count, kind="stable")
    rank = np.empty(int(place.max(initial=0)) + 1, "<u4")
    rank[used[order] if place is ids else order] = np.arange(len(used))
    coded = rank[place]
    more = ((coded > 0xFF).astype(np.uint8) + (coded > 0xFFFF) + (coded > 0xFFFFFF)).astype(np.uint8)
    data = coded.view(np.uint8).reshape(-1, 4)[np.arange(4) <= more[:, None]]
    fours = np.pad(more, (0, -len(more) % 4)).reshape(-1, 4)
    control = fours[:, 0] | fours[:, 1] << 2 | fours[:, 2] << 4 | fours[:, 3] << 6
    return used[order].astype("<u4").tobytes(), control.astype(np.uint8).tobytes(), data.tobytes()


def decode_ids(ranking: bytes, control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` token ids that ``encode_ids`` stored."""
    size = _BYTES[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    coded = np.zeros((count, 4), np.uint8)
    coded[np.arange(4) < size[:, None]] = np.frombuffer(data, np.uint8)
    return np.frombuffer(ranking, "<u4")[coded.view("<u4").reshape(-1)]


def _encode_blocks(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        file, block, ids, docs, held = TaskContext.get().partitionId(), 0, [], [], 0

        def packed() -> pa.RecordBatch:
            ranking, control, data = encode_ids(np.concatenate(ids))
            return pa.record_batch({
                "file": pa.array([file], pa.int32()), "block": pa.array([block], pa.int32()),
                "doc_ids": pa.array([docs], pa.list_(pa.int64())), "n_tokens": pa.array([[len(x) for x in ids]], pa.list_(pa.int64())),
                "ranking": pa.array([ranking], pa.binary()), "control": pa.array([control], pa.binary()), "data": pa.array([data], pa.binary())})

        for batch in batches:
            for a, b in text_slices(batch["text"], ENCODED_BYTES):
                for doc, tokens in zip(batch["doc_id"][a:b].to_pylist(), encoder(path).encode(batch["text"][a:b]), strict=True):
                    if held and held + len(tokens) > BLOCK_TOKENS:
                        yield packed()
                        block, ids, docs, held = block + 1, [], [], 0
                    docs.append(doc)
                    ids.append(tokens)
                    held += len(tokens)
        if ids:
            yield packed()

    return run


def write_token_files(docs: DataFrame, path: str, tokenizer: str) -> None:
    """Encode every whole text of ``docs`` into token files under ``path``.

    Each document ends with id 0; a null text is empty. Documents lie in
    rising ``doc_id`` order, null ids first and equal ids in any order. Only
    ``doc_id`` and ``text`` are read.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = narrow.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_encode_blocks(tokenizer), BLOCKS).write.option("compression", "uncompressed").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids`` of every document in token files.

    ``start`` counts the ids of all documents before it.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    return _decoded(blocks, _ids_of, "doc_id long, start long, ids array<int>")


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """As ``read_token_files``, with the number of ids and their CRC-32 in
    place of the ids."""
    blocks = spark.read.schema(BLOCKS).parquet(path)
    return _decoded(blocks, _checksums_of, "doc_id long, start long, n_tokens long, ids_crc32 long")


def _decoded(blocks: DataFrame, read, schema: str) -> DataFrame:
    # One row per block of millions of ids: first totals per file, then within each file.
    sizes = blocks.select("file", "block", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    starts = written(_running_starts(sizes), "token_starts")
    return blocks.join(starts, ["file", "block"]).mapInArrow(read, schema)


def _running_starts(sizes: DataFrame) -> DataFrame:
    """``file, block, start``: ids before each block."""
    from pyspark.sql import Window

    sizes = written(sizes, "token_sizes")
    files = sizes.groupBy("file").agg(F.sum("n").alias("n"))
    before = files.select("file", (F.sum("n").over(Window.orderBy("file")) - F.col("n")).alias("before"))
    inside = sizes.select("file", "block", (F.sum("n").over(Window.partitionBy("file").orderBy("block")) - F.col("n")).alias("inside"))
    return inside.join(before, "file").select("file", "block", (F.col("before") + F.col("inside")).alias("start"))


def _documents(batches: Iterator[pa.RecordBatch]):
    for batch in batches:
        for row in range(len(batch)):
            block = {c: batch[c][row].as_py() for c in ("doc_ids", "n_tokens", "ranking", "control", "data", "start")}
            sizes = np.array(block["n_tokens"], np.int64)
            ends = np.cumsum(sizes)
            ids = decode_ids(block["ranking"], block["control"], block["data"], int(ends[-1]))
            yield block["doc_ids"], ends - sizes + block["start"], sizes, np.split(ids, ends[:-1])


def _ids_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs, start, _, ids in _documents(batches):
        yield pa.record_batch({"doc_id": pa.array(docs, pa.int64()), "start": pa.array(start), "ids": pa.array([x.astype(np.int32) for x in ids], pa.list_(pa.int32()))})


def _checksums_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs, start, sizes, ids in _documents(batches):
        yield pa.record_batch({"doc_id": pa.array(docs, pa.int64()), "start": pa.array(start), "n_tokens": pa.array(sizes),
                               "ids_crc32": pa.array([zlib.crc32(x.astype("<u4").tobytes()) for x in ids], pa.int64())})


def token_files_job(spark: SparkSession, tables: str) -> DataFrame:
    """Encode all documents into token files and check every one read back."""
    path = new_run_dir(spark, "token_files")
    write_token_files(load(spark, tables, "documents"), path, vocabulary("byte_bpe_50k.json"))
    return token_checksums(spark, path)
