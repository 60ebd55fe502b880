from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tidepool.llm.token_files import decode_ids, encode_ids, read_token_files, token_checksums, write_token_files
from tidepool.llm.tokens import TextEncoder, vocabulary
from tidepool.tables import load

#: Made-up texts with unusual white space, control strings and marks.
ODD_TEXTS = [None, "", " ", "\n", "a", " a", "a ", "a  b", "a \n b\n\n\nc", "\ta\tb ", "it's we'll 'S", "a b c", "a\x1cb \x85", "é É",
             "<|endoftext|> x<|endoftext|>", "12 345,6 ?!", "a , b .c, d.e,f", ", a", "a\n, b.\nC", "x\x02,", "a|b | |c", "日本語 テスト", "a\r\nb", "😀 😀😀", "x" * 5000, "word " * 3000]


def reference(name):
    tokenizer = Tokenizer.from_file(vocabulary(name))
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_gives_the_library_s_ids(name, spark, data_dir):
    texts = ODD_TEXTS + [r.text for r in load(spark, f"{data_dir}/sf0.001", "documents").select("text").collect()]
    ids, expected = TextEncoder(vocabulary(name)).encode(pa.array(texts)), reference(name)
    assert [x.tolist() for x in ids] == [expected(t) for t in texts]


def test_words_of_letters_go_straight_to_the_model(monkeypatch):
    """Made-up words with each letter of several scripts, inside and at the end."""
    encoder, expected, searched = TextEncoder(vocabulary("word_bpe_49k.json")), reference("word_bpe_49k.json"), []
    together = encoder.together
    monkeypatch.setattr(encoder, "together", lambda words: searched.extend(words) or together(words))
    text = "Économie straße МИР ΛΌΓΟΣ word a1 x&y"
    assert encoder.encode(pa.array([text]))[0].tolist() == expected(text)
    assert sorted(searched) == ["a1", "x&y"]
    texts = [f"{c} th{c}ing{c} {c}{c}e" for c in map(chr, range(0x21, 0x600))]
    assert [x.tolist() for x in encoder.encode(pa.array(texts))] == [expected(t) for t in texts]


def test_ids_of_every_size_round_trip():
    rng = np.random.default_rng(1)
    for ids in (np.arange(70_000), rng.integers(0, 1 << 32, 999), np.zeros(5, int), rng.zipf(1.3, 10_001) % 50_000, np.zeros(0, int)):
        assert np.array_equal(decode_ids(*encode_ids(ids.astype("<u4")), len(ids)), ids)
    assert len(encode_ids(np.full(1000, 49_000, "<u4"))[2]) == 1000


def test_files_round_trip(spark, monkeypatch, tmp_path):
    """Small blocks, so that a file has several; ids out of order."""
    monkeypatch.setattr("tidepool.llm.token_files.BLOCK_TOKENS", 2000)
    rows = [((i * 37) % 101, ODD_TEXTS[i % len(ODD_TEXTS)], i) for i in range(101)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start long")
    path, expected = str(tmp_path / "tokens"), reference("byte_bpe_50k.json")
    write_token_files(docs, path, vocabulary("byte_bpe_50k.json"))
    got = sorted(read_token_files(spark, path).collect())
    start = 0
    for (doc, text, _), row in zip(sorted(rows, key=lambda r: r[0]), got, strict=True):
        assert (row.doc_id, row.start, row.ids) == (doc, start, expected(text))
        start += len(row.ids)
    sums = {r.doc_id: (r.n_tokens, r.ids_crc32) for r in token_checksums(spark, path).collect()}
    assert sums == {r.doc_id: (len(r.ids), zlib.crc32(np.array(r.ids, "<u4").tobytes())) for r in got}


def test_repeated_null_and_missing_rows(spark, tmp_path):
    schema = "doc_id long, text string"
    write_token_files(spark.createDataFrame([(None, "a"), (1, "b"), (1, "b")], schema), str(tmp_path / "a"), vocabulary("byte_bpe_50k.json"))
    assert [(r.doc_id, r.start) for r in read_token_files(spark, str(tmp_path / "a")).orderBy("start").collect()] == [(None, 0), (1, 2), (1, 4)]
    write_token_files(spark.createDataFrame([], schema), str(tmp_path / "b"), vocabulary("byte_bpe_50k.json"))
    assert read_token_files(spark, str(tmp_path / "b")).collect() == []
    assert os.listdir(tmp_path / "b")
