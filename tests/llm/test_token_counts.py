from __future__ import annotations

from collections import Counter

import pytest
from tokenizers import Tokenizer

from tidepool.llm.token_counts import count_tokens, token_counts_job
from tidepool.llm.tokens import vocabulary
from tidepool.tables import load

#: Made-up texts with contractions, special strings and long words where chunks may be cut.
ODD_TEXTS = [None, "", " ", "a", "we're   here  " * 40, "<|endoftext|>" * 30, "x <|endoftext|>  y" * 25, "a" * 700, "ab " * 50 + "z" * 300 + " cd" * 60,
             "\n\n  \n" * 60, " " * 400, "'ll've're" * 50, "日本語、テスト。" * 40, "😀é " * 90, "1234567890" * 45, "!?" * 200 + "'r" * 100]


TOKENIZER = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))


def library_count(text):
    return len(TOKENIZER.encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize(("chunk", "overlap"), [(60, 20), (97, 31), (50_000, 500)])
def test_chunks_of_any_size_give_the_library_s_count(spark, chunk, overlap):
    rows = [(i % 9 if i % 4 else None, text, "clash", i) for i, text in enumerate(ODD_TEXTS + ODD_TEXTS[4:8])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string, n_tokens int")
    got = Counter(map(tuple, count_tokens(docs, vocabulary("byte_bpe_50k.json"), chunk, overlap).collect()))
    assert got == Counter((d, len((t or "").encode()), library_count(t)) for d, t, *_ in rows)


def test_every_cut_of_one_text(spark):
    """Chunks that begin at every character of a made-up text with all kinds of edges."""
    text = "It's  we're\n\n <|endoftext|>  x'll 12 ab,  ...   end<|endoftext|>'s\t\tlast one " * 3
    docs = spark.createDataFrame([(i, "q" * i + " " + text) for i in range(60)], "doc_id long, text string")
    got = {r.doc_id: r.n_tokens for r in count_tokens(docs, vocabulary("byte_bpe_50k.json"), 60, 30).collect()}
    assert got == {i: library_count("q" * i + " " + text) for i in range(60)}


def test_empty_table(spark):
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string"), vocabulary("byte_bpe_50k.json")).collect() == []


def test_job_on_odd_tables(spark, data_dir):
    texts = {r.doc_id: r.text for r in load(spark, f"{data_dir}/odd", "documents").collect()}
    rows = token_counts_job(spark, f"{data_dir}/odd").collect()
    counts = {r.doc_id: library_count(r.text) for r in load(spark, f"{data_dir}/odd", "documents").where("doc_id % 10 = 0").collect()}
    assert len(rows) == len(texts) and all(r.over_limit == (r.n_tokens > 512) for r in rows)
    assert {r.doc_id: r.n_tokens for r in rows if r.doc_id % 10 == 0} == counts
