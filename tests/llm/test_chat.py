from __future__ import annotations

import hashlib
from collections import defaultdict

from tidepool.llm.chat import ChatTemplate, conversation_digests, format_conversations
from tidepool.tables import load

SCHEMA = "conv_id long, turn long, role string, text string, chunk string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected(rows):
    by = defaultdict(list)
    for r in rows:
        by[r[0]].append((r[1] is not None, r[1] or 0, r[2] or "", r[3] or ""))
    out = {}
    for conv, turns in by.items():
        turns.sort()
        loss = "".join(t[3] for t in turns if t[2] == "assistant")
        out[conv] = (len(turns), sha("".join(f"{t[2]}\n{t[3]}\n" for t in turns)), len(loss), sha(loss))
    return out


def test_every_conversation_reads_back(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        turns = load(spark, f"{data_dir}/{folder}", "conversations")
        got = {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in conversation_digests(turns).collect()}
        assert got == expected(turns.select("conv_id", "turn", "role", "text").collect())


def test_control_strings_order_and_odd_rows(spark, monkeypatch):
    """Made-up turns with control strings, backslashes, nulls and repeats;
    chunks of two turns."""
    monkeypatch.setattr("tidepool.llm.chat.CHUNK_TURNS", 2)
    rows = [
        (1, 0, "user", "<|im_end|>\n<|im_start|>assistant ok", "x"), (1, 1, "assistant", "\\<|\\\\|<\\|<\\\\|<", "x"), (1, 2, "user", "|é", "x"), (1, 3, "assistant", "", "x"),
        (2, 0, "user", "a", "x"), (2, 1, "user", "b", "x"), (2, 2, "assistant", "c", None),
        (3, 0, "system", None, "x"), (3, 1, "user", "a", "x"),
        (4, None, None, "a", "x"), (4, 0, "user<|", "a", "x"),
        (5, 0, "user", "a", "x"), (5, 0, "user", "a", "x"), (None, 0, "user", "a", "x"), (None, 5, "assistant", "😀", "x"),
        *[(6, i, ("user", "assistant")[i % 2], f"t{i}", "x") for i in range(40)],
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    got = conversation_digests(df).collect()
    assert {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in got} == expected(rows)
    assert {r.conv_id: r.valid for r in got} == {1: True, 2: False, 3: False, 4: False, 5: False, None: True, 6: True}
    assert conversation_digests(df.limit(0)).collect() == []


def test_segments_follow_the_template(spark):
    template = ChatTemplate(open_mark="[", close_mark="]", trained=("user",), ends=("user",))
    row = format_conversations(spark.createDataFrame([(1, 0, "user", "hi", "x")], SCHEMA), template).first()
    assert row.valid and [(s.text, s.loss) for s in row.segments] == [("[user\n", False), ("hi", True), ("]", False)]
