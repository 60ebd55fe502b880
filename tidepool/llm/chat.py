"""Chat conversations as training text.

A declarative template names each role's marks, whether its text is trained
on, and which roles may follow it. From it comes a finite-state machine over
the roles of a conversation, which tells whether its turns are in order, and
the segments of the formatted text, each with a flag that says whether it
counts towards the loss.

A conversation is worked on in chunks of turns, so a very long one is spread
over tasks: each chunk runs the machine from every state, and the chunks of a
conversation are then chained by looking up where each one leads.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK_TURNS = 256
START, WRONG = "(start)", "(wrong)"


@dataclass(frozen=True)
class ChatTemplate:
    """open_mark, role, line break, text, close_mark: one turn.

    follows: for each role (and START) the roles that may come next; ends:
    roles that may close a conversation; trained: roles whose text counts
    towards the loss.
    """

    open_mark: str = "<|im_start|>"
    close_mark: str = "<|im_end|>\n"
    trained: tuple[str, ...] = ("assistant",)
    ends: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user", "tool"), "tool": ("assistant", "tool")})


def escape(text: Column) -> Column:
    """Text without any control string: each ``<|`` gets a backslash inside."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def _next_state(template: ChatTemplate):
    allowed = F.create_map(*(F.lit(x) for state, roles in template.follows.items() for r in roles for x in (f"{state}>{r}", r)))

    def step(state: Column, turn: Column) -> Column:
        return F.coalesce(F.try_element_at(allowed, F.concat(state, F.lit(">"), turn["role"])), F.lit(WRONG))

    return step


def format_conversations(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Formatted segments of all conversations.

    ``turns`` has ``conv_id, turn, role, text`` (others are ignored). Returns a
    row per conversation and chunk: ``conv_id, chunk, segments`` (``text,
    loss``) and ``valid``, whether the whole conversation follows the
    template's order. Invalid conversations are formatted too. Null texts and
    roles are empty; turns are ordered by ``turn`` (null first), then role and
    text, and repeated rows are repeated turns.
    """
    template = template or ChatTemplate()
    empty = F.lit("")
    chunk = F.coalesce(F.floor(F.col("turn") / CHUNK_TURNS), F.lit(-(1 << 62))).cast("long")
    rows = turns.select("conv_id", chunk.alias("chunk"), F.struct(
        "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text")).alias("t"))
    chunks = rows.groupBy("conv_id", "chunk").agg(F.sort_array(F.collect_list("t")).alias("turns"))

    states = [*template.follows, WRONG]
    leads = F.array(*(F.struct(F.lit(s).alias("key"), F.aggregate("turns", F.lit(s), _next_state(template)).alias("value")) for s in states))
    paths = chunks.select("conv_id", F.struct("chunk", leads.alias("leads")).alias("c")).groupBy("conv_id").agg(F.sort_array(F.collect_list("c")).alias("chunks"))
    last = F.aggregate("chunks", F.lit(START), lambda state, c: F.try_element_at(F.map_from_entries(c["leads"]), state))
    verdict = paths.select(F.col("conv_id").alias("judged"), last.isin(*template.ends).alias("valid"))

    def segments(t: Column) -> Column:
        return F.array(
            F.struct(F.concat(F.lit(template.open_mark), escape(t["role"]), F.lit("\n")).alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(t["text"]).alias("text"), t["role"].isin(*template.trained).alias("loss")),
            F.struct(F.lit(template.close_mark).alias("text"), F.lit(False).alias("loss")))

    return chunks.join(verdict, F.col("conv_id").eqNullSafe(F.col("judged"))).select("conv_id", "chunk", F.flatten(F.transform("turns", segments)).alias("segments"), "valid")


def conversation_digests(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Format conversations and read them back from the formatted text.

    ``turns_sha256`` covers role, line break, text, line break of each turn;
    ``loss_sha256`` covers the text under the loss flags. A digest needs a
    conversation's text in one string, so this report holds one conversation
    in a task; ``format_conversations`` does not.
    """
    template = template or ChatTemplate()
    text = F.concat_ws("", "segments.text")
    loss = F.concat_ws("", F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])))
    chunks = format_conversations(turns, template).select("conv_id", "valid", F.struct("chunk", text.alias("text"), loss.alias("loss")).alias("c"))
    whole = chunks.groupBy("conv_id").agg(F.first("valid").alias("valid"), F.sort_array(F.collect_list("c")).alias("c")).select(
        "conv_id", "valid", F.concat_ws("", "c.text").alias("text"), F.concat_ws("", "c.loss").alias("loss"))
    bare = F.replace(F.replace("text", F.lit(template.open_mark), F.lit("")), F.lit(template.close_mark), F.lit("\n"))
    marks = (F.length("text") - F.length(F.replace("text", F.lit(template.open_mark), F.lit("")))) / len(template.open_mark)
    return whole.select("conv_id", marks.cast("long").alias("n_turns"), F.sha2(unescape(bare), 256).alias("turns_sha256"),
                        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                        F.length("text").cast("long").alias("formatted_chars"), "valid")
