"""Benchmark questions found in training documents, also with other values.

Both sides are read as templates: numbers, names and units become typed
placeholders and the other words are kept in lower case without punctuation.
Windows of template tokens are joined by their hash, so a question is found
again after its numbers or names were changed. For each place where a document
and a question run alongside each other, the values behind the placeholders
must then agree: whatever stands for one variable of the question must be the
same everywhere. A contradiction counts only where it is: words that are
literally the same, and unbroken runs that agree in themselves, stay finds.

Wording that questions share, such as an instruction before each of them, is no
find of any: a document first has to hold windows that set a question apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.storage import written
from tidepool.llm.words import PLACES, Words, byte_table, mix, split_words, text_slices
from tidepool.tables import load

WINDOW = 8
LITERALS = 4
#: Questions of fewer words cannot be told from other text.
SHORTEST = 3
#: Template tokens that must run alongside; shorter questions must be found whole.
RUN = 13
FILTER_BITS = 24

NUMBER_WORDS = "one two three four five six seven eight nine ten eleven twelve twenty thirty forty fifty hundred thousand million half twice dozen".split()
BULLETS = "• · ‣ ◦ ▪ ● – —".split()
UNITS = ("mm cm m km inch inches foot feet yard yards mile miles g kg mg gram grams kilogram kilograms pound pounds ounce ounces ton tons ml l liter liters litre litres "
         "second seconds minute minutes hour hours day days week weeks month months year years dollar dollars cent cents euro euros percent degrees mph kph").split()

_PUNCTUATION = byte_table(b".,;:!?\"'()[]{}<>*_`|#&~=-")
_DIGIT = byte_table(b"0123456789")
_IN_NUMBER = byte_table(b"0123456789.,:/%$+-")
_UPPER = byte_table(range(65, 91))
_STOP = byte_table(b".!?:\"|")
_OPENING = byte_table(b"([{<|")
_NUMBER, _NAME, _UNIT = (np.uint64(x) for x in (0x51ED270B7F3A9C11, 0x8C2F5D1E6B904A77, 0xD3A1947E0B5C6F29))


#: Readings of a text; places in the first two are the same, as in the last two.
NAMES, OPENERS, LOWER, EXACT = range(4)


def _hashes(words: list[str]) -> np.ndarray:
    return split_words(pa.array([" ".join(words)])).hashes()


@dataclass
class Reading:
    """One way to read texts as tokens.

    token: a hash per token; slot: the hash of what stands behind a placeholder
    (0 for other words); first: where each text's tokens begin; name: tokens
    that the capitals make a name; fresh: tokens that set this reading apart, if
    its other windows are those of the reading before it.
    """

    token: np.ndarray
    slot: np.ndarray
    first: np.ndarray
    name: np.ndarray
    fresh: np.ndarray | None = None


def _total(flag: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(flag)))


def readings(texts: pa.Array) -> dict[int, Reading]:
    """The texts with names as placeholders, with capitalised sentence openers
    as names too, with all names as lower-case words, and without placeholders.

    Capitals and sentence ends change from copy to copy, so no single reading
    tells a name for sure.
    """
    written_as = split_words(texts)
    words = split_words(pc.utf8_lower(texts))
    data, start, end = words.data, words.start, words.end.copy()
    doc = np.repeat(np.arange(len(texts)), np.diff(words.first))
    breaks = _total(data == 10)
    opens = np.ones(len(start), bool)
    opens[1:] = _STOP[data[end[:-1] - 1]] | (breaks[start[1:]] > breaks[end[:-1]]) | (doc[1:] != doc[:-1])
    begin = start.copy()
    for _ in range(3):
        end -= _PUNCTUATION[data[end - 1]] & (end > begin)
        begin += _PUNCTUATION[data[np.minimum(begin, len(data) - 1)]] & (end > begin)
    value = Words(data, begin, end, words.first, words.text_start).hashes()
    begin = np.where(np.isin(value, _hashes(BULLETS)), end, begin)
    opens |= _OPENING[data[start]]
    # A bullet at the start of a line leaves the opening to the next word.
    opens[1:] |= opens[:-1] & (begin == end)[:-1]
    digits, usual, upper = _total(_DIGIT[data]), _total(_IN_NUMBER[data]), _total(_UPPER[written_as.data])
    number = (digits[end] > digits[begin]) & (usual[end] - usual[begin] == end - begin) | np.isin(value, _hashes(NUMBER_WORDS))
    after = np.zeros(len(start), bool)
    after[1:] = number[:-1]
    unit = after & np.isin(value, _hashes(UNITS))
    # Signs before a word take as many bytes in either case.
    initial = np.minimum(written_as.start + begin - start, len(written_as.data) - 1)
    capital = ~number & (end - begin > 1) & (upper[written_as.end] - upper[written_as.start] == 1) & _UPPER[written_as.data[initial]]
    name, keep = capital & ~opens, end > begin
    none = np.zeros(len(start), bool)

    def read(names: np.ndarray, keep: np.ndarray, fresh: np.ndarray | None = None) -> Reading:
        token = np.select([number, unit, names], [_NUMBER, _UNIT, _NAME], value)
        slot = np.where(number | unit | names, value, np.uint64(0))
        return Reading(token[keep], slot[keep], _total(keep)[words.first], name[keep], None if fresh is None else fresh[keep])

    # Names of several words are one placeholder.
    single = keep.copy()
    single[1:] &= ~(name[1:] & name[:-1])
    return {NAMES: read(name, single), OPENERS: read(capital, single, capital & opens), LOWER: read(none, keep),
            EXACT: Reading(value[keep], np.where(number | unit, value, np.uint64(0))[keep], _total(keep)[words.first], name[keep])}


def question_variables(token: np.ndarray, slot: np.ndarray, first: np.ndarray) -> np.ndarray:
    """What each placeholder stands for, 0 for other words.

    Equal values are one variable, but numbers may be equal by chance: in
    "2 boxes of 2 pens" each is a variable of its own, told by the next word.
    Where a next word goes with several numbers ("12 apples ... 5 apples") it
    tells nothing, and the numbers equal to those stay one variable.
    """
    text = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first)) * PLACES[0]
    follows = np.zeros(len(token), np.uint64)
    follows[:-1] = np.where(slot[1:] == 0, token[1:], slot[1:])
    follows[first[1:][np.diff(first) > 0] - 1] = 0
    at = np.flatnonzero(token == _NUMBER)
    counted, value = mix(text[at] + follows[at]), mix(text[at] + slot[at])
    pairs = np.unique(np.stack([counted, value], 1), axis=0)
    words, times = np.unique(pairs[:, 0], return_counts=True)
    tied = np.isin(value, value[np.isin(counted, words[times > 1])])
    out = slot.copy()
    out[at] = np.where(tied, slot[at], mix(slot[at] + follows[at] * PLACES[1]))
    return out


def _windows(texts: pa.Array, known: np.ndarray | None, lengths: dict[bool, set[int]] | None) -> Iterator[tuple[np.ndarray, ...]]:
    """Text, place, hash, values, text length, reading and capitals of the
    windows, one reading and length at a time.

    Windows need enough words of their own; those with fewer are taken in the
    exact reading, where numbers and units count as they stand.

    Of documents, only windows of these ``lengths`` (of the exact reading and of
    the others) whose hash is marked in ``known`` count. Without those the texts
    are questions. One of up to RUN tokens is a single window; longer ones have
    windows of WINDOW tokens, and of RUN tokens where those leave gaps. Their
    values are followed by their variables.
    """
    for kind, reading in readings(texts).items():
        asked = range(1, RUN + 1) if lengths is None else lengths[kind == EXACT]
        if not asked:
            continue
        token, slot, first = reading.token, reading.slot, reading.first
        size = np.diff(first)
        doc = np.repeat(np.arange(len(size)), size)
        literal, joined = _total(slot == 0), np.zeros(len(token) + 1, np.uint64)
        fresh = None if reading.fresh is None else _total(reading.fresh)
        if kind == EXACT:
            slot = np.zeros_like(slot)
        behind = [slot] if lengths else [slot, question_variables(token, slot, first)]
        for length in range(1, min(max(asked), len(token)) + 1):
            count = len(token) - length + 1
            joined = joined[:count] + token[length - 1:] * PLACES[length - 1]
            if length not in asked:
                continue
            own = literal[length:] - literal[:count] >= LITERALS
            fits = (doc[:count] == doc[length - 1:]) & (~own & (length >= SHORTEST) if kind == EXACT else own)
            if not lengths:
                long = size[doc[:count]] > RUN
                if length == WINDOW:
                    whole = _total(fits)
                gaps = whole[length - WINDOW + 1:][:count] - whole[:count] <= length - WINDOW if length == RUN else length == WINDOW
                fits &= np.where(long, gaps, size[doc[:count]] == length)
            if fresh is not None:
                fits &= fresh[length:] > fresh[:count]
            at = np.flatnonzero(fits)
            window = mix(joined[at] + np.uint64(max(0, kind - OPENERS))).view(np.int64)
            if known is not None:
                bit = window & (1 << FILTER_BITS) - 1
                hit = (known[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)
                at, window = at[hit], window[hit]
            inside = at[:, None] + np.arange(length)
            capitals = reading.name[inside] @ (1 << np.arange(length))
            if not lengths:
                # With few words besides names, only the lower-case reading can tell.
                capitals[((slot[inside] == 0) & ~reading.name[inside]).sum(axis=1) < LITERALS] = -1
            values = np.concatenate([x[inside] for x in behind], axis=1)
            yield doc[at], at - first[doc[at]], window, values.view(np.int64), size[doc[at]], np.full(len(at), kind), capitals


def _window_rows(known: np.ndarray | None, lengths: dict[bool, set[int]] | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch["text"]):
                for doc, place, window, values, *rest in _windows(batch["text"][a:b], known, lengths):
                    rows = pa.array(doc)
                    yield pa.record_batch([batch["id"][a:b].take(rows), batch["nameless"][a:b].take(rows), pa.array(place), pa.array(window), pa.array(list(values), pa.list_(pa.int64())), *map(pa.array, rest)],
                                          names=["id", "nameless", "place", "window", "values", "size", "reading", "capitals"])

    return run


def _text_key(table: DataFrame, key: str) -> list[Column]:
    """What names a row: its id, or a hash of its text where it has none."""
    own = table[key].cast("long")
    return [F.coalesce(own, F.xxhash64(table["text"].cast("string"))), own.isNull()]


def _all_windows(table: DataFrame, key: str, known: np.ndarray | None = None, lengths: dict[bool, set[int]] | None = None) -> DataFrame:
    own, nameless = _text_key(table, key)
    narrow = table.select(own.alias("id"), nameless.alias("nameless"), F.col("text").cast("string").alias("text"))
    return narrow.mapInArrow(_window_rows(known, lengths), "id long, nameless boolean, place long, window long, values array<long>, size long, reading long, capitals long")


def _marked(windows: DataFrame) -> np.ndarray:
    """A bitmap of window hashes. Its size is fixed, so it can go to every
    task; a crowded one lets more windows through to the join, which is exact."""
    bit = F.col("window").bitwiseAND((1 << FILTER_BITS) - 1)
    rows = windows.groupBy(F.shiftright(bit, 3).alias("byte")).agg(F.bit_or(F.expr("shiftleft(1, int(window & 7))")).alias("bits")).toArrow()
    out = np.zeros(1 << FILTER_BITS - 3, np.uint8)
    out[rows["byte"].to_numpy()] = rows["bits"].to_numpy()
    return out


def _matched(windows: Column) -> Column:
    """Tokens covered by windows in order of their places."""
    return F.aggregate(windows, F.struct(F.lit(0).cast("long").alias("sum"), F.lit(0).cast("long").alias("end")), lambda acc, w: F.struct(
        (acc["sum"] + F.greatest(F.lit(0), w["end"] - F.greatest(acc["end"], w["place"]))).cast("long").alias("sum"), F.greatest(acc["end"], w["end"]).alias("end")), lambda acc: acc["sum"])


def _differs(window: Column) -> Column:
    return F.exists(window["slots"], lambda s: s["asked"] != s["value"])


def _consistent(windows: Column) -> Column:
    """Whether each variable has one value."""
    pairs = F.array_distinct(F.transform(F.flatten(windows["slots"]), lambda s: F.struct(s["variable"].alias("variable"), s["value"].alias("value"))))
    return F.size(F.array_distinct(pairs["variable"])) == F.size(pairs)


def _agreeing(windows: Column) -> Column:
    """The most tokens that agree: of all windows, of those with the question's
    own values, or of one unbroken run; with sentence openers as names or not."""
    strict = F.filter(windows, lambda w: ~w["openers"])
    choices = F.concat(F.array(strict, F.filter(windows, lambda w: ~_differs(w))), _unbroken(windows), _unbroken(strict))
    parts = F.array_max(F.transform(choices, lambda c: F.when(_consistent(c), _matched(c)).otherwise(0)))
    # No part has more tokens than the whole.
    return F.when(_consistent(windows), _matched(windows)).otherwise(parts)


def _unbroken(windows: Column) -> Column:
    """The runs of windows at consecutive places."""
    places = windows["place"]
    before = F.concat(F.array(F.lit(-2).cast("long")), places)
    steps = F.zip_with(places, F.slice(before, 1, F.size(places)), lambda at, last: F.when(last < at - 1, at))
    begins = F.filter(steps, lambda at: at.isNotNull())
    ranges = F.zip_with(begins, F.concat(F.slice(begins, 2, F.size(begins)), F.array(F.lit(1 << 62))), lambda begin, end: F.struct(begin.alias("begin"), end.alias("next")))
    return F.transform(ranges, lambda r: F.filter(windows, lambda w: (w["place"] >= r["begin"]) & (w["place"] < r["next"])))


def _question_windows(benchmark: DataFrame) -> DataFrame:
    """The windows of all questions with different texts.

    ``common`` marks shared wording: windows that more questions have than have
    the question's rarest ones.
    """
    items = benchmark.where("item_id is not null").groupBy("text").agg(F.min("item_id").alias("item_id"))
    # Names and sentence openers are judged together, the other readings alone.
    rows = written(_all_windows(items, "item_id").withColumn("kind", F.greatest("reading", F.lit(OPENERS))), "benchmark_windows")
    holders = rows.groupBy("window").agg(F.count_distinct("id").alias("holders"))
    rarest = rows.join(holders, "window").groupBy("id", "kind").agg(F.min("holders").alias("rarest"))
    return written(rows.join(holders, "window").join(rarest, ["id", "kind"]).select(
        F.col("id").alias("item_id"), "kind", F.col("place").alias("item_place"), "window", F.col("values").alias("asked"), F.col("size").alias("item_tokens"),
        F.col("reading").alias("item_reading"), F.col("capitals").alias("item_capitals"), (F.col("holders") > F.col("rarest")).alias("common")), "questions")


def _own_places(asked: DataFrame) -> DataFrame:
    """``item_id, kind, own``: the places outside shared wording, of questions that have such wording."""
    places = asked.select("item_id", "kind", "common", F.explode(F.sequence("item_place", F.col("item_place") + F.expr("size(asked) div 2 - 1"))).alias("at"))
    return (places.groupBy("item_id", "kind", "at").agg(F.bool_or("common").alias("common"))
            .groupBy("item_id", "kind").agg(F.collect_list(F.when(~F.col("common"), F.col("at"))).alias("own"), F.bool_or("common").alias("any")).where("any").drop("any"))


def _found(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Finds by the key of each document (``id, nameless``)."""
    asked = _question_windows(benchmark)
    lengths: dict[bool, set[int]] = {False: set(), True: set()}
    for r in asked.select((F.col("kind") == EXACT).alias("exact"), (F.size("asked") / 2).cast("int").alias("length")).distinct().collect():
        lengths[r.exact].add(r.length)
    seen = written(_all_windows(docs, "doc_id", _marked(asked), lengths), "document_windows")
    at = ["id", "nameless", "item_id", "kind", "shift"]
    apart = seen.join(asked.where("not common"), "window").withColumn("shift", F.col("place") - F.col("item_place"))
    # Shared wording is looked up only beside windows that set the question apart.
    shared = apart.select(*at).distinct().join(asked.where("common"), ["item_id", "kind"]).withColumn("place", F.col("item_place") + F.col("shift"))
    both = apart.unionByName(seen.join(shared, ["id", "nameless", "window", "place"]))
    slots = F.filter(F.transform("values", lambda v, i: F.struct(F.get("asked", i + F.size("values")).alias("variable"), F.get("asked", i).alias("asked"), v.alias("value"))), lambda s: s["asked"] != 0)
    both = both.select(*at, "item_tokens", (F.col("capitals") != F.col("item_capitals")).alias("news"),
                       F.struct(F.col("item_place").alias("place"), (F.col("item_place") + F.size("values")).alias("end"), ((F.col("reading") == OPENERS) | (F.col("item_reading") == OPENERS)).alias("openers"), slots.alias("slots")).alias("window"))
    # One row per pair and alignment; it holds at most the question's own places and slots.
    runs = both.groupBy(*at, "item_tokens").agg(F.sort_array(F.collect_set("window")).alias("windows"), F.max("news").alias("news"))
    # Where capitals agree, the readings with names have judged the place already.
    runs = runs.where((F.col("kind") != LOWER) | F.col("news"))
    windows, needed = F.col("windows"), F.least(F.lit(RUN), "item_tokens")
    covered = F.flatten(F.transform(windows, lambda w: F.sequence(w["place"], w["end"] - 1)))
    enough = F.size(F.array_intersect("own", covered)) >= F.least(F.lit(RUN), F.size("own"))
    runs = runs.where(_matched(windows) >= needed).join(_own_places(asked), ["item_id", "kind"], "left").where(F.col("own").isNull() | enough)
    found = runs.select("id", "nameless", "item_id", "item_tokens", _agreeing(windows).alias("matched_tokens"), F.exists(windows, _differs).alias("changed"))
    found = found.where(F.col("matched_tokens") >= needed)
    return found.groupBy("id", "nameless", "item_id").agg(F.max("matched_tokens").alias("matched_tokens"), F.max_by("item_tokens", "matched_tokens").alias("item_tokens"), F.min_by("changed", -F.col("matched_tokens")).alias("changed"))


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Questions of ``benchmark`` (``item_id, text``) inside ``docs``.

    Returns ``doc_id, item_id, matched_tokens, item_tokens, changed`` for each
    pair found; ``changed`` tells that values differ. A find needs RUN template
    tokens alongside each other, or the whole question if it is shorter, and as
    many (or all) of the tokens outside wording that questions share. Where
    fewer than LITERALS words stand besides numbers and names, these must be the
    question's own; questions of fewer than SHORTEST words are never found.

    Of questions with equal text the smallest ``item_id`` stands for all, see
    ``equal_questions``. Documents without an id are searched too, each text
    once; their ``doc_id`` is null. Rows that repeat an id are one document.
    Null texts match nothing; empty tables give no rows; other columns are not read.
    """
    return _found(docs, benchmark).select(F.when(~F.col("nameless"), F.col("id")).alias("doc_id"), "item_id", "matched_tokens", "item_tokens", "changed")


def equal_questions(benchmark: DataFrame) -> DataFrame:
    """``item_id, same_text_as`` for questions whose text a smaller ``item_id`` has too."""
    least = benchmark.where("item_id is not null and text is not null").groupBy("text").agg(F.min("item_id").alias("same_text_as"))
    return benchmark.join(least, "text").where("item_id > same_text_as").select("item_id", "same_text_as").distinct()


def without_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no question is found; all columns stay.
    Rows without a ``doc_id`` are judged by their text."""
    found = _found(docs, benchmark).select(F.col("id").alias("found_id"), F.col("nameless").alias("found_nameless")).distinct()
    own, nameless = _text_key(docs, "doc_id")
    return docs.join(found, (own == found["found_id"]) & (nameless == found["found_nameless"]), "left_anti")


def decontamination_job(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark questions in all documents. Rows without a document name
    questions that repeat the text of another (``same_text_as``), whose finds are theirs too."""
    benchmark = load(spark, tables, "benchmark")
    return find_benchmark_items(load(spark, tables, "documents"), benchmark).unionByName(equal_questions(benchmark), allowMissingColumns=True)
