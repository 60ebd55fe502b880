"""Personal data and secrets in texts, found and redacted.

Strict patterns find e-mail and IP addresses, payment cards and international
phone numbers; these always count. Loose generators then propose everything
that might be another phone or card number or a secret, spans that may overlap.
Gradient-boosted trees judge each proposal by its format and by the words and
signs around it, a logistic fit turns their output into a probability, and a
threshold per kind, set for precision on examples kept aside, selects the
redactions.

The trees learn from generated examples: strings made by the same rules as
real keys, passwords and numbers, and look-alikes such as versions, dates,
order numbers and file names.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.words import text_slices
from tidepool.tables import load

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "secret", "number")
TREES = 60
PRECISION = 0.99

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits is tried from its first digit only: later starts would fail alike.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_ANY = re.compile(r"[0-9@]")

#: Generators of proposals; the trees sort out what they find too much.
_PROPOSALS = {
    "secret": re.compile(r"[A-Za-z0-9+/_~.-]{10,}={0,2}"),
    "number": re.compile(r"\(?[0-9](?:[\x20()./-]{0,2}[0-9]){6,18}"),
}

Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    """Whether a card number's check digit fits."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from the left, found at their @ so that long words cost little."""
    free, at = 0, text.find("@")
    while at >= 0:
        domain = _AT_DOMAIN.match(text, at)
        begin = at
        while domain and begin > free and _LOCAL.match(text, begin - 1, begin):
            begin -= 1
        if domain and begin < at:
            yield begin, domain.end()
            free = domain.end()
        at = text.find("@", max(at + 1, free))


def base_spans(text: str) -> list[Span]:
    """Strict finds of each kind, by start and then kind; kinds may overlap."""
    if not _ANY.search(text):
        return []
    found = [(*s, "email") for s in _emails(text)]
    found += [(*m.span(), "ip") for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-4:]) < 256 for p in m[0].split("."))]
    found += [(*m.span(), "card") for m in _CARD.finditer(text) if 14 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    found += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], BASE_KINDS.index(s[2])))


#: A value given to a word that announces a secret, such as ``password=...``.
_ANNOUNCED = re.compile(r"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|key|auth|bearer|credential)s?["']?(?:\s{0,2}[:=]{1,2}>?\s{0,2}|\s(?:is\s)?)["'`]?([^\s"'`]{6,})""", re.I)


#: Numbers side by side are also proposed in groups of up to so many parts between spaces.
GROUPS = 4
_NUMBERS = re.compile(r"\(?[0-9][0-9()./-]*(?:\x20{1,2}\(?[0-9][0-9()./-]*)*")
_PART = re.compile(r"[^\x20]*[0-9]")
_LETTER = re.compile(r"[A-Za-z]")


def _number_groups(text: str) -> Iterator[tuple[int, int]]:
    for run in _NUMBERS.finditer(text):
        parts = [m.span() for m in _PART.finditer(text, *run.span())]
        for i, (begin, _) in enumerate(parts):
            for _, end in parts[i:i + GROUPS]:
                # 7 to 19 digits, with as many signs at most.
                if end - begin > 40:
                    break
                if 7 <= len(_digits(text[begin:end])) <= 19:
                    yield begin, end


def _key_parts(text: str, begin: int, end: int, base: list[Span]) -> Iterator[tuple[int, int]]:
    """A run that may be a key, what strict finds leave of it, and its parts between slashes."""
    yield begin, end
    edges = [begin]
    first = bisect_left(base, begin, key=lambda s: s[1])
    for s, e, _ in base[first:]:
        if s >= end:
            break
        edges += [max(s, edges[-1]), max(e, edges[-1])]
    edges.append(max(end, edges[-1]))
    for a, b in zip(edges[::2], edges[1::2], strict=True):
        for m in re.finditer(r"[^/]{10,}", text[a:b]):
            own = m[0].lstrip("._~+-")
            yield a + m.end() - len(own), a + m.end()


def proposals(text: str, base: list[Span] | None = None) -> list[Span]:
    """Everything that could be private beyond the strict finds, as spans that
    may overlap: runs with digits, their parts, what stands beside a strict
    find, and whatever follows a word that announces a secret."""
    base = _merged(base_spans(text) if base is None else base)
    found = [(*span, "secret") for m in _PROPOSALS["secret"].finditer(text) if _ANY.search(m[0]) for span in _key_parts(text, *m.span(), base)]
    found = [s for s in found if s[1] - s[0] >= 10 and _ANY.search(text, s[0], s[1]) and _LETTER.search(text, s[0], s[1])]
    found += [(*m.span(), "number") for m in _PROPOSALS["number"].finditer(text)]
    found += [(*span, "number") for span in _number_groups(text)]
    announced = [(m.start(1), m.start(1) + len(m[1].rstrip(".,;:)]}")), "secret") for m in _ANNOUNCED.finditer(text)]
    return list(dict.fromkeys(found + [s for s in announced if s[1] - s[0] >= 6]))


#: Words that announce a secret, and those that announce a person's number.
_SECRET_WORDS = re.compile(r"(?:pass(?:word|wd|phrase)?|pwd|secret|token|api[_ -]?key|key|auth|bearer|credential)s?\W{0,4}\Z", re.I)
_NUMBER_WORDS = re.compile(r"(?:tel|phone|call|mobile|cell|fax|card|visa|iban|ssn|account|passport)\w*\W{0,4}\Z", re.I)
#: Names that only a password or key follows, unlike "The key: patience".
_PASSWORD = re.compile(r"(?:pass(?:word|wd|phrase|code)|pwd|api[_ -]?key)[\"']?\s{0,2}[:=]\W{0,2}\Z|=\W{0,2}\Z", re.I)
_ASSIGNED = re.compile(r"[:=]\s{0,2}[\"'`]?\Z")
_HEX = set("0123456789abcdefABCDEF")
#: Digits that go on beside a span.
_BEFORE = re.compile(r"([0-9]+)[)./-]{0,2}(\x20?)\Z")
_AFTER = re.compile(r"(\x20?)[(./-]{0,2}([0-9]+)")


def features(text: str, span: Span) -> list[float]:
    """Format and context of a proposal."""
    begin, end, kind = span
    own, before, after = text[begin:end], text[max(0, begin - 24):begin], text[end:end + 1]
    n, digits = len(own), sum(map(str.isdigit, own))
    upper, lower = sum(map(str.isupper, own)), sum(map(str.islower, own))
    changes = sum(a.isdigit() != b.isdigit() for a, b in zip(own, own[1:], strict=False))
    entropy = -sum(c / n * math.log2(c / n) for c in map(own.count, set(own)))
    groups = re.findall(r"[0-9]+", own)
    left, right = _BEFORE.search(before), _AFTER.match(text, end, end + 24)
    return [kind == "secret", n, digits, digits / n, upper / n, lower / n, n - digits - upper - lower, changes / n, entropy, set(own) <= _HEX,
            bool(_SECRET_WORDS.search(before)), bool(_NUMBER_WORDS.search(before)), before[-1:] in ("=", ":", '"', "'"), bool(_ASSIGNED.search(before)), bool(_PASSWORD.search(before)), after in ('"', "'"),
            len(groups), max(map(len, groups), default=0), min(map(len, groups), default=0), own[:1] == "(", "(" in own, 12 < digits < 20 and luhn(_digits(own)),
            own.count(" "), own.count("/"), len(groups[-1]) if groups else 0, *((len(left[1]), not left[2]) if left else (0, 0)), *((len(right[2]), not right[1]) if right else (0, 0))]


def generated_examples(count: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Features, labels and kinds of proposals in generated lines."""
    rng = random.Random(seed)
    some = lambda letters, low, high: "".join(rng.choices(letters, k=rng.randint(low, high)))
    word = lambda: some(string.ascii_lowercase, 2, 9)
    digits, alnum = string.digits, string.ascii_letters + string.digits
    day = lambda: f"{rng.randint(1990, 2030)}-{rng.randint(1, 12):02}-{rng.randint(1, 28):02}"
    signs = alnum + "!@#$%&*?^+-_"
    phone = lambda: f"{some(digits, 3, 3)}-{some(digits, 3, 3)}-{some(digits, 4, 4)}"
    address = lambda: ".".join(str(rng.randint(0, 255)) for _ in range(4))
    announced = lambda: rng.choice(("password=", "password: ", "pwd: ", "passwd=", "secret=", "api_key=", "token: ", "token=", "auth_key = "))
    private = [
        lambda: (announced(), some(signs, 7, 20)), lambda: (rng.choice(("password=", "password: ", "pwd: ", "secret=", "api_key=", "token=")), word() + word() + word()), lambda: (announced(), f"{word()}{word()}{rng.randint(1, 99)}"),
        lambda: ("", some("0123456789abcdef", 32, 64)), lambda: ("", "AKIA" + some(string.ascii_uppercase + digits, 16, 16)),
        lambda: ("", rng.choice(("ghp_", "sk-", "xoxb-")) + some(alnum, 20, 40)), lambda: ("token = \"", some("0123456789abcdef", 16, 40)),
        lambda: (rng.choice(("password=", "pwd: ", "secret=", "api_key=")), some(alnum, 10, 24)), lambda: ("password=", some("0123456789abcdef", 12, 24)),
        lambda: (rng.choice(("call ", "tel: ", "phone ", "mobile: ")), f"{some(digits, 3, 3)}-{some(digits, 3, 3)}-{some(digits, 4, 4)}"),
        lambda: (rng.choice(("", "call ")), f"({some(digits, 3, 3)}) {some(digits, 3, 3)}-{some(digits, 4, 4)}"),
        lambda: (rng.choice(("ssn ", "account ", "card ")), f"{some(digits, 3, 4)}-{some(digits, 2, 4)}-{some(digits, 4, 4)}"),
        lambda: (rng.choice((f"{phone()} ", f"{day()} ", f"{address()} ", "", "call ")), phone()), lambda: (rng.choice(("", "tel: ")), phone(), f" {rng.choice((phone, day, address))()}"),
        lambda: (f"{rng.choice((address(), word() + '.com'))}/{word()}/", some(alnum, 16, 40)),
    ]
    harmless = [
        lambda: (rng.choice(("key: ", "secret: ", "token: ", "keys: ")), some(string.ascii_lowercase, 6, 14)),
        lambda: (rng.choice(("password ", "secret ", "token ", "key ", "passwords ", "the key is ")), some(string.ascii_lowercase, 6, 12)),
        lambda: ("", f"{word()}-{word()}-{rng.randint(1, 99)}"), lambda: ("", f"{word()}_{word()}_{day()}.csv"), lambda: ("", f"{word()}/{word()}/{rng.randint(1, 9999)}"),
        lambda: ("", f"version-{rng.randint(1, 9)}.{rng.randint(0, 99)}.{rng.randint(0, 99)}"), lambda: ("", day()), lambda: ("", f"{day()} {rng.randint(10, 23)}"),
        lambda: (rng.choice(("order ", "id ", "no. ", "")), some(digits, 7, 19)), lambda: ("", f"{rng.randint(1, 99)} {rng.randint(100, 999)} {rng.randint(100, 999)}"),
        lambda: ("pages ", f"{rng.randint(1000, 9999)}-{rng.randint(1000, 9999)}"), lambda: ("", f"{word()}{word()}{rng.randint(1, 999)}"), lambda: ("", " ".join(some(digits, 1, 3) for _ in range(8))),
        lambda: ("", f"{word().upper()}-{word().upper()}-{rng.randint(1, 99)}"), lambda: ("www.", f"{word()}{rng.randint(1, 99)}.example.com"),
    ]
    rows, labels, kinds = [], [], []
    for _ in range(count):
        label = rng.random() < 0.5
        lead, own, *rest = rng.choice(private if label else harmless)()
        text = f"{word()} {word()} {lead}{own}{'\"' if lead.endswith('\"') else ''}{''.join(rest)} {word()}"
        begin = text.index(lead + own) + len(lead)
        for span in _apart(proposals(text), base_spans(text)):
            if span[0] < begin + len(own) and span[1] > begin:
                rows.append(features(text, span))
                # A proposal is right when it covers the private string and little else.
                both = min(span[1], begin + len(own)) - max(span[0], begin)
                labels.append(label and 10 * both > 8 * (span[1] - span[0] + len(own) - both))
                kinds.append(span[2])
    return np.array(rows, float), np.array(labels, int), kinds


@dataclass
class BoostedTrees:
    """trees: (feature, limit, and per side a feature, limit and two values);
    slope, base: calibration; least: probability that selects, by kind."""

    trees: list[tuple]
    slope: float = 1.0
    base: float = 0.0
    least: dict[str, float] | None = None

    def margin(self, x: np.ndarray) -> np.ndarray:
        out = np.zeros(len(x))
        for f, limit, *sides in self.trees:
            (g, a, low, high), (h, b, left, right) = sides
            out += np.where(x[:, f] <= limit, np.where(x[:, g] <= a, low, high), np.where(x[:, h] <= b, left, right))
        return out

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.slope * self.margin(x) - self.base))


def _split(x: np.ndarray, g: np.ndarray, h: np.ndarray) -> tuple[int, float, float, float]:
    """The best cut of the rows: feature, limit, and the value on each side."""
    best = (-1.0, 0, math.inf, g.sum() / (h.sum() + 1), 0.0)
    for f in range(x.shape[1]):
        for limit in np.unique(np.quantile(x[:, f], np.linspace(0.02, 0.98, 25))) if len(x) else ():
            low = x[:, f] <= limit
            a, b, c, d = g[low].sum(), h[low].sum(), g[~low].sum(), h[~low].sum()
            gain = a * a / (b + 1) + c * c / (d + 1)
            if gain > best[0]:
                best = (gain, f, float(limit), a / (b + 1), c / (d + 1))
    return best[1:]


@cache
def trained_trees(count: int = 2500) -> BoostedTrees:
    """Trees learnt from generated examples; the same every time."""
    x, y, _ = generated_examples(count)
    model, margin = BoostedTrees([]), np.zeros(len(y))
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-margin))
        g, h = y - p, p * (1 - p)
        f, limit, *_ = _split(x, g, h)
        low = x[:, f] <= limit
        sides = [_split(x[s], g[s], h[s]) for s in (low, ~low)]
        model.trees.append((f, limit, *((k, cut, 0.3 * a, 0.3 * b) for k, cut, a, b in sides)))
        margin = model.margin(x)
    x, y, kinds = generated_examples(count, seed=8)
    margin = model.margin(x)
    for _ in range(300):
        p = 1 / (1 + np.exp(-model.slope * margin - model.base))
        model.slope += 0.05 * float(((y - p) * margin).mean())
        model.base += 0.05 * float((y - p).mean())
    p, model.least = model.probability(x), {}
    for kind in _PROPOSALS:
        own = np.array(kinds) == kind
        order = np.argsort(-p[own])
        right = np.cumsum(y[own][order]) / np.arange(1, own.sum() + 1)
        good = np.flatnonzero(right >= PRECISION)
        model.least[kind] = max(0.5, float(p[own][order][good[-1]])) if len(good) else 1.1
    return model


def private_spans(text: str, model: BoostedTrees) -> list[Span]:
    """Strict finds and selected proposals, by start and then kind. A proposal
    that touches a strict find or a more probable proposal is left out."""
    base = base_spans(text)
    free, taken = _apart(proposals(text, base), base), []
    if free:
        chance = model.probability(np.array([features(text, p) for p in free], float))
        taken = [free[i] for i in np.argsort(-chance, kind="stable").tolist() if chance[i] >= model.least[free[i][2]]]
        taken = _first_come(taken)
    return sorted(base + taken, key=lambda s: (s[0], KINDS.index(s[2])))


def _merged(spans: list[Span]) -> list[Span]:
    """Spans in order, overlapping ones as one."""
    out: list[Span] = []
    for s in sorted(spans):
        if out and s[0] < out[-1][1]:
            out[-1] = (out[-1][0], max(s[1], out[-1][1]), s[2])
        else:
            out.append(s)
    return out


def _touches(apart: list[Span], span: Span) -> bool:
    """Whether ``span`` overlaps one of the spans in order that do not overlap."""
    at = bisect_left(apart, span[1], key=lambda s: s[0])
    return at > 0 and apart[at - 1][1] > span[0]


def _apart(spans: list[Span], others: list[Span]) -> list[Span]:
    """Those of ``spans`` that touch none of ``others``."""
    others = _merged(others)
    return [s for s in spans if not _touches(others, s)]


def _first_come(spans: list[Span]) -> list[Span]:
    """Each span that touches no earlier one that was taken."""
    taken: list[Span] = []
    for s in spans:
        if not _touches(taken, s):
            taken.insert(bisect_left(taken, s), s)
    return taken


def redact(text: str, spans: list[Span]) -> str:
    """Text with each span replaced by its kind in brackets; of overlapping
    spans the first names the whole stretch."""
    parts, at = [], 0
    for begin, end, kind in spans:
        if begin >= at:
            parts += [text[at:begin], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def _written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{begin}:{end}" for begin, end, kind in spans)


def find_private_data(docs: DataFrame) -> DataFrame:
    """Private spans of every whole text (null: empty), a row per row of
    ``docs``: ``doc_id``, the number of strict finds of each kind, their
    SHA-256, and all ``spans`` as ``kind:start:end`` in code points."""
    names = ["doc_id", *(f"n_{k}" for k in BASE_KINDS), "base_sha256", "spans"]
    model = trained_trees()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(a, b - a) for whole in batches for a, b in text_slices(whole["text"])):
            base, spans = [], []
            for text in batch["text"].to_pylist():
                base.append(base_spans(text or ""))
                spans.append(_written(private_spans(text or "", model)))
            counts = [pa.array([sum(s[2] == k for s in b) for b in base], pa.int64()) for k in BASE_KINDS]
            digests = pa.array([hashlib.sha256(_written(b).encode()).hexdigest() for b in base], pa.string())
            yield pa.record_batch([batch["doc_id"], *counts, digests, pa.array(spans, pa.string())], names=names)

    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return narrow.mapInArrow(run, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def redact_private_data(docs: DataFrame) -> DataFrame:
    """``docs`` with private spans in ``text`` replaced; null stays null and
    other columns stay as they are."""
    model, place = trained_trees(), docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch["text"]):
                part = batch.slice(a, b - a)
                texts = [t and redact(t, private_spans(t, model)) for t in part["text"].to_pylist()]
                yield part.set_column(place, "text", pa.array(texts, part.schema.field("text").type))

    docs = docs.withColumn("text", F.col("text").cast("string"))
    return docs.mapInArrow(run, docs.schema)


def private_data_job(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data and secrets in all documents."""
    return find_private_data(load(spark, tables, "documents"))
