"""Scalar column functions built from Spark's own expressions.

They stay inside whole-stage code generation; none calls Python per row.
Times are read and bucketed in UTC whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
# Written form of times such as "Jun 14, 2025, 7:54:06 AM" (English month
# abbreviation, 12-hour clock), used by the banking topics.
MONTH_FORM = "MMM d, yyyy, h:mm:ss a"
_ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})$"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def iso_instant(col: str | Column) -> Column:
    """ISO-8601 text with a zone (``Z`` or an offset) to a timestamp; other
    text gives null."""
    c = _c(col)
    return F.when(c.rlike(_ISO_INSTANT), F.try_to_timestamp(c))


def month_form_utc(col: str | Column) -> Column:
    """``MMM d, yyyy, h:mm:ss a`` text read as UTC; null when unreadable."""
    c = _c(col)
    return F.try_to_timestamp(F.concat(c, F.lit(" +0000")), F.lit(MONTH_FORM + " Z"))


def epoch_millis(col: str | Column) -> Column:
    return F.timestamp_millis(_c(col).cast("bigint"))


def json_fields(col: str | Column, schema: str) -> Column:
    """JSON text to a struct under ``schema``, permissively: unreadable text
    or absent fields give nulls."""
    return F.from_json(_c(col).cast("string"), schema)


def round_and_clamp(col: str | Column, low, high) -> Column:
    """Round half to even, then bound to ``[low, high]``."""
    return clamp(round_half_even(col), low, high)


def event_time(col: str | Column) -> Column:
    """Any of the time notations of the topics to a timestamp: ISO-8601
    instants, the month form read as UTC, or epoch milliseconds as digits."""
    c = _c(col)
    return F.coalesce(
        iso_instant(c),
        month_form_utc(c),
        F.when(c.rlike(r"^-?\d{1,18}$"), epoch_millis(c)),
    )


def utc_day(ts: str | Column) -> Column:
    """UTC calendar day of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    return F.floor(F.pmod(F.unix_micros(_c(ts)), F.lit(MICROS_PER_DAY)) / F.lit(3_600_000_000)).cast("int")


def weekday(ts: str | Column) -> Column:
    """0 for Monday to 6 for Sunday, of the UTC day."""
    return F.weekday(utc_day(ts))


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``, truncated toward zero."""
    diff = F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))
    return (diff / F.lit(1_000_000)).cast("bigint")


def split_item(col: str | Column, sep: str, i: int) -> Column:
    """The ``i``-th (0-based) piece of text split on a literal separator,
    null past the end."""
    return F.get(F.split(_c(col), _regex_quote(sep)), i)


def _regex_quote(s: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in s)


def array_field(col: str | Column, i: int, field: str) -> Column:
    """Field of the ``i``-th array member; null when out of range."""
    return F.get(_c(col), i).getField(field)


def slugify(col: str | Column) -> Column:
    """Lower-case; ``/`` becomes ``_and_``; spaces and ``-`` become ``_``;
    apostrophes go. Other characters, non-ASCII letters included, stay."""
    s = F.lower(_c(col))
    s = F.replace(s, F.lit("/"), F.lit("_and_"))
    s = F.translate(s, " -", "__")
    return F.replace(s, F.lit("'"), F.lit(""))


def first_true_label(flags: list[tuple[str, str | Column]], default: str) -> Column:
    """Label of the first flag column that is true, else ``default``."""
    expr = None
    for label, flag in flags:
        cond = F.coalesce(_c(flag), F.lit(False))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default)


def lookup_label(col: str | Column, mapping: dict[str, str], default: str | None = None) -> Column:
    """Map a value through a small literal mapping."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    found = F.try_element_at(F.create_map(*pairs), _c(col))
    return found if default is None else F.coalesce(found, F.lit(default))


def humanize(col: str | Column, title: bool = True) -> Column:
    """Underscores to spaces, then each word capitalised."""
    s = F.replace(_c(col), F.lit("_"), F.lit(" "))
    return F.initcap(s) if title else s


def fill_defaults(df, defaults: dict):
    """Replace nulls column by column with the given values."""
    return df.select(
        *[F.coalesce(F.col(c), F.lit(defaults[c])).alias(c) if c in defaults else F.col(c) for c in df.columns]
    )


def round_half_even(col: str | Column) -> Column:
    return F.bround(_c(col), 0)


def clamp(col: str | Column, low, high) -> Column:
    return F.least(F.greatest(_c(col), F.lit(low)), F.lit(high))


def calendar_parts(ts: str | Column) -> Column:
    """Hour, minute, weekday (Monday 0), month and start of day, in UTC."""
    t = _c(ts)
    return F.struct(
        utc_hour(t).alias("hour"),
        F.floor(F.pmod(F.unix_micros(t), F.lit(3_600_000_000)) / F.lit(60_000_000)).cast("int").alias("minute"),
        weekday(t).alias("weekday"),
        F.month(utc_day(t)).alias("month"),
        utc_day(t).alias("day"),
    )


def csv_field(col: str | Column) -> Column:
    """One CSV field: empty for null; quoted, with inner quotes doubled, when
    it holds a comma, a double quote or a line break."""
    c = _c(col)
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(c.isNull(), F.lit("")).when(c.rlike('[,"\r\n]'), quoted).otherwise(c)
