"""Typed access to JSON payloads.

Each value is parsed once into a VARIANT with ``try_parse_json`` (null when it
is not valid JSON). Members are then read with ``variant_get``, which keeps
the JSON type of every member: a quoted number stays a string, ``1738`` is an
integer and ``15.56`` a decimal. That lets a job say precisely what it
accepts, such as "the JSON integer, null when it is anything else", without a
second parse and without Python.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _path(name: str) -> str:
    """A member name or a dotted path such as ``a[0].b`` as a JSON path."""
    if all(ch.isalnum() or ch in "_.[]" for ch in name):
        return "$." + name
    return "$['" + name.replace("'", "\\'") + "']"


def parse(text: str | Column) -> Column:
    """JSON text to VARIANT; null for null or invalid JSON."""
    return F.try_parse_json(_c(text).cast("string"))


def parse_whole(text: str | Column) -> Column:
    """Like ``parse``, but null also where anything follows the first value
    (``12 abc``), which ``parse`` doesn't look at.

    Nothing can follow a valid object whose only closing brace is the text's
    last character, or a single word or number. Any other text is parsed as
    the first entry of an array that ends with the text's own hash, so the
    hash comes second only if the text is one value.
    """
    text = _c(text).cast("string")
    alone = text.rlike(r"^[ \t\r\n]*(\{[^{}]*\}|[-+.\w]*)[ \t\r\n]*$")
    around = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text), F.lit("]")))
    whole = F.when(F.try_variant_get(around, "$[1]", "bigint") == F.xxhash64(text), F.variant_get(around, "$[0]", "variant"))
    return F.when(alone, F.try_parse_json(text)).otherwise(whole)


def is_object(text: str | Column, parsed: str | Column) -> Column:
    """True when the text parsed and its top-level value is a JSON object."""
    return _c(parsed).isNotNull() & _c(text).cast("string").rlike(r"^[ \t\r\n]*\{")


def kind(v: str | Column, name: str | None = None) -> Column:
    """JSON type of the whole value or of one member.

    One of ``string``, ``integer``, ``number`` (a number with a fraction or an
    exponent), ``boolean``, ``null``, ``object``, ``array``; null when the
    member is absent.
    """
    node = _c(v) if name is None else F.variant_get(_c(v), _path(name), "variant")
    schema = F.schema_of_variant(node)
    return (
        F.when(node.isNull(), F.lit(None).cast("string"))
        .when(schema == "VOID", "null")
        .when(schema == "STRING", "string")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema.isin(*_INTEGER_TYPES) | schema.rlike(r"^DECIMAL\(\d+,0\)$"), "integer")
        .when(schema.startswith("DECIMAL") | schema.isin("DOUBLE", "FLOAT"), "number")
        .when(schema.startswith("OBJECT"), "object")
        .when(schema.startswith("ARRAY"), "array")
        .otherwise(F.lower(schema))
    )


def present(v: str | Column, name: str) -> Column:
    """The member exists and is not JSON null."""
    node = F.variant_get(_c(v), _path(name), "variant")
    return node.isNotNull() & ~F.is_variant_null(node)


def as_text(v: str | Column, name: str) -> Column:
    """Any member as text: strings as they are, numbers and booleans as
    written, objects and arrays as JSON; null when absent or JSON null."""
    return F.when(present(v, name), F.try_variant_get(_c(v), _path(name), "string"))


def as_written(text: str | Column, v: str | Column, name: str) -> Column:
    """Like ``as_text``, with numbers digit for digit as they stand in the
    object's ``text`` (``21.0``, ``1.50``), where ``as_text`` shortens them."""
    digits = F.regexp_extract(_c(text), rf'(?<!\\)"{re.escape(name)}"\s*:\s*(-?[0-9][-+.0-9eE]*)', 1)
    same = digits.try_cast("double") == F.try_variant_get(_c(v), _path(name), "double")
    return F.when((_schema(v, name) != "STRING") & same, digits).otherwise(as_text(v, name))


def _schema(v: str | Column, name: str) -> Column:
    return F.schema_of_variant(F.variant_get(_c(v), _path(name), "variant"))


def string(v: str | Column, name: str) -> Column:
    """A string member; null when absent or of another JSON type."""
    return F.when(_schema(v, name) == "STRING", F.try_variant_get(_c(v), _path(name), "string"))


def integer(v: str | Column, name: str, dtype: str = "bigint") -> Column:
    """A JSON integer member; null when absent, fractional or not a number."""
    is_int = _schema(v, name).rlike(r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL\(\d+,0\))$")
    return F.when(is_int, F.try_variant_get(_c(v), _path(name), dtype))


def number(v: str | Column, name: str, dtype: str = "double") -> Column:
    """Any JSON number member as ``dtype``; a quoted number gives null."""
    is_num = _schema(v, name).rlike(r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL.*|DOUBLE|FLOAT)$")
    return F.when(is_num, F.try_variant_get(_c(v), _path(name), dtype))


def boolean(v: str | Column, name: str) -> Column:
    return F.when(_schema(v, name) == "BOOLEAN", F.try_variant_get(_c(v), _path(name), "boolean"))


def shape(text: str | Column, parsed: str | Column) -> Column:
    """Payload shape: ``null``, ``not_json``, the JSON type of a scalar or
    array, or for an object its sorted ``name:type`` members joined by commas
    (types string, number, boolean, null, object, array)."""
    members = F.try_variant_get(_c(parsed), "$", "map<string,variant>")
    pairs = F.array_sort(
        F.transform(F.map_entries(members), lambda e: F.struct(e["key"].alias("k"), _shape_type(e["value"]).alias("t")))
    )
    joined = F.array_join(F.transform(pairs, lambda p: F.concat(p["k"], F.lit(":"), p["t"])), ",")
    return (
        F.when(_c(text).isNull(), "null")
        .when(_c(parsed).isNull(), "not_json")
        .when(is_object(text, parsed), joined)
        .otherwise(_shape_type(_c(parsed)))
    )


def _shape_type(node: Column) -> Column:
    schema = F.schema_of_variant(node)
    return (
        F.when(schema == "VOID", "null")
        .when(schema == "STRING", "string")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema.startswith("OBJECT"), "object")
        .when(schema.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def member(v: str | Column, name: str) -> Column:
    """A member as VARIANT, keeping its JSON type; SQL null when absent or
    JSON null, so ``to_json`` of a struct of members leaves it out."""
    node = F.variant_get(_c(v), _path(name), "variant")
    return F.when(node.isNotNull() & ~F.is_variant_null(node), node)


def first_present(v: str | Column, names: list[str], reader=None) -> Column:
    """The first of several member names that is present, read with
    ``reader`` (``as_text`` by default): a field renamed between schema
    versions, read from the new name or else the old one."""
    read = reader or as_text
    out = None
    for n in names:
        out = F.when(present(v, n), read(v, n)) if out is None else out.when(present(v, n), read(v, n))
    return out
