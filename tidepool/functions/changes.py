"""Change events from a key-value store's change-capture connector.

Each record value is a JSON envelope. Its ``key`` member is the base64 name of
the changed sorted set, and ``zSetEntries`` lists ``{element, score}``
members whose ``element`` is base64 of an entity's JSON. Every entity type
shares one topic, so jobs decode the envelope, take the first member, decode
it and tell the entity types apart by marker fields.

Decoding uses built-in expressions only: ``try_parse_json``,
``variant_get``, ``try_to_binary(..., 'base64')`` and ``is_valid_utf8``.
Invalid base64, truncated JSON and empty member lists become nulls, never
errors, so a dirty record cannot fail a job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions import json as J
from tidepool.sources.log import RECORD_ID, filter_materialized

CHANGE_TOPIC = "redis-server"


def base64_text(col: Column) -> Column:
    """Base64 to UTF-8 text; null when the input is not base64 of UTF-8."""
    raw = F.try_to_binary(col, F.lit("base64"))
    txt = raw.cast("string")
    return F.when(raw.isNotNull() & F.is_valid_utf8(txt), txt)


def base64_encode(col: Column) -> Column:
    """Text to single-line base64."""
    return F.regexp_replace(F.base64(F.encode(col, "UTF-8")), r"[\r\n]", "")


def decode_change_events(log: DataFrame) -> DataFrame:
    """Every change record with its decode status, set name, member count and
    first entity as JSON text; keeps the record id and timestamp.

    Each step is its own projection (parse, then members and element, then
    base64, then the status), so every intermediate is computed once.
    """
    keep = [*RECORD_ID, "timestamp"]
    s1 = log.select(*keep, F.col("value").cast("string").alias("txt"))
    s2 = s1.select(*keep, "txt", J.parse("txt").alias("v"))
    s3 = s2.select(
        *keep, "txt",
        J.is_object(F.col("txt"), F.col("v")).alias("obj"),
        F.try_variant_get("v", "$.zSetEntries", "array<variant>").alias("entries"),
        J.string("v", "zSetEntries[0].element").alias("element"),
        J.string("v", "key").alias("key64"),
    )
    s4 = s3.select(
        *keep, "txt", "obj", "entries",
        base64_text(F.col("element")).alias("entity"),
        base64_text(F.col("key64")).alias("set_name"),
    )
    members = F.size("entries")
    status = (
        F.when(F.col("txt").isNull(), "null_value")
        .when(~F.col("obj"), "bad_envelope")
        .when(F.col("entries").isNull() | (members == 0), "no_member")
        .when(F.col("entity").isNull(), "bad_element")
        .otherwise("ok")
    )
    return s4.select(
        *keep,
        status.alias("status"),
        F.when(F.col("obj"), F.col("set_name")).alias("set_name"),
        F.when(F.col("obj") & F.col("entries").isNotNull(), members).cast("int").alias("members"),
        F.when(status == "ok", F.col("entity")).alias("entity"),
    )


def first_entity_text(envelope: Column) -> Column:
    """The first member's element of a parsed envelope, base64-decoded to
    UTF-8 text; null when the envelope, the member list or the element does
    not decode."""
    return base64_text(J.string(envelope, "zSetEntries[0].element"))


def entities(log: DataFrame) -> DataFrame:
    """Decoded entities that parse as JSON objects: record id, timestamp,
    ``entity`` text and ``e`` (its VARIANT).

    Each step is its own projection and the filter goes through
    ``filter_materialized``, so the envelope and the entity are each parsed
    once per record.
    """
    out = log.select(*RECORD_ID, "timestamp", J.parse("value").alias("envelope"))
    out = out.select(*RECORD_ID, "timestamp", first_entity_text(F.col("envelope")).alias("entity"))
    out = out.select("*", J.parse("entity").alias("e"))
    return filter_materialized(out, F.col("entity").isNotNull() & J.is_object(F.col("entity"), F.col("e")))


def entity_type(e: Column) -> Column:
    """Entity type by marker fields, first rule that applies: reservations
    carry ``reservationDate``, payments ``amount``, customers ``birthDay`` or
    ``email``, location reports ``accountNumber``; anything else is other."""
    return (
        F.when(J.present(e, "reservationDate"), "reservation")
        .when(J.present(e, "amount"), "payment")
        .when(J.present(e, "birthDay"), "customer")
        .when(J.present(e, "email"), "customer")
        .when(J.present(e, "accountNumber"), "customer_location")
        .otherwise("other")
    )


def text_members(e: Column, names: list[str]) -> list[Column]:
    """Entity members as text columns of the same names."""
    return [J.as_text(e, n).alias(n) for n in names]
