"""Building small log tables from Python rows for tests."""

from __future__ import annotations

import base64
import json
from datetime import datetime, timedelta, timezone

from tidepool.sources.log import LOG_SCHEMA

T0 = datetime(2025, 6, 2, tzinfo=timezone.utc)


def at(minutes: float) -> datetime:
    return T0 + timedelta(minutes=minutes)


def enc(x):
    if x is None:
        return None
    if isinstance(x, (bytes, bytearray)):
        return bytes(x)
    if not isinstance(x, str):
        x = json.dumps(x, ensure_ascii=False)
    return x.encode("utf-8")


def log_df(spark, rows):
    """rows: (key, value, topic, partition, offset, timestamp); key and value
    may be text, bytes, JSON-able objects or None."""
    data = [(enc(k), enc(v), t, p, o, ts) for k, v, t, p, o, ts in rows]
    return spark.createDataFrame(data, LOG_SCHEMA)


def b64(obj) -> str:
    raw = obj if isinstance(obj, bytes) else json.dumps(obj, ensure_ascii=False).encode("utf-8")
    return base64.b64encode(raw).decode("ascii")


def envelope(set_name: str, *entities, raw_elements=None) -> str:
    """A change-event envelope whose members carry the given entities."""
    elements = raw_elements if raw_elements is not None else [b64(e) for e in entities]
    members = [{"element": el, "score": 0.0} for el in elements]
    return json.dumps({"key": base64.b64encode(set_name.encode()).decode(), "existType": "NONE", "ch": False,
                       "incr": False, "zSetEntries": members, "zsetEntries": members})
