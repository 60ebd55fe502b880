"""Fragments for the expected answers of the jobs, in DuckDB SQL.

Each job module states its answer as SQL over the input tables registered
as views under their names; tests run it in DuckDB and compare. These helpers
spell the common steps once: distinct records of a topic, JSON member access
by JSON type, and change-event entities.
"""

from __future__ import annotations

INT_TYPES = "('BIGINT', 'UBIGINT', 'HUGEINT')"
NUM_TYPES = "('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')"


def topic_records(table: str, topic: str | None = None, where: str | None = None) -> str:
    """Distinct records with key and value as text (``k``, ``v``)."""
    cond = []
    if topic is not None:
        cond.append(f"topic = '{topic}'")
    if where:
        cond.append(where)
    w = ("WHERE " + " AND ".join(cond)) if cond else ""
    return (
        f'SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", '
        f"try(decode(key)) AS k, try(decode(value)) AS v FROM {table} {w}"
    )


def json_objects(table: str, topic: str | None = None, where: str | None = None) -> str:
    """Distinct records whose value is a JSON object."""
    return f"SELECT * FROM ({topic_records(table, topic, where)}) WHERE json_valid(v) AND json_type(v) = 'OBJECT'"


def present(f: str, v: str = "v") -> str:
    return f"coalesce(json_type({v}, '$.{f}'), 'NULL') <> 'NULL'"


def text(f: str, v: str = "v") -> str:
    return f"json_extract_string({v}, '$.{f}')"


def string(f: str, v: str = "v") -> str:
    return f"CASE WHEN json_type({v}, '$.{f}') = 'VARCHAR' THEN json_extract_string({v}, '$.{f}') END"


def integer(f: str, v: str = "v", dtype: str = "BIGINT") -> str:
    return f"CASE WHEN json_type({v}, '$.{f}') IN {INT_TYPES} THEN TRY_CAST(json_extract({v}, '$.{f}') AS {dtype}) END"


def number(f: str, v: str = "v", dtype: str = "DOUBLE") -> str:
    return f"CASE WHEN json_type({v}, '$.{f}') IN {NUM_TYPES} THEN TRY_CAST(json_extract({v}, '$.{f}') AS {dtype}) END"


def utc_day(ts: str) -> str:
    return f"CAST(timezone('UTC', {ts}) AS DATE)"


ENTITIES = """
SELECT topic, "partition", "offset", "timestamp", entity AS e FROM (
  SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT'
                  AND json_type(v, '$.zSetEntries[0].element') = 'VARCHAR'
            THEN try(decode(try(from_base64(json_extract_string(v, '$.zSetEntries[0].element'))))) END AS entity
  FROM ({records})
) WHERE entity IS NOT NULL AND json_valid(entity) AND json_type(entity) = 'OBJECT'
""".format(records=topic_records("change_log", "redis-server"))
