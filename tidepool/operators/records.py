"""Record-level operators: decoding topics, projections and filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions import json as J
from tidepool.sources.log import RECORD_ID, filter_materialized, of_topic, of_topics


def json_records(log: DataFrame, topic: str | list[str] | None = None, objects_only: bool = True,
                 with_key: bool = False, with_value: bool = False) -> DataFrame:
    """Records of ``topic`` with their value parsed once.

    Returns the record id, ``timestamp`` and ``v``, the VARIANT of the value,
    plus ``key`` and ``value`` text when asked for (so scans read key bytes
    only for jobs that use them). With ``objects_only`` records whose value
    is null or not a JSON object are dropped. Select the members you need
    from ``v`` and then de-duplicate, so only narrow rows are shuffled.
    """
    if topic is not None:
        log = of_topic(log, topic) if isinstance(topic, str) else of_topics(log, topic)
    extra = [F.col("key").cast("string").alias("key")] if with_key else []
    out = log.select(*RECORD_ID, "timestamp", *extra, F.col("value").cast("string").alias("value"))
    out = out.select("*", J.parse("value").alias("v"))
    if objects_only:
        out = filter_materialized(out, J.is_object(F.col("value"), F.col("v")))
    return out if with_value else out.drop("value")


def decode_key_value(log: DataFrame, key_as: str = "key", value_as: str = "value") -> DataFrame:
    """Key and value bytes as named UTF-8 text columns."""
    return log.select(F.col("key").cast("string").alias(key_as), F.col("value").cast("string").alias(value_as))


def project_rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Select columns under new names, in the mapping's order."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def flatten_struct(df: DataFrame, col: str) -> DataFrame:
    """Promote the fields of a struct column to top-level columns."""
    others = [c for c in df.columns if c != col]
    return df.select(*others, f"{col}.*")


def sql_over_view(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Run SQL over a batch or streaming DataFrame registered as a view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)


def filter_not_null(df: DataFrame, col: str) -> DataFrame:
    return df.filter(F.col(col).isNotNull())


def filter_contains(df: DataFrame, col: str, text: str, negate: bool = False) -> DataFrame:
    """Case-sensitive substring test, or its negation (nulls never pass)."""
    cond = F.col(col).contains(text)
    return df.filter(~cond if negate else cond)


def filter_compare(df: DataFrame, condition: Column | str) -> DataFrame:
    return df.filter(condition)


def filter_flag(df: DataFrame, flag: str) -> DataFrame:
    return df.filter(F.col(flag))


def route_by_value(df: DataFrame, col: str, allowed: list[str]) -> DataFrame:
    """Keep rows whose ``col`` is one of ``allowed``; unknown values go."""
    return df.filter(F.col(col).isin(allowed))


def rekey(df: DataFrame, key: Column | str) -> DataFrame:
    """Replace the record key ahead of a join or aggregate; Spark adds the
    shuffle the new key needs."""
    return df.withColumn("key", F.col(key) if isinstance(key, str) else key)


def merge_streams(*dfs: DataFrame) -> DataFrame:
    """Union by column name, keeping duplicates and filling missing columns."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def apply_processors(df: DataFrame, *fns) -> DataFrame:
    """Run record transforms in order (each DataFrame -> DataFrame)."""
    for fn in fns:
        df = df.transform(fn)
    return df


def typed_values(log: DataFrame, schema: str, fmt: str = "json", options: dict | None = None) -> DataFrame:
    """Declare typed columns over a topic's values: ``json`` (``from_json``,
    permissive), ``csv`` (``from_csv``) or ``avro`` (``from_avro``, which
    needs Spark's Avro package; ``schema`` is then the Avro schema JSON).
    Keeps the record id and timestamp."""
    opts = options or {}
    value = F.col("value").cast("string")
    if fmt == "json":
        parsed = F.from_json(value, schema, opts)
    elif fmt == "csv":
        parsed = F.from_csv(value, schema, opts)
    elif fmt == "avro":
        from pyspark.sql.avro.functions import from_avro

        parsed = from_avro(F.col("value"), schema, opts)
    else:
        raise ValueError(f"unknown format {fmt}")
    return log.select(*RECORD_ID, "timestamp", F.col("key").cast("string").alias("key"), parsed.alias("r")).select(
        *RECORD_ID, "timestamp", "key", "r.*"
    )


def transcode(log: DataFrame, schema: str, src: str = "json", dst: str = "csv", dst_schema: str | None = None) -> DataFrame:
    """Rewrite a topic's values from one format to another, keeping keys:
    decode with ``typed_values``, encode with ``to_json``, ``to_csv`` or
    ``to_avro``."""
    typed = typed_values(log, schema, src)
    cols = [c for c in typed.columns if c not in (*RECORD_ID, "timestamp", "key")]
    row = F.struct(*[F.col(c) for c in cols])
    if dst == "json":
        value = F.to_json(row)
    elif dst == "csv":
        value = F.to_csv(row)
    elif dst == "avro":
        from pyspark.sql.avro.functions import to_avro

        value = to_avro(row, dst_schema) if dst_schema else to_avro(row)
    else:
        raise ValueError(f"unknown format {dst}")
    return typed.select(*RECORD_ID, "key", value.alias("value"))


def sanitize(df: DataFrame, drop: list[str], key: str) -> DataFrame:
    """Drop personal fields and re-key the rows by ``key``."""
    return rekey(df.drop(*drop), F.col(key))


def validate_records(recs: DataFrame, kind: Column, specs: dict) -> DataFrame:
    """Label records ``valid`` or by their first defect against a schema per
    record kind: ``malformed`` (not a JSON object), ``missing_field`` (a
    required member absent or null), ``wrong_type`` (a member of another JSON
    type), ``bad_enum`` (a string outside its allowed values).

    ``recs`` comes from ``json_records(..., objects_only=False,
    with_value=True)``; ``specs`` maps a kind to ``required`` (names),
    ``types`` (name to ``"integer"`` or ``"string"``) and ``enums`` (name to
    allowed values). Records of kinds without a spec are left out. Extra
    members are allowed.
    """
    v = F.col("v")
    readers = {"integer": J.integer, "string": J.string}
    recs = recs.withColumn("kind", kind).filter(F.col("kind").isin(list(specs)))
    status = F.when(~J.is_object(F.col("value"), v), "malformed")
    for k, spec in specs.items():
        mine = F.col("kind") == k
        missing = _any([~J.present(v, f) for f in spec.get("required", [])])
        wrong = _any([J.present(v, f) & readers[t](v, f).isNull() for f, t in spec.get("types", {}).items()])
        bad = _any([J.present(v, f) & ~F.coalesce(J.string(v, f).isin(list(allowed)), F.lit(False))
                    for f, allowed in spec.get("enums", {}).items()])
        status = status.when(mine & missing, "missing_field").when(mine & wrong, "wrong_type").when(mine & bad, "bad_enum")
    return recs.withColumn("status", status.otherwise("valid"))


def _any(conds: list[Column]) -> Column:
    out = F.lit(False)
    for c in conds:
        out = out | c
    return out
