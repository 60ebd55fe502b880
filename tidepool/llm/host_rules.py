"""Quality rules that also judge the host a document comes from.

Simple rules mark single documents. Their failures are added up per host
(``source``), and each host's failure rate is drawn towards the rate of all
hosts by a beta prior fitted to them, so that a host with few documents isn't
condemned for one bad page. Documents of hosts that fail too often go, along
with those that fail the basic rules themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.storage import written
from tidepool.tables import load

WINDOW = 5
HOST_LIMIT = 0.5

_SPACE = r"[\x20\x09-\x0D]+"


def text_counts(docs: DataFrame) -> DataFrame:
    """``doc_id, source`` and counts of each whole text (null: empty).

    ``n_repeat_words`` counts the words that lie in a run of five words found
    twice or more in the text, the first time included.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    base = docs.select("doc_id", "source", F.filter(F.split(text, _SPACE), lambda w: w != "").alias("words"), lines.alias("lines"),
                       F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"))
    runs = F.transform(F.sequence(F.lit(0), F.size("words") - WINDOW), lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(WINDOW))))
    base = base.select("doc_id", "source", "n_symbols", F.size("words").cast("long").alias("n_words"), F.length(F.concat_ws("", "words")).cast("long").alias("word_chars"),
                       (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                       F.when(F.size("words") >= WINDOW, runs).alias("runs"))
    # Only texts with a repeated run sort their runs, to find each one's equals beside it.
    repeats = F.size(F.array_distinct("runs")) < F.size("runs")
    base = base.withColumn("sorted", F.when(repeats, F.sort_array(F.transform("runs", lambda run, at: F.struct(run.alias("run"), at.alias("at"))))))
    base = base.withColumn("at", F.sort_array(F.transform(F.filter("sorted", lambda x, i: (
        F.get("sorted", i - 1)["run"].eqNullSafe(x["run"]) | F.get("sorted", i + 1)["run"].eqNullSafe(x["run"]))), lambda x: x["at"])))
    # Overlapping runs count each word once: a run adds the words before the next one begins.
    covered = F.aggregate("at", F.struct(F.lit(0).cast("long").alias("sum"), F.lit(-WINDOW).alias("last")), lambda acc, at: F.struct(
        (acc["sum"] + F.least(F.lit(WINDOW), at - acc["last"])).alias("sum"), at.alias("last")), lambda acc: acc["sum"])
    return base.select("doc_id", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", F.coalesce(covered, F.lit(0).cast("long")).alias("n_repeat_words"))


def host_rates(judged: DataFrame) -> DataFrame:
    """``source, documents, failures, rate`` with the rate shrunk by an
    empirical beta prior; ``judged`` has ``source`` and ``failed``."""
    # As a table its size is known, so that a join with it need not shuffle the documents of a busy host.
    hosts = written(judged.where("source is not null").groupBy("source").agg(F.count("*").alias("documents"), F.count_if("failed").alias("failures")), "hosts")
    share = F.col("failures") / F.col("documents")
    # Variance between hosts beyond what drawing ``documents`` at random explains.
    m = hosts.agg((F.sum("failures") / F.sum("documents")).alias("mean"), F.var_pop(share).alias("var"), F.avg(1 / F.col("documents")).alias("noise")).first()
    mean = min(max(m["mean"] or 0.0, 1e-6), 1 - 1e-6)
    spread = mean * (1 - mean)
    between = max((m["var"] or 0.0) - spread * (m["noise"] or 0.0), spread / 1000)
    strength = max(spread / between - 1, 1.0)
    return hosts.withColumn("rate", (F.col("failures") + mean * strength) / (F.col("documents") + strength))


def judge_by_host(docs: DataFrame, host_limit: float = HOST_LIMIT) -> DataFrame:
    """Counts and verdicts of every document.

    ``base_failed``: fewer than 10 words, or over a fifth of them in repeated
    runs. A host also collects failures from symbols (over a tenth of the
    characters) and repeated lines (over 3 in 10 words' worth). ``kept`` is
    false for ``base_failed`` and for hosts whose shrunk failure rate is above
    ``host_limit``. Documents without a source are judged alone; repeated rows
    count as often as they occur.
    """
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    failed = F.col("base_failed") | (10 * F.col("n_symbols") > F.col("word_chars")) | (10 * F.col("n_dup_lines") > 3 * F.col("n_words"))
    counts = written(text_counts(docs).withColumn("base_failed", base_failed).withColumn("failed", failed), "text_counts")
    hosts = host_rates(counts).select("source", F.col("rate").alias("host_rate"))
    return counts.join(hosts, "source", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.coalesce("host_rate", F.lit(0.0)) <= host_limit)).alias("kept"), "host_rate")


def host_rules_job(spark: SparkSession, tables: str) -> DataFrame:
    """Judge all documents by their own and their hosts' failures."""
    return judge_by_host(load(spark, tables, "documents"))
