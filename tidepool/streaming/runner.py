"""Running streaming jobs to completion and placing their state.

Every query gets its own checkpoint folder, which holds the source progress,
the state store and the commit log, so a restarted query resumes where it
stopped. Folders live under the session's ``spark.checkpoint.dir``, a folder
shared by the whole cluster.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started within keep their state in RocksDB, so that it may
    outgrow an executor's memory; settings of the session's own are left alone."""
    added = [name for name in STATE_ON_DISK if spark.conf.get(name, None) is None]
    for name in added:
        spark.conf.set(name, STATE_ON_DISK[name])
    try:
        yield
    finally:
        for name in added:
            spark.conf.unset(name)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Only a ``local`` master, where every executor runs on this machine, gets
    a fresh folder of its own when the setting is absent; on a cluster the
    setting is required.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        path = tempfile.mkdtemp(prefix="tidepool-")
        spark.conf.set("spark.checkpoint.dir", path)
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/tidepool/{job}/{uuid.uuid4().hex}"


def job_dir(spark: SparkSession, job: str) -> str:
    """The folder for a job that can go on where it stopped.

    With the session setting ``spark.tidepool.runs`` it is the job's own folder
    there, so the next run finds the checkpoints, marks and tables of the last
    one. Without it, every run starts afresh.
    """
    runs = spark.conf.get("spark.tidepool.runs", None)
    return f"{runs.rstrip('/')}/{job}" if runs else new_run_dir(spark, job)


def run_available(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Wait for an ``availableNow`` query and raise its error, if any. A query
    that isn't done in time is stopped and raises TimeoutError, so that nobody
    takes its partial output for the whole."""
    if query.awaitTermination(timeout_s) is False:
        query.stop()
        raise TimeoutError(f"the query was not done after {timeout_s} s; it can be resumed from its checkpoint")
    if query.exception() is not None:
        raise query.exception()
    return query


def start_to_files(df: DataFrame, path: str, checkpoint: str, mode: str = "append",
                   partition_by: list[str] | None = None, fmt: str = "parquet") -> StreamingQuery:
    """Stream rows into a file table with exactly-once commits.

    The file sink records each finished micro-batch in ``_spark_metadata``;
    readers of the folder see only committed batches, so a batch replayed
    after a failure adds no copies.
    """
    writer = df.writeStream.format(fmt).option("checkpointLocation", checkpoint).outputMode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.trigger(availableNow=True).start(path)


def start_foreach_batch(df: DataFrame, fn, checkpoint: str, mode: str = "append") -> StreamingQuery:
    """Stream through ``fn(batch_df, batch_id)`` until the input is drained."""
    return (
        df.writeStream.foreachBatch(fn)
        .option("checkpointLocation", checkpoint)
        .outputMode(mode)
        .trigger(availableNow=True)
        .start()
    )
