"""Starting streaming queries and reading versioned outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from millguard.sources.tables import path_exists

DEFAULT_TRIGGER = {"processingTime": "5 seconds"}
DRAIN = {"availableNow": True}


def start(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Start a checkpointed query. ``trigger`` is passed to ``DataStreamWriter.trigger``
    (default: every 5 seconds of processing time)."""
    w = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or DEFAULT_TRIGGER))
    if name:
        w = w.queryName(name)
    return w.start()


def drain(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def batch_versions(spark: SparkSession, path: str) -> DataFrame | None:
    """A folder of ``batch_id=N`` partitions, or None if nothing was written yet."""
    if not path_exists(spark, path):
        return None
    return spark.read.parquet(path)


def previous_version(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """The version written by the batch before ``batch_id``.

    Every micro-batch of the jobs that keep versions writes one, so the
    previous batch's folder is read directly, without listing the growing
    folder of versions; only if it is absent (for example after the folder was
    pruned) does this fall back to the newest older version."""
    direct = f"{path}/batch_id={batch_id - 1}"
    if batch_id > 0 and path_exists(spark, direct):
        return spark.read.parquet(direct)
    return latest_version(spark, path, before=batch_id)


def latest_version(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """Rows of the newest ``batch_id`` partition (below ``before`` if given)."""
    versions = batch_versions(spark, path)
    if versions is None:
        return None
    if before is not None:
        versions = versions.where(F.col("batch_id") < before)
    newest = versions.agg(F.max("batch_id")).first()[0]
    if newest is None:
        return None
    return versions.where(F.col("batch_id") == newest).drop("batch_id")
