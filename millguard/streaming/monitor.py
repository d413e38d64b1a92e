"""Keeping the dashboard status current from the prediction log as a stream.

Sorting an unaggregated stream is not supported, and the snapshot only needs
the newest 100 rows, so each micro-batch takes its own newest 100 (a
distributed top-k), merges them with the 100 carried from the previous batch,
and saves the result under its batch id together with the snapshot. A retried
batch recomputes from the previous batch's saved rows, so nothing is counted
twice; rows arriving late with old times still count if they rank among the
newest 100.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from millguard.plans.dashboard import RECENT_LIMIT, recent, snapshot
from millguard.schemas import LOG
from millguard.session import work_dir
from millguard.sources.tables import stream_table
from millguard.streaming.runner import DRAIN, drain, latest_version, previous_version, start


def start_monitor(log_stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                  n: int = RECENT_LIMIT, model=None) -> StreamingQuery:
    """Refresh the snapshot every trigger (default 5 s of processing time) into
    ``out/snapshots/batch_id=N``; the carried rows live in ``out/recent``.
    Given a tree model, the newest row's feature impacts are refreshed too,
    into ``out/impacts/batch_id=N`` (eight rows)."""

    def refresh(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        newest = recent(batch, n)
        carried = previous_version(spark, f"{out}/recent", batch_id)
        merged = newest if carried is None else newest.unionByName(carried)
        recent(merged, n).write.mode("overwrite").parquet(f"{out}/recent/batch_id={batch_id}")
        kept = spark.read.parquet(f"{out}/recent/batch_id={batch_id}")
        snapshot(kept).write.mode("overwrite").parquet(f"{out}/snapshots/batch_id={batch_id}")
        if model is not None:
            from millguard.plans.model import dashboard_tables

            impacts = dashboard_tables(kept, model)["impacts"]
            impacts.write.mode("overwrite").parquet(f"{out}/impacts/batch_id={batch_id}")

    return start(log_stream.writeStream.foreachBatch(refresh), checkpoint, trigger)


def current_snapshot(spark: SparkSession, out: str) -> DataFrame:
    """The newest snapshot written by :func:`start_monitor` (the empty-log
    snapshot when no batch has run)."""
    latest = latest_version(spark, f"{out}/snapshots")
    if latest is None:
        return snapshot(spark.createDataFrame([], LOG))
    return latest


def monitor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drains the log as a stream through the monitor; returns the last snapshot."""
    base = work_dir(spark, "monitor_stream")
    stream = stream_table(spark, data_dir, "predictions_log", LOG)
    drain(start_monitor(stream, f"{base}/out", f"{base}/checkpoint", DRAIN))
    return current_snapshot(spark, f"{base}/out")

