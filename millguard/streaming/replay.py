"""Replaying the readings export as a telemetry stream.

Each reading becomes one ten-field message stamped with its emission time,
with small repeatable noise on both temperatures and tool wear dropped on
about one message in a hundred, as a sensor feed would deliver it. Messages
are written to the topic folder under the query and micro-batch, so a retried batch
replaces itself and a replay with another checkpoint adds to the topic.

A udi is published once: readings that an earlier micro-batch has published are
left out. Ambiguous udis (two different rows) are left out too where both rows
arrive in one micro-batch; a correction arriving later cannot recall a message
already published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millguard.plans.augment import MESSAGE_FIELDS, SEED, telemetry_fields, with_message
from millguard.schemas import READINGS
from millguard.session import work_dir
from millguard.sources.readings import unique_readings
from millguard.sources.tables import stream_table
from millguard.streaming.runner import DRAIN, batch_versions, drain, start
from millguard.streaming.telemetry import written_by

AMPLITUDE = 0.05
MASK_RATE = 0.01


def start_replay(readings_stream: DataFrame, topic: str, checkpoint: str, trigger: dict | None = None,
                 seed: int = SEED) -> StreamingQuery:
    def publish(batch: DataFrame, batch_id: int) -> None:
        unique = unique_readings(batch)
        name, topic_so_far = written_by(batch, batch_id), batch_versions(batch.sparkSession, topic)
        if topic_so_far is not None:
            published = topic_so_far.where(F.col("batch_id") != name).select(F.col("machine_id").alias("udi"))
            unique = unique.join(published, "udi", "left_anti")
        fields = telemetry_fields(F.current_timestamp(), AMPLITUDE, MASK_RATE, seed)
        messages = with_message(unique.select(*fields))
        messages.write.mode("overwrite").parquet(f"{topic}/batch_id={name}")

    return start(readings_stream.writeStream.foreachBatch(publish), checkpoint, trigger)


def telemetry_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replays the readings as noisy telemetry messages; returns the published messages."""
    base = work_dir(spark, "telemetry_stream")
    drain(start_replay(stream_table(spark, data_dir, "readings", READINGS), f"{base}/topic", f"{base}/checkpoint", DRAIN))
    topic = batch_versions(spark, f"{base}/topic")
    columns = ["machine_id", *[c for c in MESSAGE_FIELDS if c != "machine_id"], "value"]
    if topic is None:
        return spark.createDataFrame([], "machine_id bigint").limit(0)
    return topic.select(*columns)
