"""Publishing JSON messages to a topic.

Messages are rows with a binary ``value`` (UTF-8 JSON) and optionally a
``key``. A topic is either a Kafka topic (``fmt="kafka"``; the Kafka connector
must be on the classpath, and a broker sink may deliver a message more than
once) or a folder: Parquet rows, or newline-delimited JSON text (``fmt="text"``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FORMATS = ("parquet", "text", "kafka")


def _shape(messages: DataFrame, fmt: str) -> DataFrame:
    if fmt == "text":
        return messages.select(F.col("value").cast("string").alias("value"))
    cols = [c for c in ("key", "value") if c in messages.columns]
    if fmt == "kafka":
        return messages.select(*[F.col(c).cast("binary").alias(c) for c in cols])
    return messages


def publish(messages: DataFrame, target: str, fmt: str = "parquet", options: dict | None = None,
            mode: str = "append") -> None:
    """Write a batch of messages. For folders, ``target`` is the path; for Kafka
    it is the topic name and ``options`` carry ``kafka.bootstrap.servers``."""
    if fmt not in FORMATS:
        raise ValueError(f"unknown topic format {fmt!r}; use one of {FORMATS}")
    shaped = _shape(messages, fmt)
    if fmt == "kafka":
        shaped.write.format("kafka").options(**(options or {})).option("topic", target).save()
    elif fmt == "text":
        shaped.write.mode(mode).text(target)
    else:
        shaped.write.mode(mode).parquet(target)


def read_topic(spark, target: str, fmt: str = "parquet") -> DataFrame:
    """Read back a folder topic written by :func:`publish`."""
    if fmt == "text":
        return spark.read.text(target).select(F.encode(F.col("value"), "UTF-8").alias("value"))
    return spark.read.parquet(target)
