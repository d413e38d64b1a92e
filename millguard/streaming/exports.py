"""Scoring CSV exports as they are delivered.

The stream watches a folder for new files; each micro-batch reads its files by their
header names, scores every row and delivers it to the prediction log and the scored topic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millguard.functions.encode import encode_json
from millguard.functions.numeric import r2, round_to
from millguard.functions.rules import failure_flag
from millguard.operators.features import normalize_readings
from millguard.operators.trees import TreeEnsemble, score
from millguard.plans.model import LOGGED_FEATURES, logged_frame
from millguard.schemas import LOG_COLUMNS
from millguard.sources import log as logio
from millguard.sources.readings import read_export_csv
from millguard.sources.topic import publish
from millguard.streaming.runner import start
from millguard.streaming.telemetry import written_by

FILES = "path string, modificationTime timestamp, length long, content binary"


def export_files(spark: SparkSession, folder: str, max_files: int = 100) -> DataFrame:
    """The paths of the CSV files in ``folder``, as a stream; their content isn't read here."""
    stream = spark.readStream.format("binaryFile").schema(FILES).option("maxFilesPerTrigger", max_files)
    return stream.option("pathGlobFilter", "*.csv").load(folder).select("path")


def scored_export(readings: DataFrame, model: TreeEnsemble, at: dt.datetime) -> DataFrame:
    """Every reading as a full log row stamped ``at``: values at two decimals, and the probability
    that follows from them. Repeated readings each give a row."""
    rows = normalize_readings(readings).withColumns({"timestamp_utc": F.lit(at), "torque_nm": r2(F.col("torque_nm"))})
    kept = [c for c in LOG_COLUMNS if not c.startswith("ml_")]
    scored = score(logged_frame(rows, kept), model, kept, LOGGED_FEATURES)
    return scored.select(
        *kept, round_to(F.col("probability"), 4).alias("ml_failure_probability"),
        failure_flag(F.col("probability")).alias("ml_prediction_lead"),
    )


def start_export_scoring(files: DataFrame, model: TreeEnsemble, log_path: str, topic_path: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Score the export files named by the stream ``files`` into the log and the topic.

    Both are named by query and micro-batch, so a batch that runs again after a failure or a
    restart replaces its own rows. The topic repeats the rows as they were logged."""
    def deliver(batch: DataFrame, batch_id: int) -> None:
        spark, name = batch.sparkSession, written_by(batch, batch_id)
        paths = [r.path for r in batch.collect()]  # at most max_files
        if not paths:
            return
        rows = scored_export(read_export_csv(spark, *paths), model, dt.datetime.now(dt.timezone.utc))
        if logio.append_log(rows, log_path, f"export-{name}", retried=True):
            logged = logio.read_log_folder(spark, log_path).where(F.col("write_id") == f"export-{name}")
            messages = logged.select(encode_json(*[F.col(c) for c in LOG_COLUMNS]).alias("value"))
            publish(messages, f"{topic_path}/batch_id={name}", mode="overwrite")

    return start(files.writeStream.foreachBatch(deliver), checkpoint, trigger)
