"""Making the prediction log agree with the scored topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millguard.functions.time import utc_date
from millguard.plans.audit import READING
from millguard.session import work_dir
from millguard.sources.log import read_log_folder, rewrite_log, to_log_rows


def repaired(log: DataFrame, topic: DataFrame) -> DataFrame:
    """The rows of ``log`` with those of ``topic`` in their place: each reading (machine_id, timestamp_utc) that the
    topic holds appears as often, and with the same fields, as there.

    All other log rows stay as they are, repeats and rows without a machine included."""
    sent = to_log_rows(topic.dropna(subset=READING))
    return to_log_rows(log).join(sent.select(*READING).distinct(), READING, "left_anti").select(*sent.columns).unionByName(sent)


def repair_log(topic: DataFrame, path: str) -> None:
    """Repair the log folder ``path`` from the scored messages ``topic`` (each message once).

    The scorer writes to both, and either write can fail or be repeated. Only the days that
    the topic covers are read and rewritten. If the run fails, the log stays as it was; a second
    repair changes nothing."""
    spark = topic.sparkSession
    stored = work_dir(spark, "sent")
    to_log_rows(topic).write.parquet(stored)  # parsed once, read for its days, its readings and its rows
    sent = spark.read.parquet(stored)
    days = [r[0] for r in sent.select(utc_date(F.col("timestamp_utc"))).dropna().distinct().collect()]
    if days:
        log = read_log_folder(spark, path, days)
        rewrite_log(repaired(log, sent), path, log)
