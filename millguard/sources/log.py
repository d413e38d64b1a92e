"""The prediction log: reading, idempotent appends and compaction.

On disk the log is Parquet partitioned by ``event_date`` (UTC date of the
prediction) and ``write_id`` (one id per written batch). Writing a batch
replaces exactly the partitions of its own write id, so a retried batch
overwrites its earlier attempt instead of adding a second copy.

Compaction adds partitions and then one small file to ``_compactions``, which
lists the partitions that they replace. Readers go by that list and open only the
folders that still count, so the switch is the appearance of a single file.
Replaced partitions stay on disk until someone deletes them.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millguard.functions.time import utc_date
from millguard.schemas import LOG, LOG_COLUMNS
from millguard.sources.tables import path_exists, read_table

COMPACTED = "compacted-"
REPLACED = "event_date date, write_id string, compaction string"
STORED = T.StructType([*LOG.fields, T.StructField("event_date", T.DateType()), T.StructField("write_id", T.StringType())])
#: The folder of rows without a time.
NO_DATE = "__HIVE_DEFAULT_PARTITION__"
PARTITION = re.compile(r"event_date=([^/]+)/write_id=([^/\n]+)")


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log table ``predictions_log`` with its declared twelve columns."""
    return read_table(spark, data_dir, "predictions_log", LOG).select(*LOG_COLUMNS)


def _replaced(spark: SparkSession, path: str) -> tuple[set[tuple[str, str]], set[str]]:
    """The partitions (event_date, write_id) that compactions of the log folder ``path``
    have replaced, and the finished compactions. Metadata: one row per partition."""
    compactions = f"{path}/_compactions"
    if not path_exists(spark, compactions):
        return set(), set()
    rows = spark.read.schema(REPLACED).parquet(compactions).collect()
    return {(str(r.event_date or NO_DATE), r.write_id) for r in rows}, {r.compaction for r in rows}


def live_partitions(spark: SparkSession, path: str, days: list[dt.date] | None = None) -> list[str]:
    """The partition folders of the log folder ``path`` that hold its current rows (of the UTC ``days``, if given)."""
    # Before the log's folders are listed: those of every compaction found here exist by then.
    replaced, finished = _replaced(spark, path)
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{path}/event_date=*/write_id=*")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    names = PARTITION.findall("\n".join(folder.getPath().toString() for folder in found or []))
    if days is not None:
        wanted = set(map(str, days))
        names = [name for name in names if name[0] in wanted]
    return [
        f"{path}/event_date={date}/write_id={write_id}" for date, write_id in names
        if (date, unquote(write_id)) not in replaced and (not write_id.startswith(COMPACTED) or write_id in finished)
    ]


def read_log_folder(spark: SparkSession, path: str, days: list[dt.date] | None = None) -> DataFrame:
    """A log folder written by :func:`append_log` and :func:`compact_log`: the
    twelve typed columns, event_date and write_id. Replaced files aren't read, and with
    ``days`` only the partitions of these UTC dates."""
    live = live_partitions(spark, path, days)
    if not live:
        return spark.createDataFrame([], STORED)
    return spark.read.schema(STORED).option("basePath", path).parquet(*live)


def newest_first() -> list:
    """The log's total order, newest first: time descending, ties broken by the
    other eleven columns in table order, each descending with NULLs last."""
    return [F.col(c).desc_nulls_last() for c in LOG_COLUMNS]


def oldest_first() -> list:
    """Exactly the reverse of :func:`newest_first`."""
    return [F.col(c).asc_nulls_first() for c in LOG_COLUMNS]


def log_row_struct():
    """The twelve columns as a struct; ``max`` of it is the newest row under
    :func:`newest_first` because struct ordering puts NULL fields first."""
    return F.struct(*[F.col(c) for c in LOG_COLUMNS])


def to_log_rows(df: DataFrame, extra: list[str] = ()) -> DataFrame:
    """Keep the twelve log fields, typed, adding NULLs for absent ones, plus ``extra``."""
    cols = []
    for field in LOG.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols, *extra)


def append_log(df: DataFrame, path: str, write_id, retried: bool = False) -> bool:
    """Append a batch to the date-partitioned log under ``write_id`` (text, or a
    Column giving each row's write id).

    Uses dynamic partition overwrite on (event_date, write_id): a rerun with the
    same id replaces its own files and leaves every other batch alone. An empty
    batch writes nothing. Returns whether anything was written.

    Once a compaction has taken up a batch, its id can't be used again: that raises
    an error. With ``retried``, for streams that may run a finished batch once
    more, nothing is written instead, since the log already holds those rows."""
    ids = write_id if isinstance(write_id, Column) else F.lit(write_id)
    rows = to_log_rows(df.withColumn("write_id", ids.cast("string")), ["write_id"]).persist()
    try:
        if rows.isEmpty():
            return False
        taken = {name for _, name in _replaced(df.sparkSession, path)[0]}
        if taken:
            reused = [r.write_id for r in rows.select("write_id").distinct().where(F.col("write_id").isin(taken)).limit(3).collect()]
            if reused and retried:
                return False
            if reused:
                raise ValueError(f"write ids {reused} belong to batches that a compaction has taken up")
        (
            rows.withColumn("event_date", utc_date(F.col("timestamp_utc")))
            .select(*LOG_COLUMNS, "event_date", "write_id")
            .hint("rebalance", "event_date", "write_id")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("event_date", "write_id")
            .parquet(path)
        )
        return True
    finally:
        rows.unpersist()


def compact_log(log: DataFrame, path: str) -> None:
    """Add ``log`` to the log folder ``path`` without exact duplicate rows.

    Rows equal in all twelve columns (NULLs equal) are one row. If ``log`` comes from
    :func:`read_log_folder` on the same folder, its rows replace the partitions that
    they were read from."""
    rewrite_log(log.select(*LOG_COLUMNS).distinct(), path, log)


def rewrite_log(rows: DataFrame, path: str, read: DataFrame) -> None:
    """Put ``rows`` in the place of the partitions of the log folder ``path`` that ``read`` comes from.

    Readers see all of the old rows or all of the new ones, and batches appended meanwhile
    stay. A run that fails leaves the log as it was and can be repeated. The rebalance hint lets adaptive
    execution split a hot date over several tasks and merge small dates, so
    each date gets a few right-sized files instead of one per shuffle task."""
    compaction = COMPACTED + uuid.uuid4().hex
    (
        rows.select(*LOG_COLUMNS)
        .withColumn("event_date", utc_date(F.col("timestamp_utc")))
        .withColumn("write_id", F.lit(compaction))
        .hint("rebalance", "event_date")
        .write.mode("append")
        .partitionBy("event_date", "write_id")
        .parquet(path)
    )
    # What was read, from the names of its files: no second look at the rows.
    replaced = set(PARTITION.findall(unquote("\n".join(read.inputFiles())))) if "write_id" in read.columns else set()
    mark = [(None if date == NO_DATE else dt.date.fromisoformat(date), unquote(write_id), compaction) for date, write_id in sorted(replaced)]
    mark = mark or [(None, None, compaction)]
    rows.sparkSession.createDataFrame(mark, REPLACED).coalesce(1).write.mode("append").parquet(f"{path}/_compactions")
