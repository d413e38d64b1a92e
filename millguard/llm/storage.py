"""Reading the corpus tables and keeping intermediate results."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from millguard.session import work_dir


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return it read back: the lineage
    ends there, so a lost executor costs no recomputation of earlier steps."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keep_bucketed(df: DataFrame, name: str, column: str) -> DataFrame:
    """Like ``keep``, but stored in buckets by ``column``: later joins on it move only their other side."""
    spark, table = df.sparkSession, f"{name}_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(buckets, column).sortBy(column).option("path", work_dir(spark, name)).saveAsTable(table)
    return spark.table(table)
