"""Exact positions in a total order, without one task that sees all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millguard.session import work_dir

#: monotonically_increasing_id() counts the rows of a partition in its lower 33 bits.
ROW_BITS = 33


def numbered(df: DataFrame, order: list[Column], out: str) -> DataFrame:
    """``df`` with ``out`` = 1, 2, ... in ``order``, which must leave no ties between different rows.

    Spark's distributed sort deals the rows out in ranges and sorts each; a row's number is
    its place in its range plus the rows of the ranges before. The sorted rows are written
    once, so that a lost executor can't deal them out anew in between."""
    spark, path = df.sparkSession, work_dir(df.sparkSession, "sorted")
    df.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()).write.parquet(path)
    placed = spark.read.parquet(path)
    part = F.shiftright("_place", ROW_BITS)
    before, offsets = 0, []
    for row in placed.groupBy(part.alias("part")).count().orderBy("part").collect():  # one row for each range
        offsets.append((row["part"], before + 1))
        before += row["count"]
    starts = spark.createDataFrame(offsets, "_part long, _start long")
    number = F.col("_start") + F.col("_place").bitwiseAND((1 << ROW_BITS) - 1)
    return placed.join(F.broadcast(starts), part == F.col("_part")).withColumn(out, number).drop("_place", "_part", "_start")
