"""Locating and reading the Parquet tables of a data folder.

A data folder holds one table per name, either as ``<name>.parquet`` (a file
or a folder of part files) or as a plain ``<name>`` folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """The path of table ``name`` in ``data_dir``; raises if it is missing."""
    base = data_dir.rstrip("/")
    for candidate in (f"{base}/{name}.parquet", f"{base}/{name}"):
        if path_exists(spark, candidate):
            return candidate
    raise FileNotFoundError(f"table {name!r} not found in {data_dir}")


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """Batch read with a declared schema: columns bind by name, extra columns
    in the files are ignored, and the input must exist."""
    return spark.read.schema(schema).parquet(table_path(spark, data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a file stream with a declared schema.

    New part files dropped into a table folder are picked up as they arrive.
    A single-file table is addressed by a one-file glob, which the file source
    accepts where a plain file path is not."""
    path = table_path(spark, data_dir, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet"):
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)
