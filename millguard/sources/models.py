"""Versions of the failure model and which of them is current.

Under a model folder, ``versions/<name>`` holds a model's node table and ``promoted`` one
empty file per promotion, named by its number and the version. The last one counts.
A version is complete before it is promoted and never changes, and a promotion is the
appearance of a single file, so readers never see half a model. One promotion at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from millguard.operators.trees import TreeEnsemble
from millguard.sources.tables import path_exists


def save_version(nodes: DataFrame, folder: str) -> str:
    """Store a model's node table; returns the new version's name. It isn't current yet."""
    version = uuid.uuid4().hex
    nodes.write.parquet(f"{folder}/versions/{version}")
    return version


def _promotions(spark: SparkSession, folder: str) -> list[str]:
    """The names of all promotions so far, in order."""
    if not path_exists(spark, f"{folder}/promoted"):
        return []
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/promoted")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    return sorted(f.getPath().getName() for f in files)


def promote(spark: SparkSession, folder: str, version: str) -> None:
    """Make ``version`` the current model."""
    if not path_exists(spark, f"{folder}/versions/{version}/_SUCCESS"):
        raise FileNotFoundError(f"{folder} has no finished version {version}")
    number = len(_promotions(spark, folder)) + 1
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/promoted/{number:09d}-{version}")
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path, False).close()


def current_version(spark: SparkSession, folder: str) -> str | None:
    """The name of the current model's version, or None before the first promotion."""
    names = _promotions(spark, folder)
    return names[-1].split("-", 1)[1] if names else None


def load_current(spark: SparkSession, folder: str) -> TreeEnsemble:
    """The current model."""
    version = current_version(spark, folder)
    if version is None:
        raise FileNotFoundError(f"{folder} has no current model")
    return TreeEnsemble.from_table(spark.read.parquet(f"{folder}/versions/{version}"))
