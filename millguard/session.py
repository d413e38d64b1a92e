"""Session setup and the shared work folder.

Jobs that write intermediate tables, streaming checkpoints or sinks put them
under the cluster's shared checkpoint folder (``spark.checkpoint.dir``), never
on a machine-local path, so that they survive the loss of an executor.
"""

from __future__ import annotations

import io
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# Settings the jobs are tuned for. Shuffle partitions and file split size are
# deployment choices; these defaults suit a laptop and are meant to be
# overridden on a cluster (for example 4000 partitions of ~128 MB each).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Scoring takes tens of microseconds a row: keep small shuffles spread over the cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "millguard", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above plus ``conf``, and
    make the package importable by its Python workers."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Send this package's source to the executors with ``addPyFile``.

    The scoring and explanation kernels run in Python workers, which must be
    able to import ``millguard``. When it is installed on every node this is
    unnecessary; otherwise the package is zipped in memory once per
    SparkContext, written to the shared checkpoint folder and distributed by
    Spark (a driver-local folder is used only when no shared folder is set)."""
    sc = spark.sparkContext
    if any(os.path.basename(p) == "millguard.zip" for p in getattr(sc, "_python_includes", None) or []):
        return
    package = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package)))
    try:
        target = f"{work_dir(spark, 'pyfiles')}/millguard.zip"
        jvm = sc._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(target)
        stream = hpath.getFileSystem(sc._jsc.hadoopConfiguration()).create(hpath, True)
        try:
            stream.write(bytearray(buffer.getvalue()))
        finally:
            stream.close()
    except RuntimeError:
        target = os.path.join(tempfile.mkdtemp(prefix="millguard-"), "millguard.zip")
        with open(target, "wb") as f:
            f.write(buffer.getvalue())
    sc.addPyFile(target)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set with
    ``SparkContext.setCheckpointDir``). Raises if neither is set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach; "
            "jobs keep their checkpoints and intermediate tables there"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/millguard/{name}-{uuid.uuid4().hex[:12]}"
