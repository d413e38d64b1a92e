"""From the raw CSV export to a trained model and a filled prediction log."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from millguard.operators import training
from millguard.operators.trees import TreeEnsemble
from millguard.plans.model import batch_rows
from millguard.plans.training import evaluate, fit_and_export, split_complete
from millguard.sources import log as logio
from millguard.sources.readings import read_export_csv


def run_export(spark: SparkSession, csv_path: str, out_dir: str, trees: int = training.TREES,
               start: dt.datetime | None = None, run_id: str | None = None) -> DataFrame:
    """Train on the CSV export at ``csv_path`` (a file or a folder of files), then score every
    complete reading and log it.

    Under ``out_dir``: ``model`` and ``tree_nodes`` (the model, replacing an earlier one),
    ``evaluation`` (its held-out quality), ``log`` (the prediction log, to which each run adds)
    and ``runs/<run id>`` (the rows that this run returns). A run that failed can be repeated
    under its ``run_id`` without logging a row twice.

    Rows are stamped 3 s apart from ``start`` (default: now) in udi order. Columns: udi; split,
    the reading's side in the training ('train', 'test', or null without a label); and the
    fields of a batch-scored log row."""
    start, run_id = start or dt.datetime.now(dt.timezone.utc), run_id or uuid.uuid4().hex
    run_dir = f"{out_dir}/runs/{run_id}"
    # Each CSV file is parsed once, by one task; everything later reads the typed copy.
    read_export_csv(spark, csv_path).write.mode("overwrite").parquet(f"{run_dir}/readings")
    readings = spark.read.parquet(f"{run_dir}/readings")
    complete = split_complete(spark, readings)
    frame, model, nodes = fit_and_export(spark, complete, out_dir, trees)
    try:
        evaluate(spark, readings, frame, model).write.mode("overwrite").parquet(f"{out_dir}/evaluation")
    finally:
        frame.unpersist()
    scored = batch_rows(complete, TreeEnsemble.from_table(spark.read.parquet(nodes)), start, ["udi", "split"])
    scored.write.mode("overwrite").parquet(f"{run_dir}/scored")
    scored = spark.read.parquet(f"{run_dir}/scored")
    logio.append_log(scored, f"{out_dir}/log", f"export-{run_id}")
    return scored
