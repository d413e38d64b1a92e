"""Run one job from the command line and write its result as Parquet.

    python -m millguard plans.dashboard:recent_predictions /data/plant /data/out/recent
    python -m millguard streaming.telemetry:score_stream /data/plant /data/out/scored --master local[8]

The job is named as ``<module under millguard>:<function>``; every job takes
(spark, data_dir) and returns a DataFrame.
"""

from __future__ import annotations

import argparse
import importlib


def resolve(name: str):
    module, _, function = name.partition(":")
    if not function:
        raise SystemExit(f"job {name!r} must look like plans.dashboard:recent_predictions")
    return getattr(importlib.import_module(f"millguard.{module}"), function)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m millguard", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="<module>:<function>, e.g. plans.dashboard:recent_predictions")
    parser.add_argument("data_dir", help="folder holding the input tables")
    parser.add_argument("out_dir", help="where to write the result as Parquet (replaced)")
    parser.add_argument("--master", default=None, help="Spark master; default: from spark-submit")
    parser.add_argument("--checkpoint-dir", default=None, help="shared folder, if spark.checkpoint.dir is unset")
    args = parser.parse_args(argv)

    from millguard.session import build_session

    job = resolve(args.job)
    spark = build_session(args.master)
    if args.checkpoint_dir:
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    job(spark, args.data_dir).write.mode("overwrite").parquet(args.out_dir)
    rows = spark.read.parquet(args.out_dir).count()
    print(f"{args.job}: {rows} rows written to {args.out_dir}")


if __name__ == "__main__":
    main()
