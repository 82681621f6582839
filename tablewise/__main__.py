"""Run one job from the command line.

    python -m tablewise bid_model.bid_outcome_model /data/folder --show 20
    python -m tablewise bid_tables.roc_auc_by_country /data/folder --out /data/out/auc

The job is ``<module>.<function>`` inside ``tablewise.plans``; it receives the
session and the data folder.  The result is shown, or written as Parquet with
``--out``.  Session settings (master, memory, checkpoint folder) come from
``spark-submit`` / ``spark-defaults.conf`` as usual.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tablewise", description="Run a tablewise job.")
    parser.add_argument("job", help="<module>.<function> in tablewise.plans, e.g. bid_model.bid_outcome_model")
    parser.add_argument("data_dir", help="folder holding the job's <table>.parquet inputs")
    parser.add_argument("--out", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show (default 20)")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"tablewise.plans.{module_name}"), function_name)
    spark = SparkSession.builder.appName(f"tablewise {args.job}").getOrCreate()
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
