"""Run one job and write its result.

    python -m tally commerce.product_performance /data/tables /data/out/product_performance
    python -m tally monitoring.worker_utilization /data/tables /data/out/util --format csv --mode overwrite

The job is ``<module>.<function>`` under ``tally.plans``. Under spark-submit
the session comes from the submit configuration; ``--master`` is for local runs.
"""

from __future__ import annotations

import argparse
import importlib

from tally.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tally", description="Run one tally job.")
    parser.add_argument("job", help="<module>.<function> under tally.plans, e.g. sales.category_summary")
    parser.add_argument("data", help="folder holding the input tables")
    parser.add_argument("out", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite", "append"])
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"tally.plans.{module_name}"), function_name)
    spark = build_session(master=args.master, app=f"tally {args.job}")
    writer = job(spark, args.data).write.mode(args.mode).format(args.format)
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.save(args.out)


if __name__ == "__main__":
    main()
