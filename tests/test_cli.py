"""The command-line runner writes a job's result."""

import glob
import os

from tally.__main__ import main


def test_runs_a_job_into_a_folder(spark, small, tmp_path):
    out = str(tmp_path / "regions")
    main(["sales.region_summary", small, out, "--format", "csv"])
    parts = glob.glob(os.path.join(out, "part-*"))
    assert parts
    rows = spark.read.option("header", True).csv(out).count()
    assert rows == spark.read.parquet(os.path.join(small, "sales_feed.parquet")).select("region").distinct().count()
