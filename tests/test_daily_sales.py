"""The refreshed daily table equals one aggregation of all transactions, however they arrive."""

import glob
import os

import pyarrow.parquet as pq
import pytest
from tally.sources.tables import table_path
from tally.streaming import daily_sales


def arrive(table, folder, part, parts):
    """Every ``parts``-th row in a file of its own, so each file has sales of nearly all days."""
    path = os.path.join(folder, f"part-{part}.parquet")
    pq.write_table(table.take(list(range(part, table.num_rows, parts))), path)
    os.utime(path, (1_700_000_000 + part, 1_700_000_000 + part))


def test_only_touched_days_are_written(spark, small, tmp_path):
    source, table = str(tmp_path / "in"), str(tmp_path / "table")
    os.makedirs(source)
    tx = pq.read_table(table_path(small, "shop_transactions"))
    pq.write_table(tx, f"{source}/all.parquet")
    daily_sales.refresh_daily_sales(spark, source, table)
    before = {path: os.path.getmtime(path) for path in glob.glob(f"{table}/days/day=*/*.parquet")}
    pq.write_table(tx.filter([d is not None and d.month == 3 and d.day == 7 for d in tx["transaction_date"].to_pylist()]), f"{source}/late.parquet")
    daily_sales.refresh_daily_sales(spark, source, table)
    after = {path: os.path.getmtime(path) for path in glob.glob(f"{table}/days/day=*/*.parquet")}
    assert {path.split("day=")[1][:10] for path in before.items() ^ after.items() for path in [path[0]]} == {"2024-03-07"}
