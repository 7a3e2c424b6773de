"""Streams equal their batch forms, across several batches and a restart."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from helpers import assert_same_rows, rows_of
from tally.plans import storage
from tally.sources.tables import read_table, table_path
from tally.streaming.ingest_stream import ingest_scrape_stream, read_ingested


def split_into_files(root, name, folder, pieces, closing=None):
    """Copy a table into ``pieces`` files in row order, optionally followed by
    one made-up closing row that only moves the watermark past the data."""
    os.makedirs(folder, exist_ok=True)
    table = pq.read_table(table_path(root, name))
    n = table.num_rows
    paths = []
    for i in range(pieces):
        lo, hi = i * n // pieces, (i + 1) * n // pieces
        paths.append(os.path.join(folder, f"part-{i:05d}.parquet"))
        pq.write_table(table.slice(lo, hi - lo), paths[-1])
    if closing is not None:
        last = max(v for v in table.column("ts").to_pylist() if v is not None)
        row = pa.table({"metric": [closing], "job": ["~closing"], "instance": ["~closing"],
                        "ts": pa.array([last + dt.timedelta(days=1)], pa.timestamp("us")), "value": [1.0]})
        paths.append(os.path.join(folder, f"part-{pieces:05d}.parquet"))
        pq.write_table(row.cast(table.schema), paths[-1])
    for i, path in enumerate(paths):
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return folder


@pytest.fixture(scope="module")
def staged(medium, tmp_path_factory):
    base = tmp_path_factory.mktemp("streams")
    return {metric: split_into_files(medium, "samples", str(base / metric), 3, closing=metric)
            for metric in ("metrics_worker_executors_Value", "metrics_executor_added_total",
                           "spark_executor_count")}


def test_scrape_stream_restart_has_no_duplicates(spark, small, tmp_path):
    source = str(tmp_path / "in")
    split_into_files(small, "scrapes", source, 3)
    files = sorted(os.listdir(source))
    held = str(tmp_path / "held")
    os.makedirs(held)
    os.rename(os.path.join(source, files[-1]), os.path.join(held, files[-1]))
    table, ckpt = str(tmp_path / "samples"), str(tmp_path / "ckpt")
    ingest_scrape_stream(spark, source, table, ckpt, max_files_per_trigger=1)
    ingest_scrape_stream(spark, source, table, ckpt, max_files_per_trigger=1)
    os.rename(os.path.join(held, files[-1]), os.path.join(source, files[-1]))
    os.utime(os.path.join(source, files[-1]), (1_800_000_000, 1_800_000_000))
    ingest_scrape_stream(spark, source, table, ckpt, max_files_per_trigger=1)
    want = storage.scrape_ingest(spark, small)
    assert_same_rows(rows_of(read_ingested(spark, table)), rows_of(want), "streamed scrapes")
