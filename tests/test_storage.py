"""Loading, snapshot, export and merge jobs: what is read back must equal the
input or its DuckDB statement."""

import glob
import os

import pytest
from helpers import check_against_sql

from tally.operators.merge import current_profiles, current_run_states
from tally.plans import runs, storage
from tally.sources.tables import read_table

CASES = [
    ("transactions_load", storage.TRANSACTIONS_LOAD_SQL),
    ("samples_parquet_snapshot", storage.SAMPLES_PARQUET_SNAPSHOT_SQL),
    ("runs_json_export", runs.RUN_HISTORY_MERGE_SQL),
    ("partition_overwrite", storage.PARTITION_OVERWRITE_SQL),
    ("scrape_ingest", storage.SCRAPE_INGEST_SQL),
    ("customer_profile_merge", storage.CUSTOMER_PROFILE_MERGE_SQL),
    ("run_history_merge", runs.RUN_HISTORY_MERGE_SQL),
]
IDS = [c[0] for c in CASES]


@pytest.mark.parametrize("name,sql", CASES, ids=IDS)
def test_matches_sql_small(spark, small, name, sql):
    check_against_sql(getattr(storage, name)(spark, small), small, sql, name)


@pytest.mark.parametrize("name,sql", CASES, ids=IDS)
def test_matches_sql_odd_rows(spark, odd, name, sql):
    check_against_sql(getattr(storage, name)(spark, odd), odd, sql, name)


def test_load_rejects_other_columns(spark, tmp_path):
    src = tmp_path / "data"
    bad = read_table(spark, os.environ["TEST_DATA_DIR"] + "/sf0.001", "shop_transactions")
    bad.withColumn("extra", bad.quantity).write.parquet(str(src / "shop_transactions.parquet"))
    with pytest.raises(ValueError):
        storage.load_transactions(spark, str(src), str(tmp_path / "out"))


def test_partition_rewrite_leaves_other_days(spark, medium, tmp_path):
    from pyspark.sql import functions as F

    from tally.operators.scrapes import with_day
    from tally.sources.files import overwrite_partitions, write_parquet
    out = str(tmp_path / "by_day")
    samples = with_day(read_table(spark, medium, "samples"))
    write_parquet(samples, out, partition_by=["day"])

    def files_of_other_days():
        found = {}
        for path in glob.glob(out + "/day=*/*.parquet"):
            if "day=2024-06-05" not in path:
                with open(path, "rb") as fh:
                    found[path] = fh.read()
        return found

    before = files_of_other_days()
    batch = samples.where((F.col("day") == F.lit("2024-06-05").cast("date")) & (F.col("metric") == "up"))
    assert batch.count() > 0
    overwrite_partitions(batch, out, ["day"])
    assert files_of_other_days() == before and len(before) > 0
    rewritten = spark.read.parquet(out + "/day=2024-06-05")
    assert rewritten.where(F.col("metric") != "up").count() == 0


def test_incremental_merges_equal_one(spark, odd, tmp_path):
    for table, fold, sql in (("customer_profiles", current_profiles, storage.CUSTOMER_PROFILE_MERGE_SQL),
                             ("runs", current_run_states, runs.RUN_HISTORY_MERGE_SQL)):
        current = None
        for i, part in enumerate(read_table(spark, odd, table).randomSplit([0.3, 0.3, 0.4], seed=11)):
            current = storage.merge_changes(part, fold, str(tmp_path / f"{table}-{i}"), current)
        check_against_sql(current, odd, sql, table)


def test_scrape_rerun_replaces_only_its_days(spark, small, tmp_path):
    from pyspark.sql import functions as F
    scrapes = read_table(spark, small, "scrapes")
    out = str(tmp_path / "scraped")
    storage.ingest_scrapes(spark, scrapes, out)
    first_day = scrapes.select(F.min(F.to_date("ts"))).first()[0]
    again = storage.ingest_scrapes(spark, scrapes.where(F.to_date("ts") == F.lit(first_day)), out)
    check_against_sql(again.drop("day"), small, storage.SCRAPE_INGEST_SQL, "rerun of one day")


def test_parser_edge_lines(spark):
    # Made-up scrape bodies: CRLF ends, comments, a cut-off line, special numbers.
    import datetime as dt
    from tally.operators.scrapes import parse_scrapes
    body = ('# HELP a x\r\na{k="v",z="w"} 1.5e3\r\nb +Inf\nc{} NaN\n\nd{k="v"} -2\n'
            'e{k="v" 3\nf{k="v"} 12')
    rows = [("j", "i", dt.datetime(2024, 1, 1), body), ("j", "i2", dt.datetime(2024, 1, 1), None)]
    df = spark.createDataFrame(rows, "job string, instance string, ts timestamp, body string")
    got = {(r["instance"], r["metric"]): (r["labels"], r["value"]) for r in parse_scrapes(df).collect()}
    assert got[("i", "up")] == ({}, 1.0) and got[("i2", "up")] == ({}, 0.0)
    assert got[("i", "a")] == ({"k": "v", "z": "w"}, 1500.0)
    assert got[("i", "b")][1] == float("inf") and got[("i", "c")][1] != got[("i", "c")][1]
    assert got[("i", "d")] == ({"k": "v"}, -2.0) and got[("i", "f")] == ({"k": "v"}, 12.0)
    assert ("i", "e") not in got
