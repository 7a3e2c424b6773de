"""Rows that reports must survive: no revenues, awkward text, equal spenders, late samples."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tally.operators import commerce, metrics, scrapes
from tally.sources import files
from tally.sources.tables import SCHEMAS

TX = SCHEMAS["shop_transactions"]
WHEN = dt.datetime(2024, 5, 1)
UTC_DAY = WHEN.replace(tzinfo=dt.timezone.utc)


def sale(n, customer="c", price=1.0, quantity=1, product="p"):
    return (f"T{n}", product, "North", "Online", quantity, price, 0.0, WHEN, customer)


@pytest.mark.parametrize("rows", [[], [sale(1, price=None), sale(2, quantity=None)]])
def test_no_revenue_gives_no_anomalies(spark, rows):
    tx = spark.createDataFrame(rows, TX)
    assert commerce.transaction_anomalies(tx).count() == 0
    assert commerce.anomalies_by_customer_tier(tx).count() == 0


def test_equal_spenders_share_a_rank_in_any_order(spark):
    amounts = [0.1, 0.2, 0.3]
    rows = [sale(i, "a", v) for i, v in enumerate(amounts)] + [sale(i + 9, "b", v) for i, v in enumerate(amounts[::-1])]
    ranks = commerce.customer_segments(spark.createDataFrame(rows, TX).coalesce(1)).select("spending_rank").collect()
    assert [r[0] for r in ranks] == [1, 1]


@pytest.mark.parametrize("price", [float("nan"), 1e23])
def test_awkward_revenues_count_for_their_customer(spark, price):
    rows = [sale(1, "a", 10.0), sale(2, "a", price), sale(3, "b", 20.0), sale(4, "c", None)]
    tx = spark.createDataFrame(rows, TX)
    got = {r.customer_id: (str(r.total_spent), r.spending_rank) for r in commerce.customer_segments(tx).collect()}
    assert got == {"a": (str(10 + price), 1), "b": ("20.0", 2), "c": ("None", 3)}
    mix = commerce.customer_tier_channel_mix(tx).collect()
    assert [(r.customer_tier, r.customers) for r in mix] == [("VIP", 3)]


def test_products_are_not_shuffled_for_the_median(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tx = spark.createDataFrame([sale(i, product=f"p{i % 3}", price=float(i)) for i in range(30)], TX)
        report = commerce.product_performance(tx)
        assert {r.product: r.median_revenue for r in report.collect()} == {"p0": 12.0, "p1": 13.0, "p2": 14.0}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_csv_reads_back_as_written(spark, tmp_path):
    texts = ["", None, "a\rb", "\r", "\r\n", "\x00", "a\x00", "\x01r\x01\x011", " ", "a\nb", 'say "x"', "back\\slash", '\\"', "a,b", "plain", "\\"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n long, t string")
    files.write_reports({"report": df}, str(tmp_path))
    got = files.read_csv(spark, str(tmp_path / "report"), df.schema)
    assert [r.t for r in got.orderBy("n").collect()] == texts
    assert files.audit_reports(spark, str(tmp_path), {"report": df.schema}).first()["rows"] == len(texts)


def test_patterns_match_whole_values(spark):
    rows = [("work", "j", "i", WHEN, 1.0), ("work\n", "j", "i", WHEN, 2.0)]
    samples = spark.createDataFrame(rows, SCHEMAS["samples"])
    assert [r.value for r in metrics.select_series(samples, "work").collect()] == [1.0]
    both = metrics.combine_series(samples, "work", "work", grid=metrics.Grid(UTC_DAY, UTC_DAY))
    assert [r.value for r in both.collect()] == [2.0]


def test_scrape_lines_out_of_form_are_dropped(spark):
    body = "a 1\r\nb 2\r\r\nc Inf\nd +Inf\n"
    parsed = scrapes.parse_scrapes(spark.createDataFrame([("j", "i", WHEN, body)], SCHEMAS["scrapes"]))
    assert {r.metric for r in parsed.collect()} == {"up", "a", "d"}


def test_transactions_are_scanned_once_for_profiles(spark, tmp_path):
    path = str(tmp_path / "tx")
    spark.createDataFrame([sale(1, None), sale(2, "a")], TX).write.parquet(path)
    profiles = spark.createDataFrame([("a", "A", None, "s", "North", WHEN)], SCHEMAS["customer_profiles"])
    joined = commerce.with_customer_profile(spark.read.parquet(path), profiles)
    assert {(r.customer_id, r.full_name) for r in joined.collect()} == {(None, None), ("a", "A")}
    assert joined._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1




def test_profile_join_spreads_sales_without_customer_and_sorts_none(spark):
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in changed}
    try:
        for key, value in changed.items():
            spark.conf.set(key, value)
        tx = spark.createDataFrame([sale(i, None if i % 2 else "a") for i in range(200)], TX)
        profiles = spark.createDataFrame([("a", "A", None, "s", "North", WHEN), (None, "B", None, "s", "North", WHEN)],
                                         SCHEMAS["customer_profiles"])
        joined = commerce.with_customer_profile(tx, profiles)
        got = joined.withColumn("task", F.spark_partition_id()).collect()
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert len(got) == 200 and {(r.customer_id, r.full_name) for r in got} == {(None, None), ("a", "A")}
    assert len({r.task for r in got if r.customer_id is None}) > 1
    assert "SortMergeJoin" not in plan
