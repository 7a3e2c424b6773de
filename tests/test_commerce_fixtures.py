"""Hand-worked transaction reports on six made-up rows: exact price threshold,
full discount, NULL id and price, ties in revenue, gaps between days."""

import datetime as dt
import math
import statistics

import pytest

from tally.operators import commerce as c
from tally.sources.tables import SCHEMAS


def _tx(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["shop_transactions"])


@pytest.fixture
def tx(spark):
    d = dt.datetime
    return _tx(spark, [
        ("t1", "Laptop", "North", "Online", 2, 500.0, 0.0, d(2024, 1, 1), "c1"),
        ("t2", "Phone", "North", "Online", 1, 1000.0, 0.0, d(2024, 1, 3), "c2"),
        ("t3", "Tablet", "North", "Store", 4, 250.0, 0.5, d(2024, 2, 1), "c1"),
        ("t4", "Watch", "South", "Mobile", 1, 100.0, 1.0, d(2024, 1, 1), "c3"),
        ("t5", "Watch", "South", "Store", 3, 100.0, 0.0, d(2024, 1, 2), "c3"),
        (None, "Watch", "South", "Store", 1, None, 0.0, d(2024, 1, 5), "c4"),
    ])


def test_product_ranks_ties_and_median(tx):
    got = {r["product"]: r for r in c.product_performance(tx).collect()}
    assert {p: r["revenue_rank"] for p, r in got.items()} == {"Laptop": 1, "Phone": 1, "Tablet": 3, "Watch": 4}
    watch = got["Watch"]
    assert watch["total_transactions"] == 2 and watch["median_revenue"] == 0.0
    assert watch["revenue_volatility"] == pytest.approx(212.132, abs=1e-3)
    assert got["Laptop"]["revenue_volatility"] is None
    assert got["Watch"]["performance_tier"] == "Good Performer" and got["Tablet"]["performance_tier"] == "Good Performer"


def test_growth_by_day_and_month(tx):
    day = sorted((r["region"], r["year_month"], r["growth_rate"]) for r in c.regional_growth(tx, "day").collect())
    assert [g for reg, _, g in day if reg == "North"] == [0.0, 0.0, -50.0]
    assert [g for reg, _, g in day if reg == "South"] == [0.0, 0.0, None]
    month = sorted((r["region"], r["year_month"], r["growth_rate"]) for r in c.regional_growth(tx, "month").collect())
    assert [g for reg, _, g in month if reg == "North"] == [0.0, -75.0]
    assert [g for reg, _, g in month if reg == "South"] == [0.0]


def test_customer_segments_at_a_date(tx):
    got = {r["customer_id"]: (r["total_spent"], r["spending_rank"], r["days_since_last_purchase"])
           for r in c.customer_segments(tx, as_of="2024-02-02").collect()}
    assert got == {"c1": (1500.0, 1, 1), "c2": (1000.0, 2, 30), "c3": (300.0, 3, 31), "c4": (None, 4, 28)}


def test_channel_shares(tx):
    got = {(r["channel"], r["product"]): r["revenue_contribution_pct"] for r in c.channel_effectiveness(tx).collect()}
    assert got == {("Online", "Laptop"): 50.0, ("Online", "Phone"): 50.0, ("Store", "Tablet"): 62.5,
                   ("Store", "Watch"): 37.5, ("Mobile", "Watch"): None}


def test_strict_anomaly_tests_give_no_rows(tx):
    assert c.transaction_anomalies(tx).count() == 0


def test_one_clear_anomaly(spark):
    d = dt.datetime(2024, 3, 1)
    rows = [(f"n{i}", "Phone", "East", "Store", 1, 100.0, 0.0, d, f"c{i}") for i in range(20)]
    rows.append(("big", "Phone", "East", "Store", 1, 2200.0, 0.0, d, "cx"))
    got = c.transaction_anomalies(_tx(spark, rows)).collect()
    assert len(got) == 1 and got[0]["transaction_id"] == "big"
    assert got[0]["is_high_value"] and got[0]["is_outlier"]
    assert got[0]["anomaly_score"] == pytest.approx(4.3644, abs=1e-4)


def test_single_revenue_gives_no_anomalies(spark):
    rows = [("only", "Phone", "East", "Store", 1, 100.0, 0.0, dt.datetime(2024, 3, 1), "c1")]
    assert c.transaction_anomalies(_tx(spark, rows)).count() == 0


@pytest.mark.parametrize("p,sigmas", [(0.95, 2.0), (0.95, 0.5), (0.5, 3.0), (0.0, 1.0), (1.0, 1.0)])
def test_anomalies_equal_a_plain_loop(spark, p, sigmas):
    """Either limit may be the lower one; revenues repeat and some are missing."""
    prices = [float(i * i % 97) for i in range(300)] + [None] * 9
    rows = [(str(i), "Phone", "East", "Store", 1, price, 0.0, dt.datetime(2024, 3, 1), f"c{i % 7}") for i, price in enumerate(prices)]
    known = sorted(x for x in prices if x is not None)
    quantile = known[max(math.ceil(p * len(known)), 1) - 1]
    limit = statistics.mean(known) + sigmas * statistics.stdev(known)
    want = {(str(i), x > quantile, x > limit) for i, x in enumerate(prices) if x is not None and (x > quantile or x > limit)}
    got = c.transaction_anomalies(_tx(spark, rows), p, sigmas).collect()
    assert len(got) == len(want) and {(r.transaction_id, r.is_high_value, r.is_outlier) for r in got} == want
