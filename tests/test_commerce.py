"""Transaction reports against their DuckDB statements, on a small table set
and on the copy with NULLs, repeated rows and repeated keys."""

import pytest
from helpers import check_against_sql, rows_of

from tally.plans import commerce as jobs

CASES = [
    ("enrich_transactions", jobs.ENRICH_TRANSACTIONS_SQL),
    ("product_performance", jobs.PRODUCT_PERFORMANCE_SQL),
    ("regional_growth", jobs.REGIONAL_GROWTH_SQL),
    ("regional_growth_monthly", jobs.REGIONAL_GROWTH_MONTHLY_SQL),
    ("customer_segments", jobs.CUSTOMER_SEGMENTS_SQL),
    ("channel_effectiveness", jobs.CHANNEL_EFFECTIVENESS_SQL),
    ("transaction_anomalies", jobs.TRANSACTION_ANOMALIES_SQL),
    ("transactions_with_customer", jobs.TRANSACTIONS_WITH_CUSTOMER_SQL),
    ("top_transactions", jobs.TOP_TRANSACTIONS_SQL),
    ("regional_product_rank", jobs.REGIONAL_PRODUCT_RANK_SQL),
    ("customer_purchase_gaps", jobs.CUSTOMER_PURCHASE_GAPS_SQL),
    ("product_price_range", jobs.PRODUCT_PRICE_RANGE_SQL),
    ("category_performance", jobs.CATEGORY_PERFORMANCE_SQL),
    ("price_realization", jobs.PRICE_REALIZATION_SQL),
    ("customer_tier_channel_mix", jobs.CUSTOMER_TIER_CHANNEL_MIX_SQL),
    ("anomalies_by_customer_tier", jobs.ANOMALIES_BY_CUSTOMER_TIER_SQL),
    ("transaction_reports", jobs.TRANSACTION_REPORTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_small(spark, small, name, sql):
    check_against_sql(getattr(jobs, name)(spark, small), small, sql, name)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_odd_rows(spark, odd, name, sql):
    check_against_sql(getattr(jobs, name)(spark, odd), odd, sql, name)


def test_revenue_quantiles_within_rank_error(spark, small):
    import duckdb
    from helpers import duck
    got = {r["product"]: r for r in jobs.revenue_quantiles_approx(spark, small).collect()}
    con: duckdb.DuckDBPyConnection = duck(small)
    revs = con.sql("SELECT product, list(revenue ORDER BY revenue) FROM (SELECT product, "
                   "quantity * unit_price * (1 - discount) AS revenue FROM shop_transactions "
                   "WHERE quantity * unit_price * (1 - discount) IS NOT NULL) GROUP BY product").fetchall()
    import math
    for product, values in revs:
        n = len(values)
        row = got[product]
        assert row["n"] == n
        for q, v in ((0.5, row["approx_median"]), (0.95, row["approx_p95"])):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, "approximation must be a value of the group"
            assert min(abs(r - exact) for r in ranks) <= 0.01 * n + 1


def test_enrich_edge_rows(spark):
    # Hand-made rows: exact price threshold, NULL price, full discount, return.
    import datetime as dt
    from tally.operators.commerce import enrich
    from tally.sources.tables import SCHEMAS
    t = dt.datetime(2024, 1, 1)
    rows = [("t1", "Laptop", "North", "Online", 2, 500.0, 0.0, t, "c1"),
            ("t2", "Phone", "North", "Online", 1, 1000.0, 0.0, t, "c2"),
            ("t3", "Watch", "South", "Mobile", 1, 100.0, 1.0, t, "c3"),
            ("t4", "Watch", "South", "Store", -1, 100.0, 0.0, t, "c3"),
            (None, "Watch", "South", "Store", 1, None, 0.0, t, "c4")]
    df = enrich(spark.createDataFrame(rows, SCHEMAS["shop_transactions"]))
    got = {r["transaction_id"]: (r["revenue"], r["profit_margin"]) for r in rows_of(df.select(
        "transaction_id", "revenue", "profit_margin"))} if False else {
        r[0]: (r[1], r[2]) for r in df.select("transaction_id", "revenue", "profit_margin").collect()}
    assert got == {"t1": (1000.0, 0.2), "t2": (1000.0, 0.3), "t3": (0.0, 0.2),
                   "t4": (-100.0, 0.2), None: (None, 0.2)}
