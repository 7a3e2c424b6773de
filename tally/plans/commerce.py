"""Transaction analytics jobs over ``shop_transactions`` (and the catalog and
customer profiles where a report enriches with them)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tally.operators import commerce as ops
from tally.sources.tables import read_table


def _tx(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shop_transactions")


def enrich_transactions(spark: SparkSession, root: str) -> DataFrame:
    return ops.enrich(_tx(spark, root))


def product_performance(spark: SparkSession, root: str) -> DataFrame:
    return ops.product_performance(_tx(spark, root))


def regional_growth(spark: SparkSession, root: str) -> DataFrame:
    return ops.regional_growth(_tx(spark, root), grain="day")


def regional_growth_monthly(spark: SparkSession, root: str) -> DataFrame:
    return ops.regional_growth(_tx(spark, root), grain="month")


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    return ops.customer_segments(_tx(spark, root))


def channel_effectiveness(spark: SparkSession, root: str) -> DataFrame:
    return ops.channel_effectiveness(_tx(spark, root))


def transaction_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return ops.transaction_anomalies(_tx(spark, root))


def revenue_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return ops.revenue_quantiles_approx(_tx(spark, root))


def transactions_with_customer(spark: SparkSession, root: str) -> DataFrame:
    return ops.with_customer_profile(_tx(spark, root), read_table(spark, root, "customer_profiles"))


def top_transactions(spark: SparkSession, root: str) -> DataFrame:
    return ops.top_transactions(_tx(spark, root), k=5)


def regional_product_rank(spark: SparkSession, root: str) -> DataFrame:
    return ops.regional_product_rank(_tx(spark, root))


def customer_purchase_gaps(spark: SparkSession, root: str) -> DataFrame:
    return ops.customer_purchase_gaps(_tx(spark, root))


def product_price_range(spark: SparkSession, root: str) -> DataFrame:
    return ops.product_price_range(_tx(spark, root))


def category_performance(spark: SparkSession, root: str) -> DataFrame:
    return ops.category_performance(_tx(spark, root), read_table(spark, root, "product_catalog"))


def price_realization(spark: SparkSession, root: str) -> DataFrame:
    return ops.price_realization(_tx(spark, root), read_table(spark, root, "product_catalog"))


def customer_tier_channel_mix(spark: SparkSession, root: str) -> DataFrame:
    return ops.customer_tier_channel_mix(_tx(spark, root))


def anomalies_by_customer_tier(spark: SparkSession, root: str) -> DataFrame:
    return ops.anomalies_by_customer_tier(_tx(spark, root))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Catalog products that the same customers buy, for cross-selling."""
    return ops.bought_together(read_table(spark, root, "shop_transactions"), read_table(spark, root, "product_catalog"))


# DuckDB statements of the same reports. ``ENRICHED`` is the shared row-level
# revenue and profit definition.
ENRICHED = """
enriched AS (
  SELECT *,
    quantity * unit_price * (1 - discount) AS revenue,
    (CASE WHEN unit_price > 500 THEN 0.3 ELSE 0.2 END)::DOUBLE AS profit_margin,
    quantity * unit_price * (1 - discount) * (CASE WHEN unit_price > 500 THEN 0.3 ELSE 0.2 END)::DOUBLE AS profit
  FROM shop_transactions)"""

TX_COLS = ("transaction_id, product, region, channel, quantity, unit_price, discount, "
           "transaction_date, customer_id")

ENRICH_TRANSACTIONS_SQL = f"WITH {ENRICHED} SELECT * FROM enriched"

PRODUCT_PERFORMANCE_SQL = f"""
WITH {ENRICHED},
cum AS (
  SELECT product, revenue,
    count(*) OVER (PARTITION BY product ORDER BY revenue
                   RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS le,
    count(*) OVER (PARTITION BY product) AS n
  FROM enriched WHERE revenue IS NOT NULL),
med AS (SELECT product, min(revenue) AS median_revenue FROM cum WHERE 2 * le >= n GROUP BY product),
tot AS (
  SELECT product, sum(revenue) AS total_revenue, sum(profit) AS total_profit,
    count(transaction_id) AS total_transactions, avg(unit_price) AS avg_price,
    stddev_samp(revenue) AS revenue_volatility
  FROM enriched GROUP BY product),
ranked AS (
  SELECT tot.*, med.median_revenue,
    CAST(rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank
  FROM tot LEFT JOIN med ON tot.product IS NOT DISTINCT FROM med.product)
SELECT product, total_revenue, total_profit, total_transactions, avg_price, revenue_volatility,
  median_revenue, revenue_rank,
  CASE WHEN revenue_rank <= 2 THEN 'Top Performer' WHEN revenue_rank <= 4 THEN 'Good Performer'
       ELSE 'Average Performer' END AS performance_tier
FROM ranked"""


def _growth_sql(period: str) -> str:
    return f"""
WITH {ENRICHED},
per AS (
  SELECT region, {period} AS year_month, sum(revenue) AS monthly_revenue
  FROM enriched WHERE transaction_date IS NOT NULL GROUP BY ALL),
lagged AS (
  SELECT *, lag(monthly_revenue) OVER (PARTITION BY region ORDER BY year_month) AS prev_month_revenue
  FROM per)
SELECT region, year_month, monthly_revenue, prev_month_revenue,
  CASE WHEN prev_month_revenue IS NOT NULL AND prev_month_revenue > 0
       THEN (monthly_revenue - prev_month_revenue) / prev_month_revenue * 100
       ELSE 0 END::DOUBLE AS growth_rate
FROM lagged"""


REGIONAL_GROWTH_SQL = _growth_sql("CAST(transaction_date AS DATE)")
REGIONAL_GROWTH_MONTHLY_SQL = _growth_sql("CAST(date_trunc('month', transaction_date) AS DATE)")

CUSTOMER_TIER_CASE = """CASE WHEN {r} <= 100 THEN 'VIP' WHEN {r} <= 300 THEN 'Premium'
       WHEN {r} <= 600 THEN 'Standard' ELSE 'Basic' END"""

CUSTOMER_SEGMENTS_SQL = f"""
WITH {ENRICHED},
per AS (
  SELECT customer_id, sum(revenue) AS total_spent, count(transaction_id) AS transaction_count,
    avg(revenue) AS avg_transaction_value, max(transaction_date) AS last_purchase_date
  FROM enriched GROUP BY customer_id),
ranked AS (
  SELECT *, CAST(rank() OVER (ORDER BY total_spent DESC NULLS LAST) AS INTEGER) AS spending_rank FROM per)
SELECT customer_id, total_spent, transaction_count, avg_transaction_value, last_purchase_date,
  spending_rank, {CUSTOMER_TIER_CASE.format(r='spending_rank')} AS customer_tier,
  CAST(DATE '2025-01-01' - CAST(last_purchase_date AS DATE) AS INTEGER) AS days_since_last_purchase
FROM ranked"""

CHANNEL_EFFECTIVENESS_SQL = f"""
WITH {ENRICHED},
per AS (
  SELECT channel, product, sum(revenue) AS channel_product_revenue, avg(discount) AS avg_discount,
    count(transaction_id) AS transaction_volume
  FROM enriched WHERE channel IS NOT NULL GROUP BY channel, product)
SELECT *, sum(channel_product_revenue) OVER (PARTITION BY channel) AS total_channel_revenue,
  channel_product_revenue / NULLIF(sum(channel_product_revenue) OVER (PARTITION BY channel), 0) * 100
    AS revenue_contribution_pct
FROM per"""

ANOMALY_ROWS = f"""
{ENRICHED},
cum AS (
  SELECT revenue,
    count(*) OVER (ORDER BY revenue RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS le,
    count(*) OVER () AS n
  FROM enriched WHERE revenue IS NOT NULL),
p95 AS (SELECT min(revenue) AS p95 FROM cum WHERE 100 * le >= 95 * n),
moments AS (SELECT avg(revenue) AS mean, stddev_samp(revenue) AS sd FROM enriched),
flagged AS (
  SELECT {TX_COLS}, revenue,
    coalesce(revenue > p95, false) AS is_high_value,
    coalesce(revenue > mean + 2 * sd, false) AS is_outlier,
    (revenue - mean) / NULLIF(sd, 0) AS anomaly_score
  FROM enriched, p95, moments),
anomalies AS (SELECT * FROM flagged WHERE is_high_value OR is_outlier)"""

TRANSACTION_ANOMALIES_SQL = f"WITH {ANOMALY_ROWS} SELECT * FROM anomalies"

CURRENT_PROFILES = """
current_profiles AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC,
      full_name DESC NULLS LAST, email DESC NULLS LAST, segment DESC NULLS LAST,
      region DESC NULLS LAST) AS rn
    FROM customer_profiles) WHERE rn = 1)"""

TRANSACTIONS_WITH_CUSTOMER_SQL = f"""
WITH {CURRENT_PROFILES}
SELECT t.*, p.full_name, p.segment, p.region AS profile_region
FROM shop_transactions t LEFT JOIN current_profiles p ON t.customer_id = p.customer_id"""

TOP_TRANSACTIONS_SQL = f"""
WITH {ENRICHED}
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, transaction_id ASC NULLS LAST,
         transaction_date ASC NULLS LAST, customer_id ASC NULLS LAST, product ASC NULLS LAST)
       AS INTEGER) AS rank_no,
  transaction_id, product, customer_id, transaction_date, revenue
FROM enriched WHERE revenue IS NOT NULL
QUALIFY rank_no <= 5"""

REGIONAL_PRODUCT_RANK_SQL = f"""
WITH {ENRICHED},
per AS (SELECT region, product, sum(revenue) AS revenue FROM enriched GROUP BY region, product)
SELECT *, CAST(dense_rank() OVER (PARTITION BY region ORDER BY revenue DESC NULLS LAST) AS INTEGER)
  AS product_rank
FROM per"""

CUSTOMER_PURCHASE_GAPS_SQL = """
WITH r AS (
  SELECT transaction_id, customer_id, transaction_date FROM shop_transactions
  WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL),
d AS (SELECT DISTINCT customer_id, transaction_date FROM r),
n AS (
  SELECT customer_id, transaction_date,
    lead(transaction_date) OVER (PARTITION BY customer_id ORDER BY transaction_date) AS next_purchase_date
  FROM d)
SELECT r.transaction_id, r.customer_id, r.transaction_date, n.next_purchase_date,
  CAST(CAST(n.next_purchase_date AS DATE) - CAST(r.transaction_date AS DATE) AS INTEGER) AS days_to_next
FROM r JOIN n ON r.customer_id = n.customer_id AND r.transaction_date = n.transaction_date"""

PRODUCT_PRICE_RANGE_SQL = """
SELECT product, min(unit_price) AS min_unit_price, max(unit_price) AS max_unit_price,
  min(transaction_date) AS first_sale, max(transaction_date) AS last_sale
FROM shop_transactions GROUP BY product"""

CATEGORY_PERFORMANCE_SQL = f"""
WITH {ENRICHED}
SELECT c.category, sum(e.revenue) AS total_revenue, count(*) AS transactions,
  count(DISTINCT e.product) AS products_sold, avg(e.discount) AS avg_discount
FROM enriched e JOIN product_catalog c ON e.product = c.product
GROUP BY c.category"""

PRICE_REALIZATION_SQL = """
SELECT c.product, c.category, c.list_price, count(t.product) AS transactions,
  avg(t.unit_price) AS avg_unit_price, avg(t.unit_price) / c.list_price AS realization
FROM product_catalog c LEFT JOIN shop_transactions t ON t.product = c.product
GROUP BY c.product, c.category, c.list_price"""

CUSTOMER_TIERS = f"""
spent AS (SELECT customer_id, sum(revenue) AS total_spent FROM enriched GROUP BY customer_id),
tiers AS (
  SELECT customer_id,
    {CUSTOMER_TIER_CASE.format(r='rank() OVER (ORDER BY total_spent DESC NULLS LAST)')} AS customer_tier
  FROM spent)"""

CUSTOMER_TIER_CHANNEL_MIX_SQL = f"""
WITH {ENRICHED}, {CUSTOMER_TIERS}
SELECT t.customer_tier, e.channel, sum(e.revenue) AS revenue, count(*) AS transactions,
  count(DISTINCT e.customer_id) + max(CASE WHEN e.customer_id IS NULL THEN 1 ELSE 0 END) AS customers
FROM enriched e JOIN tiers t ON e.customer_id IS NOT DISTINCT FROM t.customer_id
GROUP BY t.customer_tier, e.channel"""

ANOMALIES_BY_CUSTOMER_TIER_SQL = f"""
WITH {ANOMALY_ROWS}, {CUSTOMER_TIERS}
SELECT t.customer_tier, count(*) AS anomalies, count(*) FILTER (WHERE is_high_value) AS high_value,
  count(*) FILTER (WHERE is_outlier) AS outliers, sum(a.revenue) AS anomaly_revenue
FROM anomalies a JOIN tiers t ON a.customer_id IS NOT DISTINCT FROM t.customer_id
GROUP BY t.customer_tier"""


# Folder each report of the transaction analytics run is written to.
REPORT_FOLDERS = {
    "product_performance": "product_performance",
    "regional_growth": "regional_growth_analysis",
    "customer_segments": "customer_segmentation",
    "channel_effectiveness": "channel_effectiveness",
    "transaction_anomalies": "transaction_anomalies",
}


def run_transaction_reports(spark: SparkSession, data_root: str, out_root: str,
                            as_of=ops.DEFAULT_AS_OF) -> DataFrame:
    """Compute the five transaction reports from one strictly-typed read, write
    each to its own folder as headerless CSV (replacing earlier output) and
    return (report, rows) as read back from what was written."""
    from pyspark.sql import functions as F

    from tally.sources.files import read_csv, write_reports

    tx = read_table(spark, data_root, "shop_transactions", strict=True)
    reports = {
        "product_performance": ops.product_performance(tx),
        "regional_growth": ops.regional_growth(tx, grain="day"),
        "customer_segments": ops.customer_segments(tx, as_of),
        "channel_effectiveness": ops.channel_effectiveness(tx),
        "transaction_anomalies": ops.transaction_anomalies(tx),
    }
    paths = write_reports({REPORT_FOLDERS[name]: df for name, df in reports.items()}, out_root)
    counts = None
    for name, df in reports.items():
        back = read_csv(spark, paths[REPORT_FOLDERS[name]], df.schema)
        row = back.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report"), "rows")
        counts = row if counts is None else counts.unionByName(row)
    return counts


def transaction_reports(spark: SparkSession, root: str) -> DataFrame:
    from tally.session import run_folder
    return run_transaction_reports(spark, root, run_folder(spark, "transaction_reports"))


TRANSACTION_REPORTS_SQL = f"""
SELECT 'product_performance' AS report, count(*) AS rows FROM ({PRODUCT_PERFORMANCE_SQL})
UNION ALL SELECT 'regional_growth', count(*) FROM ({REGIONAL_GROWTH_SQL})
UNION ALL SELECT 'customer_segments', count(*) FROM ({CUSTOMER_SEGMENTS_SQL})
UNION ALL SELECT 'channel_effectiveness', count(*) FROM ({CHANNEL_EFFECTIVENESS_SQL})
UNION ALL SELECT 'transaction_anomalies', count(*) FROM ({TRANSACTION_ANOMALIES_SQL})"""


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH names AS (
  SELECT t.product, coalesce(max(c.product) FILTER (WHERE c.product = t.product), min(c.product)) AS name
  FROM (SELECT DISTINCT product FROM shop_transactions) t
  JOIN product_catalog c ON lower(trim(c.product, ' ')) = lower(trim(t.product, ' ')) GROUP BY t.product),
bought AS (SELECT DISTINCT customer_id, name FROM shop_transactions JOIN names USING (product) WHERE customer_id IS NOT NULL),
buyers AS (SELECT name, count(*) AS n FROM bought GROUP BY name),
pairs AS (
  SELECT a.name AS product_a, b.name AS product_b, count(*) AS customers_both
  FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.name < b.name GROUP BY ALL)
SELECT product_a, product_b, a.n AS customers_a, b.n AS customers_b, customers_both,
  customers_both * (SELECT count(DISTINCT customer_id) FROM bought) / (a.n * b.n)::DOUBLE AS lift
FROM pairs JOIN buyers a ON a.name = product_a JOIN buyers b ON b.name = product_b"""
