"""Sales export jobs over ``sales_feed``: summaries, exploration, the daily
category trend, and the scheduled ETL that writes and audits its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tally.operators import sales as ops
from tally.session import run_folder
from tally.sources.files import audit_reports, read_csv, write_csv, write_reports
from tally.sources.tables import read_table

CATEGORY_SUMMARY_SCHEMA = T.StructType([
    T.StructField("category", T.StringType()), T.StructField("transaction_count", T.LongType()),
    T.StructField("total_sales", T.LongType()), T.StructField("avg_sales", T.DoubleType())])
REGION_SUMMARY_SCHEMA = T.StructType([
    T.StructField("region", T.StringType()), T.StructField("transaction_count", T.LongType()),
    T.StructField("total_sales", T.LongType())])
ETL_SCHEMAS = {"category_summary": CATEGORY_SUMMARY_SCHEMA, "region_summary": REGION_SUMMARY_SCHEMA}


def _sales(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sales_feed", strict=True)


def category_summary(spark: SparkSession, root: str) -> DataFrame:
    return ops.category_summary(_sales(spark, root))


def region_summary(spark: SparkSession, root: str) -> DataFrame:
    return ops.region_summary(_sales(spark, root))


def category_sales(spark: SparkSession, root: str) -> DataFrame:
    return ops.category_sales(_sales(spark, root))


def region_sales(spark: SparkSession, root: str) -> DataFrame:
    return ops.region_sales(_sales(spark, root))


def high_value_sales(spark: SparkSession, root: str) -> DataFrame:
    return ops.high_value_sales(_sales(spark, root), threshold=500)


def sales_daily_category_trend(spark: SparkSession, root: str) -> DataFrame:
    return ops.daily_category_trend(_sales(spark, root))


def sales_exploration(spark: SparkSession, root: str) -> DataFrame:
    return ops.exploration(_sales(spark, root), threshold=500)


def sales_feed_quality(spark: SparkSession, root: str) -> DataFrame:
    return ops.feed_quality(_sales(spark, root))


def run_sales_etl(spark: SparkSession, data_root: str, out_root: str) -> DataFrame:
    """Load the export with its declared schema, write the category and region
    summaries as headerless CSV (replacing earlier output) and return what was
    written, read back with the summaries' schemas and stacked."""
    sales = _sales(spark, data_root)
    write_reports({"category_summary": ops.category_summary(sales),
                   "region_summary": ops.region_summary(sales)}, out_root)
    cat = read_csv(spark, f"{out_root}/category_summary", CATEGORY_SUMMARY_SCHEMA)
    reg = read_csv(spark, f"{out_root}/region_summary", REGION_SUMMARY_SCHEMA)
    return ops.stacked_summaries(cat, reg)


def sales_etl(spark: SparkSession, root: str) -> DataFrame:
    return run_sales_etl(spark, root, run_folder(spark, "sales_etl"))


def report_audit(spark: SparkSession, root: str) -> DataFrame:
    """Run the sales ETL into a fresh folder, then audit its report folders."""
    out = run_folder(spark, "sales_etl")
    run_sales_etl(spark, root, out)
    return audit_reports(spark, out, ETL_SCHEMAS)


def export_region_summary_csv(spark: SparkSession, data_root: str, path: str,
                              single_file: bool = False) -> DataFrame:
    """Write region_summary as headerless CSV to ``path`` and read it back."""
    write_csv(ops.region_summary(_sales(spark, data_root)), path, single_file=single_file)
    return read_csv(spark, path, REGION_SUMMARY_SCHEMA)


def csv_report_export(spark: SparkSession, root: str) -> DataFrame:
    return export_region_summary_csv(spark, root, run_folder(spark, "csv_report_export"))


CATEGORY_SUMMARY_SQL = """
SELECT category, count(*) AS transaction_count, CAST(sum(amount) AS BIGINT) AS total_sales,
  avg(amount) AS avg_sales
FROM sales_feed GROUP BY category"""

REGION_SUMMARY_SQL = """
SELECT region, count(*) AS transaction_count, CAST(sum(amount) AS BIGINT) AS total_sales
FROM sales_feed GROUP BY region"""

CATEGORY_SALES_SQL = """
SELECT category, count(*) AS total_transactions, avg(amount) AS avg_amount, max(amount) AS max_amount
FROM sales_feed GROUP BY category"""

REGION_SALES_SQL = """
SELECT region, count(*) AS transactions, avg(amount) AS avg_sale FROM sales_feed GROUP BY region"""

HIGH_VALUE_SALES_SQL = "SELECT * FROM sales_feed WHERE amount > 500"

SALES_DAILY_CATEGORY_TREND_SQL = """
WITH dated AS (
  SELECT category, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS day, amount FROM sales_feed
  WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')),
per AS (
  SELECT category, day, CAST(sum(amount) AS BIGINT) AS daily_sales FROM dated
  WHERE day IS NOT NULL GROUP BY category, day),
lagged AS (SELECT *, lag(daily_sales) OVER (PARTITION BY category ORDER BY day) AS prev_sales FROM per)
SELECT category, day, daily_sales, prev_sales,
  CASE WHEN prev_sales IS NOT NULL AND prev_sales > 0
       THEN (daily_sales - prev_sales) / prev_sales * 100 ELSE 0 END::DOUBLE AS growth_pct
FROM lagged"""

SALES_ETL_SQL = f"""
SELECT 'category_summary' AS report, category AS group_value, transaction_count, total_sales, avg_sales
FROM ({CATEGORY_SUMMARY_SQL})
UNION ALL
SELECT 'region_summary', region, transaction_count, total_sales, NULL::DOUBLE FROM ({REGION_SUMMARY_SQL})"""

SALES_EXPLORATION_SQL = """
SELECT 'category_sales' AS report, category AS group_value, count(*) AS row_count,
  avg(amount) AS avg_amount, max(amount) AS max_amount
FROM sales_feed GROUP BY category
UNION ALL
SELECT 'region_sales', region, count(*), avg(amount), NULL::BIGINT FROM sales_feed GROUP BY region
UNION ALL
SELECT 'high_value_count', NULL, count(*) FILTER (WHERE amount > 500), NULL::DOUBLE, NULL::BIGINT
FROM sales_feed"""

CSV_REPORT_EXPORT_SQL = REGION_SUMMARY_SQL

SALES_FEED_QUALITY_SQL = """
SELECT count(*) AS rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sales_feed)) AS repeated_rows,
  count(*) FILTER (WHERE NOT coalesce(regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                     AND try_strptime(date, '%Y-%m-%d') IS NOT NULL, false)) AS invalid_dates,
  count(*) FILTER (WHERE amount < 0) AS refunds,
  count(*) FILTER (WHERE amount IS NULL) AS missing_amounts
FROM sales_feed"""
