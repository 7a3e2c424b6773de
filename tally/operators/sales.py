"""Sales export summaries: per category and per region statistics, high-value
rows and the daily category trend. Groups are values exactly as stored (case
and spaces matter, NULL is its own group); every row counts, repeats too."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.functions.exprs import pct_change


def category_summary(sales: DataFrame) -> DataFrame:
    """Per category: rows, total and mean of the amounts."""
    return sales.groupBy("category").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("amount").alias("total_sales"),
        F.avg("amount").alias("avg_sales"))


def region_summary(sales: DataFrame) -> DataFrame:
    """Per region: rows and total of the amounts."""
    return sales.groupBy("region").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("amount").alias("total_sales"))


def category_sales(sales: DataFrame) -> DataFrame:
    """Busiest category first."""
    return (sales.groupBy("category").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.avg("amount").alias("avg_amount"),
        F.max("amount").alias("max_amount"))
        .orderBy(F.desc("total_transactions")))


def region_sales(sales: DataFrame) -> DataFrame:
    """Highest mean sale first, NULL means last."""
    return (sales.groupBy("region").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.avg("amount").alias("avg_sale"))
        .orderBy(F.desc_nulls_last("avg_sale")))


def high_value_sales(sales: DataFrame, threshold: int = 500) -> DataFrame:
    """Rows with amount strictly above ``threshold``; NULL amounts never pass."""
    return sales.where(F.col("amount") > F.lit(threshold))


def iso_day(text: str = "date"):
    """The date of text written exactly as YYYY-MM-DD and valid on the calendar,
    else NULL."""
    col = F.col(text)
    return F.when(col.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(col, "yyyy-MM-dd"))


def daily_category_trend(sales: DataFrame) -> DataFrame:
    """Daily sales per category with the change against the category's
    previous observed day; rows without a valid ISO date are left out."""
    per = (sales.withColumn("day", iso_day()).where(F.col("day").isNotNull())
           .groupBy("category", "day").agg(F.sum("amount").alias("daily_sales")))
    # Days per category are bounded by the calendar.
    w = Window.partitionBy("category").orderBy("day")
    trend = per.withColumn("prev_sales", F.lag("daily_sales").over(w))
    return trend.select("category", "day", "daily_sales", "prev_sales",
                        pct_change(F.col("daily_sales"), F.col("prev_sales")).alias("growth_pct"))


def stacked_summaries(category: DataFrame, region: DataFrame) -> DataFrame:
    """The two ETL summaries as one table keyed by report and group value."""
    return (category.select(F.lit("category_summary").alias("report"), F.col("category").alias("group_value"),
                            "transaction_count", "total_sales", "avg_sales")
            .unionByName(region.select(F.lit("region_summary").alias("report"),
                                       F.col("region").alias("group_value"), "transaction_count",
                                       "total_sales", F.lit(None).cast("double").alias("avg_sales"))))


def exploration(sales: DataFrame, threshold: int = 500) -> DataFrame:
    """Category and region statistics and the high-value row count, stacked."""
    cat = sales.groupBy("category").agg(
        F.count(F.lit(1)).alias("row_count"), F.avg("amount").alias("avg_amount"),
        F.max("amount").alias("max_amount"))
    reg = sales.groupBy("region").agg(F.count(F.lit(1)).alias("row_count"), F.avg("amount").alias("avg_amount"))
    high = sales.agg(F.count_if(F.col("amount") > F.lit(threshold)).alias("row_count"))
    return (cat.select(F.lit("category_sales").alias("report"), F.col("category").alias("group_value"),
                       "row_count", "avg_amount", "max_amount")
            .unionByName(reg.select(F.lit("region_sales").alias("report"), F.col("region").alias("group_value"),
                                    "row_count", "avg_amount", F.lit(None).cast("long").alias("max_amount")))
            .unionByName(high.select(F.lit("high_value_count").alias("report"),
                                     F.lit(None).cast("string").alias("group_value"), "row_count",
                                     F.lit(None).cast("double").alias("avg_amount"),
                                     F.lit(None).cast("long").alias("max_amount"))))


def feed_quality(sales: DataFrame) -> DataFrame:
    """One row describing the export's defects: rows, exact repeats (rows
    beyond the first copy), rows whose date is not a valid YYYY-MM-DD day,
    refunds (negative amounts) and rows without an amount."""
    distinct_rows = sales.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
    totals = sales.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(iso_day().isNull()).alias("invalid_dates"),
        F.count_if(F.col("amount") < 0).alias("refunds"),
        F.count_if(F.col("amount").isNull()).alias("missing_amounts"))
    return totals.crossJoin(distinct_rows).select(
        "rows", (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"), "invalid_dates", "refunds",
        "missing_amounts")
