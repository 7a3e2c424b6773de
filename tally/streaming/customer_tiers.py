"""Customer ranks and tiers at every month's end, kept current as sales arrive.

The standing of a month's end follows from the one before and the month's own sales. So a run computes only the months
from the earliest on which new sales fall, and late sales correct all that follow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.functions.exprs import rank_tiers, revenue, utc_month
from tally.operators.commerce import CUSTOMER_TIER_REST, CUSTOMER_TIERS, amount_sums, whole_sum
from tally.operators.ranking import global_rank
from tally.sources.files import overwrite_partitions
from tally.streaming.intake import Batch, read_or_create, take_in

STANDINGS = ("customer_id string, amounts decimal(38,8), other_amounts double, total_spent double, spending_rank int, "
             "customer_tier string, previous_tier string, month date")


def _sums_per_customer(tx: DataFrame) -> DataFrame:
    amounts, others = amount_sums("revenue")
    return (tx.select("customer_id", utc_month("transaction_date").alias("month"), revenue().alias("revenue"))
            .where("month IS NOT NULL").groupBy("month", "customer_id").agg(amounts.alias("amounts"), others.alias("other_amounts")))


def _standings(before: DataFrame, sales: DataFrame) -> DataFrame:
    """Standing of every customer at the end of each month in ``sales``, given the last standing ``before`` them."""
    months = sorted(row.month for row in sales.select("month").distinct().collect())  # of the calendar
    known = before.select("customer_id", "month", "amounts", "other_amounts", "customer_tier").unionByName(
        sales.select("customer_id", "month", "amounts", "other_amounts"), allowMissingColumns=True)
    # A customer stands in every month from the first purchase on, also without buying.
    later = known.groupBy("customer_id").agg(F.min("month").alias("since")).select(
        "customer_id", F.explode(F.filter(F.array(*map(F.lit, months)), lambda month: month >= F.col("since"))).alias("month"))
    per_month = known.unionByName(later, allowMissingColumns=True).groupBy("customer_id", "month").agg(
        F.sum("amounts").alias("amounts"), F.sum("other_amounts").alias("other_amounts"), F.max("customer_tier").alias("customer_tier"))
    in_order = Window.partitionBy("customer_id").orderBy("month")  # one row per month
    so_far = per_month.select("customer_id", "month", *(F.sum(c).over(in_order).cast(t).alias(c) for c, t in (
        ("amounts", "decimal(38,8)"), ("other_amounts", "double"))), F.lag("customer_tier").over(in_order).alias("tier_before"))
    totals = so_far.where(F.col("month") >= months[0]).withColumn("total_spent", whole_sum(F.col("amounts"), F.col("other_amounts")))
    ranked = global_rank(totals, "total_spent", "spending_rank", within=["month"]).withColumn(
        "customer_tier", rank_tiers(F.col("spending_rank"), CUSTOMER_TIERS, CUSTOMER_TIER_REST))
    return ranked.withColumn("previous_tier", F.coalesce(F.lag("customer_tier").over(in_order), "tier_before")).drop("tier_before")


def refresh_tiers(spark: SparkSession, source: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in the transaction files under ``source`` that are new since the last call and return all standings.

    ``<table>/standings`` holds total, rank and tier of every customer at the end of each UTC month that had sales; its
    last month is the current state (``current_tiers``). Sales without a date are left out, repeats count, and sales
    without a customer count as those of one. Equal totals share a rank; customers without any amount rank last.
    """
    path = f"{table}/standings"

    def refresh(batch: Batch) -> None:
        if touched := batch.touched():
            stored = read_or_create(spark, path, STANDINGS, "month").where(F.col("month") < min(touched))
            last = stored.agg(F.max("month")).first()[0]
            sales = batch.summaries.where(F.col("month") >= min(touched)).groupBy("month", "customer_id").agg(
                F.sum("amounts").alias("amounts"), F.sum("other_amounts").alias("other_amounts"))
            overwrite_partitions(_standings(stored.where(F.col("month") == F.lit(last)), sales), path, ["month"])

    take_in(spark, source, table, "month", _sums_per_customer, refresh, max_files_per_trigger)
    return read_or_create(spark, path, STANDINGS, "month")


def current_tiers(standings: DataFrame) -> DataFrame:
    """Every customer's total, rank and tier as of now."""
    last = standings.agg(F.max("month").alias("month"))
    return standings.join(F.broadcast(last), "month").select("customer_id", "total_spent", "spending_rank", "customer_tier")


def tier_changes(standings: DataFrame) -> DataFrame:
    """One row per customer and month in which the tier changed, and one for the first month, without a previous tier."""
    return (standings.where(~F.col("customer_tier").eqNullSafe(F.col("previous_tier")))
            .select("month", "customer_id", "total_spent", "spending_rank", "customer_tier", "previous_tier"))
