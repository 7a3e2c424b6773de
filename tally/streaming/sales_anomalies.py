"""Unusually large sales, flagged as they arrive.

A sale is compared with the settled ones: those so long before it that none of them can still be on its way. What is
delivered therefore never changes, in whatever order and batches the sales come. Kept are only moments per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.functions.exprs import revenue, utc_date
from tally.sources.files import overwrite_partitions
from tally.streaming.intake import Batch, read_or_create, take_in

FLAGGED = ("transaction_id string, product string, region string, channel string, customer_id string, transaction_date timestamp, "
           "revenue double, mean_revenue double, sd_revenue double, anomaly_score double, batch long")


def _sales(tx: DataFrame) -> DataFrame:
    """Sales with a date and a finite revenue."""
    priced = tx.withColumn("revenue", revenue()).withColumn("day", utc_date("transaction_date"))
    return priced.where(F.col("day").isNotNull() & (F.abs("revenue") < float("inf")))


def _moments(tx: DataFrame) -> DataFrame:
    return _sales(tx).groupBy("day").agg(
        F.count("*").alias("n"), F.avg("revenue").alias("mean"), F.var_pop("revenue").alias("variance"),
        F.min("revenue").alias("least"), F.max("revenue").alias("most"))


def settled_statistics(moments: DataFrame, settled_after: int) -> DataFrame:
    """Per day: mean and sample deviation of all revenues more than ``settled_after`` days before it.

    Days with fewer than two such sales, or only equal ones, have no row. Takes moments of days or parts of days.
    """
    # Squares are summed around the first day's mean, so that large amounts close to each other keep their deviation.
    off = F.col("mean") - F.col("centre")
    per_day = (moments.crossJoin(F.broadcast(moments.agg(F.min_by("mean", F.struct("day", "mean")).alias("centre"))))
               .groupBy("day", "centre").agg(
                   F.sum("n").alias("n"), F.sum(F.col("n") * off).alias("offs"), F.min("least").alias("least"),
                   F.max("most").alias("most"), F.sum(F.col("n") * (F.col("variance") + off * off)).alias("squares")))
    # One row per day of the calendar.
    settled = Window.orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, -settled_after - 1)
    so_far = per_day.select("day", "centre", *(F.sum(c).over(settled).alias(c) for c in ("n", "offs", "squares")),
                            F.min("least").over(settled).alias("least"), F.max("most").over(settled).alias("most"))
    spread = (F.col("squares") - F.col("offs") * F.col("offs") / F.col("n")) / (F.col("n") - 1)
    return so_far.where("n >= 2 AND least < most").select(
        "day", (F.col("centre") + F.col("offs") / F.col("n")).alias("mean_revenue"), F.sqrt(spread).alias("sd_revenue"))


def flag_sales(spark: SparkSession, source: str, table: str, sigmas: float = 2.0, settled_after: int = 40,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Flag the sales in files under ``source`` that are new since the last call; return all that were ever flagged.

    A sale is flagged if its revenue is above the settled mean by more than ``sigmas`` deviations. Sales must not arrive
    more than ``settled_after`` days behind the newest. Those without a date or a finite revenue are left out, repeats count.
    """
    path = f"{table}/flagged"

    def refresh(batch: Batch) -> None:
        statistics = settled_statistics(batch.summaries, settled_after)
        sales = _sales(batch.transactions).join(F.broadcast(statistics), "day")
        above = F.col("revenue") - F.col("mean_revenue")
        flagged = (sales.where(F.col("revenue") > F.col("mean_revenue") + sigmas * F.col("sd_revenue"))
                   .withColumn("anomaly_score", above / F.col("sd_revenue")).withColumn("batch", F.lit(batch.number).cast("long")))
        overwrite_partitions(flagged.select(*(field.split()[0] for field in FLAGGED.split(", "))), path, ["batch"])

    take_in(spark, source, table, "day", _moments, refresh, max_files_per_trigger, folder_per_period=False)
    return read_or_create(spark, path, FLAGGED, "batch").drop("batch")
