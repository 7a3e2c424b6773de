"""Daily sales table, refreshed by scheduled runs.

A run takes in the files that no earlier run has read. It adds their sales, summed per customer, to the days on which
they fall, and writes those days anew; all other days stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.exprs import utc_date
from tally.operators.commerce import enrich
from tally.sources.files import overwrite_partitions
from tally.streaming.intake import Batch, read_or_create, take_in

KEYS = ["day", "region", "channel"]
TABLE = "region string, channel string, transactions long, customers long, units long, revenue double, profit double, day date"


def _sums_per_customer(tx: DataFrame) -> DataFrame:
    dated = enrich(tx.where(F.col("transaction_date").isNotNull())).withColumn("day", utc_date("transaction_date"))
    return dated.groupBy(*KEYS, "customer_id").agg(
        F.count("*").alias("transactions"), F.sum("quantity").alias("units"), F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit"))


def refresh_daily_sales(spark: SparkSession, source: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in the transaction files under ``source`` that are new since the last call and return the daily table.

    ``<table>/days`` holds one row per UTC day, region and channel. Sales without a date are left out and repeats count.
    """
    days = f"{table}/days"

    def refresh(batch: Batch) -> None:
        if touched := batch.touched():
            fresh = batch.summaries.where(F.col("day").isin(touched)).groupBy(*KEYS).agg(
                F.sum("transactions").alias("transactions"), F.count_distinct("customer_id").alias("customers"),
                F.sum("units").alias("units"), F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit"))
            overwrite_partitions(fresh, days, ["day"])

    take_in(spark, source, table, "day", _sums_per_customer, refresh, max_files_per_trigger)
    return read_or_create(spark, days, TABLE, "day").select(*KEYS, "transactions", "customers", "units", "revenue", "profit")
