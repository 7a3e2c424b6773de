"""Daily revenue summaries per product, from which quantiles of any period are read.

A summary is a mergeable quantile sketch. Its size is bounded by its accuracy, whatever the number of sales, and merging
keeps the accuracy, so a year's median is as exact as a day's and no transaction is read for it again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.exprs import revenue, utc_date
from tally.sources.files import overwrite_partitions
from tally.streaming.intake import Batch, read_or_create, take_in

#: Values kept per level of a sketch. Ranks are then off by under 0.5 % of the sales in 99 of 100 cases, and by 1 % in
#: practice never; up to this many sales the quantiles are exact.
SKETCH_SIZE = 1024
TABLE = "product string, day date, n long, sketch binary, month date"


def calendar_periods(year: int) -> list[tuple[dt.date, dt.date]]:
    """First and last day of the months, the quarters and the whole of a year."""
    starts = [dt.date(year, month, 1) for month in range(1, 13)] + [dt.date(year + 1, 1, 1)]
    return [(starts[i], starts[i + months] - dt.timedelta(days=1)) for months in (1, 3, 12) for i in range(0, 12, months)]


def _summaries(tx: DataFrame) -> DataFrame:
    sales = tx.select("product", utc_date("transaction_date").alias("day"), revenue().alias("revenue"))
    return (sales.where("day IS NOT NULL AND revenue IS NOT NULL AND NOT isnan(revenue)")
            .groupBy(F.trunc("day", "month").alias("month"), "day", "product").agg(
                F.count("*").alias("n"), F.kll_sketch_agg_double("revenue", SKETCH_SIZE).alias("sketch")))


def _merged(summaries: DataFrame, *keys: str) -> DataFrame:
    return summaries.groupBy(*keys).agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))


def refresh_summaries(spark: SparkSession, source: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in the transaction files under ``source`` that are new since the last call and return all summaries.

    ``<table>/days`` holds one summary per UTC day and product (exact text, NULL being its own), in a folder per month.
    Sales without a date or a revenue are left out and repeats count. Late sales are merged into the summary of their day.
    """
    days = f"{table}/days"

    def refresh(batch: Batch) -> None:
        if touched := batch.touched():
            overwrite_partitions(_merged(batch.summaries.where(F.col("month").isin(touched)), "month", "day", "product"), days, ["month"])

    take_in(spark, source, table, "month", _summaries, refresh, max_files_per_trigger)
    return read_or_create(spark, days, TABLE, "month")


def revenue_quantiles(summaries: DataFrame, periods: Sequence[tuple[dt.date, dt.date]]) -> DataFrame:
    """Number of sales, median and 95th percentile of their revenue, per period (first and last day) and product.

    Both are revenues that occur. Periods may overlap; one without sales of a product has no row for it.
    """
    period = F.explode(F.array(*(F.struct(F.lit(start).alias("period_start"), F.lit(end).alias("period_end")) for start, end in periods)))
    in_period = (summaries.select("*", period.alias("period")).select("*", "period.*")
                 .where(F.col("day").between(F.col("period_start"), F.col("period_end"))))
    quantile = lambda q: F.kll_sketch_get_quantile_double("sketch", F.lit(q))
    return _merged(in_period, "period_start", "period_end", "product").select(
        "period_start", "period_end", "product", "n", quantile(0.5).alias("approx_median"), quantile(0.95).alias("approx_p95"))
