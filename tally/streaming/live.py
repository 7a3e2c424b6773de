"""Live dashboards and alerts over metric samples, from built-in streaming aggregations.

A sample serves the grid points of its look-back, so it is dealt to those points as it arrives; the latest sample per
series and point wins. A point is delivered once the watermark has passed it, whether or not further samples come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.operators.metrics import SERIES
from tally.operators.scrapes import parse_scrapes
from tally.streaming.metrics_stream import stream_alerts

#: Metrics that only grow while a process runs; all others are gauges.
COUNTERS = r"metrics_jvm_G1_.*_Generation_(count|time)_Value|metrics_executor_.*_total"
WORKERS = {"executors": "metrics_worker_executors_Value", "cores_used": "metrics_worker_coresUsed_Value",
           "memory_used_mb": "metrics_worker_memUsed_MB_Value"}
HEAP_USAGE = "metrics_jvm_heap_usage_Value"
HEAP_USED, HEAP_MAX = "metrics_jvm_heap_used_Value", "metrics_jvm_heap_max_Value"


def gauges(samples: DataFrame) -> DataFrame:
    return samples.where(~F.col("metric").rlike(rf"^(?s:{COUNTERS})\z"))


def stream_resample(samples: DataFrame, step: int = 60, lookback: int = 300, late: int = 1800) -> DataFrame:
    """Every series of a stream on the grid of whole steps, as the batch ``resample`` defines it.

    One row per (series, t) with a sample in (t - lookback, t]; gaps stay gaps. ``late`` is how many seconds behind the
    newest sample a row may come. State holds one sample per series and point until the point is delivered.
    """
    us = F.unix_micros("ts")
    first = -F.floor(-us / F.lit(step * 1_000_000))
    last = F.floor((us + F.lit(lookback * 1_000_000 - 1)) / F.lit(step * 1_000_000))
    points = (samples.where(first <= last).withColumn("k", F.explode(F.sequence(first, last)))
              .withColumn("point", F.timestamp_micros(F.col("k") * F.lit(step * 1_000_000))))
    # The newest sample has opened points up to a look-back after it.
    return (points.withWatermark("point", f"{late + lookback + step} seconds")
            .groupBy("point", *SERIES).agg(F.max(F.struct("ts", "value")).alias("latest"))
            .select(*SERIES, F.col("point").alias("ts"), F.col("latest.value").alias("value")))


def cluster_overview(scrapes: DataFrame, **grid) -> DataFrame:
    """Per minute, from raw scrapes: components known and up, executors, cores and memory used by workers, mean heap usage.

    Only minutes at which some component has been scraped within the look-back have a row; a figure without any series
    is NULL. Labels are ignored. ``grid`` goes to ``stream_resample``.
    """
    wanted = parse_scrapes(scrapes).where(F.col("metric").isin("up", HEAP_USAGE, *WORKERS.values()))
    of = lambda metric, condition: F.when((F.col("metric") == metric) & condition, F.col("value"))
    return (stream_resample(wanted.drop("labels"), **grid).groupBy("ts").agg(
        F.count(of("up", F.lit(True))).alias("components"), F.count(of("up", F.col("value") == 1)).alias("components_up"),
        *(F.sum(of(metric, F.col("job") == "spark-worker")).alias(name) for name, metric in WORKERS.items()),
        F.avg(of(HEAP_USAGE, F.col("job").startswith("spark-"))).alias("heap_usage")).where("components > 0"))


def heap_percent(samples: DataFrame, **grid) -> DataFrame:
    """Used heap as a percentage of its maximum, per component and minute, as samples of a metric ``heap_percent``.

    Minutes without one of the two values, or with a maximum of zero, have no row. ``grid`` goes to ``stream_resample``."""
    points = stream_resample(samples.where(F.col("metric").isin(HEAP_USED, HEAP_MAX)), **grid)
    value = lambda metric: F.max(F.when(F.col("metric") == metric, F.col("value")))
    return (points.groupBy("ts", "job", "instance").agg((F.try_divide(value(HEAP_USED), value(HEAP_MAX)) * 100).alias("value"))
            .where("value IS NOT NULL").select(F.lit("heap_percent").alias("metric"), "job", "instance", "ts", "value"))


def heap_alerts(percents: DataFrame, limit: float = 80.0, hold: int = 300, step: int = 60) -> DataFrame:
    """Components whose heap usage (a stream of what ``heap_percent`` delivers) is above ``limit``, while it stays so.

    ``active_since`` is the first minute of the unbroken stretch, and the state ``firing`` once it has lasted ``hold``
    seconds. A minute without usage, or with NaN, ends a stretch. State per component is what the open stretch needs.
    """
    # The usage is on the grid already, so each row serves its own minute only.
    alerts = stream_alerts(percents, "heap_percent", ">", limit, hold, step, lookback=step)
    return alerts.select("job", "instance", "ts", F.col("value").alias("heap_pct"), "state", "active_since")


def samples_once(samples: DataFrame, late: int = 1800) -> DataFrame:
    """Each reading once, with the larger value where several share a series and an instant (NaN counts as largest).

    A reading is delivered, and forgotten, when none of its repeats can come any more.
    """
    return (samples.withWatermark("ts", f"{late} seconds").groupBy(*SERIES, "ts").agg(F.max("value").alias("value"))
            .select(*SERIES, "ts", "value"))
