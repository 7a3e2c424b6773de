"""Cluster monitoring reports composed from the metric operators: target
counts and status, cluster and worker resources, executor churn, heap and
garbage collection, memory areas and plain gauge trends."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.operators import metrics as m
from tally.operators.metrics import DEFAULT_GRID, Grid

WORKER = {
    "metrics_worker_executors_Value": "executors",
    "metrics_worker_coresUsed_Value": "cores_used",
    "metrics_worker_coresFree_Value": "cores_free",
    "metrics_worker_memUsed_MB_Value": "mem_used_mb",
    "metrics_worker_memFree_MB_Value": "mem_free_mb",
}
HEAP_USED, HEAP_MAX = "metrics_jvm_heap_used_Value", "metrics_jvm_heap_max_Value"
HEAP_USAGE = "metrics_jvm_heap_usage_Value"
EXECUTORS_ADDED, EXECUTORS_REMOVED = "metrics_executor_added_total", "metrics_executor_removed_total"
# Memory areas in display order; the first three are stacked in this order.
MEMORY_AREAS = (
    ("eden", "metrics_jvm_pools_G1_Eden_Space_used_Value"),
    ("survivor", "metrics_jvm_pools_G1_Survivor_Space_used_Value"),
    ("old", "metrics_jvm_pools_G1_Old_Gen_used_Value"),
    ("heap_used", "metrics_jvm_heap_used_Value"),
    ("heap_committed", "metrics_jvm_heap_committed_Value"),
    ("non_heap", "metrics_jvm_non_heap_used_Value"),
    ("direct", "metrics_jvm_direct_used_Value"),
    ("metaspace", "metrics_jvm_pools_Metaspace_used_Value"),
    ("code_non_nmethods", "metrics_jvm_pools_CodeHeap__non_nmethods__used_Value"),
    ("code_profiled", "metrics_jvm_pools_CodeHeap__profiled_nmethods__used_Value"),
)
STACKED_AREAS = ("eden", "survivor", "old")
GAUGES = ("metrics_jvm_system_LoadAverage_Value", "metrics_jvm_threads_count_Value", "spark_executor_count",
          "spark_executor_memory_bytes", "spark_active_sessions")
GC_COUNTS = (("young_count", "metrics_jvm_G1_Young_Generation_count_Value"),
             ("old_count", "metrics_jvm_G1_Old_Generation_count_Value"))
GC_TIMES = (("young_time_rate", "metrics_jvm_G1_Young_Generation_time_Value"),
            ("old_time_rate", "metrics_jvm_G1_Old_Generation_time_Value"))
SPARK_JOBS = "spark-.*"


def _metric(samples: DataFrame, name: str) -> DataFrame:
    return samples.where(F.col("metric") == F.lit(name))


def component_counts(samples: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Known and live scrape targets per job and grid point."""
    up = m.resample(_metric(samples, "up"), grid)
    return up.groupBy("ts", "job").agg(F.count(F.lit(1)).alias("known_targets"),
                                       F.count_if(F.col("value") == 1).alias("live_targets"))


def component_status(samples: DataFrame, at: dt.datetime | str, lookback: int = 300) -> DataFrame:
    """Latest up value per target at ``at`` as UP or DOWN, without a time column."""
    now = m.instant(_metric(samples, "up"), at, lookback, keys=("job", "instance"))
    return now.select(F.col("job").alias("Component"), F.col("instance").alias("Instance"),
                      F.when(F.col("value") == 1, "UP").otherwise("DOWN").alias("Status"))


def resource_totals(samples: DataFrame, grid: Grid = DEFAULT_GRID, job: str = "spark-worker") -> DataFrame:
    """Executors, used cores and used memory summed over workers per point."""
    wide = m.resample_wide(samples.where(F.col("job") == F.lit(job)), {
        "metrics_worker_executors_Value": "executors",
        "metrics_worker_coresUsed_Value": "cores_used",
        "metrics_worker_memUsed_MB_Value": "memory_used_mb"}, grid)
    return wide.groupBy("ts").agg(F.sum("executors").alias("executors"), F.sum("cores_used").alias("cores_used"),
                                  F.sum("memory_used_mb").alias("memory_used_mb"))


def _long(df: DataFrame, measure: str) -> DataFrame:
    return df.select(F.lit(measure).alias("measure"), "job", "instance", "ts", "value")


def executor_lifecycle(samples: DataFrame, grid: Grid = DEFAULT_GRID, window: int = 300) -> DataFrame:
    """Active executors (summed over workers) beside per-series rates of executor
    additions and removals."""
    active = (m.resample(_metric(samples, "metrics_worker_executors_Value"), grid)
              .groupBy("ts").agg(F.sum("value").alias("value"))
              .select(F.lit("active").alias("measure"), F.lit(None).cast("string").alias("job"),
                      F.lit(None).cast("string").alias("instance"), "ts", "value"))
    rates = m.counter_rate(samples.where(F.col("metric").isin(EXECUTORS_ADDED, EXECUTORS_REMOVED)), window, grid)
    rates = rates.select(F.when(F.col("metric") == EXECUTORS_ADDED, "added_rate").otherwise("removed_rate")
                         .alias("measure"), "job", "instance", "ts", F.col("rate").alias("value"))
    return active.unionByName(rates)


def _worker_wide(samples: DataFrame, grid: Grid, metrics: Sequence[str]) -> DataFrame:
    return m.resample_wide(samples, {name: WORKER[name] for name in metrics}, grid)


def _both(a: str, b: str):
    return F.col(a).isNotNull() & F.col(b).isNotNull()


def cluster_capacity(samples: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Total cores and memory (GB) as used + free, over workers with both parts."""
    wide = _worker_wide(samples, grid, ["metrics_worker_coresUsed_Value", "metrics_worker_coresFree_Value",
                                        "metrics_worker_memUsed_MB_Value", "metrics_worker_memFree_MB_Value"])
    per = wide.select("ts",
                      F.when(_both("cores_used", "cores_free"), F.col("cores_used") + F.col("cores_free"))
                      .alias("cores"),
                      F.when(_both("mem_used_mb", "mem_free_mb"), F.col("mem_used_mb") + F.col("mem_free_mb"))
                      .alias("memory"))
    return (per.where(F.col("cores").isNotNull() | F.col("memory").isNotNull()).groupBy("ts")
            .agg(F.sum("cores").alias("total_cores"), (F.sum("memory") / F.lit(1024.0)).alias("total_memory_gb")))


def _ratio(used: str, free: str):
    return F.when(_both(used, free), F.try_divide(F.col(used), F.col(used) + F.col(free)))


def worker_utilization(samples: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Per worker core and memory utilisation, banded green / yellow / red."""
    wide = _worker_wide(samples, grid, ["metrics_worker_coresUsed_Value", "metrics_worker_coresFree_Value",
                                        "metrics_worker_memUsed_MB_Value", "metrics_worker_memFree_MB_Value"])
    rows = wide.where(_both("cores_used", "cores_free") | _both("mem_used_mb", "mem_free_mb"))
    ratios = rows.select("job", "instance", "ts", _ratio("cores_used", "cores_free").alias("core_ratio"),
                         _ratio("mem_used_mb", "mem_free_mb").alias("mem_ratio"))
    banded = m.threshold_bands(ratios, column="core_ratio", out="core_band")
    banded = m.threshold_bands(banded, column="mem_ratio", out="mem_band")
    return banded.select("job", "instance", "ts", "core_ratio", "core_band", "mem_ratio", "mem_band")


def mean_heap_usage(samples: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Mean heap-usage ratio over components of spark-* jobs, banded."""
    v = m.resample(m.select_series(_metric(samples, HEAP_USAGE), matches={"job": SPARK_JOBS}), grid)
    avg = v.groupBy("ts").agg(F.avg("value").alias("avg_heap_usage"), F.count(F.lit(1)).alias("series_count"))
    return m.threshold_bands(avg, column="avg_heap_usage").select("ts", "avg_heap_usage", "series_count", "band")


def heap_pct(samples: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """used / max x 100 per series and point where both exist (NULL for max 0)."""
    wide = m.resample_wide(samples, {HEAP_USED: "_used", HEAP_MAX: "_max"}, grid)
    return (wide.where(_both("_used", "_max"))
            .select("job", "instance", "ts",
                    (F.try_divide(F.col("_used"), F.col("_max")) * F.lit(100.0)).alias("heap_pct")))


def high_heap_usage(samples: DataFrame, grid: Grid = DEFAULT_GRID, limit: float = 80.0) -> DataFrame:
    """Series and grid points whose heap used exceeds ``limit`` percent of the maximum."""
    return heap_pct(samples, grid).where(m.passes(F.col("heap_pct"), ">", limit))


def sustained_high_heap(samples: DataFrame, grid: Grid = DEFAULT_GRID, limit: float = 80.0,
                        hold: int = 300) -> DataFrame:
    """Pending and firing states while heap use stays above ``limit`` percent for ``hold`` seconds."""
    runs = m.sustained(heap_pct(samples, grid), m.passes(F.col("heap_pct"), ">", limit), hold, grid)
    return runs.select("job", "instance", "ts", "heap_pct", "state", "active_since")


def gc_activity(samples: DataFrame, grid: Grid = DEFAULT_GRID, window: int = 300) -> DataFrame:
    """Young and old generation collection counts (grid values) and
    collection-time rates for components of spark-* jobs."""
    spark_jobs = m.select_series(samples, matches={"job": SPARK_JOBS})
    names = {metric: measure for measure, metric in GC_COUNTS}
    counts = m.resample(spark_jobs.where(F.col("metric").isin(list(names))), grid)
    counts = counts.select(_measure_of(names).alias("measure"), "job", "instance", "ts", "value")
    times = {metric: measure for measure, metric in GC_TIMES}
    rates = m.counter_rate(spark_jobs.where(F.col("metric").isin(list(times))), window, grid)
    rates = rates.select(_measure_of(times).alias("measure"), "job", "instance", "ts",
                         F.col("rate").alias("value"))
    return counts.unionByName(rates)


def _measure_of(names: dict[str, str]):
    expr = None
    for metric, measure in names.items():
        cond = F.col("metric") == F.lit(metric)
        expr = F.when(cond, F.lit(measure)) if expr is None else expr.when(cond, F.lit(measure))
    return expr


def memory_breakdown(samples: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Memory per area, series and point; eden, survivor and old also stacked
    (running sum of the stacked areas present, in that order)."""
    wide = m.resample_wide(samples, {metric: area for area, metric in MEMORY_AREAS}, grid)
    stacked, running = {}, None
    for area in STACKED_AREAS:
        present = F.coalesce(F.col(area), F.lit(0.0))
        running = present if running is None else running + present
        stacked[area] = F.when(F.col(area).isNotNull(), running)
    entries = [F.struct(F.lit(area).alias("area"), F.col(area).alias("value"),
                        (stacked[area] if area in stacked else F.lit(None).cast("double")).alias("stacked"))
               for area, _ in MEMORY_AREAS]
    long = wide.select("job", "instance", "ts", F.explode(F.array(*entries)).alias("_e"))
    return (long.where(F.col("_e.value").isNotNull())
            .select("_e.area", "job", "instance", "ts", "_e.value", "_e.stacked"))


def worker_resources(samples: DataFrame, grid: Grid = DEFAULT_GRID, job: str = "spark-worker") -> DataFrame:
    """Per worker instance: executors, cores and memory used and free."""
    wide = m.resample_wide(samples.where(F.col("job") == F.lit(job)), WORKER, grid, keys=("instance",))
    return wide.select("instance", "ts", *WORKER.values())


def gauge_trends(samples: DataFrame, grid: Grid = DEFAULT_GRID, gauges: Sequence[str] = GAUGES) -> DataFrame:
    """Grid values of the plain gauges, one row per series and point with a value."""
    return m.resample(samples.where(F.col("metric").isin(list(gauges))), grid)
