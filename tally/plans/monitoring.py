"""Cluster monitoring jobs over ``samples`` on the default evaluation grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tally.operators import monitoring as mon
from tally.operators.scrapes import scrape_health as health
from tally.plans.metrics import AT, BAND, GRID, HEAP_PCT, HEAP_VALUES, counter_rates, grid_values
from tally.sources.tables import read_table


def _samples(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "samples")


def component_counts(spark: SparkSession, root: str) -> DataFrame:
    return mon.component_counts(_samples(spark, root), GRID)


def component_status(spark: SparkSession, root: str) -> DataFrame:
    return mon.component_status(_samples(spark, root), AT, 300)


def resource_totals(spark: SparkSession, root: str) -> DataFrame:
    return mon.resource_totals(_samples(spark, root), GRID)


def executor_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    return mon.executor_lifecycle(_samples(spark, root), GRID, 300)


def cluster_capacity(spark: SparkSession, root: str) -> DataFrame:
    return mon.cluster_capacity(_samples(spark, root), GRID)


def worker_utilization(spark: SparkSession, root: str) -> DataFrame:
    return mon.worker_utilization(_samples(spark, root), GRID)


def mean_heap_usage(spark: SparkSession, root: str) -> DataFrame:
    return mon.mean_heap_usage(_samples(spark, root), GRID)


def high_heap_usage(spark: SparkSession, root: str) -> DataFrame:
    return mon.high_heap_usage(_samples(spark, root), GRID, 80.0)


def gc_activity(spark: SparkSession, root: str) -> DataFrame:
    return mon.gc_activity(_samples(spark, root), GRID, 300)


def memory_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return mon.memory_breakdown(_samples(spark, root), GRID)


def worker_resources(spark: SparkSession, root: str) -> DataFrame:
    return mon.worker_resources(_samples(spark, root), GRID)


def gauge_trends(spark: SparkSession, root: str) -> DataFrame:
    return mon.gauge_trends(_samples(spark, root), GRID)


def scrape_health(spark: SparkSession, root: str) -> DataFrame:
    """Scrape quality per target and day, from the stored scrape responses."""
    return health(read_table(spark, root, "scrapes"))


def _in(names) -> str:
    return "metric IN (" + ", ".join(f"'{n}'" for n in names) + ")"


def _pick(metric: str, out: str) -> str:
    return f"max(value) FILTER (WHERE metric = '{metric}') AS {out}"


COMPONENT_COUNTS_SQL = f"""
WITH {grid_values("metric = 'up'")}
SELECT ts, job, count(*) AS known_targets, count(*) FILTER (WHERE value = 1) AS live_targets
FROM gv GROUP BY ts, job"""

COMPONENT_STATUS_SQL = """
WITH once AS (
  SELECT job, instance, ts, max(value) AS value FROM samples
  WHERE metric = 'up' AND ts > TIMESTAMP '2024-06-09 11:55:00' AND ts <= TIMESTAMP '2024-06-09 12:00:00'
  GROUP BY ALL)
SELECT job AS Component, instance AS Instance,
  CASE WHEN arg_max(value, ts) = 1 THEN 'UP' ELSE 'DOWN' END AS Status
FROM once GROUP BY job, instance"""

RESOURCE_TOTALS_SQL = f"""
WITH {grid_values("job = 'spark-worker' AND " + _in(['metrics_worker_executors_Value',
                  'metrics_worker_coresUsed_Value', 'metrics_worker_memUsed_MB_Value']))}
SELECT ts,
  sum(value) FILTER (WHERE metric = 'metrics_worker_executors_Value') AS executors,
  sum(value) FILTER (WHERE metric = 'metrics_worker_coresUsed_Value') AS cores_used,
  sum(value) FILTER (WHERE metric = 'metrics_worker_memUsed_MB_Value') AS memory_used_mb
FROM gv GROUP BY ts"""

EXECUTOR_LIFECYCLE_SQL = f"""
WITH {grid_values("metric = 'metrics_worker_executors_Value'")},
{counter_rates(_in(['metrics_executor_added_total', 'metrics_executor_removed_total']))}
SELECT 'active' AS measure, NULL::VARCHAR AS job, NULL::VARCHAR AS instance, ts, sum(value) AS value
FROM gv GROUP BY ts
UNION ALL
SELECT CASE WHEN metric = 'metrics_executor_added_total' THEN 'added_rate' ELSE 'removed_rate' END,
  job, instance, ts, rate FROM cr"""

WORKER_PARTS = f"""
{grid_values(_in(['metrics_worker_coresUsed_Value', 'metrics_worker_coresFree_Value',
                  'metrics_worker_memUsed_MB_Value', 'metrics_worker_memFree_MB_Value']))},
wide AS (
  SELECT job, instance, ts,
    {_pick('metrics_worker_coresUsed_Value', 'cu')}, {_pick('metrics_worker_coresFree_Value', 'cf')},
    {_pick('metrics_worker_memUsed_MB_Value', 'mu')}, {_pick('metrics_worker_memFree_MB_Value', 'mf')}
  FROM gv GROUP BY job, instance, ts)"""

CLUSTER_CAPACITY_SQL = f"""
WITH {WORKER_PARTS}
SELECT ts, sum(cu + cf) AS total_cores, sum(mu + mf) / 1024 AS total_memory_gb
FROM wide WHERE cu + cf IS NOT NULL OR mu + mf IS NOT NULL GROUP BY ts"""

WORKER_UTILIZATION_SQL = f"""
WITH {WORKER_PARTS},
r AS (
  SELECT job, instance, ts, cu / NULLIF(cu + cf, 0) AS core_ratio, mu / NULLIF(mu + mf, 0) AS mem_ratio
  FROM wide WHERE (cu IS NOT NULL AND cf IS NOT NULL) OR (mu IS NOT NULL AND mf IS NOT NULL))
SELECT job, instance, ts, core_ratio, {BAND.format(v='core_ratio')} AS core_band,
  mem_ratio, {BAND.format(v='mem_ratio')} AS mem_band
FROM r"""

MEAN_HEAP_USAGE_SQL = f"""
WITH {grid_values("metric = 'metrics_jvm_heap_usage_Value' AND regexp_full_match(job, 'spark-.*')")},
a AS (SELECT ts, avg(value) AS avg_heap_usage, count(*) AS series_count FROM gv GROUP BY ts)
SELECT ts, avg_heap_usage, series_count, {BAND.format(v='avg_heap_usage')} AS band FROM a"""

HIGH_HEAP_USAGE_SQL = f"""
WITH {HEAP_VALUES}, {HEAP_PCT}
SELECT * FROM heap WHERE heap_pct > 80 AND NOT isnan(heap_pct)"""

GC_ACTIVITY_SQL = f"""
WITH {grid_values("regexp_full_match(job, 'spark-.*') AND " + _in([
    'metrics_jvm_G1_Young_Generation_count_Value', 'metrics_jvm_G1_Old_Generation_count_Value']))},
{counter_rates("regexp_full_match(job, 'spark-.*') AND " + _in([
    'metrics_jvm_G1_Young_Generation_time_Value', 'metrics_jvm_G1_Old_Generation_time_Value']))}
SELECT CASE WHEN metric = 'metrics_jvm_G1_Young_Generation_count_Value' THEN 'young_count'
            ELSE 'old_count' END AS measure, job, instance, ts, value FROM gv
UNION ALL
SELECT CASE WHEN metric = 'metrics_jvm_G1_Young_Generation_time_Value' THEN 'young_time_rate'
            ELSE 'old_time_rate' END, job, instance, ts, rate FROM cr"""

_AREA_CASE = "CASE metric " + " ".join(f"WHEN '{metric}' THEN '{area}'" for area, metric in mon.MEMORY_AREAS) \
    + " END"

MEMORY_BREAKDOWN_SQL = f"""
WITH {grid_values(_in([metric for _, metric in mon.MEMORY_AREAS]))},
areas AS (SELECT {_AREA_CASE} AS area, job, instance, ts, value FROM gv),
stack AS (
  SELECT job, instance, ts,
    max(value) FILTER (WHERE area = 'eden') AS e, max(value) FILTER (WHERE area = 'survivor') AS s,
    max(value) FILTER (WHERE area = 'old') AS o
  FROM areas GROUP BY ALL)
SELECT a.area, a.job, a.instance, a.ts, a.value,
  CASE a.area WHEN 'eden' THEN coalesce(e, 0)
              WHEN 'survivor' THEN coalesce(e, 0) + coalesce(s, 0)
              WHEN 'old' THEN coalesce(e, 0) + coalesce(s, 0) + coalesce(o, 0) END AS stacked
FROM areas a JOIN stack USING (job, instance, ts)"""

WORKER_RESOURCES_SQL = f"""
WITH {grid_values("job = 'spark-worker' AND " + _in(list(mon.WORKER)))}
SELECT instance, ts, {', '.join(_pick(metric, out) for metric, out in mon.WORKER.items())}
FROM gv GROUP BY instance, ts"""

GAUGE_TRENDS_SQL = f"WITH {grid_values(_in(list(mon.GAUGES)))} SELECT * FROM gv"

SCRAPE_HEALTH_SQL = r"""
SELECT job, instance, CAST(ts AS DATE) AS day, count(*) AS scrapes,
  count(*) FILTER (WHERE body IS NULL) AS failed,
  count(*) FILTER (WHERE body IS NOT NULL AND NOT ends_with(body, chr(10))) AS cut_off,
  CAST(sum(len(list_filter(string_split(coalesce(body, ''), chr(10)),
    lambda l: regexp_full_match(regexp_replace(l, '\r$', ''), '([a-zA-Z_:][a-zA-Z0-9_:]*)(\{(?:[a-zA-Z_][a-zA-Z0-9_]*="(?:[^"\\]|\\.)*"(?:,[a-zA-Z_][a-zA-Z0-9_]*="(?:[^"\\]|\\.)*")*,?)?\})?[ \t]+([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?Inf|NaN)')))) AS BIGINT)
    AS sample_lines
FROM scrapes GROUP BY ALL"""
