"""Metric time-series jobs over ``samples``: selection, instant and range
evaluation, aggregation and arithmetic across series, counter rates, label
values, display bands and sustained-condition alerts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators import metrics as m
from tally.operators import monitoring as mon
from tally.sources.tables import read_table

GRID = m.DEFAULT_GRID
AT = dt.datetime(2024, 6, 9, 12, tzinfo=dt.timezone.utc)


def _samples(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "samples")


def _one(samples: DataFrame, metric: str) -> DataFrame:
    return samples.where(F.col("metric") == F.lit(metric))


def select_series(spark: SparkSession, root: str) -> DataFrame:
    return m.select_series(_samples(spark, root), "metrics_worker_.*", equals={"job": "spark-worker"},
                           matches={"instance": ".*"})


def instant_query(spark: SparkSession, root: str) -> DataFrame:
    return m.instant(_samples(spark, root), AT, lookback=300)


def resample_series(spark: SparkSession, root: str) -> DataFrame:
    return m.resample(_samples(spark, root), GRID)


def aggregate_series(spark: SparkSession, root: str) -> DataFrame:
    v = m.resample(_one(_samples(spark, root), "metrics_worker_coresUsed_Value"), GRID)
    return m.aggregate_series(v, by=["job"]).select("ts", "job", "sum_value", "avg_value", "series_count")


def combine_series(spark: SparkSession, root: str) -> DataFrame:
    return m.combine_series(_samples(spark, root), "metrics_worker_memUsed_MB_Value",
                            "metrics_worker_memFree_MB_Value", "+", GRID)


def scale_series(spark: SparkSession, root: str) -> DataFrame:
    v = m.resample(_one(_samples(spark, root), "metrics_worker_memFree_MB_Value"), GRID)
    return m.scale_series(v, 1 / 1024).select("job", "instance", "ts", "value")


def filter_series(spark: SparkSession, root: str) -> DataFrame:
    v = m.resample(_one(_samples(spark, root), "spark_executor_count"), GRID)
    return m.filter_series(v, "<", 1).select("job", "instance", "ts", "value")


def counter_rate(spark: SparkSession, root: str) -> DataFrame:
    return m.counter_rate(_one(_samples(spark, root), "metrics_executor_added_total"), 300, GRID)


def label_values(spark: SparkSession, root: str) -> DataFrame:
    return m.label_values(_samples(spark, root))


def threshold_bands(spark: SparkSession, root: str) -> DataFrame:
    v = m.resample(_one(_samples(spark, root), "metrics_jvm_heap_usage_Value"), GRID)
    return m.threshold_bands(v).select("job", "instance", "ts", "value", "band")


def sustained_alerts(spark: SparkSession, root: str) -> DataFrame:
    v = m.resample(_one(_samples(spark, root), "spark_executor_count"), GRID)
    return m.sustained_alerts(v, "<", 1, hold=300, grid=GRID)


def sustained_high_heap(spark: SparkSession, root: str) -> DataFrame:
    return mon.sustained_high_heap(_samples(spark, root), GRID)


def alert_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Incident log over both alert rules."""
    failures = m.incidents(sustained_alerts(spark, root), "SparkExecutorFailure", "critical",
                           "Spark executor failure detected", GRID)
    return failures.unionByName(m.incidents(sustained_high_heap(spark, root), "HighMemoryUsage", grid=GRID))


# DuckDB statements. ``grid_values`` evaluates the selected series on the
# default grid: latest sample in (t - 300 s, t], larger value on equal ts.

def grid_values(where: str = "TRUE", lookback: int = 300, name: str = "gv") -> str:
    points = GRID.last_k + 1
    return f"""
grid AS (SELECT TIMESTAMP '2024-06-03 00:00:00' + to_seconds(k * 60) AS t FROM range(0, {points}) r(k)),
{name}_once AS (SELECT metric, job, instance, ts, max(value) AS value FROM samples WHERE {where} GROUP BY ALL),
{name} AS (
  SELECT o.metric, o.job, o.instance, g.t AS ts, arg_max(o.value, o.ts) AS value
  FROM grid g JOIN {name}_once o ON o.ts > g.t - to_seconds({lookback}) AND o.ts <= g.t
  GROUP BY ALL)"""


def counter_rates(where: str, window: int = 300, name: str = "cr") -> str:
    """Per series and grid point: extrapolated per-second counter rate."""
    points = GRID.last_k + 1
    return f"""
{name}_grid AS (SELECT TIMESTAMP '2024-06-03 00:00:00' + to_seconds(k * 60) AS t FROM range(0, {points}) r(k)),
{name}_once AS (SELECT metric, job, instance, ts, max(value) AS value FROM samples WHERE {where} GROUP BY ALL),
{name}_d AS (
  SELECT *, CASE WHEN prev IS NULL THEN 0 WHEN value >= prev THEN value - prev ELSE value END AS d
  FROM (SELECT *, lag(value) OVER (PARTITION BY metric, job, instance ORDER BY ts) AS prev FROM {name}_once)),
{name}_w AS (
  SELECT o.metric, o.job, o.instance, g.t AS ts, count(*) AS n,
    sum(o.d) - arg_min(o.d, o.ts) AS inc, arg_min(o.value, o.ts) AS first_v,
    min(epoch_us(o.ts)) / 1e6 AS f, max(epoch_us(o.ts)) / 1e6 AS l, epoch_us(g.t) / 1e6 AS e
  FROM {name}_grid g JOIN {name}_d o ON o.ts > g.t - to_seconds({window}) AND o.ts <= g.t
  GROUP BY ALL HAVING count(*) >= 2),
{name}_x AS (
  SELECT *, l - f AS span, (l - f) / (n - 1) AS gap,
    f - (e - {window}) AS to_start, e - l AS to_end FROM {name}_w),
{name}_y AS (
  SELECT *,
    CASE WHEN to_start < gap * 1.1 THEN to_start ELSE gap / 2 END AS ext0,
    CASE WHEN to_end < gap * 1.1 THEN to_end ELSE gap / 2 END AS ext1 FROM {name}_x),
{name} AS (
  SELECT metric, job, instance, ts,
    inc * (span + CASE WHEN inc > 0 AND span * first_v / inc < ext0 THEN span * first_v / inc ELSE ext0 END
           + ext1) / span / {window} AS rate
  FROM {name}_y)"""


SELECT_SERIES_SQL = """
SELECT * FROM samples
WHERE regexp_full_match(metric, 'metrics_worker_.*') AND job = 'spark-worker'
  AND regexp_full_match(instance, '.*')"""

INSTANT_QUERY_SQL = """
WITH once AS (
  SELECT metric, job, instance, ts, max(value) AS value FROM samples
  WHERE ts > TIMESTAMP '2024-06-09 11:55:00' AND ts <= TIMESTAMP '2024-06-09 12:00:00' GROUP BY ALL)
SELECT metric, job, instance, TIMESTAMP '2024-06-09 12:00:00' AS eval_ts, max(ts) AS sample_ts,
  arg_max(value, ts) AS value
FROM once GROUP BY metric, job, instance"""

RESAMPLE_SERIES_SQL = f"WITH {grid_values()} SELECT * FROM gv"

AGGREGATE_SERIES_SQL = f"""
WITH {grid_values("metric = 'metrics_worker_coresUsed_Value'")}
SELECT ts, job, sum(value) AS sum_value, avg(value) AS avg_value, count(*) AS series_count
FROM gv GROUP BY ts, job"""

COMBINE_SERIES_SQL = f"""
WITH {grid_values("metric IN ('metrics_worker_memUsed_MB_Value', 'metrics_worker_memFree_MB_Value')")}
SELECT l.job, l.instance, l.ts, l.value + r.value AS value
FROM gv l JOIN gv r ON l.job = r.job AND l.instance = r.instance AND l.ts = r.ts
WHERE l.metric = 'metrics_worker_memUsed_MB_Value' AND r.metric = 'metrics_worker_memFree_MB_Value'"""

SCALE_SERIES_SQL = f"""
WITH {grid_values("metric = 'metrics_worker_memFree_MB_Value'")}
SELECT job, instance, ts, value / 1024 AS value FROM gv"""

FILTER_SERIES_SQL = f"""
WITH {grid_values("metric = 'spark_executor_count'")}
SELECT job, instance, ts, value FROM gv WHERE value < 1 AND NOT isnan(value)"""

ADDED_RATES = counter_rates("metric = 'metrics_executor_added_total'")
COUNTER_RATE_SQL = f"WITH {ADDED_RATES} SELECT * FROM cr"

LABEL_VALUES_SQL = """
SELECT DISTINCT 'job' AS label, job AS value FROM samples
UNION
SELECT DISTINCT 'instance', instance FROM samples"""

BAND = """CASE WHEN {v} IS NULL OR isnan({v}) THEN NULL WHEN {v} >= 0.85 THEN 'red'
       WHEN {v} >= 0.7 THEN 'yellow' ELSE 'green' END"""

THRESHOLD_BANDS_SQL = f"""
WITH {grid_values("metric = 'metrics_jvm_heap_usage_Value'")}
SELECT job, instance, ts, value, {BAND.format(v='value')} AS band FROM gv"""


def runs_of(source: str, condition: str) -> str:
    """Gaps and islands over grid points where ``condition`` holds."""
    return f"""
hits AS (
  SELECT *, (epoch_us(ts) - epoch_us(TIMESTAMP '2024-06-03 00:00:00')) // 60000000 AS k
  FROM {source} WHERE {condition}),
islands AS (SELECT *, k - row_number() OVER (PARTITION BY job, instance ORDER BY k) AS isl FROM hits),
alerting AS (
  SELECT *, min(ts) OVER (PARTITION BY job, instance, isl) AS active_since,
    CASE WHEN ts - min(ts) OVER (PARTITION BY job, instance, isl) >= INTERVAL 300 SECOND
         THEN 'firing' ELSE 'pending' END AS state
  FROM islands)"""


SUSTAINED_ALERTS_SQL = f"""
WITH {grid_values("metric = 'spark_executor_count'")}, {runs_of("gv", "value < 1 AND NOT isnan(value)")}
SELECT 'SparkExecutorFailure' AS alertname, job, instance, ts, value, state, active_since,
  'critical' AS severity
FROM alerting"""

HEAP_PCT = """
heap AS (
  SELECT u.job, u.instance, u.ts, u.value / NULLIF(x.value, 0) * 100 AS heap_pct
  FROM gv u JOIN gv x ON u.job = x.job AND u.instance = x.instance AND u.ts = x.ts
  WHERE u.metric = 'metrics_jvm_heap_used_Value' AND x.metric = 'metrics_jvm_heap_max_Value')"""
HEAP_VALUES = grid_values("metric IN ('metrics_jvm_heap_used_Value', 'metrics_jvm_heap_max_Value')")

SUSTAINED_HIGH_HEAP_SQL = f"""
WITH {HEAP_VALUES}, {HEAP_PCT}, {runs_of("heap", "heap_pct > 80 AND NOT isnan(heap_pct)")}
SELECT job, instance, ts, heap_pct, state, active_since FROM alerting"""

ALERT_INCIDENTS_SQL = f"""
WITH points AS (
  SELECT alertname, job, instance, ts, state, active_since, severity, 'Spark executor failure detected' AS summary
  FROM ({SUSTAINED_ALERTS_SQL})
  UNION ALL
  SELECT 'HighMemoryUsage', job, instance, ts, state, active_since, NULL, NULL FROM ({SUSTAINED_HIGH_HEAP_SQL}))
SELECT alertname, job, instance, active_since, min(ts) FILTER (WHERE state = 'firing') AS fired_at,
  CASE WHEN max(ts) < TIMESTAMP '2024-06-10' THEN max(ts) + INTERVAL 1 MINUTE END AS resolved_at, severity, summary
FROM points GROUP BY ALL HAVING bool_or(state = 'firing')"""
