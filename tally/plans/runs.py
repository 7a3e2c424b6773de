"""Flow-run history jobs over ``runs`` scheduler snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tally.operators import runs as ops
from tally.sources.tables import read_table


def _states(spark: SparkSession, root: str) -> DataFrame:
    return ops.current_run_states(read_table(spark, root, "runs"))


def run_load_history(spark: SparkSession, root: str) -> DataFrame:
    """Load of the scheduler minute by minute."""
    return ops.load_history(read_table(spark, root, "runs"))


def run_cluster_load(spark: SparkSession, root: str) -> DataFrame:
    """Every finished run beside the cluster's condition, to tell strained machines from faulty jobs."""
    return ops.cluster_load(read_table(spark, root, "runs"), read_table(spark, root, "samples"))


def run_success_rate(spark: SparkSession, root: str) -> DataFrame:
    return ops.success_rate(_states(spark, root))


def run_durations(spark: SparkSession, root: str) -> DataFrame:
    return ops.durations(_states(spark, root))


def worker_activity(spark: SparkSession, root: str) -> DataFrame:
    return ops.worker_activity(_states(spark, root), ops.DEFAULT_AT)


def queue_status(spark: SparkSession, root: str) -> DataFrame:
    return ops.queue_status(_states(spark, root), ops.DEFAULT_AT)


def daily_flow_health(spark: SparkSession, root: str) -> DataFrame:
    return ops.daily_flow_health(_states(spark, root))


def run_queue_wait_trend(spark: SparkSession, root: str) -> DataFrame:
    return ops.queue_wait_trend(read_table(spark, root, "runs"))


STATES = """
states AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY
      (worker IS NOT NULL)::INT + (started_at IS NOT NULL)::INT + (ended_at IS NOT NULL)::INT
        + (succeeded IS NOT NULL)::INT DESC,
      ended_at DESC NULLS LAST, started_at DESC NULLS LAST,
      CASE WHEN succeeded THEN 2 WHEN NOT succeeded THEN 1 ELSE 0 END DESC,
      flow DESC NULLS LAST, worker DESC NULLS LAST, queued_at DESC NULLS LAST) AS rn
    FROM runs) WHERE rn = 1)"""

SECONDS = "(epoch_us({a}) - epoch_us({b})) / 1e6"
AT = "TIMESTAMP '2024-06-09 23:30:00'"

RUN_HISTORY_MERGE_SQL = f"WITH {STATES} SELECT * FROM states"

RUN_SUCCESS_RATE_SQL = f"""
WITH {STATES}
SELECT flow, count(*) AS total_runs, count(succeeded) AS finished_runs,
  count(*) FILTER (WHERE succeeded) AS succeeded_runs,
  100.0 * count(*) FILTER (WHERE succeeded) / NULLIF(count(succeeded), 0) AS success_rate_pct
FROM states GROUP BY flow"""

RUN_DURATIONS_SQL = f"""
WITH {STATES}
SELECT flow, count({SECONDS.format(a='ended_at', b='started_at')}) AS timed_runs,
  avg({SECONDS.format(a='ended_at', b='started_at')}) AS mean_duration_s,
  max({SECONDS.format(a='ended_at', b='started_at')}) AS max_duration_s,
  avg({SECONDS.format(a='started_at', b='queued_at')}) AS mean_wait_s
FROM states GROUP BY flow"""

WORKER_ACTIVITY_SQL = f"""
WITH {STATES},
w AS (
  SELECT worker, bool_or(coalesce(started_at <= {AT} AND (ended_at IS NULL OR ended_at > {AT}), false)) AS busy
  FROM states WHERE worker IS NOT NULL GROUP BY worker)
SELECT {AT} AS eval_ts, count(*) AS known_workers, count(*) FILTER (WHERE busy) AS active_workers,
  count(*) - count(*) FILTER (WHERE busy) AS idle_workers
FROM w"""

QUEUE_STATUS_SQL = f"""
WITH {STATES}
SELECT flow,
  count(*) FILTER (WHERE queued_at <= {AT} AND (started_at IS NULL OR started_at > {AT})) AS pending,
  count(*) FILTER (WHERE started_at <= {AT} AND (ended_at IS NULL OR ended_at > {AT})) AS running
FROM states GROUP BY flow"""

DAILY_FLOW_HEALTH_SQL = f"""
WITH {STATES}
SELECT CAST(queued_at AS DATE) AS day, flow, count(*) AS runs, count(succeeded) AS finished,
  count(*) FILTER (WHERE succeeded) AS succeeded,
  100.0 * count(*) FILTER (WHERE succeeded) / NULLIF(count(succeeded), 0) AS success_rate_pct,
  avg({SECONDS.format(a='ended_at', b='started_at')}) AS mean_duration_s
FROM states GROUP BY 1, 2"""

RUN_QUEUE_WAIT_TREND_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY
      (worker IS NOT NULL)::INT + (started_at IS NOT NULL)::INT + (ended_at IS NOT NULL)::INT
        + (succeeded IS NOT NULL)::INT DESC,
      ended_at DESC NULLS LAST, started_at DESC NULLS LAST,
      CASE WHEN succeeded THEN 2 WHEN NOT succeeded THEN 1 ELSE 0 END DESC, queued_at DESC, flow DESC) AS latest
  FROM runs),
waits AS (
  SELECT date_trunc('hour', queued_at) AS hour, flow, {SECONDS.format(a='started_at', b='queued_at')} AS wait
  FROM ranked WHERE latest = 1),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY hour, flow ORDER BY wait NULLS LAST) AS place,
    count(wait) OVER (PARTITION BY hour, flow) AS started
  FROM waits)
SELECT hour, flow, count(*) AS runs, count(wait) AS started_runs, avg(wait) AS mean_wait_s,
  min(wait) FILTER (WHERE 100 * place >= 95 * started) AS p95_wait_s
FROM placed GROUP BY hour, flow"""


RUN_LOAD_HISTORY_SQL = """
WITH states AS (
  SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY
    (worker IS NOT NULL)::INT + (started_at IS NOT NULL)::INT + (ended_at IS NOT NULL)::INT + (succeeded IS NOT NULL)::INT DESC,
    ended_at DESC NULLS LAST, started_at DESC NULLS LAST, succeeded DESC NULLS LAST, queued_at DESC, flow DESC,
    worker DESC NULLS LAST) = 1),
points AS (SELECT unnest(generate_series(TIMESTAMP '2024-06-03', TIMESTAMP '2024-06-10', INTERVAL 1 MINUTE)) AS ts),
load AS (
  SELECT p.ts, count(*) FILTER (WHERE queued_at <= p.ts AND (started_at IS NULL OR started_at > p.ts)) AS pending,
    count(*) FILTER (WHERE started_at <= p.ts AND (ended_at IS NULL OR ended_at > p.ts)) AS running,
    count(DISTINCT worker) FILTER (WHERE started_at <= p.ts AND (ended_at IS NULL OR ended_at > p.ts)) AS active_workers
  FROM points p LEFT JOIN states ON queued_at <= p.ts OR started_at <= p.ts GROUP BY p.ts)
SELECT *, (SELECT count(DISTINCT worker) FROM states) - active_workers AS idle_workers FROM load"""

RUN_CLUSTER_LOAD_SQL = f"""
WITH states AS (
  SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY
    (worker IS NOT NULL)::INT + (started_at IS NOT NULL)::INT + (ended_at IS NOT NULL)::INT + (succeeded IS NOT NULL)::INT DESC,
    ended_at DESC NULLS LAST, started_at DESC NULLS LAST, succeeded DESC NULLS LAST, queued_at DESC, flow DESC) = 1),
readings AS (SELECT metric, job, instance, ts, max(value) AS value FROM samples WHERE NOT isnan(value) GROUP BY ALL)
SELECT run_id, flow, succeeded, {SECONDS.format(a='ended_at', b='started_at')} AS duration_s,
  avg(value) FILTER (metric = 'metrics_jvm_heap_usage_Value') AS mean_heap_usage,
  max(value) FILTER (metric = 'metrics_jvm_heap_usage_Value') AS peak_heap_usage,
  max(value) FILTER (metric = 'metrics_jvm_system_LoadAverage_Value') AS peak_load,
  count(*) FILTER (metric = 'up' AND value = 0) AS failed_scrapes
FROM states LEFT JOIN readings ON ts BETWEEN started_at AND ended_at
WHERE started_at IS NOT NULL AND ended_at IS NOT NULL
GROUP BY run_id, flow, succeeded, started_at, ended_at"""
