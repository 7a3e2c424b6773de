"""Flow-run history: success rates, durations, worker activity and queue
state. Every statistic first folds scheduler snapshots into one current state
per run_id (see ``merge.current_run_states``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.functions.exprs import as_utc_instant, utc_date
from tally.operators.merge import current_run_states
from tally.operators.metrics import DEFAULT_GRID, Grid, one_per_instant

HEAP_USAGE, SYSTEM_LOAD = "metrics_jvm_heap_usage_Value", "metrics_jvm_system_LoadAverage_Value"
DEFAULT_AT = dt.datetime(2024, 6, 9, 23, 30, tzinfo=dt.timezone.utc)


def seconds_between(later: str, earlier: str) -> Column:
    """later - earlier in seconds with microsecond precision (NULL if either is)."""
    return (F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))) / F.lit(1_000_000.0)


def _rate(num: Column, den: Column) -> Column:
    return F.try_divide(num * F.lit(100.0), den)


def success_rate(states: DataFrame) -> DataFrame:
    """Per flow: runs, finished runs, successes and the success percentage."""
    per = states.groupBy("flow").agg(
        F.count(F.lit(1)).alias("total_runs"), F.count("succeeded").alias("finished_runs"),
        F.count_if("succeeded").alias("succeeded_runs"))
    return per.withColumn("success_rate_pct", _rate(F.col("succeeded_runs"), F.col("finished_runs")))


def durations(states: DataFrame) -> DataFrame:
    """Per flow: timed runs, mean and longest duration, and mean wait before start (seconds)."""
    d = states.select("flow", seconds_between("ended_at", "started_at").alias("_d"),
                      seconds_between("started_at", "queued_at").alias("_w"))
    return d.groupBy("flow").agg(F.count("_d").alias("timed_runs"), F.avg("_d").alias("mean_duration_s"),
                                 F.max("_d").alias("max_duration_s"), F.avg("_w").alias("mean_wait_s"))


def _active(at: Column) -> Column:
    return (F.col("started_at") <= at) & (F.col("ended_at").isNull() | (F.col("ended_at") > at))


def worker_activity(states: DataFrame, at: dt.datetime | str = DEFAULT_AT) -> DataFrame:
    """Known, active and idle workers at ``at`` (a run that never ends keeps its
    worker active)."""
    now = as_utc_instant(at)
    per = (states.where(F.col("worker").isNotNull()).groupBy("worker")
           .agg(F.max(F.coalesce(_active(now), F.lit(False)).cast("int")).alias("_busy")))
    return per.agg(F.count(F.lit(1)).alias("known_workers"), F.sum("_busy").cast("long").alias("active_workers")) \
        .select(now.alias("eval_ts"), "known_workers", F.coalesce("active_workers", F.lit(0)).alias("active_workers"),
                (F.col("known_workers") - F.coalesce("active_workers", F.lit(0))).alias("idle_workers"))


def queue_status(states: DataFrame, at: dt.datetime | str = DEFAULT_AT) -> DataFrame:
    """Pending and running runs per flow at ``at``; flows with none show zeros."""
    now = as_utc_instant(at)
    pending = (F.col("queued_at") <= now) & (F.col("started_at").isNull() | (F.col("started_at") > now))
    return states.groupBy("flow").agg(F.count_if(F.coalesce(pending, F.lit(False))).alias("pending"),
                                      F.count_if(F.coalesce(_active(now), F.lit(False))).alias("running"))


def daily_flow_health(states: DataFrame) -> DataFrame:
    """Per UTC day of queueing and flow: runs, finished, succeeded, success rate
    and mean duration."""
    per = states.groupBy(utc_date("queued_at").alias("day"), "flow").agg(
        F.count(F.lit(1)).alias("runs"), F.count("succeeded").alias("finished"),
        F.count_if("succeeded").alias("succeeded"),
        F.avg(seconds_between("ended_at", "started_at")).alias("mean_duration_s"))
    return per.select("day", "flow", "runs", "finished", "succeeded",
                      _rate(F.col("succeeded"), F.col("finished")).alias("success_rate_pct"), "mean_duration_s")


__all__ = ["current_run_states", "success_rate", "durations", "worker_activity", "queue_status",
           "daily_flow_health", "seconds_between"]


def queue_wait_trend(runs: DataFrame) -> DataFrame:
    """Per flow and UTC hour of queueing: runs, runs started so far, mean and 95th-percentile wait before the start.

    Takes raw snapshots. The percentile is always a real wait; its buffers hold the distinct waits of one flow and
    hour and are combined before the shuffle.
    """
    waits = current_run_states(runs, ties=("queued_at", "flow")).select(
        F.date_trunc("hour", "queued_at").alias("hour"), "flow", seconds_between("started_at", "queued_at").alias("_w"))
    return waits.groupBy("hour", "flow").agg(
        F.count(F.lit(1)).alias("runs"), F.count("_w").alias("started_runs"), F.avg("_w").alias("mean_wait_s"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY _w)").alias("p95_wait_s"))


def load_history(runs: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Runs waiting and running and workers busy and idle at every point of ``grid``, also where nothing happens.

    Takes raw snapshots. Starts and ends are summed per point first, so no run is repeated for the points it covers,
    and the running sums go over one row per point (and worker) whatever the number of runs.
    """
    states = current_run_states(runs, ties=("queued_at", "flow", "worker"))
    # The first point at or after a time; what was open before the grid begins is open at its first point.
    point = lambda ts: F.when(F.col(ts).isNotNull(), F.greatest(
        -F.floor(-(F.unix_micros(ts) - grid.start_us) / F.lit(grid.step_us)), F.lit(0))).alias("k")
    change = lambda ts, kind, by: F.struct(point(ts), F.lit(kind).alias("kind"), F.lit(by).cast("long").alias("by"))

    def changes(kind: str, start: str, end: str) -> DataFrame:
        open_ = F.col(end).isNull() | (F.col(end) > F.col(start))
        return (states.where(F.col(start).isNotNull() & open_)
                .select("worker", F.inline(F.array(change(start, kind, 1), change(end, kind, -1)))).where(F.col("k") <= grid.last_k))

    running = changes("running", "started_at", "ended_at")
    # A worker is busy from when its open runs leave zero until they return to it.
    open_runs = F.sum("by").over(Window.partitionBy("worker").orderBy("k"))
    busy = (running.where("worker IS NOT NULL").groupBy("worker", "k").agg(F.sum("by").alias("by"))
            .select("worker", "k", "by", (open_runs > 0).cast("long").alias("now"), (open_runs - F.col("by") > 0).cast("long").alias("before"))
            .select("k", F.lit("active").alias("kind"), (F.col("now") - F.col("before")).alias("by")))
    every = changes("pending", "queued_at", "started_at").unionByName(running).select("k", "kind", "by").unionByName(busy)
    per_point = (every.groupBy("k").agg(*(F.sum(F.when(F.col("kind") == kind, F.col("by"))).alias(kind) for kind in ("pending", "running", "active"))))
    upto = Window.orderBy("k")  # one row per point of the grid
    total = lambda kind: F.coalesce(F.sum(kind).over(upto), F.lit(0)).alias(kind)
    points = states.sparkSession.range(grid.last_k + 1).withColumnRenamed("id", "k").join(per_point, "k", "left")
    known = states.agg(F.count_distinct("worker").alias("known"))
    return (points.select("k", total("pending"), total("running"), total("active")).crossJoin(F.broadcast(known))
            .select(grid.time_of(F.col("k")).alias("ts"), "pending", "running", F.col("active").alias("active_workers"),
                    (F.col("known") - F.col("active")).alias("idle_workers")))


def cluster_load(runs: DataFrame, samples: DataFrame, bucket: int = 60) -> DataFrame:
    """Heap usage, load and failed scrapes of the whole cluster while each finished run ran, start and end included.

    Takes raw snapshots and samples. Buckets of ``bucket`` seconds that lie inside a run count as one row each; single
    samples are looked up only in the buckets where the run starts and ends. NaN values don't count, and of several values
    of a series at one instant only the largest does. Runs without samples keep their row.
    """
    width = bucket * 1_000_000
    known = one_per_instant(samples.where(F.col("metric").isin("up", HEAP_USAGE, SYSTEM_LOAD) & ~F.isnan("value")))
    of = lambda metric: F.when(F.col("metric") == metric, F.col("value"))
    instants = known.groupBy(F.unix_micros("ts").alias("us")).agg(
        F.sum(of(HEAP_USAGE)).alias("heap"), F.count(of(HEAP_USAGE)).alias("heaps"), F.max(of(HEAP_USAGE)).alias("heap_peak"),
        F.max(of(SYSTEM_LOAD)).alias("load_peak"), F.count_if(of("up") == 0).alias("failed")).withColumn("bucket", F.floor(F.col("us") / width))
    combined = [F.sum("heap").alias("heap"), F.sum("heaps").alias("heaps"), F.max("heap_peak").alias("heap_peak"),
                F.max("load_peak").alias("load_peak"), F.sum("failed").alias("failed")]

    finished = current_run_states(runs, ties=("queued_at", "flow")).where("started_at IS NOT NULL AND ended_at IS NOT NULL")
    span = finished.select("run_id", F.unix_micros("started_at").alias("start"), F.unix_micros("ended_at").alias("end")).where("start <= end")
    covered = span.withColumn("bucket", F.explode(F.sequence(F.floor(F.col("start") / width), F.floor(F.col("end") / width))))
    inside = (F.col("bucket") * width >= F.col("start")) & ((F.col("bucket") + 1) * width <= F.col("end"))
    whole = covered.where(inside).join(instants.groupBy("bucket").agg(*combined), "bucket")
    edges = covered.where(~inside).join(instants, "bucket").where(F.col("us").between(F.col("start"), F.col("end"))).drop("us")
    load = whole.unionByName(edges).groupBy("run_id").agg(*combined)
    return finished.join(load, "run_id", "left").select(
        "run_id", "flow", "succeeded", seconds_between("ended_at", "started_at").alias("duration_s"),
        F.try_divide("heap", "heaps").alias("mean_heap_usage"), F.col("heap_peak").alias("peak_heap_usage"),
        F.col("load_peak").alias("peak_load"), F.coalesce("failed", F.lit(0)).alias("failed_scrapes"))
