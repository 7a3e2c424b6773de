"""Metric time-series evaluation over ``samples(metric, job, instance, ts, value)``.

A series is (metric, job, instance). Queries are evaluated on a regular grid
``t = start + k * step`` (k >= 0, t <= end). The value of a series at t is its
latest sample with ts in (t - lookback, t]; on equal ts the larger value wins
(NaN counts as largest, which is Spark's ordering for doubles).

Evaluation never orders the samples of a series inside one task and never crosses series
with the grid. Samples are first reduced to one per (series, instant), the
larger value; each is then expanded to the few grid points it can serve (at
most lookback / step of them) and the winner per (series, point) is picked by
``max_by(value, ts)``. Both steps are hash aggregations with primitive
buffers, combined map-side before their shuffles, so a hot series costs no
more than any other and nothing is sorted.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.functions.exprs import as_utc_instant, band
from tally.operators.sequence import previous_in_key

SERIES = ["metric", "job", "instance"]
HEAP_BANDS = ((0.7, "yellow"), (0.85, "red"))


def _utc(value: dt.datetime | str) -> dt.datetime:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)


def _micros(value: dt.datetime) -> int:
    value = _utc(value)
    return int(value.timestamp()) * 1_000_000 + value.microsecond


@dataclasses.dataclass(frozen=True)
class Grid:
    """Evaluation grid: points start + k*step up to end; values look back
    ``lookback`` seconds."""
    start: dt.datetime = dt.datetime(2024, 6, 3, tzinfo=dt.timezone.utc)
    end: dt.datetime = dt.datetime(2024, 6, 10, tzinfo=dt.timezone.utc)
    step: int = 60
    lookback: int = 300

    @property
    def start_us(self) -> int:
        return _micros(self.start)

    @property
    def step_us(self) -> int:
        return self.step * 1_000_000

    @property
    def last_k(self) -> int:
        return (_micros(self.end) - self.start_us) // self.step_us

    def time_of(self, k: Column) -> Column:
        return F.timestamp_micros(F.lit(self.start_us) + k.cast("long") * F.lit(self.step_us))

    def points_covered(self, ts: Column, reach_s: int) -> tuple[Column, Column]:
        """Grid indexes k with ts <= t_k < ts + reach (clamped to the grid)."""
        us = F.unix_micros(ts) - F.lit(self.start_us)
        first = F.greatest(-F.floor(-us / F.lit(self.step_us)), F.lit(0)).cast("long")
        last = F.least(F.floor((us + F.lit(reach_s * 1_000_000 - 1)) / F.lit(self.step_us)),
                       F.lit(self.last_k)).cast("long")
        return first, last

    def relevant(self, ts: Column, reach_s: int) -> Column:
        """Samples that can affect some grid point (a scan-level time filter)."""
        return (ts > as_utc_instant(self.start - dt.timedelta(seconds=reach_s))) & \
               (ts <= as_utc_instant(self.end))


DEFAULT_GRID = Grid()


def select_series(samples: DataFrame, name_regex: str | None = None, equals: Mapping[str, str] | None = None,
                  matches: Mapping[str, str] | None = None) -> DataFrame:
    """Rows whose metric fully matches ``name_regex``, whose label columns equal
    ``equals`` and fully match ``matches``. Omitted parts select everything."""
    cond = F.lit(True)
    if name_regex is not None:
        cond = cond & F.col("metric").rlike(rf"^(?:{name_regex})\z")
    for label, value in (equals or {}).items():
        cond = cond & (F.col(label) == F.lit(value))
    for label, regex in (matches or {}).items():
        cond = cond & F.col(label).rlike(rf"^(?:{regex})\z")
    return samples.where(cond)


def one_per_instant(samples: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """One sample per (series, ts): the larger value (NaN counts as largest).
    Afterwards instants are unique per series, so ``max_by``/``min_by`` over ts
    are deterministic."""
    return samples.groupBy(*keys, "ts").agg(F.max("value").alias("value"))


def _expand(samples: DataFrame, grid: Grid, reach_s: int, keys: Sequence[str] = SERIES) -> DataFrame:
    """Each sample at every grid point it can serve. Of the samples between two grid points only the latest can serve
    any (the larger value of equal instants), so only that one leaves its task."""
    first, last = grid.points_covered(F.col("ts"), reach_s)
    latest = (samples.where(grid.relevant(F.col("ts"), reach_s)).groupBy(*keys, first.alias("_k0"))
              .agg(F.max(F.struct("ts", "value")).alias("_s")).select(*keys, "_k0", "_s.ts", "_s.value"))
    return (latest.withColumn("_k1", last).where(F.col("_k0") <= F.col("_k1"))
            .withColumn("_k", F.explode(F.sequence("_k0", "_k1"))).drop("_k0", "_k1"))


def instant(samples: DataFrame, at: dt.datetime | str, lookback: int = 300,
            keys: Sequence[str] = SERIES) -> DataFrame:
    """Latest sample of each series in (at - lookback, at]."""
    at = _utc(at)
    window = samples.where((F.col("ts") > as_utc_instant(at - dt.timedelta(seconds=lookback)))
                           & (F.col("ts") <= as_utc_instant(at)))
    best = one_per_instant(window, keys).groupBy(*keys).agg(
        F.max("ts").alias("sample_ts"), F.max_by("value", "ts").alias("value"))
    return best.select(*keys, as_utc_instant(at).alias("eval_ts"), "sample_ts", "value")


def resample(samples: DataFrame, grid: Grid = DEFAULT_GRID, keys: Sequence[str] = SERIES) -> DataFrame:
    """Every series on the grid: one row per (series, t) where the series has a
    sample in (t - lookback, t]. Gaps stay gaps."""
    keys = list(keys)
    best = _expand(samples, grid, grid.lookback, keys).groupBy(*keys, "_k").agg(
        F.max_by("value", "ts").alias("value"))
    return best.select(*keys, grid.time_of(F.col("_k")).alias("ts"), "value")


def resample_wide(samples: DataFrame, columns: Mapping[str, str], grid: Grid = DEFAULT_GRID,
                  keys: Sequence[str] = ("job", "instance")) -> DataFrame:
    """Several metrics on the grid side by side: one row per (keys, t) where at
    least one of them has a value, one column per metric (``columns`` maps the
    metric name to its output column), NULL where that metric has none.
    Evaluated in a single aggregation, without joining per-metric results."""
    keys = list(keys)
    picked = samples.where(F.col("metric").isin(list(columns)))
    # Rows of other metrics have a NULL ordering and are skipped by max_by.
    aggs = [F.max_by("value", F.when(F.col("metric") == F.lit(m), F.col("ts"))).alias(out)
            for m, out in columns.items()]
    best = _expand(picked, grid, grid.lookback, [*keys, "metric"]).groupBy(*keys, "_k").agg(*aggs)
    return best.select(*keys, grid.time_of(F.col("_k")).alias("ts"), *columns.values())


def aggregate_series(v: DataFrame, by: Sequence[str] = ("job",)) -> DataFrame:
    """Sum, mean and count across series at each grid point (NaN propagates)."""
    return v.groupBy("ts", *by).agg(F.sum("value").alias("sum_value"), F.avg("value").alias("avg_value"),
                                    F.count(F.lit(1)).alias("series_count"))


def combine_series(samples: DataFrame, left: str, right: str, op: str = "+", grid: Grid = DEFAULT_GRID,
                   on: Sequence[str] = ("job", "instance")) -> DataFrame:
    """left op right per matching series and grid point; both must have a value.
    Division by zero gives NULL."""
    wide = resample_wide(samples, {left: "_l"} if left == right else {left: "_l", right: "_r"}, grid, on)
    if left == right:
        wide = wide.withColumn("_r", F.col("_l"))
    if op == "+":
        value = F.col("_l") + F.col("_r")
    elif op == "/":
        value = F.try_divide(F.col("_l"), F.col("_r"))
    else:
        raise ValueError(f"unsupported operator {op!r}")
    return (wide.where(F.col("_l").isNotNull() & F.col("_r").isNotNull())
            .select(*on, "ts", value.alias("value")))


def scale_series(v: DataFrame, factor: float) -> DataFrame:
    """Grid values multiplied by a constant (NaN stays NaN)."""
    return v.withColumn("value", F.col("value") * F.lit(factor))


_COMPARE = {"==": lambda c, k: c == k, ">": lambda c, k: c > k, "<": lambda c, k: c < k}


def passes(value: Column, op: str, k: float) -> Column:
    """Comparison in which NaN never passes (Spark orders NaN above all numbers)."""
    return _COMPARE[op](value, F.lit(k)) & ~F.isnan(value)


def filter_series(v: DataFrame, op: str = "<", k: float = 1.0) -> DataFrame:
    """Grid points whose value passes ``value op k``, values unchanged."""
    return v.where(passes(F.col("value"), op, k))


def label_values(samples: DataFrame, labels: Sequence[str] = ("job", "instance"),
                 metric: str | None = None) -> DataFrame:
    """Distinct values of each label, optionally within one metric."""
    picked = samples if metric is None else samples.where(F.col("metric") == F.lit(metric))
    pairs = F.explode(F.array(*[F.struct(F.lit(lab).alias("label"), F.col(lab).alias("value"))
                                for lab in labels]))
    return picked.select(pairs.alias("_p")).select("_p.label", "_p.value").where(F.col("value").isNotNull()) \
                 .distinct()


def threshold_bands(v: DataFrame, steps: Sequence[tuple[float, str]] = HEAP_BANDS, base: str = "green",
                    column: str = "value", out: str = "band") -> DataFrame:
    """Append a display band for ``column`` (NULL for NULL or NaN)."""
    return v.withColumn(out, band(F.col(column), steps, base))


def counter_rate(samples: DataFrame, window: int = 300, grid: Grid = DEFAULT_GRID,
                 keys: Sequence[str] = SERIES) -> DataFrame:
    """Per-second rate of counters over (t - window, t] at each grid point.

    Per series the samples are reduced to one per instant (larger value) and
    each gets its increase over the previous sample (a drop is a reset and
    counts as the new value). A window's increase is the sum of those
    increases except the first sample's. Windows with fewer than two samples
    give no row. The result is extrapolated to the window edges: an end within
    1.1 average gaps is extended to the edge, otherwise by half a gap, and the
    leading extension is capped where the counter would reach zero.
    """
    keys = list(keys)
    cell = [*keys, "_k0", "_k1"]
    # Samples that serve the same windows form a cell. Only this shuffle moves samples; later ones move cells.
    first, last = grid.points_covered(F.col("ts"), window)
    dealt = (samples.where(grid.relevant(F.col("ts"), window)).select(*keys, "ts", "value", first.alias("_k0"), last.alias("_k1"))
             .where("_k0 <= _k1").repartition(*cell))
    once = dealt.groupBy(*cell, "ts").agg(F.max("value").alias("value"))
    before = F.lag("value").over(Window.partitionBy(*cell).orderBy("ts"))
    cells = once.withColumn("_d", counter_increase(F.col("value"), before)).groupBy(*cell).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_d").alias("_inner"), F.min("ts").alias("_from"), F.max("ts").alias("_to"),
        F.min_by("value", "ts").alias("_first"), F.max_by("value", "ts").alias("_last"))
    # The grid bounds the cells of a series, so one task orders them. The first sample of a window only anchors it, so
    # nothing older than the first window is needed.
    before = F.lag("_last").over(Window.partitionBy(*keys).orderBy("_from"))
    linked = (cells.repartition(*keys).withColumn("_link", counter_increase(F.col("_first"), before))
              .withColumn("_k", F.explode(F.sequence("_k0", "_k1"))))
    per = linked.groupBy(*keys, "_k").agg(
        F.sum("_n").alias("_n"), (F.sum(F.col("_inner") + F.col("_link")) - F.min_by("_link", "_from")).alias("_increase"),
        F.min("_from").alias("_from"), F.min_by("_first", "_from").alias("_first"), F.max("_to").alias("_to"))
    rated = per.where(F.col("_n") >= 2).withColumn("rate", extrapolated_rate(
        n=F.col("_n"), increase=F.col("_increase"),
        first_s=F.unix_micros(F.col("_from")) / F.lit(1e6), first_value=F.col("_first"),
        last_s=F.unix_micros(F.col("_to")) / F.lit(1e6),
        end_s=F.unix_micros(grid.time_of(F.col("_k"))) / F.lit(1e6), window=window))
    return rated.select(*keys, grid.time_of(F.col("_k")).alias("ts"), "rate")


def counter_increase(value: Column, before: Column) -> Column:
    """Growth of a counter since the sample before; a drop is a reset and adds the new value, a first sample adds nothing."""
    return F.when(before.isNull(), 0.0).when(value >= before, value - before).otherwise(value)


def extrapolated_rate(n: Column, increase: Column, first_s: Column, first_value: Column, last_s: Column,
                      end_s: Column, window: int) -> Column:
    """Per-second rate over the window (end - window, end] from the samples'
    count, total increase, first and last instants (seconds) and first value.

    Each end of the sampled span is extended to the window edge when that is
    under 1.1 average gaps away, otherwise by half a gap; the leading extension
    is capped where the counter would have been zero.
    """
    span = last_s - first_s
    gap = F.try_divide(span, n - 1)
    to_start = first_s - (end_s - F.lit(float(window)))
    to_end = end_s - last_s
    ext_start = F.when(to_start < gap * 1.1, to_start).otherwise(gap / 2)
    to_zero = F.try_divide(span * first_value, increase)
    ext_start = F.when((increase > 0) & (to_zero < ext_start), to_zero).otherwise(ext_start)
    ext_end = F.when(to_end < gap * 1.1, to_end).otherwise(gap / 2)
    return F.try_divide(increase * (span + ext_start + ext_end), span) / F.lit(float(window))


def sustained(v: DataFrame, condition: Column, hold: int, grid: Grid = DEFAULT_GRID,
              keys: Sequence[str] = ("job", "instance")) -> DataFrame:
    """Runs of consecutive grid points where ``condition`` holds, per series.

    Appends active_since (first point of the run) and state: 'firing' once the
    run has lasted ``hold`` seconds, else 'pending'. A false or missing point
    ends a run. Points per series are bounded by the grid, so ordering them in
    one task per series is cheap.
    """
    keys = list(keys)
    k = ((F.unix_micros("ts") - F.lit(grid.start_us)) / F.lit(grid.step_us)).cast("long")
    hits = v.where(condition).withColumn("_k", k)
    island = F.col("_k") - F.row_number().over(Window.partitionBy(*keys).orderBy("_k"))
    runs = hits.withColumn("_island", island)
    since = runs.withColumn("active_since", F.min("ts").over(Window.partitionBy(*keys, "_island")))
    firing = F.unix_micros("ts") - F.unix_micros("active_since") >= F.lit(hold * 1_000_000)
    return since.withColumn("state", F.when(firing, "firing").otherwise("pending")).drop("_k", "_island")


def sustained_alerts(v: DataFrame, op: str = "<", k: float = 1.0, hold: int = 300, grid: Grid = DEFAULT_GRID,
                     alertname: str = "SparkExecutorFailure", severity: str = "critical") -> DataFrame:
    """Alert rows for grid values that satisfy ``value op k`` for ``hold`` seconds."""
    runs = sustained(v, passes(F.col("value"), op, k), hold, grid)
    return runs.select(F.lit(alertname).alias("alertname"), "job", "instance", "ts", "value", "state",
                       "active_since", F.lit(severity).alias("severity"))


def incidents(points: DataFrame, alertname: str, severity: str | None = None, summary: str | None = None,
              grid: Grid = DEFAULT_GRID) -> DataFrame:
    """One row per firing stretch of ``points``, the output of ``sustained`` or a report on it.

    An incident is resolved at the grid point after its last one; one that lasts to the end of the grid is still open
    (NULL). Stretches that never fire are left out.
    """
    spans = points.groupBy("job", "instance", "active_since").agg(
        F.min(F.when(F.col("state") == "firing", F.col("ts"))).alias("fired_at"), F.max("ts").alias("_last"))
    after = F.timestamp_micros(F.unix_micros("_last") + F.lit(grid.step_us))
    return spans.where(F.col("fired_at").isNotNull()).select(
        F.lit(alertname).alias("alertname"), "job", "instance", "active_since", "fired_at",
        F.when(F.col("_last") < grid.time_of(F.lit(grid.last_k)), after).alias("resolved_at"),
        F.lit(severity).cast("string").alias("severity"), F.lit(summary).cast("string").alias("summary"))


#: Metrics that only grow until their process restarts; all others are gauges.
COUNTERS = r"metrics_jvm_G1_.*_Generation_(count|time)_Value|metrics_executor_.*_total"


def hourly_rollup(samples: DataFrame, counters: str = COUNTERS) -> DataFrame:
    """Hourly history per series: samples, least, greatest, mean and last value, and the growth of counters.

    NaN samples are left out, and of samples at one instant the larger value counts. A counter's growth is taken
    against its previous sample, also across hours; a drop is a restart and adds the new value. Gauges have none.
    """
    once = one_per_instant(samples.where(~F.isnan("value")))
    is_counter = F.col("metric").rlike(rf"^(?s:{counters})\z")
    grown = F.when(F.col("value") >= F.col("_prev"), F.col("value") - F.col("_prev")).otherwise(F.col("value"))
    counted = previous_in_key(once.where(is_counter), SERIES, "ts", "value", "_prev").select(
        *SERIES, "ts", "value", F.when(F.col("_prev").isNull(), 0.0).otherwise(grown).alias("_growth"))
    gauges = once.where(~is_counter).select(*SERIES, "ts", "value", F.lit(None).cast("double").alias("_growth"))
    return counted.unionByName(gauges).groupBy(*SERIES, F.date_trunc("hour", "ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("samples"), F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"), F.max_by("value", "ts").alias("last_value"), F.sum("_growth").alias("increase"))
