"""Metric time-series jobs against their DuckDB statements, plus hand-made
series for resets, gaps, boundaries and alert holds."""

import datetime as dt
import random

import pytest
from helpers import check_against_sql

from tally.operators import metrics as m
from tally.plans import metrics as jobs

CASES = [
    ("select_series", jobs.SELECT_SERIES_SQL),
    ("instant_query", jobs.INSTANT_QUERY_SQL),
    ("resample_series", jobs.RESAMPLE_SERIES_SQL),
    ("aggregate_series", jobs.AGGREGATE_SERIES_SQL),
    ("combine_series", jobs.COMBINE_SERIES_SQL),
    ("scale_series", jobs.SCALE_SERIES_SQL),
    ("filter_series", jobs.FILTER_SERIES_SQL),
    ("counter_rate", jobs.COUNTER_RATE_SQL),
    ("label_values", jobs.LABEL_VALUES_SQL),
    ("threshold_bands", jobs.THRESHOLD_BANDS_SQL),
    ("sustained_alerts", jobs.SUSTAINED_ALERTS_SQL),
    ("sustained_high_heap", jobs.SUSTAINED_HIGH_HEAP_SQL),
]
IDS = [c[0] for c in CASES]


@pytest.mark.parametrize("name,sql", CASES, ids=IDS)
def test_matches_sql_small(spark, small, name, sql):
    check_against_sql(getattr(jobs, name)(spark, small), small, sql, name)


@pytest.mark.parametrize("name,sql", CASES, ids=IDS)
def test_matches_sql_odd_rows(spark, odd, name, sql):
    check_against_sql(getattr(jobs, name)(spark, odd), odd, sql, name)


T0 = dt.datetime(2024, 1, 1)


def _series(spark, points, metric="c", job="j", instance="i"):
    rows = [(metric, job, instance, T0 + dt.timedelta(seconds=s), float(v)) for s, v in points]
    return spark.createDataFrame(rows, "metric string, job string, instance string, ts timestamp, value double")


def _grid(end_s, step=60, lookback=300):
    return m.Grid(start=T0, end=T0 + dt.timedelta(seconds=end_s), step=step, lookback=lookback)


def test_counter_rate_with_reset(spark):
    df = _series(spark, [(10, 100), (20, 110), (30, 120), (40, 5), (50, 15), (60, 25)])
    got = m.counter_rate(df, window=60, grid=_grid(60)).collect()
    assert len(got) == 1 and got[0]["rate"] == pytest.approx(0.9)


def test_counter_rate_caps_leading_extension(spark):
    df = _series(spark, [(40, 2), (50, 12), (60, 22)])
    got = m.counter_rate(df, window=60, grid=_grid(60)).collect()
    assert got[0]["rate"] == pytest.approx(22 / 60)


def test_counter_rate_needs_two_samples(spark):
    df = _series(spark, [(30, 7)])
    assert m.counter_rate(df, window=60, grid=_grid(60)).count() == 0


def test_counter_rate_equals_a_plain_loop(spark):
    """Made-up counter with repeats, resets and gaps; the window is no multiple of the step."""
    rng = random.Random(5)
    points = [(s, rng.randrange(40)) for s in rng.choices([*range(-120, 400), *range(700, 1500)], k=220)]
    window, grid = 100, _grid(1500, step=45)
    once = sorted({s: max(v for t, v in points if t == s) for s, _ in points}.items())
    want = {}
    for end in range(0, 1501, 45):
        seen = [(s, v) for s, v in once if end - window < s <= end]
        if len(seen) < 2:
            continue
        (first, value), last, gap = seen[0], seen[-1][0], (seen[-1][0] - seen[0][0]) / (len(seen) - 1)
        growth = sum(b - a if b >= a else b for (_, a), (_, b) in zip(seen, seen[1:]))
        start = first - (end - window) if first - (end - window) < 1.1 * gap else gap / 2
        start = min(start, (last - first) * value / growth) if growth else start
        stop = end - last if end - last < 1.1 * gap else gap / 2
        want[T0 + dt.timedelta(seconds=end)] = growth * (last - first + start + stop) / (last - first) / window
    rates = m.counter_rate(_series(spark, points), window, grid)
    assert {r["ts"]: r["rate"] for r in rates.collect()} == pytest.approx(want)


def test_counter_rate_shuffles_samples_once(spark, small):
    plan = jobs.counter_rate(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and plan.count("Exchange hashpartitioning") == 2


def test_lookback_excludes_its_start(spark):
    df = _series(spark, [(0, 1)])
    grid = m.Grid(start=T0, end=T0 + dt.timedelta(seconds=600), step=1, lookback=300)
    ts = {r["ts"] for r in m.resample(df, grid).collect()}
    assert T0 + dt.timedelta(seconds=299) in ts and T0 + dt.timedelta(seconds=300) not in ts


def test_equal_instants_keep_larger_value(spark):
    df = _series(spark, [(0, 1), (0, 3), (0, float("nan"))])
    got = m.resample(df, _grid(0)).collect()
    assert len(got) == 1 and got[0]["value"] != got[0]["value"]


def test_alert_pending_then_firing(spark):
    values = [1] + [0] * 7 + [1]
    df = _series(spark, [(60 * i, v) for i, v in enumerate(values)], metric="spark_executor_count")
    grid = m.Grid(start=T0, end=T0 + dt.timedelta(minutes=8), step=60, lookback=59)
    rows = m.sustained_alerts(m.resample(df, grid), "<", 1, hold=300, grid=grid).collect()
    states = {int((r["ts"] - T0).total_seconds() // 60): r["state"] for r in rows}
    assert states == {1: "pending", 2: "pending", 3: "pending", 4: "pending", 5: "pending",
                      6: "firing", 7: "firing"}
    assert {r["active_since"] for r in rows} == {T0 + dt.timedelta(minutes=1)}


def test_bands_at_boundaries(spark):
    df = spark.createDataFrame([(0.69,), (0.7,), (0.85,), (float("nan"),), (None,)], "value double")
    got = [r["band"] for r in m.threshold_bands(df).collect()]
    assert got == ["green", "yellow", "red", None, None]


def test_regex_must_match_whole_label(spark):
    df = _series(spark, [(0, 1)], job="worker")
    assert m.select_series(df, matches={"job": "work"}).count() == 0
    assert m.select_series(df, matches={"job": "work.*"}).count() == 1
