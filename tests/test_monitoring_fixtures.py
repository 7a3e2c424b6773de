"""Monitoring reports on small made-up series: target counts, series
matching on labels, zero divisors, stacking and status at an instant."""

import datetime as dt

import pytest

from tally.operators import metrics as m
from tally.operators import monitoring as mon

T0 = dt.datetime(2024, 6, 3)
GRID = m.Grid(start=T0, end=T0 + dt.timedelta(minutes=2), step=60, lookback=300)


def _samples(spark, rows):
    full = [(metric, job, inst, T0 + dt.timedelta(seconds=s), float(v)) for metric, job, inst, s, v in rows]
    return spark.createDataFrame(full, "metric string, job string, instance string, ts timestamp, value double")


def test_known_and_live_targets(spark):
    df = _samples(spark, [("up", "w", "a", 0, 1), ("up", "w", "b", 0, 1), ("up", "w", "c", 0, 0)])
    got = {(r["ts"], r["job"]): (r["known_targets"], r["live_targets"])
           for r in mon.component_counts(df, GRID).collect()}
    assert got[(T0, "w")] == (3, 2)


def test_combination_needs_both_sides_on_the_same_labels(spark):
    used, free = "metrics_worker_memUsed_MB_Value", "metrics_worker_memFree_MB_Value"
    df = _samples(spark, [(used, "w", "a", 0, 3), (used, "w", "b", 0, 1), (free, "w", "a", 0, 1)])
    got = m.combine_series(df, used, free, "+", GRID).where("ts = timestamp'2024-06-03 00:00:00'").collect()
    assert [(r["instance"], r["value"]) for r in got] == [("a", 4.0)]


def test_utilization_with_zero_capacity_has_no_band(spark):
    df = _samples(spark, [("metrics_worker_coresUsed_Value", "w", "a", 0, 0),
                          ("metrics_worker_coresFree_Value", "w", "a", 0, 0),
                          ("metrics_worker_memUsed_MB_Value", "w", "a", 0, 900),
                          ("metrics_worker_memFree_MB_Value", "w", "a", 0, 100)])
    row = mon.worker_utilization(df, GRID).where("ts = timestamp'2024-06-03 00:00:00'").first()
    assert row["core_ratio"] is None and row["core_band"] is None
    assert row["mem_ratio"] == pytest.approx(0.9) and row["mem_band"] == "red"


def test_memory_areas_stack_in_order(spark):
    df = _samples(spark, [("metrics_jvm_pools_G1_Eden_Space_used_Value", "j", "a", 0, 10),
                          ("metrics_jvm_pools_G1_Old_Gen_used_Value", "j", "a", 0, 5),
                          ("metrics_jvm_heap_used_Value", "j", "a", 0, 20)])
    got = {r["area"]: (r["value"], r["stacked"]) for r in
           mon.memory_breakdown(df, GRID).where("ts = timestamp'2024-06-03 00:00:00'").collect()}
    assert got == {"eden": (10.0, 10.0), "old": (5.0, 15.0), "heap_used": (20.0, None)}


def test_status_uses_latest_sample_in_lookback(spark):
    df = _samples(spark, [("up", "w", "a", 0, 1), ("up", "w", "a", 100, 0), ("up", "w", "b", 0, 1),
                          ("up", "m", "c", -400, 1)])
    got = {(r["Component"], r["Instance"]): r["Status"]
           for r in mon.component_status(df, T0 + dt.timedelta(seconds=120), 300).collect()}
    assert got == {("w", "a"): "DOWN", ("w", "b"): "UP"}


def test_heap_percent_skips_zero_maximum(spark):
    df = _samples(spark, [("metrics_jvm_heap_used_Value", "j", "a", 0, 90),
                          ("metrics_jvm_heap_max_Value", "j", "a", 0, 100),
                          ("metrics_jvm_heap_used_Value", "j", "b", 0, 90),
                          ("metrics_jvm_heap_max_Value", "j", "b", 0, 0)])
    got = {r["instance"] for r in mon.high_heap_usage(df, GRID).collect()}
    assert got == {"a"}
