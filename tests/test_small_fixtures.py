"""Thresholds, bands and run states on small made-up rows."""

import datetime as dt

from tally.operators import runs, sales, workforce
from tally.sources.tables import SCHEMAS


def test_high_value_threshold_is_strict(spark):
    rows = [("2024-01-01", "A", "p", 500, "N"), ("2024-01-01", "A", "p", 501, "N"),
            ("2024-01-01", "A", "p", None, "N")]
    got = sales.high_value_sales(spark.createDataFrame(rows, SCHEMAS["sales_feed"])).collect()
    assert [r["amount"] for r in got] == [501]


def test_age_bands_and_repeated_employees(spark):
    rows = [(1, "a", 29, 10, "D", "Full-time"), (2, "b", 30, 20, "D", "Full-time"),
            (3, "c", 39, 30, "D", "Full-time"), (4, "d", 40, 40, "D", "Full-time"),
            (5, "e", None, 50, "D", "Full-time"), (5, "e", None, 50, "D", "Full-time")]
    emp = spark.createDataFrame(rows, SCHEMAS["employees"])
    got = {r["age_group"]: (r["count"], r["avg_salary"]) for r in workforce.age_group_stats(emp).collect()}
    assert got == {"Young": (1, 10.0), "Middle": (2, 25.0), "Senior": (2, 45.0)}
    assert workforce.workforce_summary(emp).first()["total_employees"] == 5


def test_display_summary_rounds_half_even(spark):
    df = spark.createDataFrame([(8, 78000.125, 34.95)], "total_employees long, avg_salary double, avg_age double")
    row = workforce.display_summary(df).first()
    assert row["avg_salary_text"] == "78,000.12"


def test_run_states_activity_and_queue(spark):
    t = dt.datetime(2024, 6, 9, 23, 0)
    m = dt.timedelta(minutes=1)
    rows = [
        (1, "f", None, t, None, None, None),                   # queued, earlier snapshot
        (1, "f", "w1", t, t + m, None, None),                  # started, never ends
        (2, "f", "w2", t, t + m, t + 5 * m, True),             # finished before the instant
        (3, "g", None, t + 40 * m, None, None, None),          # queued after the instant
        (4, "g", None, t, None, None, None),                   # still pending
    ]
    states = runs.current_run_states(spark.createDataFrame(rows, SCHEMAS["runs"]))
    at = dt.datetime(2024, 6, 9, 23, 30, tzinfo=dt.timezone.utc)
    act = runs.worker_activity(states, at).first()
    assert (act["known_workers"], act["active_workers"], act["idle_workers"]) == (2, 1, 1)
    queue = {r["flow"]: (r["pending"], r["running"]) for r in runs.queue_status(states, at).collect()}
    assert queue == {"f": (0, 1), "g": (1, 0)}
    rate = {r["flow"]: r["success_rate_pct"] for r in runs.success_rate(states).collect()}
    assert rate == {"f": 100.0, "g": None}
