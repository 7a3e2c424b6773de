"""Cleaned sales, segment history, hourly samples, incidents and queue waits."""

import datetime as dt

import pytest
from helpers import check_against_sql

from tally.operators import commerce, metrics, runs
from tally.operators.cleaning import judge_transactions, one_row_per_sale
from tally.plans import commerce as commerce_jobs
from tally.plans import metrics as metric_jobs
from tally.plans import runs as run_jobs
from tally.plans import storage
from tally.sources.tables import SCHEMAS, read_table

CASES = [
    (run_jobs.run_queue_wait_trend, run_jobs.RUN_QUEUE_WAIT_TREND_SQL),
    (metric_jobs.alert_incidents, metric_jobs.ALERT_INCIDENTS_SQL),
    (storage.metrics_rollup, storage.METRICS_ROLLUP_SQL),
    (storage.transactions_clean_load, storage.TRANSACTIONS_CLEAN_LOAD_SQL),
    (storage.segment_sales_history, storage.SEGMENT_SALES_HISTORY_SQL),
    (run_jobs.run_load_history, run_jobs.RUN_LOAD_HISTORY_SQL),
    (commerce_jobs.products_bought_together, commerce_jobs.PRODUCTS_BOUGHT_TOGETHER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("tables", ["small", "odd"])
def test_matches_sql(spark, request, tables, job, sql):
    root = request.getfixturevalue(tables)
    check_against_sql(job(spark, root), root, sql, job.__name__)


def at(minute: float, day: int = 3) -> dt.datetime:
    return dt.datetime(2024, 6, day, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute)


def test_wait_percentile_is_a_real_wait(spark):
    rows = [(i, "f", "w", at(0), at(0) + dt.timedelta(seconds=i), None, None) for i in range(1, 21)]
    rows.append((21, "f", None, at(59), None, None, None))
    found = runs.queue_wait_trend(spark.createDataFrame(rows, SCHEMAS["runs"])).collect()
    assert [tuple(r)[2:] for r in found] == [(21, 20, 10.5, 19.0)]


def test_incident_fires_after_the_hold_and_ends_at_the_next_point(spark):
    values = [(1.0 if minute in (0, 8) else 0.0) for minute in range(12)]
    v = spark.createDataFrame([("up", "j", "i", at(m), value) for m, value in enumerate(values)], SCHEMAS["samples"])
    alerts = metrics.sustained_alerts(v)
    minutes = [[(t.minute) for t in r[3:6]] for r in metrics.incidents(alerts, "a").collect()]
    assert minutes == [[1, 6, 8]]


def test_counter_growth_crosses_hours_and_restarts(spark):
    rows = [("metrics_executor_added_total", "j", "i", at(m), v) for m, v in [(58, 5.0), (59, 7.0), (60, 10.0), (61, 2.0)]]
    rows += [("gauge", "j", "i", at(1), float("nan")), ("gauge", "j", "i", at(2), 4.0), ("gauge", "j", "i", at(2), 3.0)]
    found = metrics.hourly_rollup(spark.createDataFrame(rows, SCHEMAS["samples"])).collect()
    assert sorted((r.metric, r.samples, r.last_value, r.increase) for r in found) == [
        ("gauge", 1, 4.0, None), ("metrics_executor_added_total", 2, 2.0, 5.0), ("metrics_executor_added_total", 2, 7.0, 2.0)]


def test_cleaning_names_reasons_and_is_stable(spark):
    catalog = spark.createDataFrame([("Tea",), ("tea",), ("Mug",)], "product string")
    rows = [("1", " TEA ", None, "Online", 1, 2.0, 0.0, at(0), "c"), ("1", "tea", "West", "Online", 1, 2.0, 0.0, at(0), "c"),
            ("2", "Jar", None, None, 1, 2.0, 0.0, at(0), None), ("3", "mug", None, None, 1, float("nan"), 0.0, at(0), None),
            ("4", " TEA ", None, None, 0, 2.0, 0.0, at(0), None), (None, "Mug", None, None, 1, 2.0, 0.0, at(0), None)]
    tx = spark.createDataFrame(rows, SCHEMAS["shop_transactions"])
    judged = judge_transactions(tx, catalog)
    assert sorted((r.reason for r in judged.collect() if r.reason)) == ["missing transaction_id", "missing unit_price", "unknown product"]
    usable = judged.where("reason IS NULL").withColumn("product", judged.catalog_product).select(tx.columns)
    clean = one_row_per_sale(usable)
    found = sorted(map(tuple, clean.collect()))
    assert [(r[0], r[1], r[2]) for r in found] == [("1", "tea", "West"), ("4", "Tea", None)]
    again = judge_transactions(clean, catalog)
    assert again.where("reason IS NOT NULL OR product != catalog_product").isEmpty()


def test_segment_is_that_of_the_time_of_sale(spark):
    tx = spark.createDataFrame([(str(m), "p", None, None, 1, 10.0, 0.0, at(m), customer)
                                for m, customer in [(0, "c"), (5, "c"), (9, "c"), (9, None)]], SCHEMAS["shop_transactions"])
    profiles = spark.createDataFrame([("c", "n", None, "old", "r", at(5)), ("c", "n", None, "new", "r", at(6))],
                                     SCHEMAS["customer_profiles"])
    found = {r.segment: (r.transactions, r.customers, r.revenue_share_pct) for r in commerce.segment_sales(tx, profiles).collect()}
    assert found == {None: (2, 1, 50.0), "old": (1, 1, 25.0), "new": (1, 1, 25.0)}


def test_load_agrees_with_activity_and_queue_at_any_point(spark, medium):
    history = {r.ts: r for r in run_jobs.run_load_history(spark, medium).collect()}
    assert len(history) == 7 * 24 * 60 + 1
    states = runs.current_run_states(read_table(spark, medium, "runs"), ties=("queued_at", "flow", "worker"))
    for ts in sorted(history)[777::4000]:
        now = ts.replace(tzinfo=dt.timezone.utc)
        workers = runs.worker_activity(states, now).first()
        queue = runs.queue_status(states, now).groupBy().sum("pending", "running").first()
        assert (history[ts].active_workers, history[ts].idle_workers) == (workers.active_workers, workers.idle_workers)
        assert (history[ts].pending, history[ts].running) == tuple(queue)
