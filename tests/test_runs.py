"""Run-history statistics against their DuckDB statements."""

import pytest
from helpers import check_against_sql

from tally.operators.merge import current_run_states
from tally.plans import runs as jobs
from tally.sources.tables import read_table

CASES = [
    ("run_success_rate", jobs.RUN_SUCCESS_RATE_SQL),
    ("run_durations", jobs.RUN_DURATIONS_SQL),
    ("worker_activity", jobs.WORKER_ACTIVITY_SQL),
    ("queue_status", jobs.QUEUE_STATUS_SQL),
    ("daily_flow_health", jobs.DAILY_FLOW_HEALTH_SQL),
]
IDS = [c[0] for c in CASES]


@pytest.mark.parametrize("name,sql", CASES, ids=IDS)
def test_matches_sql_small(spark, small, name, sql):
    check_against_sql(getattr(jobs, name)(spark, small), small, sql, name)


@pytest.mark.parametrize("name,sql", CASES, ids=IDS)
def test_matches_sql_odd_rows(spark, odd, name, sql):
    check_against_sql(getattr(jobs, name)(spark, odd), odd, sql, name)


def test_current_states_match_sql(spark, odd):
    check_against_sql(current_run_states(read_table(spark, odd, "runs")), odd, jobs.RUN_HISTORY_MERGE_SQL)


def test_fold_is_order_and_batch_independent(spark, small):
    runs = read_table(spark, small, "runs")
    whole = current_run_states(runs)
    first, second = runs.randomSplit([0.5, 0.5], seed=7)
    batched = current_run_states(current_run_states(second).unionByName(current_run_states(first)))
    assert sorted(map(tuple, whole.collect()), key=repr) == sorted(map(tuple, batched.collect()), key=repr)


@pytest.mark.parametrize("name", ["small", "medium", "odd"])
def test_cluster_load(spark, name, request):
    root = request.getfixturevalue(name)
    assert check_against_sql(jobs.run_cluster_load(spark, root), root, jobs.RUN_CLUSTER_LOAD_SQL) > 0
