"""Monitoring reports against their DuckDB statements."""

import pytest
from helpers import check_against_sql

from tally.plans import monitoring as jobs

CASES = [
    ("component_counts", jobs.COMPONENT_COUNTS_SQL),
    ("component_status", jobs.COMPONENT_STATUS_SQL),
    ("resource_totals", jobs.RESOURCE_TOTALS_SQL),
    ("executor_lifecycle", jobs.EXECUTOR_LIFECYCLE_SQL),
    ("cluster_capacity", jobs.CLUSTER_CAPACITY_SQL),
    ("worker_utilization", jobs.WORKER_UTILIZATION_SQL),
    ("mean_heap_usage", jobs.MEAN_HEAP_USAGE_SQL),
    ("high_heap_usage", jobs.HIGH_HEAP_USAGE_SQL),
    ("gc_activity", jobs.GC_ACTIVITY_SQL),
    ("memory_breakdown", jobs.MEMORY_BREAKDOWN_SQL),
    ("worker_resources", jobs.WORKER_RESOURCES_SQL),
    ("gauge_trends", jobs.GAUGE_TRENDS_SQL),
]
IDS = [c[0] for c in CASES]


@pytest.mark.parametrize("name,sql", CASES, ids=IDS)
def test_matches_sql_small(spark, small, name, sql):
    check_against_sql(getattr(jobs, name)(spark, small), small, sql, name)


@pytest.mark.parametrize("name,sql", CASES, ids=IDS)
def test_matches_sql_odd_rows(spark, odd, name, sql):
    check_against_sql(getattr(jobs, name)(spark, odd), odd, sql, name)
