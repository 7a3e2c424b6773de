"""Data-quality reports over the raw scrape and sales tables."""

import pytest
from helpers import check_against_sql

from tally.plans import monitoring, sales

CASES = [(monitoring, "scrape_health", monitoring.SCRAPE_HEALTH_SQL),
         (sales, "sales_feed_quality", sales.SALES_FEED_QUALITY_SQL)]


@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_sql_small(spark, small, module, name, sql):
    check_against_sql(getattr(module, name)(spark, small), small, sql, name)


@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_sql_odd_rows(spark, odd, module, name, sql):
    check_against_sql(getattr(module, name)(spark, odd), odd, sql, name)
