"""Tables kept current by runs equal one computation over all transactions, however they arrive."""

import bisect
import datetime as dt
import math
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from helpers import assert_same_rows, check_against_sql, duck, rows_of

from tally.plans import storage
from tally.sources.tables import read_table, table_path
from tally.streaming import customer_tiers, intake, revenue_summaries, sales_anomalies


def arrive(rows, folder, part):
    path = os.path.join(folder, f"part-{part}.parquet")
    pq.write_table(rows, path)
    os.utime(path, (1_700_000_000 + part, 1_700_000_000 + part))


@pytest.fixture
def in_parts(tmp_path):
    """Call with a function that takes in a folder: once after the first third has arrived, once after all. Every part has
    sales of nearly all days, unless they are to keep the order in which they were stored."""
    def run(root, take, ordered=False):
        tx, source = pq.read_table(table_path(root, "shop_transactions")), str(tmp_path / "in")
        os.makedirs(source)
        third = -(-tx.num_rows // 3)
        for part in range(3):
            arrive(tx.slice(part * third, third) if ordered else tx.take(list(range(part, tx.num_rows, 3))), source, part)
            if part != 1:
                got = take(source, str(tmp_path / "table"))
        return got
    return run


@pytest.mark.parametrize("name", ["small", "odd"])
@pytest.mark.parametrize("job,sql", [
                                     (storage.customer_purchase_rhythm, storage.CUSTOMER_PURCHASE_RHYTHM_SQL)])
def test_jobs_as_stated(spark, name, job, sql, request):
    root = request.getfixturevalue(name)
    assert check_against_sql(job(spark, root), root, sql, job.__name__) > 0


def assert_quantiles(got, root):
    revenues = defaultdict(list)
    for product, day, revenue in duck(root).sql("""
        SELECT product, transaction_date::DATE, quantity * unit_price * (1 - discount) AS revenue FROM shop_transactions
        WHERE transaction_date IS NOT NULL AND NOT isnan(revenue)""").fetchall():
        for start, end in revenue_summaries.calendar_periods(2024):
            if start <= day <= end:
                revenues[start, end, product].append(revenue)
    assert len(revenues) == len(got)
    for start, end, product, n, *quantiles in got:
        ordered = sorted(revenues[start, end, product])
        assert n == len(ordered)
        for q, value in zip((0.5, 0.95), quantiles):
            near = min(ordered, key=lambda r: abs(r - value))
            assert math.isclose(near, value, rel_tol=1e-12)
            first, last = bisect.bisect_left(ordered, near * (1 - 1e-12)) + 1, bisect.bisect_right(ordered, near * (1 + 1e-12))
            assert first - max(1, n / 100) <= math.ceil(q * n) <= last + max(1, n / 100)


def test_revenue_quantiles_of_late_sales(spark, odd, in_parts):
    summaries = in_parts(odd, lambda source, table: revenue_summaries.refresh_summaries(spark, source, table, 1))
    assert summaries.groupBy("day", "product").count().where("count > 1").isEmpty()
    assert_quantiles(rows_of(revenue_summaries.revenue_quantiles(summaries, revenue_summaries.calendar_periods(2024))), odd)


@pytest.mark.parametrize("module,take", [(revenue_summaries, revenue_summaries.refresh_summaries), (customer_tiers, customer_tiers.refresh_tiers),
                                         (sales_anomalies, sales_anomalies.flag_sales)])
def test_a_stopped_run_is_finished_by_the_next(spark, small, tmp_path, monkeypatch, module, take):
    source = table_path(small, "shop_transactions")

    def stop(*_):
        raise OSError("stopped")

    with monkeypatch.context() as stopped:
        stopped.setattr(module, "overwrite_partitions", stop)
        with pytest.raises(Exception, match="stopped"):
            take(spark, source, str(tmp_path / "table"))
    got, want = (take(spark, source, str(tmp_path / table)).drop("sketch") for table in ("table", "other"))
    assert_same_rows(rows_of(got), rows_of(want))


def test_transactions_stored_by_customer_are_not_shuffled(spark, small, tmp_path):
    from tally.operators.commerce import purchase_rhythm
    from tally.sources.files import write_grouped
    tx = read_table(spark, small, "shop_transactions")
    stored = write_grouped(tx, "transactions_by_customer", str(tmp_path / "tx"), "customer_id", 4)
    assert_same_rows(rows_of(stored), rows_of(tx))
    plan = purchase_rhythm(stored, read_table(spark, small, "customer_profiles"))._jdf.queryExecution().executedPlan().toString()
    branches = plan.split("Join", 1)[1].split("FileScan")
    assert "Exchange" not in branches[0] and "transactions_by_customer" in branches[1]
