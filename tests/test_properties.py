"""Properties of the scale-oriented operators: exactness against brute force
on skewed made-up data, invariants of the reports, and plan shape."""

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tally.operators.ranking import exact_quantile, global_rank
from tally.plans import commerce, metrics
from tally.sources.tables import read_table


def skewed_values(n=3000, seed=5):
    """A third of the rows share one hot value; NULLs, NaN-free ties and negatives."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        r = rng.random()
        if r < 1 / 3:
            v = 42.0
        elif r < 0.36:
            v = None
        else:
            v = float(rng.randint(-500, 5000)) / rng.choice([1, 4])
        rows.append((i, rng.choice(["a", "b", None]), v))
    return rows


def test_global_rank_equals_window_rank(spark):
    df = spark.createDataFrame(skewed_values(), "id long, g string, v double")
    got = dict(global_rank(df, "v", out="r", buckets=7).select("id", "r").collect())
    want = dict(df.select("id", F.rank().over(Window.orderBy(F.desc_nulls_last("v"))).alias("r")).collect())
    assert got == want


def test_global_rank_ascending(spark):
    df = spark.createDataFrame(skewed_values(500, 9), "id long, g string, v double")
    got = dict(global_rank(df, "v", out="r", descending=False, buckets=3).select("id", "r").collect())
    want = dict(df.select("id", F.rank().over(Window.orderBy(F.asc_nulls_last("v"))).alias("r")).collect())
    assert got == want


@pytest.mark.parametrize("q,refine", [(0.0, 0), (0.01, 0), (0.5, 0), (0.95, 0), (1.0, 0), (0.5, 16), (0.95, 7),
                                      (0.01, 3)])
def test_exact_quantile_equals_brute_force(spark, q, refine):
    rows = skewed_values()
    df = spark.createDataFrame(rows, "id long, g string, v double")
    got = {r["g"]: r["x"] for r in exact_quantile(df, ["g"], "v", q, out="x", accuracy=100,
                                                  refine=refine).collect()}
    groups = {}
    for _, g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    for g, values in groups.items():
        values.sort()
        rank = max(1, math.ceil(q * len(values)))
        assert got[g] == values[rank - 1], (g, q)
    whole = exact_quantile(df, [], "v", q, out="x", accuracy=100, refine=refine).first()["x"]
    every = sorted(v for _, _, v in rows if v is not None)
    assert whole == every[max(1, math.ceil(q * len(every))) - 1]


def test_channel_shares_sum_to_100(spark, medium):
    df = commerce.channel_effectiveness(spark, medium)
    sums = df.groupBy("channel").agg(F.sum("revenue_contribution_pct").alias("s")).collect()
    assert sums and all(abs(r["s"] - 100) < 1e-6 for r in sums if r["s"] is not None)


def test_counter_rates_never_negative(spark, medium):
    assert metrics.counter_rate(spark, medium).where(F.col("rate") < 0).count() == 0


def test_repartitioning_input_changes_nothing(spark, small):
    from tally.operators.commerce import product_performance
    tx = read_table(spark, small, "shop_transactions")
    a = sorted(map(tuple, product_performance(tx).collect()), key=repr)
    b = sorted(map(tuple, product_performance(tx.repartition(13, "customer_id")).collect()), key=repr)
    assert len(a) == len(b)
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            assert x == y or (isinstance(x, float) and math.isclose(x, y, rel_tol=1e-9))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["product_performance", "customer_segments", "transaction_anomalies",
                                  "customer_purchase_gaps", "regional_growth"])
def test_batch_reports_run_without_python(spark, small, name):
    plan = _plan(getattr(commerce, name)(spark, small))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_metric_filters_reach_the_scan(spark, small):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        plan = _plan(metrics.filter_series(spark, small))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "PushedFilters: [IsNotNull(metric), IsNotNull(ts), EqualTo(metric,spark_executor_count)" in plan
    assert "GreaterThan(ts," in plan and "LessThanOrEqual(ts," in plan


def test_customer_ranking_never_gathers_customers(spark, small):
    # The only single-partition exchanges carry one row per rank bucket or one
    # total, never a row per customer.
    lines = _plan(commerce.customer_segments(spark, small)).splitlines()
    for i, line in enumerate(lines):
        if "SinglePartition" in line:
            assert "customer_id" not in "\n".join(lines[i:i + 4])


def test_a_missed_bracket_fails_loudly(spark):
    from tally.operators.ranking import resolve_quantile
    df = spark.createDataFrame([(float(v),) for v in range(1, 101)], "v double")
    # A deliberately wrong sketch whose bracket lies above the true median.
    sketch = spark.createDataFrame([(100, 1.0, 100.0, [80.0, 90.0])],
                                   "_qn long, _qmin double, _qmax double, _qb array<double>")
    with pytest.raises(Exception, match="bracket"):
        resolve_quantile(df, sketch, [], "v", 0.5, out="x").collect()
