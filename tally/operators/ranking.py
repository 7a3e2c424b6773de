"""Exact global ranks and exact quantiles that never funnel all rows into one task.

``Window.orderBy`` without a partition plans a single-partition exchange, and
exact percentile aggregates keep every distinct value of a group in one buffer.
Both break at scale, so:

* ``global_rank`` first collapses rows to distinct values with counts (a hot
  value becomes one row), range-buckets the distinct values by approximate
  quantiles, ranks inside each bucket in parallel and adds the row count of the
  higher buckets.
* ``exact_quantile`` brackets the answer between two approximate quantiles whose
  rank error is bounded by the sketch accuracy, counts the rows below the
  bracket, and resolves the exact value among the few distinct values inside it.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.operators.relational import join_on_keys
from tally.session import materialize


def global_rank(df: DataFrame, value: str, out: str = "rank", descending: bool = True, buckets: int = 200,
                within: Sequence[str] = ()) -> DataFrame:
    """Append ``out`` = 1 + number of rows whose ``value`` is strictly better
    (larger when ``descending``). Equal values share a rank, ranks leave gaps, and
    NULL values rank after all others (like ``rank()`` with NULLS LAST).

    The input and its distinct-value counts are each read several times, so
    both are written once to the session's shared checkpoint folder instead of
    being recomputed from their sources. The distinct values are ordered in
    ``buckets`` tasks; raise it with their number, so that one bucket's share
    fits a task.

    ``within`` ranks each group of these columns by itself. They must not be
    NULL and have few values, such as months: every group has its own buckets.
    """
    within = list(within)
    key = F.col(value) if descending else -F.col(value)
    keyed = materialize(df.withColumn("_v", key.cast("double")), "rank-input")
    counts = materialize(keyed.groupBy(*within, "_v").agg(F.count(F.lit(1)).alias("_c")), "rank-values")
    known = counts.where(F.col("_v").isNotNull())
    # Bucket boundaries over the distinct values: a small, bounded list. Zero is always one, as there must be one.
    cuts = known.approxQuantile("_v", [i / buckets for i in range(1, buckets)], 1.0 / (10 * buckets))
    splits = sorted({float("-inf"), 0.0, float("inf"), *(c for c in cuts if c == c)})
    # NaN, the largest double in Spark's ordering, goes to an extra top bucket.
    bucketed = Bucketizer(splits=splits, inputCol="_v", outputCol="_b", handleInvalid="keep").transform(known)
    in_bucket = Window.partitionBy(*within, "_b").orderBy(F.desc("_v")).rowsBetween(Window.unboundedPreceding, 0)
    ranked = bucketed.withColumn("_above_in_bucket", F.sum("_c").over(in_bucket) - F.col("_c"))
    per_bucket = bucketed.groupBy(*within, "_b").agg(F.sum("_c").alias("_bc"))
    # One row per bucket: one partition is fine for the running total over buckets.
    higher = Window.partitionBy(*within).orderBy(F.desc("_b")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(*within, "_b", F.coalesce(F.sum("_bc").over(higher), F.lit(0)).alias("_off"))
    value_rank = (ranked.join(F.broadcast(offsets), [*within, "_b"])
                  .select(*within, "_v", (F.col("_off") + F.col("_above_in_bucket") + 1).cast("int").alias("_vrank")))
    total_known = F.broadcast(known.groupBy(*within).agg(F.coalesce(F.sum("_c"), F.lit(0)).alias("_known")))
    joined = keyed.join(value_rank, [*within, "_v"], "left")
    joined = joined.join(total_known, within, "left") if within else joined.crossJoin(total_known)
    return joined.withColumn(out, F.coalesce("_vrank", (F.coalesce("_known", F.lit(0)) + 1).cast("int"))) \
                 .drop("_v", "_vrank", "_known")


def _rank_target(q: float, n: str) -> Column:
    """max(1, ceil(q * n)) in exact integer arithmetic: the rank (1-based) of the
    smallest value with at least q of the values at or below it."""
    frac = Fraction(str(q)).limit_denominator(1_000_000)
    num, den = frac.numerator, frac.denominator
    rank = ((F.col(n) * F.lit(num) + F.lit(den - 1)) / F.lit(den)).cast("long") if den > 1 \
        else (F.col(n) * F.lit(num)).cast("long")
    return F.greatest(rank, F.lit(1).cast("long"))


def quantile_sketch(value: str, q: float, accuracy: int = 10_000) -> list[Column]:
    """Aggregates that prepare an exact quantile of ``value``; add them to any
    aggregation over the same groups so the data is scanned once for both."""
    delta = 4.0 / accuracy
    v = F.col(value).cast("double")
    return [F.count(v).alias("_qn"), F.min(v).alias("_qmin"), F.max(v).alias("_qmax"),
            F.percentile_approx(v, [max(q - delta, 0.0), min(q + delta, 1.0)], accuracy).alias("_qb")]


def quantile_bracket(q: float, accuracy: int = 10_000) -> tuple[Column, Column]:
    """Least and greatest value that the exact quantile can have, from ``quantile_sketch`` columns."""
    delta = 4.0 / accuracy
    return (F.col("_qmin") if q - delta <= 0 else F.col("_qb")[0]), (F.col("_qmax") if q + delta >= 1 else F.col("_qb")[1])


def resolve_quantile(df: DataFrame, sketch: DataFrame, keys: Sequence[str], value: str, q: float,
                     out: str = "quantile", accuracy: int = 10_000, refine: int = 0,
                     broadcast_groups: int = 100_000, left_out: str | None = None) -> DataFrame:
    """Exact quantile per group from the groups' ``quantile_sketch`` columns:
    the smallest non-NULL value v with at least ``q`` of the group's non-NULL
    values <= v. Groups with no value are absent; without keys, no value at
    all gives one row with NULL.

    The sketch's rank error is at most n/accuracy, so the answer lies between
    its quantiles at q -/+ 4/accuracy; only values inside that bracket are
    ordered, as distinct values with counts, and values below it are counted.

    With ``refine`` = B > 0 one more pass splits the bracket into B equal-width
    value ranges, counts each, and keeps only the range holding the target
    rank, so the rows finally ordered shrink by about B times; use it when a
    single group holds a very large share of the rows.

    The groups' brackets are written and counted first: up to
    ``broadcast_groups`` of them are broadcast, so the rows stay where they
    are; more are joined by key.

    ``df`` may lack values below the bracket; ``left_out`` then names the
    sketch's column with their number.
    """
    keys = list(keys)
    rank = _rank_target(q, "_qn") if left_out is None else _rank_target(q, "_qn") - F.col(left_out)
    low, high = quantile_bracket(q, accuracy)
    stats = sketch.where(F.col("_qn") > 0).select(*keys, rank.alias("_r"), low.alias("_lo"), high.alias("_hi"))
    if keys:
        stats = materialize(stats, "quantile-brackets")
        few = stats.count() <= broadcast_groups
    base = df.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())

    def attach(bounds: DataFrame) -> DataFrame:
        if not keys:
            return base.crossJoin(F.broadcast(bounds))
        return join_on_keys(base, F.broadcast(bounds) if few else bounds, keys)

    joined = attach(stats)
    if refine:
        joined = attach(_narrow_bracket(joined, keys, refine))
    # Values below the bracket collapse into one NULL-valued group per key.
    candidates = (joined.where(F.col("_v") <= F.col("_hi"))
                  .select(*keys, "_r", F.when(F.col("_v") >= F.col("_lo"), F.col("_v")).alias("_cv"))
                  .groupBy(*keys, "_r", "_cv").agg(F.count(F.lit(1)).alias("_c")))
    spec = Window.partitionBy(*keys) if keys else Window
    order = spec.orderBy(F.asc_nulls_first("_cv")).rowsBetween(Window.unboundedPreceding, 0)
    cum = candidates.withColumn("_cum", F.sum("_c").over(order))
    found = cum.groupBy(*keys).agg(
        F.min(F.when((F.col("_cum") >= F.col("_r")) & F.col("_cv").isNotNull(), F.col("_cv"))).alias(out),
        F.coalesce(F.max(F.when(F.col("_cv").isNull(), F.col("_c"))), F.lit(0)).alias("_below"),
        F.max("_r").alias("_r"))
    # The bracket is exact only if it holds the target rank; check it rather than trust the sketch.
    missed = F.col("_r").isNotNull() & (F.col(out).isNull() | (F.col("_below") >= F.col("_r")))
    return found.select(*keys, F.when(missed, F.raise_error(F.lit("quantile bracket missed the target rank")))
                        .otherwise(F.col(out)).alias(out))


def _narrow_bracket(joined: DataFrame, keys: list[str], buckets: int) -> DataFrame:
    """Per key: the sub-range of (_lo, _hi) that holds rank _r, from counts of
    equal-width value ranges; bounds are the sub-range's smallest and largest
    actual values, so no value is lost to rounding at an edge."""
    v, lo, hi = F.col("_v"), F.col("_lo"), F.col("_hi")
    inner = F.when(hi > lo, F.least(F.width_bucket(v, lo, hi, F.lit(buckets)), F.lit(buckets))).otherwise(1)
    hist = (joined.where(v <= hi)
            .select(*keys, "_r", F.when(v < lo, F.lit(0)).otherwise(inner).cast("long").alias("_b"), "_v")
            .groupBy(*keys, "_r", "_b").agg(F.count(F.lit(1)).alias("_c"), F.min("_v").alias("_bmin"),
                                           F.max("_v").alias("_bmax")))
    spec = Window.partitionBy(*keys) if keys else Window
    cum = hist.withColumn("_cum", F.sum("_c").over(spec.orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)))
    hit = cum.where(F.col("_cum") >= F.col("_r")).groupBy(*keys, "_r").agg(
        F.min_by("_bmin", "_b").alias("_lo"), F.min_by("_bmax", "_b").alias("_hi"))
    return hit


def exact_quantile(df: DataFrame, keys: Sequence[str], value: str, q: float,
                   out: str = "quantile", accuracy: int = 10_000, refine: int = 0) -> DataFrame:
    """Per group of ``keys``: the smallest non-NULL ``value`` v such that at least
    ``q`` of the group's non-NULL values are <= v (see ``resolve_quantile``)."""
    keys = list(keys)
    sketch = df.groupBy(*keys).agg(*quantile_sketch(value, q, accuracy))
    return resolve_quantile(df, sketch, keys, value, q, out, accuracy, refine)
