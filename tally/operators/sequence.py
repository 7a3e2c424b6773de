"""Per-key "next event" lookups that stay parallel when one key is hot.

A plain ``lead`` over ``Window.partitionBy(key)`` puts every row of a key into one
task, so a key holding a third of the rows becomes a third of the job. Here the
window is partitioned by (key, time bucket); only the last rows of each bucket
need the first instant of the key's next non-empty bucket, found from a small
per-bucket summary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.operators.relational import join_on_keys


def next_later_time(df: DataFrame, keys: Sequence[str], ts: str, out: str,
                    bucket_seconds: int = 3600) -> DataFrame:
    """Append ``out``: the smallest ``ts`` of the same key strictly greater than
    this row's ``ts`` (NULL if none). Rows with equal key and ``ts`` get equal
    results; rows with a NULL ``ts`` get NULL."""
    keys = list(keys)
    micros = F.unix_micros(F.col(ts))
    with_bucket = df.withColumn("_bkt", F.floor(micros / F.lit(bucket_seconds * 1_000_000)))
    # Order by negated time: the range frame "everything before -1" then holds exactly the
    # rows with a strictly later instant, and the running minimum grows incrementally.
    w = (Window.partitionBy(*keys, "_bkt").orderBy(F.col("_neg"))
         .rangeBetween(Window.unboundedPreceding, -1))
    within = (with_bucket.withColumn("_neg", -micros)
              .withColumn("_next_in", F.min(F.col(ts)).over(w)).drop("_neg"))
    firsts = (with_bucket.where(F.col(ts).isNotNull()).groupBy(*keys, "_bkt")
              .agg(F.min(ts).alias("_first")))
    nxt = firsts.withColumn("_next_bkt", F.lead("_first").over(Window.partitionBy(*keys).orderBy("_bkt"))) \
                .drop("_first")
    joined = join_on_keys(within, nxt, keys + ["_bkt"], how="left")
    return (joined.withColumn(out, F.when(F.col(ts).isNotNull(), F.coalesce("_next_in", "_next_bkt")))
            .drop("_bkt", "_next_in", "_next_bkt"))


def previous_in_key(df: DataFrame, keys: Sequence[str], ts: str, value: str, out: str,
                    bucket_seconds: int = 3600) -> DataFrame:
    """Append ``out``: ``value`` of the same key's latest row with a strictly
    earlier ``ts`` (NULL for the first). Expects one row per (key, ts).

    Partitioned by (key, time bucket); the first row of a bucket takes the last
    value of the key's previous non-empty bucket from a per-bucket summary.
    """
    keys = list(keys)
    micros = F.unix_micros(F.col(ts))
    with_bucket = df.withColumn("_bkt", F.floor(micros / F.lit(bucket_seconds * 1_000_000)))
    within = with_bucket.withColumn(
        "_prev_in", F.lag(F.col(value)).over(Window.partitionBy(*keys, "_bkt").orderBy(ts)))
    lasts = with_bucket.groupBy(*keys, "_bkt").agg(F.max_by(F.col(value), F.col(ts)).alias("_last"))
    carried = lasts.select(*keys, "_bkt", F.lag(F.col("_last")).over(
        Window.partitionBy(*keys).orderBy("_bkt")).alias("_prev_bkt"))
    first_in_bucket = F.row_number().over(Window.partitionBy(*keys, "_bkt").orderBy(ts)) == 1
    joined = join_on_keys(within.withColumn("_first", first_in_bucket), carried, keys + ["_bkt"], how="left")
    return (joined.withColumn(out, F.when(F.col("_first"), F.col("_prev_bkt")).otherwise(F.col("_prev_in")))
            .drop("_bkt", "_prev_in", "_prev_bkt", "_first"))
