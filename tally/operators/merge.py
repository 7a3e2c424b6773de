"""Fold change records into one current row per key.

The winner of a key is the maximum of an ordering struct, so the fold is an
associative, commutative ``max`` aggregate: it is computed partially before the
shuffle (a hot key never lands whole in one task), and merging batches in any
order or grouping gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the row whose ``order`` tuple is greatest (NULL lowest);
    the remaining columns break any further tie so the result is deterministic."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                      *[F.col(c).alias(c) for c in rest])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in rest])


def current_profiles(profiles: DataFrame) -> DataFrame:
    """Current profile per customer_id: latest ``updated_at``; among records with
    that instant, the greatest (full_name, email, segment, region) in byte order."""
    return latest_per_key(profiles, ["customer_id"],
                          [F.col("updated_at"), F.col("full_name"), F.col("email"),
                           F.col("segment"), F.col("region")]).select(profiles.columns)


def _filled(*cols: str) -> Column:
    total = None
    for c in cols:
        term = F.col(c).isNotNull().cast("int")
        total = term if total is None else total + term
    return total


def current_run_states(runs: DataFrame, ties: Sequence[str] = ()) -> DataFrame:
    """Most complete snapshot per run_id: most known fields among worker,
    started_at, ended_at, succeeded; then latest ended_at, latest started_at, and
    succeeded true over false over NULL; then the greatest ``ties`` columns."""
    succ = F.when(F.col("succeeded"), 2).when(~F.col("succeeded"), 1).otherwise(0)
    return latest_per_key(runs, ["run_id"],
                          [_filled("worker", "started_at", "ended_at", "succeeded"),
                           F.col("ended_at"), F.col("started_at"), succ, *map(F.col, ties)]).select(runs.columns)
