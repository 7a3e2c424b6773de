"""NULL-safe joins on equally named keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner",
                 null_safe: bool = True) -> DataFrame:
    """Join on equally named keys, keeping one copy of each key column.

    With ``null_safe`` a NULL key matches a NULL key, which is what grouped
    reports need when NULL forms its own group.
    """
    if not keys:
        return left.crossJoin(right) if how == "inner" else left.join(right, how=how)
    l, r = left.alias("_l"), right.alias("_r")
    cond = None
    for k in keys:
        c = F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}")) if null_safe else F.col(f"_l.{k}") == F.col(f"_r.{k}")
        cond = c if cond is None else cond & c
    joined = l.join(r, cond, how)
    if how in ("right", "right_outer"):
        key_cols = [F.col(f"_r.{k}").alias(k) for k in keys]
    elif how in ("full", "outer", "full_outer"):
        key_cols = [F.coalesce(F.col(f"_l.{k}"), F.col(f"_r.{k}")).alias(k) for k in keys]
    else:
        key_cols = [F.col(f"_l.{k}").alias(k) for k in keys]
    rest_l = [F.col(f"_l.{c}") for c in left.columns if c not in keys]
    rest_r = [F.col(f"_r.{c}") for c in right.columns if c not in keys]
    if how in ("left_semi", "semi", "left_anti", "anti"):
        return joined.select(*key_cols, *rest_l)
    return joined.select(*key_cols, *rest_l, *rest_r)
