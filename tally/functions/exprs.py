"""Column expressions. All stay inside Catalyst (no Python UDFs) so they fuse
into whole-stage code generation."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def revenue(quantity: str = "quantity", unit_price: str = "unit_price",
            discount: str = "discount") -> Column:
    """quantity x unit_price x (1 - discount); NULL when any factor is NULL."""
    return F.col(quantity).cast("double") * F.col(unit_price) * (F.lit(1.0) - F.col(discount))


def utc_date(ts: str | Column) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / _MICROS_PER_DAY).cast("int"))


def utc_month(ts: str | Column) -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(utc_date(ts), "month")


def epoch_seconds(ts: str | Column) -> Column:
    """Seconds since the epoch as a double with microsecond precision."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_micros(col) / F.lit(1_000_000.0)


def as_utc_instant(value: dt.datetime | str) -> Column:
    """A timestamp literal for a naive-UTC or zone-aware datetime (or ISO text)."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def band(value: Column, steps: Sequence[tuple[float, str]], base: str) -> Column:
    """Threshold bands: ``base`` below the first bound, otherwise the label of the
    highest bound reached (bounds ascending). NULL and NaN give NULL."""
    expr = F.when(value.isNull() | F.isnan(value), F.lit(None).cast("string"))
    for bound, label in sorted(steps, key=lambda s: s[0], reverse=True):
        expr = expr.when(value >= F.lit(bound), F.lit(label))
    return expr.otherwise(F.lit(base))


def ordered_buckets(value: Column, bounds: Sequence[tuple[float, str]], last: str) -> Column:
    """First matching ``value < bound`` wins; a NULL value falls to ``last``."""
    expr = None
    for bound, label in bounds:
        cond = value < F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(last) if expr is None else expr.otherwise(F.lit(last))


def rank_tiers(rank: Column, tiers: Sequence[tuple[int, str]], last: str) -> Column:
    """Tier by absolute rank: the first ``rank <= cut`` wins."""
    expr = None
    for cut, label in tiers:
        cond = rank <= F.lit(cut)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(last))


def pct_change(current: Column, previous: Column) -> Column:
    """Percent change against the previous value: computed only when the previous
    value is known and positive (then NULL if the current one is NULL), else 0."""
    return (F.when(previous.isNotNull() & (previous > 0),
                   (current - previous) / previous * F.lit(100.0))
            .otherwise(F.lit(0.0)))
