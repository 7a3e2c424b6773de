"""Column expressions shared by the operators."""

from tally.functions.exprs import (
    as_utc_instant, band, epoch_seconds, ordered_buckets, pct_change, rank_tiers, revenue, utc_date, utc_month,
)

__all__ = ["as_utc_instant", "band", "epoch_seconds", "ordered_buckets", "pct_change", "rank_tiers", "revenue",
           "utc_date", "utc_month"]
