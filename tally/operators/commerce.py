"""Transaction analytics: enrichment, product, region, customer and channel
reports, anomaly detection and catalog and profile enrichment.

All inputs follow the ``shop_transactions`` schema. Reports group by values
exactly as stored (case and spaces matter, NULL is its own group) and count
every row, repeats included.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.functions.exprs import as_utc_instant, pct_change, rank_tiers, revenue, utc_date, utc_month
from tally.operators.merge import current_profiles
from tally.operators.ranking import global_rank, quantile_bracket, quantile_sketch, resolve_quantile
from tally.operators.relational import join_on_keys
from tally.operators.sequence import next_later_time
from tally.session import materialize

TX_COLUMNS = ["transaction_id", "product", "region", "channel", "quantity", "unit_price",
              "discount", "transaction_date", "customer_id"]

PRODUCT_TIERS = ((2, "Top Performer"), (4, "Good Performer"))
PRODUCT_TIER_REST = "Average Performer"
CUSTOMER_TIERS = ((100, "VIP"), (300, "Premium"), (600, "Standard"))
CUSTOMER_TIER_REST = "Basic"
DEFAULT_AS_OF = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
# The anomaly percentile is one for the whole table, so its sketch bracket is
# narrowed into this many value ranges before values are ordered.
QUANTILE_REFINE = 1024


def enrich(tx: DataFrame, high_price: float = 500.0, high_margin: float = 0.3,
           base_margin: float = 0.2) -> DataFrame:
    """Append revenue, profit_margin (high_margin when unit_price > high_price,
    else base_margin, so a NULL price gets the base) and profit."""
    margin = F.when(F.col("unit_price") > F.lit(high_price), F.lit(high_margin)).otherwise(F.lit(base_margin))
    return (tx.withColumns({"revenue": revenue(), "profit_margin": margin})
              .withColumn("profit", F.col("revenue") * F.col("profit_margin")))


def product_performance(tx: DataFrame, tiers: Sequence[tuple[int, str]] = PRODUCT_TIERS,
                        rest: str = PRODUCT_TIER_REST) -> DataFrame:
    """Per product: revenue, profit, volume, mean price, revenue volatility (sample
    standard deviation), exact lower median revenue, revenue rank and tier."""
    e = enrich(tx)
    # One pass gives the totals and the median's sketch; a second resolves the median.
    totals = materialize(e.groupBy("product").agg(
        F.sum("revenue").alias("total_revenue"),
        F.sum("profit").alias("total_profit"),
        F.count("transaction_id").alias("total_transactions"),
        F.avg("unit_price").alias("avg_price"),
        F.stddev_samp("revenue").alias("revenue_volatility"),
        *quantile_sketch("revenue", 0.5)), "product-totals")
    median = resolve_quantile(e, totals, ["product"], "revenue", 0.5, out="median_revenue")
    report = join_on_keys(totals, median, ["product"], how="left")
    ranked = global_rank(report, "total_revenue", out="revenue_rank")
    return ranked.select(
        "product", "total_revenue", "total_profit", "total_transactions", "avg_price",
        "revenue_volatility", "median_revenue", "revenue_rank",
        rank_tiers(F.col("revenue_rank"), tiers, rest).alias("performance_tier"))


def regional_growth(tx: DataFrame, grain: str = "day") -> DataFrame:
    """Revenue per region and period (UTC day or month) with the change against
    the region's previous observed period; calendar gaps are not filled."""
    period = utc_date("transaction_date") if grain == "day" else utc_month("transaction_date")
    per = (enrich(tx).where(F.col("transaction_date").isNotNull())
           .groupBy("region", period.alias("year_month"))
           .agg(F.sum("revenue").alias("monthly_revenue")))
    # Periods per region are bounded by the calendar, not by the data volume.
    w = Window.partitionBy("region").orderBy("year_month")
    prev = per.withColumn("prev_month_revenue", F.lag("monthly_revenue").over(w))
    return prev.withColumn("growth_rate", pct_change(F.col("monthly_revenue"), F.col("prev_month_revenue")))


def amount_sums(column: str) -> tuple[Column, Column]:
    """Sum of amounts as decimals, which doesn't depend on the order of the rows: customers who spent the same share a
    rank. The second sum is of those that are no such decimals, NaN and amounts from 10^20 on. Both can be summed again."""
    fitting = F.col(column).try_cast("decimal(28,8)")
    return F.sum(fitting), F.sum(F.when(fitting.isNull(), F.col(column)))


def whole_sum(fitting: Column, others: Column) -> Column:
    """Total of both sums, NULL if there was no amount."""
    return F.when(others.isNull(), fitting.cast("double")).otherwise(F.coalesce(fitting.cast("double"), F.lit(0.0)) + others)


def customer_totals(e: DataFrame) -> DataFrame:
    """Spend, frequency and last purchase per customer_id of enriched rows."""
    return e.groupBy("customer_id").agg(
        whole_sum(*amount_sums("revenue")).alias("total_spent"),
        F.count("transaction_id").alias("transaction_count"),
        F.avg("revenue").alias("avg_transaction_value"),
        F.max("transaction_date").alias("last_purchase_date"))


def customer_segments(tx: DataFrame, as_of: dt.datetime | str = DEFAULT_AS_OF,
                      tiers: Sequence[tuple[int, str]] = CUSTOMER_TIERS,
                      rest: str = CUSTOMER_TIER_REST) -> DataFrame:
    """Per customer spend, frequency, recency, global spending rank and tier."""
    ranked = global_rank(customer_totals(enrich(tx)), "total_spent", out="spending_rank")
    as_of_day = utc_date(as_of_instant(as_of))
    return ranked.select(
        "customer_id", "total_spent", "transaction_count", "avg_transaction_value",
        "last_purchase_date", "spending_rank",
        rank_tiers(F.col("spending_rank"), tiers, rest).alias("customer_tier"),
        F.datediff(as_of_day, utc_date("last_purchase_date")).alias("days_since_last_purchase"))


def as_of_instant(as_of: dt.datetime | str):
    return as_utc_instant(as_of)


def channel_effectiveness(tx: DataFrame) -> DataFrame:
    """Per channel and product: revenue, mean discount, volume, the channel's
    total and the product's share of it in percent. NULL channels are dropped."""
    per = (enrich(tx).where(F.col("channel").isNotNull())
           .groupBy("channel", "product").agg(
               F.sum("revenue").alias("channel_product_revenue"),
               F.avg("discount").alias("avg_discount"),
               F.count("transaction_id").alias("transaction_volume")))
    # Aggregated rows only: a handful of products per channel.
    total = F.sum("channel_product_revenue").over(Window.partitionBy("channel"))
    return (per.withColumn("total_channel_revenue", total)
            .withColumn("revenue_contribution_pct",
                        F.try_divide(F.col("channel_product_revenue"), F.col("total_channel_revenue"))
                        * F.lit(100.0)))


def transaction_anomalies(tx: DataFrame, p: float = 0.95, sigmas: float = 2.0) -> DataFrame:
    """Rows whose revenue is above the exact p-quantile (is_high_value) or above mean + sigmas x sample deviation
    (is_outlier), with the signed z-score. None without revenues.

    The first pass gives the moments and a sketch of the quantile, the second writes the rows that can be anomalous:
    about 1 - p of all, or at most 1 / (1 + sigmas^2) where the deviation sets the lower limit. The exact quantile is
    found among those.
    """
    e = enrich(tx).select(*TX_COLUMNS, "revenue")
    moments = materialize(e.agg(F.avg("revenue").alias("mean_revenue"), F.stddev_samp("revenue").alias("stddev_revenue"),
                                *quantile_sketch("revenue", p)), "revenue-moments")
    limit = F.col("mean_revenue") + F.lit(sigmas) * F.col("stddev_revenue")
    lowest = moments.select(F.least(quantile_bracket(p)[0], limit).alias("_lowest"))
    top = materialize(e.crossJoin(F.broadcast(lowest)).where(F.col("revenue") >= F.col("_lowest")).drop("_lowest"), "top-revenues")
    sketch = moments.crossJoin(top.agg(F.count("revenue").alias("_kept"))).withColumn("_left_out", F.col("_qn") - F.col("_kept"))
    quantile = resolve_quantile(top, sketch, [], "revenue", p, out="p_revenue", refine=QUANTILE_REFINE, left_out="_left_out")
    stats = moments.select("mean_revenue", "stddev_revenue", limit.alias("_limit")).crossJoin(quantile)
    flagged = top.crossJoin(F.broadcast(stats)).select(
        *TX_COLUMNS, "revenue",
        F.coalesce(F.col("revenue") > F.col("p_revenue"), F.lit(False)).alias("is_high_value"),
        F.coalesce(F.col("revenue") > F.col("_limit"), F.lit(False)).alias("is_outlier"),
        F.try_divide(F.col("revenue") - F.col("mean_revenue"), F.col("stddev_revenue")).alias("anomaly_score"))
    return flagged.where(F.col("is_high_value") | F.col("is_outlier"))


def revenue_quantiles_approx(tx: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per product: number of revenues and approximate median and p95 (values
    taken from the data, rank error at most n / accuracy)."""
    q = (enrich(tx).groupBy("product").agg(
        F.count("revenue").alias("n"),
        F.percentile_approx("revenue", [0.5, 0.95], accuracy).alias("_q")))
    return q.select("product", "n", F.col("_q")[0].alias("approx_median"), F.col("_q")[1].alias("approx_p95"))


def with_customer_profile(tx: DataFrame, profiles: DataFrame) -> DataFrame:
    """Left-join every transaction to its customer's current profile.

    Rows with a NULL customer_id match nothing; a second join key scatters them,
    as they would otherwise all go to one task. Profiles have that key too, hashed
    from the customer: a constant would be taken out of the keys when the query is
    planned. A task keeps only its part of the profiles, one row per customer, and
    the transactions pass by unsorted, so a customer with many of them takes no more
    memory; adaptive skew splitting shares out their time.
    """
    cur = current_profiles(profiles).select(
        "customer_id", "full_name", "segment", F.col("region").alias("profile_region"), F.hash("customer_id").alias("_scatter"))
    scatter = F.when(F.col("customer_id").isNull(), F.hash("transaction_id", "transaction_date")).otherwise(F.hash("customer_id"))
    return (tx.withColumn("_scatter", scatter).join(cur.hint("shuffle_hash"), ["customer_id", "_scatter"], "left")
            .select(*TX_COLUMNS, "full_name", "segment", "profile_region"))


def top_transactions(tx: DataFrame, k: int = 5) -> DataFrame:
    """The k highest-revenue rows (ties broken by id, time, customer, product,
    NULLs last), numbered 1..k. Planned as a per-partition top-k merge."""
    order = [F.desc("revenue"), F.asc_nulls_last("transaction_id"), F.asc_nulls_last("transaction_date"),
             F.asc_nulls_last("customer_id"), F.asc_nulls_last("product")]
    top = (enrich(tx).where(F.col("revenue").isNotNull())
           .select("transaction_id", "product", "customer_id", "transaction_date", "revenue")
           .orderBy(*order).limit(k))
    # At most k rows remain, so numbering them in one partition is free.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank_no"),
                      "transaction_id", "product", "customer_id", "transaction_date", "revenue")


def regional_product_rank(tx: DataFrame) -> DataFrame:
    """Revenue per region and product with a gap-free (dense) rank inside the
    region; NULL revenues share the last rank."""
    per = enrich(tx).groupBy("region", "product").agg(F.sum("revenue").alias("revenue"))
    w = Window.partitionBy("region").orderBy(F.desc_nulls_last("revenue"))
    return per.withColumn("product_rank", F.dense_rank().over(w))


def customer_purchase_gaps(tx: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """For every purchase: the same customer's next later purchase time and the
    whole UTC calendar days until it."""
    rows = (tx.where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
            .select("transaction_id", "customer_id", "transaction_date"))
    nxt = next_later_time(rows, ["customer_id"], "transaction_date", "next_purchase_date", bucket_seconds)
    return nxt.select("transaction_id", "customer_id", "transaction_date", "next_purchase_date",
                      F.datediff(utc_date("next_purchase_date"), utc_date("transaction_date"))
                      .alias("days_to_next"))


def product_price_range(tx: DataFrame) -> DataFrame:
    """Lowest and highest unit price and first and last sale per product."""
    return tx.groupBy("product").agg(
        F.min("unit_price").alias("min_unit_price"), F.max("unit_price").alias("max_unit_price"),
        F.min("transaction_date").alias("first_sale"), F.max("transaction_date").alias("last_sale"))


def _per_product(tx: DataFrame) -> DataFrame:
    """Partial totals per stored product name, so catalog joins see few rows."""
    return (enrich(tx).where(F.col("product").isNotNull()).groupBy("product").agg(
        F.sum("revenue").alias("_rev"), F.count(F.lit(1)).alias("_rows"),
        F.sum("discount").alias("_disc_sum"), F.count("discount").alias("_disc_n"),
        F.sum("unit_price").alias("_price_sum"), F.count("unit_price").alias("_price_n")))


def category_performance(tx: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalog category: revenue, matched rows, distinct products sold and
    mean discount. Products match the catalog exactly; unmatched rows drop."""
    matched = _per_product(tx).join(catalog.select("product", "category"), "product")
    return matched.groupBy("category").agg(
        F.sum("_rev").alias("total_revenue"),
        F.sum("_rows").alias("transactions"),
        F.count("product").alias("products_sold"),
        F.try_divide(F.sum("_disc_sum"), F.sum("_disc_n")).alias("avg_discount"))


def price_realization(tx: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalog product: matching rows, mean actual unit price and its ratio
    to the list price. Products with no sales show 0 transactions."""
    per = _per_product(tx)
    joined = catalog.select("product", "category", "list_price").join(per, "product", "left")
    avg_price = F.try_divide(F.col("_price_sum"), F.col("_price_n"))
    return joined.select(
        "product", "category", "list_price",
        F.coalesce(F.col("_rows"), F.lit(0)).cast("long").alias("transactions"),
        avg_price.alias("avg_unit_price"),
        F.try_divide(avg_price, F.col("list_price")).alias("realization"))


def customer_tiers(sums: DataFrame, tiers: Sequence[tuple[int, str]] = CUSTOMER_TIERS,
                   rest: str = CUSTOMER_TIER_REST) -> DataFrame:
    """customer_id -> customer_tier by global spending rank. ``sums`` holds
    both ``amount_sums`` of parts of each customer's rows as ``_spent`` and ``_others``."""
    spent = sums.groupBy("customer_id").agg(whole_sum(F.sum("_spent"), F.sum("_others")).alias("total_spent"))
    ranked = global_rank(spent, "total_spent", out="_tier_rank")
    return ranked.select("customer_id", rank_tiers(F.col("_tier_rank"), tiers, rest).alias("customer_tier"))


def customer_tier_channel_mix(tx: DataFrame) -> DataFrame:
    """Revenue, rows and distinct customers per customer tier and channel.

    Rows are first reduced to one per (customer, channel), so the tier join sees
    per-customer rows only and a hot customer costs one row, not a third of the
    table.
    """
    spent, others = amount_sums("revenue")
    per = enrich(tx).groupBy("customer_id", "channel").agg(
        F.sum("revenue").alias("_rev"), spent.alias("_spent"), others.alias("_others"), F.count(F.lit(1)).alias("_rows"))
    # Customer totals come from the per-channel sums: one scan of the table.
    tiers = customer_tiers(per)
    joined = join_on_keys(per, tiers, ["customer_id"])
    return joined.groupBy("customer_tier", "channel").agg(
        F.sum("_rev").alias("revenue"), F.sum("_rows").alias("transactions"),
        F.count(F.lit(1)).alias("customers"))


def anomalies_by_customer_tier(tx: DataFrame, p: float = 0.95, sigmas: float = 2.0,
                               tiers: Sequence[tuple[int, str]] = CUSTOMER_TIERS,
                               rest: str = CUSTOMER_TIER_REST) -> DataFrame:
    """Anomalous rows, their flags and revenue per customer tier.

    Anomalies and spending are both reduced to one row per customer before they
    are joined, so a hot customer is one row there.
    """
    found = transaction_anomalies(tx, p, sigmas).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if("is_high_value").alias("_hv"),
        F.count_if("is_outlier").alias("_out"), F.sum("revenue").alias("_rev"))
    spent, others = amount_sums("revenue")
    sums = enrich(tx).groupBy("customer_id").agg(spent.alias("_spent"), others.alias("_others"))
    tiered = join_on_keys(found, customer_tiers(sums, tiers, rest), ["customer_id"])
    return tiered.groupBy("customer_tier").agg(
        F.sum("_n").alias("anomalies"), F.sum("_hv").alias("high_value"),
        F.sum("_out").alias("outliers"), F.sum("_rev").alias("anomaly_revenue"))


def segment_sales(tx: DataFrame, profiles: DataFrame) -> DataFrame:
    """Monthly sales by the segment that the customer belonged to when the sale happened.

    Each customer record holds from its ``updated_at`` until the next one; of several at one instant the greatest
    counts. Sales before the first record, and those without a customer, have a NULL segment. Undated rows are left out.
    """
    best = profiles.groupBy("customer_id", "updated_at").agg(
        F.max(F.struct("full_name", "email", "segment", "region")).alias("_record"))
    held = best.select("customer_id", F.col("_record.segment").alias("segment"), F.col("updated_at").alias("_from"),
                       F.lead("updated_at").over(Window.partitionBy("customer_id").orderBy("updated_at")).alias("_until"))
    sales = tx.where(F.col("transaction_date").isNotNull()).select(
        "customer_id", "transaction_date", revenue().alias("_revenue")).alias("t")
    at = F.col("t.transaction_date")
    merged = sales.join(held.alias("h"), (F.col("t.customer_id") == F.col("h.customer_id")) & (at >= F.col("_from"))
                        & (F.col("_until").isNull() | (at < F.col("_until"))), "left")
    # One row per customer first, so that counting customers needs no second copy of the sales.
    customers = merged.groupBy(utc_month(at).alias("month"), "segment", "t.customer_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_revenue").alias("_revenue"))
    per = customers.groupBy("month", "segment").agg(
        F.sum("_n").alias("transactions"), F.count("customer_id").alias("customers"), F.sum("_revenue").alias("revenue"))
    total = F.sum("revenue").over(Window.partitionBy("month"))
    return per.withColumn("revenue_share_pct", F.try_divide(F.col("revenue") * 100.0, total))


def catalog_names(products: DataFrame, catalog: DataFrame) -> DataFrame:
    """``product`` as stored and the ``catalog_product`` it means: spaces around it and case don't matter, an exact match
    goes first, then the smallest name. Names without a match are left out."""
    plain = lambda name: F.lower(F.trim(name))
    listed = catalog.select(F.col("product").alias("_listed")).distinct()
    return (products.select("product").distinct().join(listed, plain(F.col("product")) == plain(F.col("_listed"))).groupBy("product")
            .agg(F.coalesce(F.max(F.when(F.col("_listed") == F.col("product"), F.col("_listed"))), F.min("_listed")).alias("catalog_product")))


def bought_together(tx: DataFrame, catalog: DataFrame) -> DataFrame:
    """Pairs of catalog products that the same customers buy, with their ``lift`` over chance.

    Customers with the same set of products are counted together before pairs are made, so the work after that grows
    with the number of different sets, not of customers. Repeated rows don't matter.
    """
    bought = tx.where(F.col("customer_id").isNotNull()).select("customer_id", "product").distinct()
    sets = (bought.join(catalog_names(bought, catalog), "product").groupBy("customer_id")
            .agg(F.sort_array(F.collect_set("catalog_product")).alias("products")).groupBy("products").agg(F.count("*").alias("n")))
    counts = materialize(sets.withColumn("product_a", F.explode("products")).withColumn("product_b", F.explode("products"))
                         .where("product_a <= product_b").groupBy("product_a", "product_b").agg(F.sum("n").alias("customers_both"))
                         .crossJoin(F.broadcast(sets.agg(F.sum("n").alias("buyers")))), "bought-together")
    alone = counts.where("product_a = product_b")
    a = alone.select("product_a", F.col("customers_both").alias("customers_a"))
    b = alone.select("product_b", F.col("customers_both").alias("customers_b"))
    lift = F.col("customers_both") * F.col("buyers") / (F.col("customers_a").cast("double") * F.col("customers_b"))
    return (counts.where("product_a < product_b").join(a, "product_a").join(b, "product_b")
            .select("product_a", "product_b", "customers_a", "customers_b", "customers_both", lift.alias("lift")))


def purchase_rhythm(tx: DataFrame, profiles: DataFrame, as_of: dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Per customer: UTC days with a purchase, the gaps between them and the days since the last, with email and segment.

    Repeats don't matter, and sales without a customer or date are left out. If ``tx`` is stored by customer
    (``sources.files.write_grouped``), its rows aren't shuffled. A window holds at most a customer's days.
    """
    days = (tx.where("customer_id IS NOT NULL AND transaction_date IS NOT NULL")
            .select("customer_id", utc_date("transaction_date").alias("day")).distinct())
    gap = F.datediff("day", F.lag("day").over(Window.partitionBy("customer_id").orderBy("day")))
    rhythm = days.withColumn("gap", gap).groupBy("customer_id").agg(
        F.count("*").alias("purchase_days"), F.min("day").alias("first_purchase"), F.max("day").alias("last_purchase"),
        F.avg("gap").alias("mean_gap_days"), F.max("gap").alias("longest_gap_days"))
    return rhythm.join(current_profiles(profiles), "customer_id", "left").select(
        "customer_id", "email", "segment", "purchase_days", "first_purchase", "last_purchase", "mean_gap_days", "longest_gap_days",
        F.datediff(utc_date(as_of_instant(as_of)), "last_purchase").alias("days_since_last"))
