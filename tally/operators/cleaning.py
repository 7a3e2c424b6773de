"""Cleaning of raw transactions against the product catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.operators.merge import latest_per_key

REQUIRED = ("transaction_id", "product", "quantity", "unit_price", "discount", "transaction_date")
#: Which of several versions of a sale is the greatest, after the number of known fields.
VERSION_ORDER = ("transaction_date", "quantity", "unit_price", "discount", "product", "region", "channel", "customer_id")


def _name_key(name: str) -> Column:
    return F.lower(F.trim(F.col(name)))


def judge_transactions(tx: DataFrame, catalog: DataFrame) -> DataFrame:
    """Append ``reason``, why a row is unusable (NULL if it isn't), and ``catalog_product``.

    A row is unusable without one of the ``REQUIRED`` values (NaN is none), or if no catalog product has its name.
    Names match apart from case and spaces at the ends; an equal name goes first, then the smallest.
    """
    names = (catalog.select(_name_key("product").alias("_name"), F.col("product").alias("_product"))
             .groupBy("_name").agg(F.collect_set("_product").alias("_products")))
    numbers = {"unit_price", "discount"}
    missing = F.coalesce(*[F.when(F.col(c).isNull() | (F.isnan(c) if c in numbers else F.lit(False)), f"missing {c}")
                           for c in REQUIRED])
    return (tx.withColumn("_name", _name_key("product")).join(names, "_name", "left")
            .withColumn("catalog_product", F.when(F.array_contains("_products", F.col("product")), F.col("product"))
                        .otherwise(F.array_min("_products")))
            .withColumn("reason", F.coalesce(missing, F.when(F.col("_products").isNull(), "unknown product")))
            .select(*tx.columns, "reason", "catalog_product"))


def one_row_per_sale(usable: DataFrame) -> DataFrame:
    """Of the versions of a transaction_id the one with the most known fields, then the greatest by ``VERSION_ORDER``."""
    known = sum((F.col(c).isNotNull().cast("int") for c in ("region", "channel", "customer_id")), F.lit(0))
    return latest_per_key(usable, ["transaction_id"], [known, *map(F.col, VERSION_ORDER)]).select(usable.columns)
