"""Declared schemas of the input tables and a reader that enforces them.

Every table is one Parquet dataset ``<root>/<name>.parquet``. Reading with the
declared schema (never inferring) keeps column types stable across files and
reads zone-less stored timestamps as UTC instants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tally.session import pin_utc

S, I, L, D, B = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType()
TS, DATE = T.TimestampType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "shop_transactions": _schema(
        ("transaction_id", S), ("product", S), ("region", S), ("channel", S),
        ("quantity", I), ("unit_price", D), ("discount", D),
        ("transaction_date", TS), ("customer_id", S)),
    "product_catalog": _schema(
        ("product", S), ("category", S), ("list_price", D), ("launched", DATE), ("active", B)),
    "customer_profiles": _schema(
        ("customer_id", S), ("full_name", S), ("email", S), ("segment", S),
        ("region", S), ("updated_at", TS)),
    "sales_feed": _schema(
        ("date", S), ("category", S), ("product", S), ("amount", L), ("region", S)),
    "employees": _schema(
        ("employee_id", L), ("name", S), ("age", L), ("salary", L),
        ("department", S), ("employment_type", S)),
    "samples": _schema(
        ("metric", S), ("job", S), ("instance", S), ("ts", TS), ("value", D)),
    "scrapes": _schema(
        ("job", S), ("instance", S), ("ts", TS), ("body", S)),
    "runs": _schema(
        ("run_id", L), ("flow", S), ("worker", S), ("queued_at", TS),
        ("started_at", TS), ("ended_at", TS), ("succeeded", B)),
    "log_lines": _schema(("line_id", L), ("text", S)),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, strict: bool = False) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema.

    With ``strict`` the stored columns must be exactly the declared ones; an
    extra or missing column raises instead of being silently dropped or nulled.
    Only file footers are read for the check.
    """
    pin_utc(spark)
    schema = SCHEMAS[name]
    path = table_path(root, name)
    if strict:
        stored = spark.read.parquet(path).schema.fieldNames()
        declared = schema.fieldNames()
        if sorted(stored) != sorted(declared):
            raise ValueError(f"{name}: stored columns {stored} differ from declared {declared}")
    return spark.read.schema(schema).parquet(path)
