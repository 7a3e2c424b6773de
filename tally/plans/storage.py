"""Loading, snapshot, export and merge jobs: each writes a table under the
session's shared checkpoint folder and returns what it reads back."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.operators.cleaning import judge_transactions, one_row_per_sale
from tally.operators.commerce import purchase_rhythm, segment_sales
from tally.operators.merge import current_profiles, current_run_states
from tally.operators.metrics import hourly_rollup
from tally.operators.scrapes import parse_scrapes, with_day
from tally.session import materialize, run_folder
from tally.sources.files import overwrite_partitions, read_json_lines, write_grouped, write_json_lines, write_parquet
from tally.sources.tables import SCHEMAS, read_table

PARSED_SAMPLE_SCHEMA = T.StructType([
    T.StructField("metric", T.StringType()), T.StructField("labels", T.MapType(T.StringType(), T.StringType())),
    T.StructField("job", T.StringType()), T.StructField("instance", T.StringType()),
    T.StructField("ts", T.TimestampType()), T.StructField("value", T.DoubleType())])
DAY_PARTITIONED_SAMPLES = T.StructType(SCHEMAS["samples"].fields + [T.StructField("day", T.DateType())])
PARSED_DAY_PARTITIONED = T.StructType(PARSED_SAMPLE_SCHEMA.fields + [T.StructField("day", T.DateType())])


def load_transactions(spark: SparkSession, data_root: str, path: str) -> DataFrame:
    """Read raw transactions with the declared nine-column schema (other or
    missing columns are an error), write them as Parquet replacing earlier
    output, and verify the written row count; returns the table read back."""
    tx = read_table(spark, data_root, "shop_transactions", strict=True)
    seen = Observation("transactions_load")
    write_parquet(tx.observe(seen, F.count(F.lit(1)).alias("rows")), path)
    back = spark.read.schema(SCHEMAS["shop_transactions"]).parquet(path)
    written, read = seen.get["rows"], back.count()
    if written != read:
        raise RuntimeError(f"wrote {written} transactions but read back {read}")
    return back


def transactions_load(spark: SparkSession, root: str) -> DataFrame:
    return load_transactions(spark, root, run_folder(spark, "transactions_load"))


def customer_purchase_rhythm(spark: SparkSession, root: str, buckets: int = 32) -> DataFrame:
    """Store all transactions by customer, for jobs per customer, and report from them how regularly each one buys."""
    path = run_folder(spark, "transactions_by_customer")
    table = path.rpartition("/")[2].replace("-", "_")
    by_customer = write_grouped(read_table(spark, root, "shop_transactions"), table, path, "customer_id", buckets)
    return purchase_rhythm(by_customer, read_table(spark, root, "customer_profiles"))


def samples_parquet_snapshot(spark: SparkSession, root: str) -> DataFrame:
    path = run_folder(spark, "samples_snapshot")
    write_parquet(read_table(spark, root, "samples"), path)
    return spark.read.schema(SCHEMAS["samples"]).parquet(path)


def export_run_states(spark: SparkSession, data_root: str, path: str) -> DataFrame:
    """Current state per run as JSON lines, read back with the declared schema."""
    write_json_lines(current_run_states(read_table(spark, data_root, "runs")), path)
    return read_json_lines(spark, path, SCHEMAS["runs"])


def runs_json_export(spark: SparkSession, root: str) -> DataFrame:
    return export_run_states(spark, root, run_folder(spark, "runs_json"))


REWRITE_DAY = dt.date(2024, 6, 5)


def rewrite_one_day(spark: SparkSession, data_root: str, path: str, day: dt.date = REWRITE_DAY,
                    metric: str = "up") -> DataFrame:
    """Write all samples partitioned by UTC day, then replace the partition of
    ``day`` with only that day's ``metric`` samples; other days stay as written."""
    samples = with_day(read_table(spark, data_root, "samples"))
    write_parquet(samples, path, partition_by=["day"])
    batch = samples.where((F.col("day") == F.lit(day)) & (F.col("metric") == F.lit(metric)))
    overwrite_partitions(batch, path, ["day"])
    return spark.read.schema(DAY_PARTITIONED_SAMPLES).parquet(path)


def partition_overwrite(spark: SparkSession, root: str) -> DataFrame:
    return rewrite_one_day(spark, root, run_folder(spark, "samples_by_day"))


def ingest_scrapes(spark: SparkSession, scrapes: DataFrame, path: str) -> DataFrame:
    """Parse scrapes and write the samples partitioned by UTC day; a rerun
    replaces only the days present in its input. Returns the table."""
    overwrite_partitions(with_day(parse_scrapes(scrapes)), path, ["day"])
    return spark.read.schema(PARSED_DAY_PARTITIONED).parquet(path)


def scrape_ingest(spark: SparkSession, root: str) -> DataFrame:
    table = ingest_scrapes(spark, read_table(spark, root, "scrapes"), run_folder(spark, "scraped_samples"))
    return table.drop("day")


def merge_changes(changes: DataFrame, fold: Callable[[DataFrame], DataFrame], path: str, current: DataFrame | None = None) -> DataFrame:
    """Fold ``changes``, and the ``current`` table if there is one, into one row per key; write it to ``path`` and return it.

    ``path`` must be another folder than that of ``current``, so a merge that breaks off leaves the current table whole."""
    merged = fold(changes if current is None else current.unionByName(changes))
    write_parquet(merged, path)
    return changes.sparkSession.read.schema(merged.schema).parquet(path)


def customer_profile_merge(spark: SparkSession, root: str) -> DataFrame:
    """Fold all change records into one current profile per customer."""
    return merge_changes(read_table(spark, root, "customer_profiles"), current_profiles, run_folder(spark, "current_profiles"))


def run_history_merge(spark: SparkSession, root: str) -> DataFrame:
    """Fold all scheduler snapshots into one current state per run."""
    return merge_changes(read_table(spark, root, "runs"), current_run_states, run_folder(spark, "run_states"))


def load_clean_transactions(spark: SparkSession, data_root: str, path: str) -> DataFrame:
    """Write one row per sale to ``<path>/clean`` and unusable rows, each with its reason, to ``<path>/quarantine``.

    Both replace earlier output. Raises unless clean rows, quarantined rows and dropped repeats add up to the input.
    Returns the clean table.
    """
    tx = read_table(spark, data_root, "shop_transactions", strict=True)
    judged = materialize(judge_transactions(tx, read_table(spark, data_root, "product_catalog")), "judged-transactions")
    usable = judged.where(F.col("reason").isNull()).withColumn("product", F.col("catalog_product")).select(tx.columns)
    write_parquet(one_row_per_sale(usable), f"{path}/clean")
    write_parquet(judged.where(F.col("reason").isNotNull()).drop("catalog_product"), f"{path}/quarantine")

    clean = spark.read.schema(tx.schema).parquet(f"{path}/clean")
    kept, quarantined = clean.count(), spark.read.parquet(f"{path}/quarantine").count()
    repeats = usable.groupBy("transaction_id").count().agg(F.sum(F.col("count") - 1)).first()[0] or 0
    if (rows := tx.count()) != kept + quarantined + repeats:
        raise RuntimeError(f"{rows} transactions, but {kept} clean, {quarantined} quarantined and {repeats} repeats")
    return clean


def transactions_clean_load(spark: SparkSession, root: str) -> DataFrame:
    return load_clean_transactions(spark, root, run_folder(spark, "clean_transactions"))


def write_segment_sales(spark: SparkSession, data_root: str, path: str) -> DataFrame:
    """Monthly revenue by historical customer segment, written only if the merge kept every dated sale exactly once."""
    tx = read_table(spark, data_root, "shop_transactions")
    report = materialize(segment_sales(tx, read_table(spark, data_root, "customer_profiles")), "segment-sales")
    merged = report.agg(F.sum("transactions")).first()[0] or 0
    if (dated := tx.where(F.col("transaction_date").isNotNull()).count()) != merged:
        raise RuntimeError(f"{dated} dated sales became {merged} in the merge with customer records")
    write_parquet(report, path)
    return spark.read.schema(report.schema).parquet(path)


def segment_sales_history(spark: SparkSession, root: str) -> DataFrame:
    return write_segment_sales(spark, root, run_folder(spark, "segment_sales_history"))


def write_rollup(spark: SparkSession, samples: DataFrame, path: str) -> DataFrame:
    """Write the hourly history of ``samples`` partitioned by UTC day and return the table.

    ``samples`` must hold whole days: a rerun replaces the days present in it.
    """
    hourly = hourly_rollup(samples)
    overwrite_partitions(hourly.withColumn("day", F.to_date("hour")), path, ["day"])
    return spark.read.schema(T.StructType(hourly.schema.fields + [T.StructField("day", T.DateType())])).parquet(path)


def metrics_rollup(spark: SparkSession, root: str) -> DataFrame:
    return write_rollup(spark, read_table(spark, root, "samples"), run_folder(spark, "metrics_rollup")).drop("day")


TRANSACTIONS_LOAD_SQL = "SELECT * FROM shop_transactions"
SAMPLES_PARQUET_SNAPSHOT_SQL = "SELECT * FROM samples"
PARTITION_OVERWRITE_SQL = """
SELECT *, CAST(ts AS DATE) AS day FROM samples
WHERE CAST(ts AS DATE) <> DATE '2024-06-05' OR metric = 'up'"""

CUSTOMER_PROFILE_MERGE_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC,
    full_name DESC NULLS LAST, email DESC NULLS LAST, segment DESC NULLS LAST,
    region DESC NULLS LAST) AS rn
  FROM customer_profiles) WHERE rn = 1"""

CUSTOMER_PURCHASE_RHYTHM_SQL = f"""
WITH days AS (
  SELECT DISTINCT customer_id, transaction_date::DATE AS day FROM shop_transactions
  WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL),
gaps AS (SELECT *, day - lag(day) OVER (PARTITION BY customer_id ORDER BY day) AS gap FROM days),
rhythm AS (
  SELECT customer_id, count(*) AS purchase_days, min(day) AS first_purchase, max(day) AS last_purchase,
    avg(gap) AS mean_gap_days, max(gap)::INT AS longest_gap_days
  FROM gaps GROUP BY customer_id)
SELECT customer_id, email, segment, purchase_days, first_purchase, last_purchase, mean_gap_days, longest_gap_days,
  (DATE '2025-01-01' - last_purchase)::INT AS days_since_last
FROM rhythm LEFT JOIN ({CUSTOMER_PROFILE_MERGE_SQL}) USING (customer_id)"""

SCRAPE_INGEST_SQL = r"""
WITH lines AS (
  SELECT job, instance, ts, regexp_replace(line, '\r$', '') AS line
  FROM (SELECT job, instance, ts, unnest(string_split(body, chr(10))) AS line FROM scrapes
        WHERE body IS NOT NULL)),
matched AS (
  SELECT job, instance, ts, line,
    regexp_extract(line, '^([a-zA-Z_:][a-zA-Z0-9_:]*)(\{(?:[a-zA-Z_][a-zA-Z0-9_]*="(?:[^"\\]|\\.)*"(?:,[a-zA-Z_][a-zA-Z0-9_]*="(?:[^"\\]|\\.)*")*,?)?\})?[ \t]+([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?Inf|NaN)$', ['name', 'labels', 'num']) AS p
  FROM lines
  WHERE regexp_full_match(line, '([a-zA-Z_:][a-zA-Z0-9_:]*)(\{(?:[a-zA-Z_][a-zA-Z0-9_]*="(?:[^"\\]|\\.)*"(?:,[a-zA-Z_][a-zA-Z0-9_]*="(?:[^"\\]|\\.)*")*,?)?\})?[ \t]+([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?Inf|NaN)'))
SELECT 'up' AS metric, map([]::VARCHAR[], []::VARCHAR[]) AS labels, job, instance, ts,
  CASE WHEN body IS NULL THEN 0.0 ELSE 1.0 END AS value
FROM scrapes
UNION ALL
SELECT p.name, map(regexp_extract_all(p.labels, '([a-zA-Z_][a-zA-Z0-9_]*)="((?:[^"\\]|\\.)*)"', 1),
                   regexp_extract_all(p.labels, '([a-zA-Z_][a-zA-Z0-9_]*)="((?:[^"\\]|\\.)*)"', 2)),
  job, instance, ts, CAST(p.num AS DOUBLE)
FROM matched"""


TRANSACTIONS_CLEAN_LOAD_SQL = """
WITH named AS (
  SELECT t.* EXCLUDE (product), coalesce(max(c.product) FILTER (WHERE c.product = t.product), min(c.product)) AS product
  FROM (SELECT *, row_number() OVER () AS row_id FROM shop_transactions) t
  JOIN product_catalog c ON lower(trim(c.product, ' ')) = lower(trim(t.product, ' '))
  WHERE transaction_id IS NOT NULL AND quantity IS NOT NULL AND transaction_date IS NOT NULL
    AND NOT isnan(unit_price) AND NOT isnan(discount)
  GROUP BY ALL),
versions AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY
    (region IS NULL)::INT + (channel IS NULL)::INT + (customer_id IS NULL)::INT, transaction_date DESC, quantity DESC,
    unit_price DESC, discount DESC, product DESC, region DESC NULLS LAST, channel DESC NULLS LAST,
    customer_id DESC NULLS LAST) AS version
  FROM named)
SELECT transaction_id, product, region, channel, quantity, unit_price, discount, transaction_date, customer_id
FROM versions WHERE version = 1"""

SEGMENT_SALES_HISTORY_SQL = """
WITH records AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id, updated_at ORDER BY full_name DESC NULLS LAST,
    email DESC NULLS LAST, segment DESC NULLS LAST, region DESC NULLS LAST) AS place
  FROM customer_profiles),
merged AS (
  SELECT date_trunc('month', t.transaction_date)::DATE AS month, r.segment, t.customer_id,
    t.quantity * t.unit_price * (1 - t.discount) AS revenue
  FROM shop_transactions t ASOF LEFT JOIN (SELECT * FROM records WHERE place = 1) r
    ON t.customer_id = r.customer_id AND t.transaction_date >= r.updated_at
  WHERE t.transaction_date IS NOT NULL),
report AS (
  SELECT month, segment, count(*) AS transactions, count(DISTINCT customer_id) AS customers, sum(revenue) AS revenue
  FROM merged GROUP BY month, segment)
SELECT *, 100 * revenue / nullif(sum(revenue) OVER (PARTITION BY month), 0) AS revenue_share_pct FROM report"""

# NaN is tested as text: file statistics leave it out, and DuckDB takes isnan() for false by them.
METRICS_ROLLUP_SQL = """
WITH once AS (
  SELECT metric, job, instance, ts, max(value) AS value FROM samples
  WHERE value::VARCHAR NOT LIKE '%nan' GROUP BY ALL),
grown AS (
  SELECT *, lag(value) OVER (PARTITION BY metric, job, instance ORDER BY ts) AS previous,
    metric LIKE 'metrics\\_jvm\\_G1\\_%\\_Generation\\_count\\_Value' ESCAPE '\\'
      OR metric LIKE 'metrics\\_jvm\\_G1\\_%\\_Generation\\_time\\_Value' ESCAPE '\\'
      OR metric LIKE 'metrics\\_executor\\_%\\_total' ESCAPE '\\' AS counter
  FROM once)
SELECT metric, job, instance, date_trunc('hour', ts) AS hour, count(*) AS samples, min(value) AS min_value,
  max(value) AS max_value, avg(value) AS mean_value, arg_max(value, ts) AS last_value,
  sum(CASE WHEN NOT counter THEN NULL WHEN previous IS NULL THEN 0 WHEN value >= previous THEN value - previous
    ELSE value END) AS increase
FROM grown GROUP BY ALL"""
