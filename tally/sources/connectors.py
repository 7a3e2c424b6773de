"""External systems: relational databases over JDBC, object stores, a
transactional table format and a message topic.

These are thin on purpose: Spark's own data sources do the I/O. What lives
here is what a job must get right around them: partitioned JDBC reads,
object-store settings taken from the caller (never embedded credentials), a
merge that keeps one current row per key, and the JSON message coding of
metric samples. Each needs its connector on the classpath (the PostgreSQL or
other JDBC driver, hadoop-aws, delta-spark, spark-sql-kafka).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Relational databases -------------------------------------------------------

def jdbc_read_options(url: str, table: str, partition_column: str | None = None,
                      lower: int | None = None, upper: int | None = None, partitions: int = 1,
                      fetch_size: int = 10_000, extra: Mapping[str, str] | None = None) -> dict[str, str]:
    """Options for a JDBC read. With a numeric ``partition_column`` and bounds the
    table is read by ``partitions`` parallel range queries instead of one."""
    opts = {"url": url, "dbtable": table, "fetchsize": str(fetch_size)}
    if partition_column is not None:
        if lower is None or upper is None or partitions < 1:
            raise ValueError("a partitioned read needs lower, upper and partitions >= 1")
        opts.update({"partitionColumn": partition_column, "lowerBound": str(lower),
                     "upperBound": str(upper), "numPartitions": str(partitions)})
    opts.update(extra or {})
    return opts


def read_jdbc(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    return spark.read.format("jdbc").options(**options).load()


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite", batch_size: int = 10_000,
               max_connections: int | None = None, extra: Mapping[str, str] | None = None) -> None:
    """Write ``df`` to a database table, batching inserts; ``max_connections``
    caps the parallel writers so a large job does not flood the database."""
    out = df.coalesce(max_connections) if max_connections else df
    (out.write.format("jdbc").mode(mode)
     .options(url=url, dbtable=table, batchsize=str(batch_size), **dict(extra or {})).save())


# Object stores ---------------------------------------------------------------

def object_store_settings(endpoint: str | None = None, path_style: bool = False,
                          credentials_provider: str | None = None) -> dict[str, str]:
    """Session settings for s3a:// paths. Credentials are not taken here: the
    provider chain (environment, instance profile, or the caller's own
    provider class) supplies them."""
    conf = {"spark.hadoop.fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
            "spark.hadoop.fs.s3a.path.style.access": str(path_style).lower(),
            "spark.hadoop.fs.s3a.fast.upload": "true"}
    if endpoint:
        conf["spark.hadoop.fs.s3a.endpoint"] = endpoint
    if credentials_provider:
        conf["spark.hadoop.fs.s3a.aws.credentials.provider"] = credentials_provider
    return conf


def read_object_store_table(spark: SparkSession, uri: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Tables on an object store read exactly like local ones; only the URI differs."""
    return spark.read.schema(schema).format(fmt).load(uri)


# Transactional tables ----------------------------------------------------------

def merge_into_delta(spark: SparkSession, path: str, updates: DataFrame, keys: Sequence[str],
                     newer: str) -> None:
    """Upsert ``updates`` into a Delta table at ``path``: a row replaces the
    current row of its key only when ``newer`` (a SQL condition over ``t``, the
    current row, and ``s``, the update) holds, so late old records never win."""
    from delta.tables import DeltaTable

    if not DeltaTable.isDeltaTable(spark, path):
        updates.write.format("delta").save(path)
        return
    cond = " AND ".join(f"t.{k} <=> s.{k}" for k in keys)
    (DeltaTable.forPath(spark, path).alias("t").merge(updates.alias("s"), cond)
     .whenMatchedUpdateAll(condition=newer).whenNotMatchedInsertAll().execute())


# Message topics ----------------------------------------------------------------

def samples_to_messages(samples: DataFrame) -> DataFrame:
    """Kafka records for metric samples: key = series identity, value = the
    sample as JSON (microsecond ISO timestamps), timestamp = sample time."""
    key = F.concat_ws("|", "metric", "job", "instance")
    value = F.to_json(F.struct(*samples.columns), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
    return samples.select(key.cast("binary").alias("key"), value.cast("binary").alias("value"),
                          F.col("ts").alias("timestamp"))


def messages_to_samples(messages: DataFrame, schema: T.StructType) -> DataFrame:
    """Decode sample messages with a declared schema (never inferred)."""
    parsed = F.from_json(F.col("value").cast("string"), schema,
                         {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "allowNonNumericNumbers": "true"})
    return messages.select(parsed.alias("_s")).select("_s.*")


def write_topic(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    (messages.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic).save())


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str, streaming: bool = False) -> DataFrame:
    reader = spark.readStream if streaming else spark.read
    return (reader.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic).option("startingOffsets", "earliest").load())
