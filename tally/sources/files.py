"""File sinks and read-back checks: headerless CSV reports, Parquet and JSON
lines snapshots, day-partitioned tables with partition-scoped overwrite, and an
audit of written report folders."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text form of timestamps in CSV and JSON files: ISO 8601 with microseconds and offset.
MICROS_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Stands for a quoted empty field while it is read, which Spark would otherwise not tell from a missing one.
_EMPTY = "\x00"
# CSV readers change carriage returns inside of values, and NUL stands for something else. They are written as two
# characters that begin with a control character, which is written so as well.
_ESCAPED = (("\x01", "\x011"), ("\r", "\x01r"), ("\x00", "\x010"))


def _replaced(text: Column, pairs: Iterable[tuple[str, str]]) -> Column:
    for old, new in pairs:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def _texts(schema: T.StructType) -> list[str]:
    return [f.name for f in schema if isinstance(f.dataType, T.StringType)]


def write_csv(df: DataFrame, path: str, single_file: bool = False, header: bool = False) -> None:
    """Replace ``path`` with ``df`` as CSV. Partitions are written in parallel;
    ``single_file`` funnels the (small) report through one task on request."""
    out = df.withColumns({c: _replaced(F.col(c), _ESCAPED) for c in _texts(df.schema)})
    out = out.coalesce(1) if single_file else out
    # Writers trim surrounding white space by default; values must stay as stored.
    (out.write.mode("overwrite").option("header", header)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("escape", '"').option("timestampFormat", MICROS_TIMESTAMP).csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType, header: bool = False) -> DataFrame:
    """Read CSV with a declared schema, never inferring. A bare empty field is NULL and a quoted one an empty text;
    quoted values may hold line breaks."""
    read = (spark.read.schema(schema).option("header", header).option("mode", "FAILFAST").option("multiLine", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("escape", '"').option("emptyValue", _EMPTY).option("timestampFormat", MICROS_TIMESTAMP).csv(path))
    plain = lambda c: _replaced(F.col(c), [(new, old) for old, new in _ESCAPED[::-1]])
    return read.withColumns({c: F.when(F.col(c) == _EMPTY, "").otherwise(plain(c)) for c in _texts(schema)})


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """One JSON object per row; microsecond timestamps are kept in the text."""
    (df.write.mode("overwrite")
     .option("timestampFormat", MICROS_TIMESTAMP)
     .option("ignoreNullFields", "false")
     .json(path))


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return (spark.read.schema(schema).option("mode", "FAILFAST")
            .option("timestampFormat", MICROS_TIMESTAMP).json(path))


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet") -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing only the partitions
    present in ``df``; all other partitions of the table are left untouched. Rows
    of a partition are brought together first, large partitions in several files."""
    (df.hint("rebalance", *map(F.col, partition_by)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).format(fmt).save(path))


def write_grouped(df: DataFrame, table: str, path: str, key: str, buckets: int) -> DataFrame:
    """Write ``df`` to ``path`` as the catalog table ``table``, its rows dealt to ``buckets`` groups of files by ``key``.

    Aggregations, windows and joins by ``key`` then run where the rows are, without a shuffle. One task reads a group, in
    a stream, so choose ``buckets`` by the size of the table. Large groups are written by several tasks.
    """
    (df.hint("rebalance", buckets, F.col(key)).write.bucketBy(buckets, key).option("path", path).format("parquet").saveAsTable(table))
    return df.sparkSession.table(table)


def write_reports(reports: Mapping[str, DataFrame], root: str, fmt: str = "csv") -> dict[str, str]:
    """Write each named report to ``root/<name>``, replacing earlier output."""
    paths = {}
    for name, df in reports.items():
        path = f"{root.rstrip('/')}/{name}"
        if fmt == "csv":
            write_csv(df, path)
        else:
            df.write.mode("overwrite").format(fmt).save(path)
        paths[name] = path
    return paths


def audit_reports(spark: SparkSession, root: str, schemas: Mapping[str, T.StructType],
                  fmt: str = "csv") -> DataFrame:
    """Read back every report folder and list (report, files, rows).

    A missing folder or one without rows raises, since a report that was meant
    to be written but is absent or empty is a failed run, not a zero.
    """
    parts = []
    for name, schema in schemas.items():
        path = f"{root.rstrip('/')}/{name}"
        df = read_csv(spark, path, schema) if fmt == "csv" else spark.read.schema(schema).format(fmt).load(path)
        stats = df.select(F.input_file_name().alias("_f")).agg(
            F.count_distinct("_f").alias("files"), F.count(F.lit(1)).alias("rows"))
        parts.append(stats.select(F.lit(name).alias("report"), "files", "rows"))
    audit = parts[0]
    for p in parts[1:]:
        audit = audit.unionByName(p)
    empty = [r["report"] for r in audit.where(F.col("rows") == 0).select("report").collect()]
    if empty:
        raise ValueError(f"report folders without rows: {empty}")
    return audit
