"""Tables kept current by scheduled runs, each of which reads only the transaction files that no earlier run has taken in.

A run reduces new transactions to small summaries per period (a day or a month) and stores them by period and batch.
Whatever is reported is computed from the summaries. A run that was stopped is finished by the next one: it repeats the
open batch under its old number, which replaces what was left of it, so nothing is lost or counted twice. Runs of one
table must not overlap.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.session import pin_utc
from tally.sources.files import overwrite_partitions
from tally.sources.tables import SCHEMAS
from tally.streaming.metrics_stream import stream_source


@dataclasses.dataclass(frozen=True)
class Batch:
    """Newly arrived transactions, and the stored summaries of them (column ``batch`` = ``number``) and of all before."""
    number: int
    transactions: DataFrame
    summaries: DataFrame
    period: str

    def touched(self) -> list[dt.date]:
        """Periods on which the new transactions fall: at most the days or months of the calendar."""
        return [row[0] for row in self.summaries.where(F.col("batch") == self.number).select(self.period).distinct().collect()]


def take_in(spark: SparkSession, source: str, table: str, period: str, summarize: Callable[[DataFrame], DataFrame],
            refresh: Callable[[Batch], None], max_files_per_trigger: int | None = None, folder_per_period: bool = True) -> None:
    """Summarise the transaction files under ``source`` that are new since the last call, and refresh what depends on them.

    ``summarize`` returns rows with a date column ``period``, never NULL. ``refresh`` may be called again for the last
    batch, so it must replace what it writes. Summaries and progress are kept under ``table``. With ``folder_per_period``,
    a refresh reads only the periods it asks for; turn it off where all are needed and a period has only a few rows.
    """
    pin_utc(spark)
    transactions, taken_in = SCHEMAS["shop_transactions"], f"{table}/taken-in"
    columns = summarize(spark.createDataFrame([], transactions)).schema
    stored = T.StructType([*columns, T.StructField("batch", T.LongType())])

    def add(rows: DataFrame, number: int) -> None:
        overwrite_partitions(summarize(rows).withColumn("batch", F.lit(number).cast("long")), taken_in, [period, "batch"] if folder_per_period else ["batch"])
        refresh(Batch(number, rows, spark.read.schema(stored).parquet(taken_in), period))

    query = (stream_source(spark, source, transactions, max_files_per_trigger).writeStream.foreachBatch(add)
             .option("checkpointLocation", f"{table}/progress").trigger(availableNow=True).start())
    query.awaitTermination()


def read_or_create(spark: SparkSession, path: str, schema: str, partition_by: str) -> DataFrame:
    """The table at ``path``, which is empty as long as nothing has been taken in."""
    spark.createDataFrame([], schema).write.mode("append").partitionBy(partition_by).parquet(path)
    return spark.read.schema(schema).parquet(path)
