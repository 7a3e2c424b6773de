"""Continuous scrape ingest: scrape rows arriving as files are parsed and
appended to the day-partitioned samples table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tally.operators.scrapes import parse_scrapes, with_day
from tally.streaming.metrics_stream import run_available, stream_source
from tally.sources.tables import SCHEMAS


def ingest_scrape_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> None:
    """Parse every scrape file under ``source`` not yet processed and append
    the samples to ``table``, partitioned by UTC day. Each scrape is parsed on
    its own, so no row is ever late and no state is kept beyond progress."""
    scrapes = stream_source(spark, source, SCHEMAS["scrapes"], max_files_per_trigger)
    run_available(with_day(parse_scrapes(scrapes)), table, checkpoint, partition_by=["day"])


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """The committed content of a streamed samples table (without ``day``)."""
    from tally.plans.storage import PARSED_DAY_PARTITIONED
    return spark.read.schema(PARSED_DAY_PARTITIONED).parquet(table).drop("day")
