"""Parsing of stored scrape responses (text exposition format) into samples.

Each body line that is not blank and not a ``#`` comment must read
``name{label="value",...} number`` (the label set optional); anything else,
including a line cut off mid-way that no longer has that shape, is dropped.
Every scrape also yields one ``up`` sample: 1 when a body was received, else 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.functions.exprs import utc_date

NAME = r"[a-zA-Z_:][a-zA-Z0-9_:]*"
LABEL = r'[a-zA-Z_][a-zA-Z0-9_]*="(?:[^"\\]|\\.)*"'
LABELS = r"\{(?:" + LABEL + r"(?:," + LABEL + r")*,?)?\}"
NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]Inf|NaN"
SAMPLE_LINE = r"^(" + NAME + r")(" + LABELS + r")?[ \t]+(" + NUMBER + r")\z"
LABEL_PAIR = r'([a-zA-Z_][a-zA-Z0-9_]*)="((?:[^"\\]|\\.)*)"'


def parse_scrapes(scrapes: DataFrame) -> DataFrame:
    """Samples (metric, labels, job, instance, ts, value) from scrape rows
    (job, instance, ts, body); a NULL body is a failed scrape."""
    up = scrapes.select(
        F.lit("up").alias("metric"), F.create_map().cast("map<string,string>").alias("labels"),
        "job", "instance", "ts", F.when(F.col("body").isNotNull(), 1.0).otherwise(0.0).alias("value"))
    raw = (scrapes.where(F.col("body").isNotNull())
           .select("job", "instance", "ts", F.explode(F.split("body", "\n")).alias("line")))
    # Cheap string tests first: drop a trailing carriage return, blank lines and comments.
    line = F.col("line")
    lines = (raw.withColumn("line", F.when(line.endswith("\r"), F.expr("substring(line, 1, length(line) - 1)"))
                            .otherwise(line))
             .where((F.length("line") > 0) & ~F.col("line").startswith("#")))
    # A match always has a non-empty name, so the name group doubles as the match test.
    named = lines.withColumn("_name", F.regexp_extract("line", SAMPLE_LINE, 1)).where(F.col("_name") != "")
    labels = F.regexp_extract("line", SAMPLE_LINE, 2)
    parsed = named.withColumn("_labels", labels).select(
        F.col("_name").alias("metric"), F.regexp_extract_all("_labels", F.lit(LABEL_PAIR), 1).alias("_k"),
        F.regexp_extract_all("_labels", F.lit(LABEL_PAIR), 2).alias("_v"),
        "job", "instance", "ts",
        F.regexp_extract("line", SAMPLE_LINE, 3).try_cast("double").alias("value"))
    # A label name given twice is not a valid label set; such lines are dropped.
    samples = (parsed.where(F.size(F.array_distinct("_k")) == F.size("_k"))
               .select("metric", F.map_from_arrays("_k", "_v").alias("labels"), "job", "instance", "ts", "value"))
    return up.unionByName(samples)


def with_day(samples: DataFrame) -> DataFrame:
    """Add ``day``, the UTC date of ts, the partition column of sample tables."""
    return samples.withColumn("day", utc_date("ts"))


def scrape_health(scrapes: DataFrame) -> DataFrame:
    """Per target (job, instance) and UTC day: scrapes received, failed scrapes
    (no body), bodies cut off before their final line feed, and the number of
    sample lines that parse."""
    cut = F.col("body").isNotNull() & ~F.col("body").endswith("\n")
    parsed = F.size(F.filter(F.split(F.coalesce(F.col("body"), F.lit("")), "\n"),
                             lambda line: F.regexp_replace(line, r"\r\z", "").rlike(SAMPLE_LINE)))
    return scrapes.groupBy("job", "instance", utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("scrapes"),
        F.count_if(F.col("body").isNull()).alias("failed"),
        F.count_if(cut).alias("cut_off"),
        F.sum(parsed).cast("long").alias("sample_lines"))
