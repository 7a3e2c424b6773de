"""Word count over a text column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Space, tab, line feed, carriage return, vertical tab and form feed: exactly
# Java's \s without Unicode classes.
WHITESPACE = r"\s+"


def word_count(df: DataFrame, column: str = "text") -> DataFrame:
    """Every word (maximal run without white space, kept exactly) with its number
    of occurrences; NULL text contributes nothing. Counting is a partial
    aggregation, so frequent words are combined before the shuffle."""
    words = df.select(F.explode(F.split(F.col(column), WHITESPACE)).alias("word")).where(F.col("word") != "")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
