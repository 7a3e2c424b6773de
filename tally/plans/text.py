"""Job log word count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tally.operators.text import word_count as count_words
from tally.sources.tables import read_table


def word_count(spark: SparkSession, root: str) -> DataFrame:
    return count_words(read_table(spark, root, "log_lines"), "text")


WORD_COUNT_SQL = r"""
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array(text, '[ \t\n\r\v\f]+')) AS word FROM log_lines)
WHERE word <> ''
GROUP BY word"""
