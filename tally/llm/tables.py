"""Declared schemas of the corpus tables, and the word rule they share."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tally.sources.tables import table_path

#: A word is a run of anything but space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "conversations": "conv_id long, turn long, role string, text string",
    "pages": "page_id long, url string, html string",
}


def read_corpus(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def unused(frame: DataFrame, name: str) -> str:
    """``name``, lengthened until ``frame`` has no column of that name."""
    taken = {column.lower() for column in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def words_of(text: str | None) -> list[bytes]:
    """Words of a text as UTF-8 bytes; ``bytes.split`` cuts at exactly the characters of ``WORD``."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


def map_rows(frame: DataFrame, schema: str | T.StructType,
             make: Callable[[], Callable[..., Iterable[tuple]]]) -> DataFrame:
    """Apply a Python function to the rows of ``frame``, one Arrow batch at a time.

    ``make`` runs once per task and returns the function, so that it can set up
    models and caches there; the function takes the batch's columns as lists
    and yields output tuples.
    """
    declared = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    names = declared.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow, work = to_arrow_schema(declared), make()
        for batch in batches:
            rows = list(work(*(column.to_pylist() for column in batch.columns)))
            columns = list(zip(*rows)) if rows else [()] * len(names)
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, type=field.type) for column, field in zip(columns, arrow)], schema=arrow)

    return frame.mapInArrow(run, declared)
