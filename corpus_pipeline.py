"""Prepare documents for training: drop toxic ones, keep one of each group of
near duplicates, mask secrets, mix the sources to their weights, tokenize.

    from corpus_pipeline import run
    run(spark, "/data/tables").write.parquet("/data/out/tokens")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm import byte_bpe, mixing, ngram_join, secret_ledger, toxicity
from tally.llm.plans import is_held_out, tokenizer_path
from tally.llm.tables import read_corpus
from tally.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, fitted on the labels that aren't held out, doesn't reject."""
    labels = read_corpus(spark, sf_dir, "labels").where(~is_held_out(F.col("doc_id")))
    return toxicity.reject(docs, toxicity.fit_on_labels(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares at least 80 % of its five-word shingles."""
    return ngram_join.one_of_each(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced in their texts."""
    return secret_ledger.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return byte_bpe.tokenize(docs, byte_bpe.read_ranks(tokenizer_path()))


#: Each stage takes the documents that the one before it has written.
STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
