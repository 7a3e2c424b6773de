"""Jobs over the stored corpus tables: ``job(spark, root) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm import (byte_bpe, host_rules, language_id, licenses, mixing, ngram_join, prefix_trie, secret_ledger,
                       sharding, site_templates, toxicity, vector_tree, whitening)
from tally.llm.tables import read_corpus

SHARDS = 40
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors for every twentieth vector of the table."""
    vectors = read_corpus(spark, root, "embeddings")
    return vector_tree.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in shards of equal row counts, equal texts together."""
    text = F.coalesce("text", F.lit(""))
    docs = read_corpus(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("same_text"))
    placed = sharding.shard(docs, F.array("same_text"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every stored web page."""
    return site_templates.extract(read_corpus(spark, root, "pages"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences stated in the documents."""
    return licenses.scan_licenses(read_corpus(spark, root, "documents"))


def tokenizer_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def token_digests(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the decoded text."""
    return byte_bpe.tokenize(read_corpus(spark, root, "documents"), byte_bpe.read_ranks(tokenizer_path(tokenizers)), keep_ids=False)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document enters the training mix."""
    return mixing.mix(read_corpus(spark, root, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def is_held_out(doc_id: Column) -> Column:
    """A third of the documents, never used to fit a model."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels that aren't held out."""
    docs = read_corpus(spark, root, "documents")
    labels = read_corpus(spark, root, "labels").where(~is_held_out(F.col("doc_id")))
    return toxicity.score(docs, toxicity.fit_on_labels(docs, labels)).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts of the base kinds, and all spans as text."""
    base = [rule[0] for rule in secret_ledger.RULES[:3]]
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return secret_ledger.scan(read_corpus(spark, root, "documents")).select(
        "doc_id", *map(of_kind, base), F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts of every document and whether it is kept."""
    return host_rules.judge(read_corpus(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failure_rate")


def similar_texts(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents that share at least 85 % of their four-word shingles."""
    return ngram_join.similar_documents(read_corpus(spark, root, "documents"), words=4, percent=85)


def language_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learnt from the documents that aren't held out."""
    docs = read_corpus(spark, root, "documents")
    model = language_id.fit(docs.where(~is_held_out(F.col("doc_id"))))
    return language_id.predict(docs, model).select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def conversation_prefixes(spark: SparkSession, root: str) -> DataFrame:
    """Trie of the turns with which conversations begin, where every hundred conversations share an opening."""
    return prefix_trie.build(prefix_trie.with_shared_opening(read_corpus(spark, root, "conversations")))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every stored vector along the first eight principal components, with variance one in each."""
    vectors = read_corpus(spark, root, "embeddings")
    return whitening.whiten(vectors.withColumn("vector", whitening.fixed_point(F.col("embedding"))))
