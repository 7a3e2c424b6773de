"""Operators that prepare documents, pages and vectors for training language
models: search, sharding, extraction, licence and secret scans, tokenization,
mixing, toxicity and quality filters, and near-duplicate joins.

Each module holds one operator with its own parameters; ``plans`` applies them
to the stored tables. Nothing outside this subpackage imports it.
"""
