"""Secret scan over document versions with an incremental blob ledger.

A blob is a text, addressed by its SHA-256. The ledger holds one row per blob
and rule version with the secrets found there, none included. A scan looks only
at blobs that the ledger lacks for the current rules, adds them, and joins the
findings back to every document that holds the blob.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.llm.tables import map_rows, unused
from tally.session import run_folder

#: A private key with its body, up to its END line. Where that is missing, the key ends with its base64: lines of it, or
#: long runs if the lines were joined. Quote marks, comment signs and written-out line feeds may stand around the lines.
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
    r"(?:[^-]*(?:-(?!----)[^-]*)*-----END [A-Z ]*PRIVATE KEY-----"
    r"|(?:[\s\\n]*(?:Proc-Type|DEK-Info): [^\s\\]+)*"
    r"""(?:[\s\\"'>#*|,]+[A-Za-z0-9+/=]{20,}"""
    r"""|[\x20\t\r"',]*(?:\n|\\n)[\x20\t"'>#*|]*[A-Za-z0-9+/=]+(?=[\x20\t\r"',]*(?:\n|\\|\Z)))*)""")

#: Kind, pattern, group that must be long enough, its least length. Kinds are listed in the order of equal starts.
RULES: tuple[tuple[str, str, int, int], ...] = (
    ("assign", r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
    ("private_key", _PRIVATE_KEY, 0, 1),
    ("hosting_token", r"gh[pousr]_[A-Za-z0-9]+", 0, 40),
)

SPANS = "array<struct<kind: string, start: int, stop: int>>"


def version_of(rules: tuple) -> str:
    """Part of every ledger entry: blobs are scanned again when the rules change."""
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def find_secrets(text: str, rules: tuple = RULES) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end exclusive, in code points) by start, then kind as listed."""
    found = []
    for order, (kind, pattern, group, least) in enumerate(rules):
        found += [(m.start(), order, kind, m.end()) for m in re.finditer(pattern, text)
                  if m.end(group) - m.start(group) >= least]
    return [(kind, start, stop) for start, _, kind, stop in sorted(found)]


def blob_id(text: Column) -> Column:
    """Content address; a NULL text is the empty blob."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def read_ledger(docs: DataFrame, ledger: str, version: str) -> DataFrame:
    schema = f"blob string, rules string, spans {SPANS}"
    try:
        known = docs.sparkSession.read.schema(schema).option("recursiveFileLookup", "true").parquet(ledger)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        known = docs.sparkSession.createDataFrame([], schema)
    return known.where(F.col("rules") == version).dropDuplicates(["blob"])


def scan(docs: DataFrame, ledger: str | None = None, rules: tuple = RULES) -> DataFrame:
    """Scan ``docs`` (``doc_id``, ``text``) and return ``doc_id``, ``blob`` and ``spans`` per row.

    ``ledger`` is a shared folder that later scans use again; without it, the
    run starts an empty one. Each scan adds one Parquet folder, so a scan that
    breaks off leaves no half-written entry and is simply repeated. A NULL text
    counts as empty and has no spans; repeated rows, and rows without doc_id,
    each get their result; other columns are ignored.
    """
    version = version_of(rules)
    ledger = ledger or run_folder(docs.sparkSession, "secret-ledger")
    versions = docs.select("doc_id", "text", blob_id(F.col("text")).alias("blob"))
    held = versions.select("doc_id", "blob")
    unseen = (held.groupBy("blob").agg(F.min("doc_id").alias("doc_id"))
              .join(read_ledger(docs, ledger, version).select("blob"), "blob", "left_anti"))
    # One document stands for each new blob, so texts are dealt by unique ids however often a blob recurs.
    chosen = versions.alias("v").join(
        unseen.alias("u"), F.col("v.doc_id").eqNullSafe(F.col("u.doc_id")) & (F.col("v.blob") == F.col("u.blob")), "left_semi")

    def make():
        def work(blobs: list, texts: list) -> Iterator[tuple]:
            for blob, text in zip(blobs, texts):
                yield blob, version, [dict(zip(("kind", "start", "stop"), s)) for s in find_secrets(text or "", rules)]
        return work

    map_rows(chosen.select("blob", "text"), f"blob string, rules string, spans {SPANS}", make) \
        .write.parquet(f"{ledger}/scan-{uuid.uuid4().hex}")
    found = read_ledger(docs, ledger, version).where(F.size("spans") > 0).select("blob", "spans")
    return held.join(found, "blob", "left").select(
        "doc_id", "blob", F.coalesce("spans", F.array().cast(SPANS)).alias("spans"))


def redact(docs: DataFrame, ledger: str | None = None, mask: str = "[secret]") -> DataFrame:
    """Replace every secret in the texts by ``mask``; all rows and columns stay, ``n_chars`` follows the text.

    NULL and empty texts stay as they are; repeated rows are masked alike."""
    blob, secrets = unused(docs, "_blob"), unused(docs, "_spans")
    found = (scan(docs, ledger).where(F.size("spans") > 0).select("blob", "spans").dropDuplicates(["blob"]))
    texts = docs.withColumn(blob, blob_id(F.col("text"))).join(
        found.select(F.col("blob").alias(blob), F.col("spans").alias(secrets)), blob, "left")
    # Left to right; a span that overlaps the one before it joins that one's mask.
    cut = F.aggregate(
        F.col(secrets), F.struct(F.lit("").alias("done"), F.lit(0).alias("at")),
        lambda done, span: F.struct(
            F.when(span["start"] >= done["at"], F.concat(
                done["done"], F.substring(F.col("text"), done["at"] + 1, span["start"] - done["at"]), F.lit(mask)))
            .otherwise(done["done"]).alias("done"),
            F.greatest(done["at"], span["stop"]).alias("at")),
        lambda done: F.concat(done["done"], F.substring(F.col("text"), done["at"] + 1, F.length("text"))))
    texts = texts.withColumn("text", F.when(F.col(secrets).isNull(), F.col("text")).otherwise(cut))
    if "n_chars" in docs.columns:
        texts = texts.withColumn("n_chars", F.when(F.col(secrets).isNull(), F.col("n_chars"))
                                 .otherwise(F.length("text").cast("long")))
    return texts.select(*docs.columns)
