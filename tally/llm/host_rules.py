"""Quality rules judged per host: documents fail rules, hosts inherit a verdict.

A host with few documents says little about itself. Its failure rate is
therefore shrunk towards that of all hosts with a beta prior fitted to the
hosts' own rates, and the host is rejected on the shrunk rate.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.tables import map_rows, words_of
from tally.session import materialize

SYMBOLS = "#*$%&|<>"
WINDOW = 8
_MIX = np.random.default_rng(20240601).integers(1, 2**63, WINDOW, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def repeated_words(words: list[bytes]) -> int:
    """Words inside any window of eight words that occurs at least twice in the text."""
    if len(words) <= WINDOW:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers) + 1) for w in words), np.uint64, len(words))
    if len(numbers) == len(words):
        return 0
    n = len(words) - WINDOW + 1
    # A random odd multiplier per place: two different windows agree with probability 2**-63.
    sums = reduce(np.add, (ids[i:i + n] * _MIX[i] for i in range(WINDOW)))
    order = np.argsort(sums, kind="stable")
    same = sums[order[1:]] == sums[order[:-1]]
    if not same.any():
        return 0
    again = np.zeros(n, bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, np.int32)
    edges[:n] += again
    edges[WINDOW:WINDOW + n] -= again
    return int((np.cumsum(edges)[:-1] > 0).sum())


def measure(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, lines equal to an earlier one, words in repeated windows."""
    words = words_of(text)
    if not words:
        return 0, 0, 0, 0, 0
    lines = [line for line in text.split("\n") if line.strip("\x20\t\v\f\r")]
    spaces = sum(map(text.count, " \t\n\v\f\r"))
    return (len(words), len(text) - spaces, sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def measure_documents(docs: DataFrame) -> DataFrame:
    """Counts per row of ``docs`` (``doc_id``, ``source``, ``text``). A NULL text has no words."""
    def make():
        def work(ids: list, hosts: list, texts: list) -> Iterator[tuple]:
            for doc_id, host, text in zip(ids, hosts, texts):
                yield (doc_id, host, *measure(text))
        return work

    return map_rows(docs.select("doc_id", "source", "text"),
                    "doc_id long, host string, n_words long, word_chars long, n_symbols long, "
                    "n_dup_lines long, n_repeat_words long", make)


def host_verdicts(judged: DataFrame, most: float = 0.5) -> DataFrame:
    """One row per host of ``judged`` (``host``, ``failed`` boolean): documents, failures, shrunk rate, verdict.

    The prior Beta(a, b) matches the mean and the spread of the hosts' rates
    beyond what chance gives. Where hosts differ no more than by chance, the
    prior is as strong as all hosts together, and all get nearly one rate.
    """
    hosts = judged.groupBy("host").agg(F.count("*").alias("docs"), F.sum(F.col("failed").cast("long")).alias("failures"))
    rate = F.col("failures") / F.col("docs")
    prior = (hosts.agg(F.sum("failures").alias("f"), F.sum("docs").alias("n"), F.count("*").alias("k"),
                       F.sum(F.col("docs") * rate * rate).alias("squares"), F.sum(F.col("docs") * F.col("docs")).alias("nn"))
             .select("n", (F.col("f") / F.col("n")).alias("mean"), "k", "squares", "nn")
             # Between-host variance by the method of moments.
             .withColumn("chance", F.col("mean") * (1 - F.col("mean")))
             .withColumn("between", (F.col("squares") - F.col("n") * F.col("mean") ** 2 - (F.col("k") - 1) * F.col("chance"))
                         / F.nullif(F.col("n") - F.col("nn") / F.col("n") - (F.col("k") - 1), F.lit(0.0)))
             .select("mean", F.when(F.col("between") > F.col("chance") / (F.col("n") + 1), F.col("chance") / F.col("between") - 1)
                     .otherwise(F.col("n")).alias("strength")))
    shrunk = (F.col("failures") + F.col("mean") * F.greatest("strength", F.lit(1.0))) / (F.col("docs") + F.greatest("strength", F.lit(1.0)))
    return (hosts.join(F.broadcast(prior))  # one row
            .select("host", "docs", "failures", shrunk.alias("failure_rate"), (shrunk <= most).alias("host_kept")))


def judge(docs: DataFrame, least_words: int = 20, most_repeated: int = 30, most: float = 0.5) -> DataFrame:
    """Measure every whole text, judge its host, and give every document its verdict.

    A document fails with fewer than ``least_words`` words or more than
    ``most_repeated`` per cent of them in repeated windows. For its host it also
    counts as failed when symbols make up a tenth of its characters or repeated
    lines reach a third of its words. A document is kept if it passes itself and
    its host's shrunk failure rate is at most ``most``. Documents without a host
    form one host; a NULL text has no words and fails; repeated rows count each
    time; other columns are ignored.
    """
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    rules = failed | (10 * F.col("n_symbols") > F.col("word_chars")) | (3 * F.col("n_dup_lines") > F.col("n_words"))
    measured = materialize(measure_documents(docs), "host-rules").withColumn("base_failed", failed)
    verdicts = host_verdicts(measured.select("host", rules.alias("failed")), most)
    return (measured.alias("d").join(verdicts.alias("h"), F.col("d.host").eqNullSafe(F.col("h.host")))
            .select("d.*", "h.failure_rate", (~F.col("base_failed") & F.col("host_kept")).alias("kept")))
