"""Toxicity by compression distance.

Two zstandard dictionaries are made from labelled text: one from windows that
mark toxic documents, one from the common windows of ordinary ones. A window is
a few letters: a short word, the beginning of a longer one, or any part of a
long word or of a run in a script without spaces. If the toxic dictionary
compresses it better than the ordinary one by enough bytes, the window speaks
for toxicity; how much it says is calibrated on the labelled documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.tables import map_rows
from tally.session import materialize

#: Window lengths in characters; a word shorter than a length has no such window.
LENGTHS = (2, 3, 4, 5, 6)
#: Windows of longer words have this length at least, as fewer letters begin too many words.
_LEAST = 4
#: Compressed bytes saved by the toxic dictionary that are told apart; more counts as the last.
MOST_SAVED = 12
_LEVEL = 7
_CODES = len(LENGTHS) * MOST_SAVED
#: Longer pieces of text hardly recur, so what was found in them isn't kept.
_LONGEST_KEPT = 40
_UNSPACED = r"\p{Han}\p{Hiragana}\p{Katakana}\u30FC\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}"
_RUN = regex.compile(rf"(?V1)([{_UNSPACED}]+)|[[\p{{L}}\p{{M}}\p{{N}}]--[{_UNSPACED}]]+")


def cut(piece: str) -> tuple[list[str], list[str], int]:
    """Windows of a piece of text without white space, those inside of words apart, and its number of words.

    Marks around and between words are left out. A word longer than the longest
    window has windows inside. In a run of a script without spaces any letter may
    start a word, and two letters count as one."""
    starting, inside, words = [], [], 0
    plain = piece.isascii() and piece.isalnum()
    for part, unspaced in [(piece, False)] if plain else [(run.group(), run.group(1) is not None) for run in _RUN.finditer(piece)]:
        words += (len(part) + 1) // 2 if unspaced else 1
        for n in LENGTHS if unspaced else (len(part),) if 1 < len(part) < _LEAST else LENGTHS[LENGTHS.index(_LEAST):]:
            if unspaced:
                starting += [part[i:i + n] for i in range(len(part) - n + 1)]
            elif len(part) >= n:
                starting.append(part[:n])
                if len(part) > LENGTHS[-1]:
                    inside += [part[i:i + n] for i in range(1, len(part) - n + 1)]
    return starting, inside, words


def _window(window: str) -> bytes:
    """A window in which each character carries its place and the window's length, so that it only
    matches windows of the same length, and only from their start."""
    return "".join(f"{c}{chr(len(window))}{chr(8 + i)}" for i, c in enumerate(window)).encode("utf-8", "replace")


def _dictionary(windows: list[str]) -> zstandard.ZstdCompressionDict:
    """Most useful last, where zstandard refers to them most cheaply."""
    made = zstandard.ZstdCompressionDict(b"".join(map(_window, windows)) or bytes(8),
                                         dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    made.precompute_compress(level=_LEVEL)
    return made


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionary contents by class, and the calibration's weights."""
    toxic: tuple[str, ...]
    ordinary: tuple[str, ...]
    weights: tuple[float, ...]

    def chance(self, windows: Windows, text: str | None) -> float:
        """Probability that the text is toxic."""
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, float(windows.features(text) @ np.array(self.weights))))))


class Windows:
    """Counts, per text, the windows by length and by bytes saved."""

    def __init__(self, toxic: tuple[str, ...], ordinary: tuple[str, ...], cached: int = 300_000):
        options = dict(level=_LEVEL, write_content_size=False, write_checksum=False, write_dict_id=False)
        self.by_toxic, self.by_ordinary = (
            zstandard.ZstdCompressor(dict_data=_dictionary(list(x)), **options) for x in (toxic, ordinary))
        self.marks = frozenset(toxic)
        self.known: dict[str, tuple[tuple[int, ...], int]] = {}
        self.codes: dict[str, int] = {}
        self.cached = cached

    def code(self, window: str) -> int:
        """Feature to which a window adds one, or -1."""
        code = self.codes.get(window)
        if code is None:
            if len(self.codes) >= self.cached:
                self.codes.clear()
            put = _window(window)
            saved = len(self.by_ordinary.compress(put)) - len(self.by_toxic.compress(put))
            code = LENGTHS.index(len(window)) * MOST_SAVED + min(saved, MOST_SAVED) - 1 if saved > 0 else -1
            self.codes[window] = code
        return code

    def look(self, piece: str) -> tuple[tuple[int, ...], int]:
        """Features to which a piece of text adds one each, and its number of words."""
        starting, inside, words = cut(piece)
        # Inside of a word, only a whole entry of the dictionary counts: parts of one are found in too many words.
        found = tuple(code for code in map(self.code, starting + [w for w in inside if w in self.marks]) if code >= 0), words
        if len(piece) <= _LONGEST_KEPT:
            if len(self.known) >= self.cached:
                self.known.clear()
            self.known[piece] = found
        return found

    def features(self, text: str | None) -> np.ndarray:
        """Square roots of the share of words in each feature: a few hits count for much, more for little."""
        counts, words = np.zeros(_CODES + 1), 0
        hits: list[int] = []
        for piece in (text or "").lower().split():
            found, n = self.known.get(piece) or self.look(piece)
            words += n
            if found:
                hits += found
        if hits:
            counts[:_CODES] = np.sqrt(np.bincount(hits, minlength=_CODES) / words)
        counts[_CODES] = 0.1  # the constant
        return counts * 10


def _calibrate(features: np.ndarray, toxic: np.ndarray, weight: np.ndarray, ridge: float = 0.01) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression, by Newton's method."""
    w, penalty = np.zeros(features.shape[1]), np.full(features.shape[1], ridge)
    penalty[-1] = 1e-6
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))
        slope = features.T @ (weight * (p - toxic)) + penalty * w
        curve = (features * (weight * p * (1 - p))[:, None]).T @ features + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def _counted(texts: DataFrame, windows_of: Callable[[str], set[str]]) -> DataFrame:
    """In how many toxic and ordinary texts of ``texts`` (``text``, ``toxic``) each window occurs."""
    def make():
        def work(texts: list, labels: list) -> Iterator[tuple]:
            among = Counter(), Counter()
            for text, label in zip(texts, labels):
                among[label].update(windows_of(text))
            return ((window, among[1][window], among[0][window]) for window in among[0].keys() | among[1].keys())
        return work

    return (map_rows(texts.select("text", "toxic"), "window string, toxic long, ordinary long", make)
            .groupBy("window").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")))


def _starting(text: str) -> set[str]:
    return {window for piece in set(text.lower().split()) for window in cut(piece)[0]}


def fit(rows: DataFrame, common: int = 5000, least_odds: float = 30.0) -> ToxicityModel:
    """Make both dictionaries and calibrate on ``rows`` (``text``, ``toxic`` 0 or 1), all of which are used.

    A window that starts words enters the toxic dictionary if it is at least ``least_odds``
    times as frequent among toxic documents as among ordinary ones and occurs in
    1 % of them, two at least. The ordinary dictionary takes the ``common`` most
    frequent windows of each length. The executors count windows and measure the texts; Spark's driver gets the
    counts of windows that may enter a dictionary, and 61 numbers per text.
    """
    rows = materialize(rows.select(F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic")), "toxicity-labels")
    distinct = rows.groupBy("text").agg(F.max("toxic").alias("toxic"))  # copies say nothing new
    total = {r.toxic: r["count"] for r in distinct.groupBy("toxic").count().collect()}
    counts = materialize(_counted(distinct, _starting), "toxicity-windows")
    likely = {r.window: (r.toxic, r.ordinary) for r in counts.where(F.col("toxic") >= max(2, 0.01 * total.get(1, 0))).collect()}

    # What starts a toxic word may also stand inside of ordinary ones.
    def inside(text: str) -> set[str]:
        pieces = [piece for piece in set(text.lower().split()) if len(piece) > LENGTHS[-1]]
        found = {window for piece in pieces for window in cut(piece)[1] if window in likely}
        return found - _starting(text) if found else found

    among = dict(likely)
    for r in _counted(distinct, inside).collect() if likely else ():
        among[r.window] = likely[r.window][0] + r.toxic, likely[r.window][1] + r.ordinary
    odds = lambda n: math.log((n[0] + 0.5) / (total.get(1, 0) + 1)) - math.log((n[1] + 0.5) / (total.get(0, 0) + 1))
    marks = sorted((w for w, n in among.items() if odds(n) >= math.log(least_odds)), key=lambda w: (among[w][0], w))

    by_length = Window.partitionBy(F.length("window")).orderBy(F.desc("ordinary"), "window")
    frequent = counts.where("ordinary > 0").withColumn("n", F.row_number().over(by_length)).where(F.col("n") <= common)
    ordinary = {r.window: r.ordinary for r in frequent.collect()} | {w: n for w, (_, n) in among.items() if n}
    usual = [w for length in LENGTHS for w in
             sorted((w for w in ordinary if len(w) == length), key=lambda w: (-ordinary[w], w))[:common][::-1]]

    def make():
        windows = Windows(tuple(marks), tuple(usual))
        return lambda texts, labels: ((windows.features(text).tolist(), label) for text, label in zip(texts, labels))

    measured = sorted(map(tuple, map_rows(rows, "features array<double>, toxic int", make).collect()))
    features = np.array([features for features, _ in measured]).reshape(-1, _CODES + 1)
    weights = _calibrate(features, np.array([label for _, label in measured], float), np.ones(len(measured)))
    return ToxicityModel(tuple(marks), tuple(usual), tuple(map(float, weights)))


def fit_on_labels(docs: DataFrame, labels: DataFrame, most_rows: int = 9000) -> ToxicityModel:
    """Fit on the documents of ``labels`` (``doc_id``, ``toxic`` 0 or 1; NULL labels are left out).

    At most ``most_rows`` labelled rows are used, chosen by a hash of doc_id. Without labels of both kinds the model
    gives every document the same score.
    """
    chosen = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(most_rows))
    return fit(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))


def score(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) for every row of ``docs``.

    Every word of the whole text counts. Empty and NULL texts get the score of a
    text without any sign. Only the text is used; other columns are ignored.
    """
    def make():
        windows = Windows(model.toxic, model.ordinary)

        def work(ids: list, texts: list) -> Iterator[tuple]:
            for doc_id, text in zip(ids, texts):
                chance = model.chance(windows, text)
                yield doc_id, chance, int(chance >= threshold)
        return work

    return map_rows(docs.select("doc_id", "text"), "doc_id long, score double, predicted int", make)


def reject(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, with all their columns.

    NULL and empty texts get the score of a text without any sign; repeated rows are judged alike."""
    place = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = Windows(model.toxic, model.ordinary)
        for batch in batches:
            yield batch.filter(pa.array([model.chance(windows, text.as_py()) < threshold for text in batch.column(place)], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
