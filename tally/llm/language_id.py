"""Language of texts by their words, backing off to letters.

The model holds how frequent words and letter groups are in each language. A
known word counts by its logarithmic frequency per language. An unseen one is
judged by its longest groups of letters that are known, so it falls back from
five letters to one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.tables import map_rows

#: A word is a run of letters with their accents; only its first and last letters know that a word begins or ends there.
_WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")
LONGEST = 5
UNDETERMINED = "und"


def words_in(text: str | None) -> Counter[str]:
    return Counter(_WORD.findall((text or "").lower()))


def grams_of(word: str, length: int) -> list[str]:
    framed = f"<{word}>"
    return [framed[i:i + length] for i in range(len(framed) - length + 1)] if length > 1 else list(word)


@dataclass(frozen=True)
class LanguageModel:
    """Languages in order, and logarithmic frequencies per language of words and of letter groups by length."""
    languages: tuple[str, ...]
    words: dict[str, np.ndarray]
    grams: tuple[dict[str, np.ndarray], ...]


class Judge:
    """Evidence of words for each language, kept for the words met most recently."""

    def __init__(self, model: LanguageModel, cached: int = 200_000):
        self.model, self.cached = model, cached
        self.places: dict[str, int] = {}
        self.rows = np.zeros((cached, len(model.languages)))

    def evidence(self, word: str) -> np.ndarray:
        known = self.model.words.get(word)
        if known is not None:
            return known
        for length in range(LONGEST, 0, -1):
            table = self.model.grams[length - 1]
            found = [table[gram] for gram in grams_of(word, length) if gram in table]
            if found:
                return np.mean(found, 0)
        return np.zeros(len(self.model.languages))

    def __call__(self, text: str | None) -> tuple[str, float]:
        """The most likely language and its probability, all languages being equally likely before."""
        counts = words_in(text)
        if not counts or not self.model.languages:
            return UNDETERMINED, 0.0
        total = np.zeros(len(self.model.languages))
        words, times = list(counts), np.fromiter(counts.values(), float, len(counts))
        for start in range(0, len(words), self.cached):
            part = words[start:start + self.cached]
            if len(self.places) + len(part) > self.cached:
                self.places.clear()
            for word in part:
                if word not in self.places:
                    self.rows[len(self.places)] = self.evidence(word)
                    self.places[word] = len(self.places)
            total += times[start:start + self.cached] @ self.rows[[self.places[word] for word in part]]
        chances = np.exp(total - total.max())
        best = int(chances.argmax())
        return self.model.languages[best], float(1 / chances.sum())


def _frequencies(counts: DataFrame, item: str, languages: list[str], most: int) -> dict[str, np.ndarray]:
    """The ``most`` frequent items with the logarithm of their share in each language, against their mean."""
    place = {lang: i for i, lang in enumerate(languages)}
    held = counts.groupBy(item).agg(F.sum("n").alias("all"), F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by_lang"))
    totals = np.ones(len(languages))
    for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect():  # one row per language
        totals[place[r.lang]] += r.n
    kept = held.where("all > 1").orderBy(F.desc("all"), item).limit(most).toPandas()
    tables = {}
    for name, by_lang in zip(kept[item], kept["by_lang"]):
        row = np.full(len(languages), 0.1)  # as if a language held a tenth of each item more
        for lang, n in by_lang.items():
            row[place[lang]] += n
        share = np.log(row / totals)
        tables[name] = (share - share.mean()).astype(np.float32)
    return tables


def fit(docs: DataFrame, most_rows: int = 30_000, most_words: int = 50_000, most_grams: int = 20_000) -> LanguageModel:
    """Learn from ``docs`` (``doc_id``, ``text``, ``lang``); NULL texts and languages are left out.

    At most ``most_rows`` documents are used, chosen by a hash of doc_id. Their words are counted by the executors;
    Spark's driver gets the ``most_words`` most frequent words and ``most_grams`` letter groups of each length, found
    twice at least. Without any usable document the model knows no language.
    """
    from tally.session import materialize

    chosen = (docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("doc_id", "lang")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "lang").limit(most_rows))
    texts = docs.select("doc_id", "lang", "text").join(F.broadcast(chosen.distinct()), ["doc_id", "lang"])

    def make():
        def work(langs: list, texts: list) -> Iterator[tuple]:
            found: dict[str, Counter[str]] = {}
            for lang, text in zip(langs, texts):
                found.setdefault(lang, Counter()).update(words_in(text))
            return ((lang, word, n) for lang, words in found.items() for word, n in words.items())
        return work

    counts = materialize(map_rows(texts.select("lang", "text"), "lang string, word string, n long", make)
                         .groupBy("lang", "word").agg(F.sum("n").alias("n")), "language-words")
    languages = [r.lang for r in counts.select("lang").distinct().orderBy("lang").collect()]

    def cut(length: int) -> DataFrame:
        framed = F.concat(F.lit("<"), "word", F.lit(">")) if length > 1 else F.col("word")
        starts = F.when(F.length(framed) >= length, F.sequence(F.lit(1), F.length(framed) - length + 1))
        return (counts.select("lang", "n", F.explode(F.transform(starts, lambda i: F.substring(framed, i, F.lit(length)))).alias("gram"))
                .groupBy("lang", "gram").agg(F.sum("n").alias("n")))

    return LanguageModel(tuple(languages), _frequencies(counts, "word", languages, most_words),
                         tuple(_frequencies(cut(length), "gram", languages, most_grams) for length in range(1, LONGEST + 1)))


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every row of ``docs``, from all words of its text.

    ``score`` is the probability of the predicted language among those learnt. A NULL text and one without letters are
    ``und`` with score 0, as is any text under a model without languages. Repeated rows and rows without doc_id each
    get a result; other columns are ignored.
    """
    def make():
        judge = Judge(model)

        def work(ids: list, texts: list) -> Iterator[tuple]:
            return ((doc_id, *judge(text)) for doc_id, text in zip(ids, texts))
        return work

    return map_rows(docs.select("doc_id", "text"), "doc_id long, lang_pred string, score double", make)
