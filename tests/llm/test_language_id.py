"""Language prediction on held-out documents and on odd texts."""

import pytest
from pyspark.sql import functions as F

from tally.llm import language_id
from tally.llm.plans import is_held_out
from tally.llm.tables import read_corpus

SCHEMA = "doc_id long, text string, lang string, lang_pred string"


@pytest.fixture(scope="module")
def model(spark):
    said = {"en": "the cat sat on the mat and the dog saw that there was nothing else with the house",
            "de": "die katze saß auf der matte und der hund sah daß es sonst nichts mehr in dem haus gab",
            "zh": "猫坐在垫子上 狗看到房子里没有别的东西 猫坐在房子里", None: "the der und and"}
    rows = [(i, text, lang, "") for i, (lang, text) in enumerate(said.items())] * 2 + [(9, None, "en", ""), (None, "the house", "en", "")]
    return language_id.fit(spark.createDataFrame(rows, SCHEMA))


def test_words_then_letters(spark, model):
    assert model.languages == ("de", "en", "zh")
    texts = {1: ("the dog AND the cat", "en"), 2: ("und der Hund", "de"), 3: ("nothings, thatched!", "en"), 4: ("niichts matten hunde", "de"),
             5: ("狗坐在垫子", "zh"), 6: (None, "und"), 7: ("", "und"), 8: ("12 + 3 = 15 ...", "und"), 9: ("the house " * 50_000, "en")}
    rows = [(i, text, "xx", "yy") for i, (text, _) in texts.items()] * 2 + [(None, "der hund", None, None)]
    got = language_id.predict(spark.createDataFrame(rows, SCHEMA), model).collect()
    assert len(got) == 19 and all(0 <= r.score <= 1 for r in got)
    assert {r.doc_id: r.lang_pred for r in got} == {i: lang for i, (_, lang) in texts.items()} | {None: "de"}


def test_without_documents_nothing_is_predicted(spark):
    none = language_id.fit(spark.createDataFrame([(1, None, "en", ""), (2, "text", None, "")], SCHEMA))
    (row,) = language_id.predict(spark.createDataFrame([(1, "text", "en", "")], SCHEMA), none).collect()
    assert (row.lang_pred, row.score) == ("und", 0.0)


def test_held_out_accuracy(spark, medium):
    docs = read_corpus(spark, medium, "documents")
    held = is_held_out(F.col("doc_id"))
    got = language_id.predict(docs.where(held), language_id.fit(docs.where(~held))).join(docs, "doc_id").where("lang_pred != 'und'")
    right, score = got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.avg("score")).first()
    assert right >= 0.97 and score >= 0.97
