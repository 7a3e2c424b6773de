"""The whole corpus pipeline on a small table."""

import corpus_pipeline
from tally.llm.tables import read_corpus
from tally.session import materialize


def test_every_stage_takes_effect(spark, small):
    docs = read_corpus(spark, small, "documents")
    tables, now = {}, docs
    for name, stage in corpus_pipeline.STAGES:
        now = materialize(stage(spark, now, small), "test-stage")
        tables[name] = now
    ids = {name: {r.doc_id for r in table.select("doc_id").collect()} for name, table in tables.items()}
    assert all(table.columns == docs.columns for name, table in tables.items() if name != "tokens")
    assert docs.count() * 0.6 < len(ids["toxicity"]) < docs.count()
    assert len(ids["near duplicates"]) < len(ids["toxicity"]) and ids["near duplicates"] == ids["secrets"] >= ids["source mix"] == ids["tokens"]
    assert tables["near duplicates"].count() == tables["secrets"].count() and tables["tokens"].count() == tables["source mix"].count()
    assert tables["tokens"].where("ids IS NULL").isEmpty()
