"""The corpus pipeline: stages keep the documents' columns, and clean documents reach the packed sequences."""

from __future__ import annotations

import corpus_pipeline
from arrears.llm import jobs
from arrears.llm.text import stage


def test_stages_keep_columns_and_clean_documents(spark, sf001):
    docs = jobs.table(spark, sf001, "documents")
    kept = docs
    for name, step in corpus_pipeline.STAGES[:-1]:
        kept = stage(step(spark, kept, sf001), name)
        assert kept.columns == docs.columns, name
    packed = corpus_pipeline.STAGES[-1][1](spark, kept, sf001)
    ids = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert ids == {r.doc_id for r in kept.select("doc_id").collect()}
    assert 0.5 * docs.count() < len(ids) < docs.count()


def test_stages_accept_an_empty_table(spark, sf001):
    docs = jobs.table(spark, sf001, "documents").limit(0)
    for _, step in corpus_pipeline.STAGES:
        assert step(spark, docs, sf001).count() == 0
