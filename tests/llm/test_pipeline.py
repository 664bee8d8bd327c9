"""The corpus pipeline on the smallest tables, and on odd and empty documents."""

from __future__ import annotations

import corpus_pipeline
from samples import ODD_TEXTS, documents


def test_stages_keep_the_documents_columns(spark, tables_small):
    docs = spark.read.parquet(f"{tables_small}/documents.parquet")
    ids = {r.doc_id for r in docs.collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, tables_small).checkpoint()
        assert left.dtypes == docs.dtypes
        kept = {r.doc_id for r in left.collect()}
        assert kept <= ids and len(kept) > 0.6 * len(ids) and left.count() == len(kept)
        docs, ids = left, kept
    packed = corpus_pipeline.run(spark, tables_small)
    assert {r.doc_id for r in packed.collect()} == ids


def test_odd_and_missing_documents(spark):
    for texts in (ODD_TEXTS, [], [None]):
        docs = documents(spark, texts)
        for _, stage in corpus_pipeline.STAGES:
            assert stage(spark, docs, "").count() >= 0
