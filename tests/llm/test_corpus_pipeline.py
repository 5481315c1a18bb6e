"""The stages of the corpus pipeline in a row."""

import os

import corpus_pipeline


def test_each_stage_takes_effect(spark, tokenizers, sf_dir):
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet")).cache()
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, left, sf_dir).cache()
        assert kept.columns == docs.columns
        assert 0 < kept.count() <= left.count()
        assert kept.join(left, "doc_id", "left_anti").count() == 0
        left = kept
    assert left.count() < docs.count()
    pieces = corpus_pipeline.run(spark, sf_dir)
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} == {
        r.doc_id for r in left.select("doc_id").collect()}


def test_no_documents(spark, tokenizers, sf_dir):
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet")).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf_dir)
    assert docs.count() == 0
