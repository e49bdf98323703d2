"""The corpus pipeline over the smallest tables."""

import os

import corpus_pipeline


def test_stages_keep_columns_and_drop_rows(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    before = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(stage(spark, docs, small_dir), "test")
        assert kept.columns == docs.columns
        assert 0 < kept.count() <= docs.count()
        docs = kept
    assert docs.count() < before
    tokens = corpus_pipeline.run(spark, small_dir)
    assert tokens.columns == ["doc_id", "tokens", "n_tokens", "decoded_sha256"] and tokens.count() == docs.count()
    texts = docs.selectExpr("doc_id", "sha2(cast(text as binary), 256)")
    assert sorted(map(tuple, tokens.select("doc_id", "decoded_sha256").collect())) == sorted(map(tuple, texts.collect()))
