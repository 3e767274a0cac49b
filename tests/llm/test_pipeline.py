"""All stages of the corpus pipeline, one after the other."""

import corpus_pipeline
from corpus_rows import documents, odd_texts


def test_stages_keep_columns_and_only_known_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, small_dir)
        assert result.dtypes == docs.dtypes
        assert 0 < result.count()
        assert result.select("doc_id").subtract(docs.select("doc_id")).count() == 0
    tokens = corpus_pipeline.run(spark, small_dir)
    assert tokens.where("n_tokens <> size(tokens)").count() == 0 < tokens.count()


def test_stages_take_odd_and_empty_tables(spark, small_dir):
    for texts in (odd_texts(), []):
        docs = documents(spark, texts).select("doc_id", "text", "lang", "source", "n_chars")
        for _, stage in corpus_pipeline.STAGES:
            assert stage(spark, docs, small_dir).count() >= 0
