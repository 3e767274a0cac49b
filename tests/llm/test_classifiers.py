"""Toxicity and quality on documents that the models have not seen."""

import pytest
from corpus_rows import documents, odd_texts

from ledgerlens.llm import quality_ranking, queries, toxicity


@pytest.fixture(scope="module")
def labelled_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.mark.parametrize(
    ("query", "label", "least"), [(queries.toxicity_scores, "toxic", 0.75), (queries.quality_scores, "quality", 0.9)]
)
def test_held_out_documents_are_told_apart(spark, labelled_dir, query, label, least):
    labels = spark.read.parquet(f"{labelled_dir}/labels.parquet")
    scores = query(spark, labelled_dir)
    assert scores.count() == spark.read.parquet(f"{labelled_dir}/documents.parquet").count()
    rows = scores.where("held_out").join(labels, "doc_id").select("predicted", label, "score").collect()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    right = {side: [r.predicted == side for r in rows if r[label] == side] for side in (0, 1)}
    assert all(sum(found) / len(found) > least for found in right.values()), {k: sum(v) / len(v) for k, v in right.items()}


def test_odd_rows_have_scores(spark):
    docs = documents(spark, odd_texts())
    labels = spark.createDataFrame([(1, 1, 0), (9, 0, 1), (None, 1, 1), (10, None, None), (77, 1, 1)], "doc_id bigint, quality int, toxic int")
    for scores in (
        quality_ranking.score_quality(docs, quality_ranking.learn_quality(docs, labels)),
        toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels)),
    ):
        assert sorted(map(repr, (r.doc_id for r in scores.collect()))) == sorted(repr(i) for i, *_ in odd_texts())
        assert scores.where("score BETWEEN 0 AND 1").count() == len(odd_texts())


def test_without_labels_or_rows(spark):
    docs, none = documents(spark, odd_texts()), spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    quality, toxic = quality_ranking.learn_quality(docs, none), toxicity.learn_toxicity(docs, none)
    assert quality is None and toxic is None
    assert quality_ranking.keep_good(docs, quality).count() == docs.count()
    assert {r.score for r in toxicity.score_toxicity(docs, toxic).collect()} == {0.0}
    assert quality_ranking.score_quality(documents(spark, []), quality).count() == 0
