"""Corpus operators over the tables of a dataset folder, with production parameters.

Every function takes a session and a folder that holds ``documents``, ``labels``,
``pages`` and ``embeddings`` as Parquet tables, works on the whole table and returns
its full result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (
    alignment,
    bpe,
    collocations,
    line_dedup,
    mixing,
    passages,
    quality_ranking,
    quality_rules,
    secrets,
    simhash,
    toxicity,
    url_rules,
    vector_search,
)
from ledgerlens.llm.labels import fold

SHINGLE_WORDS = 3
URL_RULES = [
    url_rules.UrlRule("allow", "org", "/"),
    url_rules.UrlRule("block", "example.org", "/es/"),
    url_rules.UrlRule("block", "example.org", "/en/1"),
    url_rules.UrlRule("allow", "com", "/fr/"),
    url_rules.UrlRule("block", "com", "/de/"),
]
#: Pages that are forms or machinery rather than writing, on any host.
BLOCKED_URLS = ["**/login**", "**/wp-admin/**", "**/cgi-bin/**", "**/cart/**", "*casino*/**", "*.xxx/**"]
QUALITY_FOLDS, QUALITY_HELD_OUT = 5, 0
TOXICITY_FOLDS, TOXICITY_HELD_OUT = 4, 2


def vocabulary_path() -> str:
    """The word-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return _tokenizer_file("word_bpe_49k.json")


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _held_out(folds: int, held_out: int) -> Column:
    return F.coalesce(fold("doc_id", folds) == held_out, F.lit(False))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and component of every document."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"), SHINGLE_WORDS)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without lines that occurred earlier, and how many those were."""
    kept = line_dedup.drop_repeated_lines(_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "text", "n_lines", "n_removed")


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's address."""
    return url_rules.judge_urls(_table(spark, data_dir, "pages"), URL_RULES, BLOCKED_URLS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fold."""
    docs, held_out = _table(spark, data_dir, "documents"), _held_out(TOXICITY_FOLDS, TOXICITY_HELD_OUT)
    model = toxicity.learn_toxicity(docs, _table(spark, data_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    return mixing.mix_sizes(_table(spark, data_dir, "documents"))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    return quality_rules.judge_documents(_table(spark, data_dir, "documents"))


def quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> quality_ranking.QualityModel | None:
    """The quality ranking, learned from the labels outside the held-out fold."""
    held_out = _held_out(QUALITY_FOLDS, QUALITY_HELD_OUT)
    return quality_ranking.learn_quality(docs, _table(spark, data_dir, "labels").where(~held_out))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document."""
    docs = _table(spark, data_dir, "documents")
    scores = quality_ranking.score_quality(docs, quality_model(spark, docs, data_dir))
    return scores.select("doc_id", _held_out(QUALITY_FOLDS, QUALITY_HELD_OUT).alias("held_out"), "score", "predicted")


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, keys and tokens in every document."""
    return secrets.find_secrets(_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products for every fiftieth vector, over coordinates in steps of 1/256."""
    steps = "transform(embedding, x -> IF(isnan(x) OR abs(x) = float('inf'), NULL, double(floor(256 * double(x)))))"
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", F.expr(steps).alias("vector"))
    return vector_search.nearest_by_product(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every document, and digests of their ids and of the text decoded from them."""
    return bpe.token_digests(_table(spark, data_dir, "documents"), vocabulary_path())


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary overlap in every document."""
    docs = _table(spark, data_dir, "documents")
    return alignment.align_documents(docs, _tokenizer_file("byte_bpe_50k.json"), _tokenizer_file("piece_bpe_32k.model"))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document repeat passages of earlier ones, and a digest of the others."""
    kept = passages.drop_repeated_passages(_table(spark, data_dir, "documents"), words=50)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.collocations(_table(spark, data_dir, "documents"), least=30, inside_percent=80, most=2000)
