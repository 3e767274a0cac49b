"""Labelled documents for the classifiers, and the logistic fit that they share."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column | str, folds: int) -> Column:
    """A stable fold number from the CRC-32 of the id's decimal text; null for a null id."""
    return F.crc32(F.encode(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id, "UTF-8")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """Texts of at most ``rows`` labelled documents, as ``text`` and ``label`` (0 or 1).

    The sample is the ``rows`` smallest hashes of the ids, so reruns draw the same one.
    Its ids are few enough, by that bound, to be sent to every task that scans ``docs``.
    """
    picked = (
        labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
        .select("doc_id", F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "label")
        .limit(rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "label")


def fit_logistic(features: np.ndarray, positive: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Weights that minimise the mean logistic loss plus an L2 penalty, by Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (chance - positive) / len(features) + penalty * weights
        curve = (features.T * (chance * (1 - chance))) @ features / len(features) + penalty * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def best_cut(scores: np.ndarray, positive: np.ndarray, missed: float = 1) -> float:
    """The middle of the gap between scores that errs least when all above it count as positive.

    A missed positive weighs as much as ``missed`` others that are taken for positive.
    """
    order = np.argsort(scores, kind="stable")
    ranked, hits = scores[order], positive[order].astype(int)
    wrong = missed * np.concatenate([[0], np.cumsum(hits)]) + np.concatenate([np.cumsum((1 - hits)[::-1])[::-1], [0]])
    edges = np.concatenate([[ranked[0] - 1], ranked, [ranked[-1] + 1]])
    wrong = np.where(edges[1:] > edges[:-1], wrong, np.inf)  # never between equal scores
    at = np.flatnonzero(wrong == wrong.min())
    at = at[len(at) // 2]
    return float(edges[at] + edges[at + 1]) / 2
