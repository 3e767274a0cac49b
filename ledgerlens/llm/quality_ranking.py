"""Text quality by pairwise ranking.

A Bradley-Terry model gives every document a strength, linear in features of its
text, such that the better document of a pair wins with the logistic of the
difference in strength.  It is learned from pairs of one good and one bad
document.  The threshold is a quantile of the strengths of the labelled
documents: the one that parts the labels best.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlens.llm.labels import best_cut, fit_logistic, labelled_sample

#: A text counts as good from this score on.
CUT = 0.3
PAIRS = 100_000
SYMBOLS = b"#*$%&|<>!?@^_~+=/\\()[]{}\"'.,;:-"
CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"\n", b" \t\r", *(bytes([s]) for s in SYMBOLS)]


def features(text: str | None) -> list[float]:
    """What kinds of characters a text has, and how much it repeats words and lines."""
    raw = (text or "").encode()
    words = raw.split()
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    shares = [math.sqrt(counts[list(kind)].sum() / max(1, len(raw))) for kind in CLASSES]
    total = max(1, len(words))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return [
        *shares,
        math.sqrt(sum(map(eq, words, words[1:])) / total),
        math.sqrt(sum(map(eq, words, words[2:])) / total),
        math.log1p(len(set(words))) / math.log1p(total),
        len(set(lines)) / max(1, len(lines)),
        math.log1p(len(raw) / total),
        math.log1p(len(words)) / 10,
        float(not words),
    ]


@dataclass(frozen=True)
class QualityModel:
    weights: tuple[float, ...]
    threshold: float


def learn(rows: np.ndarray, good: np.ndarray, seed: int = 7) -> QualityModel | None:
    """Fit strengths on random pairs of a good and a bad row; ``None`` unless both labels occur."""
    if good.all() or not good.any():
        return None
    draw = np.random.default_rng(seed)
    winners, losers = (draw.choice(np.flatnonzero(side), PAIRS) for side in (good, ~good))
    scale = rows.std(axis=0) + 1e-6
    # Each difference also counts the other way round, as a pair that is lost.
    differences = (rows[winners] - rows[losers]) / scale
    won = np.arange(PAIRS) % 2 == 0
    weights = fit_logistic(np.where(won[:, None], differences, -differences), won) / scale
    return QualityModel(tuple(weights), best_cut(rows @ weights, good))


def quality(model: QualityModel | None, text: str | None) -> float:
    if model is None:
        return 1.0
    strength = np.dot(features(text), model.weights) - model.threshold
    return float(1 / (1 + np.exp(-np.clip(strength + math.log(CUT / (1 - CUT)), -30, 30))))


def _batches(function, names: list[str], kinds: list[pa.DataType]):
    """A function over texts as one over Arrow batches; it returns a tuple of columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = function([text.as_py() for text in batch.column("text")])
            columns = [pa.array(values, kind) for values, kind in zip(found, kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=names)

    return run


def learn_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> QualityModel | None:
    """Learn from at most ``sample_rows`` labelled documents (``labels``: ``doc_id``, ``quality``)."""
    sample = labelled_sample(docs, labels, "quality", sample_rows).select("label", "text")
    measure = _batches(lambda texts: ([features(t) for t in texts],), ["label", "features"], [pa.list_(pa.float64())])
    rows = sample.mapInArrow(measure, "label int, features array<double>").toArrow().sort_by([("label", "ascending")])
    if not rows.num_rows:
        return None
    found = np.array(rows.column("features").to_pylist())
    order = np.lexsort(found.T)  # the same rows in any order give the same model
    return learn(found[order], np.array(rows.column("label").to_pylist(), bool)[order])


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """Score every text of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns one row per row: ``doc_id``, ``score`` from 0 to 1 (higher: likelier good) and
    ``predicted`` (1 from a score of 0.3 on).  A null text counts as empty.  Without a
    model, because no documents of both kinds were labelled, every score is 1.
    """

    def judge(texts: list[str | None]) -> tuple[list[float], list[int]]:
        scores = [quality(model, text) for text in texts]
        return scores, [int(s >= CUT) for s in scores]

    run = _batches(judge, ["doc_id", "score", "predicted"], [pa.float64(), pa.int32()])
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, score double, predicted int")


def keep_good(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """The rows of ``docs`` whose text counts as good, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([quality(model, text.as_py()) >= CUT for text in batch.column("text")], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
