"""Toxicity of whole texts by compression distance.

Two zstandard dictionaries are built from labelled documents.  Both end in the
same common words of ordinary text; one of them also holds the passages that are
typical of toxic documents, the other has an empty stretch of the same length in
their place.  A window of text that resembles toxic writing then compresses to
fewer bytes with the first, and any other window to the same length with both.

Windows are the distinct words of a text.  Each is compressed between two fixed
strings that both dictionaries know, because zstandard leaves the last bytes of
its input, and inputs that hardly shrink, uncompressed.  How many windows save how
many bytes is weighed by a logistic model, calibrated on the same documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.labels import best_cut, fit_logistic, labelled_sample

#: Lengths of the stretches that are counted to find what is typical.
GRAMS = (5, 8)
FRAME = bytes(range(0x80, 0xA0)) + b"\x01" * 8
COMMON_WORDS = 1000
#: Bytes saved from which a window counts, one feature each.
SAVINGS = (2, 3, 4, 5)
CACHED_WORDS = 1 << 19
#: A text counts as toxic from this score on.
CUT = 0.3
#: A toxic text that passes does as much harm as so many ordinary ones that are lost.
MISSED = 2


def windows(text: str | None) -> set[bytes]:
    return set((text or "").lower().encode().split())


def _grams(word: bytes) -> set[bytes]:
    padded = b" " + word
    return {padded[i : i + size] for size in GRAMS for i in range(len(padded) - size + 1)}


@dataclass(frozen=True)
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...]
    shift: float


class Compressors:
    """Bytes that the toxic dictionary saves on a window, remembered per window."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        parameters = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_BTLAZY2,
            min_match=4,
            search_log=5,
            hash_log=13,
            chain_log=13,
            window_log=15,
            write_content_size=False,
        )
        self.pair = [
            zstandard.ZstdCompressor(
                dict_data=zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
                compression_params=parameters,
            )
            for content in (ordinary, toxic)
        ]
        self.known: dict[bytes, int] = {}

    def saved(self, window: bytes) -> int:
        framed = FRAME + b" " + window + FRAME
        ordinary, toxic = (len(c.compress(framed)) for c in self.pair)
        return ordinary - toxic

    def features(self, text: str | None) -> list[float]:
        """For each of ``SAVINGS``, how many windows save so much: their share, and the logarithm of their number."""
        found, known = windows(text), self.known
        if len(known) > CACHED_WORDS:
            known.clear()
        for window in found.difference(known):
            known[window] = self.saved(window)
        savings = Counter(known[w] for w in found)
        counts = [sum(n for saved, n in savings.items() if saved >= least) for least in SAVINGS]
        return [1.0, *(math.sqrt(n / max(1, len(found))) for n in counts), *(math.log1p(n) for n in counts), math.log1p(len(found))]


def _covered(word: bytes, typical: set[bytes]) -> list[bytes]:
    """The stretches of ``word`` that overlapping typical grams cover."""
    found, start, end = [], 0, 0
    for i in range(len(word)):
        reach = max((i + size for size in GRAMS if word[i : i + size] in typical), default=0)
        if reach and i > end:
            found.append(word[start:end])
            start = end = 0
        if reach:
            start, end = (start if end else i), max(end, reach)
    return [stretch for stretch in [*found, word[start:end]] if stretch]


def typical_passages(toxic: list[set[bytes]], ordinary: list[set[bytes]], ratio: float = 20) -> list[bytes]:
    """Stretches that toxic texts hold ``ratio`` times more often than ordinary ones, and not just a few texts."""
    least = max(4, len(toxic) // 50)
    held = [Counter(g for text in texts for word in text for g in _grams(word)) for texts in (toxic, ordinary)]
    rate = ratio * sum(map(len, toxic)) / max(1, sum(map(len, ordinary)))
    typical = {g for g, n in held[0].items() if n >= least and n > rate * (held[1][g] + 0.3)}
    stretches: Counter[bytes] = Counter()
    for text in toxic:
        for word in text:
            stretches.update(_covered(b" " + word, typical))
    passages: list[bytes] = []
    for stretch, n in stretches.most_common():
        if n >= least and not any(stretch in p for p in passages):
            passages.append(stretch)
    return passages


def learn(texts: list[set[bytes]], toxic: np.ndarray) -> ToxicityModel | None:
    """Build both dictionaries and calibrate the score; ``None`` unless both labels occur."""
    if toxic.all() or not toxic.any():
        return None
    # The dictionaries come from two thirds of the texts and the calibration from all
    # others, since what a dictionary took from its own texts would look like a sure sign.
    own = np.arange(len(texts)) % 3 > 0 if min(toxic.sum(), (~toxic).sum()) >= 60 else np.ones(len(texts), bool)
    bad = [t for t, y, o in zip(texts, toxic, own) if y and o]
    good = [t for t, y, o in zip(texts, toxic, own) if not y and o]
    typical = b"".join(reversed(typical_passages(bad, good)))
    common = Counter(word for text in good for word in text)
    shared = b" " + b" ".join(sorted(common, key=lambda w: (common[w], w))[-COMMON_WORDS:])
    ordinary, against = shared + bytes(len(typical)) + FRAME, shared + typical + FRAME
    compressors = Compressors(ordinary, against)
    if not own.all():
        texts, toxic = [t for t, o in zip(texts, own) if not o], toxic[~own]
    features = np.array([compressors.features(b" ".join(t).decode(errors="replace")) for t in texts])
    weights = fit_logistic(features, toxic)
    cut = best_cut(features @ weights, toxic, MISSED)
    return ToxicityModel(ordinary, against, tuple(weights), math.log(CUT / (1 - CUT)) - cut)


@lru_cache(maxsize=2)
def _compressors(ordinary: bytes, toxic: bytes) -> Compressors:
    return Compressors(ordinary, toxic)


def toxicity(model: ToxicityModel | None, text: str | None) -> float:
    if model is None:
        return 0.0
    value = np.dot(_compressors(model.ordinary, model.toxic).features(text), model.weights) + model.shift
    return float(1 / (1 + np.exp(-np.clip(value, -30, 30))))


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 8_000) -> ToxicityModel | None:
    """Learn from at most ``sample_rows`` labelled documents (``labels``: ``doc_id``, ``toxic``)."""
    sample = labelled_sample(docs, labels, "toxic", sample_rows)
    words = F.array_distinct(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[ \t-\r]+"))
    rows = sample.select("label", words.alias("words")).toArrow()
    texts = [windows(" ".join(w.as_py())) for w in rows.column("words")]
    return learn(texts, np.array(rows.column("label").to_pylist(), bool))


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Score every text of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns one row per row: ``doc_id``, ``score`` from 0 to 1 (higher: likelier toxic) and
    ``predicted`` (1 from a score of 0.3 on).  A null text counts as empty.  Without a
    model, because no documents of both kinds were labelled, every score is 0.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [toxicity(model, text.as_py()) for text in batch.column("text")]
            flags = pa.array([int(s >= CUT) for s in scores], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores, pa.float64()), flags], names=["doc_id", "score", "predicted"]
            )

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id bigint, score double, predicted int")
