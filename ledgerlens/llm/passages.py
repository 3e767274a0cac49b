"""Removing passages that an earlier document holds too, word for word.

A window is a number of consecutive words of one document (50 by default).  Windows
that repeat are found by doubling: windows half as long are compared first, and only
those that repeat at one length are extended to twice that length, until the full
length is reached or none survives.  At a length below the full one, a window is
represented by the smallest hash of the shorter windows inside it.  Equal windows
have the same representative, and neighbours mostly share theirs, so few rows are
shuffled.

Exact copies of a text count as one text in all of this; all but the earliest copy
consist of repeated windows only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored

#: The first length to be compared is this one or up to twice as long, or half the window's.
SHORTEST = 25
#: Distinct words whose hashes a task keeps.
KEPT_WORDS = 1 << 20
#: Odd numbers with well-spread bits.
SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
#: Makes a second, independent hash of the same words.
SECOND = np.uint64(0x165667B19E3779F9)


class WordHashes(dict):
    """64-bit hashes of words, each computed once while no more than ``most`` are kept."""

    def __init__(self, most: int = KEPT_WORDS):
        self.most = most

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.most:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value

    def of(self, text: str | None) -> np.ndarray:
        words = (text or "").encode().split()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def over_windows(values: np.ndarray, size: int, join: Callable) -> np.ndarray:
    """``join`` of all values of each window, from two windows of half the size that may overlap."""
    if size == 1:
        return values
    half = -(-size // 2)
    part = over_windows(values, half, join)
    count = max(0, len(values) - size + 1)
    return join(part[:count], part[size - half : size - half + count])


def hashed(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = first * SPREAD[0] + (second ^ (second >> np.uint64(29))) * SPREAD[1]
    return (mixed ^ (mixed >> np.uint64(32))) * SPREAD[0]


def representatives(hashes: np.ndarray, length: int, words: int) -> np.ndarray:
    """For each window of ``words`` words, the smallest hash of the windows of ``length`` words inside it."""
    return over_windows(over_windows(hashes, length, hashed), words - length + 1, np.minimum)


def _lengths(words: int) -> list[int]:
    lengths = [-(-words // 2), words]
    while lengths[0] >= 2 * SHORTEST:
        lengths.insert(0, -(-lengths[0] // 2))
    return lengths


def _surviving(texts: DataFrame, words: int, before: int, length: int) -> DataFrame:
    """Windows whose representative of length ``before`` is in ``survivors`` (all if ``before`` is 0).

    Below the full length, each distinct representative of ``length`` words is a row;
    at the full length, each window is one, with a second hash and its first word's number.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            found = []
            for row, text in enumerate(batch.column("text")):
                hashes = known.of(text.as_py())
                if len(hashes) < words:
                    continue
                keys = representatives(hashes, length, words)
                starts = np.arange(len(keys), dtype=np.int32)
                if before:
                    survivors = batch.column("survivors")[row].values.to_numpy().view(np.uint64)
                    starts = starts[np.isin(representatives(hashes, before, words), survivors)]
                if length < words:
                    distinct = np.unique(keys[starts])
                    found.append((row, distinct, distinct, np.zeros(len(distinct), np.int32)))
                else:
                    found.append((row, keys[starts], over_windows(hashes ^ SECOND, words, hashed)[starts], starts))
            if found:
                rows = np.repeat([f[0] for f in found], [len(f[1]) for f in found])
                key, check, start = (np.concatenate([f[i] for f in found]) for i in (1, 2, 3))
                columns = [batch.column("doc_id").take(pa.array(rows)), batch.column("text_id").take(pa.array(rows))]
                columns += [pa.array(key.view(np.int64)), pa.array(check.view(np.int64)), pa.array(start)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_id", "key", "check", "start"])

    return texts.mapInArrow(find, "doc_id bigint, text_id bigint, key bigint, check bigint, start int")


def repeated_windows(docs: DataFrame, words: int) -> DataFrame:
    """Windows that another text with a smaller ``doc_id`` holds: ``doc_id``, ``text_id`` and ``starts``.

    ``docs`` has ``doc_id``, ``text`` and ``text_id``, a hash of the text.  Of equal texts only the
    first is looked at.
    """
    texts, before = docs, 0
    for length in _lengths(words):
        windows = _surviving(texts, words, before, length)
        if length == words:
            break
        windows = stored(windows.select("doc_id", "text_id", "key"), "passage-keys")
        shared = windows.groupBy("key").agg(F.min("text_id").alias("low"), F.max("text_id").alias("high")).where("low < high")
        survivors = (
            windows.join(stored(shared.select("key"), "passage-shared"), "key")
            .groupBy("text_id")
            .agg(F.min("doc_id").alias("doc_id"), F.collect_set("key").alias("survivors"))
        )
        texts, before = docs.join(survivors, ["doc_id", "text_id"]), length
    windows = stored(windows, "passage-windows")
    firsts = windows.groupBy("key", "check").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    firsts = stored(firsts.where("first_id < last_id").drop("last_id"), "passage-firsts")
    later = windows.join(firsts, ["key", "check"]).where("doc_id > first_id")
    return later.groupBy("doc_id", "text_id").agg(F.collect_set("start").alias("starts"))


def _later_copies(docs: DataFrame) -> DataFrame:
    """Documents whose whole text an earlier one holds: ``doc_id`` and ``text_id``."""
    texts = stored(docs.where("doc_id IS NOT NULL").select("doc_id", "text_id", F.octet_length("text").alias("size")), "passage-texts")
    firsts = texts.groupBy("text_id", "size").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    firsts = stored(firsts.where("first_id < last_id").drop("last_id"), "passage-copies")
    return texts.join(firsts, ["text_id", "size"]).where("doc_id > first_id").select("doc_id", "text_id").distinct()


def _without(words: int):
    @F.pandas_udf("text string, n_words bigint, n_removed bigint")
    def cut(texts: pd.Series, starts: pd.Series, copies: pd.Series) -> pd.DataFrame:
        rows = []
        for text, covered_from, copy in zip(texts, starts, copies):
            found = (text or "").encode().split()
            kept = found
            if copy and len(found) >= words:
                kept = []
            elif covered_from is not None:
                edges = np.zeros(len(found) + 1, np.int64)
                edges[covered_from] += 1
                edges[np.asarray(covered_from) + words] -= 1
                kept = [found[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]
            rows.append((None if text is None else b" ".join(kept).decode(), len(found), len(found) - len(kept)))
        return pd.DataFrame(rows, columns=["text", "n_words", "n_removed"])

    return cut


def drop_repeated_passages(docs: DataFrame, words: int = 50) -> DataFrame:
    """Texts without the words of windows that also start in a document with a smaller ``doc_id``.

    ``docs`` needs ``doc_id`` (BIGINT) and ``text``; other columns are ignored.  Windows are judged on
    the texts as given.  Words are separated by ASCII white space and compared exactly.  Returns one row
    per row: ``doc_id``, ``text`` (the kept words, joined by one space; null stays null), ``n_words`` and
    ``n_removed``.  A document without an id is neither earlier nor later than others and keeps all
    words, as do rows that share an id.  Texts below the window length are never cut.
    """
    if words < 2:
        raise ValueError("a window has at least two words")
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_id"))
    cuts = (
        repeated_windows(docs.where("doc_id IS NOT NULL"), words)
        .select("doc_id", "text_id", "starts", F.lit(False).alias("copy"))
        .unionByName(_later_copies(docs).withColumn("copy", F.lit(True)), allowMissingColumns=True)
    )
    judged = docs.join(cuts, ["doc_id", "text_id"], "left")
    cut = _without(words)("text", "starts", F.coalesce("copy", F.lit(False)))
    return judged.select("doc_id", cut.alias("cut")).select("doc_id", "cut.*")
