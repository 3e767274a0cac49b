"""Phrases of a corpus whose words belong together, from a weighted graph of overlapping word groups.

Every edge of the graph is a phrase of four words; it leads from the node of its first
three words to that of its last three, and weighs as much as it occurs.  Counts of
shorter phrases are not collected from the texts.  What flows out of a node is what
its words occur, but for the places where a piece of text ends; these ends are
collected as shorter phrases of their own and added.

A phrase that occurs often has only pairs of words that do.  So pairs are counted first,
by hash into a fixed number of slots, and pieces also end between two words whose slot
stays below the least count.  Slots that two pairs share can only keep more than
needed.  No count of a frequent phrase changes, but most of the rare ones never leave
their task.

Where an edge and the next one weigh as much as the node between them, the wording has
no other way to go on.  Such unary paths are compacted into passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.bpe import slices
from ledgerlens.llm.passages import WordHashes, hashed
from ledgerlens.llm.storage import stored

LONGEST = 4
#: Word pairs are counted in 2^27 slots; a bit for each makes 16 MB.
SLOT_BITS = 27
BLOCK_BITS = 17
#: Documents whose phrases are counted at once, and words whose hashes a task keeps; both bound its memory.
GROUP_ROWS = 256
KEPT_WORDS = 1 << 17
END = b"."
#: All signs at which a piece ends become one.
ENDS = bytes.maketrans(b",;:!?\n\v\f\r", END * 9)


def _words(text: str | None) -> list[bytes]:
    """Lower-case words of a text, with ``END`` after each piece."""
    return (text or "").encode().lower().translate(ENDS).replace(END, b" . ").split() + [END]


class Group:
    """The words of some documents in one row, with their hashes and languages."""

    def __init__(self, rows: pa.RecordBatch, known: WordHashes):
        self.languages, number = np.unique(rows.column("lang").fill_null("und").to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
        texts = [_words(text.as_py()) for text in rows.column("text")]
        self.words = [word for words in texts for word in words]
        self.language = np.repeat(number, [len(words) for words in texts])
        self.hashes = np.fromiter(map(known.__getitem__, self.words), np.uint64, len(self.words))
        self.is_word = self.hashes != np.uint64(known[END])
        of_language = np.array([known[name.encode()] for name in self.languages], np.uint64)
        self.hashes = hashed(self.hashes, of_language[self.language])
        self.joined = self.is_word[:-1] & self.is_word[1:]

    def slots(self) -> np.ndarray:
        """The slot of each word and the next one."""
        return (hashed(self.hashes[:-1], self.hashes[1:]) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)

    def phrases(self, joined: np.ndarray) -> pa.RecordBatch:
        """Language, phrase and count of the up to four words from each word on, while they are joined."""
        size, digest = np.ones(len(self.words), np.int64), self.hashes.copy()
        runs = np.ones(len(self.words), bool)
        for further in range(1, LONGEST):
            runs &= np.append(joined[further - 1 :], [False] * further)[: len(runs)]
            at = np.flatnonzero(runs)
            size[at] += 1
            digest[at] = hashed(digest[at], self.hashes[at + further])
        starts = np.flatnonzero(self.is_word)
        _, first, counts = np.unique(digest[starts], return_index=True, return_counts=True)
        starts = starts[first]
        order = np.argsort(size[starts], kind="stable")
        starts, counts, texts = starts[order], counts[order], []
        for length, some in enumerate(np.split(starts, np.searchsorted(size[starts], range(2, LONGEST + 1))), 1):
            texts.extend(map(b" ".join, zip(*(map(self.words.__getitem__, (some + k).tolist()) for k in range(length)))))
        languages = pa.array(self.languages.tolist(), pa.string()).take(pa.array(self.language[starts]))
        return pa.RecordBatch.from_arrays(
            [languages, pa.array(texts, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64())], names=["lang", "phrase", "n"]
        )


def frequent_pairs(docs: DataFrame, least: int) -> np.ndarray:
    """A bit for every slot whose word pairs occur ``least`` times or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes(KEPT_WORDS)
        for batch in batches:
            for rows in slices(batch, GROUP_ROWS):
                group = Group(rows, known)
                slots, counts = np.unique(group.slots()[group.joined], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int32)), pa.array(counts)], names=["slot", "n"])

    def pack(block: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(1 << BLOCK_BITS, bool)
        bits[block["slot"] % (1 << BLOCK_BITS)] = True
        return pd.DataFrame({"block": block["block"].iloc[:1], "bits": [np.packbits(bits).tobytes()]})

    counted = docs.select("lang", "text").mapInArrow(count, "slot int, n bigint").groupBy("slot").agg(F.sum("n").alias("n"))
    blocks = counted.where(F.col("n") >= least).withColumn("block", F.shiftright("slot", BLOCK_BITS))
    packed = blocks.groupBy("block").applyInPandas(pack, "block int, bits binary").toArrow()
    whole = np.zeros((1 << (SLOT_BITS - BLOCK_BITS), 1 << (BLOCK_BITS - 3)), np.uint8)
    for block, bits in zip(packed["block"].to_pylist(), packed["bits"].to_pylist()):
        whole[block] = np.frombuffer(bits, np.uint8)
    return whole.reshape(-1)


def longest_phrases(docs: DataFrame, least: int) -> DataFrame:
    """Edges, and shorter phrases where pieces end: ``lang``, ``phrase``, ``size`` in words and count ``n``."""
    pairs = docs.sparkSession.sparkContext.broadcast(frequent_pairs(docs, least))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes(KEPT_WORDS)
        for batch in batches:
            for rows in slices(batch, GROUP_ROWS):
                group = Group(rows, known)
                slots = group.slots()
                often = (pairs.value[slots >> 3] >> (7 - (slots & 7))) & 1
                yield group.phrases(group.joined & (often == 1))

    found = docs.select("lang", "text").mapInArrow(count, "lang string, phrase string, n bigint")
    summed = found.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return summed.withColumn("size", F.size(F.split("phrase", " ")))


def _first(size: int) -> Column:
    return F.substring_index("phrase", " ", size)


def _last(size: int) -> Column:
    return F.substring_index("phrase", " ", -size)


def phrase_counts(longest: DataFrame) -> list[DataFrame]:
    """Counts of phrases of one to four words (``lang``, ``phrase``, ``n``), each from the flow of the next longer ones."""
    counts = [longest.where(F.col("size") == LONGEST).select("lang", "phrase", "n")]
    for size in range(LONGEST - 1, 0, -1):
        flow = counts[0].select("lang", _first(size).alias("phrase"), "n")
        ends = longest.where(F.col("size") == size).select("lang", "phrase", "n")
        counts.insert(0, stored(flow.unionByName(ends).groupBy("lang", "phrase").agg(F.sum("n").alias("n")), "phrase-counts"))
    return counts


def unary_passages(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """The compacted path of each edge that lies on one: ``lang``, ``phrase`` and ``passage``.

    Every edge first points to the next one of its path, then to the one two, four, eight steps on,
    until all point to the last; so a path of any length takes few rounds.
    """
    between = nodes.select("lang", F.col("phrase").alias("node"), "n")
    into = edges.select("lang", "phrase", _last(LONGEST - 1).alias("node"), "n").join(between, ["lang", "node", "n"])
    out = edges.select("lang", F.col("phrase").alias("target"), _first(LONGEST - 1).alias("node"), "n")
    links = stored(into.join(out, ["lang", "node", "n"]).select("lang", "phrase", "target", F.lit(1).alias("steps")), "phrase-links")
    ahead = links
    while True:
        further = ahead.select("lang", F.col("phrase").alias("target"), F.col("target").alias("next"), F.col("steps").alias("more"))
        moved = ahead.join(further, ["lang", "target"], "left")
        target, steps = F.coalesce("next", "target"), F.col("steps") + F.coalesce("more", F.lit(0))
        ahead = stored(moved.select("lang", "phrase", target.alias("target"), steps.alias("steps"), F.col("next").isNull().alias("done")), "phrase-links")
        if ahead.where(~F.col("done")).isEmpty():
            break
        ahead = ahead.drop("done")
    lasts = ahead.select("lang", F.col("target").alias("phrase"), "target", F.lit(0).alias("steps")).distinct()
    members = ahead.drop("done").unionByName(lasts)
    in_order = F.sort_array(F.collect_list(F.struct((-F.col("steps")).alias("place"), "phrase")))
    paths = members.groupBy("lang", "target").agg(in_order.alias("path"))
    added = F.transform(F.slice("path", 2, F.size("path")), lambda edge: F.substring_index(edge["phrase"], " ", -1))
    text = F.concat_ws(" ", F.array(F.col("path")[0]["phrase"]), added)
    return paths.select("lang", text.alias("passage"), F.explode("path.phrase").alias("phrase"))


def collocations(docs: DataFrame, least: int = 30, inside_percent: int = 80, most: int = 2000) -> DataFrame:
    """The ``most`` best phrases of two to four words of each language.

    ``docs`` needs ``lang`` (null counts as ``und``) and ``text``; other columns are ignored.  Texts are
    lower-cased (A to Z) and cut into pieces at ``.,;:!?`` and line ends; words are separated by spaces and
    tabs.  A phrase that occurs ``a`` times, at least ``least``, is cut after each of its words; with ``l``
    and ``r`` occurrences of the two parts a cut scores 2,000,000 a / (l + r), rounded down, and the
    lowest score counts.  Phrases inside a longer one that occurs at least ``inside_percent`` of their
    times are left out.  Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the
    language), ``score`` and ``passage``, the fixed wording that a phrase of four words is part of (else null).
    Null and empty texts have no words; repeated rows count each time.
    """
    longest = stored(longest_phrases(docs, least), "phrase-edges")
    counts = phrase_counts(longest)
    total = counts[0].groupBy("lang").agg(F.sum("n").alias("n"))
    often = [c.where(F.col("n") >= least).withColumn("size", F.lit(size)) for size, c in enumerate(counts, 1)]
    known = stored(reduce(DataFrame.unionByName, often), "phrase-known")
    candidates = known.where("size > 1").withColumnRenamed("n", "a")

    inner = F.expr(
        """flatten(transform(sequence(2, size - 1), k -> transform(sequence(1, size - k + 1),
             i -> array_join(slice(split(phrase, ' '), i, k), ' '))))"""
    )
    within = candidates.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    alone = (
        candidates.join(within, ["lang", "phrase"], "left")
        .where(F.coalesce(100 * F.col("longer") < inside_percent * F.col("a"), F.lit(True)))
        .select("lang", "phrase", "size", "a")
    )

    cut = F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")
    parts = alone.select("*", cut).withColumns(
        {"left": F.expr("substring_index(phrase, ' ', k)"), "right": F.expr("substring_index(phrase, ' ', k - size)")}
    )
    for side, count in (("left", "l"), ("right", "r")):
        parts = parts.join(known.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    score = F.expr("(CAST(2000000 AS DECIMAL(38, 0)) * a) div (l + r)").alias("score")
    best = parts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = (
        best.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= most)
    )
    return (
        ranked.join(total, "lang")
        .join(unary_passages(known.where("size = 4"), known.where("size = 3")), ["lang", "phrase"], "left")
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score", "passage")
    )
