"""Aligning the tokens of two tokenizers over the same texts, and counting which tokens meet.

A text with a space before it is encoded by a byte-level BPE (A) and by a
SentencePiece BPE (B).  Neither has a token that reaches over the start of a space
or line end after another character, so a text falls into segments that are encoded
on their own.  Each distinct segment of a group of documents is encoded and aligned
once.

Two tokens are linked where their byte ranges overlap.  The first pass finds every
document's linked pairs of ids.  A minimal perfect hash of the distinct pairs gives
each a place in dense count vectors, one per task, which are summed in a tree.  The
second pass aligns the documents again and looks up the counts; the pair stored at
a place proves that the place is right.  The number of pairs is bounded by the two
vocabularies, whatever the size of the corpus.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import perfect_hash
from ledgerlens.llm.bpe import byte_characters
from ledgerlens.llm.storage import stored

#: A segment starts with a space or line end after another character and runs to the next one.
SEGMENT = re.compile(r"[ \n]\s*\S*(?:[^\S \n]\s*\S*)*")
#: A text without these is cut at each space and line end, unless two of them meet.
OTHER_SPACES = re.compile(r"[\0\t\r\v\f\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
#: Characters whose classes all versions of Unicode agree on.
SETTLED = re.compile("[\0-\u024f]*")
#: SentencePiece's sign for a space; a text that holds it can't be told from one with a space.
SPACE = "▁"
#: How a byte-level BPE splits texts before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Characters of the documents that are aligned at once.
GROUP_CHARACTERS = 1 << 24
#: Characters that are encoded at once.
CHUNK = 1 << 20
#: Vectors that are added up in one task of the tree.
FAN_IN = 16


class Vocabulary:
    """Byte lengths and decimal texts of a tokenizer's ids."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.lengths = np.array([len(t) for t in tokens], np.int64)


def _written(vocabulary: Vocabulary, end: str) -> np.ndarray:
    """Each id followed by a comma, and all of them again followed by ``end``."""
    return np.array([f"{i}{sign}" for sign in (",", end) for i in range(len(vocabulary.tokens))], object)


def _in_rank_order(spec: dict) -> bool:
    """Whether merges make their tokens in the order of the ids, so that ids serve as ranks."""
    vocabulary, merges = spec["model"]["vocab"], spec["model"]["merges"]
    made = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in merges]
    return made == sorted(made) and len(made) + 256 == len(vocabulary)


class TokenizerPair:
    """Both tokenizers, and their vocabularies as bytes."""

    def __init__(self, byte_level: str, pieces: str):
        with open(byte_level, encoding="utf-8") as file:
            spec = json.load(file)
        self.first = tokenizers.Tokenizer.from_file(byte_level)
        self.first.encode_special_tokens = True
        self.first.no_truncation()
        self.first.no_padding()
        of_character = {c: b for b, c in byte_characters().items()}
        added = {t["id"] for t in spec["added_tokens"]}
        texts = [self.first.id_to_token(i) or "" for i in range(self.first.get_vocab_size())]
        self.a = Vocabulary([t.encode() if i in added else bytes(of_character[c] for c in t) for i, t in enumerate(texts)])
        self.second = sentencepiece.SentencePieceProcessor(model_file=pieces)
        self.b = Vocabulary([self._piece(i) for i in range(self.second.get_piece_size())])
        self.signs = _written(self.a, "|"), _written(self.b, ";")
        ranks = {token: i for i, token in enumerate(self.a.tokens) if i not in added}
        self.fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}) if _in_rank_order(spec) else None

    def _piece(self, number: int) -> bytes:
        text = self.second.id_to_piece(number)
        return bytes([int(text[3:-1], 16)]) if self.second.is_byte(number) else text.replace(SPACE, " ").encode()

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of A and B for a text that starts with a space; None if B's bytes are not the text's."""
        if self.fast and SETTLED.fullmatch(text):
            a = self.fast.encode_ordinary(text)
        else:
            a = self.first.encode(text, add_special_tokens=False).ids
        b = self.second.encode(text[1:], num_threads=1)
        if b"".join(map(self.b.tokens.__getitem__, b)) != text.encode():  # A works on bytes and keeps them
            return None
        return np.array(a, np.int64), np.array(b, np.int64)


@lru_cache(maxsize=2)
def load(byte_level: str, pieces: str) -> TokenizerPair:
    return TokenizerPair(byte_level, pieces)


@dataclass
class Aligned:
    """Alignments of a list of segments.

    ``counts`` has a row of A tokens, B tokens, groups and links per segment.  The links'
    ``pairs`` (A id times 2^32 plus B id) lie one segment after another.
    """

    valid: np.ndarray
    counts: np.ndarray
    pairs: np.ndarray
    texts: list[bytes]

    @property
    def link_ends(self) -> np.ndarray:
        return np.cumsum(self.counts[:, 3])


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``starts`` and hold ``sizes`` numbers, in order."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def _align(pair: TokenizerPair, ids: tuple[np.ndarray, np.ndarray], ends: np.ndarray, with_texts: bool) -> Aligned:
    """Align the tokens of joined segments that end at the byte offsets ``ends``."""
    a, b = ids
    ends_a, ends_b = np.cumsum(pair.a.lengths[a]), np.cumsum(pair.b.lengths[b])
    shared = np.intersect1d(ends_a, ends_b, assume_unique=True)
    starts_a, starts_b = ends_a - pair.a.lengths[a], ends_b - pair.b.lengths[b]
    first = np.searchsorted(ends_b, starts_a, "right")
    met = np.searchsorted(starts_b, ends_a, "left") - first
    pairs = np.repeat(a << 32, met) | b[spans(first, met)]
    in_segment = [np.searchsorted(ends, e) for e in (ends_a, ends_b, shared)]
    sizes = [np.bincount(s, minlength=len(ends)) for s in in_segment]
    links = np.bincount(in_segment[0], weights=met, minlength=len(ends)).astype(np.int64)
    counts = np.stack([*sizes, links], axis=1)
    texts = _group_texts(pair, ids, [np.searchsorted(shared, e) for e in (ends_a, ends_b)], counts) if with_texts else []
    return Aligned(np.ones(len(ends), bool), counts, pairs, texts)


def _group_texts(pair: TokenizerPair, ids, groups, counts: np.ndarray) -> list[bytes]:
    """The groups of each segment as ``a1,a2|b1;``, written in one go and cut at the segments' ends."""
    written = []
    for signs, vocabulary, numbers, group in zip(pair.signs, (pair.a, pair.b), ids, groups):
        last = np.diff(group, append=-1) != 0
        written.append(signs[numbers + len(vocabulary.tokens) * last])
    order = np.argsort(np.concatenate([groups[0] * 2, groups[1] * 2 + 1]), kind="stable")
    words = np.concatenate(written)[order].tolist()
    sizes = np.cumsum([0, *map(len, words)])
    cuts = sizes[np.concatenate([[0], np.cumsum(counts[:, 0] + counts[:, 1])])]
    whole = "".join(words).encode()
    return [whole[s:e] for s, e in zip(cuts[:-1].tolist(), cuts[1:].tolist())]


def _alone(pair: TokenizerPair, segment: str, with_texts: bool) -> Aligned:
    """Align one segment, encoded after a full stop, which no token joins with what follows."""
    ids = None if SPACE in segment else pair.encode(" ." + segment)
    if ids is None:
        return Aligned(np.zeros(1, bool), np.zeros((1, 4), np.int64), np.zeros(0, np.int64), [b""])
    cut = tuple(i[np.searchsorted(np.cumsum(v.lengths[i]), 2, "right") :] for i, v in zip(ids, (pair.a, pair.b)))
    return _align(pair, cut, np.array([len(segment.encode())]), with_texts)


def align_segments(pair: TokenizerPair, segments: list[str], with_texts: bool = False) -> Aligned:
    """Align distinct segments, joined to long texts for encoding."""
    done: list[Aligned] = []
    order: list[int] = []

    def finish(chunk: list[int]) -> None:
        some = [*map(segments.__getitem__, chunk)]
        ids = pair.encode("".join(some))
        if ids is not None:
            done.append(_align(pair, ids, np.cumsum([*map(len, map(str.encode, some))]), with_texts))
        else:
            done.extend(_alone(pair, s, with_texts) for s in some)
        order.extend(chunk)

    chunks: dict[bool, list[int]] = {True: [], False: []}
    sizes = {True: 0, False: 0}
    for i, segment in enumerate(segments):
        settled = segment.isascii() or SETTLED.fullmatch(segment) is not None
        # At the end of a text spaces are encoded in another way than before a word.
        if segment[-1].isspace() or (not settled and SPACE in segment) or not (segment[0] == " " or chunks[settled]):
            done.append(_alone(pair, segment, with_texts))
            order.append(i)
            continue
        chunks[settled].append(i)
        sizes[settled] += len(segment)
        if sizes[settled] >= CHUNK:
            finish(chunks[settled])
            chunks[settled], sizes[settled] = [], 0
    for chunk in chunks.values():
        if chunk:
            finish(chunk)
    if not done:
        return Aligned(np.zeros(0, bool), np.zeros((0, 4), np.int64), np.zeros(0, np.int64), [])
    place = np.argsort(order)
    counts, texts = np.concatenate([d.counts for d in done]), [t for d in done for t in d.texts]
    links = spans((np.cumsum(counts[:, 3]) - counts[:, 3])[place], counts[place, 3])
    return Aligned(
        np.concatenate([d.valid for d in done])[place],
        counts[place],
        np.concatenate([d.pairs for d in done])[links],
        [texts[i] for i in place.tolist()] if with_texts else [],
    )


def _groups(column: pa.Array) -> Iterator[list[str]]:
    """Texts (null as empty) in groups of a bounded length; a longer text is a group of its own."""
    group: list[str] = []
    size = 0
    for text in column:
        text = text.as_py() or ""
        if group and size + len(text) > GROUP_CHARACTERS:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def _segments(text: str) -> list[str]:
    """The segments of a text that is not empty, with a space before it."""
    text = " " + text
    if text[-1].isspace() or any(s in text for s in ("  ", " \n", "\n ", "\n\n")) or OTHER_SPACES.search(text):
        return SEGMENT.findall(text)
    return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")[1:]


def _segmented(texts: Iterable[str]) -> tuple[list[str], list[np.ndarray]]:
    """The distinct segments of some texts, and each text as a list of their numbers."""
    numbers: defaultdict[str, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    of_text = [np.array([*map(numbers.__getitem__, _segments(text))] if text else [], np.int64) for text in texts]
    return list(numbers), of_text


def _linked_pairs(aligned: Aligned, of_text: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs, and how many of the texts that both tokenizers keep whole link each."""
    pairs, number = np.unique(aligned.pairs, return_inverse=True)
    counts, linked = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), bool)
    ends = aligned.link_ends
    for segments in of_text:
        if aligned.valid[segments].all():
            sizes = aligned.counts[segments, 3]
            own = number[spans(ends[segments] - sizes, sizes)]
            linked[own] = True
            counts += linked
            linked[own] = False
    return pairs[counts > 0], counts[counts > 0]


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    together, where = np.unique(np.concatenate(keys), return_inverse=True)
    return together, np.bincount(where, weights=np.concatenate(counts), minlength=len(together)).astype(np.int64)


def _document_counts(docs: DataFrame, files: tuple[str, str]) -> DataFrame:
    """Per task, in how many documents each pair is linked: ``block``, ``keys`` and ``counts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = load(*map(SparkFiles.get, files))
        keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            for texts in _groups(batch.column("text")):
                segments, of_text = _segmented(texts)
                pairs, linking = _linked_pairs(align_segments(pair, segments), of_text)
                keys, counts = _summed([keys, pairs], [counts, linking])
        block = perfect_hash.block_of(keys)
        for number in np.unique(block):
            own = block == number
            yield pa.RecordBatch.from_pydict(
                {"block": pa.array([number], pa.int32()), "keys": pa.array([keys[own]]), "counts": pa.array([counts[own]])}
            )

    return docs.select("text").mapInArrow(count, "block int, keys array<bigint>, counts array<bigint>")


@dataclass(frozen=True)
class PairCounts:
    """In how many documents each pair of ids is linked, at the pair's place in a perfect hash."""

    places: perfect_hash.PerfectHash | None
    keys: np.ndarray
    counts: np.ndarray
    #: The highest count of any pair of each A id.
    highest: np.ndarray

    def of(self, pairs: np.ndarray) -> np.ndarray:
        """Counts of pairs; 0 for a pair that no document links."""
        if self.places is None or not len(pairs):
            return np.zeros(len(pairs), np.int64)
        place = self.places.places(pairs)
        return np.where(self.keys[place] == pairs, self.counts[place], 0)


def count_pairs(docs: DataFrame, files: tuple[str, str]) -> PairCounts:
    """Count the documents of every linked pair; ``files`` are names of files sent to the executors."""
    spark = docs.sparkSession
    partial = stored(_document_counts(docs, files), "pair-counts")
    distinct = partial.select("block", F.explode("keys").alias("key")).distinct()
    places = perfect_hash.build(distinct)
    if places is None:
        return PairCounts(None, np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    shared = spark.sparkContext.broadcast(places)
    starts = places.starts[places.first_bucket]

    def add_up(tables: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vectors: dict[int, np.ndarray] = {}
        for table in tables:
            for block, keys, counts in zip(table["block"], table["keys"], table["counts"]):
                vector = vectors.setdefault(block, np.zeros((2, starts[block + 1] - starts[block]), np.int64))
                place = shared.value.places(keys) - starts[block]
                vector[0, place], vector[1, place] = keys, vector[1, place] + counts
        for block, vector in vectors.items():
            yield pd.DataFrame({"block": [block], "keys": [vector[0]], "counts": [vector[1]]})

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        keys, counts = np.maximum.reduce(group["keys"].tolist()), np.add.reduce(group["counts"].tolist())
        return pd.DataFrame({"block": group["block"].iloc[:1], "keys": [keys], "counts": [counts], "node": group["node"].iloc[:1]})

    schema = "block int, keys array<bigint>, counts array<bigint>"
    level = stored(partial.mapInPandas(add_up, schema).withColumn("node", F.spark_partition_id()), "pair-vectors")
    nodes = level.agg(F.max("node")).first()[0] + 1
    while nodes > 1:
        parents = level.withColumn("node", F.expr(f"node div {FAN_IN}").cast("int"))
        level = parents.groupBy("block", "node").applyInPandas(merge, f"{schema}, node int")
        nodes = -(-nodes // FAN_IN)
    summed = level.select("block", "keys", "counts").toArrow().sort_by("block")
    keys, counts = (summed[c].combine_chunks().flatten().to_numpy() for c in ("keys", "counts"))
    highest = np.zeros(int(keys.max() >> 32) + 1, np.int64)
    np.maximum.at(highest, keys >> 32, counts)
    return PairCounts(places, keys, counts, highest)


def align_documents(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Align the tokens of every text of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    ``byte_level`` is a ``tokenizers`` JSON file of a byte-level BPE (A), ``pieces`` a
    SentencePiece model (B), both on the driver.  Returns one row per row of ``docs``: ``doc_id``,
    the numbers of tokens ``n_a`` and ``n_b``, of groups between byte offsets where tokens of both
    end (``n_groups``) and of overlapping token pairs (``n_links``); ``n_best``, links that no other
    partner of their A id exceeds in documents; ``count_sum``, the documents of all links added up;
    and ``groups_sha256``, a digest of the groups, written as ``a1,a2|b1;a3|b2``.

    A text that is null or empty, or whose bytes a tokenizer changes, has no tokens: its numbers
    are 0 and its digest is empty.  Repeated rows are documents of their own.
    """
    spark = docs.sparkSession
    for path in (byte_level, pieces):
        spark.sparkContext.addFile(path)
    files = (os.path.basename(byte_level), os.path.basename(pieces))
    known = spark.sparkContext.broadcast(count_pairs(docs, files))
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = load(*map(SparkFiles.get, files))
        for batch in batches:
            numbers, digests = [], []
            for texts in _groups(batch.column("text")):
                segments, of_text = _segmented(texts)
                aligned = align_segments(pair, segments, with_texts=True)
                count = known.value.of(aligned.pairs)
                best = count == known.value.highest[np.minimum(aligned.pairs >> 32, len(known.value.highest) - 1)] if len(count) else count
                through = np.concatenate([np.zeros((1, 2), np.int64), np.cumsum(np.stack([best, count], axis=1), axis=0, dtype=np.int64)])
                ends = aligned.link_ends
                looked_up = np.concatenate([aligned.counts, through[ends] - through[ends - aligned.counts[:, 3]]], axis=1)
                for own in of_text:
                    whole = len(own) > 0 and aligned.valid[own].all()
                    numbers.append(looked_up[own].sum(axis=0) if whole else np.zeros(6, np.int64))
                    digests.append(hashlib.sha256(b"".join([aligned.texts[s] for s in own.tolist()])[:-1]).hexdigest() if whole else "")
            columns = np.array(numbers, np.int64).reshape(-1, 6).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c) for c in columns), pa.array(digests, pa.string())], names=names
            )

    schema = ", ".join(f"{n} {'string' if n == 'groups_sha256' else 'bigint'}" for n in names)
    return docs.select("doc_id", "text").mapInArrow(align, schema)
