"""Byte-pair encoding of whole texts and decoding of token ids.

Words are encoded by backtracking instead of by replaying merges.  An
Aho-Corasick automaton finds the longest token that starts at a position of a
word, and a table leads from each token to the next shorter one.  The encoder
takes the longest token that is compatible with the one before it, and steps back
when none is.  Two tokens are compatible when merging their joined text would
again end in exactly these two; a table keeps the answer for every pair met so
far.  The result equals that of the merges, in time linear in the word's length.
Decoding copies slices of one table of token texts, addressed by offsets.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from tokenizers import Regex, normalizers, pre_tokenizers

WORD_END = "</w>"
#: One character that no token holds; it stands for ``WORD_END`` at the end of a word.
END = "\n"
#: Distinct stretches between spaces whose ids a worker keeps.
CACHED = 1 << 19
#: Token ids that are decoded at once.
CHUNK = 1 << 16

WORD = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
WORDS = regex.compile(WORD.replace(r"\s", r"\p{White_Space}"))
SPACES = regex.compile(r"\p{White_Space}+")
#: Control characters at which ``str.split`` cuts although they are no spaces.
SEPARATORS = regex.compile(r"[\x1c-\x1f]")

#: The same steps by the tables of the ``tokenizers`` library, for characters that Python's don't have yet.
NORMAL = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
SPLIT = pre_tokenizers.Split(Regex(WORD), "removed", invert=True)


def split_words(stretch: str) -> list[str]:
    """Words, digits and runs of signs of a lower-case text without spaces."""
    if stretch.isascii() or all(unicodedata.category(c) != "Cn" for c in stretch):
        return WORDS.findall(stretch)
    return [word for word, _ in SPLIT.pre_tokenize_str(NORMAL.normalize_str(stretch))]


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves, the others take characters from 256 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordTokenizer:
    """A BPE vocabulary with word ends, as stored in a ``tokenizers`` JSON file."""

    def __init__(self, spec: dict):
        vocabulary: dict[str, int] = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.merged_at: dict[int, int] = {}
        for rank, (left, right) in enumerate(merges):
            pair, whole = (vocabulary[left], vocabulary[right]), vocabulary[left + right]
            self.rank[pair] = rank
            if whole not in self.parts:
                self.parts[whole], self.merged_at[whole] = pair, rank
        self.tokens: dict[str, int] = {}
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for text, token in vocabulary.items():
            body = text.removesuffix(WORD_END) + END if text.endswith(WORD_END) and text != WORD_END else text
            self.tokens[body] = token
            self.automaton.add_word(body)
        self.automaton.make_automaton()
        self.length = {token: len(body) for body, token in self.tokens.items()}
        self.longest_token = max(self.length.values())
        self.shorter = {token: self._longest(body[:-1]) for body, token in self.tokens.items()}
        self.compatible_pairs: dict[tuple[int, int], bool] = {}
        self.known: dict[str, bytes] = {}
        self.characters = {b: c for b, c in byte_characters().items() if chr(b) != c}
        self.specials = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")

        texts = {i: t for t, i in (vocabulary | self.special).items()}
        pieces = [(texts.get(i, "") + " ").encode() for i in range(max(texts) + 1)]
        self.offsets = np.cumsum([0, *map(len, pieces)])
        self.table = np.frombuffer(b"".join(pieces), np.uint8)

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the joined text of both tokens keeps the boundary between them.

        The merges are undone from the latest on.  At each state the two tokens at
        the boundary would have merged, if their merge comes before the one undone last.
        """
        known = self.compatible_pairs.get((left, right))
        if known is None:
            known = self.compatible_pairs[left, right] = self._keeps_boundary(left, right)
        return known

    def _keeps_boundary(self, left: int, right: int) -> bool:
        """At every moment of merging, find what stands at the boundary and whether it would merge."""
        never = len(self.rank)
        undone, on_left = never, False
        while True:
            joint = self.rank.get((left, right), never)
            # At equal rank the leftmost pair merges first: the boundary pair comes
            # before a merge on its right, but after one on its left.
            if joint < undone or (joint == undone < never and not on_left):
                return False
            at_left, at_right = self.merged_at.get(left, -1), self.merged_at.get(right, -1)
            if at_left < 0 and at_right < 0:
                return True
            if at_left > at_right:
                undone, on_left, left = at_left, True, self.parts[left][1]
            else:
                undone, on_left, right = at_right, False, self.parts[right][0]

    def _longest(self, text: str) -> int | None:
        """The longest token that ``text`` starts with."""
        for length in range(self.automaton.longest_prefix(text), 0, -1):
            if (token := self.tokens.get(text[:length])) is not None:
                return token
        return None

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word of the split text."""
        text = word.encode().decode("latin-1").translate(self.characters) + END
        size, at = len(text), 0
        dead = {size - 1}  # positions from which no way leads on; the last character carries the word end
        taken: list[int] = []
        token = self._longest(text)
        while at < size:
            while token is not None:
                if at + self.length[token] not in dead and (not taken or self.compatible(taken[-1], token)):
                    taken.append(token)
                    at += self.length[token]
                    token = self._longest(text[at : at + self.longest_token])
                    break
                token = self.shorter[token]
            else:
                dead.add(at)
                if not taken:
                    return []
                at -= self.length[taken[-1]]
                token = self.shorter[taken.pop()]
        return taken

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a whole text; none for a null or empty one."""
        packed, start, text = [], 0, text or ""
        for special in self.specials.finditer(text):
            self._encode_plain(text[start : special.start()], packed)
            packed.append(np.uint32(self.special[special[0]]).tobytes())
            start = special.end()
        self._encode_plain(text[start:], packed)
        return np.frombuffer(b"".join(packed), "<u4")

    def _encode_plain(self, text: str, packed: list[bytes]) -> None:
        # Sigma has one lower case here, wherever it stands in a word.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        stretches = SPACES.split(text) if SEPARATORS.search(text) else text.split()
        known = self.known
        try:
            packed.extend([known[s] for s in stretches])
        except KeyError:
            if len(known) > CACHED:
                known.clear()
            for stretch in set(stretches).difference(known):
                words = split_words(stretch)
                for word in words:
                    if word not in known:
                        known[word] = np.array(self.encode_word(word), "<u4").tobytes()
                known[stretch] = b"".join([known[w] for w in words])
            packed.extend([known[s] for s in stretches])

    def decode(self, ids: np.ndarray) -> Iterator[bytes]:
        """The tokens' texts joined by spaces, in UTF-8, piece by piece."""
        for start in range(0, len(ids), CHUNK):
            some = ids[start : start + CHUNK].astype(np.int64)
            begin, size = self.offsets[some], self.offsets[some + 1] - self.offsets[some]
            ends = np.cumsum(size)
            copied = self.table[np.arange(ends[-1]) + np.repeat(begin - ends + size, size)]
            yield copied[: -1 if start + CHUNK >= len(ids) else None].tobytes()


@lru_cache(maxsize=2)
def load(path: str) -> WordTokenizer:
    with open(path, encoding="utf-8") as file:
        return WordTokenizer(json.load(file))


def _shipped(docs: DataFrame, path: str) -> str:
    """Send the vocabulary file to every executor; returns its name there."""
    docs.sparkSession.sparkContext.addFile(path)
    return os.path.basename(path)


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``tokens`` (array of INT) to every row of ``docs``, from its ``text``.

    ``vocabulary`` is a ``tokenizers`` JSON file on the driver.  A null or empty text
    has no tokens.  Every other column is kept; a column named ``tokens`` is replaced.
    """
    name = _shipped(docs, vocabulary)
    docs = docs.drop("tokens")
    schema = StructType([*docs.schema.fields, StructField("tokens", ArrayType(IntegerType()))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load(SparkFiles.get(name))
        for batch in batches:
            for rows in slices(batch):
                ids = [tokenizer.encode(t.as_py()).astype(np.int32) for t in rows.column("text")]
                offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                tokens = pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0, np.int32), *ids]))
                yield pa.RecordBatch.from_arrays([*rows.columns, tokens], names=[*rows.schema.names, "tokens"])

    return docs.mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``text`` to every row of ``encoded``, from its ``tokens``.

    The tokens' texts are joined by spaces, special tokens included.  Ids that the vocabulary lacks, and null
    ones, are left out; no tokens give an empty text, and a null list a null one.  Every other column is kept;
    a column named ``text`` is replaced.
    """
    name = _shipped(encoded, vocabulary)
    encoded = encoded.drop("text")
    schema = StructType([*encoded.schema.fields, StructField("text", StringType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load(SparkFiles.get(name))
        for batch in batches:
            for rows in slices(batch):
                texts = []
                for tokens in rows.column("tokens"):
                    ids = tokens.values.drop_null().to_numpy(zero_copy_only=False) if tokens.is_valid else None
                    known = None if ids is None else ids[(ids >= 0) & (ids < len(tokenizer.offsets) - 1)]
                    texts.append(None if known is None else b"".join(tokenizer.decode(known)).decode())
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())], names=[*rows.schema.names, "text"])

    return encoded.mapInArrow(decode, schema)


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode every text and decode it again; returns digests of both.

    Returns one row per row of ``docs``: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the ids as
    little-endian unsigned 32-bit integers) and ``decoded_sha256`` (of the decoded text in UTF-8).
    A null text counts as empty.
    """
    name = _shipped(docs, vocabulary)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load(SparkFiles.get(name))
        for batch in batches:
            counts, encoded, decoded = [], [], []
            for text in batch.column("text"):
                ids = tokenizer.encode(text.as_py())
                counts.append(len(ids))
                encoded.append(hashlib.sha256(ids.tobytes()).hexdigest())
                whole = hashlib.sha256()
                for piece in tokenizer.decode(ids):
                    whole.update(piece)
                decoded.append(whole.hexdigest())
            columns = [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        digest, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    )


def slices(batch: pa.RecordBatch, rows: int = 256) -> Iterator[pa.RecordBatch]:
    """A batch in parts of a few rows, so that results grow no larger than their texts allow."""
    for start in range(0, max(batch.num_rows, 1), rows):
        yield batch.slice(start, rows)
