"""Quality rules over whole texts, as a short-circuit cascade.

A text is kept if no rule rejects it, so the order of the rules changes only the
time they take.  On a sample, each rule's cost and the share of texts it rejects
are measured; rules that reject most per second run first, and a rejected text
skips all others.  Measures that every text needs anyway cost a rule nothing, and only
texts that get as far as a rule count for it.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACES = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"


class Text:
    """A text and its measures; each is computed when first asked for."""

    def __init__(self, text: str | None):
        self.text = text or ""
        self.raw = self.text.encode()

    @cached_property
    def words(self) -> list[bytes]:
        return self.raw.split()

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - (len(self.raw) - len(self.raw.translate(None, SPACES)))

    @cached_property
    def symbols(self) -> int:
        return len(self.raw) - len(self.raw.translate(None, SYMBOLS))

    @cached_property
    def lines(self) -> list[bytes]:
        """Lines with a word."""
        return [line for line in self.raw.split(b"\n") if line.strip()]

    @cached_property
    def duplicate_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def repeated_words(self) -> int:
        """Words that stand in a three-word window which the text holds at least twice."""
        if len(self.words) < 4:
            return 0
        numbers: dict[bytes, int] = {}
        ids = np.array([numbers.setdefault(w, len(numbers)) for w in self.words], np.int64)
        _, pairs = np.unique(ids[:-1] * len(numbers) + ids[1:], return_inverse=True)
        _, triples, counts = np.unique(pairs[:-1] * len(numbers) + ids[2:], return_inverse=True, return_counts=True)
        repeated, inside = counts[triples] > 1, np.zeros(len(ids), bool)
        for offset in range(3):
            inside[offset : offset + len(repeated)] |= repeated
        return int(inside.sum())


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[Text], bool]


DEFAULT_RULES = (
    Rule("mostly_symbols", lambda t: 4 * t.symbols > len(t.words)),
    Rule("word_length", lambda t: not 2 * len(t.words) <= t.word_chars <= 15 * len(t.words)),
    Rule("duplicate_lines", lambda t: 2 * t.duplicate_lines > len(t.lines)),
    Rule("shouting", lambda t: 2 * sum(map(str.isupper, t.text)) > t.word_chars),
    Rule("few_letters", lambda t: 2 * sum(map(str.isalpha, t.text)) < t.word_chars),
)


def base_failed(text: Text) -> bool:
    return len(text.words) < 50 or 100 * text.repeated_words > 50 * len(text.words)


def _measures(text: Text) -> tuple[int, ...]:
    """The measures that are returned for every text."""
    return len(text.words), text.word_chars, text.symbols, text.duplicate_lines, text.repeated_words


def _sample(docs: DataFrame, rows: int) -> list[str | None]:
    """At most ``rows`` texts, by the smallest hashes of their rows.

    A limit on the hash leaves about four times as many for the sort, however large the table is.
    """
    share = min(1.0, 4 * rows / max(docs.count(), 1))
    lot = F.xxhash64("doc_id", "text")
    few = docs.where(lot <= int((2 * share - 1) * (2**63 - 1))) if share < 1 else docs
    return [row.text for row in few.select("text", lot.alias("lot")).orderBy("lot").limit(rows).select("text").collect()]


def order_rules(texts: list[str | None], rules: tuple[Rule, ...] = DEFAULT_RULES) -> tuple[Rule, ...]:
    """The rules in the order that rejects most per second, each measured on what those before it leave."""
    left = [t for t in map(Text, texts) if not base_failed(t)]
    for text in left:
        _measures(text)

    def rate(rule: Rule) -> float:
        start = time.perf_counter()
        rejected = sum(map(rule.rejects, left))
        return rejected / max(time.perf_counter() - start, 1e-9)

    ordered: list[Rule] = []
    while len(ordered) < len(rules):
        ordered.append(max((rule for rule in rules if rule not in ordered), key=rate))
        left = [t for t in left if not ordered[-1].rejects(t)]
    return tuple(ordered)


def judge_documents(docs: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES, sample_rows: int = 500) -> DataFrame:
    """Measure and judge every text of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    The order of the rules comes from at most ``sample_rows`` texts; all texts are judged.
    Returns one row per row: ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (fewer than 50 words, or over half of them in repeated
    windows) and ``kept`` (not failed, and rejected by no rule).  A null text has no words.
    """
    ordered = [rule.name for rule in order_rules(_sample(docs.select("doc_id", "text"), sample_rows), rules)]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cascade = sorted(rules, key=lambda rule: ordered.index(rule.name))
        for batch in batches:
            rows = []
            for value in batch.column("text"):
                t = Text(value.as_py())
                failed = base_failed(t)
                kept = not failed and not any(rule.rejects(t) for rule in cascade)
                rows.append((*_measures(t), failed, kept))
            columns = list(zip(*rows)) or [()] * 7
            types = [pa.int64()] * 5 + [pa.bool_()] * 2
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns, types)], names=names)

    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    types = ["bigint"] * 6 + ["boolean"] * 2
    return docs.select("doc_id", "text").mapInArrow(judge, ", ".join(map(" ".join, zip(names, types))))
