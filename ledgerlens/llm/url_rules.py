"""Allow and block lists for web addresses, matched by a bit-parallel automaton.

Every rule is a glob over the canonical address, which is the lower-cased host
followed by the path.  All globs together form one Shift-And automaton: each glob
position is a bit, spread over as many 64-bit words as needed, and one step per
character moves the states of all rules at once.  The addresses of a batch
advance together, one column of characters at a time.

In a glob, ``*`` stands for any characters but ``/`` and ``**`` for any characters.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Addresses that advance together, and the characters of state they may take.
BATCH_CELLS = 1 << 22


@dataclass(frozen=True)
class UrlRule:
    """A decision for a host, its subdomains and every path that starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path

    @property
    def globs(self) -> list[str]:
        return [f"{self.host}{self.path}**", f"*.{self.host}{self.path}**"]


class GlobSet:
    """Many globs as one automaton over UTF-8 bytes."""

    def __init__(self, globs: list[str]):
        steps: list[tuple[int, str]] = []  # a byte to read, and the wildcard that may come before it
        self.last: list[int] = []
        starts = []
        for glob in globs:
            starts.append(len(steps))
            wild = ""
            for piece in glob.replace("**", "\0").encode():
                if piece in b"*\0":
                    wild = "**" if piece == 0 or wild == "**" else "*"
                else:
                    steps.append((piece, wild))
                    wild = ""
            steps.append((-1, wild))  # the state reached by the whole glob
            self.last.append(len(steps) - 1)
        words = len(steps) // 64 + 1
        self.begin = np.zeros(words, np.uint64)
        self.advance = np.zeros((256, words), np.uint64)  # states that a byte moves on
        self.stay = np.zeros((256, words), np.uint64)  # states that a byte leaves where they are
        for start in starts:
            self._set(self.begin, start)
        for i, (byte, wild) in enumerate(steps):
            if byte >= 0:
                self._set(self.advance[byte], i)
            if wild:
                for other in range(256):
                    if wild == "**" or other != ord("/"):
                        self._set(self.stay[other], i)

    @staticmethod
    def _set(words: np.ndarray, bit: int) -> None:
        words[bit // 64] |= np.uint64(1 << bit % 64)

    def match(self, texts: list[bytes]) -> np.ndarray:
        """A boolean matrix: which text (row) matches which glob (column) as a whole."""
        order = np.argsort([-len(t) for t in texts], kind="stable")
        lengths = np.array([len(texts[i]) for i in order])
        states = np.tile(self.begin, (len(texts), 1))
        for start in range(0, len(texts), rows := max(1, BATCH_CELLS // max(1, lengths.max(initial=1)))):
            self._run([texts[i] for i in order[start : start + rows]], lengths[start : start + rows], states[start : start + rows])
        found = np.zeros((len(texts), len(self.last)), bool)
        for glob, bit in enumerate(self.last):
            found[order, glob] = states[:, bit // 64] >> np.uint64(bit % 64) & np.uint64(1)
        return found

    def _run(self, texts: list[bytes], lengths: np.ndarray, states: np.ndarray) -> None:
        """Advance ``states`` in place; ``texts`` come longest first."""
        cells = np.zeros((len(texts), lengths[0]), np.uint8)
        for row, text in enumerate(texts):
            cells[row, : len(text)] = np.frombuffer(text, np.uint8)
        for at in range(lengths[0]):
            live = np.searchsorted(-lengths, -at)  # texts longer than ``at``
            now, read = states[:live], cells[:live, at]
            moved = now & self.advance[read]
            carry = moved >> np.uint64(63)
            shifted = moved << np.uint64(1)
            shifted[:, 1:] |= carry[:, :-1]
            states[:live] = shifted | now & self.stay[read]


def judge_urls(pages: DataFrame, rules: list[UrlRule], blocked_globs: list[str]) -> DataFrame:
    """Judge every address of ``pages`` (columns ``page_id`` and ``url``; others are ignored).

    The host is what stands between the first ``://`` and the next ``/``, ``?`` or ``#``,
    with A-Z in lower case; the path runs on to ``?``, ``#`` or the end.  Both are
    empty for a null address or one without ``://``.  The longest rule that fits
    decides; of equally long ones, the one listed first.  Without a rule, an
    address is blocked if it matches one of ``blocked_globs`` and else allowed; for these,
    a host without a path is the same address as with ``/``.

    Returns one row per row of ``pages``: ``page_id``, ``host``, ``path``, ``rule`` (null if none
    fits) and ``verdict``.
    """
    ranked = sorted(rules, key=lambda rule: -len(rule.text))
    globs = [glob for rule in ranked for glob in rule.globs] + blocked_globs
    texts = np.array([*(rule.text for rule in ranked), None], object)
    verdicts = np.array([*(rule.verdict for rule in ranked), ""], object)

    @F.pandas_udf("rule string, verdict string")
    def decide(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        found = GlobSet(globs).match([(h + p).encode() for h, p in zip(hosts, paths)])
        fits = found[:, : 2 * len(ranked)].reshape(len(found), len(ranked), 2).any(axis=2)
        first = np.where(fits.any(axis=1), fits.argmax(axis=1) if ranked else 0, len(ranked))
        blocked = found[:, 2 * len(ranked) :].any(axis=1)
        bare = np.flatnonzero((hosts != "") & (paths == ""))
        blocked[bare] |= GlobSet(blocked_globs).match([f"{host}/".encode() for host in hosts.iloc[bare]]).any(axis=1)
        verdict = np.where(first < len(ranked), verdicts[first], np.where(blocked, "block", "allow"))
        return pd.DataFrame({"rule": texts[first], "verdict": verdict})

    after = F.expr("CASE WHEN instr(url, '://') > 0 THEN substring(url, instr(url, '://') + 3) ELSE '' END")
    host = F.regexp_extract("rest", r"\A([^/?#]*)", 1)
    parts = pages.select("page_id", F.coalesce(after, F.lit("")).alias("rest")).select(
        "page_id",
        F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("host"),
        F.regexp_extract("rest", r"\A[^/?#]*([^?#]*)", 1).alias("path"),
    )
    return parts.withColumn("judged", decide("host", "path")).select("page_id", "host", "path", "judged.rule", "judged.verdict")
