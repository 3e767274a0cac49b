"""Minimal perfect hashing of a large set of 64-bit keys, built in parallel.

The top bits of a mixed key name its block, further bits its bucket of about four
keys within the block.  Each bucket gets the first seed that sends its keys to
different places, so every key has a place of its own and none stays free.  Blocks
are built independently of each other, one task each.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

BLOCK_BITS = 6
BLOCKS = 1 << BLOCK_BITS
BUCKET_KEYS = 4
#: Places that are computed at once while seeds are tried.
TRIED_KEYS = 1 << 16


def mixed(keys: np.ndarray, seeds=0) -> np.ndarray:
    """Well-spread 64-bit numbers from keys and seeds (the finisher of SplitMix64)."""
    x = keys.astype(np.uint64) + (np.asarray(seeds, np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def block_of(keys: np.ndarray) -> np.ndarray:
    return (mixed(keys) >> np.uint64(64 - BLOCK_BITS)).astype(np.int32)


def _bucket_of(keys: np.ndarray, buckets) -> np.ndarray:
    return ((mixed(keys) & np.uint64(0xFFFFFFFF)) % np.asarray(buckets, np.uint64)).astype(np.int64)


def bucket_seeds(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Seed and number of keys of each bucket of one block's distinct keys."""
    buckets = max(1, len(keys) // BUCKET_KEYS)
    bucket = _bucket_of(keys, buckets)
    order = np.argsort(bucket, kind="stable")
    keys, bucket = keys[order], bucket[order]
    sizes = np.bincount(bucket, minlength=buckets)
    seeds = np.zeros(buckets, np.int64)
    tried = 0
    while len(keys):
        # The fewer keys are left, the more seeds are tried at once.
        trial = tried + 1 + np.arange(max(1, TRIED_KEYS // len(keys)))
        tried = trial[-1]
        size = sizes[bucket]
        place = mixed(keys, trial[:, None]) % size.astype(np.uint64)
        first = np.flatnonzero(np.diff(bucket, prepend=-1))
        # A bit per place; buckets of more than 64 keys are out of reach for about four on average.
        taken = np.bitwise_count(np.bitwise_or.reduceat(np.uint64(1) << place, first, axis=1))
        fits = taken == size[first]
        done = fits.any(axis=0)
        seeds[bucket[first[done]]] = trial[fits.argmax(axis=0)[done]]
        left = ~np.repeat(done, np.diff(first, append=len(bucket)))
        keys, bucket = keys[left], bucket[left]
    return seeds, sizes


@dataclass(frozen=True)
class PerfectHash:
    """Seeds and starts of all buckets, and the first bucket of each block."""

    seeds: np.ndarray
    starts: np.ndarray
    first_bucket: np.ndarray

    @property
    def size(self) -> int:
        return int(self.starts[-1])

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key; any place for a key that is not in the set."""
        block = block_of(keys)
        first = self.first_bucket[block]
        bucket = first + _bucket_of(keys, np.maximum(self.first_bucket[block + 1] - first, 1))
        bucket = np.minimum(bucket, len(self.seeds) - 1)
        size = np.maximum(self.starts[bucket + 1] - self.starts[bucket], 1)
        return np.minimum(self.starts[bucket] + (mixed(keys, self.seeds[bucket]) % size.astype(np.uint64)).astype(np.int64), self.size - 1)


def build(keys: DataFrame) -> PerfectHash | None:
    """A perfect hash of the distinct ``key`` values, given with their ``block``; None for an empty table."""

    def solve(block: pd.DataFrame) -> pd.DataFrame:
        seeds, sizes = bucket_seeds(block["key"].to_numpy())
        return pd.DataFrame({"block": block["block"].iloc[:1], "seeds": [seeds], "sizes": [sizes]})

    solved = keys.groupBy("block").applyInPandas(solve, "block int, seeds array<int>, sizes array<int>").toArrow()
    if not solved.num_rows:
        return None
    solved = solved.sort_by("block")
    buckets = np.zeros(BLOCKS, np.int64)
    buckets[solved["block"].to_numpy()] = [len(s) for s in solved["seeds"]]
    flat = {c: solved[c].combine_chunks().flatten().to_numpy() for c in ("seeds", "sizes")}
    starts = np.concatenate([[0], np.cumsum(flat["sizes"], dtype=np.int64)])
    return PerfectHash(flat["seeds"], starts, np.concatenate([[0], np.cumsum(buckets)]))
