"""Near-duplicate documents by 64-bit SimHash fingerprints.

A document's fingerprint is the bitwise majority of the XXH64 hashes of its word
shingles.  Two fingerprints at most two bits apart are linked, and documents
joined by a chain of links form one component.

Candidates come from deletion variants.  A fingerprint is cut into two 32-bit
halves, so among two fingerprints at most two bits apart one half differs by at
most one bit.  Each half is indexed 32 times, each time with another bit wiped;
halves at most one bit apart share a variant, so an equality join finds every
link and ``bit_count`` of the difference verifies it.

A bucket of one variant may hold very many different fingerprints (a large
family of near copies).  Such a bucket is not expanded into pairs: its members
are indexed again with *two* bits wiped.  A group of that index differs in
those two bits only, so it has four members at most, all of them linked.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.storage import stored

SEED = 42
#: Shingle hashes whose bits are counted at once; bounds memory for very long texts.
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """Majority bits of the shingle hashes; 0 for a null text or one without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    total = len(words) - shingle_words + 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64, total)
    ones = np.zeros(64, np.int64)
    for start in range(0, total, CHUNK):
        octets = hashes[start : start + CHUNK].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


@F.pandas_udf(LongType())
def fingerprints(texts: pd.Series, shingle_words: pd.Series) -> pd.Series:
    """Fingerprints as signed 64-bit integers."""
    bits = [fingerprint(text, words) for text, words in zip(texts, shingle_words)]
    return pd.Series(np.array(bits, np.uint64).view(np.int64))


def close_fingerprints(prints: DataFrame, crowded: int = 64) -> DataFrame:
    """Links (``a``, ``b``) that join all fingerprints (column ``print``, distinct) at most two bits apart.

    Buckets of up to ``crowded`` fingerprints are compared pair by pair.  Larger
    ones are indexed by two wiped bits, which finds the same links without
    comparing all members with each other.
    """
    half = F.expr("shiftright(print, 32 * (slot div 32)) & 4294967295L")
    bucket = F.expr("(half & ~shiftleft(1L, slot % 32)) | shiftleft(CAST(slot AS BIGINT), 32)")
    slots = prints.select("print", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("slot"))
    index = slots.withColumn("half", half).select("print", bucket.alias("bucket"))
    shared = stored(index.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1"), "simhash-buckets")
    members = stored(index.join(shared, "bucket"), "simhash-members")

    small = members.where(F.col("members") <= crowded)
    pairs = (
        small.select("bucket", F.col("print").alias("a"))
        .join(small.select("bucket", F.col("print").alias("b")), "bucket")
        .where("a < b AND bit_count(a ^ b) <= 2")
        .select("a", "b")
    )
    two_bits = F.expr("flatten(transform(sequence(1, 63), i -> transform(sequence(0, i - 1), j -> struct(i, j))))")
    families = (
        members.where(F.col("members") > crowded)
        .select("print")
        .distinct()
        .select("print", F.inline(two_bits).alias("i", "j"))
        .groupBy("i", "j", F.expr("print & ~shiftleft(1L, i) & ~shiftleft(1L, j)").alias("rest"))
        .agg(F.collect_list("print").alias("group"))  # four members at most
        .where("size(group) > 1")
        .select(F.array_min("group").alias("a"), F.explode("group").alias("b"))
        .where("a <> b")
    )
    return pairs.unionByName(families).distinct()


def _classes(prints: DataFrame) -> DataFrame:
    """The component of every distinct ``print``, and the smallest ``doc_id`` in it as ``component_id``."""
    firsts = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    joined = stored(connected_components(close_fingerprints(firsts.select("print"))), "simhash-components")
    grouped = firsts.join(joined.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "component", F.coalesce("component", "print")
    )
    lowest = stored(grouped.groupBy("component").agg(F.min("first_id").alias("component_id")), "simhash-lowest")
    return stored(grouped.join(lowest, "component").select("print", "component", "component_id"), "simhash-classes")


def near_duplicates(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Fingerprint and component of every document.

    ``docs`` needs ``doc_id`` (BIGINT) and ``text``; other columns are ignored.
    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex
    digits) and ``component_id``, the smallest ``doc_id`` reachable over links of
    at most two differing bits.  A null text, or one without words, has fingerprint
    zero and is linked like any other.  A null ``doc_id`` never names a component:
    it is null only where no document of the component has an id.  Repeated rows
    are kept.  An empty table gives an empty result.
    """
    prints = stored(docs.select("doc_id", fingerprints("text", F.lit(shingle_words)).alias("print")), "simhash-prints")
    return prints.join(_classes(prints), "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Keep one row of each component, with all columns of ``docs``.

    The row with the smallest ``doc_id`` stays; rows without one come last, and a hash of the
    text decides between rows of the same id.  So different texts that share an id are judged
    each by itself, and copies without an id go like any others.  Texts that are null or have
    no words are copies of each other.  An empty table gives an empty result.
    """
    text_id = F.xxhash64("text")
    prints = stored(
        docs.select("doc_id", text_id.alias("text_id"), fingerprints("text", F.lit(shingle_words)).alias("print")), "simhash-prints"
    )
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_id")).alias("first")
    kept = prints.join(_classes(prints), "print").groupBy("component").agg(first).select("first.doc_id", "first.text_id")
    # The columns of a document stay together, so that none can clash with those used here.
    rows = docs.select("doc_id", text_id.alias("text_id"), F.struct("*").alias("document"))
    same = rows["doc_id"].eqNullSafe(kept["doc_id"]) & (rows["text_id"] == kept["text_id"])
    repeats = Window.partitionBy("doc_id", "text_id").orderBy(F.lit(0))
    return rows.join(kept, same, "left_semi").withColumn("repeat", F.row_number().over(repeats)).where("repeat = 1").select("document.*")
