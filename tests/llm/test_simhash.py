"""Fingerprints and near-duplicate groups against their definitions, pair by pair."""

import random
import re

import xxhash
from corpus_rows import documents, odd_texts, rows_of, sentence

from ledgerlens.llm import simhash


def plain_fingerprint(text, size=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints: list[int]) -> list[set[int]]:
    groups: list[set[int]] = []
    for value in set(prints):
        near = [g for g in groups if any((value ^ other).bit_count() <= 2 for other in g)]
        groups = [g for g in groups if g not in near] + [{value}.union(*near)]
    return groups


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def test_groups_equal_those_of_all_pairs(spark):
    texts = odd_texts()
    for i in range(40):  # copies with one word changed, of texts of several lengths
        words = sentence(100 + i % 8, 40 * (1 + i % 8)).split()
        words[i % len(words)] = "Changed"
        texts.append((100 + i, " ".join(words), "web"))
    prints = [plain_fingerprint(t) for _, t, _ in texts]
    expected = []
    for group in plain_components(prints):
        members = [(i, f) for (i, _, _), f in zip(texts, prints) if f in group]
        lowest = min((i for i, _ in members if i is not None), default=None)
        expected += [(i, f"{f:016x}", lowest) for i, f in members]
    assert len({c for *_, c in expected}) < len({f for _, f, _ in expected})  # some near copies are linked
    assert rows_of(simhash.near_duplicates(documents(spark, texts))) == sorted(expected, key=repr)


def test_links_join_dense_families_however_buckets_are_compared(spark):
    draw = random.Random(5)
    prints = set()
    for _ in range(4):
        centre = draw.getrandbits(64)
        prints |= {centre} | {centre ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) for _ in range(60)}
    table = spark.createDataFrame([(signed(p),) for p in prints], "print bigint")
    expected = sorted(sorted(map(signed, g)) for g in plain_components(list(prints)) if len(g) > 1)
    for crowded in (1, 8, 1000):
        groups: dict[int, list[int]] = {}
        for node, component in simhash.connected_components(simhash.close_fingerprints(table, crowded)).collect():
            groups.setdefault(component, []).append(node)
        assert sorted(map(sorted, groups.values())) == expected


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark, odd_texts())
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id IS NOT NULL").collect()) == [-4, 1, 2, 7, 8, 9, 10, 11]
    assert kept.where("doc_id IS NULL").count() == 0  # both have a copy with an id


def test_rows_are_judged_by_their_text_whatever_their_id(spark):
    texts = [(1, sentence(1, 60)), (1, sentence(2, 60)), (1, sentence(2, 60)), (2, sentence(2, 60)), (None, sentence(3, 60)), (None, sentence(3, 60))]
    rows = spark.createDataFrame([(i, t, "kept", "kept") for i, t in texts], "doc_id bigint, text string, kept_id string, repeat string")
    kept = simhash.drop_near_duplicates(rows)
    assert rows_of(kept) == sorted({(i, t, "kept", "kept") for i, t in texts if i != 2}, key=repr)


def test_empty_table(spark):
    docs = documents(spark, [])
    assert simhash.near_duplicates(docs).count() == simhash.drop_near_duplicates(docs).count() == 0
