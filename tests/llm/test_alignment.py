"""Aligned tokens against a plain loop over all documents; the texts are made up."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from corpus_rows import documents, odd_texts, rows_of, sentence

from ledgerlens.llm import alignment, perfect_hash

COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
PARTS = ["a", "the", " ", "  ", "\n", "\t", "\xa0", "　", "\x1c", "!", "▁", "<0x41>", "12", "é", "日本", "\r\n", "<|endoftext|>", "'s", "😀", "\x00"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def with_ranges(ids, vocabulary):
    found, at = [], 0
    for i in ids.tolist():
        found.append((i, at, at + len(vocabulary.tokens[i])))
        at = found[-1][2]
    return found


def plain_alignment(texts, files):
    """Every text encoded as a whole, every token compared with every other one near it."""
    pair = alignment.TokenizerPair(*files)
    aligned = []
    for _, text, _ in texts:
        ids = pair.encode(" " + text) if text else None
        if ids is None:
            aligned.append(None)
            continue
        a, b = with_ranges(ids[0], pair.a), with_ranges(ids[1], pair.b)
        links = [(i, j) for i, start, end in a for j, begin, stop in b if begin < end and start < stop]
        groups, begin = [], 0
        for end in sorted({t[2] for t in a} & {t[2] for t in b}):
            groups.append("|".join(",".join(str(i) for i, _, stop in side if begin < stop <= end) for side in (a, b)))
            begin = end
        aligned.append((len(a), len(b), groups, links))
    count = Counter(link for found in aligned if found for link in set(found[3]))
    highest = Counter()
    for (a, _), documents_ in count.items():
        highest[a] = max(highest[a], documents_)
    rows = []
    for (doc_id, _, _), found in zip(texts, aligned):
        if not found:
            rows.append((doc_id, 0, 0, 0, 0, 0, 0, ""))
            continue
        n_a, n_b, groups, links = found
        best = sum(count[link] == highest[link[0]] for link in links)
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest()
        rows.append((doc_id, n_a, n_b, len(groups), len(links), best, sum(count[link] for link in links), digest))
    return rows


def test_equals_a_plain_loop(spark, files, monkeypatch):
    draw = random.Random(4)
    texts = [(i, t and t[:3000], s) for i, t, s in odd_texts()]
    texts += [(100 + i, "".join(draw.choices(PARTS, k=draw.randrange(1, 25))), None) for i in range(300)]
    texts += [(500 + i, sentence(i % 20, 30), None) for i in range(40)]
    found = alignment.align_documents(documents(spark, texts).repartition(20), *files)
    assert found.columns == COLUMNS
    assert rows_of(found) == sorted(plain_alignment(texts, files), key=repr)


def test_a_table_without_texts(spark, files):
    assert alignment.align_documents(documents(spark, []), *files).count() == 0
    found = alignment.align_documents(documents(spark, [(1, None, None), (None, "", None)]), *files)
    assert rows_of(found) == sorted([(1, *[0] * 6, ""), (None, *[0] * 6, "")], key=repr)


def test_every_key_has_a_place_of_its_own(spark):
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 62, 20_000))
    table = spark.createDataFrame([(int(b), int(k)) for b, k in zip(perfect_hash.block_of(keys), keys)], "block int, key bigint")
    places = perfect_hash.build(table)
    assert sorted(places.places(keys)) == list(range(len(keys)))
    others = places.places(keys + 1)
    assert others.min() >= 0 and others.max() < len(keys)
