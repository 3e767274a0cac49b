"""Removed passages against a plain loop over all windows; the texts are made up."""

import random

import pytest
from corpus_rows import documents, odd_texts, rows_of, sentence

from ledgerlens.llm import passages


def plain_removal(texts, size):
    split = [((t or "").encode().split(), i) for i, t, _ in texts]
    first: dict[tuple, int] = {}
    for words, doc_id in split:
        if doc_id is not None:
            for at in range(len(words) - size + 1):
                window = tuple(words[at : at + size])
                first[window] = min(first.get(window, doc_id), doc_id)
    rows = []
    for (words, doc_id), (_, text, _) in zip(split, texts):
        gone = set()
        for at in range(len(words) - size + 1):
            if doc_id is not None and first[tuple(words[at : at + size])] < doc_id:
                gone.update(range(at, at + size))
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        rows.append((doc_id, None if text is None else kept, len(words), len(gone)))
    return sorted(rows, key=repr)


def shared_passages():
    """Documents around common passages, some one word too short, and near copies of one text."""
    draw = random.Random(8)
    common = [sentence(900 + i, 60 + 7 * i) for i in range(4)] + ["round " * 130]
    texts = [(5, sentence(41, 80), "same id"), (5, common[0], "same id")]
    for i in range(60):
        words = draw.choice(common).split()
        start = draw.randrange(12)
        middle = words[start : start + draw.choice([49, 50, 51, 200])]
        texts.append((200 - i, f"{sentence(i, draw.randrange(40))}\n {' '.join(middle)}\t{sentence(i + 99, draw.randrange(9))}", "web"))
    for i in range(20):
        words = sentence(77, 160).split()
        words[draw.randrange(160)] = "changed"
        texts.append((300 + i, " ".join(words), "web"))
    return texts


@pytest.mark.parametrize("size", [50, 7, 101])
def test_equals_a_plain_loop(spark, size):
    texts = odd_texts() + shared_passages()
    expected = plain_removal(texts, size)
    assert sum(row[3] > 0 for row in expected) > 10
    found = passages.drop_repeated_passages(documents(spark, texts), size)
    assert found.columns == ["doc_id", "text", "n_words", "n_removed"]
    assert rows_of(found) == expected


def test_a_table_without_rows_or_repeats(spark):
    assert passages.drop_repeated_passages(documents(spark, [])).count() == 0
    texts = [(i, sentence(i, 70), None) for i in range(5)]
    assert rows_of(passages.drop_repeated_passages(documents(spark, texts))) == plain_removal(texts, 50)


def test_lengths_double_up_to_the_window():
    assert passages._lengths(50) == [25, 50]
    assert passages._lengths(200) == [25, 50, 100, 200]
    assert passages._lengths(7) == [4, 7]
