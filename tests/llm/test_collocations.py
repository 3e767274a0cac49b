"""Phrases against a plain count of all of them; the texts are made up."""

import random
import re
from collections import Counter

import pytest
from corpus_rows import documents, odd_texts

from ledgerlens.llm import collocations

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score", "passage"]


def plain_phrases(texts, least, inside_percent, most):
    count, total = Counter(), Counter()
    for _, text, lang in texts:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = tuple(re.findall(r"[^\x20\x09]+", piece))
            total[lang or "und"] += len(words)
            for size in range(1, 5):
                for at in range(len(words) - size + 1):
                    count[lang or "und", words[at : at + size]] += 1
    often = {key: n for key, n in count.items() if n >= least and len(key[1]) > 1}
    dropped = set()
    for (lang, words), n in often.items():
        for size in range(2, len(words)):
            for at in range(len(words) - size + 1):
                inner = lang, words[at : at + size]
                if 100 * n >= inside_percent * count[inner]:
                    dropped.add(inner)
    found = []
    for (lang, words), a in often.items():
        if (lang, words) in dropped:
            continue
        cuts = [(count[lang, words[:k]], count[lang, words[k:]]) for k in range(1, len(words))]
        score, _, left, right = min((2_000_000 * a // (left + right), k, left, right) for k, (left, right) in enumerate(cuts))
        found.append((lang, -score, -a, " ".join(words).encode(), left, right))
    rows, ranks = [], Counter()
    for lang, score, a, phrase, left, right in sorted(found):
        ranks[lang] += 1
        if ranks[lang] <= most:
            rows.append((lang, ranks[lang], phrase.decode(), -a, left, right, total[lang], -score))
    return rows


def corpus():
    draw = random.Random(6)
    fixed = ["all rights of the small print are reserved by nobody", "once upon a time", "New York City Hall", "ß œ 😀 ﬀ"]
    texts = odd_texts()
    for i in range(400):
        words = [draw.choice("the of a boat sea Sea far near x".split()) for _ in range(draw.randrange(12))]
        text = " ".join(words) + draw.choice([" ", ". ", "\t", "!\n"]) + draw.choice(fixed) + draw.choice(["", ",", " the end"])
        texts.append((1000 + i, text, draw.choice(["en", "en", "de", None])))
    return texts


def with_languages(spark, texts):
    return documents(spark, texts).drop("lang").withColumnRenamed("source", "lang")


@pytest.mark.parametrize(("least", "inside", "most"), [(30, 80, 2000), (3, 100, 40), (8, 50, 7)])
def test_equals_a_plain_count(spark, least, inside, most):
    expected = plain_phrases(corpus(), least, inside, most)
    found = collocations.collocations(with_languages(spark, corpus()), least, inside, most)
    assert found.columns == COLUMNS
    assert len(expected) > 10
    assert sorted(tuple(row)[:-1] for row in found.collect()) == expected


def test_fixed_wording_is_one_passage(spark):
    found = collocations.collocations(with_languages(spark, corpus()), 30, 80, 2000).where("lang = 'en'").collect()
    passages = {row.phrase: row.passage for row in found}
    assert passages["small print are reserved"] == "all rights of the small print are reserved by nobody"
    assert all(row.passage is None or row.phrase in row.passage for row in found)


def test_a_table_without_texts(spark):
    assert collocations.collocations(with_languages(spark, [])).count() == 0
    assert collocations.collocations(with_languages(spark, [(1, None, None), (2, "", "en")])).count() == 0
