"""Token ids and decoded texts against the tokenizers library."""

import hashlib
import os
import random

import numpy as np
import pytest
from corpus_rows import documents, odd_texts
from tokenizers import Tokenizer

from ledgerlens.llm import bpe

TEXTS = [
    "It's we'LL  they're I'm\u2019s don't", "<|endoftext|> a<|startoftext|>b <|endoftex", "ＡＢＣ ﬁ ½ Ⅷ ١٢٣ e\u0301 가 각",
    "ΣΑΣ Σ ΟΔΟΣ. İstanbul ẞ ǅ", "a\x1cb\x1dc\x85d\u00a0e\u2003f\u200bg\ufeffh", "👩‍👩‍👧 🇩🇪 \x00\x01\x7f", "aaaaaaaaaaaaaaaaaaaaaaaa " * 3,
    "http://x.y/z?a=1&b=%20#... !!! ----- ____ 1234567890", "\n\n\t \r", "</w> a</w> Ġ",
]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def random_texts():
    draw = random.Random(8)
    letters = "abcdefghinorstuäéß'0123.,!?<> \n"
    every = [chr(c) for c in (*range(1, 0xD800), *range(0xE000, 0x11000), *range(0x1F300, 0x1F700))]
    for size in (1, 5, 20, 80):
        for _ in range(250):
            yield "".join(draw.choice(letters) for _ in range(size))
            yield "".join(draw.choice(every) for _ in range(size))


def test_ids_and_texts_equal_the_library(vocabulary, library):
    own = bpe.load(vocabulary)
    for text in [*TEXTS, *random_texts()]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text).tolist() == ids, repr(text)
        assert b"".join(own.decode(np.array(ids, "<u4"))).decode() == library.decode(ids, skip_special_tokens=False), repr(text)


def test_tables(spark, vocabulary, library):
    texts = odd_texts()
    docs = documents(spark, texts)
    expected = []
    for doc_id, text, _ in texts:
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        digests = (hashlib.sha256(x).hexdigest() for x in (np.array(ids, "<u4").tobytes(), decoded.encode()))
        expected.append((doc_id, len(ids), *digests))
    assert sorted(map(tuple, bpe.token_digests(docs, vocabulary).collect()), key=repr) == sorted(expected, key=repr)
    encoded = bpe.encode_documents(docs.selectExpr("*", "'old' AS tokens"), vocabulary)
    assert encoded.columns == [*docs.columns, "tokens"]
    assert sorted(len(r.tokens) for r in encoded.collect()) == sorted(n for _, n, *_ in expected)
    assert bpe.token_digests(documents(spark, []), vocabulary).count() == 0


def test_ids_decode_to_texts_as_in_the_library(spark, vocabulary, library):
    lists = [library.encode(text, add_special_tokens=False).ids for text in TEXTS] + [[], [5, None, 6], [10**9, 7, -1], None]
    encoded = spark.createDataFrame([(i, ids, "old") for i, ids in enumerate(lists)], "doc_id int, tokens array<int>, text string")
    decoded = bpe.decode_documents(encoded, vocabulary)
    assert decoded.columns == ["doc_id", "tokens", "text"]
    known = [None if ids is None else [i for i in ids if i is not None and 0 <= i < 10**6] for ids in lists]
    expected = [None if ids is None else library.decode(ids, skip_special_tokens=False) for ids in known]
    assert [r.text for r in decoded.orderBy("doc_id").collect()] == expected
    assert bpe.decode_documents(encoded.limit(0), vocabulary).count() == 0
