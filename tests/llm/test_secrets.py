"""Secrets in texts; every credential here is made up for the test."""

import base64
import hashlib
import json

from corpus_rows import documents, odd_texts

from ledgerlens.llm import secrets


def der(tag: int, body: bytes) -> bytes:
    size = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2, "big")
    return bytes([tag]) + size + body


def made_up_key() -> bytes:
    return der(0x30, der(2, b"\0") + b"".join(der(2, bytes(range(1, 40))) for _ in range(8)))


def test_base_patterns():
    text = 'é API_KEY = "abcd.efgh" secret:short token: 12345678 AKIA' + "A1" * 6 + " AKIA123 " + "0af9" * 8 + " " + "0af9" * 7
    found = [(kind, text[start:end]) for start, kind, end in sorted(secrets.base_spans(text))]
    assert found == [
        ("assign", 'API_KEY = "abcd.efgh'),
        ("assign", "token: 12345678"),
        ("access", "AKIA" + "A1" * 6),
        ("hex", "0af9" * 8),
    ]


def test_keys_and_tokens_are_confirmed_by_their_structure():
    key = base64.b64encode(made_up_key()).decode()
    wrapped = "\n".join(key[i : i + 64] for i in range(0, len(key), 64))
    header, claims = (base64.urlsafe_b64encode(json.dumps(x).encode()).decode().rstrip("=") for x in ({"alg": "HS256"}, {"sub": "1"}))
    other = base64.urlsafe_b64encode(b'{"no":"algorithm"}').decode().rstrip("=")
    noise = base64.b64encode(hashlib.sha512(b"x").digest() * 3).decode()
    for text, kinds in (
        (f"x {key} y", ["private_key"]),
        (f"-----BEGIN-----\n{wrapped}\n-----END-----", ["private_key"]),
        (f"({made_up_key().hex().upper()})", ["private_key"]),
        (f"{header}.{claims}.c2lnbmF0dXJl", ["signed_token"]),
        (f"{other}.{claims}.c2lnbmF0dXJl {noise} {key[:-24]}", []),
    ):
        assert [kind for _, kind, _ in secrets.confirmed_spans(text)] == kinds, text


def test_keys_end_where_their_length_says():
    """The keys are made up; each is laid out as files and settings hold them."""
    key = base64.b64encode(made_up_key()).decode().rstrip("=")
    openssh = b"openssh-key-v1\0" + b"".join(len(x).to_bytes(4, "big") + x for x in (b"none", b"none", b""))
    openssh += (1).to_bytes(4, "big") + b"".join(len(x).to_bytes(4, "big") + x for x in (b"p" * 51, b"k" * 136))
    for encoded in (key, made_up_key().hex(), base64.b64encode(openssh).decode().rstrip("=")):
        lines = [encoded[i : i + 64] for i in range(0, len(encoded), 64)]
        for between in ("", "\n", "\r\n", "\n    ", "\\n", "\\r\\n"):
            wrapped = between.join(lines)
            for before, after in (("", "\nThen more words"), ("key: |\n    ", "\n    next: 1"), ('"-----BEGIN-----\\n', '\\n-----END-----\\n"'), ("ab" * 32 + "\n", "")):
                text = before + wrapped + after
                assert secrets.confirmed_spans(text) == [(len(before), "private_key", len(before + wrapped))], text


def test_tables(spark):
    text = "password=longenough1 and " + "ab12" * 8
    docs = documents(spark, [*odd_texts(), (50, text, "web")])
    found = {r.doc_id: r for r in secrets.find_secrets(docs).collect()}
    listing = f"assign:0:20,hex:25:{len(text)}"
    assert (found[50].n_assign, found[50].n_access, found[50].n_hex, found[50].spans) == (1, 0, 1, listing)
    assert found[50].base_sha256 == hashlib.sha256(listing.encode()).hexdigest()
    assert found[2].spans == "" and found[2].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert secrets.find_secrets(documents(spark, [])).count() == 0
