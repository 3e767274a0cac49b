"""Secrets in whole texts, confirmed by their structure.

Three plain patterns find assignments such as ``password = ...``, access key ids and
long hexadecimal strings.  Beyond those, every run of base64 or hexadecimal characters
that begins like a key is decoded and parsed, over line ends (real or escaped) and
indentation.  The outer length of the key says where it ends, and it is reported only
if its nested DER lengths and fields are those of a key encoding.  A signed token is
reported only if its header is JSON that names a signature algorithm.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.(eyJ[A-Za-z0-9_-]*)\.[A-Za-z0-9_-]+")
#: Where an encoded key may start: DER's first byte or OpenSSH's first word, in base64 or hexadecimal digits.
KEY_START = re.compile(
    r"(?:(?<![A-Za-z0-9+/\\])|(?<=\\[nrt])|(?<=\\)(?![nrt]))"
    r"(?=M|30|b3BlbnNzaC1rZXkt|6[Ff]70656[Ee])[A-Za-z0-9+/]{16,}"
)
#: The next characters of a run, on the same line or after a line end and indentation.
PIECE = re.compile(r"(?:[ \t]*(?:\r?\n|(?:\\+r)?\\+n)[ \t]*)?([A-Za-z0-9+/]+)")
PADDING = re.compile("={0,2}")
OPENSSH = b"openssh-key-v1\0"
KINDS = ("assign", "access", "hex", "private_key", "signed_token")

INTEGER, OCTETS, OBJECT_ID, SEQUENCE = 0x02, 0x04, 0x06, 0x30
Span = tuple[int, str, int]


def der_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """The tags and contents that fill ``data`` exactly; ``None`` if the lengths don't add up."""
    items, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size = data[at], data[at + 1]
        at += 2
        if size >= 0x80:
            digits = size - 0x80
            if not 1 <= digits <= 4 or at + digits > len(data):
                return None
            size = int.from_bytes(data[at : at + digits], "big")
            at += digits
        if at + size > len(data):
            return None
        items.append((tag, data[at : at + size]))
        at += size
    return items


def is_private_key(data: bytes) -> bool:
    """Whether ``data`` is an RSA, elliptic-curve or PKCS #8 private key in DER, or one in OpenSSH's format."""
    if data.startswith(OPENSSH):
        return True
    outer = der_items(data)
    if not outer or len(outer) != 1 or outer[0][0] != SEQUENCE:
        return False
    fields = der_items(outer[0][1]) or []
    tags = [tag for tag, _ in fields]
    if tags[:3] == [INTEGER, SEQUENCE, OCTETS]:  # PKCS #8: version, algorithm, key
        algorithm = der_items(fields[1][1])
        return bool(algorithm) and algorithm[0][0] == OBJECT_ID
    if tags[:2] == [INTEGER, OCTETS]:  # elliptic curve: version 1, key
        return fields[0][1] == b"\x01" and len(fields[1][1]) >= 16
    return len(tags) >= 9 and set(tags[:9]) == {INTEGER}  # RSA: version and eight numbers


def is_signed_header(encoded: str) -> bool:
    try:
        header = json.loads(base64.urlsafe_b64decode(encoded + "=" * (-len(encoded) % 4)))
    except ValueError:
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def _decoded(run: str, as_hex: bool) -> bytes:
    try:
        if as_hex:
            return bytes.fromhex(run[: len(run) // 2 * 2])
        run = run[:-1] if len(run) % 4 == 1 else run
        return base64.b64decode(run + "=" * (-len(run) % 4), validate=True)
    except ValueError:
        return b""


def _run(text: str, at: int, most: int | None = None) -> tuple[str, int]:
    """Up to ``most`` characters of the run that starts at ``at``, and where they end."""
    pieces, size, end = [], 0, at
    while (most is None or size < most) and (piece := PIECE.match(text, end)):
        taken = piece[1] if most is None else piece[1][: most - size]
        pieces.append(taken)
        size, end = size + len(taken), piece.start(1) + len(taken)
    return "".join(pieces), end


def _der_size(head: bytes) -> int:
    """Bytes of the sequence that starts with ``head``; 0 unless its first field is a number, as in every key."""
    digits = max(0, head[1] - 0x80)
    if head[0] != SEQUENCE or head[1] == 0x80 or digits > 4 or head[2 + digits] != INTEGER:
        return 0
    return 2 + digits + (int.from_bytes(head[2 : 2 + digits], "big") if digits else head[1])


def _openssh_size(data: bytes) -> int:
    """Bytes of a key in OpenSSH's format; 0 if its lengths exceed ``data``."""
    at = len(OPENSSH)

    def number() -> int:
        return int.from_bytes(data[at : at + 4], "big")

    for _ in range(3):  # cipher, key derivation and its options
        at += 4 + number()
    keys = number()
    at += 4
    for _ in range(min(keys, len(data)) + 1):  # public keys, and the private part
        if at + 4 > len(data):
            return 0
        at += 4 + number()
    return at if at <= len(data) else 0


def key_end(text: str, start: int) -> int | None:
    """Where the private key that is encoded from ``start`` on ends; ``None`` if there is none."""
    as_hex = text[start] in "36"
    head = _decoded(_run(text, start, 40)[0], as_hex)
    if len(head) < 16:
        return None
    if head.startswith(OPENSSH):
        run, end = _run(text, start)
        size = _openssh_size(_decoded(run, as_hex))
        if not size:  # cut short, but still a key's beginning
            return end
    else:
        size = _der_size(head)
    needed = 2 * size if as_hex else -(-4 * size // 3)
    run, end = _run(text, start, needed)
    if not size or len(run) < needed or not is_private_key(_decoded(run, as_hex)):
        return None
    return end if as_hex else PADDING.match(text, end).end()


def base_spans(text: str) -> list[Span]:
    """(start, kind, end) of what the plain patterns find, in code points."""
    found = [(m.start(), "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), "access", m.end()) for m in ACCESS.finditer(text)]
    return found + [(m.start(), "hex", m.end()) for m in HEX.finditer(text)]


def confirmed_spans(text: str) -> list[Span]:
    """(start, kind, end) of encoded keys and signed tokens."""
    found = [(m.start(), "signed_token", m.end()) for m in TOKEN.finditer(text) if is_signed_header(m[1])]
    at = 0
    while match := KEY_START.search(text, at):
        end = key_end(text, match.start())
        if end:
            found.append((match.start(), "private_key", end))
        at = end or match.end()
    return found


def listing(spans: list[Span]) -> str:
    """``kind:start:end`` of each span, by start and then in the order of ``KINDS``."""
    ordered = sorted(spans, key=lambda s: (s[0], KINDS.index(s[1]), s[2]))
    return ",".join(f"{kind}:{start}:{end}" for start, kind, end in ordered)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Find the secrets of every text of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns one row per row: ``doc_id``; ``n_assign``, ``n_access`` and ``n_hex``; ``base_sha256``, the
    digest of the listing of those three kinds; and ``spans``, the listing of all kinds.
    A null text counts as empty.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                text = text.as_py() or ""
                base = base_spans(text)
                kinds = [kind for _, kind, _ in base]
                digest = hashlib.sha256(listing(base).encode()).hexdigest()
                rows.append((*map(kinds.count, KINDS[:3]), digest, listing(base + confirmed_spans(text))))
            columns = list(zip(*rows)) or [()] * 5
            types = [pa.int64()] * 3 + [pa.string()] * 2
            names = ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns, types)], names=names)

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string"
    )
