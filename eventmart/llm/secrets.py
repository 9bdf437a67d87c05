"""Secret scan: credentials by pattern, and encoded keys confirmed by their structure.

Patterns find assignments, access key ids and long hex runs. Encoded
candidates are reported only after decoding: a signed token needs a JSON
header that names an algorithm, a key needs nested lengths that fit its
bytes exactly. Random base64 or hex text passes neither.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from eventmart.llm.common import map_batches

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "token", "key")
MIN_VALUE, MIN_ACCESS, MIN_HEX = 8, 16, 32

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_SIGNED = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.([A-Za-z0-9_-]*)")
#: A line break, also one written as an escape inside a string, and the next line's indentation.
_BREAK = r"(?:\\+r|\r)?(?:\\+n|\n)[\x20\t]*"
#: First line of base64 of a DER sequence (first byte 0x30) or of the two binary key formats named below.
_BASE64_KEY = re.compile(r"(?:(?<![A-Za-z0-9+/])|(?<=\\[nrt]))(?:M[A-P]|b3BlbnNz|AAAA)[A-Za-z0-9+/]{30,}")
_NEXT_LINE = re.compile(_BREAK + r"([A-Za-z0-9+/]+)")
_PADDING = re.compile(r"={0,2}")
_HEX_KEY = re.compile(r"(?<![0-9A-Fa-f])30[0-9A-Fa-f]{62,}")
_SSH_PRIVATE = b"openssh-key-v1\0"

Span = tuple[int, int, str]


def _signed_token(header: str) -> bool:
    """Whether the token's header decodes to a JSON object that names a signing algorithm."""
    try:
        found = json.loads(base64.urlsafe_b64decode(header + "=" * (-len(header) % 4)))
    except (ValueError, RecursionError):
        return False
    return isinstance(found, dict) and isinstance(found.get("alg"), str)


def _der_items(raw: bytes) -> list[tuple[int, bytes]] | None:
    """Tag and content of each DER item of ``raw``; None unless their lengths fill it exactly."""
    items, at = [], 0
    while at < len(raw):
        if at + 2 > len(raw):
            return None
        tag, size, at = raw[at], raw[at + 1], at + 2
        if size >= 128:
            width = size - 128
            if not 1 <= width <= 4 or at + width > len(raw):
                return None
            size, at = int.from_bytes(raw[at:at + width], "big"), at + width
        if at + size > len(raw):
            return None
        items.append((tag, raw[at:at + size]))
        at += size
    return items


def _der_key(raw: bytes) -> bool:
    """A private key in DER: a sequence that begins with a version number, or an encrypted key behind its algorithm.

    A public key has no version, and bits instead of bytes behind its algorithm.
    """
    outer = _der_items(raw)
    if not outer or len(outer) != 1 or outer[0][0] != 0x30:
        return False
    inner = _der_items(outer[0][1])
    if not inner or len(inner) < 2:
        return False
    first, content = inner[0]
    if first == 0x30:
        named = _der_items(content)
        return bool(named) and named[0][0] == 0x06 and inner[1][0] == 0x04
    return first == 0x02 and len(content) == 1


def _ssh_key(raw: bytes) -> bool:
    """A private key file, by its mark; public keys are no secrets."""
    return raw.startswith(_SSH_PRIVATE)


def _hex_key(text: str) -> bool:
    try:
        raw = bytes.fromhex(text)
    except ValueError:
        return False
    return _der_key(raw) or _ssh_key(raw)


def _der_size(raw: bytes) -> int:
    """Bytes of the DER sequence that begins ``raw``, by its outer length; 0 if it does not begin like a key."""
    width = raw[1] - 128 if raw[1] >= 128 else 0
    if raw[0] != 0x30 or width > 4 or raw[1] == 128:
        return 0
    size, at = int.from_bytes(raw[2:2 + width], "big") if width else raw[1], 2 + width
    return at + size if raw[at] == 0x30 or raw[at:at + 2] == b"\x02\x01" else 0


def _from_base64(text: str) -> bytes:
    """Bytes of unpadded base64; a last single character, which holds no whole byte, is left out."""
    text = text[:-1] if len(text) % 4 == 1 else text
    return base64.b64decode(text + "=" * (-len(text) % 4))


def _key_end(text: str, start: int, end: int) -> int:
    """End of the key whose first line is ``text[start:end]``; 0 without one.

    A DER key ends where its outer length says, which must be the end of a
    line. The other formats end with the last line up to which they fit.
    """
    head = _from_base64(text[start:start + 32])
    size = _der_size(head)
    if not size and not head.startswith(_SSH_PRIVATE):
        return 0
    wanted = -(-size * 4 // 3)
    lines, length, found = [text[start:end]], end - start, 0
    while True:
        if size and length >= wanted:
            return _PADDING.match(text, end).end() if length == wanted and _der_key(_from_base64("".join(lines))) else 0
        if not size and (len(lines) == 1 or text[end:end + 1] == "=" or not _NEXT_LINE.match(text, end)):
            if _ssh_key(_from_base64("".join(lines))):
                found = _PADDING.match(text, end).end()
        following = _NEXT_LINE.match(text, end)
        if not following:
            return found
        lines.append(following[1])
        length, end = length + len(following[1]), following.end()


def _base64_keys(text: str) -> Iterator[Span]:
    at = 0
    while m := _BASE64_KEY.search(text, at):
        end = _key_end(text, m.start(), m.end())
        if end:
            yield m.start(), end, "key"
        at = end or m.end()


def _spans(text: str) -> Iterator[Span]:
    for m in _ASSIGN.finditer(text):
        if len(m[2]) >= MIN_VALUE:
            yield m.start(), m.end(), "assign"
    for m in _ACCESS.finditer(text):
        if m.end() - m.start() >= MIN_ACCESS:
            yield m.start(), m.end(), "access"
    for m in _HEX.finditer(text):
        yield m.start(), m.end(), "hex"
    for m in _SIGNED.finditer(text):
        if _signed_token(m[1]):
            yield m.start(), m.end(), "token"
    yield from _base64_keys(text)
    for m in _HEX_KEY.finditer(text):
        if _hex_key(m[0]):
            yield m.start(), m.end(), "key"


def find_secrets(text: str | None) -> list[Span]:
    """Spans (start, end, kind) in code points, end exclusive, by start and then kind; none for a null text."""
    return sorted(_spans(text), key=lambda s: (s[0], KINDS.index(s[2]), s[1])) if text else []


def scan_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """All columns of ``docs`` but ``text``, with ``secrets``: an array of (start, end, kind).

    Each whole text is scanned in its own task; a text without secrets, an
    empty and a null one give an empty array. Repeated rows are each scanned.
    An existing column named ``secrets`` is replaced.
    """
    others = [c for c in docs.columns if c not in (text, "secrets")]
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [[dict(zip(("start", "end", "kind"), s, strict=True)) for s in find_secrets(t)]
                 for t in batch.column(text).to_pylist()]
        return pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(found, span)],
                                          names=[*others, "secrets"])

    kind = "CAST(array() AS array<struct<start: bigint, end: bigint, kind: string>>) secrets"
    return map_batches(docs.select(*others, text), scan, docs.select(*others).selectExpr("*", kind).schema)
