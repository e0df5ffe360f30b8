"""Secrets in texts: assignments, access keys, hex strings and encoded keys.

Plain patterns find the first three kinds.  Longer base64 or hex strings are
candidates for encoded keys and signed tokens, and are reported only if what
they decode to has the structure of one: nested lengths that add up, or a
token header that names its algorithm.

Null and empty texts hold none.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

ASSIGN = re.compile(
    rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(rb"AKIA[A-Z0-9]{16,}")
HEX = re.compile(rb"[0-9a-f]{24,}")
ANY_HEX = re.compile(rb"[0-9A-Fa-f]{24,}")
# Line breaks may be written out, as in JSON and environment files.
_BREAK = rb"(?:\\+[nr]|\r?\n[\x20\t]*)"
# Base64 of a DER sequence begins with M, of a JSON object with eyJ.
DER_START = re.compile(rb"(?:(?<![A-Za-z0-9+/])|(?<=\\[nr]))M[A-I]")
DER_LINE = re.compile(rb"([A-Za-z0-9+/]+)(={0,2})(" + _BREAK + rb"*)")
JWT_TEXT = re.compile(rb"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)")
OPENSSH_TEXT = re.compile(rb"b3BlbnNzaC1rZXktdjE(?:[A-Za-z0-9+/]|\\+[nr]|\r?\n)+={0,2}")
PEM_TEXT = re.compile(
    rb"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----(?:\s|\\+[nr])((?:[A-Za-z0-9+/=\s]|\\+[nr])+?)-----END (?:[A-Z]+ )?PRIVATE KEY-----"
)
KINDS = ("assign", "access", "hex", "der_key", "signed_token", "openssh_key", "private_key")

_WORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")


def _unbase64(text: bytes) -> bytes:
    text = re.sub(rb"\\+[nr]|\s", b"", text).replace(b"-", b"+").replace(b"_", b"/").rstrip(b"=")
    try:
        return base64.b64decode(text + b"=" * (-len(text) % 4), validate=True)
    except binascii.Error:
        return b""


def _element(data: bytes, at: int) -> tuple[int, int, int] | None:
    """Tag, first and last byte position of the DER element at ``at``."""
    if at + 2 > len(data):
        return None
    size, first = data[at + 1], at + 2
    if size > 0x80:
        n = size & 0x7F
        size, first = int.from_bytes(data[first : first + n]), first + n
    elif size == 0x80:
        return None
    return (data[at], first, first + size) if first + size <= len(data) else None


def is_der_key(data: bytes) -> bool:
    """A DER sequence that fills the data with whole elements, a version and a key among them."""
    top = _element(data, 0)
    if not top or top[0] != 0x30 or top[2] != len(data):
        return False
    tags, at = [], top[1]
    while at < len(data):
        element = _element(data, at)
        if not element:
            return False
        tags.append(element[0])
        at = element[2]
    # Keys start with a version number followed by integers, a sequence or octets.
    return len(tags) >= 3 and tags[0] == 0x02 and tags[1] in (0x02, 0x30, 0x04)


def _der_keys(text: bytes) -> Iterator[tuple[int, int]]:
    """Bounds of base64 DER keys; their first bytes tell how many characters to join over lines."""
    done = 0
    for start in DER_START.finditer(text):
        at, parts, have, need = start.start(), [], 0, 0
        if at < done:
            continue
        while line := DER_LINE.match(text, at):
            parts.append(line[1])
            have += len(line[1])
            if not need and have >= 8:
                head = base64.b64decode(b"".join(parts)[:8])
                long = head[1] & 0x7F if head[1] > 0x80 else 0
                if long > 4:
                    break
                size = int.from_bytes(head[2 : 2 + long]) if long else head[1]
                need = max(40, -(-(2 + long + size) * 4 // 3))
            if need and have >= need:
                if have == need and is_der_key(_unbase64(b"".join(parts))):
                    done = line.end(2)
                    yield start.start(), done
                break
            if line[2] or not line[3]:
                break
            at = line.end()


def is_openssh_key(data: bytes) -> bool:
    """The OpenSSH private key layout: cipher, derivation and options with fitting lengths."""
    head = b"openssh-key-v1\0"
    if not data.startswith(head):
        return False
    at = len(head)
    for _ in range(3):
        if at + 4 > len(data):
            return False
        at += 4 + int.from_bytes(data[at : at + 4])
    return at + 4 <= len(data) and 1 <= int.from_bytes(data[at : at + 4]) <= 16


def is_token_header(data: bytes) -> bool:
    """A JSON object that names its signing algorithm."""
    try:
        header = json.loads(data)
    except (ValueError, RecursionError):  # no JSON, or nested deeper than any header
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def find_secrets(text: bytes) -> list[tuple[str, int, int]]:
    """(kind, start, end) in bytes of UTF-8, by start and then by kind."""
    found = []
    lower = text.lower()
    if any(word in lower for word in _WORDS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    if b"AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    for m in HEX.finditer(text):
        found.append(("hex", *m.span()))
        if m[0].startswith(b"30") and len(m[0]) % 2 == 0 and is_der_key(bytes.fromhex(m[0].decode())):
            found.append(("der_key", *m.span()))
    for m in ANY_HEX.finditer(text):
        key = ("der_key", *m.span())
        if m[0].startswith(b"30") and len(m[0]) % 2 == 0 and key not in found and is_der_key(bytes.fromhex(m[0].decode())):
            found.append(key)
    if b"-----BEGIN " in text:
        for m in PEM_TEXT.finditer(text):
            body = _unbase64(m[1])
            if is_der_key(body) or is_openssh_key(body):
                found.append(("private_key", *m.span()))
    found += [("der_key", *span) for span in _der_keys(text)]
    if b"eyJ" in text:
        found += [
            ("signed_token", *m.span())
            for m in JWT_TEXT.finditer(text)
            if is_token_header(_unbase64(m[1]))
        ]
    if b"b3BlbnNzaC1rZXktdjE" in text:
        found += [
            ("openssh_key", *m.span())
            for m in OPENSSH_TEXT.finditer(text)
            if is_openssh_key(_unbase64(m[0]))
        ]
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def _in_characters(text: bytes, spans: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Byte positions as positions in code points."""
    if text.isascii():
        return spans
    place, at, chars = {}, 0, 0
    for edge in sorted({e for span in spans for e in span[1:]}):
        chars += len(text[at:edge].decode())
        at = edge
        place[edge] = chars
    return [(kind, place[a], place[b]) for kind, a, b in spans]


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Every document's secrets as ``secrets array<struct<kind, start, end>>``, ends exclusive."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            spans = []
            for value in batch.column(1):
                text = (value.as_py() or "").encode()
                found = find_secrets(text)
                spans.append(
                    [dict(zip(("kind", "start", "end"), s, strict=True)) for s in _in_characters(text, found)]
                )
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(spans, kind)], names=["doc_id", "secrets"]
            )

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, secrets array<struct<kind: string, start: long, end: long>>"
    )


def mask_secrets(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """Replace every secret in ``text`` by ``mask``; all columns and rows stay."""
    schema, column = docs.schema, docs.columns.index("text")

    def clean(value: str | None) -> str | None:
        if not value:
            return value
        text = value.encode()
        out, done = [], 0
        for _, start, end in find_secrets(text):
            if start >= done:
                out += [text[done:start], mask.encode()]
            done = max(done, end)
        return b"".join([*out, text[done:]]).decode() if out else value

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([clean(t.as_py()) for t in batch.column(column)], pa.string())
            columns = [texts if i == column else c for i, c in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return docs.mapInArrow(run, schema)
