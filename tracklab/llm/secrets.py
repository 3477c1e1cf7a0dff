"""Secrets in texts: by how they are written, and by what they decode to.

Some secrets are told by their surroundings or form alone: assignments to a
name such as ``password``, access key ids, long runs of hexadecimal digits.
Others look like any encoded data. Of these, candidates in base64 or
hexadecimal are decoded and reported only if their structure holds:

* ``key``: a private key. Every length of its DER encoding, or of the format
  of OpenSSH, has to fit into the one around it, and the fields have to be those of a private
  key: public keys and certificates are left alone. The key may be broken
  into lines, also by escaped line breaks as in JSON.
* ``token``: a signed or encrypted token in compact form, whose header is a
  JSON object that names an algorithm.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklab.llm.batches import slices

_ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
#: An assigned value of fewer characters is no secret.
LEAST_VALUE = 12

KINDS = ["assign", "access", "hex", "key", "token"]
BASE_KINDS = KINDS[:3]

#: Longest private key that is decoded, in bytes; those in use take up to some 15,000.
LONGEST_KEY = 1 << 16
# DER tags.
_INTEGER, _OCTETS, _OBJECT_ID, _SEQUENCE = 0x02, 0x04, 0x06, 0x30
_OPENSSH = b"openssh-key-v1\0"

# The first signs of a DER sequence or of the OpenSSH format, in base64 and hexadecimal.
_BASE64_KEY = re.compile(r"(?:(?<![A-Za-z0-9+/])|(?<=\\[nr]))(?:M[A-P]|b3BlbnNzaC1rZXktdjE)[A-Za-z0-9+/]{14,}")
_HEX_KEY = re.compile(r"(?<![0-9A-Fa-f])(?:30|6[Ff]70656[Ee]737368)(?:[0-9A-Fa-f]{2}){20,}")
_BASE64_RUN = re.compile(r"[A-Za-z0-9+/]+")
_LINE_BREAK = re.compile(r"""(?:\\[rn]|[\r\n\t ])+""")
# A JSON object in base64 starts with e and one of 16 signs.
_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])e[w-z0-9_-][A-Za-z0-9_-]{8,}(?:\.[A-Za-z0-9_-]*){2,4}")


class Span(NamedTuple):
    """Where a secret stands, in code points; end is exclusive."""

    kind: str
    start: int
    end: int


def der_item(data: bytes, at: int, end: int) -> tuple[int, int, int] | None:
    """(tag, start, end) of the contents of the DER item at a place; None if its length is malformed or leads beyond end."""
    if at + 2 > end:
        return None
    tag, length, at = data[at], data[at + 1], at + 2
    if length & 0x80:
        size = length & 0x7F
        if not 1 <= size <= 4 or at + size > end:
            return None
        length, at = int.from_bytes(data[at : at + size]), at + size
    return (tag, at, at + length) if at + length <= end else None


def der_items(data: bytes, at: int, end: int) -> list[tuple[int, int, int]]:
    """The items that fill a range exactly; none if they do not."""
    found = []
    while at < end:
        item = der_item(data, at, end)
        if item is None:
            return []
        found.append(item)
        at = item[2]
    return found


def _is_algorithm(data: bytes, item: tuple[int, int, int]) -> bool:
    parts = der_items(data, *item[1:]) if item[0] == _SEQUENCE else []
    return bool(parts) and parts[0][0] == _OBJECT_ID


def private_key_size(data: bytes) -> int:
    """Bytes of the private key that data starts with; 0 if it is none."""
    if data.startswith(_OPENSSH):
        return _openssh_size(data)
    outer = der_item(data, 0, len(data))
    if outer is None or outer[0] != _SEQUENCE:
        return 0
    items = der_items(data, *outer[1:])
    tags = [tag for tag, *_ in items]
    rsa = len(tags) >= 9 and set(tags[:9]) == {_INTEGER}
    dsa = len(tags) == 6 and set(tags) == {_INTEGER} and data[items[0][1] : items[0][2]] == b"\0"
    wrapped = tags[:1] == [_INTEGER] and tags[2:3] == [_OCTETS] and _is_algorithm(data, items[1])
    curve = tags[:2] == [_INTEGER, _OCTETS] and data[items[0][1] : items[0][2]] == b"\1" and items[1][2] - items[1][1] >= 16
    encrypted = tags == [_SEQUENCE, _OCTETS] and _is_algorithm(data, items[0]) and items[1][2] - items[1][1] >= 16
    return outer[2] if rsa or dsa or wrapped or curve or encrypted else 0


def _openssh_size(data: bytes) -> int:
    """The format is: names of cipher and key derivation, its options, the number of keys, each public key, the private ones."""

    def after(at: int, strings: int) -> int:
        """The place behind so many strings, each with its length before it; beyond the data if one does not fit."""
        while strings and at + 4 <= len(data):
            at, strings = at + 4 + int.from_bytes(data[at : at + 4]), strings - 1
        return len(data) + 1 if strings else at

    counted = after(len(_OPENSSH), 3)
    keys = int.from_bytes(data[counted : counted + 4])
    end = after(counted + 4, keys + 1) if 1 <= keys <= 16 else 0
    return end if end <= len(data) else 0


def _base64_key(text: str, start: int) -> int:
    """Where the private key in base64 that starts at a place ends; 0 if there is none."""
    runs, wanted, at = [], 4 * -(-LONGEST_KEY // 3), start
    while wanted > 0 and (run := _BASE64_RUN.match(text, at, at + wanted)):
        runs.append(run)
        wanted -= len(run[0])
        if len(runs) == 1 and not run[0].startswith("b3Bl"):
            head = base64.b64decode(run[0][:16])
            outer = der_item(head, 0, 1 << 33)
            if outer is None or outer[2] > LONGEST_KEY:
                return 0
            wanted = min(wanted, 4 * -(-outer[2] // 3) - len(run[0]))
        broken = _LINE_BREAK.match(text, run.end())
        at = broken.end() if broken else run.end()
        if not broken:
            break
    signs = "".join(r[0] for r in runs)
    data = base64.b64decode(signs + "A" * (-len(signs) % 4))
    size = private_key_size(data[: len(signs) * 3 // 4])
    left = -(-size * 4 // 3)
    for run in runs if size else ():
        if left <= len(run[0]):
            return run.start() + left
        left -= len(run[0])
    return 0


def _token_size(text: str) -> int:
    """Characters of the token that a dotted run starts with: three parts, or five if its header names an encryption; 0 if it is none."""
    parts = text.split(".")
    try:
        header = json.loads(base64.urlsafe_b64decode(parts[0] + "=" * (-len(parts[0]) % 4)))
    except (ValueError, RecursionError):
        return 0
    if not isinstance(header, dict) or not isinstance(header.get("alg"), str):
        return 0
    count = 5 if "enc" in header else 3
    return len(".".join(parts[:count])) if len(parts) >= count and parts[1] + parts[2] else 0


def find_secrets(text: str) -> list[Span]:
    """All secrets of a text, by start and then in the order of KINDS. Spans of different kinds may overlap."""
    found = [Span("assign", *m.span()) for m in _ASSIGNED.finditer(text) if m.end(2) - m.start(2) >= LEAST_VALUE]
    found += [Span("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [Span("hex", *m.span()) for m in _HEX.finditer(text)]
    last = 0
    for m in _BASE64_KEY.finditer(text):
        if m.start() >= last and (end := _base64_key(text, m.start())):
            found.append(Span("key", m.start(), end))
            last = end
    for m in _HEX_KEY.finditer(text):
        if size := private_key_size(bytes.fromhex(m[0][: 2 * LONGEST_KEY])):
            found.append(Span("key", m.start(), m.start() + 2 * size))
    found += [Span("token", m.start(), m.start() + size) for m in _TOKEN.finditer(text) if (size := _token_size(m[0]))]
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def scan_secrets(documents: DataFrame) -> DataFrame:
    """doc_id and spans (kind, start, end) of every document; a NULL or empty text has none. Other columns are ignored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for part in slices(batches):
            spans = [[s._asdict() for s in find_secrets(t or "")] for t in part.column("text").to_pylist()]
            yield pa.record_batch([part.column("doc_id"), pa.array(spans, span)], names=["doc_id", "spans"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, spans array<struct<kind: string, start: long, end: long>>")


def span_digests(scanned: DataFrame) -> DataFrame:
    """Counts of the kinds told by form, all spans as text (kind:start:end, joined by commas), and a SHA-256 of those told by form."""

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    base = joined(of(*BASE_KINDS))
    return scanned.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
