"""Secrets in texts, confirmed by the structure of what they encode.

Plain patterns find assignments of passwords and tokens, access key ids and long
hex strings.  Long base64 and hex strings are also decoded: those that hold a
private key (nested lengths that fit to the last byte) and signed tokens (a JSON
header that names an algorithm) are reported as such.
"""

from __future__ import annotations

import base64
import json
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.llm.tables import map_batches, read_table

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "private_key", "signed_token")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
#: Decoded candidates: encoded text of at least 48 characters, over one or several lines.
#: Line ends may be escaped, as in JSON; the n of such a line end isn't part of the text after it.
BASE64 = re.compile(r"(?!(?<=\\)n)[A-Za-z0-9+/]{48,}(?:(?:\r?\n|(?:\\+r)?\\+n)[A-Za-z0-9+/]+)*={0,2}")
BASE64_LINE = re.compile(r"(?!(?<=\\)[rn])[A-Za-z0-9+/]+")
LONG_HEX = re.compile(r"[0-9A-Fa-f]{96,}")
SIGNED_TOKEN = re.compile(r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")

INTEGER, OCTETS, OBJECT, SEQUENCE = 0x02, 0x04, 0x06, 0x30
#: Beginnings of the object identifiers of password-based encryption.
PASSWORD_BASED = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c01"))
OPENSSH = b"openssh-key-v1\0"


def der_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents of DER items that fill ``data`` exactly, else None."""
    items, at = [], 0
    while at < len(data):
        tag, size, at = data[at], data[at + 1] if at + 1 < len(data) else 0x80, at + 2
        if size >= 0x80:
            width = size & 0x7F
            if not 1 <= width <= 4:
                return None
            size, at = int.from_bytes(data[at: at + width], "big"), at + width
        if at + size > len(data):
            return None
        items.append((tag, data[at: at + size]))
        at += size
    return items


def holds_private_key(data: bytes) -> bool:
    """An OpenSSH key file, or a DER private key: RSA, DSA, elliptic curve or the general form, encrypted or not."""
    if data.startswith(OPENSSH):
        at = len(OPENSSH)
        for _ in range(3):  # cipher, key derivation and its options, each after its length
            at += 4 + int.from_bytes(data[at: at + 4], "big")
        return at + 4 <= len(data)
    outer = der_items(data)
    if not outer or len(outer) != 1 or outer[0][0] != SEQUENCE:
        return False
    items = der_items(outer[0][1]) or []
    tags = [tag for tag, _ in items]
    if tags == [SEQUENCE, OCTETS]:
        method = der_items(items[0][1]) or [(0, b"")]
        return method[0][0] == OBJECT and method[0][1].startswith(PASSWORD_BASED)
    if tags[:1] != [INTEGER] or items[0][1] not in (b"\0", b"\1"):
        return False
    general = tags[1:3] == [SEQUENCE, OCTETS] and bool(der_items(items[1][1]))
    return general or tags[1:2] == [OCTETS] or ((len(tags) >= 9 or len(tags) == 6) and set(tags[:9]) == {INTEGER})


def stated_length(data: bytes) -> int | None:
    """The length of the private key that ``data`` begins with, by its own header; None if there is none."""
    if data.startswith(OPENSSH):
        at = len(OPENSSH)
        for _ in range(3):
            at += 4 + int.from_bytes(data[at: at + 4], "big")
        keys, at = int.from_bytes(data[at: at + 4], "big"), at + 4
        for _ in range(keys + 1):  # the public keys and the private part
            if at + 4 > len(data):
                return None
            at += 4 + int.from_bytes(data[at: at + 4], "big")
        return at
    if len(data) < 6 or data[0] != SEQUENCE:
        return None
    width = data[1] & 0x7F if data[1] >= 0x80 else 0
    return 2 + width + int.from_bytes(data[2: 2 + width], "big") if width else 2 + data[1]


def _base64(letters: str) -> bytes:
    """Decoded letters without padding; a single letter over is left out."""
    letters = letters[: len(letters) - (len(letters) % 4 == 1)]
    return base64.b64decode(letters + "=" * (-len(letters) % 4))


def encoded_private_keys(text: str) -> list[tuple[int, int]]:
    """(start, end) of the private keys in base64.

    A key ends where its header says, so what follows it without padding or an end
    line, the next line's first word say, isn't taken for a part of it.
    """
    found = []
    for m in BASE64.finditer(text):
        lines = [x.span() for x in BASE64_LINE.finditer(text, *m.span())]
        done = m.start()
        for first, (start, stop) in enumerate(lines):
            # These letters are the first ones of a DER sequence and of an OpenSSH key file.
            if start < done or not text.startswith(("M", "b3BlbnNzaC1rZXktdjE"), start):
                continue
            openssh = text[start] == "b"
            size = stated_length(_base64("".join(text[a:b] for a, b in lines[first:]) if openssh else text[start: min(stop, start + 8)]))
            if openssh and size is None:  # cut short, but a key file by its header
                size = sum(b - a for a, b in lines[first:]) * 3 // 4
            wanted, letters, end = -(-(size or 0) * 4 // 3), [], start
            for at in range(first, len(lines)):
                if not wanted:
                    break
                a, b = lines[at]
                end = min(b, a + wanted)
                letters.append(text[a:end])
                wanted -= end - a
            if letters and not wanted and holds_private_key(_base64("".join(letters))):
                padding = -sum(map(len, letters)) % 4
                done = end + padding if text.startswith("=" * padding, end) else end
                found.append((start, done))
    return found


def _from_hex(text: str) -> bytes:
    return bytes.fromhex(text) if len(text) % 2 == 0 else b""


def is_signed_token(text: str) -> bool:
    """The first two parts decode to JSON objects and the header names its algorithm."""
    try:
        header, claims = (json.loads(base64.urlsafe_b64decode(x + "=" * (-len(x) % 4))) for x in text.split(".")[:2])
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str) and isinstance(claims, dict)


def secrets_in(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each secret, in characters, by start and then kind."""
    found = [("assign", m) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [("access", m) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [("hex", m) for m in HEX.finditer(text)]
    found += [("private_key", m) for m in LONG_HEX.finditer(text) if holds_private_key(_from_hex(m[0]))]
    if "eyJ" in text:
        found += [("signed_token", m) for m in SIGNED_TOKEN.finditer(text) if is_signed_token(m[0])]
    spans = [(kind, *m.span()) for kind, m in found] + [("private_key", *span) for span in encoded_private_keys(text)]
    return sorted(spans, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, secrets array<struct<kind, start, stop>>.

    Every whole text is read; null and empty texts have no secrets.  Repeated rows
    are each reported.  Other columns are ignored.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64())]))

    def scan(batches):
        for batch in batches:
            found = [[dict(zip(("kind", "start", "stop"), x)) for x in secrets_in(text or "")] for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)], ["doc_id", "secrets"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return map_batches(texts, scan, "doc_id long, secrets array<struct<kind: string, start: long, stop: long>>")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of secrets in every document."""
    found = scan_secrets(read_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("secrets", lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.stop)))
    plain = F.filter("secrets", lambda x: x.kind.isin("assign", "access", "hex"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(plain).cast("binary"), 256).alias("base_sha256"), listed("secrets").alias("spans"))
