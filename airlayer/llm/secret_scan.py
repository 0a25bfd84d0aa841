"""Secret scanning with structural confirmation.

Patterns find the plain cases: assigned credentials, access key ids and long
hex runs.  Longer base64 and hex runs are reported only if they decode to
something that is built like a secret: a key in DER or OpenSSH encoding whose
nested lengths add up, or a signed token whose header names its algorithm.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import json
import re

from pyspark.sql import DataFrame, SparkSession

from airlayer.llm.common import computed, read_table, spread

ASSIGNED = re.compile(
    r"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
    re.ASCII | re.IGNORECASE,
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX_RUN = re.compile(r"[0-9a-f]{16,}")
KEYWORDS = ("passw", "secret", "token", "apikey", "api_key")

ARMOUR = re.compile(r"-----BEGIN ([A-Z0-9 ]*PRIVATE KEY)-----([^-]*+(?:-(?!----)[^-]*+)*+)-----END \1-----")
ESCAPE = re.compile(r"\\+(?:u([0-9A-Fa-f]{4})|([nrt/\s]))")
ARMOUR_HEADERS = re.compile(r"\s*(?:[A-Za-z][A-Za-z0-9-]*:[^\n]*\n\s*)+")
SIGNED_TOKEN = re.compile(r"(?<![\w-])(eyJ[\w-]+)\.([\w-]+)\.([\w-]*)", re.ASCII)
BASE64_RUN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{48,}={0,2}")
LONG_HEX = re.compile(r"(?<![0-9A-Fa-f])(?:[0-9A-Fa-f]{2}){32,}(?![0-9A-Fa-f])")

#: Order among spans that start at the same place.
KINDS = ("assign", "access", "hex", "private_key", "signed_token", "encoded_key")

Span = tuple[int, str, int]


def decode64(text: str) -> bytes:
    """Bytes of standard or URL-safe base64, padded or not; empty if it isn't any."""
    plain = re.sub(r"[\s=]", "", text).translate(str.maketrans("-_", "+/"))
    try:
        return base64.b64decode(plain + "=" * (-len(plain) % 4), validate=True)
    except (binascii.Error, ValueError):
        return b""


def der_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents of consecutive DER values that fill ``data`` exactly."""
    items, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size > 0x80:
            wide = size & 0x7F
            if wide > 4 or at + wide > len(data):
                return None
            size, at = int.from_bytes(data[at : at + wide]), at + wide
        elif size == 0x80:
            return None
        if at + size > len(data):
            return None
        items.append((tag, data[at : at + size]))
        at += size
    return items


def is_key(data: bytes) -> bool:
    """Whether the bytes are a private key in DER or OpenSSH encoding.

    In DER a version comes first, then the secret octets, an algorithm before them,
    or the many integers of an RSA or DSA key.  An encrypted key is an algorithm and
    octets, and a key store a version 3 with two parts.  Certificates, public keys
    and signatures are built otherwise and are no secrets.
    """
    if data.startswith(b"openssh-key-v1\0"):
        at = 15
        for _ in range(3):
            at += 4 + int.from_bytes(data[at : at + 4])
        return at + 4 <= len(data)
    outer = der_items(data) if data[:1] == b"\x30" else None
    if not outer or len(outer) != 1:
        return False
    items = der_items(outer[0][1]) or []
    tags, first = bytes(tag for tag, _ in items), items[0][1] if items else b""
    if first in (b"\0", b"\1"):
        return tags.startswith((b"\x02\x04", b"\x02\x30\x04", b"\x02" * 6))
    return tags == b"\x30\x04" and first[:1] == b"\x06" or tags == b"\x02\x30\x30" and first == b"\3"


def is_armoured_key(body: str) -> bool:
    """Whether the text between a private key's armour lines holds a key.

    Line breaks and other characters may be escaped, as in JSON and env files.
    An encrypted key has no structure to check: its headers must say that it is
    encrypted, and its base64 must be sound.
    """
    plain = ESCAPE.sub(lambda m: chr(int(m[1], 16)) if m[1] else "/" if m[2] == "/" else "\n", body)
    headers = ARMOUR_HEADERS.match(plain)
    data = decode64(plain[headers.end() :] if headers else plain)
    return is_key(data) or bool(data and headers and re.search(r"Proc-Type:.*ENCRYPTED", headers[0]))


def is_token_header(text: str) -> bool:
    """Whether a base64 part decodes to a JSON object that names its algorithm."""
    try:
        header = json.loads(decode64(text))
    except ValueError:
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def plain_spans(text: str) -> list[Span]:
    """Spans found by pattern alone."""
    spans = []
    lower = text.lower()
    if any(word in lower for word in KEYWORDS):
        spans += [(m.start(), "assign", m.end()) for m in ASSIGNED.finditer(text) if len(m[1]) >= 12]
    if "AKIA" in text:
        spans += [(m.start(), "access", m.end()) for m in ACCESS_KEY.finditer(text)]
    return spans + [(m.start(), "hex", m.end()) for m in HEX_RUN.finditer(text)]


def confirmed_spans(text: str) -> list[Span]:
    """Spans whose decoded content has the structure of a key or signed token."""
    spans = []
    if "-----BEGIN" in text:
        spans += [(m.start(), "private_key", m.end()) for m in ARMOUR.finditer(text) if is_armoured_key(m[2])]
    if "eyJ" in text:
        spans += [(m.start(), "signed_token", m.end()) for m in SIGNED_TOKEN.finditer(text) if is_token_header(m[1])]
    spans += [(m.start(), "encoded_key", m.end()) for m in BASE64_RUN.finditer(text) if is_key(decode64(m[0]))]
    return spans + [
        (m.start(), "encoded_key", m.end()) for m in LONG_HEX.finditer(text) if is_key(bytes.fromhex(m[0]))
    ]


def find_secrets(text: str | None) -> list[Span]:
    """All spans (start, kind, end) of a text in code points, by start, then kind."""
    if not text:
        return []
    return sorted(plain_spans(text) + confirmed_spans(text), key=lambda s: (s[0], KINDS.index(s[1]), s[2]))


def listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, kind, end in spans)


def redact(text: str | None, mark: str = "[secret]") -> str | None:
    """The text with each secret replaced by a mark; touching spans share one."""
    if not text:
        return text
    parts, at = [], 0
    for start, _, end in find_secrets(text):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join(parts) + text[at:] if parts else text


def digest(text: str | None) -> tuple[int, int, int, str, str]:
    """Counts of the plain findings, their SHA-256 digest, and all spans listed."""
    spans = find_secrets(text)
    base = [s for s in spans if s[1] in KINDS[:3]]
    counts = [sum(s[1] == kind for s in base) for kind in KINDS[:3]]
    return (*counts, hashlib.sha256(listed(base).encode()).hexdigest(), listed(spans))


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: counts of the plain findings, a digest of them, and all spans.

    Null and empty texts have no spans.
    """
    return computed(
        spread(read_table(spark, folder, "documents").select("doc_id", "text")),
        "text",
        "n_assign long, n_access long, n_hex long, base_sha256 string, spans string",
        digest,
    )


def redact_documents(documents: DataFrame) -> DataFrame:
    """The same rows with the secrets in their texts replaced by a mark."""
    return computed(spread(documents), "text", "text string", lambda text: (redact(text),)).select(documents.columns)
