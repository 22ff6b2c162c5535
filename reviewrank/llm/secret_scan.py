"""Scanning texts for credentials, with structural confirmation.

Plain patterns find assignments of secrets, access keys and long hex strings. Candidates
in base64 or hex are then decoded and parsed: a signed token must carry a JSON header that
names its algorithm, and a key must be a nest of ASN.1 elements whose lengths fit exactly and
whose fields are those of a private key, or an OpenSSH key with a fitting layout. Only what
parses is reported on top; certificates and public keys are no secrets.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import json
import re

import pyarrow as pa
from pyspark.sql import DataFrame

from reviewrank.llm.texts import map_texts

#: Plain patterns, in the order in which spans with one start are listed.
ASSIGN = re.compile(
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "jwt", "key")

#: A token's header opens with a brace, white space or none, and a quotation mark.
_SIGNED = re.compile(r"(?<![A-Za-z0-9_-])(e(?:y[AJ]|w[0ko])[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.([A-Za-z0-9_-]*)")
#: Line breaks may be written as in a JSON string.
_PEM = re.compile(
    r"-----BEGIN ([A-Z0-9 ]*PRIVATE KEY)-----(?:\s|\\+[nr])*+"
    r"(Proc-Type:[ ]*4,ENCRYPTED(?:\s|\\+[nr])++DEK-Info:[ ]*[A-Z0-9-]+,[0-9A-Fa-f]+)?"
    r"((?:[A-Za-z0-9+/=\s]++|\\+[nr])*+)-----END \1-----"
)
_BREAK = re.compile(r"\s+|\\+[nr]")
#: A key starts with a sequence (0x30), in base64 "M" and one of "A" to "P", or with OpenSSH's mark.
#: Base64 may go on over further lines.
_BARE = re.compile(
    r"(?:(?<![A-Za-z0-9+/])|(?<=\\[nr]))((?:M[A-P][A-Za-z0-9+/]{18}|b3BlbnNzaC1rZXktdjEA)[A-Za-z0-9+/]{28,}+={0,2})"
    r"((?:(?:\r?\n|(?:\\+r)?\\+n)[A-Za-z0-9+/]++={0,2})*+)"
)
_BARE_HEX = re.compile(r"(?<![0-9A-Fa-f])(?:30|6[Ff]70656[Ee]7373682[Dd])[0-9A-Fa-f]{62,}(?![0-9A-Fa-f])")
_LINE = re.compile(r"(?:\r?\n|(?:\\+r)?\\+n)([A-Za-z0-9+/]++)={0,2}")
_OPENSSH = b"openssh-key-v1\0"
#: Tags of ASN.1 elements.
_INTEGER, _OCTETS, _SEQUENCE = 0x02, 0x04, 0x30


def _json_header(part: str) -> bool:
    """Whether a token's first part decodes to a JSON object that names its algorithm."""
    try:
        header = json.loads(base64.urlsafe_b64decode(part + "=" * (-len(part) % 4)))
    except (ValueError, binascii.Error, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def _element(data: bytes, at: int, end: int) -> tuple[int, int, int] | None:
    """Tag, start and end of the content of the ASN.1 element at ``at``, or None if it does not fit."""
    if at + 2 > end:
        return None
    tag, size, start = data[at], data[at + 1], at + 2
    if size & 0x80:
        count = size & 0x7F
        if not 1 <= count <= 4 or start + count > end:
            return None
        size, start = int.from_bytes(data[start : start + count], "big"), start + count
    return (tag, start, start + size) if start + size <= end else None


def _nested(data: bytes) -> bool:
    """Whether ``data`` is one ASN.1 sequence whose elements fill it exactly and are those of a private key."""
    outer = _element(data, 0, len(data))
    if not outer or outer[0] != 0x30 or outer[2] != len(data):
        return False
    at, tags, sizes = outer[1], [], []
    while at < outer[2]:
        element = _element(data, at, outer[2])
        if not element:
            return False
        tags.append(element[0])
        sizes.append(element[2] - element[1])
        at = element[2]
    if tags == [_SEQUENCE, _OCTETS]:
        return True  # an algorithm and the encrypted key
    if len(tags) < 2 or tags[0] != _INTEGER or sizes[0] != 1:
        return False
    # After the version: an algorithm or a key store, an elliptic curve's key, or the numbers of an RSA or DSA key.
    return tags[1] in (_SEQUENCE, _OCTETS) or (len(tags) >= 6 and set(tags[:6]) == {_INTEGER})


def _is_key(data: bytes) -> bool:
    if data.startswith(_OPENSSH):
        size = int.from_bytes(data[len(_OPENSSH) : len(_OPENSSH) + 4], "big")
        return 0 < size <= len(data) - len(_OPENSSH) - 4
    return _nested(data)


def _key_size(data: bytes) -> int | None:
    """Bytes of the key that starts ``data`` by its own account, or None if it gives none."""
    if not data.startswith(_OPENSSH):
        outer = _element(data, 0, 2**32) if len(data) > 6 else None
        return outer and outer[2]
    # Cipher, derivation and its options, the number of keys, the public keys and the private part.
    at, left = len(_OPENSSH), 3
    for part in range(2):
        while left:
            at += 4 + int.from_bytes(data[at : at + 4], "big")
            left -= 1
            if at > len(data):
                return None
        if not part:
            left, at = 1 + int.from_bytes(data[at : at + 4], "big"), at + 4
    return at


def _decoded(text: str) -> bytes:
    try:
        digits = _BREAK.sub("", text).rstrip("=")
        return base64.b64decode(digits + "=" * (-len(digits) % 4), validate=True)
    except (ValueError, binascii.Error):
        return b""


def _bare_keys(text: str) -> list[tuple[int, int]]:
    """Spans of keys in base64 without a frame, on one line or several."""
    spans = []
    for m in _BARE.finditer(text):
        end = m.end(1)
        if m[2]:
            # The text may go on below the key, so the key ends where its own length says.
            digits = _BREAK.sub("", m[0]).partition("=")[0]
            size, held = _key_size(_decoded(digits[: len(digits) - (len(digits) % 4 == 1)])), len(m[1].rstrip("="))
            for line in _LINE.finditer(text, m.start(2), m.end(2)):
                if size is None or held * 3 // 4 >= size:
                    break
                end, held = line.end(), held + len(line[1])
        if _is_key(_decoded(text[m.start() : end])):
            spans.append((m.start(), end))
    return spans


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """Spans ``(start, end, kind)`` in code points, sorted by start and then by the order of ``KINDS``."""
    spans = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    spans += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    if "." in text:
        spans += [(m.start(), m.end(), "jwt") for m in _SIGNED.finditer(text) if _json_header(m[1])]
    # An encrypted body has no structure but whole cipher blocks.
    fits = lambda m: len(d := _decoded(m[3])) > 32 and len(d) % 8 == 0 if m[2] else _is_key(_decoded(m[3]))
    pem = [m.span() for m in _PEM.finditer(text) if fits(m)] if "-----BEGIN " in text else []
    bare = _bare_keys(text)
    if "30" in text or "70656" in text:
        bare += [m.span() for m in _BARE_HEX.finditer(text) if len(m[0]) % 2 == 0 and _is_key(bytes.fromhex(m[0]))]
    inside = lambda s: any(a <= s[0] and s[1] <= b for a, b in pem)
    spans += [(*s, "key") for s in [*pem, *(s for s in bare if not inside(s))]]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def scan_documents(docs: DataFrame) -> DataFrame:
    """Secrets in every whole text, one row per document, with or without any.

    Returns ``doc_id``, the counts ``n_assign``, ``n_access`` and ``n_hex``,
    ``base_sha256`` (of the plain patterns' spans) and ``spans`` (all spans), each span as
    ``kind:start:end`` with the end exclusive, joined by commas. A null text is empty.
    """

    def start():
        def run(texts):
            found = [find_secrets(t or "") for t in texts]
            listed = lambda spans: ",".join(f"{k}:{a}:{b}" for a, b, k in spans)
            counts = {f"n_{kind}": pa.array([sum(s[2] == kind for s in f) for f in found], pa.int64()) for kind in KINDS[:3]}
            base = [listed(s for s in f if s[2] in KINDS[:3]) for f in found]
            return counts | {
                "base_sha256": [hashlib.sha256(b.encode()).hexdigest() for b in base],
                "spans": pa.array([listed(f) for f in found], pa.string()),
            }

        return run

    return map_texts(docs, start, "n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string")
