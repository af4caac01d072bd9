"""Secret scan: pattern matches, and encoded keys and tokens proven by their structure.

Three plain patterns find assignments to a secret's name, access key ids and long
hexadecimal strings. Beyond these, anything that looks like base64 or hexadecimal
data is decoded, and is reported only if what comes out is built like a secret:

``key``    nested ASN.1 elements whose lengths add up (private and public keys, in
           PEM, bare base64 or hexadecimal), or length-prefixed SSH key fields;
           base64 may be cut into lines, whose ends may be written as ``\\n``
``signed`` a token of three parts whose header is a JSON object that names an
           algorithm
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import json
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from yearloom.llm.textscan import TextSlice, slices

ASSIGNMENT = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEXADECIMAL = re.compile(r"[0-9a-f]{16,}")
ANY_HEXADECIMAL = re.compile(r"[0-9A-Fa-f]{16,}")
KINDS = ("assign", "access", "hex", "key", "signed")

PEM = re.compile(r"-----BEGIN ([A-Z0-9 ]+)-----((?:[A-Za-z0-9+/=\s]++|\\+[nr])++)-----END \1-----")
ENCODED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{40,}={0,2}")
#: What an ASN.1 sequence or an SSH key begins with in base64, at the start of a line or after anything else.
KEY_START = re.compile(
    r"[AMb](?:(?<![A-Za-z0-9+/_-].)|(?<=\\[nr].))(?:(?<=M)[A-I]|(?<=A)AAA[B-Z]|(?<=b)3BlbnNzaC1r)[A-Za-z0-9+/_-]{28,}"
)
LINE_END = re.compile(r"[\x20\t]*(?:\r?\n|(?:\\+r)?\\+n)[\x20\t]*")
LINES = re.compile(rf"[A-Za-z0-9+/_-]++(?:{LINE_END.pattern}[A-Za-z0-9+/_-]++)*+")
PADDING = re.compile("={0,2}")
SIGNED = re.compile(r"(?<![A-Za-z0-9_-])(e[wy][A-Za-z0-9_-]{6,})\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
SSH_KEY_TYPES = (b"ssh-", b"ecdsa-sha2-", b"sk-")
OPENSSH = b"openssh-key-v1\x00"

_HEX = np.zeros(256, bool)
_HEX[list(b"0123456789abcdefABCDEF")] = True
_BASE64 = np.zeros(256, bool)
_BASE64[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-")] = True


def _decoded(text: str) -> bytes:
    """Bytes of standard or URL-safe base64, line ends, white space and padding aside; empty if it's neither."""
    plain = re.sub(r"\s|\\+[nr]", "", text).rstrip("=").translate(str.maketrans("-_", "+/"))
    try:
        return base64.b64decode(plain + "=" * (-len(plain) % 4), validate=True)
    except (binascii.Error, ValueError):
        return b""


def _elements(data: bytes, start: int, end: int) -> list[tuple[int, int, int]] | None:
    """Tag, start and end of the ASN.1 elements that fill ``data[start:end]`` exactly."""
    found = []
    while start < end:
        if start + 2 > end:
            return None
        tag, size, start = data[start], data[start + 1], start + 2
        if size >= 0x80:
            more = size & 0x7F
            if not 1 <= more <= 4 or start + more > end:
                return None
            size, start = int.from_bytes(data[start : start + more]), start + more
        if start + size > end:
            return None
        found.append((tag, start, start + size))
        start += size
    return found


def is_asn1_key(data: bytes, start: int = 0, end: int | None = None) -> bool:
    """One sequence that fills ``data[start:end]``, of at least two elements, a number or a sequence first."""
    outer = _elements(data, start, len(data) if end is None else end) if data[start : start + 1] == b"\x30" else None
    if not outer or len(outer) != 1:
        return False
    inner = _elements(data, *outer[0][1:])
    if not inner or len(inner) < 2 or inner[0][0] not in (0x02, 0x30):
        return False
    return all(_elements(data, start, end) is not None for tag, start, end in inner if tag == 0x30)


def is_ssh_key(data: bytes) -> bool:
    """Length-prefixed fields that fill the data, the first of which names a key type."""
    if data.startswith(OPENSSH):
        return True
    at, fields = 0, []
    while at + 4 <= len(data):
        size = int.from_bytes(data[at : at + 4])
        fields.append(data[at + 4 : at + 4 + size])
        at += 4 + size
    return at == len(data) and len(fields) >= 2 and fields[0].startswith(SSH_KEY_TYPES)


class _Lines:
    """Base64 characters in consecutive lines, each decoded once however many keys may begin there."""

    def __init__(self, text: str, start: int) -> None:
        self.end = LINES.match(text, start).end()
        breaks = [m.span() for m in LINE_END.finditer(text, start, self.end)]
        self.starts = [start, *(after for _, after in breaks)]
        self.ends = [*(before for before, _ in breaks), self.end]
        self.plain = "".join(text[a:b] for a, b in zip(self.starts, self.ends, strict=True))
        #: Characters up to the end of each line.
        self.sizes = np.cumsum(np.subtract(self.ends, self.starts)).tolist()
        self._bytes: dict[int, bytes] = {}

    def key_end(self, start: int) -> int:
        """Where the key that begins at ``start`` ends, at the end of a line; 0 if there is none."""
        line = bisect_right(self.starts, start) - 1
        first = self.sizes[line] - (self.ends[line] - start)
        shift = first % 4
        if shift not in self._bytes:
            rest = len(self.plain) - shift
            self._bytes[shift] = _decoded(self.plain[shift : shift + rest - (rest % 4 == 1)])
        data, at = self._bytes[shift], first // 4 * 3
        for end in _key_ends(data, at):
            last = first - (at - end) * 4 // 3
            line = bisect_left(self.sizes, last)
            if self.sizes[line] == last:
                return self.ends[line]
        return 0


def _key_ends(data: bytes, at: int) -> Iterator[int]:
    """Where the key that begins at ``data[at]`` may end, by the lengths written in it."""
    if data[at : at + 1] == b"\x30" and at + 6 <= len(data):
        more = data[at + 1] & 0x7F if data[at + 1] >= 0x80 else 0
        end = at + 2 + more + (int.from_bytes(data[at + 2 : at + 2 + more]) if more else data[at + 1])
        if end <= len(data) and is_asn1_key(data, at, end):
            yield end
        return
    bare = not data.startswith(OPENSSH, at)
    if bare and not data.startswith(SSH_KEY_TYPES, at + 4):
        return
    at += 0 if bare else len(OPENSSH)
    fields = 0
    while at + 4 <= len(data) and (bare or fields < 5):
        # in the longer form the number of keys, always one, stands after the third field
        at += 4 * (not bare and fields == 3)
        at += 4 + int.from_bytes(data[at : at + 4])
        fields += 1
        if at <= len(data) and (fields >= 2 if bare else fields == 5):
            yield at


def is_signed_header(part: str) -> bool:
    """A JSON object that names its algorithm."""
    try:
        header = json.loads(_decoded(part))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of every secret, sorted; kinds index ``KINDS``, offsets are code points."""
    found = {(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if len(m[1]) >= 12}
    found |= {(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text) if m.end() - m.start() >= 18}
    for m in HEXADECIMAL.finditer(text):
        found.add((m.start(), 2, m.end()))
        if len(m[0]) % 2 == 0 and is_asn1_key(bytes.fromhex(m[0])):
            found.add((m.start(), 3, m.end()))
    for m in ANY_HEXADECIMAL.finditer(text):
        if len(m[0]) % 2 == 0 and is_asn1_key(bytes.fromhex(m[0])):
            found.add((m.start(), 3, m.end()))
    marked = []
    for m in PEM.finditer(text):
        data = _decoded(m[2])
        if is_asn1_key(data) or is_ssh_key(data):
            found.add((m.start(), 3, m.end()))
            marked.append(m.span())
    lines, within = None, 0
    for m in KEY_START.finditer(text):
        before = bisect_left(marked, m.span()) - 1
        if m.start() < within or before >= 0 and m.start() < marked[before][1]:
            continue
        if lines is None or m.start() >= lines.end:
            lines = _Lines(text, m.start())
        if within := lines.key_end(m.start()):
            found.add((m.start(), 3, PADDING.match(text, within).end()))
    for m in ENCODED.finditer(text):
        data = _decoded(m[0])
        if is_asn1_key(data) or is_ssh_key(data):
            found.add((m.start(), 3, m.end()))
    found |= {(m.start(), 4, m.end()) for m in SIGNED.finditer(text) if is_signed_header(m[1])}
    return sorted(found)


def _long_runs(part: TextSlice, alphabet: np.ndarray, least: int) -> np.ndarray:
    """Marks the bytes of each run of at least ``least`` bytes of an alphabet."""
    inside = np.zeros(len(part.buf) + 2, np.int8)
    inside[1:-1] = alphabet[part.buf]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    long = ends - starts >= least
    marks = np.zeros(len(part.buf) + 1, np.int8)
    marks[starts[long]] = 1
    marks[ends[long]] = -1
    return np.cumsum(marks[:-1], dtype=np.int8).astype(bool)


def _worth_reading(part: TextSlice) -> np.ndarray:
    """Texts that hold what every pattern needs: a colon or equals sign, ``AKIA``, a long run or a dotted token."""
    buf = part.buf
    marks = (buf == 58) | (buf == 61) | _dotted_tokens(buf)
    at = np.flatnonzero(buf[: max(len(buf) - 3, 0)] == 65)
    marks[at[(buf[at + 1] == 75) & (buf[at + 2] == 73) & (buf[at + 3] == 65)]] = True
    return part.per_text(marks | _long_runs(part, _HEX, 16) | _long_runs(part, _BASE64, 40)) > 0


def _dotted_tokens(buf: np.ndarray) -> np.ndarray:
    """Points between two base64 characters, as in a signed token."""
    out = np.zeros(len(buf), bool)
    dots = np.flatnonzero(buf[1:-1] == 46) + 1 if len(buf) > 2 else np.zeros(0, np.int64)
    out[dots[_BASE64[buf[dots - 1]] & _BASE64[buf[dots + 1]]]] = True
    return out


def scan_secrets(documents: DataFrame) -> DataFrame:
    """Secrets of every document: ``doc_id, n_assign, n_access, n_hex, n_key, n_signed, base_sha256, spans``.

    ``spans`` lists ``kind:start:end`` in code points (end exclusive), by start and
    then kind, joined with commas; ``base_sha256`` is the digest of that list with
    the three pattern kinds alone. A null text reads as empty. One row for each
    input row; other columns are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = hashlib.sha256(b"").hexdigest()
        for batch in batches:
            for part in slices(batch.column("text")):
                counts = np.zeros((len(part), len(KINDS)), np.int64)
                digests, spans = [nothing] * len(part), [""] * len(part)
                for i in np.flatnonzero(_worth_reading(part)):
                    found = find_secrets(part.buf[part.offsets[i] : part.offsets[i + 1]].tobytes().decode("utf-8", "replace"))
                    written = [f"{KINDS[kind]}:{start}:{end}" for start, kind, end in found]
                    for _, kind, _ in found:
                        counts[i, kind] += 1
                    spans[i] = ",".join(written)
                    base = ",".join(x for x, (_, kind, _) in zip(written, found, strict=True) if kind < 3)
                    digests[i] = hashlib.sha256(base.encode()).hexdigest()
                columns = [batch.column("doc_id").slice(part.first, len(part)), *map(pa.array, counts.T.copy())]
                names = ["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(digests), pa.array(spans)], names)

    kind = documents.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"n_{name} long" for name in KINDS)
    return documents.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, {counts}, base_sha256 string, spans string")


def corpus_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document."""
    return scan_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))
