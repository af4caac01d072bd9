"""Whole-batch text scans: lines, words and their fingerprints as numpy arrays.

Spark hands a task its documents as Arrow batches whose string column is one
buffer of UTF-8 bytes plus offsets. The helpers here work on that buffer for
many documents at once, so no operator loops over words or lines in Python.
White space means the six ASCII characters space, tab, line feed, vertical tab,
form feed and carriage return; all of them are single bytes in UTF-8.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer document is handled whole, alone.
SLICE_BYTES = 1 << 19

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_WINDOW_BASE = np.uint64(0xD6E8FEB86659FD93)


def _byte_codes(seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def _folded(codes: np.ndarray) -> np.ndarray:
    """The same codes with A-Z mapped to the codes of a-z."""
    out = codes.copy()
    out[65:91] = codes[97:123]
    return out


CODES = _byte_codes(11)
FOLDED_CODES = _folded(CODES)
SECOND_FOLDED_CODES = _folded(_byte_codes(12))

_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverse_powers
    if len(_powers) < n:
        size = max(n, SLICE_BYTES + 1)
        steps = np.full(size, _BASE, np.uint64)
        steps[0] = 1
        inverse = np.full(size, _BASE_INVERSE, np.uint64)
        inverse[0] = 1
        _powers, _inverse_powers = np.cumprod(steps), np.cumprod(inverse)
    return _powers, _inverse_powers


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread a fingerprint's entropy over all its bits."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xA0761D6478BD642F)
    return h ^ (h >> np.uint64(32))


def utf8_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offset of each text; null reads as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
        if isinstance(texts, pa.ChunkedArray):
            texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), offsets


@dataclass
class TextSlice:
    """Some consecutive documents of a batch: rows ``first`` to ``last`` (exclusive)."""

    first: int
    last: int
    buf: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return self.last - self.first

    def prefix_hash(self, codes: np.ndarray = CODES) -> np.ndarray:
        powers, _ = _power_tables(len(self.buf) + 1)
        out = np.zeros(len(self.buf) + 1, np.uint64)
        np.cumsum(codes[self.buf] * powers[: len(self.buf)], out=out[1:])
        return out

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many of the flagged bytes each text has."""
        total = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=total[1:])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def words(self, gap: np.ndarray = SPACE) -> Words:
        """Runs of bytes that aren't in ``gap``, none of which reaches over two texts."""
        space = gap[self.buf]
        starts, ends = ~space, ~space
        starts[1:] &= space[:-1]
        ends[:-1] &= space[1:]
        filled = self.offsets[:-1][self.offsets[1:] > self.offsets[:-1]]
        starts[filled] = ~space[filled]
        last = self.offsets[1:][self.offsets[1:] > self.offsets[:-1]] - 1
        ends[last] = ~space[last]
        first = np.flatnonzero(starts)
        bounds = np.searchsorted(first, self.offsets)
        return Words(first, np.flatnonzero(ends) + 1, bounds)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of each line, and the first line of each text (an empty text has one line)."""
        breaks = np.flatnonzero(self.buf == 10)
        ends = np.sort(np.concatenate([breaks, self.offsets[1:]]), kind="stable")
        counts = 1 + np.searchsorted(breaks, self.offsets[1:]) - np.searchsorted(breaks, self.offsets[:-1])
        bounds = np.concatenate([[0], np.cumsum(counts)])
        # a text that ends where the next one's first break stands: order is by text, so rebuild ends by text
        starts = np.empty(len(ends), np.int64)
        starts[1:] = ends[:-1] + 1
        starts[bounds[:-1]] = self.offsets[:-1]
        ends[bounds[1:] - 1] = self.offsets[1:]
        return starts, ends, bounds


def span_hash(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprint of each byte span, equal wherever the same bytes stand."""
    _, inverse = _power_tables(len(prefix))
    return mixed((prefix[ends] - prefix[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """Start and end byte of each word; text i has the words ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def windows(hashes: np.ndarray, text_of: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of each run of ``width`` words inside one text, and the index of its first word."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    out = hashes[:n].copy()
    for k in range(1, width):
        out *= _WINDOW_BASE
        out += hashes[k : k + n]
    inside = np.flatnonzero(text_of[:n] == text_of[width - 1 :])
    return mixed(out[inside]), inside


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a batch into runs of documents of about ``size`` bytes; no document is cut."""
    data, offsets = utf8_buffer(texts)
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield TextSlice(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of each run ``bounds[i]:bounds[i + 1]`` of rows; an empty run sums to 0."""
    shape = (len(bounds) - 1, *values.shape[1:])
    out = np.zeros(shape, values.dtype)
    filled = np.flatnonzero(bounds[1:] > bounds[:-1])
    if len(filled):
        out[filled] = np.add.reduceat(values, bounds[:-1][filled], axis=0)
    return out
