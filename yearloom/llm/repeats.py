"""Which fingerprints occur more than once in a corpus, by two Bloom filters.

Each task fills one filter with what it has seen and another with what it has seen
again. Merged over all tasks, the second filter holds everything that occurs at
least twice, and a few things that don't; whoever uses it counts exactly what it
lets through. Filters grow with the corpus up to a fixed bound. A corpus beyond that lets
more through, and no result changes.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearloom.llm.textscan import TextSlice, slices

#: Bits of the smallest filter, 16 MB, and of the largest, 128 MB, which is also the most that is broadcast.
FILTER_BITS = 1 << 27
MOST_FILTER_BITS = 1 << 30
#: Bytes of text for each bit of a filter. With a key for every 85 bytes or more, less
#: than one in twenty that occurs once is let through.
BYTES_PER_BIT = 8
#: Bits of the pieces in which filters are merged.
SEGMENT_BITS = 1 << 21


def text_bytes(texts: DataFrame) -> int:
    """UTF-8 bytes of all values of ``text``."""
    return texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0


def filter_bits(size: int) -> int:
    """Bits of a filter for keys of ``size`` bytes of text, a power of two."""
    return min(max(1 << (size // BYTES_PER_BIT).bit_length(), FILTER_BITS), MOST_FILTER_BITS)


def _bits(keys: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The two places of each key in a filter of ``size`` bits: its lowest bits and its highest."""
    return (keys & np.uint64(size - 1)).astype(np.int64), (keys >> np.uint64(65 - size.bit_length())).astype(np.int64)


def _set(bits: np.ndarray, keys: np.ndarray) -> None:
    for at in _bits(keys, 8 * len(bits)):
        np.bitwise_or.at(bits, at >> 3, (1 << (at & 7)).astype(np.uint8))


def holds(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    one, two = _bits(keys, 8 * len(bits))
    return ((bits[one >> 3] >> (one & 7)) & (bits[two >> 3] >> (two & 7)) & 1).astype(bool)


def _merge_filters(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    once, again = np.zeros(SEGMENT_BITS // 8, np.uint8), np.zeros(SEGMENT_BITS // 8, np.uint8)
    for batch in batches:
        for i in range(batch.num_rows):
            new = np.frombuffer(zlib.decompress(batch.column("once")[i].as_py()), np.uint8)
            again |= np.frombuffer(zlib.decompress(batch.column("again")[i].as_py()), np.uint8) | (once & new)
            once |= new
    merged = pa.array([zlib.compress(again.tobytes(), 1)], pa.binary())
    yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()]), merged], ["segment", "again"])


def seen_again_filter(texts: DataFrame, keys_of: Callable[[TextSlice], np.ndarray], n_bits: int) -> np.ndarray:
    """The ``n_bits`` bits (see :func:`filter_bits`) of the keys that ``keys_of`` finds at least twice over all rows of ``text``."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, again = np.zeros(n_bits // 8, np.uint8), np.zeros(n_bits // 8, np.uint8)
        for batch in batches:
            for part in slices(batch.column("text")):
                keys, copies = np.unique(keys_of(part), return_counts=True)
                _set(again, keys[(copies > 1) | holds(once, keys)])
                _set(once, keys)
        size = SEGMENT_BITS // 8
        for i in range(n_bits // SEGMENT_BITS):
            own = slice(i * size, (i + 1) * size)
            if once[own].any():
                pair = [pa.array([zlib.compress(x[own].tobytes(), 1)], pa.binary()) for x in (once, again)]
                yield pa.RecordBatch.from_arrays([pa.array([i]), *pair], ["segment", "once", "again"])

    merged = texts.mapInArrow(fill, "segment long, once binary, again binary").groupBy("segment").applyInArrow(_merge_filters, "segment long, again binary")
    bits = np.zeros(n_bits // 8, np.uint8)
    for row in merged.toLocalIterator():
        own = np.frombuffer(zlib.decompress(row.again), np.uint8)
        bits[row.segment * len(own) : (row.segment + 1) * len(own)] = own
    return bits


def member_filter(keys: DataFrame) -> np.ndarray:
    """Bits of all values of the one long column of ``keys``, for use with :func:`holds`."""
    size = SEGMENT_BITS // 8

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(FILTER_BITS // 8, np.uint8)
        for batch in batches:
            _set(bits, batch.column(0).to_numpy().view(np.uint64))
        filled = np.flatnonzero(bits.reshape(-1, size).any(1))
        data = [zlib.compress(bits[i * size : (i + 1) * size].tobytes(), 1) for i in filled]
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(data, pa.binary())], ["segment", "bits"])

    def merge(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(size, np.uint8)
        for batch in batches:
            for data in batch.column("bits"):
                bits |= np.frombuffer(zlib.decompress(data.as_py()), np.uint8)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()]), pa.array([bits.tobytes()], pa.binary())], ["segment", "bits"])

    schema = "segment long, bits binary"
    every = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in keys.mapInArrow(fill, schema).groupBy("segment").applyInArrow(merge, schema).toLocalIterator():
        every[row.segment * size : (row.segment + 1) * size] = np.frombuffer(row.bits, np.uint8)
    return every
