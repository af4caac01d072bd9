"""Filters of keys that occur more than once."""

import numpy as np
import pytest

from yearloom.llm import repeats
from yearloom.llm.textscan import mixed


def test_filters_grow_with_the_corpus():
    assert repeats.filter_bits(0) == repeats.filter_bits(1 << 29) == 1 << 27
    assert repeats.filter_bits(5 << 30) == repeats.filter_bits(1 << 40) == 1 << 30


@pytest.mark.parametrize("size", [1 << 20, 10 << 20, 100 << 20])
def test_few_single_keys_are_let_through_at_any_size(monkeypatch, size):
    monkeypatch.setattr(repeats, "FILTER_BITS", 1 << 10)
    keys = mixed(np.arange(size // 85, dtype=np.uint64))
    bits = np.zeros(repeats.filter_bits(size) // 8, np.uint8)
    repeats._set(bits, keys)
    assert repeats.holds(bits, keys).all()
    others = mixed(np.arange(1 << 40, (1 << 40) + 100_000, dtype=np.uint64))
    assert repeats.holds(bits, others).mean() < 0.05


@pytest.mark.parametrize("bits", [1 << 27, 1 << 30])
def test_keys_seen_twice_are_held_in_filters_of_any_size(spark, bits):
    texts = spark.createDataFrame([("ab",), ("bc",), (None,), ("",), ("dd",)], "text string").repartition(3)
    found = repeats.seen_again_filter(texts, lambda part: mixed(part.buf.astype(np.uint64)), bits)
    assert len(found) == bits // 8 and repeats.text_bytes(texts) == 6
    assert repeats.holds(found, mixed(np.frombuffer(b"abcde", np.uint8).astype(np.uint64))).tolist() == [False, True, False, True, False]
