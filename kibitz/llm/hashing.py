"""Fingerprints of words and byte ranges of a text, computed with whole-array operations.

A text's bytes get a polynomial prefix sum modulo 2**64, from which the fingerprint of
any range follows with one subtraction and one multiplication. Two equal ranges always
have equal fingerprints, wherever they lie; different ones differ but for a chance of
about one in 2**56.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(
    1, 2**64, size=256, dtype=np.uint64)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: True for space, tab, line feed, vertical tab, form feed and carriage return.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(1 << 16, 1 << (n - 1).bit_length())
        steps = np.full(size, _BASE, dtype=np.uint64)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
        steps[1:] = np.uint64(pow(_BASE, -1, 2**64))
        _inverses = np.multiply.accumulate(steps)
    return _powers[:n], _inverses[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit value (one to one)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


class RangeHashes:
    """Fingerprints of ranges of one byte array."""

    def __init__(self, data: np.ndarray, values: np.ndarray = _BYTE_VALUES):
        """``values``: a random 64-bit value for each possible element of ``data``."""
        powers, self._inverse = _power_tables(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(values[data] * powers[:-1], out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Fingerprints of the ranges [start, end)."""
        return (self._sums[end] - self._sums[start]) * self._inverse[start]

    def grams(self, k: int) -> np.ndarray:
        """Fingerprints of all ranges of ``k`` bytes, by start."""
        return (self._sums[k:] - self._sums[:-k]) * self._inverse[:len(self._sums) - k]


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words of a text: maximal runs without white space."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~IS_SPACE[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[0::2], edges[1::2]


def word_hashes(data: np.ndarray, lower: bool = False) -> np.ndarray:
    """The fingerprint of every word, in order; ``lower`` ignores the case of A-Z."""
    if lower:
        data = LOWER[data]
    starts, ends = word_bounds(data)
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    return mix(RangeHashes(data).of(starts, ends))


def sequence_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Fingerprints of all runs of ``n`` words, by first word."""
    if len(words) < n:
        return np.empty(0, dtype=np.uint64)
    found = words[:len(words) - n + 1].copy()
    for k in range(1, n):
        found = mix(found * np.uint64(0x2545F4914F6CDD1D) + words[k:len(words) - n + 1 + k])
    return found


def text_bytes(text: str | None) -> np.ndarray:
    """UTF-8 bytes of a text; a null is an empty text."""
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
