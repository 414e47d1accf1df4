"""Rank queries over a sequence of small symbols.

A wavelet matrix stores one bit of every symbol on each level and moves the
symbols with a 0 before those with a 1 from level to level.  How often a symbol
occurs before a position then takes one look into a bit vector per level,
however long the sequence is.
"""

from __future__ import annotations

import numpy as np


class _Bits:
    """A bit vector with the number of ones before every 64-bit word."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.concatenate([packed, np.zeros(8 + -len(packed) % 8, np.uint8)]).view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words[:-1]), dtype=np.int64)])
        self.zeros = len(bits) - int(self.before[-1])

    def ones(self, ends: np.ndarray) -> np.ndarray:
        """How many of the first ``ends`` bits are set."""
        word, bit = ends >> 6, (ends & 63).astype(np.uint64)
        below = (np.uint64(1) << bit) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class WaveletMatrix:
    """Counts of symbols below 2^bits in any prefix of a sequence."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for shift in reversed(range(bits)):
            ones = (symbols >> shift & 1).astype(bool)
            self.levels.append((shift, _Bits(ones)))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: int, ends: np.ndarray) -> np.ndarray:
        """How many of the first ``ends`` symbols are ``symbol``, for each of ``ends``."""
        low, high = np.zeros(1, np.int64), np.asarray(ends, np.int64)
        for shift, bits in self.levels:
            ones_low, ones_high = bits.ones(low), bits.ones(high)
            if symbol >> shift & 1:
                low, high = bits.zeros + ones_low, bits.zeros + ones_high
            else:
                low, high = low - ones_low, high - ones_high
        return high - low

    def count(self, symbols: tuple[int, ...], ends: np.ndarray) -> np.ndarray:
        """How many of the first ``ends`` symbols are among ``symbols``."""
        return sum(self.rank(s, ends) for s in symbols)

    def locate(self, symbols: tuple[int, ...], wanted: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The furthest position of each range up to which it holds ``wanted`` of ``symbols``, found by bisection."""
        low, high = starts, ends
        wanted = wanted + self.count(symbols, starts)
        while (low < high).any():
            middle = (low + high + 1) >> 1
            fits = self.count(symbols, middle) <= wanted
            low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
        return low
