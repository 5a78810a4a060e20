"""A wavelet matrix (Claude, Navarro and Ordóñez, 2015) with vectorized rank and select queries.

It stores a sequence of small integer symbols as one bit vector per symbol bit. Between levels, the symbols are
stably partitioned so that those with a zero bit come first. A rank query then takes two lookups per level,
regardless of the sequence length.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np


class BitVector:
    """Bits packed into 64-bit words, with the cumulative popcount before each word."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = np.append(
            0, np.cumsum(np.bitwise_count(self._words), dtype=np.int64)
        )
        self._n_zeros = len(bits) - self._ones_before[-1]

    def moved(self, positions: np.ndarray, bit: int) -> np.ndarray:
        """Map each position to the next level, within the partition of symbols that have the given bit."""
        word_idx = positions >> 6
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        n_ones = self._ones_before[word_idx] + np.bitwise_count(
            self._words[word_idx] & low_mask
        )
        return self._n_zeros + n_ones if bit else positions - n_ones


class WaveletMatrix:
    """A rank/select index over a sequence of symbols less than `2 ** n_bits`."""

    def __init__(self, symbols: np.ndarray, n_bits: int) -> None:
        self._levels: dict[int, BitVector] = {}
        for shift in reversed(range(n_bits)):
            bits = (symbols >> shift & 1).astype(bool)
            self._levels[shift] = BitVector(bits)
            if shift:
                symbols = np.concatenate([symbols[~bits], symbols[bits]])

    def rank(self, symbol: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Count the occurrences of `symbol` in each range [start, end)."""
        for shift, level in self._levels.items():
            starts = level.moved(starts, symbol >> shift & 1)
            ends = level.moved(ends, symbol >> shift & 1)
        return ends - starts

    def count(
        self, symbols: Iterable[int], starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Count the total occurrences of `symbols` in each range [start, end)."""
        return sum(self.rank(symbol, starts, ends) for symbol in symbols)

    def select(
        self,
        symbols: Sequence[int],
        starts: np.ndarray,
        ends: np.ndarray,
        counts: np.ndarray,
    ) -> np.ndarray:
        """Binary search each range for the first position preceded by `counts` occurrences of `symbols`.

        Occurrences are counted from the start of the range. If there are too few, return the end of the range.
        """
        low, high = starts, ends
        while (low < high).any():
            mid = (low + high) >> 1
            has_enough = self.count(symbols, starts, mid) >= counts
            low = np.where(has_enough, low, np.minimum(mid + 1, high))
            high = np.where(has_enough, mid, high)
        return low
