"""A wavelet matrix for rank, select and range count queries over a sequence (Claude and Navarro, 2012).

Each level stores one bit of every symbol, starting with the most significant. Symbols are stably partitioned by
that bit for the next level, zeros first. Equal symbols therefore end up contiguous, and tracing a position through
the levels gives the number of occurrences before it. All queries are vectorized over arrays of positions.
"""

from collections.abc import Sequence

import numpy as np


class BitVector:
    """A bit vector packed into 64-bit words, with a prefix popcount for each word."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        popcounts = np.bitwise_count(self._words).astype(np.int64)
        self._ones_before = np.cumsum(popcounts) - popcounts
        self.zeros = len(bits) - int(popcounts.sum())

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_indices = positions >> 6
        masks = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._ones_before[word_indices] + np.bitwise_count(
            self._words[word_indices] & masks
        )


class WaveletMatrix:
    """A sequence of symbols in ``[0, alphabet_size)``, stored in two bits per symbol per level."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels: dict[int, BitVector] = {}
        for bit in reversed(range((alphabet_size - 1).bit_length())):
            is_set = symbols & (1 << bit) != 0
            self._levels[bit] = BitVector(is_set)
            if bit:
                symbols = np.concatenate([symbols[~is_set], symbols[is_set]])

    def rank(self, symbols: Sequence[int], positions: np.ndarray) -> np.ndarray:
        """Count occurrences of any of ``symbols`` before each position."""
        start = np.zeros(1, np.int64)
        return sum(
            self._descend(symbol, positions) - self._descend(symbol, start)
            for symbol in symbols
        )

    def count(
        self, symbols: Sequence[int], starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Count occurrences of any of ``symbols`` in each range ``[start, end)``."""
        return self.rank(symbols, ends) - self.rank(symbols, starts)

    def select(
        self,
        symbols: Sequence[int],
        counts: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        """Return each range's first position p with ``count`` matching symbols in ``[start, p)``, or its end if none."""
        target_ranks, low, high = np.broadcast_arrays(
            self.rank(symbols, starts) + counts, starts, ends
        )
        while (is_active := low < high).any():
            mid = (low + high) // 2
            is_below_target = is_active & (self.rank(symbols, mid) < target_ranks)
            low = np.where(is_below_target, mid + 1, low)
            high = np.where(is_below_target, high, mid)
        return low

    def _descend(self, symbol: int, positions: np.ndarray) -> np.ndarray:
        for bit, level in self._levels.items():
            ones = level.rank(positions)
            positions = level.zeros + ones if symbol >> bit & 1 else positions - ones
        return positions
