"""A wavelet matrix: how often each symbol occurs before any position of a sequence."""

from __future__ import annotations

import numpy as np


class Bits:
    """A packed row of bits that counts the ones before any position."""

    def __init__(self, bits: np.ndarray) -> None:
        self.packed = np.append(np.packbits(bits), np.uint8(0))
        self.before = np.zeros(len(self.packed) + 1, np.int64)
        np.cumsum(np.bitwise_count(self.packed), out=self.before[1:])

    def ones(self, at: np.ndarray) -> np.ndarray:
        byte, rest = at >> 3, at & 7
        return self.before[byte] + np.bitwise_count(self.packed[byte].astype(np.uint16) >> (8 - rest))


class WaveletMatrix:
    """Symbols below 2**levels, one row of bits per level.

    Each level sorts the sequence by one bit, zeros first, so a symbol's
    occurrences stay together; following both ends of a prefix through the levels
    leaves a range as long as the symbol's count.  Positions may be arrays, which
    are then all looked up at once.
    """

    def __init__(self, symbols: np.ndarray, levels: int) -> None:
        self.rows: list[tuple[int, Bits, int]] = []
        for level in reversed(range(levels)):
            bits = (symbols >> level & 1).astype(bool)
            self.rows.append((level, Bits(bits), len(bits) - int(np.count_nonzero(bits))))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])

    def rank(self, symbol: int, at: np.ndarray) -> np.ndarray:
        """How many of the first ``at`` symbols equal ``symbol``."""
        start, end = np.zeros(1, np.int64), np.asarray(at, np.int64)
        for level, bits, zeros in self.rows:
            if symbol >> level & 1:
                start, end = zeros + bits.ones(start), zeros + bits.ones(end)
            else:
                start, end = start - bits.ones(start), end - bits.ones(end)
        return end - start
