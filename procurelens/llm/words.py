"""Word and shingle hashes over whole Arrow text columns.

Words are hashed for a batch at once in numpy, straight from the UTF-8 bytes,
which is what lets every word of a large corpus be looked at in Python tasks.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = (9, 10, 11, 12, 13, 32)
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
BASE = 0x9E3779B97F4A7C15
SPREAD = np.uint64(0xD6E8FEB86659FD93)
STEP = 1 << 20


@dataclass(frozen=True)
class Reading:
    """How bytes are read: ``fold`` ignores the case of A-Z and ASCII punctuation."""

    fold: bool = False

    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        """A random value per byte, and which bytes separate words."""
        values = np.random.default_rng(7).integers(1, 2**63, 256).astype(np.uint64)
        gaps = np.zeros(256, bool)
        gaps[list(SPACES)] = True
        if self.fold:
            values[65:91] = values[97:123]
            gaps[list(PUNCTUATION)] = True
        return values, gaps


@lru_cache(maxsize=2)
def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse, modulo 2**64."""
    inverse = pow(BASE, -1, 2**64)
    out = []
    for factor in (BASE, inverse):
        steps = np.full(length, factor, np.uint64)
        steps[:1] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


def mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * SPREAD
    return hashes ^ (hashes >> np.uint64(29))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and where each text starts; null texts are empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def span_hashes(values: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each span of ``data``, given a value per byte and ordered spans."""
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + STEP, "right")))
        base, size = starts[at], ends[to - 1] - starts[at]
        up, down = powers(max(STEP, 1 << int(size - 1).bit_length()))
        total = np.zeros(size + 1, np.uint64)
        np.cumsum(values[data[base : base + size]] * up[:size], out=total[1:])
        hashes[at:to] = (total[ends[at:to] - base] - total[starts[at:to] - base]) * down[starts[at:to] - base]
        at = to
    return mixed(hashes)


def hashed_words(column: pa.Array, reading: Reading) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word of the column, and the index of each text's first word
    (with the number of words at the end)."""
    data, bounds = text_bytes(column)
    values, gaps = reading.tables()
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~gaps[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    return span_hashes(values, data, starts, ends), np.searchsorted(starts, bounds)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """A hash per run of ``size`` consecutive words."""
    n = max(0, len(words) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * np.uint64(BASE) + words[k : k + n]
    return mixed(out)


def within_texts(first: np.ndarray, size: int, count: int) -> np.ndarray:
    """Which of ``count`` shingles lie inside a single text."""
    ok = np.ones(count, bool)
    for k in range(1, size):
        cut = first[1:-1] - k
        ok[cut[(cut >= 0) & (cut < count)]] = False
    return ok
