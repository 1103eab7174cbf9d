"""Splitting text into the pre-tokens of a byte-level BPE, with numpy.

The split pattern is

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Its alternatives follow the runs of letters, numbers, white space and other
characters, so the cuts of a whole batch of texts are found at once.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import numpy as np

LETTER, NUMBER, SPACE, OTHER = range(4)
# Characters with the Unicode property White_Space.
WHITE_SPACE = (
    *range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
)
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")


@lru_cache(maxsize=1)
def kinds() -> np.ndarray:
    """The run kind of every code point."""
    by_category = {"L": LETTER, "N": NUMBER}
    table = np.fromiter(
        (by_category.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000
    )
    table[list(WHITE_SPACE)] = SPACE
    return table


def starts(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where pre-tokens start, given code points and the start of each text."""
    n = len(codes)
    kind = kinds()[codes]
    new_text = np.zeros(n + 1, bool)
    new_text[first] = True
    start = new_text[:n].copy()
    start[1:] |= kind[1:] != kind[:-1]
    # The last white space before other text stands alone or, if a space, joins it.
    last = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~new_text[1:n])
    start[last] = True
    start[last[codes[last] == 32] + 1] = False
    padded = np.concatenate([codes, np.zeros(3, codes.dtype)])
    ends = np.concatenate([new_text, np.ones(3, bool)])
    marks = np.flatnonzero(start & (codes == 39))
    for ending in ENDINGS:
        fits = np.ones(len(marks), bool)
        for k, letter in enumerate(ending, 1):
            fits &= (padded[marks + k] == ord(letter)) & ~ends[marks + k]
        hit = marks[fits]
        start[hit + 1] = False
        after = hit + 1 + len(ending)
        start[after[after < n]] = True
    return np.flatnonzero(start)
