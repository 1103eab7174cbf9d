"""Fill-in-middle training examples: a text's middle moved to its end.

A text is a row of tokens: runs of the letters A to Z in either case, and single
other characters.  Two cuts between tokens, drawn from a digest of the text's key,
part it into prefix, middle and suffix.  The output holds them with a marker
before each, in one of two orders, so that a model learns to write the middle
from what stands around it:

- ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
- ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle
- ``plain``: the text as it is

Cuts are found without listing the tokens.  Every byte gets one of four classes:
first letter of a run, later letter, first byte of another character, further
byte.  A wavelet matrix over the classes of a block of texts counts each class up to any
byte; two counts together are the tokens begun so far, and bisection on them
finds the cuts of all texts of the block at once.

Defined results for odd input: a null text is an empty one; empty texts, and
texts that hold a marker, stay plain; a null key draws like an empty one, and
repeated rows draw alike; other columns are not looked at; an empty table gives
an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType, StructField, StructType

from procurelens.llm.wavelet import WaveletMatrix
from procurelens.llm.words import text_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
LATER_LETTER, FIRST_LETTER, OTHER, FURTHER_BYTE = range(4)
BLOCK_BYTES = 4 << 20
CUTS = ("n_tokens", "prefix_chars", "middle_chars")


def byte_classes(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The class of every byte of texts that start at ``bounds``."""
    letter = (data | 32) - np.uint8(97) < 26
    later = np.zeros(len(data), bool)
    later[1:] = letter[:-1]
    later[bounds[bounds < len(data)]] = False
    other = np.where((data & 0xC0) == 0x80, np.uint8(FURTHER_BYTE), np.uint8(OTHER))
    return np.where(letter, np.where(later, np.uint8(LATER_LETTER), np.uint8(FIRST_LETTER)), other)


def block_cuts(data: np.ndarray, bounds: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """(tokens, characters of the prefix, characters of the middle) of every text.

    ``draws`` has two numbers per text; modulo the number of places between
    tokens, both ends included, they are the cuts."""
    matrix = WaveletMatrix(byte_classes(data, bounds[:-1]), 2)

    def tokens(at: np.ndarray) -> np.ndarray:
        return matrix.rank(FIRST_LETTER, at) + matrix.rank(OTHER, at)

    def characters(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return end - start - matrix.rank(FURTHER_BYTE, end) + matrix.rank(FURTHER_BYTE, start)

    start, end = bounds[:-1], bounds[1:]
    before = tokens(start)
    count = tokens(end) - before
    units = np.sort(draws % (count + 1), axis=0)
    # A cut after u tokens lies before the first byte by which more than u have begun.
    low, high = np.array([start, start]), np.array([end, end])
    while (searched := low < high).any():
        middle = (low + high) // 2
        past = tokens(np.minimum(middle + 1, end)) - before > units
        high = np.where(searched & past, middle, high)
        low = np.where(searched & ~past, middle + 1, low)
    return np.stack([count, characters(start, low[0]), characters(low[0], low[1])])


@arrow_udf(StructType([StructField(name, LongType()) for name in CUTS]))
def cuts(text: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    data, bounds = text_bytes(text)
    draws = np.stack([first.to_numpy(), second.to_numpy()])
    parts, row = [np.zeros((3, 0), np.int64)], 0
    while row < len(text):
        to = max(row + 1, int(np.searchsorted(bounds, bounds[row] + BLOCK_BYTES, "right")) - 1)
        own = bounds[row : to + 1]
        parts.append(block_cuts(data[own[0] : own[-1]], own - own[0], draws[:, row:to]))
        row = to
    found = np.concatenate(parts, axis=1)
    return pa.StructArray.from_arrays([pa.array(column) for column in found], list(CUTS))


def draws(key: Column, seed: str) -> list[Column]:
    """Four numbers below 2**32 that depend on the key and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]


def infill_examples(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    seed: str = "1",
    moved_percent: int = 90,
    spm_percent: int = 20,
) -> DataFrame:
    """(key, n_tokens, form, prefix_chars, middle_chars, output) for every row.

    ``moved_percent`` of the texts lose their middle, ``spm_percent`` of these in
    the order ``spm``.  Characters are code points; plain texts have none.
    """
    body = F.coalesce(text, F.lit(""))
    first, second, moved, order = draws(F.col(key), seed)
    marked = F.lit(False)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains("body", F.lit(marker))
    drawn = docs.select(key, body.alias("body"), *[
        draw.alias(name) for draw, name in ((first, "first"), (second, "second"), (moved, "moved"), (order, "order"))
    ])
    cut = drawn.select(
        key,
        "body",
        cuts("body", "first", "second").alias("cuts"),
        F.when((F.col("body") == "") | marked | (F.col("moved") % 100 >= moved_percent), "plain")
        .when(F.col("order") % 100 < spm_percent, "spm")
        .otherwise("psm")
        .alias("form"),
    )
    before, inside = F.col("cuts.prefix_chars").cast("int"), F.col("cuts.middle_chars").cast("int")
    prefix = F.concat(F.lit(PREFIX), F.substring("body", F.lit(1), before))
    suffix = F.concat(F.lit(SUFFIX), F.substring("body", before + inside + 1, F.length("body")))
    middle = F.concat(F.lit(MIDDLE), F.substring("body", before + 1, inside))
    changed = F.col("form") != "plain"
    return cut.select(
        key,
        "cuts.n_tokens",
        "form",
        F.when(changed, F.col("cuts.prefix_chars")).alias("prefix_chars"),
        F.when(changed, F.col("cuts.middle_chars")).alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
        .when(F.col("form") == "spm", F.concat(suffix, prefix, middle))
        .otherwise(F.col("body"))
        .alias("output"),
    )


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    parts = F.split(output, "<[PSM]>")
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )
