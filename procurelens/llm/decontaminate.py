"""Benchmark items hidden inside training documents.

An item counts as contained in a document when at least 80 % of its distinct
five-word shingles occur there.  Items are short and documents long, so a
document's own MinHash would say nothing about an item; the sketches are taken
from the items instead.  Items are partitioned by size, and each size class
keeps the smallest shingle hashes of its items, one more than an item may be
missing.  A document that contains an item therefore holds at least one hash of
its sketch, whatever the document's length, and no match is lost.  Each
candidate is then verified against all shingles of the item.

Items are the query set and documents stay where they are read: nothing is
shuffled, so a passage found in a third of all documents costs no more than any
other.  Items are sent to the tasks in blocks of bounded size, with one pass
over the documents per block.

An item of fewer than five words has no shingle; it counts as contained where all its
words stand in a row.

Defined results for odd input: null and empty documents contain nothing, and
items without a word are contained nowhere; repeated documents and repeated items are each reported; empty tables give an
empty result.  Letter case of A-Z and ASCII punctuation are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from procurelens.llm.words import Reading, hashed_words, shingles, within_texts

WORDS = 5
CONTAINED = 0.8
BLOCK_BYTES = 8 << 20
READING = Reading(fold=True)


def whole_items(words: np.ndarray, first: np.ndarray, size: int, items: list[tuple[int, int]]) -> list[list[int]]:
    """(row, item) for every item of ``size`` words that stands in a text."""
    runs = shingles(words, size)
    hashes = np.array([h for h, _ in items], np.uint64)
    at = np.flatnonzero(np.isin(runs, hashes) & within_texts(first, size, len(runs)))
    rows = np.searchsorted(first, at, "right") - 1
    pairs = [np.stack([own := np.unique(rows[runs[at] == h]), np.full(len(own), item)], axis=1) for h, item in items]
    return np.concatenate(pairs).tolist()


class ItemIndex:
    """Sketches and full shingle sets of one block of items."""

    def __init__(self, texts: list[str | None]) -> None:
        words, first = hashed_words(pa.array(texts, pa.large_string()), READING)
        spans = list(zip(first[:-1].tolist(), first[1:].tolist(), strict=True))
        self.sets = [np.unique(shingles(words[a:b], WORDS)) for a, b in spans]
        # Short items by their number of words: the hash of all of them, and the item.
        self.short: dict[int, list[tuple[int, int]]] = {}
        for number, (a, b) in enumerate(spans):
            if 0 < b - a < WORDS:
                self.short.setdefault(b - a, []).append((int(shingles(words[a:b], b - a)[0]), number))
        hashes, items = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for number, full in enumerate(self.sets):
            if len(full):
                largest = 1 << int(len(full) - 1).bit_length()
                missing = int((1 - CONTAINED) * largest + 1e-9)
                hashes.append(full[: missing + 1])
                items.append(np.full(len(hashes[-1]), number))
        order = np.argsort(joined := np.concatenate(hashes), kind="stable")
        self.hashes, self.items = joined[order], np.concatenate(items)[order]

    def find(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, item, containment) of every item contained in a text of the column."""
        words, first = hashed_words(column, READING)
        runs = shingles(words, WORDS)
        low = np.searchsorted(self.hashes, runs)
        known = np.zeros(len(runs), bool)
        if len(self.hashes):
            known = self.hashes[np.minimum(low, len(self.hashes) - 1)] == runs
            known &= within_texts(first, WORDS, len(runs))
        at = np.flatnonzero(known)
        rows = np.searchsorted(first, at, "right") - 1
        spans = np.searchsorted(self.hashes, runs[at], "right") - low[at]
        pick = np.repeat(low[at] - np.cumsum(spans) + spans, spans) + np.arange(spans.sum())
        pairs = np.unique(np.stack([np.repeat(rows, spans), self.items[pick]], axis=1), axis=0)
        found, row_before, own = [], -1, None
        for row, item in pairs.tolist():
            if row != row_before:
                own, row_before = np.unique(shingles(words[first[row] : first[row + 1]], WORDS)), row
            full = self.sets[item]
            place = np.minimum(np.searchsorted(own, full), len(own) - 1)
            share = float((own[place] == full).mean())
            if share >= CONTAINED:
                found.append((row, item, share))
        for size, items in self.short.items():
            found += [(row, item, 1.0) for row, item in whole_items(words, first, size, items)]
        columns = list(zip(*found, strict=True)) or [(), (), ()]
        return np.array(columns[0], np.int64), np.array(columns[1], np.int64), np.array(columns[2], float)


def item_blocks(items: DataFrame, key: str, text: str) -> Iterator[tuple[pa.Array, ItemIndex]]:
    """Keys and index of each block of items; a block holds about ``BLOCK_BYTES`` of text."""
    size = items.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    for number in range(blocks):
        block = items.where(F.pmod(F.xxhash64(key, text), F.lit(blocks)) == number).select(key, text).toArrow()
        yield block.column(0).combine_chunks(), ItemIndex(block.column(1).to_pylist())


def contained_items(
    docs: DataFrame,
    items: DataFrame,
    doc_key: str = "doc_id",
    item_key: str = "item_id",
    text: str = "text",
) -> DataFrame:
    """(doc_key, item_key, containment) for every item contained in a document."""
    schema = StructType(
        [docs.schema[doc_key], items.schema[item_key], StructField("containment", DoubleType())]
    )

    def finder(keys: pa.Array, index: ItemIndex) -> Callable:
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows, found, share = index.find(batch.column(1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), keys.take(pa.array(found)), pa.array(share)],
                    [doc_key, item_key, "containment"],
                )

        return find

    parts = [
        docs.select(doc_key, text).mapInArrow(finder(keys, index), schema)
        for keys, index in item_blocks(items, item_key, text)
    ]
    return reduce(DataFrame.union, parts)


def without_items(
    docs: DataFrame, items: DataFrame, item_key: str = "item_id", text: str = "text"
) -> DataFrame:
    """The documents that contain none of the items, all columns unchanged."""

    def keeper(index: ItemIndex) -> Callable:
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                clean[index.find(batch.column(text))[0]] = False
                yield batch.filter(pa.array(clean))

        return keep

    for _, index in item_blocks(items, item_key, text):
        docs = docs.mapInArrow(keeper(index), docs.schema)
    return docs
