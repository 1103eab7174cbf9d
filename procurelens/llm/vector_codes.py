"""Short codes for vectors: each part of a vector by its nearest codebook entry.

Components become whole numbers, so that results do not depend on the order in which tasks
add them up.  A vector is cut into equal parts, and every part position has a
codebook of its own.  Rounds of assigning parts and averaging them fit the
codebooks; a task returns one sum per entry, so nothing that grows with the
table is shuffled or reaches the driver.

Nearest entries are found by walking between entries.  Every entry has a list of
all others, nearest first.  A search goes down the list of its best entry so far,
jumps to the list of any nearer one it meets, skips what it has visited, and
stops at a neighbour more than twice as far from the entry as the searched part
is: by the triangle inequality, no later one can be nearer to the part.

Defined results for odd input: vectors that are null, empty, or hold null or
non-finite components are dropped, and so are those that differ in length from
the first by key; a length that the parts do not divide is filled up with zeros;
components are held within 2**19 on either side; repeated rows all count; null
keys come last; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from procurelens.llm.stored import stored
from procurelens.llm.vectors import finite, first_length, matrix

STEPS = 256
LARGEST = 1 << 27
SEARCHED_AT_ONCE = 1 << 14


def squared(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return ((left - right) ** 2).sum(axis=-1)


class Codebook:
    """Entries with their neighbours, nearest first."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries
        gaps = squared(entries[:, None], entries[None])
        self.near = np.argsort(gaps, axis=1, kind="stable")
        self.gaps = np.take_along_axis(gaps, self.near, axis=1)

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry to every part, the first of several, and its squared distance."""
        starts = range(0, max(1, len(parts)), SEARCHED_AT_ONCE)
        found = [self._search(parts[at : at + SEARCHED_AT_ONCE]) for at in starts]
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])

    def _search(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        size = len(self.entries)
        best, place = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
        distance = squared(parts, self.entries[0])
        visited = np.zeros((len(parts), size), bool)
        visited[:, 0] = True
        walking = np.arange(len(parts))
        while len(walking):
            entry, at = best[walking], place[walking]
            going = self.gaps[entry, at] <= 4 * distance[walking]
            walking, entry, at = walking[going], entry[going], at[going]
            met = self.near[entry, at]
            place[walking] += 1
            new = ~visited[walking, met]
            here, met = walking[new], met[new]
            visited[here, met] = True
            gap = squared(parts[here], self.entries[met])
            better = (gap < distance[here]) | ((gap == distance[here]) & (met < best[here]))
            here = here[better]
            best[here], distance[here], place[here] = met[better], gap[better], 0
            walking = walking[place[walking] < size]
        return best, distance


@dataclass(frozen=True)
class Codebooks:
    """One codebook per part: ``entries`` by part, entry and component."""

    entries: np.ndarray
    length: int

    def parts(self, column: pa.Array) -> np.ndarray:
        return whole_parts(matrix(column, self.length), self.entries.shape[0])

    def sha256(self) -> str:
        """A digest of all components, by part and entry."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def whole_parts(vectors: np.ndarray, parts: int) -> np.ndarray:
    """Whole components by vector, part and place in the part."""
    whole = np.clip(np.floor(vectors * STEPS), -LARGEST, LARGEST).astype(np.int64)
    whole = np.pad(whole, ((0, 0), (0, -whole.shape[1] % parts)))
    return whole.reshape(len(whole), parts, -1)


def refitted(rows: DataFrame, books: Codebooks, vector: str) -> Codebooks:
    """The codebooks after one round: every used entry is the mean of its parts."""
    parts, size, width = books.entries.shape
    sums = [f"s{k}" for k in range(width)]
    schema = StructType([StructField(name, LongType()) for name in ("cell", "n", *sums)])

    def partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = [Codebook(entries) for entries in books.entries]
        count = np.zeros(parts * size, np.int64)
        total = np.zeros((parts * size, width), np.int64)
        for batch in batches:
            own = books.parts(batch.column(0))
            for k in range(parts):
                cell = k * size + search[k].nearest(own[:, k])[0]
                count += np.bincount(cell, minlength=len(count))
                np.add.at(total, cell, own[:, k])
        used = np.flatnonzero(count)
        columns = [used, count[used], *total[used].T]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], schema.names)

    found = (
        rows.select(vector)
        .mapInArrow(partial_sums, schema)
        .groupBy("cell")
        .agg(*[F.sum(F.col(name).cast("decimal(38,0)")).alias(name) for name in ("n", *sums)])
    )
    entries = books.entries.copy().reshape(parts * size, width)
    for cell, n, *total in found.collect():  # one row per entry at most
        entries[cell] = [int(s) // int(n) for s in total]
    return Codebooks(entries.reshape(books.entries.shape), books.length)


def fitted(
    rows: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    parts: int = 16,
    size: int = 64,
    rounds: int = 2,
) -> Codebooks | None:
    """Codebooks of up to ``size`` entries, started from the first vectors by key;
    none if no vector can be used."""
    length = first_length(rows, key, vector)
    usable = finite(rows, vector, length).select(key, vector)
    start = usable.orderBy(F.col(key).asc_nulls_last(), vector).limit(size).collect()
    if not start:
        return None
    entries = whole_parts(np.array([row[1] for row in start], np.float64), parts)
    books = Codebooks(np.ascontiguousarray(entries.transpose(1, 0, 2)), length)
    for _ in range(rounds):
        books = refitted(usable, books, vector)
    return books


def encoded(
    rows: DataFrame, books: Codebooks, key: str = "vec_id", vector: str = "embedding", label: str = "label"
) -> DataFrame:
    """(key, label, code, error) of every usable vector.

    ``code`` has two hex digits per part; ``error`` is the squared distance
    between the vector's whole components and those its code stands for.
    """
    schema = StructType(
        [rows.schema[key], rows.schema[label], StructField("code", StringType()), StructField("error", LongType())]
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = [Codebook(entries) for entries in books.entries]
        for batch in batches:
            own = books.parts(batch.column(2))
            found = [book.nearest(own[:, k]) for k, book in enumerate(search)]
            codes = np.stack([f[0] for f in found], axis=1).astype(np.uint8)
            error = np.sum([f[1] for f in found], axis=0)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    pa.array([code.tobytes().hex() for code in codes], pa.string()),
                    pa.array(error, pa.int64()),
                ],
                schema.names,
            )

    usable = finite(rows, vector, books.length).select(key, label, vector)
    return usable.mapInArrow(encode, schema)


def with_label_error(spark: SparkSession, codes: DataFrame, label: str = "label") -> DataFrame:
    """``codes`` with ``label_error``, the error summed over the rows of the same
    label; rows without a label are summed together.

    Both tables are stored first: the codes are then made once, and the size of
    the sums is known, so Spark sends them to every task only if they are few.
    """
    codes = stored(spark, codes, "vector-codes")
    sums = codes.groupBy(F.col(label).alias("same")).agg(F.try_sum("error").alias("label_error"))
    sums = stored(spark, sums, "label-errors")
    return codes.join(sums, codes[label].eqNullSafe(sums.same), "left").drop("same")
