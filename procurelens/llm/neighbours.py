"""Nearest neighbours of many query vectors, by balanced posting lists.

Centroids fitted to a bounded sample divide the vectors into lists.  A vector
near a boundary is put on several lists, so that a search seldom needs the list
next door.  Centroids are found through a graph that links each to its nearest
ones and fits into every task.  A query reads the lists whose centroids are not
much further away than its nearest one: where vectors are clustered that is one
or two lists, where they are spread evenly it is many.

A list that holds more vectors than others is cut into segments, and one that
many queries read is compared with a block of queries at a time.  So a task never
holds more than ``SEGMENT`` vectors and ``QUERIES`` queries, however often a vector is
repeated.  Every vector is on a list, and distances are those of the original vectors.

Defined results for odd input: rows without a key take no part, nor do vectors
that are null, empty, zero, hold null or non-finite components, or differ in
length from the first by key; rows with the query's own key are never its
neighbours; a repeated row counts once; ties go to the smaller key; an empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procurelens.llm.stored import stored
from procurelens.llm.vectors import finite, first_length, matrix

MOST_LISTS = 1024
SAMPLE_PER_LIST = 32
COPIES, COPY_RATIO = 4, 1.05
READ_RATIO = 1.15
SEGMENT, QUERIES = 8192, 2048
READ_AT_ONCE, LEAST_PER_NEIGHBOUR = 64, 20
LINKS, ENTRIES = 16, 32
ROOM = 1e-6  # how far rough distances may be out, as a share of the longest vector
PLACES = 1 << 24


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Distances of all rows of ``left`` from all rows of ``right``, near enough to choose by."""
    squares = (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1)[None]
    return np.sqrt(np.maximum(squares - 2 * left @ right.T, 0))


def centroids(sample: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Centroids of the sample, started from its first different rows."""
    _, first = np.unique(sample, axis=0, return_index=True)
    found = sample[np.sort(first)[:count]].copy()
    for _ in range(rounds):
        blocks = np.array_split(sample, ceil(len(sample) / 4096))
        nearest = np.concatenate([distances(block, found).argmin(axis=1) for block in blocks])
        total = np.zeros_like(found)
        np.add.at(total, nearest, sample)
        size = np.bincount(nearest, minlength=len(found))
        found[size > 0] = total[size > 0] / size[size > 0, None]
    return found


class CentroidGraph:
    """Centroids, each linked to its nearest ones."""

    def __init__(self, points: np.ndarray) -> None:
        self.points = points
        gaps = distances(points, points)
        np.fill_diagonal(gaps, np.inf)
        self.links = np.argsort(gaps, axis=1, kind="stable")[:, : min(LINKS, len(points) - 1)]

    def search(self, wanted: np.ndarray, ratio: float, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Up to ``width`` centroids for every wanted point, nearest first, and their distances.

        The nearest centroid not yet followed is followed next, until it lies
        beyond ``ratio`` times the nearest distance.  Empty places are at infinity."""
        step = max(1, PLACES // (len(self.points) + 8 * width))
        parts = [self._search(wanted[at : at + step], ratio, width) for at in range(0, max(1, len(wanted)), step)]
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])

    def _search(self, wanted: np.ndarray, ratio: float, width: int) -> tuple[np.ndarray, np.ndarray]:
        entries = min(ENTRIES, len(self.points))
        seen = np.zeros((len(wanted), len(self.points)), bool)
        seen[:, :entries] = True
        room = max(width, entries)
        number = np.zeros((len(wanted), room), np.int64)
        gap = np.full((len(wanted), room), np.inf)
        number[:, :entries], gap[:, :entries] = np.arange(entries), distances(wanted, self.points[:entries])
        waiting = np.isfinite(gap)
        rows = np.arange(len(wanted))
        while len(rows) and self.links.shape[1]:
            ahead = np.where(waiting[rows], gap[rows], np.inf)
            at = ahead.argmin(axis=1)
            nearest = ahead[np.arange(len(rows)), at]
            going = np.isfinite(nearest) & (nearest <= ratio * gap[rows].min(axis=1))
            rows, at = rows[going], at[going]
            waiting[rows, at] = False
            linked = self.links[number[rows, at]]
            new = ~seen[rows[:, None], linked]
            seen[rows[:, None], linked] = True
            far = np.sqrt(((self.points[linked] - wanted[rows, None]) ** 2).sum(axis=2))
            every = np.concatenate([gap[rows], np.where(new, far, np.inf)], axis=1)
            best = np.argpartition(every, room - 1, axis=1)[:, :room]
            gap[rows] = np.take_along_axis(every, best, axis=1)
            number[rows] = np.take_along_axis(np.concatenate([number[rows], linked], axis=1), best, axis=1)
            waiting[rows] = np.take_along_axis(np.concatenate([waiting[rows], new], axis=1), best, axis=1)
        order = np.argsort(gap, axis=1, kind="stable")[:, :width]
        return np.take_along_axis(number, order, axis=1), np.take_along_axis(gap, order, axis=1)

    def lists_to_fill(self, vectors: np.ndarray) -> list[np.ndarray]:
        """The lists that each vector is put on, its nearest first."""
        number, gap = self.search(vectors, COPY_RATIO, min(COPIES, len(self.points)))
        counts = (gap <= COPY_RATIO * gap[:, :1]).sum(axis=1)
        return [row[:n] for row, n in zip(number, counts, strict=True)]

    def lists_to_read(self, queries: np.ndarray, sizes: np.ndarray, least: int) -> list[np.ndarray]:
        """The lists that each query reads: those within ``READ_RATIO``, and the next
        nearest ones until they hold ``least`` vectors.  ``sizes`` counts each vector on
        its nearest list only."""
        number, gap = self.search(queries, READ_RATIO, min(READ_AT_ONCE, len(self.points)))
        near = gap <= READ_RATIO * gap[:, :1]
        found = [row[own] for row, own in zip(number, near, strict=True)]
        enough = np.where(near, sizes[number], 0).sum(axis=1) >= least
        # Where more lists are wanted than the search returns, all centroids are looked at.
        for row in np.flatnonzero(~enough | near[:, -1]).tolist():
            gaps = distances(queries[row : row + 1], self.points)[0]
            order = np.argsort(gaps, kind="stable")
            held = np.cumsum(sizes[order]) - sizes[order]
            found[row] = order[(gaps[order] <= READ_RATIO * gaps.min()) | (held < least)]
        return found


def fitted(vectors: DataFrame, vector: str, length: int) -> CentroidGraph | None:
    """Centroids for ``vectors``, one per four times the square root of their number,
    fitted to ``SAMPLE_PER_LIST`` vectors for each of them; none for an empty table."""
    total = vectors.count()
    if not total:
        return None
    lists = min(MOST_LISTS, max(1, round(sqrt(total) / 4)))
    wanted = lists * SAMPLE_PER_LIST
    drawn = F.shiftrightunsigned(F.xxhash64(vector, F.lit(1)), 1) / 2.0**63 < min(1.0, wanted / total)
    rows = vectors.where(drawn).select(vector).limit(2 * wanted).toArrow()
    if not rows.num_rows:  # few different vectors, none of them drawn
        rows = vectors.select(vector).limit(wanted).toArrow()
    return CentroidGraph(centroids(matrix(rows.column(0), length), lists))


def placed(rows: DataFrame, length: int, choose: Callable[[np.ndarray], list[np.ndarray]]) -> DataFrame:
    """``rows`` (id, vector) with ``lists``, the numbers that ``choose`` finds for each."""
    schema = rows.schema.simpleString()[7:-1] + ", lists array<int>"

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                lists = [row.tolist() for row in choose(matrix(batch.column(1), length))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(lists, pa.list_(pa.int32()))], ["id", "vector", "lists"]
                )

    return rows.mapInArrow(place, schema)


def sizes(rows: DataFrame, number: Column, lists: int) -> np.ndarray:
    """How many rows each list has; the lists are few."""
    found = np.zeros(lists, np.int64)
    for row in rows.select(number.alias("list")).groupBy("list").count().collect():
        found[row["list"]] = row["count"]
    return found


def compared(length: int, k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A function that finds the ``k`` nearest vectors of a segment to every query of a block."""

    def compare(segment: pa.Table, block: pa.Table) -> pa.Table:
        ids, own = np.asarray(segment["id"]), np.asarray(block["id"])
        vectors, queries = matrix(segment["vector"], length), matrix(block["vector"], length)
        if len(np.unique(ids)) < len(ids):  # copies of a row come to the same segment
            _, first = np.unique(np.column_stack([ids, vectors]), axis=0, return_index=True)
            ids, vectors = ids[first], vectors[first]
        room = ROOM * sqrt(max([0.0, *(float((x**2).sum(axis=1).max()) for x in (vectors, queries) if len(x))]))
        found = []
        for at in range(0, len(own) if len(ids) else 0, 256):
            rough = distances(queries[at : at + 256], vectors)
            rough[own[at : at + 256, None] == ids[None]] = np.inf
            last = np.partition(rough, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
            # Rough distances choose with some room; exact ones decide.
            for row, limit in enumerate(last.tolist(), at):
                near = np.flatnonzero(np.isfinite(rough[row - at]) & (rough[row - at] <= limit + room))
                exact = np.sqrt(((vectors[near] - queries[row]) ** 2).sum(axis=1))
                best = np.lexsort((ids[near], exact))[:k]
                found.append((np.full(len(best), own[row]), ids[near[best]], exact[best]))
        columns = [np.concatenate(part) for part in zip(*found, strict=True)] if found else [[], [], []]
        types = (pa.int64(), pa.int64(), pa.float64())
        return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["query_id", "id", "score"])

    return compare


def nearest(
    spark: SparkSession,
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """(query_id, rank, key, score) of the ``k`` nearest vectors to every query.

    ``queries`` has the columns of ``vectors``; keys are whole numbers.  ``score`` is
    the Euclidean distance.
    """

    def usable(rows: DataFrame, length: int) -> DataFrame:
        rows = rows.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))
        somewhere = F.exists("vector", lambda x: x != 0)
        return finite(rows, "vector", length).where(F.col("id").isNotNull() & somewhere)

    length = first_length(vectors, key, vector)
    known = usable(vectors, length)
    graph = fitted(known, "vector", length)
    if graph is None:
        return spark.createDataFrame([], f"query_id long, rank int, {key} long, score double")
    count = len(graph.points)
    listed = stored(spark, placed(known, length, graph.lists_to_fill), "posting-lists")
    own, least = sizes(listed, F.col("lists")[0], count), LEAST_PER_NEIGHBOUR * k
    asked = usable(queries, length).distinct()
    reading = stored(spark, placed(asked, length, lambda q: graph.lists_to_read(q, own, least)), "queries")

    segments = [ceil(n / SEGMENT) or 1 for n in sizes(listed, F.explode("lists"), count).tolist()]
    blocks = [ceil(n / QUERIES) or 1 for n in sizes(reading, F.explode("lists"), count).tolist()]
    parts = F.lit([[s, b] for s, b in zip(segments, blocks, strict=True)])

    def dealt(rows: DataFrame, own: int, name: str, other: str) -> DataFrame:
        """Each row in one part of its own kind on every list, and in all parts of the other kind."""
        one = F.pmod(F.xxhash64("id", "vector"), parts[F.col("list")][own]).cast("int")
        every = F.explode(F.sequence(F.lit(0), parts[F.col("list")][1 - own] - 1))
        return rows.select("id", "vector", F.explode("lists").alias("list")).select("*", one.alias(name), every.alias(other))

    pair = ["list", "segment", "block"]
    found = (
        dealt(listed, 0, "segment", "block")
        .groupBy(*pair)
        .cogroup(dealt(reading, 1, "block", "segment").groupBy(*pair))
        .applyInArrow(compared(length, k), "query_id long, id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy("score", "id")
    return (
        found.repartition("query_id")
        .distinct()
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(key), "score")
    )
