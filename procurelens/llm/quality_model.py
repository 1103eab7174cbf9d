"""Document quality learned from labels: gradient-boosted trees over text statistics.

Each text is reduced to a few statistics (lengths, shares of character classes,
repetition), none of which depends on its source, language tag or identifier.
The values are put into histogram bins, and trees of fixed depth are grown on
the gradient of the logistic loss.  A grown model is three arrays, one row per
tree, which numpy walks for a whole batch of documents at once.

The model is fitted on at most ``SAMPLE_ROWS`` labelled documents, chosen by a
hash of their key; scoring covers every document where it is read.

Defined results for odd input: null texts count as empty and get a score too;
labels that are null, and labels without a document, teach nothing; repeated
rows are each scored; with no usable labels every score is 0.5; an empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from procurelens.llm.words import Reading, hashed_words, shingles, text_bytes

SAMPLE_ROWS = 20_000
BINS = 64
DEPTH = 4
TREES = 80
RATE = 0.15
SMOOTHING = 1.0

CLASSES = {
    "capitals": bytes(range(65, 91)),
    "small_letters": bytes(range(97, 123)),
    "digits": bytes(range(48, 58)),
    "beyond_ascii": bytes(range(128, 256)),
    "symbols": b"#*$%&<>@^~=+\\_`{}[]",
    "bars": b"|",
    "stops": b".?;:",
    "commas": b",",
    "shouts": b"!",
    "line_ends": b"\n",
}
FEATURES = (
    *CLASSES,
    "bytes",
    "words",
    "word_bytes",
    "distinct_words",
    "most_frequent_word",
    "repeated_runs",
)


def statistics(column: pa.Array) -> np.ndarray:
    """A row of ``FEATURES`` per text."""
    data, bounds = text_bytes(column)
    size = np.diff(bounds).astype(float)
    out = np.zeros((len(size), len(FEATURES)))
    for k, members in enumerate(CLASSES.values()):
        inside = np.zeros(256, bool)
        inside[list(members)] = True
        at = np.flatnonzero(inside[data])
        out[:, k] = np.diff(np.searchsorted(at, bounds)) / np.maximum(size, 1)
    words, first = hashed_words(column, Reading())
    count = np.diff(first)
    k = len(CLASSES)
    out[:, k] = np.log1p(size)
    out[:, k + 1] = np.log1p(count)
    out[:, k + 2] = size / np.maximum(count, 1)
    for row in np.flatnonzero(count).tolist():
        own = words[first[row] : first[row + 1]]
        times = np.unique(own, return_counts=True)[1]
        runs = shingles(own, 3)
        out[row, k + 3 :] = (
            len(times) / len(own),
            times.max() / len(own),
            1 - len(np.unique(runs)) / max(1, len(runs)),
        )
    return out


@dataclass(frozen=True)
class Trees:
    """Complete binary trees in heap order: node i has children 2i + 1 and 2i + 2."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    start: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row, all trees walked together."""
        tree = np.arange(len(self.feature))[None, :]
        node = np.zeros((len(rows), len(self.feature)), np.int64)
        row = np.arange(len(rows))[:, None]
        for _ in range(DEPTH):
            right = rows[row, self.feature[tree, node]] > self.threshold[tree, node]
            node = 2 * node + 1 + right
        total = self.start + self.leaf[tree, node - (2**DEPTH - 1)].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def grown(rows: np.ndarray, labels: np.ndarray) -> Trees:
    """Fit the trees; with fewer than two classes the score is constant."""
    n, width = rows.shape if len(rows) else (0, len(FEATURES))
    share = (labels.sum() + 1) / (n + 2)
    start = float(np.log(share / (1 - share)))
    inner, leaves = 2**DEPTH - 1, 2**DEPTH
    feature = np.zeros((TREES, inner), np.int64)
    threshold = np.full((TREES, inner), np.inf)
    leaf = np.zeros((TREES, leaves))
    if n == 0 or labels.min() == labels.max():
        return Trees(feature, threshold, leaf, start)
    edges = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(edges[:, f], rows[:, f], "left") for f in range(width)], axis=1)
    total = np.full(n, start)
    for t in range(TREES):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(n, np.int64)
        for level in range(DEPTH):
            base, nodes = 2**level - 1, 2**level
            cell = (node - base) * BINS
            best = np.full(nodes, 1e-9)
            for f in range(width):
                sums = [
                    np.bincount(cell + binned[:, f], weights=w, minlength=nodes * BINS)
                    .reshape(nodes, BINS)
                    .cumsum(axis=1)
                    for w in (slope, curve)
                ]
                (g, h), (whole_g, whole_h) = sums, [s[:, -1:] for s in sums]
                gain = (
                    g**2 / (h + SMOOTHING)
                    + (whole_g - g) ** 2 / (whole_h - h + SMOOTHING)
                    - whole_g**2 / (whole_h + SMOOTHING)
                )[:, :-1]
                cut = gain.argmax(axis=1)
                top = gain[np.arange(nodes), cut]
                for k in np.flatnonzero(top > best):
                    best[k] = top[k]
                    feature[t, base + k] = f
                    threshold[t, base + k] = edges[cut[k], f]
            node = 2 * node + 1 + (rows[np.arange(n), feature[t, node]] > threshold[t, node])
        at = node - inner
        leaf[t] = (
            RATE * np.bincount(at, slope, leaves) / (np.bincount(at, curve, leaves) + SMOOTHING)
        )
        total += leaf[t, at]
    return Trees(feature, threshold, leaf, start)


def fitted(docs: DataFrame, labels: DataFrame, key: str, label: str, text: str = "text") -> Trees:
    """Trees fitted on a bounded sample of the labelled documents."""
    sample = (
        labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
        .select(key, F.col(label).cast("double").alias("_label"))
        .orderBy(F.xxhash64(key), key, "_label")
        .limit(SAMPLE_ROWS)
    )

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.array(list(statistics(batch.column(2))), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], rows], ["place", "label", "facts"])

    # At most SAMPLE_ROWS rows are broadcast, and as many come back.  Texts are measured
    # where they are read, so only numbers are put in order.
    facts = StructType(
        [
            StructField("place", LongType()),
            StructField("label", DoubleType()),
            StructField("facts", ArrayType(DoubleType())),
        ]
    )
    learnt = (
        docs.select(key, text)
        .join(F.broadcast(sample), key)
        .select(F.xxhash64(key), "_label", text)
        .mapInArrow(measured, facts)
        .orderBy("place", "label", "facts")
        .limit(SAMPLE_ROWS)
        .toArrow()
    )
    rows = np.array(learnt.column("facts").to_pylist(), float).reshape(-1, len(FEATURES))
    return grown(rows, learnt.column("label").to_numpy())


def scored(docs: DataFrame, trees: Trees, keep: dict[str, Column], text: str = "text") -> DataFrame:
    """The columns of ``keep`` and ``score``, the chance of label 1, for every document."""
    kept = docs.select(*[column.alias(name) for name, column in keep.items()], F.col(text).alias("_text"))
    schema = StructType([*kept.schema.fields[:-1], StructField("score", DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chance = trees.score(statistics(batch.column(batch.num_columns - 1)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(chance, pa.float64())], schema.names
            )

    return kept.mapInArrow(score, schema)
