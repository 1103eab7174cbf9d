"""Near-duplicate documents by SimHash fingerprints and anchor points.

Fingerprints that differ in at most four bits belong together.  To find them
without comparing all pairs, the 64 bits are cut into three blocks, and the
codewords of a covering code serve as anchors of a block:

* bits 0-22 and 23-45 use the binary Golay code, which has a codeword within
  three bits of every 23-bit word (covering radius 3);
* bits 46-63 use all words as codewords (covering radius 0).

Two fingerprints four bits apart differ in at most one bit of a Golay block or
agree on the last block, since 2 + 2 + 1 exceeds four.  Each fingerprint has
its nearest anchor as its home and is copied to every anchor within the
covering radius plus the bits allowed in that block, so any close pair meets at
the home of one of the two.  Anchors that attract many fingerprints are cut
into pieces that are compared piece by piece in separate tasks.

Only distinct fingerprints are compared; exact copies share one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from procurelens.llm.components import connected
from procurelens.llm.stored import stored

# Generator polynomial of the binary Golay code of length 23.
GOLAY = 0b101011100011
GOLAY_BITS = 23

# (blocks as (first bit, width), bits that may differ in them)
COVER = ((((0, 23),), 1), (((23, 23),), 1), (((46, 18),), 0))
# Far more anchors, and about fifty times the copies: for billions of documents.
WIDE_COVER = (
    (((0, 23), (23, 23)), 2),
    (((0, 23), (46, 18)), 2),
    (((23, 23), (46, 18)), 2),
)
MOST_BITS = 4
PIECE = 8192


def fingerprint(text: str | None, words: int = 4) -> int:
    """SimHash over word shingles as a signed 64-bit integer.

    A-Z are lower-cased and words are runs without ASCII white space.  A text
    shorter than a shingle counts as one shingle; one without words gives 0.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    ends = np.cumsum(lengths + 1) - 1
    n = max(1, len(parts) - words + 1)
    first = (ends - lengths)[:n].tolist()
    last = ends[min(words, len(parts)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], 42) for a, b in zip(first, last, strict=True)), np.uint64, n
    )
    counts = np.zeros(64, np.int64)
    for at in range(0, n, 65_536):
        bits = np.unpackbits(
            hashes[at : at + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
        )
        counts += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(counts * 2 > n, bitorder="little").view(np.int64)[0])


def remainders(bits: int) -> np.ndarray:
    """Remainder modulo the Golay polynomial of every word of ``bits`` bits."""
    table = np.zeros(1, np.int64)
    power = 1
    for _ in range(bits):
        table = np.concatenate([table, table ^ power])
        power <<= 1
        if power >> 11:
            power ^= GOLAY
    return table


def corrections(table: np.ndarray) -> np.ndarray:
    """For each remainder, the one word of up to three set bits that has it."""
    out = np.zeros(2048, np.int64)
    for size in range(1, 4):
        for bits in combinations(range(GOLAY_BITS), size):
            word = sum(1 << b for b in bits)
            out[table[word]] = word
    return out


def anchor_codes(prints: np.ndarray, blocks: tuple, table: np.ndarray, fix: np.ndarray) -> np.ndarray:
    """The nearest codeword of each fingerprint, over the given blocks."""
    code = np.zeros(prints.shape, np.int64)
    for first, width in blocks:
        part = ((prints >> np.uint64(first)) & np.uint64((1 << width) - 1)).astype(np.int64)
        if width == GOLAY_BITS:
            part = (part ^ fix[table[part]]) >> 11
            width -= 11
        code = (code << width) | part
    return code


def copies(batches: Iterator[pa.RecordBatch], cover: tuple) -> Iterator[pa.RecordBatch]:
    """Every fingerprint once for each anchor it must visit."""
    table = remainders(GOLAY_BITS)
    fix = corrections(table)
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
        for number, (blocks, flips) in enumerate(cover):
            bits = [first + k for first, width in blocks for k in range(width)]
            masks = np.array(
                [sum(1 << b for b in c) for r in range(flips + 1) for c in combinations(bits, r)],
                np.uint64,
            )
            step = max(1, 4_000_000 // len(masks))
            for at in range(0, len(prints), step):
                some = prints[at : at + step]
                codes = anchor_codes(some[:, None] ^ masks[None, :], blocks, table, fix)
                own = codes[:, 0].copy()
                codes.sort(axis=1)
                new = np.ones(codes.shape, bool)
                new[:, 1:] = codes[:, 1:] != codes[:, :-1]
                row, column = np.nonzero(new)
                code = codes[row, column]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(code | (number << 48)),
                        pa.array(some[row].view(np.int64)),
                        pa.array(code == own[row]),
                    ],
                    ["anchor", "fingerprint", "home"],
                )


def run_links(values: np.ndarray, home: np.ndarray, distance: int) -> list[tuple[int, np.ndarray]]:
    """Links that join all close values of one anchor, as few as join them."""
    own = np.flatnonzero(home)
    step = max(1, 4_000_000 // len(values))
    linked = [
        own[at : at + step][
            (np.bitwise_count(values[own[at : at + step], None] ^ values[None, :]) <= distance).sum(1) > 1
        ]
        for at in range(0, len(own), step)
    ]
    free = np.ones(len(values), bool)
    found = []
    for seed in np.concatenate(linked).tolist() if linked else []:
        if not free[seed]:
            continue
        free[seed] = False
        waiting = [seed]
        while waiting:
            at = waiting.pop()
            rest = np.flatnonzero(free)
            hit = rest[np.bitwise_count(values[rest] ^ values[at]) <= distance]
            if len(hit):
                free[hit] = False
                found.append((seed, hit))
                waiting.extend(hit.tolist())
    return found


def links(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Compare the rows of each anchor piece; rows arrive sorted by piece."""
    carried: list[pa.RecordBatch] = []

    def compare(table: pa.Table, whole: bool) -> tuple[pa.RecordBatch, pa.Table]:
        keys = [table.column(c).to_numpy() for c in ("anchor", "mine", "theirs")]
        change = np.zeros(len(table), bool)
        change[:1] = True
        for key in keys:
            change[1:] |= key[1:] != key[:-1]
        starts = np.flatnonzero(change)
        bounds = np.append(starts, len(table))
        values = table.column("fingerprint").to_numpy().view(np.uint64)
        home = table.column("home").to_numpy()
        done = len(starts) if whole else len(starts) - 1
        left, right = [], []
        for k in np.flatnonzero(np.diff(bounds)[:done] > 1).tolist():
            run = slice(bounds[k], bounds[k + 1])
            if home[run].any():
                own = values[run]
                for seed, hit in run_links(own, home[run], distance):
                    left.append(np.full(len(hit), own[seed]))
                    right.append(own[hit])
        empty = [np.zeros(0, np.uint64)]
        out = pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(side or empty).view(np.int64)) for side in (left, right)],
            ["a", "b"],
        )
        return out, table.slice(bounds[done])

    for batch in batches:
        if batch.num_rows:
            out, rest = compare(pa.Table.from_batches([*carried, batch]), whole=False)
            carried = rest.to_batches()
            yield out
    if carried:
        yield compare(pa.Table.from_batches(carried), whole=True)[0]


def close_prints(spark: SparkSession, prints: DataFrame, distance: int, cover: tuple) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at most ``distance`` bits apart."""
    visits = prints.select("fingerprint").mapInArrow(
        lambda rows: copies(rows, cover), "anchor long, fingerprint long, home boolean"
    )
    crowded = stored(
        spark,
        visits.groupBy("anchor")
        .count()
        .where(F.col("count") > PIECE)
        .select("anchor", F.ceil(F.col("count") / PIECE).cast("int").alias("pieces")),
        "anchors",
    )
    placed = visits.join(crowded, "anchor", "left").select(
        "anchor",
        "fingerprint",
        "home",
        F.coalesce("pieces", F.lit(1)).alias("pieces"),
        F.pmod(F.xxhash64("fingerprint"), F.coalesce("pieces", F.lit(1))).cast("int").alias("own"),
    )
    every = F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
    hosts = placed.where("home").select(
        "anchor", F.col("own").alias("mine"), every.alias("theirs"), "fingerprint", F.lit(True).alias("home")
    )
    guests = placed.where("NOT home OR pieces > 1").select(
        "anchor", every.alias("mine"), F.col("own").alias("theirs"), "fingerprint", F.lit(False).alias("home")
    )
    piece = ["anchor", "mine", "theirs"]
    return (
        hosts.union(guests)
        .repartition(*piece)
        .sortWithinPartitions(*piece)
        .mapInArrow(lambda rows: links(rows, distance), "a long, b long")
    )


def near_duplicates(
    spark: SparkSession,
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    words: int = 4,
    distance: int = MOST_BITS,
    cover: tuple = COVER,
) -> DataFrame:
    """(key, fingerprint, component_id) for every row of ``docs``.

    ``fingerprint`` is 16 hex digits; ``component_id`` is the smallest key that
    can be reached over links of at most ``distance`` bits, the row's own key
    included.  Null and wordless texts have fingerprint zero and are linked
    like any other.  Repeated rows stay repeated; rows with a null key take
    part, but a null key is never the smallest unless all keys are null.  An
    empty table gives an empty result.  Other columns are not looked at.
    """
    if not 0 <= distance <= MOST_BITS:
        raise ValueError(f"the anchors cover distances from 0 to {MOST_BITS} bits")

    @pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    marked = stored(
        spark, docs.select(F.col(key).alias("key"), simhash(F.col(text)).alias("fingerprint")), "prints"
    )
    prints = stored(spark, marked.groupBy("fingerprint").agg(F.min("key").alias("key")), "distinct-prints")
    roots = connected(spark, close_prints(spark, prints, distance, cover))
    rooted = stored(
        spark,
        prints.join(roots, prints.fingerprint == roots.node, "left").select(
            "fingerprint", "key", F.coalesce("root", "fingerprint").alias("root")
        ),
        "rooted-prints",
    )
    smallest = stored(spark, rooted.groupBy("root").agg(F.min("key").alias("component_id")), "smallest")
    classes = stored(spark, rooted.join(smallest, "root").select("fingerprint", "component_id"), "classes")
    return marked.join(classes, "fingerprint").select(
        F.col("key").alias(key),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def representatives(
    spark: SparkSession,
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    words: int = 4,
    distance: int = MOST_BITS,
) -> DataFrame:
    """One document of each near-duplicate class, the one with the smallest key.

    Rows that repeat that key are copies too, so one of them stays.  The texts
    are shuffled once; only rows with a repeated key are grouped as well.
    """
    classes = near_duplicates(spark, docs, key, text, words, distance)
    kept = stored(
        spark,
        classes.where(F.col(key).eqNullSafe(F.col("component_id")))
        .groupBy(F.col(key).alias("kept"))
        .agg(F.count("*").alias("copies")),
        "representatives",
    )
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.col(key).alias("key"))
    # The keys of a partition fit in memory, so the texts need no sorting.
    found = rows.join(kept.hint("shuffle_hash"), rows["key"].eqNullSafe(kept["kept"]))
    single = found.where("copies = 1").select("doc.*")
    return single.union(found.where("copies > 1").dropDuplicates(["key"]).select("doc.*"))
