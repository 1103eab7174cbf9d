"""Passages of at least 50 words that documents share, by sparse suffix arrays.

A suffix is kept only where a document's own words choose it: at the smallest
five-word hash (the minimiser) of every 25 consecutive ones.  Two documents that
share 50 words choose the same place in them, with 26 shared words after it.

1. Suffixes whose first 26 words occur in one document only are set aside.
2. The remaining suffixes are sorted twice: by the words that follow the 26 and
   by the words before them, read backwards.  Suffixes that share their next
   words then stand together, which tells how far each one's passage extends to
   the right and to the left.
3. Passages of 50 words or more that overlap are joined into one stretch, which
   is then cut into parts that an earlier document holds and parts new in this one.

Only hashes of words are sorted: 64 bits for the 26 words, 24 bits for each
word beyond.  Suffixes with the same 26 words stay in one partition, except for
the few groups with more than ``CROWD`` members.  Those are sorted across
partitions, and a second pass compares their suffixes with what lies beyond the
cuts: what two suffixes share is the least that any two neighbours between them
share, so a few figures per cut stand for all rows behind it.

A reported stretch is covered by repeated runs of 26 words or more, so it may
join passages that come from different documents.  Words are runs without ASCII
white space, compared exactly.

Defined results for odd input: null and short texts share nothing; rows with a
null key are left out; rows that repeat a key count as the same document; an
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from procurelens.llm.stored import stored
from procurelens.llm.words import Reading, hashed_words, shingles

WORDS = 50
WINDOW = 25
CORE = WORDS - WINDOW + 1
GRAM = 5
AROUND = WINDOW
CROWD = 20_000
RIGHT, LEFT = 0, 1
LEVELS = np.arange(AROUND + 1)
# The smallest and largest key of no documents, per number of shared words.
NOBODY = np.repeat([[np.iinfo(np.int64).max], [np.iinfo(np.int64).min]], AROUND + 1, axis=1)
FOUND = pa.schema(
    [
        ("doc", pa.int64()),
        ("at", pa.int32()),
        ("side", pa.int8()),
        ("beyond", pa.int32()),
        ("known", pa.int32()),
        ("part", pa.int32()),
        ("to_first", pa.int32()),
        ("to_last", pa.int32()),
        ("last", pa.bool_()),
        ("core", pa.int64()),
        ("context", pa.binary()),
        ("holders", pa.binary()),
    ]
)


def chosen(words: np.ndarray) -> np.ndarray:
    """The minimiser positions of a document that have ``CORE`` words from there on."""
    if len(words) < WORDS:
        return np.zeros(0, np.int64)
    grams = shingles(words, GRAM)[: len(words) - CORE + 1]
    places = np.unique(sliding_window_view(grams, WINDOW).argmin(axis=1) + np.arange(len(grams) - WINDOW + 1))
    # Inside a run of one repeated word every place is smallest; a few of them do.
    new = np.ones(len(grams), bool)
    new[1:] = grams[1:] != grams[:-1]
    run = np.maximum.accumulate(np.where(new, np.arange(len(grams)), 0))
    return places[(places - run[places]) % WINDOW == 0]


def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(core, doc, at): the hash of the first words of every kept suffix."""
    for batch in batches:
        words, first = hashed_words(batch.column(1), Reading())
        cores, places, rows = [], [], []
        for row in range(batch.num_rows):
            own = words[first[row] : first[row + 1]]
            at = chosen(own)
            if len(at):
                cores.append(shingles(own, CORE)[at].view(np.int64))
                places.append(at)
                rows.append(np.full(len(at), row))
        if rows:
            docs = batch.column(0).take(pa.array(np.concatenate(rows)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(cores)), docs, pa.array(np.concatenate(places).astype(np.int32))],
                ["core", "doc", "at"],
            )


def context_rows(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Each repeated suffix once per direction, with the words beyond its core."""
    for batch in batches:
        words, first = hashed_words(batch.column("text"), Reading())
        parts: list[list[np.ndarray]] = []
        for row in range(batch.num_rows):
            own = words[first[row] : first[row + 1]]
            hits = batch.column("hits")[row].values
            at = hits.field("at").to_numpy().astype(np.int64)
            crowded = hits.field("crowded").to_numpy(zero_copy_only=False)
            short = np.zeros(len(own) + 2 * AROUND, np.uint32)
            short[AROUND:-AROUND] = (own >> np.uint64(40)) | np.uint64(1)
            windows = sliding_window_view(short, AROUND)
            core = shingles(own, CORE)[at].view(np.int64)
            for side, beyond in ((RIGHT, windows[at + CORE + AROUND]), (LEFT, windows[at][:, ::-1])):
                data = np.ascontiguousarray(beyond.astype(">u4")).view(np.uint8).reshape(len(at), AROUND, 4)
                parts.append(
                    [
                        np.full(len(at), side, np.int8),
                        core,
                        np.ascontiguousarray(data[:, :, 1:]).reshape(len(at), -1),
                        np.full(len(at), row),
                        crowded,
                        at.astype(np.int32),
                    ]
                )
        if parts:
            side, core, beyond, row, crowded, at = (np.concatenate(c) for c in zip(*parts, strict=True))
            width = beyond.shape[1]
            offsets = np.arange(len(side) + 1, dtype=np.int32) * width
            context = pa.Array.from_buffers(
                pa.binary(), len(side), [None, pa.py_buffer(offsets), pa.py_buffer(beyond)]
            )
            doc = batch.column("doc").take(pa.array(row))
            yield pa.RecordBatch.from_arrays(
                [pa.array(side), pa.array(core), context, doc, pa.array(crowded), pa.array(at)], names
            )


def common(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How many words two columns of contexts have in common from the start."""
    out = np.zeros(len(one), np.int64)
    for at in range(0, len(one), 100_000):
        part = slice(at, at + 100_000)
        same = (one[part] == other[part]).all(axis=2) & one[part].any(axis=2)
        out[part] = np.where(same.all(axis=1), AROUND, same.argmin(axis=1))
    return out


def extensions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many words each suffix shares beyond its core with any other document
    (``beyond``) and with one of a smaller key (``known``, -1 if none has the core).

    Where a crowded core reaches an end of the partition, ``to_first`` and ``to_last``
    tell how many words its suffixes share with the row at that end.  A row without
    ``doc`` describes the end itself: ``holders`` has the smallest and largest key
    among the rows that share at least 0, 1, 2, ... words with it.
    """
    rows = [batch for batch in batches if batch.num_rows]
    if not rows:
        return
    table = pa.Table.from_batches(rows)
    side, core, doc = (table.column(c).to_numpy() for c in ("side", "core", "doc"))
    data = b"".join(table.column("context").to_pylist())
    context = np.frombuffer(data, np.uint8).reshape(len(table), AROUND, 3)
    # Words shared with the row before; -1 where another core begins.
    shared = np.full(len(table), -1)
    shared[1:] = np.where((side[1:] == side[:-1]) & (core[1:] == core[:-1]), common(context[1:], context[:-1]), -1)
    beyond, known = np.zeros(len(table), np.int32), np.full(len(table), -1, np.int32)
    for words in range(AROUND + 1):
        begin = np.flatnonzero(shared < words)
        size = np.diff(np.append(begin, len(table)))
        least, most = (np.repeat(f.reduceat(doc, begin), size) for f in (np.minimum, np.maximum))
        beyond[least < most] = words
        known[least < doc] = words
    part, crowded = TaskContext.get().partitionId(), table.column("crowded").to_numpy()
    ends, reach = [], np.full((2, len(table)), -1, np.int32)
    for last, end in enumerate((0, len(table) - 1)):
        holders = NOBODY
        if crowded[end]:
            own = np.flatnonzero((side == side[end]) & (core == core[end]))
            reach[last, own] = common(context[own], np.broadcast_to(context[end], (len(own), AROUND, 3)))
            near = [doc[own[reach[last, own] >= words]] for words in LEVELS]
            holders = np.array([[n.min(initial=none) for n, none in zip(near, NOBODY[0], strict=True)],
                                [n.max(initial=none) for n, none in zip(near, NOBODY[1], strict=True)]])
        ends.append({"side": side[end], "part": part, "last": bool(last), "core": core[end],
                     "context": context[end].tobytes(), "holders": holders.tobytes()})
    made = [table.column(c).combine_chunks() for c in ("doc", "at", "side")]
    made += [pa.array(v) for v in (beyond, known, np.full(len(table), part, np.int32), *reach)]
    made += [pa.nulls(len(table), kind) for kind in FOUND.types[len(made) :]]
    yield pa.RecordBatch.from_arrays(made, schema=FOUND)
    if crowded[0] or crowded[-1]:
        yield pa.RecordBatch.from_pylist(ends, schema=FOUND)


def behind(ends: list[Row]) -> dict[tuple[int, bool], np.ndarray]:
    """For each end of a partition, the ``holders`` in all partitions on its other side."""
    pairs: dict[int, dict[bool, Row]] = {}
    for end in ends:
        pairs.setdefault(end.part, {})[end.last] = end
    order = sorted(pairs.values(), key=lambda p: [(p[k].side, p[k].core, bytes(p[k].context), p[k].part) for k in (False, True)])

    def passed(holders: np.ndarray, one: Row, other: Row) -> np.ndarray:
        """What is known at one row, as seen from the other."""
        if (one.side, one.core) != (other.side, other.core):
            return NOBODY
        rows = [np.frombuffer(r.context, np.uint8).reshape(1, AROUND, 3) for r in (one, other)]
        return np.where(LEVELS <= common(*rows), holders, NOBODY)

    out = {}
    for near, line in ((False, order), (True, order[::-1])):
        holders, before = NOBODY, None
        for pair in line:
            if before is not None:
                holders = passed(holders, before, pair[near])
            out[pair[near].part, near] = holders
            before = pair[not near]
            own = np.frombuffer(before.holders, np.int64).reshape(2, -1)
            holders = passed(holders, pair[near], before)
            holders = np.stack([np.minimum(holders[0], own[0]), np.maximum(holders[1], own[1])])
    return out


def over_cuts(
    batches: Iterator[pa.RecordBatch], others: dict[tuple[int, bool], np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """The extensions, raised to what suffixes share with those in other partitions."""
    for batch in batches:
        doc, part = (batch.column(c).to_numpy() for c in ("doc", "part"))
        beyond, known = (batch.column(c).to_numpy().copy() for c in ("beyond", "known"))
        for last, name in enumerate(("to_first", "to_last")):
            reach = batch.column(name).to_numpy()
            for one in np.unique(part[reach >= 0]).tolist():
                rows = np.flatnonzero((part == one) & (reach >= 0))
                for words, (least, most) in enumerate(others[one, bool(last)].T):
                    near = rows[reach[rows] >= words]
                    other = near[(least < doc[near]) | (most > doc[near])]
                    beyond[other] = np.maximum(beyond[other], words)
                    earlier = near[least < doc[near]]
                    known[earlier] = np.maximum(known[earlier], words)
        yield pa.RecordBatch.from_arrays(
            [*[batch.column(c) for c in ("doc", "at", "side")], pa.array(beyond), pa.array(known)],
            FOUND.names[:5],
        )


def covered(at: np.ndarray, reach: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` words lie in a passage of ``WORDS`` or more around a core."""
    start, end = at - reach[LEFT], at + CORE + reach[RIGHT]
    long = (reach.min(axis=0) >= 0) & (end - start >= WORDS)
    change = np.bincount(start[long], minlength=size + 1) - np.bincount(end[long], minlength=size + 1)
    return np.cumsum(change)[:size] > 0


def stretches(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    """The stretches of each document that its suffixes' passages cover, cut where
    passages that a smaller key holds too begin or end."""
    for batch in batches:
        parts = []
        for row in range(batch.num_rows):
            found = batch.column("found")[row].values
            at, place = np.unique(found.field("at").to_numpy(), return_inverse=True)
            side = found.field("side").to_numpy()
            size = int(at[-1]) + CORE + AROUND
            shared, known = np.full((2, 2, len(at)), -1)
            shared[side, place] = found.field("beyond").to_numpy()
            known[side, place] = found.field("known").to_numpy()
            inside, seen = covered(at, shared, size), covered(at, known, size)
            state = inside.astype(np.int8) + (inside & seen)
            begin = np.flatnonzero(np.diff(state, prepend=0))
            length = np.diff(np.append(begin, size))
            kept = state[begin] > 0
            if kept.any():
                parts.append([np.full(kept.sum(), row), begin[kept], length[kept], state[begin][kept] == 1])
        if parts:
            row, begin, length, first = (np.concatenate(c) for c in zip(*parts, strict=True))
            doc = batch.column("doc").take(pa.array(row))
            yield pa.RecordBatch.from_arrays(
                [doc, pa.array(begin.astype(np.int32)), pa.array(length.astype(np.int32)), pa.array(first)], names
            )


def repeated_passages(
    spark: SparkSession, docs: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(key, first_word, n_words, first_seen) for every stretch of ``WORDS`` or more
    words that occurs in other documents too.

    ``key`` must be a bigint.  ``first_word`` counts from zero.  ``first_seen`` is
    false where a document with a smaller key holds the words in such a passage too.
    A stretch that is only partly held there comes as several adjoining rows, which
    can be shorter than ``WORDS``.  All rows with false can be cut at once: the
    first copy of every part stays.
    """
    texts = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("doc"), F.col(text).alias("text"))
    kept = texts.mapInArrow(suffixes, "core long, doc long, at int")
    shared = stored(
        spark,
        kept.groupBy("core")
        .agg(F.min("doc").alias("first"), F.max("doc").alias("last"), F.count("*").alias("members"))
        .where("first <> last")
        .select("core", (F.col("members") > CROWD).alias("crowded")),
        "shared-suffixes",
    )
    hits = stored(
        spark,
        # Repeated rows go with the set, not before: so nothing above the join needs the
        # rows of a core together, and Spark can split a crowded one over tasks.
        kept.join(shared, "core").groupBy("doc").agg(F.collect_set(F.struct("at", "crowded")).alias("hits")),
        "shared-places",
    )
    schema = "side byte, core long, context binary, doc long, crowded boolean, at int"
    names = [part.split()[0] for part in schema.split(", ")]
    rows = texts.join(hits, "doc").mapInArrow(lambda b: context_rows(b, names), schema)
    order = ["side", "core", "context", "doc"]
    spread = [F.when(F.col("crowded"), F.col(c)) for c in ("context", "doc")]
    extended = "doc long, at int, side byte, beyond int, known int"
    placed = stored(
        spark,
        rows.repartitionByRange("side", "core", *spread)
        .sortWithinPartitions(*order)
        .mapInArrow(
            extensions,
            f"{extended}, part int, to_first int, to_last int, last boolean, core long, context binary, holders binary",
        ),
        "extended-suffixes",
    )
    ends = placed.where("doc IS NULL").select("part", "last", "side", "core", "context", "holders").collect()
    found = placed.where("doc IS NOT NULL").select(*FOUND.names[:8])
    if ends:
        others = behind(ends)
        found = found.mapInArrow(lambda b: over_cuts(b, others), extended)
    columns = ["doc", "first_word", "n_words", "first_seen"]
    return (
        found.groupBy("doc")
        .agg(F.collect_list(F.struct("at", "side", "beyond", "known")).alias("found"))
        .mapInArrow(lambda b: stretches(b, columns), "doc long, first_word int, n_words int, first_seen boolean")
        .withColumnRenamed("doc", key)
    )
