"""Byte-level BPE over a corpus: every distinct pre-token is encoded once.

A pre-token's ids depend on nothing but its bytes, and a corpus holds far fewer
distinct pre-tokens than pre-tokens.  So texts are cut into pre-tokens with
their positions, the distinct ones are shuffled by hash and encoded once each,
and the ids are joined back and put in the order of the positions.

One row per pre-token would make the shuffles larger than the corpus.  The rows
are therefore packed per block of neighbouring texts: a block sends its distinct
pre-tokens out in compressed buckets, and keeps its positions as numbers into
that list.  Common pre-tokens leave a block once, however often they occur.  A bucket
that outgrows one task is split by Spark, and each of its tasks encodes a
pre-token once, so tasks stay small however large the corpus is.

The texts are read twice, so they must come from a stored table; a block is
named after its content, and a block without its ids stops the job.

Defined results for odd input: null and empty texts have no ids and decode to
an empty text; repeated rows are each encoded; special tokens in a text are
ordinary text; an empty table gives an empty result.  Unknown ids cannot be
decoded and stop the job.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from procurelens.llm.pretokens import starts
from procurelens.llm.words import Reading, span_hashes, text_bytes

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_BYTES = 3 << 20
BUCKETS = 256


def read_ranks(path: str) -> bytes:
    """A rank file, read where the job is started and sent to the tasks.  Its size
    is that of a vocabulary, not of the data."""
    return Path(path).read_bytes()


@lru_cache(maxsize=2)
def vocabulary(ranks: bytes) -> dict[bytes, int]:
    pairs = (line.split() for line in ranks.splitlines() if line.strip())
    return {base64.b64decode(token): int(number) for token, number in pairs}


@lru_cache(maxsize=2)
def encoder(ranks: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=vocabulary(ranks), special_tokens={})


def packed(numbers: np.ndarray, data: bytes = b"") -> bytes:
    """Unsigned numbers, stored byte plane by byte plane, and bytes, compressed."""
    planes = np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return zlib.compress(np.uint64(len(numbers)).tobytes() + planes.tobytes() + data, 1)


def unpacked(blob: bytes) -> tuple[np.ndarray, bytes]:
    raw = zlib.decompress(blob)
    n = int(np.frombuffer(raw, np.uint64, 1)[0])
    planes = np.frombuffer(raw, np.uint8, 4 * n, 8).reshape(4, n)
    return np.ascontiguousarray(planes.T).view("<u4").reshape(-1).astype(np.int64), raw[8 + 4 * n :]


class Block:
    """The pre-tokens of neighbouring texts: the distinct ones, most frequent first,
    and for each position the number of its pre-token."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray) -> None:
        raw = data.tobytes()
        self.name = xxhash.xxh3_64_intdigest(raw, xxhash.xxh32_intdigest(bounds.tobytes())) >> 1
        codes = np.frombuffer(raw.decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
        head = np.flatnonzero((data & 0xC0) != 0x80)
        first = np.searchsorted(head, bounds)
        at = starts(codes, first[:-1]) if len(codes) else np.zeros(0, np.int64)
        self.per_text = np.diff(np.searchsorted(at, first))
        begin = head[at]
        end = np.append(begin[1:], len(data))[: len(begin)]
        hashes = span_hashes(Reading().tables()[0], data, begin, end)
        distinct, where, number, count = np.unique(
            hashes, return_index=True, return_inverse=True, return_counts=True
        )
        order = np.argsort(-count, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.numbers = place[number]
        self.bucket = (distinct[order] >> np.uint64(40)).astype(np.int64) % BUCKETS
        self.begin, self.end, self.raw = begin[where[order]], end[where[order]], raw


def blocks(column: pa.Array) -> Iterator[tuple[int, int, Block]]:
    """(first row, row after the last, block) over a column of texts."""
    data, bounds = text_bytes(column)
    row = 0
    while row < len(column):
        to = max(row + 1, int(np.searchsorted(bounds, bounds[row] + BLOCK_BYTES, "right")) - 1)
        yield row, to, Block(data[bounds[row] : bounds[to]], bounds[row : to + 1] - bounds[row])
        row = to


def sent_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct pre-tokens of every block, one row per bucket."""
    for batch in batches:
        for _, _, block in blocks(batch.column(0)):
            order = np.argsort(block.bucket, kind="stable")
            cuts = np.searchsorted(block.bucket[order], np.arange(BUCKETS + 1))
            kept = [b for b in range(BUCKETS) if cuts[b] < cuts[b + 1]]
            rows = []
            for b in kept:
                own = order[cuts[b] : cuts[b + 1]]
                spans = zip(block.begin[own].tolist(), block.end[own].tolist(), strict=True)
                rows.append(packed(block.end[own] - block.begin[own], b"".join(block.raw[x:y] for x, y in spans)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([block.name] * len(kept), pa.int64()), pa.array(kept, pa.int32()), pa.array(rows, pa.binary())],
                ["block", "bucket", "words"],
            )


def encoded_words(batches: Iterator[pa.RecordBatch], ranks: bytes) -> Iterator[pa.RecordBatch]:
    """The ids of each bucket's pre-tokens; a pre-token is encoded when first met.

    Blocks of equal content send equal rows, and only the first is answered."""
    encode = encoder(ranks).encode_ordinary
    known: dict[bytes, bytes] = {}
    answered: set[tuple[int, int]] = set()
    for batch in batches:
        sent = list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True))
        first = {place: k for k, place in reversed(list(enumerate(sent))) if place not in answered}
        answered.update(first)
        batch = batch.take(pa.array(sorted(first.values()), pa.int64()))
        rows = []
        for blob in batch.column(2).to_pylist():
            lengths, data = unpacked(blob)
            ends = np.cumsum(lengths)
            found = []
            for a, b in zip((ends - lengths).tolist(), ends.tolist(), strict=True):
                word = data[a:b]
                ids = known.get(word)
                if ids is None:
                    ids = known[word] = np.array(encode(word.decode()), "<u4").tobytes()
                found.append(ids)
            counts = np.fromiter(map(len, found), np.int64, len(found)) // 4
            numbers = np.frombuffer(b"".join(found), "<u4")
            rows.append(packed(np.concatenate([counts, numbers])))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(rows, pa.binary())], ["block", "bucket", "ids"]
        )


def kept_positions(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Keys, pre-tokens per text, buckets and positions of every block."""
    for batch in batches:
        for row, to, block in blocks(batch.column(1)):
            keys = batch.column(0).slice(row, to - row)
            offsets = pa.array([0, len(keys)], pa.int32())
            blobs = [packed(block.per_text), packed(block.bucket), packed(block.numbers)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([block.name], pa.int64()),
                    pa.ListArray.from_arrays(offsets, pa.concat_arrays([keys])),
                    *[pa.array([blob], pa.binary()) for blob in blobs],
                ],
                names,
            )


def gathered(begin: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers begin, begin + 1, ... of every range, one range after another."""
    ends = np.cumsum(count)
    return np.repeat(begin - ends + count, count) + np.arange(ends[-1] if len(ends) else 0)


def reassembled(
    batches: Iterator[pa.RecordBatch], names: list[str], ranks: bytes | None
) -> Iterator[pa.RecordBatch]:
    """(key, ids) per text from the positions of its block and the joined ids; given
    the ranks, the digest of the decoded text as well."""
    for batch in batches:
        for k in range(batch.num_rows):
            keys = batch.column("keys").slice(k, 1).flatten()
            per_text, bucket, numbers = (
                unpacked(batch.column(c)[k].as_py())[0] for c in ("per_text", "buckets", "numbers")
            )
            count, begin = np.zeros(len(bucket), np.int64), np.zeros(len(bucket), np.int64)
            pool, size, filled = [np.zeros(0, np.int64)], 0, 0
            # Blocks of equal content have one name and send equal parts.
            parts = {part["bucket"]: part["ids"] for part in batch.column("parts")[k].as_py() or []}
            for which, blob in parts.items():
                own = np.flatnonzero(bucket == which)
                values = unpacked(blob)[0]
                count[own] = values[: len(own)]
                begin[own] = size + np.cumsum(count[own]) - count[own]
                pool.append(values[len(own) :])
                size += len(pool[-1])
                filled += len(own)
            if filled != len(bucket):
                raise RuntimeError("a block's pre-tokens changed between two reads; store the texts first")
            ids = np.concatenate(pool)[gathered(begin[numbers], count[numbers])].astype("<u4")
            total = np.concatenate([[0], np.cumsum(count[numbers])])
            bounds = total[np.concatenate([[0], np.cumsum(per_text)])] * 4
            data = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(keys), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(ids)]
            )
            columns = [keys, data.cast(pa.binary())]
            if ranks is not None:
                texts = (text_of(ids[a:b], ranks) for a, b in zip(bounds[:-1] // 4, bounds[1:] // 4, strict=True))
                columns.append(pa.array([hashlib.sha256(text).hexdigest() for text in texts], pa.string()))
            yield pa.RecordBatch.from_arrays(columns, names)


def encode(
    docs: DataFrame, ranks: bytes, key: str = "doc_id", text: str = "text", verify: bool = False
) -> DataFrame:
    """(key, ids) for every text; ``ids`` holds little-endian unsigned 32-bit integers.

    With ``verify``, the ids are decoded again where they are put together, and
    ``decoded_sha256`` is the digest of the bytes they stand for.
    """
    words = docs.select(text).mapInArrow(sent_words, "block long, bucket int, words binary")
    ids = (
        words.hint("rebalance", F.col("bucket"))
        .mapInArrow(lambda rows: encoded_words(rows, ranks), "block long, bucket int, ids binary")
        .groupBy("block")
        .agg(F.collect_list(F.struct("bucket", "ids")).alias("parts"))
    )
    fields = [
        StructField("block", LongType()),
        StructField("keys", ArrayType(docs.schema[key].dataType)),
        *[StructField(name, BinaryType()) for name in ("per_text", "buckets", "numbers")],
    ]
    names = [field.name for field in fields]
    positions = docs.select(key, text).mapInArrow(lambda rows: kept_positions(rows, names), StructType(fields))
    result = StructType([docs.schema[key], StructField("ids", BinaryType())])
    if verify:
        result = result.add("decoded_sha256", StringType())
    table = ranks if verify else None
    return positions.join(ids, "block", "left").mapInArrow(
        lambda rows: reassembled(rows, result.names, table), result
    )


@lru_cache(maxsize=2)
def token_bytes(ranks: bytes) -> list[bytes]:
    """The token-byte table: the bytes of every id."""
    known = vocabulary(ranks)
    table = [b""] * (max(known.values(), default=-1) + 1)
    for token, number in known.items():
        table[number] = token
    return table


def text_of(ids: np.ndarray, ranks: bytes) -> bytes:
    """The bytes that ids stand for."""
    return b"".join(map(token_bytes(ranks).__getitem__, ids.tolist()))


def decoded(ids: Column, ranks: bytes) -> Column:
    """The bytes that a column of ids stands for, looked up in the token-byte table."""

    @pandas_udf(BinaryType())
    def decode(rows: pd.Series) -> pd.Series:
        return rows.map(lambda row: text_of(np.frombuffer(row, "<u4"), ranks))

    return decode(ids)
