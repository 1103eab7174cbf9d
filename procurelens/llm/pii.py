"""Personal data in texts: fixed patterns, and a trained tagger for what they miss.

The patterns find e-mail addresses, IP addresses, payment cards and phone
numbers.  They also label a bounded sample of text windows, from which a
character tagger learns how such data look; it then finds forms that a pattern
or its check rejects, such as two card numbers in a row.

Texts are tagged in overlapping windows.  Each window is decoded by itself, and
the spans of all windows of a text are then reconciled: a span cut by a window's
edge gives way to the whole one next door, the one further from an edge wins,
and nothing replaces a span found by a pattern.  Every span holds a digit or an
at sign, so windows without either are skipped; this changes no result.

Defined results for odd input: null and empty texts hold nothing; repeated rows
each get their spans; an empty table, or a sample without any span, leaves the
patterns alone; other columns are not looked at.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from procurelens.llm.tagger import Tagger, classes

KINDS = ("email", "ip", "card", "phone")
WINDOW = 96
STRIDE = 48
SAMPLE_WINDOWS = 1500
HINT = re.compile("[0-9@]")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number starts where its digits start, so long runs of digits are tried once.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGITS = re.compile("[0-9]")
# What a span found by the tagger must look like at least, by kind.
SHAPES = (
    re.compile(r"[^\s@]+@[^\s@]+\.[^\s@]+"),
    re.compile(r"[0-9]{1,3}(?:[. ]+[0-9]{1,3}){3}"),
    re.compile(r"[0-9](?:[ -]?[0-9]){12,18}"),
    re.compile(r"[+(]?[0-9](?:[ ().-]*[0-9]){7,14}"),
)

Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    """The check that payment card numbers pass."""
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [d * 2 - 9 * (d > 4) for d in values[1::2]]) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def patterns(text: str) -> list[Span]:
    """(kind, start, end) of every span that the patterns accept, in order."""
    found = [(0, start, end) for start, end in emails(text)]
    if DIGITS.search(text):
        for m in ADDRESS.finditer(text):
            parts = [part.lstrip("0") for part in m[0].split(".")]
            if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
                found.append((1, m.start(), m.end()))
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn(digits):
                found.append((2, m.start(), m.end()))
        for m in PHONE.finditer(text):
            if 8 <= len(DIGITS.findall(m[0])) <= 15:
                found.append((3, m.start(), m.end()))
    return found


def plausible(kind: int, text: str, start: int, end: int) -> bool:
    """Whether a tagged span stands alone and has the characters of its kind."""
    alone = not (text[start - 1 : start].isalnum() or text[end : end + 1].isalnum())
    return alone and SHAPES[kind].fullmatch(text, start, end) is not None


def window_starts(text: str) -> list[int]:
    """The windows of a text that hold a digit or an at sign."""
    marks = {m.start() // STRIDE for m in HINT.finditer(text)}
    return sorted({k * STRIDE for k in marks | {k - 1 for k in marks if k}})


def training_windows(docs: DataFrame, text: str = "text") -> list[tuple[str, list[Span]]]:
    """At most ``SAMPLE_WINDOWS`` different windows with their labelled spans, drawn by hash."""
    schema = "rank long, window string, kinds array<int>, starts array<int>, ends array<int>"

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {}
            for body in batch.column(0).to_pylist():
                if not body or not HINT.search(body):
                    continue
                spans = patterns(body)
                for start in window_starts(body):
                    part = body[start : start + WINDOW]
                    inside = [s for s in spans if s[1] < start + WINDOW and s[2] > start]
                    whole = all(a >= start and b <= start + WINDOW for _, a, b in inside)
                    digits = len(DIGITS.findall(part)) - sum(
                        len(DIGITS.findall(body[a:b])) for _, a, b in inside
                    )
                    # Numbers that no pattern accepts could be either; they teach nothing.
                    if whole and digits <= 4 and (inside or "@" not in part):
                        own = [(kind, a - start, b - start) for kind, a, b in inside]
                        rows[part] = (xxhash.xxh64_intdigest(part.encode("utf-8", "replace")) >> 1, own)
            # More than the sample from one batch can never be needed.
            best = sorted((rank, part, own) for part, (rank, own) in rows.items())[:SAMPLE_WINDOWS]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([r[0] for r in best], pa.int64()),
                    pa.array([r[1] for r in best], pa.string()),
                    *[pa.array([[s[k] for s in r[2]] for r in best], pa.list_(pa.int32())) for k in range(3)],
                ],
                ["rank", "window", "kinds", "starts", "ends"],
            )

    different = (
        docs.select(text)
        .mapInArrow(windows, schema)
        .groupBy("rank", "window")
        .agg(F.min(F.struct("kinds", "starts", "ends")).alias("spans"))
        .select("rank", "window", "spans.*")
    )
    sample = different.orderBy("rank", "window").limit(SAMPLE_WINDOWS)
    return [
        (row.window, list(zip(row.kinds, row.starts, row.ends, strict=True))) for row in sample.collect()
    ]


def trained(sample: list[tuple[str, list[Span]]]) -> Tagger | None:
    """A tagger fitted to labelled windows, or none if nothing is labelled."""
    if not any(spans for _, spans in sample):
        return None
    ids = np.stack([classes(text, WINDOW) for text, _ in sample])
    labels = np.zeros(ids.shape, np.int64)
    for row, (_, spans) in enumerate(sample):
        for kind, start, end in spans:
            labels[row, start:end] = 2 * kind + 2
            labels[row, start] = 2 * kind + 1
    tagger = Tagger.new(2 * len(KINDS) + 1)
    tagger.fit(ids, labels)
    return tagger


def tagged(labels: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """(row, kind, start, end) of the labelled spans of decoded windows."""
    for row in np.flatnonzero(labels.any(axis=1)).tolist():
        kind, start = -1, 0
        for at, label in enumerate([*labels[row].tolist(), 0]):
            if kind >= 0 and label != 2 * kind + 2:
                yield row, kind, start, at
                kind = -1
            if kind < 0 and label:
                kind, start = (label - 1) // 2, at


def reconciled(text: str, base: list[Span], found: list[tuple[int, int, int, int]]) -> list[Span]:
    """Spans of all windows of a text that overlap neither each other nor ``base``.

    ``found`` holds (distance from the window's edge, kind, start, end)."""
    # Taken stretches never overlap, so only the one that ends next after ``start`` matters.
    taken: list[tuple[int, int]] = []  # (end, start)
    for a, b in sorted((a, b) for _, a, b in base):
        if taken and a < taken[-1][0]:
            a, b = taken[-1][1], max(b, taken.pop()[0])
        taken.append((b, a))
    out = []
    for edge, kind, start, end in sorted(found, key=lambda s: (-s[0], s[2], s[3], s[1])):
        if edge > 0 and plausible(kind, text, start, end):
            at = bisect_right(taken, (start, end))
            if at == len(taken) or taken[at][1] >= end:
                taken.insert(at, (end, start))
                out.append((kind, start, end))
    return out


def all_spans(texts: list[str | None], tagger: Tagger | None) -> list[list[tuple[int, int, int, bool]]]:
    """Per text, (kind, start, end, found by a pattern), by kind and then start."""
    base = [patterns(text) if text and HINT.search(text) else [] for text in texts]
    found: dict[int, list[tuple[int, int, int, int]]] = {}
    if tagger:
        places = [(n, s) for n, text in enumerate(texts) if text and HINT.search(text) for s in window_starts(text)]
        for at in range(0, len(places), 2048):
            part = places[at : at + 2048]
            ids = np.stack([classes(texts[n][s : s + WINDOW], WINDOW) for n, s in part])
            for row, kind, start, end in tagged(tagger.decode(ids)):
                n, s = part[row]
                left = start if s else WINDOW
                right = WINDOW - end if s + WINDOW < len(texts[n]) else WINDOW
                end = min(s + end, len(texts[n]))
                found.setdefault(n, []).append((min(left, right), kind, s + start, end))
    return [
        sorted([(*s, True) for s in spans] + [(*s, False) for s in reconciled(texts[n] or "", spans, found.get(n, []))])
        for n, spans in enumerate(base)
    ]


def personal_data(
    docs: DataFrame, tagger: Tagger | None, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(key, spans) for every row, found where the texts are read.

    A span has ``kind``, ``start`` and ``end`` in code points (end exclusive) and
    ``by_pattern``; spans are ordered by kind as in ``KINDS``, then by start.
    """
    span = StructType(
        [
            StructField("kind", StringType()),
            StructField("start", IntegerType()),
            StructField("end", IntegerType()),
            StructField("by_pattern", BooleanType()),
        ]
    )
    schema = StructType([docs.schema[key], StructField("spans", ArrayType(span))])
    shape = pa.list_(
        pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_pattern", pa.bool_())])
    )

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                [{"kind": KINDS[k], "start": a, "end": b, "by_pattern": p} for k, a, b, p in spans]
                for spans in all_spans(batch.column(1).to_pylist(), tagger)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, shape)], schema.names)

    return docs.select(key, text).mapInArrow(find, schema)
