"""Vector codes and nearest neighbours against versions that compare everything."""

import hashlib
import math
import random

import numpy as np
import pytest

from procurelens.llm import neighbours, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, id int, vector string, list int"


def table(spark, rows):
    """Vectors with columns that clash with inner names."""
    return spark.createDataFrame([(*row, 1, "own", 2) for row in rows], SCHEMA)


def made_up(count, length=32, seed=1):
    """Vectors in groups of different size, with copies and odd rows."""
    draw = random.Random(seed)
    centres = [[draw.gauss(0, 1) for _ in range(length)] for _ in range(7)]
    rows = []
    for n in range(count):
        centre = centres[min(6, int(draw.expovariate(0.7)))]
        rows.append((n, [float(np.float32(c + draw.gauss(0, 0.5))) for c in centre], n % 4 or None))
    rows += [(count + n, list(rows[3][1]), 2) for n in range(count // 3)]
    odd = [None, [], [0.0] * length, [None, *[1.0] * (length - 1)], [math.nan] * length, [math.inf] * length, [1.0]]
    return rows + [(2 * count + 100 * n, vector, 1) for n, vector in enumerate(odd)]


def usable(rows, zero):
    return [
        r for r in rows
        if r[1] is not None and len(r[1]) == 32 and all(x is not None and math.isfinite(x) for x in r[1])
        and (zero or any(r[1]))
    ]


def plain_codes(rows, parts=16, size=64):
    """(code, error) by key and the codebooks' digest, comparing every part with every entry."""
    rows = sorted(usable(rows, zero=True))
    width = 32 // parts
    cut = [[tuple(math.floor(256 * x) for x in r[1][k * width : (k + 1) * width]) for k in range(parts)] for r in rows]
    books = [[c[k] for c in cut[:size]] for k in range(parts)]

    def far(a, b):
        return sum((x - y) ** 2 for x, y in zip(a, b, strict=True))

    def assign():
        return [[min((far(c[k], e), n) for n, e in enumerate(books[k])) for k in range(parts)] for c in cut]

    for _ in range(2):
        found = assign()
        for k in range(parts):
            for n in range(len(books[k])):
                own = [c[k] for c, f in zip(cut, found, strict=True) if f[k][1] == n]
                if own:
                    books[k][n] = tuple(sum(x) // len(own) for x in zip(*own, strict=True))
    codes = {
        r[0]: ("".join(f"{n:02x}" for _, n in f), sum(d for d, _ in f)) for r, f in zip(rows, assign(), strict=True)
    }
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return codes, digest


def test_codes_equal_those_of_comparing_all_entries(spark):
    rows = made_up(200)
    frame = table(spark, rows)
    books = vector_codes.fitted(frame)
    got = vector_codes.with_label_error(spark, vector_codes.encoded(frame, books)).collect()
    codes, digest = plain_codes(rows)
    assert books.sha256() == digest
    assert {r.vec_id: (r.code, r.error) for r in got} == codes
    labels = {row[0]: row[2] for row in rows}
    for r in got:
        assert r.label_error == sum(error for key, (_, error) in codes.items() if labels[key] == r.label)


def test_walk_between_entries_finds_the_first_nearest():
    draw = np.random.default_rng(3)
    book = vector_codes.Codebook(draw.integers(-4, 5, (200, 3)))
    parts = draw.integers(-6, 7, (5000, 3))
    gaps = ((parts[:, None] - book.entries[None]) ** 2).sum(axis=2)
    number, gap = book.nearest(parts)
    assert (number == gaps.argmin(axis=1)).all() and (gap == gaps.min(axis=1)).all()


@pytest.mark.parametrize("length", [5, 16])
def test_lengths_that_parts_do_not_divide(spark, length):
    frame = table(spark, [(n, [float(n + k) for k in range(length)], None) for n in range(3)])
    books = vector_codes.fitted(frame)
    codes = {r.vec_id: (r.code, r.error) for r in vector_codes.encoded(frame, books).collect()}
    assert codes == {n: (f"{n:02x}" * length + "00" * (16 - length), 0) for n in range(3)}


def test_no_codes_without_vectors(spark):
    assert vector_codes.fitted(table(spark, [])) is None
    assert vector_codes.fitted(table(spark, [(1, None, 1), (2, [math.nan], 1)])) is None


def plain_neighbours(rows, key, k=10):
    rows = usable(rows, zero=False)
    own = [r[1] for r in rows if r[0] == key]
    gaps = sorted((math.dist(own[0], r[1]), r[0]) for r in rows if r[0] != key)
    return [(n, gap) for gap, n in gaps[:k]]


@pytest.mark.parametrize("segment, queries", [(8192, 2048), (50, 3)])
def test_neighbours_against_all_vectors(spark, monkeypatch, segment, queries):
    monkeypatch.setattr(neighbours, "SEGMENT", segment)
    monkeypatch.setattr(neighbours, "QUERIES", queries)
    rows = made_up(1500)
    frame = table(spark, rows + rows[:5])
    found = {}
    for r in neighbours.nearest(spark, frame, frame.where("vec_id % 100 = 0")).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    wanted = {r[0] for r in usable(rows, zero=False) if r[0] % 100 == 0}
    assert set(found) == wanted
    hits = 0
    for key, own in found.items():
        assert sorted(own) == list(range(1, 11))
        listed = [own[n] for n in range(1, 11)]
        assert listed == sorted(listed, key=lambda x: (x[1], x[0]))
        best = dict(plain_neighbours(rows, key))
        shared = [(n, score) for n, score in listed if n in best]
        assert all(score == pytest.approx(best[n]) for n, score in shared)
        hits += len(shared)
    assert hits >= 0.9 * 10 * len(found)


def test_every_candidate_where_there_are_few(spark):
    rows = [(n, [float(n), 1.0], None) for n in range(4)] + [(100, [1.0, 1.0], None)]
    frame = table(spark, rows)
    got = neighbours.nearest(spark, frame, frame.where("vec_id % 100 = 0")).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r["rank"], r.vec_id, r.score) for r in got] == [
        (0, 1, 1, 1.0), (0, 2, 100, 1.0), (0, 3, 2, 2.0), (0, 4, 3, 3.0),
        (100, 1, 1, 0.0), (100, 2, 0, 1.0), (100, 3, 2, 1.0), (100, 4, 3, 2.0),
    ]
    assert neighbours.nearest(spark, frame.limit(0), frame).collect() == []
    assert neighbours.nearest(spark, frame, frame.limit(0)).collect() == []
