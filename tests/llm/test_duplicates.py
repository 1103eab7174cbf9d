"""Near duplicates, shared passages and benchmark items against brute-force versions."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import xxhash

from procurelens.llm import decontaminate, repeats, simhash
from procurelens.llm.components import connected
from tests.llm.conftest import prose

WORD = re.compile(r"[^ \x09-\x0D]+")


def fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    runs = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(prints):
    """(key, fingerprint) pairs to the smallest key linked to each, over all pairs."""
    found = []
    for start, _ in enumerate(prints):
        seen, waiting = {start}, [start]
        while waiting:
            at = waiting.pop()
            near = [
                n for n in range(len(prints)) if n not in seen and (prints[n][1] ^ prints[at][1]).bit_count() <= 4
            ]
            seen.update(near)
            waiting += near
        found.append(min((prints[n][0] for n in seen if prints[n][0] is not None), default=None))
    return found


def test_classes_match_all_pairs(spark, docs, odd_texts):
    base = prose(5, 400).split()
    pairs = list(odd_texts)
    for n in range(25):
        changed = base.copy()
        changed[n * 13] = f"word{n}"
        pairs.append((100 + n, " ".join(changed)))
    pairs += [(200 + n, prose(50 + n, 60)) for n in range(15)]
    prints = [(key, fingerprint(text)) for key, text in pairs]
    want = Counter((key, f"{p:016x}", root) for (key, p), root in zip(prints, smallest_reachable(prints), strict=True))
    assert Counter(map(tuple, simhash.near_duplicates(spark, docs(pairs)).collect())) == want
    stay = [r.doc_id for r in simhash.representatives(spark, docs(pairs)).collect()]
    assert len(stay) == len(set(stay)) and set(stay) == {root for _, _, root in want}
    assert simhash.near_duplicates(spark, docs(pairs).limit(0)).count() == 0


def test_anchors_lose_no_link(spark, monkeypatch):
    """Both covers, and anchors cut into pieces, connect what all pairs connect."""
    draw = random.Random(3)
    prints = set()
    for _ in range(60):
        value = draw.getrandbits(64)
        for _ in range(6):
            prints.add(value)
            value ^= sum(1 << b for b in draw.sample(range(64), draw.randint(1, 5)))
    prints = sorted(np.array(sorted(prints), np.uint64).view(np.int64).tolist())
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    want = dict(zip(prints, smallest_reachable([(p, p % 2**64) for p in prints]), strict=True))
    for cover, piece in ((simhash.COVER, 8192), (simhash.COVER, 2), (simhash.WIDE_COVER, 8192)):
        monkeypatch.setattr(simhash, "PIECE", piece)
        roots = connected(spark, simhash.close_prints(spark, table, 4, cover)).collect()
        assert {p: p for p in prints} | {r.node: r.root for r in roots} == want


def test_components_of_a_long_chain(spark):
    chain = spark.range(40).selectExpr("id AS a", "id + 1 AS b").union(spark.range(1).selectExpr("90L", "80L"))
    roots = {r.node: r.root for r in connected(spark, chain).collect()}
    assert roots == dict.fromkeys(range(41), 0) | {80: 80, 90: 80}


def test_links_may_differ_between_evaluations(spark):
    def turned(batches):
        for batch in batches:
            ids = batch.column(0).to_numpy()
            swap = np.random.default_rng().random(len(ids)) < 0.5
            yield pa.RecordBatch.from_arrays([pa.array(ids + swap), pa.array(ids + ~swap)], ["a", "b"])

    chain = spark.range(60).mapInArrow(turned, "a long, b long")
    assert {r.root for r in connected(spark, chain).collect()} == {0}


def shared_words(pairs, size=50):
    """Positions in a run of ``size`` words that another document holds too."""
    owners, words = defaultdict(set), {}
    for key, text in pairs:
        if key is not None:
            own = words[key] = WORD.findall(text or "")
            for i in range(len(own) - size + 1):
                owners[tuple(own[i : i + size])].add(key)
    out = defaultdict(set)
    for key, own in words.items():
        for i in range(len(own) - size + 1):
            if len(owners[tuple(own[i : i + size])]) > 1:
                out[key].update(range(i, i + size))
    return dict(out)


def test_shared_passages_match_all_runs(spark, docs, odd_texts):
    passage, other = prose(70, 64), prose(71, 51)
    pairs = list(odd_texts)
    for n in range(12):
        pairs.append((300 + n, f"{prose(400 + n, 90)} {passage} {prose(500 + n, 30 * (n % 3))}".strip()))
    pairs += [(330, other), (331, f"{other} {prose(9, 70)}"), (332, prose(72, 45)), (333, prose(72, 45))]
    got, first = defaultdict(set), {}
    for r in repeats.repeated_passages(spark, docs(pairs)).collect():
        got[r.doc_id].update(range(r.first_word, r.first_word + r.n_words))
        first[r.doc_id] = r.first_seen
    assert got == shared_words(pairs)
    assert first[300] and not first[301] and first[330] and not first[331]
    assert repeats.repeated_passages(spark, docs(pairs).limit(0)).count() == 0


def test_near_copies_hide_no_shared_passage(spark, docs):
    """Copies of 36 words that start at every place of a passage of 50 words."""
    pairs = []
    for n in range(40):
        words = prose(700 + n, 50).split()
        near = " ".join(words[5 + n % 10 : 41 + n % 10])
        pairs += [(10 * n, " ".join(words)), (10 * n + 1, f"{prose(800 + n, 30)} {' '.join(words)} {prose(900 + n, 9)}")]
        pairs.append((10 * n + 2, f"{prose(1000 + n, 40)} {near} {prose(1100 + n, 40)}"))
    got = defaultdict(set)
    for r in repeats.repeated_passages(spark, docs(pairs)).collect():
        got[r.doc_id].update(range(r.first_word, r.first_word + r.n_words))
    assert got == shared_words(pairs)


def test_first_copy_of_every_part_stays(spark, docs):
    a, b, c = (prose(n, 30) for n in (61, 62, 63))
    rows = repeats.repeated_passages(spark, docs([(1, f"{a} {b}"), (2, f"{a} {b} {c}"), (3, f"{b} {c}")])).collect()
    assert sorted(map(tuple, rows)) == [(1, 0, 60, True), (2, 0, 60, False), (2, 60, 30, True), (3, 0, 60, False)]


def test_common_words_hide_no_shared_passage(spark, docs, monkeypatch):
    """Pairs that share six more words than the 45 that all documents have, sorted over many partitions."""
    monkeypatch.setattr(repeats, "CROWD", 5)
    common = prose(64, 45)
    pairs = [(n, f"{prose(2000 + n, 20)} {n} {prose(3000 + n % 60, 6)} {common} {n} {prose(4000 + n, 20)}") for n in range(120)]
    pairs += [(n, f"{prose(2000 + n, 20)} {n} {common} {prose(65, 30)}") for n in range(120, 180)]
    got, first = defaultdict(set), defaultdict(set)
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "60"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        rows = repeats.repeated_passages(spark, docs(pairs)).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    for r in rows:
        got[r.doc_id].update(range(r.first_word, r.first_word + r.n_words))
        first[r.doc_id].add(r.first_seen)
    assert got == shared_words(pairs)
    assert first == {n: {n < 60 or n == 120} for n in range(180)}


def test_items_are_found_by_containment(spark, docs, odd_texts, monkeypatch):
    items = {1: prose(80, 30), 2: prose(81, 12), 3: "too short", 4: None, 5: prose(80, 30), 6: prose(82, 5)}
    near = items[1].split()
    near[3] = "changed"
    far = items[1].split()
    far[5] = far[12] = far[20] = "changed"
    pairs = [
        *odd_texts,
        (500, f"{prose(90, 5000)} {items[1].upper()}, {prose(91, 300)}"),
        (501, " ".join(near)),
        (502, " ".join(far)),
        (504, "short, too"),
        (503, f"too short {items[2].replace(' ', ', ')} {items[6]}"),
    ]
    table = spark.createDataFrame(list(items.items()), "item_id long, text string")
    want = {(500, 1), (500, 5), (501, 1), (501, 5), (503, 2), (503, 3), (503, 6)}
    for size in (8 << 20, 100):
        monkeypatch.setattr(decontaminate, "BLOCK_BYTES", size)
        found = decontaminate.contained_items(docs(pairs), table).collect()
        assert {(r.doc_id, r.item_id) for r in found} == want and len(found) == len(want)
        clean = decontaminate.without_items(docs(pairs), table)
        assert Counter(r.doc_id for r in clean.collect()) == Counter(k for k, _ in pairs if k not in {500, 501, 503})
    assert decontaminate.contained_items(docs(pairs), table.limit(0)).count() == 0
    assert decontaminate.contained_items(docs(pairs).limit(0), table).count() == 0
