"""The jobs on whole text tables return what plain versions find in the same tables."""

import hashlib
import os

import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken

from procurelens.llm import bpe, queries
from tests.llm.test_infill import example
from tests.llm.test_rules_and_secrets import spans


def digest(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


@pytest.fixture(scope="module")
def documents(odd):
    return [(r["doc_id"], r["text"] or "") for r in pq.read_table(f"{odd}/documents.parquet").to_pylist()]


def same(rows, want):
    assert sorted(map(tuple, rows), key=repr) == sorted(want, key=repr)


def test_infill_examples(spark, odd, documents):
    found = [(key, example(key, text)) for key, text in documents]
    want = [(key, *e[:4], digest(e[4]), digest(e[5])) for key, e in found]
    same(queries.document_infill_examples(spark, odd).collect(), want)


def test_secrets(spark, odd, documents):
    columns = ("doc_id", "n_assign", "n_access", "n_hex", "base_sha256")
    want = []
    for key, text in documents:
        found = spans(text)
        counts = [sum(s[1] == rank for s in found) for rank in range(3)]
        want.append((key, *counts, digest(",".join(f"{kind}:{start}:{end}" for start, _, kind, end in found))))
    same(queries.document_secrets(spark, odd).select(*columns).collect(), want)


def test_tokens(spark, odd, documents):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = bpe.vocabulary(file.read())
    plain = tiktoken.Encoding("plain", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    want = []
    for key, text in documents:
        ids = plain.encode_ordinary(text)
        want.append((key, len(ids), digest(np.array(ids, "<u4").tobytes()), digest(text)))
    same(queries.document_tokens(spark, odd).collect(), want)


def test_neighbours(spark, odd):
    rows = [r for r in pq.read_table(f"{odd}/embeddings.parquet").to_pylist() if r["embedding"] and any(r["embedding"])]
    keys, vectors = np.array([r["vec_id"] for r in rows]), np.array([r["embedding"] for r in rows], float)
    found = {}
    for r in queries.embedding_neighbours(spark, odd).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    asked = np.flatnonzero(keys % 100 == 0)
    assert set(found) == set(keys[asked].tolist())
    hits = 0
    for at in asked:
        gaps = np.sqrt(((vectors - vectors[at]) ** 2).sum(axis=1))
        gaps[at] = np.inf
        hits += len(found[keys[at]] & set(keys[np.lexsort((keys, gaps))[:10]].tolist()))
    assert hits >= 0.9 * 10 * len(asked)
