"""Fill-in-middle examples against a version that lists the tokens."""

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from procurelens.llm import infill
from procurelens.llm.wavelet import WaveletMatrix


def test_wavelet_matrix_counts_symbols():
    symbols = np.random.default_rng(1).integers(0, 8, 1000).astype(np.uint8)
    matrix = WaveletMatrix(symbols, 3)
    at = np.arange(len(symbols) + 1)
    for symbol in range(8):
        assert matrix.rank(symbol, at).tolist() == [0, *np.cumsum(symbols == symbol).tolist()]
    assert WaveletMatrix(symbols[:0], 3).rank(5, np.zeros(1, np.int64)).tolist() == [0]


def example(key, text):
    text = text or ""
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    draw = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    a, b = sorted(d % (len(tokens) + 1) for d in draw[:2])
    prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if not text or any(marker in text for marker in ("<P>", "<S>", "<M>")) or draw[2] % 100 >= 90:
        return len(tokens), "plain", None, None, text, text
    form = "spm" if draw[3] % 100 < 20 else "psm"
    output = {"psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]
    return len(tokens), form, len(prefix), len(middle), output, text


def test_examples_equal_those_from_listed_tokens(docs, odd_texts):
    texts = ["a", "ab c", "é́ß 中文😀x", "< P>a<S", "has <M> inside", "x<", ">y", "[`{@z"]
    pairs = odd_texts + [(100 + n, texts[n % len(texts)]) for n in range(160)]
    rows = infill.infill_examples(docs(pairs)).withColumn("back", infill.restored(F.col("output"), F.col("form")))
    got = [tuple(r) for r in rows.collect()]
    assert sorted(got, key=repr) == sorted([(key, *example(key, text)) for key, text in pairs], key=repr)
    assert {r[2] for r in got} == {"plain", "psm", "spm"}


def test_cuts_do_not_depend_on_the_size_of_blocks(monkeypatch):
    texts = pa.array(["word, " * (n % 5) * 40 for n in range(40)])
    draws = [pa.array(range(k, 40 + k)) for k in (3, 90)]
    expected = infill.cuts.func(texts, *draws)
    monkeypatch.setattr(infill, "BLOCK_BYTES", 100)
    assert infill.cuts.func(texts, *draws).equals(expected)


def test_empty_table(docs):
    assert infill.infill_examples(docs([])).collect() == []
