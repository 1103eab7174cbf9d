"""The corpus pipeline over tables with nulls and repeated rows."""

import os

import pytest

import corpus_pipeline
from procurelens.llm.stored import stored


def test_stages_keep_columns_and_take_effect(spark, odd):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stored(spark, stage(spark, docs, odd), "test-stage")
        assert after.dtypes == docs.dtypes, name
        docs = after
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] > counts[3] == counts[4] > 0
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, odd)
    assert tokens.count() == counts[-1]
    assert corpus_pipeline.run(spark, odd).count() == counts[-1]
