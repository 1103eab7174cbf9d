"""The text-table jobs: each reads its whole tables and returns one result table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.llm import (
    bpe,
    decontaminate,
    html_text,
    infill,
    neighbours,
    pii,
    quality_model,
    quality_rules,
    repeats,
    secrets,
    simhash,
    vector_codes,
    warc,
)
from procurelens.sources.storage import shared_scratch


def read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{table}.parquet")


def document_rule_ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    entries = quality_rules.apply_policy(
        quality_rules.ledger(read(spark, sf_dir, "documents").select("doc_id", "text"))
    )
    return entries.drop("text", "n_capitals", "n_lines")


def document_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate class of every document."""
    return simhash.near_duplicates(spark, read(spark, sf_dir, "documents"))


def documents_holding_benchmark_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item found inside a document, with the share of it found."""
    return decontaminate.contained_items(
        read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark")
    )


def span_list(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined in their order."""
    return F.array_join(
        F.transform(
            spans,
            lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")),
        ),
        ",",
    )


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials found in every document, counted by kind and by who else holds them."""
    found = secrets.scan(spark, read(spark, sf_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*secrets.BASE_KINDS))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}")
        for kind in secrets.BASE_KINDS
    ]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(span_list(base), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"),
        "n_live",
        "n_example",
    )


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article text of every web page."""
    pages = read(spark, sf_dir, "pages")
    return pages.select("page_id", "url", html_text.extracted(F.col("html")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def document_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Chance that each document is of good quality, learnt from three quarters of the keys.

    The remaining quarter is held out for measuring the model.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs, labels = read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels")
    trees = quality_model.fitted(docs, labels.where(~held_out), "doc_id", "quality")
    scores = quality_model.scored(docs, trees, {"doc_id": F.col("doc_id"), "held_out": held_out})
    return scores.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def page_archive_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all web pages, read the archives back and report every record."""
    path = shared_scratch(spark, "archives")
    warc.write_archives(spark, read(spark, sf_dir, "pages"), path)

    def page(column: str) -> Column:
        return F.regexp_extract(column, r"<urn:page:(-?\d+)[:>]", 1).try_cast("bigint")

    return warc.read_archives(spark, path).select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
        "intact",
    )


def document_tokens(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    ranks = bpe.read_ranks(f"{folder}/byte_bpe_multi_50k.tiktoken")
    tokens = bpe.encode(read(spark, sf_dir, "documents"), ranks, verify=True)
    return tokens.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        "decoded_sha256",
    )


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data found in every document, counted by kind for what the patterns find."""
    docs = read(spark, sf_dir, "documents")
    found = pii.personal_data(docs, pii.trained(pii.training_windows(docs)))
    base = F.filter("spans", lambda s: s["by_pattern"])
    kinds = F.transform(base, lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}")
        for kind in pii.KINDS
    ]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(span_list(base), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"),
    )


def document_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every passage of 50 words or more that a document shares with another."""
    return repeats.repeated_passages(spark, read(spark, sf_dir, "documents"))


def document_infill_examples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its middle moved to the end, and put together again."""
    examples = infill.infill_examples(read(spark, sf_dir, "documents"))
    return examples.select(
        "doc_id",
        F.col("n_tokens").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infill.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def embedding_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A 16-byte code of every embedding, and how far codes are from what they stand for."""
    rows = read(spark, sf_dir, "embeddings")
    books = vector_codes.fitted(rows)
    if books is None:
        return spark.createDataFrame(
            [], "vec_id long, code string, error long, label_error long, codebooks_sha256 string"
        )
    codes = vector_codes.with_label_error(spark, vector_codes.encoded(rows, books))
    return codes.select("vec_id", "code", "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256"))


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest embeddings to every hundredth one."""
    rows = read(spark, sf_dir, "embeddings")
    return neighbours.nearest(spark, rows, rows.where("vec_id % 100 = 0"))
