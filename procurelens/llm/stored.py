"""Cutting lineage with tables on the cluster's shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from procurelens.sources.storage import shared_scratch


def stored(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    Later steps then start from files that survive a lost executor, and every
    branch that reads the result sees the same rows.
    """
    path = shared_scratch(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
