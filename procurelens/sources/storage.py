"""Versioned outputs on shared storage.

Jobs never overwrite or delete what they publish.  Each run writes into a new
version folder, and publication is an append to a small Parquet log written
last (appending a file is atomic on object stores, renaming a folder is not).
Readers take the newest published version from the log, so a failed run
leaves the previous publication readable and unchanged.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

PUBLICATIONS = "_publications"

PUBLICATION_SCHEMA = StructType(
    [
        StructField("version", StringType()),
        StructField("item", StringType()),
        StructField("location", StringType()),
        StructField("published_at", TimestampType()),
    ]
)


def new_version() -> str:
    """A sortable, unique version name for one run."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"v{stamp}-{uuid.uuid4().hex[:8]}"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory, the shared location the cluster
    names for intermediate data (``spark.checkpoint.dir``).

    A local-mode session with none configured gets a fresh temporary folder;
    on a cluster a shared directory must be configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-procurelens-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    return sc.getCheckpointDir()


def shared_scratch(spark: SparkSession, purpose: str) -> str:
    """A new folder under the session's checkpoint directory."""
    return f"{checkpoint_dir(spark).rstrip('/')}/procurelens/{purpose}/{new_version()}"


def readable(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a Parquet dataset."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True


def publications(spark: SparkSession, target: str) -> DataFrame:
    path = f"{target.rstrip('/')}/{PUBLICATIONS}"
    if not readable(spark, path):
        return spark.createDataFrame([], PUBLICATION_SCHEMA)
    return spark.read.schema(PUBLICATION_SCHEMA).parquet(path)


def publish(spark: SparkSession, target: str, version: str, items: dict[str, str]) -> None:
    """Record ``items`` (name -> location) of ``version`` as published."""
    now = datetime.now(timezone.utc)
    rows = [(version, name, location, now) for name, location in sorted(items.items())]
    spark.createDataFrame(rows, PUBLICATION_SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{target.rstrip('/')}/{PUBLICATIONS}"
    )


def latest_published(spark: SparkSession, target: str) -> DataFrame:
    """The newest published location of every item."""
    log = publications(spark, target)
    newest = log.groupBy("item").agg(F.max("version").alias("version"))
    return log.join(newest, ["item", "version"], "inner").select("item", "version", "location")
