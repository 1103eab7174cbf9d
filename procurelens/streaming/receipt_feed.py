"""Merge a goods-receipt feed into the current receipts table.

A receipt may arrive several times.  Per ``goods_receipt_id`` the row with
the greatest ``entered_at`` wins, ties broken by the row's other values, so
the merge is a maximum over a total order: merging the same feed again, or
overlapping slices in any order, gives the same table.  A merge writes the slice
and publishes it last; readers take the newest row per receipt, and compaction
now and then writes the whole table anew.  Nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.sources.schemas import TABLES
from procurelens.sources.storage import new_version, publications, publish, shared_scratch
from procurelens.sources.tables import as_tables

RECEIPT_COLUMNS = tuple(c.name for c in TABLES["goods_receipts"].columns)
WHOLE, SLICE = "whole_table", "slice"


def latest_per_receipt(rows: DataFrame) -> DataFrame:
    """One row per receipt ID: the greatest ``entered_at``, then the greatest
    remaining values.  A per-key maximum, aggregated partially before the
    shuffle."""
    rest = [c for c in RECEIPT_COLUMNS if c not in ("goods_receipt_id", "entered_at")]
    ordered = F.struct(F.col("entered_at"), *[F.col(c) for c in rest])
    best = rows.groupBy("goods_receipt_id").agg(F.max(ordered).alias("best"))
    return best.select("goods_receipt_id", *[F.col(f"best.{c}").alias(c) for c in ["entered_at", *rest]]).select(
        *RECEIPT_COLUMNS
    )


def current_receipts(spark: SparkSession, target: str) -> DataFrame | None:
    """The current receipts table under ``target``, if anything was merged: the newest
    row per receipt of the last whole table and the slices since."""
    log = publications(spark, target)
    whole = log.where(F.col("item") == WHOLE).agg(F.max("version")).first()[0] or ""
    paths = [r.location for r in log.where(F.col("version") >= whole).collect()]
    if not paths:
        return None
    return latest_per_receipt(spark.read.schema(TABLES["goods_receipts"].schema).parquet(*paths))


def _add(rows: DataFrame, target: str, item: str) -> None:
    version = new_version()
    location = f"{target.rstrip('/')}/versions/{version}/{item}.parquet"
    rows.write.parquet(location)
    publish(rows.sparkSession, target, version, {item: location})


def merge_receipt_feed(feed: DataFrame, target: str) -> DataFrame:
    """Merge ``feed`` into the current receipts table under ``target`` and return the new
    current table.  Only the feed's own rows are written."""
    _add(latest_per_receipt(feed.select(*RECEIPT_COLUMNS)), target, SLICE)
    return current_receipts(feed.sparkSession, target)


def compact_receipts(spark: SparkSession, target: str) -> None:
    """Write the current table as one, so that readers have few slices to merge.  Run it
    now and then, between merges."""
    current = current_receipts(spark, target)
    if current is not None:
        _add(current, target, WHOLE)


def receipt_feed_upsert(source, root: str | None = None, target: str | None = None) -> DataFrame:
    """Merge the goods-receipt table, taken as a feed, into the current
    receipts table under ``target`` (by default a new folder under the
    session's checkpoint directory)."""
    t = as_tables(source, root)
    target = target or shared_scratch(t.spark, "receipts")
    return merge_receipt_feed(t.goods_receipts, target)


# Reference SQL (DuckDB) for the merged table of one whole feed.
RECEIPT_FEED_UPSERT_SQL = """
SELECT DISTINCT ON (goods_receipt_id) goods_receipt_id, po_item_id, receipt_number, receipt_date, received_quantity,
    accepted_quantity, rejected_quantity, receipt_status, entered_at
FROM goods_receipts
ORDER BY goods_receipt_id, entered_at DESC, po_item_id DESC, receipt_number DESC, receipt_date DESC,
    received_quantity DESC, accepted_quantity DESC, rejected_quantity DESC, receipt_status DESC"""
