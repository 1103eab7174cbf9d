"""When plants key in their goods receipts, from the receipt feed.

A batch adds the sessions among its own new receipts.  Sessions that overlap, or lie
less than the gap apart, are one: merging those of all batches gives the sessions of
the sorted feed, whatever the order of arrival, and a late receipt can join two.
Sessions are first made per plant and day, so a busy plant is spread over its days.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procurelens.functions.numeric import utc_day
from procurelens.sources.tables import Tables
from procurelens.streaming.feeds import committed_changes, file_stream, replace_changes, start, take_batch

GAP_MINUTES = 30
COUNTS = ("receipt_count", "catch_up_count")


def merged_sessions(sessions: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Sessions of a plant joined where less than the gap lies between them."""
    in_order = Window.partitionBy("plant_id").orderBy("session_start", "session_end")
    end_before = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.unix_micros("session_start") - F.unix_micros(end_before) >= gap_minutes * 60_000_000
    numbered = sessions.withColumn("_new", F.when(F.coalesce(apart, F.lit(True)), 1).otherwise(0))
    numbered = numbered.withColumn("_number", F.sum("_new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("plant_id", "_number").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        *[F.sum(c).cast("long").alias(c) for c in COUNTS],
    ).drop("_number")


def sessions_of(t: Tables, gap_minutes: int = GAP_MINUTES) -> Callable[[DataFrame], DataFrame]:
    """A function that finds the sessions among receipts, by the plants of their orders."""
    # Spark joins rows that are exactly a gap apart; here these belong to two sessions.
    gap = f"{gap_minutes * 60 - 1} seconds 999999 microseconds"

    def find(receipts: DataFrame) -> DataFrame:
        items = t.purchase_order_items.select("po_item_id", "po_id")
        plants = t.keyed("purchase_orders").select("po_id", "plant_id")
        day = utc_day(F.col("entered_at"))
        return (
            receipts.join(items, "po_item_id")
            .join(plants, "po_id")
            .groupBy("plant_id", day.alias("day"), F.session_window("entered_at", gap))
            .agg(
                F.min("entered_at").alias("session_start"),
                F.max("entered_at").alias("session_end"),
                F.count(F.lit(1)).alias(COUNTS[0]),
                F.count(F.when(day > F.col("receipt_date"), 1)).alias(COUNTS[1]),
            )
            .drop("day", "session_window")
        )

    return find


def run_entry_sessions_stream(
    t: Tables, feed: str, checkpoint: str, output: str, max_files: int | None = None, available_now: bool = True
):
    """Start the stream of entry sessions; returns the StreamingQuery.

    Receipts of any status count once each; those whose PO item or PO is not in ``t``
    are left out."""
    rows = file_stream(t.spark, feed, "goods_receipts", max_files).select(
        "goods_receipt_id", "po_item_id", "receipt_date", "entered_at"
    )
    return start(rows, checkpoint, take_batch(output, "goods_receipt_id", sessions_of(t)), available_now)


def entry_sessions_table(spark: SparkSession, output: str) -> DataFrame:
    """Each plant's sessions so far: first and last receipt, receipts, and those keyed in
    on a later day than their receipt date."""
    columns = ["plant_id", "session_start", "session_end", *COUNTS]
    return merged_sessions(committed_changes(spark, output)).select(*columns)


def compact_sessions(spark: SparkSession, output: str) -> None:
    """Replace the sessions of all committed batches by the merged ones, between triggers."""
    replace_changes(spark, output, entry_sessions_table(spark, output))
