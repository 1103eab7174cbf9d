"""Settling goods receipts against invoice lines, first in, first out."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procurelens.functions.numeric import QUANTITY
from procurelens.operators.ordered import in_parts, running_total, with_carried, within_part
from procurelens.sources.tables import as_tables

ITEM = ["po_item_id"]


def queue(rows: DataFrame, order: Sequence[str], key: str, quantity: str) -> DataFrame:
    """Each row's stretch of its item's queue: its ``units``, from ``start`` to ``end``."""
    needed = rows.select(*dict.fromkeys([*ITEM, *order, key, quantity]))  # what in_parts gets, it writes
    ends = running_total(in_parts(needed, ITEM, order), ITEM, order, quantity, "end")
    units = F.col(quantity)
    return ends.select(*ITEM, F.col(key).alias("id"), units.alias("units"), (F.col("end") - units).alias("start"), "end")


def overlaps(left: DataFrame, right: DataFrame) -> DataFrame:
    """(po_item_id, left_id, right_id, shared) for the stretches of two queues that overlap.

    What one queue has beyond the other's end comes with a null ID of the other.

    Both queues cover an item's units without a gap, so at any unit the last stretch
    that began is the one that counts.  All beginnings are stacked, and both queues'
    last ones are carried along the units; a pair begins at the later of its two
    beginnings.  This takes one row per stretch, however unevenly they overlap."""
    sides = {"left": left, "right": right}
    begins = None
    for side, rows in sides.items():
        other = "right" if side == "left" else "left"
        stop = rows.groupBy(*ITEM).agg(F.sum("units").alias("at"))
        own = rows.select(*ITEM, F.col("start").alias("at"), F.struct("id", "end").alias(side), F.lit(None).alias(other))
        own = own.unionByName(stop.withColumn(side, F.lit(None)).withColumn(other, F.lit(None)))
        begins = own if begins is None else begins.unionByName(own)
    places = begins.groupBy(*ITEM, "at").agg(F.max("left").alias("left"), F.max("right").alias("right"))
    parts = in_parts(places, ITEM, ["at"])
    upto = within_part(ITEM, ["at"]).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for side in sides:
        latest = F.max_by(side, F.when(F.col(side).isNotNull(), F.col("at")))
        parts = with_carried(parts, ITEM, f"{side}_before", latest, lambda v: F.last(v, ignorenulls=True))
    now = parts.select(
        *ITEM,
        "at",
        *[F.coalesce(F.last(s, ignorenulls=True).over(upto), F.col(f"{s}_before")).alias(s) for s in sides],
    )
    for side in sides:
        now = now.withColumn(side, F.when(F.col(f"{side}.end") > F.col("at"), F.col(side)))
    shared = F.least("left.end", "right.end") - F.col("at")  # least() passes over nulls
    return now.where("left IS NOT NULL OR right IS NOT NULL").select(
        *ITEM, F.col("left.id").alias("left_id"), F.col("right.id").alias("right_id"), shared.alias("shared")
    )


def receipt_invoice_fifo(source, root: str | None = None) -> DataFrame:
    """Which receipt each invoiced quantity came with, and what stays open.

    Posted receipts of a PO item settle the lines of its invoices that are not
    cancelled, the first accepted unit the first invoiced one, whatever the
    prices.  One row per receipt and line that share units; what is left of
    either side has a null ID for the other.
    """
    t = as_tables(source, root)
    receipts = t.receipts.where((F.col("receipt_status") == "posted") & (F.col("accepted_quantity") > 0))
    invoices = t.keyed("invoices").where("invoice_status <> 'cancelled'").select("invoice_id", "invoice_received_date")
    lines = t.invoice_items.where("invoiced_quantity > 0").join(invoices, "invoice_id")
    received = queue(
        receipts, ["receipt_date", "receipt_number", "goods_receipt_id"], "goods_receipt_id", "accepted_quantity"
    )
    invoiced = queue(
        lines,
        ["invoice_received_date", "invoice_id", "invoice_item_number", "invoice_item_id"],
        "invoice_item_id",
        "invoiced_quantity",
    )
    return overlaps(received, invoiced).select(
        *ITEM,
        F.col("left_id").alias("goods_receipt_id"),
        F.col("right_id").alias("invoice_item_id"),
        F.col("shared").cast(QUANTITY).alias("settled_quantity"),
    )
