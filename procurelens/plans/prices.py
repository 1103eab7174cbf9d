"""How long prices held."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.operators.ordered import in_parts, running_total, with_carried, within_part
from procurelens.sources.tables import as_tables

GROUP = ["vendor_id", "material_id", "document_currency"]
ORDER = ["po_created_date", "po_id", "po_item_number", "po_item_id"]


def price_change_runs(source, root: str | None = None) -> DataFrame:
    """Runs of successive PO items of a vendor, material and currency at one price.

    ``price_change_pct`` compares a run's price with that of the run before; it is
    null for the first run and after a price of 0.  A run that is cut by a
    partition's edge continues behind it, so a busy material is spread over tasks.
    """
    t = as_tables(source, root)
    orders = t.keyed("purchase_orders").where("po_lifecycle_status <> 'cancelled'").select(
        "po_id", "vendor_id", "document_currency", "po_created_date"
    )
    items = (
        t.purchase_order_items.where("po_item_lifecycle_status <> 'cancelled'")
        .join(orders, "po_id")
        .select(*GROUP, *ORDER, "unit_price")
    )
    last_price = F.max_by("unit_price", F.struct(*ORDER))
    rows = with_carried(in_parts(items, GROUP, ORDER), GROUP, "_price", last_price, lambda v: F.last(v, ignorenulls=True))
    before = F.coalesce(F.lag("unit_price").over(within_part(GROUP, ORDER)), "_price")
    rows = rows.withColumn("before", before)
    starts = F.when(F.col("before").eqNullSafe(F.col("unit_price")), 0).otherwise(1)
    runs = running_total(rows.withColumn("starts", starts), GROUP, ORDER, "starts", "run_number")
    old, new = F.col("old_price").cast("double"), F.col("unit_price")
    return (
        runs.groupBy(*GROUP, "run_number", "unit_price")
        .agg(
            F.count(F.lit(1)).alias("po_item_count"),
            F.min("po_created_date").alias("first_order_date"),
            F.max("po_created_date").alias("last_order_date"),
            F.max(F.when(F.col("starts") == 1, F.col("before"))).alias("old_price"),
        )
        .select(
            *GROUP,
            "run_number",
            "unit_price",
            "po_item_count",
            "first_order_date",
            "last_order_date",
            F.when(old != 0, ((new - F.col("old_price")) * 100).cast("double") / old).alias("price_change_pct"),
        )
    )
