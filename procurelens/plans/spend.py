"""Committed spend at every level of its dimensions."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.functions.numeric import MONEY
from procurelens.params import DEFAULT_PARAMS, Params
from procurelens.plans.commitment import committed_items
from procurelens.plans.finance import UNASSIGNED
from procurelens.sources.tables import as_tables

DIMENSIONS = ("plant_id", "purchasing_group_id", "material_group_id", "order_month")


def at_levels(cells: DataFrame, levels: list[tuple[str, ...]]) -> DataFrame:
    """Cells summed at each level, keeping vendors apart, and then over the vendors.

    Counted that way, distinct vendors need no set per row."""
    level = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(",".join(own)).alias("level"),
                    *[(F.col(d) if d in own else F.lit(None).cast(cells.schema[d].dataType)).alias(d) for d in DIMENSIONS],
                )
                for own in levels
            ]
        )
    )
    measures = ("value", "items", "orders")
    keys = ["document_currency", "level", *DIMENSIONS]
    per_vendor = (
        cells.select("document_currency", "vendor_id", *measures, level.alias("at"))
        .select("document_currency", "vendor_id", *measures, "at.*")
        .groupBy(*keys, "vendor_id")
        .agg(*[F.sum(m).alias(m) for m in measures])
    )
    return per_vendor.groupBy(*keys).agg(
        F.sum("value").cast(MONEY).alias("committed_value"),
        F.sum("items").alias("po_item_count"),
        F.sum("orders").alias("po_count"),
        F.count(F.lit(1)).alias("supplier_count"),
    )


def spend_cube(source, root: str | None = None, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """COMMITTED value, items, orders and suppliers for each of the 16 subsets of
    plant, purchasing group, material group and month, per currency.

    An order has one plant, purchasing group, month and vendor, but items of several
    material groups.  Orders are therefore counted once in cells with the material
    group and once in cells without; both kinds of cell then add up at any level of
    their own, so no level looks at the items again.
    """
    t = as_tables(source, root)
    groups = t.materials.select("material_id", "material_group_id")
    order = ["document_currency", "vendor_id", "plant_id", "purchasing_group_id", "order_month"]
    per_order = (
        committed_items(t, p)
        .join(groups, "material_id", "left")
        .withColumn("material_group_id", F.coalesce("material_group_id", F.lit(UNASSIGNED)))
        .withColumn("order_month", F.trunc("po_created_date", "month"))
        .groupBy(*order, "material_group_id", "po_id")
        .agg(F.sum("net_value").alias("value"), F.count(F.lit(1)).alias("items"))
    )
    sums = [F.sum("value").alias("value"), F.sum("items").alias("items")]
    with_group = per_order.groupBy(*order, "material_group_id").agg(*sums, F.count(F.lit(1)).alias("orders"))
    without = (
        per_order.groupBy(*order, "po_id")
        .agg(*sums)
        .groupBy(*order)
        .agg(*sums, F.count(F.lit(1)).alias("orders"))
        .withColumn("material_group_id", F.lit(None).cast("string"))
    )
    levels = [own for size in range(len(DIMENSIONS) + 1) for own in combinations(DIMENSIONS, size)]
    split = {kind: [own for own in levels if ("material_group_id" in own) == kind] for kind in (True, False)}
    return at_levels(with_group, split[True]).unionByName(at_levels(without, split[False]))
