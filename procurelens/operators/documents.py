"""Derivation of purchasing documents from caller-supplied lines.

Each job resolves references with equi-joins against the tables, prices or
totals the lines, and returns every input line: accepted lines carry the
derived values, refused ones a ``reject_reason`` (several reasons joined by
'; ').  Item numbers 10, 20, … are assigned per document with a window over
one document's lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procurelens.functions.numeric import MONEY
from procurelens.functions.predicates import active_item
from procurelens.params import DEFAULT_POLICY, Policy
from procurelens.operators.audits import vendor_factors
from procurelens.sources.tables import Tables, as_tables


def _reasons(*pairs: tuple[Column, str]) -> Column:
    text = F.concat_ws("; ", *[F.when(cond, F.lit(reason)) for cond, reason in pairs])
    return F.when(text != "", text)


ORDER_LINE_COLUMNS = (
    "line_id",
    "po_id",
    "vendor_id",
    "plant_id",
    "pr_id",
    "pr_item_number",
    "material_id",
    "ordered_quantity",
    "price_variation",
    "planned_delivery_date",
    "line_sequence",
)


def derive_po_items(t: Tables, order_lines: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Priced PO items from order lines (columns ``ORDER_LINE_COLUMNS``).

    A line naming a requisition (``pr_id``, ``pr_item_number``) inherits its
    material and must be for the same plant; a direct line names its own
    material.  The currency is that of the vendor's country.  Unit price =
    round(round(standard price × price_variation, 2) × vendor factor, 2);
    net value = round(quantity × price, 2).  Refused: unknown requisition
    line, plant mismatch, missing standard price, unmapped country."""
    req = t.requisition_lines.select(
        "pr_id", "pr_item_number", "pr_item_id", F.col("plant_id").alias("pr_plant_id"),
        F.col("material_id").alias("pr_material_id"),
    )
    materials = t.materials.select(F.col("material_id").alias("resolved_material_id"), "standard_price")
    vendors = t.vendor_master.select("vendor_id", "country")
    countries = F.broadcast(policy.country_currency_df(t.spark))
    factors = vendor_factors(t, policy)
    lines = (
        order_lines.select(*ORDER_LINE_COLUMNS)
        # Direct lines name no requisition; a key of their own spreads them over all tasks.
        .withColumn("_direct", F.when(F.col("pr_id").isNull(), F.col("line_id").cast("string")).otherwise(F.lit("")))
        .join(req.withColumn("_direct", F.lit("")), ["pr_id", "pr_item_number", "_direct"], "left")
        .withColumn("resolved_material_id", F.coalesce(F.col("pr_material_id"), F.col("material_id")))
        .join(materials, "resolved_material_id", "left")
        .join(vendors, "vendor_id", "left")
        .join(countries, "country", "left")
        .join(factors, "vendor_id", "left")
    )
    linked = F.col("pr_id").isNotNull()
    reason = _reasons(
        (linked & F.col("pr_item_id").isNull(), "unknown requisition line"),
        (linked & (F.col("pr_plant_id") != F.col("plant_id")), "plant mismatch"),
        (F.col("standard_price").isNull(), "no standard price"),
        (F.col("country_currency").isNull(), "country has no currency"),
    )
    factor = F.coalesce(F.col("price_factor"), F.lit(1).cast("decimal(9,4)"))
    price = F.round(F.round(F.col("standard_price") * F.col("price_variation"), 2) * factor, 2).cast("decimal(18,4)")
    lines = lines.withColumn("reject_reason", reason).withColumn("unit_price", F.when(reason.isNull(), price))
    numbering = Window.partitionBy("po_id", F.col("reject_reason").isNull()).orderBy("line_sequence", "line_id")
    number = F.when(F.col("reject_reason").isNull(), (F.row_number().over(numbering) * 10).cast("int"))
    return lines.select(
        "line_id",
        "po_id",
        number.alias("po_item_number"),
        F.col("resolved_material_id").alias("material_id"),
        "pr_item_id",
        "ordered_quantity",
        "unit_price",
        F.round(F.col("ordered_quantity") * F.col("unit_price"), 2).cast(MONEY).alias("net_value"),
        F.when(F.col("reject_reason").isNull(), F.col("country_currency")).alias("document_currency"),
        "planned_delivery_date",
        "reject_reason",
    )


def priced_order_lines(source, root: str | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """PO items derived from the table ``order_lines``: lines still to be numbered and priced."""
    t = as_tables(source, root)
    lines = t.spark.read.parquet(f"{t.root}/order_lines.parquet")
    named = {"line_id": "order_line_id", "po_id": "order_id", "line_sequence": "order_line_id"}
    return derive_po_items(t, lines.select(*[F.col(named.get(c, c)).alias(c) for c in ORDER_LINE_COLUMNS]), policy)


RECEIPT_LINE_COLUMNS = (
    "line_id",
    "po_id",
    "po_item_number",
    "receipt_number",
    "receipt_date",
    "received_quantity",
    "accepted_quantity",
    "rejected_quantity",
)


def derive_goods_receipts(t: Tables, receipt_lines: DataFrame) -> DataFrame:
    """Receipts from lines naming (``po_id``, ``po_item_number``).

    The pair must name exactly one PO item, and that item must be active on
    an active order; accepted lines become 'posted' receipts."""
    items = t.purchase_order_items.select("po_id", "po_item_number", "po_item_id", "po_item_lifecycle_status")
    targets = (
        items.join(t.keyed("purchase_orders").select("po_id", "po_lifecycle_status"), "po_id", "left")
        .groupBy("po_id", "po_item_number")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.min("po_item_id").alias("po_item_id"),
            F.min(F.coalesce(active_item(), F.lit(False)).cast("int")).alias("all_active"),
        )
    )
    lines = receipt_lines.select(*RECEIPT_LINE_COLUMNS).join(targets, ["po_id", "po_item_number"], "left")
    reason = _reasons(
        (F.col("matches").isNull(), "unknown PO item"),
        (F.col("matches") > 1, "ambiguous PO item"),
        ((F.col("matches") == 1) & (F.col("all_active") == 0), "PO item not active"),
    )
    ok = reason.isNull()
    return lines.select(
        "line_id",
        F.when(ok, F.col("po_item_id")).alias("po_item_id"),
        "receipt_number",
        "receipt_date",
        "received_quantity",
        "accepted_quantity",
        "rejected_quantity",
        F.when(ok, F.lit("posted")).alias("receipt_status"),
        reason.alias("reject_reason"),
    )


INVOICE_HEADER_COLUMNS = ("invoice_id", "vendor_id", "invoice_currency")
INVOICE_LINE_COLUMNS = ("invoice_id", "invoice_item_id", "po_item_id", "invoiced_quantity", "invoiced_unit_price")


def derive_invoices(t: Tables, headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Invoice lines with amounts, item numbers and their header's total.

    A line without a price takes the PO item's price.  Refused: unknown or
    inactive PO item, vendor or currency unlike the order's, a price with
    more than two decimal places.  Amount = round(quantity × price, 2); the
    header total sums its accepted lines."""
    items = t.purchase_order_items.select(
        "po_item_id", "po_id", F.col("unit_price").alias("po_unit_price"), "po_item_lifecycle_status"
    ).join(
        t.keyed("purchase_orders").select(
            "po_id", F.col("vendor_id").alias("po_vendor_id"), F.col("document_currency").alias("po_currency"), "po_lifecycle_status"
        ),
        "po_id",
        "left",
    )
    rows = (
        lines.select(*INVOICE_LINE_COLUMNS)
        .join(headers.select(*INVOICE_HEADER_COLUMNS), "invoice_id", "inner")
        .join(items, "po_item_id", "left")
    )
    price = F.coalesce(F.col("invoiced_unit_price"), F.col("po_unit_price"))
    reason = _reasons(
        (F.col("po_id").isNull(), "unknown PO item"),
        (F.col("po_id").isNotNull() & ~F.coalesce(active_item(), F.lit(False)), "PO item not active"),
        (F.col("vendor_id") != F.col("po_vendor_id"), "vendor differs from PO"),
        (F.col("invoice_currency") != F.col("po_currency"), "currency differs from PO"),
        (price != F.round(price, 2), "price has more than two places"),
    )
    rows = rows.withColumn("reject_reason", reason).withColumn("_price", price)
    ok = F.col("reject_reason").isNull()
    numbering = Window.partitionBy("invoice_id", ok).orderBy("invoice_item_id")
    rows = rows.select(
        "invoice_id",
        "invoice_item_id",
        F.when(ok, (F.row_number().over(numbering) * 10).cast("int")).alias("invoice_item_number"),
        "po_item_id",
        "invoiced_quantity",
        F.when(ok, F.col("_price")).cast("decimal(18,4)").alias("invoiced_unit_price"),
        F.when(ok, F.round(F.col("invoiced_quantity") * F.col("_price"), 2)).cast(MONEY).alias("invoiced_amount"),
        "reject_reason",
    )
    totals = rows.groupBy("invoice_id").agg(F.sum("invoiced_amount").cast(MONEY).alias("invoice_total_amount"))
    return rows.join(totals, "invoice_id", "left")

