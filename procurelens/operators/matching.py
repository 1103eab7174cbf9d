"""Three-way matching of invoice lines against PO lines and goods receipts.

For each line of a non-cancelled invoice:

* E, the accepted quantity of the PO item's posted receipts dated on or
  before the invoice's receipt date (a later receipt never repairs a match);
* C, the running invoiced quantity of the PO item over non-cancelled invoices
  in (received date, invoice, line number, line) order, this line included.

Both are as-of sums.  Instead of a correlated subquery or a receipts x
invoices join, the receipt days and the invoice lines of each PO item are
stacked into one frame, and running sums over the item's days and lines yield
both quantities.  So the lines are put together and shuffled once, not once
more for their totals per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procurelens.functions.numeric import MONEY, QUANTITY, count_where
from procurelens.operators.fulfillment import ordered_items, receipt_days
from procurelens.sources.tables import Tables, as_tables


def invoice_line_base(t: Tables) -> DataFrame:
    """Lines of non-cancelled invoices whose PO item and PO exist, with header,
    PO line and PO columns."""
    invoices = t.keyed("invoices").filter(F.col("invoice_status") != "cancelled")
    ordered = ordered_items(t).where("po_found").select(
        "po_id",
        "po_item_id",
        "material_id",
        "po_item_number",
        "po_item_lifecycle_status",
        "ordered_quantity",
        F.col("unit_price").alias("po_unit_price"),
        "po_number",
        F.col("vendor_id").alias("po_vendor_id"),
        F.col("document_currency").alias("po_currency"),
        "po_lifecycle_status",
    )
    return t.invoice_items.join(invoices, "invoice_id", "inner").join(ordered.hint("merge"), "po_item_id", "inner")


def three_way_match_lines(source, root: str | None = None) -> DataFrame:
    """All columns of the match: invoice header and line, PO line and PO, the
    as-of quantities, variances and the matching status."""
    t = as_tables(source, root)
    return t.derived("three_way_match_lines", lambda: _build_match_lines(t))


def _build_match_lines(t: Tables) -> DataFrame:
    receipts = receipt_days(t).select(
        "po_item_id", F.col("receipt_date").alias("invoice_received_date"), F.col("day_accepted").alias("_accepted")
    ).repartition("po_item_id")
    lines = invoice_line_base(t).withColumn("_is_line", F.lit(True))
    stacked = lines.unionByName(receipts, allowMissingColumns=True)
    line_order = ("invoice_id", "invoice_item_number", "invoice_item_id")
    item = Window.partitionBy("po_item_id")
    upto_day = item.orderBy("invoice_received_date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    upto_line = item.orderBy("invoice_received_date", *line_order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    within_day = (
        Window.partitionBy("po_item_id", "invoice_received_date")
        .orderBy(*line_order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    known = F.count("invoiced_quantity").over(within_day) > 0
    matched = (
        stacked.withColumn(
            "eligible_posted_accepted_quantity",
            F.coalesce(F.sum("_accepted").over(upto_day), F.lit(0)).cast(QUANTITY),
        )
        .withColumn(
            "cumulative_non_cancelled_invoiced_quantity",
            F.when(known, F.sum("invoiced_quantity").over(upto_line)).cast(QUANTITY),
        )
        .filter(F.col("_is_line") & F.col("invoice_received_date").isNotNull())
        .drop("_is_line", "_accepted")
    )
    e = F.col("eligible_posted_accepted_quantity")
    cum = F.col("cumulative_non_cancelled_invoiced_quantity")
    matched = (
        matched.withColumn("quantity_variance", (cum - e).cast(QUANTITY))
        .withColumn(
            "price_variance", F.round(F.col("invoiced_unit_price") - F.col("po_unit_price"), 2).cast(MONEY)
        )
        .withColumn(
            "monetary_price_variance_impact",
            F.round(F.col("price_variance") * F.col("invoiced_quantity"), 2).cast(MONEY),
        )
    )
    over = (cum > e) | (cum > F.col("ordered_quantity"))
    priced_off = F.col("price_variance") != 0
    status = (
        F.when(e <= 0, "missing goods receipt")
        .when(over & priced_off, "quantity and price mismatch")
        .when(over, "quantity mismatch")
        .when(priced_off, "price mismatch")
        .otherwise("matched")
    )
    return matched.withColumn("matching_status", status)


THREE_WAY_MATCH_COLUMNS = (
    "invoice_item_id",
    "invoice_id",
    "po_item_id",
    "invoiced_quantity",
    "eligible_posted_accepted_quantity",
    "cumulative_non_cancelled_invoiced_quantity",
    "quantity_variance",
    "price_variance",
    "monetary_price_variance_impact",
    "matching_status",
)


def invoice_item_three_way_match(source, root: str | None = None) -> DataFrame:
    """Each line of a non-cancelled invoice against its PO line and the
    receipts accepted by the invoice's receipt date.

    Status, first match wins: 'missing goods receipt' (nothing accepted yet, or
    less than nothing after corrections),
    'quantity and price mismatch', 'quantity mismatch' (cumulative invoiced
    above accepted or above ordered), 'price mismatch', 'matched'.
    """
    return three_way_match_lines(source, root).select(*THREE_WAY_MATCH_COLUMNS)


def invoice_matching_summary(source, root: str | None = None) -> DataFrame:
    """Per invoice, cancelled ones included: matched and exception line counts
    and the invoice status 'excluded', 'invalid', 'matched' or 'exception'."""
    t = as_tables(source, root)
    return t.derived("invoice_matching_summary", lambda: _build_matching_summary(t))


def _build_matching_summary(t: Tables) -> DataFrame:
    counts = (
        three_way_match_lines(t)
        .groupBy("invoice_id")
        .agg(
            F.count(F.lit(1)).cast("long").alias("total_item_count"),
            count_where(F.col("matching_status") == "matched").alias("matched_item_count"),
            count_where(F.col("matching_status") != "matched").alias("exception_item_count"),
        )
    )
    headers = t.invoices.select(
        "invoice_id",
        "vendor_id",
        "invoice_date",
        "invoice_currency",
        "invoice_total_amount",
        "invoice_status",
        "blocked_flag",
    )
    out = headers.join(counts, "invoice_id", "left")
    for name in ("total_item_count", "matched_item_count", "exception_item_count"):
        out = out.withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("long"))
    status = (
        F.when(F.col("invoice_status") == "cancelled", "excluded")
        .when(F.col("total_item_count") == 0, "invalid")
        .when(F.col("exception_item_count") == 0, "matched")
        .otherwise("exception")
    )
    return out.withColumn("invoice_matching_status", status)
