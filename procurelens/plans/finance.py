"""Month-end accruals, the cash forecast and paid spend by material group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procurelens.functions.numeric import MONEY, QUANTITY, WHOLE
from procurelens.operators.payments import invoice_payment_progress
from procurelens.params import DEFAULT_PARAMS, Params
from procurelens.plans.invoicing import valid_invoice_progress
from procurelens.sources.schemas import TABLES
from procurelens.sources.storage import new_version, readable, shared_scratch
from procurelens.sources.tables import Tables, as_tables

UNASSIGNED = "unassigned"


def received_not_invoiced_accrual(source, root: str | None = None, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """Per PO item whose accepted and invoiced quantities differ at the reporting
    date: the value accepted but not invoiced, and invoiced but not accepted.

    Both sides are summed per item before they meet, so a busy item costs no
    more than any other."""
    t = as_tables(source, root)
    until = F.lit(p.reporting_date)
    accepted = (
        t.receipts.where((F.col("receipt_status") == "posted") & (F.col("receipt_date") <= until))
        .groupBy("po_item_id")
        .agg(F.sum("accepted_quantity").alias("accepted"))
    )
    invoices = t.keyed("invoices").where((F.col("invoice_status") != "cancelled") & (F.col("invoice_received_date") <= until))
    invoiced = (
        t.invoice_items.join(invoices.select("invoice_id"), "invoice_id", "left_semi")
        .groupBy("po_item_id")
        .agg(F.sum("invoiced_quantity").alias("invoiced"))
    )
    rows = (
        t.purchase_order_items.select("po_item_id", "po_id", "unit_price")
        .join(t.keyed("purchase_orders").select("po_id", "vendor_id", "document_currency"), "po_id")
        .join(accepted, "po_item_id", "left")
        .join(invoiced, "po_item_id", "left")
    )
    got, billed = (F.coalesce(c, F.lit(0)).cast(QUANTITY) for c in ("accepted", "invoiced"))

    def value(more: F.Column, less: F.Column) -> F.Column:
        return F.round(F.greatest(more - less, F.lit(0)) * F.col("unit_price"), 2).cast(MONEY)

    return rows.where(got != billed).select(
        "po_item_id",
        "po_id",
        "vendor_id",
        "document_currency",
        got.alias("accepted_quantity"),
        billed.alias("invoiced_quantity"),
        value(got, billed).alias("received_not_invoiced_value"),
        value(billed, got).alias("invoiced_not_received_value"),
    )


def with_due_date(progress: DataFrame, t: Tables) -> DataFrame:
    """Invoices with ``due_date``: the vendor's net days after the invoice date."""
    terms = F.regexp_replace(F.upper("payment_terms"), r"\s", "")
    days = F.coalesce(F.regexp_extract(terms, "NET([0-9]+)", 1).try_cast("int"), F.lit(0))
    vendors = t.vendor_master.select("vendor_id", days.alias("_days"))
    dated = progress.join(t.keyed("invoices").select("invoice_id", "invoice_date"), "invoice_id")
    dated = dated.join(vendors, "vendor_id", "left")
    return dated.withColumn("due_date", F.date_add("invoice_date", F.coalesce("_days", F.lit(0)))).drop("_days")


def cash_outflow_forecast(source, root: str | None = None, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """Open balances per currency and week in which they fall due.

    An invoice is due its vendor's net days after the invoice date, and what is
    overdue counts in the week of the reporting date."""
    t = as_tables(source, root)
    due = F.greatest("due_date", F.lit(p.reporting_date))
    weeks = (
        with_due_date(valid_invoice_progress(t).where("outstanding_amount > 0"), t)
        .groupBy("invoice_currency", F.date_trunc("week", due).cast("date").alias("due_week_start"))
        .agg(F.count("*").alias("invoice_count"), F.sum("outstanding_amount").cast(MONEY).alias("due_amount"))
    )
    so_far = Window.partitionBy("invoice_currency").orderBy("due_week_start")
    return weeks.withColumn("cumulative_amount", F.sum("due_amount").over(so_far).cast(MONEY))


def payment_run_proposal(
    source, root: str | None = None, p: Params = DEFAULT_PARAMS, target: str | None = None
) -> DataFrame:
    """The next payment run: what may and must be paid now, per vendor and currency.

    Paid in full are invoices that are eligible for payment, due by the reporting
    date and not scheduled yet.  One scheduled payment for each is written to
    ``target``/payments.parquet (by default under the checkpoint directory), in the
    shape of the payments table; added to that table, they keep another run for the
    same date from proposing anything.

    Runs can share a ``target``: each adds its payments, and those of earlier runs
    that the payments table does not know yet count as scheduled."""
    t = as_tables(source, root)
    run_date = F.lit(p.reporting_date)
    scheduled = t.payments.where("payment_status = 'scheduled'").select("invoice_id")
    path = f"{(target or shared_scratch(t.spark, 'payment-runs')).rstrip('/')}/payments.parquet"
    if readable(t.spark, path):
        proposed = t.spark.read.parquet(path).select("payment_id", "invoice_id")
        scheduled = scheduled.unionByName(proposed.join(t.payments, "payment_id", "left_anti").select("invoice_id"))
    eligible = invoice_payment_progress(t).where("eligible_for_payment_flag = 1")
    due = with_due_date(eligible.join(scheduled, "invoice_id", "left_anti"), t).where(F.col("due_date") <= run_date)
    run = new_version()
    path = f"{path}/run={run}"
    spec = TABLES["payments"]
    known = {
        "payment_id": F.concat(F.lit(f"RUN-{run}-"), "invoice_id"),
        "invoice_id": F.col("invoice_id"),
        "payment_status_date": run_date,
        "payment_amount": F.col("outstanding_amount"),
        "payment_method": F.lit("bank transfer"),
        "payment_status": F.lit("scheduled"),
        "entered_at": run_date,
    }
    payments = [known.get(c.name, F.lit(None)).cast(c.dtype).alias(c.name) for c in spec.columns]
    due.select(*payments, "vendor_id", "invoice_currency", "due_date").write.parquet(path)
    return (
        t.spark.read.parquet(path)
        .groupBy("vendor_id", "invoice_currency")
        .agg(
            F.count(F.lit(1)).alias("invoice_count"),
            F.sum("payment_amount").cast(MONEY).alias("payment_amount"),
            F.min("due_date").alias("earliest_due_date"),
        )
    )


def payment_splits(source, root: str | None = None) -> DataFrame:
    """Every 'paid' payment split over its invoice's lines in whole cents.

    A line gets its exact share rounded down; the cents left over go to the lines
    with the largest remainders, ties to the smaller line ID.  A payment without
    lines to split over keeps one row without a line."""
    t = as_tables(source, root)
    groups = t.purchase_order_items.select("po_item_id", "material_id").join(
        t.materials.select("material_id", "material_group_id"), "material_id"
    )
    lines = (
        t.invoice_items.where("invoiced_amount > 0")
        .join(groups, "po_item_id", "left")
        .select("invoice_id", "invoice_item_id", "material_group_id", (F.col("invoiced_amount") * 100).cast(WHOLE).alias("line"))
    )
    totals = lines.groupBy("invoice_id").agg(F.sum("line").alias("total"))
    paid = (
        t.payments.where("payment_status = 'paid'")
        .join(t.keyed("invoices").select("invoice_id", "invoice_currency"), "invoice_id")
        .select(
            "payment_id",
            "invoice_id",
            "invoice_currency",
            F.trunc("payment_status_date", "month").alias("payment_month"),
            (F.col("payment_amount") * 100).cast("decimal(18,0)").alias("paid"),
        )
    )
    rows = paid.join(totals, "invoice_id", "left").join(lines, "invoice_id", "left")
    part = F.col("paid") * F.col("line").cast("decimal(18,0)")
    whole = F.col("total").cast("decimal(20,0)")
    payment = Window.partitionBy("payment_id")
    rows = rows.withColumn("share", F.call_function("div", part, whole)).withColumn("rest", part % whole)
    left_over = F.col("paid") - F.sum("share").over(payment)
    place = F.row_number().over(payment.orderBy(F.desc("rest"), "invoice_item_id"))
    cents = F.coalesce(F.col("share") + (place <= left_over).cast("int"), F.col("paid"))
    return rows.select(
        "payment_id",
        "invoice_item_id",
        "invoice_currency",
        "payment_month",
        F.coalesce("material_group_id", F.lit(UNASSIGNED)).alias("material_group_id"),
        (cents.cast("decimal(20,0)") / 100).cast(MONEY).alias("paid_amount"),
    )


def paid_spend_by_material_group(source, root: str | None = None, target: str | None = None) -> DataFrame:
    """Cash paid per currency, month and material group.  The splits behind it are
    written to ``target``, by default a new folder under the checkpoint directory."""
    t = as_tables(source, root)
    target = target or f"{shared_scratch(t.spark, 'payment-splits')}/splits.parquet"
    payment_splits(t).write.parquet(target)
    return (
        t.spark.read.parquet(target)
        .groupBy("invoice_currency", "payment_month", "material_group_id")
        .agg(F.sum("paid_amount").cast(MONEY).alias("paid_amount"))
    )
