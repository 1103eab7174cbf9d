"""The event log from requisition to payment, and the paths that orders take through it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurelens.sources.storage import shared_scratch
from procurelens.sources.tables import as_tables

# In the order in which events of one day count.
STEPS = ("requested", "request approved", "ordered", "order approved", "received", "invoiced", "invoice posted", "paid")


def event_log(source, root: str | None = None) -> DataFrame:
    """(po_item_id, step, event, event_date), one row per dated event of a PO item."""
    t = as_tables(source, root)
    items = t.purchase_order_items.join(t.keyed("purchase_orders"), "po_id").select(
        "po_item_id", "pr_item_id", "po_created_date", "po_approval_date"
    )
    requests = items.where("pr_item_id IS NOT NULL").join(
        t.requisition_lines.select("pr_item_id", "requisition_date", "approval_date"), "pr_item_id"
    )
    known = items.select("po_item_id")
    billed = t.invoice_items.select("po_item_id", "invoice_id").distinct().join(known, "po_item_id", "left_semi")
    invoices = billed.join(t.keyed("invoices").select("invoice_id", "invoice_received_date", "posting_date"), "invoice_id")
    payments = invoices.join(
        t.payments.where("payment_status = 'paid'").select("invoice_id", "payment_date"), "invoice_id"
    )

    def events(rows: DataFrame, dates: dict[str, str]) -> DataFrame:
        each: list[Column] = [
            F.struct(F.lit(STEPS.index(name)).alias("step"), F.lit(name).alias("event"), F.col(c).alias("event_date"))
            for name, c in dates.items()
        ]
        return rows.select("po_item_id", F.inline(F.array(*each))).where("event_date IS NOT NULL")

    return reduce(
        DataFrame.union,
        [
            events(requests, {"requested": "requisition_date", "request approved": "approval_date"}),
            events(items, {"ordered": "po_created_date", "order approved": "po_approval_date"}),
            events(t.receipts.join(known, "po_item_id", "left_semi"), {"received": "receipt_date"}),
            events(invoices, {"invoiced": "invoice_received_date", "invoice posted": "posting_date"}),
            events(payments, {"paid": "payment_date"}),
        ],
    )


def purchase_process_variants(source, root: str | None = None, target: str | None = None) -> DataFrame:
    """How many PO items took each sequence of steps, and how long on average.

    The event log is written to ``target``, by default a new folder under the
    checkpoint directory."""
    t = as_tables(source, root)
    target = target or f"{shared_scratch(t.spark, 'event-log')}/events.parquet"
    event_log(t).write.parquet(target)
    path = F.sort_array(F.collect_list(F.struct("event_date", "step", "event")))
    items = t.spark.read.parquet(target).groupBy("po_item_id").agg(
        F.array_join(path["event"], " > ").alias("variant"),
        F.datediff(F.max("event_date"), F.min("event_date")).alias("days"),
    )
    return items.groupBy("variant").agg(
        F.count("*").alias("po_item_count"), F.avg(F.col("days").cast("double")).alias("mean_duration_days")
    )
