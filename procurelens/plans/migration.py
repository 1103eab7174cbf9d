"""What moves to the new system at go-live, and merging duplicate vendors before it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.params import DEFAULT_PARAMS, Params
from procurelens.plans.backlog import backlog_lines
from procurelens.plans.invoicing import valid_invoice_progress
from procurelens.sources.storage import shared_scratch
from procurelens.sources.tables import as_tables


def cutover_migration_set(source, root: str | None = None, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """Open orders and invoices with the vendors and materials behind them, each
    once, held while a migration-relevant data quality issue on it is unresolved."""
    t = as_tables(source, root)
    orders = backlog_lines(t, p)
    invoices = valid_invoice_progress(t).where("outstanding_amount > 0")
    sides = (
        (orders, "purchase order", "po_id"),
        (orders, "vendor", "vendor_id"),
        (orders, "material", "material_id"),
        (invoices, "invoice", "invoice_id"),
        (invoices, "vendor", "vendor_id"),
    )
    named = [df.select(F.lit(kind).alias("entity_type"), F.col(key).alias("entity_id")) for df, kind, key in sides]
    issues = (
        t.data_quality_issues.where("migration_relevant_flag = 1 AND issue_status IN ('open', 'in progress')")
        .groupBy(F.col("affected_entity_type").alias("entity_type"), F.col("affected_entity_id").alias("entity_id"))
        .agg(F.count("*").alias("issues"))
    )
    count = F.coalesce("issues", F.lit(0))
    moving = reduce(DataFrame.union, named).where("entity_id IS NOT NULL").distinct()
    return moving.join(issues, ["entity_type", "entity_id"], "left").select(
        "entity_type",
        "entity_id",
        count.cast("bigint").alias("open_issue_count"),
        (count > 0).cast("int").alias("held_flag"),
    )


def surviving_vendors(source, root: str | None = None) -> DataFrame:
    """(vendor_id, surviving_vendor_id, firm_record_count): records whose names are
    equal but for case and white space are one firm, and its oldest record stays."""
    t = as_tables(source, root)
    name = F.trim(F.regexp_replace(F.lower("vendor_name"), r"(?U)\s+", " "))
    # A blank name says nothing about the firm, so such a record stands alone.
    firm = F.when(name != "", F.concat(F.lit("name "), name)).otherwise(F.concat(F.lit("record "), "vendor_id"))
    vendors = t.vendor_master.select("vendor_id", "created_date", firm.alias("firm"))
    kept = vendors.groupBy("firm").agg(
        F.min(F.struct("created_date", "vendor_id"))["vendor_id"].alias("surviving_vendor_id"),
        F.count("*").alias("firm_record_count"),
    )
    return vendors.join(kept, "firm").select("vendor_id", "surviving_vendor_id", "firm_record_count")


def vendor_record_merge(source, root: str | None = None, target: str | None = None) -> DataFrame:
    """Merge vendor records of the same firm: write purchase orders and invoices
    with surviving vendor IDs under ``target`` (by default a new folder under the
    checkpoint directory), and report every vendor record."""
    t = as_tables(source, root)
    target = target or shared_scratch(t.spark, "merged-vendors")
    merged = surviving_vendors(t)
    report = merged
    for name, count in (("purchase_orders", "purchase_order_count"), ("invoices", "invoice_count")):
        rows = t.table(name)
        keyed = rows.join(merged.select("vendor_id", "surviving_vendor_id"), "vendor_id", "left")
        vendor = F.coalesce("surviving_vendor_id", "vendor_id").alias("vendor_id")
        keyed.select(*[vendor if c == "vendor_id" else c for c in rows.columns]).write.parquet(f"{target}/{name}.parquet")
        counts = rows.groupBy("vendor_id").agg(F.count("*").alias(count))
        report = report.join(counts, "vendor_id", "left").withColumn(count, F.coalesce(count, F.lit(0)).cast("bigint"))
    return report
