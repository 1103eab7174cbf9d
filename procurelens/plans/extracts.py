"""The six reporting extracts behind the dashboard.

Each extract has a fixed column order, a declared grain and a fixed row
order.  Dimensions (vendors, materials) are joined last, after the facts are
filtered, and Spark picks a broadcast join for them when their size is known
to be small.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.functions.numeric import MONEY
from procurelens.functions.predicates import backlog_item, committed, due_item, valid_invoice
from procurelens.operators.fulfillment import po_lines
from procurelens.operators.matching import three_way_match_lines
from procurelens.operators.payments import invoice_payment_progress
from procurelens.operators.readiness import (
    ACTION_REGISTER_SQL_CTE,
    PHASE_WORKLOAD_SQL,
    PROJECT_READINESS_SUMMARY_SQL,
    READINESS_COLUMNS,
    actions_with_blockers,
    phase_workload_with_sequence,
    project_readiness_summary,
)
from procurelens.params import DEFAULT_PARAMS, Params
from procurelens.plans.backlog import due_status
from procurelens.sources.schemas import PHASES
from procurelens.sources.tables import as_tables


@dataclass(frozen=True)
class ExtractSpec:
    """Contract of one extract: its columns in order and its grain."""

    name: str
    columns: tuple[str, ...]
    grain: tuple[str, ...]
    # Money columns and percent columns, for CSV formatting.
    money: tuple[str, ...] = ()
    percent: tuple[str, ...] = ()
    currency_column: str | None = None


PROCUREMENT_ITEMS = ExtractSpec(
    "procurement_items",
    (
        "reporting_date",
        "po_id",
        "po_number",
        "po_item_id",
        "po_item_number",
        "po_created_date",
        "po_lifecycle_status",
        "po_item_lifecycle_status",
        "document_currency",
        "vendor_id",
        "vendor_name",
        "preferred_vendor_flag",
        "plant_id",
        "purchasing_group_id",
        "material_id",
        "material_name",
        "material_group_id",
        "base_unit_of_measure",
        "pr_item_id",
        "direct_po_flag",
        "ordered_quantity",
        "unit_price",
        "net_value",
        "planned_delivery_date",
        "total_accepted_quantity",
        "open_quantity",
        "fulfillment_status",
        "fulfillment_date",
        "delivery_performance_status",
        "otif_eligible_flag",
        "otif_flag",
        "remaining_commitment_value",
        "backlog_due_status",
        "backlog_age_days",
    ),
    ("po_item_id",),
    money=("net_value", "remaining_commitment_value"),
    currency_column="document_currency",
)

INVOICE_MATCHING = ExtractSpec(
    "invoice_matching",
    (
        "invoice_id",
        "invoice_number",
        "invoice_item_id",
        "invoice_item_number",
        "invoice_date",
        "invoice_received_date",
        "posting_date",
        "invoice_currency",
        "po_currency",
        "invoice_status",
        "blocked_flag",
        "block_reason",
        "vendor_id",
        "vendor_name",
        "po_id",
        "po_number",
        "po_item_id",
        "po_item_number",
        "material_id",
        "material_name",
        "ordered_quantity",
        "eligible_posted_accepted_quantity",
        "invoiced_quantity",
        "invoiced_amount",
        "po_unit_price",
        "invoiced_unit_price",
        "quantity_variance",
        "price_variance",
        "monetary_price_variance_impact",
        "matching_status",
        "exception_flag",
    ),
    ("invoice_item_id",),
    money=("invoiced_amount", "price_variance", "monetary_price_variance_impact"),
    currency_column="invoice_currency",
)

PAYMENT_PROGRESS = ExtractSpec(
    "payment_progress",
    (
        "invoice_id",
        "invoice_number",
        "invoice_date",
        "invoice_received_date",
        "posting_date",
        "vendor_id",
        "vendor_name",
        "invoice_currency",
        "invoice_total_amount",
        "invoice_status",
        "blocked_flag",
        "block_reason",
        "invoice_matching_status",
        "eligible_for_payment_flag",
        "successful_paid_amount",
        "outstanding_amount",
        "payment_progress_status",
        "fully_paid_flag",
        "successful_payment_count",
        "latest_successful_payment_date",
        "valid_payment_kpi_flag",
    ),
    ("invoice_id",),
    money=("invoice_total_amount", "successful_paid_amount", "outstanding_amount"),
    currency_column="invoice_currency",
)

PROJECT_READINESS = ExtractSpec(
    "project_readiness",
    READINESS_COLUMNS,
    (),
    percent=(
        "pre_go_live_task_completion_rate_pct",
        "data_quality_resolution_rate_pct",
        "data_quality_disposition_rate_pct",
    ),
)

PROJECT_PHASES = ExtractSpec(
    "project_phases",
    (
        "phase_sequence",
        "activate_phase",
        "task_count",
        "completed_task_count",
        "average_completion_pct",
        "incomplete_critical_task_count",
        "total_request_count",
        "open_request_count",
        "high_critical_open_request_count",
        "unresolved_dq_issue_count",
        "unresolved_high_critical_dq_issue_count",
    ),
    ("activate_phase",),
    percent=("average_completion_pct",),
)

PROJECT_ACTIONS = ExtractSpec(
    "project_actions",
    (
        "action_source",
        "action_id",
        "activate_phase",
        "priority_or_severity",
        "action_status",
        "action_description",
        "hard_blocker_flag",
    ),
    ("action_source", "action_id"),
)

EXTRACT_SPECS = (PROCUREMENT_ITEMS, INVOICE_MATCHING, PAYMENT_PROGRESS, PROJECT_READINESS, PROJECT_PHASES, PROJECT_ACTIONS)


def extract_procurement_items(source, root: str | None = None, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """One row per committed PO item in the period with its dimensions,
    fulfillment, OTIF flags and backlog figures (0 and nulls outside the
    backlog)."""
    t = as_tables(source, root)
    vendors = t.vendor_master.select("vendor_id", "vendor_name", "preferred_vendor_flag")
    materials = t.materials.select("material_id", "material_name", "material_group_id", "base_unit_of_measure")
    lines = (
        po_lines(t)
        .filter(committed(p))
        .join(vendors, "vendor_id", "inner")
        .join(materials, "material_id", "inner")
    )
    is_due = F.coalesce(due_item(p), F.lit(False))
    in_backlog = F.coalesce(backlog_item(), F.lit(False))
    age = F.datediff(F.lit(p.reporting_date), F.col("planned_delivery_date")).cast("int")
    out = (
        lines.withColumn("reporting_date", F.lit(p.reporting_date))
        .withColumn("direct_po_flag", F.when(F.col("pr_item_id").isNull(), 1).otherwise(0).cast("int"))
        .withColumn("otif_eligible_flag", F.when(is_due, 1).otherwise(0).cast("int"))
        .withColumn(
            "otif_flag",
            F.when(is_due & (F.col("delivery_performance_status") == "on time in full"), 1).otherwise(0).cast("int"),
        )
        .withColumn(
            "remaining_commitment_value",
            F.when(in_backlog, F.round(F.col("open_quantity") * F.col("unit_price"), 2))
            .otherwise(F.lit(0))
            .cast(MONEY),
        )
        .withColumn("backlog_age_days", F.when(in_backlog, age))
        .withColumn("backlog_due_status", F.when(in_backlog, due_status(age)))
    )
    return out.orderBy(
        F.col("document_currency").asc_nulls_first(), "po_id", "po_item_number", "po_item_id"
    ).select(*PROCUREMENT_ITEMS.columns)


def extract_invoice_matching(source, root: str | None = None) -> DataFrame:
    """Every line of a non-cancelled invoice with vendor, PO, material, the
    as-of quantities, variances, status and ``exception_flag``.  The header
    total is left out so that it cannot be summed per line."""
    t = as_tables(source, root)
    vendors = t.vendor_master.select("vendor_id", "vendor_name")
    materials = t.materials.select("material_id", "material_name")
    rows = (
        three_way_match_lines(t)
        .join(vendors, "vendor_id", "left")
        .join(materials, "material_id", "left")
        .withColumn("exception_flag", F.when(F.col("matching_status") != "matched", 1).otherwise(0).cast("int"))
    )
    return rows.orderBy("invoice_id", "invoice_item_number", "invoice_item_id").select(*INVOICE_MATCHING.columns)


def extract_payment_progress(source, root: str | None = None) -> DataFrame:
    """One row per valid invoice with dates, vendor, matching, payment
    progress and the KPI flags."""
    t = as_tables(source, root)
    headers = t.keyed("invoices").select(
        "invoice_id", "invoice_number", "invoice_date", "invoice_received_date", "posting_date", "block_reason"
    )
    vendors = t.vendor_master.select("vendor_id", "vendor_name")
    rows = (
        invoice_payment_progress(t)
        .filter(valid_invoice())
        .join(headers, "invoice_id", "inner")
        .join(vendors, "vendor_id", "left")
        .withColumn(
            "fully_paid_flag", F.when(F.col("payment_progress_status") == "paid", 1).otherwise(0).cast("int")
        )
        .withColumn("valid_payment_kpi_flag", F.lit(1).cast("int"))
    )
    return rows.orderBy("invoice_id").select(*PAYMENT_PROGRESS.columns)


def extract_project_readiness(source, root: str | None = None) -> DataFrame:
    """The one-row, 22-column readiness summary."""
    return project_readiness_summary(source, root)


def extract_project_phases(source, root: str | None = None) -> DataFrame:
    """The six phase rows with a leading phase sequence number."""
    return phase_workload_with_sequence(source, root).select(*PROJECT_PHASES.columns)


def extract_project_actions(source, root: str | None = None) -> DataFrame:
    """The action register plus ``hard_blocker_flag``."""
    return actions_with_blockers(source, root)


def build_extracts(source, root: str | None = None, p: Params = DEFAULT_PARAMS) -> dict[str, DataFrame]:
    """All six extracts by name."""
    t = as_tables(source, root)
    return {
        "procurement_items": extract_procurement_items(t, p=p),
        "invoice_matching": extract_invoice_matching(t),
        "payment_progress": extract_payment_progress(t),
        "project_readiness": extract_project_readiness(t),
        "project_phases": extract_project_phases(t),
        "project_actions": extract_project_actions(t),
    }


# Reference SQL (DuckDB) for the extracts, with the default dates.
EXTRACT_PROCUREMENT_ITEMS_SQL = f"""WITH x AS (
    SELECT l.*, v.vendor_name, v.preferred_vendor_flag, m.material_name, m.material_group_id, m.base_unit_of_measure,
        coalesce(l.po_lifecycle_status = 'active' AND l.po_item_lifecycle_status = 'active'
                 AND l.planned_delivery_date <= DATE '2026-03-31', false) AS due,
        coalesce(l.po_lifecycle_status = 'active' AND l.po_item_lifecycle_status = 'active'
                 AND l.fulfillment_status IN ('open', 'partial'), false) AS backlog,
        CAST(date_diff('day', l.planned_delivery_date, DATE '2026-03-31') AS INTEGER) AS age
    FROM po_lines l JOIN vendor_master v ON v.vendor_id = l.vendor_id JOIN materials m ON m.material_id = l.material_id
    WHERE l.po_created_date BETWEEN DATE '2026-01-01' AND DATE '2026-03-31'
      AND l.po_lifecycle_status <> 'cancelled' AND l.po_item_lifecycle_status <> 'cancelled'
)
SELECT DATE '2026-03-31' AS reporting_date, po_id, po_number, po_item_id, po_item_number, po_created_date,
    po_lifecycle_status, po_item_lifecycle_status, document_currency, vendor_id, vendor_name, preferred_vendor_flag,
    plant_id, purchasing_group_id, material_id, material_name, material_group_id, base_unit_of_measure, pr_item_id,
    CAST(CASE WHEN pr_item_id IS NULL THEN 1 ELSE 0 END AS INTEGER) AS direct_po_flag, ordered_quantity, unit_price,
    net_value, planned_delivery_date, total_accepted_quantity, open_quantity, fulfillment_status, fulfillment_date,
    delivery_performance_status, CAST(CASE WHEN due THEN 1 ELSE 0 END AS INTEGER) AS otif_eligible_flag,
    CAST(CASE WHEN due AND delivery_performance_status = 'on time in full' THEN 1 ELSE 0 END AS INTEGER) AS otif_flag,
    CAST(CASE WHEN backlog THEN round(open_quantity * unit_price, 2) ELSE 0 END AS DECIMAL(18,2))
        AS remaining_commitment_value,
    CASE WHEN backlog THEN CASE WHEN age > 0 THEN 'overdue' WHEN age = 0 THEN 'due today' ELSE 'not yet due' END END
        AS backlog_due_status,
    CASE WHEN backlog THEN age END AS backlog_age_days
FROM x"""

EXTRACT_INVOICE_MATCHING_SQL = f"""SELECT invoice_id, invoice_number, invoice_item_id, invoice_item_number, invoice_date, invoice_received_date,
    posting_date, invoice_currency, po_currency, invoice_status, blocked_flag, block_reason, l.vendor_id,
    v.vendor_name, po_id, po_number, po_item_id, po_item_number, l.material_id, m.material_name, ordered_quantity,
    eligible_posted_accepted_quantity, invoiced_quantity, invoiced_amount, po_unit_price, invoiced_unit_price,
    quantity_variance, price_variance, monetary_price_variance_impact, matching_status,
    CAST(CASE WHEN matching_status <> 'matched' THEN 1 ELSE 0 END AS INTEGER) AS exception_flag
FROM match_lines l LEFT JOIN vendor_master v ON v.vendor_id = l.vendor_id
LEFT JOIN materials m ON m.material_id = l.material_id"""

EXTRACT_PAYMENT_PROGRESS_SQL = f"""SELECT p.invoice_id, h.invoice_number, h.invoice_date, h.invoice_received_date, h.posting_date, p.vendor_id,
    v.vendor_name, p.invoice_currency, p.invoice_total_amount, p.invoice_status, p.blocked_flag, h.block_reason,
    p.invoice_matching_status, p.eligible_for_payment_flag, p.successful_paid_amount, p.outstanding_amount,
    p.payment_progress_status,
    CAST(CASE WHEN p.payment_progress_status = 'paid' THEN 1 ELSE 0 END AS INTEGER) AS fully_paid_flag,
    p.successful_payment_count, p.latest_successful_payment_date, CAST(1 AS INTEGER) AS valid_payment_kpi_flag
FROM progress p JOIN invoices h ON h.invoice_id = p.invoice_id
LEFT JOIN vendor_master v ON v.vendor_id = p.vendor_id
WHERE p.invoice_status IN ('posted', 'approved') AND p.invoice_matching_status NOT IN ('excluded', 'invalid')"""

EXTRACT_PROJECT_READINESS_SQL = PROJECT_READINESS_SUMMARY_SQL

EXTRACT_PROJECT_PHASES_SQL = f"""WITH w AS ({PHASE_WORKLOAD_SQL.replace("ORDER BY ph.seq", "")})
SELECT CAST(list_position(['{"', '".join(PHASES)}'], activate_phase) AS INTEGER) AS phase_sequence, w.* FROM w"""

EXTRACT_PROJECT_ACTIONS_SQL = f"""WITH {ACTION_REGISTER_SQL_CTE}
SELECT action_source, action_id, activate_phase, priority_or_severity, action_status, action_description,
    CAST(hard_blocker_flag AS INTEGER) AS hard_blocker_flag
FROM actions"""
