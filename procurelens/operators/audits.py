"""Business-rule audits across tables.

Each audit returns every violation it finds as (rule_id, table_name,
record_key, detail), collapsed per (rule, table, record key).  A rule whose
comparison involves a null does not flag unless stated.

Plan shape: every audited table has one *context*, its rows left-joined once
to everything its rules look at (the PO header, vendor, material, linked
requisition line, policy lookups, receipt and payment totals), with a
``*_found`` flag per joined side.  An audit is a list of SQL predicates over
a context, evaluated in one scan with ``flag_rows``.  Rules that name only
columns of the table itself are read from the table, so a context moves no
column but those that its other rules need.  Small fixed policy tables are
broadcast.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.operators.constraints import Rule, V, collapse, detail, flag_rows, union_all
from procurelens.operators.fulfillment import HEADER_COLUMNS, ordered_items, po_lines
from procurelens.operators.matching import invoice_matching_summary
from procurelens.params import DEFAULT_POLICY, PO_PRICE_BAND, REQUISITION_PRICE_BAND, Policy
from procurelens.sources.schemas import TABLES
from procurelens.sources.storage import readable
from procurelens.sources.tables import Tables, as_tables


def _found(df: DataFrame, name: str) -> DataFrame:
    return df.withColumn(name, F.lit(True))


def found(name: str) -> str:
    return f"coalesce({name}, false)"


ACTIVE = "(po_lifecycle_status = 'active' AND po_item_lifecycle_status = 'active')"


def band(price: str, standard: str, factor: str, limits: tuple[str, str, str]) -> tuple[str, str]:
    """Predicate and detail for a price outside [round(standard × low × factor, 2)
    − allowance, round(standard × high × factor, 2) + allowance]."""
    low, high, allowance = (f"CAST('{v}' AS DECIMAL(9,4))" for v in limits)
    lower = f"(round({standard} * {low} * {factor}, 2) - {allowance})"
    upper = f"(round({standard} * {high} * {factor}, 2) + {allowance})"
    return f"({price} < {lower} OR {price} > {upper})", detail("price ", V(price), " outside ", V(lower), " to ", V(upper))


# ---------------------------------------------------------------- contexts


def names_any(uses: str | None, columns: tuple[str, ...] | list[str]) -> bool:
    """Whether the SQL ``uses`` names one of the columns; without SQL, all count as named."""
    return uses is None or any(re.search(rf"\b{c}\b", uses) for c in columns)


def requisition_context(t: Tables, policy: Policy, uses: str | None = None) -> DataFrame:
    """Requisition lines with their material and the quantity ordered against
    them on non-cancelled PO items, as far as the rules in ``uses`` need them."""
    rows = t.requisition_lines
    if names_any(uses, ("material_status", "standard_price", "material_found")):
        materials = _found(t.materials.select("material_id", "material_status", "standard_price"), "material_found")
        rows = rows.join(materials, "material_id", "left")
    if names_any(uses, ("ordered_against",)):
        ordered = (
            t.purchase_order_items.filter(
                F.col("pr_item_id").isNotNull() & (F.col("po_item_lifecycle_status") != "cancelled")
            )
            .groupBy("pr_item_id")
            .agg(F.sum("ordered_quantity").alias("ordered_against"))
        )
        rows = rows.join(ordered, "pr_item_id", "left")
    if names_any(uses, ("pr_line_count",)):
        lines_per_pr = t.requisition_lines.groupBy("pr_id").agg(F.count(F.lit(1)).alias("pr_line_count"))
        rows = rows.join(lines_per_pr, "pr_id", "left")
    return rows


TOTALS = (
    "total_received_quantity",
    "total_accepted_quantity",
    "total_rejected_quantity",
    "total_under_review_quantity",
    "open_quantity",
    "fulfillment_status",
    "fulfillment_date",
    "delivery_performance_status",
)
# Columns that can only be reached through the order's vendor.
VENDOR_COLUMNS = ("vendor_category", "vendor_found", "allowed_groups", "allowed_types", "price_factor")


def vendor_factors(t: Tables, policy: Policy) -> DataFrame:
    """The price factor of each vendor: the policy's, or else the table that came with the others."""
    path = f"{t.root}/vendor_price_factors.parquet"
    if policy.vendor_price_factors or t.root is None or not readable(t.spark, path):
        return policy.vendor_factor_df(t.spark)
    return t.spark.read.parquet(path).select("vendor_id", F.col("price_factor").cast("decimal(9,4)"))


def with_sides(rows: DataFrame, t: Tables, policy: Policy, uses: str | None = None) -> DataFrame:
    """PO items joined to vendor, material, requisition line and policy lookups.

    ``uses`` is the SQL of the rules to evaluate; a side of which it names no
    column is left out."""

    def needed(side: DataFrame, key: str) -> bool:
        return names_any(uses, [c for c in side.columns if c != key])

    rules, groups = policy.category_rules_df(t.spark), policy.type_group_df(t.spark)
    vendors = _found(t.vendor_master.select("vendor_id", "vendor_category"), "vendor_found")
    materials = _found(
        t.materials.select("material_id", "material_group_id", "material_type", "standard_price"), "material_found"
    )
    factors = vendor_factors(t, policy)
    with_rules, with_groups = needed(rules, "vendor_category"), needed(groups, "material_type")
    if with_rules or needed(vendors, "vendor_id"):
        rows = rows.join(vendors, "vendor_id", "left")
    if with_groups or needed(materials, "material_id"):
        rows = rows.join(materials, "material_id", "left")
    if with_rules:
        rows = rows.join(F.broadcast(rules), "vendor_category", "left")
    if with_groups:
        rows = rows.join(F.broadcast(groups), "material_type", "left")
    if needed(factors, "vendor_id"):
        rows = rows.join(factors, "vendor_id", "left")
    req = _found(
        t.requisition_lines.select(
            F.col("pr_item_id").alias("_pr_item_id"),
            F.col("plant_id").alias("pr_plant_id"),
            F.col("material_id").alias("pr_material_id"),
            F.col("approval_date").alias("pr_approval_date"),
        ),
        "pr_found",
    )
    if needed(req, "_pr_item_id"):
        # Direct orders have no requisition; a key of their own spreads them over all tasks.
        link = F.coalesce("pr_item_id", F.concat(F.lit("direct "), "po_item_id"))
        rows = rows.join(req, link == F.col("_pr_item_id"), "left").drop("_pr_item_id")
    return rows


def po_item_context(t: Tables, policy: Policy, uses: str | None = None) -> DataFrame:
    """PO items with what the rules in ``uses`` look at: header, receipt totals,
    vendor, material, linked requisition line and the policy lookups."""
    if names_any(uses, TOTALS):
        return with_sides(po_lines(t), t, policy, uses)
    with_order = names_any(uses, (*HEADER_COLUMNS, "po_found", *VENDOR_COLUMNS))
    return with_sides(ordered_items(t) if with_order else t.purchase_order_items, t, policy, uses)


def po_header_context(t: Tables, policy: Policy, uses: str | None = None) -> DataFrame:
    """Orders with vendor country, its currency and their item count."""

    def build():
        vendors = _found(t.vendor_master.select("vendor_id", "country"), "vendor_found")
        items = t.purchase_order_items.groupBy("po_id").agg(F.count(F.lit(1)).alias("item_count"))
        return (
            t.purchase_orders.join(vendors, "vendor_id", "left")
            .join(F.broadcast(policy.country_currency_df(t.spark)), "country", "left")
            .join(items, "po_id", "left")
        )

    return t.derived(f"audit:po_headers:{id(policy)}", build)


def receipt_context(t: Tables, policy: Policy, uses: str | None = None) -> DataFrame:
    """Receipt rows with their PO item and order."""

    def build():
        items = ordered_items(t).select(
            "po_item_id",
            "po_item_lifecycle_status",
            "po_created_date",
            "po_approval_date",
            "po_lifecycle_status",
            "po_found",
        )
        return t.goods_receipts.join(_found(items, "item_found").hint("merge"), "po_item_id", "left")

    return t.derived("audit:receipts", build)


def invoice_context(t: Tables, policy: Policy, uses: str | None = None) -> DataFrame:
    """Invoices with their line total, matching status and paid total."""

    def build():
        lines = t.invoice_items.groupBy("invoice_id").agg(F.sum("invoiced_amount").alias("lines_total"))
        status = invoice_matching_summary(t).select("invoice_id", "invoice_matching_status")
        paid = (
            t.payments.filter(F.col("payment_status") == "paid")
            .groupBy("invoice_id")
            .agg(F.sum("payment_amount").alias("paid_total"))
        )
        return (
            t.keyed("invoices")
            .join(lines, "invoice_id", "left")
            .join(status, "invoice_id", "left")
            .join(paid, "invoice_id", "left")
        )

    return t.derived("audit:invoices", build)


def invoice_line_context(t: Tables, policy: Policy, uses: str | None = None) -> DataFrame:
    """Invoice lines with their invoice, PO item and order."""

    def build():
        invoices = _found(t.keyed("invoices").select("invoice_id", "vendor_id", "invoice_currency"), "invoice_found")
        items = ordered_items(t).select(
            "po_item_id",
            "ordered_quantity",
            "po_item_lifecycle_status",
            F.col("vendor_id").alias("po_vendor_id"),
            "document_currency",
            "po_lifecycle_status",
            "po_found",
        )
        return t.invoice_items.join(invoices, "invoice_id", "left").join(
            _found(items, "item_found").hint("merge"), "po_item_id", "left"
        )

    return t.derived("audit:invoice_lines", build)


def payment_context(t: Tables, policy: Policy, uses: str | None = None) -> DataFrame:
    """Payments with their invoice."""

    def build():
        invoices = _found(
            t.keyed("invoices").select("invoice_id", "invoice_received_date", "posting_date", "invoice_total_amount"),
            "invoice_found",
        )
        return t.payments.join(invoices, "invoice_id", "left")

    return t.derived("audit:payments", build)


def _tasks(t: Tables) -> DataFrame:
    return _found(
        t.project_tasks.select(
            F.col("task_id").alias("related_task_id"),
            F.col("activate_phase").alias("task_phase"),
            "planned_start_date",
            "planned_finish_date",
        ),
        "task_found",
    )


def change_request_context(t: Tables, policy: Policy, uses: str | None = None) -> DataFrame:
    return t.derived("audit:change_requests", lambda: t.change_requests.join(_tasks(t), "related_task_id", "left"))


ENTITY_TABLES = (
    ("vendor", "vendor_master", "vendor_id"),
    ("material", "materials", "material_id"),
    ("purchase order", "purchase_orders", "po_id"),
    ("invoice", "invoices", "invoice_id"),
    ("project task", "project_tasks", "task_id"),
)


def dq_context(t: Tables, policy: Policy, uses: str | None = None) -> DataFrame:
    """Issues with their task and whether the named entity exists (one join
    against the union of all entity keys)."""

    def build():
        known = union_all(
            [
                t.table(table).select(
                    F.lit(kind).alias("affected_entity_type"), F.col(key).alias("affected_entity_id")
                )
                for kind, table, key in ENTITY_TABLES
            ]
        ).distinct()
        return (
            t.data_quality_issues.join(_tasks(t), "related_task_id", "left")
            .join(_found(known, "entity_found"), ["affected_entity_type", "affected_entity_id"], "left")
        )

    return t.derived("audit:dq", build)


# ------------------------------------------------------------------- rules


def pr_header_date_rules(policy: Policy) -> list[Rule]:
    approved = "pr_status IN ('approved', 'converted')"
    return [
        ("pr_approval_missing", f"{approved} AND approval_date IS NULL", detail("status ", V("pr_status"))),
        (
            "pr_approval_unexpected",
            f"NOT {approved} AND approval_date IS NOT NULL",
            detail("status ", V("pr_status"), " approved ", V("approval_date")),
        ),
        (
            "pr_approval_before_request",
            "approval_date < requisition_date",
            detail("approved ", V("approval_date"), " requested ", V("requisition_date")),
        ),
    ]


def pr_delivery_rules(policy: Policy) -> list[Rule]:
    return [
        (
            "pr_delivery_not_after_request",
            "requested_delivery_date <= requisition_date",
            detail("delivery ", V("requested_delivery_date"), " requested ", V("requisition_date")),
        )
    ]


def requisition_price_rules(policy: Policy) -> list[Rule]:
    outside, text = band("requested_unit_price", "standard_price", "1", REQUISITION_PRICE_BAND)
    return [
        ("price_band", outside, text),
        ("price_band_no_standard", "standard_price IS NULL", detail("no standard price")),
    ]


def pr_material_rules(policy: Policy) -> list[Rule]:
    return [
        (
            "pr_material_not_active",
            f"{found('material_found')} AND material_status <> 'active'",
            detail("material ", V("material_id"), " is ", V("material_status")),
        )
    ]


def pr_conversion_rules(policy: Policy) -> list[Rule]:
    o = "coalesce(ordered_against, 0)"
    bad = f"""CASE WHEN pr_item_status = 'converted' THEN abs({o} - requested_quantity) > 0.01
                   WHEN pr_item_status = 'partially converted' THEN NOT ({o} > 0 AND {o} < requested_quantity)
                   ELSE {o} > 0.01 END"""
    return [("pr_conversion", bad, detail("status ", V("pr_item_status"), " ordered ", V(o), " of ", V("requested_quantity")))]


def pr_status_rules(policy: Policy) -> list[Rule]:
    allowed = """CASE WHEN pr_status = 'approved' THEN pr_item_status IN ('approved', 'partially converted')
                      WHEN pr_status IN ('draft', 'submitted') THEN pr_item_status = 'open'
                      WHEN pr_status IN ('rejected', 'converted', 'cancelled') THEN pr_item_status = pr_status
                      WHEN pr_status IS NOT NULL AND pr_item_status IS NOT NULL THEN false END"""
    return [("pr_item_status", f"NOT ({allowed})", detail("line ", V("pr_item_status"), " under requisition ", V("pr_status")))]


def po_item_date_rules(policy: Policy) -> list[Rule]:
    return [
        (
            "po_delivery_not_after_creation",
            "planned_delivery_date <= po_created_date",
            detail("planned ", V("planned_delivery_date"), " created ", V("po_created_date")),
        ),
        (
            "po_delivery_before_approval",
            "planned_delivery_date < po_approval_date",
            detail("planned ", V("planned_delivery_date"), " approved ", V("po_approval_date")),
        ),
    ]


def po_header_date_rules(policy: Policy) -> list[Rule]:
    return [
        (
            "po_approval_before_creation",
            "po_approval_date < po_created_date",
            detail("approved ", V("po_approval_date"), " created ", V("po_created_date")),
        )
    ]


def po_net_value_rules(policy: Policy) -> list[Rule]:
    expected = "round(ordered_quantity * unit_price, 2)"
    return [
        (
            "po_net_value",
            f"abs(net_value - {expected}) > 0.01",
            detail("net value ", V("net_value"), " expected ", V(expected)),
        )
    ]


def po_price_rules(policy: Policy) -> list[Rule]:
    factor = "coalesce(price_factor, CAST(1 AS DECIMAL(9,4)))"
    outside, text = band("unit_price", "standard_price", factor, PO_PRICE_BAND)
    return [
        ("po_price_band", f"{found('po_found')} AND {outside}", text),
        ("po_price_band_no_standard", f"{found('po_found')} AND standard_price IS NULL", detail("no standard price")),
    ]


def pr_po_plant_rules(policy: Policy) -> list[Rule]:
    return [
        (
            "pr_po_plant",
            f"{found('pr_found')} AND plant_id <> pr_plant_id",
            detail("PO plant ", V("plant_id"), " requisition plant ", V("pr_plant_id")),
        )
    ]


def pr_po_material_rules(policy: Policy) -> list[Rule]:
    return [
        (
            "pr_po_material",
            f"{found('pr_found')} AND material_id <> pr_material_id",
            detail("PO material ", V("material_id"), " requisition material ", V("pr_material_id")),
        )
    ]


VENDOR_MATERIAL_MISFIT = f"""({found('po_found')} AND {found('vendor_found')} AND {found('material_found')}
    AND (allowed_groups IS NULL
         OR NOT (array_contains(allowed_groups, material_group_id) OR array_contains(allowed_types, material_type))))"""

PURCHASING_GROUP_MISFIT = f"""({found('po_found')} AND {found('material_found')}
    AND (assigned_group_id IS NULL OR NOT (purchasing_group_id <=> assigned_group_id)))"""


def vendor_material_fit_rules(policy: Policy) -> list[Rule]:
    return [
        (
            "vendor_material_fit",
            VENDOR_MATERIAL_MISFIT,
            detail("category ", V("vendor_category"), " group ", V("material_group_id"), " type ", V("material_type")),
        )
    ]


def purchasing_group_fit_rules(policy: Policy) -> list[Rule]:
    return [
        (
            "purchasing_group_fit",
            PURCHASING_GROUP_MISFIT,
            detail("group ", V("purchasing_group_id"), " type ", V("material_type"), " expects ", V("assigned_group_id")),
        )
    ]


def vendor_currency_rules(policy: Policy) -> list[Rule]:
    bad = f"{found('vendor_found')} AND (country_currency IS NULL OR NOT (document_currency <=> country_currency))"
    return [
        (
            "vendor_currency",
            bad,
            detail("currency ", V("document_currency"), " country ", V("country"), " expects ", V("country_currency")),
        )
    ]


def po_without_items_rules(policy: Policy) -> list[Rule]:
    return [("po_without_items", "item_count IS NULL", detail("order has no items"))]


def cancelled_po_item_rules(policy: Policy) -> list[Rule]:
    return [
        (
            "cancelled_po_open_item",
            "po_lifecycle_status = 'cancelled' AND po_item_lifecycle_status <> 'cancelled'",
            detail("item is ", V("po_item_lifecycle_status"), " on a cancelled order"),
        )
    ]


def po_after_pr_approval_rules(policy: Policy) -> list[Rule]:
    bad = f"{found('pr_found')} AND (pr_approval_date IS NULL OR pr_approval_date > po_created_date)"
    return [("po_before_pr_approval", bad, detail("approved ", V("pr_approval_date"), " PO created ", V("po_created_date")))]


def over_delivery_rules(policy: Policy) -> list[Rule]:
    return [
        (
            "over_delivery",
            "total_accepted_quantity > ordered_quantity",
            detail("accepted ", V("total_accepted_quantity"), " ordered ", V("ordered_quantity")),
        )
    ]


def receipt_quantity_rules(policy: Policy) -> list[Rule]:
    return [
        ("receipt_not_positive", "received_quantity <= 0", detail("received ", V("received_quantity"))),
        (
            "receipt_negative_part",
            "accepted_quantity < 0 OR rejected_quantity < 0",
            detail("accepted ", V("accepted_quantity"), " rejected ", V("rejected_quantity")),
        ),
        (
            "receipt_unbalanced",
            "receipt_status <> 'under review' AND received_quantity <> accepted_quantity + rejected_quantity",
            detail("received ", V("received_quantity"), " accepted ", V("accepted_quantity"), " rejected ", V("rejected_quantity")),
        ),
    ]


def receipt_date_rules(policy: Policy) -> list[Rule]:
    known = f"{found('item_found')} AND {found('po_found')}"
    return [
        ("receipt_unapproved_po", f"{known} AND po_approval_date IS NULL", detail("order not approved")),
        (
            "receipt_before_po",
            "receipt_date < po_created_date",
            detail("received ", V("receipt_date"), " created ", V("po_created_date")),
        ),
        (
            "receipt_before_approval",
            "receipt_date < po_approval_date",
            detail("received ", V("receipt_date"), " approved ", V("po_approval_date")),
        ),
    ]


def receipt_lifecycle_rules(policy: Policy) -> list[Rule]:
    return [
        (
            "receipt_inactive_item",
            f"{found('item_found')} AND NOT coalesce({ACTIVE}, false)",
            detail("order ", V("po_lifecycle_status"), " item ", V("po_item_lifecycle_status")),
        )
    ]


def invoice_line_amount_rules(policy: Policy) -> list[Rule]:
    expected = "round(invoiced_quantity * invoiced_unit_price, 2)"
    return [("line_amount", f"invoiced_amount <> {expected}", detail("amount ", V("invoiced_amount"), " expected ", V(expected)))]


def invoice_total_rules(policy: Policy) -> list[Rule]:
    return [
        (
            "header_total",
            "invoice_total_amount <> lines_total",
            detail("total ", V("invoice_total_amount"), " lines ", V("lines_total")),
        ),
        ("invoice_without_lines", "lines_total IS NULL", detail("invoice has no lines")),
    ]


def invoice_date_rules(policy: Policy) -> list[Rule]:
    return [
        (
            "received_before_invoice_date",
            "invoice_received_date < invoice_date",
            detail("received ", V("invoice_received_date"), " dated ", V("invoice_date")),
        ),
        (
            "posted_before_received",
            "posting_date < invoice_received_date",
            detail("posted ", V("posting_date"), " received ", V("invoice_received_date")),
        ),
    ]


def invoice_po_rules(policy: Policy) -> list[Rule]:
    known = f"{found('invoice_found')} AND {found('item_found')} AND {found('po_found')}"
    return [
        ("invoice_vendor", f"{known} AND vendor_id <> po_vendor_id", detail("invoice vendor ", V("vendor_id"), " PO vendor ", V("po_vendor_id"))),
        (
            "invoice_currency",
            f"{known} AND invoice_currency <> document_currency",
            detail("invoice currency ", V("invoice_currency"), " PO currency ", V("document_currency")),
        ),
        ("invoice_item_inactive", f"{known} AND NOT {ACTIVE}", detail("order ", V("po_lifecycle_status"), " item ", V("po_item_lifecycle_status"))),
        (
            "invoice_line_over_ordered",
            f"{known} AND invoiced_quantity > ordered_quantity",
            detail("invoiced ", V("invoiced_quantity"), " ordered ", V("ordered_quantity")),
        ),
    ]


def invoice_blocking_rules(policy: Policy) -> list[Rule]:
    return [
        (
            "matched_but_blocked",
            "invoice_matching_status = 'matched' AND (blocked_flag = 1 OR block_reason IS NOT NULL)",
            detail("matched with blocked_flag ", V("blocked_flag")),
        ),
        (
            "exception_not_blocked",
            "invoice_matching_status = 'exception' AND (blocked_flag = 0 OR block_reason IS NULL OR trim(block_reason) = '')",
            detail("exception with blocked_flag ", V("blocked_flag")),
        ),
    ]


def payment_date_rules(policy: Policy) -> list[Rule]:
    return [
        (
            "payment_before_invoice_receipt",
            "payment_status_date < invoice_received_date",
            detail("status date ", V("payment_status_date"), " received ", V("invoice_received_date")),
        ),
        (
            "paid_unposted_invoice",
            f"{found('invoice_found')} AND payment_status = 'paid' AND posting_date IS NULL",
            detail("invoice not posted"),
        ),
        (
            "paid_before_posting",
            "payment_status = 'paid' AND payment_date < posting_date",
            detail("paid ", V("payment_date"), " posted ", V("posting_date")),
        ),
    ]


def single_overpayment_rules(policy: Policy) -> list[Rule]:
    return [
        (
            "single_overpayment",
            "payment_status = 'paid' AND payment_amount > invoice_total_amount",
            detail("paid ", V("payment_amount"), " total ", V("invoice_total_amount")),
        )
    ]


def total_overpayment_rules(policy: Policy) -> list[Rule]:
    return [
        (
            "total_overpayment",
            "paid_total > invoice_total_amount",
            detail("paid ", V("paid_total"), " total ", V("invoice_total_amount")),
        )
    ]


def cr_alignment_rules(policy: Policy) -> list[Rule]:
    task = found("task_found")
    return [
        ("cr_task_missing", f"related_task_id IS NOT NULL AND NOT {task}", detail("task ", V("related_task_id"), " not found")),
        (
            "cr_phase_mismatch",
            f"{task} AND activate_phase <> task_phase",
            detail("phase ", V("activate_phase"), " task phase ", V("task_phase")),
        ),
        (
            "cr_outside_task_dates",
            f"{task} AND NOT (requested_date BETWEEN planned_start_date AND planned_finish_date)",
            detail("requested ", V("requested_date"), " task ", V("planned_start_date"), " to ", V("planned_finish_date")),
        ),
    ]


def dq_alignment_rules(policy: Policy) -> list[Rule]:
    task = found("task_found")
    return [
        ("dq_task_missing", f"related_task_id IS NOT NULL AND NOT {task}", detail("task ", V("related_task_id"), " not found")),
        (
            "dq_outside_task_dates",
            f"{task} AND NOT (detected_date BETWEEN planned_start_date AND planned_finish_date)",
            detail("detected ", V("detected_date"), " task ", V("planned_start_date"), " to ", V("planned_finish_date")),
        ),
    ]


def dq_entity_rules(policy: Policy) -> list[Rule]:
    kinds = ", ".join(f"'{k}'" for k, _, _ in ENTITY_TABLES)
    return [
        (
            "dq_entity_missing",
            f"affected_entity_id IS NOT NULL AND affected_entity_type IN ({kinds}) AND NOT {found('entity_found')}",
            detail(V("affected_entity_type"), " ", V("affected_entity_id"), " not found"),
        )
    ]


# ------------------------------------------------------------- the catalog


@dataclass(frozen=True)
class Context:
    """``apart`` names the columns of a large side; the rules that name one get a
    pass of their own, so the columns of the other rules aren't moved to that side."""

    table: str
    build: Callable[[Tables, Policy, str | None], DataFrame]
    apart: tuple[str, ...] = ()


CONTEXTS = {
    "requisition": Context("requisition_lines", requisition_context),
    "po_items": Context("purchase_order_items", po_item_context, ("pr_found", "pr_plant_id", "pr_material_id", "pr_approval_date")),
    "po_headers": Context("purchase_orders", po_header_context),
    "receipts": Context("goods_receipts", receipt_context),
    "invoices": Context("invoices", invoice_context),
    "invoice_lines": Context("invoice_items", invoice_line_context),
    "payments": Context("payments", payment_context),
    "change_requests": Context("change_requests", change_request_context),
    "dq": Context("data_quality_issues", dq_context),
}

# Each audit: (context, record-key column, rule builder) groups.
RuleGroup = tuple[str, str, Callable[[Policy], list[Rule]]]

AUDIT_RULES: dict[str, tuple[RuleGroup, ...]] = {
    "audit_pr_dates": (("requisition", "pr_id", pr_header_date_rules), ("requisition", "pr_item_id", pr_delivery_rules)),
    "audit_po_dates": (("po_headers", "po_id", po_header_date_rules), ("po_items", "po_item_id", po_item_date_rules)),
    "audit_po_net_values": (("po_items", "po_item_id", po_net_value_rules),),
    "audit_requisition_price_bands": (("requisition", "pr_item_id", requisition_price_rules),),
    "audit_po_price_bands": (("po_items", "po_item_id", po_price_rules),),
    "audit_pr_po_plant": (("po_items", "po_item_id", pr_po_plant_rules),),
    "audit_pr_active_materials": (("requisition", "pr_item_id", pr_material_rules),),
    "audit_pr_po_material": (("po_items", "po_item_id", pr_po_material_rules),),
    "audit_pr_conversion": (("requisition", "pr_item_id", pr_conversion_rules),),
    "audit_vendor_material_fit": (("po_items", "po_item_id", vendor_material_fit_rules),),
    "audit_vendor_currency": (("po_headers", "po_id", vendor_currency_rules),),
    "audit_purchasing_group_fit": (("po_items", "po_item_id", purchasing_group_fit_rules),),
    "audit_pr_statuses": (("requisition", "pr_item_id", pr_status_rules),),
    "audit_po_lifecycle": (("po_headers", "po_id", po_without_items_rules), ("po_items", "po_item_id", cancelled_po_item_rules)),
    "audit_po_after_pr_approval": (("po_items", "po_item_id", po_after_pr_approval_rules),),
    "audit_receipt_quantities": (("receipts", "goods_receipt_id", receipt_quantity_rules),),
    "audit_receipt_dates": (("receipts", "goods_receipt_id", receipt_date_rules),),
    "audit_receipt_lifecycle": (("receipts", "goods_receipt_id", receipt_lifecycle_rules),),
    "audit_over_delivery": (("po_items", "po_item_id", over_delivery_rules),),
    "audit_invoice_amounts": (("invoice_lines", "invoice_item_id", invoice_line_amount_rules), ("invoices", "invoice_id", invoice_total_rules)),
    "audit_invoice_dates": (("invoices", "invoice_id", invoice_date_rules),),
    "audit_invoice_po_consistency": (("invoice_lines", "invoice_item_id", invoice_po_rules),),
    "audit_invoice_blocking": (("invoices", "invoice_id", invoice_blocking_rules),),
    "audit_payment_dates": (("payments", "payment_id", payment_date_rules),),
    "audit_overpayments": (("payments", "payment_id", single_overpayment_rules), ("invoices", "invoice_id", total_overpayment_rules)),
    "audit_change_request_alignment": (("change_requests", "change_request_id", cr_alignment_rules),),
    "audit_dq_alignment": (("dq", "data_quality_issue_id", dq_alignment_rules),),
    "audit_dq_entity_references": (("dq", "data_quality_issue_id", dq_entity_rules),),
}


def pr_size_strict_rules(policy: Policy) -> list[Rule]:
    return [("pr_too_many_items", "pr_line_count > 3", detail(V("pr_line_count"), " lines"))]


def po_lifecycle_strict_rules(policy: Policy) -> list[Rule]:
    return [
        (
            "po_item_not_active",
            "po_lifecycle_status IN ('active', 'blocked') AND po_item_lifecycle_status <> 'active'",
            detail("item is ", V("po_item_lifecycle_status"), " on a ", V("po_lifecycle_status"), " order"),
        )
    ]


def po_closed_strict_rules(policy: Policy) -> list[Rule]:
    return [("po_closed", "po_lifecycle_status = 'closed'", detail("order is closed"))]


def receipt_strict_rules(policy: Policy) -> list[Rule]:
    return [
        ("receipt_not_posted", "receipt_status <> 'posted'", detail("status ", V("receipt_status"))),
        (
            "receipt_unbalanced_under_review",
            "receipt_status = 'under review' AND received_quantity <> accepted_quantity + rejected_quantity",
            detail("received ", V("received_quantity"), " accepted ", V("accepted_quantity"), " rejected ", V("rejected_quantity")),
        ),
    ]


def complete_with_rejection_rules(policy: Policy) -> list[Rule]:
    return [
        (
            "complete_with_rejection",
            "fulfillment_status = 'complete' AND total_rejected_quantity > 0",
            detail("rejected ", V("total_rejected_quantity")),
        )
    ]


# Clauses that hold for carefully prepared data but reject schema-valid real
# data; they run only when an audit is called with strict=True.
STRICT_RULES: dict[str, tuple[RuleGroup, ...]] = {
    "audit_pr_statuses": (("requisition", "pr_id", pr_size_strict_rules),),
    "audit_po_lifecycle": (("po_items", "po_item_id", po_lifecycle_strict_rules), ("po_headers", "po_id", po_closed_strict_rules)),
    "audit_receipt_quantities": (("receipts", "goods_receipt_id", receipt_strict_rules),),
    "audit_over_delivery": (("po_items", "po_item_id", complete_with_rejection_rules),),
}


def audit_groups(strict: bool = False) -> list[RuleGroup]:
    """Every audit rule group, the strict clauses included when asked."""
    groups = [g for name in AUDIT_RULES for g in AUDIT_RULES[name]]
    if strict:
        groups += [g for name in STRICT_RULES for g in STRICT_RULES[name]]
    return groups


# Per reference: the context that looks the referenced row up, and its flag.
REFERENCES = {
    ("requisition_lines", "material_id"): ("requisition", "material_found"),
    ("purchase_orders", "vendor_id"): ("po_headers", "vendor_found"),
    ("purchase_order_items", "po_id"): ("po_items", "po_found"),
    ("purchase_order_items", "material_id"): ("po_items", "material_found"),
    ("purchase_order_items", "pr_item_id"): ("po_items", "pr_found"),
    ("goods_receipts", "po_item_id"): ("receipts", "item_found"),
    ("invoice_items", "invoice_id"): ("invoice_lines", "invoice_found"),
    ("invoice_items", "po_item_id"): ("invoice_lines", "item_found"),
    ("payments", "invoice_id"): ("payments", "invoice_found"),
    ("change_requests", "related_task_id"): ("change_requests", "task_found"),
    ("data_quality_issues", "related_task_id"): ("dq", "task_found"),
}


def reference_groups() -> list[RuleGroup]:
    """The reference checks of ``REFERENCES`` as rules of their contexts."""
    groups = []
    for name, spec in TABLES.items():
        for column, parent, _ in spec.references:
            if (name, column) in REFERENCES:
                context, flag = REFERENCES[name, column]
                missing = f"{column} IS NOT NULL AND NOT {found(flag)}"
                rule = (f"reference:{column}", missing, detail("'", V(column), f"' not in {parent}"))
                groups.append((context, spec.key, lambda policy, rule=rule: [rule]))
    return groups


def column_names(rule: Rule) -> set[str]:
    """The columns that a rule's SQL names: its lower-case words outside texts that are no function."""
    sql = re.sub(r"'(\\.|[^'\\])*'", "", " ".join(rule[1:]))
    return set(re.findall(r"\b[a-z]\w*\b(?!\s*\()", sql)) - {"true", "false", "null"}


def run_rule_groups(t: Tables, groups, policy: Policy, extra: dict | None = None) -> DataFrame:
    """Evaluate rule groups, one ``flag_rows`` pass per (context, sides looked at, key).

    ``extra`` adds rules per (context, key), e.g. row-level constraint rules."""
    passes: dict[tuple[str, str, str], list[Rule]] = {}
    listed = [(context, key, rules(policy)) for context, key, rules in groups]
    for context, key, rules in listed + [(*k, rules) for k, rules in (extra or {}).items()]:
        own = {c.name for c in TABLES[CONTEXTS[context].table].columns}
        for rule in rules:
            named = column_names(rule)
            sides = "none" if named <= own else "apart" if named & {*CONTEXTS[context].apart} else "others"
            passes.setdefault((context, sides, key), []).append(rule)
    texts: dict[tuple[str, str], str] = {}
    for (context, sides, _), rules in passes.items():
        texts[context, sides] = texts.get((context, sides), "") + str(rules)
    built = {
        (context, sides): t.table(CONTEXTS[context].table)
        if sides == "none"
        else CONTEXTS[context].build(t, policy, text)
        for (context, sides), text in texts.items()
    }
    frames = [
        flag_rows(built[context, sides], CONTEXTS[context].table, key, rules)
        for (context, sides, key), rules in passes.items()
    ]
    return collapse(union_all(frames))


def _audit(name: str, source, root: str | None, policy: Policy, strict: bool = False) -> DataFrame:
    t = as_tables(source, root)
    groups = AUDIT_RULES[name] + (STRICT_RULES.get(name, ()) if strict else ())
    return run_rule_groups(t, groups, policy)


def audit_item_sequences(source, root: str | None = None) -> DataFrame:
    """Requisitions, orders and invoices whose item numbers are not exactly
    10, 20, 30, … ('item_sequence', record key the parent ID).

    Checked by aggregation per parent, without gathering the numbers: they
    form the sequence exactly when all are distinct multiples of 10, the
    smallest is 10 and the largest is 10 times their count."""
    t = as_tables(source, root)
    frames = []
    for table, parent, number in (
        ("requisition_lines", "pr_id", "pr_item_number"),
        ("purchase_order_items", "po_id", "po_item_number"),
        ("invoice_items", "invoice_id", "invoice_item_number"),
    ):
        per_parent = (
            t.table(table)
            .filter(F.col(parent).isNotNull() & F.col(number).isNotNull())
            .select(parent, number)
            .repartition(parent)  # else the distinct numbers are moved once and their counts once more
            .groupBy(parent)
            .agg(
                F.count(number).alias("k"),
                F.countDistinct(number).alias("d"),
                F.min(number).alias("lo"),
                F.max(number).alias("hi"),
                F.count(F.when(F.pmod(F.col(number), F.lit(10)) != 0, 1)).alias("off_step"),
            )
        )
        frames.append(
            per_parent.filter("d <> k OR lo <> 10 OR hi <> k * 10 OR off_step > 0").selectExpr(
                "'item_sequence' AS rule_id",
                f"'{table}' AS table_name",
                f"{parent} AS record_key",
                f"{detail(V('k'), ' items, ', V('d'), ' distinct, numbered ', V('lo'), ' to ', V('hi'))} AS detail",
            )
        )
    return collapse(union_all(frames))


def audit_pr_dates(source, root: str | None = None) -> DataFrame:
    """Requisitions with inconsistent approval dates (once per requisition),
    and lines whose requested delivery is not after the requisition date."""
    return _audit("audit_pr_dates", source, root, DEFAULT_POLICY)


def audit_po_dates(source, root: str | None = None) -> DataFrame:
    """Orders approved before creation; items planned for delivery on or
    before creation, or before approval."""
    return _audit("audit_po_dates", source, root, DEFAULT_POLICY)


def audit_po_net_values(source, root: str | None = None) -> DataFrame:
    """PO items whose net value is more than 0.01 away from quantity times
    price rounded to cents (exact decimal arithmetic, half up)."""
    return _audit("audit_po_net_values", source, root, DEFAULT_POLICY)


def audit_requisition_price_bands(source, root: str | None = None) -> DataFrame:
    """Requisition prices outside the band around the material's standard
    price ('price_band'), or with no standard price ('price_band_no_standard')."""
    return _audit("audit_requisition_price_bands", source, root, DEFAULT_POLICY)


def audit_po_price_bands(source, root: str | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """PO prices outside 0.98 to 1.04 of the standard price times the
    vendor's price factor ('po_price_band'), or with no standard price.  A
    vendor without a factor in the policy uses 1."""
    return _audit("audit_po_price_bands", source, root, policy)


def audit_pr_po_plant(source, root: str | None = None) -> DataFrame:
    """PO items whose order's plant differs from that of the linked requisition."""
    return _audit("audit_pr_po_plant", source, root, DEFAULT_POLICY)


def audit_pr_active_materials(source, root: str | None = None) -> DataFrame:
    """Requisition lines for materials that exist but are not active."""
    return _audit("audit_pr_active_materials", source, root, DEFAULT_POLICY)


def audit_pr_po_material(source, root: str | None = None) -> DataFrame:
    """PO items whose material differs from that of the linked requisition line."""
    return _audit("audit_pr_po_material", source, root, DEFAULT_POLICY)


def audit_pr_conversion(source, root: str | None = None) -> DataFrame:
    """Requisition lines whose status disagrees with the quantity ordered
    against them on non-cancelled PO items."""
    return _audit("audit_pr_conversion", source, root, DEFAULT_POLICY)


def audit_vendor_material_fit(source, root: str | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """PO items whose material is allowed for the vendor's category neither by
    its group nor by its type, or whose category has no rule."""
    return _audit("audit_vendor_material_fit", source, root, policy)


def audit_vendor_currency(source, root: str | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Orders whose currency differs exactly from that of the vendor's
    country, or whose vendor country has no currency."""
    return _audit("audit_vendor_currency", source, root, policy)


def audit_purchasing_group_fit(source, root: str | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """PO items whose order's purchasing group is not the one assigned to the
    material's type, or whose type has no group."""
    return _audit("audit_purchasing_group_fit", source, root, policy)


def audit_pr_statuses(source, root: str | None = None, strict: bool = False) -> DataFrame:
    """Requisition lines whose status is not allowed by their requisition's
    status: approved allows approved or partially converted; draft and
    submitted allow open; rejected, converted and cancelled allow only the
    same word; any other status allows nothing.  Strict: requisitions with
    more than three lines."""
    return _audit("audit_pr_statuses", source, root, DEFAULT_POLICY, strict)


def audit_po_lifecycle(source, root: str | None = None, strict: bool = False) -> DataFrame:
    """Orders without items, and cancelled orders with non-cancelled items.
    Strict: non-active items on active or blocked orders, and closed orders."""
    return _audit("audit_po_lifecycle", source, root, DEFAULT_POLICY, strict)


def audit_po_after_pr_approval(source, root: str | None = None) -> DataFrame:
    """PO items linked to an unapproved requisition line or created before
    its approval."""
    return _audit("audit_po_after_pr_approval", source, root, DEFAULT_POLICY)


def audit_receipt_quantities(source, root: str | None = None, strict: bool = False) -> DataFrame:
    """Receipts with non-positive received quantity, a negative part, or
    accepted plus rejected unlike received (except under review).  Strict:
    any receipt not posted, and the balance test on receipts under review."""
    return _audit("audit_receipt_quantities", source, root, DEFAULT_POLICY, strict)


def audit_receipt_dates(source, root: str | None = None) -> DataFrame:
    """Receipts on unapproved orders or dated before the order's creation or
    approval."""
    return _audit("audit_receipt_dates", source, root, DEFAULT_POLICY)


def audit_receipt_lifecycle(source, root: str | None = None) -> DataFrame:
    """Receipts (any status) booked against PO items that are not active."""
    return _audit("audit_receipt_lifecycle", source, root, DEFAULT_POLICY)


def audit_over_delivery(source, root: str | None = None, strict: bool = False) -> DataFrame:
    """PO items whose accepted posted quantity exceeds the ordered quantity.
    Strict: complete items with any rejected quantity."""
    return _audit("audit_over_delivery", source, root, DEFAULT_POLICY, strict)


def audit_invoice_amounts(source, root: str | None = None) -> DataFrame:
    """Lines whose amount is not quantity times price rounded to cents,
    headers whose total differs from their lines, and headers without lines."""
    return _audit("audit_invoice_amounts", source, root, DEFAULT_POLICY)


def audit_invoice_dates(source, root: str | None = None) -> DataFrame:
    """Invoices received before their invoice date or posted before receipt."""
    return _audit("audit_invoice_dates", source, root, DEFAULT_POLICY)


def audit_invoice_po_consistency(source, root: str | None = None) -> DataFrame:
    """Invoice lines (cancelled invoices included) whose vendor or currency
    differs from the order's, whose PO item is not active, or whose quantity
    exceeds the ordered quantity."""
    return _audit("audit_invoice_po_consistency", source, root, DEFAULT_POLICY)


def audit_invoice_blocking(source, root: str | None = None) -> DataFrame:
    """Invoices whose stored block disagrees with their matching result."""
    return _audit("audit_invoice_blocking", source, root, DEFAULT_POLICY)


def audit_payment_dates(source, root: str | None = None) -> DataFrame:
    """Payments dated before invoice receipt, and paid payments on unposted
    invoices or before posting."""
    return _audit("audit_payment_dates", source, root, DEFAULT_POLICY)


def audit_overpayments(source, root: str | None = None) -> DataFrame:
    """Single paid amounts, or their sum per invoice, above the invoice total."""
    return _audit("audit_overpayments", source, root, DEFAULT_POLICY)


def audit_change_request_alignment(source, root: str | None = None) -> DataFrame:
    """Change requests whose task is missing, in another phase, or whose
    request date falls outside the task's planned dates."""
    return _audit("audit_change_request_alignment", source, root, DEFAULT_POLICY)


def audit_dq_alignment(source, root: str | None = None) -> DataFrame:
    """Data quality issues whose task is missing or whose detection date
    falls outside the task's planned dates."""
    return _audit("audit_dq_alignment", source, root, DEFAULT_POLICY)


def audit_dq_entity_references(source, root: str | None = None) -> DataFrame:
    """Data quality issues naming an entity ID missing from the table its
    entity type points to (vendor, material, purchase order, invoice,
    project task)."""
    return _audit("audit_dq_entity_references", source, root, DEFAULT_POLICY)
