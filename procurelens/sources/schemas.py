"""Fixed schemas of the twelve procure-to-pay tables.

Every table is read under an explicit ``StructType`` so that a drifting file
never changes a column's type silently.  The same declarations drive the
constraint checks: which columns are required, which hold enumerations, which
numbers must be positive, and which keys are unique or reference other tables.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)
QUANTITY = DecimalType(18, 3)
PRICE = DecimalType(18, 4)
PERCENT = DecimalType(9, 2)

STRING = StringType()
DATE = DateType()
INT = IntegerType()
TIMESTAMP = TimestampType()

# Phases of the implementation project, in their natural order.
PHASES = ("discover", "prepare", "explore", "realize", "deploy", "run")


@dataclass(frozen=True)
class Column:
    name: str
    dtype: DataType
    nullable: bool = False
    # Allowed values of an enumeration column (exact text).
    allowed: tuple[str, ...] | None = None
    # "positive": must be > 0; "non_negative": must be >= 0; "percent": 0..100.
    sign: str | None = None
    # Value taken when the column is absent from the file (not when it is null).
    default: object | None = None


@dataclass(frozen=True)
class Table:
    name: str
    columns: tuple[Column, ...]
    # Other unique keys beyond the first column.
    unique_keys: tuple[tuple[str, ...], ...] = ()
    # (column, referenced table, referenced column)
    references: tuple[tuple[str, str, str], ...] = field(default_factory=tuple)

    @property
    def key(self) -> str:
        return self.columns[0].name

    @property
    def schema(self) -> StructType:
        return StructType([StructField(c.name, c.dtype, True) for c in self.columns])

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)


def _c(name, dtype, nullable=False, allowed=None, sign=None, default=None) -> Column:
    return Column(name, dtype, nullable, tuple(allowed) if allowed else None, sign, default)


FLAG = ("0", "1")

TABLES: dict[str, Table] = {
    t.name: t
    for t in (
        Table(
            "vendor_master",
            (
                _c("vendor_id", STRING),
                _c("vendor_name", STRING),
                _c("country", STRING),
                _c("vendor_category", STRING),
                _c("payment_terms", STRING),
                _c("preferred_vendor_flag", INT, allowed=FLAG, default=0),
                _c("vendor_status", STRING, allowed=("active", "inactive", "blocked", "pending review")),
                _c("created_date", DATE),
            ),
        ),
        Table(
            "materials",
            (
                _c("material_id", STRING),
                _c("material_group_id", STRING),
                _c("material_name", STRING),
                _c("base_unit_of_measure", STRING),
                _c(
                    "material_type",
                    STRING,
                    allowed=("raw material", "packaging", "spare part", "consumable", "service"),
                ),
                _c("standard_price", PRICE, nullable=True, sign="non_negative"),
                _c("material_status", STRING, allowed=("active", "inactive", "blocked", "under review")),
            ),
        ),
        Table(
            "requisition_lines",
            (
                _c("pr_item_id", STRING),
                _c("pr_id", STRING),
                _c("pr_item_number", INT, sign="positive"),
                _c("plant_id", STRING),
                _c("requester_name", STRING),
                _c("requisition_date", DATE),
                _c("approval_date", DATE, nullable=True),
                _c(
                    "pr_status",
                    STRING,
                    allowed=("draft", "submitted", "approved", "rejected", "converted", "cancelled"),
                ),
                _c("business_reason", STRING, nullable=True),
                _c("material_id", STRING),
                _c("requested_quantity", QUANTITY, sign="positive"),
                _c("requested_unit_price", PRICE, sign="non_negative"),
                _c("requested_delivery_date", DATE),
                _c(
                    "pr_item_status",
                    STRING,
                    allowed=("open", "approved", "converted", "rejected", "cancelled", "partially converted"),
                ),
            ),
            unique_keys=(("pr_id", "pr_item_number"),),
            references=(("material_id", "materials", "material_id"),),
        ),
        Table(
            "purchase_orders",
            (
                _c("po_id", STRING),
                _c("vendor_id", STRING),
                _c("plant_id", STRING),
                _c("purchasing_group_id", STRING),
                _c("po_number", STRING),
                _c("po_created_date", DATE),
                _c("po_approval_date", DATE, nullable=True),
                _c("document_currency", STRING),
                _c("po_lifecycle_status", STRING, allowed=("active", "blocked", "cancelled", "closed")),
            ),
            unique_keys=(("po_number",),),
            references=(("vendor_id", "vendor_master", "vendor_id"),),
        ),
        Table(
            "purchase_order_items",
            (
                _c("po_item_id", STRING),
                _c("po_id", STRING),
                _c("material_id", STRING),
                _c("pr_item_id", STRING, nullable=True),
                _c("po_item_number", INT, sign="positive"),
                _c("ordered_quantity", QUANTITY, sign="positive"),
                _c("unit_price", PRICE, sign="non_negative"),
                _c("net_value", MONEY, sign="non_negative"),
                _c("planned_delivery_date", DATE),
                _c("po_item_lifecycle_status", STRING, allowed=("active", "cancelled", "closed")),
            ),
            unique_keys=(("po_id", "po_item_number"),),
            references=(
                ("po_id", "purchase_orders", "po_id"),
                ("material_id", "materials", "material_id"),
                ("pr_item_id", "requisition_lines", "pr_item_id"),
            ),
        ),
        Table(
            "goods_receipts",
            (
                _c("goods_receipt_id", STRING),
                _c("po_item_id", STRING),
                _c("receipt_number", STRING),
                _c("receipt_date", DATE),
                _c("received_quantity", QUANTITY, sign="positive"),
                _c("accepted_quantity", QUANTITY, sign="non_negative", default=0),
                _c("rejected_quantity", QUANTITY, sign="non_negative", default=0),
                _c("receipt_status", STRING, allowed=("posted", "under review", "reversed")),
                _c("entered_at", TIMESTAMP),
            ),
            unique_keys=(("receipt_number",),),
            references=(("po_item_id", "purchase_order_items", "po_item_id"),),
        ),
        Table(
            "invoices",
            (
                _c("invoice_id", STRING),
                _c("vendor_id", STRING),
                _c("invoice_number", STRING),
                _c("invoice_date", DATE),
                _c("invoice_received_date", DATE),
                _c("posting_date", DATE, nullable=True),
                _c("invoice_currency", STRING),
                _c("invoice_total_amount", MONEY, sign="non_negative"),
                _c(
                    "invoice_status",
                    STRING,
                    allowed=("received", "posted", "approved", "disputed", "cancelled"),
                ),
                _c("blocked_flag", INT, allowed=FLAG, default=0),
                _c("block_reason", STRING, nullable=True),
            ),
            unique_keys=(("vendor_id", "invoice_number"),),
            references=(("vendor_id", "vendor_master", "vendor_id"),),
        ),
        Table(
            "invoice_items",
            (
                _c("invoice_item_id", STRING),
                _c("invoice_id", STRING),
                _c("invoice_item_number", INT, sign="positive"),
                _c("po_item_id", STRING),
                _c("invoiced_quantity", QUANTITY, sign="positive"),
                _c("invoiced_unit_price", PRICE, sign="non_negative"),
                _c("invoiced_amount", MONEY, sign="non_negative"),
            ),
            unique_keys=(("invoice_id", "invoice_item_number"),),
            references=(
                ("invoice_id", "invoices", "invoice_id"),
                ("po_item_id", "purchase_order_items", "po_item_id"),
            ),
        ),
        Table(
            "payments",
            (
                _c("payment_id", STRING),
                _c("invoice_id", STRING),
                _c("payment_status_date", DATE),
                _c("payment_date", DATE, nullable=True),
                _c("payment_amount", MONEY, sign="positive"),
                _c("payment_method", STRING, allowed=("bank transfer", "check", "card", "other")),
                _c(
                    "payment_status",
                    STRING,
                    allowed=("scheduled", "paid", "failed", "cancelled", "on hold"),
                ),
                _c("clearing_reference", STRING, nullable=True),
                _c("entered_at", TIMESTAMP),
            ),
            unique_keys=(("clearing_reference",),),
            references=(("invoice_id", "invoices", "invoice_id"),),
        ),
        Table(
            "project_tasks",
            (
                _c("task_id", STRING),
                _c("activate_phase", STRING, allowed=PHASES),
                _c("workstream", STRING),
                _c("task_name", STRING),
                _c("task_owner", STRING, nullable=True),
                _c("planned_start_date", DATE),
                _c("planned_finish_date", DATE),
                _c("actual_finish_date", DATE, nullable=True),
                _c(
                    "task_status",
                    STRING,
                    allowed=("not started", "in progress", "blocked", "completed", "delayed", "cancelled"),
                ),
                _c("readiness_weight", PERCENT, sign="non_negative", default=1.0),
                _c("completion_percent", PERCENT, sign="percent", default=0),
                _c("critical_flag", INT, allowed=FLAG, default=0),
            ),
        ),
        Table(
            "change_requests",
            (
                _c("change_request_id", STRING),
                _c("related_task_id", STRING, nullable=True),
                _c("activate_phase", STRING, allowed=PHASES),
                _c("change_title", STRING),
                _c("change_type", STRING),
                _c("priority", STRING, allowed=("low", "medium", "high", "critical")),
                _c(
                    "status",
                    STRING,
                    allowed=(
                        "submitted",
                        "under review",
                        "approved",
                        "rejected",
                        "deferred",
                        "implemented",
                        "cancelled",
                    ),
                ),
                _c("requested_date", DATE),
                _c("decision_date", DATE, nullable=True),
                _c("business_impact", STRING, nullable=True),
            ),
            references=(("related_task_id", "project_tasks", "task_id"),),
        ),
        Table(
            "data_quality_issues",
            (
                _c("data_quality_issue_id", STRING),
                _c("issue_description", STRING),
                _c("related_task_id", STRING, nullable=True),
                _c(
                    "affected_entity_type",
                    STRING,
                    allowed=("vendor", "material", "purchase order", "invoice", "project task"),
                ),
                _c("affected_entity_id", STRING, nullable=True),
                _c("issue_category", STRING),
                _c("severity", STRING, allowed=("low", "medium", "high", "critical")),
                _c(
                    "issue_status",
                    STRING,
                    allowed=("open", "in progress", "resolved", "accepted risk", "cancelled"),
                ),
                _c("detected_date", DATE),
                _c("resolved_date", DATE, nullable=True),
                _c("migration_relevant_flag", INT, allowed=FLAG, default=1),
                _c("readiness_impact_score", PERCENT, sign="non_negative"),
            ),
            references=(("related_task_id", "project_tasks", "task_id"),),
        ),
    )
}

TABLE_NAMES: tuple[str, ...] = tuple(TABLES)
