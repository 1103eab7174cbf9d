"""Shared business predicates as Column builders.

Each rule is written once here and used by every view, report and extract, so
that for example "committed" or "due" means the same thing everywhere.  All
status comparisons are exact: case and spaces matter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from procurelens.params import Params


def col(name: str) -> Column:
    return F.col(name)


def committed(p: Params) -> Column:
    """PO created within the period (both ends), neither header nor item cancelled.

    Blocked and closed orders stay committed.
    """
    return (
        col("po_created_date").between(F.lit(p.period_start), F.lit(p.period_end))
        & (col("po_lifecycle_status") != "cancelled")
        & (col("po_item_lifecycle_status") != "cancelled")
    )


def active_item() -> Column:
    """Header and item lifecycle both exactly 'active'."""
    return (col("po_lifecycle_status") == "active") & (col("po_item_lifecycle_status") == "active")


def due_item(p: Params) -> Column:
    """Active and planned for delivery on or before the reporting date."""
    return active_item() & (col("planned_delivery_date") <= F.lit(p.reporting_date))


def backlog_item() -> Column:
    """Active with goods still open or partly delivered."""
    return active_item() & col("fulfillment_status").isin("open", "partial")


def valid_invoice() -> Column:
    """Posted or approved, and matchable (blocked invoices stay in)."""
    return col("invoice_status").isin("posted", "approved") & ~col("invoice_matching_status").isin(
        "excluded", "invalid"
    )


def blocked_invoice() -> Column:
    """Blocked and matchable."""
    return (col("blocked_flag") == 1) & col("invoice_matching_status").isin("matched", "exception")


def pre_go_live() -> Column:
    return col("activate_phase") != "run"


def task_done() -> Column:
    return (col("task_status") == "completed") & (col("completion_percent") == 100)


def task_blocking() -> Column:
    return (col("critical_flag") == 1) & col("task_status").isin("blocked", "delayed", "cancelled")


def open_change_request() -> Column:
    return col("status").isin("submitted", "under review", "approved")


def severe(level: str) -> Column:
    return col(level).isin("high", "critical")


def unresolved_issue() -> Column:
    return col("issue_status").isin("open", "in progress")
