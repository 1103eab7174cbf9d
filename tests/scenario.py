"""A small, complete procure-to-pay scenario built in memory.

Five vendors, twelve materials, ten requisitions, eight orders with fifteen
lines, ten receipts, four invoices with five lines, five payments, and an
implementation project with twelve tasks, six change requests and seven data
quality issues.  The records restate a published sample scenario.  Dates are in 2026;
the reporting date is 2026-03-31 and the period 2026-01-01 to 2026-03-31.
"""

from __future__ import annotations

from datetime import date, datetime, timezone
from decimal import Decimal

from pyspark.sql import SparkSession

from procurelens.params import Policy
from procurelens.sources.schemas import TABLES
from procurelens.sources.tables import Tables


def d(mmdd: str | None) -> date | None:
    if mmdd is None:
        return None
    m, dd = mmdd.split("-")
    return date(2026, int(m), int(dd))


def ts(day: date | None) -> datetime | None:
    return None if day is None else datetime(day.year, day.month, day.day, 12, tzinfo=timezone.utc)


def q(x) -> Decimal:
    return Decimal(str(x))


def add_days(day: date, n: int) -> date:
    return date.fromordinal(day.toordinal() + n)


VENDORS = [
    ("VEN-001", "Turkiye", "raw material supplier", 1, "active", "0.99"),
    ("VEN-002", "Germany", "raw material supplier", 1, "active", "1.03"),
    ("VEN-003", "Turkiye", "packaging supplier", 0, "active", "0.97"),
    ("VEN-004", "Turkiye", "mro supplier", 0, "active", "1.01"),
    ("VEN-005", "Italy", "service supplier", 0, "pending review", "1.08"),
]
CURRENCY = {"Turkiye": "TRY", "Germany": "EUR", "Italy": "EUR"}

MATERIALS = [
    ("MAT-001", "MG-001", "KG", "raw material", "1.15"),
    ("MAT-002", "MG-001", "KG", "raw material", "3.85"),
    ("MAT-003", "MG-001", "KG", "raw material", "8.75"),
    ("MAT-004", "MG-002", "EA", "packaging", "1.20"),
    ("MAT-005", "MG-002", "EA", "packaging", "18.50"),
    ("MAT-006", "MG-002", "EA", "packaging", "14.75"),
    ("MAT-007", "MG-003", "EA", "spare part", "42.00"),
    ("MAT-008", "MG-003", "EA", "spare part", "185.00"),
    ("MAT-009", "MG-003", "EA", "spare part", "420.00"),
    ("MAT-010", "MG-004", "L", "consumable", "4.90"),
    ("MAT-011", "MG-004", "EA", "consumable", "6.50"),
    ("MAT-012", "MG-004", "HR", "service", "55.00"),
]

# PR, plant, requested, approved, status, [(material, quantity, days to delivery, item status)]
REQUISITIONS = [
    ("PR-001", "PL-001", "02-02", "02-04", "converted", [("MAT-001", 1000, 18, "converted"), ("MAT-002", 420, 20, "converted")]),
    ("PR-002", "PL-001", "02-05", "02-07", "converted", [("MAT-004", 800, 15, "converted"), ("MAT-005", 40, 18, "converted")]),
    (
        "PR-003",
        "PL-002",
        "02-07",
        "02-10",
        "converted",
        [("MAT-007", 12, 17, "converted"), ("MAT-008", 4, 25, "converted"), ("MAT-010", 120, 20, "converted")],
    ),
    (
        "PR-004",
        "PL-001",
        "02-12",
        "02-14",
        "converted",
        [("MAT-001", 650, 18, "converted"), ("MAT-003", 180, 25, "converted"), ("MAT-002", 300, 20, "converted")],
    ),
    ("PR-005", "PL-002", "02-15", "02-17", "approved", [("MAT-006", 50, 20, "partially converted"), ("MAT-011", 60, 14, "approved")]),
    ("PR-006", "PL-001", "02-18", "02-20", "approved", [("MAT-009", 2, 16, "approved")]),
    ("PR-007", "PL-001", "02-21", None, "submitted", [("MAT-010", 200, 20, "open")]),
    ("PR-008", "PL-002", "02-23", None, "draft", [("MAT-004", 250, 18, "open")]),
    ("PR-009", "PL-001", "02-24", None, "rejected", [("MAT-003", 75, 21, "rejected"), ("MAT-012", 16, 30, "rejected")]),
    ("PR-010", "PL-002", "02-25", None, "cancelled", [("MAT-005", 20, 17, "cancelled")]),
]

ORDERS = [
    ("PO-001", "VEN-001", "PL-001", "PG-001", "02-05", "02-06", "active"),
    ("PO-002", "VEN-003", "PL-001", "PG-002", "02-08", "02-09", "active"),
    ("PO-003", "VEN-004", "PL-002", "PG-003", "02-11", "02-12", "active"),
    ("PO-004", "VEN-002", "PL-001", "PG-001", "02-15", "02-17", "active"),
    ("PO-005", "VEN-003", "PL-002", "PG-002", "02-18", None, "blocked"),
    ("PO-006", "VEN-004", "PL-001", "PG-003", "02-19", "02-20", "active"),
    ("PO-007", "VEN-002", "PL-002", "PG-001", "02-22", "02-23", "active"),
    ("PO-008", "VEN-005", "PL-001", "PG-003", "02-24", None, "cancelled"),
]

# item, PO, number, material, PR item, quantity, price, planned
ORDER_LINES = [
    ("POI-001", "PO-001", 10, "MAT-001", "PRI-001", 1000, "1.17", "02-21"),
    ("POI-002", "PO-001", 20, "MAT-002", "PRI-002", 420, "3.81", "02-24"),
    ("POI-003", "PO-002", 10, "MAT-004", "PRI-003", 800, "1.15", "02-25"),
    ("POI-004", "PO-002", 20, "MAT-005", "PRI-004", 40, "18.61", "02-28"),
    ("POI-005", "PO-003", 10, "MAT-007", "PRI-005", 12, "42.43", "02-26"),
    ("POI-006", "PO-003", 20, "MAT-008", "PRI-006", 4, "184.15", "03-03"),
    ("POI-007", "PO-003", 30, "MAT-010", "PRI-007", 120, "4.88", "02-28"),
    ("POI-008", "PO-004", 10, "MAT-001", "PRI-008", 650, "1.23", "03-03"),
    ("POI-009", "PO-004", 20, "MAT-003", "PRI-009", 180, "9.16", "03-10"),
    ("POI-010", "PO-004", 30, "MAT-002", "PRI-010", 300, "4.08", "03-06"),
    ("POI-011", "PO-005", 10, "MAT-006", "PRI-011", 20, "14.65", "03-01"),
    ("POI-012", "PO-005", 20, "MAT-006", "PRI-011", 15, "14.48", "03-08"),
    ("POI-013", "PO-006", 10, "MAT-009", None, 1, "440.48", "03-06"),
    ("POI-014", "PO-007", 10, "MAT-002", None, 150, "3.98", "03-07"),
    ("POI-015", "PO-008", 10, "MAT-012", None, 8, "59.40", "03-10"),
]

# receipt, item, date, received, accepted, rejected
RECEIPTS = [
    ("GR-001", "POI-001", "02-21", 1000, 1000, 0),
    ("GR-002", "POI-002", "02-24", 200, 200, 0),
    ("GR-003", "POI-002", "02-27", 220, 220, 0),
    ("GR-004", "POI-003", "02-26", 500, 500, 0),
    ("GR-005", "POI-004", "02-28", 40, 38, 2),
    ("GR-006", "POI-005", "02-26", 12, 12, 0),
    ("GR-007", "POI-007", "03-02", 120, 120, 0),
    ("GR-008", "POI-008", "03-05", 650, 650, 0),
    ("GR-009", "POI-010", "03-06", 300, 300, 0),
    ("GR-010", "POI-013", "03-09", 1, 1, 0),
]

# invoice, vendor, dated, received, posted, currency, total, blocked
INVOICES = [
    ("INV-001", "VEN-001", "02-28", "03-01", "03-02", "TRY", "2770.20", 0),
    ("INV-002", "VEN-004", "02-27", "02-28", "03-01", "TRY", "534.60", 1),
    ("INV-003", "VEN-003", "03-01", "03-02", "03-03", "TRY", "744.40", 1),
    ("INV-004", "VEN-002", "03-08", "03-09", "03-09", "EUR", "597.00", 1),
]

# line, invoice, number, item, quantity, price
INVOICE_LINES = [
    ("INVI-001", "INV-001", 10, "POI-001", 1000, "1.17"),
    ("INVI-002", "INV-001", 20, "POI-002", 420, "3.81"),
    ("INVI-003", "INV-002", 10, "POI-005", 12, "44.55"),
    ("INVI-004", "INV-003", 10, "POI-004", 40, "18.61"),
    ("INVI-005", "INV-004", 10, "POI-014", 150, "3.98"),
]

# payment, invoice, status date, amount, status
PAYMENTS = [
    ("PAY-001", "INV-001", "03-05", "2770.20", "failed"),
    ("PAY-002", "INV-001", "03-07", "2770.20", "cancelled"),
    ("PAY-003", "INV-001", "03-12", "1000.00", "paid"),
    ("PAY-004", "INV-001", "03-20", "1770.20", "paid"),
    ("PAY-005", "INV-002", "03-04", "534.60", "on hold"),
]

TASKS = [
    ("TASK-001", "discover", "01-06", "01-17", "completed", 100, 1),
    ("TASK-002", "discover", "01-13", "01-24", "completed", 100, 0),
    ("TASK-003", "prepare", "01-27", "02-07", "completed", 100, 1),
    ("TASK-004", "prepare", "02-03", "02-14", "completed", 100, 0),
    ("TASK-005", "explore", "02-17", "03-07", "completed", 100, 1),
    ("TASK-006", "explore", "02-24", "03-14", "completed", 100, 0),
    ("TASK-007", "realize", "03-17", "04-18", "in progress", 78, 1),
    ("TASK-008", "realize", "04-01", "04-25", "delayed", 62, 0),
    ("TASK-009", "deploy", "04-28", "05-16", "in progress", 45, 1),
    ("TASK-010", "deploy", "05-05", "05-23", "blocked", 25, 1),
    ("TASK-011", "run", "05-26", "06-06", "delayed", 35, 1),
    ("TASK-012", "run", "06-09", "06-27", "not started", 0, 0),
]

CHANGE_REQUESTS = [
    ("CR-001", "TASK-006", "explore", "medium", "implemented", "03-02", "03-07"),
    ("CR-002", "TASK-005", "explore", "high", "approved", "02-25", "03-04"),
    ("CR-003", "TASK-007", "realize", "high", "under review", "03-25", None),
    ("CR-004", None, "realize", "medium", "deferred", "04-09", "04-17"),
    ("CR-005", "TASK-004", "prepare", "critical", "rejected", "02-09", "02-12"),
    ("CR-006", "TASK-009", "deploy", "medium", "submitted", "05-02", None),
]

ISSUES = [
    ("DQ-001", "TASK-007", "vendor", "VEN-005", "high", "in progress", "03-20", None),
    ("DQ-002", "TASK-007", "material", "MAT-008", "medium", "resolved", "03-22", "03-28"),
    ("DQ-003", "TASK-009", "purchase order", "PO-005", "medium", "resolved", "04-30", "05-04"),
    ("DQ-004", "TASK-009", "invoice", "INV-004", "critical", "open", "05-01", None),
    ("DQ-005", "TASK-007", "material", "MAT-009", "high", "accepted risk", "04-02", None),
    ("DQ-006", "TASK-007", "vendor", "VEN-002", "critical", "resolved", "03-21", "04-01"),
    ("DQ-007", "TASK-007", "material", "MAT-004", "low", "cancelled", "03-19", None),
]

POLICY = Policy(vendor_price_factors={v[0]: v[5] for v in VENDORS})


def scenario_rows() -> dict[str, list[tuple]]:
    std = {m[0]: q(m[4]) for m in MATERIALS}
    vendor_country = {v[0]: v[1] for v in VENDORS}
    rows: dict[str, list[tuple]] = {name: [] for name in TABLES}
    rows["vendor_master"] = [
        (v, f"Vendor {v[-3:]}", country, cat, "30 days", pref, status, date(2024, 10, 1))
        for v, country, cat, pref, status, _ in VENDORS
    ]
    rows["materials"] = [
        (m, g, f"Material {m[-3:]}", unit, kind, q(price), "active") for m, g, unit, kind, price in MATERIALS
    ]
    n = 0
    for pr, plant, requested, approved, status, items in REQUISITIONS:
        for i, (material, quantity, days, item_status) in enumerate(items, start=1):
            n += 1
            rows["requisition_lines"].append(
                (
                    f"PRI-{n:03d}", pr, 10 * i, plant, "Requester Ayşe", d(requested), d(approved), status,
                    None, material, q(quantity), std[material], add_days(d(requested), days), item_status,
                )
            )
    for k, (po, vendor, plant, group, created, approved, status) in enumerate(ORDERS, start=1):
        rows["purchase_orders"].append(
            (po, vendor, plant, group, str(4500001000 + k), d(created), d(approved), CURRENCY[vendor_country[vendor]], status)
        )
    for item, po, number, material, pr_item, quantity, price, planned in ORDER_LINES:
        net = (q(quantity) * q(price)).quantize(Decimal("0.01"))
        lifecycle = "cancelled" if item == "POI-015" else "active"
        rows["purchase_order_items"].append((item, po, material, pr_item, number, q(quantity), q(price), net, d(planned), lifecycle))
    for k, (gr, item, day, received, accepted, rejected) in enumerate(RECEIPTS, start=1):
        rows["goods_receipts"].append(
            (gr, item, str(5000001000 + k), d(day), q(received), q(accepted), q(rejected), "posted", ts(d(day)))
        )
    for inv, vendor, dated, received, posted, currency, total, blocked in INVOICES:
        reason = "price or quantity held for review" if blocked else None
        rows["invoices"].append(
            (inv, vendor, f"V-{inv[-3:]}", d(dated), d(received), d(posted), currency, q(total), "posted", blocked, reason)
        )
    for line, inv, number, item, quantity, price in INVOICE_LINES:
        amount = (q(quantity) * q(price)).quantize(Decimal("0.01"))
        rows["invoice_items"].append((line, inv, number, item, q(quantity), q(price), amount))
    for pay, inv, day, amount, status in PAYMENTS:
        paid = status == "paid"
        rows["payments"].append(
            (pay, inv, d(day), d(day) if paid else None, q(amount), "bank transfer", status, f"CLR-{pay[-3:]}" if paid else None, ts(d(day)))
        )
    for task, phase, start, finish, status, pct, critical in TASKS:
        rows["project_tasks"].append(
            (task, phase, "procurement", f"Task {task[-3:]}", "Owner", d(start), d(finish), None, status, q("1.00"), q(pct), critical)
        )
    for cr, task, phase, priority, status, requested, decided in CHANGE_REQUESTS:
        rows["change_requests"].append(
            (cr, task, phase, f"Change {cr[-3:]}", "configuration", priority, status, d(requested), d(decided), None)
        )
    for dq, task, etype, eid, severity, status, detected, resolved in ISSUES:
        rows["data_quality_issues"].append(
            (dq, f"Issue {dq[-3:]} in migrated data", task, etype, eid, "completeness", severity, status, d(detected), d(resolved), 1, q("5.00"))
        )
    return rows


def scenario_tables(spark: SparkSession, changes=None) -> Tables:
    """The scenario as a table bundle; ``changes`` may edit the row lists."""
    rows = scenario_rows()
    if changes:
        changes(rows)
    frames = {name: spark.createDataFrame(rows[name], TABLES[name].schema) for name in TABLES}
    return Tables.from_frames(spark, frames)
