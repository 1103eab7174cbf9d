"""Every audit rule finds a fault planted for it in the otherwise clean scenario."""

from decimal import Decimal

import pytest

from procurelens.operators import audits
from procurelens.operators.constraints import check_row_counts
from procurelens.params import Policy
from procurelens.plans.kpis import maverick_buying
from procurelens.sources.schemas import TABLES
from tests.scenario import POLICY, d, scenario_tables

# audit: {(rule, record key): (table, {column: value to find}, {column: new value})}
FAULTS = {
    "audit_item_sequences": {
        ("item_sequence", "PO-001"): ("purchase_order_items", {"po_item_id": "POI-002"}, {"po_item_number": 30}),
    },
    "audit_pr_dates": {
        ("pr_approval_missing", "PR-001"): ("requisition_lines", {"pr_id": "PR-001"}, {"approval_date": None}),
        ("pr_approval_unexpected", "PR-007"): ("requisition_lines", {"pr_id": "PR-007"}, {"approval_date": d("02-28")}),
        ("pr_approval_before_request", "PR-002"): ("requisition_lines", {"pr_id": "PR-002"}, {"approval_date": d("02-01")}),
        ("pr_delivery_not_after_request", "PRI-006"): (
            "requisition_lines", {"pr_item_id": "PRI-006"}, {"requested_delivery_date": d("02-07")},
        ),
    },
    "audit_po_dates": {
        ("po_approval_before_creation", "PO-001"): ("purchase_orders", {"po_id": "PO-001"}, {"po_approval_date": d("02-01")}),
        ("po_delivery_not_after_creation", "POI-003"): (
            "purchase_order_items", {"po_item_id": "POI-003"}, {"planned_delivery_date": d("02-08")},
        ),
        ("po_delivery_before_approval", "POI-008"): (
            "purchase_order_items", {"po_item_id": "POI-008"}, {"planned_delivery_date": d("02-16")},
        ),
    },
    "audit_po_net_values": {
        ("po_net_value", "POI-001"): ("purchase_order_items", {"po_item_id": "POI-001"}, {"net_value": Decimal("1170.02")}),
    },
    "audit_requisition_price_bands": {
        ("price_band", "PRI-001"): ("requisition_lines", {"pr_item_id": "PRI-001"}, {"requested_unit_price": Decimal("1.26")}),
        ("price_band_no_standard", "PRI-017"): ("materials", {"material_id": "MAT-012"}, {"standard_price": None}),
    },
    "audit_po_price_bands": {
        ("po_price_band", "POI-001"): ("purchase_order_items", {"po_item_id": "POI-001"}, {"unit_price": Decimal("1.21")}),
        ("po_price_band_no_standard", "POI-015"): ("materials", {"material_id": "MAT-012"}, {"standard_price": None}),
    },
    "audit_pr_po_plant": {
        ("pr_po_plant", "POI-008"): ("requisition_lines", {"pr_item_id": "PRI-008"}, {"plant_id": "PL-009"}),
    },
    "audit_pr_po_material": {
        ("pr_po_material", "POI-008"): ("requisition_lines", {"pr_item_id": "PRI-008"}, {"material_id": "MAT-002"}),
    },
    "audit_pr_active_materials": {
        ("pr_material_not_active", "PRI-017"): ("materials", {"material_id": "MAT-012"}, {"material_status": "blocked"}),
    },
    "audit_pr_conversion": {
        ("pr_conversion", "PRI-001"): ("requisition_lines", {"pr_item_id": "PRI-001"}, {"requested_quantity": Decimal(999)}),
    },
    "audit_pr_statuses": {
        ("pr_item_status", "PRI-014"): ("requisition_lines", {"pr_item_id": "PRI-014"}, {"pr_item_status": "approved"}),
    },
    "audit_vendor_material_fit": {
        ("vendor_material_fit", "POI-001"): ("purchase_order_items", {"po_item_id": "POI-001"}, {"material_id": "MAT-004"}),
    },
    "audit_vendor_currency": {
        ("vendor_currency", "PO-001"): ("purchase_orders", {"po_id": "PO-001"}, {"document_currency": "EUR"}),
    },
    "audit_purchasing_group_fit": {
        ("purchasing_group_fit", "POI-014"): ("purchase_orders", {"po_id": "PO-007"}, {"purchasing_group_id": "PG-002"}),
    },
    "audit_po_lifecycle": {
        ("po_without_items", "PO-007"): ("purchase_order_items", {"po_item_id": "POI-014"}, {"po_id": "PO-006"}),
        ("cancelled_po_open_item", "POI-015"): (
            "purchase_order_items", {"po_item_id": "POI-015"}, {"po_item_lifecycle_status": "active"},
        ),
    },
    "audit_po_after_pr_approval": {
        ("po_before_pr_approval", "POI-001"): ("requisition_lines", {"pr_item_id": "PRI-001"}, {"approval_date": d("02-06")}),
    },
    "audit_receipt_quantities": {
        ("receipt_not_positive", "GR-001"): (
            "goods_receipts", {"goods_receipt_id": "GR-001"}, {"received_quantity": Decimal(0), "accepted_quantity": Decimal(0)},
        ),
        ("receipt_negative_part", "GR-002"): (
            "goods_receipts", {"goods_receipt_id": "GR-002"}, {"accepted_quantity": Decimal(201), "rejected_quantity": Decimal(-1)},
        ),
        ("receipt_unbalanced", "GR-003"): ("goods_receipts", {"goods_receipt_id": "GR-003"}, {"rejected_quantity": Decimal(1)}),
    },
    "audit_receipt_dates": {
        ("receipt_unapproved_po", "GR-001"): ("goods_receipts", {"goods_receipt_id": "GR-001"}, {"po_item_id": "POI-011"}),
        ("receipt_before_po", "GR-003"): ("goods_receipts", {"goods_receipt_id": "GR-003"}, {"receipt_date": d("02-04")}),
        ("receipt_before_approval", "GR-006"): ("goods_receipts", {"goods_receipt_id": "GR-006"}, {"receipt_date": d("02-11")}),
    },
    "audit_receipt_lifecycle": {
        ("receipt_inactive_item", "GR-002"): ("goods_receipts", {"goods_receipt_id": "GR-002"}, {"po_item_id": "POI-015"}),
        # An order that exists nowhere is not active either.
        ("receipt_inactive_item", "GR-010"): ("purchase_order_items", {"po_item_id": "POI-013"}, {"po_id": "PO-404"}),
    },
    "audit_over_delivery": {
        ("over_delivery", "POI-008"): ("goods_receipts", {"goods_receipt_id": "GR-008"}, {"accepted_quantity": Decimal(651)}),
    },
    "audit_invoice_amounts": {
        ("line_amount", "INVI-001"): ("invoice_items", {"invoice_item_id": "INVI-001"}, {"invoiced_unit_price": Decimal("1.18")}),
        ("header_total", "INV-002"): ("invoices", {"invoice_id": "INV-002"}, {"invoice_total_amount": Decimal("534.61")}),
        ("invoice_without_lines", "INV-004"): ("invoice_items", {"invoice_item_id": "INVI-005"}, {"invoice_id": "INV-404"}),
    },
    "audit_invoice_dates": {
        ("received_before_invoice_date", "INV-001"): ("invoices", {"invoice_id": "INV-001"}, {"invoice_date": d("03-02")}),
        ("posted_before_received", "INV-002"): ("invoices", {"invoice_id": "INV-002"}, {"posting_date": d("02-27")}),
    },
    "audit_invoice_po_consistency": {
        ("invoice_vendor", "INVI-003"): ("invoices", {"invoice_id": "INV-002"}, {"vendor_id": "VEN-001"}),
        ("invoice_currency", "INVI-005"): ("invoices", {"invoice_id": "INV-004"}, {"invoice_currency": "TRY"}),
        ("invoice_item_inactive", "INVI-004"): (
            "purchase_order_items", {"po_item_id": "POI-004"}, {"po_item_lifecycle_status": "closed"},
        ),
        ("invoice_line_over_ordered", "INVI-001"): (
            "invoice_items", {"invoice_item_id": "INVI-001"}, {"invoiced_quantity": Decimal(1001)},
        ),
    },
    "audit_invoice_blocking": {
        ("matched_but_blocked", "INV-001"): ("invoices", {"invoice_id": "INV-001"}, {"blocked_flag": 1}),
        ("exception_not_blocked", "INV-003"): ("invoices", {"invoice_id": "INV-003"}, {"block_reason": " "}),
    },
    "audit_payment_dates": {
        ("payment_before_invoice_receipt", "PAY-005"): ("payments", {"payment_id": "PAY-005"}, {"payment_status_date": d("02-27")}),
        ("paid_before_posting", "PAY-003"): ("payments", {"payment_id": "PAY-003"}, {"payment_date": d("03-01")}),
        ("paid_unposted_invoice", "PAY-004"): (
            "payments", {"payment_id": "PAY-004"}, {"invoice_id": "INV-003"},
        ),
    },
    "audit_overpayments": {
        ("single_overpayment", "PAY-003"): ("payments", {"payment_id": "PAY-003"}, {"payment_amount": Decimal("2770.21")}),
        ("total_overpayment", "INV-001"): ("payments", {"payment_id": "PAY-004"}, {"payment_amount": Decimal("1770.21")}),
    },
    "audit_change_request_alignment": {
        ("cr_task_missing", "CR-001"): ("change_requests", {"change_request_id": "CR-001"}, {"related_task_id": "TASK-999"}),
        ("cr_phase_mismatch", "CR-002"): ("change_requests", {"change_request_id": "CR-002"}, {"activate_phase": "run"}),
        ("cr_outside_task_dates", "CR-003"): ("change_requests", {"change_request_id": "CR-003"}, {"requested_date": d("03-16")}),
    },
    "audit_dq_alignment": {
        ("dq_task_missing", "DQ-001"): ("data_quality_issues", {"data_quality_issue_id": "DQ-001"}, {"related_task_id": "TASK-999"}),
        ("dq_outside_task_dates", "DQ-002"): (
            "data_quality_issues", {"data_quality_issue_id": "DQ-002"}, {"detected_date": d("03-16")},
        ),
    },
    "audit_dq_entity_references": {
        ("dq_entity_missing", "DQ-003"): (
            "data_quality_issues", {"data_quality_issue_id": "DQ-003"}, {"affected_entity_id": "PO-404"},
        ),
    },
}


def planted(faults):
    """An edit of the scenario's rows that makes all the changes."""

    def change(rows):
        for table, wanted, new in faults:
            names = [c.name for c in TABLES[table].columns]
            for n, row in enumerate(rows[table]):
                values = dict(zip(names, row, strict=True))
                if wanted.items() <= values.items():
                    rows[table][n] = tuple((values | new).values())
        if any(new.get("invoice_id") == "INV-003" for _, _, new in faults):
            at = [c.name for c in TABLES["invoices"].columns].index("posting_date")
            rows["invoices"] = [r[:at] + (None,) + r[at + 1 :] if r[0] == "INV-003" else r for r in rows["invoices"]]

    return change


def run(audit, t):
    job = getattr(audits, audit)
    return job(t, policy=POLICY) if "policy" in job.__code__.co_varnames[: job.__code__.co_argcount] else job(t)


def found(violations):
    return {(r.rule_id, r.record_key) for r in violations.select("rule_id", "record_key").collect()}


@pytest.mark.parametrize("audit", sorted(FAULTS))
def test_each_rule_finds_its_fault(spark, audit):
    faults = FAULTS[audit]
    assert found(run(audit, scenario_tables(spark, planted(faults.values())))) >= set(faults)


def test_every_rule_has_a_fault():
    rules = {rule[0] for groups in audits.AUDIT_RULES.values() for _, _, build in groups for rule in build(Policy())}
    assert rules <= {rule for faults in FAULTS.values() for rule, _ in faults}


def test_net_values_need_one_table(spark, sf0001):
    plan = audits.audit_po_net_values(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1


def test_maverick_buying(spark):
    def shares(t):
        return {r.document_currency: (r.committed_item_count, r.maverick_item_count) for r in maverick_buying(t).collect()}

    assert shares(scenario_tables(spark)) == {"TRY": (10, 8), "EUR": (4, 0)}
    group = ("purchase_orders", {"po_id": "PO-004"}, {"purchasing_group_id": "PG-002"})
    assert shares(scenario_tables(spark, planted([group])))["EUR"] == (4, 3)


def test_row_counts(spark):
    stated = spark.createDataFrame([("invoices", 4), ("payments", 6), ("plants", 2)], "table_name string, expected_count long")
    rows = {r.table_name: (r.actual_count, r.matches) for r in check_row_counts(scenario_tables(spark), stated).collect()}
    assert rows["invoices"] == (4, True) and rows["payments"] == (5, False) and rows["plants"] == (0, False)
