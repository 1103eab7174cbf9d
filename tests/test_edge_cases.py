"""Edge cases of matching, payment, readiness and the checks, each a small
change to the sample scenario.  All added records are made up for the tests."""

from decimal import Decimal

import pytest

from procurelens.operators.constraints import check_foreign_keys, check_row_invariants, check_unique_keys
from procurelens.operators.audits import (
    audit_change_request_alignment,
    audit_dq_entity_references,
    audit_overpayments,
    audit_payment_dates,
)
from procurelens.operators.matching import invoice_item_three_way_match, invoice_matching_summary
from procurelens.operators.payments import invoice_payment_progress, payment_admission
from procurelens.operators.readiness import project_readiness_summary
from procurelens.plans.invoicing import blocked_invoices_by_currency
from tests.scenario import d, q, scenario_tables, ts


def invoice(inv, total, vendor="VEN-004", dates=("03-03", "03-03", "03-03"), status="posted", blocked=0, currency="TRY"):
    reason = "held for review" if blocked else None
    return (inv, vendor, f"V-{inv}", d(dates[0]), d(dates[1]), d(dates[2]), currency, q(total), status, blocked, reason)


def line(line_id, inv, item="POI-007", qty=120, price="4.88", number=10):
    amount = (q(qty) * q(price)).quantize(Decimal("0.01"))
    return (line_id, inv, number, item, q(qty), q(price), amount)


def receipt(gr, item, day, qty, status="posted", number=None):
    return (gr, item, number or f"R-{gr}", d(day), q(qty), q(qty), q(0), status, ts(d(day)))


def payment(pay, inv, day, amount, status="paid", paid_date="same", clearing="auto"):
    paid = status == "paid"
    pay_day = (d(day) if paid else None) if paid_date == "same" else paid_date
    ref = (f"CLR-{pay}" if paid else None) if clearing == "auto" else clearing
    return (pay, inv, d(day), pay_day, q(amount), "bank transfer", status, ref, ts(d(day)))


def with_rows(spark, **added):
    def change(rows):
        for table, extra in added.items():
            if callable(extra):
                extra(rows)
            else:
                rows[table].extend(extra)

    return scenario_tables(spark, change)


def match(t):
    return {r.invoice_item_id: r for r in invoice_item_three_way_match(t).collect()}


def test_later_receipt_never_repairs_a_match(spark):
    t = with_rows(spark, goods_receipts=[receipt("GR-011", "POI-014", "03-10", 150)])
    row = match(t)["INVI-005"]
    assert row.eligible_posted_accepted_quantity == 0 and row.matching_status == "missing goods receipt"


def test_less_than_nothing_accepted_is_a_missing_receipt(spark):
    t = with_rows(spark, goods_receipts=[receipt("GR-011", "POI-014", "02-20", -5)])
    row = match(t)["INVI-005"]
    assert row.eligible_posted_accepted_quantity == -5 and row.matching_status == "missing goods receipt"


def test_cumulative_quantity_over_two_invoices(spark):
    t = with_rows(
        spark,
        invoices=[invoice("INV-A", "341.60"), invoice("INV-B", "244.00", dates=("03-04", "03-04", "03-04"))],
        invoice_items=[line("L-A", "INV-A", qty=70), line("L-B", "INV-B", qty=50)],
    )
    rows = match(t)
    assert (rows["L-A"].cumulative_non_cancelled_invoiced_quantity, rows["L-A"].quantity_variance) == (70, -50)
    assert (rows["L-B"].cumulative_non_cancelled_invoiced_quantity, rows["L-B"].quantity_variance) == (120, 0)
    assert rows["L-A"].matching_status == rows["L-B"].matching_status == "matched"


def test_cancelled_invoice_drops_out(spark):
    t = with_rows(
        spark,
        invoices=[invoice("INV-C", "439.20", status="cancelled", blocked=1), invoice("INV-D", "585.60", dates=("03-04", "03-04", "03-04"))],
        invoice_items=[line("L-C", "INV-C", qty=90), line("L-D", "INV-D")],
    )
    rows = match(t)
    assert "L-C" not in rows
    assert rows["L-D"].cumulative_non_cancelled_invoiced_quantity == 120 and rows["L-D"].matching_status == "matched"
    summary = {r.invoice_id: r for r in invoice_matching_summary(t).collect()}
    assert summary["INV-C"].invoice_matching_status == "excluded" and summary["INV-C"].total_item_count == 0
    blocked = {r.invoice_currency: r.blocked_invoice_count for r in blocked_invoices_by_currency(t).collect()}
    assert blocked["TRY"] == 2


def test_quantity_above_order_is_a_mismatch_even_when_received(spark):
    t = with_rows(
        spark,
        goods_receipts=[receipt("GR-011", "POI-007", "03-03", 20)],
        invoices=[invoice("INV-E", "634.40", dates=("03-04", "03-04", "03-04"))],
        invoice_items=[line("L-E", "INV-E", qty=130)],
    )
    row = match(t)["L-E"]
    assert row.eligible_posted_accepted_quantity == 140 and row.quantity_variance == -10
    assert row.matching_status == "quantity mismatch"


def test_quantity_and_price_mismatch(spark):
    t = with_rows(spark, invoices=[invoice("INV-F", "764.40")], invoice_items=[line("L-F", "INV-F", qty=130, price="5.88")])
    assert match(t)["L-F"].matching_status == "quantity and price mismatch"


def test_missing_receipt_wins_over_price(spark):
    t = with_rows(spark, invoices=[invoice("INV-G", "185.15")], invoice_items=[line("L-G", "INV-G", item="POI-006", qty=1, price="185.15")])
    row = match(t)["L-G"]
    assert row.price_variance == Decimal("1.00") and row.matching_status == "missing goods receipt"


def test_under_invoiced_line_matches(spark):
    t = with_rows(
        spark,
        invoices=[invoice("INV-H", "460.00", vendor="VEN-003", dates=("02-27", "02-27", "02-27"))],
        invoice_items=[line("L-H", "INV-H", item="POI-003", qty=400, price="1.15")],
    )
    row = match(t)["L-H"]
    assert row.quantity_variance == -100 and row.matching_status == "matched"


def test_receipt_on_the_received_day_counts(spark):
    t = with_rows(
        spark,
        goods_receipts=[receipt("GR-011", "POI-014", "03-09", 150)],
    )
    row = match(t)["INVI-005"]
    assert row.eligible_posted_accepted_quantity == 150 and row.matching_status == "matched"


def test_reversed_and_under_review_receipts_do_not_count(spark):
    t = with_rows(
        spark,
        goods_receipts=[
            receipt("GR-011", "POI-014", "03-08", 150, status="reversed"),
            (
                "GR-012", "POI-014", "R-GR-012", d("03-08"), q(150), q(0), q(0), "under review", ts(d("03-08")),
            ),
        ],
    )
    assert match(t)["INVI-005"].matching_status == "missing goods receipt"


def test_invoice_without_lines_is_invalid(spark):
    t = with_rows(spark, invoices=[invoice("INV-I", "100.00")])
    row = {r.invoice_id: r for r in invoice_matching_summary(t).collect()}["INV-I"]
    assert row.total_item_count == 0 and row.invoice_matching_status == "invalid"


P_INVOICE = invoice("INV-P", "585.60")
P_LINE = line("L-P", "INV-P")


def progress(t, inv="INV-P"):
    return {r.invoice_id: r for r in invoice_payment_progress(t).collect()}[inv]


def test_payment_progress_steps(spark):
    scheduled = with_rows(spark, invoices=[P_INVOICE], invoice_items=[P_LINE], payments=[payment("P-1", "INV-P", "03-04", "585.60", "scheduled")])
    r = progress(scheduled)
    assert r.payment_progress_status == "unpaid" and r.eligible_for_payment_flag == 1
    partly = with_rows(spark, invoices=[P_INVOICE], invoice_items=[P_LINE], payments=[payment("P-2", "INV-P", "03-05", "200.00")])
    r = progress(partly)
    assert r.payment_progress_status == "partially paid" and r.outstanding_amount == Decimal("385.60")
    full = with_rows(
        spark,
        invoices=[P_INVOICE],
        invoice_items=[P_LINE],
        payments=[payment("P-2", "INV-P", "03-05", "200.00"), payment("P-3", "INV-P", "03-06", "385.60")],
    )
    r = progress(full)
    assert r.payment_progress_status == "paid" and r.eligible_for_payment_flag == 0


def test_admission_of_a_sequence_of_payments(spark):
    t = with_rows(
        spark,
        invoices=[P_INVOICE],
        invoice_items=[P_LINE],
        payments=[
            payment("P-2", "INV-P", "04-05", "200.00"),
            payment("P-3", "INV-P", "04-06", "385.60"),
            payment("P-4", "INV-P", "04-07", "0.01"),
        ],
    )
    rows = {r.payment_id: r for r in payment_admission(t).collect()}
    assert rows["P-2"].admitted and rows["P-3"].admitted and not rows["P-4"].admitted
    assert rows["P-4"].reasons == "no open balance; exceeds open balance"
    over = {(r.rule_id, r.record_key) for r in audit_overpayments(t).collect()}
    assert ("total_overpayment", "INV-P") in over


def test_refused_paid_candidate_still_adds_to_the_running_amount(spark):
    t = with_rows(
        spark,
        invoices=[P_INVOICE],
        invoice_items=[P_LINE],
        payments=[payment("P-2", "INV-P", "04-05", "600.00"), payment("P-3", "INV-P", "04-06", "10.00")],
    )
    rows = {r.payment_id: r for r in payment_admission(t).collect()}
    assert not rows["P-2"].admitted and rows["P-2"].reasons == "exceeds open balance"
    assert rows["P-3"].paid_before == Decimal("600.00") and rows["P-3"].reasons == "no open balance; exceeds open balance"


def test_payment_on_blocked_invoice_is_refused(spark):
    t = with_rows(spark, payments=[payment("P-5", "INV-002", "04-04", "10.00")])
    row = {r.payment_id: r for r in payment_admission(t).collect()}["P-5"]
    assert not row.admitted and "invoice blocked" in row.reasons
    assert audit_payment_dates(t).count() == 0 and audit_overpayments(t).count() == 0


def test_cancelled_and_invalid_invoices_keep_their_paid_amount(spark):
    t = with_rows(
        spark,
        invoices=[invoice("INV-X", "585.60", status="cancelled"), invoice("INV-Y", "100.00")],
        invoice_items=[line("L-X", "INV-X")],
        payments=[payment("P-6", "INV-X", "03-05", "100.00"), payment("P-7", "INV-Y", "03-05", "100.00")],
    )
    for inv in ("INV-X", "INV-Y"):
        r = progress(t, inv)
        assert r.successful_paid_amount == Decimal("100.00")
        assert r.outstanding_amount is None and r.payment_progress_status is None


def test_payment_rule_breaches(spark):
    t = with_rows(
        spark,
        payments=[
            payment("P-8", "INV-001", "03-21", "1.00", paid_date=None),
            payment("P-9", "INV-001", "03-21", "1.00", clearing=None),
            payment("P-10", "INV-001", "03-21", "1.00", status="failed", paid_date=d("03-21")),
            payment("P-11", "INV-001", "03-21", "1.00", status="failed", clearing="CLR-X"),
            payment("P-12", "INV-001", "03-21", "1.00", clearing="CLR-003"),
        ],
    )
    invariants = {r.record_key for r in check_row_invariants(t).collect() if r.table_name == "payments"}
    assert invariants == {"P-8", "P-9", "P-10", "P-11"}
    unique = {(r.rule_id, r.record_key) for r in check_unique_keys(t).collect()}
    assert unique == {("unique:clearing_reference", "CLR-003")}


def test_payment_date_rules(spark):
    early = with_rows(spark, payments=[payment("P-13", "INV-001", "02-28", "1.00", status="failed")])
    assert {r.rule_id for r in audit_payment_dates(early).collect()} == {"payment_before_invoice_receipt"}
    before_posting = with_rows(
        spark,
        invoices=[invoice("INV-P", "585.60", dates=("03-03", "03-03", "03-05"))],
        invoice_items=[P_LINE],
        payments=[payment("P-14", "INV-P", "03-04", "585.60")],
    )
    assert {r.rule_id for r in audit_payment_dates(before_posting).collect()} == {"paid_before_posting"}


def test_single_overpayment(spark):
    t = with_rows(spark, invoices=[P_INVOICE], invoice_items=[P_LINE], payments=[payment("P-15", "INV-P", "03-05", "585.61")])
    assert {(r.rule_id, r.record_key) for r in audit_overpayments(t).collect()} == {
        ("single_overpayment", "P-15"),
        ("total_overpayment", "INV-P"),
    }


def test_blocking_or_cancelling_after_payment(spark):
    blocked = with_rows(
        spark,
        invoices=[invoice("INV-P", "585.60", blocked=1)],
        invoice_items=[P_LINE],
        payments=[payment("P-16", "INV-P", "03-05", "585.60")],
    )
    assert progress(blocked).payment_progress_status == "paid"
    assert audit_payment_dates(blocked).count() == 0 and audit_overpayments(blocked).count() == 0
    cancelled = with_rows(
        spark,
        invoices=[invoice("INV-P", "585.60", status="cancelled")],
        invoice_items=[P_LINE],
        payments=[payment("P-16", "INV-P", "03-05", "585.60")],
    )
    r = progress(cancelled)
    assert r.successful_paid_amount == Decimal("585.60") and r.outstanding_amount is None


def cr(cid, task, phase, status, requested, decided, priority="medium"):
    return (cid, task, phase, f"Change {cid}", "configuration", priority, status, d(requested), d(decided), None)


def issue(iid, task, etype, eid, severity, status, detected, resolved=None):
    return (iid, f"Issue {iid}", task, etype, eid, "completeness", severity, status, d(detected), d(resolved), 1, q("1.00"))


def test_change_request_breaches(spark):
    t = with_rows(
        spark,
        change_requests=[
            cr("CR-7", "TASK-007", "realize", "approved", "03-25", "03-20"),
            cr("CR-8", "TASK-007", "realize", "implemented", "03-25", None),
            cr("CR-9", "TASK-999", "realize", "submitted", "03-25", None),
        ],
    )
    invariants = {r.record_key for r in check_row_invariants(t).collect() if r.table_name == "change_requests"}
    assert invariants == {"CR-7", "CR-8"}
    references = {r.record_key for r in check_foreign_keys(t).collect()}
    assert references == {"CR-9"}


def test_change_request_in_another_phase(spark):
    t = with_rows(spark, change_requests=[cr("CR-7", "TASK-007", "explore", "submitted", "03-20", None)])
    assert {(r.rule_id, r.record_key) for r in audit_change_request_alignment(t).collect()} == {("cr_phase_mismatch", "CR-7")}


def test_issue_breaches(spark):
    t = with_rows(
        spark,
        data_quality_issues=[
            issue("DQ-8", "TASK-007", "vendor", "VEN-001", "low", "resolved", "03-20"),
            issue("DQ-9", "TASK-007", "vendor", "VEN-001", "low", "open", "03-20", "03-25"),
            issue("DQ-10", "TASK-007", "vendor", "VEN-001", "low", "resolved", "03-20", "03-18"),
            issue("DQ-11", "TASK-007", "vendor", "VEN-999", "low", "open", "03-20"),
        ],
    )
    invariants = {r.record_key for r in check_row_invariants(t).collect() if r.table_name == "data_quality_issues"}
    assert invariants == {"DQ-8", "DQ-9", "DQ-10"}
    assert {r.record_key for r in audit_dq_entity_references(t).collect()} == {"DQ-11"}


def test_cancelled_critical_issue_leaves_rates(spark):
    t = with_rows(spark, data_quality_issues=[issue("DQ-8", "TASK-007", "vendor", "VEN-001", "critical", "cancelled", "03-20")])
    r = project_readiness_summary(t).first()
    assert (r.total_data_quality_issue_count, r.non_cancelled_data_quality_issue_count, r.cancelled_data_quality_issue_count) == (8, 6, 2)
    assert (r.data_quality_resolution_rate_pct, r.data_quality_disposition_rate_pct) == (50.0, 66.7)


def _set_task(rows, task_id, status):
    rows["project_tasks"] = [r[:8] + (status,) + r[9:] if r[0] == task_id else r for r in rows["project_tasks"]]


def _resolve(rows, issue_id, day):
    rows["data_quality_issues"] = [
        r[:7] + ("resolved", r[8], d(day)) + r[10:] if r[0] == issue_id else r for r in rows["data_quality_issues"]
    ]


def test_readiness_classes(spark):
    def at_risk(rows):
        _set_task(rows, "TASK-010", "in progress")
        _resolve(rows, "DQ-004", "05-05")

    assert project_readiness_summary(scenario_tables(spark, at_risk)).first().go_live_readiness_classification == "at risk"

    def not_ready(rows):
        at_risk(rows)
        rows["data_quality_issues"].append(issue("DQ-8", "TASK-009", "vendor", "VEN-001", "critical", "open", "05-02"))

    assert project_readiness_summary(scenario_tables(spark, not_ready)).first().go_live_readiness_classification == "not ready"

    def resolved_again(rows):
        not_ready(rows)
        _resolve(rows, "DQ-8", "05-06")

    assert project_readiness_summary(scenario_tables(spark, resolved_again)).first().go_live_readiness_classification == "at risk"


def test_empty_project_is_ready(spark):
    def empty(rows):
        for name in ("project_tasks", "change_requests", "data_quality_issues"):
            rows[name] = []

    r = project_readiness_summary(scenario_tables(spark, empty)).first()
    assert r.pre_go_live_task_count == 0 and r.pre_go_live_task_completion_rate_pct is None
    assert r.go_live_readiness_classification == "ready"


def test_strict_clauses(spark):
    from procurelens.operators.audits import audit_over_delivery, audit_po_lifecycle, audit_receipt_quantities

    def changes(rows):
        rows["purchase_orders"] = [r[:8] + ("closed",) if r[0] == "PO-006" else r for r in rows["purchase_orders"]]
        rows["goods_receipts"] += [
            ("GR-011", "POI-009", "R-11", d("03-11"), q(5), q(1), q(1), "under review", ts(d("03-11"))),
            ("GR-012", "POI-005", "R-12", d("03-01"), q(1), q(0), q(1), "posted", ts(d("03-01"))),
        ]

    t = scenario_tables(spark, changes)
    assert audit_po_lifecycle(t).count() == 0
    assert {(r.rule_id, r.record_key) for r in audit_po_lifecycle(t, strict=True).collect()} == {("po_closed", "PO-006")}
    assert {r.rule_id for r in audit_receipt_quantities(t, strict=True).collect()} == {
        "receipt_not_posted",
        "receipt_unbalanced_under_review",
    }
    assert audit_over_delivery(t).count() == 0
    assert {(r.rule_id, r.record_key) for r in audit_over_delivery(t, strict=True).collect()} == {
        ("complete_with_rejection", "POI-005")
    }
