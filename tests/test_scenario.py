"""The published figures of the sample scenario, report by report."""

from datetime import date
from decimal import Decimal

import pytest
from procurelens.operators.matching import invoice_item_three_way_match
from procurelens.operators.payments import invoice_payment_progress, payment_admission
from procurelens.operators.readiness import change_request_phase_summary, project_readiness_summary
from procurelens.plans.delivery import delivery_headline
from procurelens.plans.extracts import extract_project_actions, extract_project_phases
from procurelens.plans.invoicing import matching_headline, payment_headline
from procurelens.plans.readiness_reports import readiness_headline
from tests.scenario import scenario_tables


@pytest.fixture(scope="module")
def t(spark):
    return scenario_tables(spark)


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return tuple(rows[0])


def test_delivery_headline(t):
    assert one(delivery_headline(t)) == (12, 3, 25.0, 50.0, 2.2)


def test_matching_headline(t):
    assert one(matching_headline(t)) == (5, 2, 3, 60.0, 3)


def test_payment_headline(t):
    assert one(payment_headline(t)) == (4, 1, 25.0, Decimal("1279.00"), Decimal("597.00"))


def test_readiness_headline(t):
    assert one(readiness_headline(t)) == (10, 6, 3, 2, "not ready")


def test_three_way_match_lines(t):
    rows = {r.invoice_item_id: r for r in invoice_item_three_way_match(t).collect()}
    assert {k: r.matching_status for k, r in rows.items()} == {
        "INVI-001": "matched",
        "INVI-002": "matched",
        "INVI-003": "price mismatch",
        "INVI-004": "quantity mismatch",
        "INVI-005": "missing goods receipt",
    }
    assert rows["INVI-003"].monetary_price_variance_impact == Decimal("25.44")
    assert rows["INVI-004"].eligible_posted_accepted_quantity == Decimal("38.000")
    assert rows["INVI-005"].eligible_posted_accepted_quantity == Decimal("0.000")


def test_payment_progress(t):
    rows = {r.invoice_id: r for r in invoice_payment_progress(t).collect()}
    assert all(r.eligible_for_payment_flag == 0 for r in rows.values())
    assert rows["INV-001"].successful_payment_count == 2
    assert rows["INV-001"].latest_successful_payment_date == date(2026, 3, 20)
    assert rows["INV-001"].payment_progress_status == "paid"
    assert {k: r.payment_progress_status for k, r in rows.items() if k != "INV-001"} == {
        "INV-002": "unpaid",
        "INV-003": "unpaid",
        "INV-004": "unpaid",
    }


def test_change_request_phases(t):
    rows = change_request_phase_summary(t).collect()
    assert [r.activate_phase for r in rows] == ["discover", "prepare", "explore", "realize", "deploy", "run"]
    assert [r.total_request_count for r in rows] == [0, 1, 2, 2, 1, 0]
    assert [r.open_request_count for r in rows] == [0, 0, 1, 1, 1, 0]
    assert [r.high_critical_open_request_count for r in rows] == [0, 0, 1, 1, 0, 0]


def test_readiness_summary(t):
    assert one(project_readiness_summary(t)) == (
        10, 6, 60.0, 6, 3, 1, 6, 3, 2, 0, 7, 6, 1, 2, 2, 1, 3, 1, 1, 50.0, 66.7, "not ready"
    )


def test_phase_extract(t):
    rows = extract_project_phases(t).collect()
    assert [r.phase_sequence for r in rows] == [1, 2, 3, 4, 5, 6]
    assert [r.average_completion_pct for r in rows] == [100.0, 100.0, 100.0, 70.0, 35.0, 17.5]
    assert [r.incomplete_critical_task_count for r in rows] == [0, 0, 0, 1, 2, 1]
    assert [r.unresolved_dq_issue_count for r in rows] == [0, 0, 0, 1, 1, 0]


def test_action_extract_order_and_hard_blockers(t):
    rows = extract_project_actions(t).collect()
    assert [r.action_id for r in rows] == [
        "TASK-007", "TASK-009", "TASK-010", "DQ-004", "DQ-001", "DQ-005", "CR-002", "CR-003", "CR-006"
    ]
    assert sorted(r.action_id for r in rows if r.hard_blocker_flag == 1) == ["DQ-004", "TASK-010"]


def test_payment_admission_accepts_both_payments(t, spark):
    candidates = spark.createDataFrame([("PAY-003",), ("PAY-004",)], "payment_id string")
    rows = {r.payment_id: r for r in payment_admission(t, candidates=candidates).collect()}
    assert rows["PAY-003"].admitted and rows["PAY-004"].admitted
    assert rows["PAY-004"].paid_before == Decimal("1000.00")
