"""Extract contracts and reconciliations on the sample scenario, and results
that must not depend on how the rows are partitioned."""

import pytest
from pyspark.sql import functions as F
from procurelens.plans.extracts import build_extracts
from procurelens.plans.measures import cross_filter, currency_totals, ratio_of_sums
from procurelens.session import cluster_conf
from tests.scenario import scenario_tables


@pytest.fixture(scope="module")
def t(spark):
    return scenario_tables(spark)


def test_generic_measures(t):
    x1 = build_extracts(t)["procurement_items"]
    rates = {r.document_currency: r.rate for r in ratio_of_sums(x1, "otif_flag", "otif_eligible_flag", ["document_currency"], ("n", "d", "rate")).collect()}
    # EUR: 1 of 4 due items on time in full; TRY: 2 of 8.
    assert rates == {"EUR": 25.0, "TRY": 25.0}
    totals = {r.document_currency: str(r.net_value) for r in currency_totals(x1, "document_currency", ["net_value"]).collect()}
    assert totals == {"EUR": "4269.30", "TRY": "7216.64"}
    x2, x3 = build_extracts(t)["invoice_matching"], build_extracts(t)["payment_progress"]
    narrowed = cross_filter(x3, x2, "invoice_id", F.col("blocked_flag") == 1)
    assert sorted(r.invoice_item_id for r in narrowed.collect()) == ["INVI-003", "INVI-004", "INVI-005"]


def test_cluster_settings_scale_with_input():
    small = cluster_conf(1, 4, 10, "s3://shared/ckpt")
    large = cluster_conf(100, 8, 1000, "s3://shared/ckpt")
    assert int(large["spark.sql.shuffle.partitions"]) > int(small["spark.sql.shuffle.partitions"]) >= 80
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true" and large["spark.checkpoint.dir"] == "s3://shared/ckpt"


def test_views_answer_sql_with_named_dates(spark, t):
    from procurelens.sources.views import register_views, run_sql

    names = register_views(t)
    assert "vw_invoice_item_three_way_match" in names and "purchase_orders" in names
    due = run_sql(
        spark,
        """SELECT count(*) AS n FROM vw_po_item_delivery_performance
           WHERE po_lifecycle_status = 'active' AND po_item_lifecycle_status = 'active'
             AND planned_delivery_date <= :reporting_date""",
    ).first().n
    assert due == 12
    committed = run_sql(
        spark,
        "SELECT count(DISTINCT po_id) AS n FROM purchase_orders WHERE po_created_date BETWEEN :period_start AND :period_end",
    ).first().n
    assert committed == 8


def test_supplier_reliability_score(t):
    from procurelens.plans.kpis import supplier_reliability_score

    rows = {r.vendor_id: r for r in supplier_reliability_score(t).collect()}
    # VEN-001: OTIF 1 of 2, receipts on time 2 of 3, lines matched 2 of 2,
    # invoices unblocked 1 of 1, items without rejections 2 of 2.
    v1 = rows["VEN-001"]
    assert (v1.otif_rate_pct, v1.receipt_on_time_rate_pct, v1.match_rate_pct) == (50.0, 66.7, 100.0)
    assert (v1.unblocked_invoice_rate_pct, v1.rejection_free_rate_pct, v1.reliability_score) == (100.0, 100.0, 75.8)
    # VEN-005 has only a cancelled order: no population, so no row.
    assert "VEN-005" not in rows


def test_sliced_measures(t):
    from procurelens.plans.measures import risk_matrix, status_mix

    extracts = build_extracts(t)
    mix = {(r.invoice_currency, r.payment_progress_status): r.share_pct for r in status_mix(extracts["payment_progress"], ["invoice_currency"]).collect()}
    assert mix == {("TRY", "paid"): 33.3, ("TRY", "unpaid"): 66.7, ("EUR", "unpaid"): 100.0}
    matrix = {(r.activate_phase, r.priority_or_severity, r.action_status): r.action_count for r in risk_matrix(extracts["project_actions"], ["activate_phase"]).collect()}
    assert matrix == {("realize", "high", "in progress"): 1, ("realize", "high", "accepted risk"): 1, ("deploy", "critical", "open"): 1}
