"""Operators checked against brute-force versions on rows the tests build."""

import math
import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from procurelens.operators.constraints import (
    check_domains,
    check_foreign_keys,
    check_formats,
    check_ranges,
    check_required,
    check_unique_keys,
)
from procurelens.operators.documents import derive_goods_receipts, derive_invoices, derive_po_items
from procurelens.operators.ranking import sequence_within
from procurelens.plans.kpis import approx_receipt_delay_quantiles, approx_vendor_material_reach
from tests.compare import duck_rows
from tests.scenario import POLICY, d, q, scenario_tables


@pytest.mark.parametrize("partitions", [1, 4, 13])
def test_sequence_within_equals_a_row_number_window(spark, partitions):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        group = "HOT" if rng.random() < 0.7 else rng.choice(["A", "B", None])
        value = Decimal(rng.choice([0, 1, 1, 2, 3, 5, 8])) if rng.random() < 0.9 else None
        rows.append((f"id-{i:05d}", group, value))
    df = spark.createDataFrame(rows, "id string, grp string, value decimal(18,2)")
    order = [F.col("value").desc_nulls_last(), F.col("id").asc()]
    got = sequence_within(df, ["grp"], order, "rank", num_partitions=partitions)
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("grp").orderBy(*order)).cast("long"))
    assert got.count() == 3000
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_numbered_rows_stay_in_order_without_another_shuffle(spark):
    df = spark.range(100).selectExpr("id", "if(id % 3 = 0, null, id % 2) AS grp")
    got = sequence_within(df, ["grp"], [F.col("id").desc()], "rank", num_partitions=7)
    assert "SortMergeJoin" not in got._jdf.queryExecution().sparkPlan().toString()
    rows = got.collect()
    assert rows == sorted(rows, key=lambda r: (-1 if r.grp is None else r.grp, r["rank"]))


def test_receipt_delay_quantiles_are_within_the_rank_bound(spark, sf001):
    got = {r.vendor_id: r for r in approx_receipt_delay_quantiles(spark, sf001).collect()}
    _, rows = duck_rows(
        sf001,
        """SELECT o.vendor_id, date_diff('day', i.planned_delivery_date, r.receipt_date) AS delay
           FROM (SELECT DISTINCT * FROM goods_receipts) r
           JOIN purchase_order_items i ON i.po_item_id = r.po_item_id
           JOIN purchase_orders o ON o.po_id = i.po_id
           WHERE r.receipt_status = 'posted' AND i.planned_delivery_date IS NOT NULL""",
    )
    delays: dict[str, list[int]] = {}
    for vendor, delay in rows:
        delays.setdefault(vendor, []).append(delay)
    assert set(got) == set(delays)
    for vendor, values in delays.items():
        values.sort()
        n = len(values)
        r = got[vendor]
        assert r.receipt_count == n
        for p, value in ((0.5, r.p50_delay_days), (0.9, r.p90_delay_days)):
            exact_rank = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, (vendor, value)
            assert min(abs(k - exact_rank) for k in ranks) <= 0.01 * n + 1e-9


def test_distinct_material_estimate_is_close(spark, sf001):
    got = {r.vendor_id: r for r in approx_vendor_material_reach(spark, sf001).collect()}
    _, rows = duck_rows(
        sf001,
        """SELECT o.vendor_id, count(*), count(DISTINCT i.material_id)
           FROM purchase_order_items i JOIN purchase_orders o ON o.po_id = i.po_id GROUP BY 1""",
    )
    close = 0
    for vendor, items, distinct in rows:
        r = got[vendor]
        assert r.po_item_count == items and r.distinct_material_estimate <= items
        close += abs(r.distinct_material_estimate - distinct) <= 0.05 * distinct
    assert close >= 0.95 * len(rows)


def test_derive_po_items_prices_numbers_and_refusals(spark):
    t = scenario_tables(spark)
    lines = spark.createDataFrame(
        [
            ("L1", "PO-N1", "VEN-001", "PL-001", "PR-001", 10, None, q(100), q("1.02"), d("03-20"), 1),
            ("L2", "PO-N1", "VEN-001", "PL-001", None, None, "MAT-002", q(5), q("1.00"), d("03-20"), 2),
            ("L3", "PO-N1", "VEN-001", "PL-002", "PR-001", 20, None, q(5), q("1.00"), d("03-20"), 3),
            ("L4", "PO-N2", "VEN-005", "PL-001", "PR-099", 10, None, q(5), q("1.00"), d("03-20"), 1),
        ],
        "line_id string, po_id string, vendor_id string, plant_id string, pr_id string, pr_item_number int, "
        "material_id string, ordered_quantity decimal(18,3), price_variation decimal(9,4), "
        "planned_delivery_date date, line_sequence int",
    )
    rows = {r.line_id: r for r in derive_po_items(t, lines, POLICY).collect()}
    # 1.15 x 1.02 = 1.173 -> 1.17, x 0.99 = 1.1583 -> 1.16
    assert rows["L1"].unit_price == Decimal("1.1600") and rows["L1"].net_value == Decimal("116.00")
    assert rows["L1"].material_id == "MAT-001" and rows["L1"].document_currency == "TRY"
    assert (rows["L1"].po_item_number, rows["L2"].po_item_number) == (10, 20)
    assert rows["L3"].reject_reason == "plant mismatch" and rows["L3"].po_item_number is None
    assert rows["L4"].reject_reason == "unknown requisition line; no standard price"


def test_derive_goods_receipts_resolution(spark):
    def duplicate_number(rows):
        rows["purchase_order_items"].append(
            ("POI-099", "PO-001", "MAT-001", None, 10, q(1), q("1.17"), q("1.17"), d("03-01"), "active")
        )

    t = scenario_tables(spark, duplicate_number)
    lines = spark.createDataFrame(
        [
            ("R1", "PO-003", 30, "N1", d("03-10"), q(1), q(1), q(0)),
            ("R2", "PO-001", 10, "N2", d("03-10"), q(1), q(1), q(0)),
            ("R3", "PO-005", 10, "N3", d("03-10"), q(1), q(1), q(0)),
            ("R4", "PO-404", 10, "N4", d("03-10"), q(1), q(1), q(0)),
        ],
        "line_id string, po_id string, po_item_number int, receipt_number string, receipt_date date, "
        "received_quantity decimal(18,3), accepted_quantity decimal(18,3), rejected_quantity decimal(18,3)",
    )
    rows = {r.line_id: r for r in derive_goods_receipts(t, lines).collect()}
    assert rows["R1"].po_item_id == "POI-007" and rows["R1"].receipt_status == "posted"
    assert rows["R2"].reject_reason == "ambiguous PO item"
    assert rows["R3"].reject_reason == "PO item not active"
    assert rows["R4"].reject_reason == "unknown PO item"


def test_derive_invoices_defaults_and_totals(spark):
    t = scenario_tables(spark)
    headers = spark.createDataFrame(
        [("N1", "VEN-004", "TRY"), ("N2", "VEN-001", "EUR")], "invoice_id string, vendor_id string, invoice_currency string"
    )
    lines = spark.createDataFrame(
        [
            ("N1", "A", "POI-007", q(10), None),
            ("N1", "B", "POI-005", q(2), q("42.435")),
            ("N1", "C", "POI-006", q(1), q("184.15")),
            ("N2", "D", "POI-001", q(1), None),
        ],
        "invoice_id string, invoice_item_id string, po_item_id string, invoiced_quantity decimal(18,3), "
        "invoiced_unit_price decimal(18,4)",
    )
    rows = {r.invoice_item_id: r for r in derive_invoices(t, headers, lines).collect()}
    assert rows["A"].invoiced_unit_price == Decimal("4.8800") and rows["A"].invoiced_amount == Decimal("48.80")
    assert rows["B"].reject_reason == "price has more than two places"
    assert (rows["A"].invoice_item_number, rows["C"].invoice_item_number) == (10, 20)
    assert rows["A"].invoice_total_amount == Decimal("232.95")
    assert rows["D"].reject_reason == "currency differs from PO"


def test_each_constraint_class_finds_its_planted_fault(spark):
    def faults(rows):
        # Made-up faulty rows: a null, a mis-cased status, a negative amount,
        # a four-letter currency, an orphan reference and a repeated key.
        rows["vendor_master"][0] = rows["vendor_master"][0][:1] + (None,) + rows["vendor_master"][0][2:]
        rows["goods_receipts"][0] = rows["goods_receipts"][0][:7] + ("Posted",) + rows["goods_receipts"][0][8:]
        rows["invoice_items"][0] = rows["invoice_items"][0][:6] + (q("-1.00"),)
        rows["purchase_orders"][0] = rows["purchase_orders"][0][:7] + ("EURO",) + rows["purchase_orders"][0][8:]
        rows["payments"][0] = rows["payments"][0][:1] + ("INV-404",) + rows["payments"][0][2:]
        rows["materials"].append(rows["materials"][0])

    t = scenario_tables(spark, faults)
    got = set()
    for check in (check_required, check_domains, check_ranges, check_formats, check_foreign_keys, check_unique_keys):
        got |= {(r.rule_id, r.table_name, r.record_key) for r in check(t).collect()}
    assert got == {
        ("required:vendor_name", "vendor_master", "VEN-001"),
        ("domain:receipt_status", "goods_receipts", "GR-001"),
        ("range:invoiced_amount", "invoice_items", "INVI-001"),
        ("format:document_currency", "purchase_orders", "PO-001"),
        ("reference:invoice_id", "payments", "PAY-001"),
        ("unique:material_id", "materials", "MAT-001"),
    }
