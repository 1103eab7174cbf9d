"""The writing jobs on the sample scenario: validated snapshot load, report
suite, CSV extract export, the receipt feed merge and the streams."""

import hashlib
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from procurelens.operators.payments import successful_payments
from procurelens.plans import suite
from procurelens.plans.suite import dashboard_extract_export
from procurelens.sources.schemas import TABLES
from procurelens.sources.tables import Tables
from procurelens.streaming.feeds import (
    compact,
    payment_progress_table,
    run_payment_totals_stream,
)
from procurelens.streaming.receipt_feed import compact_receipts, current_receipts, merge_receipt_feed
from tests.scenario import scenario_tables


def fresh(prefix="run-"):
    return tempfile.mkdtemp(prefix=prefix, dir="/tmp")


def write_tables(t: Tables, folder: str, drop: dict | None = None) -> str:
    for name in TABLES:
        df = t.table(name)
        if drop and name in drop:
            df = df.drop(*drop[name])
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def scenario(spark):
    return scenario_tables(spark)


def test_absent_columns_take_their_defaults(spark, scenario):
    raw = write_tables(scenario, fresh(), drop={"invoices": ["blocked_flag"], "project_tasks": ["completion_percent"]})
    t = Tables(spark, raw, apply_defaults=True)
    assert {r.blocked_flag for r in t.invoices.collect()} == {0}
    assert {r.completion_percent for r in t.project_tasks.collect()} == {Decimal("0.00")}


def test_dashboard_export_files_and_manifest(spark, scenario):
    target = fresh()
    manifest = {r.extract_name: r for r in dashboard_extract_export(scenario, target=target).collect()}
    assert {k: r.row_count for k, r in manifest.items()} == {
        "procurement_items": 14,
        "invoice_matching": 5,
        "payment_progress": 4,
        "project_readiness": 1,
        "project_phases": 6,
        "project_actions": 9,
    }
    published = spark.read.parquet(f"{target}/_publications").select("item", "location").collect()
    assert len(published) == 6
    location = {r.item: r.location for r in published}["payment_progress"]
    files = [f for f in os.listdir(location) if f.endswith(".csv")]
    assert len(files) == 1
    data = open(os.path.join(location, files[0]), "rb").read()
    assert hashlib.sha256(data).hexdigest() == manifest["payment_progress"].sha256
    lines = data.decode("utf-8").split("\n")
    assert lines[0].startswith("invoice_id,invoice_number,invoice_date") and lines[-1] == ""
    first = lines[1].split(",")
    header = lines[0].split(",")
    row = dict(zip(header, first))
    assert row["invoice_id"] == "INV-001" and row["invoice_total_amount"] == "2770.20"
    assert row["block_reason"] == "" and row["outstanding_amount"] == "0.00"
    items = {r.item: r.location for r in published}["procurement_items"]
    text = open(os.path.join(items, [f for f in os.listdir(items) if f.endswith(".csv")][0]), encoding="utf-8").read()
    first_item = dict(zip(text.split("\n")[0].split(","), text.split("\n")[1].split(",")))
    assert first_item["po_item_id"] == "POI-008"
    assert first_item["ordered_quantity"] == "650" and first_item["unit_price"] == "1.23"
    assert first_item["net_value"] == "799.50" and first_item["backlog_due_status"] == ""


def test_dashboard_export_is_repeatable_and_splits_large_extracts(spark, scenario):
    one = {r.extract_name: r.sha256 for r in dashboard_extract_export(scenario, target=fresh()).collect()}
    two = {r.extract_name: r.sha256 for r in dashboard_extract_export(scenario_tables(spark), target=fresh()).collect()}
    assert one == two
    target = fresh()
    split = dashboard_extract_export(scenario_tables(spark), target=target, rows_per_file=4).collect()
    assert {r.extract_name: r.sha256 for r in split} == one and all(r.published for r in split)
    location = {r.item: r.location for r in spark.read.parquet(f"{target}/_publications").collect()}["procurement_items"]
    parts = sorted(f for f in os.listdir(location) if f.endswith(".csv"))
    assert len(parts) >= 2
    data = b"".join(open(os.path.join(location, part), "rb").read() for part in parts)
    assert hashlib.sha256(data).hexdigest() == one["procurement_items"]
    ids = [row.split(",")[3] for row in data.decode().strip().split("\n")[1:]]
    assert len(ids) == 14 and ids[0] == "POI-008" and ids[-1] == "POI-013"


def test_export_with_a_foreign_currency_is_not_published(spark):
    def usd(rows):
        rows["purchase_orders"] = [r[:7] + ("USD",) + r[8:] if r[0] == "PO-006" else r for r in rows["purchase_orders"]]

    target = fresh()
    manifest = dashboard_extract_export(scenario_tables(spark, usd), target=target).collect()
    assert len(manifest) == 6 and not any(r.published for r in manifest)
    assert not os.path.exists(f"{target}/_publications")
    findings = spark.read.parquet(next(iter(sorted(os.scandir(f"{target}/versions"), key=lambda e: e.name))).path + "/_findings.parquet")
    assert findings.filter(F.col("check") == "currency").count() == 1


def test_receipt_feed_merge_is_idempotent_and_order_free(spark, scenario):
    receipts = scenario.goods_receipts
    first = receipts.filter(F.col("receipt_date") <= F.lit("2026-02-27"))
    second = receipts.filter(F.col("receipt_date") >= F.lit("2026-02-26"))
    a, b = fresh(), fresh()
    merge_receipt_feed(first, a)
    merge_receipt_feed(second, a)
    merge_receipt_feed(second, b)
    merge_receipt_feed(first, b)
    once = merge_receipt_feed(receipts, fresh())
    again = merge_receipt_feed(receipts, a)
    for other in (merge_receipt_feed(receipts.limit(0), b), again):
        assert other.count() == 10 and other.exceptAll(once).count() == 0 and once.exceptAll(other).count() == 0


def test_compaction_keeps_the_current_receipts(spark, scenario):
    target, receipts = fresh(), scenario.goods_receipts
    merge_receipt_feed(receipts.where("goods_receipt_id < 'GR-004'"), target)
    compact_receipts(spark, target)
    merged = merge_receipt_feed(receipts.where("goods_receipt_id > 'GR-002'"), target)
    assert merged.count() == 10 and merged.exceptAll(receipts).count() == 0
    paths = {path.split("/")[-2] for path in merged.inputFiles()}
    assert paths == {"whole_table.parquet", "slice.parquet"}
    compact_receipts(spark, target)
    assert {path.split("/")[-2] for path in current_receipts(spark, target).inputFiles()} == {"whole_table.parquet"}


def test_receipt_feed_keeps_the_latest_version_of_a_receipt(spark, scenario):
    later = scenario.goods_receipts.filter(F.col("goods_receipt_id") == "GR-005").withColumn(
        "entered_at", F.col("entered_at") + F.expr("INTERVAL 1 DAY")
    ).withColumn("receipt_status", F.lit("reversed"))
    target = fresh()
    merge_receipt_feed(later, target)
    merged = merge_receipt_feed(scenario.goods_receipts, target)
    row = merged.filter(F.col("goods_receipt_id") == "GR-005").collect()
    assert len(row) == 1 and row[0].receipt_status == "reversed"


def _deliver(df, feed, index):
    df.write.parquet(f"{feed}/slice={index:05d}")


def test_payment_stream_matches_the_batch_totals(spark, scenario):
    base = fresh()
    feed, checkpoint, output = f"{base}/feed", f"{base}/checkpoint", f"{base}/output"
    payments = scenario.payments
    _deliver(payments.filter(F.col("payment_id") <= "PAY-002"), feed, 1)
    run_payment_totals_stream(spark, f"{feed}/slice=*", checkpoint, output).awaitTermination()
    _deliver(payments.filter(F.col("payment_id") > "PAY-002"), feed, 2)
    _deliver(payments.filter(F.col("payment_id") == "PAY-004"), feed, 3)
    run_payment_totals_stream(spark, f"{feed}/slice=*", checkpoint, output).awaitTermination()
    streamed = payment_progress_table(spark, output)
    batch = successful_payments(payments)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    assert streamed.first().successful_paid_amount == Decimal("2770.20")


def payments_entered(spark, rows):
    """Made-up payments: (payment_id, invoice_id, amount, days after 2026-01-01 when entered)."""
    columns = {f.name: f.dataType.simpleString() for f in TABLES["payments"].schema.fields}
    filled = spark.createDataFrame(rows, "payment_id string, invoice_id string, amount int, days int")
    values = {
        "payment_id": "payment_id",
        "invoice_id": "invoice_id",
        "payment_amount": "amount",
        "payment_status": "'paid'",
        "entered_at": "timestamp'2026-01-01' + make_interval(0, 0, 0, days)",
    }
    return filled.selectExpr(*[f"CAST({values.get(c, 'NULL')} AS {kind}) AS {c}" for c, kind in columns.items()])


def test_copies_count_once_whatever_their_entry_time(spark):
    base = fresh()
    feed, checkpoint, output = f"{base}/feed", f"{base}/checkpoint", f"{base}/output"
    deliveries = [[("P1", "I1", 10, 0), ("P1", "I1", 10, 1)], [("P1", "I1", 10, 2), ("P2", "I1", 5, 2)], [("P2", "I1", 5, 400)]]
    for number, rows in enumerate(deliveries):
        payments_entered(spark, rows).write.parquet(f"{feed}/slice={number}")
        run_payment_totals_stream(spark, f"{feed}/slice=*", checkpoint, output).awaitTermination()
    assert [tuple(r)[:3] for r in payment_progress_table(spark, output).collect()] == [("I1", Decimal(15), 2)]


def test_payments_count_however_late_they_arrive(spark):
    base = fresh()
    feed, checkpoint, output = f"{base}/feed", f"{base}/checkpoint", f"{base}/output"
    deliveries = [
        [("P1", "I1", 10, 200), ("P2", "I1", 20, 200)],
        [("P3", "I1", 5, 185), ("P4", "I2", 7, 0)],
        [("P1", "I1", 10, 200), ("P3", "I1", 5, 185), ("P3", "I1", 5, 185)],
    ]

    def totals():
        return {r.invoice_id: (int(r.successful_paid_amount), r.successful_payment_count) for r in payment_progress_table(spark, output).collect()}

    for number, rows in enumerate(deliveries):
        payments_entered(spark, rows).write.parquet(f"{feed}/slice={number}")
        run_payment_totals_stream(spark, f"{feed}/slice=*", checkpoint, output).awaitTermination()
    assert totals() == {"I1": (35, 3), "I2": (7, 1)}
    compact(spark, output, "invoice_id")
    assert totals() == {"I1": (35, 3), "I2": (7, 1)}
    payments_entered(spark, [("P5", "I2", 1, 3), ("P4", "I2", 7, 0)]).write.parquet(f"{feed}/slice=9")
    run_payment_totals_stream(spark, f"{feed}/slice=*", checkpoint, output).awaitTermination()
    assert totals() == {"I1": (35, 3), "I2": (8, 2)}
