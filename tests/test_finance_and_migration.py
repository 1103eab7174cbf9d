"""Accruals, forecasts, splits, variants, merging and text intake against row-by-row versions."""

import re
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest

from procurelens.plans.finance import (
    cash_outflow_forecast,
    paid_spend_by_material_group,
    payment_splits,
    received_not_invoiced_accrual,
)
from procurelens.plans.migration import cutover_migration_set, vendor_record_merge
from procurelens.plans.process import purchase_process_variants
from procurelens.sources.intake import take_in_text
from procurelens.sources.storage import shared_scratch
from tests.base_rows import Source, receipts_by_item, relations

TODAY = date(2026, 3, 31)


@pytest.fixture(scope="module")
def source(odd):
    return Source(odd)


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def valid_open_invoices(odd):
    for r in relations(odd)["progress"].to_pylist():
        if r["invoice_status"] in ("posted", "approved") and (r["outstanding_amount"] or 0) > 0:
            yield r


def test_accrual(spark, odd, source):
    invoices = {r["invoice_id"]: r for r in source.rows("invoices")}
    orders = {r["po_id"]: r for r in source.rows("purchase_orders")}
    receipts, billed = receipts_by_item(source), defaultdict(Decimal)
    for line in source.rows("invoice_items"):
        invoice = invoices.get(line["invoice_id"])
        if invoice and invoice["invoice_status"] != "cancelled" and invoice["invoice_received_date"] <= TODAY:
            billed[line["po_item_id"]] += line["invoiced_quantity"]
    want = Counter()
    for item in source.rows("purchase_order_items"):
        own = [r for r in receipts[item["po_item_id"]] if r["receipt_status"] == "posted" and r["receipt_date"] <= TODAY]
        got, due = sum((r["accepted_quantity"] for r in own), Decimal(0)), billed[item["po_item_id"]]
        order = orders.get(item["po_id"])
        if order and got != due:
            value = (abs(got - due) * item["unit_price"]).quantize(Decimal("0.01"), ROUND_HALF_UP)
            sides = (value, Decimal(0)) if got > due else (Decimal(0), value)
            want[(item["po_item_id"], item["po_id"], order["vendor_id"], order["document_currency"], got, due, *sides)] += 1
    assert rows(received_not_invoiced_accrual(spark, odd)) == want


def test_cash_forecast(spark, odd, source):
    invoices = {r["invoice_id"]: r for r in source.rows("invoices")}
    terms = {r["vendor_id"]: r["payment_terms"] for r in source.rows("vendor_master")}
    weeks = defaultdict(list)
    for r in valid_open_invoices(odd):
        days = re.search(r"NET(\d+)", re.sub(r"\s", "", terms.get(r["vendor_id"]) or "").upper())
        due = max(invoices[r["invoice_id"]]["invoice_date"] + timedelta(int(days[1]) if days else 0), TODAY)
        weeks[r["invoice_currency"], due - timedelta(due.weekday())].append(r["outstanding_amount"])
    total, want = defaultdict(Decimal), Counter()
    for (currency, week), amounts in sorted(weeks.items()):
        total[currency] += sum(amounts)
        want[(currency, week, len(amounts), sum(amounts), total[currency])] += 1
    assert rows(cash_outflow_forecast(spark, odd)) == want


def test_payments_are_split_to_the_cent(spark, odd, source):
    lines, items = source.by("invoice_items", "invoice_id"), source.by("purchase_order_items", "po_item_id")
    groups = {r["material_id"]: r["material_group_id"] for r in source.rows("materials")}
    invoices = {r["invoice_id"]: r for r in source.rows("invoices")}
    want = defaultdict(Decimal)
    paid = [p for p in source.rows("payments") if p["payment_status"] == "paid" and p["invoice_id"] in invoices]
    for p in paid:
        month = p["payment_status_date"].replace(day=1)
        key = (invoices[p["invoice_id"]]["invoice_currency"], month)
        own = [r for r in lines[p["invoice_id"]] if r["invoiced_amount"] > 0]
        if not own:
            want[(*key, "unassigned")] += p["payment_amount"]
            continue
        total, cents = sum(r["invoiced_amount"] for r in own), int(p["payment_amount"] * 100)
        exact = {r["invoice_item_id"]: Fraction(cents) * Fraction(r["invoiced_amount"]) / Fraction(total) for r in own}
        share = {k: int(v) for k, v in exact.items()}
        for k in sorted(exact, key=lambda k: (share[k] - exact[k], k))[: cents - sum(share.values())]:
            share[k] += 1
        for r in own:
            item = items.get(r["po_item_id"])
            group = groups.get(item[0]["material_id"], "unassigned") if item else "unassigned"
            want[(*key, group)] += Decimal(share[r["invoice_item_id"]]) / 100
    got = {tuple(r)[:3]: r.paid_amount for r in paid_spend_by_material_group(spark, odd).collect()}
    assert got == want
    split = defaultdict(Decimal)
    for r in payment_splits(spark, odd).collect():
        split[r.payment_id] += r.paid_amount
    assert split == {p["payment_id"]: p["payment_amount"] for p in paid}


def test_process_variants(spark, odd, source):
    requests = {r["pr_item_id"]: r for r in source.rows("requisition_lines")}
    orders = {r["po_id"]: r for r in source.rows("purchase_orders")}
    invoices = {r["invoice_id"]: r for r in source.rows("invoices")}
    receipts, payments = receipts_by_item(source), source.by("payments", "invoice_id")
    lines = source.by("invoice_items", "po_item_id")
    found = defaultdict(list)
    for item in source.rows("purchase_order_items"):
        if item["po_id"] not in orders:
            continue
        request, order = requests.get(item["pr_item_id"], {}), orders[item["po_id"]]
        events = [(request.get("requisition_date"), 0, "requested"), (request.get("approval_date"), 1, "request approved")]
        events += [(order["po_created_date"], 2, "ordered"), (order["po_approval_date"], 3, "order approved")]
        events += [(r["receipt_date"], 4, "received") for r in receipts[item["po_item_id"]]]
        for key in {line["invoice_id"] for line in lines[item["po_item_id"]]} & set(invoices):
            events += [(invoices[key]["invoice_received_date"], 5, "invoiced"), (invoices[key]["posting_date"], 6, "invoice posted")]
            events += [(p["payment_date"], 7, "paid") for p in payments[key] if p["payment_status"] == "paid"]
        events = sorted(e for e in events if e[0])
        found[" > ".join(e[2] for e in events)].append((events[-1][0] - events[0][0]).days)
    got = {r.variant: (r.po_item_count, round(r.mean_duration_days, 9)) for r in purchase_process_variants(spark, odd).collect()}
    assert got == {k: (len(v), round(sum(v) / len(v), 9)) for k, v in found.items()}


def test_cutover_set(spark, odd, source):
    want = set()
    for r in valid_open_invoices(odd):
        want |= {("invoice", r["invoice_id"]), ("vendor", r["vendor_id"])}
    for r in relations(odd)["po_lines"].to_pylist():
        if r["fulfillment_status"] in ("open", "partial"):
            want |= {("purchase order", r["po_id"]), ("vendor", r["vendor_id"]), ("material", r["material_id"])}
    issues = Counter(
        (r["affected_entity_type"], r["affected_entity_id"])
        for r in source.rows("data_quality_issues")
        if r["migration_relevant_flag"] == 1 and r["issue_status"] in ("open", "in progress")
    )
    assert rows(cutover_migration_set(spark, odd)) == Counter((*e, issues[e], int(issues[e] > 0)) for e in want)


def test_vendor_merge(spark, odd, source):
    firms = defaultdict(list)
    for r in source.rows("vendor_master"):
        name = " ".join(r["vendor_name"].lower().split())
        firms[name or r["vendor_id"]].append((r["created_date"], r["vendor_id"]))
    survivor = {v: min(firm)[1] for firm in firms.values() for _, v in firm}
    size = {v: len(firm) for firm in firms.values() for _, v in firm}
    orders, invoices = (Counter(r["vendor_id"] for r in source.rows(t)) for t in ("purchase_orders", "invoices"))
    target = shared_scratch(spark, "test-merge")
    got = rows(vendor_record_merge(spark, odd, target))
    assert got == Counter((v, survivor[v], size[v], orders[v], invoices[v]) for v in survivor)
    merged = {r.po_id: r.vendor_id for r in spark.read.parquet(f"{target}/purchase_orders.parquet").collect()}
    assert merged == {r["po_id"]: survivor.get(r["vendor_id"], r["vendor_id"]) for r in source.rows("purchase_orders")}


def test_text_intake_sets_malformed_rows_aside(spark):
    columns = "payment_id, invoice_id, payment_status_date, payment_date, payment_amount, payment_method, payment_status, clearing_reference, entered_at"
    good = ("P1", "I1", "2026-02-28", None, "-10.50", "check", "paid", None, "2026-03-01 10:00:00")
    bad = [good[:2] + d + good[5:] for d in [("2026-02-30", None, "1"), ("2026-2-03", "2026/01/01", "1,5"), ("2026-02-03", None, "1e3")]]
    table = spark.createDataFrame([good, *bad, bad[0]], ", ".join(f"{c.strip()} string" for c in columns.split(",")))
    target = shared_scratch(spark, "test-intake")
    found = rows(take_in_text({"payments": table}, target).select("column_name", "raw_value"))
    assert set(found) == {
        ("payment_status_date", "2026-02-30"), ("payment_status_date", "2026-2-03"), ("payment_date", "2026/01/01"),
        ("payment_amount", "1,5"), ("payment_amount", "1e3"),
    } and set(found.values()) == {1}
    accepted = spark.read.parquet(f"{target}/accepted/payments.parquet").collect()
    assert [(r.payment_id, r.payment_status_date, r.payment_amount) for r in accepted] == [("P1", date(2026, 2, 28), Decimal("-10.50"))]
    assert spark.read.parquet(f"{target}/quarantined/payments.parquet").count() == 4
