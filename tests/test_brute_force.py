"""Checks, audits and KPIs without reference SQL, against brute-force pandas
versions over the tables with nulls, repeated rows and repeated keys."""

import os
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pyarrow.parquet as pq
import pytest

from procurelens.operators import audits, constraints
from procurelens.operators.documents import derive_goods_receipts
from procurelens.plans.kpis import material_master_completeness, po_cycle_time, vendor_master_completeness
from procurelens.sources.schemas import TABLES
from procurelens.sources.tables import Tables


@pytest.fixture(scope="module")
def frames(odd):
    return {name: pq.read_table(os.path.join(odd, f"{name}.parquet")).to_pandas() for name in TABLES}


def keys(df):
    return {(r.rule_id, r.table_name, r.record_key) for r in df.select("rule_id", "table_name", "record_key").collect()}


def test_required_domains_ranges(spark, odd, frames):
    want = set()
    for name, spec in TABLES.items():
        df = frames[name]
        key = df[spec.key].astype(str)
        for c in spec.columns:
            col = df[c.name]
            if not c.nullable:
                want |= {(f"required:{c.name}", name, k) for k in key[col.isna()]}
            if c.allowed:
                allowed = {int(v) for v in c.allowed} if c.name.endswith("_flag") else set(c.allowed)
                bad = col.notna() & ~col.isin(allowed)
                want |= {(f"domain:{c.name}", name, k) for k in key[bad]}
            if c.sign:
                num = col.dropna()
                limit = {"positive": num <= 0, "non_negative": num < 0, "percent": (num < 0) | (num > 100)}[c.sign]
                want |= {(f"range:{c.name}", name, k) for k in key[limit[limit].index]}
    t = Tables(spark, odd)
    got = keys(constraints.check_required(t)) | keys(constraints.check_domains(t)) | keys(constraints.check_ranges(t))
    assert got == want


def test_unique_and_foreign_keys(spark, odd, frames):
    want_unique = set()
    for name, spec in TABLES.items():
        for cols in [(spec.key,), *spec.unique_keys]:
            df = frames[name].dropna(subset=list(cols))
            counts = df.groupby(list(cols)).size()
            for values in counts[counts > 1].index:
                values = values if isinstance(values, tuple) else (values,)
                want_unique.add((f"unique:{','.join(cols)}", name, "|".join(str(v) for v in values)))
    want_refs = set()
    for name, spec in TABLES.items():
        for column, parent, parent_column in spec.references:
            df = frames[name]
            known = set(frames[parent][parent_column].dropna())
            bad = df[column].notna() & ~df[column].isin(known)
            want_refs |= {(f"reference:{column}", name, str(k)) for k in df.loc[bad, spec.key]}
    t = Tables(spark, odd)
    assert keys(constraints.check_unique_keys(t)) == want_unique
    assert keys(constraints.check_foreign_keys(t)) == want_refs


def test_purchase_order_audits(spark, odd, frames):
    items = frames["purchase_order_items"].merge(frames["purchase_orders"], on="po_id", how="inner", suffixes=("", "_po"))
    req = frames["requisition_lines"][["pr_item_id", "plant_id", "material_id", "approval_date"]].rename(
        columns={"plant_id": "pr_plant", "material_id": "pr_material", "approval_date": "pr_approval"}
    )
    linked = items.merge(req, on="pr_item_id", how="inner")
    want = {("pr_po_plant", "purchase_order_items", k) for k in linked.loc[linked.plant_id != linked.pr_plant, "po_item_id"]}
    want |= {("pr_po_material", "purchase_order_items", k) for k in linked.loc[linked.material_id != linked.pr_material, "po_item_id"]}
    late = linked.pr_approval.isna() | (linked.pr_approval > linked.po_created_date)
    want |= {("po_before_pr_approval", "purchase_order_items", k) for k in linked.loc[late, "po_item_id"]}

    def rounded(q, p):
        return (q * p).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)

    off = [
        r.po_item_id
        for r in frames["purchase_order_items"].itertuples()
        if abs(r.net_value - rounded(r.ordered_quantity, r.unit_price)) > Decimal("0.01")
    ]
    want |= {("po_net_value", "purchase_order_items", k) for k in off}
    t = Tables(spark, odd)
    got = set()
    for audit in (audits.audit_pr_po_plant, audits.audit_pr_po_material, audits.audit_po_after_pr_approval, audits.audit_po_net_values):
        got |= keys(audit(t))
    assert got == want


def test_receipt_and_payment_audits(spark, odd, frames):
    gr = frames["goods_receipts"]
    want = {("receipt_not_positive", "goods_receipts", k) for k in gr.loc[gr.received_quantity <= 0, "goods_receipt_id"]}
    want |= {
        ("receipt_negative_part", "goods_receipts", k)
        for k in gr.loc[(gr.accepted_quantity < 0) | (gr.rejected_quantity < 0), "goods_receipt_id"]
    }
    unbalanced = (gr.receipt_status != "under review") & (gr.received_quantity != gr.accepted_quantity + gr.rejected_quantity)
    want |= {("receipt_unbalanced", "goods_receipts", k) for k in gr.loc[unbalanced, "goods_receipt_id"]}
    pay = frames["payments"].merge(frames["invoices"], on="invoice_id", how="inner")
    want |= {
        ("payment_before_invoice_receipt", "payments", k)
        for k in pay.loc[pay.payment_status_date < pay.invoice_received_date, "payment_id"]
    }
    paid = pay.payment_status == "paid"
    want |= {("paid_unposted_invoice", "payments", k) for k in pay.loc[paid & pay.posting_date.isna(), "payment_id"]}
    before = paid & pay.payment_date.notna() & pay.posting_date.notna() & (pay.payment_date < pay.posting_date)
    want |= {("paid_before_posting", "payments", k) for k in pay.loc[before, "payment_id"]}
    t = Tables(spark, odd)
    assert keys(audits.audit_receipt_quantities(t)) | keys(audits.audit_payment_dates(t)) == want


def test_cycle_times(spark, odd, frames):
    linked = (
        frames["purchase_order_items"][["po_item_id", "pr_item_id", "po_id"]]
        .merge(frames["requisition_lines"][["pr_item_id", "requisition_date", "approval_date"]], on="pr_item_id")
        .merge(frames["purchase_orders"][["po_id", "po_created_date", "po_approval_date"]], on="po_id")
    )

    def days(a, b):
        return None if pd.isna(a) or pd.isna(b) else (a - b).days

    want = {
        (r.po_item_id, days(r.po_created_date, r.requisition_date), days(r.po_created_date, r.approval_date),
         days(r.po_approval_date, r.requisition_date), days(r.po_approval_date, r.approval_date))
        for r in linked.itertuples()
    }
    got = {
        (r.po_item_id, r.requisition_to_po_days, r.approval_to_po_days, r.requisition_to_po_approval_days, r.approval_to_po_approval_days)
        for r in po_cycle_time(spark, odd).collect()
    }
    assert got == want


def test_master_completeness(spark, odd, frames):
    for table, job in (("vendor_master", vendor_master_completeness), ("materials", material_master_completeness)):
        df = frames[table]

        def filled(col):
            values = df[col]
            if values.dtype == object:
                return values.notna() & (values.astype(str).str.strip() != "")
            return values.notna()

        rows = {r.field_name: r for r in job(spark, odd).collect()}
        everything = pd.Series(True, index=df.index)
        for c in TABLES[table].columns:
            assert rows[c.name].filled_count == int(filled(c.name).sum())
            everything &= filled(c.name)
        assert rows["all_expected_fields"].filled_count == int(everything.sum())
        assert rows["all_expected_fields"].record_count == len(df)


def test_receipt_derivation_round_trip(spark, sf001):
    t = Tables(spark, sf001)
    items = t.purchase_order_items.select("po_item_id", "po_id", "po_item_number")
    lines = t.receipts.join(items, "po_item_id").selectExpr(
        "goods_receipt_id AS line_id", "po_id", "po_item_number", "receipt_number", "receipt_date",
        "received_quantity", "accepted_quantity", "rejected_quantity", "po_item_id AS original_item",
    )
    derived = derive_goods_receipts(t, lines.drop("original_item")).join(
        lines.select("line_id", "original_item"), "line_id"
    )
    resolved = derived.filter("reject_reason IS NULL")
    assert resolved.filter("po_item_id <> original_item").count() == 0
    refused = {r.reject_reason for r in derived.filter("reject_reason IS NOT NULL").select("reject_reason").distinct().collect()}
    assert refused <= {"PO item not active", "ambiguous PO item"}
