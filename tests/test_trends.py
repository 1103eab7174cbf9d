"""Duplicates, price runs, spend levels, rolling rates, percentiles, payment runs and
the burndown against plain versions that look at every row."""

import re
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from procurelens.plans.burndown import readiness_burndown
from procurelens.plans.delivery import daily_vendor_otif, rolling_rates, rolling_vendor_otif
from procurelens.plans.duplicates import likely_duplicate_invoices
from procurelens.plans.finance import payment_run_proposal
from procurelens.plans.kpis import exact_delay_percentiles
from procurelens.plans.prices import price_change_runs
from procurelens.plans.spend import spend_cube
from procurelens.sources.schemas import TABLES
from procurelens.sources.storage import shared_scratch
from procurelens.sources.tables import Tables
from tests.base_rows import Source, receipts_by_item, relations

TODAY = date(2026, 3, 31)


@pytest.fixture(scope="module")
def source(odd):
    return Source(odd)


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_likely_duplicates(spark, odd, source):
    paid = {r["invoice_id"] for r in source.rows("payments") if r["payment_status"] == "paid"}
    own = defaultdict(list)
    for r in source.rows("invoices"):
        if r["invoice_status"] != "cancelled" and r["invoice_total_amount"] > 0:
            own[r["vendor_id"], r["invoice_currency"]].append(r)
    want = Counter()
    for group in own.values():
        for a, b in combinations(sorted(group, key=lambda r: r["invoice_id"]), 2):
            numbers = [re.sub(r"[\s/.-]", "", r["invoice_number"].lower()) for r in (a, b)]
            same = int(numbers[0] == numbers[1] != "")
            near = abs(a["invoice_total_amount"] - b["invoice_total_amount"]) <= Decimal("0.01")
            close = int(near and abs((a["invoice_date"] - b["invoice_date"]).days) <= 7)
            if same or close:
                ids = (a["invoice_id"], b["invoice_id"])
                total = min(a["invoice_total_amount"], b["invoice_total_amount"])
                want[*ids, same, close, int(set(ids) <= paid), total] += 1
    assert rows(likely_duplicate_invoices(spark, odd)) == want


def test_tolerances_meet_across_bin_edges(spark):
    """Made-up invoices, one cent and one day apart."""
    days = [date(2026, 1, 1) + timedelta(n) for n in range(80)]
    made = [
        (f"I{n:03}", "V", "EUR", day, Decimal(n) / 100, f"N{n}", "posted") for n, day in enumerate(days, 1)
    ]
    columns = ("invoice_id", "vendor_id", "invoice_currency", "invoice_date", "invoice_total_amount", "invoice_number", "invoice_status")
    kinds = ("string", "string", "string", "date", "decimal(18,2)", "string", "string")
    frame = spark.createDataFrame(made, ", ".join(f"{c} {k}" for c, k in zip(columns, kinds)))
    missing = [F.lit(None).alias(c.name) for c in TABLES["invoices"].columns if c.name not in columns]
    payments = spark.createDataFrame([], TABLES["payments"].schema)
    t = Tables.from_frames(spark, {"invoices": frame.select("*", *missing), "payments": payments})
    got = {(r.invoice_id, r.duplicate_invoice_id) for r in likely_duplicate_invoices(t).collect()}
    assert got == {(f"I{n:03}", f"I{n + 1:03}") for n in range(1, 80)}


def test_price_runs(spark, odd, source):
    orders = {r["po_id"]: r for r in source.rows("purchase_orders") if r["po_lifecycle_status"] != "cancelled"}
    groups = defaultdict(list)
    for r in source.rows("purchase_order_items"):
        order = orders.get(r["po_id"])
        if order and r["po_item_lifecycle_status"] != "cancelled":
            place = (order["po_created_date"], r["po_id"], r["po_item_number"], r["po_item_id"])
            groups[order["vendor_id"], r["material_id"], order["document_currency"]].append((place, r["unit_price"]))
    want = {}
    for group, items in groups.items():
        runs = []
        for (day, *_), price in sorted(items):
            if runs and runs[-1][0] == price:
                runs[-1][1:] = [runs[-1][1] + 1, runs[-1][2], day]
            else:
                runs.append([price, 1, day, day])
        for n, run in enumerate(runs, 1):
            old = runs[n - 2][0] if n > 1 else None
            want[*group, n] = (*run, float(100 * (run[0] - old)) / float(old) if old else None)
    got = {tuple(r)[:4]: tuple(r)[4:] for r in price_change_runs(spark, odd).collect()}
    assert got.keys() == want.keys()
    assert all(got[k][:4] == want[k][:4] and got[k][4] == pytest.approx(want[k][4]) for k in want)


def test_spend_cube(spark, odd, source):
    orders = {r["po_id"]: r for r in source.rows("purchase_orders")}
    groups = {r["material_id"]: r["material_group_id"] for r in source.rows("materials")}
    cells = defaultdict(list)
    names = ("plant_id", "purchasing_group_id", "material_group_id", "order_month")
    for r in source.rows("purchase_order_items"):
        o = orders.get(r["po_id"])
        if not o or "cancelled" in (o["po_lifecycle_status"], r["po_item_lifecycle_status"]):
            continue
        if date(2026, 1, 1) <= o["po_created_date"] <= TODAY:
            values = (o["plant_id"], o["purchasing_group_id"], groups.get(r["material_id"], "unassigned"), o["po_created_date"].replace(day=1))
            for size in range(5):
                for own in combinations(range(4), size):
                    level = ",".join(names[k] for k in own)
                    at = [v if k in own else None for k, v in enumerate(values)]
                    cells[o["document_currency"], level, *at].append((r["net_value"], r["po_id"], o["vendor_id"]))
    want = Counter(
        (*key, sum(v for v, _, _ in own), len(own), len({p for _, p, _ in own}), len({v for _, _, v in own}))
        for key, own in cells.items()
    )
    assert rows(spend_cube(spark, odd)) == want


def test_rolling_otif(spark, odd):
    days = defaultdict(lambda: [0, 0])
    for r in relations(odd)["po_lines"].to_pylist():
        active = r["po_lifecycle_status"] == r["po_item_lifecycle_status"] == "active"
        if active and r["planned_delivery_date"] and r["planned_delivery_date"] <= TODAY:
            day = days[r["vendor_id"], r["planned_delivery_date"]]
            day[0] += 1
            day[1] += r["delivery_performance_status"] == "on time in full"

    def window(vendor, last):
        own = [days.get((vendor, last - timedelta(n)), (0, 0)) for n in range(30)]
        due, otif = (sum(d[k] for d in own) for k in (0, 1))
        rate = (Decimal(100 * otif) / due).quantize(Decimal("0.1"), ROUND_HALF_UP) if due else None
        return due, otif, rate if rate is None else float(rate)

    want = Counter((v, d, *window(v, d), window(v, d - timedelta(30))[2]) for v, d in list(days))
    assert rows(rolling_vendor_otif(spark, odd)) == want
    stored = daily_vendor_otif(spark, odd).where(F.col("planned_delivery_date") <= F.lit(date(2026, 2, 1)))
    newer = daily_vendor_otif(spark, odd, after=date(2026, 2, 1))
    assert rows(rolling_rates(stored.unionByName(newer))) == want


def test_exact_percentiles(spark, odd, source):
    items = {r["po_item_id"]: r for r in source.rows("purchase_order_items") if r["planned_delivery_date"]}
    orders = {r["po_id"]: r["vendor_id"] for r in source.rows("purchase_orders")}
    delays = defaultdict(list)
    for item, receipts in receipts_by_item(source).items():
        if item in items and items[item]["po_id"] in orders:
            planned = items[item]["planned_delivery_date"]
            own = [(r["receipt_date"] - planned).days for r in receipts if r["receipt_status"] == "posted"]
            delays[orders[items[item]["po_id"]]] += own
    want = Counter(
        (vendor, len(own), *[sorted(own)[-(-len(own) * n // 100) - 1] for n in (50, 90, 99)])
        for vendor, own in delays.items() if own
    )
    assert rows(exact_delay_percentiles(spark, odd)) == want


def test_payment_run(spark, odd, source):
    scheduled = {r["invoice_id"] for r in source.rows("payments") if r["payment_status"] == "scheduled"}
    invoices = {r["invoice_id"]: r["invoice_date"] for r in source.rows("invoices")}
    terms = {r["vendor_id"]: r["payment_terms"] for r in source.rows("vendor_master")}
    runs = defaultdict(list)
    for r in relations(odd)["progress"].to_pylist():
        if r["eligible_for_payment_flag"] and r["invoice_id"] not in scheduled:
            days = re.search(r"NET(\d+)", re.sub(r"\s", "", terms.get(r["vendor_id"]) or "").upper())
            due = invoices[r["invoice_id"]] + timedelta(int(days[1]) if days else 0)
            if due <= TODAY:
                runs[r["vendor_id"], r["invoice_currency"]].append((r["outstanding_amount"], due))
    want = Counter((*key, len(own), sum(a for a, _ in own), min(d for _, d in own)) for key, own in runs.items())
    target = shared_scratch(spark, "payment-run-test")
    assert rows(payment_run_proposal(spark, odd, target=target)) == want
    t = Tables(spark, odd)
    written = spark.read.parquet(f"{target}/payments.parquet").select(*t.payments.columns)
    assert written.count() == sum(map(len, runs.values()))
    assert payment_run_proposal(t.replaced(payments=t.payments.unionByName(written))).count() == 0
    assert payment_run_proposal(t, target=target).count() == 0
    failed = written.withColumn("payment_status", F.lit("failed"))
    assert rows(payment_run_proposal(t.replaced(payments=t.payments.unionByName(failed)), target=target)) == want


def test_burndown(spark, odd, source):
    tasks = [r for r in source.rows("project_tasks") if r["activate_phase"] != "run"]
    requests, issues = source.rows("change_requests"), source.rows("data_quality_issues")
    day = min(r["detected_date"] for r in issues)
    day += timedelta(-day.weekday() % 7)
    want = Counter()

    def upto(row, column):
        return row[column] is not None and row[column] <= day

    while day <= TODAY:
        open_issues = [
            r for r in issues
            if upto(r, "detected_date") and (
                r["issue_status"] in ("open", "in progress")
                or r["issue_status"] == "resolved" and r["resolved_date"] and r["resolved_date"] > day
            )
        ]
        want[
            day,
            sum(upto(r, "planned_finish_date") and r["task_status"] != "cancelled" for r in tasks),
            sum(upto(r, "actual_finish_date") and r["task_status"] == "completed" and r["completion_percent"] == 100 for r in tasks),
            sum(upto(r, "requested_date") and not upto(r, "decision_date") for r in requests),
            len(open_issues),
            sum(r["severity"] in ("high", "critical") for r in open_issues),
        ] += 1
        day += timedelta(7)
    assert rows(readiness_burndown(spark, odd)) == want
