"""Receipts settled against invoice lines, compared with two queues emptied by hand."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from procurelens.operators.ordered import in_parts, running_total
from procurelens.operators.settlement import receipt_invoice_fifo
from tests.base_rows import Source


def settled(source):
    invoices = {r["invoice_id"]: r for r in source.rows("invoices") if r["invoice_status"] != "cancelled"}
    queues = defaultdict(lambda: ([], []))
    for r in {tuple(r.items()) for r in source.rows("goods_receipts")}:
        r = dict(r)
        if r["receipt_status"] == "posted" and r["accepted_quantity"] > 0:
            order = (r["receipt_date"], r["receipt_number"], r["goods_receipt_id"])
            queues[r["po_item_id"]][0].append([order, r["goods_receipt_id"], r["accepted_quantity"]])
    for r in source.rows("invoice_items"):
        if r["invoice_id"] in invoices and r["invoiced_quantity"] > 0:
            day = invoices[r["invoice_id"]]["invoice_received_date"]
            order = (day, r["invoice_id"], r["invoice_item_number"], r["invoice_item_id"])
            queues[r["po_item_id"]][1].append([order, r["invoice_item_id"], r["invoiced_quantity"]])
    for item, (receipts, lines) in queues.items():
        receipts.sort()
        lines.sort()
        while receipts or lines:
            sides = [side[0] if side else None for side in (receipts, lines)]
            units = min(s[2] for s in sides if s)
            yield item, *[s and s[1] for s in sides], units
            for side in (receipts, lines):
                if side:
                    side[0][2] -= units
                    if not side[0][2]:
                        side.pop(0)


def test_receipts_settle_invoice_lines_in_order(spark, sf0001, odd):
    for folder in (sf0001, odd):
        want = Counter(settled(Source(folder)))
        assert Counter(tuple(r) for r in receipt_invoice_fifo(spark, folder).collect()) == want


def test_running_totals_of_a_busy_group(spark):
    rows = spark.range(5000).select("id", F.when(F.col("id") % 10 > 0, "busy").alias("name"), (F.col("id") % 7).alias("n"))
    got = running_total(in_parts(rows, ["name"], ["id"]), ["name"], ["id"], "n", "total")
    assert got.where("name = 'busy'").select("_part").distinct().count() > 1
    total = Counter()
    want = set()
    for n in range(5000):
        name = "busy" if n % 10 else None
        total[name] += n % 7
        want.add((n, name, total[name]))
    assert {(r.id, r.name, r.total) for r in got.collect()} == want


def test_rows_stay_in_their_part_for_what_earlier_parts_pass_on(spark):
    rows = spark.range(100).select("id", (F.col("id") % 3).alias("name"), F.lit(1).alias("n"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        total = running_total(in_parts(rows, ["name"], ["id"]), ["name"], ["id"], "n", "total")
        plan = total._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
