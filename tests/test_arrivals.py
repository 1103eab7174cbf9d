"""The arrival forecast against what came true, and against knowledge of the future."""

from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from procurelens.plans.arrivals import open_item_arrival_forecast
from procurelens.sources.tables import Tables
from tests.base_rows import Source, receipts_by_item

TODAY = date(2026, 3, 31)


def test_forecast_beats_the_share_of_all(spark, sf001):
    source = Source(sf001)
    receipts = receipts_by_item(source)
    active = {r["po_id"] for r in source.rows("purchase_orders") if r["po_lifecycle_status"] == "active" and r["po_created_date"] <= TODAY}
    open_items, came_true = {}, {}
    for r in source.rows("purchase_order_items"):
        if r["po_id"] in active and r["po_item_lifecycle_status"] == "active" and r["planned_delivery_date"]:
            got = defaultdict(int)
            for x in receipts[r["po_item_id"]]:
                if x["receipt_status"] == "posted":
                    got["known"] += x["accepted_quantity"] * (x["entered_at"].date() <= TODAY)
                    got["later"] += x["accepted_quantity"] * (x["receipt_date"] <= date(2026, 4, 30))
            if got["known"] < r["ordered_quantity"]:
                open_items[r["po_item_id"]] = r["ordered_quantity"] - got["known"]
                came_true[r["po_item_id"]] = int(got["later"] >= r["ordered_quantity"])
    rows = open_item_arrival_forecast(spark, sf001).collect()
    assert {r.po_item_id: r.open_quantity for r in rows} == open_items and len(rows) == len(open_items)
    assert all(0 <= r.arrival_probability <= 1 for r in rows)
    share = sum(came_true.values()) / len(rows)
    error = sum((r.arrival_probability - came_true[r.po_item_id]) ** 2 for r in rows) / len(rows)
    assert error <= 0.65 * share * (1 - share)


def test_later_entries_change_nothing(spark, odd):
    t = Tables(spark, odd)
    known = t.replaced(goods_receipts=t.goods_receipts.where(F.col("entered_at") < F.lit("2026-04-01").cast("timestamp")))
    chances = {r.po_item_id: r.arrival_probability for r in open_item_arrival_forecast(t).collect()}
    assert {r.po_item_id: r.arrival_probability for r in open_item_arrival_forecast(known).collect()} == pytest.approx(chances)
