"""Alerts and entry sessions from receipt feeds.  All receipts are made up for the tests."""

from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from procurelens.sources.schemas import TABLES
from procurelens.sources.tables import Tables
from procurelens.streaming import alerts as alerts_module
from procurelens.streaming.alerts import (
    clock_row,
    item_feed,
    overdue_alerts_table,
    run_overdue_alerts_stream,
    watched_items,
)
from procurelens.streaming.sessions import compact_sessions, entry_sessions_table, run_entry_sessions_stream

START = datetime(2026, 1, 5)


def table(spark, name, rows):
    """Rows given as dictionaries; what they leave out is null."""
    columns = TABLES[name].columns
    frame = spark.createDataFrame(
        [tuple(str(r[c.name]) if c.name in r else None for c in columns) for r in rows],
        ", ".join(f"{c.name} string" for c in columns),
    )
    return frame.select(*[F.col(c.name).cast(c.dtype).alias(c.name) for c in columns])


def orders(spark, planned):
    """One order per item: its planned day and quantity."""
    items = [
        {"po_item_id": i, "po_id": f"PO-{i}", "ordered_quantity": n, "planned_delivery_date": day, "po_item_lifecycle_status": state}
        for i, (day, n, state) in planned.items()
    ]
    headers = [
        {"po_id": f"PO-{i}", "vendor_id": "V", "plant_id": f"PL-{i[0]}", "po_created_date": "2025-12-01", "po_lifecycle_status": "active"}
        for i in planned
    ]
    frames = {"purchase_order_items": items, "purchase_orders": headers}
    return Tables.from_frames(spark, {name: table(spark, name, rows) for name, rows in frames.items()})


def receipts(spark, rows):
    """(ID, item, minutes after the start, accepted, status), received on the first day."""
    return table(
        spark,
        "goods_receipts",
        [
            {
                "goods_receipt_id": key, "po_item_id": item, "accepted_quantity": n, "receipt_status": status,
                "receipt_date": START.date(), "entered_at": START + timedelta(minutes=minutes),
            }
            for key, item, minutes, n, status in rows
        ],
    )


def test_alerts_fire_once_with_or_without_a_further_receipt(spark, tmp_path):
    day = 24 * 60
    t = orders(spark, {
        "A1": ("2026-01-05", 10, "active"), "A2": ("2026-01-05", 10, "active"), "A3": ("2026-01-05", 10, "active"),
        "A4": ("2026-01-06", 10, "active"), "A5": ("2026-01-05", 10, "closed"), "A6": ("2026-03-01", 10, "active"),
        "A7": ("2026-01-05", 10, "active"),
    })
    items = watched_items(t, date(2026, 1, 31))
    folders = [str(tmp_path / name) for name in ("receipts", "items", "checkpoint", "output")]

    def run():
        run_overdue_alerts_stream(spark, f"{folders[0]}/slice=*", f"{folders[1]}/slice=*", *folders[2:]).awaitTermination()

    def alerts():
        rows = overdue_alerts_table(items, folders[3]).collect()
        return {r.po_item_id: (int(r.missing_quantity), r.cleared_at and (r.cleared_at - START) // timedelta(minutes=1)) for r in rows}

    item_feed(items, F.lit("2026-01-01")).write.parquet(f"{folders[1]}/slice=1")
    # A1 is complete in time, A2 exactly at the end of its day, A4 has a day more.
    first = [("R1", "A1", 5, 10, "posted"), ("R2", "A2", 9, 4, "posted"), ("R3", "A3", 9, 99, "reversed"), ("R4", "A7", 9, 6, "posted")]
    deliveries = [
        first,
        [("R2", "A2", 9, 4, "posted"), ("R5", "A2", day, 6, "posted"), ("R6", "A7", day + 1, 3, "posted")],
        [("R7", "A4", 2 * day - 1, 10, "posted"), ("R8", "A7", 2 * day + 9, 1, "posted"), ("R9", "B1", 4 * day, 1, "posted")],
    ]
    for number, rows in enumerate(deliveries):
        receipts(spark, rows).write.parquet(f"{folders[0]}/slice={number}")
        run()
    want = {"A2": (6, day), "A3": (10, None), "A7": (4, 2 * day + 9)}
    assert alerts() == want
    run()
    clock_row(spark, "2026-06-01").write.parquet(f"{folders[1]}/slice=2")
    run()
    assert alerts() == want


def test_items_share_state_so_that_calls_do_not_grow_with_them(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(alerts_module, "BUCKETS", 3)
    t = orders(spark, {f"A{n}": ("2026-01-05", 10, "active") for n in range(40)})
    items = watched_items(t, date(2026, 1, 31))
    folders = [str(tmp_path / name) for name in ("receipts", "items", "checkpoint", "output")]
    item_feed(items, F.lit("2026-01-01")).write.parquet(f"{folders[1]}/slice=1")
    receipts(spark, [("R1", "A1", 5, 10, "posted"), ("R2", "A2", 5, 4, "posted")]).write.parquet(f"{folders[0]}/slice=1")

    def run():
        query = run_overdue_alerts_stream(spark, f"{folders[0]}/slice=*", f"{folders[1]}/slice=*", *folders[2:])
        query.awaitTermination()
        return max(o["numRowsTotal"] for o in query.lastProgress["stateOperators"] if "Pandas" in o["operatorName"])

    assert run() <= 3
    clock_row(spark, "2026-06-01").write.parquet(f"{folders[1]}/slice=2")
    run()
    rows = overdue_alerts_table(items, folders[3]).collect()
    assert {r.po_item_id: int(r.missing_quantity) for r in rows} == {f"A{n}": 6 if n == 2 else 10 for n in range(40) if n != 1}


def test_sessions_do_not_depend_on_the_order_of_arrival(spark, tmp_path):
    t = orders(spark, {"A1": ("2026-01-05", 10, "active"), "B1": ("2026-01-05", 10, "active")})
    day = 24 * 60
    rows = [
        ("R1", "A1", 0, 1, "posted"), ("R2", "A1", 29, 1, "reversed"), ("R3", "A1", 59, 1, "posted"),
        ("R4", "A1", day - 10, 1, "posted"), ("R5", "A1", day + 40, 1, "posted"), ("R6", "B1", 20, 1, "posted"),
        ("R7", "A1", day + 15, 1, "posted"), ("R8", "missing", 5, 1, "posted"), ("R1", "A1", 0, 1, "posted"),
    ]
    want = {
        ("PL-A", 0, 29, 2, 0), ("PL-A", 59, 59, 1, 0), ("PL-A", day - 10, day + 40, 3, 2), ("PL-B", 20, 20, 1, 0),
    }

    def found(output):
        minutes = [
            (r.plant_id, *[(x - START) // timedelta(minutes=1) for x in (r.session_start, r.session_end)], *r[3:])
            for r in entry_sessions_table(spark, output).collect()
        ]
        assert len(minutes) == len(want)
        return set(minutes)

    for name, order in (("sorted", rows), ("late", rows[::-1])):
        feed, checkpoint, output = (str(tmp_path / name / part) for part in ("feed", "checkpoint", "output"))
        for number, at in enumerate(range(0, len(order), 3)):
            receipts(spark, order[at : at + 3]).write.parquet(f"{feed}/slice={number}")
            run_entry_sessions_stream(t, f"{feed}/slice=*", checkpoint, output).awaitTermination()
        assert found(output) == want
    compact_sessions(spark, output)
    assert found(output) == want
