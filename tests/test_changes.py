"""Changes between two deliveries of the sample company's tables."""

from pyspark.sql import functions as F

from procurelens.sources.changes import (
    changed_branches,
    of_changed_records,
    snapshot_changes,
    store_delivery,
    table_changes,
    with_changes,
)
from procurelens.sources.schemas import TABLES
from tests.scenario import scenario_tables


def later_rows(rows):
    """Made-up changes: a receipt gone, an invoice added, a reason given, a name cleared, a row sent twice."""
    rows["goods_receipts"].pop(0)
    rows["invoices"].append(("INV-NEW", *rows["invoices"][0][1:]))
    first = rows["invoices"][0]
    rows["invoices"][0] = (*first[:-2], 1, "new reason")
    owner = [c.name for c in TABLES["project_tasks"].columns].index("task_owner")
    task = rows["project_tasks"][0]
    rows["project_tasks"][0] = (*task[:owner], None, *task[owner + 1 :])
    rows["payments"].append(rows["payments"][0])
    rows["change_requests"].pop(1)


def test_changes_and_their_new_values(spark, tmp_path):
    before, after = scenario_tables(spark), scenario_tables(spark, later_rows)
    folders = [str(tmp_path / name) for name in ("earlier", "later", "changes")]
    store_delivery(before, folders[0], branches=8)
    store_delivery(after, folders[1], branches=8)
    got = {tuple(r) for r in snapshot_changes(spark, *folders).collect()}
    receipt, invoice, task = (before.table(n).first()[0] for n in ("goods_receipts", "invoices", "project_tasks"))
    request = before.change_requests.collect()[1][0]
    assert got == {
        ("goods_receipts", receipt, "deleted", None),
        ("change_requests", request, "deleted", None),
        ("invoices", "INV-NEW", "inserted", None),
        ("invoices", invoice, "updated", "blocked_flag,block_reason"),
        ("project_tasks", task, "updated", "task_owner"),
    }
    for name in ("goods_receipts", "invoices", "project_tasks"):
        changed = with_changes(before.table(name), spark.read.parquet(f"{folders[2]}/{name}.parquet"))
        assert {tuple(r) for r in changed.collect()} == {tuple(r) for r in after.table(name).collect()}
    assert snapshot_changes(spark, folders[0], folders[0], str(tmp_path / "none")).collect() == []


def test_one_changed_row_reads_one_branch(spark, tmp_path, capsys):
    before = scenario_tables(spark)
    one = F.when(F.col("po_item_id") == "POI-003", F.lit(7)).otherwise(F.col("ordered_quantity")).cast("decimal(18,3)")
    after = before.replaced(purchase_order_items=before.purchase_order_items.withColumn("ordered_quantity", one))
    folders = [str(tmp_path / name) for name in ("earlier", "later")]
    for t, folder in zip((before, after), folders, strict=True):
        store_delivery(t, folder, branches=8)
    branches = changed_branches(spark, *folders)
    assert list(branches) == ["purchase_order_items"] and len(branches["purchase_order_items"]) == 1
    changes = table_changes(spark, *folders, "purchase_order_items", branches["purchase_order_items"])
    assert [(r.po_item_id, r._changed_columns) for r in changes.collect()] == [("POI-003", "ordered_quantity")]
    changes.explain("formatted")
    filters = [line for line in capsys.readouterr().out.splitlines() if line.startswith("PartitionFilters")]
    assert filters and all("_branch" in line and str(branches["purchase_order_items"][0]) in line for line in filters)


def test_unchanged_records_are_left_out_before_rows_are_put_together(spark):
    old = spark.range(10_000).selectExpr("concat('K', id) AS k", "id AS v")
    new = old.where("k <> 'K7'").withColumn("v", F.when(F.col("k") == "K8", -1).otherwise(F.col("v")))
    new = new.union(new.where("k = 'K9'"))
    kept = [[r.k for r in side.collect()] for side in of_changed_records(old, new)]
    assert [sorted(side) for side in kept] == [["K7", "K8"], ["K8"]]
