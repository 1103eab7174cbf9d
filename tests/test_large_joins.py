"""Orders and invoices number millions, so no plan may copy them to every executor,
however small their compressed key columns look."""

import re

import pytest
from procurelens.plans.delivery import supplier_receipt_timing
from procurelens.plans.kpis import days_to_payment, purchasing_group_efficiency, supplier_reliability_score
from procurelens.plans.measures import payment_completion_by_currency, payment_status_mix
from procurelens.plans.migration import cutover_migration_set
from procurelens.plans.process import event_log
from procurelens.sources.schemas import TABLES
from procurelens.sources.tables import MASTER_TABLES, Tables
from tests.scenario import scenario_tables


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    t = scenario_tables(spark)
    for name in TABLES:
        t.table(name).write.parquet(f"{folder}/{name}.parquet")
    return folder


def copied_tables(df) -> set[str]:
    """Tables that a join of the plan would copy to every executor as they are."""
    lines = df._jdf.queryExecution().sparkPlan().toString().split("\n")
    nodes = [(m.start(), line) for line in lines if (m := re.search("[A-Za-z]", line))]
    copied = set()
    for i, (depth, line) in enumerate(nodes):
        side = re.match(r"Broadcast\w+Join.*Build(Right|Left)", line[depth:])
        if not side:
            continue
        end = next((j for j in range(i + 1, len(nodes)) if nodes[j][0] <= depth), len(nodes))
        inner = min(d for d, _ in nodes[i + 1 : end])
        first, second = [j for j in range(i + 1, end) if nodes[j][0] == inner]
        below = nodes[second:end] if side[1] == "Right" else nodes[first:second]
        scans = re.findall(r"/(\w+)\.parquet", "\n".join(text for _, text in below))
        if len(scans) == 1:
            copied.add(scans[0])
    return copied


@pytest.mark.parametrize(
    "query",
    [
        cutover_migration_set,
        days_to_payment,
        payment_completion_by_currency,
        payment_status_mix,
        event_log,
        purchasing_group_efficiency,
        supplier_reliability_score,
    ],
)
def test_orders_and_invoices_are_not_copied_to_every_executor(spark, stored, query):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        copied = copied_tables(query(Tables(spark, stored)))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert not copied & {"purchase_orders", "invoices"}


@pytest.mark.parametrize("query", [payment_status_mix, purchasing_group_efficiency])
def test_only_vendors_and_materials_are_copied_to_every_executor(spark, stored, query):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        copied = copied_tables(query(Tables(spark, stored)))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert copied <= {*MASTER_TABLES}
