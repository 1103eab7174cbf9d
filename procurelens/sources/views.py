"""The tables and the eight derived views as SQL views.

``register_views`` exposes the twelve tables under their own names and the
core derivations as ``vw_*`` temporary views, so analysts can query them
with Spark SQL; ``run_sql`` binds the reporting date and period as named
parameters (``:reporting_date``, ``:period_start``, ``:period_end``).  The
views are lazy: each query plans the derivations it reads, nothing is
materialised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from procurelens.operators.fulfillment import po_fulfillment, po_item_delivery_performance, po_item_fulfillment
from procurelens.operators.matching import invoice_item_three_way_match, invoice_matching_summary
from procurelens.operators.payments import invoice_payment_progress
from procurelens.operators.readiness import change_request_phase_summary, project_readiness_summary
from procurelens.params import DEFAULT_PARAMS, Params
from procurelens.sources.schemas import TABLE_NAMES
from procurelens.sources.tables import as_tables

VIEWS = {
    "vw_po_item_fulfillment": po_item_fulfillment,
    "vw_po_fulfillment": po_fulfillment,
    "vw_po_item_delivery_performance": po_item_delivery_performance,
    "vw_invoice_item_three_way_match": invoice_item_three_way_match,
    "vw_invoice_matching_summary": invoice_matching_summary,
    "vw_invoice_payment_progress": invoice_payment_progress,
    "vw_change_request_phase_summary": change_request_phase_summary,
    "vw_project_readiness_summary": project_readiness_summary,
}


def register_views(source, root: str | None = None) -> list[str]:
    """Register the tables and the ``vw_*`` views; returns their names."""
    t = as_tables(source, root)
    for name in TABLE_NAMES:
        t.table(name).createOrReplaceTempView(name)
    for name, build in VIEWS.items():
        build(t).createOrReplaceTempView(name)
    return [*TABLE_NAMES, *VIEWS]


def run_sql(spark, query: str, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """Run ``query`` with the run dates bound to named parameters."""
    args = {"reporting_date": p.reporting_date, "period_start": p.period_start, "period_end": p.period_end}
    used = {k: v for k, v in args.items() if f":{k}" in query}
    return spark.sql(query, args=used)
