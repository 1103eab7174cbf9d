"""Batch jobs that run many results at once: the report suite and the
dashboard extract export.

Both first write the shared derivations (the PO-line frame, the three-way
match, the invoice summaries) once into the run's folder and serve every
result from that copy, so the receipt and invoice shuffles run once per job
instead of once per report, and the written copy cuts the lineage should an
executor be lost later in the run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurelens.operators.constraints import union_all
from procurelens.operators.fulfillment import po_lines, receipt_days
from procurelens.operators.matching import invoice_matching_summary, three_way_match_lines
from procurelens.operators.payments import invoice_payment_progress
from procurelens.operators.readiness import SEVERITY_ORDER, action_register, phase_workload
from procurelens.params import DEFAULT_PARAMS, Params
from procurelens.plans import backlog, commitment, delivery, invoicing, readiness_reports
from procurelens.plans.extract_checks import contract_findings, currency_findings, reconcile_hard_blockers
from procurelens.plans.extracts import EXTRACT_SPECS, INVOICE_MATCHING, PAYMENT_PROGRESS, PROCUREMENT_ITEMS, build_extracts
from procurelens.sources.export import extract_digest, write_csv_extract
from procurelens.sources.storage import new_version, publish, shared_scratch
from procurelens.sources.tables import Tables, as_tables

SHARED_DERIVATIONS: dict[str, Callable[[Tables], DataFrame]] = {
    "receipt_days": receipt_days,
    "po_lines": po_lines,
    "three_way_match_lines": three_way_match_lines,
    "invoice_matching_summary": invoice_matching_summary,
    "invoice_payment_progress": invoice_payment_progress,
}


# What no report reads of the shared derivations.
UNREPORTED = {
    "po_lines": (
        "po_approval_date",
        "total_received_quantity",
        "total_rejected_quantity",
        "total_under_review_quantity",
    ),
    "three_way_match_lines": (
        "po_id",
        "invoice_item_number",
        "invoice_date",
        "invoice_received_date",
        "posting_date",
        "invoice_total_amount",
        "invoice_status",
        "blocked_flag",
        "invoiced_amount",
        "po_item_number",
        "po_item_lifecycle_status",
        "ordered_quantity",
        "po_vendor_id",
        "po_currency",
        "po_lifecycle_status",
        "cumulative_non_cancelled_invoiced_quantity",
    ),
}


def materialize_shared(t: Tables, folder: str, unread: dict[str, tuple[str, ...]] | None = None) -> None:
    """Write the shared derivations once, without the columns in ``unread``, and serve
    them from the copy."""
    for key, build in SHARED_DERIVATIONS.items():
        location = f"{folder}/_shared/{key}.parquet"
        build(t).drop(*(unread or {}).get(key, ())).write.option("compression", "zstd").parquet(location)
        t.preload(key, t.spark.read.parquet(location))
        if key == "po_lines":
            t.preload("ordered_items", po_lines(t))


def _with_params(fn, p: Params):
    def run(t: Tables) -> DataFrame:
        return fn(t, p=p)

    return run


def suite_reports(p: Params) -> dict[str, Callable[[Tables], DataFrame]]:
    """The twenty report result sets by name."""
    return {
        "commitment_by_currency": _with_params(commitment.commitment_by_currency, p),
        "commitment_by_supplier": _with_params(commitment.commitment_by_supplier, p),
        "commitment_by_material_group": _with_params(commitment.commitment_by_material_group, p),
        "commitment_headline": _with_params(commitment.commitment_headline, p),
        "supplier_otif": _with_params(delivery.supplier_otif, p),
        "supplier_receipt_timing": _with_params(delivery.supplier_receipt_timing, p),
        "delivery_headline": _with_params(delivery.delivery_headline, p),
        "backlog_by_currency_unit": _with_params(backlog.backlog_by_currency_unit, p),
        "backlog_items": _with_params(backlog.backlog_items, p),
        "backlog_headline": _with_params(backlog.backlog_headline, p),
        "blocked_invoices_by_currency": invoicing.blocked_invoices_by_currency,
        "matching_exceptions": invoicing.matching_exceptions,
        "matching_headline": invoicing.matching_headline,
        "payment_progress_by_currency": invoicing.payment_progress_by_currency,
        "outstanding_invoice_ranking": invoicing.outstanding_invoice_ranking,
        "payment_headline": _with_params(invoicing.payment_headline, p),
        "readiness_scorecard": readiness_reports.readiness_scorecard,
        "phase_workload": phase_workload,
        "action_register": action_register,
        "readiness_headline": readiness_reports.readiness_headline,
    }


HEADLINES = (
    "commitment_headline",
    "delivery_headline",
    "backlog_headline",
    "matching_headline",
    "payment_headline",
    "readiness_headline",
)


def detail_figures(p: Params) -> dict[str, tuple[str, dict[str, str]]]:
    """Per headline: the detail result it must agree with, and how each figure follows from it."""

    def per_currency(currency: str, amount: str, suffix: str) -> dict[str, str]:
        return {
            f"{c.lower()}_{suffix}": f"sum(IF({currency} = '{c}', {amount}, 0))" for c in p.headline_currencies
        }

    scores = ("pre_go_live_task_count", "completed_pre_go_live_task_count", "open_change_request_count")
    return {
        "commitment_headline": (
            "commitment_by_currency",
            {"non_cancelled_po_item_count": "sum(po_item_count)"}
            | per_currency("document_currency", "po_commitment_value", "commitment_value"),
        ),
        "delivery_headline": (
            "supplier_otif",
            {"eligible_active_due_po_items": "sum(eligible_due_item_count)", "otif_item_count": "sum(otif_item_count)"},
        ),
        "backlog_headline": (
            "backlog_items",
            {"open_partial_item_count": "count(*)"}
            | per_currency("document_currency", "remaining_commitment_value", "remaining_commitment"),
        ),
        "matching_headline": ("matching_exceptions", {"exception_item_count": "count(*)"}),
        "payment_headline": (
            "payment_progress_by_currency",
            {"valid_invoice_count": "sum(valid_invoice_count)", "fully_paid_invoice_count": "sum(fully_paid_invoice_count)"}
            | per_currency("invoice_currency", "outstanding_amount", "outstanding_amount"),
        ),
        "readiness_headline": ("readiness_scorecard", {c: f"max({c})" for c in scores}),
    }


class HeadlineMismatch(AssertionError):
    """A headline result differs from its expected figures."""


def report_suite_run(
    source,
    root: str | None = None,
    target: str | None = None,
    p: Params = DEFAULT_PARAMS,
    expected_headlines: dict[str, dict[str, object]] | None = None,
) -> DataFrame:
    """Compute the twenty report result sets and write each as its own table.

    Results go to ``target/<reporting date>/<run version>/<name>.parquet`` and
    are published under ``<reporting date>/<name>``, so a rerun for the same
    date replaces the earlier results for readers without deleting them.
    Each headline must be one row and agree with the detail results of the same
    run, and with the figures in ``expected_headlines`` where given.  Returns (result_name, row_count) read back from the
    written tables.
    """
    t = as_tables(source, root).copy()
    spark = t.spark
    target = (target or shared_scratch(spark, "reports")).rstrip("/")
    version = new_version()
    run_date = p.reporting_date.isoformat()
    folder = f"{target}/{run_date}/{version}"
    materialize_shared(t, folder, UNREPORTED)
    events = f"{folder}/_shared/receipt_events.parquet"
    rows = delivery.receipt_events(t, p).select("vendor_id", "on_time", "late_days")
    rows.write.option("compression", "zstd").parquet(events)
    t.preload(f"receipt_events_{p.reporting_date}", spark.read.parquet(events))
    locations = {}
    for name, job in suite_reports(p).items():
        location = f"{folder}/{name}.parquet"
        job(t).write.option("compression", "zstd").parquet(location)
        locations[name] = location
    counts = union_all(
        [
            spark.read.parquet(loc).select(F.lit(name).alias("result_name"))
            for name, loc in locations.items()
        ]
    )
    written = counts.groupBy("result_name").agg(F.count(F.lit(1)).cast("long").alias("row_count"))
    seen = {r["result_name"]: r["row_count"] for r in written.collect()}
    for name in HEADLINES:
        if seen.get(name, 0) != 1:
            raise HeadlineMismatch(f"{name} has {seen.get(name, 0)} rows, expected one")
    wanted = dict(expected_headlines or {})
    for name, (detail, figures) in detail_figures(p).items():
        found = spark.read.parquet(locations[detail]).selectExpr(*[f"coalesce({sql}, 0) AS {c}" for c, sql in figures.items()])
        wanted[name] = found.first().asDict() | wanted.get(name, {})
    for name, figures in wanted.items():
        row = {k: 0 if v is None else v for k, v in spark.read.parquet(locations[name]).first().asDict().items()}
        wrong = {k: (row.get(k), v) for k, v in figures.items() if row.get(k) != v}
        if wrong:
            raise HeadlineMismatch(f"{name}: {wrong}")
    publish(spark, target, version, {f"{run_date}/{name}": loc for name, loc in locations.items()})
    rows = [(name, seen.get(name, 0)) for name in locations]
    return spark.createDataFrame(rows, "result_name string, row_count bigint")


def extract_order(name: str) -> list[Column]:
    """The row order of each extract."""
    c = F.col
    if name == "procurement_items":
        return [c("document_currency").asc_nulls_first(), c("po_id"), c("po_item_number"), c("po_item_id")]
    if name == "invoice_matching":
        return [c("invoice_id"), c("invoice_item_number"), c("invoice_item_id")]
    if name == "payment_progress":
        return [c("invoice_id")]
    if name == "project_phases":
        return [c("phase_sequence")]
    if name == "project_actions":
        rank = F.array_position(F.array(*[F.lit(s) for s in SEVERITY_ORDER]), c("priority_or_severity"))
        return [F.when(rank > 0, rank).asc_nulls_last(), c("action_source"), c("action_id")]
    return []


class ExportRefused(RuntimeError):
    """The extracts failed a contract, currency or reconciliation check."""


def dashboard_extract_export(
    source,
    root: str | None = None,
    target: str | None = None,
    p: Params = DEFAULT_PARAMS,
    rows_per_file: int = 1_000_000,
) -> DataFrame:
    """Build the six extracts, check them, and write them as CSV with a
    manifest (extract_name, row_count, sha256, published).

    The files are always staged in a new version folder with their manifest;
    they are published (appended to the target's publication log) only when
    the extract contracts hold, every money row has an allowed currency and
    amount, and the hard blockers reconcile.  Findings are kept next to the
    manifest in ``_findings.parquet``.
    """
    t = as_tables(source, root)
    spark = t.spark
    target = (target or shared_scratch(spark, "dashboard")).rstrip("/")
    version = new_version()
    folder = f"{target}/versions/{version}"
    materialize_shared(t, folder)
    extracts = build_extracts(t, p=p)
    findings = union_all(
        [
            contract_findings(extracts[s.name], s)
            .filter(~F.col("passed"))
            .select(F.lit("contract").alias("check"), "extract_name", F.concat_ws(": ", "check", "detail").alias("detail"))
            for s in EXTRACT_SPECS
        ]
        + [
            currency_findings(extracts[s.name], s, p.allowed_currencies).select(
                F.lit("currency").alias("check"), "extract_name", F.concat_ws(": ", "record_key", "problem").alias("detail")
            )
            for s in (PROCUREMENT_ITEMS, INVOICE_MATCHING, PAYMENT_PROGRESS)
        ]
        + [
            reconcile_hard_blockers(t)
            .filter(~F.col("reconciled"))
            .select(F.lit("hard_blockers").alias("check"), F.lit("project_actions").alias("extract_name"), F.lit("hard blockers differ").alias("detail"))
        ]
    )
    findings.write.parquet(f"{folder}/_findings.parquet")
    problems = spark.read.parquet(f"{folder}/_findings.parquet").count()

    counts = union_all(
        [extracts[s.name].select(F.lit(s.name).alias("extract_name")) for s in EXTRACT_SPECS]
    ).groupBy("extract_name").agg(F.count(F.lit(1)).cast("long").alias("row_count"))
    row_counts = {r["extract_name"]: r["row_count"] for r in counts.collect()}
    manifest = []
    locations = {}
    for spec in EXTRACT_SPECS:
        location = f"{folder}/{spec.name}"
        write_csv_extract(
            extracts[spec.name],
            location,
            extract_order(spec.name),
            row_counts.get(spec.name, 0),
            (*spec.money, *[c for c in spec.columns if c.endswith("unit_price")]),
            spec.percent,
            rows_per_file,
        )
        manifest.append((spec.name, row_counts.get(spec.name, 0), extract_digest(spark, location)))
        locations[spec.name] = location
    manifest_df = spark.createDataFrame(
        [(*row, problems == 0) for row in manifest],
        "extract_name string, row_count bigint, sha256 string, published boolean",
    )
    manifest_df.coalesce(1).write.parquet(f"{folder}/_manifest.parquet")
    if problems == 0:
        publish(spark, target, version, locations)
    return spark.read.parquet(f"{folder}/_manifest.parquet")
