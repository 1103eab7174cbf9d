"""Dashboard measures over the reporting extracts.

Each measure is a grouped aggregation over one extract; ``by`` is any list of
slicer columns.  Money is always summed per currency.  A cross filter narrows
a child extract to the keys of the filtered parent with a semi join, so it
never multiplies rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procurelens.functions.numeric import MONEY, rate_pct, rate_pct_sql
from procurelens.params import DEFAULT_PARAMS, Params
from procurelens.plans.extracts import (
    EXTRACT_INVOICE_MATCHING_SQL,
    EXTRACT_PAYMENT_PROGRESS_SQL,
    EXTRACT_PROCUREMENT_ITEMS_SQL,
    EXTRACT_PROJECT_ACTIONS_SQL,
    extract_invoice_matching,
    extract_payment_progress,
    extract_procurement_items,
    extract_project_actions,
)
from procurelens.sources.tables import as_tables


def ratio_of_sums(
    df: DataFrame, numerator: str, denominator: str, by: Sequence[str], names: tuple[str, str, str]
) -> DataFrame:
    """Sum of ``numerator`` over sum of ``denominator`` per ``by`` as a
    1-place percentage (null when the denominator sums to 0)."""
    num, den, rate = names
    grouped = df.groupBy(*by).agg(
        F.sum(numerator).cast("long").alias(num), F.sum(denominator).cast("long").alias(den)
    )
    return grouped.withColumn(rate, rate_pct(F.col(num), F.col(den)))


def currency_totals(df: DataFrame, currency_col: str, amounts: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Exact money sums that always keep the currency in the key."""
    return df.groupBy(currency_col, *by).agg(*[F.sum(a).cast(MONEY).alias(a) for a in amounts])


def cross_filter(parent: DataFrame, child: DataFrame, key: str | Sequence[str], predicate: Column) -> DataFrame:
    """Rows of ``child`` whose key belongs to a ``parent`` row matching
    ``predicate``; each child row appears at most once."""
    keys = [key] if isinstance(key, str) else list(key)
    return child.join(parent.filter(predicate).select(*keys), keys, "left_semi")


def otif_rate(x1: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """OTIF rate over a procurement items extract: on-time-in-full items over
    items due, per slicers ``by``."""
    return ratio_of_sums(x1, "otif_flag", "otif_eligible_flag", by, ("otif_item_count", "otif_eligible_item_count", "otif_rate_pct"))


def exception_rate(x2: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Share of invoice matching lines with an exception, per slicers ``by``."""
    lines = x2.withColumn("_line", F.lit(1))
    return ratio_of_sums(lines, "exception_flag", "_line", by, ("exception_line_count", "line_count", "exception_rate_pct"))


def payment_completion_rate(x3: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Share of valid invoices fully paid, per slicers ``by``."""
    return ratio_of_sums(
        x3,
        "fully_paid_flag",
        "valid_payment_kpi_flag",
        by,
        ("fully_paid_invoice_count", "valid_invoice_count", "payment_completion_rate_pct"),
    )


def reason_counts(x2: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Invoice matching lines with an exception, counted per matching status
    and slicers ``by``."""
    return (
        x2.filter(F.col("exception_flag") == 1)
        .groupBy("matching_status", *by)
        .agg(F.count(F.lit(1)).cast("long").alias("line_count"))
    )


def otif_rate_by_vendor(source, root: str | None = None, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """OTIF rate per vendor over the procurement items extract."""
    x1 = extract_procurement_items(as_tables(source, root), p=p)
    return otif_rate(x1, ["vendor_id"]).orderBy("vendor_id")


def exception_rate_by_vendor(source, root: str | None = None) -> DataFrame:
    """Share of invoice lines with a matching exception, per invoice vendor."""
    x2 = extract_invoice_matching(as_tables(source, root))
    out = exception_rate(x2, ["vendor_id"])
    return out.select("vendor_id", "line_count", "exception_line_count", "exception_rate_pct").orderBy("vendor_id")


def payment_completion_by_currency(source, root: str | None = None) -> DataFrame:
    """Share of valid invoices fully paid, per invoice currency."""
    x3 = extract_payment_progress(as_tables(source, root))
    out = payment_completion_rate(x3, ["invoice_currency"])
    return out.select(
        "invoice_currency", "valid_invoice_count", "fully_paid_invoice_count", "payment_completion_rate_pct"
    ).orderBy(F.col("invoice_currency").asc_nulls_first())


def exception_reason_counts(source, root: str | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Invoice lines with a matching exception, counted per matching status."""
    x2 = extract_invoice_matching(as_tables(source, root))
    return reason_counts(x2, by).orderBy("matching_status", *by)


def status_mix(x3: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct invoices of a payment extract per payment progress status
    (and slicers ``by``) with their share of the slice's distinct invoices.
    The share window runs over the per-status rows, a handful per slice."""
    per_status = x3.groupBy(*by, "payment_progress_status").agg(
        F.countDistinct("invoice_id").cast("long").alias("invoice_count")
    )
    total = F.sum("invoice_count").over(Window.partitionBy(*by))
    return per_status.withColumn("share_pct", rate_pct(F.col("invoice_count"), total))


def payment_status_mix(source, root: str | None = None) -> DataFrame:
    """Distinct valid invoices per payment progress status and their share of
    all valid invoices."""
    x3 = extract_payment_progress(as_tables(source, root))
    return status_mix(x3).orderBy(F.col("payment_progress_status").asc_nulls_first())


def risk_matrix(x6: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """'data quality risk' actions counted by severity and status (and slicers ``by``)."""
    return (
        x6.filter(F.col("action_source") == "data quality risk")
        .groupBy(*by, "priority_or_severity", "action_status")
        .agg(F.count(F.lit(1)).cast("long").alias("action_count"))
    )


def dq_risk_matrix(source, root: str | None = None) -> DataFrame:
    """Severe data quality risk actions counted by severity and status."""
    x6 = extract_project_actions(as_tables(source, root))
    return risk_matrix(x6).orderBy("priority_or_severity", "action_status")


def blocked_invoice_matching_lines(source, root: str | None = None) -> DataFrame:
    """Invoice matching lines narrowed to valid invoices that are blocked in
    the payment progress extract."""
    t = as_tables(source, root)
    lines = cross_filter(
        extract_payment_progress(t), extract_invoice_matching(t), "invoice_id", F.col("blocked_flag") == 1
    )
    return lines.select("invoice_item_id", "invoice_id", "matching_status", "exception_flag").orderBy(
        "invoice_id", "invoice_item_id"
    )


# Reference SQL (DuckDB) for the measures, over the extracts' reference SQL.
OTIF_RATE_BY_VENDOR_SQL = f"""WITH x AS ({EXTRACT_PROCUREMENT_ITEMS_SQL})
SELECT vendor_id, CAST(sum(otif_flag) AS BIGINT) AS otif_item_count,
    CAST(sum(otif_eligible_flag) AS BIGINT) AS otif_eligible_item_count,
    {rate_pct_sql("sum(otif_flag)", "sum(otif_eligible_flag)")} AS otif_rate_pct
FROM x GROUP BY vendor_id"""

EXCEPTION_RATE_BY_VENDOR_SQL = f"""WITH x AS ({EXTRACT_INVOICE_MATCHING_SQL})
SELECT vendor_id, CAST(count(*) AS BIGINT) AS line_count, CAST(sum(exception_flag) AS BIGINT) AS exception_line_count,
    {rate_pct_sql("sum(exception_flag)", "count(*)")} AS exception_rate_pct
FROM x GROUP BY vendor_id"""

PAYMENT_COMPLETION_BY_CURRENCY_SQL = f"""WITH x AS ({EXTRACT_PAYMENT_PROGRESS_SQL})
SELECT invoice_currency, CAST(sum(valid_payment_kpi_flag) AS BIGINT) AS valid_invoice_count,
    CAST(sum(fully_paid_flag) AS BIGINT) AS fully_paid_invoice_count,
    {rate_pct_sql("sum(fully_paid_flag)", "sum(valid_payment_kpi_flag)")} AS payment_completion_rate_pct
FROM x GROUP BY invoice_currency"""

EXCEPTION_REASON_COUNTS_SQL = f"""WITH x AS ({EXTRACT_INVOICE_MATCHING_SQL})
SELECT matching_status, CAST(count(*) AS BIGINT) AS line_count FROM x WHERE exception_flag = 1 GROUP BY matching_status"""

PAYMENT_STATUS_MIX_SQL = f"""WITH x AS ({EXTRACT_PAYMENT_PROGRESS_SQL}),
g AS (SELECT payment_progress_status, count(DISTINCT invoice_id) AS n FROM x GROUP BY payment_progress_status)
SELECT payment_progress_status, CAST(n AS BIGINT) AS invoice_count,
    {rate_pct_sql("n", "(SELECT count(DISTINCT invoice_id) FROM x)")} AS share_pct
FROM g"""

DQ_RISK_MATRIX_SQL = f"""WITH x AS ({EXTRACT_PROJECT_ACTIONS_SQL})
SELECT priority_or_severity, action_status, CAST(count(*) AS BIGINT) AS action_count
FROM x WHERE action_source = 'data quality risk' GROUP BY priority_or_severity, action_status"""

BLOCKED_INVOICE_MATCHING_LINES_SQL = f"""WITH x AS ({EXTRACT_INVOICE_MATCHING_SQL}),
p AS ({EXTRACT_PAYMENT_PROGRESS_SQL})
SELECT invoice_item_id, invoice_id, matching_status, exception_flag FROM x
WHERE invoice_id IN (SELECT invoice_id FROM p WHERE blocked_flag = 1)"""
