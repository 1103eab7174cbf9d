"""Invoice matching and payment progress reports.

VALID invoices are posted or approved and matchable (blocked ones stay in);
BLOCKED invoices are blocked and matchable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.functions.numeric import MONEY, count_where, rate_pct, rate_pct_sql
from procurelens.functions.predicates import blocked_invoice, valid_invoice
from procurelens.operators.matching import (
    invoice_matching_summary,
    three_way_match_lines,
)
from procurelens.operators.payments import (
    INVOICE_PAYMENT_COLUMNS,
    invoice_payment_progress,
)
from procurelens.operators.ranking import sequence_within
from procurelens.params import DEFAULT_PARAMS, Params
from procurelens.sources.tables import as_tables


def blocked_invoices_by_currency(source, root: str | None = None) -> DataFrame:
    """Count and amount of blocked, matchable invoices per invoice currency."""
    t = as_tables(source, root)
    rows = invoice_matching_summary(t).filter(blocked_invoice())
    return (
        rows.groupBy("invoice_currency")
        .agg(
            F.count(F.lit(1)).cast("long").alias("blocked_invoice_count"),
            F.sum("invoice_total_amount").cast(MONEY).alias("blocked_invoice_amount"),
        )
        .orderBy(F.col("invoice_currency").asc_nulls_first())
    )


MATCHING_EXCEPTION_COLUMNS = (
    "invoice_currency",
    "invoice_id",
    "invoice_number",
    "invoice_item_id",
    "vendor_id",
    "vendor_name",
    "po_number",
    "po_item_id",
    "material_name",
    "invoiced_quantity",
    "eligible_posted_accepted_quantity",
    "quantity_variance",
    "po_unit_price",
    "invoiced_unit_price",
    "price_variance",
    "monetary_price_variance_impact",
    "matching_status",
    "block_reason",
)

EXCEPTION_ORDER = ("missing goods receipt", "quantity mismatch", "price mismatch", "quantity and price mismatch")


def matching_exceptions(source, root: str | None = None) -> DataFrame:
    """Invoice lines whose three-way match failed, with vendor and material names."""
    t = as_tables(source, root)
    vendors = t.vendor_master.select("vendor_id", "vendor_name")
    materials = t.materials.select("material_id", "material_name")
    rows = (
        three_way_match_lines(t)
        .filter(F.col("matching_status") != "matched")
        .join(vendors, "vendor_id", "left")
        .join(materials, "material_id", "left")
    )
    order = F.when(F.col("matching_status") == EXCEPTION_ORDER[0], 1)
    for i, s in enumerate(EXCEPTION_ORDER[1:], start=2):
        order = order.when(F.col("matching_status") == s, i)
    return (
        rows.withColumn("_order", order)
        .orderBy("_order", "invoice_id", "invoice_item_id")
        .select(*MATCHING_EXCEPTION_COLUMNS)
    )


def matching_headline(source, root: str | None = None) -> DataFrame:
    """One row: eligible lines, matched and exception counts, exception rate,
    and blocked invoices.

    Lines and invoice headers are stacked and folded by one aggregation."""
    t = as_tables(source, root)
    lines = three_way_match_lines(t).select(
        F.lit(True).alias("is_line"),
        (F.col("matching_status") == "matched").alias("matched"),
        F.lit(False).alias("blocked"),
    )
    invoices = invoice_matching_summary(t).select(
        F.lit(False).alias("is_line"), F.lit(False).alias("matched"), blocked_invoice().alias("blocked")
    )
    folded = lines.unionByName(invoices).agg(
        count_where(F.col("is_line")).alias("eligible_invoice_item_count"),
        count_where(F.col("is_line") & F.col("matched")).alias("matched_item_count"),
        count_where(F.col("is_line") & ~F.col("matched")).alias("exception_item_count"),
        count_where(F.col("blocked")).alias("blocked_invoice_count"),
    )
    return folded.select(
        "eligible_invoice_item_count",
        "matched_item_count",
        "exception_item_count",
        rate_pct(F.col("exception_item_count"), F.col("eligible_invoice_item_count")).alias("exception_rate_pct"),
        "blocked_invoice_count",
    )


def valid_invoice_progress(source, root: str | None = None) -> DataFrame:
    return invoice_payment_progress(source, root).filter(valid_invoice())


def payment_progress_by_currency(source, root: str | None = None) -> DataFrame:
    """Per currency: valid invoices by payment progress, eligibility, and
    invoiced, paid and outstanding amounts."""
    rows = valid_invoice_progress(source, root)
    status = F.col("payment_progress_status")
    return (
        rows.groupBy("invoice_currency")
        .agg(
            F.count(F.lit(1)).cast("long").alias("valid_invoice_count"),
            count_where(status == "paid").alias("fully_paid_invoice_count"),
            count_where(status == "partially paid").alias("partially_paid_invoice_count"),
            count_where(status == "unpaid").alias("unpaid_invoice_count"),
            count_where(F.col("eligible_for_payment_flag") == 1).alias("currently_payment_eligible_invoice_count"),
            F.sum("invoice_total_amount").cast(MONEY).alias("invoice_amount"),
            F.sum("successful_paid_amount").cast(MONEY).alias("successful_paid_amount"),
            F.sum("outstanding_amount").cast(MONEY).alias("outstanding_amount"),
            F.sum("successful_payment_count").cast("long").alias("successful_payment_count"),
        )
        .orderBy(F.col("invoice_currency").asc_nulls_first())
    )


OUTSTANDING_RANKING_COLUMNS = (
    "invoice_currency",
    "invoice_id",
    "vendor_id",
    "vendor_name",
    "invoice_total_amount",
    "successful_paid_amount",
    "outstanding_amount",
    "payment_progress_status",
    "invoice_matching_status",
    "blocked_flag",
    "eligible_for_payment_flag",
    "successful_payment_count",
    "latest_successful_payment_date",
    "currency_outstanding_rank",
)


def outstanding_invoice_ranking(source, root: str | None = None) -> DataFrame:
    """Valid invoices ranked within their currency by outstanding balance
    (largest first, then invoice ID), fully paid ones included."""
    t = as_tables(source, root)
    vendors = t.vendor_master.select("vendor_id", "vendor_name")
    rows = valid_invoice_progress(t).join(vendors, "vendor_id", "left").select(*OUTSTANDING_RANKING_COLUMNS[:-1])
    ranked = sequence_within(
        rows,
        ["invoice_currency"],
        [F.col("outstanding_amount").desc_nulls_last(), F.col("invoice_id").asc()],
        "currency_outstanding_rank",
    )
    return ranked.select(*OUTSTANDING_RANKING_COLUMNS)


def payment_headline(source, root: str | None = None, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """One row: valid invoices, fully paid ones, completion rate, outstanding
    per headline currency."""
    rows = valid_invoice_progress(source, root)
    per_currency = [
        F.sum(F.when(F.col("invoice_currency") == c, F.col("outstanding_amount")).otherwise(F.lit(0)))
        .cast(MONEY)
        .alias(f"{c.lower()}_outstanding_amount")
        for c in p.headline_currencies
    ]
    folded = rows.agg(
        F.count(F.lit(1)).cast("long").alias("valid_invoice_count"),
        count_where(F.col("payment_progress_status") == "paid").alias("fully_paid_invoice_count"),
        *per_currency,
    )
    return folded.select(
        "valid_invoice_count",
        "fully_paid_invoice_count",
        rate_pct(F.col("fully_paid_invoice_count"), F.col("valid_invoice_count")).alias("completion_rate_pct"),
        *[f"{c.lower()}_outstanding_amount" for c in p.headline_currencies],
    )


def outstanding_by_currency_all_invoices(source, root: str | None = None) -> DataFrame:
    """Outstanding balance per currency over every matchable invoice, whatever
    its status (received and disputed ones included)."""
    rows = invoice_payment_progress(source, root).filter(F.col("outstanding_amount").isNotNull())
    return (
        rows.groupBy("invoice_currency")
        .agg(
            F.count(F.lit(1)).cast("long").alias("invoice_count"),
            F.sum("invoice_total_amount").cast(MONEY).alias("invoice_amount"),
            F.sum("successful_paid_amount").cast(MONEY).alias("successful_paid_amount"),
            F.sum("outstanding_amount").cast(MONEY).alias("outstanding_amount"),
        )
        .orderBy(F.col("invoice_currency").asc_nulls_first())
    )


# Age buckets of an open balance: (sequence, label, lowest day, highest day).
AGING_BUCKETS = (
    (1, "not yet due for ageing", None, -1),
    (2, "0-30 days", 0, 30),
    (3, "31-60 days", 31, 60),
    (4, "61-90 days", 61, 90),
    (5, "over 90 days", 91, None),
)


def _aging_bucket(age: F.Column) -> tuple[F.Column, F.Column]:
    seq = None
    label = None
    for number, name, low, high in AGING_BUCKETS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (age >= low)
        if high is not None:
            cond = cond & (age <= high)
        seq = F.when(cond, number) if seq is None else seq.when(cond, number)
        label = F.when(cond, name) if label is None else label.when(cond, name)
    return seq, label


def outstanding_aging_by_currency(source, root: str | None = None, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """Accounts-payable ageing: the open balance of valid invoices per
    currency and age bucket, the age being days from invoice receipt to the
    reporting date (invoices received after it are 'not yet due for
    ageing').  Only invoices with a positive balance count."""
    t = as_tables(source, root)
    received = t.keyed("invoices").select("invoice_id", "invoice_received_date")
    rows = (
        valid_invoice_progress(t)
        .filter(F.col("outstanding_amount") > 0)
        .join(received, "invoice_id", "inner")
        .withColumn("_age", F.datediff(F.lit(p.reporting_date), F.col("invoice_received_date")))
    )
    seq, label = _aging_bucket(F.col("_age"))
    return (
        rows.withColumn("bucket_sequence", seq.cast("int"))
        .withColumn("aging_bucket", label)
        .groupBy("invoice_currency", "bucket_sequence", "aging_bucket")
        .agg(
            F.count(F.lit(1)).cast("long").alias("invoice_count"),
            F.sum("outstanding_amount").cast(MONEY).alias("outstanding_amount"),
        )
        .orderBy(F.col("invoice_currency").asc_nulls_first(), "bucket_sequence")
    )


def price_variance_by_vendor(source, root: str | None = None) -> DataFrame:
    """Per invoice vendor and currency: matched invoice lines, lines whose
    price differs from the PO price, and the summed money impact of the
    differences (positive when invoiced above the PO price)."""
    t = as_tables(source, root)
    lines = three_way_match_lines(t)
    return (
        lines.groupBy("vendor_id", "invoice_currency")
        .agg(
            F.count(F.lit(1)).cast("long").alias("line_count"),
            count_where(F.col("price_variance") != 0).alias("price_variance_line_count"),
            F.sum("monetary_price_variance_impact").cast(MONEY).alias("price_variance_impact"),
        )
        .orderBy("vendor_id", F.col("invoice_currency").asc_nulls_first())
    )


__all__ = [
    "INVOICE_PAYMENT_COLUMNS",
    "blocked_invoices_by_currency",
    "matching_exceptions",
    "matching_headline",
    "outstanding_aging_by_currency",
    "outstanding_by_currency_all_invoices",
    "outstanding_invoice_ranking",
    "payment_headline",
    "payment_progress_by_currency",
    "price_variance_by_vendor",
]


# Reference SQL (DuckDB) for the reports above.
_VALID_SQL = """invoice_status IN ('posted', 'approved')
    AND invoice_matching_status NOT IN ('excluded', 'invalid')"""

BLOCKED_INVOICES_BY_CURRENCY_SQL = f"""SELECT invoice_currency, CAST(count(*) AS BIGINT) AS blocked_invoice_count,
    CAST(sum(invoice_total_amount) AS DECIMAL(18,2)) AS blocked_invoice_amount
FROM match_summary WHERE blocked_flag = 1 AND invoice_matching_status IN ('matched', 'exception')
GROUP BY invoice_currency"""

MATCHING_EXCEPTIONS_SQL = f"""SELECT invoice_currency, invoice_id, invoice_number, invoice_item_id, l.vendor_id, v.vendor_name, po_number,
    po_item_id, m.material_name, invoiced_quantity, eligible_posted_accepted_quantity, quantity_variance,
    po_unit_price, invoiced_unit_price, price_variance, monetary_price_variance_impact, matching_status,
    block_reason
FROM match_lines l LEFT JOIN vendor_master v ON v.vendor_id = l.vendor_id
LEFT JOIN materials m ON m.material_id = l.material_id
WHERE matching_status <> 'matched'"""

MATCHING_HEADLINE_SQL = f"""WITH l AS (SELECT count(*) AS n, count(*) FILTER (WHERE matching_status = 'matched') AS m FROM match_lines),
b AS (SELECT count(*) AS n FROM match_summary
      WHERE blocked_flag = 1 AND invoice_matching_status IN ('matched', 'exception'))
SELECT CAST(l.n AS BIGINT) AS eligible_invoice_item_count, CAST(l.m AS BIGINT) AS matched_item_count,
    CAST(l.n - l.m AS BIGINT) AS exception_item_count, {rate_pct_sql("l.n - l.m", "l.n")} AS exception_rate_pct,
    CAST(b.n AS BIGINT) AS blocked_invoice_count
FROM l, b"""

PAYMENT_PROGRESS_BY_CURRENCY_SQL = f"""SELECT invoice_currency, CAST(count(*) AS BIGINT) AS valid_invoice_count,
    CAST(count(*) FILTER (WHERE payment_progress_status = 'paid') AS BIGINT) AS fully_paid_invoice_count,
    CAST(count(*) FILTER (WHERE payment_progress_status = 'partially paid') AS BIGINT)
        AS partially_paid_invoice_count,
    CAST(count(*) FILTER (WHERE payment_progress_status = 'unpaid') AS BIGINT) AS unpaid_invoice_count,
    CAST(count(*) FILTER (WHERE eligible_for_payment_flag = 1) AS BIGINT)
        AS currently_payment_eligible_invoice_count,
    CAST(sum(invoice_total_amount) AS DECIMAL(18,2)) AS invoice_amount,
    CAST(sum(successful_paid_amount) AS DECIMAL(18,2)) AS successful_paid_amount,
    CAST(sum(outstanding_amount) AS DECIMAL(18,2)) AS outstanding_amount,
    CAST(sum(successful_payment_count) AS BIGINT) AS successful_payment_count
FROM progress WHERE {_VALID_SQL} GROUP BY invoice_currency"""

OUTSTANDING_INVOICE_RANKING_SQL = f"""SELECT invoice_currency, invoice_id, p.vendor_id, v.vendor_name, invoice_total_amount, successful_paid_amount,
    outstanding_amount, payment_progress_status, invoice_matching_status, blocked_flag,
    eligible_for_payment_flag, successful_payment_count, latest_successful_payment_date,
    CAST(row_number() OVER (PARTITION BY invoice_currency ORDER BY outstanding_amount DESC, invoice_id)
         AS BIGINT) AS currency_outstanding_rank
FROM progress p LEFT JOIN vendor_master v ON v.vendor_id = p.vendor_id WHERE {_VALID_SQL}"""

PAYMENT_HEADLINE_SQL = f"""WITH g AS (
    SELECT count(*) AS n, count(*) FILTER (WHERE payment_progress_status = 'paid') AS paid,
        sum(CASE WHEN invoice_currency = 'TRY' THEN outstanding_amount ELSE 0 END) AS try_o,
        sum(CASE WHEN invoice_currency = 'EUR' THEN outstanding_amount ELSE 0 END) AS eur_o
    FROM progress WHERE {_VALID_SQL}
)
SELECT CAST(n AS BIGINT) AS valid_invoice_count, CAST(paid AS BIGINT) AS fully_paid_invoice_count,
    {rate_pct_sql("paid", "n")} AS completion_rate_pct,
    CAST(try_o AS DECIMAL(18,2)) AS try_outstanding_amount, CAST(eur_o AS DECIMAL(18,2)) AS eur_outstanding_amount
FROM g"""

OUTSTANDING_BY_CURRENCY_ALL_INVOICES_SQL = f"""SELECT invoice_currency, CAST(count(*) AS BIGINT) AS invoice_count,
    CAST(sum(invoice_total_amount) AS DECIMAL(18,2)) AS invoice_amount,
    CAST(sum(successful_paid_amount) AS DECIMAL(18,2)) AS successful_paid_amount,
    CAST(sum(outstanding_amount) AS DECIMAL(18,2)) AS outstanding_amount
FROM progress WHERE outstanding_amount IS NOT NULL GROUP BY invoice_currency"""

OUTSTANDING_AGING_BY_CURRENCY_SQL = f"""WITH aged AS (
    SELECT p.invoice_currency, p.outstanding_amount,
        date_diff('day', h.invoice_received_date, DATE '2026-03-31') AS age
    FROM (SELECT * FROM progress WHERE {_VALID_SQL}) p JOIN invoices h ON h.invoice_id = p.invoice_id
    WHERE p.outstanding_amount > 0
)
SELECT invoice_currency,
    CAST(CASE WHEN age < 0 THEN 1 WHEN age <= 30 THEN 2 WHEN age <= 60 THEN 3 WHEN age <= 90 THEN 4 ELSE 5 END AS INTEGER)
        AS bucket_sequence,
    CASE WHEN age < 0 THEN 'not yet due for ageing' WHEN age <= 30 THEN '0-30 days' WHEN age <= 60 THEN '31-60 days'
         WHEN age <= 90 THEN '61-90 days' ELSE 'over 90 days' END AS aging_bucket,
    CAST(count(*) AS BIGINT) AS invoice_count, CAST(sum(outstanding_amount) AS DECIMAL(18,2)) AS outstanding_amount
FROM aged GROUP BY 1, 2, 3"""

PRICE_VARIANCE_BY_VENDOR_SQL = f"""SELECT vendor_id, invoice_currency, CAST(count(*) AS BIGINT) AS line_count,
    CAST(count(*) FILTER (WHERE price_variance <> 0) AS BIGINT) AS price_variance_line_count,
    CAST(sum(monetary_price_variance_impact) AS DECIMAL(18,2)) AS price_variance_impact
FROM match_lines GROUP BY vendor_id, invoice_currency"""
