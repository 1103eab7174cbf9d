"""Payment progress of invoices and admission of proposed payments.

Only payments with status exactly 'paid' count as successful.  A paid amount
stays visible after the invoice is blocked or cancelled.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procurelens.functions.numeric import MONEY
from procurelens.operators.matching import invoice_matching_summary
from procurelens.sources.tables import Tables, as_tables


def successful_payments(payments: DataFrame) -> DataFrame:
    """Per invoice with a 'paid' payment: amount, count and latest payment date."""
    return (
        payments.filter(F.col("payment_status") == "paid")
        .groupBy("invoice_id")
        .agg(
            F.sum("payment_amount").cast(MONEY).alias("successful_paid_amount"),
            F.count(F.lit(1)).cast("long").alias("successful_payment_count"),
            F.max("payment_date").alias("latest_successful_payment_date"),
        )
    )


INVOICE_PAYMENT_COLUMNS = (
    "invoice_id",
    "vendor_id",
    "invoice_currency",
    "invoice_total_amount",
    "invoice_status",
    "blocked_flag",
    "invoice_matching_status",
    "eligible_for_payment_flag",
    "successful_paid_amount",
    "outstanding_amount",
    "successful_payment_count",
    "latest_successful_payment_date",
    "payment_progress_status",
)


def invoice_payment_progress(source, root: str | None = None) -> DataFrame:
    """Per invoice: paid amount, outstanding balance, eligibility and progress.

    Outstanding is total minus paid, floored at 0, and null for 'excluded' or
    'invalid' invoices.  An invoice is eligible for payment when posted or
    approved, unblocked, matched and with a positive balance.  Progress is
    'unpaid', 'partially paid' or 'paid' (overpaid included).
    """
    t = as_tables(source, root)
    return t.derived("invoice_payment_progress", lambda: _build_payment_progress(t))


def _build_payment_progress(t: Tables) -> DataFrame:
    paid = successful_payments(t.payments).hint("merge")  # one row per paid invoice, as many as invoices
    out = invoice_matching_summary(t).join(paid, "invoice_id", "left")
    out = out.withColumn(
        "successful_paid_amount", F.coalesce(F.col("successful_paid_amount"), F.lit(0)).cast(MONEY)
    ).withColumn("successful_payment_count", F.coalesce(F.col("successful_payment_count"), F.lit(0)).cast("long"))
    paid = F.col("successful_paid_amount")
    total = F.col("invoice_total_amount")
    unmatchable = F.col("invoice_matching_status").isin("excluded", "invalid")
    eligible = (
        F.col("invoice_status").isin("posted", "approved")
        & (F.col("blocked_flag") == 0)
        & (F.col("invoice_matching_status") == "matched")
        & (total - paid > 0)
    )
    out = (
        out.withColumn("eligible_for_payment_flag", F.when(eligible, 1).otherwise(0).cast("int"))
        .withColumn(
            "outstanding_amount",
            F.when(unmatchable, F.lit(None)).otherwise(F.greatest(total - paid, F.lit(0))).cast(MONEY),
        )
        .withColumn(
            "payment_progress_status",
            F.when(unmatchable, F.lit(None).cast("string"))
            .when(paid == 0, "unpaid")
            .when(paid < total, "partially paid")
            .otherwise("paid"),
        )
    )
    return out.select(*INVOICE_PAYMENT_COLUMNS)


def payment_admission(
    source,
    root: str | None = None,
    candidates: DataFrame | None = None,
    after: date = date(2026, 3, 31),
) -> DataFrame:
    """Decide for proposed payments whether each can be accepted.

    ``candidates`` holds the proposed ``payment_id`` values (rows of
    ``payments``); by default every payment whose status date is after
    ``after`` is proposed.  The opening paid amount of an invoice is the sum
    of all its non-candidate 'paid' payments, whatever their date.  Candidates
    are taken per invoice by status date, payment date (nulls first) and ID; a
    'paid' candidate adds to the running amount even when it is refused, so
    the running amount is a plain exclusive prefix sum.  Every reason that
    applies is listed, joined by '; '.
    """
    t = as_tables(source, root)
    payments = t.payments
    if candidates is None:
        is_candidate = F.col("payment_status_date") > F.lit(after)
        proposed = payments.filter(is_candidate)
        others = payments.filter(~is_candidate)
    else:
        ids = candidates.select("payment_id").distinct()
        proposed = payments.join(ids, "payment_id", "left_semi")
        others = payments.join(ids, "payment_id", "left_anti")
    opening = (
        others.filter(F.col("payment_status") == "paid")
        .groupBy("invoice_id")
        .agg(F.sum("payment_amount").alias("_opening"))
    )
    state = invoice_matching_summary(t).select(
        "invoice_id", "invoice_total_amount", "invoice_status", "blocked_flag", "invoice_matching_status"
    )
    rows = proposed.join(state, "invoice_id", "inner").join(opening, "invoice_id", "left")
    earlier = (
        Window.partitionBy("invoice_id")
        .orderBy(
            F.col("payment_status_date").asc_nulls_first(),
            F.col("payment_date").asc_nulls_first(),
            F.col("payment_id").asc_nulls_first(),
        )
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    paid_amount = F.when(F.col("payment_status") == "paid", F.col("payment_amount")).otherwise(F.lit(0))
    rows = rows.withColumn(
        "paid_before",
        (F.coalesce(F.col("_opening"), F.lit(0)) + F.coalesce(F.sum(paid_amount).over(earlier), F.lit(0))).cast(
            MONEY
        ),
    ).withColumn("outstanding_before", (F.col("invoice_total_amount") - F.col("paid_before")).cast(MONEY))
    reasons = F.concat_ws(
        "; ",
        F.when(F.col("payment_status") != "paid", F.lit("status not paid")),
        F.when(~F.col("invoice_status").isin("posted", "approved"), F.lit("invoice not posted or approved")),
        F.when(F.col("blocked_flag") == 1, F.lit("invoice blocked")),
        F.when(F.col("invoice_matching_status") != "matched", F.lit("invoice not matched")),
        F.when(F.col("outstanding_before") <= 0, F.lit("no open balance")),
        F.when(F.col("payment_amount") > F.col("outstanding_before"), F.lit("exceeds open balance")),
    )
    return rows.withColumn("reasons", reasons).select(
        "payment_id",
        "invoice_id",
        "paid_before",
        "outstanding_before",
        (F.col("reasons") == "").alias("admitted"),
        "reasons",
    )


# Reference SQL (DuckDB), reading the matching summary as ``match_summary``.
# Candidates: payments with a status date after 2026-03-31.
PAYMENT_ADMISSION_SQL = f"""WITH opening AS (
    SELECT invoice_id, sum(payment_amount) AS amt FROM payments
    WHERE payment_status_date <= DATE '2026-03-31' AND payment_status = 'paid' GROUP BY invoice_id
),
cand AS (
    SELECT c.payment_id, c.invoice_id, c.payment_status, c.payment_amount, s.invoice_total_amount, s.invoice_status,
        s.blocked_flag, s.invoice_matching_status,
        CAST(coalesce(o.amt, 0) + coalesce(sum(CASE WHEN c.payment_status = 'paid' THEN c.payment_amount ELSE 0 END) OVER (
            PARTITION BY c.invoice_id
            ORDER BY c.payment_status_date NULLS FIRST, c.payment_date NULLS FIRST, c.payment_id NULLS FIRST
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS DECIMAL(18,2)) AS paid_before
    FROM payments c JOIN match_summary s ON s.invoice_id = c.invoice_id
    LEFT JOIN opening o ON o.invoice_id = c.invoice_id
    WHERE c.payment_status_date > DATE '2026-03-31'
),
reasoned AS (
    SELECT *, CAST(invoice_total_amount - paid_before AS DECIMAL(18,2)) AS outstanding_before,
        concat_ws('; ',
            CASE WHEN payment_status <> 'paid' THEN 'status not paid' END,
            CASE WHEN invoice_status NOT IN ('posted', 'approved') THEN 'invoice not posted or approved' END,
            CASE WHEN blocked_flag = 1 THEN 'invoice blocked' END,
            CASE WHEN invoice_matching_status <> 'matched' THEN 'invoice not matched' END,
            CASE WHEN invoice_total_amount - paid_before <= 0 THEN 'no open balance' END,
            CASE WHEN payment_amount > invoice_total_amount - paid_before THEN 'exceeds open balance' END) AS reasons
    FROM cand
)
SELECT payment_id, invoice_id, paid_before, outstanding_before, reasons = '' AS admitted, reasons FROM reasoned"""
