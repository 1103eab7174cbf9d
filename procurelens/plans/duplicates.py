"""Invoices that a vendor probably sent twice."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurelens.functions.numeric import MONEY
from procurelens.sources.tables import as_tables

SAME = ("vendor_id", "invoice_currency")


def bins(value: Column, width: Decimal | int) -> Column:
    return F.floor(value / F.lit(width)).cast("long")


def within_tolerances(left: DataFrame, right: DataFrame, amount: Decimal, days: int) -> DataFrame:
    """Pairs whose totals and dates may both lie within the tolerances.

    Rows meet in bins of amount and date.  A left row lies in its own bin; a right
    row is put in every bin that its tolerances reach, so no pair is lost at an edge
    and none is found twice.  Bins are far wider than the tolerances, so few rows are
    put in more than one."""
    wide, long = 50 * max(amount, Decimal("0.01")), 4 * days + 1
    total, day = F.col("invoice_total_amount"), F.datediff("invoice_date", F.lit(date(1970, 1, 1)))
    left = left.withColumn("amount_bin", bins(total, wide)).withColumn("date_bin", bins(day, long))
    for name, value, tolerance, width in (("amount_bin", total, amount, wide), ("date_bin", day, days, long)):
        reached = F.sequence(bins(value - F.lit(tolerance), width), bins(value + F.lit(tolerance), width))
        right = right.withColumn(name, F.explode(reached))
    return paired(left, right, [*SAME, "amount_bin", "date_bin"])


def paired(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Each pair of different invoices with equal ``keys`` once, the smaller ID on the left."""
    match = [F.col(f"a.{k}") == F.col(f"b.{k}") for k in keys]
    return left.alias("a").join(right.alias("b"), [*match, F.col("a.invoice_id") < F.col("b.invoice_id")])


def likely_duplicate_invoices(
    source, root: str | None = None, amount_tolerance: Decimal = Decimal("0.01"), day_tolerance: int = 7
) -> DataFrame:
    """Pairs of invoices of one vendor and currency that share their number, or
    nearly their total and date, and whether both have been paid.

    Numbers are compared in lower case without white space, '/', '-' and '.'.
    """
    t = as_tables(source, root)
    number = F.regexp_replace(F.lower("invoice_number"), r"[\s\p{Z}/.-]", "")
    paid = t.payments.where("payment_status = 'paid'").select("invoice_id", F.lit(1).alias("paid")).distinct()
    invoices = (
        t.invoices.where((F.col("invoice_status") != "cancelled") & (F.col("invoice_total_amount") > 0))
        .select("invoice_id", *SAME, "invoice_date", "invoice_total_amount", F.nullif(number, F.lit("")).alias("number"))
        .join(paid, "invoice_id", "left")
    )
    same_number = F.coalesce(F.col("a.number") == F.col("b.number"), F.lit(False))
    close = (
        F.abs(F.col("a.invoice_total_amount") - F.col("b.invoice_total_amount")) <= F.lit(amount_tolerance)
    ) & (F.abs(F.datediff("a.invoice_date", "b.invoice_date")) <= day_tolerance)
    by_number = paired(invoices, invoices, [*SAME, "number"])
    by_amount = within_tolerances(invoices, invoices, amount_tolerance, day_tolerance).where(close & ~same_number)

    def flag(condition: Column) -> Column:
        return F.when(condition, 1).otherwise(0)

    columns = [
        F.col("a.invoice_id").alias("invoice_id"),
        F.col("b.invoice_id").alias("duplicate_invoice_id"),
        flag(same_number).alias("same_number_flag"),
        flag(close).alias("close_amount_flag"),
        flag((F.col("a.paid") == 1) & (F.col("b.paid") == 1)).alias("both_paid_flag"),
        F.least("a.invoice_total_amount", "b.invoice_total_amount").cast(MONEY).alias("amount_at_risk"),
    ]
    return by_number.select(*columns).unionByName(by_amount.select(*columns))
