"""Exact rounding, rates and means as Column expressions.

Percentages and means are published with one decimal place, rounded half
away from zero.  They are computed with integer arithmetic so that no double
or intermediate decimal rounding can move a value across a half boundary,
whatever the size of the counts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)
QUANTITY = DecimalType(18, 3)
# Sums of cents over any number of rows, with room for a factor of 2,000.
WHOLE = DecimalType(30, 0)


def _floor_div(a: Column, b: Column) -> Column:
    """Floor of a / b for a >= 0 and b > 0, exact for decimals of up to 38 digits."""
    return F.call_function("div", a, F.when(b > 0, b))


def rate_pct(numerator: Column, denominator: Column) -> Column:
    """round(100 * n / d, 1) half up as a double; null when d is 0 or null."""
    n = numerator.cast(WHOLE)
    d = denominator.cast(WHOLE)
    tenths = _floor_div(n * 2000 + d, d * 2)
    return F.when(d > 0, tenths / F.lit(10.0)).cast("double")


def mean_1dp(total: Column, count: Column, scale: int = 1) -> Column:
    """Mean of values whose sum is ``total / scale`` (an integer), to 1 place.

    Rounds half away from zero; null when ``count`` is 0 or null.  ``scale``
    lets decimal sums be passed as integers (e.g. cents with ``scale=100``).
    """
    t = total.cast(WHOLE)
    c = count.cast(WHOLE) * F.lit(scale)
    tenths = _floor_div(F.abs(t) * 20 + c, c * 2)
    signed = F.when(t < 0, -tenths).otherwise(tenths)
    return F.when(count.cast("long") > 0, signed / F.lit(10.0)).cast("double")


def round_money(value: Column) -> Column:
    """Round a decimal to cents, half up, as decimal(18,2)."""
    return F.round(value, 2).cast(MONEY)


def sum_money(value: Column) -> Column:
    return F.sum(value).cast(MONEY)


def sum_quantity(value: Column) -> Column:
    return F.sum(value).cast(QUANTITY)


def count_where(condition: Column) -> Column:
    """Number of rows where ``condition`` is true, as bigint (0 on no rows)."""
    return F.count(F.when(condition, F.lit(1))).cast("long")


def sum_where(condition: Column, value: Column) -> Column:
    """Sum of ``value`` over rows where ``condition`` holds: 0 when rows exist
    but none qualifies, null when there are no rows at all."""
    return F.sum(F.when(condition, value).otherwise(F.lit(0)))


def days_between(later: Column, earlier: Column) -> Column:
    """later − earlier in whole days (null if either is null)."""
    return F.datediff(later, earlier).cast("int")


def utc_day(at: Column) -> Column:
    """The day of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(at) / 86400).cast("int"))


def rate_pct_sql(n: str, d: str) -> str:
    """SQL (DuckDB) for round(100 * n / d, 1) half up, null when d is 0."""
    return f"(CASE WHEN ({d}) > 0 THEN CAST((2000 * ({n}) + ({d})) // (2 * ({d})) AS DOUBLE) / 10 END)"


def mean_1dp_sql(total: str, count: str, scale: int = 1) -> str:
    """SQL (DuckDB) for the mean total / count to 1 place, half away from zero."""
    c = f"(({count}) * {scale})"
    q = f"((20 * abs({total}) + {c}) // (2 * {c}))"
    return f"(CASE WHEN ({count}) > 0 THEN CAST(sign({total}) * {q} AS DOUBLE) / 10 END)"
