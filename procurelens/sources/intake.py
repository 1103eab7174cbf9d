"""Taking in tables delivered as text.

A value is checked while it is still text, because a cast would turn a malformed
date into a null that no later check can tell from a missing one.  A row with a
malformed value is set aside whole and as delivered; all others are written as
typed tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType

from procurelens.sources.schemas import TABLES


def malformed(name: str, kind: object) -> Column | None:
    """Whether a text value cannot stand for its type; null passes, and so do other types."""
    value = F.col(name)
    if isinstance(kind, DateType):
        good = value.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & value.try_cast("date").isNotNull()
    elif isinstance(kind, DecimalType):
        good = value.rlike(r"^-?[0-9]+(\.[0-9]+)?\z")
    else:
        return None
    return value.isNotNull() & ~good


def take_in_text(tables: dict[str, DataFrame], target: str) -> DataFrame:
    """Check text tables and write them under ``target``: ``accepted/NAME.parquet``
    with the table's types, ``quarantined/NAME.parquet`` as delivered.

    Returns one row per malformed value: table_name, record_key, column_name and
    raw_value."""
    reports = []
    for name, rows in tables.items():
        spec = TABLES[name]
        checks = {c.name: malformed(c.name, c.dtype) for c in spec.columns}
        faults = [
            F.when(bad, F.struct(F.lit(column).alias("column_name"), F.col(column).alias("raw_value")))
            for column, bad in checks.items()
            if bad is not None
        ]
        found = F.array_compact(F.array(*faults)) if faults else F.array()
        marked = rows.withColumn("_faults", found)
        typed = [F.col(c.name).cast(c.dtype).alias(c.name) for c in spec.columns]
        marked.where(F.size("_faults") == 0).select(*typed).write.parquet(f"{target}/accepted/{name}.parquet")
        aside = f"{target}/quarantined/{name}.parquet"
        marked.where(F.size("_faults") > 0).write.parquet(aside)
        if faults:
            held = rows.sparkSession.read.parquet(aside)
            reports.append(
                held.select(F.lit(name).alias("table_name"), F.col(spec.key).alias("record_key"), F.inline("_faults"))
            )
    return reduce(DataFrame.union, reports).distinct()
