"""Run parameters and purchasing policy.

The reporting date and the commitment period are plain parameters; the
defaults are the dates the reports are normally run with.  Policy maps are
small, fixed lookups (a handful of rows each) and become tiny DataFrames that
are safe to broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DecimalType, StringType, StructField, StructType


@dataclass(frozen=True)
class Params:
    reporting_date: date = date(2026, 3, 31)
    period_start: date = date(2026, 1, 1)
    period_end: date = date(2026, 3, 31)
    # Currencies that get their own column in the one-row headlines.
    headline_currencies: tuple[str, ...] = ("TRY", "EUR")
    # Currencies an extract may carry.
    allowed_currencies: tuple[str, ...] = ("TRY", "EUR")


DEFAULT_PARAMS = Params()

# Currency of each vendor country; a country not listed has no currency.
COUNTRY_CURRENCY: dict[str, str] = {
    "Turkiye": "TRY",
    "Germany": "EUR",
    "Italy": "EUR",
}

# Material groups and material types each vendor category may supply.
CATEGORY_RULES: dict[str, tuple[tuple[str, ...], tuple[str, ...]]] = {
    "raw material supplier": (("MG-001",), ("raw material",)),
    "packaging supplier": (("MG-002",), ("packaging",)),
    "mro supplier": (("MG-003", "MG-004"), ("spare part", "consumable", "service")),
    "service supplier": (("MG-004",), ("service", "consumable")),
}

# Purchasing group responsible for each material type.
TYPE_PURCHASING_GROUP: dict[str, str] = {
    "raw material": "PG-001",
    "packaging": "PG-002",
    "spare part": "PG-003",
    "consumable": "PG-003",
    "service": "PG-003",
}

# Allowed price bands around the standard price: (low factor, high factor, allowance).
REQUISITION_PRICE_BAND = ("0.95", "1.07", "0.02")
PO_PRICE_BAND = ("0.98", "1.04", "0.02")


@dataclass(frozen=True)
class Policy:
    country_currency: dict[str, str] = field(default_factory=lambda: dict(COUNTRY_CURRENCY))
    category_rules: dict = field(default_factory=lambda: dict(CATEGORY_RULES))
    type_purchasing_group: dict[str, str] = field(default_factory=lambda: dict(TYPE_PURCHASING_GROUP))
    # vendor_id -> price factor applied to the standard price of PO lines; a
    # vendor without an entry uses a factor of 1.
    vendor_price_factors: dict[str, str] = field(default_factory=dict)

    def country_currency_df(self, spark: SparkSession) -> DataFrame:
        schema = StructType([StructField("country", StringType()), StructField("country_currency", StringType())])
        return spark.createDataFrame(sorted(self.country_currency.items()), schema)

    def category_rules_df(self, spark: SparkSession) -> DataFrame:
        schema = StructType(
            [
                StructField("vendor_category", StringType()),
                StructField("allowed_groups", ArrayType(StringType())),
                StructField("allowed_types", ArrayType(StringType())),
            ]
        )
        rows = [(k, list(g), list(t)) for k, (g, t) in sorted(self.category_rules.items())]
        return spark.createDataFrame(rows, schema)

    def type_group_df(self, spark: SparkSession) -> DataFrame:
        schema = StructType(
            [StructField("material_type", StringType()), StructField("assigned_group_id", StringType())]
        )
        return spark.createDataFrame(sorted(self.type_purchasing_group.items()), schema)

    def vendor_factor_df(self, spark: SparkSession) -> DataFrame:
        from decimal import Decimal

        schema = StructType(
            [StructField("vendor_id", StringType()), StructField("price_factor", DecimalType(9, 4))]
        )
        rows = [(k, Decimal(str(v))) for k, v in sorted(self.vendor_price_factors.items())]
        return spark.createDataFrame(rows, schema)


DEFAULT_POLICY = Policy()
