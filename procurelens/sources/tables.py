"""Loading the twelve tables as DataFrames.

``Tables`` is a lazy bundle: each property is a DataFrame over one table read
under its fixed schema, so column pruning and filter pushdown reach the scan.
Nothing is cached or collected here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.sources.schemas import TABLE_NAMES, TABLES

MASTER_TABLES = ("vendor_master", "materials")


def table_location(root: str, name: str, fmt: str = "parquet") -> str:
    """Where table ``name`` lives under ``root``: one file or folder per table."""
    return f"{root.rstrip('/')}/{name}.{fmt}"


def read_table(
    spark: SparkSession,
    root: str,
    name: str,
    fmt: str = "parquet",
    apply_defaults: bool = False,
) -> DataFrame:
    """Read one table under its fixed schema.

    With ``apply_defaults`` the file's own columns are inspected first and a
    column missing from the file takes its documented default; a null that is
    present in the file stays null.  Without it, a missing column reads as null.
    """
    spec = TABLES[name]
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    location = table_location(root, name, fmt)
    if not apply_defaults:
        return reader.schema(spec.schema).load(location)
    present = set(spark.read.format(fmt).options(**({"header": "true"} if fmt == "csv" else {})).load(location).columns)
    stored = reader.schema(spec.schema).load(location)
    cols = []
    for c in spec.columns:
        if c.name in present or c.default is None:
            cols.append(F.col(c.name).cast(c.dtype).alias(c.name))
        else:
            cols.append(F.lit(c.default).cast(c.dtype).alias(c.name))
    return stored.select(*cols)


class Tables:
    """The procure-to-pay tables of one snapshot.

    Build it from a folder (``Tables(spark, root)``) or from DataFrames that
    are already in hand (``Tables.from_frames(spark, {...})``).
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        fmt: str = "parquet",
        frames: dict[str, DataFrame] | None = None,
        apply_defaults: bool = False,
    ):
        self.spark = spark
        self.root = root
        self.fmt = fmt
        self.apply_defaults = apply_defaults
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._derived: dict[str, DataFrame] = {}

    def derived(self, key: str, build) -> DataFrame:
        """A derived frame shared by every job built on this bundle.

        The first request builds it; later requests get the same DataFrame,
        so one plan that uses it twice can reuse its exchanges, and a job
        that materialises it once (``preload``) serves every report from the
        written copy."""
        if key not in self._derived:
            self._derived[key] = build()
        return self._derived[key]

    def preload(self, key: str, frame: DataFrame) -> None:
        """Serve derived frame ``key`` from ``frame`` (e.g. a written copy)."""
        self._derived[key] = frame

    def copy(self) -> "Tables":
        """The same tables and derived frames, to which a job can add its own."""
        other = Tables(self.spark, self.root, self.fmt, self._frames, self.apply_defaults)
        other._derived = dict(self._derived)
        return other

    def replaced(self, **frames: DataFrame) -> "Tables":
        """The same tables but for ``frames``; derived frames are built anew."""
        return Tables(self.spark, self.root, self.fmt, self._frames | frames, self.apply_defaults)

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> "Tables":
        """Bundle DataFrames, conforming each to its table's schema and column order."""
        conformed = {}
        for name, df in frames.items():
            spec = TABLES[name]
            conformed[name] = df.select(*[F.col(c.name).cast(c.dtype).alias(c.name) for c in spec.columns])
        return cls(spark, None, frames=conformed)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None:
                raise KeyError(f"table {name} was not supplied")
            self._frames[name] = read_table(self.spark, self.root, name, self.fmt, self.apply_defaults)
        return self._frames[name]

    def keyed(self, name: str) -> DataFrame:
        """A table that grows with the business, for a join by its key.

        Spark judges a table by its compressed files and the columns read.  The IDs of
        millions of orders then look small enough to be copied to the driver and to every
        executor, where they take fifty times that room.  The hint has them sorted and
        merged instead.  Vendors and materials are left to Spark's choice."""
        rows = self.table(name)
        return rows if name in MASTER_TABLES else rows.hint("merge")

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name)

    def names(self) -> tuple[str, ...]:
        return TABLE_NAMES

    @property
    def vendor_master(self) -> DataFrame:
        return self.table("vendor_master")

    @property
    def materials(self) -> DataFrame:
        return self.table("materials")

    @property
    def requisition_lines(self) -> DataFrame:
        return self.table("requisition_lines")

    @property
    def purchase_orders(self) -> DataFrame:
        return self.table("purchase_orders")

    @property
    def purchase_order_items(self) -> DataFrame:
        return self.table("purchase_order_items")

    @property
    def goods_receipts(self) -> DataFrame:
        return self.table("goods_receipts")

    @property
    def invoices(self) -> DataFrame:
        return self.table("invoices")

    @property
    def invoice_items(self) -> DataFrame:
        return self.table("invoice_items")

    @property
    def payments(self) -> DataFrame:
        return self.table("payments")

    @property
    def project_tasks(self) -> DataFrame:
        return self.table("project_tasks")

    @property
    def change_requests(self) -> DataFrame:
        return self.table("change_requests")

    @property
    def data_quality_issues(self) -> DataFrame:
        return self.table("data_quality_issues")

    @property
    def receipts(self) -> DataFrame:
        """Goods receipts with re-sent copies removed.

        A receipt keyed in twice arrives as two rows equal in every column; it
        counts once.  The rows are hash-partitioned on (PO item, receipt date)
        before the de-duplication, so the distinct, the per-day running sums
        and the per-day totals built on top all share one shuffle, and a PO
        item with very many receipts is still spread over its receipt days.
        """
        return self.goods_receipts.repartition("po_item_id", "receipt_date").dropDuplicates()


def as_tables(source, root: str | None = None) -> Tables:
    """Accept a ``Tables`` bundle, or a SparkSession plus the folder of the tables."""
    if isinstance(source, Tables):
        return source
    if isinstance(source, SparkSession):
        if root is None:
            raise ValueError("a folder of tables is required with a SparkSession")
        return Tables(source, root)
    raise TypeError(f"expected Tables or SparkSession, got {type(source).__name__}")
