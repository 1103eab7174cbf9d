"""What changed between two deliveries of the tables.

A delivery is stored in branches: the rows of a table by the hash of their key.
Beside them lies a tree of digests, one per branch and, summed up, one per table.
Two deliveries are compared from the top: tables with equal digests are passed
over, then branches with equal digests, and only the branches left are read.  So
the work follows the number of branches that changed, not the size of the tables.

Of those branches, only hashes of the rows are moved between tasks to find the
records that differ.  Whole rows are moved for these records alone.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.operators.constraints import union_all
from procurelens.sources.schemas import TABLES
from procurelens.sources.tables import Tables

DIGESTS = "_digests.parquet"
BRANCH = "_branch"
#: Bits that mark the keys of changed records, 8 MB in all however large the tables are.
MARKS = 2**26


def row_hash(columns: Iterable[str]) -> Column:
    """A hash of all values of a row, which tells a null from any value."""
    columns = list(columns)
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    return F.xxhash64(*columns, nulls)


def store_delivery(t: Tables, folder: str, branches: int = 64) -> None:
    """Write the twelve tables with their digests to ``folder``, which must be new.

    Rows are written by the tasks that read them.  Copies stay as they were sent; rows
    equal in every column count as one record when deliveries are compared.
    ``branches`` must be equal for deliveries that are to be compared."""
    spark = t.spark
    digests = []
    for name, spec in TABLES.items():
        columns = [c.name for c in spec.columns]
        path = f"{folder}/{name}.parquet"
        branch = F.pmod(F.xxhash64(columns[0]), F.lit(branches)).cast("int")
        rows = t.table(name).select(*columns).withColumn(BRANCH, branch)
        rows.write.partitionBy(BRANCH).option("compression", "zstd").parquet(path)
        stored = spark.read.schema(rows.schema).parquet(path)
        hashes = row_hash(columns)
        digests.append(
            stored.groupBy(F.lit(name).alias("table_name"), BRANCH).agg(
                F.count(F.lit(1)).alias("records"),
                F.bit_xor(hashes).alias("mixed"),
                F.sum(hashes.cast("decimal(38,0)")).alias("total"),
            )
        )
    union_all(digests).coalesce(1).write.parquet(f"{folder}/{DIGESTS}")


def changed_branches(spark: SparkSession, earlier: str, later: str) -> dict[str, list[int]]:
    """The branches of each table that differ, if only in the number of copies of a row;
    at most all branches of all tables."""
    parts = ("records", "mixed", "total")
    old, new = (spark.read.parquet(f"{folder}/{DIGESTS}") for folder in (earlier, later))

    def differing(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
        pairs = old.alias("a").join(new.alias("b"), keys, "full")
        alike = F.lit(True)
        for part in parts:
            alike = alike & F.col(f"a.{part}").eqNullSafe(F.col(f"b.{part}"))
        return pairs.where(~alike).select(*keys)

    def tables(digests: DataFrame) -> DataFrame:
        sums = [F.sum("records"), F.bit_xor("mixed"), F.sum("total")]
        return digests.groupBy("table_name").agg(*[s.alias(p) for s, p in zip(sums, parts, strict=True)])

    changed = differing(tables(old), tables(new), ["table_name"])
    old, new = (d.join(changed, "table_name", "left_semi") for d in (old, new))
    found: dict[str, list[int]] = {}
    for row in differing(old, new, ["table_name", BRANCH]).collect():
        found.setdefault(row.table_name, []).append(row[BRANCH])
    return found


def of_changed_records(old: DataFrame, new: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of both sides whose key has a row that the other side lacks.

    The keys are marked in a bitmap that every task gets.  Some keys share a bit with a
    changed one, so a few unchanged records stay too."""
    key = F.xxhash64(old.columns[0])
    hashes = [
        rows.select(key.alias("key"), row_hash(rows.columns).alias("row"), F.lit(side).alias("side"))
        for side, rows in ((1, old), (2, new))
    ]
    one_sided = hashes[0].union(hashes[1]).repartition("key", "row").groupBy("key", "row").agg(F.bit_or("side").alias("sides"))
    mark = F.pmod("key", F.lit(MARKS))
    marks = (
        one_sided.where("sides < 3")
        .groupBy(F.bitmap_bucket_number(mark).alias("_bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(mark)).alias("_marks"))
    )
    own = F.pmod(key, F.lit(MARKS))
    marked = F.expr("getbit(cast(conv(hex(substring(_marks, cast(_bit div 8 as int) + 1, 1)), 16, 10) as int), cast(_bit % 8 as int)) = 1")

    def changed(rows: DataFrame) -> DataFrame:
        placed = rows.withColumns({"_bucket": F.bitmap_bucket_number(own), "_bit": F.bitmap_bit_position(own)})
        return placed.join(F.broadcast(marks), "_bucket").where(marked).select(*rows.columns)

    return changed(old), changed(new)


def table_changes(spark: SparkSession, earlier: str, later: str, name: str, branches: list[int]) -> DataFrame:
    """The records of one table that differ, with their new values.

    ``_change`` is 'inserted', 'deleted' or 'updated'; ``_changed_columns`` names the
    unlike columns of updated records.  Deleted records keep their old values."""
    columns = [c.name for c in TABLES[name].columns]
    key, *rest = columns

    def read(folder: str) -> DataFrame:
        return spark.read.parquet(f"{folder}/{name}.parquet").where(F.col(BRANCH).isin(branches)).select(*columns)

    old, new = (
        rows.repartition(key).dropDuplicates().withColumn("here", F.lit(True)).alias(side)
        for side, rows in zip(("old", "new"), of_changed_records(read(earlier), read(later)), strict=True)
    )
    unlike = F.array_compact(
        F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in rest])
    )
    both = F.col("old.here") & F.col("new.here")
    change = F.when(F.col("old.here").isNull(), "inserted").when(F.col("new.here").isNull(), "deleted").otherwise("updated")
    return (
        old.join(new, F.col(f"old.{key}") == F.col(f"new.{key}"), "full")
        .where(~F.coalesce(both, F.lit(False)) | (F.size(unlike) > 0))
        .select(
            change.alias("_change"),
            F.when(both, F.array_join(unlike, ",")).alias("_changed_columns"),
            *[F.when(F.col("new.here"), F.col(f"new.{c}")).otherwise(F.col(f"old.{c}")).alias(c) for c in columns],
        )
    )


def snapshot_changes(spark: SparkSession, earlier: str, later: str, target: str) -> DataFrame:
    """One row per record that differs between two stored deliveries.

    The records with their new values are written to ``target``, one table each, for
    jobs that handle only what changed (see ``with_changes``)."""
    found = []
    for name, branches in sorted(changed_branches(spark, earlier, later).items()):
        path = f"{target.rstrip('/')}/{name}.parquet"
        table_changes(spark, earlier, later, name, branches).write.option("compression", "zstd").parquet(path)
        key = F.col(TABLES[name].columns[0].name).cast("string").alias("record_key")
        found.append(
            spark.read.parquet(path).select(
                F.lit(name).alias("table_name"),
                key,
                F.col("_change").alias("change_type"),
                F.col("_changed_columns").alias("changed_columns"),
            )
        )
    if not found:
        return spark.createDataFrame([], "table_name string, record_key string, change_type string, changed_columns string")
    return union_all(found)


def with_changes(rows: DataFrame, changes: DataFrame) -> DataFrame:
    """A table of the earlier delivery, brought up to the later one."""
    key = rows.columns[0]
    kept = rows.join(changes.select(key), key, "left_anti").select(*rows.columns)
    return kept.unionByName(changes.where("_change <> 'deleted'").select(*rows.columns))
