"""Numbering rows 1, 2, … within a group without sending a group to one task.

``Window.partitionBy(group).orderBy(...)`` puts every row of a group into one
task.  When the group is a currency, a single task would sort most of the
table.  ``sequence_within`` instead range-partitions the rows on the full sort
key (group first), so a hot group is spread evenly over many partitions.  Each
row's position inside its partition is read off
``monotonically_increasing_id`` (partition index in the upper bits, record
number in the lower 33), and a small table of per-partition group counts
gives every partition its starting offset.  That table is copied to the rows, which
stay where they are and so keep their order.  The sorted rows are checkpointed
to the session's checkpoint directory so that both passes see the same
partitioning even after an executor is lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procurelens.sources.storage import checkpoint_dir

_PART = "__seq_part"
_ID = "__seq_id"
_N = "__seq_n"
_FIRST = "__seq_first"
_BEFORE = "__seq_before"


def checkpoint_dir_required(df: DataFrame) -> None:
    checkpoint_dir(df.sparkSession)


def sequence_within(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    name: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1, 2, … per ``group`` in ``order`` (which must end in a unique key).

    The rows come sorted by group, nulls first, and number."""
    checkpoint_dir_required(df)
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_key = [F.col(g).asc_nulls_first() for g in group] + list(order)
    ordered = (
        df.repartitionByRange(n, *sort_key)
        .sortWithinPartitions(*sort_key)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_ID, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # One row per (partition, group) present: at most partitions + groups rows.
    keys = [f"__seq_g{i}" for i in range(len(group))]
    counts = ordered.groupBy(
        F.col(_PART).alias("__seq_p"), *[F.col(g).alias(k) for g, k in zip(group, keys)]
    ).agg(F.count(F.lit(1)).alias(_N), F.min(_ID).alias(_FIRST))
    earlier = Window.partitionBy(*keys).orderBy("__seq_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn(_BEFORE, F.coalesce(F.sum(_N).over(earlier), F.lit(0)))
    join_cond = [F.col(_PART) == F.col("__seq_p")] + [
        F.col(g).eqNullSafe(F.col(k)) for g, k in zip(group, keys)
    ]
    joined = ordered.join(F.broadcast(offsets), join_cond, "inner")
    return joined.select(
        *df.columns,
        (F.col(_BEFORE) + (F.col(_ID) - F.col(_FIRST)) + 1).cast("long").alias(name),
    )
