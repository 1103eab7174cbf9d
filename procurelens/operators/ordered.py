"""Running values over long groups, without sending a group to one task.

A window over a group needs all its rows in one task.  Here the rows are range
partitioned on their full sort key, so a busy group is spread over many
partitions, and the window runs inside each of them.  What earlier partitions
pass on to the next is one row per partition and group; only groups that a
partition's edge cuts have any.  The partitioned rows are checkpointed, so that
both steps see the same partitions even after an executor is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from procurelens.sources.storage import checkpoint_dir

PART = "_part"


def in_parts(df: DataFrame, group: Sequence[str], order: Sequence[str]) -> DataFrame:
    """``df`` with ``_part``, the number of its range of (group, order).

    ``order`` must name each row of a group, or equal rows may come in any order."""
    checkpoint_dir(df.sparkSession)
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *group, *order).withColumn(PART, F.spark_partition_id()).checkpoint()


def within_part(group: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(PART, *group).orderBy(*order)


def with_carried(
    parts: DataFrame, group: Sequence[str], name: str, value: Column, over: Callable[[str], Column]
) -> DataFrame:
    """``parts`` with ``name``: ``over`` applied to the ``value`` of every earlier part of
    the group, and null where there is none.

    Only the first group of a part can have begun earlier, so what is joined has at most
    one row per part and is copied to the rows, which stay where they are."""
    keys = [f"_key{k}" for k in range(len(group))]
    each = parts.groupBy(F.col(PART).alias("_of"), *[F.col(g).alias(k) for g, k in zip(group, keys, strict=True)]).agg(
        value.alias("_value")
    )
    earlier = Window.partitionBy(*keys).orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    cut = each.withColumn(name, over("_value").over(earlier)).where(F.col(name).isNotNull()).drop("_value")
    same = [F.col(PART) == F.col("_of"), *[F.col(g).eqNullSafe(F.col(k)) for g, k in zip(group, keys, strict=True)]]
    return parts.join(F.broadcast(cut), same, "left").drop("_of", *keys)


def running_total(parts: DataFrame, group: Sequence[str], order: Sequence[str], value: str, name: str) -> DataFrame:
    """``parts`` with ``name``, the sum of ``value`` over the group up to and with each row."""
    rows = with_carried(parts, group, "_before", F.sum(value), F.sum)
    own = F.sum(value).over(within_part(group, order).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return rows.withColumn(name, own + F.coalesce("_before", F.lit(0))).drop("_before")
