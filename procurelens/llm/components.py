"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.llm.stored import stored


def connected(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b), the root being the
    smallest node reachable.

    Each round takes the smallest label among a node's neighbours and then the
    label of that label, so the rounds grow with the logarithm of the longest
    chain.  Labels only ever fall, so an unchanged sum ends the loop; it is the
    one figure that reaches the driver.  Links of a node or root that many rows
    share are joined from stored tables, where adaptive execution splits them.

    ``links`` is evaluated once: links that are only some of those possible may
    come out differently each time, and both directions must be of the same ones.
    """
    real = stored(spark, links.where("a <> b"), "links")
    both = stored(spark, real.union(real.select("b", "a")).distinct(), "both-ways")
    labels = stored(
        spark,
        both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("root")),
        "labels",
    )
    total = None
    while True:
        now = labels.agg(F.sum(F.col("root").cast("decimal(38,0)"))).first()[0]
        if now == total:
            return labels
        total = now
        near = both.join(labels, both.b == labels.node).select(F.col("a").alias("node"), "root")
        lower = near.union(labels).groupBy("node").agg(F.min("root").alias("root"))
        onward = labels.select(F.col("node").alias("root"), F.col("root").alias("further"))
        labels = stored(
            spark,
            lower.join(onward, "root", "left").select("node", F.least("root", "further").alias("root")),
            "labels",
        )
