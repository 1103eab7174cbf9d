"""How likely open purchase order items are to arrive soon, learned from earlier ones."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procurelens.functions.numeric import QUANTITY, utc_day
from procurelens.functions.predicates import active_item
from procurelens.params import DEFAULT_PARAMS, Params
from procurelens.sources.tables import as_tables

DAYS_PER_CLASS = 5
LONGEST = 120
DOUBT = 10


def open_item_arrival_forecast(
    source, root: str | None = None, p: Params = DEFAULT_PARAMS, horizon_days: int = 30, looks_back: int = 3
) -> DataFrame:
    """Per open PO item: the chance that it is complete ``horizon_days`` after the
    reporting date.

    The same question is asked of the items that were open ``horizon_days`` ago, twice
    as long ago, and so on, where receipts entered since give the answer.  Items are
    classed by how many days they are past their planned date, or before it, and by
    whether anything of them has arrived; an item's chance is the share of its class that
    came true.  Small classes lean towards the share of all, as if ``DOUBT`` more of
    their items had arrived at that rate.  Nothing entered after the reporting date is
    used.  All dates are counted in one pass over the receipts.
    """
    t = as_tables(source, root)
    dates = [p.reporting_date - timedelta(horizon_days * k) for k in range(looks_back + 1)]
    entered, accepted = utc_day(F.col("entered_at")), F.col("accepted_quantity")

    def total(condition: Column, name: str) -> Column:
        return F.sum(F.when(condition, accepted).otherwise(0)).alias(name)

    sums = []
    for k, day in enumerate(dates):
        sums.append(total(entered <= F.lit(day), f"known_{k}"))
        sums.append(total(F.col("receipt_date") <= F.lit(day + timedelta(horizon_days)), f"later_{k}"))
    receipts = (
        t.receipts.where((F.col("receipt_status") == "posted") & (entered <= F.lit(p.reporting_date)))
        .groupBy("po_item_id")
        .agg(*sums)
    )
    items = (
        t.purchase_order_items.where("planned_delivery_date IS NOT NULL")
        .join(t.keyed("purchase_orders").select("po_id", "po_created_date", "po_lifecycle_status"), "po_id")
        .where(active_item())
        .join(receipts, "po_item_id", "left")
    )
    asked = F.array(
        *[
            F.struct(
                F.lit(k).alias("look"),
                F.lit(day).alias("as_of"),
                F.coalesce(f"known_{k}", F.lit(0)).alias("known"),
                F.coalesce(f"later_{k}", F.lit(0)).alias("later"),
            )
            for k, day in enumerate(dates)
        ]
    )
    late = F.datediff("as_of", "planned_delivery_date")
    rows = (
        items.select("po_item_id", "ordered_quantity", "planned_delivery_date", "po_created_date", F.inline(asked))
        .where((F.col("po_created_date") <= F.col("as_of")) & (F.col("known") < F.col("ordered_quantity")))
        .withColumn("days_class", F.greatest(F.lit(-LONGEST), F.least(F.lit(LONGEST), late)))
        .withColumn("days_class", F.floor(F.col("days_class") / DAYS_PER_CLASS))
        .withColumn("begun", F.col("known") > 0)
    )
    past = (
        rows.where("look > 0")
        .groupBy("days_class", "begun")
        .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("later") >= F.col("ordered_quantity"), 1)).alias("arrived"))
    )
    most = LONGEST // DAYS_PER_CLASS
    classes = t.spark.range(-most, most + 1).select(
        F.col("id").alias("days_class"), F.explode(F.array(F.lit(True), F.lit(False))).alias("begun")
    )
    everything = Window.partitionBy()  # over the classes, of which there are about a hundred
    share = F.coalesce(F.sum("arrived").over(everything) / F.sum("n").over(everything), F.lit(0.5))
    arrived, n = (F.coalesce(c, F.lit(0)) for c in ("arrived", "n"))
    chances = classes.join(past, ["days_class", "begun"], "left").select(
        "days_class", "begun", ((arrived + share * DOUBT) / (n + DOUBT)).alias("arrival_probability")
    )
    return (
        rows.where("look = 0")
        .join(chances, ["days_class", "begun"])
        .select(
            "po_item_id",
            (F.col("ordered_quantity") - F.col("known")).cast(QUANTITY).alias("open_quantity"),
            "arrival_probability",
        )
    )
