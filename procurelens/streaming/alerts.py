"""Alerts for PO items whose planned delivery date passes without the full quantity.

Every item has a small state: what was ordered, what has been accepted so far, and the
end of its planned day, for the earliest of which its bucket of items has a timer.  The clock is the latest entry time in the feed,
so an alert fires as soon as anything newer has been entered anywhere, with or without
a further receipt of the item.  State, timers and written alerts are committed together
with the position in the feed; a restarted stream repeats and loses nothing.

Receipts must come in order of entry, give or take ``TOLERANCE``.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from procurelens.functions.numeric import QUANTITY
from procurelens.functions.predicates import active_item
from procurelens.sources.tables import Tables
from procurelens.streaming.feeds import file_stream

TOLERANCE = "1 hour"
WAITING, LATE, DONE = range(3)
DAY_MICROS = 86_400_000_000
# Calling Python takes milliseconds, so items share their calls and state by the hash of
# their ID.  A checkpoint is bound to this number.
BUCKETS = 1024
ITEM = "po_item_id string, ordered long, deadline long, at timestamp"
# Quantities are whole thousandths, times are microseconds since 1970.  An event has a
# missing quantity, a time of clearing, or both; the other is 0.
STATE = (
    "po_item_id array<string>, ordered array<long>, deadline array<long>, accepted array<long>, stage array<int>"
)
EVENT = "po_item_id string, missing long, cleared long"


def watched_items(t: Tables, until: date) -> DataFrame:
    """Active PO items planned for delivery up to ``until``, with the columns of their orders."""
    orders = t.keyed("purchase_orders").select("po_id", "vendor_id", "po_created_date", "po_lifecycle_status")
    return t.purchase_order_items.join(orders, "po_id").where(
        active_item() & (F.col("planned_delivery_date") <= F.lit(until))
    )


def item_feed(items: DataFrame, published_at: Column) -> DataFrame:
    """Rows of the item feed.  Like an entry, ``published_at`` moves the clock."""
    return items.select(
        "po_item_id",
        (F.col("ordered_quantity") * 1000).cast("long").alias("ordered"),
        ((F.unix_date("planned_delivery_date") + 1).cast("long") * DAY_MICROS).alias("deadline"),
        published_at.cast("timestamp").alias("at"),
    )


def clock_row(spark: SparkSession, at: str) -> DataFrame:
    """A row for the item feed that moves only the clock, for a feed that has gone quiet."""
    return spark.createDataFrame([(None, None, None)], "po_item_id string, ordered long, deadline long").withColumn(
        "at", F.lit(at).cast("timestamp")
    )


def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take in what has been entered for the items of one bucket, and report which become
    late and which late ones are complete."""
    items = {item: values for item, *values in zip(*state.get, strict=True)} if state.exists else {}
    entries: dict[str, dict[int, int]] = {}
    for batch in [] if state.hasTimedOut else batches:
        batch = batch[batch["po_item_id"].notna()]
        for item, ordered, deadline in batch.loc[batch["deadline"].notna(), ["po_item_id", "ordered", "deadline"]].itertuples(index=False):
            items.setdefault(item, [None, None, 0, WAITING])[:2] = int(ordered), int(deadline)
        for item, micros, quantity in batch.loc[batch["accepted"].notna(), ["po_item_id", "micros", "accepted"]].itertuples(index=False):
            items.setdefault(item, [None, None, 0, WAITING])
            of_item = entries.setdefault(item, {})
            of_item[int(micros)] = of_item.get(int(micros), 0) + int(quantity)
    clock = state.getCurrentWatermarkMs() * 1000
    events, timers = [], []
    for item, values in items.items():
        ordered, deadline, accepted, stage = values
        missing = cleared = 0
        for micros in [*sorted(entries.get(item, ())), None]:
            # After the last entry, the clock alone may have passed the deadline.
            if stage == WAITING and deadline is not None and (clock if micros is None else micros) >= deadline:
                stage = LATE if accepted < ordered else DONE
                missing = ordered - accepted if stage == LATE else 0
            if micros is not None:
                accepted += entries[item][micros]
                if stage == LATE and accepted >= ordered:
                    stage, cleared = DONE, micros
        values[2:] = accepted, stage
        if stage == WAITING and deadline is not None:
            timers.append(deadline)
        if missing or cleared:
            events.append((item, missing, cleared))
    state.update(tuple(map(list, zip(*[(item, *values) for item, values in items.items()], strict=True))) or ([],) * 5)
    if timers:
        state.setTimeoutTimestamp(min(timers) // 1000)
    if events:
        yield pd.DataFrame(events, columns=["po_item_id", "missing", "cleared"])


def run_overdue_alerts_stream(
    spark: SparkSession,
    receipts: str,
    items: str,
    checkpoint: str,
    output: str,
    max_files: int | None = None,
    available_now: bool = True,
):
    """Start the stream of alerts; returns the StreamingQuery.

    ``items`` is a feed of ``item_feed`` rows, each delivered before its planned date.
    Posted receipts count, each once, by their time of entry."""
    micros = F.unix_micros("at")
    entered = (
        file_stream(spark, receipts, "goods_receipts", max_files)
        .where("receipt_status = 'posted'")
        .dropDuplicates(["goods_receipt_id"])
        .select(
            "po_item_id",
            F.lit(None).cast("long").alias("ordered"),
            F.lit(None).cast("long").alias("deadline"),
            F.col("entered_at").alias("at"),
            (F.col("accepted_quantity") * 1000).cast("long").alias("accepted"),
        )
    )
    known = spark.readStream.schema(ITEM).parquet(items).withColumn("accepted", F.lit(None).cast("long"))
    events = (
        entered.unionByName(known)
        .withColumn("micros", micros)
        .withWatermark("at", TOLERANCE)
        .withColumn("bucket", F.pmod(F.xxhash64("po_item_id"), F.lit(BUCKETS)))
        .groupBy("bucket")
        .applyInPandasWithState(follow, EVENT, STATE, "append", GroupStateTimeout.EventTimeTimeout)
    )
    writer = events.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint)
    return writer.trigger(**({"availableNow": True} if available_now else {"processingTime": "1 minute"})).start()


def overdue_alerts_table(items: DataFrame, output: str) -> DataFrame:
    """The alerts written so far, with their items; ``cleared_at`` is the entry time that
    completed the quantity."""
    events = items.sparkSession.read.schema(EVENT).parquet(output)
    alerts = events.groupBy("po_item_id").agg(F.max("missing").alias("missing"), F.max("cleared").alias("cleared"))
    return items.join(alerts, "po_item_id").select(
        "po_item_id",
        "po_id",
        "vendor_id",
        "planned_delivery_date",
        (F.col("missing") / F.lit(1000)).cast(QUANTITY).alias("missing_quantity"),
        F.timestamp_micros(F.nullif("cleared", F.lit(0))).alias("cleared_at"),
    )
