"""Supplier delivery performance: on-time-in-full and receipt timing.

Population: DUE items, i.e. active PO items planned for delivery on or before
the reporting date.  Vendor roll-ups aggregate partially on the map side, so
a vendor holding a large share of all orders costs no more than any other.
Ranks and the all-vendor rate are taken over the vendor aggregate, whose size
is bounded by the vendor master.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procurelens.functions.numeric import QUANTITY, count_where, mean_1dp, rate_pct
from procurelens.functions.predicates import due_item
from procurelens.operators.fulfillment import ordered_items, po_lines
from procurelens.params import DEFAULT_PARAMS, Params
from procurelens.sources.tables import Tables, as_tables
from procurelens.functions.numeric import mean_1dp_sql, rate_pct_sql


def due_items(t: Tables, p: Params) -> DataFrame:
    """DUE PO items with their vendor and planned date (no receipt work needed)."""
    return ordered_items(t).where("po_found").filter(due_item(p))


def receipt_events(t: Tables, p: Params) -> DataFrame:
    """Posted receipts of DUE items dated on or before the reporting date."""
    return t.derived(f"receipt_events_{p.reporting_date}", lambda: _build_receipt_events(t, p))


def _build_receipt_events(t: Tables, p: Params) -> DataFrame:
    receipts = t.receipts.filter(
        (F.col("receipt_status") == "posted") & (F.col("receipt_date") <= F.lit(p.reporting_date))
    ).select("po_item_id", "receipt_date")
    due = due_items(t, p).select("po_item_id", "vendor_id", "planned_delivery_date")
    events = receipts.join(due, "po_item_id", "inner")
    late_days = F.datediff("receipt_date", "planned_delivery_date")
    return events.withColumn("on_time", F.col("receipt_date") <= F.col("planned_delivery_date")).withColumn(
        "late_days", F.when(~F.col("on_time"), late_days)
    )


def _vendor_names(t: Tables) -> DataFrame:
    return t.vendor_master.select("vendor_id", "vendor_name")


def supplier_otif(source, root: str | None = None, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """Per vendor: OTIF rate of its DUE items, late and unfulfilled counts, rank.

    Ranked 1, 2, … by the unrounded OTIF rate (highest first), then fewest
    unfulfilled items, then vendor ID.  ``overall_otif_rate_pct`` is the rate
    over all vendors' DUE items, repeated on every row.
    """
    t = as_tables(source, root)
    lines = po_lines(t).filter(due_item(p))
    status = F.col("delivery_performance_status")
    late = status == "late in full"
    late_days = F.when(late, F.datediff("fulfillment_date", "planned_delivery_date"))
    per_vendor = lines.groupBy("vendor_id").agg(
        F.count(F.lit(1)).cast("long").alias("eligible_due_item_count"),
        count_where(status == "on time in full").alias("otif_item_count"),
        count_where(late).alias("late_in_full_item_count"),
        count_where(status == "not fulfilled").alias("not_fulfilled_item_count"),
        F.sum("open_quantity").cast(QUANTITY).alias("open_quantity"),
        F.sum(late_days).alias("_late_days"),
        F.count(late_days).alias("_late_n"),
    )
    everyone = Window.partitionBy()
    ranked = Window.orderBy(
        (F.col("otif_item_count") / F.col("eligible_due_item_count")).desc(),
        F.col("not_fulfilled_item_count").asc(),
        F.col("vendor_id").asc(),
    )
    out = (
        per_vendor.join(_vendor_names(t), "vendor_id", "left")
        .withColumn("average_late_in_full_days", mean_1dp(F.col("_late_days"), F.col("_late_n")))
        .withColumn(
            "supplier_otif_rate_pct", rate_pct(F.col("otif_item_count"), F.col("eligible_due_item_count"))
        )
        .withColumn(
            "overall_otif_rate_pct",
            rate_pct(
                F.sum("otif_item_count").over(everyone), F.sum("eligible_due_item_count").over(everyone)
            ),
        )
        .withColumn("supplier_performance_rank", F.row_number().over(ranked).cast("long"))
    )
    return out.select(
        "vendor_id",
        "vendor_name",
        "eligible_due_item_count",
        "otif_item_count",
        "late_in_full_item_count",
        "not_fulfilled_item_count",
        "open_quantity",
        "average_late_in_full_days",
        "supplier_otif_rate_pct",
        "overall_otif_rate_pct",
        "supplier_performance_rank",
    ).orderBy("supplier_performance_rank")


def supplier_receipt_timing(source, root: str | None = None, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """Per vendor: share of posted receipt events of DUE items that arrived on
    or before the planned date, and the mean lateness of the late ones."""
    t = as_tables(source, root)
    events = receipt_events(t, p)
    per_vendor = events.groupBy("vendor_id").agg(
        F.count(F.lit(1)).cast("long").alias("posted_receipt_event_count"),
        count_where(F.col("on_time")).alias("on_time_receipt_event_count"),
        F.sum("late_days").alias("_late_days"),
        F.count("late_days").alias("_late_n"),
    )
    out = (
        per_vendor.join(_vendor_names(t), "vendor_id", "left")
        .withColumn(
            "receipt_event_on_time_rate_pct",
            rate_pct(F.col("on_time_receipt_event_count"), F.col("posted_receipt_event_count")),
        )
        .withColumn("average_late_receipt_delay_days", mean_1dp(F.col("_late_days"), F.col("_late_n")))
    )
    return out.select(
        "vendor_id",
        "vendor_name",
        "posted_receipt_event_count",
        "on_time_receipt_event_count",
        "receipt_event_on_time_rate_pct",
        "average_late_receipt_delay_days",
    ).orderBy(F.col("receipt_event_on_time_rate_pct").desc_nulls_last(), "vendor_id")


def daily_vendor_otif(
    source, root: str | None = None, p: Params = DEFAULT_PARAMS, after: date | None = None
) -> DataFrame:
    """Per vendor and planned day: DUE items, and those on time in full.

    An item's class is settled once its planned day has passed, so these rows can be
    stored.  ``after`` limits the work to items planned later than a stored day."""
    t = as_tables(source, root)
    if after is not None:
        items = t.purchase_order_items.where(F.col("planned_delivery_date") > F.lit(after))
        receipts = t.goods_receipts.join(items.select("po_item_id"), "po_item_id", "left_semi")
        t = t.replaced(purchase_order_items=items, goods_receipts=receipts)
    return (
        po_lines(t)
        .where(due_item(p))
        .groupBy("vendor_id", "planned_delivery_date")
        .agg(
            F.count(F.lit(1)).alias("due_items"),
            count_where(F.col("delivery_performance_status") == "on time in full").alias("otif_items"),
        )
    )


def rolling_rates(days: DataFrame, window_days: int = 30) -> DataFrame:
    """OTIF rates over the ``window_days`` that end with each row's day, and over as
    many days before, from ``daily_vendor_otif`` rows.  A vendor has one row a day at most."""
    by_day = Window.partitionBy("vendor_id").orderBy(F.unix_date("planned_delivery_date"))
    now = by_day.rangeBetween(1 - window_days, 0)
    before = by_day.rangeBetween(1 - 2 * window_days, -window_days)
    due, otif = F.sum("due_items"), F.sum("otif_items")
    return days.select(
        "vendor_id",
        "planned_delivery_date",
        due.over(now).alias("due_item_count"),
        otif.over(now).alias("otif_item_count"),
        rate_pct(otif.over(now), due.over(now)).alias("otif_rate_pct"),
        rate_pct(otif.over(before), due.over(before)).alias("previous_otif_rate_pct"),
    )


def rolling_vendor_otif(source, root: str | None = None, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """Each vendor's on-time-in-full rate over the last 30 days, for every day with a
    DUE item, beside the rate of the 30 days before."""
    return rolling_rates(daily_vendor_otif(source, root, p))


def delivery_headline(source, root: str | None = None, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """One row: DUE items, OTIF count and rate, receipt on-time rate, mean late delay.

    The item population and the receipt-event population are stacked into one
    frame and folded by a single global aggregation, so no join is needed.
    """
    t = as_tables(source, root)
    items = (
        po_lines(t)
        .filter(due_item(p))
        .select(
            F.lit("item").alias("kind"),
            (F.col("delivery_performance_status") == "on time in full").alias("hit"),
            F.lit(None).cast("int").alias("late_days"),
        )
    )
    events = receipt_events(t, p).select(
        F.lit("event").alias("kind"), F.col("on_time").alias("hit"), F.col("late_days")
    )
    both = items.unionByName(events)
    is_item = F.col("kind") == "item"
    is_event = F.col("kind") == "event"
    folded = both.agg(
        count_where(is_item).alias("eligible_active_due_po_items"),
        count_where(is_item & F.col("hit")).alias("otif_item_count"),
        count_where(is_event).alias("_events"),
        count_where(is_event & F.col("hit")).alias("_on_time"),
        F.sum("late_days").alias("_late_days"),
        F.count("late_days").alias("_late_n"),
    )
    return folded.select(
        "eligible_active_due_po_items",
        "otif_item_count",
        rate_pct(F.col("otif_item_count"), F.col("eligible_active_due_po_items")).alias("po_item_otif_rate_pct"),
        rate_pct(F.col("_on_time"), F.col("_events")).alias("receipt_event_on_time_rate_pct"),
        mean_1dp(F.col("_late_days"), F.col("_late_n")).alias("average_late_receipt_delay_days"),
    )


# Reference SQL (DuckDB) for the reports above.

_DUE_SQL = """po_lifecycle_status = 'active' AND po_item_lifecycle_status = 'active'
    AND planned_delivery_date <= DATE '2026-03-31'"""

SUPPLIER_OTIF_SQL = f"""WITH per_vendor AS (
    SELECT vendor_id, count(*) AS n,
        count(*) FILTER (WHERE delivery_performance_status = 'on time in full') AS otif,
        count(*) FILTER (WHERE delivery_performance_status = 'late in full') AS late,
        count(*) FILTER (WHERE delivery_performance_status = 'not fulfilled') AS nf,
        sum(open_quantity) AS open_qty,
        sum(date_diff('day', planned_delivery_date, fulfillment_date))
            FILTER (WHERE delivery_performance_status = 'late in full') AS late_days
    FROM po_lines WHERE {_DUE_SQL} GROUP BY vendor_id
)
SELECT v.vendor_id, m.vendor_name, CAST(n AS BIGINT) AS eligible_due_item_count,
    CAST(otif AS BIGINT) AS otif_item_count, CAST(late AS BIGINT) AS late_in_full_item_count,
    CAST(nf AS BIGINT) AS not_fulfilled_item_count, CAST(open_qty AS DECIMAL(18,3)) AS open_quantity,
    {mean_1dp_sql("late_days", "late")} AS average_late_in_full_days,
    {rate_pct_sql("otif", "n")} AS supplier_otif_rate_pct,
    {rate_pct_sql("sum(otif) OVER ()", "sum(n) OVER ()")} AS overall_otif_rate_pct,
    CAST(row_number() OVER (ORDER BY otif / n DESC, nf ASC, v.vendor_id) AS BIGINT) AS supplier_performance_rank
FROM per_vendor v LEFT JOIN vendor_master m ON m.vendor_id = v.vendor_id"""

_EVENTS_SQL = f"""events AS (
    SELECT l.vendor_id, r.receipt_date, l.planned_delivery_date,
        r.receipt_date <= l.planned_delivery_date AS on_time,
        CASE WHEN r.receipt_date > l.planned_delivery_date
             THEN date_diff('day', l.planned_delivery_date, r.receipt_date) END AS late_days
    FROM (SELECT DISTINCT * FROM goods_receipts) r
    JOIN (SELECT i.po_item_id, o.vendor_id, i.planned_delivery_date, o.po_lifecycle_status,
                 i.po_item_lifecycle_status
          FROM purchase_order_items i JOIN purchase_orders o ON o.po_id = i.po_id) l
      ON l.po_item_id = r.po_item_id
    WHERE r.receipt_status = 'posted' AND r.receipt_date <= DATE '2026-03-31' AND {_DUE_SQL}
)"""

SUPPLIER_RECEIPT_TIMING_SQL = f"""WITH {_EVENTS_SQL},
per_vendor AS (
    SELECT vendor_id, count(*) AS n, count(*) FILTER (WHERE on_time) AS ok,
        sum(late_days) AS late_days, count(late_days) AS late_n
    FROM events GROUP BY vendor_id
)
SELECT p.vendor_id, m.vendor_name, CAST(n AS BIGINT) AS posted_receipt_event_count,
    CAST(ok AS BIGINT) AS on_time_receipt_event_count,
    {rate_pct_sql("ok", "n")} AS receipt_event_on_time_rate_pct,
    {mean_1dp_sql("late_days", "late_n")} AS average_late_receipt_delay_days
FROM per_vendor p LEFT JOIN vendor_master m ON m.vendor_id = p.vendor_id"""

DELIVERY_HEADLINE_SQL = f"""WITH {_EVENTS_SQL},
items AS (
    SELECT count(*) AS n, count(*) FILTER (WHERE delivery_performance_status = 'on time in full') AS otif
    FROM po_lines WHERE {_DUE_SQL}
),
ev AS (
    SELECT count(*) AS n, count(*) FILTER (WHERE on_time) AS ok, sum(late_days) AS late_days,
        count(late_days) AS late_n
    FROM events
)
SELECT CAST(items.n AS BIGINT) AS eligible_active_due_po_items, CAST(items.otif AS BIGINT) AS otif_item_count,
    {rate_pct_sql("items.otif", "items.n")} AS po_item_otif_rate_pct,
    {rate_pct_sql("ev.ok", "ev.n")} AS receipt_event_on_time_rate_pct,
    {mean_1dp_sql("ev.late_days", "ev.late_n")} AS average_late_receipt_delay_days
FROM items, ev"""
