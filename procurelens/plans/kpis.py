"""Procurement KPIs beyond the core reports.

All are grouped aggregations that combine partially on the map side; the two
approximate measures use Spark's mergeable sketches (quantile summaries and
HyperLogLog++), so a vendor holding a large share of the rows costs no more
than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procurelens.functions.numeric import MONEY, count_where, mean_1dp, mean_1dp_sql, rate_pct, rate_pct_sql
from procurelens.functions.predicates import due_item
from procurelens.operators.audits import PURCHASING_GROUP_MISFIT, VENDOR_MATERIAL_MISFIT, with_sides
from procurelens.operators.constraints import union_all
from procurelens.operators.fulfillment import po_fulfillment, po_lines
from procurelens.operators.matching import invoice_matching_summary, three_way_match_lines
from procurelens.operators.payments import invoice_payment_progress
from procurelens.params import DEFAULT_PARAMS, DEFAULT_POLICY, Params, Policy
from procurelens.plans.commitment import committed_items
from procurelens.plans.delivery import receipt_events
from procurelens.sources.schemas import TABLES
from procurelens.sources.tables import Tables, as_tables


def po_volume_by_month(source, root: str | None = None) -> DataFrame:
    """Purchase orders created per calendar month and lifecycle status."""
    t = as_tables(source, root)
    return (
        t.purchase_orders.groupBy(
            F.trunc("po_created_date", "month").alias("created_month"), "po_lifecycle_status"
        )
        .agg(F.count(F.lit(1)).cast("long").alias("po_count"))
        .orderBy("created_month", "po_lifecycle_status")
    )


def _linked_lines(t: Tables) -> DataFrame:
    """PO items linked to an existing requisition line, with both sides' dates."""
    req = t.keyed("requisition_lines").select("pr_item_id", "requisition_date", "approval_date")
    headers = t.keyed("purchase_orders").select("po_id", "po_created_date", "po_approval_date", "purchasing_group_id")
    return (
        t.purchase_order_items.select("po_item_id", "pr_item_id", "po_id")
        .filter(F.col("pr_item_id").isNotNull())
        .join(req, "pr_item_id", "inner")
        .join(headers, "po_id", "inner")
    )


def pr_to_po_conversion_time(source, root: str | None = None) -> DataFrame:
    """Days from requisition approval to PO creation for every PO item linked
    to a requisition line (null without approval; negatives kept)."""
    t = as_tables(source, root)
    return _linked_lines(t).select(
        "po_item_id",
        "pr_item_id",
        "po_id",
        F.datediff("po_created_date", "approval_date").cast("int").alias("conversion_days"),
    )


def po_cycle_time(source, root: str | None = None) -> DataFrame:
    """Per linked PO item: days from requisition creation and from requisition
    approval to PO creation and to PO approval."""
    t = as_tables(source, root)
    d = F.datediff
    return _linked_lines(t).select(
        "po_item_id",
        "pr_item_id",
        "po_id",
        d("po_created_date", "requisition_date").cast("int").alias("requisition_to_po_days"),
        d("po_created_date", "approval_date").cast("int").alias("approval_to_po_days"),
        d("po_approval_date", "requisition_date").cast("int").alias("requisition_to_po_approval_days"),
        d("po_approval_date", "approval_date").cast("int").alias("approval_to_po_approval_days"),
    )


def purchasing_group_efficiency(source, root: str | None = None) -> DataFrame:
    """Per purchasing group: orders, open orders and mean requisition-to-PO
    conversion days.  Orders and conversion rows are stacked and folded by one
    aggregation keyed by the group."""
    t = as_tables(source, root)
    orders = po_fulfillment(t).select("po_id", "fulfillment_status").join(
        t.keyed("purchase_orders").select("po_id", "purchasing_group_id"), "po_id", "inner"
    )
    order_rows = orders.select(
        "purchasing_group_id",
        F.lit(1).alias("is_order"),
        F.col("fulfillment_status").isin("open", "partial").cast("int").alias("is_open"),
        F.lit(None).cast("int").alias("conversion_days"),
    )
    conversion_rows = _linked_lines(t).select(
        "purchasing_group_id",
        F.lit(0).alias("is_order"),
        F.lit(0).alias("is_open"),
        F.datediff("po_created_date", "approval_date").cast("int").alias("conversion_days"),
    )
    folded = order_rows.unionByName(conversion_rows).groupBy("purchasing_group_id").agg(
        F.sum("is_order").cast("long").alias("po_count"),
        F.coalesce(F.sum("is_open"), F.lit(0)).cast("long").alias("open_po_count"),
        F.sum("conversion_days").alias("_days"),
        F.count("conversion_days").alias("_n"),
    )
    return (
        folded.filter(F.col("po_count") > 0)
        .select(
            "purchasing_group_id",
            "po_count",
            "open_po_count",
            mean_1dp(F.col("_days"), F.col("_n")).alias("average_conversion_days"),
        )
        .orderBy("purchasing_group_id")
    )


def late_rate_by_material_group(source, root: str | None = None, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """Per material group: share of DUE items not delivered on time in full."""
    t = as_tables(source, root)
    rows = po_lines(t).filter(due_item(p)).join(t.materials.select("material_id", "material_group_id"), "material_id", "inner")
    late = F.col("delivery_performance_status").isin("late in full", "not fulfilled")
    out = rows.groupBy("material_group_id").agg(
        F.count(F.lit(1)).cast("long").alias("due_item_count"), count_where(late).alias("late_item_count")
    )
    return out.withColumn("late_rate_pct", rate_pct(F.col("late_item_count"), F.col("due_item_count"))).orderBy(
        "material_group_id"
    )


def invoice_processing_time(source, root: str | None = None) -> DataFrame:
    """Per vendor: posted, non-cancelled invoices and mean days from receipt
    to posting (negative differences count)."""
    t = as_tables(source, root)
    days = F.datediff("posting_date", "invoice_received_date")
    out = (
        t.invoices.filter(F.col("posting_date").isNotNull() & (F.col("invoice_status") != "cancelled"))
        .groupBy("vendor_id")
        .agg(F.count(F.lit(1)).cast("long").alias("posted_invoice_count"), F.sum(days).alias("_days"))
    )
    return out.select(
        "vendor_id", "posted_invoice_count", mean_1dp(F.col("_days"), F.col("posted_invoice_count")).alias("average_processing_days")
    ).orderBy("vendor_id")


def days_to_payment(source, root: str | None = None) -> DataFrame:
    """For every fully paid invoice: days from receipt to its latest
    successful payment."""
    t = as_tables(source, root)
    paid = invoice_payment_progress(t).filter(F.col("payment_progress_status") == "paid")
    rows = paid.join(t.keyed("invoices").select("invoice_id", "invoice_received_date"), "invoice_id", "inner")
    return rows.select(
        "invoice_id",
        "vendor_id",
        "invoice_currency",
        F.datediff("latest_successful_payment_date", "invoice_received_date").cast("int").alias("days_to_payment"),
    )


def maverick_buying(
    source, root: str | None = None, p: Params = DEFAULT_PARAMS, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Per currency: committed items bought outside preferred vendors, the
    purchasing group expected for the material type, or the material
    categories allowed for the vendor; their count, value and share."""
    t = as_tables(source, root)
    vendors = t.vendor_master.select("vendor_id", "preferred_vendor_flag")
    misfits = f"{VENDOR_MATERIAL_MISFIT} OR {PURCHASING_GROUP_MISFIT}"
    rows = committed_items(t, p).join(vendors, "vendor_id", "inner").withColumn("po_found", F.lit(True))
    rows = with_sides(rows, t, policy, misfits)
    maverick = ~F.col("preferred_vendor_flag").eqNullSafe(F.lit(1)) | F.coalesce(F.expr(misfits), F.lit(False))
    out = rows.groupBy("document_currency").agg(
        F.count(F.lit(1)).cast("long").alias("committed_item_count"),
        count_where(maverick).alias("maverick_item_count"),
        F.sum(F.when(maverick, F.col("net_value")).otherwise(F.lit(0))).cast(MONEY).alias("maverick_commitment_value"),
    )
    return out.withColumn(
        "maverick_share_pct", rate_pct(F.col("maverick_item_count"), F.col("committed_item_count"))
    ).orderBy(F.col("document_currency").asc_nulls_first())


# Weights of the supplier reliability score; they sum to 1.
RELIABILITY_WEIGHTS = {
    "otif_rate": 0.35,
    "receipt_on_time_rate": 0.20,
    "match_rate": 0.20,
    "unblocked_invoice_rate": 0.15,
    "rejection_free_rate": 0.10,
}


def supplier_reliability_score(source, root: str | None = None, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """Weighted supplier score (0 to 100) from five rates, each in 0 to 1:

    * OTIF rate of DUE items;
    * on-time rate of posted receipt events of DUE items;
    * match rate of invoice lines (1 − exception share);
    * unblocked rate of matchable invoices;
    * rejection-free rate of items with receipts (fulfillment consistency).

    A rate with no population is left out and the remaining weights are
    rescaled; a vendor with no population at all has no row.  All five populations are stacked and folded by one aggregation
    keyed by vendor.
    """
    t = as_tables(source, root)
    lit = F.lit
    due = po_lines(t).filter(due_item(p))
    items = due.select(
        "vendor_id",
        lit("otif").alias("k"),
        (F.col("delivery_performance_status") == "on time in full").cast("int").alias("hit"),
    )
    events = receipt_events(t, p).select("vendor_id", lit("receipt").alias("k"), F.col("on_time").cast("int").alias("hit"))
    lines = three_way_match_lines(t).select(
        "vendor_id", lit("match").alias("k"), (F.col("matching_status") == "matched").cast("int").alias("hit")
    )
    invoices = (
        invoice_matching_summary(t)
        .filter(F.col("invoice_matching_status").isin("matched", "exception"))
        .select("vendor_id", lit("unblocked").alias("k"), (F.col("blocked_flag") == 0).cast("int").alias("hit"))
    )
    received = (
        po_lines(t)
        .filter(F.col("total_received_quantity") > 0)
        .select("vendor_id", lit("rejection_free").alias("k"), (F.col("total_rejected_quantity") == 0).cast("int").alias("hit"))
    )
    stacked = union_all([items, events, lines, invoices, received])
    rates = {
        "otif_rate": "otif",
        "receipt_on_time_rate": "receipt",
        "match_rate": "match",
        "unblocked_invoice_rate": "unblocked",
        "rejection_free_rate": "rejection_free",
    }

    counts = []
    for name, kind in rates.items():
        of_kind = F.col("k") == kind
        counts += [
            F.count(F.when(of_kind, 1)).cast("long").alias(f"{name}_n"),
            F.coalesce(F.sum(F.when(of_kind, F.col("hit"))), F.lit(0)).cast("long").alias(f"{name}_hits"),
        ]
    per_vendor = stacked.groupBy("vendor_id").agg(*counts)
    # The score is computed in decimal arithmetic so that it rounds half up exactly.
    exact = "decimal(20,0)"
    weighted = F.lit(0).cast("decimal(38,18)")
    weight = F.lit(0).cast("decimal(9,2)")
    for name in rates:
        n, hits = F.col(f"{name}_n"), F.col(f"{name}_hits")
        w = F.lit(str(RELIABILITY_WEIGHTS[name])).cast("decimal(9,2)")
        share = F.when(n > 0, hits.cast(exact) / n.cast(exact))
        weighted = weighted + F.coalesce(share * w, F.lit(0))
        weight = weight + F.when(n > 0, w).otherwise(F.lit(0))
    score = F.when(weight > 0, F.round(weighted / weight * 100, 1)).cast("double")
    return (
        per_vendor.join(t.vendor_master.select("vendor_id", "vendor_name"), "vendor_id", "left")
        .select(
            "vendor_id",
            "vendor_name",
            *[rate_pct(F.col(f"{n}_hits"), F.col(f"{n}_n")).alias(f"{n}_pct") for n in rates],
            score.alias("reliability_score"),
        )
        .orderBy(F.col("reliability_score").desc_nulls_last(), "vendor_id")
    )


def _completeness(df: DataFrame, fields: list[str]) -> DataFrame:
    def filled(c: str) -> Column:
        col = F.col(c)
        if dict(df.dtypes)[c] == "string":
            return col.isNotNull() & (F.trim(col) != "")
        return col.isNotNull()

    all_filled = F.lit(True)
    for c in fields:
        all_filled = all_filled & filled(c)
    counts = df.agg(
        F.count(F.lit(1)).cast("long").alias("record_count"),
        *[count_where(filled(c)).alias(c) for c in fields],
        count_where(all_filled).alias("all_expected_fields"),
    )
    names = [*fields, "all_expected_fields"]
    long = counts.select(
        "record_count",
        F.explode(F.array(*[F.struct(F.lit(n).alias("field_name"), F.col(n).alias("filled_count")) for n in names])).alias("f"),
    ).select("f.field_name", "record_count", "f.filled_count")
    return long.withColumn("filled_pct", rate_pct(F.col("filled_count"), F.col("record_count")))


def vendor_master_completeness(source, root: str | None = None) -> DataFrame:
    """Per expected vendor field, and for all of them together: records with
    the field filled (not null, not blank) and their share."""
    t = as_tables(source, root)
    return _completeness(t.vendor_master, [c.name for c in TABLES["vendor_master"].columns])


def material_master_completeness(source, root: str | None = None) -> DataFrame:
    """Per expected material field (standard price included), and for all of
    them together: records with the field filled and their share."""
    t = as_tables(source, root)
    return _completeness(t.materials, [c.name for c in TABLES["materials"].columns])


def approx_receipt_delay_quantiles(source, root: str | None = None, accuracy: int = 10000) -> DataFrame:
    """Per vendor: approximate median and 90th percentile of receipt delay in
    days (negative when early) over distinct posted receipts of items with a
    planned date.  The quantile summaries merge across partitions, with rank
    error about 1/``accuracy`` of the vendor's receipts."""
    t = as_tables(source, root)
    items = t.purchase_order_items.select("po_item_id", "po_id", "planned_delivery_date").filter(
        F.col("planned_delivery_date").isNotNull()
    )
    rows = (
        t.receipts.filter(F.col("receipt_status") == "posted")
        .select("po_item_id", "receipt_date")
        .join(items, "po_item_id", "inner")
        .join(t.keyed("purchase_orders").select("po_id", "vendor_id"), "po_id", "inner")
        .withColumn("delay", F.datediff("receipt_date", "planned_delivery_date"))
    )
    q = F.percentile_approx("delay", [0.5, 0.9], accuracy)
    out = rows.groupBy("vendor_id").agg(F.count(F.lit(1)).cast("long").alias("receipt_count"), q.alias("q"))
    return out.select(
        "vendor_id",
        "receipt_count",
        F.col("q")[0].cast("int").alias("p50_delay_days"),
        F.col("q")[1].cast("int").alias("p90_delay_days"),
    ).orderBy("vendor_id")


def exact_delay_percentiles(
    source, root: str | None = None, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Per vendor: exact percentiles of receipt delay in days (negative when early)
    over distinct posted receipts of items with a planned date.

    The n-th percentile is the smallest delay that n % of the receipts do not exceed.
    Receipts are counted per delay before the shuffle, so a vendor has as many rows
    as there are different delays, and no receipts are sorted."""
    t = as_tables(source, root)
    planned = t.purchase_order_items.where("planned_delivery_date IS NOT NULL")
    counts = (
        t.receipts.where("receipt_status = 'posted'")
        .select("po_item_id", "receipt_date")
        .join(planned.select("po_item_id", "po_id", "planned_delivery_date"), "po_item_id")
        .join(t.keyed("purchase_orders").select("po_id", "vendor_id"), "po_id")
        .groupBy("vendor_id", F.datediff("receipt_date", "planned_delivery_date").alias("delay"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    vendor = Window.partitionBy("vendor_id")
    ranked = counts.withColumn("upto", F.sum("n").over(vendor.orderBy("delay"))).withColumn("all", F.sum("n").over(vendor))
    return ranked.groupBy("vendor_id").agg(
        F.max("all").alias("receipt_count"),
        *[
            F.min(F.when(F.col("upto") * 100 >= F.col("all") * n, F.col("delay"))).alias(f"p{n}_delay_days")
            for n in percentiles
        ],
    )


def approx_vendor_material_reach(source, root: str | None = None, rsd: float = 0.02) -> DataFrame:
    """Per vendor: exact PO item count and an approximate count of distinct
    materials ordered (HyperLogLog++, relative standard deviation ``rsd``),
    never above the item count."""
    t = as_tables(source, root)
    rows = t.purchase_order_items.select("po_id", "material_id").join(
        t.keyed("purchase_orders").select("po_id", "vendor_id"), "po_id", "inner"
    )
    out = rows.groupBy("vendor_id").agg(
        F.count(F.lit(1)).cast("long").alias("po_item_count"),
        F.approx_count_distinct("material_id", rsd).cast("long").alias("_estimate"),
    )
    return out.select(
        "vendor_id", "po_item_count", F.least(F.col("_estimate"), F.col("po_item_count")).alias("distinct_material_estimate")
    ).orderBy("vendor_id")


# Reference SQL (DuckDB) for the KPIs with a fixed result, default dates.
PO_VOLUME_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', po_created_date) AS DATE) AS created_month, po_lifecycle_status,
    CAST(count(*) AS BIGINT) AS po_count
FROM purchase_orders GROUP BY 1, 2"""

_LINKED_SQL = """linked AS (
    SELECT i.po_item_id, i.pr_item_id, i.po_id, r.requisition_date, r.approval_date, o.po_created_date,
        o.po_approval_date, o.purchasing_group_id
    FROM purchase_order_items i JOIN requisition_lines r ON r.pr_item_id = i.pr_item_id
    JOIN purchase_orders o ON o.po_id = i.po_id
)"""

PR_TO_PO_CONVERSION_TIME_SQL = f"""WITH {_LINKED_SQL}
SELECT po_item_id, pr_item_id, po_id, CAST(date_diff('day', approval_date, po_created_date) AS INTEGER) AS conversion_days
FROM linked"""

PURCHASING_GROUP_EFFICIENCY_SQL = f"""WITH {_LINKED_SQL},
po_status AS (
    SELECT h.po_id, h.purchasing_group_id,
        CASE WHEN h.po_lifecycle_status IS DISTINCT FROM 'active' OR coalesce(c.a, 0) = 0 THEN NULL
             WHEN c.o = c.a THEN 'open' WHEN c.c = c.a THEN 'complete' ELSE 'partial' END AS status
    FROM purchase_orders h LEFT JOIN (
        SELECT po_id,
            count(*) FILTER (WHERE po_item_lifecycle_status = 'active') AS a,
            count(*) FILTER (WHERE po_item_lifecycle_status = 'active' AND fulfillment_status = 'open') AS o,
            count(*) FILTER (WHERE po_item_lifecycle_status = 'active' AND fulfillment_status = 'complete') AS c
        FROM po_lines GROUP BY po_id) c ON c.po_id = h.po_id
),
days AS (
    SELECT purchasing_group_id, sum(date_diff('day', approval_date, po_created_date)) AS total,
        count(date_diff('day', approval_date, po_created_date)) AS n
    FROM linked GROUP BY purchasing_group_id
)
SELECT s.purchasing_group_id, CAST(count(*) AS BIGINT) AS po_count,
    CAST(count(*) FILTER (WHERE status IN ('open', 'partial')) AS BIGINT) AS open_po_count,
    {mean_1dp_sql("any_value(d.total)", "any_value(d.n)")} AS average_conversion_days
FROM po_status s LEFT JOIN days d ON d.purchasing_group_id = s.purchasing_group_id
GROUP BY s.purchasing_group_id"""

LATE_RATE_BY_MATERIAL_GROUP_SQL = f"""SELECT m.material_group_id, CAST(count(*) AS BIGINT) AS due_item_count,
    CAST(count(*) FILTER (WHERE delivery_performance_status IN ('late in full', 'not fulfilled')) AS BIGINT)
        AS late_item_count,
    {rate_pct_sql("count(*) FILTER (WHERE delivery_performance_status IN ('late in full', 'not fulfilled'))", "count(*)")}
        AS late_rate_pct
FROM po_lines l JOIN materials m ON m.material_id = l.material_id
WHERE l.po_lifecycle_status = 'active' AND l.po_item_lifecycle_status = 'active'
  AND l.planned_delivery_date <= DATE '2026-03-31'
GROUP BY m.material_group_id"""

INVOICE_PROCESSING_TIME_SQL = f"""
SELECT vendor_id, CAST(count(*) AS BIGINT) AS posted_invoice_count,
    {mean_1dp_sql("sum(date_diff('day', invoice_received_date, posting_date))", "count(*)")} AS average_processing_days
FROM invoices WHERE posting_date IS NOT NULL AND invoice_status <> 'cancelled'
GROUP BY vendor_id"""

DAYS_TO_PAYMENT_SQL = f"""SELECT p.invoice_id, p.vendor_id, p.invoice_currency,
    CAST(date_diff('day', h.invoice_received_date, p.latest_successful_payment_date) AS INTEGER) AS days_to_payment
FROM progress p JOIN invoices h ON h.invoice_id = p.invoice_id
WHERE p.payment_progress_status = 'paid'"""
