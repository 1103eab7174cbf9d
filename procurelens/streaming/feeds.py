"""Structured Streaming jobs over the receipt and payment feeds.

A batch first drops what it has seen before: rows that repeat an ID inside the
batch, and rows accepted in an earlier one, whatever else a re-sent copy says.
Accepted IDs lie in buckets by their hash, and only the buckets of the batch's
own IDs are read.  Nothing is dropped for being late, however long a delivery
was held up.

The remaining rows are summed per item or invoice and written as changes, and an
append to the commit log makes them count.  The current totals are the sum of
all committed changes.  A batch that is replayed after a restart is skipped if
committed, and what a crashed attempt wrote is never read.  ``compact`` replaces
the changes of all batches so far by their sum.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.functions.numeric import MONEY, QUANTITY
from procurelens.functions.predicates import active_item
from procurelens.sources.schemas import TABLES
from procurelens.sources.storage import readable
from procurelens.sources.tables import Tables

COMMITTED, ACCEPTED, CHANGES = "_committed", "accepted", "changes"
BUCKETS = 64
LOG_SCHEMA = "batch_id long, attempt string, compacted boolean"


def _log(spark: SparkSession, output: str) -> DataFrame:
    path = f"{output}/{COMMITTED}"
    if not readable(spark, path):
        return spark.createDataFrame([], LOG_SCHEMA)
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def _commit(spark: SparkSession, output: str, batch_id: int, attempt: str, compacted: bool) -> None:
    row = spark.createDataFrame([(batch_id, attempt, compacted)], LOG_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(f"{output}/{COMMITTED}")


def _unseen(rows: DataFrame, output: str, key: str) -> DataFrame:
    """The rows whose ID no committed batch has accepted."""
    spark, path = rows.sparkSession, f"{output}/{ACCEPTED}"
    if not readable(spark, path):
        return rows
    buckets = [r.bucket for r in rows.select("bucket").distinct().collect()]
    known = spark.read.parquet(path).where(F.col("bucket").isin(buckets))
    committed = known.join(_log(spark, output).select("attempt"), "attempt", "left_semi")
    return rows.join(committed.select(key), key, "left_anti")


def summed(group: str, totals: dict[str, Column]) -> Callable[[DataFrame], DataFrame]:
    """The changes of a batch as totals per ``group``."""
    return lambda rows: rows.groupBy(group).agg(*[total.alias(name) for name, total in totals.items()])


def take_batch(
    output: str, key: str, changes_of: Callable[[DataFrame], DataFrame]
) -> Callable[[DataFrame, int], None]:
    """What to do with each micro-batch: keep the rows whose ``key`` is new, and write
    what ``changes_of`` makes of them."""

    def take(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if _log(spark, output).where((F.col("batch_id") == batch_id) & ~F.col("compacted")).limit(1).count():
            return
        attempt = uuid.uuid4().hex
        rows = batch.dropDuplicates([key]).withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int"))
        place = f"{output}/{ACCEPTED}/attempt={attempt}"
        _unseen(rows, output, key).repartition("bucket").write.partitionBy("bucket").parquet(place)
        if readable(spark, place):
            changes_of(spark.read.parquet(place)).write.parquet(f"{output}/{CHANGES}/attempt={attempt}")
        _commit(spark, output, batch_id, attempt, False)

    return take


def committed_changes(spark: SparkSession, output: str) -> DataFrame:
    """The committed changes: the newest compaction and all batches after it."""
    log = _log(spark, output)
    last = log.where("compacted").orderBy(F.desc("batch_id")).first()
    if last is not None:
        later = (F.col("batch_id") > last.batch_id) & ~F.col("compacted")
        log = log.where(later | (F.col("attempt") == last.attempt))
    if not readable(spark, f"{output}/{CHANGES}"):
        raise FileNotFoundError(f"no committed batch under {output}")
    return spark.read.parquet(f"{output}/{CHANGES}").join(log.select("attempt"), "attempt", "left_semi").drop("attempt")


def current_totals(spark: SparkSession, output: str, group: str) -> DataFrame:
    """The sum of all committed changes per ``group``; dates take their latest."""
    changes = committed_changes(spark, output)
    return changes.groupBy(group).agg(
        *[(F.max if kind == "date" else F.sum)(name).alias(name) for name, kind in changes.dtypes if name != group]
    )


def compact(spark: SparkSession, output: str, group: str) -> None:
    """Replace the changes of all committed batches by their sum.  Run it between
    triggers; the replaced files stay until the folder's owner removes them."""
    if _log(spark, output).limit(1).count():
        replace_changes(spark, output, current_totals(spark, output, group))


def replace_changes(spark: SparkSession, output: str, merged: DataFrame) -> None:
    """Put ``merged`` in the place of the changes of all committed batches."""
    newest = _log(spark, output).agg(F.max("batch_id")).first()[0]
    attempt = uuid.uuid4().hex
    types = dict(committed_changes(spark, output).dtypes)
    merged.select(*[F.col(c).cast(types[c]) for c in merged.columns]).write.parquet(
        f"{output}/{CHANGES}/attempt={attempt}"
    )
    _commit(spark, output, newest, attempt, True)


def start(
    rows: DataFrame, checkpoint: str, take: Callable[[DataFrame, int], None], available_now: bool
):
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(take)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def file_stream(spark: SparkSession, feed: str, table: str, max_files: int | None) -> DataFrame:
    """The feed as a file stream; by default a trigger takes every file that has arrived."""
    reader = spark.readStream.schema(TABLES[table].schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(feed)


def run_receipt_totals_stream(
    spark: SparkSession,
    feed: str,
    checkpoint: str,
    output: str,
    max_files: int | None = None,
    available_now: bool = True,
):
    """Start the receipt-totals stream; returns the StreamingQuery.

    Per PO item: received (not reversed), accepted and rejected (posted), and
    under-review quantities."""
    status = F.col("receipt_status")

    def total(condition: Column, quantity: str) -> Column:
        return F.sum(F.when(condition, F.col(quantity)).otherwise(F.lit(0))).cast("decimal(38,3)")

    totals = {
        "received": total(status != "reversed", "received_quantity"),
        "accepted": total(status == "posted", "accepted_quantity"),
        "rejected": total(status == "posted", "rejected_quantity"),
        "under_review": total(status == "under review", "received_quantity"),
    }
    rows = file_stream(spark, feed, "goods_receipts", max_files).select(
        "goods_receipt_id", "po_item_id", "receipt_status", "received_quantity", "accepted_quantity",
        "rejected_quantity",
    )
    return start(rows, checkpoint, take_batch(output, "goods_receipt_id", summed("po_item_id", totals)), available_now)


def receipt_fulfillment_table(t: Tables, output: str) -> DataFrame:
    """po_item_fulfillment columns from the stream's current totals."""
    totals = current_totals(t.spark, output, "po_item_id")
    items = t.purchase_order_items.select(
        "po_item_id", "po_id", "po_item_number", "po_item_lifecycle_status", "ordered_quantity"
    )
    lines = items.join(t.keyed("purchase_orders").select("po_id", "po_lifecycle_status"), "po_id", "left").join(
        totals, "po_item_id", "left"
    )
    q = {name: F.coalesce(F.col(name), F.lit(0)).cast(QUANTITY) for name in ("received", "accepted", "rejected", "under_review")}
    accepted = q["accepted"]
    status = (
        F.when(~F.coalesce(active_item(), F.lit(False)), F.lit(None).cast("string"))
        .when(accepted == 0, "open")
        .when(accepted < F.col("ordered_quantity"), "partial")
        .otherwise("complete")
    )
    return lines.select(
        "po_item_id",
        "po_id",
        "po_item_number",
        "po_lifecycle_status",
        "po_item_lifecycle_status",
        "ordered_quantity",
        q["received"].alias("total_received_quantity"),
        accepted.alias("total_accepted_quantity"),
        q["rejected"].alias("total_rejected_quantity"),
        q["under_review"].alias("total_under_review_quantity"),
        F.greatest(F.col("ordered_quantity") - accepted, F.lit(0)).cast(QUANTITY).alias("open_quantity"),
        status.alias("fulfillment_status"),
    )


def run_payment_totals_stream(
    spark: SparkSession,
    feed: str,
    checkpoint: str,
    output: str,
    max_files: int | None = None,
    available_now: bool = True,
):
    """Start the successful-payment stream; returns the StreamingQuery.

    Per invoice: sum and count of 'paid' payments and their latest payment date."""
    totals = {
        "paid": F.sum("payment_amount").cast("decimal(38,2)"),
        "n": F.count(F.lit(1)),
        "latest": F.max("payment_date"),
    }
    rows = (
        file_stream(spark, feed, "payments", max_files)
        .where("payment_status = 'paid'")
        .select("payment_id", "invoice_id", "payment_amount", "payment_date")
    )
    return start(rows, checkpoint, take_batch(output, "payment_id", summed("invoice_id", totals)), available_now)


def payment_progress_table(spark: SparkSession, output: str) -> DataFrame:
    """Current successful payment totals per invoice from the stream's output."""
    totals = current_totals(spark, output, "invoice_id")
    return totals.select(
        "invoice_id",
        F.col("paid").cast(MONEY).alias("successful_paid_amount"),
        F.col("n").cast("long").alias("successful_payment_count"),
        F.col("latest").alias("latest_successful_payment_date"),
    )


# Reference SQL (DuckDB): what the payment stream's table holds once the whole
# feed has arrived.  The receipt stream's table equals po_item_fulfillment.
PAYMENT_STREAM_PROGRESS_SQL = """
SELECT invoice_id, CAST(sum(payment_amount) AS DECIMAL(18,2)) AS successful_paid_amount,
    CAST(count(*) AS BIGINT) AS successful_payment_count, max(payment_date) AS latest_successful_payment_date
FROM (SELECT DISTINCT ON (payment_id) * FROM payments ORDER BY payment_id, entered_at)
WHERE payment_status = 'paid' GROUP BY invoice_id"""

