"""Row-by-row versions of the shared derivations, in plain Python.

The reference SQL of the reports reads these as the relations ``po_lines``,
``po_status``, ``match_lines``, ``match_summary`` and ``progress``.  They follow
the definitions one item, invoice line or invoice at a time and share nothing
with the Spark plans.
"""

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from functools import lru_cache

import pyarrow as pa
import pyarrow.parquet as pq

QUANTITY, MONEY = pa.decimal128(18, 3), pa.decimal128(18, 2)
ZERO = Decimal(0)


def cents(value):
    return value.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


class Source:
    """Rows and column types of the tables in a folder."""

    def __init__(self, folder):
        self.folder, self.types = folder, {}

    @lru_cache(maxsize=None)
    def rows(self, name):
        table = pq.read_table(f"{self.folder}/{name}.parquet")
        self.types |= {field.name: field.type for field in table.schema}
        return table.to_pylist()

    def by(self, name, column):
        out = defaultdict(list)
        for row in self.rows(name):
            out[row[column]].append(row)
        return out

    def table(self, rows, types):
        known = self.types | types
        return pa.table({c: pa.array([r[c] for r in rows], known.get(c)) for c in rows[0]})


def receipts_by_item(source):
    """Receipts without re-sent copies, in booking order per PO item."""
    kept = {tuple(row.items()): row for row in source.rows("goods_receipts")}
    out = defaultdict(list)
    for row in sorted(kept.values(), key=lambda r: (r["receipt_date"], r["receipt_number"], r["goods_receipt_id"])):
        out[row["po_item_id"]].append(row)
    return out


HEADER = (
    "vendor_id", "plant_id", "purchasing_group_id", "po_number", "po_created_date", "po_approval_date",
    "document_currency", "po_lifecycle_status",
)


def po_line(item, header, receipts):
    accepted = received = rejected = reviewed = ZERO
    covered = None
    for r in receipts:
        if r["receipt_status"] == "posted":
            accepted += r["accepted_quantity"]
            rejected += r["rejected_quantity"]
            if covered is None and accepted >= item["ordered_quantity"]:
                covered = r["receipt_date"]
        if r["receipt_status"] == "under review":
            reviewed += r["received_quantity"]
        if r["receipt_status"] != "reversed":
            received += r["received_quantity"]
    line = item | {c: header.get(c) for c in HEADER}
    line |= {
        "total_received_quantity": received,
        "total_accepted_quantity": accepted,
        "total_rejected_quantity": rejected,
        "total_under_review_quantity": reviewed,
        "open_quantity": max(item["ordered_quantity"] - accepted, ZERO),
        "fulfillment_date": covered,
        "fulfillment_status": None,
        "delivery_performance_status": None,
    }
    if header.get("po_lifecycle_status") == item["po_item_lifecycle_status"] == "active":
        line["fulfillment_status"] = (
            "open" if not accepted else "partial" if accepted < item["ordered_quantity"] else "complete"
        )
        planned = item["planned_delivery_date"]
        if covered is None:
            line["delivery_performance_status"] = "not fulfilled"
        else:
            in_time = planned is not None and covered <= planned
            line["delivery_performance_status"] = "on time in full" if in_time else "late in full"
    return line


def po_status(lines, orders):
    """Item counts and status of every purchase order."""
    items = defaultdict(list)
    for line in lines:
        if line["po_item_lifecycle_status"] == "active":
            items[line["po_id"]].append(line["fulfillment_status"])
    for order in orders:
        own = items[order["po_id"]]
        status = None
        if own and order["po_lifecycle_status"] == "active":
            status = own[0] if len(set(own)) == 1 else "partial"
        yield {
            "po_id": order["po_id"],
            "po_number": order["po_number"],
            "po_lifecycle_status": order["po_lifecycle_status"],
            "active_item_count": len(own),
            **{f"{s}_item_count": own.count(s) for s in ("open", "partial", "complete")},
            "fulfillment_status": status,
        }


def match_lines(source, receipts):
    """Every line of an invoice that is not cancelled, matched in order of invoice receipt."""
    invoices = {r["invoice_id"]: r for r in source.rows("invoices")}
    items = {r["po_item_id"]: r for r in source.rows("purchase_order_items")}
    orders = {r["po_id"]: r for r in source.rows("purchase_orders")}
    lines = []
    for line in source.rows("invoice_items"):
        invoice, item = invoices.get(line["invoice_id"]), items.get(line["po_item_id"])
        order = orders.get(item["po_id"]) if item else None
        if invoice and order and invoice["invoice_status"] != "cancelled":
            lines.append((invoice, item, order, line))
    lines.sort(
        key=lambda x: (x[0]["invoice_received_date"], x[0]["invoice_id"], x[3]["invoice_item_number"], x[3]["invoice_item_id"])
    )
    billed = defaultdict(Decimal)
    for invoice, item, order, line in lines:
        billed[item["po_item_id"]] += line["invoiced_quantity"]
        so_far = billed[item["po_item_id"]]
        usable = sum(
            (
                r["accepted_quantity"]
                for r in receipts[item["po_item_id"]]
                if r["receipt_status"] == "posted" and r["receipt_date"] <= invoice["invoice_received_date"]
            ),
            ZERO,
        )
        price = cents(line["invoiced_unit_price"] - item["unit_price"])
        faults = [
            *(["quantity"] if so_far > min(usable, item["ordered_quantity"]) else []),
            *(["price"] if price else []),
        ]
        status = "missing goods receipt" if usable <= 0 else f"{' and '.join(faults)} mismatch" if faults else "matched"
        yield {
            **order, **item, **invoice, **line,
            "po_vendor_id": order["vendor_id"],
            "po_currency": order["document_currency"],
            "po_unit_price": item["unit_price"],
            "eligible_posted_accepted_quantity": usable,
            "cumulative_non_cancelled_invoiced_quantity": so_far,
            "quantity_variance": so_far - usable,
            "price_variance": price,
            "monetary_price_variance_impact": cents(price * line["invoiced_quantity"]),
            "matching_status": status,
        }


def match_summary(source, lines):
    found = defaultdict(list)
    for line in lines:
        found[line["invoice_id"]].append(line["matching_status"] == "matched")
    columns = ("invoice_id", "vendor_id", "invoice_date", "invoice_currency", "invoice_total_amount", "invoice_status", "blocked_flag")
    for invoice in source.rows("invoices"):
        own = found[invoice["invoice_id"]]
        status = "matched" if all(own) else "exception"
        if invoice["invoice_status"] == "cancelled":
            status = "excluded"
        elif not own:
            status = "invalid"
        yield {c: invoice[c] for c in columns} | {
            "total_item_count": len(own),
            "matched_item_count": sum(own),
            "exception_item_count": len(own) - sum(own),
            "invoice_matching_status": status,
        }


def progress(source, summaries):
    payments = defaultdict(list)
    for row in source.rows("payments"):
        if row["payment_status"] == "paid":
            payments[row["invoice_id"]].append(row)
    for s in summaries:
        own = payments[s["invoice_id"]]
        paid = sum((p["payment_amount"] for p in own), ZERO)
        left = s["invoice_total_amount"] - paid
        counted = s["invoice_matching_status"] in ("matched", "exception")
        payable = s["invoice_status"] in ("posted", "approved") and s["blocked_flag"] == 0
        stage = "unpaid" if paid == 0 else "partially paid" if left > 0 else "paid"
        yield {
            **{c: s[c] for c in ("invoice_id", "vendor_id", "invoice_currency", "invoice_total_amount", "invoice_status", "blocked_flag", "invoice_matching_status")},
            "eligible_for_payment_flag": int(payable and s["invoice_matching_status"] == "matched" and left > 0),
            "successful_paid_amount": paid,
            "outstanding_amount": max(left, ZERO) if counted else None,
            "successful_payment_count": len(own),
            "latest_successful_payment_date": max((p["payment_date"] for p in own if p["payment_date"]), default=None),
            "payment_progress_status": stage if counted else None,
        }


@lru_cache(maxsize=6)
def relations(folder):
    """The shared relations over the tables of a folder, by name."""
    source = Source(folder)
    receipts = receipts_by_item(source)
    orders = {r["po_id"]: r for r in source.rows("purchase_orders")}
    items = [po_line(i, orders.get(i["po_id"], {}), receipts[i["po_item_id"]]) for i in source.rows("purchase_order_items")]
    matched = list(match_lines(source, receipts))
    summaries = list(match_summary(source, matched))
    quantities = (
        "total_received_quantity", "total_accepted_quantity", "total_rejected_quantity", "total_under_review_quantity",
        "open_quantity", "eligible_posted_accepted_quantity", "cumulative_non_cancelled_invoiced_quantity", "quantity_variance",
    )
    amounts = ("price_variance", "monetary_price_variance_impact", "successful_paid_amount", "outstanding_amount")
    types = dict.fromkeys(quantities, QUANTITY) | dict.fromkeys(amounts, MONEY)
    types |= {"po_unit_price": pa.decimal128(18, 4), "fulfillment_date": pa.date32()}
    types |= {"latest_successful_payment_date": pa.date32(), "eligible_for_payment_flag": pa.int32()}
    found = {
        "po_lines": items,
        "po_status": list(po_status(items, source.rows("purchase_orders"))),
        "match_lines": matched,
        "match_summary": summaries,
        "progress": list(progress(source, summaries)),
    }
    return {name: source.table(rows, types) for name, rows in found.items()}
