"""Settling invoices from shop orders, pay-online requests and cart refresh.

An order notification can name invoices through its item names ('Invoice
123'). Every item is exploded and parsed with native expressions; the winning
notification per invoice is the ``min`` of an ordering struct, a partial
aggregate, so an invoice named by a large share of all events is reduced
map-side before the shuffle. Only then are the winners matched to unpaid
invoices, one row per invoice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import dates, money, orders
from ledgerline.operators.receivables import UNPAID

BATCH_ORDER = ("event_ts", "order_id")
ARRIVAL_ORDER = ("received_ts", "event_ts", "order_id")


def named_invoices(events: DataFrame) -> DataFrame:
    """(invoice_id, event columns) for every item of a counting event that names an invoice."""
    counting = events.where(orders.counting(F.col("order_status")))
    items = counting.select("order_id", "event_ts", "received_ts", "gateway", F.explode("items").alias("item"))
    return items.select(orders.named_invoice(F.col("item")).alias("invoice_id"), "order_id", "event_ts",
                        "received_ts", "gateway").where(F.col("invoice_id").isNotNull())


def winning_events(events: DataFrame, order: tuple = BATCH_ORDER) -> DataFrame:
    """The first counting event per named invoice under ``order`` (ties broken by gateway)."""
    named = named_invoices(events)
    first = named.groupBy("invoice_id").agg(F.min(F.struct(*order, "gateway")).alias("w"))
    return first.select("invoice_id", F.col("w.order_id").alias("order_id"), F.col("w.event_ts").alias("event_ts"),
                        F.col("w.gateway").alias("gateway"))


def settlements(invoices: DataFrame, events: DataFrame, order: tuple = BATCH_ORDER) -> DataFrame:
    """One row per unpaid invoice named by a counting event: the winning order, paid date and method."""
    unpaid = invoices.where(F.col("status_id") == UNPAID).select(F.col("id").alias("invoice_id"))
    won = winning_events(events, order).join(unpaid, "invoice_id", "left_semi")
    return won.select("invoice_id", "order_id", dates.utc_date(F.col("event_ts")).alias("date_paid"),
                      orders.gateway_method(F.col("gateway")).alias("method_id"))


def apply_settlements(invoices: DataFrame, settled: DataFrame) -> DataFrame:
    """Invoices with each settled one marked Paid on its date and method; all others unchanged."""
    s = settled.select(F.col("invoice_id").alias("id"), F.col("date_paid").alias("_paid"),
                       F.col("method_id").alias("_method"), F.lit(True).alias("_settled"))
    joined = invoices.join(s, "id", "left")
    hit = F.coalesce(F.col("_settled"), F.lit(False))

    def pick(name: str) -> Column:
        if name == "status_id":
            return F.when(hit, F.lit(2)).otherwise(F.col(name)).cast("int").alias(name)
        if name == "date_paid":
            return F.when(hit, F.col("_paid")).otherwise(F.col(name)).alias(name)
        if name == "method_id":
            return F.when(hit, F.col("_method")).otherwise(F.col(name)).cast("int").alias(name)
        return F.col(name)

    return joined.select(*[pick(c) for c in invoices.columns])


def complete_orders(events: DataFrame) -> DataFrame:
    """Per order with a counting event: whether every item pays an invoice, the status after, shop email."""
    counting = events.where(orders.counting(F.col("order_status")))
    per_event = counting.select("order_id", "event_ts", "received_ts", "order_status",
                                F.forall("items", orders.names_invoice).alias("_all"))
    per_order = per_event.groupBy("order_id").agg(
        F.bool_and("_all").alias("invoice_only"),
        F.max(F.struct("event_ts", "received_ts", "order_status")).alias("_last"))
    after = F.when(F.col("invoice_only"), F.lit("completed")).otherwise(F.col("_last.order_status"))
    return per_order.select("order_id", "invoice_only", after.alias("order_status_after"),
                            (~F.col("invoice_only")).alias("shop_email"))


def check_payment_requests(requests: DataFrame, invoices: DataFrame) -> DataFrame:
    """Per distinct request: payable (with amount) when it names an unpaid invoice of that client, closed, or not_found."""
    distinct = requests.select("cart_id", "invoice_id", "client_id").distinct()
    inv = invoices.select(F.col("id").alias("_id"), F.col("client_id").alias("_client"), "status_id",
                          money.invoice_amount().alias("_amount"))
    joined = distinct.join(inv, (distinct["invoice_id"] == inv["_id"]) & (distinct["client_id"] == inv["_client"]), "left")
    outcome = (F.when(F.col("_id").isNull(), F.lit("not_found"))
               .when(F.col("status_id") == UNPAID, F.lit("payable")).otherwise(F.lit("closed")))
    return joined.select("cart_id", "invoice_id", "client_id", outcome.alias("outcome"),
                         F.when(outcome == "payable", F.col("_amount")).alias("amount"))


def refresh_carts(cart_lines: DataFrame, requests: DataFrame, invoices: DataFrame) -> DataFrame:
    """Cart lines of carts with a request, in line with invoice state.

    Lines for other goods stay; invoice lines stay only while the invoice is
    unpaid; each payable requested invoice with no remaining line is added once
    as 'Invoice <id>' at its amount.
    """
    carts = requests.select("cart_id").distinct()
    lines = cart_lines.join(carts, "cart_id", "left_semi")
    unpaid = invoices.where(F.col("status_id") == UNPAID).select(F.col("id").alias("invoice_id"))
    goods = lines.where(F.col("invoice_id").isNull())
    open_lines = lines.where(F.col("invoice_id").isNotNull()).join(unpaid, "invoice_id", "left_semi")
    checked = check_payment_requests(requests, invoices).where(F.col("outcome") == "payable")
    wanted = checked.select("cart_id", "invoice_id", F.col("amount").cast("decimal(14,2)").alias("price")).distinct()
    missing = wanted.join(open_lines.select("cart_id", "invoice_id").distinct(), ["cart_id", "invoice_id"], "left_anti")
    added = missing.select("cart_id", "invoice_id", F.concat(F.lit("Invoice "), F.col("invoice_id").cast("string")).alias("name"), "price")
    cols = ["cart_id", "invoice_id", "name", "price"]
    return goods.select(*cols).unionByName(open_lines.select(*cols)).unionByName(added.select(*cols))
