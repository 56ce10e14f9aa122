"""Matching the ledger with the outside: bank receipts with invoices, and shop orders with what they paid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import dates, money, text
from ledgerline.operators.receivables import PAID, UNPAID
from ledgerline.operators.settlement import named_invoices


def payer_name(contact: Column) -> Column:
    """A contact as banks print it: ASCII letters and quote marks, upper-cased."""
    return F.upper(F.regexp_replace(F.coalesce(contact, F.lit("")), r"[^A-Za-z'\"]", ""))


def known_invoices(invoices: DataFrame, clients: DataFrame) -> DataFrame:
    """Invoices of known clients with their amount, reference and payer's name."""
    names = clients.select(F.col("id").alias("client_id"), "contact")
    priced = invoices.select("id", "client_id", "invoice_date", "status_id", "date_paid", "method_id", money.invoice_amount().alias("amount"))
    return priced.join(names, "client_id").select(
        "id", "invoice_date", "status_id", "date_paid", "method_id", "amount",
        text.bank_reference(F.col("id"), F.col("contact")).alias("reference"), payer_name(F.col("contact")).alias("name"))


def match_bank_lines(lines: DataFrame, known: DataFrame) -> DataFrame:
    """``line_id``, the number of invoices that each bank line may pay, and the invoice if there is one only.

    ``lines`` has ``line_id``, ``booked_on``, ``amount`` and ``text``. An invoice is
    a candidate from its date to the day it was paid. So the number of candidates
    on a day is a running total over days. Their ids are combined by exclusive or,
    where an id that comes and goes cancels out, which leaves the id of a single
    candidate. No line is ever paired with an invoice, however many share a name and amount.
    """
    opens, closes = F.col("invoice_date"), F.date_add("date_paid", 1)
    closed = (F.col("status_id") == PAID) & F.col("date_paid").isNotNull()
    changes = F.array_compact(F.array(
        F.struct(opens.alias("day"), F.lit(1).alias("n"), F.col("id").alias("ids")),
        F.when(closed, F.struct(closes.alias("day"), F.lit(-1).alias("n"), F.col("id").alias("ids")))))
    possible = known.where((F.col("status_id") == UNPAID) | ((F.col("status_id") == PAID) & (~closed | (F.col("date_paid") >= opens))))
    keys = possible.select("amount", F.explode(F.array("reference", "name")).alias("text"), changes.alias("_changes"))
    moves = keys.where("text <> ''").select("amount", "text", F.inline("_changes"), F.lit(False).alias("asked"))
    asked = lines.where("text <> ''").select("amount", "text", F.col("booked_on").alias("day"), F.lit(0).alias("n"),
                                             F.lit(0).cast("bigint").alias("ids"), F.lit(True).alias("asked"))
    days = moves.unionByName(asked).groupBy("amount", "text", "day").agg(
        F.sum("n").alias("n"), F.bit_xor("ids").alias("ids"), F.bool_or("asked").alias("asked"))
    so_far = Window.partitionBy("amount", "text").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    open_then = days.select("amount", "text", F.col("day").alias("booked_on"), "asked",
                            F.sum("n").over(so_far).alias("_n"), F.bit_xor("ids").over(so_far).alias("_ids")).where("asked").drop("asked")
    found = lines.join(open_then, ["amount", "text", "booked_on"], "left")
    return found.select("line_id", F.coalesce("_n", F.lit(0)).cast("bigint").alias("candidates"),
                        F.when(F.col("_n") == 1, F.col("_ids")).alias("invoice_id"))


def reconcile_orders(events: DataFrame, invoices: DataFrame) -> DataFrame:
    """One row per order and invoice it names: whether it settles or settled it, paid again, or paid nothing owed."""
    named = named_invoices(events).groupBy("order_id", "invoice_id").agg(F.min("event_ts").alias("ordered_at"))
    known = invoices.select(F.col("id").alias("invoice_id"), "status_id", "date_paid", money.invoice_amount().alias("amount"), F.lit(True).alias("_known"))
    joined = named.join(known, "invoice_id", "left")
    unpaid, paid = F.col("status_id") == UNPAID, F.col("status_id") == PAID
    pays = unpaid | (paid & (dates.utc_date(F.col("ordered_at")) == F.col("date_paid")))
    first = joined.where(pays).groupBy("invoice_id").agg(F.min(F.struct("ordered_at", "order_id"))["order_id"].alias("_first"))
    is_first = F.coalesce(F.col("_first") == F.col("order_id"), F.lit(False))
    outcome = (F.when(F.col("_known").isNull(), "unknown").when(unpaid & is_first, "settles").when(paid & is_first, "recorded")
               .when(unpaid | paid, "paid_again").otherwise("cancelled"))
    return joined.join(first, "invoice_id", "left").select("order_id", "invoice_id", "ordered_at", outcome.alias("outcome"), "amount")
