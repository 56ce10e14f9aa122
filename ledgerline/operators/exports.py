"""Year-end exports: the rows of the four CSV reports for the last fiscal year.

Each export keeps the ledger's join types: invoice exports need an existing
client and a known status; the paid export also needs a known method; the
payments export needs a known method and expense type; mileage takes
invoices with a known client and every payment, duplicates included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import dates, money, text
from ledgerline.operators.payables import payment_details
from ledgerline.operators.receivables import client_names, known_client_invoices, status_text
from ledgerline.settings import Settings
from ledgerline.sources.csv_files import csv_line
from ledgerline.sources.tables import known_method, known_status, method_label, status_label

KINDS = ("invoices-raised", "invoices-paid", "payments", "mileage")


def _flag(col: str):
    return F.when(F.col(col), F.lit("True")).otherwise(F.lit("False"))


def _invoice_columns() -> list:
    return [
        F.col("id").alias("Invoice_Number"), F.coalesce(F.col("company"), F.col("contact")).alias("Client"),
        F.col("invoice_date").alias("Invoice_Date"), _flag("monthly").alias("Monthly"), _flag("yearly").alias("Yearly"),
        money.invoice_amount().alias("Amount"), status_label(F.col("status_id")).alias("Invoice_Status"),
        F.col("date_paid").alias("Date_Paid"), method_label(F.col("method_id")).alias("Payment_Method"),
    ]


def _with_clients(invoices: DataFrame, clients: DataFrame) -> DataFrame:
    return invoices.join(client_names(clients).select("client_id", "company", "contact"), "client_id", "inner")


def invoices_raised(invoices: DataFrame, clients: DataFrame, settings: Settings) -> DataFrame:
    """Invoices dated in the last fiscal year, any status; ordered by date, then number."""
    year = dates.last_fiscal_year(settings)
    rows = invoices.where(year.contains(F.col("invoice_date")) & known_status(F.col("status_id")))
    return _with_clients(rows, clients).select(*_invoice_columns()).orderBy("Invoice_Date", "Invoice_Number")


def invoices_paid(invoices: DataFrame, clients: DataFrame, settings: Settings) -> DataFrame:
    """Invoices paid in the last fiscal year with a known method, any status; ordered by paid date."""
    year = dates.last_fiscal_year(settings)
    rows = invoices.where(year.contains(F.col("date_paid")) & known_status(F.col("status_id"))
                          & known_method(F.col("method_id")))
    return _with_clients(rows, clients).select(*_invoice_columns()).orderBy("Date_Paid", "Invoice_Number")


def payments_export(payments: DataFrame, expense_types: DataFrame, settings: Settings) -> DataFrame:
    """Payments billed in the last fiscal year, non-expenses included; ordered by paid date."""
    year = dates.last_fiscal_year(settings)
    rows = payment_details(payments.where(year.contains(F.col("invoice_date"))), expense_types)
    return rows.select(
        F.col("id").alias("Payment_Number"), F.col("supplier").alias("Supplier"),
        F.col("notes").alias("Nature_of_Expense"), F.col("invoice_date").alias("Invoice_Date"),
        F.col("amount").alias("Amount"), F.col("reference").alias("Supplier_Reference"),
        F.col("expense_type").alias("Expense_Type"), F.col("date_paid").alias("Date_Paid"),
        F.col("method").alias("Payment_Method"),
    ).orderBy("Date_Paid", "Payment_Number")


def mileage_export(invoices: DataFrame, clients: DataFrame, payments: DataFrame, settings: Settings) -> DataFrame:
    """Business miles from invoices (known clients) and all payments in the last fiscal year, by date."""
    year = dates.last_fiscal_year(settings)
    in_year = year.contains(F.col("invoice_date")) & (F.col("mileage") > 0)
    inv = _with_clients(invoices.where(in_year), clients).select(
        F.coalesce(F.col("company"), F.col("contact")).alias("Client"), F.col("invoice_date").alias("Date"),
        F.col("mileage").alias("Miles"))
    pay = payments.where(in_year).select(F.col("supplier").alias("Client"), F.col("invoice_date").alias("Date"),
                                         F.col("mileage").alias("Miles"))
    return inv.unionByName(pay).orderBy("Date")


STATEMENT_HEADER = ["Invoice", "Date", "Status", "Amount"]


def statement_file_names(clients: DataFrame) -> DataFrame:
    """``client_id`` and ``file_name``: the client's name and id, since names repeat."""
    name = F.substring(text.slug_col(F.coalesce("company", "contact", F.lit(""))), 1, 80)
    return client_names(clients).select("client_id", F.concat_ws("-", F.nullif(name, F.lit("")), "client_id", F.lit("statement.csv")).alias("file_name"))


def statement_file_lines(invoices: DataFrame, clients: DataFrame) -> DataFrame:
    """``file_name`` and ``line`` for every statement line, with ``invoice_date`` and ``invoice_id`` to sort by."""
    line = csv_line(F.col("id"), dates.long_date(F.col("invoice_date")).alias("date"),
                    status_text(F.col("status_id"), F.col("method_id"), F.col("date_paid")).alias("status"),
                    money.invoice_amount().alias("amount"))
    rows = known_client_invoices(invoices, clients).select("client_id", "invoice_date", F.col("id").alias("invoice_id"), line.alias("line"))
    return rows.join(statement_file_names(clients), "client_id")
