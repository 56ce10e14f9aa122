"""Reminder runs: how late each invoice is, what to say, and to whom.

Lateness counts whole days from the invoice date to ``as_of``. The thresholds
are strict: 30 days is current, 31 overdue, 90 overdue, 91 final notice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import money, text
from ledgerline.operators.documents import client_columns, invoice_html
from ledgerline.operators.receivables import CANCELLED, PAID, UNPAID
from ledgerline.settings import Settings

FINAL_NOTICE_SUBJECT = "FOR YOUR IMMEDIATE ATTENTION"


def days_late(settings: Settings) -> Column:
    return F.datediff(F.lit(settings.as_of), F.col("invoice_date")).cast("int")


def stage(status_id: Column, late: Column) -> Column:
    return (F.when(status_id == PAID, F.lit("receipt")).when(status_id == CANCELLED, F.lit("cancelled"))
            .when(late > 90, F.lit("final_notice")).when(late > 30, F.lit("overdue")).otherwise(F.lit("current")))


def subject(stage_col: Column, invoice_id: Column, settings: Settings) -> Column:
    tail = F.concat(invoice_id.cast("string"), F.lit(f" from {settings.business_name}"))
    return (F.when(stage_col == "receipt", F.concat(F.lit("Receipt "), tail))
            .when(stage_col == "cancelled", F.concat(F.lit("Cancelled Invoice "), tail))
            .when(stage_col == "final_notice", F.lit(FINAL_NOTICE_SUBJECT))
            .when(stage_col == "overdue", F.concat(F.lit("Overdue Invoice "), tail))
            .otherwise(F.concat(F.lit("Invoice "), tail)))


def heading(stage_col: Column) -> Column:
    return (F.when(stage_col == "receipt", F.lit("Receipt")).when(stage_col == "cancelled", F.lit("Cancelled Invoice"))
            .when(stage_col.isin("final_notice", "overdue"), F.lit("Overdue Invoice")).otherwise(F.lit("Invoice")))


def _with_client(invoices: DataFrame, clients: DataFrame, statuses: tuple) -> DataFrame:
    rows = invoices.where(F.col("status_id").isin(*statuses))
    return rows.join(client_columns(clients), "client_id", "inner")


def classify_invoices(invoices: DataFrame, clients: DataFrame, settings: Settings) -> DataFrame:
    """Stage, days late, subject, heading and priority for every invoice with a known client."""
    rows = _with_client(invoices, clients, (UNPAID, PAID, CANCELLED)).withColumn("_late", days_late(settings))
    st = stage(F.col("status_id"), F.col("_late"))
    return rows.select(
        F.col("id").alias("invoice_id"), F.col("_late").alias("days_late"), st.alias("stage"),
        subject(st, F.col("id"), settings).alias("subject"), heading(st).alias("heading"),
        st.isin("final_notice", "overdue").alias("high_priority"))


def payment_instructions(invoices: DataFrame, clients: DataFrame, settings: Settings) -> DataFrame:
    """Bank reference, plain amount and due date for every open invoice with a known client."""
    rows = _with_client(invoices, clients, (UNPAID,))
    return rows.select(
        F.col("id").alias("invoice_id"), text.bank_reference(F.col("id"), F.col("contact")).alias("bank_reference"),
        money.plain_amount(money.invoice_amount()).alias("amount_text"),
        F.date_add(F.col("invoice_date"), settings.payment_terms_days).alias("due_date"))


def reminder_run(invoices: DataFrame, clients: DataFrame, settings: Settings) -> DataFrame:
    """One message per open invoice with a known client, staged by lateness."""
    rows = _with_client(invoices, clients, (UNPAID,)).withColumn("_late", days_late(settings))
    rows = rows.withColumn("amount", money.invoice_amount())
    st = stage(F.col("status_id"), F.col("_late"))
    return rows.select(
        F.col("id").alias("invoice_id"), F.col("_late").alias("days_late"), st.alias("stage"),
        text.recipients(F.col("email"), settings.operator_email).alias("recipients"),
        subject(st, F.col("id"), settings).alias("subject"), (st != "current").alias("high_priority"),
        invoice_html(settings).alias("body"))


def build_outbox(invoices: DataFrame, clients: DataFrame, requests: DataFrame, settings: Settings) -> DataFrame:
    """One message per requested (invoice_id, is_copy) for invoices with a known client and status.

    Stage, subject and priority follow ``classify_invoices``. An original goes
    to the client's addresses, or to the operator when the client has none; a
    copy always goes to the operator. The body is the invoice document. Nothing
    is sent: the result is written as an outbox table.
    """
    wanted = requests.select(F.col("invoice_id").alias("id"), F.coalesce(F.col("is_copy"), F.lit(False)).alias("is_copy")).distinct()
    rows = _with_client(invoices.join(wanted, "id", "inner"), clients, (UNPAID, PAID, CANCELLED))
    rows = rows.withColumn("_late", days_late(settings)).withColumn("amount", money.invoice_amount())
    st = stage(F.col("status_id"), F.col("_late"))
    to = F.when(F.col("is_copy"), F.array(F.lit(settings.operator_email))).otherwise(
        text.recipients(F.col("email"), settings.operator_email))
    return rows.select(
        F.col("id").alias("invoice_id"), "is_copy", to.alias("recipients"), subject(st, F.col("id"), settings).alias("subject"),
        st.isin("final_notice", "overdue").alias("high_priority"), invoice_html(settings).alias("body"))
