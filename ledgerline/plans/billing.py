"""Billing runs and table-change jobs.

Jobs that change a table write its next version under a new run folder in the
session's shared folder and return the rows they added or kept. The rows
added are written first and read back, so the appended table and the result
come from one computation of the new ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import dates, money, text
from ledgerline.operators import changes
from ledgerline.operators.common import high_water_mark
from ledgerline.operators.receivables import client_names
from ledgerline.plans import sql
from ledgerline.session import run_folder
from ledgerline.settings import DEFAULT_SETTINGS, Settings
from ledgerline.sources.tables import read_table


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as Parquet under ``folder/name`` and return the stored table."""
    path = os.path.join(folder, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def append_renewals(invoices: DataFrame, due: DataFrame, months: int, folder: str) -> DataFrame:
    """Renew ``due`` by ``months``, write the new rows and the extended invoice table; return the new rows."""
    new_rows = changes.renew_invoices(due, months, high_water_mark(invoices))
    stored = write_table(new_rows, folder, "new_invoices")
    write_table(invoices.unionByName(stored.drop("source_id")), folder, "invoices")
    return stored


def renew_yearly_due(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Copy every yearly invoice due next month one year forward as a new unpaid invoice."""
    invoices = read_table(spark, root, "invoices")
    window = dates.yearly_renewal_window(settings)
    due = invoices.where(F.col("yearly") & window.contains(F.col("invoice_date")))
    return append_renewals(invoices, due, 12, run_folder(spark, "renew-yearly"))


def renew_monthly_due(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Copy every monthly invoice of last month one month forward as a new unpaid invoice."""
    invoices = read_table(spark, root, "invoices")
    window = dates.monthly_renewal_window(settings)
    due = invoices.where(F.col("monthly") & window.contains(F.col("invoice_date")))
    return append_renewals(invoices, due, 1, run_folder(spark, "renew-monthly"))


_RENEW = """
WITH due AS (SELECT * FROM invoices WHERE {flag} AND invoice_date BETWEEN DATE '{start}' AND DATE '{end}'),
m AS (SELECT max(id) AS mx FROM invoices)
SELECT m.mx + row_number() OVER (ORDER BY d.id) AS id, d.id AS source_id, d.client_id,
       CAST(d.invoice_date + INTERVAL {months} MONTH AS DATE) AS invoice_date, d.monthly, d.yearly,
       d.item1, d.price1, d.item2, d.price2, d.item3, d.price3, d.item4, d.price4, d.item5, d.price5,
       1 AS status_id, NULL::DATE AS date_paid, NULL::INT AS method_id, NULL::INT AS mileage, NULL::VARCHAR AS notes
FROM due d, m
"""
RENEW_YEARLY_DUE_SQL = _RENEW.format(flag="yearly", start="2025-07-01", end="2025-07-31", months=12)
RENEW_MONTHLY_DUE_SQL = _RENEW.format(flag="monthly", start="2026-05-01", end="2026-05-31", months=1)


def monthly_billing_run(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Renew last month's monthly invoices and queue one message per new invoice with a known client."""
    invoices = read_table(spark, root, "invoices")
    clients = read_table(spark, root, "billing_clients")
    folder = run_folder(spark, "monthly-billing")
    window = dates.monthly_renewal_window(settings)
    due = invoices.where(F.col("monthly") & window.contains(F.col("invoice_date")))
    new_rows = append_renewals(invoices, due, 1, folder)
    known = client_names(clients).select("client_id", "email", F.lit(True).alias("_known"))
    joined = new_rows.join(known, "client_id", "left")
    subject = F.concat(F.lit("Invoice "), F.col("id").cast("string"), F.lit(f" from {settings.business_name}"))
    result = joined.select(
        "id", "source_id", "client_id", "invoice_date", money.invoice_amount().alias("amount"),
        F.when(F.col("_known"), subject).alias("subject"),
        F.when(F.col("_known"), text.recipients(F.col("email"), settings.operator_email)).alias("recipients"),
    )
    stored = write_table(result, folder, "billing_result")
    outbox = stored.where(F.col("subject").isNotNull()).select(
        F.col("id").alias("invoice_id"), F.lit(False).alias("is_copy"), "recipients", "subject",
        F.lit(False).alias("high_priority"))
    write_table(outbox, folder, "outbox")
    return stored


MONTHLY_BILLING_RUN_SQL = f"""
WITH due AS (SELECT * FROM invoices WHERE monthly AND invoice_date BETWEEN DATE '2026-05-01' AND DATE '2026-05-31'),
m AS (SELECT max(id) AS mx FROM invoices),
n AS (
    SELECT m.mx + row_number() OVER (ORDER BY d.id) AS id, d.id AS source_id, d.client_id,
           CAST(d.invoice_date + INTERVAL 1 MONTH AS DATE) AS invoice_date,
           CAST({sql.AMOUNT} AS DECIMAL(14, 2)) AS amount
    FROM due d, m
)
SELECT n.id, n.source_id, n.client_id, n.invoice_date, n.amount,
       CASE WHEN c.id IS NOT NULL THEN 'Invoice ' || CAST(n.id AS VARCHAR) || ' from Harbour Lane Bookkeeping' END AS subject,
       CASE WHEN c.id IS NOT NULL THEN
           CASE WHEN len(list_filter(list_transform(string_split(coalesce(c.email, ''), ','), lambda x: trim(x)), lambda x: x <> '')) > 0
                THEN list_filter(list_transform(string_split(coalesce(c.email, ''), ','), lambda x: trim(x)), lambda x: x <> '')
                ELSE ['accounts@harbour-lane.example'] END
       END AS recipients
FROM n LEFT JOIN billing_clients c ON c.id = n.client_id
"""


def copy_invoices(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """An unpaid, unnumbered draft of every invoice."""
    return changes.copy_invoices(read_table(spark, root, "invoices"))


COPY_INVOICES_SQL = """
SELECT id AS source_id, NULL::BIGINT AS id, client_id, invoice_date, monthly, yearly,
       item1, price1, item2, price2, item3, price3, item4, price4, item5, price5,
       1 AS status_id, NULL::DATE AS date_paid, NULL::INT AS method_id, mileage, notes
FROM invoices
"""


def project_monthly_billing(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS,
                            steps: int = 12) -> DataFrame:
    """A year of monthly renewals of last month's monthly invoices, each from the previous copy."""
    invoices = read_table(spark, root, "invoices")
    window = dates.monthly_renewal_window(settings)
    sources = invoices.where(F.col("monthly") & window.contains(F.col("invoice_date")))
    return changes.project_monthly(sources, steps)


PROJECT_MONTHLY_BILLING_SQL = f"""
WITH RECURSIVE src AS (
    SELECT id, invoice_date, CAST({sql.AMOUNT} AS DECIMAL(14, 2)) AS amount FROM invoices
    WHERE monthly AND invoice_date BETWEEN DATE '2026-05-01' AND DATE '2026-05-31'
), chain(source_id, step, invoice_date, amount) AS (
    SELECT id, 1, CAST(invoice_date + INTERVAL 1 MONTH AS DATE), amount FROM src
    UNION ALL
    SELECT source_id, step + 1, CAST(invoice_date + INTERVAL 1 MONTH AS DATE), amount FROM chain WHERE step < 12
)
SELECT source_id, CAST(step AS INT) AS step, invoice_date, amount FROM chain
"""


def delete_posted_payments(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The payments table without every payment named by a delete post; written to a new path."""
    payments = read_table(spark, root, "payments")
    ids = changes.delete_post_ids(read_table(spark, root, "payment_forms"))
    return write_table(changes.delete_rows(payments, ids), run_folder(spark, "delete-payments"), "payments")


DELETE_POSTED_PAYMENTS_SQL = """
SELECT * FROM payments WHERE id NOT IN (
    SELECT TRY_CAST(trim(id) AS BIGINT) FROM payment_forms
    WHERE action = 'delete' AND regexp_full_match(trim(id), '[+-]?[0-9]+') AND TRY_CAST(trim(id) AS BIGINT) IS NOT NULL
)
"""


def resolve_supplier_merge_chains(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Supplier names after applying the clean-up rules until they stop changing."""
    return changes.resolve_supplier_chains(read_table(spark, root, "payments"))
