"""Year-end export jobs: write the CSV reports and hand back what was written.

Reports go to a new folder under the session's shared folder (see
``ledgerline.session.run_folder``), or to the folder a caller passes to
``write_year_end_exports``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerline.functions import dates, text
from ledgerline.operators import exports as ex
from ledgerline.plans import sql
from ledgerline.session import run_folder
from ledgerline.settings import DEFAULT_SETTINGS, Settings
from ledgerline.sources.csv_sink import CsvReport, read_csv_report, report_name, write_csv_report
from ledgerline.sources.tables import Ledger, load_ledger


def export_rows(ledger: Ledger, kind: str) -> DataFrame:
    s = ledger.settings
    if kind == "invoices-raised":
        return ex.invoices_raised(ledger.invoices, ledger.clients, s)
    if kind == "invoices-paid":
        return ex.invoices_paid(ledger.invoices, ledger.clients, s)
    if kind == "payments":
        return ex.payments_export(ledger.payments, ledger.expense_types, s)
    if kind == "mileage":
        return ex.mileage_export(ledger.invoices, ledger.clients, ledger.payments, s)
    raise ValueError(f"unknown export kind {kind!r}")


def export_file_name(kind: str, settings: Settings) -> str:
    year = dates.last_fiscal_year(settings)
    return report_name(text.slug(settings.business_name), kind, year.start, year.end + dt.timedelta(days=1))


def write_export(ledger: Ledger, kind: str, folder: str) -> tuple[CsvReport | None, DataFrame]:
    """Write one export; return the report (None when empty) and its rows."""
    rows = export_rows(ledger, kind)
    return write_csv_report(rows, folder, export_file_name(kind, ledger.settings)), rows


def _export_job(spark: SparkSession, root: str, settings: Settings, kind: str) -> DataFrame:
    ledger = load_ledger(spark, root, settings)
    report, rows = write_export(ledger, kind, run_folder(spark, "year-end"))
    if report is None:
        return rows
    return read_csv_report(spark, report.parts, rows.schema, header=False)


def export_invoices_raised(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Invoices raised in the last fiscal year, written as CSV and read back."""
    return _export_job(spark, root, settings, "invoices-raised")


def export_invoices_paid(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Invoices paid in the last fiscal year, written as CSV and read back."""
    return _export_job(spark, root, settings, "invoices-paid")


def export_payments(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Supplier payments billed in the last fiscal year, written as CSV and read back."""
    return _export_job(spark, root, settings, "payments")


def export_mileage(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Business miles of the last fiscal year, written as CSV and read back."""
    return _export_job(spark, root, settings, "mileage")


REPORT_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("file_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
])


def write_year_end_exports(ledger: Ledger, folder: str) -> list[tuple[str, str | None, int]]:
    """Write the four exports into ``folder``; return (kind, file name or None, data rows)."""
    spark = ledger.invoices.sparkSession
    report = []
    for kind in ex.KINDS:
        written, rows = write_export(ledger, kind, folder)
        if written is None:
            report.append((kind, None, 0))
            continue
        count = read_csv_report(spark, written.parts, rows.schema, header=False).count()
        report.append((kind, export_file_name(kind, ledger.settings), count))
    return report


def year_end_exports(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Run the four year-end exports into one new folder and report what was written."""
    ledger = load_ledger(spark, root, settings)
    report = write_year_end_exports(ledger, run_folder(spark, "year-end"))
    return spark.createDataFrame(report, REPORT_SCHEMA)


_INV = f"""
    i.id AS Invoice_Number, coalesce(c.company, c.contact) AS Client, i.invoice_date AS Invoice_Date,
    CASE WHEN i.monthly THEN 'True' ELSE 'False' END AS Monthly, CASE WHEN i.yearly THEN 'True' ELSE 'False' END AS Yearly,
    CAST({sql.AMOUNT} AS DECIMAL(14, 2)) AS Amount, {sql.status('i.status_id')} AS Invoice_Status,
    i.date_paid AS Date_Paid, {sql.method('i.method_id')} AS Payment_Method
    FROM invoices i JOIN billing_clients c ON c.id = i.client_id"""
_YEAR = "BETWEEN DATE '2025-04-06' AND DATE '2026-04-05'"

EXPORT_INVOICES_RAISED_SQL = f"SELECT {_INV} WHERE i.status_id IN (1, 2, 3) AND i.invoice_date {_YEAR}"
EXPORT_INVOICES_PAID_SQL = (f"SELECT {_INV} WHERE i.status_id IN (1, 2, 3) AND i.method_id BETWEEN 1 AND 7 "
                            f"AND i.date_paid {_YEAR}")
EXPORT_PAYMENTS_SQL = f"""
SELECT p.id AS Payment_Number, p.supplier AS Supplier, p.notes AS Nature_of_Expense, p.invoice_date AS Invoice_Date,
       p.amount AS Amount, p.reference AS Supplier_Reference, t.expense_type AS Expense_Type, p.date_paid AS Date_Paid,
       {sql.method('p.method_id')} AS Payment_Method
FROM payments p JOIN expense_types t ON t.id = p.expense_type_id
WHERE p.method_id BETWEEN 1 AND 7 AND p.invoice_date {_YEAR}
"""
EXPORT_MILEAGE_SQL = f"""
SELECT coalesce(c.company, c.contact) AS Client, i.invoice_date AS Date, i.mileage AS Miles
FROM invoices i JOIN billing_clients c ON c.id = i.client_id WHERE i.mileage > 0 AND i.invoice_date {_YEAR}
UNION ALL
SELECT supplier, invoice_date, mileage FROM payments WHERE mileage > 0 AND invoice_date {_YEAR}
"""
YEAR_END_EXPORTS_SQL = f"""
WITH counts AS (
    SELECT 'invoices-raised' AS kind, (SELECT count(*) FROM ({EXPORT_INVOICES_RAISED_SQL})) AS n
    UNION ALL SELECT 'invoices-paid', (SELECT count(*) FROM ({EXPORT_INVOICES_PAID_SQL}))
    UNION ALL SELECT 'payments', (SELECT count(*) FROM ({EXPORT_PAYMENTS_SQL}))
    UNION ALL SELECT 'mileage', (SELECT count(*) FROM ({EXPORT_MILEAGE_SQL}))
)
SELECT kind, CASE WHEN n > 0 THEN 'harbour-lane-bookkeeping-' || kind || '-2025-04-06-2026-04-06.csv' END AS file_name,
       n AS row_count
FROM counts
"""
