"""Payables jobs: labelled payment lists, totals, expense types and supplier names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.functions import dates
from ledgerline.operators import payables as pay
from ledgerline.plans import sql
from ledgerline.settings import DEFAULT_SETTINGS, Settings
from ledgerline.sources.tables import read_table

DEFAULT_SUPPLIER = "brackenfold fuel services ltd"
DEFAULT_EXPENSE_TYPE = 6


def _payments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "payments")


def _types(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "expense_types")


def payment_details(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Payments with method label, expense type name and expense flag."""
    df = pay.payment_details(_payments(spark, root), _types(spark, root))
    return df.select("id", "supplier", "invoice_date", "date_paid", "amount", "reference", "method",
                     "expense_type_id", "expense_type", "is_expense")


_LABELLED = f"""
SELECT p.id, p.supplier, p.invoice_date, p.date_paid, p.amount, {sql.method('p.method_id')} AS method,
       t.expense_type, t.is_expense
FROM payments p JOIN expense_types t ON t.id = p.expense_type_id WHERE p.method_id BETWEEN 1 AND 7"""

PAYMENT_DETAILS_SQL = f"""
SELECT p.id, p.supplier, p.invoice_date, p.date_paid, p.amount, p.reference, {sql.method('p.method_id')} AS method,
       p.expense_type_id, t.expense_type, t.is_expense
FROM payments p JOIN expense_types t ON t.id = p.expense_type_id WHERE p.method_id BETWEEN 1 AND 7
"""


def payments_in_period(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS,
                       preset: str = "accounting-period-to-date") -> DataFrame:
    """Labelled payments whose bill date falls in a reporting period."""
    return pay.payments_in_period(_payments(spark, root), _types(spark, root), dates.period(preset, settings))


PAYMENTS_IN_PERIOD_SQL = _LABELLED + " AND p.invoice_date BETWEEN DATE '2026-04-06' AND DATE '2026-06-15'"


def payments_trailing_year(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Labelled payments with either date in the year before as_of."""
    return pay.payments_trailing_year(_payments(spark, root), _types(spark, root), settings)


PAYMENTS_TRAILING_YEAR_SQL = _LABELLED + " AND (p.invoice_date >= DATE '2025-06-15' OR p.date_paid >= DATE '2025-06-15')"


def supplier_payments(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS,
                      supplier: str = DEFAULT_SUPPLIER, preset: str = "accounting-period-to-date") -> DataFrame:
    """One supplier's labelled payments paid in a reporting period."""
    return pay.supplier_payments(_payments(spark, root), _types(spark, root), supplier, dates.period(preset, settings))


SUPPLIER_PAYMENTS_SQL = (_LABELLED + " AND lower(p.supplier) = 'brackenfold fuel services ltd'"
                         " AND p.date_paid BETWEEN DATE '2026-04-06' AND DATE '2026-06-15'")


def expense_type_payments(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS,
                          type_id: int = DEFAULT_EXPENSE_TYPE, preset: str = "accounting-period-to-date") -> DataFrame:
    """One expense type's labelled payments paid in a reporting period."""
    return pay.expense_type_payments(_payments(spark, root), _types(spark, root), type_id, dates.period(preset, settings))


EXPENSE_TYPE_PAYMENTS_SQL = (_LABELLED + " AND p.expense_type_id = 6"
                             " AND p.date_paid BETWEEN DATE '2026-04-06' AND DATE '2026-06-15'")


def payment_totals_by_supplier(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS,
                               preset: str = "accounting-period-to-date") -> DataFrame:
    """Count and total paid per supplier (ignoring case) in a reporting period."""
    return pay.payment_totals_by_supplier(_payments(spark, root), _types(spark, root), dates.period(preset, settings))


PAYMENT_TOTALS_BY_SUPPLIER_SQL = """
SELECT lower(p.supplier) AS supplier_key, count(*) AS payments, CAST(sum(p.amount) AS DECIMAL(38, 2)) AS total
FROM payments p JOIN expense_types t ON t.id = p.expense_type_id
WHERE p.method_id BETWEEN 1 AND 7 AND p.date_paid BETWEEN DATE '2026-04-06' AND DATE '2026-06-15'
GROUP BY 1
"""


def payment_totals_by_expense_type(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS,
                                   preset: str = "accounting-period-to-date") -> DataFrame:
    """Count and total paid per expense type in a reporting period."""
    return pay.payment_totals_by_expense_type(_payments(spark, root), _types(spark, root), dates.period(preset, settings))


PAYMENT_TOTALS_BY_EXPENSE_TYPE_SQL = """
SELECT p.expense_type_id, t.expense_type, t.is_expense, count(*) AS payments,
       CAST(sum(p.amount) AS DECIMAL(38, 2)) AS total
FROM payments p JOIN expense_types t ON t.id = p.expense_type_id
WHERE p.method_id BETWEEN 1 AND 7 AND p.date_paid BETWEEN DATE '2026-04-06' AND DATE '2026-06-15'
GROUP BY 1, 2, 3
"""


def expense_type_usage(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """All-time usage of every expense type and whether it could be deleted."""
    return pay.expense_type_usage(_payments(spark, root), _types(spark, root))


EXPENSE_TYPE_USAGE_SQL = """
SELECT t.id AS expense_type_id, t.expense_type, t.is_expense, count(p.id) AS payments,
       CAST(sum(p.amount) AS DECIMAL(38, 2)) AS total, count(p.id) = 0 AS deletable
FROM expense_types t LEFT JOIN payments p ON p.expense_type_id = t.id
GROUP BY 1, 2, 3
"""


def supplier_directory(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Distinct suppliers ignoring case, in directory order."""
    return pay.supplier_directory(_payments(spark, root))


SUPPLIER_DIRECTORY_SQL = """
WITH g AS (SELECT lower(supplier) AS supplier_key, min(supplier) AS spelling FROM payments GROUP BY 1)
SELECT supplier_key,
       CASE WHEN lower(substr(spelling, 1, 4)) = 'the ' THEN substr(spelling, 5) || ' (The)' ELSE spelling END AS display_name,
       regexp_replace(upper(spelling), '^THE ', '') AS sort_key
FROM g
"""


def supplier_name_variants(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Spellings of suppliers written several ways."""
    return pay.spelling_variants(_payments(spark, root))


_NORMALIZED = "lower(trim(regexp_replace(supplier, '\\s+', ' ', 'g')))"
SUPPLIER_NAME_VARIANTS_SQL = f"""
WITH s AS (SELECT supplier, {_NORMALIZED} AS normalized, count(*) AS payments FROM payments GROUP BY 1, 2),
m AS (SELECT normalized FROM s GROUP BY 1 HAVING count(*) >= 2)
SELECT s.normalized, s.supplier AS spelling, s.payments FROM s JOIN m USING (normalized)
"""


def find_duplicate_payments(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Payments entered more than once under different ids."""
    return pay.find_duplicate_payments(_payments(spark, root))


FIND_DUPLICATE_PAYMENTS_SQL = f"""
WITH k AS (
    SELECT id, {_NORMALIZED} AS s, invoice_date, amount, reference, expense_type_id, date_paid, method_id FROM payments
), g AS (
    SELECT s, invoice_date, amount, reference, expense_type_id, date_paid, method_id, min(id) AS first_id, count(*) AS copies
    FROM k GROUP BY ALL HAVING count(*) >= 2
)
SELECT k.id, g.first_id, g.copies FROM k JOIN g
  ON k.s IS NOT DISTINCT FROM g.s AND k.invoice_date IS NOT DISTINCT FROM g.invoice_date
 AND k.amount IS NOT DISTINCT FROM g.amount AND k.reference IS NOT DISTINCT FROM g.reference
 AND k.expense_type_id IS NOT DISTINCT FROM g.expense_type_id AND k.date_paid IS NOT DISTINCT FROM g.date_paid
 AND k.method_id IS NOT DISTINCT FROM g.method_id
"""


def supplier_spend_by_fiscal_year(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Count and total per supplier (ignoring case) and fiscal year."""
    return pay.fiscal_year_spend(_payments(spark, root), _types(spark, root), settings)


SUPPLIER_SPEND_BY_FISCAL_YEAR_SQL = f"""
SELECT lower(p.supplier) AS supplier_key, CAST({sql.fiscal_year('p.invoice_date')} AS INT) AS fiscal_year,
       count(*) AS payments, CAST(sum(p.amount) AS DECIMAL(38, 2)) AS total
FROM payments p WHERE p.method_id BETWEEN 1 AND 7 AND p.expense_type_id IN (SELECT id FROM expense_types)
GROUP BY 1, 2
"""


def unusual_payments(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """All supplier payments ranked by how unusual they are for their supplier, for a bookkeeper to check."""
    return pay.unusual_payments(_payments(spark, root), _types(spark, root))
