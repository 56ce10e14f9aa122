"""Report jobs over a stored ledger: profit and loss, trends, ageing, quality.

Each job takes a session and the folder holding the ledger tables and returns
a lazy DataFrame. The ``*_SQL`` constants state the same results in plain SQL
over the stored tables; the test suite runs them on DuckDB and compares.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import money
from ledgerline.operators import payables, reports
from ledgerline.plans import sql
from ledgerline.settings import DEFAULT_SETTINGS, Settings
from ledgerline.sources.tables import METHODS, STATUSES, load_ledger, read_table


def profit_and_loss(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Fiscal-year-to-date profit and loss (one row)."""
    ledger = load_ledger(spark, root, settings)
    return reports.profit_and_loss(ledger.invoices, ledger.payments, ledger.expense_types, settings)


_COUNTED_PAYMENTS = """
    SELECT p.*, t.is_expense FROM payments p JOIN expense_types t ON t.id = p.expense_type_id
    WHERE p.method_id BETWEEN 1 AND 7"""

PROFIT_AND_LOSS_SQL = f"""
WITH inv AS (
    SELECT {sql.AMOUNT} AS amount FROM invoices
    WHERE status_id IN (1, 2) AND invoice_date BETWEEN DATE '2026-04-06' AND DATE '2026-06-15'
), pay AS ({_COUNTED_PAYMENTS} AND p.invoice_date BETWEEN DATE '2026-04-06' AND DATE '2026-06-15'
), s AS (
    SELECT
        (SELECT coalesce(sum(amount), 0) FROM inv) AS ti,
        (SELECT coalesce(sum(amount), 0) FROM pay WHERE is_expense AND expense_type_id = 1) AS tc,
        (SELECT coalesce(sum(amount), 0) FROM pay WHERE is_expense AND expense_type_id <> 1) AS other,
        (SELECT coalesce(sum(amount), 0) FROM pay WHERE NOT is_expense AND expense_type_id = 13) AS td
)
SELECT DATE '2026-04-06' AS period_start, DATE '2027-04-05' AS period_end,
    CAST(ti AS DECIMAL(38, 2)) AS total_invoices, CAST(tc AS DECIMAL(38, 2)) AS total_capital,
    CAST(tc * 0.18 AS DECIMAL(38, 4)) AS capital_allowance,
    CAST(tc * 0.18 + other AS DECIMAL(38, 4)) AS total_expenses,
    CAST(td AS DECIMAL(38, 2)) AS total_dividends,
    CAST(ti - (tc * 0.18 + other) AS DECIMAL(38, 4)) AS net_profit
FROM s
"""


def profit_and_loss_history(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Profit and loss for every fiscal year in the ledger."""
    ledger = load_ledger(spark, root, settings)
    return reports.profit_and_loss_history(ledger.invoices, ledger.payments, ledger.expense_types, settings)


PROFIT_AND_LOSS_HISTORY_SQL = f"""
WITH facts AS (
    SELECT {sql.fiscal_year('invoice_date')} AS fy, 'i' AS kind, {sql.AMOUNT} AS amount,
           NULL::INT AS expense_type_id, NULL::BOOLEAN AS is_expense
    FROM invoices WHERE status_id IN (1, 2)
    UNION ALL
    SELECT {sql.fiscal_year('invoice_date')}, 'p', amount, expense_type_id, is_expense FROM ({_COUNTED_PAYMENTS})
), s AS (
    SELECT fy,
        coalesce(sum(amount) FILTER (WHERE kind = 'i'), 0) AS ti,
        coalesce(sum(amount) FILTER (WHERE kind = 'p' AND is_expense AND expense_type_id = 1), 0) AS tc,
        coalesce(sum(amount) FILTER (WHERE kind = 'p' AND is_expense AND expense_type_id <> 1), 0) AS other,
        coalesce(sum(amount) FILTER (WHERE kind = 'p' AND NOT is_expense AND expense_type_id = 13), 0) AS td
    FROM facts GROUP BY fy
)
SELECT CAST(fy AS INT) AS fiscal_year, CAST(fy AS VARCHAR) || '/' || CAST(fy + 1 AS VARCHAR) AS label,
    CAST(ti AS DECIMAL(38, 2)) AS total_invoices, CAST(tc AS DECIMAL(38, 2)) AS total_capital,
    CAST(tc * 0.18 AS DECIMAL(38, 4)) AS capital_allowance,
    CAST(tc * 0.18 + other AS DECIMAL(38, 4)) AS total_expenses,
    CAST(td AS DECIMAL(38, 2)) AS total_dividends,
    CAST(ti - (tc * 0.18 + other) AS DECIMAL(38, 4)) AS net_profit
FROM s
"""


def monthly_income_and_spend(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Invoiced income and expense spend per calendar month."""
    ledger = load_ledger(spark, root, settings)
    return reports.monthly_income_and_spend(ledger.invoices, ledger.payments, ledger.expense_types)


MONTHLY_INCOME_AND_SPEND_SQL = f"""
WITH facts AS (
    SELECT date_trunc('month', invoice_date)::DATE AS month, {sql.AMOUNT} AS inv, NULL AS pay
    FROM invoices WHERE status_id IN (1, 2)
    UNION ALL
    SELECT date_trunc('month', invoice_date)::DATE, NULL, amount FROM ({_COUNTED_PAYMENTS}) WHERE is_expense
)
SELECT month, CAST(coalesce(sum(inv), 0) AS DECIMAL(38, 2)) AS invoiced,
       CAST(coalesce(sum(pay), 0) AS DECIMAL(38, 2)) AS spent
FROM facts GROUP BY month
"""


def client_revenue_by_fiscal_year(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Invoice count and revenue per client and fiscal year."""
    return reports.client_revenue_by_fiscal_year(read_table(spark, root, "invoices"), settings)


CLIENT_REVENUE_BY_FISCAL_YEAR_SQL = f"""
SELECT client_id, CAST({sql.fiscal_year('invoice_date')} AS INT) AS fiscal_year, count(*) AS invoices,
       CAST(sum({sql.AMOUNT}) AS DECIMAL(38, 2)) AS revenue
FROM invoices WHERE status_id IN (1, 2) GROUP BY 1, 2
"""


def aged_debt_by_client(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Unpaid amounts per client by lateness band."""
    ledger = load_ledger(spark, root, settings)
    return reports.aged_debt_by_client(ledger.invoices, ledger.clients, settings)


AGED_DEBT_BY_CLIENT_SQL = f"""
WITH u AS (
    SELECT i.client_id, {sql.AMOUNT} AS amount, DATE '2026-06-15' - i.invoice_date AS late
    FROM invoices i WHERE i.status_id = 1 AND i.client_id IN (SELECT id FROM billing_clients)
)
SELECT client_id,
    CAST(coalesce(sum(amount) FILTER (WHERE late <= 30), 0) AS DECIMAL(38, 2)) AS current_due,
    CAST(coalesce(sum(amount) FILTER (WHERE late > 30 AND late <= 90), 0) AS DECIMAL(38, 2)) AS overdue_due,
    CAST(coalesce(sum(amount) FILTER (WHERE late > 90), 0) AS DECIMAL(38, 2)) AS final_notice_due,
    CAST(sum(amount) AS DECIMAL(38, 2)) AS total_due,
    CAST(max(late) AS INT) AS oldest_days
FROM u GROUP BY client_id
"""


def days_to_pay_by_client(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """How quickly each known client pays."""
    ledger = load_ledger(spark, root, settings)
    return reports.days_to_pay_by_client(ledger.invoices, ledger.clients)


DAYS_TO_PAY_BY_CLIENT_SQL = """
SELECT client_id, count(*) AS paid_invoices, avg(date_paid - invoice_date)::DOUBLE AS mean_days,
       CAST(max(date_paid - invoice_date) AS INT) AS max_days
FROM invoices
WHERE status_id = 2 AND date_paid IS NOT NULL AND client_id IN (SELECT id FROM billing_clients)
GROUP BY client_id
"""


def approx_days_to_pay_quantiles(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Approximate median and 90th percentile days-to-pay per client."""
    return reports.approx_days_to_pay_quantiles(read_table(spark, root, "invoices"))


def approx_distinct_suppliers_by_year(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Estimated distinct suppliers paid per fiscal year."""
    return payables.approx_distinct_suppliers(read_table(spark, root, "payments"), settings)


def ledger_quality_report(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Rows failing each business expectation."""
    ledger = load_ledger(spark, root, settings)
    return reports.ledger_quality_report(ledger.invoices, ledger.clients, ledger.payments, ledger.expense_types)


LEDGER_QUALITY_REPORT_SQL = """
SELECT 'orphan_invoice' AS check_name, count(*) AS failing_rows FROM invoices WHERE client_id NOT IN (SELECT id FROM billing_clients)
UNION ALL SELECT 'invoice_unknown_method', count(*) FROM invoices WHERE method_id IS NOT NULL AND method_id NOT BETWEEN 1 AND 7
UNION ALL SELECT 'paid_without_date', count(*) FROM invoices WHERE status_id = 2 AND date_paid IS NULL
UNION ALL SELECT 'paid_before_invoice', count(*) FROM invoices WHERE date_paid < invoice_date
UNION ALL SELECT 'unpaid_with_paid_date', count(*) FROM invoices WHERE status_id = 1 AND date_paid IS NOT NULL
UNION ALL SELECT 'price_without_item', count(*) FROM invoices
    WHERE (price2 IS NOT NULL AND item2 IS NULL) OR (price3 IS NOT NULL AND item3 IS NULL)
       OR (price4 IS NOT NULL AND item4 IS NULL) OR (price5 IS NOT NULL AND item5 IS NULL)
UNION ALL SELECT 'both_recurrence_flags', count(*) FROM invoices WHERE monthly AND yearly
UNION ALL SELECT 'payment_unknown_method', count(*) FROM payments WHERE method_id IS NULL OR method_id NOT BETWEEN 1 AND 7
UNION ALL SELECT 'payment_unknown_type', count(*) FROM payments WHERE expense_type_id NOT IN (SELECT id FROM expense_types)
UNION ALL SELECT 'payment_paid_before_invoice', count(*) FROM payments WHERE date_paid < invoice_date
"""


def load_ledger_summary(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """What a load of the ledger holds, to compare with the source: a row per table and fixed code list.

    ``total`` and the first and last date come from the typed values, defaults
    included. An empty or absent expense-type table is seeded.
    """
    ledger = load_ledger(spark, root, settings, seed_if_empty=True)
    total, day = "decimal(38,2)", F.col("invoice_date")
    facts = {"billing_clients": (ledger.clients, None, None),
             "invoices": (ledger.invoices, money.invoice_amount(), day),
             "payments": (ledger.payments, F.col("amount"), day),
             "expense_types": (ledger.expense_types, None, None)}
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"),
                    F.sum(F.lit(None).cast(total) if amount is None else amount).cast(total).alias("total"),
                    F.min(F.lit(None).cast("date") if date is None else date).alias("first_date"),
                    F.max(F.lit(None).cast("date") if date is None else date).alias("last_date"),
                    ).select(F.lit(name).alias("table_name"), "*")
             for name, (df, amount, date) in facts.items()]
    codes = [("invoice_statuses", len(STATUSES), None, None, None), ("payment_methods", len(METHODS), None, None, None)]
    return reduce(DataFrame.unionByName, parts).unionByName(spark.createDataFrame(codes, parts[0].schema))


LOAD_LEDGER_SUMMARY_SQL = f"""
SELECT 'billing_clients' AS table_name, count(*) AS row_count, NULL::DECIMAL(38, 2) AS total, NULL::DATE AS first_date,
       NULL::DATE AS last_date FROM billing_clients
UNION ALL SELECT 'invoices', count(*), CAST(sum({sql.AMOUNT}) AS DECIMAL(38, 2)), min(invoice_date), max(invoice_date)
FROM invoices i
UNION ALL SELECT 'payments', count(*), CAST(sum(amount) AS DECIMAL(38, 2)), min(invoice_date), max(invoice_date) FROM payments
UNION ALL SELECT 'expense_types', count(*), NULL, NULL, NULL FROM expense_types
UNION ALL SELECT 'invoice_statuses', 3, NULL, NULL, NULL
UNION ALL SELECT 'payment_methods', 7, NULL, NULL, NULL
"""


def receipts_by_method_and_fiscal_year(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Money received per payment method and fiscal year of the paid date."""
    return reports.receipts_by_method(read_table(spark, root, "invoices"), settings)


RECEIPTS_BY_METHOD_AND_FISCAL_YEAR_SQL = f"""
SELECT CAST({sql.fiscal_year('date_paid')} AS INT) AS fiscal_year,
       CAST({sql.fiscal_year('date_paid')} AS VARCHAR) || '/' || CAST({sql.fiscal_year('date_paid')} + 1 AS VARCHAR) AS label,
       method_id, {sql.method('method_id')} AS method, count(*) AS receipts,
       CAST(sum({sql.AMOUNT}) AS DECIMAL(38, 2)) AS received
FROM invoices WHERE status_id = 2 AND date_paid IS NOT NULL GROUP BY ALL
"""


def expense_breakdown_by_fiscal_year(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Spend per expense type and fiscal year with the capital allowance applied."""
    ledger = load_ledger(spark, root, settings)
    return reports.expense_breakdown(ledger.payments, ledger.expense_types, settings)


EXPENSE_BREAKDOWN_BY_FISCAL_YEAR_SQL = f"""
WITH g AS (
    SELECT CAST({sql.fiscal_year('p.invoice_date')} AS INT) AS fiscal_year, p.expense_type_id, t.expense_type, t.is_expense,
           count(*) AS payments, CAST(sum(p.amount) AS DECIMAL(38, 2)) AS total
    FROM payments p JOIN expense_types t ON t.id = p.expense_type_id WHERE p.method_id BETWEEN 1 AND 7
    GROUP BY ALL
)
SELECT *, CAST(CASE WHEN NOT is_expense THEN 0 WHEN expense_type_id = 1 THEN total * 0.18 ELSE total END AS DECIMAL(38, 4))
          AS allowable
FROM g
"""


def top_clients_by_revenue(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS, top: int = 10) -> DataFrame:
    """The ten known clients with the most invoiced revenue this fiscal year to date."""
    ledger = load_ledger(spark, root, settings)
    return reports.top_clients_by_revenue(ledger.invoices, ledger.clients, settings, top)


TOP_CLIENTS_BY_REVENUE_SQL = f"""
SELECT i.client_id, coalesce(c.company, c.contact) AS client, count(*) AS invoices,
       CAST(sum({sql.AMOUNT}) AS DECIMAL(38, 2)) AS revenue
FROM invoices i JOIN billing_clients c ON c.id = i.client_id
WHERE i.status_id IN (1, 2) AND i.invoice_date BETWEEN DATE '2026-04-06' AND DATE '2026-06-15'
GROUP BY ALL ORDER BY revenue DESC, client_id LIMIT 10
"""
