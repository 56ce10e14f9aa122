"""Receivables jobs: invoice lists, statements, renewals, clients and their contact data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import dates
from ledgerline.operators import clients as client_ops
from ledgerline.operators import receivables as rec
from ledgerline.plans import sql
from ledgerline.settings import DEFAULT_SETTINGS, Settings
from ledgerline.sources.countries import attach_countries
from ledgerline.sources.tables import read_table

DEFAULT_KEYWORD = "hosting"


def _invoices(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "invoices")


def _clients(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "billing_clients")


def invoice_amounts(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Each invoice's total and recurrence label."""
    return rec.invoice_amounts(_invoices(spark, root))


INVOICE_AMOUNTS_SQL = f"""
SELECT id, CAST({sql.AMOUNT} AS DECIMAL(14, 2)) AS amount,
       CASE WHEN monthly THEN 'monthly' WHEN yearly THEN 'yearly' END AS recurrence
FROM invoices
"""


def invoice_lines(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Invoices exploded into their filled slots, with the printed flag."""
    return rec.invoice_lines(_invoices(spark, root))


INVOICE_LINES_SQL = " UNION ALL ".join(
    f"SELECT id AS invoice_id, {s} AS slot, item{s} AS item, price{s} AS price, "
    + ("TRUE" if s == 1 else f"(item{s} IS NOT NULL AND item{s} <> '')") + " AS printed "
    f"FROM invoices WHERE item{s} IS NOT NULL OR price{s} IS NOT NULL"
    for s in (1, 2, 3, 4, 5)
)

_SUMMARY = f"SELECT id, client_id, invoice_date, date_paid, CAST({sql.AMOUNT} AS DECIMAL(14, 2)) AS amount FROM invoices"


def invoices_in_period(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS,
                       preset: str = "accounting-period-to-date", status_id: int = rec.UNPAID) -> DataFrame:
    """Invoices of one status dated in a reporting period (default: unpaid, fiscal year to date)."""
    return rec.invoices_in_period(_invoices(spark, root), dates.period(preset, settings), status_id)


INVOICES_IN_PERIOD_SQL = _SUMMARY + " WHERE status_id = 1 AND invoice_date BETWEEN DATE '2026-04-06' AND DATE '2026-06-15'"


def unpaid_trailing_year(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Unpaid invoices dated or paid within the year before as_of."""
    return rec.unpaid_trailing_year(_invoices(spark, root), settings)


UNPAID_TRAILING_YEAR_SQL = _SUMMARY + " WHERE status_id = 1 AND (invoice_date >= DATE '2025-06-15' OR date_paid >= DATE '2025-06-15')"


def unpaid_invoices(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Every unpaid invoice."""
    return rec.unpaid_invoices(_invoices(spark, root))


UNPAID_INVOICES_SQL = _SUMMARY + " WHERE status_id = 1"


def unpaid_invoice_count(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Dashboard count of unpaid invoices touched in the trailing year."""
    return rec.unpaid_invoice_count(_invoices(spark, root), settings)


UNPAID_INVOICE_COUNT_SQL = ("SELECT count(*) AS unpaid_count FROM invoices WHERE status_id = 1 "
                            "AND (invoice_date >= DATE '2025-06-15' OR date_paid >= DATE '2025-06-15')")


def yearly_renewals_due(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Yearly invoices whose anniversary falls next month."""
    return rec.yearly_renewals_due(_invoices(spark, root), settings)


_RENEWAL = f"SELECT id, client_id, invoice_date, status_id, CAST({sql.AMOUNT} AS DECIMAL(14, 2)) AS amount FROM invoices"
YEARLY_RENEWALS_DUE_SQL = _RENEWAL + " WHERE yearly AND invoice_date BETWEEN DATE '2025-07-01' AND DATE '2025-07-31'"


def monthly_renewals_due(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Monthly invoices of the previous calendar month."""
    return rec.monthly_renewals_due(_invoices(spark, root), settings)


MONTHLY_RENEWALS_DUE_SQL = _RENEWAL + " WHERE monthly AND invoice_date BETWEEN DATE '2026-05-01' AND DATE '2026-05-31'"


def invoice_details(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Invoices with client, status and method labels."""
    return rec.invoice_details(_invoices(spark, root), _clients(spark, root))


INVOICE_DETAILS_SQL = f"""
SELECT i.id, i.client_id, c.company, c.contact, i.invoice_date, {sql.status('i.status_id')} AS status, i.date_paid,
       {sql.method('i.method_id')} AS method, CAST({sql.AMOUNT} AS DECIMAL(14, 2)) AS amount
FROM invoices i JOIN billing_clients c ON c.id = i.client_id WHERE i.status_id IN (1, 2, 3)
"""


def invoice_register(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS,
                     preset: str = "accounting-period-to-date") -> DataFrame:
    """Invoice list for a period with client label, email and display phones."""
    return rec.invoice_register(_invoices(spark, root), _clients(spark, root), dates.period(preset, settings))


def _canonical_sql(c: str) -> str:
    s1 = f"regexp_replace(regexp_replace({c}, '^\\+', '00'), '[^0-9]', '', 'g')"
    s2 = f"(CASE WHEN length({s1}) > 5 AND starts_with({s1}, '00440') THEN '0' || substr({s1}, 6) ELSE {s1} END)"
    s3 = f"(CASE WHEN length({s2}) > 4 AND starts_with({s2}, '0044') THEN '0' || substr({s2}, 5) ELSE {s2} END)"
    return f"coalesce({s3}, '')"


def _display_sql(c: str) -> str:
    g = (f"(CASE WHEN length({c}) <= 8 THEN {c} "
         f"WHEN substr({c}, 1, 2) = '01' OR (substr({c}, 1, 2) = '07' AND substr({c}, 1, 3) <> '070') "
         f"THEN substr({c}, 1, 5) || ' ' || substr({c}, 6, 3) || ' ' || substr({c}, 9) "
         f"WHEN substr({c}, 1, 2) = '02' OR substr({c}, 1, 3) IN ('055', '056', '070') "
         f"THEN substr({c}, 1, 3) || ' ' || substr({c}, 4, 4) || ' ' || substr({c}, 8) "
         f"WHEN substr({c}, 1, 2) IN ('03', '08', '09') OR substr({c}, 1, 3) = '050' "
         f"THEN substr({c}, 1, 4) || ' ' || substr({c}, 5, 3) || ' ' || substr({c}, 8) ELSE {c} END)")
    return f"(CASE WHEN length({g}) > 2 AND starts_with({g}, '00') THEN '+' || substr({g}, 3) ELSE {g} END)"


INVOICE_REGISTER_SQL = f"""
WITH c AS (
    SELECT id, company, contact, email, {_canonical_sql('telephone')} AS tel, {_canonical_sql('mobile')} AS mob
    FROM billing_clients
)
SELECT i.id, i.client_id,
       CASE WHEN c.company IS NULL THEN c.contact ELSE c.company || ', ' || c.contact END AS client_label,
       c.email, {_display_sql("coalesce(c.tel, '')")} AS telephone, {_display_sql("coalesce(c.mob, '')")} AS mobile,
       i.invoice_date, i.status_id, CASE WHEN i.status_id = 2 THEN i.date_paid END AS shown_date_paid,
       CAST({sql.AMOUNT} AS DECIMAL(14, 2)) AS amount
FROM invoices i LEFT JOIN c ON c.id = i.client_id
WHERE i.invoice_date BETWEEN DATE '2026-04-06' AND DATE '2026-06-15'
"""


def invoice_list_totals(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS,
                        preset: str = "accounting-period-to-date") -> DataFrame:
    """Not-cancelled and cancelled totals of the invoices dated in a period."""
    period = dates.period(preset, settings)
    return rec.invoice_list_totals(_invoices(spark, root).where(period.contains(F.col("invoice_date"))))


INVOICE_LIST_TOTALS_SQL = f"""
SELECT CAST(coalesce(sum({sql.AMOUNT}) FILTER (WHERE status_id IS DISTINCT FROM 3), 0) AS DECIMAL(38, 2)) AS total,
       CAST(coalesce(sum({sql.AMOUNT}) FILTER (WHERE status_id = 3), 0) AS DECIMAL(38, 2)) AS cancelled
FROM invoices WHERE invoice_date BETWEEN DATE '2026-04-06' AND DATE '2026-06-15'
"""


def statement_totals(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per-client due, paid and cancelled totals."""
    return rec.statement_totals(_invoices(spark, root), _clients(spark, root))


STATEMENT_TOTALS_SQL = f"""
SELECT client_id,
       CAST(coalesce(sum({sql.AMOUNT}) FILTER (WHERE status_id = 1), 0) AS DECIMAL(38, 2)) AS due,
       CAST(coalesce(sum({sql.AMOUNT}) FILTER (WHERE status_id = 2), 0) AS DECIMAL(38, 2)) AS paid,
       CAST(coalesce(sum({sql.AMOUNT}) FILTER (WHERE status_id = 3), 0) AS DECIMAL(38, 2)) AS cancelled
FROM invoices WHERE status_id IN (1, 2, 3) AND client_id IN (SELECT id FROM billing_clients)
GROUP BY client_id
"""


def client_statement_lines(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Statement lines for every client."""
    return rec.statement_lines(_invoices(spark, root), _clients(spark, root))


_STATUS_TEXT = (f"CASE WHEN i.status_id = 2 THEN 'Paid by ' || coalesce({sql.method('i.method_id')}, '') || ' on ' "
                f"|| coalesce({sql.long_date('i.date_paid')}, '') ELSE {sql.status('i.status_id')} END")

CLIENT_STATEMENT_LINES_SQL = f"""
SELECT i.client_id, i.id AS invoice_id, i.invoice_date, {sql.long_date('i.invoice_date')} AS long_date,
       CAST({sql.AMOUNT} AS DECIMAL(14, 2)) AS amount, {_STATUS_TEXT} AS status_text
FROM invoices i WHERE i.status_id IN (1, 2, 3) AND i.client_id IN (SELECT id FROM billing_clients)
"""


def current_user_links(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Each portal user's current client."""
    return rec.current_links(read_table(spark, root, "user_links"))


_LAST_LINK = """
SELECT user_id, client_id FROM (
    SELECT user_id, client_id, row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, change_id DESC) AS rn
    FROM user_links
) WHERE rn = 1 AND client_id IS NOT NULL AND client_id <> 0
"""
CURRENT_USER_LINKS_SQL = _LAST_LINK


def user_statements(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Statement lines and amount due visible to each portal user."""
    return rec.user_statements(read_table(spark, root, "user_links"), _invoices(spark, root), _clients(spark, root))


USER_STATEMENTS_SQL = f"""
WITH links AS ({_LAST_LINK}),
lines AS (
    SELECT i.client_id, i.id AS invoice_id, i.invoice_date, CAST({sql.AMOUNT} AS DECIMAL(14, 2)) AS amount,
           {_STATUS_TEXT} AS status_text, i.status_id
    FROM invoices i WHERE i.status_id IN (1, 2, 3) AND i.client_id IN (SELECT id FROM billing_clients)
),
due AS (
    SELECT client_id, CAST(coalesce(sum(amount) FILTER (WHERE status_id = 1), 0) AS DECIMAL(38, 2)) AS due
    FROM lines GROUP BY client_id
)
SELECT l.user_id, l.client_id, s.invoice_id, s.invoice_date, s.amount, s.status_text, d.due
FROM links l JOIN lines s ON s.client_id = l.client_id JOIN due d ON d.client_id = l.client_id
"""


def keyword_revenue_by_fiscal_year(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS,
                                   keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Whole-invoice revenue per fiscal year for invoices with a line mentioning the keyword."""
    return rec.keyword_revenue_by_fiscal_year(_invoices(spark, root), keyword, settings)


KEYWORD_REVENUE_BY_FISCAL_YEAR_SQL = f"""
SELECT CAST({sql.fiscal_year('invoice_date')} AS INT) AS fiscal_year,
       CAST({sql.fiscal_year('invoice_date')} AS VARCHAR) || '/' || CAST({sql.fiscal_year('invoice_date')} + 1 AS VARCHAR) AS label,
       CAST(sum({sql.AMOUNT}) AS DECIMAL(38, 2)) AS total
FROM invoices
WHERE contains(lower(item1), 'hosting') OR contains(lower(item2), 'hosting') OR contains(lower(item3), 'hosting')
   OR contains(lower(item4), 'hosting') OR contains(lower(item5), 'hosting')
GROUP BY 1, 2
"""


def tag_periods(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Invoice and reporting-period pairs for every period containing the invoice date."""
    return rec.tag_periods(_invoices(spark, root), settings)


_PRESETS = """
    ('month-to-date', DATE '2026-06-01', DATE '2026-06-15'), ('quarter-to-date', DATE '2026-04-01', DATE '2026-06-15'),
    ('year-to-date', DATE '2026-01-01', DATE '2026-06-15'), ('accounting-period-to-date', DATE '2026-04-06', DATE '2026-06-15'),
    ('last-month', DATE '2026-05-01', DATE '2026-05-31'), ('last-quarter', DATE '2026-01-01', DATE '2026-03-31'),
    ('last-year', DATE '2025-01-01', DATE '2025-12-31'), ('last-accounting-period', DATE '2025-04-06', DATE '2026-04-05')"""
TAG_PERIODS_SQL = f"""
SELECT i.id AS invoice_id, p.preset FROM invoices i
JOIN (VALUES {_PRESETS}) AS p(preset, s, e) ON i.invoice_date BETWEEN p.s AND p.e
"""


def lookup_requested_invoices(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Invoices named by pay-online requests, fetched by key."""
    ids = read_table(spark, root, "pay_requests").select("invoice_id")
    found = rec.lookup_rows(_invoices(spark, root), ids)
    return found.select("id", "client_id", "invoice_date", "status_id", "date_paid", "method_id",
                        rec.money.invoice_amount().alias("amount"))


LOOKUP_REQUESTED_INVOICES_SQL = f"""
SELECT id, client_id, invoice_date, status_id, date_paid, method_id, CAST({sql.AMOUNT} AS DECIMAL(14, 2)) AS amount
FROM invoices WHERE id IN (SELECT invoice_id FROM pay_requests WHERE invoice_id IS NOT NULL)
"""


def orphan_invoices(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Invoices whose client no longer exists."""
    return rec.orphan_invoices(_invoices(spark, root), _clients(spark, root))


ORPHAN_INVOICES_SQL = f"""
SELECT id, client_id, invoice_date, status_id, CAST({sql.AMOUNT} AS DECIMAL(14, 2)) AS amount
FROM invoices WHERE client_id NOT IN (SELECT id FROM billing_clients)
"""


def client_directory(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Clients in directory order."""
    return client_ops.client_directory(_clients(spark, root))


CLIENT_DIRECTORY_SQL = """
SELECT id, regexp_replace(upper(company), '^THE ', '') AS sort_key,
       CASE WHEN company IS NULL THEN contact
            WHEN lower(substr(company, 1, 4)) = 'the ' THEN substr(company, 5) || ' (The), ' || contact
            ELSE company || ', ' || contact END AS label,
       town
FROM billing_clients
"""


def normalize_phones(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Canonical and display forms of every client's phones."""
    return client_ops.normalize_phones(_clients(spark, root))


NORMALIZE_PHONES_SQL = f"""
WITH c AS (SELECT id, {_canonical_sql('telephone')} AS t, {_canonical_sql('mobile')} AS m FROM billing_clients)
SELECT id, t AS telephone_canonical, {_display_sql('t')} AS telephone_display,
       m AS mobile_canonical, {_display_sql('m')} AS mobile_display
FROM c
"""


def attach_client_countries(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Each client's country name from the downloaded feed."""
    return attach_countries(_clients(spark, root), read_table(spark, root, "country_feed"))


ATTACH_CLIENT_COUNTRIES_SQL = """
WITH feed AS (SELECT body FROM country_feed ORDER BY fetched_at DESC LIMIT 1)
SELECT c.id, c.country, json_extract_string(f.body, '$."' || c.country || '"') AS country_name
FROM billing_clients c, feed f
"""
