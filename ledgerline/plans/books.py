"""Book-keeping over time, reconciliation with bank and shop, data retention, and the nightly run."""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import books, erasure, receivables, reconciliation, reports
from ledgerline.plans import forms, sql
from ledgerline.plans.billing import write_table
from ledgerline.plans.settlement import settle_and_queue
from ledgerline.session import run_folder
from ledgerline.settings import DEFAULT_SETTINGS, Settings
from ledgerline.sources.tables import read_table
from ledgerline.streaming.state import VersionedState


def cash_book(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Every receipt and payment per payment method in date order, with a running balance."""
    return books.cash_book(read_table(spark, root, "invoices"), read_table(spark, root, "payments"))


CASH_BOOK_SQL = f"""
WITH r AS (
    SELECT 'in' AS kind, id, method_id, date_paid AS booked_on, CAST({sql.AMOUNT} AS DECIMAL(14, 2)) AS amount
    FROM invoices WHERE status_id = 2 AND date_paid IS NOT NULL
    UNION ALL SELECT 'out', id, method_id, date_paid, -amount FROM payments
)
SELECT *, CAST(sum(amount) OVER (PARTITION BY method_id ORDER BY booked_on, kind, id ROWS UNBOUNDED PRECEDING) AS DECIMAL(38, 2)) AS balance
FROM r
"""


def debtors_and_creditors_by_month(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """What clients owed the business and what it owed suppliers at every month's end."""
    return books.debtors_and_creditors(read_table(spark, root, "invoices"), read_table(spark, root, "payments"), settings)


def _months(first: str) -> str:
    return f"SELECT CAST(unnest(generate_series(date_trunc('month', ({first})), DATE '2026-05-31', INTERVAL 1 MONTH)) AS DATE) AS month"


DEBTORS_AND_CREDITORS_BY_MONTH_SQL = f"""
WITH m AS ({_months("SELECT least((SELECT min(invoice_date) FROM invoices), (SELECT min(invoice_date) FROM payments))")}),
e AS (SELECT last_day(month) AS month_end FROM m),
d AS (
    SELECT month_end, count(*) AS n, sum({sql.AMOUNT}) AS s FROM e JOIN invoices
    ON invoice_date <= month_end AND (status_id = 1 OR (status_id = 2 AND date_paid > month_end)) GROUP BY 1
), c AS (
    SELECT month_end, count(*) AS n, sum(amount) AS s FROM e JOIN payments ON invoice_date <= month_end AND date_paid > month_end GROUP BY 1
)
SELECT month_end, coalesce(d.n, 0) AS open_invoices, coalesce(d.s, 0) AS debtors, coalesce(c.n, 0) AS open_bills, coalesce(c.s, 0) AS creditors,
       coalesce(d.s, 0) - coalesce(c.s, 0) AS net
FROM e LEFT JOIN d USING (month_end) LEFT JOIN c USING (month_end)
"""


def recurring_revenue_movements(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Yearly rate of recurring revenue month by month, and where its changes came from."""
    return books.recurring_revenue_movements(read_table(spark, root, "invoices"), settings)


RECURRING_REVENUE_MOVEMENTS_SQL = f"""
WITH i AS (
    SELECT client_id, monthly, date_trunc('month', invoice_date) AS im, {sql.AMOUNT} AS amount FROM invoices
    WHERE status_id IN (1, 2) AND (monthly OR yearly)
), m AS ({_months("SELECT min(im) FROM i")}), w AS (SELECT month FROM m UNION ALL SELECT CAST(min(month) - INTERVAL 1 MONTH AS DATE) FROM m),
r AS (
    SELECT client_id, month, coalesce(sum(CASE WHEN monthly AND im = month THEN 12 * amount
                                               WHEN NOT monthly AND im <= month AND im > month - INTERVAL 12 MONTH THEN amount END), 0) AS rate
    FROM w CROSS JOIN i GROUP BY ALL
), p AS (
    SELECT client_id, month, rate AS now, lag(rate) OVER (PARTITION BY client_id ORDER BY month) AS was FROM r
)
SELECT month, sum(was) AS opening, sum(CASE WHEN was = 0 THEN now ELSE 0 END) AS started,
       sum(CASE WHEN was <> 0 AND now <> 0 AND now > was THEN now - was ELSE 0 END) AS grown,
       sum(CASE WHEN was <> 0 AND now <> 0 AND now < was THEN was - now ELSE 0 END) AS shrunk,
       sum(CASE WHEN now = 0 THEN was ELSE 0 END) AS stopped, sum(now) AS closing
FROM p WHERE month IN (SELECT month FROM m) GROUP BY month
"""


def client_retention_by_fiscal_year(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """How many of the clients first billed in each fiscal year were billed again later, and for how much."""
    return books.client_retention(read_table(spark, root, "invoices"), settings)


CLIENT_RETENTION_BY_FISCAL_YEAR_SQL = f"""
WITH i AS (SELECT client_id, {sql.fiscal_year('invoice_date')} AS fy, {sql.AMOUNT} AS amount FROM invoices WHERE status_id IN (1, 2)),
c AS (SELECT client_id, min(fy) AS cohort_year FROM i GROUP BY 1),
g AS (
    SELECT cohort_year, count(*) AS clients, unnest(generate_series(cohort_year, (SELECT max(fy) FROM i))) AS fiscal_year FROM c GROUP BY cohort_year
)
SELECT CAST(g.cohort_year AS INT) AS cohort_year, CAST(g.fiscal_year AS INT) AS fiscal_year, g.clients, count(DISTINCT i.client_id) AS active,
       coalesce(sum(i.amount), 0) AS revenue
FROM g JOIN c USING (cohort_year) LEFT JOIN i ON i.client_id = c.client_id AND i.fy = g.fiscal_year GROUP BY ALL
"""


def match_receipts(lines: DataFrame, invoices: DataFrame, clients: DataFrame, folder: str) -> DataFrame:
    """The invoice that each bank line pays; lines without exactly one candidate also go to a table for review."""
    known = reconciliation.known_invoices(invoices, clients)
    matched = write_table(reconciliation.match_bank_lines(lines, known), folder, "matches")
    write_table(matched.where("candidates <> 1"), folder, "review")
    return matched


def reconcile_shop_orders(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Which shop order paid which invoice; money taken for nothing owed also goes to a table of refunds to check."""
    folder = run_folder(spark, "shop-orders")
    found = write_table(reconciliation.reconcile_orders(read_table(spark, root, "order_events"), read_table(spark, root, "invoices")), folder, "outcomes")
    write_table(found.where(F.col("outcome").isin("paid_again", "cancelled", "unknown")), folder, "refunds_to_check")
    return found


RECONCILE_SHOP_ORDERS_SQL = f"""
WITH ev AS (
    SELECT order_id, event_ts, unnest(items) AS item FROM order_events WHERE order_status IN ('processing', 'completed', 'on-hold')
), o AS (
    SELECT order_id, TRY_CAST(regexp_extract(item, '^Invoice [+-]?([0-9]+)', 1) AS BIGINT) AS invoice_id, min(event_ts) AS ordered_at FROM ev GROUP BY 1, 2
), j AS (
    SELECT o.*, i.id, i.status_id, {sql.AMOUNT} AS amount, i.status_id = 1 OR (i.status_id = 2 AND CAST(ordered_at AS DATE) = date_paid) AS pays
    FROM o LEFT JOIN invoices i ON i.id = invoice_id WHERE invoice_id <> 0
), r AS (
    SELECT *, coalesce(pays, FALSE) AND row_number() OVER (PARTITION BY invoice_id, coalesce(pays, FALSE) ORDER BY ordered_at, order_id) = 1 AS first FROM j
)
SELECT order_id, invoice_id, ordered_at,
       CASE WHEN id IS NULL THEN 'unknown' WHEN status_id = 1 AND first THEN 'settles' WHEN status_id = 2 AND first THEN 'recorded'
            WHEN status_id IN (1, 2) THEN 'paid_again' ELSE 'cancelled' END AS outcome,
       CASE WHEN id IS NOT NULL THEN CAST(amount AS DECIMAL(14, 2)) END AS amount
FROM r
"""


def erase_lapsed_clients(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The client table without the personal data of lapsed clients; also writes invoices, user links and posts without it."""
    clients, invoices = read_table(spark, root, "billing_clients"), read_table(spark, root, "invoices")
    folder = run_folder(spark, "erase-clients")
    lapsed = write_table(erasure.lapsed_clients(clients, invoices, settings), folder, "lapsed")
    write_table(erasure.blanked(invoices, lapsed, "client_id", {"notes": None}), folder, "invoices")
    write_table(erasure.blanked(read_table(spark, root, "user_links"), lapsed, "client_id", {"client_id": None}), folder, "user_links")
    write_table(erasure.remaining_posts(read_table(spark, root, "client_forms"), lapsed), folder, "client_forms")
    return write_table(erasure.erased_clients(clients, lapsed), folder, "billing_clients")


_KEPT = "CASE WHEN l.client_id IS NULL THEN {c} END AS {c}"
_MARKED = "CASE WHEN l.client_id IS NULL THEN {c} ELSE 'erased' END AS {c}"
_ERASED = ", ".join(template.format(c=column) for template, column in (
    (_KEPT, "company"), (_MARKED, "address1"), (_KEPT, "address2"), (_KEPT, "address3"), (_MARKED, "town"), (_KEPT, "county"),
    (_MARKED, "postcode"), ("{c}", "country"), (_MARKED, "contact"), (_KEPT, "telephone"), (_KEPT, "mobile"), (_KEPT, "email"),
    (_KEPT, "notes")))
ERASE_LAPSED_CLIENTS_SQL = f"""
WITH l AS (
    SELECT client_id FROM invoices GROUP BY 1
    HAVING count(*) FILTER (status_id = 1 OR invoice_date >= DATE '2020-04-06' OR date_paid >= DATE '2020-04-06') = 0
)
SELECT c.id, {_ERASED} FROM billing_clients c LEFT JOIN l ON l.client_id = c.id
"""


def nightly_ledger_update(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Apply posted forms, settle invoices from shop orders, and give the dashboard figures of the resulting ledger.

    The new tables are versions of one state folder and are committed together,
    so readers of its log see all three or none. Each is written there directly;
    only the invoices as the forms left them are kept apart, for the settlement.
    A rerun starts from the same stored tables.
    """
    folder = run_folder(spark, "nightly")
    state = VersionedState(spark, os.path.join(folder, "ledger"))
    to_state = {name: partial(state.write, name=name, batch_id=0) for name in ("billing_clients", "invoices", "payments")}
    tables = {}
    for name in forms.CLEANERS:
        table, cleaner, checked_deletes = forms.CLEANERS[name]
        cleaned = cleaner(read_table(spark, root, name), forms.NO_SUCH_ID)
        tables[table], _, _ = forms.ingest(read_table(spark, root, table), cleaned, os.path.join(folder, name), checked_deletes,
                                           None if table == "invoices" else to_state[table])
    settled, tables["invoices"], _ = settle_and_queue(tables["invoices"], read_table(spark, root, "order_events"), tables["billing_clients"],
                                                      settings, os.path.join(folder, "settled"), to_state["invoices"])
    state.commit(dict.fromkeys(tables, 0), 0)

    figures = reports.profit_and_loss(tables["invoices"], tables["payments"], read_table(spark, root, "expense_types"), settings)
    counts = (receivables.unpaid_invoice_count(tables["invoices"], settings).first()[0], tables["billing_clients"].count(), settled.count())
    figures = figures.withColumns({name: F.lit(n).cast("bigint") for name, n in zip(("unpaid_count", "clients", "settled"), counts)})
    return write_table(figures, folder, "figures")
