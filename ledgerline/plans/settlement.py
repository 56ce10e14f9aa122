"""Settlement, reminder and document jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import documents, reminders, settlement
from ledgerline.plans import sql
from ledgerline.plans.billing import write_table
from ledgerline.session import run_folder
from ledgerline.settings import DEFAULT_SETTINGS, Settings
from ledgerline.sources.tables import read_table


def settle_and_queue(invoices: DataFrame, events: DataFrame, clients: DataFrame, settings: Settings, folder: str,
                     store: Callable[[DataFrame], DataFrame] | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Settle invoices from order events; write settlements, the new invoice table and the receipt outbox.

    ``store`` writes the new invoice table elsewhere than under ``folder`` and returns it as stored.
    """
    settled = write_table(settlement.settlements(invoices, events), folder, "settlements")
    updated = settlement.apply_settlements(invoices, settled)
    updated = store(updated) if store else write_table(updated, folder, "invoices")
    outbox = write_table(documents.settlement_outbox(settled, updated, clients, settings), folder, "outbox")
    return settled, updated, outbox


def settle_invoices_from_orders(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Unpaid invoices settled by shop order events, first order winning."""
    settled, _, _ = settle_and_queue(read_table(spark, root, "invoices"), read_table(spark, root, "order_events"),
                                     read_table(spark, root, "billing_clients"), settings, run_folder(spark, "settle"))
    return settled


_NAMED = """
WITH ev AS (
    SELECT order_id, event_ts, received_ts, gateway, unnest(items) AS item FROM order_events
    WHERE order_status IN ('processing', 'completed', 'on-hold')
), named AS (
    SELECT TRY_CAST(regexp_extract(item, '^Invoice [+-]?([0-9]+)', 1) AS BIGINT) AS invoice_id, order_id, event_ts,
           received_ts, gateway
    FROM ev
)"""

SETTLE_INVOICES_FROM_ORDERS_SQL = _NAMED + """
, w AS (
    SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY event_ts, order_id, gateway NULLS FIRST) AS rn
    FROM named WHERE invoice_id IS NOT NULL AND invoice_id <> 0
)
SELECT w.invoice_id, w.order_id, CAST(w.event_ts AS DATE) AS date_paid,
       CASE WHEN contains(w.gateway, 'paypal') OR contains(w.gateway, 'ppcp') THEN 1 ELSE 5 END AS method_id
FROM w JOIN invoices i ON i.id = w.invoice_id AND i.status_id = 1 WHERE w.rn = 1
"""


def build_settlement_outbox(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Receipt messages (original and copy) for every invoice settled from order events."""
    _, _, outbox = settle_and_queue(read_table(spark, root, "invoices"), read_table(spark, root, "order_events"),
                                    read_table(spark, root, "billing_clients"), settings, run_folder(spark, "settle"))
    return outbox


def complete_orders(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Orders that become completed because every item pays an invoice."""
    return settlement.complete_orders(read_table(spark, root, "order_events"))


COMPLETE_ORDERS_SQL = """
WITH e AS (
    SELECT order_id, event_ts, received_ts, order_status,
           coalesce(list_bool_and(list_transform(items, lambda x:
               coalesce(TRY_CAST(regexp_extract(x, '^Invoice [+-]?([0-9]+)', 1) AS BIGINT), 0) <> 0)), TRUE) AS all_named
    FROM order_events WHERE order_status IN ('processing', 'completed', 'on-hold')
), o AS (
    SELECT order_id, bool_and(all_named) AS invoice_only,
           max({'e': event_ts, 'r': received_ts, 's': order_status}) AS last
    FROM e GROUP BY order_id
)
SELECT order_id, invoice_only, CASE WHEN invoice_only THEN 'completed' ELSE last.s END AS order_status_after,
       NOT invoice_only AS shop_email
FROM o
"""


def check_payment_requests(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Whether each pay-online request is payable, closed or not found."""
    return settlement.check_payment_requests(read_table(spark, root, "pay_requests"), read_table(spark, root, "invoices"))


CHECK_PAYMENT_REQUESTS_SQL = f"""
WITH r AS (SELECT DISTINCT cart_id, invoice_id, client_id FROM pay_requests)
SELECT r.cart_id, r.invoice_id, r.client_id,
       CASE WHEN i.id IS NULL THEN 'not_found' WHEN i.status_id = 1 THEN 'payable' ELSE 'closed' END AS outcome,
       CASE WHEN i.status_id = 1 THEN CAST({sql.AMOUNT} AS DECIMAL(14, 2)) END AS amount
FROM r LEFT JOIN invoices i ON i.id = r.invoice_id AND i.client_id = r.client_id
"""


def refresh_carts(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Cart lines of requested carts, in line with invoice state."""
    return settlement.refresh_carts(read_table(spark, root, "cart_lines"), read_table(spark, root, "pay_requests"),
                                    read_table(spark, root, "invoices"))


REFRESH_CARTS_SQL = f"""
WITH carts AS (SELECT DISTINCT cart_id FROM pay_requests),
lines AS (SELECT l.* FROM cart_lines l WHERE l.cart_id IN (SELECT cart_id FROM carts)),
kept AS (
    SELECT * FROM lines WHERE invoice_id IS NULL
    UNION ALL
    SELECT * FROM lines WHERE invoice_id IN (SELECT id FROM invoices WHERE status_id = 1)
),
payable AS (
    SELECT DISTINCT r.cart_id, r.invoice_id, CAST({sql.AMOUNT} AS DECIMAL(14, 2)) AS price
    FROM pay_requests r JOIN invoices i ON i.id = r.invoice_id AND i.client_id = r.client_id AND i.status_id = 1
)
SELECT cart_id, invoice_id, name, price FROM kept
UNION ALL
SELECT p.cart_id, p.invoice_id, 'Invoice ' || CAST(p.invoice_id AS VARCHAR), p.price FROM payable p
WHERE NOT EXISTS (SELECT 1 FROM kept k WHERE k.cart_id = p.cart_id AND k.invoice_id = p.invoice_id)
"""


def classify_invoices(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Reminder stage, days late, subject and priority per invoice with a known client."""
    return reminders.classify_invoices(read_table(spark, root, "invoices"), read_table(spark, root, "billing_clients"), settings)


CLASSIFY_INVOICES_SQL = """
WITH r AS (
    SELECT i.id, CAST(DATE '2026-06-15' - i.invoice_date AS INT) AS late, i.status_id FROM invoices i
    WHERE i.status_id IN (1, 2, 3) AND i.client_id IN (SELECT id FROM billing_clients)
), s AS (
    SELECT *, CASE WHEN status_id = 2 THEN 'receipt' WHEN status_id = 3 THEN 'cancelled' WHEN late > 90 THEN 'final_notice'
                   WHEN late > 30 THEN 'overdue' ELSE 'current' END AS stage FROM r
)
SELECT id AS invoice_id, late AS days_late, stage,
       CASE stage WHEN 'receipt' THEN 'Receipt ' || id || ' from Harbour Lane Bookkeeping'
                  WHEN 'cancelled' THEN 'Cancelled Invoice ' || id || ' from Harbour Lane Bookkeeping'
                  WHEN 'final_notice' THEN 'FOR YOUR IMMEDIATE ATTENTION'
                  WHEN 'overdue' THEN 'Overdue Invoice ' || id || ' from Harbour Lane Bookkeeping'
                  ELSE 'Invoice ' || id || ' from Harbour Lane Bookkeeping' END AS subject,
       CASE stage WHEN 'receipt' THEN 'Receipt' WHEN 'cancelled' THEN 'Cancelled Invoice'
                  WHEN 'current' THEN 'Invoice' ELSE 'Overdue Invoice' END AS heading,
       stage IN ('final_notice', 'overdue') AS high_priority
FROM s
"""


def payment_instructions(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Bank reference, plain amount and due date per open invoice with a known client."""
    return reminders.payment_instructions(read_table(spark, root, "invoices"), read_table(spark, root, "billing_clients"), settings)


PAYMENT_INSTRUCTIONS_SQL = f"""
SELECT i.id AS invoice_id,
       substr(CAST(i.id AS VARCHAR) || '-' || upper(regexp_replace(coalesce(c.contact, ''), '[^A-Za-z''"]', '', 'g')), 1, 18)
           AS bank_reference,
       CAST(CAST({sql.AMOUNT} AS DECIMAL(38, 2)) AS VARCHAR) AS amount_text,
       CAST(i.invoice_date + INTERVAL 30 DAY AS DATE) AS due_date
FROM invoices i JOIN billing_clients c ON c.id = i.client_id WHERE i.status_id = 1
"""


def reminder_run(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """One reminder message per open invoice with a known client, written to an outbox table."""
    run = reminders.reminder_run(read_table(spark, root, "invoices"), read_table(spark, root, "billing_clients"),
                                 settings)
    return write_table(run, run_folder(spark, "reminders"), "outbox")


def render_invoice_documents(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """One HTML invoice, receipt or cancellation document per invoice with a known client."""
    return documents.render_invoices(read_table(spark, root, "invoices"), read_table(spark, root, "billing_clients"),
                                     settings)


def render_client_statements(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """HTML statement per client; very long ones continue on further rows, in ``part`` order."""
    return documents.render_statements(read_table(spark, root, "invoices"), read_table(spark, root, "billing_clients"), settings)
