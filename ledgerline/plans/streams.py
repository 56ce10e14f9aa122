"""Streaming jobs over a stored ledger.

Each job reads its input table as a file-source stream, runs it to the end of
the available input (``availableNow``) with a checkpoint and state folder in
a new run folder under the session's shared folder, and returns the final
result read from the written state.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerline.session import run_folder
from ledgerline.settings import DEFAULT_SETTINGS, Settings
from ledgerline.sources.tables import read_table, stream_path, table_path
from ledgerline.streaming import forms as form_stream
from ledgerline.streaming import orders as order_stream
from ledgerline.streaming import settlements as settle_stream


def run_settlement_stream(spark: SparkSession, root: str, settings: Settings, source: str | None = None) -> str:
    """Run the settlement stream over ``source`` (default: the stored order events); return its state folder."""
    folder = run_folder(spark, "settlement-stream")
    events = settle_stream.order_event_stream(spark, stream_path(source or table_path(root, "order_events")))
    query = settle_stream.start_settlement_stream(
        events, read_table(spark, root, "invoices"), read_table(spark, root, "billing_clients"), settings,
        os.path.join(folder, "state"), os.path.join(folder, "checkpoint"))
    query.awaitTermination()
    return os.path.join(folder, "state")


def stream_settlements(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Invoices settled by the order-event stream, first arrival winning."""
    return settle_stream.settled_so_far(spark, run_settlement_stream(spark, root, settings))


def stream_daily_settled_amounts(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Running daily totals of invoices settled by the order-event stream."""
    return settle_stream.daily_totals(spark, run_settlement_stream(spark, root, settings))


def stream_order_completion(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Invoice-only orders marked completed by a stateful stream."""
    folder = run_folder(spark, "order-stream")
    events = settle_stream.order_event_stream(spark, stream_path(table_path(root, "order_events")))
    output = os.path.join(folder, "changes")
    query = order_stream.start_order_completion(events, output, os.path.join(folder, "checkpoint"))
    query.awaitTermination()
    return order_stream.current_completion(spark.read.parquet(output))


def stream_form_ingest(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The invoice table after streaming every invoice form post into it."""
    folder = run_folder(spark, "form-stream")
    invoices = read_table(spark, root, "invoices")
    posts = form_stream.form_post_stream(spark, stream_path(table_path(root, "invoice_forms")))
    query = form_stream.start_form_ingest(posts, invoices, os.path.join(folder, "state"), os.path.join(folder, "checkpoint"))
    query.awaitTermination()
    return form_stream.current_invoices(spark, os.path.join(folder, "state"), invoices).select(*invoices.columns)


_FIRST_ARRIVAL = """
WITH ev AS (
    SELECT order_id, event_ts, received_ts, gateway, unnest(items) AS item FROM order_events
    WHERE order_status IN ('processing', 'completed', 'on-hold')
), named AS (
    SELECT TRY_CAST(regexp_extract(item, '^Invoice [+-]?([0-9]+)', 1) AS BIGINT) AS invoice_id, order_id, event_ts,
           received_ts, gateway
    FROM ev
), w AS (
    SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY received_ts, event_ts, order_id, gateway NULLS FIRST) AS rn
    FROM named WHERE invoice_id IS NOT NULL AND invoice_id <> 0
), s AS (
    SELECT w.invoice_id, w.order_id, CAST(w.event_ts AS DATE) AS date_paid,
           CASE WHEN contains(w.gateway, 'paypal') OR contains(w.gateway, 'ppcp') THEN 1 ELSE 5 END AS method_id
    FROM w JOIN invoices i ON i.id = w.invoice_id AND i.status_id = 1 WHERE w.rn = 1
)"""

STREAM_SETTLEMENTS_SQL = _FIRST_ARRIVAL + " SELECT * FROM s"

STREAM_DAILY_SETTLED_AMOUNTS_SQL = _FIRST_ARRIVAL + """
SELECT s.date_paid AS settle_date, count(*) AS settled_invoices,
       CAST(sum(coalesce(i.price1, 0) + coalesce(i.price2, 0) + coalesce(i.price3, 0) + coalesce(i.price4, 0)
                + coalesce(i.price5, 0)) AS DECIMAL(38, 2)) AS settled_amount
FROM s JOIN invoices i ON i.id = s.invoice_id GROUP BY 1
"""

STREAM_ORDER_COMPLETION_SQL = """
WITH e AS (
    SELECT order_id, event_ts, received_ts, order_status,
           coalesce(list_bool_and(list_transform(items, lambda x:
               coalesce(TRY_CAST(regexp_extract(x, '^Invoice [+-]?([0-9]+)', 1) AS BIGINT), 0) <> 0)), TRUE) AS all_named
    FROM order_events WHERE order_status IN ('processing', 'completed', 'on-hold')
), o AS (
    SELECT order_id, bool_and(all_named) AS invoice_only, max({'e': event_ts, 'r': received_ts, 's': order_status}) AS last
    FROM e GROUP BY order_id
)
SELECT order_id, invoice_only, CASE WHEN invoice_only THEN 'completed' ELSE last.s END AS order_status_after FROM o
"""
