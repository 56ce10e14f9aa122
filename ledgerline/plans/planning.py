"""Planning jobs: expected cash, due bills, the VAT threshold and forgotten renewals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import planning
from ledgerline.plans import sql
from ledgerline.settings import DEFAULT_SETTINGS, Settings
from ledgerline.sources.tables import read_table


def cash_flow_forecast(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Money expected in and out per week, from open items and usual payment delays."""
    return planning.cash_flow_forecast(read_table(spark, root, "invoices"), read_table(spark, root, "billing_clients"),
                                       read_table(spark, root, "payments"), settings)


_SUPPLIER_DUE = """
sd AS (
    SELECT lower(supplier) AS supplier_key, quantile_disc(date_paid - invoice_date, 0.5) AS delay FROM payments
    WHERE date_paid <= DATE '2026-06-15' GROUP BY 1
), bill AS (
    SELECT lower(p.supplier) AS supplier_key, p.amount,
           CAST(date_trunc('week', greatest(p.invoice_date + CAST(coalesce(sd.delay, 30) AS INT), DATE '2026-06-15')) AS DATE) AS week_start
    FROM payments p LEFT JOIN sd ON sd.supplier_key = lower(p.supplier) WHERE p.date_paid > DATE '2026-06-15'
)"""

CASH_FLOW_FORECAST_SQL = f"""
WITH {_SUPPLIER_DUE}, cd AS (
    SELECT client_id, quantile_disc(date_paid - invoice_date, 0.5) AS delay FROM invoices
    WHERE status_id = 2 AND date_paid <= DATE '2026-06-15' GROUP BY 1
), flow AS (
    SELECT CAST(date_trunc('week', greatest(i.invoice_date + CAST(coalesce(cd.delay, 30) AS INT), DATE '2026-06-15')) AS DATE) AS week_start,
           {sql.AMOUNT} AS money_in, 0 AS money_out
    FROM invoices i LEFT JOIN cd USING (client_id)
    WHERE (status_id = 1 OR (status_id = 2 AND date_paid > DATE '2026-06-15')) AND client_id IN (SELECT id FROM billing_clients)
    UNION ALL SELECT week_start, 0, amount FROM bill
), week AS (
    SELECT CAST(unnest(generate_series(DATE '2026-06-15', (SELECT max(week_start) FROM flow), INTERVAL 7 DAY)) AS DATE) AS week_start
), total AS (
    SELECT week_start, coalesce(sum(money_in), 0) AS money_in, coalesce(sum(money_out), 0) AS money_out
    FROM week LEFT JOIN flow USING (week_start) GROUP BY 1
)
SELECT *, money_in - money_out AS net, sum(money_in - money_out) OVER (ORDER BY week_start) AS running_net FROM total
"""


def supplier_payment_schedule(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Upcoming supplier bills by due week, from bill dates and usual payment delays."""
    return planning.supplier_payment_schedule(read_table(spark, root, "payments"), settings)


SUPPLIER_PAYMENT_SCHEDULE_SQL = f"""
WITH {_SUPPLIER_DUE}
SELECT week_start, supplier_key, count(*) AS bills, sum(amount) AS amount FROM bill GROUP BY ALL
"""


def vat_threshold_watch(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Turnover of the past twelve months at every month's end against the VAT registration threshold."""
    return planning.vat_threshold_watch(read_table(spark, root, "invoices"), settings)


VAT_THRESHOLD_WATCH_SQL = f"""
WITH i AS (SELECT invoice_date, {sql.AMOUNT} AS amount FROM invoices WHERE status_id IN (1, 2)),
m AS (
    SELECT last_day(CAST(unnest(generate_series((SELECT date_trunc('month', min(invoice_date)) FROM i), DATE '2026-05-31',
                                                INTERVAL 1 MONTH)) AS DATE)) AS month_end
), t AS (
    SELECT m.month_end, (SELECT coalesce(sum(amount), 0) FROM i WHERE i.invoice_date <= m.month_end
                         AND i.invoice_date > last_day(CAST(m.month_end - INTERVAL 1 YEAR AS DATE))) AS turnover,
           CASE WHEN m.month_end < DATE '2024-04-01' THEN 85000 ELSE 90000 END AS threshold
    FROM m
)
SELECT month_end, turnover, CAST(threshold AS DECIMAL(10, 2)) AS threshold, turnover > threshold AS passed FROM t
"""


def missed_renewals(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Recurring invoices whose next one was never raised although its date has passed."""
    return planning.missed_renewals(read_table(spark, root, "invoices"), read_table(spark, root, "billing_clients"), settings)


MISSED_RENEWALS_SQL = f"""
WITH r AS (
    SELECT *, 'monthly' AS recurrence, CAST(invoice_date + INTERVAL 1 MONTH AS DATE) AS renewal_date FROM invoices WHERE monthly
    UNION ALL
    SELECT *, 'yearly', CAST(invoice_date + INTERVAL 1 YEAR AS DATE) FROM invoices WHERE yearly
)
SELECT id AS invoice_id, recurrence, client_id, renewal_date, CAST({sql.AMOUNT} AS DECIMAL(14, 2)) AS amount FROM r
WHERE status_id IN (1, 2) AND renewal_date <= DATE '2026-06-15' AND client_id IN (SELECT id FROM billing_clients)
  AND NOT EXISTS (
    SELECT 1 FROM r n WHERE n.client_id = r.client_id AND n.recurrence = r.recurrence AND lower(n.item1) = lower(r.item1)
      AND date_trunc('month', n.invoice_date) = date_trunc('month', r.renewal_date))
"""
