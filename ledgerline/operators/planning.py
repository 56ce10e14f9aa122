"""Looking ahead: expected cash, due supplier bills, the VAT threshold and forgotten renewals.

When an open item will be paid is guessed from its client's or supplier's usual
delay, the exact median of the days between bill and payment (the lower of two
middle values). Delays are whole days, so each task counts few distinct values per
client before anything is shuffled. Open items are summed per client and day
before they meet the delays, so a client with most invoices is reduced first.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import money
from ledgerline.operators.receivables import PAID, UNPAID
from ledgerline.settings import Settings

USUAL_DELAY_DAYS = 30
#: Turnover of twelve months above which a business must register for VAT, by the first month it applies to.
VAT_THRESHOLDS = {dt.date(2017, 4, 1): Decimal("85000.00"), dt.date(2024, 4, 1): Decimal("90000.00")}


def usual_delays(history: DataFrame, key: str) -> DataFrame:
    """``key`` and ``usual_delay``: the lower median of the days from ``invoice_date`` to ``date_paid``."""
    days = history.select(key, F.date_diff("date_paid", "invoice_date").alias("_days"))
    return days.groupBy(key).agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY _days)").cast("int").alias("usual_delay"))


def due_by_week(items: DataFrame, delays: DataFrame, key: str, settings: Settings) -> DataFrame:
    """``key``, ``week_start`` (Monday), ``items`` and ``amount`` falling due, never before ``as_of``."""
    per_day = items.groupBy(key, "invoice_date").agg(F.count(F.lit(1)).alias("_n"), money.total_sum(F.col("amount")).alias("_sum"))
    delay = F.coalesce("usual_delay", F.lit(USUAL_DELAY_DAYS))
    due = F.greatest(F.date_add("invoice_date", delay), F.lit(settings.as_of))
    dated = per_day.join(delays, key, "left").withColumn("week_start", F.trunc(due, "week"))
    return dated.groupBy(key, "week_start").agg(F.sum("_n").alias("items"), money.total_sum(F.col("_sum")).alias("amount"))


def supplier_dues(payments: DataFrame, settings: Settings) -> DataFrame:
    """Bills paid after ``as_of``, by ``supplier_key`` (lower-cased text) and due week."""
    keyed = payments.withColumn("supplier_key", F.lower("supplier"))
    upcoming = F.col("date_paid") > F.lit(settings.as_of)
    return due_by_week(keyed.where(upcoming), usual_delays(keyed.where(~upcoming), "supplier_key"), "supplier_key", settings)


def client_dues(invoices: DataFrame, clients: DataFrame, settings: Settings) -> DataFrame:
    """Invoices of known clients that were open at ``as_of``, by client and due week."""
    paid = F.col("status_id") == PAID
    later = F.col("date_paid") > F.lit(settings.as_of)
    known = clients.select(F.col("id").alias("client_id"))
    open_items = invoices.where((F.col("status_id") == UNPAID) | (paid & later)).withColumn("amount", money.invoice_amount())
    return due_by_week(open_items.join(known, "client_id", "left_semi"), usual_delays(invoices.where(paid & ~later), "client_id"),
                       "client_id", settings)


def cash_flow_forecast(invoices: DataFrame, clients: DataFrame, payments: DataFrame, settings: Settings) -> DataFrame:
    """Money expected in and out per week from ``as_of`` to the last week with anything due, with a running total."""
    nothing = money.zero()
    flows = client_dues(invoices, clients, settings).select("week_start", F.col("amount").alias("money_in"), nothing.alias("money_out"))
    flows = flows.unionByName(supplier_dues(payments, settings).select(
        "week_start", nothing.alias("money_in"), F.col("amount").alias("money_out")))
    weeks = flows.groupBy("week_start").agg(
        money.total_sum(F.col("money_in")).alias("money_in"), money.total_sum(F.col("money_out")).alias("money_out"))
    first = F.trunc(F.lit(settings.as_of), "week")
    calendar = weeks.agg(F.max("week_start").alias("_last")).select(
        F.explode(F.sequence(first, "_last", F.expr("interval 7 days"))).alias("week_start"))
    # One row per week: the only rows that a single task adds up.
    filled = calendar.join(weeks, "week_start", "left").select(
        "week_start", F.coalesce("money_in", nothing).alias("money_in"), F.coalesce("money_out", nothing).alias("money_out"))
    net = filled.withColumn("net", (F.col("money_in") - F.col("money_out")).cast(money.TOTAL_NAME))
    running = F.sum("net").over(Window.orderBy("week_start"))
    return net.withColumn("running_net", running.cast(money.TOTAL_NAME))


def supplier_payment_schedule(payments: DataFrame, settings: Settings) -> DataFrame:
    """Upcoming bills per due week and supplier; all amounts together are the total of the upcoming bills."""
    return supplier_dues(payments, settings).select("week_start", "supplier_key", F.col("items").alias("bills"), "amount")


def vat_threshold(month_end: Column) -> Column:
    """The registration threshold that applies at a month's end."""
    newest_first = sorted(VAT_THRESHOLDS.items(), reverse=True)
    value = F.lit(newest_first[-1][1])
    for start, amount in reversed(newest_first[:-1]):
        value = F.when(month_end >= F.lit(start), F.lit(amount)).otherwise(value)
    return value.cast(money.PRICE_NAME)


def vat_threshold_watch(invoices: DataFrame, settings: Settings) -> DataFrame:
    """Turnover of twelve months at every month's end, from the first invoice's month to the last complete month."""
    months = invoices.where(F.col("status_id").isin(UNPAID, PAID)).groupBy(F.last_day("invoice_date").alias("month_end")).agg(
        money.total_sum(money.invoice_amount()).alias("_sum"))
    complete = F.last_day(F.date_sub(F.trunc(F.date_add(F.lit(settings.as_of), 1), "month"), 1))
    span = months.agg(F.trunc(F.min("month_end"), "month").alias("_first")).where(F.col("_first") <= complete)
    month_ends = F.transform(F.sequence("_first", complete, F.expr("interval 1 month")), F.last_day)
    calendar = span.select(F.explode(month_ends).alias("month_end"))
    # One row per month: the only rows that a single task adds up.
    year = Window.orderBy("month_end").rowsBetween(-11, 0)
    turnover = calendar.join(months, "month_end", "left").select(
        "month_end", F.coalesce(F.sum("_sum").over(year), money.zero()).cast(money.TOTAL_NAME).alias("turnover"))
    watched = turnover.withColumn("threshold", vat_threshold(F.col("month_end")))
    return watched.withColumn("passed", F.col("turnover") > F.col("threshold"))


def renewals_of(invoices: DataFrame) -> DataFrame:
    """One row per invoice and recurrence that it is flagged with: ``recurrence`` and ``months``."""
    flags = F.array(F.when(F.col("monthly"), F.struct(F.lit("monthly").alias("recurrence"), F.lit(1).alias("months"))),
                    F.when(F.col("yearly"), F.struct(F.lit("yearly").alias("recurrence"), F.lit(12).alias("months"))))
    return invoices.select("*", F.inline(F.array_compact(flags)))


def missed_renewals(invoices: DataFrame, clients: DataFrame, settings: Settings) -> DataFrame:
    """Recurring invoices due again by ``as_of`` with no successor in the month of their renewal.

    A successor has the same client, flag and first item (ignoring case), and any
    status. One can follow several earlier invoices.
    """
    recurring = renewals_of(invoices).withColumn("_item", F.lower("item1"))
    raised = recurring.select("client_id", "recurrence", "_item", F.trunc("invoice_date", "month").alias("_month")).distinct()
    due = recurring.where(F.col("status_id").isin(UNPAID, PAID)).withColumn("renewal_date", F.add_months("invoice_date", F.col("months")))
    due = due.where(F.col("renewal_date") <= F.lit(settings.as_of)).withColumn("_month", F.trunc("renewal_date", "month"))
    missed = due.join(raised, ["client_id", "recurrence", "_item", "_month"], "left_anti")
    known = clients.select(F.col("id").alias("client_id"))
    return missed.join(known, "client_id", "left_semi").select(
        F.col("id").alias("invoice_id"), "recurrence", "client_id", "renewal_date", money.invoice_amount().alias("amount"))
