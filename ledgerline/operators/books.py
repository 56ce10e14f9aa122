"""Books over time: cash per payment method, debts at month ends, recurring revenue and returning clients.

Figures at a point in time are running totals of changes. The changes are summed
per day or month first, so a running total only ever goes over the days or
months of the ledger and never over its rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import dates, money
from ledgerline.operators.receivables import PAID, UNPAID
from ledgerline.settings import Settings

RUNNING = (Window.unboundedPreceding, Window.currentRow)


def last_complete_month_end(settings: Settings) -> dt.date:
    """The last month end on or before ``as_of``."""
    next_day = settings.as_of + dt.timedelta(days=1)
    return next_day.replace(day=1) - dt.timedelta(days=1)


def month_ends(first: DataFrame, settings: Settings) -> DataFrame:
    """``month_end`` of every month from the date in ``first`` (one row, one column) to the last complete month."""
    last = F.lit(last_complete_month_end(settings))
    span = first.select(F.trunc(F.col(first.columns[0]), "month").alias("_first")).where(F.col("_first") <= last)
    return span.select(F.explode(F.transform(F.sequence("_first", last, F.expr("interval 1 month")), F.last_day)).alias("month_end"))


def cash_book(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Every receipt and payment in its method's book, with the balance after it.

    Days are summed per book first; only the rows of one book and day are put in order together.
    """
    receipts = invoices.where((F.col("status_id") == PAID) & F.col("date_paid").isNotNull()).select(
        F.lit("in").alias("kind"), "id", "method_id", F.col("date_paid").alias("booked_on"), money.invoice_amount().alias("amount"))
    spent = payments.select(F.lit("out").alias("kind"), "id", "method_id", F.col("date_paid").alias("booked_on"),
                            (-F.col("amount")).cast(money.AMOUNT_NAME).alias("amount"))
    rows = receipts.unionByName(spent)
    days = rows.groupBy("method_id", "booked_on").agg(money.total_sum(F.col("amount")).alias("_day"))
    earlier = Window.partitionBy("method_id").orderBy("booked_on").rowsBetween(Window.unboundedPreceding, -1)
    opened = days.select(F.col("method_id").alias("_method"), F.col("booked_on").alias("_on"),
                         F.coalesce(F.sum("_day").over(earlier), money.zero()).alias("_before"))
    within = Window.partitionBy("method_id", "booked_on").orderBy("kind", "id").rowsBetween(*RUNNING)
    placed = rows.withColumn("_run", F.sum("amount").over(within))
    joined = placed.join(opened, placed["method_id"].eqNullSafe(opened["_method"]) & (placed["booked_on"] == opened["_on"]))
    return joined.select("kind", "id", "method_id", "booked_on", "amount", (F.col("_before") + F.col("_run")).cast(money.TOTAL_NAME).alias("balance"))


def _owed_changes(rows: DataFrame, paid_on: Column, amount: Column, count: str, total: str) -> DataFrame:
    """What each month end adds to the open items and takes from them; items paid within their first month are never open."""
    start, end = F.last_day("invoice_date"), F.last_day(paid_on)
    changes = F.array_compact(F.array(
        F.struct(start.alias("month_end"), F.lit(1).alias("_n"), amount.cast(money.TOTAL_NAME).alias("_sum")),
        F.when(end.isNotNull(), F.struct(end.alias("month_end"), F.lit(-1).alias("_n"), (-amount).cast(money.TOTAL_NAME).alias("_sum")))))
    stays = end.isNull() | (end > start)
    return rows.where(stays).select(F.inline(changes)).groupBy("month_end").agg(
        F.sum("_n").alias(count), money.total_sum(F.col("_sum")).alias(total))


def debtors_and_creditors(invoices: DataFrame, payments: DataFrame, settings: Settings) -> DataFrame:
    """What clients owed and what was owed to suppliers at every month's end."""
    owing = invoices.where((F.col("status_id") == UNPAID) | ((F.col("status_id") == PAID) & F.col("date_paid").isNotNull()))
    paid_on = F.when(F.col("status_id") == PAID, F.col("date_paid"))
    debtors = _owed_changes(owing, paid_on, money.invoice_amount(), "open_invoices", "debtors")
    creditors = _owed_changes(payments, F.col("date_paid"), F.col("amount"), "open_bills", "creditors")
    first = invoices.select("invoice_date").unionByName(payments.select("invoice_date")).agg(F.min("invoice_date"))
    months = month_ends(first, settings).join(debtors, "month_end", "left").join(creditors, "month_end", "left")
    so_far = Window.orderBy("month_end").rowsBetween(*RUNNING)  # one row per month
    counts = [F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("bigint").alias(c) for c in ("open_invoices", "open_bills")]
    sums = [F.coalesce(F.sum(c).over(so_far), money.zero()).cast(money.TOTAL_NAME).alias(c) for c in ("debtors", "creditors")]
    totals = months.select("month_end", *counts, *sums)
    return totals.select("month_end", "open_invoices", "debtors", "open_bills", "creditors",
                         (F.col("debtors") - F.col("creditors")).cast(money.TOTAL_NAME).alias("net"))


def recurring_revenue_movements(invoices: DataFrame, settings: Settings) -> DataFrame:
    """The yearly rate of recurring revenue per month, and what clients starting, growing, shrinking or stopping changed.

    A monthly invoice counts twelvefold in its month, a yearly one once in its month and the eleven after.
    """
    counting = invoices.where(F.col("status_id").isin(UNPAID, PAID) & (F.col("monthly") | F.col("yearly")))
    billed = counting.groupBy("client_id", F.col("monthly").alias("_monthly"), F.trunc("invoice_date", "month").alias("_month")).agg(
        money.total_sum(money.invoice_amount()).alias("_sum"))
    lasting = F.when(F.col("_monthly"), F.array("_month")).otherwise(
        F.transform(F.sequence(F.lit(0), F.lit(11)), lambda n: F.add_months("_month", n)))
    yearly = F.when(F.col("_monthly"), F.col("_sum") * 12).otherwise(F.col("_sum"))
    rates = billed.select("client_id", yearly.alias("_rate"), F.explode(lasting).alias("month")).groupBy("client_id", "month").agg(
        money.total_sum(F.col("_rate")).alias("_rate"))
    # Each rate is the new one of its month and the former one of the next.
    sides = F.array(F.struct("month", F.col("_rate").alias("now"), money.zero().alias("before")),
                    F.struct(F.add_months("month", 1).alias("month"), money.zero().alias("now"), F.col("_rate").alias("before")))
    pairs = rates.select("client_id", F.inline(sides)).groupBy("client_id", "month").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    now, before = F.col("now"), F.col("before")
    stays = (now != 0) & (before != 0)
    parts = {"opening": before, "started": F.when(before == 0, now), "grown": F.when(stays & (now > before), now - before),
             "shrunk": F.when(stays & (now < before), before - now), "stopped": F.when(now == 0, before), "closing": now}
    moved = pairs.groupBy(F.last_day("month").alias("month_end")).agg(*[money.total_sum(v).alias(name) for name, v in parts.items()])
    months = month_ends(counting.agg(F.min("invoice_date")), settings).join(moved, "month_end", "left")
    return months.select(F.trunc("month_end", "month").alias("month"), *[F.coalesce(name, money.zero()).alias(name) for name in parts])


def client_retention(invoices: DataFrame, settings: Settings) -> DataFrame:
    """Of the clients first billed in each fiscal year, how many were billed in it and every later year, and for how much."""
    counting = invoices.where(F.col("status_id").isin(UNPAID, PAID))
    years = counting.groupBy("client_id", dates.fiscal_year(F.col("invoice_date"), settings).alias("fiscal_year")).agg(
        money.total_sum(money.invoice_amount()).alias("_sum"))
    cohorts = years.withColumn("cohort_year", F.min("fiscal_year").over(Window.partitionBy("client_id")))
    billed = cohorts.groupBy("cohort_year", "fiscal_year").agg(F.count(F.lit(1)).alias("active"), money.total_sum(F.col("_sum")).alias("revenue"))
    # From here on there is one row per cohort and year.
    last = F.max("fiscal_year").over(Window.partitionBy())
    sizes = billed.select("cohort_year", "fiscal_year", F.col("active").alias("clients"), last.alias("_last")).where("cohort_year = fiscal_year")
    grid = sizes.select("cohort_year", "clients", F.explode(F.sequence("cohort_year", "_last")).alias("fiscal_year"))
    return grid.join(billed, ["cohort_year", "fiscal_year"], "left").select(
        "cohort_year", "fiscal_year", "clients", F.coalesce("active", F.lit(0)).cast("bigint").alias("active"),
        F.coalesce("revenue", money.zero()).alias("revenue"))
