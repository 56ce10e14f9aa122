"""Management reports: profit and loss, trends, debt ageing and payment habits.

Profit and loss reads both fact tables once: invoices and labelled payments are
projected into one narrow shape, unioned, and reduced by a single conditional
aggregate. Only partial sums cross the shuffle, whatever the table sizes, and
no join of the two sides is needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import dates, money
from ledgerline.operators.payables import expense_dimension, payment_details
from ledgerline.operators.receivables import PAID, UNPAID
from ledgerline.settings import Settings
from ledgerline.sources.tables import CAPITAL_TYPE, DIVIDEND_TYPE, known_method, method_label

INCOME, SPEND = "income", "spend"


def _fact_rows(invoices: DataFrame, payments: DataFrame, expense_types: DataFrame, extra: dict[str, Column]) -> DataFrame:
    """Counting invoices and payments in one narrow shape.

    Columns: kind, amount, expense_type_id, is_expense, plus ``extra``
    (expressions over ``invoice_date``, present in both tables).
    """
    inv = invoices.where(F.col("status_id").isin(UNPAID, PAID)).select(
        F.lit(INCOME).alias("kind"), money.invoice_amount().alias("amount"),
        F.lit(None).cast("int").alias("expense_type_id"), F.lit(None).cast("boolean").alias("is_expense"),
        *[e.alias(n) for n, e in extra.items()])
    pay = payment_details(payments, expense_types).select(
        F.lit(SPEND).alias("kind"), F.col("amount").cast(money.AMOUNT_NAME).alias("amount"),
        "expense_type_id", "is_expense", *[e.alias(n) for n, e in extra.items()])
    return inv.unionByName(pay)


def _pnl_measures() -> list[Column]:
    spend = F.col("kind") == SPEND
    is_exp = F.coalesce(F.col("is_expense"), F.lit(False))
    capital = spend & is_exp & (F.col("expense_type_id") == CAPITAL_TYPE)
    other = spend & is_exp & (F.col("expense_type_id") != CAPITAL_TYPE)
    dividends = spend & ~is_exp & (F.col("expense_type_id") == DIVIDEND_TYPE)
    return [
        money.sum_when(F.col("kind") == INCOME, F.col("amount")).alias("total_invoices"),
        money.sum_when(capital, F.col("amount")).alias("total_capital"),
        money.sum_when(other, F.col("amount")).alias("_other_expenses"),
        money.sum_when(dividends, F.col("amount")).alias("total_dividends"),
    ]


def _pnl_columns() -> list[Column]:
    allowance = money.capital_allowance(F.col("total_capital"))
    expenses = (allowance + F.col("_other_expenses")).cast(money.TOTAL4_NAME)
    return [
        F.col("total_invoices"), F.col("total_capital"), allowance.alias("capital_allowance"),
        expenses.alias("total_expenses"), F.col("total_dividends"),
        (F.col("total_invoices") - expenses).cast(money.TOTAL4_NAME).alias("net_profit"),
    ]


def profit_and_loss(invoices: DataFrame, payments: DataFrame, expense_types: DataFrame, settings: Settings) -> DataFrame:
    """Fiscal-year-to-date profit and loss as one row.

    Both tables are selected by invoice_date from the start of the fiscal year
    containing as_of up to as_of, inclusive; the date filter reaches the scan.
    """
    year = dates.current_fiscal_period(settings)
    window = dates.Period(year.start, settings.as_of)
    facts = _fact_rows(invoices.where(window.contains(F.col("invoice_date"))),
                       payments.where(window.contains(F.col("invoice_date"))), expense_types, {})
    totals = facts.agg(*_pnl_measures())
    return totals.select(F.lit(year.start).alias("period_start"), F.lit(year.end).alias("period_end"), *_pnl_columns())


def profit_and_loss_history(invoices: DataFrame, payments: DataFrame, expense_types: DataFrame, settings: Settings) -> DataFrame:
    """Profit and loss for every fiscal year with a counting invoice or payment."""
    fy = dates.fiscal_year(F.col("invoice_date"), settings)
    facts = _fact_rows(invoices, payments, expense_types, {"fiscal_year": fy})
    per_year = facts.groupBy("fiscal_year").agg(*_pnl_measures())
    return per_year.select("fiscal_year", dates.fiscal_label(F.col("fiscal_year")).alias("label"),
                           *_pnl_columns()).orderBy("fiscal_year")


def monthly_income_and_spend(invoices: DataFrame, payments: DataFrame, expense_types: DataFrame) -> DataFrame:
    """Invoiced income and expense spend (capital included, no allowance) per calendar month."""
    month = F.trunc(F.col("invoice_date"), "month")
    facts = _fact_rows(invoices, payments, expense_types, {"month": month})
    contributing = facts.where((F.col("kind") == INCOME) | F.coalesce(F.col("is_expense"), F.lit(False)))
    return contributing.groupBy("month").agg(
        money.sum_when(F.col("kind") == INCOME, F.col("amount")).alias("invoiced"),
        money.sum_when(F.col("kind") == SPEND, F.col("amount")).alias("spent"),
    ).orderBy("month")


def client_revenue_by_fiscal_year(invoices: DataFrame, settings: Settings) -> DataFrame:
    """Invoice count and revenue per client and fiscal year on the profit-and-loss rules."""
    fy = dates.fiscal_year(F.col("invoice_date"), settings)
    rows = invoices.where(F.col("status_id").isin(UNPAID, PAID))
    return rows.groupBy("client_id", fy.alias("fiscal_year")).agg(
        F.count(F.lit(1)).alias("invoices"), money.total_sum(money.invoice_amount()).alias("revenue"))


def _known_clients(clients: DataFrame) -> DataFrame:
    return clients.select(F.col("id").alias("client_id"))


def days_late(as_of: dt.date) -> Column:
    return F.datediff(F.lit(as_of), F.col("invoice_date")).cast("int")


def aged_debt_by_client(invoices: DataFrame, clients: DataFrame, settings: Settings) -> DataFrame:
    """Unpaid amounts per client in current (up to 30 days), overdue (31-90) and final-notice bands."""
    late = days_late(settings.as_of)
    amount = money.invoice_amount()
    unpaid = invoices.where(F.col("status_id") == UNPAID).withColumn("_late", late)
    per_client = unpaid.groupBy("client_id").agg(
        money.sum_when(F.col("_late") <= 30, amount).alias("current_due"),
        money.sum_when((F.col("_late") > 30) & (F.col("_late") <= 90), amount).alias("overdue_due"),
        money.sum_when(F.col("_late") > 90, amount).alias("final_notice_due"),
        F.max("_late").alias("oldest_days"),
    )
    known = per_client.join(_known_clients(clients), "client_id", "left_semi")
    total = (F.col("current_due") + F.col("overdue_due") + F.col("final_notice_due")).cast(money.TOTAL_NAME)
    return known.select("client_id", "current_due", "overdue_due", "final_notice_due",
                        total.alias("total_due"), F.col("oldest_days").cast("int"))


def _paid_days(invoices: DataFrame) -> DataFrame:
    rows = invoices.where((F.col("status_id") == PAID) & F.col("date_paid").isNotNull())
    return rows.withColumn("_days", F.datediff(F.col("date_paid"), F.col("invoice_date")).cast("int"))


def days_to_pay_by_client(invoices: DataFrame, clients: DataFrame) -> DataFrame:
    """Paid invoice count, mean and longest days from invoice to payment per known client."""
    per_client = _paid_days(invoices).groupBy("client_id").agg(
        F.count(F.lit(1)).alias("paid_invoices"), F.avg("_days").cast("double").alias("mean_days"),
        F.max("_days").cast("int").alias("max_days"))
    return per_client.join(_known_clients(clients), "client_id", "left_semi")


def approx_days_to_pay_quantiles(invoices: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate median and 90th percentile of days-to-pay per client.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so a
    client with a very large share of invoices is summarised map-side; the rank
    error is at most ``1/accuracy`` of the group size.
    """
    per_client = _paid_days(invoices).groupBy("client_id").agg(
        F.count(F.lit(1)).alias("paid_invoices"),
        F.percentile_approx("_days", [0.5, 0.9], accuracy).alias("_q"))
    return per_client.select("client_id", "paid_invoices", F.col("_q")[0].cast("int").alias("p50"),
                             F.col("_q")[1].cast("int").alias("p90"))


INVOICE_CHECKS = [
    "orphan_invoice", "invoice_unknown_method", "paid_without_date", "paid_before_invoice",
    "unpaid_with_paid_date", "price_without_item", "both_recurrence_flags",
]
PAYMENT_CHECKS = ["payment_unknown_method", "payment_unknown_type", "payment_paid_before_invoice"]


def _count_if(condition: Column) -> Column:
    return F.sum(F.when(F.coalesce(condition, F.lit(False)), 1).otherwise(0)).cast("bigint")


def ledger_quality_report(invoices: DataFrame, clients: DataFrame, payments: DataFrame, expense_types: DataFrame) -> DataFrame:
    """Number of rows failing each business expectation, one row per check (0 when none fail)."""
    known_clients = clients.select(F.col("id").alias("client_id"), F.lit(True).alias("_known"))
    inv = invoices.join(known_clients, "client_id", "left")
    price_no_item = None
    for slot in (2, 3, 4, 5):
        c = F.col(f"price{slot}").isNotNull() & F.col(f"item{slot}").isNull()
        price_no_item = c if price_no_item is None else price_no_item | c
    inv_counts = inv.agg(
        _count_if(F.col("_known").isNull()).alias("orphan_invoice"),
        _count_if(F.col("method_id").isNotNull() & ~known_method(F.col("method_id"))).alias("invoice_unknown_method"),
        _count_if((F.col("status_id") == PAID) & F.col("date_paid").isNull()).alias("paid_without_date"),
        _count_if(F.col("date_paid") < F.col("invoice_date")).alias("paid_before_invoice"),
        _count_if((F.col("status_id") == UNPAID) & F.col("date_paid").isNotNull()).alias("unpaid_with_paid_date"),
        _count_if(price_no_item).alias("price_without_item"),
        _count_if(F.col("monthly") & F.col("yearly")).alias("both_recurrence_flags"),
    )
    types = expense_dimension(expense_types).select("expense_type_id", F.lit(True).alias("_type_known"))
    pay = payments.join(types, "expense_type_id", "left")
    pay_counts = pay.agg(
        _count_if(~F.coalesce(known_method(F.col("method_id")), F.lit(False))).alias("payment_unknown_method"),
        _count_if(F.col("_type_known").isNull()).alias("payment_unknown_type"),
        _count_if(F.col("date_paid") < F.col("invoice_date")).alias("payment_paid_before_invoice"),
    )
    inv_rows = inv_counts.unpivot([], INVOICE_CHECKS, "check_name", "failing_rows")
    pay_rows = pay_counts.unpivot([], PAYMENT_CHECKS, "check_name", "failing_rows")
    return inv_rows.unionByName(pay_rows).select("check_name", F.coalesce("failing_rows", F.lit(0)).cast("bigint").alias("failing_rows"))


def receipts_by_method(invoices: DataFrame, settings: Settings) -> DataFrame:
    """Money received per payment method and fiscal year of the paid date, for bank reconciliation.

    Paid invoices with a paid date count; a missing or unknown method is
    reported as its own NULL method group so that the totals reconcile.
    """
    paid = invoices.where((F.col("status_id") == PAID) & F.col("date_paid").isNotNull())
    fy = dates.fiscal_year(F.col("date_paid"), settings)
    per = paid.groupBy(fy.alias("fiscal_year"), F.col("method_id")).agg(
        F.count(F.lit(1)).alias("receipts"), money.total_sum(money.invoice_amount()).alias("received"))
    return per.select("fiscal_year", dates.fiscal_label(F.col("fiscal_year")).alias("label"), "method_id",
                      method_label(F.col("method_id")).alias("method"), "receipts", "received")


def expense_breakdown(payments: DataFrame, expense_types: DataFrame, settings: Settings) -> DataFrame:
    """Spend per expense type and fiscal year of the bill date, with the capital allowance.

    ``allowable`` is what the profit-and-loss figure counts for the type:
    0.18 of capital, the full amount of other expenses, and nothing for
    non-expense types such as dividends or loans.
    """
    fy = dates.fiscal_year(F.col("invoice_date"), settings)
    rows = payment_details(payments, expense_types)
    per = rows.groupBy(fy.alias("fiscal_year"), "expense_type_id", "expense_type", "is_expense").agg(
        F.count(F.lit(1)).alias("payments"), money.total_sum(F.col("amount")).alias("total"))
    allowable = (F.when(~F.col("is_expense"), F.lit(0))
                 .when(F.col("expense_type_id") == CAPITAL_TYPE, money.capital_allowance(F.col("total")))
                 .otherwise(F.col("total"))).cast(money.TOTAL4_NAME)
    return per.select("fiscal_year", "expense_type_id", "expense_type", "is_expense", "payments", "total",
                      allowable.alias("allowable"))


def top_clients_by_revenue(invoices: DataFrame, clients: DataFrame, settings: Settings, top: int = 10) -> DataFrame:
    """The ``top`` known clients by invoiced revenue (status 1 or 2) in the current fiscal year to date.

    Revenue is aggregated per client first (partial aggregates), so only one
    row per client reaches the final top-k; ties go to the smaller client id.
    """
    year = dates.current_fiscal_period(settings)
    window = dates.Period(year.start, settings.as_of)
    rows = invoices.where(F.col("status_id").isin(UNPAID, PAID) & window.contains(F.col("invoice_date")))
    per_client = rows.groupBy("client_id").agg(F.count(F.lit(1)).alias("invoices"),
                                               money.total_sum(money.invoice_amount()).alias("revenue"))
    named = per_client.join(clients.select(F.col("id").alias("client_id"), "company", "contact"), "client_id", "inner")
    return named.select("client_id", F.coalesce("company", "contact").alias("client"), "invoices", "revenue").orderBy(
        F.col("revenue").desc(), F.col("client_id").asc()).limit(top)
