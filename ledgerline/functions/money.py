"""Exact money arithmetic.

Amounts are decimals end to end. An invoice's amount is the sum of its five
prices with missing prices counted as zero, which stays ``decimal(14,2)``.
Totals are summed as ``decimal(38,2)`` so that no table size can overflow
them, and the capital allowance multiplies by an exact decimal literal.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

AMOUNT = T.DecimalType(14, 2)
TOTAL = T.DecimalType(38, 2)
TOTAL4 = T.DecimalType(38, 4)
CAPITAL_ALLOWANCE_RATE = Decimal("0.18")
PRICE_SLOTS = (1, 2, 3, 4, 5)


def invoice_amount(prefix: str = "") -> Column:
    """price1 + ... + price5 with NULL prices counted as 0."""
    total = None
    for slot in PRICE_SLOTS:
        p = F.coalesce(F.col(f"{prefix}price{slot}"), F.lit(Decimal("0.00")))
        total = p if total is None else total + p
    return total.cast(AMOUNT_NAME)


PRICE_NAME = T.DecimalType(10, 2).simpleString()
AMOUNT_NAME = AMOUNT.simpleString()
TOTAL_NAME = TOTAL.simpleString()
TOTAL4_NAME = TOTAL4.simpleString()


def zero(dtype: T.DecimalType = TOTAL) -> Column:
    return F.lit(Decimal("0")).cast(dtype.simpleString())


def total_sum(value: Column) -> Column:
    """Sum as decimal(38,2), 0 when nothing is summed."""
    return F.coalesce(F.sum(value.cast(TOTAL_NAME)), zero(TOTAL)).cast(TOTAL_NAME)


def sum_when(condition: Column, value: Column) -> Column:
    """Conditional sum as decimal(38,2), 0 when nothing matches."""
    return total_sum(F.when(condition, value))


def capital_allowance(total_capital: Column) -> Column:
    return (total_capital * F.lit(CAPITAL_ALLOWANCE_RATE)).cast(TOTAL4_NAME)


def plain_amount(value: Column) -> Column:
    """Two decimals, no thousands separator, leading minus if negative: '1400.00'."""
    return F.round(value, 2).cast(TOTAL_NAME).cast("string")


def display_amount(value: Column) -> Column:
    """Two decimals with thousands separators: '1,234.57' (rounded first)."""
    return F.format_number(F.round(value, 2), 2)
