"""Shop order notifications: which invoice an item pays, and how it was paid."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order states in which a payment has been taken.
COUNTING_STATUSES = ("processing", "completed", "on-hold")
ITEM_PATTERN = r"^Invoice [+-]?([0-9]+)"
PAYPAL_METHOD = 1
CARD_METHOD = 5


def named_invoice(item: Column) -> Column:
    """Invoice id named by an item such as 'Invoice 123 (May)'; NULL when none.

    The item must start exactly 'Invoice ' (case matters); the next word is
    read as a number ignoring its sign and anything after its leading digits.
    Zero names no invoice.
    """
    digits = F.regexp_extract(item, ITEM_PATTERN, 1)
    value = F.when(digits != "", digits.try_cast("bigint"))
    return F.when(value != 0, value)


def names_invoice(item: Column) -> Column:
    return F.coalesce(named_invoice(item).isNotNull(), F.lit(False))


def counting(order_status: Column) -> Column:
    return order_status.isin(*COUNTING_STATUSES)


def gateway_method(gateway: Column) -> Column:
    """Method 1 (Paypal) when the gateway text contains 'paypal' or 'ppcp', else 5 (card)."""
    is_paypal = F.coalesce(gateway.contains("paypal") | gateway.contains("ppcp"), F.lit(False))
    return F.when(is_paypal, F.lit(PAYPAL_METHOD)).otherwise(F.lit(CARD_METHOD)).cast("int")
