"""Typing of raw form values: numbers, money, dates and mileage.

Form posts arrive as text exactly as typed. These expressions turn them into
typed values with the ledger's rules and never raise under ANSI mode: a value
that does not parse becomes NULL, and the caller records an error where the
column is required.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
WHOLE = r"^\s*[+-]?[0-9]+\s*$"
DATE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
MONEY_LIMIT = Decimal("99999999.99")


def _empty(raw: Column) -> Column:
    return raw.isNull() | raw.isin("", "0")


def whole_number(raw: Column, dtype: str = "bigint") -> Column:
    """A whole number, else NULL; '' and '0' give NULL."""
    value = F.when(raw.rlike(WHOLE), F.trim(raw).try_cast(dtype))
    return F.when(_empty(raw), F.lit(None).cast(dtype)).otherwise(value)


#: Stands for an id that no row has: a post that names it changes nothing.
NO_SUCH_ID = -1


def named_id(raw: Column, unreadable: int | None = None) -> Column:
    """The row a post names: NULL for a new row ('' or '0'), ``unreadable`` for text that is no id."""
    number = whole_number(raw)
    return number if unreadable is None else F.when(~_empty(raw), F.coalesce(number, F.lit(unreadable)))


def parsed_money(raw: Column) -> Column:
    """One parse of a money text: struct(exact decimal(38,2) or NULL, overflow flag).

    Callers put it in its own column and read ``value`` and ``overflow`` from
    it, so the pattern match and cast run once per value.
    """
    numeric = raw.rlike(NUMERIC) & ~_empty(raw)
    exact = F.when(numeric, F.trim(raw).try_cast(T.DecimalType(38, 2)))
    overflow = numeric & (exact.isNull() | (F.abs(exact) > F.lit(MONEY_LIMIT)))
    return F.struct(F.when(~overflow, exact.cast(T.DecimalType(10, 2))).alias("value"), overflow.alias("overflow"))


def money_exact(raw: Column) -> Column:
    """The typed amount rounded half up to 2 places as decimal(38,2), before the range check."""
    numeric = raw.rlike(NUMERIC) & ~_empty(raw)
    return F.when(numeric, F.trim(raw).try_cast(T.DecimalType(38, 2)))


def money_overflow(raw: Column) -> Column:
    """True when the text is a number beyond the money range."""
    numeric = raw.rlike(NUMERIC) & ~_empty(raw)
    exact = money_exact(raw)
    return numeric & (exact.isNull() | (F.abs(exact) > F.lit(MONEY_LIMIT)))


def money(raw: Column) -> Column:
    """decimal(10,2) amount: non-numeric, '', '0' or out of range give NULL."""
    return F.when(~money_overflow(raw), money_exact(raw).cast(T.DecimalType(10, 2)))


def form_date(raw: Column) -> Column:
    """A valid yyyy-M-d date (one or two digit month and day), else NULL."""
    text = F.trim(raw)
    return F.when(text.rlike(DATE), F.try_to_date(text, "yyyy-M-d"))


def mileage(raw: Column) -> Column:
    """Integer part of a number ('12.7' gives 12), else NULL."""
    numeric = raw.rlike(NUMERIC)
    value = F.trim(raw).try_cast(T.DecimalType(38, 6))
    truncated = F.when(value >= 0, F.floor(value)).otherwise(F.ceil(value))
    return F.when(numeric, truncated.try_cast("int"))


def error_list(*checks: tuple[str, Column]) -> Column:
    """Sorted, distinct names of the failed checks; empty array when all pass."""
    flagged = [F.when(cond, F.lit(name)) for name, cond in checks]
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*flagged))))


def too_long(text: Column, limit: int) -> Column:
    return F.coalesce(F.length(text) > limit, F.lit(False))
