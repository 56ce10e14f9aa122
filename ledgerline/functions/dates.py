"""Fiscal years, reporting periods and printed dates as column expressions.

A fiscal year starts on ``period_start`` (``MM-DD``). The start of fiscal year
``y`` is the first of month ``MM`` plus ``DD - 1`` days, which never fails
under ANSI mode (29 February in a short year rolls to 1 March). A date belongs
to the fiscal year of its calendar year, or the one before when it falls before
that year's start.
"""

from __future__ import annotations

import calendar
import dataclasses
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.settings import Settings


def fiscal_start(year: int, settings: Settings) -> dt.date:
    """First day of fiscal year ``year`` (plain Python, for literals)."""
    return dt.date(year, settings.period_month, 1) + dt.timedelta(days=settings.period_day - 1)


def fiscal_year_of(day: dt.date, settings: Settings) -> int:
    return day.year - (1 if day < fiscal_start(day.year, settings) else 0)


def fiscal_start_col(year: Column, settings: Settings) -> Column:
    return F.date_add(F.make_date(year, F.lit(settings.period_month), F.lit(1)), settings.period_day - 1)


def fiscal_year(day: Column, settings: Settings) -> Column:
    """Fiscal year of a date column, as an int."""
    y = F.year(day)
    return F.when(day < fiscal_start_col(y, settings), y - 1).otherwise(y).cast("int")


def fiscal_label(year: Column) -> Column:
    """'2025/2026' for fiscal year 2025."""
    return F.concat(year.cast("string"), F.lit("/"), (year + 1).cast("string"))


@dataclasses.dataclass(frozen=True)
class Period:
    """A closed date range [start, end]."""

    start: dt.date
    end: dt.date

    def contains(self, column: Column) -> Column:
        return column.between(F.lit(self.start), F.lit(self.end))


def current_fiscal_period(settings: Settings) -> Period:
    """The fiscal year containing ``as_of``, start to its last day."""
    y = fiscal_year_of(settings.as_of, settings)
    return Period(fiscal_start(y, settings), fiscal_start(y + 1, settings) - dt.timedelta(days=1))


def _month_start(day: dt.date) -> dt.date:
    return day.replace(day=1)


def _add_months(day: dt.date, months: int) -> dt.date:
    total = day.year * 12 + (day.month - 1) + months
    year, month = divmod(total, 12)
    last = calendar.monthrange(year, month + 1)[1]
    return dt.date(year, month + 1, min(day.day, last))


def preset_periods(settings: Settings) -> dict[str, Period]:
    """The eight standard reporting periods for ``settings.as_of``; bounds inclusive."""
    today = settings.as_of
    fy = fiscal_year_of(today, settings)
    month = _month_start(today)
    quarter = dt.date(today.year, 3 * ((today.month - 1) // 3) + 1, 1)
    last_quarter = _add_months(quarter, -3)
    one_day = dt.timedelta(days=1)
    return {
        "month-to-date": Period(month, today),
        "quarter-to-date": Period(quarter, today),
        "year-to-date": Period(dt.date(today.year, 1, 1), today),
        "accounting-period-to-date": Period(fiscal_start(fy, settings), today),
        "last-month": Period(_add_months(month, -1), month - one_day),
        "last-quarter": Period(last_quarter, quarter - one_day),
        "last-year": Period(dt.date(today.year - 1, 1, 1), dt.date(today.year - 1, 12, 31)),
        "last-accounting-period": Period(fiscal_start(fy - 1, settings), fiscal_start(fy, settings) - one_day),
    }


def period(name: str, settings: Settings) -> Period:
    return preset_periods(settings)[name]


def last_fiscal_year(settings: Settings) -> Period:
    """The last whole fiscal year before the one containing ``as_of``."""
    return period("last-accounting-period", settings)


def trailing_year_start(settings: Settings) -> dt.date:
    """``as_of`` minus twelve months, clamped at month end."""
    return _add_months(settings.as_of, -12)


def renewal_window(settings: Settings, months_back: int) -> Period:
    """The calendar month that starts ``months_back`` months before next month.

    Yearly renewals look at next month of last year (``months_back=11``);
    monthly renewals at the previous month (``months_back=-1`` means one month
    back from this month).
    """
    start = _add_months(_month_start(settings.as_of), months_back)
    end = _add_months(start, 1) - dt.timedelta(days=1)
    return Period(start, end)


def yearly_renewal_window(settings: Settings) -> Period:
    return renewal_window(settings, -11)


def monthly_renewal_window(settings: Settings) -> Period:
    return renewal_window(settings, -1)


def long_date(day: Column) -> Column:
    """'1st March 2024': day with ordinal suffix, full month name, year. NULL stays NULL."""
    d = F.dayofmonth(day)
    suffix = (
        F.when(d.isin(11, 12, 13), F.lit("th"))
        .when(d % 10 == 1, F.lit("st"))
        .when(d % 10 == 2, F.lit("nd"))
        .when(d % 10 == 3, F.lit("rd"))
        .otherwise(F.lit("th"))
    )
    return F.concat(d.cast("string"), suffix, F.lit(" "), F.date_format(day, "MMMM yyyy"))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
