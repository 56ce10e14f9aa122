"""Business settings shared by every report and job.

The bookkeeping rules depend on a handful of per-business options: where the
fiscal year starts, the business name printed on documents and file names, the
address that receives copies of outgoing mail, and the bank details printed on
invoices. They live in one frozen dataclass so that a job is a pure function of
(tables, settings), and every report takes an explicit ``as_of`` date instead of
reading a clock, which makes results reproducible.
"""

from __future__ import annotations

import dataclasses
import datetime as dt


@dataclasses.dataclass(frozen=True)
class Settings:
    """Per-business options.

    ``period_start`` is the first day of the fiscal year as ``MM-DD``. A
    ``02-30``-style value rolls forward by day arithmetic (it is the first of
    the month plus ``DD - 1`` days), so any ``MM-DD`` is accepted.
    """

    as_of: dt.date = dt.date(2026, 6, 15)
    period_start: str = "04-06"
    business_name: str = "Harbour Lane Bookkeeping"
    operator_email: str = "accounts@harbour-lane.example"
    business_address: str = "1 Harbour Lane, Anytown, AB1 2CD"
    business_phone: str = "01632 960000"
    bank_name: str = "Example Bank"
    account_name: str = "Harbour Lane Bookkeeping"
    sort_code: str = "00-00-00"
    account_number: str = "00000000"
    cheques: bool = True
    cheque_payee: str = "Harbour Lane Bookkeeping"
    cart_url: str | None = None
    paypal_email: str | None = None
    review_url: str | None = None
    footer: str = "Thank you for your business."
    payment_terms_days: int = 30

    @property
    def period_month(self) -> int:
        return int(self.period_start.split("-")[0])

    @property
    def period_day(self) -> int:
        return int(self.period_start.split("-")[1])


DEFAULT_SETTINGS = Settings()
