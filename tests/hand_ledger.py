"""A small hand-written ledger whose rows sit on the rules' boundaries.

The reporting date is 2024-06-15 and fiscal years start on 6 April, so the
current fiscal year began on 2024-04-06 and the last one ran from 2023-04-06
to 2024-04-05.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerline.settings import Settings
from ledgerline.sources.tables import Ledger, schema_of, seed_expense_types

AS_OF = dt.date(2024, 6, 15)
SETTINGS = Settings(as_of=AS_OF, period_start="04-06")


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def m(text: str) -> Decimal:
    return Decimal(text)


CLIENTS = [
    (1, "The Yard", "Sam O'Neil", "sam@example.com", "+44 (0)20 7946 0018"),
    (2, None, "Alex Reed", None, None),
    (3, "Birch & Co", "Jo Featherstonehaugh-Smythe", "a@example.com,b@example.com", "07700 900123"),
    (4, "Vale Ltd", "Kim Lee", None, "n/a"),
]

# id, client, date, monthly, yearly, item1, price1, item2, price2, status, paid, method, miles
INVOICES = [
    (1, 1, "2024-04-05", False, False, "Hosting", "100.00", "Domain", "20.00", 2, "2024-04-06", 2, 10),
    (2, 1, "2024-04-06", False, False, "Design", "1000.00", None, "50.00", 2, "2024-04-20", 1, 0),
    (3, 1, "2024-05-16", True, False, "hosting", "30.00", None, None, 1, None, None, None),
    (4, 2, "2024-05-15", False, False, "Support", "200.00", "Discount", "-25.00", 1, None, None, None),
    (5, 2, "2024-05-31", True, False, "Hosting", "40.00", None, None, 3, None, None, None),
    (6, 3, "2024-03-17", False, False, "Audit", "300.00", None, None, 1, None, None, None),
    (7, 3, "2024-03-16", False, False, "Audit", "1400.00", None, None, 1, None, None, None),
    (8, 3, "2023-07-31", False, True, "Domain", "15.00", None, None, 2, "2023-08-02", None, 5),
    (9, 2, "2023-04-05", False, False, "Repair", "60.00", None, None, 2, "2023-04-06", 3, 7),
    (10, 99, "2024-06-15", False, False, "Setup", "500.00", None, None, 1, None, None, None),
    (11, 1, "2022-01-10", False, False, "Legacy", "70.00", None, None, 1, None, None, None),
]

# id, supplier, bill date, amount, type, paid, method, miles
PAYMENTS = [
    (1, "The Bench Shop", "2024-04-10", "1000.25", 1, "2024-04-11", 5, 0),
    (2, "Acme", "2024-05-01", "80.00", 7, "2024-06-20", 2, None),
    (3, "ACME", "2024-04-05", "45.00", 7, "2024-04-08", 2, 12),
    (4, "Owner", "2024-06-01", "500.00", 13, "2024-06-01", 2, 0),
    (5, "Owner", "2024-06-02", "250.00", 3, "2024-06-02", 2, 0),
    (6, "Ghost", "2024-06-03", "9.00", 7, "2024-06-03", 99, 0),
    (7, "Owner", "2024-04-01", "300.00", 13, "2024-04-09", 2, 0),
]


def build(spark) -> Ledger:
    clients = spark.createDataFrame(
        [(i, co, "1 High Street", None, None, "Town", None, "AB1 2CD", "GB", ct, tel, None, em, None)
         for i, co, ct, em, tel in CLIENTS], schema_of("billing_clients"))
    invoices = spark.createDataFrame(
        [(i, c, d(dt_), mo, yr, i1, m(p1), i2, m(p2) if p2 else None, None, None, None, None, None, None,
          st, d(pd) if pd else None, me, mi, None)
         for i, c, dt_, mo, yr, i1, p1, i2, p2, st, pd, me, mi in INVOICES], schema_of("invoices"))
    payments = spark.createDataFrame(
        [(i, s, d(b), m(a), None, t, d(p), me, mi, None) for i, s, b, a, t, p, me, mi in PAYMENTS],
        schema_of("payments"))
    return Ledger(clients, invoices, payments, seed_expense_types(spark, {2: "Accounting", 7: "Supplies"}), SETTINGS)
