"""Typed scans of the ledger tables.

Every table has a fixed schema. A scan casts each stored column to its declared
type and fills a column that older data lacks with its default, so operators
never see an inferred or partial schema. Scans are lazy: column pruning and
date filters added by an operator reach the Parquet reader.
"""

from __future__ import annotations

import dataclasses
import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.settings import DEFAULT_SETTINGS, Settings

MONEY = T.DecimalType(10, 2)
CART_MONEY = T.DecimalType(14, 2)

# Column name, type, default used when the stored data lacks the column.
CLIENTS = [
    ("id", T.LongType(), None),
    ("company", T.StringType(), None),
    ("address1", T.StringType(), None),
    ("address2", T.StringType(), None),
    ("address3", T.StringType(), None),
    ("town", T.StringType(), None),
    ("county", T.StringType(), None),
    ("postcode", T.StringType(), None),
    ("country", T.StringType(), "GB"),
    ("contact", T.StringType(), None),
    ("telephone", T.StringType(), None),
    ("mobile", T.StringType(), None),
    ("email", T.StringType(), None),
    ("notes", T.StringType(), None),
]

INVOICES = [
    ("id", T.LongType(), None),
    ("client_id", T.LongType(), None),
    ("invoice_date", T.DateType(), None),
    ("monthly", T.BooleanType(), False),
    ("yearly", T.BooleanType(), False),
    ("item1", T.StringType(), None),
    ("price1", MONEY, None),
    ("item2", T.StringType(), None),
    ("price2", MONEY, None),
    ("item3", T.StringType(), None),
    ("price3", MONEY, None),
    ("item4", T.StringType(), None),
    ("price4", MONEY, None),
    ("item5", T.StringType(), None),
    ("price5", MONEY, None),
    ("status_id", T.IntegerType(), 1),
    ("date_paid", T.DateType(), None),
    ("method_id", T.IntegerType(), None),
    ("mileage", T.IntegerType(), 0),
    ("notes", T.StringType(), None),
]

PAYMENTS = [
    ("id", T.LongType(), None),
    ("supplier", T.StringType(), None),
    ("invoice_date", T.DateType(), None),
    ("amount", MONEY, None),
    ("reference", T.StringType(), None),
    ("expense_type_id", T.IntegerType(), None),
    ("date_paid", T.DateType(), None),
    ("method_id", T.IntegerType(), None),
    ("mileage", T.IntegerType(), 0),
    ("notes", T.StringType(), None),
]

EXPENSE_TYPES = [
    ("id", T.IntegerType(), None),
    ("expense_type", T.StringType(), None),
    ("is_expense", T.BooleanType(), True),
]

COUNTRY_FEED = [
    ("fetched_at", T.TimestampType(), None),
    ("body", T.StringType(), None),
]

USER_LINKS = [
    ("change_id", T.LongType(), None),
    ("user_id", T.LongType(), None),
    ("client_id", T.LongType(), None),
    ("changed_at", T.TimestampType(), None),
]

ORDER_EVENTS = [
    ("order_id", T.LongType(), None),
    ("event_ts", T.TimestampType(), None),
    ("received_ts", T.TimestampType(), None),
    ("gateway", T.StringType(), None),
    ("order_status", T.StringType(), None),
    ("items", T.ArrayType(T.StringType()), None),
]

PAY_REQUESTS = [
    ("cart_id", T.LongType(), None),
    ("invoice_id", T.LongType(), None),
    ("client_id", T.LongType(), None),
    ("requested_at", T.TimestampType(), None),
]

CART_LINES = [
    ("cart_id", T.LongType(), None),
    ("invoice_id", T.LongType(), None),
    ("name", T.StringType(), None),
    ("price", CART_MONEY, None),
]

_FORM_HEAD = [("post_id", T.LongType(), None), ("posted_at", T.TimestampType(), None), ("action", T.StringType(), None)]


def _strings(*names: str) -> list:
    return [(n, T.StringType(), None) for n in names]


INVOICE_FORMS = _FORM_HEAD + _strings(
    "id", "client", "invoice_date", "recurrence",
    "item1", "price1", "item2", "price2", "item3", "price3", "item4", "price4", "item5", "price5",
    "status", "date_paid", "method", "mileage", "notes",
)
CLIENT_FORMS = _FORM_HEAD + _strings(
    "id", "company", "address1", "address2", "address3", "town", "county", "postcode", "country",
    "contact", "telephone", "mobile", "email", "notes",
)
PAYMENT_FORMS = _FORM_HEAD + _strings(
    "id", "supplier", "invoice_date", "amount", "reference", "expense_type", "date_paid", "method", "mileage", "notes",
)

TABLES = {
    "billing_clients": CLIENTS,
    "invoices": INVOICES,
    "payments": PAYMENTS,
    "expense_types": EXPENSE_TYPES,
    "country_feed": COUNTRY_FEED,
    "user_links": USER_LINKS,
    "order_events": ORDER_EVENTS,
    "pay_requests": PAY_REQUESTS,
    "cart_lines": CART_LINES,
    "invoice_forms": INVOICE_FORMS,
    "client_forms": CLIENT_FORMS,
    "payment_forms": PAYMENT_FORMS,
}

# Invoice status codes and their labels.
STATUSES = {1: "Unpaid", 2: "Paid", 3: "Cancelled"}
# Payment method codes and their labels.
METHODS = {1: "Paypal", 2: "BACS", 3: "Cheque", 4: "Cash", 5: "Credit Card", 6: "Debit Card", 7: "Direct Debit"}
# Expense types with their own rules: capital gets an allowance, loans and dividends are not expenses.
CAPITAL_TYPE = 1
LOAN_TYPE = 3
DIVIDEND_TYPE = 13


def schema_of(name: str) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t, _ in TABLES[name]])


def conform(df: DataFrame, columns: list) -> DataFrame:
    """Cast to the declared types, in declared order, filling absent columns with defaults."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    out: list[Column] = []
    for name, dtype, default in columns:
        if name in stored and stored[name] == dtype:
            out.append(F.col(name))
        elif name in stored:
            out.append(F.col(name).cast(dtype.simpleString()).alias(name))
        else:
            out.append(F.lit(default).cast(dtype.simpleString()).alias(name))
    return df.select(*out)


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    if fmt == "parquet":
        return os.path.join(root, f"{name}.parquet")
    return os.path.join(root, name)


_STORED_SCHEMAS: dict[tuple[str, str], T.StructType] = {}


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Typed scan of one ledger table stored under ``root``.

    The stored schema of a path is inferred once per process and then passed to
    the reader, which skips the file listing and footer reads of inference.
    Stored tables are immutable (every job writes new versions to new paths),
    so a path's schema does not change under a running process.
    """
    path = table_path(root, name, fmt)
    known = _STORED_SCHEMAS.get((fmt, path))
    if known is None:
        raw = spark.read.format(fmt).load(path)
        _STORED_SCHEMAS[(fmt, path)] = raw.schema
    else:
        raw = spark.read.format(fmt).schema(known).load(path)
    return conform(raw, TABLES[name])


def seed_expense_types(spark: SparkSession, others: dict[int, str] | None = None) -> DataFrame:
    """The three types that reports treat specially, and the business's own ``others`` as ordinary expenses."""
    rows = [(CAPITAL_TYPE, "Capital", True), (LOAN_TYPE, "Director's Loan", False), (DIVIDEND_TYPE, "Dividends", False)]
    rows += [(number, name, True) for number, name in (others or {}).items()]
    return spark.createDataFrame(rows, schema_of("expense_types"))


@dataclasses.dataclass(frozen=True)
class Ledger:
    """The ledger tables as typed DataFrames plus the business settings."""

    clients: DataFrame
    invoices: DataFrame
    payments: DataFrame
    expense_types: DataFrame
    settings: Settings = DEFAULT_SETTINGS


def load_ledger(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS, fmt: str = "parquet",
                seed_if_empty: bool = False) -> Ledger:
    """Typed scans of clients, invoices, payments and expense types.

    Existing expense types are kept. With ``seed_if_empty`` an empty or absent
    expense-type table is replaced by the seeded types.
    """
    try:
        expense_types = read_table(spark, root, "expense_types", fmt)
    except AnalysisException as error:
        if not seed_if_empty or error.getCondition() != "PATH_NOT_FOUND":
            raise
        expense_types = seed_expense_types(spark)
    if seed_if_empty and expense_types.isEmpty():
        expense_types = seed_expense_types(spark)
    return Ledger(
        clients=read_table(spark, root, "billing_clients", fmt),
        invoices=read_table(spark, root, "invoices", fmt),
        payments=read_table(spark, root, "payments", fmt),
        expense_types=expense_types,
        settings=settings,
    )


def status_label(code: Column) -> Column:
    """Label of an invoice status code; NULL for unknown codes."""
    return _label(code, STATUSES)


def method_label(code: Column) -> Column:
    """Label of a payment method code; NULL for unknown codes."""
    return _label(code, METHODS)


def _label(code: Column, labels: dict) -> Column:
    expr = None
    for key, text in labels.items():
        expr = F.when(code == key, F.lit(text)) if expr is None else expr.when(code == key, F.lit(text))
    return expr


def known_method(code: Column) -> Column:
    return code.isin(list(METHODS))


def known_status(code: Column) -> Column:
    return code.isin(list(STATUSES))


def stream_path(path: str) -> str:
    """A file-source stream path for ``path``.

    A directory is streamed as it is. A single stored file is turned into a
    glob that matches exactly that file (its last character in brackets),
    because a file stream needs a directory as its base.
    """
    if path.endswith("/") or not os.path.splitext(path)[1]:
        return path
    return f"{path[:-1]}[{path[-1]}]"
