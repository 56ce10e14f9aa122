"""The form cleaners equal a plain-Python statement of the same rules, row by row."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest

from compare import scale_root
from ledgerline.operators.cleansing import clean_client_forms, clean_invoice_forms, clean_payment_forms
from ledgerline.sources.tables import read_table

NUMERIC = re.compile(r"\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*")
WHOLE = re.compile(r"\s*[+-]?[0-9]+\s*")
DATE = re.compile(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})")
LIMIT = Decimal("99999999.99")
INT_RANGE = (-(2 ** 31), 2 ** 31 - 1)
LONG_RANGE = (-(2 ** 63), 2 ** 63 - 1)


def text(raw):
    if raw is None:
        return None
    s = re.sub(r"<[^>]*>", "", raw)
    s = re.sub(r"%[0-9A-Fa-f]{2}", "", s)
    s = re.sub(r"\s+", " ", s).strip(" ")
    return None if s in ("", "0") else s


def whole(raw, bounds=LONG_RANGE):
    if raw is None or raw in ("", "0") or not WHOLE.fullmatch(raw):
        return None
    value = int(raw.strip(" "))
    return value if bounds[0] <= value <= bounds[1] else None


def money(raw):
    """(value, overflow)."""
    if raw is None or raw in ("", "0") or not NUMERIC.fullmatch(raw):
        return None, False
    try:
        exact = Decimal(raw.strip(" ")).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None, True
    if abs(exact) > LIMIT:
        return None, True
    return exact, False


def form_date(raw):
    if raw is None:
        return None
    m = DATE.fullmatch(raw.strip(" "))
    if not m:
        return None
    try:
        y, mo, d = (int(g) for g in m.groups())
        return dt.date(y, mo, d) if y >= 1 else None
    except ValueError:
        return None


def miles(raw):
    if raw is None or not NUMERIC.fullmatch(raw):
        return None
    value = Decimal(raw.strip(" ")).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
    truncated = int(value)
    return truncated if INT_RANGE[0] <= truncated <= INT_RANGE[1] else None


def phone(raw):
    s = raw or ""
    if s.startswith("+"):
        s = "00" + s[1:]
    s = re.sub(r"[^0-9]", "", s)
    if re.match(r"00440[0-9]", s):
        s = "0" + s[5:]
    if re.match(r"0044[0-9]", s):
        s = "0" + s[4:]
    return s or None


def too_long(value, limit):
    return value is not None and len(value) > limit


def invoice_row(r):
    out = {"post_id": r["post_id"], "action": r["action"], "id": whole(r["id"]), "client_id": whole(r["client"]),
           "invoice_date": form_date(r["invoice_date"]), "monthly": r["recurrence"] == "monthly",
           "yearly": r["recurrence"] == "yearly"}
    errors = set()
    for s in range(1, 6):
        out[f"item{s}"] = text(r[f"item{s}"])
        value, overflow = money(r[f"price{s}"])
        out[f"price{s}"] = value
        if overflow:
            errors.add(f"price{s}")
        if too_long(out[f"item{s}"], 255):
            errors.add(f"item{s}")
    out.update(status_id=whole(r["status"], INT_RANGE), date_paid=form_date(r["date_paid"]),
               method_id=whole(r["method"], INT_RANGE), mileage=miles(r["mileage"]), notes=text(r["notes"]))
    errors |= {c for c in ("client_id", "invoice_date", "item1", "price1", "status_id") if out[c] is None}
    out["errors"] = sorted(errors)
    return out


CLIENT_TEXT = ["company", "address1", "address2", "address3", "town", "county", "postcode", "country", "contact",
               "email", "notes"]


def client_row(r):
    out = {"post_id": r["post_id"], "action": r["action"], "id": whole(r["id"])}
    for c in CLIENT_TEXT:
        out[c] = text(r[c])
    out["telephone"], out["mobile"] = phone(r["telephone"]), phone(r["mobile"])
    errors = {c for c in ("address1", "town", "postcode", "contact") if out[c] is None}
    if too_long(out["postcode"], 13):
        errors.add("postcode")
    errors |= {c for c in ("telephone", "mobile") if too_long(out[c], 20)}
    errors |= {c for c in CLIENT_TEXT if c != "notes" and too_long(out[c], 255)}
    out["errors"] = sorted(errors)
    return out


def payment_row(r):
    amount, overflow = money(r["amount"])
    out = {"post_id": r["post_id"], "action": r["action"], "id": whole(r["id"]), "supplier": text(r["supplier"]),
           "invoice_date": form_date(r["invoice_date"]), "amount": amount, "reference": text(r["reference"]),
           "expense_type_id": whole(r["expense_type"], INT_RANGE), "date_paid": form_date(r["date_paid"]),
           "method_id": whole(r["method"], INT_RANGE), "mileage": miles(r["mileage"]), "notes": text(r["notes"])}
    errors = {c for c in ("supplier", "invoice_date", "amount", "expense_type_id", "date_paid", "method_id") if out[c] is None}
    errors |= {c for c in ("supplier", "reference") if too_long(out[c], 255)}
    if overflow:
        errors.add("amount")
    out["errors"] = sorted(errors)
    return out


CASES = [("invoice_forms", clean_invoice_forms, invoice_row), ("client_forms", clean_client_forms, client_row),
         ("payment_forms", clean_payment_forms, payment_row)]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("table,cleaner,reference", CASES, ids=[c[0] for c in CASES])
def test_cleaner_matches_plain_python(spark, data_dir, scale, table, cleaner, reference):
    raw = read_table(spark, scale_root(data_dir, scale), table)
    got = cleaner(raw)
    rows = raw.collect()
    expected = sorted((tuple(reference(r.asDict())[c] for c in got.columns) for r in rows), key=repr)
    actual = sorted((tuple(list(v) if isinstance(v, list) else v for v in r) for r in got.collect()), key=repr)
    assert len(actual) == len(expected)
    for a, e in zip(actual, expected):
        assert a == e
