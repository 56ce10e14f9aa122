"""Value vectors for the column expressions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.functions import dates, forms, orders, text
from ledgerline.settings import Settings

PHONES = [
    ("+44 (0)20 7946 0018", "02079460018", "020 7946 0018"),
    ("+44 7700 900123", "07700900123", "07700 900 123"),
    ("01632-960001", "01632960001", "01632 960 001"),
    ("0300 123 4567", "03001234567", "0300 123 4567"),
    ("07012345678", "07012345678", "070 1234 5678"),
    ("05512345678", "05512345678", "055 1234 5678"),
    ("0500123456", "0500123456", "0500 123 456"),
    ("+1 202 555 0100", "0012025550100", "+12025550100"),
    ("0044", "0044", "+44"),
    ("00440", "00", "00"),
    ("01234567", "01234567", "01234567"),
    ("04123456789", "04123456789", "04123456789"),
    (" +44 1632 960001", "441632960001", "441632960001"),
    ("n/a", "", ""),
    (None, "", ""),
]


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_phones(spark):
    df = one_column(spark, [p[0] for p in PHONES])
    canonical = text.canonical_phone(F.col("v"))
    rows = df.select(canonical.alias("c"), text.display_phone(canonical).alias("d")).collect()
    assert [(r["c"], r["d"]) for r in rows] == [(c, d) for _, c, d in PHONES]


@pytest.mark.parametrize("raw,value,overflow", [
    ("0", None, False), ("abc", None, False), ("1,000", None, False), ("", None, False), ("£12.50", None, False),
    ("0.00", Decimal("0.00"), False), ("1e3", Decimal("1000.00"), False), ("1.005", Decimal("1.01"), False),
    (" 40 ", Decimal("40.00"), False), ("-25.00", Decimal("-25.00"), False), ("100000000", None, True),
    ("99999999.99", Decimal("99999999.99"), False), ("99999999.995", None, True), (".5", Decimal("0.50"), False),
])
def test_money(spark, raw, value, overflow):
    row = one_column(spark, [raw]).select(forms.money(F.col("v")).alias("m"), forms.money_overflow(F.col("v")).alias("o"),
                                          forms.parsed_money(F.col("v")).alias("p")).first()
    assert row["m"] == value and bool(row["o"]) == overflow
    assert row["p"]["value"] == value and bool(row["p"]["overflow"]) == overflow


@pytest.mark.parametrize("raw,expected", [
    ("2024-4-01", dt.date(2024, 4, 1)), ("2026-6-19", dt.date(2026, 6, 19)), ("2024-02-29", dt.date(2024, 2, 29)),
    ("2024-02-30", None), ("2023-02-29", None), ("2024", None), ("tomorrow", None), ("15/06/2025", None),
    ("2024-13-01", None), ("2024-00-10", None), ("", None), (None, None),
])
def test_form_dates(spark, raw, expected):
    assert one_column(spark, [raw]).select(forms.form_date(F.col("v")).alias("d")).first()["d"] == expected


@pytest.mark.parametrize("raw,expected", [("0", 0), ("12.7", 12), ("", None), ("abc", None), ("-3", -3), ("140", 140)])
def test_mileage(spark, raw, expected):
    assert one_column(spark, [raw]).select(forms.mileage(F.col("v")).alias("m")).first()["m"] == expected


@pytest.mark.parametrize("raw,expected", [("", None), ("0", None), ("12", 12), (" 7 ", 7), ("1.5", None), ("x", None)])
def test_whole_numbers(spark, raw, expected):
    assert one_column(spark, [raw]).select(forms.whole_number(F.col("v")).alias("n")).first()["n"] == expected


@pytest.mark.parametrize("item,expected", [
    ("Invoice 3", 3), ("Invoice 3 (May)", 3), ("Invoice -3", 3), ("invoice 3", None), ("Invoice 0", None),
    ("Invoice pad", None), ("Mug", None), ("Invoice 12abc", 12), ("Invoice  3", None),
])
def test_named_invoice(spark, item, expected):
    assert one_column(spark, [item]).select(orders.named_invoice(F.col("v")).alias("i")).first()["i"] == expected


@pytest.mark.parametrize("gateway,method", [
    ("paypal", 1), ("ppcp-gateway", 1), ("stripe", 5), ("bacs", 5), ("PayPal", 5), (None, 5)])
def test_gateway_method(spark, gateway, method):
    assert one_column(spark, [gateway]).select(orders.gateway_method(F.col("v")).alias("m")).first()["m"] == method


def test_clean_text(spark):
    raw = ["<b>Website hosting</b>", "Site%20visit", "  two   spaces  ", "0", "", "Repairs 50% deposit", None]
    rows = one_column(spark, raw).select(text.clean_text(F.col("v")).alias("t")).collect()
    assert [r["t"] for r in rows] == ["Website hosting", "Sitevisit", "two spaces", None, None, "Repairs 50% deposit", None]


def test_long_dates(spark):
    days = [dt.date(2024, 3, 1), dt.date(2025, 6, 11), dt.date(2026, 5, 22), dt.date(2024, 1, 3), dt.date(2024, 1, 13),
            dt.date(2024, 1, 21), dt.date(2024, 1, 31)]
    rows = one_column(spark, days, "date").select(dates.long_date(F.col("v")).alias("t")).collect()
    assert [r["t"] for r in rows] == ["1st March 2024", "11th June 2025", "22nd May 2026", "3rd January 2024",
                                      "13th January 2024", "21st January 2024", "31st January 2024"]


def test_fiscal_year_boundaries(spark):
    settings = Settings(period_start="04-06")
    days = [dt.date(2024, 4, 5), dt.date(2024, 4, 6), dt.date(2024, 4, 7)]
    rows = one_column(spark, days, "date").select(dates.fiscal_year(F.col("v"), settings).alias("y")).collect()
    assert [r["y"] for r in rows] == [2023, 2024, 2024]


@pytest.mark.parametrize("as_of,start", [
    (dt.date(2024, 4, 5), dt.date(2023, 4, 6)), (dt.date(2024, 4, 6), dt.date(2024, 4, 6)),
    (dt.date(2024, 4, 7), dt.date(2024, 4, 6)),
])
def test_periods_around_year_start(as_of, start):
    p = dates.preset_periods(Settings(as_of=as_of, period_start="04-06"))
    assert p["accounting-period-to-date"] == dates.Period(start, as_of)
    last = p["last-accounting-period"]
    assert last.end == start - dt.timedelta(days=1)
    assert last.start == dates.fiscal_start(start.year - 1, Settings(period_start="04-06"))


def test_last_quarter_on_new_years_eve():
    p = dates.preset_periods(Settings(as_of=dt.date(2024, 12, 31)))
    assert p["last-quarter"] == dates.Period(dt.date(2024, 7, 1), dt.date(2024, 9, 30))
    assert p["quarter-to-date"] == dates.Period(dt.date(2024, 10, 1), dt.date(2024, 12, 31))


def test_fiscal_start_that_does_not_exist_rolls_forward():
    assert dates.fiscal_start(2023, Settings(period_start="02-29")) == dt.date(2023, 3, 1)


def test_recipients(spark):
    # Made-up addresses for the test.
    raw = ["a@example.com, b@example.com", "A@Example.com,,", " , ", None]
    rows = one_column(spark, raw).select(text.recipients(F.col("v"), "ops@example.com").alias("r")).collect()
    assert [r["r"] for r in rows] == [["a@example.com", "b@example.com"], ["A@Example.com"], ["ops@example.com"],
                                      ["ops@example.com"]]


def test_slug():
    assert text.slug("Harbour Lane Bookkeeping") == "harbour-lane-bookkeeping"
    assert text.slug("Birch & Co.") == "birch-co"


def test_utc_date_ignores_session_time_zone(spark):
    stamps = spark.createDataFrame([("2024-03-31 23:30:00",), ("2024-04-01 00:30:00",)], "t string").select(
        F.to_timestamp("t").alias("t"))
    before = [r["d"] for r in stamps.select(dates.utc_date(F.col("t")).alias("d")).collect()]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        after = [r["d"] for r in stamps.select(dates.utc_date(F.col("t")).alias("d")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after == [dt.date(2024, 3, 31), dt.date(2024, 4, 1)]
