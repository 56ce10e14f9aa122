"""Boundary and quirk cases on the hand-written ledger."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import hand_ledger as H
import pytest
from pyspark.sql import functions as F

from ledgerline.functions import dates
from ledgerline.operators import changes, clients, exports, payables, receivables, reminders, reports
from ledgerline.operators.common import high_water_mark


@pytest.fixture(scope="module")
def ledger(spark):
    return H.build(spark)


def ids(df, col="id"):
    return [r[col] for r in df.collect()]


def test_profit_and_loss(ledger):
    row = reports.profit_and_loss(ledger.invoices, ledger.payments, ledger.expense_types, H.SETTINGS).first()
    assert row["period_start"] == dt.date(2024, 4, 6)
    assert row["period_end"] == dt.date(2025, 4, 5)
    assert row["total_invoices"] == Decimal("1755.00")
    assert row["total_capital"] == Decimal("1000.25")
    assert row["capital_allowance"] == Decimal("180.0450")
    assert row["total_expenses"] == Decimal("260.0450")
    assert row["total_dividends"] == Decimal("500.00")
    assert row["net_profit"] == Decimal("1494.9550")


def test_unpaid_lists_and_count(ledger):
    assert ids(receivables.unpaid_trailing_year(ledger.invoices, H.SETTINGS)) == [10, 7, 6, 4, 3]
    assert receivables.unpaid_invoice_count(ledger.invoices, H.SETTINGS).first()["unpaid_count"] == 5
    assert ids(receivables.unpaid_invoices(ledger.invoices)) == [11, 10, 7, 6, 4, 3]


def test_statement_totals_skip_orphans_and_clients_without_invoices(ledger):
    rows = {r["client_id"]: (r["due"], r["paid"], r["cancelled"])
            for r in receivables.statement_totals(ledger.invoices, ledger.clients).collect()}
    assert rows == {
        1: (Decimal("100.00"), Decimal("1170.00"), Decimal("0.00")),
        2: (Decimal("175.00"), Decimal("60.00"), Decimal("40.00")),
        3: (Decimal("1700.00"), Decimal("15.00"), Decimal("0.00")),
    }


def test_expense_type_usage(ledger):
    rows = {r["expense_type_id"]: r for r in payables.expense_type_usage(ledger.payments, ledger.expense_types).collect()}
    assert (rows[7]["payments"], rows[7]["total"], rows[7]["deletable"]) == (3, Decimal("134.00"), False)
    assert (rows[2]["payments"], rows[2]["total"], rows[2]["deletable"]) == (0, None, True)


def test_keyword_revenue_counts_whole_invoices_of_any_status(ledger):
    rows = receivables.keyword_revenue_by_fiscal_year(ledger.invoices, "hosting", H.SETTINGS).collect()
    assert [(r["fiscal_year"], r["label"], r["total"]) for r in rows] == [
        (2023, "2023/2024", Decimal("120.00")), (2024, "2024/2025", Decimal("70.00"))]


def test_year_end_exports(ledger):
    raised = exports.invoices_raised(ledger.invoices, ledger.clients, H.SETTINGS)
    assert ids(raised, "Invoice_Number") == [8, 7, 6, 1]
    assert raised.where("Invoice_Number = 8").first()["Yearly"] == "True"
    assert ids(exports.invoices_paid(ledger.invoices, ledger.clients, H.SETTINGS), "Invoice_Number") == [9]
    assert ids(exports.payments_export(ledger.payments, ledger.expense_types, H.SETTINGS), "Payment_Number") == [3, 7]
    miles = exports.mileage_export(ledger.invoices, ledger.clients, ledger.payments, H.SETTINGS).collect()
    assert len(miles) == 3 and sum(r["Miles"] for r in miles) == 27
    assert [r["Date"] for r in miles] == sorted(r["Date"] for r in miles)


def test_payment_periods(ledger):
    ptd = dates.period("accounting-period-to-date", H.SETTINGS)
    assert ids(payables.payments_in_period(ledger.payments, ledger.expense_types, ptd)) == [2, 5, 4, 1]
    assert ids(payables.supplier_payments(ledger.payments, ledger.expense_types, "acme", ptd)) == [3]


def test_renewal_lists_include_cancelled(ledger):
    assert ids(receivables.yearly_renewals_due(ledger.invoices, H.SETTINGS)) == [8]
    assert ids(receivables.monthly_renewals_due(ledger.invoices, H.SETTINGS)) == [3, 5]


def test_monthly_renewal_clamps_and_numbers_after_high_water_mark(ledger):
    due = ledger.invoices.where(F.col("id").isin(3, 5))
    rows = changes.renew_invoices(due, 1, high_water_mark(ledger.invoices)).orderBy("id").collect()
    assert [(r["id"], r["source_id"], r["invoice_date"], r["status_id"]) for r in rows] == [
        (12, 3, dt.date(2024, 6, 16), 1), (13, 5, dt.date(2024, 6, 30), 1)]
    assert all(r["date_paid"] is None and r["notes"] is None for r in rows)


def test_reminder_thresholds_are_strict(ledger):
    rows = {r["invoice_id"]: (r["days_late"], r["stage"])
            for r in reminders.classify_invoices(ledger.invoices, ledger.clients, H.SETTINGS).collect()}
    assert rows[3] == (30, "current")
    assert rows[4] == (31, "overdue")
    assert rows[6] == (90, "overdue")
    assert rows[7] == (91, "final_notice")
    assert 10 not in rows


def test_payment_instructions(ledger):
    rows = {r["invoice_id"]: r for r in reminders.payment_instructions(ledger.invoices, ledger.clients, H.SETTINGS).collect()}
    assert rows[3]["bank_reference"] == "3-SAMO'NEIL"
    assert rows[7]["bank_reference"] == "7-JOFEATHERSTONEHA"
    assert rows[7]["amount_text"] == "1400.00"
    assert rows[4]["amount_text"] == "175.00"


def test_client_directory_order(ledger):
    rows = clients.client_directory(ledger.clients).collect()
    assert [r["id"] for r in rows] == [2, 3, 4, 1]
    assert rows[-1]["label"] == "Yard (The), Sam O'Neil"
    assert rows[0]["sort_key"] is None and rows[0]["label"] == "Alex Reed"


def test_supplier_directory(ledger):
    rows = payables.supplier_directory(ledger.payments).collect()
    assert [r["display_name"] for r in rows] == ["ACME", "Bench Shop (The)", "Ghost", "Owner"]


def test_invoice_lines_add_up_to_amounts(ledger):
    lines = receivables.invoice_lines(ledger.invoices)
    per_invoice = {r["invoice_id"]: r["s"] for r in lines.groupBy("invoice_id").agg(
        F.sum(F.coalesce("price", F.lit(0))).alias("s")).collect()}
    amounts = {r["id"]: r["amount"] for r in receivables.invoice_amounts(ledger.invoices).collect()}
    assert per_invoice == amounts
    unprinted = lines.where("invoice_id = 2 AND slot = 2").first()
    assert unprinted["price"] == Decimal("50.00") and unprinted["printed"] is False


def test_statement_lines_text(ledger):
    rows = {r["invoice_id"]: r for r in receivables.statement_lines(ledger.invoices, ledger.clients).collect()}
    assert rows[1]["status_text"] == "Paid by BACS on 6th April 2024"
    assert rows[8]["status_text"] == "Paid by  on 2nd August 2023"
    assert rows[3]["long_date"] == "16th May 2024"
    assert 10 not in rows


def test_register_keeps_orphans_and_formats_phones(ledger):
    period = dates.Period(dt.date(2022, 1, 1), dt.date(2024, 12, 31))
    rows = {r["id"]: r for r in receivables.invoice_register(ledger.invoices, ledger.clients, period).collect()}
    assert rows[10]["client_label"] is None
    assert rows[1]["client_label"] == "The Yard, Sam O'Neil"
    assert rows[1]["telephone"] == "020 7946 0018"
    assert rows[6]["telephone"] == "07700 900 123"
    assert rows[3]["shown_date_paid"] is None and rows[1]["shown_date_paid"] == dt.date(2024, 4, 6)


def test_list_totals_on_cancelled_only_list(ledger):
    row = receivables.invoice_list_totals(ledger.invoices.where("id = 5")).first()
    assert (row["total"], row["cancelled"]) == (Decimal("0.00"), Decimal("40.00"))


def test_aged_debt_bands_add_up(ledger):
    rows = {r["client_id"]: r for r in reports.aged_debt_by_client(ledger.invoices, ledger.clients, H.SETTINGS).collect()}
    r3 = rows[3]
    assert (r3["current_due"], r3["overdue_due"], r3["final_notice_due"]) == (
        Decimal("0.00"), Decimal("300.00"), Decimal("1400.00"))
    assert r3["total_due"] == Decimal("1700.00") and r3["oldest_days"] == 91
    assert 99 not in rows


def test_user_client_assignment(spark):
    current = spark.createDataFrame([(1, 10), (2, 20), (3, 30)], "user_id bigint, client_id bigint")
    changes_df = spark.createDataFrame([(2, 21, 1), (2, 22, 2), (3, 0, 1), (4, None, 1), (5, 50, 1)],
                                       "user_id bigint, client_id bigint, seq bigint")
    got = sorted(tuple(r) for r in changes.assign_user_clients(current, changes_df).collect())
    assert got == [(1, 10), (2, 22), (5, 50)]


def test_renew_selected_twice_makes_two_copies(ledger, spark):
    picked = spark.createDataFrame([(8,), (8,)], "id bigint")
    rows = changes.renew_selected(ledger.invoices, picked, 12, 11).collect()
    assert [(r["id"], r["invoice_date"]) for r in rows] == [(12, dt.date(2024, 7, 31))]
    twice = changes.renew_selected(ledger.invoices.unionByName(ledger.invoices.where("id = 8").withColumn("id", F.lit(12).cast("bigint"))),
                                   spark.createDataFrame([(8,), (12,)], "id bigint"), 12, 12).collect()
    assert sorted(r["id"] for r in twice) == [13, 14]


def test_generic_payment_totals_and_directory_exclusion(ledger):
    labelled = payables.payment_details(ledger.payments, ledger.expense_types)
    one = payables.payment_totals(labelled).first()
    assert (one["payments"], one["total"]) == (6, Decimal("2175.25"))
    per_type = {r["expense_type_id"]: r["total"] for r in payables.payment_totals(labelled, ("expense_type_id",)).collect()}
    assert per_type == {1: Decimal("1000.25"), 7: Decimal("125.00"), 13: Decimal("800.00"), 3: Decimal("250.00")}
    names = [r["display_name"] for r in payables.supplier_directory(ledger.payments, exclude="acme").collect()]
    assert names == ["Bench Shop (The)", "Ghost", "Owner"]


def test_statements_for_selected_clients(ledger, spark):
    picked = spark.createDataFrame([(2,)], "client_id bigint")
    assert {r["client_id"] for r in receivables.statement_lines(ledger.invoices, ledger.clients, picked).collect()} == {2}
    totals = receivables.statement_totals(ledger.invoices, ledger.clients, picked).collect()
    assert [(r["client_id"], r["due"]) for r in totals] == [(2, Decimal("175.00"))]


def test_country_names_from_a_downloaded_file(spark, scratch):
    import json
    import os

    from ledgerline.sources.countries import attach_countries, read_country_file

    path = os.path.join(scratch, "countries.json")
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(json.dumps({"GB": "United Kingdom", "CI": "Côte d'Ivoire"}))
    pairs = {r["country_code"]: r["country"] for r in read_country_file(spark, path).collect()}
    assert pairs == {"GB": "United Kingdom", "CI": "Côte d'Ivoire"}
    clients = spark.createDataFrame([(1, "GB"), (2, "gb"), (3, None), (4, "CI")], "id bigint, country string")
    feed = spark.createDataFrame([(dt.datetime(2024, 1, 1), json.dumps({"GB": "Old name"})),
                                  (dt.datetime(2025, 1, 1), json.dumps({"GB": "United Kingdom", "CI": "Côte d'Ivoire"}))],
                                 "fetched_at timestamp, body string")
    got = {r["id"]: r["country_name"] for r in attach_countries(clients, feed).collect()}
    assert got == {1: "United Kingdom", 2: None, 3: None, 4: "Côte d'Ivoire"}


def test_outbox_for_requested_messages(ledger, spark):
    requests = spark.createDataFrame([(7, False), (7, True), (2, False), (10, False), (2, False)],
                                     "invoice_id bigint, is_copy boolean")
    rows = {(r["invoice_id"], r["is_copy"]): r for r in reminders.build_outbox(
        ledger.invoices, ledger.clients, requests, H.SETTINGS).collect()}
    assert set(rows) == {(7, False), (7, True), (2, False)}
    assert rows[(7, False)]["recipients"] == ["a@example.com", "b@example.com"]
    assert rows[(7, True)]["recipients"] == [H.SETTINGS.operator_email]
    assert rows[(7, False)]["subject"] == "FOR YOUR IMMEDIATE ATTENTION" and rows[(7, False)]["high_priority"]
    assert rows[(2, False)]["subject"] == f"Receipt 2 from {H.SETTINGS.business_name}"


def test_older_tables_get_column_defaults_and_seeds(spark, scratch):
    import os

    from ledgerline.sources.tables import load_ledger, read_table

    old = spark.createDataFrame([(1, 5, dt.date(2024, 1, 1), "Work", Decimal("10.00"))],
                                "id bigint, client_id bigint, invoice_date date, item1 string, price1 decimal(10,2)")
    old.write.parquet(os.path.join(scratch, "invoices.parquet"))
    row = read_table(spark, scratch, "invoices").first()
    assert (row["monthly"], row["yearly"], row["status_id"], row["mileage"], row["price2"]) == (False, False, 1, 0, None)
    for name, cols in (("billing_clients", "id bigint, contact string"), ("payments", "id bigint, supplier string"),
                       ("expense_types", "id int, expense_type string, is_expense boolean")):
        spark.createDataFrame([], cols).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    seeded = load_ledger(spark, scratch, seed_if_empty=True).expense_types
    flags = {r["id"]: r["is_expense"] for r in seeded.collect()}
    assert flags == {1: True, 3: False, 13: False}


def test_absent_expense_types_are_seeded_only_on_request(spark, scratch):
    import os

    import pytest
    from pyspark.errors import AnalysisException

    from ledgerline.sources.tables import load_ledger

    for name in ("billing_clients", "invoices", "payments"):
        spark.createDataFrame([], "id bigint").write.parquet(os.path.join(scratch, f"{name}.parquet"))
    with pytest.raises(AnalysisException):
        load_ledger(spark, scratch)
    assert load_ledger(spark, scratch, seed_if_empty=True).expense_types.count() == 3
