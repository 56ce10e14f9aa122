"""Books over time, reconciliation and the nightly run on small ledgers that show their hard cases."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.operators import payables, reconciliation
from ledgerline.plans import books as jobs
from ledgerline.plans import forms, reports
from ledgerline.settings import DEFAULT_SETTINGS
from ledgerline.sources.tables import PAYMENTS, conform, read_table
from ledgerline.streaming.state import VersionedState

DAY = dt.date(2026, 6, 15)


def test_bank_lines_count_candidates_without_pairs(spark):
    # Made-up invoices of one payer and amount: open ones, one paid before its own date, and thousands paid in turn.
    day = dt.timedelta(days=1)
    rows = [(n, DAY + n * day, 2, DAY + (n + 1) * day, 2, Decimal(5), f"{n}-SAM", "SAM") for n in range(1, 2000)]
    rows += [(5000, DAY + 3000 * day, 1, None, None, Decimal(5), "5000-SAM", "SAM"), (5001, DAY, 2, DAY - day, 2, Decimal(5), "5001-SAM", "SAM")]
    known = spark.createDataFrame(rows, "id bigint, invoice_date date, status_id int, date_paid date, method_id int, amount decimal(14,2), "
                                        "reference string, name string")
    lines = spark.createDataFrame([(1, DAY + day, Decimal(5), "SAM"), (2, DAY + 2 * day, Decimal(5), "SAM"), (3, DAY + 2 * day, Decimal(5), "1-SAM"),
                                   (4, DAY + 4000 * day, Decimal(5), "SAM"), (5, DAY, Decimal(5), "SAM"), (6, DAY + day, Decimal(6), "SAM"),
                                   (7, DAY + day, Decimal(5), "")], "line_id bigint, booked_on date, amount decimal(14,2), text string")
    found = {r.line_id: (r.candidates, r.invoice_id) for r in reconciliation.match_bank_lines(lines, known).collect()}
    assert found == {1: (1, 1), 2: (2, None), 3: (1, 1), 4: (1, 5000), 5: (0, None), 6: (0, None), 7: (0, None)}


def test_bank_lines_keep_repeats_and_join_only_days_asked_for(spark):
    # Made-up invoices: one stored twice and paid once, one without an id, one without a date; and lines with empty fields.
    day = dt.timedelta(days=1)
    rows = [(7, DAY, 2, DAY + day, Decimal(5), "7-ANN", "ANN"), (7, DAY, 1, None, Decimal(5), "7-ANN", "ANN"), (None, DAY, 1, None, Decimal(6), None, "ANN"),
            (8, None, 1, None, Decimal(7), "8-ANN", "ANN")]
    known = spark.createDataFrame(rows, "id bigint, invoice_date date, status_id int, date_paid date, amount decimal(14,2), reference string, name string")
    lines = spark.createDataFrame([(1, DAY, Decimal(5), "ANN"), (2, DAY + 3 * day, Decimal(5), "ANN"), (2, DAY + 3 * day, Decimal(5), "ANN"),
                                   (3, DAY, Decimal(6), "ANN"), (4, DAY, Decimal(7), "8-ANN"), (5, None, Decimal(5), "ANN"), (6, DAY, None, "ANN"),
                                   (7, DAY, Decimal(5), None)], "line_id bigint, booked_on date, amount decimal(14,2), text string")
    found = reconciliation.match_bank_lines(lines, known)
    assert sorted(map(tuple, found.collect())) == [(1, 2, None), (2, 1, 7), (2, 1, 7), (3, 1, 0), (4, 1, 8), (5, 0, None), (6, 0, None), (7, 0, None)]
    plan = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
    window = next(i for i, line in enumerate(plan) if "Window [" in line)
    assert any("Filter" in line and "asked" in line for line in plan[:window])


def test_invoices_meet_their_clients_with_one_amount(spark, data_dir):
    invoices, clients = (read_table(spark, os.path.join(data_dir, "odd"), name) for name in ("invoices", "billing_clients"))
    plan = reconciliation.known_invoices(invoices, clients)._jdf.queryExecution().optimizedPlan().toString()
    assert "price1" not in plan[: plan.index("Join")] and "price1" in plan


def test_duplicate_payments_compare_whole_keys(spark):
    # Made-up payments. The third and fourth differ only in which of two fields is empty, so their hashes are equal.
    rows = [(1, "Ann  Co", 5, None), (2, "ann co ", 5, None), (3, "Bob", 5, None), (4, "Bob", None, 5), (5, None, None, None), (6, None, None, None),
            (6, None, None, None), (7, "Cy", 1, 1)]
    payments = conform(spark.createDataFrame(rows, "id bigint, supplier string, expense_type_id int, method_id int"), PAYMENTS)
    found = payables.find_duplicate_payments(payments)
    assert sorted(map(tuple, found.collect())) == [(1, 1, 2), (2, 1, 2), (5, 5, 3), (6, 5, 3), (6, 5, 3)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Join LeftSemi" in plan and "xxhash64" in plan


def test_unusual_payments_come_first(spark):
    # Made-up payments: steady suppliers, and three that stand out by amount, delay and type.
    rows = [(i, f"Supplier {i % 10}", DAY, DAY + dt.timedelta(days=10 + i % 3), Decimal(100 + i % 10 * 50 + i % 7), i % 10 % 3 + 1) for i in range(2000)]
    rows[11] = (11, "Supplier 1", DAY, DAY + dt.timedelta(days=10), Decimal(90000), 2)
    rows[22] = (22, "Supplier 2", DAY, DAY + dt.timedelta(days=400), Decimal(201), 3)
    rows[33] = (33, "SUPPLIER 3", DAY, DAY + dt.timedelta(days=10), Decimal(255), 3)
    payments = conform(spark.createDataFrame(rows, "id bigint, supplier string, invoice_date date, date_paid date, amount decimal(10,2), "
                                                   "expense_type_id int"), PAYMENTS)
    types = spark.createDataFrame([(1, "Fuel", True), (2, "Rent", True)], "id int, expense_type string, is_expense boolean")
    ranked = payables.unusual_payments(payments, types).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == list(range(1, 2001))
    assert {(r.id, r.reason) for r in ranked[:3]} == {(11, "amount"), (22, "delay"), (33, "type")}
    assert payables.unusual_payments(payments.where("false"), types).count() == 0


def test_nightly_update_equals_its_steps(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    figures = jobs.nightly_ledger_update(spark, root)
    folder = os.path.dirname(figures.inputFiles()[0].removeprefix("file://")).removesuffix("/figures")
    state = VersionedState(spark, os.path.join(folder, "ledger"))
    assert {state.latest(name, 1) for name in ("billing_clients", "invoices", "payments")} == {(0, 0)}
    clients, invoices, payments = (state.read(name, 0) for name in ("billing_clients", "invoices", "payments"))
    # The committed versions are the only copies of the new tables.
    assert not any(os.path.exists(os.path.join(folder, *copy)) for copy in (("client_forms", "table"), ("payment_forms", "table"), ("settled", "invoices")))
    assert clients.exceptAll(forms.ingest_client_forms(spark, root)).isEmpty()
    posted = forms.ingest_invoice_forms(spark, root)
    changed = invoices.exceptAll(posted)
    row = figures.first()
    assert row.settled == changed.count() > 0 == changed.where("status_id <> 2").count() and row.clients == clients.count()
    assert posted.join(changed.select("id"), "id", "left_semi").where("status_id <> 1").isEmpty()
    again = reports.reports.profit_and_loss(invoices, payments, spark.read.parquet(f"{root}/expense_types.parquet"), DEFAULT_SETTINGS).first()
    assert tuple(row)[: len(again)] == tuple(again)
    outbox = spark.read.parquet(os.path.join(folder, "settled", "outbox"))
    assert outbox.groupBy("invoice_id").count().where("count <> 2").isEmpty()


def test_erasing_twice_changes_nothing(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.01")
    once = jobs.erase_lapsed_clients(spark, root)
    folder = os.path.dirname(once.inputFiles()[0].removeprefix("file://")).removesuffix("/billing_clients")
    lapsed = spark.read.parquet(os.path.join(folder, "lapsed"))
    for name in ("billing_clients", "invoices", "user_links", "client_forms"):
        os.symlink(os.path.join(folder, name), os.path.join(scratch, f"{name}.parquet"))
    assert once.where(F.col("contact") == "erased").count() == lapsed.count()
    assert jobs.erase_lapsed_clients(spark, scratch).exceptAll(once).isEmpty()
