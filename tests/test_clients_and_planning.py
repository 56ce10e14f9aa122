"""Client merging, statement files and forecasts on small ledgers that show their hard cases."""

from __future__ import annotations

import csv
import dataclasses
import datetime as dt
import os
import random
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.operators import duplicates, planning
from ledgerline.plans import clients as client_jobs
from ledgerline.settings import DEFAULT_SETTINGS
from ledgerline.sources.tables import INVOICES, PAYMENTS, conform, read_table, schema_of

DAY = dt.date(2026, 6, 15)


def made_invoices(spark, rows, columns):
    return conform(spark.createDataFrame(rows, columns), INVOICES)


def made_clients(spark, rows):
    fields = schema_of("billing_clients").fieldNames()
    return spark.createDataFrame([tuple(row.get(f) for f in fields) for row in rows], schema_of("billing_clients"))


def test_clients_match_in_chains_and_through_shared_numbers(spark):
    # Made-up clients: a chain of 40 through emails and phones in shuffled order, 3000 with one number, and loners.
    order = list(range(100, 140))
    random.Random(1).shuffle(order)
    chain = [{"id": i, "email": f"B{n}@x.example , a{n}@x.example", "telephone": "12345678"} for n, i in enumerate(order)]
    for before, after in zip(chain, chain[1:]):
        after["email"] += "," + before["email"].split(",")[0].lower()
    hub = [{"id": i, "mobile": "+44 (0)1632 960001" if i % 2 else "01632960001"} for i in range(1000, 4000)]
    loners = [{"id": 5, "email": " , ", "telephone": "12345678"}, {"id": 6}, {"id": 7, "mobile": "0"}]
    clients = made_clients(spark, chain + hub + loners)
    merged = duplicates.duplicate_clients(clients)
    expected = {i: 100 for i in order} | {i: 1000 for i in range(1000, 4000)} | {5: 5, 6: 6, 7: 7}
    assert {row.id: row.kept_id for row in merged.collect()} == expected
    assert duplicates.shared_point_links(duplicates.contact_points(clients)).count() < 2 * len(expected)
    assert duplicates.duplicate_clients(clients.where("false")).count() == 0

    assert sorted(row.id for row in duplicates.kept_clients(clients, merged).collect()) == [5, 6, 7, 100, 1000]
    links = spark.createDataFrame([(1, 3999), (2, 0), (3, None), (4, 42), (5, 6)], "user_id bigint, client_id bigint")
    moved = duplicates.repoint_clients(links, merged)
    assert sorted(map(tuple, moved.collect())) == [(1, 1000), (2, 0), (3, None), (4, 42), (5, 6)]


def test_one_statement_file_per_client(spark, scratch):
    clients = made_clients(spark, [{"id": i, "company": "Same, Name & Co" if i < 40 else None, "contact": "Émile"} for i in range(1, 61)])
    rows = [(n, 1 if n % 3 else n % 70, DAY - dt.timedelta(days=n % 500), Decimal(n) / 4, 1 + n % 4, DAY if n % 5 else None, n % 9)
            for n in range(1, 6001)]
    invoices = made_invoices(spark, rows, "id bigint, client_id bigint, invoice_date date, price1 decimal(10,2), status_id int, "
                                          "date_paid date, method_id int")
    folder = os.path.join(scratch, "files")
    files = client_jobs.write_client_statements(invoices.repartition(6), clients, folder).collect()
    expected = {}
    for n, client, day, price, status, paid, method in rows:
        if status < 4 and 1 <= client <= 60:
            expected.setdefault(client, []).append((day, n, status, price))
    assert {row.client_id for row in files} == set(expected)
    assert sorted(os.listdir(folder)) == sorted(row.file_name for row in files) and len({row.file_name for row in files}) == len(files)
    for row in files:
        with open(os.path.join(folder, row.file_name), newline="") as file:
            header, *lines = csv.reader(file)
        assert header == ["Invoice", "Date", "Status", "Amount"]
        wanted = sorted(expected[row.client_id], key=lambda r: (r[0], r[1]), reverse=True)
        assert [int(line[0]) for line in lines] == [n for _, n, _, _ in wanted] and row.lines == len(lines)
        assert [Decimal(line[3]) for line in lines] == [round(price, 2) if price.as_tuple().exponent >= -2 else price for *_, price in wanted]
        assert row.due == sum(price for _, _, status, price in wanted if status == 1)
    text = open(os.path.join(folder, next(row.file_name for row in files if row.client_id == 1))).read()
    assert "Paid by  on 15th June 2026" in text and "Paid by Paypal on ," in text and "Cancelled" in text


def test_forecast_uses_lower_medians_and_fills_weeks(spark):
    clients = made_clients(spark, [{"id": 1}, {"id": 2}])
    day = dt.timedelta(days=1)
    old = DAY - 400 * day
    # Client 1 pays after 10, 20, 60 and 90 days: the lower middle is 20. Client 2 has no history, client 3 is unknown.
    invoices = made_invoices(spark, [(n, 1, old, old + late * day, 2, Decimal(1)) for n, late in enumerate((90, 10, 60, 20))] + [
        (10, 1, DAY, None, 1, Decimal("7.50")), (11, 2, DAY, None, 1, Decimal(5)), (12, 1, old, None, 1, Decimal(3)),
        (13, 3, DAY, None, 1, Decimal(99)), (14, 2, DAY, DAY + day, 2, Decimal(2)), (15, 2, DAY, DAY, 3, Decimal(50)),
    ], "id bigint, client_id bigint, invoice_date date, date_paid date, status_id int, price1 decimal(10,2)")
    payments = conform(spark.createDataFrame([
        (1, "Acme", old, old + 70 * day, Decimal(1)), (2, "ACME", DAY, DAY + day, Decimal(4)), (3, "Other", DAY, DAY + day, Decimal(-1)),
    ], "id bigint, supplier string, invoice_date date, date_paid date, amount decimal(10,2)"), PAYMENTS)
    weeks = planning.cash_flow_forecast(invoices, clients, payments, DEFAULT_SETTINGS).orderBy("week_start").collect()
    assert [(row.week_start - DAY).days for row in weeks] == list(range(0, 71, 7))
    flows = {(row.week_start - DAY).days: (row.money_in, row.money_out) for row in weeks if row.money_in or row.money_out}
    assert flows == {0: (3, 0), 14: (Decimal("7.50"), 0), 28: (7, -1), 70: (0, 4)}
    assert weeks[-1].running_net == Decimal("14.50")
    schedule = planning.supplier_payment_schedule(payments, DEFAULT_SETTINGS).collect()
    assert {(row.supplier_key, (row.week_start - DAY).days, row.bills, row.amount) for row in schedule} == {("acme", 70, 1, 4), ("other", 28, 1, -1)}
    nothing = planning.cash_flow_forecast(invoices.where("false"), clients, payments.where("false"), DEFAULT_SETTINGS)
    assert nothing.count() == 0


def test_vat_threshold_over_missing_months(spark):
    rows = [(1, dt.date(2023, 4, 30), 1, 60000), (2, dt.date(2024, 3, 1), 2, 26000), (3, dt.date(2024, 3, 2), 3, 9999),
            (4, dt.date(2024, 4, 1), 1, 64000), (5, dt.date(2025, 7, 1), 1, 90000)]
    invoices = made_invoices(spark, [(i, d, s, Decimal(p)) for i, d, s, p in rows], "id bigint, invoice_date date, status_id int, price1 decimal(10,2)")
    settings = dataclasses.replace(DEFAULT_SETTINGS, as_of=dt.date(2025, 8, 30))
    found = {row.month_end: (row.turnover, row.threshold, row.passed) for row in planning.vat_threshold_watch(invoices, settings).collect()}
    assert len(found) == 28 and max(found) == dt.date(2025, 7, 31)
    assert found[dt.date(2024, 2, 29)] == (60000, 85000, False)
    assert found[dt.date(2024, 3, 31)] == (86000, 85000, True)
    assert found[dt.date(2024, 4, 30)] == (90000, 90000, False)
    assert found[dt.date(2025, 3, 31)] == (64000, 90000, False) and found[dt.date(2025, 4, 30)] == (0, 90000, False)
    assert max(row.month_end for row in planning.vat_threshold_watch(
        invoices, dataclasses.replace(settings, as_of=dt.date(2025, 8, 31))).collect()) == dt.date(2025, 8, 31)
    assert planning.vat_threshold_watch(invoices, dataclasses.replace(settings, as_of=dt.date(2020, 1, 1))).count() == 0


def test_missed_renewals(spark):
    clients = made_clients(spark, [{"id": 1}, {"id": 2}])
    rows = [
        (1, 1, dt.date(2024, 1, 31), True, True, "Hosting", 1),   # due on 29 February and a year later
        (2, 1, dt.date(2024, 2, 1), True, False, "HOSTING", 3),   # renews 1; cancelled itself
        (3, 1, dt.date(2025, 12, 3), True, False, "Care", 2),
        (4, 1, dt.date(2025, 12, 9), True, False, "care", 1),
        (5, 1, dt.date(2026, 1, 30), True, False, "Care", 2),     # renews both 3 and 4
        (6, 2, dt.date(2026, 1, 1), False, False, "Care", 2),
        (7, 3, dt.date(2026, 1, 1), True, False, "Care", 2),      # unknown client
        (8, 2, dt.date(2026, 5, 16), True, False, "New", 1),      # due tomorrow
        (9, 2, dt.date(2026, 5, 15), True, False, "New ", 1),
    ]
    invoices = made_invoices(spark, rows, "id bigint, client_id bigint, invoice_date date, monthly boolean, yearly boolean, item1 string, status_id int")
    found = planning.missed_renewals(invoices, clients, DEFAULT_SETTINGS).collect()
    assert {(row.invoice_id, row.recurrence, row.renewal_date) for row in found} == {
        (1, "yearly", dt.date(2025, 1, 31)), (5, "monthly", dt.date(2026, 2, 28)), (9, "monthly", DAY)}


def test_merge_writes_three_tables(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    merged = client_jobs.merge_duplicate_clients(spark, root)
    folder = os.path.dirname(merged.inputFiles()[0].removeprefix("file://")).removesuffix("/merged")
    kept = {row.id: row.kept_id for row in merged.collect()}
    assert any(i != k for i, k in kept.items())
    for name in ("invoices", "user_links"):
        before, after = read_table(spark, root, name), spark.read.parquet(os.path.join(folder, name))
        key = before.columns[0]
        moved = {row[key]: row.client_id for row in after.collect()}
        assert moved == {row[key]: kept.get(row.client_id, row.client_id) for row in before.collect()}
        assert after.drop("client_id").exceptAll(before.drop("client_id")).count() == 0
    clients = spark.read.parquet(os.path.join(folder, "billing_clients"))
    assert {row.id for row in clients.select("id").collect()} == set(kept.values())
    assert clients.exceptAll(read_table(spark, root, "billing_clients").where(F.col("id").isin(list(set(kept.values()))))).count() == 0
