"""Properties that hold for any ledger, and the shape of the physical plans."""

from __future__ import annotations

import dataclasses
import datetime as dt
import os
import re
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import hand_ledger as H
from compare import scale_root
from ledgerline.operators import changes, documents, models, payables, receivables, settlement
from ledgerline.operators import reports as reports_ops
from ledgerline.operators.common import assign_sequential_ids
from ledgerline.plans import exports as export_jobs
from ledgerline.plans import payables as payable_jobs
from ledgerline.plans import receivables as receivable_jobs
from ledgerline.plans import reports as report_jobs
from ledgerline.plans import settlement as settlement_jobs
from ledgerline.settings import DEFAULT_SETTINGS, Settings
from ledgerline.sources.csv_sink import read_csv_report, write_csv_report
from ledgerline.sources.tables import load_ledger, read_table, schema_of


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sequential_ids_are_dense_ordered_and_partition_independent(spark):
    base = spark.range(0, 5000).select((F.col("id") * 7 + 3).alias("key"))
    results = []
    for parts in (1, 3, 11):
        numbered = assign_sequential_ids(base.repartition(parts), "key", 100, "new_id", buckets=5)
        results.append(sorted((r["key"], r["new_id"]) for r in numbered.collect()))
    assert results[0] == results[1] == results[2]
    keys = [k for k, _ in results[0]]
    assert [i for _, i in results[0]] == list(range(101, 101 + len(keys)))
    assert keys == sorted(keys)


def test_sequential_ids_on_a_skewed_key_range(spark):
    hot = spark.range(0, 3000).select(F.when(F.col("id") < 1000, F.col("id")).otherwise(F.col("id") * 1000).alias("key"))
    got = sorted((r["key"], r["n"]) for r in assign_sequential_ids(hot, "key", 0, "n").collect())
    assert [n for _, n in got] == list(range(1, 3001))


JOBS_WITHOUT_PYTHON = [
    report_jobs.profit_and_loss, report_jobs.profit_and_loss_history, report_jobs.aged_debt_by_client,
    receivable_jobs.invoice_register, receivable_jobs.user_statements, receivable_jobs.tag_periods,
    payable_jobs.find_duplicate_payments, payable_jobs.supplier_directory, settlement_jobs.settle_invoices_from_orders,
    settlement_jobs.render_invoice_documents, settlement_jobs.reminder_run,
]


@pytest.mark.parametrize("job", JOBS_WITHOUT_PYTHON, ids=lambda j: j.__name__)
def test_no_python_in_plans(spark, data_dir, job):
    text = plan_text(job(spark, os.path.join(data_dir, "sf0.001")))
    assert "PythonUDF" not in text and "EvalPython" not in text


def test_date_filters_and_pruning_reach_the_scan(spark, data_dir):
    df = report_jobs.profit_and_loss(spark, os.path.join(data_dir, "sf0.001"))
    text = plan_text(df)
    scans = [line for line in text.splitlines() if "FileScan parquet" in line]
    assert scans and all("invoice_date" in s and "PushedFilters" in s for s in scans if "invoices" in s or "payments" in s)
    payments_scan = next(s for s in scans if "payments.parquet" in s)
    schema = re.search(r"ReadSchema: struct<([^>]*)>", payments_scan).group(1)
    assert "notes" not in schema and "supplier" not in schema
    assert "GreaterThanOrEqual(invoice_date" in payments_scan


def test_statement_totals_add_up_to_client_totals(spark, data_dir):
    ledger = load_ledger(spark, os.path.join(data_dir, "sf0.01"))
    totals = receivables.statement_totals(ledger.invoices, ledger.clients)
    per_client = receivables.known_client_invoices(ledger.invoices, ledger.clients).groupBy("client_id").agg(
        F.sum(receivables.money.invoice_amount()).alias("all"))
    joined = totals.join(per_client, "client_id")
    assert joined.where(F.col("due") + F.col("paid") + F.col("cancelled") != F.col("all")).count() == 0
    assert joined.count() == totals.count()


def test_supplier_merge_keeps_totals(spark, data_dir):
    payments = read_table(spark, os.path.join(data_dir, "sf0.01"), "payments")
    mapping = spark.createDataFrame([("brackenfold fuel services ltd ", "Brackenfold Fuel Services Ltd"),
                                     ("BRACKENFOLD FUEL SERVICES LTD", "Brackenfold Fuel Services Ltd")], "old string, new string")
    merged = payables.merge_suppliers(payments, mapping)
    assert merged.count() == payments.count()
    assert merged.agg(F.sum("amount")).first()[0] == payments.agg(F.sum("amount")).first()[0]
    assert merged.select("id").distinct().count() == payments.count()
    assert merged.where(F.lower("supplier") == "brackenfold fuel services ltd ").count() == 0


def test_settling_twice_equals_settling_once(spark, data_dir):
    root = scale_root(data_dir, "odd")
    invoices, events = read_table(spark, root, "invoices"), read_table(spark, root, "order_events")
    once = settlement.apply_settlements(invoices, settlement.settlements(invoices, events))
    again = settlement.settlements(once, events)
    assert again.count() == 0
    assert once.count() == invoices.count()


def brute_force_chains(spellings: list[str]) -> dict[str, tuple[str, int]]:
    counts = Counter(spellings)

    def one_case(t):
        return t == t.upper() or t == t.lower()

    best = {}
    for s, n in counts.items():
        if one_case(s):
            continue
        k = s.lower()
        if k not in best or (-n, s) < (-counts[best[k]], best[k]):
            best[k] = s
    out = {}
    for s in counts:
        cur, rounds = s, 0
        while True:
            squeezed = " ".join(cur.split())
            if squeezed != cur:
                nxt = squeezed
            elif one_case(cur) and best.get(cur.lower(), cur) != cur:
                nxt = best[cur.lower()]
            else:
                break
            cur, rounds = nxt, rounds + 1
        out[s] = (cur, rounds)
    return out


def test_supplier_chains_match_brute_force(spark, data_dir):
    payments = read_table(spark, os.path.join(data_dir, "sf0.01"), "payments")
    extra = spark.createDataFrame(
        [(10_000_001 + i, s) for i, s in enumerate(["  acme  ltd", "ACME LTD", "Acme Ltd", "Acme Ltd", "acme LTD", "12 34"])],
        "id bigint, supplier string")
    both = payments.select("id", "supplier").unionByName(extra)
    got = {r["id"]: (r["supplier"], r["rounds"]) for r in changes.resolve_supplier_chains(both).collect()}
    rows = both.collect()
    expected = brute_force_chains([r["supplier"] for r in rows])
    assert got == {r["id"]: expected[r["supplier"]] for r in rows}


def test_export_round_trip_and_empty_export(spark, data_dir, scratch):
    ledger = load_ledger(spark, os.path.join(data_dir, "sf0.01"))
    report = dict((k, (f, n)) for k, f, n in export_jobs.write_year_end_exports(ledger, scratch))
    for kind, (file_name, count) in report.items():
        rows = export_jobs.export_rows(ledger, kind)
        with open(os.path.join(scratch, file_name), encoding="utf-8") as handle:
            assert handle.readline().strip().split(",") == rows.columns
        back = read_csv_report(spark, os.path.join(scratch, file_name), rows.schema).collect()
        assert [tuple(r) for r in back] == [tuple(r) for r in rows.collect()]
        assert count == len(back)
    empty = export_jobs.write_year_end_exports(load_ledger(spark, os.path.join(data_dir, "sf0.01"), Settings(
        as_of=dt.date(1990, 6, 1))), os.path.join(scratch, "empty"))
    assert all(f is None and n == 0 for _, f, n in empty)
    assert not os.path.exists(os.path.join(scratch, "empty"))
    again = export_jobs.write_year_end_exports(ledger, scratch)
    assert dict((k, (f, n)) for k, f, n in again) == report


def test_csv_report_keeps_order_and_odd_text(spark, scratch):
    # Made-up texts with characters that a CSV file must quote.
    texts = ["", None, ' padded ', 'say "hi"', "a,b", "two\nlines", "\r\n", "é"]
    rows = spark.createDataFrame(list(enumerate(texts * 50)), "n int, t string").repartition(7).orderBy("n")
    report = write_csv_report(rows, scratch, "odd.csv")
    assert os.path.isfile(os.path.join(scratch, "odd.csv"))
    back = read_csv_report(spark, os.path.join(scratch, "odd.csv"), rows.schema)
    assert [tuple(r) for r in back.collect()] == list(enumerate(texts * 50))
    assert back.exceptAll(read_csv_report(spark, report.parts, rows.schema, header=False)).isEmpty()


def test_statement_is_one_row_until_a_page_is_full(spark):
    ledger = H.build(spark)
    whole = {r["client_id"]: r for r in documents.render_statements(ledger.invoices, ledger.clients, H.SETTINGS).collect()}
    paged = documents.render_statements(ledger.invoices, ledger.clients, H.SETTINGS, lines_per_page=2).collect()
    assert {r["part"] for r in whole.values()} == {1} and max(r["part"] for r in paged) > 1
    table = re.compile("(<html>.*?)(<p>Page [0-9]+ of [0-9]+</p>)?(<table><tr>.*?</tr>)(.*)(</table></body></html>)")
    for client, row in whole.items():
        pages = sorted((r["part"], r["html"], r["file_name"]) for r in paged if r["client_id"] == client)
        assert [n for n, _, _ in pages] == list(range(1, len(pages) + 1)) and len({name for _, _, name in pages}) == len(pages)
        parts = [table.fullmatch(html).groups() for _, html, _ in pages]
        start, number, head, lines, end = table.fullmatch(row["html"]).groups()
        assert number is None and {(p[0], p[2], p[4]) for p in parts} == {(start, head, end)}
        assert "".join(p[3] for p in parts) == lines
        assert [p[1] for p in parts] == ([f"<p>Page {n} of {len(parts)}</p>" for n in range(1, len(parts) + 1)] if len(parts) > 1 else [None])


def test_documents_invite_reviews_and_escape_settings(spark):
    ledger = H.build(spark)
    settings = dataclasses.replace(H.SETTINGS, business_name="Salt & Sons", review_url="https://reviews.example/?a=1&b=2",
                                   paypal_email="pay@example.com")
    pages = {r["invoice_id"]: r["html"] for r in documents.render_invoices(ledger.invoices, ledger.clients, settings).collect()}
    assert all("<h2>Salt &amp; Sons</h2>" in html for html in pages.values())
    assert 'href="https://reviews.example/?a=1&amp;b=2"' in pages[1] and "by BACS on 6th April 2024" in pages[1]
    assert "item_number=6&amp;" in pages[6] and settings.bank_name in pages[6]


def test_statement_parts_cover_every_line(spark):
    ledger = H.build(spark)
    parts = documents.render_statements(ledger.invoices, ledger.clients, H.SETTINGS).collect()
    by_client = {}
    for r in sorted(parts, key=lambda r: (r["client_id"], r["part"])):
        by_client.setdefault(r["client_id"], []).append(r["html"])
    html = "".join(by_client[3])
    assert html.startswith("<html>") and html.endswith("</html>")
    assert "Amount due: &pound;1,700.00" in html
    assert html.index("<td>6</td>") < html.index("<td>8</td>")
    assert parts[0]["file_name"].endswith("-statement.htm")


def test_documents_escape_text(spark):
    ledger = H.build(spark)
    # Made-up item text with markup, for the test.
    risky = ledger.invoices.withColumn("item1", F.lit("<script>x</script>"))
    html = documents.render_invoices(risky, ledger.clients, H.SETTINGS).where("invoice_id = 3").first()["html"]
    assert "<script>" not in html and "&lt;script&gt;" in html
    assert "3-SAMO&#39;NEIL" in html


def test_expense_type_suggestion_beats_majority_on_held_out_rows(spark):
    # Made-up suppliers whose type is mostly fixed, with some noise.
    rows = []
    for i in range(3000):
        supplier = f"Supplier {i % 40}"
        kind = (i % 40) % 5 + 1 if i % 10 else (i % 7) + 1
        rows.append((i, supplier, dt.date(2024, 1, 1), Decimal("10.00"), None, kind, dt.date(2024, 1, 2), 2, 0, None))
    payments = spark.createDataFrame(rows, "id bigint, supplier string, invoice_date date, amount decimal(10,2), "
                                           "reference string, expense_type_id int, date_paid date, method_id int, "
                                           "mileage int, notes string")
    types = spark.createDataFrame([(i, f"Type {i}", True) for i in range(1, 8)], "id int, expense_type string, is_expense boolean")
    train, test = payments.where("id % 7 <> 0"), payments.where("id % 7 = 0")
    scored = models.suggest_expense_types(test, types, training=train)
    accuracy = scored.agg(F.avg((F.col("expense_type_id") == F.col("suggested_type_id")).cast("double"))).first()[0]
    majority = test.groupBy("expense_type_id").count().agg(F.max("count")).first()[0] / test.count()
    assert accuracy > 0.8 and accuracy > majority


def test_expense_type_suggestion_reads_notes_and_not_the_payment_itself(spark):
    # Made-up payments: the general store sells fuel and paper, told apart by the notes only.
    rows = [(i, "General Store", 1 + i % 2, ("Diesel for van", "printer Paper")[i % 2]) for i in range(100)]
    rows += [(200, "Once Only", 3, None), (201, "Twice", 3, None), (202, "Twice", 2, None), (203, None, 1, "more DIESEL"), (204, "General Store", 99, "paper")]
    payments = spark.createDataFrame(rows, "id bigint, supplier string, expense_type_id int, notes string")
    types = spark.createDataFrame([(1, "Fuel", True), (2, "Paper", True), (3, "Rent", True)], "id int, expense_type string, is_expense boolean")
    found = {r["id"]: r for r in models.suggest_expense_types(payments, types).collect()}
    assert len(found) == len(rows)
    assert all(found[i]["suggested_type_id"] == 1 + i % 2 and found[i]["confidence"] > 0.8 for i in range(100))
    assert found[204]["suggested_type"] == "Paper" and found[203]["suggested_type"] == "Fuel"
    # Their own types say nothing about these, so the most common types are suggested, or the other payment's.
    assert found[200]["suggested_type_id"] != 3 and found[201]["suggested_type_id"] == 2
    assert models.suggest_expense_types(payments, types.where("false")).where("suggested_type_id is not null").count() == 0


def test_late_payment_risk_ranks_late_clients_higher(spark):
    # Made-up ledger: clients 1-5 pay within a week, clients 6-10 after two months.
    clients = spark.createDataFrame([(c, None, "1 Road", None, None, "Town", None, "AB1", "GB", f"Contact {c}", None, None,
                                      None, None) for c in range(1, 11)], schema_of("billing_clients"))
    rows = []
    for i in range(2000):
        client = i % 10 + 1
        day = dt.date(2024, 1, 1) + dt.timedelta(days=i % 300)
        late = client > 5
        status = 1 if i % 8 == 0 else 2
        paid = None if status == 1 else day + dt.timedelta(days=60 if late else 5)
        rows.append((i + 1, client, day, False, False, "Work", Decimal("100.00"), status, paid))
    invoices = spark.createDataFrame(rows, "id bigint, client_id bigint, invoice_date date, monthly boolean, "
                                           "yearly boolean, item1 string, price1 decimal(10,2), status_id int, date_paid date")
    for s in (2, 3, 4, 5):
        invoices = invoices.withColumn(f"price{s}", F.lit(None).cast("decimal(10,2)"))
    scored = models.late_payment_risk(invoices, clients, DEFAULT_SETTINGS).collect()
    slow = [r["late_risk"] for r in scored if r["client_id"] > 5]
    fast = [r["late_risk"] for r in scored if r["client_id"] <= 5]
    assert min(slow) > max(fast)


def test_approximate_quantiles_are_within_rank_tolerance(spark, data_dir):
    import math

    invoices = read_table(spark, os.path.join(data_dir, "sf0.01"), "invoices")
    got = {r["client_id"]: r for r in reports_ops.approx_days_to_pay_quantiles(invoices).collect()}
    paid = invoices.where("status_id = 2 AND date_paid IS NOT NULL").select(
        "client_id", F.datediff("date_paid", "invoice_date").alias("d")).collect()
    by_client: dict = {}
    for r in paid:
        by_client.setdefault(r["client_id"], []).append(r["d"])
    assert set(got) == set(by_client)
    for client, days in by_client.items():
        days.sort()
        n = len(days)
        tolerance = max(1, math.floor(0.01 * n))
        assert got[client]["paid_invoices"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(days) if v == got[client][col]]
            assert ranks and min(abs(rank - exact) for rank in ranks) <= tolerance


def test_approximate_distinct_suppliers_within_five_percent(spark, data_dir):
    payments = read_table(spark, os.path.join(data_dir, "sf0.01"), "payments")
    got = {r["fiscal_year"]: r["suppliers"] for r in payables.approx_distinct_suppliers(payments, DEFAULT_SETTINGS).collect()}
    from ledgerline.functions import dates as date_fns
    exact = {r["fy"]: r["n"] for r in payments.groupBy(date_fns.fiscal_year(F.col("invoice_date"), DEFAULT_SETTINGS).alias("fy")).agg(
        F.countDistinct(F.lower("supplier")).alias("n")).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[y] - exact[y]) <= 0.05 * exact[y] for y in exact)


def test_command_line_runner(spark, data_dir, scratch, capsys):
    from ledgerline.__main__ import available_jobs, main

    jobs = available_jobs()
    assert {"profit_and_loss", "ingest_invoice_forms", "stream_settlements", "year_end_exports"} <= set(jobs)
    assert main(["--list"]) == 0
    assert "profit_and_loss" in capsys.readouterr().out
    out = os.path.join(scratch, "pnl")
    main(["profit_and_loss", os.path.join(data_dir, "sf0.001"), "--as-of", "2026-06-15", "--output", out])
    assert spark.read.parquet(out).count() == 1


@pytest.mark.parametrize("job", [report_jobs.profit_and_loss_history, receivable_jobs.statement_totals,
                                 payable_jobs.find_duplicate_payments, payable_jobs.supplier_directory,
                                 settlement_jobs.settle_invoices_from_orders, receivable_jobs.current_user_links],
                         ids=lambda j: j.__name__)
def test_results_do_not_depend_on_partitioning(spark, data_dir, job):
    root = scale_root(data_dir, "odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(sorted(tuple(r) for r in job(spark, root).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_a_rename_and_a_flag_of_one_type_both_last(spark):
    types = spark.createDataFrame([(1, "Old", True)], "id int, expense_type string, is_expense boolean")
    payments = spark.createDataFrame([], "expense_type_id int")
    schema = "seq int, action string, id int, expense_type string, is_expense boolean"
    for order in ((1, 2), (2, 1)):
        edits = [(order[0], "rename", 1, "New", None), (order[1], "flag", 1, None, False)]
        table, _ = changes.maintain_expense_types(types, payments, spark.createDataFrame(edits, schema), 1)
        assert [tuple(r) for r in table.collect()] == [(1, "New", False)]


def test_only_an_empty_id_names_a_new_row(spark):
    from ledgerline.functions.forms import NO_SUCH_ID, named_id

    typed = spark.createDataFrame([(t,) for t in ("", "0", "7", "abc", "1.5", "9" * 20)], "id string")
    got = [r[0] for r in typed.select(named_id(F.col("id"), NO_SUCH_ID)).collect()]
    assert got == [None, None, 7, NO_SUCH_ID, NO_SUCH_ID, NO_SUCH_ID]


def test_a_repeated_country_code_keeps_one_row_per_client(spark):
    from ledgerline.sources.countries import attach_countries

    feed = spark.createDataFrame([('{"GB":"Britain","GB":"United Kingdom"}',)], "body string").selectExpr(
        "current_timestamp() as fetched_at", "body")
    clients = spark.createDataFrame([(1, "GB")], "id bigint, country string")
    assert attach_countries(clients, feed).count() == 1


def test_sequential_ids_with_many_buckets(spark):
    base = spark.range(0, 2000).select((F.col("id") * 3).alias("key"))
    got = sorted((r["key"], r["n"]) for r in assign_sequential_ids(base, "key", 7, "n", buckets=300).collect())
    assert [n for _, n in got] == list(range(8, 2008))


def test_late_payment_model_quality_sees_a_real_signal(spark):
    # Made-up ledger: half the clients pay late, and the held-out AUC must show it.
    clients = spark.createDataFrame([(c, None, "1 Road", None, None, "Town", None, "AB1", "GB", f"Contact {c}", None, None,
                                      None, None) for c in range(1, 21)], schema_of("billing_clients"))
    rows = []
    for i in range(4000):
        client = i % 20 + 1
        day = dt.date(2024, 1, 1) + dt.timedelta(days=i % 300)
        late = (client % 2 == 0) != (i % 17 == 0)
        rows.append((i + 1, client, day, False, False, "Work", Decimal("100.00"), 2,
                     day + dt.timedelta(days=60 if late else 5)))
    invoices = spark.createDataFrame(rows, "id bigint, client_id bigint, invoice_date date, monthly boolean, "
                                           "yearly boolean, item1 string, price1 decimal(10,2), status_id int, date_paid date")
    for s in (2, 3, 4, 5):
        invoices = invoices.withColumn(f"price{s}", F.lit(None).cast("decimal(10,2)"))
    row = models.late_payment_model_quality(invoices, clients).first()
    assert row["train_rows"] + row["test_rows"] == 4000
    assert row["auc"] > 0.85 > row["baseline_auc"]
