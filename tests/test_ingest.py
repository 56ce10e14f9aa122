"""Set-based post application equals applying the posts one by one in post order."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql import types as T

from compare import scale_root
from ledgerline.operators.cleansing import clean_client_forms, clean_invoice_forms, clean_payment_forms
from ledgerline.operators.common import checkpointed, high_water_mark, range_sorted
from ledgerline.operators.upserts import apply_posts, replay_posts, version_history
from ledgerline.sources.tables import read_table


def sequential(table_rows: dict, posts: list, mark: int, value_cols: list, checked_deletes: bool = False):
    """Brute force: walk the distinct posts in post_id order.

    Returns the final rows, the outcome per post and every version of each row:
    lists of [starting post, ending post, values].
    """
    rows = dict(table_rows)
    outcomes = {}
    versions = {i: [[None, None, values]] for i, values in rows.items()}
    seen = set()
    for p in sorted(posts, key=lambda r: r["post_id"]):
        key = tuple(p[c] for c in ["post_id", "action", "id", *value_cols]) + (tuple(p["errors"]),)
        if key in seen:
            continue
        seen.add(key)
        values = tuple(p[c] for c in value_cols)
        if p["errors"] and (checked_deletes or p["action"] != "delete"):
            outcomes[p["post_id"]] = "rejected"
        elif p["action"] == "save" and p["id"] is None:
            mark += 1
            rows[mark] = values
            versions[mark] = [[p["post_id"], None, values]]
            outcomes[p["post_id"]] = "inserted"
        elif p["id"] is not None and p["id"] in rows:
            if p["action"] == "delete":
                del rows[p["id"]]
                versions[p["id"]][-1][1] = p["post_id"]
                outcomes[p["post_id"]] = "deleted"
            else:
                outcomes[p["post_id"]] = "unchanged" if rows[p["id"]] == values else "updated"
                if rows[p["id"]] != values:
                    versions[p["id"]][-1][1] = p["post_id"]
                    versions[p["id"]].append([p["post_id"], None, values])
                rows[p["id"]] = values
        else:
            outcomes[p["post_id"]] = "ignored"
    return rows, outcomes, versions


def check(table, posts, checked_deletes=False):
    value_cols = [c for c in table.columns if c != "id"]
    mark = high_water_mark(table)
    expected_rows, expected_outcomes, expected_versions = sequential(
        {r["id"]: tuple(r[c] for c in value_cols) for r in table.collect()}, posts.collect(), mark, value_cols, checked_deletes)
    next_table, outcomes, rejected = apply_posts(table, posts, mark, checked_deletes=checked_deletes)
    got_rows = {r["id"]: tuple(r[c] for c in value_cols) for r in next_table.collect()}
    assert got_rows == expected_rows
    got_outcomes = {r["post_id"]: r["outcome"] for r in outcomes.collect()}
    assert got_outcomes == expected_outcomes
    assert next_table.count() == len(expected_rows)
    assert rejected.count() == sum(1 for v in expected_outcomes.values() if v == "rejected")

    posted = posts.select("post_id", F.timestamp_seconds("post_id").alias("posted_at"))
    history = version_history(table, posts, posted, mark, checked_deletes=checked_deletes).withColumns(
        {"valid_from": F.unix_seconds("valid_from"), "valid_to": F.unix_seconds("valid_to")})
    got_versions = {(r["id"], r["version"]): (r["post_id"], r["valid_from"], r["valid_to"], tuple(r[c] for c in value_cols))
                    for r in history.collect()}
    assert got_versions == {(i, n): (start, start, end, values) for i, found in expected_versions.items()
                            for n, (start, end, values) in enumerate(found, 1)}
    assert history.where("valid_to is null").count() == len(expected_rows)


POST_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType()), T.StructField("action", T.StringType()), T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()), T.StructField("errors", T.ArrayType(T.StringType())),
])


def test_awkward_orderings(spark):
    table = spark.createDataFrame([(1, "a"), (2, "b"), (5, "e")], "id bigint, name string")
    posts = spark.createDataFrame([
        (1, "save", 6, "early update of an id inserted later", []),
        (2, "save", None, "first insert gets 6", []),
        (3, "save", 6, "now 6 exists", []),
        (4, "delete", 2, None, []),
        (5, "save", 2, "deleted id stays gone", []),
        (6, "save", 1, "a", []),
        (7, "save", 1, "A", []),
        (7, "save", 1, "A", []),
        (8, "save", None, "rejected insert", ["price1"]),
        (9, "save", None, "second insert gets 7", []),
        (10, "delete", 7, None, []),
        (11, "delete", 42, None, []),
        (12, "save", 99, "unknown", []),
        (13, "delete", None, None, []),
        (14, "save", 5, None, []),
        (15, "delete", 6, None, ["name", "price1"]),
    ], POST_SCHEMA)
    check(table, posts)
    check(table, posts, checked_deletes=True)


def test_one_row_with_most_posts_is_spread_over_tasks(spark):
    table = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, name string")
    posts = spark.createDataFrame([(n, "save", 1 if n % 8 else 2, f"v{n // 3}", []) for n in range(1, 3000)], POST_SCHEMA)
    check(table, posts)
    states = replay_posts(table, posts, 2).states
    plan = states._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan
    ranges = range_sorted(posts, [F.col("id"), F.col("post_id")], 8)
    assert ranges.where("id = 1").select("_part").distinct().count() > 4


def test_deletes_apply_with_empty_fields(spark, data_dir):
    root = scale_root(data_dir, "odd")
    for table_name, forms_name, cleaner in (("invoices", "invoice_forms", clean_invoice_forms),
                                            ("billing_clients", "client_forms", clean_client_forms)):
        table, forms = read_table(spark, root, table_name), read_table(spark, root, forms_name)
        doomed = table.agg(F.min("id")).first()[0]
        names = {"post_id": F.lit(1).cast("bigint"), "posted_at": F.lit(None).cast("timestamp"), "action": F.lit("delete"),
                 "id": F.lit(str(doomed))}
        post = spark.range(1).select(*[names.get(c, F.lit("")).alias(c) for c in forms.columns])
        next_table, outcomes, rejected = apply_posts(table, cleaner(post), high_water_mark(table))
        assert next_table.where(F.col("id") == doomed).count() == 0 < table.count() == next_table.count() + 1
        assert outcomes.first()["outcome"] == "deleted" and rejected.count() == 0


def test_posts_take_the_rows_they_name_from_the_table_once(spark, scratch):
    # Made-up rows: one without an id, and one id stored twice.
    path = os.path.join(scratch, "rows")
    spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (None, "d"), (3, "e")], "id bigint, v string").coalesce(1).write.parquet(path)
    posts = spark.createDataFrame([(1, "save", 2, [], "new"), (2, "save", None, [], "f"), (3, "delete", 3, [], None), (4, "save", 9, [], "g")],
                                  "post_id bigint, action string, id bigint, errors array<string>, v string")
    readers = []

    def persist(df, name):
        readers.extend([name] if df.inputFiles() else [])
        return checkpointed(df)

    next_table, outcomes, _ = apply_posts(spark.read.parquet(path), posts, 3, persist)
    assert readers == ["named"]
    assert Counter(map(tuple, next_table.collect())) == Counter([(1, "a"), (2, "new"), (None, "d"), (4, "f")])
    assert set(map(tuple, outcomes.collect())) == {(1, 2, "updated"), (1, 2, "unchanged"), (2, 4, "inserted"), (3, 3, "deleted"), (4, 9, "ignored")}


def test_stored_form_posts(spark, data_dir):
    for scale in ("odd", "sf0.01"):
        root = scale_root(data_dir, scale)
        for table_name, forms_name, cleaner, checked_deletes in (
                ("invoices", "invoice_forms", clean_invoice_forms, False),
                ("billing_clients", "client_forms", clean_client_forms, False),
                ("payments", "payment_forms", clean_payment_forms, True)):
            table = read_table(spark, root, table_name)
            posts = cleaner(read_table(spark, root, forms_name))
            check(table, posts, checked_deletes)


def test_cleaned_posts_keep_every_row(spark, data_dir):
    root = scale_root(data_dir, "odd")
    raw = read_table(spark, root, "invoice_forms")
    cleaned = clean_invoice_forms(raw)
    assert cleaned.count() == raw.count()
    assert all(r["errors"] == sorted(set(r["errors"])) for r in cleaned.select("errors").collect())
