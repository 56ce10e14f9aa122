"""Bulk table changes: renewals, copies, deletes, expense types and supplier renames.

Each operator returns the next version of a table (or the rows to add to it)
as a DataFrame; callers write it to a new path, since stored Parquet tables
are never updated in place. New ids count up from the table's high-water mark
in a stated order (see ``assign_sequential_ids``), so the printed invoice
numbers are dense, ordered and the same on every rerun.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import money, text
from ledgerline.operators.common import assign_sequential_ids
from ledgerline.session import shared_dir
from ledgerline.sources.tables import INVOICES, PAYMENTS

INVOICE_COLUMNS = [c for c, _, _ in INVOICES]
PAYMENT_COLUMNS = [c for c, _, _ in PAYMENTS]
CLEARED_ON_RENEWAL = ("date_paid", "method_id", "mileage", "notes")


def _typed_null(name: str, columns: list) -> Column:
    dtype = {c: t for c, t, _ in columns}[name]
    return F.lit(None).cast(dtype)


def renew_invoices(due: DataFrame, months: int, start_after: int) -> DataFrame:
    """Copies of ``due`` dated ``months`` later (clamped at month end), numbered from ``start_after``.

    Status becomes Unpaid; paid date, method, mileage and notes become NULL;
    client, flags, items and prices are kept. Ids follow ``source_id`` order.
    Columns: id, source_id, then the invoice columns.
    """
    copies = due.select(
        F.col("id").alias("source_id"),
        *[
            F.add_months(F.col("invoice_date"), months).alias("invoice_date") if c == "invoice_date"
            else F.lit(1).cast("int").alias("status_id") if c == "status_id"
            else _typed_null(c, INVOICES).alias(c) if c in CLEARED_ON_RENEWAL
            else F.col(c)
            for c in INVOICE_COLUMNS if c != "id"
        ],
    )
    numbered = assign_sequential_ids(copies, "source_id", start_after, "id")
    return numbered.select("id", "source_id", *[c for c in INVOICE_COLUMNS if c != "id"])


def renew_selected(invoices: DataFrame, ids: DataFrame, months: int, start_after: int) -> DataFrame:
    """Renew the invoices whose id is in ``ids`` (a person picks them; renewing twice copies twice)."""
    chosen = invoices.join(ids.select(F.col(ids.columns[0]).alias("id")), "id", "left_semi")
    return renew_invoices(chosen, months, start_after)


def copy_invoices(invoices: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Unpaid drafts of every invoice (or of those in ``ids``) with no id, paid date or method; the rest kept."""
    if ids is not None:
        invoices = invoices.join(ids.select(F.col(ids.columns[0]).alias("id")), "id", "left_semi")
    return invoices.select(
        F.col("id").alias("source_id"),
        F.lit(None).cast("bigint").alias("id"),
        *[
            F.lit(1).cast("int").alias("status_id") if c == "status_id"
            else _typed_null(c, INVOICES).alias(c) if c in ("date_paid", "method_id")
            else F.col(c)
            for c in INVOICE_COLUMNS if c != "id"
        ],
    )


def copy_payments(payments: DataFrame, requests: DataFrame) -> DataFrame:
    """Drafts of requested payments with no id and the requested dates.

    ``requests`` has ``source_id``, ``invoice_date`` and ``date_paid``; each
    request joins its payment by key (many-to-one), so the output has one draft
    per request.
    """
    wanted = requests.select("source_id", F.col("invoice_date").alias("_inv"), F.col("date_paid").alias("_paid"))
    joined = payments.join(wanted, payments["id"] == wanted["source_id"], "inner")
    return joined.select(
        "source_id", F.lit(None).cast("bigint").alias("id"),
        *[
            F.col("_inv").alias("invoice_date") if c == "invoice_date"
            else F.col("_paid").alias("date_paid") if c == "date_paid"
            else F.col(c)
            for c in PAYMENT_COLUMNS if c != "id"
        ],
    )


def delete_rows(table: DataFrame, ids: DataFrame, key: str = "id") -> DataFrame:
    """``table`` without the rows whose key is in ``ids`` (one column); no cascade."""
    gone = ids.select(F.col(ids.columns[0]).alias(key)).where(F.col(key).isNotNull())
    return table.join(gone, key, "left_anti")


def delete_post_ids(forms: DataFrame) -> DataFrame:
    """Ids named by delete posts: the trimmed id text as a whole number other than 0."""
    raw = F.trim(F.col("id"))
    value = F.when(raw.rlike(r"^[+-]?[0-9]+$"), raw.try_cast("bigint"))
    deletes = forms.where(F.col("action") == "delete").select(value.alias("id"))
    return deletes.where(F.col("id").isNotNull() & (F.col("id") != 0)).distinct()


def assign_user_clients(user_clients: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Next user-to-client mapping: each changed user takes the client of their last change.

    ``changes_df`` has ``user_id``, ``client_id`` and an ordering ``seq``; a
    NULL or 0 client removes the link. Unchanged users keep their row; a user
    has at most one client.
    """
    last = changes_df.groupBy("user_id").agg(F.max(F.struct("seq", "client_id")).alias("_c"))
    latest = last.select("user_id", F.col("_c.client_id").alias("client_id"))
    kept = user_clients.join(latest.select("user_id"), "user_id", "left_anti")
    linked = latest.where(F.col("client_id").isNotNull() & (F.col("client_id") != 0))
    return kept.select("user_id", "client_id").unionByName(linked)


def maintain_expense_types(expense_types: DataFrame, payments: DataFrame, changes: DataFrame,
                           start_after: int) -> tuple[DataFrame, DataFrame]:
    """Apply renames and re-flags, then deletes, then additions to the expense types.

    ``changes`` has ``seq`` (order), ``action`` ('rename', 'flag', 'delete' or
    'add'), ``id``, ``expense_type`` and ``is_expense``. A type used by any
    payment is not deleted; such refusals are the second result. Additions are
    expenses unless they say otherwise and take ids after ``start_after`` (the
    largest id before any change) in ``seq`` order, so deleted ids are never
    reused. Returns (new table, refused deletions).
    """
    # The last name and the last flag win on their own, so a rename outlives a later re-flag.
    edits = changes.where(F.col("action").isin("rename", "flag")).groupBy("id").agg(
        F.max(F.when(F.col("expense_type").isNotNull(), F.struct("seq", "expense_type")))["expense_type"].alias("_name"),
        F.max(F.when(F.col("is_expense").isNotNull(), F.struct("seq", "is_expense")))["is_expense"].alias("_flag"))
    edited = expense_types.join(edits, "id", "left").select(
        "id", F.coalesce("_name", "expense_type").alias("expense_type"), F.coalesce("_flag", "is_expense").alias("is_expense"))
    used = payments.select(F.col("expense_type_id").alias("id")).distinct()
    deletes = changes.where(F.col("action") == "delete").select("id").distinct()
    refused = deletes.join(used, "id", "left_semi").join(expense_types.select("id"), "id", "left_semi")
    allowed = deletes.join(used, "id", "left_anti")
    kept = edited.join(allowed, "id", "left_anti")
    adds = changes.where(F.col("action") == "add").select(
        "seq", "expense_type", F.coalesce(F.col("is_expense"), F.lit(True)).alias("is_expense"))
    added = assign_sequential_ids(adds, "seq", start_after, "id").select(
        F.col("id").cast("int"), "expense_type", "is_expense")
    return kept.unionByName(added), refused


def project_monthly(sources: DataFrame, steps: int = 12) -> DataFrame:
    """Each source's next ``steps`` monthly dates, each a month after the previous (clamped, so dates drift)."""
    def step(acc, _):
        return F.concat(acc, F.array(F.add_months(F.element_at(acc, -1), 1)))
    chain = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), F.array(F.col("invoice_date")), step)
    rows = sources.select(F.col("id").alias("source_id"), money.invoice_amount().alias("amount"),
                          F.posexplode(F.slice(chain, 2, steps)).alias("_pos", "invoice_date"))
    return rows.select("source_id", (F.col("_pos") + 1).cast("int").alias("step"), "invoice_date", "amount")


def _all_one_case(t: Column) -> Column:
    return (t == F.upper(t)) | (t == F.lower(t))


def resolve_supplier_chains(payments: DataFrame) -> DataFrame:
    """Apply the two supplier-name rules in rounds until no name changes.

    Rule A: a spelling with leading, trailing or repeated inner white space
    becomes its trimmed, single-spaced form. Rule B: an all-upper or all-lower
    spelling becomes the most used mixed-case spelling with the same lower-case
    form in the original data (ties: smallest in code-point order).

    The rounds run over the distinct spellings, not the payments; each round
    is one distributed job and is checkpointed to cut lineage. The payments then
    take their final names by one join. Returns id, supplier, rounds.
    """
    shared_dir(payments.sparkSession)
    spellings = payments.groupBy("supplier").agg(F.count(F.lit(1)).alias("_n"))
    mixed = spellings.where(~_all_one_case(F.col("supplier")))
    targets = mixed.groupBy(F.lower(F.col("supplier")).alias("_lower")).agg(
        F.min(F.struct((-F.col("_n")).alias("neg"), F.col("supplier").alias("s"))).alias("_best"))
    targets = targets.select("_lower", F.col("_best.s").alias("_target"))

    state = spellings.select(F.col("supplier").alias("original"), F.col("supplier").alias("current"),
                             F.lit(0).alias("rounds"))
    while True:
        looked = state.join(targets, F.lower(state["current"]) == targets["_lower"], "left")
        squeezed = text.squeeze(F.col("current"))
        use_b = _all_one_case(F.col("current")) & F.col("_target").isNotNull() & (F.col("_target") != F.col("current"))
        nxt = F.when(squeezed != F.col("current"), squeezed).when(use_b, F.col("_target")).otherwise(F.col("current"))
        stepped = looked.select("original", nxt.alias("current"),
                                (F.col("rounds") + F.when(nxt != F.col("current"), 1).otherwise(0)).alias("rounds"),
                                (nxt != F.col("current")).alias("_moved"))
        stepped = stepped.checkpoint()
        if stepped.where("_moved").isEmpty():
            state = stepped.drop("_moved")
            break
        state = stepped.drop("_moved")
    joined = payments.join(state, payments["supplier"] == state["original"], "inner")
    return joined.select("id", F.col("current").alias("supplier"), F.col("rounds").cast("int"))
