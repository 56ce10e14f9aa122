"""Money out: supplier payments, their labels, totals and supplier names.

Suppliers are free text with no table of their own, so every grouping by
supplier works on a normalised key: lower case for "the same supplier
ignoring case", or lower case with trimmed and single-spaced text where a
rule says so. Accents always count.

Payments join the expense-type dimension. That table holds one row per
category a business defines (a few dozen); adaptive execution measures it and
broadcasts it while it is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import dates, money, text
from ledgerline.operators.common import assign_sequential_ids
from ledgerline.settings import Settings
from ledgerline.sources.tables import known_method, method_label

LABELLED = ["id", "supplier", "invoice_date", "date_paid", "amount", "method", "expense_type", "is_expense"]


def expense_dimension(expense_types: DataFrame) -> DataFrame:
    return expense_types.select(F.col("id").alias("expense_type_id"), "expense_type", "is_expense")


def payment_details(payments: DataFrame, expense_types: DataFrame) -> DataFrame:
    """Payments with a known method and type, with method label, type name and expense flag."""
    known = payments.where(known_method(F.col("method_id")))
    joined = known.join(expense_dimension(expense_types), "expense_type_id", "inner")
    return joined.withColumn("method", method_label(F.col("method_id")))


def payment_order(df: DataFrame) -> DataFrame:
    """Method code, then newest paid date, newest bill date, then id."""
    return df.orderBy(F.col("method_id").asc(), F.col("date_paid").desc(), F.col("invoice_date").desc(), F.col("id").asc())


def payments_in_period(payments: DataFrame, expense_types: DataFrame, period: dates.Period) -> DataFrame:
    """Labelled payments whose bill date (invoice_date) is in the period."""
    rows = payment_details(payments.where(period.contains(F.col("invoice_date"))), expense_types)
    return payment_order(rows).select(*LABELLED)


def payments_trailing_year(payments: DataFrame, expense_types: DataFrame, settings: Settings) -> DataFrame:
    """Labelled payments with either date on or after as_of minus one year."""
    since = F.lit(dates.trailing_year_start(settings))
    touched = F.coalesce((F.col("invoice_date") >= since) | (F.col("date_paid") >= since), F.lit(False))
    rows = payment_details(payments.where(touched), expense_types)
    return payment_order(rows).select(*LABELLED)


def supplier_payments(payments: DataFrame, expense_types: DataFrame, supplier: str,
                      period: dates.Period | None = None) -> DataFrame:
    """One supplier's labelled payments (name equal ignoring case only), by paid date."""
    rows = payments.where(F.lower(F.col("supplier")) == F.lit(supplier.lower()))
    if period is not None:
        rows = rows.where(period.contains(F.col("date_paid")))
    return payment_order(payment_details(rows, expense_types)).select(*LABELLED)


def expense_type_payments(payments: DataFrame, expense_types: DataFrame, type_id: int,
                          period: dates.Period | None = None) -> DataFrame:
    """One expense type's labelled payments, by paid date; an unknown type gives nothing."""
    rows = payments.where(F.col("expense_type_id") == type_id)
    if period is not None:
        rows = rows.where(period.contains(F.col("date_paid")))
    return payment_order(payment_details(rows, expense_types)).select(*LABELLED)


def paid_in(payments: DataFrame, expense_types: DataFrame, period: dates.Period) -> DataFrame:
    return payment_details(payments.where(period.contains(F.col("date_paid"))), expense_types)


def payment_totals(labelled: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Count and sum of ``amount`` over any labelled payment list, optionally per ``by`` columns.

    With no ``by`` this is one row; with ``by=("expense_type_id",)`` or a
    supplier key it gives every group in one pass (non-expenses included).
    """
    grouped = labelled.groupBy(*by) if by else labelled.groupBy()
    return grouped.agg(F.count(F.lit(1)).alias("payments"), money.total_sum(F.col("amount")).alias("total"))


def payment_totals_by_supplier(payments: DataFrame, expense_types: DataFrame, period: dates.Period) -> DataFrame:
    """Count and total per lower-cased supplier of payments paid in the period."""
    rows = paid_in(payments, expense_types, period)
    return rows.groupBy(F.lower(F.col("supplier")).alias("supplier_key")).agg(
        F.count(F.lit(1)).alias("payments"), money.total_sum(F.col("amount")).alias("total"))


def payment_totals_by_expense_type(payments: DataFrame, expense_types: DataFrame, period: dates.Period) -> DataFrame:
    """Count and total per expense type of payments paid in the period.

    Payments are aggregated by type id first; only the small per-type result
    meets the type names.
    """
    known = payments.where(period.contains(F.col("date_paid")) & known_method(F.col("method_id")))
    per_type = known.groupBy("expense_type_id").agg(
        F.count(F.lit(1)).alias("payments"), money.total_sum(F.col("amount")).alias("total"))
    return per_type.join(expense_dimension(expense_types), "expense_type_id", "inner").select(
        "expense_type_id", "expense_type", "is_expense", "payments", "total")


def expense_type_usage(payments: DataFrame, expense_types: DataFrame) -> DataFrame:
    """For every type: all-time payment count and sum; unused types are deletable with a NULL sum."""
    usage = payments.groupBy(F.col("expense_type_id")).agg(
        F.count(F.lit(1)).alias("payments"), F.sum(F.col("amount").cast(money.TOTAL_NAME)).cast(money.TOTAL_NAME).alias("total"))
    types = expense_types.select(F.col("id").alias("expense_type_id"), "expense_type", "is_expense")
    joined = types.join(usage, "expense_type_id", "left")
    return joined.select(
        "expense_type_id", "expense_type", "is_expense",
        F.coalesce(F.col("payments"), F.lit(0).cast("bigint")).alias("payments"), "total",
        F.col("payments").isNull().alias("deletable"),
    ).orderBy("expense_type", "expense_type_id")


def supplier_directory(payments: DataFrame, exclude: str | None = None) -> DataFrame:
    """Distinct suppliers ignoring case, with 'X (The)' display names, in directory order.

    ``exclude`` leaves out one supplier (matched ignoring case), as a merge
    target picker does for the supplier being merged.
    """
    if exclude is not None:
        payments = payments.where(F.lower(F.col("supplier")) != F.lit(exclude.lower()))
    groups = payments.groupBy(F.lower(F.col("supplier")).alias("supplier_key")).agg(F.min("supplier").alias("spelling"))
    return groups.select(
        "supplier_key", text.the_last(F.col("spelling")).alias("display_name"),
        text.strip_leading_the(F.col("spelling")).alias("sort_key"),
    ).orderBy("sort_key", "supplier_key")


def merge_suppliers(payments: DataFrame, mapping: DataFrame) -> DataFrame:
    """Rename suppliers: ``mapping`` has ``old`` (matched ignoring case) and ``new``.

    All pairs apply together, one hop each. The mapping is deduplicated on the
    lower-cased old name (the first new name in code-point order wins), so a
    payment can never be duplicated by the join.
    """
    pairs = mapping.groupBy(F.lower(F.col("old")).alias("_old")).agg(F.min("new").alias("_new"))
    joined = payments.join(pairs, F.lower(payments["supplier"]) == pairs["_old"], "left")
    renamed = F.coalesce(F.col("_new"), F.col("supplier")).alias("supplier")
    return joined.select(*[renamed if c == "supplier" else F.col(c) for c in payments.columns])


def spelling_variants(payments: DataFrame) -> DataFrame:
    """Spellings whose normalised form (lower, trimmed, single-spaced) has several spellings."""
    per_spelling = payments.groupBy("supplier").agg(F.count(F.lit(1)).alias("payments"))
    keyed = per_spelling.withColumn("normalized", text.normalized_name(F.col("supplier")))
    multi = keyed.groupBy("normalized").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
    return keyed.join(multi.select("normalized"), "normalized", "left_semi").select(
        "normalized", F.col("supplier").alias("spelling"), "payments")


DUPLICATE_KEY = ["invoice_date", "amount", "reference", "expense_type_id", "date_paid", "method_id"]


def find_duplicate_payments(payments: DataFrame) -> DataFrame:
    """Payments whose content repeats under another id, with the group's first id and size.

    The content key becomes one struct column; grouping on it treats NULL as
    equal to NULL. Payments whose key has a hash of its own have no duplicate and
    are left out before the keys themselves are compared. Each group's id list is
    never materialised: counts and the smallest id come from a partial aggregate,
    and a join brings them back.
    """
    key = F.struct(text.normalized_name(F.col("supplier")).alias("s"), *[F.col(c) for c in DUPLICATE_KEY])
    keyed = payments.select("id", key.alias("_k"))
    shared = keyed.groupBy(F.xxhash64("_k").alias("_hash")).agg(F.count(F.lit(1)).alias("_n")).where("_n >= 2")
    # Dealt out by key once, for both the grouping and the join.
    likely = keyed.join(shared, F.xxhash64("_k") == F.col("_hash"), "left_semi").repartition("_k")
    groups = likely.groupBy("_k").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
    return likely.join(groups, "_k", "inner").select("id", "first_id", "copies")


def fiscal_year_spend(payments: DataFrame, expense_types: DataFrame, settings: Settings) -> DataFrame:
    """Count and total per lower-cased supplier and fiscal year of the bill date."""
    rows = payments.where(known_method(F.col("method_id"))).join(
        expense_dimension(expense_types).select("expense_type_id"), "expense_type_id", "left_semi")
    fy = dates.fiscal_year(F.col("invoice_date"), settings)
    return rows.groupBy(F.lower(F.col("supplier")).alias("supplier_key"), fy.alias("fiscal_year")).agg(
        F.count(F.lit(1)).alias("payments"), money.total_sum(F.col("amount")).alias("total"))


def approx_distinct_suppliers(payments: DataFrame, settings: Settings, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct lower-cased suppliers per fiscal year."""
    fy = dates.fiscal_year(F.col("invoice_date"), settings)
    return payments.groupBy(fy.alias("fiscal_year")).agg(
        F.approx_count_distinct(F.lower(F.col("supplier")), rsd).cast("double").alias("suppliers"))


#: Payments that a supplier's usual figures are mixed with, so that suppliers with few payments have usual figures too.
USUAL_WEIGHT = 5.0


def _distance(value: Column, own: str) -> Column:
    """How many standard deviations ``value`` lies from its supplier's mean, both drawn towards those of all payments."""
    n, weight = F.coalesce(F.col("_n") - 1, F.lit(0)), F.lit(USUAL_WEIGHT)
    # The payment itself is taken out of its supplier's sums.
    total, squares = F.coalesce(F.col(f"_{own}_sum") - value, F.lit(0.0)), F.coalesce(F.col(f"_{own}_sq") - value * value, F.lit(0.0))
    mean = (total + weight * F.col(f"_{own}_mean")) / (n + weight)
    square = (squares + weight * F.col(f"_{own}_square")) / (n + weight)
    return F.abs(value - mean) / F.sqrt(F.greatest(square - mean * mean, F.lit(0.01)))


def unusual_payments(payments: DataFrame, expense_types: DataFrame) -> DataFrame:
    """Every payment with a ``rank`` by how unusual it is for its supplier, and what makes it so.

    ``amount_score`` and ``delay_score`` count standard deviations of the
    amount's logarithm and of the days from bill to payment. ``type_score`` is
    higher the more seldom the supplier's other payments have this expense type.
    ``unusualness`` is their sum, and ``reason`` names the largest. Suppliers are
    compared by normalised name and reduced to one row each before the join.
    """
    size = F.signum("amount") * F.log1p(F.abs(F.col("amount").cast("double")))
    delay = F.date_diff("date_paid", "invoice_date").cast("double")
    rows = payments.select("id", "supplier", "invoice_date", "date_paid", "amount", "expense_type_id",
                           text.normalized_name(F.col("supplier")).alias("_key"), size.alias("_size"), delay.alias("_delay"))
    sums = [f(F.col(f"_{v}")).alias(f"_{v}_{name}") for v in ("size", "delay")
            for name, f in (("sum", F.sum), ("sq", lambda c: F.sum(c * c)))]
    means = [f(F.col(f"_{v}")).alias(f"_{v}_{name}") for v in ("size", "delay")
             for name, f in (("mean", F.avg), ("square", lambda c: F.avg(c * c)))]
    usual = rows.groupBy("_key").agg(F.count(F.lit(1)).alias("_n"), *sums)
    types = rows.groupBy("_key", "expense_type_id").agg(F.count(F.lit(1)).alias("_same"))
    overall = rows.agg(*means).first().asDict()
    joined = rows.join(usual, "_key", "left").join(types, ["_key", "expense_type_id"], "left")
    joined = joined.withColumns({name: F.lit(float(value or 0.0)) for name, value in overall.items()})
    others = (F.coalesce("_same", F.lit(1)) - 1 + 0.5) / (F.coalesce("_n", F.lit(1)) - 1 + 1.0)
    scores = {"amount": _distance(F.col("_size"), "size"), "delay": F.coalesce(_distance(F.col("_delay"), "delay"), F.lit(0.0)), "type": -F.log(others)}
    scored = joined.select("id", "supplier", "invoice_date", "amount", "expense_type_id", *[v.alias(f"{name}_score") for name, v in scores.items()])
    parts = [F.col(f"{name}_score") for name in scores]
    # Rounded, so that the order of summation cannot change the ranks.
    total = F.round(parts[0] + parts[1] + parts[2], 6)
    largest = F.greatest(*parts)
    reason = F.when(parts[0] == largest, "amount").when(parts[1] == largest, "delay").otherwise("type")
    ranked = assign_sequential_ids(scored.select("*", total.alias("unusualness"), reason.alias("reason")),
                                   [F.desc("unusualness"), F.asc("id")], 0, "rank")
    names = expense_dimension(expense_types).select("expense_type_id", "expense_type")
    return ranked.join(names, "expense_type_id", "left").select(
        "rank", "id", "supplier", "invoice_date", "amount", "expense_type", "unusualness", "reason", "amount_score", "delay_score", "type_score")
