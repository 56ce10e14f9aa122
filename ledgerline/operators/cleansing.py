"""Cleaning and validation of raw form posts.

Each cleaner takes the all-string rows of a form table and returns typed rows
with an ``errors`` array (sorted, distinct names of the failed checks; empty
when the post is valid). Repeats are kept; nothing is applied here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import forms, text

TEXT_LIMIT = 255
POSTCODE_LIMIT = 13
PHONE_LIMIT = 20
SLOTS = (1, 2, 3, 4, 5)


def clean_invoice_forms(raw: DataFrame, unreadable_id: int | None = None) -> DataFrame:
    """Typed invoice posts with errors for missing required fields, long items and out-of-range money.

    Money is parsed once per value into a (value, overflow) struct column,
    then read from it, so no parse is repeated for the error list.
    """
    recurrence = F.col("recurrence")
    parsed = raw.select(
        F.col("post_id"), F.col("action"),
        forms.named_id(F.col("id"), unreadable_id).alias("id"),
        forms.whole_number(F.col("client")).alias("client_id"),
        forms.form_date(F.col("invoice_date")).alias("invoice_date"),
        F.coalesce(recurrence == "monthly", F.lit(False)).alias("monthly"),
        F.coalesce(recurrence == "yearly", F.lit(False)).alias("yearly"),
        *[text.clean_text(F.col(f"item{s}")).alias(f"item{s}") for s in SLOTS],
        *[forms.parsed_money(F.col(f"price{s}")).alias(f"_m{s}") for s in SLOTS],
        forms.whole_number(F.col("status"), "int").alias("status_id"),
        forms.form_date(F.col("date_paid")).alias("date_paid"),
        forms.whole_number(F.col("method"), "int").alias("method_id"),
        forms.mileage(F.col("mileage")).alias("mileage"),
        text.clean_text(F.col("notes")).alias("notes"),
    )
    checks = [(c, F.col(c).isNull()) for c in ("client_id", "invoice_date", "item1", "status_id")]
    checks.append(("price1", F.col("_m1.value").isNull()))
    checks += [(f"item{s}", forms.too_long(F.col(f"item{s}"), TEXT_LIMIT)) for s in SLOTS]
    checks += [(f"price{s}", F.col(f"_m{s}.overflow")) for s in SLOTS]
    columns = ["post_id", "action", "id", "client_id", "invoice_date", "monthly", "yearly"]
    for s in SLOTS:
        columns += [F.col(f"item{s}"), F.col(f"_m{s}.value").alias(f"price{s}")]
    columns += ["status_id", "date_paid", "method_id", "mileage", "notes", forms.error_list(*checks).alias("errors")]
    return parsed.select(*columns)


CLIENT_TEXT = ("company", "address1", "address2", "address3", "town", "county", "postcode", "country", "contact",
               "email", "notes")


def stored_phone(raw):
    canonical = text.canonical_phone(raw)
    return F.when(canonical != "", canonical)


def clean_client_forms(raw: DataFrame, unreadable_id: int | None = None) -> DataFrame:
    """Typed client posts with canonical phones and errors for missing or over-long fields."""
    typed = raw.select(
        "post_id", "action", forms.named_id(F.col("id"), unreadable_id).alias("id"),
        *[text.clean_text(F.col(c)).alias(c) for c in CLIENT_TEXT[:9]],
        stored_phone(F.col("telephone")).alias("telephone"), stored_phone(F.col("mobile")).alias("mobile"),
        text.clean_text(F.col("email")).alias("email"), text.clean_text(F.col("notes")).alias("notes"),
    )
    checks = [(c, F.col(c).isNull()) for c in ("address1", "town", "postcode", "contact")]
    checks.append(("postcode", forms.too_long(F.col("postcode"), POSTCODE_LIMIT)))
    checks += [(c, forms.too_long(F.col(c), PHONE_LIMIT)) for c in ("telephone", "mobile")]
    checks += [(c, forms.too_long(F.col(c), TEXT_LIMIT)) for c in CLIENT_TEXT if c != "notes"]
    ordered = ["post_id", "action", "id", "company", "address1", "address2", "address3", "town", "county",
               "postcode", "country", "contact", "telephone", "mobile", "email", "notes"]
    return typed.select(*ordered).withColumn("errors", forms.error_list(*checks))


def clean_payment_forms(raw: DataFrame, unreadable_id: int | None = None) -> DataFrame:
    """Typed supplier-payment posts with errors for missing fields, long text and out-of-range amounts."""
    typed = raw.select(
        "post_id", "action", forms.named_id(F.col("id"), unreadable_id).alias("id"),
        text.clean_text(F.col("supplier")).alias("supplier"),
        forms.form_date(F.col("invoice_date")).alias("invoice_date"),
        forms.money(F.col("amount")).alias("amount"),
        text.clean_text(F.col("reference")).alias("reference"),
        forms.whole_number(F.col("expense_type"), "int").alias("expense_type_id"),
        forms.form_date(F.col("date_paid")).alias("date_paid"),
        forms.whole_number(F.col("method"), "int").alias("method_id"),
        forms.mileage(F.col("mileage")).alias("mileage"),
        text.clean_text(F.col("notes")).alias("notes"),
        F.col("amount").alias("_raw_amount"),
    )
    checks = [(c, F.col(c).isNull()) for c in ("supplier", "invoice_date", "amount", "expense_type_id", "date_paid", "method_id")]
    checks += [(c, forms.too_long(F.col(c), TEXT_LIMIT)) for c in ("supplier", "reference")]
    checks.append(("amount", forms.money_overflow(F.col("_raw_amount"))))
    return typed.withColumn("errors", forms.error_list(*checks)).drop("_raw_amount")
