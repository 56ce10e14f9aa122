"""Erasing the personal data of clients whose records need no longer be kept."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import dates, forms
from ledgerline.operators.receivables import UNPAID
from ledgerline.settings import Settings

KEPT_YEARS = 6
ERASED = "erased"
REQUIRED = ("address1", "town", "postcode", "contact")


def lapsed_clients(clients: DataFrame, invoices: DataFrame, settings: Settings) -> DataFrame:
    """``client_id`` of known clients with invoices, none of them open or touched in the years to keep."""
    start = F.lit(dates.fiscal_start(dates.fiscal_year_of(settings.as_of, settings) - KEPT_YEARS, settings))
    needed = (F.col("status_id") == UNPAID) | (F.col("invoice_date") >= start) | (F.col("date_paid") >= start)
    per_client = invoices.groupBy("client_id").agg(F.bool_or(F.coalesce(needed, F.lit(False))).alias("_needed")).where(~F.col("_needed"))
    return per_client.select("client_id").join(clients.select(F.col("id").alias("client_id")), "client_id", "left_semi")


def blanked(table: DataFrame, lapsed: DataFrame, key: str, values: dict) -> DataFrame:
    """``table`` with ``values`` in the rows whose ``key`` is a lapsed client."""
    marked = table.join(lapsed.select(F.col("client_id").alias("_lapsed")), table[key] == F.col("_lapsed"), "left")
    hit = F.col("_lapsed").isNotNull()
    return marked.select(*[F.when(hit, F.lit(values[c]).cast(table.schema[c].dataType)).otherwise(table[c]).alias(c)
                           if c in values else table[c] for c in table.columns])


def erased_clients(clients: DataFrame, lapsed: DataFrame) -> DataFrame:
    values = {c: ERASED if c in REQUIRED else None for c in clients.columns if c not in ("id", "country")}
    return blanked(clients, lapsed, "id", values)


def remaining_posts(client_forms: DataFrame, lapsed: DataFrame) -> DataFrame:
    """Client form posts without those that name a lapsed client."""
    return client_forms.join(lapsed, forms.whole_number(client_forms["id"]) == lapsed["client_id"], "left_anti")
