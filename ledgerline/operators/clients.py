"""Client directory and contact-data normalisation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import text


def directory_label(company, contact):
    """'Yard (The), Sam' for 'The Yard'; 'company, contact'; or the contact alone."""
    return F.when(company.isNull(), contact).otherwise(F.concat_ws(", ", text.the_last(company), contact))


def client_directory(clients: DataFrame) -> DataFrame:
    """Clients ordered by company without a leading 'The' (NULL companies first), then contact, then id."""
    out = clients.select(
        "id", text.strip_leading_the(F.col("company")).alias("sort_key"),
        directory_label(F.col("company"), F.col("contact")).alias("label"), "town",
        F.lower(F.col("contact")).alias("_contact"),
    )
    return out.orderBy(F.col("sort_key").asc_nulls_first(), F.col("_contact").asc_nulls_first(), "id").drop("_contact")


def normalize_phones(clients: DataFrame) -> DataFrame:
    """Canonical digits and UK display grouping of both phone columns."""
    tel = text.canonical_phone(F.col("telephone"))
    mob = text.canonical_phone(F.col("mobile"))
    return clients.select(
        "id", tel.alias("telephone_canonical"), text.display_phone(tel).alias("telephone_display"),
        mob.alias("mobile_canonical"), text.display_phone(mob).alias("mobile_display"),
    )
