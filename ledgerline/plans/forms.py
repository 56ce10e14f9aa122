"""Form-post jobs: clean and validate raw posts, or apply them to a ledger table.

An ingest run writes, under a new run folder: the distinct cleaned posts and
the staged intermediates (so the lineage of the cleaning is cut before ids are
assigned), the next version of the table, one outcome per post, and the
quarantine of rejected posts with their errors. The stored table is never overwritten, so a rerun after a stop
starts from the same input and gives the same table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import cleansing
from ledgerline.functions.forms import NO_SUCH_ID
from ledgerline.operators.common import high_water_mark
from ledgerline.operators.upserts import apply_posts, version_history
from ledgerline.plans.billing import write_table
from ledgerline.session import run_folder
from ledgerline.settings import DEFAULT_SETTINGS, Settings
from ledgerline.sources.tables import read_table

# Form table: the table it changes, its cleaner, and whether deletes need valid fields too.
CLEANERS = {
    "invoice_forms": ("invoices", cleansing.clean_invoice_forms, False),
    "client_forms": ("billing_clients", cleansing.clean_client_forms, False),
    "payment_forms": ("payments", cleansing.clean_payment_forms, True),
}


def clean_invoice_forms(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Typed, validated invoice posts; nothing applied."""
    return cleansing.clean_invoice_forms(read_table(spark, root, "invoice_forms"))


def clean_client_forms(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Typed, validated client posts with canonical phones; nothing applied."""
    return cleansing.clean_client_forms(read_table(spark, root, "client_forms"))


def clean_payment_forms(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Typed, validated supplier-payment posts; nothing applied."""
    return cleansing.clean_payment_forms(read_table(spark, root, "payment_forms"))


def staged(folder: str) -> Callable[[DataFrame, str], DataFrame]:
    """Stores the intermediate tables of one run under its folder."""
    return lambda df, name: write_table(df, folder, f"stage_{name}")


def ingest(table: DataFrame, cleaned: DataFrame, folder: str, checked_deletes: bool = False,
           store: Callable[[DataFrame], DataFrame] | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply cleaned posts to ``table``; write and return (table, outcomes, quarantine).

    ``store`` writes the new table elsewhere than under ``folder`` and returns it as stored.
    """
    next_table, outcomes, rejected = apply_posts(table, cleaned, high_water_mark(table), staged(folder), checked_deletes)
    stored = store(next_table) if store else write_table(next_table, folder, "table")
    return stored, write_table(outcomes, folder, "outcomes"), write_table(rejected, folder, "quarantine")


def _ingest_job(spark: SparkSession, root: str, forms: str) -> DataFrame:
    table_name, cleaner, checked_deletes = CLEANERS[forms]
    table = read_table(spark, root, table_name)
    cleaned = cleaner(read_table(spark, root, forms), NO_SUCH_ID)
    new_table, _, _ = ingest(table, cleaned, run_folder(spark, f"ingest-{forms}"), checked_deletes)
    return new_table


def ingest_invoice_forms(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The invoice table after applying every invoice form post."""
    return _ingest_job(spark, root, "invoice_forms")


def ingest_client_forms(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The client table after applying every client form post (invoices are left in place)."""
    return _ingest_job(spark, root, "client_forms")


def ingest_payment_forms(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The payments table after applying every supplier-payment form post."""
    return _ingest_job(spark, root, "payment_forms")


def invoice_version_history(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Every version each invoice has had as form posts changed it, with its time of validity.

    The versions without an end are the invoice table that ``ingest_invoice_forms`` gives.
    """
    invoices = read_table(spark, root, "invoices")
    forms = read_table(spark, root, "invoice_forms")
    folder = run_folder(spark, "invoice-history")
    history = version_history(invoices, cleansing.clean_invoice_forms(forms, NO_SUCH_ID), forms.select("post_id", "posted_at"),
                              high_water_mark(invoices), staged(folder))
    return write_table(history, folder, "versions")
