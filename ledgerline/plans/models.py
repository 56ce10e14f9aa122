"""Learned-score jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import models
from ledgerline.settings import DEFAULT_SETTINGS, Settings
from ledgerline.sources.tables import read_table


def late_payment_risk(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Chance that each open invoice is paid more than 30 days late."""
    return models.late_payment_risk(read_table(spark, root, "invoices"), read_table(spark, root, "billing_clients"), settings)


def suggest_expense_type(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Suggested expense type for every payment from its supplier and notes."""
    return models.suggest_expense_types(read_table(spark, root, "payments"), read_table(spark, root, "expense_types"))


def late_payment_model_quality(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Held-out AUC of the late-payment model on the paid invoice history."""
    return models.late_payment_model_quality(read_table(spark, root, "invoices"), read_table(spark, root, "billing_clients"))
