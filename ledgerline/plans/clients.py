"""Client upkeep: merging clients entered twice, and one statement file per client."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import duplicates, exports, receivables
from ledgerline.plans.billing import write_table
from ledgerline.session import run_folder
from ledgerline.settings import DEFAULT_SETTINGS, Settings
from ledgerline.sources.csv_files import write_csv_files
from ledgerline.sources.tables import read_table


def merge_duplicate_clients(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Each client and the one that is kept for it; also writes clients, invoices and user links after the merge."""
    clients = read_table(spark, root, "billing_clients")
    folder = run_folder(spark, "merge-clients")
    merged = write_table(duplicates.duplicate_clients(clients), folder, "merged")
    write_table(duplicates.kept_clients(clients, merged), folder, "billing_clients")
    for name in ("invoices", "user_links"):
        write_table(duplicates.repoint_clients(read_table(spark, root, name), merged), folder, name)
    return merged


_DIGITS = "regexp_replace(regexp_replace({c}, '^\\+', '00'), '[^0-9]', '', 'g')"
_PHONE = f"regexp_replace(regexp_replace({_DIGITS}, '^00440([0-9])', '0\\1'), '^0044([0-9])', '0\\1')"
MERGE_DUPLICATE_CLIENTS_SQL = f"""
WITH RECURSIVE point AS (
    SELECT id, '@' || lower(trim(unnest(string_split(email, ',')))) AS p FROM billing_clients
    UNION SELECT id, {_PHONE.format(c="telephone")} FROM billing_clients
    UNION SELECT id, {_PHONE.format(c="mobile")} FROM billing_clients
), link AS (
    SELECT a.id AS a, b.id AS b FROM point a JOIN point b ON a.p = b.p
    WHERE a.p <> '@' AND (a.p LIKE '@%' OR length(a.p) > 8)
), reach(id, other) AS (
    SELECT id, id FROM billing_clients
    UNION SELECT reach.id, link.b FROM reach JOIN link ON link.a = reach.other
)
SELECT id, min(other) AS kept_id FROM reach GROUP BY id
"""


def write_client_statements(invoices: DataFrame, clients: DataFrame, folder: str) -> DataFrame:
    """Write one CSV statement per client with invoices to ``folder``; list the files with their lines and amount due."""
    newest = [F.desc("invoice_date"), F.desc("invoice_id")]
    written = write_csv_files(exports.statement_file_lines(invoices, clients), newest, folder, exports.STATEMENT_HEADER)
    due = receivables.statement_totals(invoices, clients).join(exports.statement_file_names(clients), "client_id")
    return due.join(written, "file_name").select("client_id", "file_name", "lines", "due")


def client_statement_export(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """One CSV file of statement lines per client, in a new run folder, and the list of these files."""
    folder = run_folder(spark, "client-statements")
    files = write_client_statements(read_table(spark, root, "invoices"), read_table(spark, root, "billing_clients"),
                                    os.path.join(folder, "files"))
    return write_table(files, folder, "written")
