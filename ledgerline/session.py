"""Spark session defaults and the shared work folder.

Reports compare dates and timestamps in UTC, keep ANSI arithmetic on so that a
decimal overflow fails loudly instead of turning into NULL, and rely on
adaptive query execution to coalesce small shuffles and to split skewed join
partitions at run time.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "ledgerline",
                  shared_folder: str | None = None) -> SparkSession:
    """A session with the defaults above; the web UI stays off.

    ``shared_folder`` is where jobs write results and intermediate tables. On a
    cluster every machine must see it. Without it, a configured
    ``spark.checkpoint.dir`` is used.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if shared_folder:
        builder = builder.config("spark.checkpoint.dir", shared_folder)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_defaults(spark: SparkSession) -> None:
    """Set the report defaults on an existing session (time zone first)."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written intermediate tables.

    It is ``spark.checkpoint.dir`` as set when the session was built, for
    example by ``build_session``. Spark does not let a running session change it.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("build the session with a shared folder (spark.checkpoint.dir) to run jobs that write")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder for one job run."""
    return os.path.join(shared_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")
