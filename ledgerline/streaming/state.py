"""Versioned state tables for ``foreachBatch`` streams.

A stream that keeps a ledger table as its state writes one version of it per
micro-batch, at a path named by the batch id. Batch ``n`` reads the newest
version committed before ``n`` and overwrites its own version, so a replay of
batch ``n`` after a failure produces the same files. A small Parquet log
records which versions are complete; it is the only thing ever appended.

Versions that a stream no longer needs are removed as it goes: of a table that
each batch writes anew, the newest committed version and the one before it stay,
which is what a replay of the last batch reads. A run removes only versions that
it wrote itself.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("batch_id", T.LongType()),
                           T.StructField("mark", T.LongType())])


class VersionedState:
    """Per-batch versions of named tables under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.log_path = os.path.join(folder, "_versions")
        self._written: dict[str, list[int]] = {}

    def path(self, name: str, batch_id: int) -> str:
        return os.path.join(self.folder, name, f"batch={batch_id}")

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
        except AnalysisException:
            return None

    def latest(self, name: str, before: int) -> tuple[int, int] | None:
        """(batch id, mark) of the newest committed version of ``name`` before ``before``."""
        log = self._log()
        if log is None:
            return None
        row = log.where((F.col("table_name") == name) & (F.col("batch_id") < before)).agg(
            F.max(F.struct("batch_id", "mark")).alias("m")).first()
        if row is None or row["m"] is None:
            return None
        return int(row["m"]["batch_id"]), int(row["m"]["mark"])

    def read(self, name: str, batch_id: int) -> DataFrame:
        return self.spark.read.parquet(self.path(name, batch_id))

    def write(self, df: DataFrame, name: str, batch_id: int) -> DataFrame:
        df.write.mode("overwrite").parquet(self.path(name, batch_id))
        self._written.setdefault(name, []).append(batch_id)
        return self.read(name, batch_id)

    def forget_older(self, name: str, batch_id: int) -> None:
        """Remove this run's versions of ``name`` that neither readers nor a replay of ``batch_id`` need."""
        newest = self.latest(name, batch_id)
        needed = newest[0] if newest else batch_id
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        for old in [b for b in self._written.get(name, []) if b < needed]:
            path = hadoop.Path(self.path(name, old))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
            self._written[name].remove(old)

    def commit(self, marks: dict[str, int], batch_id: int) -> None:
        """Record all tables of a batch, each with its mark, in one log file: readers see all of them or none."""
        entries = [(name, int(batch_id), int(mark)) for name, mark in marks.items()]
        self.spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)

    def read_all(self, name: str, schema: T.StructType, before: int | None = None,
                 keep_batch: bool = False) -> DataFrame:
        """Every committed batch part of an append-style table (a replayed batch counts once).

        With ``before``, only parts of batches committed before that batch id;
        with ``keep_batch``, the batch id stays as a ``batch`` column.

        The parts are read together through partition discovery (``batch=N``
        folders) and kept only for batches the log records as committed, so a
        batch that failed half-way is never read.
        """
        log = self._log()
        with_batch = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
        if log is None:
            return self.spark.createDataFrame([], with_batch if keep_batch else schema)
        entries = log.where(F.col("table_name") == name)
        if before is not None:
            entries = entries.where(F.col("batch_id") < before)
        committed = entries.select(F.col("batch_id").alias("batch")).distinct()
        try:
            parts = self.spark.read.schema(with_batch).parquet(os.path.join(self.folder, name))
        except AnalysisException:
            return self.spark.createDataFrame([], with_batch if keep_batch else schema)
        kept = parts.join(committed, "batch", "left_semi")
        return kept if keep_batch else kept.drop("batch")
