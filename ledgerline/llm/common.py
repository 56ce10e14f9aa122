"""Helpers that the corpus operators share.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. That is also what ``bytes.split()`` takes as a
word, so native expressions and Python tasks agree.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerline.session import run_folder

WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"
GAP_CHARS = " \t\n\x0b\x0c\r"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored corpus table, such as ``documents`` or ``pages``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def words_of(text: Column) -> Column:
    """The words of a text as an array; NULL and blank texts have none."""
    body = F.btrim(F.coalesce(text, F.lit("")), F.lit(GAP_CHARS))
    return F.when(body == "", F.array().cast("array<string>")).otherwise(F.split(body, GAP))


def row_key() -> Column:
    """A key of a document's id and text, which tells rows without an id or with a repeated one apart."""
    return F.xxhash64("doc_id", "text")


def stored_order() -> list[Column]:
    """Sort columns for the order in which the rows of a table lie in its files."""
    name = F.col("_metadata.file_name")
    return [F.length(name), name, F.col("_metadata.row_index")]


def written(df: DataFrame, label: str) -> DataFrame:
    """The rows of ``df``, written once to the shared folder and read back.

    This cuts lineage at a stored table: later steps that use the rows several
    times, or that lose an executor, read files instead of computing them anew.
    """
    path = os.path.join(run_folder(df.sparkSession, label), "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class StepTables:
    """Intermediate tables of one run, for jobs whose steps would fill the disks together.

    Spark removes a step's shuffle files as soon as its table is stored, and
    ``drop`` removes tables that no later step reads.
    """

    CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.folder = run_folder(spark, label)
        self.names: set[str] = set()

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """The rows of ``df``, stored and read back."""
        before = self.spark.conf.get(self.CLEANUP)
        self.spark.conf.set(self.CLEANUP, "true")
        try:
            df.write.parquet(f"{self.folder}/{name}")
        finally:
            self.spark.conf.set(self.CLEANUP, before)
        self.names.add(name)
        return self.spark.read.schema(df.schema).parquet(f"{self.folder}/{name}")

    def drop(self, *names: str) -> None:
        """Remove tables that ``keep`` stored."""
        for name in self.names.intersection(names):
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
            self.names.remove(name)


def map_texts(docs: DataFrame, make: Callable[[], Callable[[str], tuple]], schema: str, keys: list[str]) -> DataFrame:
    """A row per document: its ``keys`` and what a function returns for its text.

    The last column of ``docs`` is the text; NULL counts as empty. ``make`` runs
    once per task and returns the function. Batches are read and written one at
    a time, so memory stays bounded by a batch.
    """
    key_fields = [f"`{field.name}` {field.dataType.simpleString()}" for field in docs.schema if field.name in keys]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            rows = [function(text.as_py() or "") for text in batch.column(batch.num_columns - 1)]
            made = zip(*rows) if rows else [[] for _ in names]
            columns = [batch.column(i) for i in range(len(keys))]
            columns += [pa.array(values, kind) for values, kind in zip(made, kinds)]
            yield pa.RecordBatch.from_arrays(columns, [*keys, *names])

    fields = StructType.fromDDL(schema)
    names = [field.name for field in fields]
    kinds = list(to_arrow_schema(fields).types)
    return docs.mapInArrow(run, ", ".join([*key_fields, schema]))
