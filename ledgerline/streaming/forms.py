"""Applying invoice form posts as they arrive.

Each micro-batch is cleaned and applied with the batch ingest rules
(``ledgerline.operators.upserts``) to the newest invoice version; new ids
continue from the high-water mark carried in the version log, so the ids match a
single batch run over the same posts. Rejected posts are appended to the
quarantine, one part per batch.

Posts count by ``post_id``, not by arrival. The version log remembers the highest
post applied. When a batch brings a post at or below it, delivered late or twice,
every post received so far is applied again to the invoices as they were before the
stream. A late save thus never overwrites a newer one, and after every batch
the table is what a batch ingest of the posts so far gives. A late post that
inserts an invoice moves the numbers of those inserted by later posts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions.forms import NO_SUCH_ID
from ledgerline.operators.cleansing import clean_invoice_forms
from ledgerline.operators.common import high_water_mark
from ledgerline.operators.upserts import apply_posts
from ledgerline.sources.tables import schema_of
from ledgerline.streaming.state import VersionedState


APPLIED = ("inserted", "updated", "unchanged", "deleted")


def overlay(base: DataFrame, changes: DataFrame) -> DataFrame:
    """``base`` with the newest change per id applied: replaced, inserted or deleted.

    ``changes`` has ``batch``, ``id``, ``_deleted`` and the table's other
    columns; the newest change per id is the ``max`` of a struct led by the
    batch id, a partial aggregate.
    """
    value_cols = [c for c in base.columns if c != "id"]
    latest = changes.groupBy("id").agg(F.max(F.struct("batch", "_deleted", *value_cols)).alias("_c"))
    kept = base.join(latest.select("id"), "id", "left_anti")
    live = latest.where(~F.col("_c._deleted")).select("id", *[F.col(f"_c.{c}").alias(c) for c in value_cols])
    return kept.unionByName(live).select(*base.columns)


class FormBatches:
    """The ``foreachBatch`` function of the form-ingest stream.

    With ``rewrite_invoices`` (the default) each batch writes the next full
    invoice table. Without it, a batch writes only the rows it changed (new
    states and deletion markers); the current table is the base overlaid with
    the newest change per id (``overlay``), so no batch rewrites the ledger.
    """

    def __init__(self, spark: SparkSession, invoices: DataFrame, state: VersionedState, rewrite_invoices: bool = True):
        self.spark = spark
        self.base = invoices
        self.state = state
        self.rewrite_invoices = rewrite_invoices
        self._base_mark: int | None = None

    def base_mark(self) -> int:
        if self._base_mark is None:
            self._base_mark = high_water_mark(self.base)
        return self._base_mark

    def change_schema(self) -> T.StructType:
        fields = [f for f in self.base.schema.fields if f.name != "id"]
        return T.StructType([T.StructField("id", T.LongType()), T.StructField("_deleted", T.BooleanType()), *fields])

    def current_table(self, batch_id: int) -> tuple[DataFrame, int]:
        found = self.state.latest("invoices", batch_id)
        mark = found[1] if found else self.base_mark()
        if self.rewrite_invoices:
            return (self.state.read("invoices", found[0]) if found else self.base), mark
        changes = self.state.read_all("changes", self.change_schema(), before=batch_id, keep_batch=True)
        return overlay(self.base, changes), mark

    def __call__(self, posts: DataFrame, batch_id: int) -> None:
        cleaned = self.state.write(clean_invoice_forms(posts, NO_SUCH_ID), "posts", batch_id)
        lowest, highest = cleaned.agg(F.min("post_id"), F.max("post_id")).first()
        applied = self.state.latest("posts", batch_id)
        table, mark = self.current_table(batch_id)
        fresh = cleaned
        late = applied is not None and lowest is not None and lowest <= applied[1]
        if late:
            earlier = self.state.read_all("posts", cleaned.schema, before=batch_id)
            fresh = cleaned.join(earlier.select("post_id"), "post_id", "left_anti")
            table, mark = self.base, self.base_mark()
            cleaned = earlier.unionByName(cleaned)
        next_table, outcomes, rejected = apply_posts(table, cleaned, mark)
        stored_outcomes = self.state.write(outcomes, "outcomes", batch_id)
        self.state.write(rejected.join(fresh.select("post_id").distinct(), "post_id", "left_semi").select(rejected.columns),
                         "quarantine", batch_id)
        if self.rewrite_invoices:
            self.state.write(next_table, "invoices", batch_id)
        else:
            touched = stored_outcomes.where(F.col("outcome").isin(*APPLIED)).select("id")
            if late:
                touched = touched.union(self.state.read_all("changes", self.change_schema(), before=batch_id).select("id"))
            touched = touched.distinct()
            live = next_table.join(touched, "id", "left_semi").withColumn("_deleted", F.lit(False))
            gone = touched.join(next_table.select("id"), "id", "left_anti")
            markers = gone.select("id", F.lit(True).alias("_deleted"),
                                  *[F.lit(None).cast(f.dataType).alias(f.name) for f in self.base.schema.fields if f.name != "id"])
            self.state.write(live.unionByName(markers).select(*self.change_schema().fieldNames()), "changes", batch_id)
        inserted = stored_outcomes.where(F.col("outcome") == "inserted").agg(F.max("id")).first()[0]
        names = ("outcomes", "quarantine") + (() if self.rewrite_invoices else ("changes",))
        seen = max(highest or 0, applied[1] if applied else 0)
        self.state.commit(dict.fromkeys(names, 0) | {"posts": seen, "invoices": max(mark, int(inserted or 0))}, batch_id)
        self.state.forget_older("invoices", batch_id)


def form_post_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """A file-source stream of raw invoice form posts, repeated posts included."""
    reader = spark.readStream.schema(schema_of("invoice_forms"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def start_form_ingest(posts: DataFrame, invoices: DataFrame, state_folder: str, checkpoint: str,
                      available_now: bool = True, rewrite_invoices: bool = True) -> StreamingQuery:
    spark = posts.sparkSession
    handler = FormBatches(spark, invoices, VersionedState(spark, state_folder), rewrite_invoices)
    writer = posts.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_invoices(spark: SparkSession, state_folder: str, base: DataFrame) -> DataFrame:
    """The invoice table after every committed batch, for either mode of the stream."""
    state = VersionedState(spark, state_folder)
    handler = FormBatches(spark, base, state)
    found = state.latest("invoices", 1 << 62)
    if found is None:
        return base
    changes = state.read_all("changes", handler.change_schema(), keep_batch=True)
    if state.latest("changes", 1 << 62) is not None:
        return overlay(base, changes)
    return state.read("invoices", found[0])
