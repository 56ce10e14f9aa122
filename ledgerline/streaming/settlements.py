"""Settling invoices as shop order notifications arrive.

Order notifications are read with a file-source stream. Each micro-batch,
inside ``foreachBatch``:

1. picks, per named invoice, the first arrival of the batch (received_ts,
   then event_ts, then order_id) among counting events;
2. settles those that are still unpaid in the newest invoice version, so an
   invoice settled by an earlier batch is never settled again (first arrival
   wins across batches, and replays change nothing);
3. writes the batch's settlements, receipts (original and copy) and the next
   invoice version, and folds the batch into the running daily totals;
4. records for each order whether it pays invoices only, which completes it.

All tables of a batch are committed together.

For very large ledgers the stream can skip the per-batch invoice rewrite
(``rewrite_invoices=False``): each batch then settles against the base
invoices minus the settlements of earlier batches, and the current invoice
table is the base with all settlements applied (``current_invoices``).

No watermark is used: a payment that arrives days late must still settle its
invoice. The stream checkpoint records which files were consumed; the state
versions make a replayed batch rewrite the same output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions import money
from ledgerline.operators import documents, settlement
from ledgerline.settings import Settings
from ledgerline.sources.tables import schema_of
from ledgerline.streaming.state import VersionedState

SETTLED_SCHEMA = T.StructType([
    T.StructField("invoice_id", T.LongType()), T.StructField("order_id", T.LongType()),
    T.StructField("date_paid", T.DateType()), T.StructField("method_id", T.IntegerType()),
])
ORDER_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()), T.StructField("invoice_only", T.BooleanType()),
])
DAILY_SCHEMA = T.StructType([
    T.StructField("settle_date", T.DateType()), T.StructField("settled_invoices", T.LongType()),
    T.StructField("settled_amount", money.TOTAL),
])


class SettlementBatches:
    """The ``foreachBatch`` function of the settlement stream.

    With ``rewrite_invoices`` (the default) each batch writes the next full
    version of the invoice table. Without it, a batch settles against the base
    invoices minus every settlement committed by earlier batches and writes
    only its own settlements, receipts and daily totals, so the work per batch
    follows the batch and the settled set rather than the whole ledger;
    ``current_invoices`` then applies all settlements to the base on read.
    """

    def __init__(self, spark: SparkSession, invoices: DataFrame, clients: DataFrame, settings: Settings,
                 state: VersionedState, rewrite_invoices: bool = True):
        self.spark = spark
        self.base_invoices = invoices
        self.clients = clients
        self.settings = settings
        self.state = state
        self.rewrite_invoices = rewrite_invoices

    def current(self, name: str, batch_id: int, base: DataFrame | None) -> DataFrame | None:
        found = self.state.latest(name, batch_id)
        return self.state.read(name, found[0]) if found else base

    def __call__(self, events: DataFrame, batch_id: int) -> None:
        if self.rewrite_invoices:
            invoices = self.current("invoices", batch_id, self.base_invoices)
        else:
            earlier = self.state.read_all("settlements", SETTLED_SCHEMA, before=batch_id)
            invoices = self.base_invoices.join(earlier.select(F.col("invoice_id").alias("id")), "id", "left_anti")
        settled = self.state.write(settlement.settlements(invoices, events, settlement.ARRIVAL_ORDER),
                                   "settlements", batch_id)
        if self.rewrite_invoices:
            updated = self.state.write(settlement.apply_settlements(invoices, settled), "invoices", batch_id)
        else:
            touched = invoices.join(settled.select(F.col("invoice_id").alias("id")), "id", "left_semi")
            updated = settlement.apply_settlements(touched, settled)
        self.state.write(documents.settlement_outbox(settled, updated, self.clients, self.settings), "outbox", batch_id)

        amounts = updated.select(F.col("id").alias("invoice_id"), money.invoice_amount().alias("_amount"))
        today = settled.join(amounts, "invoice_id", "inner").groupBy(F.col("date_paid").alias("settle_date")).agg(
            F.count(F.lit(1)).alias("settled_invoices"), money.total_sum(F.col("_amount")).alias("settled_amount"))
        previous = self.current("daily", batch_id, self.spark.createDataFrame([], DAILY_SCHEMA))
        merged = previous.unionByName(today).groupBy("settle_date").agg(
            F.sum("settled_invoices").cast("bigint").alias("settled_invoices"),
            money.total_sum(F.col("settled_amount")).alias("settled_amount"))
        self.state.write(merged, "daily", batch_id)
        self.state.write(settlement.complete_orders(events).select("order_id", "invoice_only"), "orders", batch_id)
        names = ("settlements", "outbox", "daily", "orders") + (("invoices",) if self.rewrite_invoices else ())
        self.state.commit(dict.fromkeys(names, 0), batch_id)
        for name in ("invoices", "daily"):
            self.state.forget_older(name, batch_id)


def order_event_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """A file-source stream of order notifications (Parquet files under ``source`` or one file)."""
    reader = spark.readStream.schema(schema_of("order_events"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def start_settlement_stream(events: DataFrame, invoices: DataFrame, clients: DataFrame, settings: Settings,
                            state_folder: str, checkpoint: str, available_now: bool = True,
                            rewrite_invoices: bool = True) -> StreamingQuery:
    """Start the settlement stream; with ``available_now`` it stops once the input is consumed."""
    spark = events.sparkSession
    handler = SettlementBatches(spark, invoices, clients, settings, VersionedState(spark, state_folder), rewrite_invoices)
    writer = events.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def settled_so_far(spark: SparkSession, state_folder: str) -> DataFrame:
    """Every settlement written by the stream."""
    return VersionedState(spark, state_folder).read_all("settlements", SETTLED_SCHEMA)


def completed_orders(spark: SparkSession, state_folder: str) -> DataFrame:
    """``order_id`` of every order marked completed: all its notifications so far name invoices only."""
    seen = VersionedState(spark, state_folder).read_all("orders", ORDER_SCHEMA)
    return seen.groupBy("order_id").agg(F.bool_and("invoice_only").alias("done")).where("done").select("order_id")


def daily_totals(spark: SparkSession, state_folder: str) -> DataFrame:
    """The newest running daily totals."""
    state = VersionedState(spark, state_folder)
    found = state.latest("daily", 1 << 62)
    if found is None:
        return spark.createDataFrame([], DAILY_SCHEMA)
    return state.read("daily", found[0])


def current_invoices(spark: SparkSession, state_folder: str, base: DataFrame) -> DataFrame:
    """The invoice table after every committed settlement, for either mode of the stream."""
    state = VersionedState(spark, state_folder)
    found = state.latest("invoices", 1 << 62)
    if found is not None:
        return state.read("invoices", found[0])
    return settlement.apply_settlements(base, settled_so_far(spark, state_folder))
