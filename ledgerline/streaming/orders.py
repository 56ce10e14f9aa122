"""Marking invoice-only shop orders completed as notifications arrive.

This is a native stateful streaming aggregation: per order, whether every
item of every counting notification names an invoice (``bool_and``) and the
latest counting notification (``max`` of an ordering struct). Spark keeps the
per-order state in its checkpointed state store, so a restart resumes where
the stream stopped and repeated notifications change nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions import orders


def order_completion(events: DataFrame) -> DataFrame:
    """Streaming (or batch) per-order completion decision."""
    counting = events.where(orders.counting(F.col("order_status")))
    per_event = counting.select("order_id", "event_ts", "received_ts", "order_status",
                                F.forall("items", orders.names_invoice).alias("_all"))
    per_order = per_event.groupBy("order_id").agg(
        F.bool_and("_all").alias("invoice_only"),
        F.max(F.struct("event_ts", "received_ts", "order_status")).alias("_last"))
    after = F.when(F.col("invoice_only"), F.lit("completed")).otherwise(F.col("_last.order_status"))
    return per_order.select("order_id", "invoice_only", after.alias("order_status_after"))


def start_order_completion(events: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run the aggregation in update mode; each batch's changed orders are written under ``output``.

    The newest row per order across the written batches is the current state
    (see ``current_completion``).
    """
    def write_changes(changed: DataFrame, batch_id: int) -> None:
        changed.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            os.path.join(output, f"batch={batch_id}"))

    result = order_completion(events)
    writer = result.writeStream.outputMode("update").foreachBatch(write_changes).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_completion(changes: DataFrame) -> DataFrame:
    """The newest decision per order from the written change batches."""
    last = changes.groupBy("order_id").agg(
        F.max(F.struct("batch_id", "invoice_only", "order_status_after")).alias("c"))
    return last.select("order_id", F.col("c.invoice_only").alias("invoice_only"),
                       F.col("c.order_status_after").alias("order_status_after"))
