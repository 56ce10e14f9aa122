"""Shared building blocks: stored intermediates and sequential ids."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import shared_dir

PLACE_BITS = 33


def checkpointed(df: DataFrame, name: str = "") -> DataFrame:
    """Store an intermediate result with a reliable checkpoint in the shared folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def range_sorted(df: DataFrame, order: list[Column], partitions: int | None = None, name: str = "sorted",
                 persist: Callable[[DataFrame, str], DataFrame] = checkpointed) -> DataFrame:
    """``df`` range-partitioned and sorted by ``order``, stored, with its place in the new columns ``_part`` and ``_pos``.

    Every row of a partition comes before every row of the next one. The rows
    are stored because a second run of the same plan may draw other range bounds.
    """
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    # The id of a row is its partition's index, then PLACE_BITS bits for its place in the partition.
    placed = ranged.sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id())
    stored = persist(placed, name)
    return stored.withColumn("_part", F.shiftright("_place", PLACE_BITS)).withColumn(
        "_pos", F.col("_place").bitwiseAND((1 << PLACE_BITS) - 1)).drop("_place")


def assign_sequential_ids(df: DataFrame, order_col: str | list[Column], start_after: int, id_col: str = "id",
                          buckets: int | None = None,
                          persist: Callable[[DataFrame, str], DataFrame] = checkpointed) -> DataFrame:
    """Number rows ``start_after + 1, + 2, ...`` in ascending ``order_col`` (unique), or in the order of sort columns.

    There is no global window. The rows are range-partitioned and sorted (see
    ``range_sorted``), and each partition's rows are shifted by the row count of
    the partitions before it. Only these counts, one row per partition, cross a
    single task. The plan is the same for any number of partitions, and with a
    unique order so are the ids.

    ``start_after`` is the high-water mark, normally the largest id issued so
    far (see ``high_water_mark``); deleted ids are never reused.
    """
    order = [F.col(order_col)] if isinstance(order_col, str) else order_col
    placed = range_sorted(df, order, buckets, f"sorted_for_{id_col}", persist)
    counts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = placed.join(F.broadcast(offsets), "_part", "inner")
    new_id = F.lit(int(start_after)).cast("bigint") + F.col("_offset") + F.col("_pos") + 1
    return numbered.withColumn(id_col, new_id.cast("bigint")).drop("_part", "_pos", "_offset")


def high_water_mark(table: DataFrame, id_col: str = "id") -> int:
    """Largest id in ``table`` (0 when empty), from one partial aggregate."""
    value = table.agg(F.max(F.col(id_col))).first()[0]
    return int(value or 0)
