"""Connected components of a graph whose edges are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import written


def _point_to_smallest(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Hang the neighbours of each node on its smallest neighbour.

    With ``both_ways`` every node moves its larger neighbours, otherwise each
    node moves itself and its smaller ones. Neither step splits a component.
    """
    down = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    if both_ways:
        down = down.unionByName(down.select(F.col("other").alias("node"), F.col("node").alias("other")))
    smallest = down.groupBy("node").agg(F.min("other").alias("low"))
    joined = down.join(smallest, "node")
    if both_ways:
        moved = joined.where("other > node").select(
            F.col("other").alias("a"), F.least("low", "node").alias("b")
        )
    else:
        moved = joined.select(F.col("other").alias("a"), F.col("low").alias("b"))
        moved = moved.unionByName(smallest.select(F.col("node").alias("a"), F.col("low").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``edges`` (``a``, ``b``: long).

    The root is the smallest node of the component. The two kinds of star steps
    alternate until every node hangs on its root and nothing moves. Minima are
    combined before the shuffle, so a node with very many edges is no hot spot.
    """
    stars = edges.where("a <> b").select("a", "b").distinct()
    before = None
    while True:
        stars = written(_point_to_smallest(_point_to_smallest(stars, True), False), "component-stars")
        mark = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before:
            break
        before = mark
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
