"""Connected components of a stored graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaframe.workspace import run_folder


def _stored(frame: DataFrame, folder: str) -> DataFrame:
    frame.write.parquet(folder)
    return frame.sparkSession.read.parquet(folder)


def _hook(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Point the neighbours of every node at the smallest node among them.

    ``edges`` run from the larger node ``a`` to the smaller ``b``. With
    ``both_ways`` the larger neighbours of a node move, else the smaller ones
    and the node itself.
    """
    if both_ways:
        near = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        # Only the moves of larger neighbours are made: each edge is seen from its smaller end.
        moved = edges.join(low.withColumnRenamed("a", "b"), "b").select("a", F.col("low").alias("b"))
    else:
        low = edges.groupBy("a").agg(F.min("b").alias("low"))
        moved = edges.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        moved = moved.unionByName(low.select("a", F.col("low").alias("b")))
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and its ``component`` (smallest node reachable) for every linked
    node but the smallest ones, from links of two columns ``a`` and ``b``.

    Self-links and repeated links have no effect. Every step is stored, so a lost
    executor never repeats earlier steps.
    """
    folder = run_folder(links.sparkSession, "components")
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    edges, before, step = _stored(edges, f"{folder}/0"), None, 0
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before, step = state, step + 1
        edges = _stored(_hook(_hook(edges, True), False), f"{folder}/{step}")
