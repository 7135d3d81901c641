"""Approximate nearest neighbours by inner product over learned partitions.

The nearest-neighbour graph of a sample is cut into partitions of equal size, and
a small classifier learns which partition a vector belongs to. Every vector is
stored in its most probable partition; a query visits several and ranks what it
finds there by exact inner product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltaframe.sources.tables import read_table
from voltaframe.workspace import run_folder

#: Vectors that the partitions are learned on, at most.
SAMPLE = 5000
PARTITIONS = 16
#: Partitions that a query visits. Vectors without any clusters need this many for
#: a recall of 0.9; clustered ones get by with a few.
VISITS = 12
#: Vectors, and queries, that meet in one task at most, on average.
BLOCK = 8000


def usable(vector: Column) -> Column:
    """Not null, empty or all zero, and every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def balanced_parts(vectors: np.ndarray, parts: int, neighbours: int = 10) -> np.ndarray:
    """Cut the neighbour graph in halves again and again, each time at the median
    of the smoothest vector over the graph, so that few edges are cut."""
    close = vectors @ vectors.T
    np.fill_diagonal(close, -np.inf)
    k = min(neighbours, len(vectors) - 1)
    near = np.argpartition(-close, k - 1, axis=1)[:, :k]
    graph = np.zeros(close.shape, dtype=np.float32)
    np.put_along_axis(graph, near, 1, axis=1)
    graph = np.maximum(graph, graph.T)
    part, draws = np.zeros(len(vectors), dtype=np.int64), np.random.default_rng(3)
    for level in range(int(np.log2(parts))):
        for old in range(1 << level):
            rows = np.flatnonzero(part == old)
            own = graph[np.ix_(rows, rows)]
            degree = np.sqrt(own.sum(axis=1) + 1)
            smooth = draws.standard_normal(len(rows)).astype(np.float32)
            for _ in range(60):
                smooth -= degree * (degree @ smooth) / (degree @ degree)
                smooth = (own @ (smooth / degree) + smooth / degree) / degree + smooth
                smooth /= np.linalg.norm(smooth) + 1e-30
            order = np.argsort(smooth / degree, kind="stable")
            part[rows[order[len(rows) // 2 :]]] = old + (1 << level)
    return part


@dataclass(frozen=True)
class Router:
    """A softmax classifier from vectors to partitions."""

    weights: np.ndarray

    def ranked(self, vectors: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` most probable partitions of each vector, best first."""
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return np.argsort(-(unit @ self.weights[:-1] + self.weights[-1]), axis=1, kind="stable")[:, :n]


def fit_router(vectors: np.ndarray, parts: int, steps: int = 200) -> Router:
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    inputs = np.hstack([unit, np.ones((len(unit), 1))])
    wanted = np.eye(parts)[balanced_parts(unit.astype(np.float32), parts)]
    weights, speed = np.zeros((inputs.shape[1], parts)), 0.0
    for _ in range(steps):
        score = inputs @ weights
        chance = np.exp(score - score.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        speed = 0.9 * speed + inputs.T @ (wanted - chance) / len(unit)
        weights = weights + 2.0 * speed
    return Router(weights)


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` nearest rows found for each query row of ``vectors`` (vec_id, embedding).

    Returns ``query_id, rank, vec_id, score``; ties go to the smaller vec_id. A
    row is never its own neighbour. Rows without an id, with an unusable vector,
    or of another length than most, take no part; repeated rows count once.
    """
    spark = vectors.sparkSession
    good = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    good = good.select("vec_id", F.col("embedding").cast("array<double>").alias("v"), is_query.alias("asks"))
    widths = good.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if widths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    good, total = good.where(F.size("v") == widths["width"]), widths["count"]
    sample = good.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("v").toPandas()
    parts = PARTITIONS if len(sample) >= 64 * PARTITIONS else 1
    router = fit_router(np.stack(sample["v"]), parts) if parts > 1 else Router(np.zeros((widths["width"] + 1, 1)))
    visits = min(VISITS, parts)

    def route(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in series:
            yield pd.Series(list(router.ranked(np.stack(batch), visits).astype("int32"))) if len(batch) else batch

    folder = run_folder(spark, "partitioned-vectors")
    good.withColumn("parts", F.pandas_udf(route, "array<int>")("v")).write.parquet(folder)
    routed = spark.read.parquet(folder)
    blocks = 1 + total // (parts * BLOCK)
    asking = 1 + routed.where("asks").count() * visits // (parts * BLOCK)

    def dealt(n: int, salt: str) -> Column:
        return F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    stored = routed.select("vec_id", "v", F.col("parts")[0].alias("part"), dealt(blocks, "stored").alias("x"), every(asking).alias("y"))
    queries = routed.where("asks").select("vec_id", "v", F.explode("parts").alias("part"), dealt(asking, "asking").alias("y"))
    queries = queries.select("vec_id", "v", "part", every(blocks).alias("x"), "y")

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(held):
            held = held.drop_duplicates("vec_id").sort_values("vec_id")
            ids, matrix = held["vec_id"].to_numpy(), np.stack(held["v"])
            for query, vector in zip(asked["vec_id"], asked["v"], strict=True):
                score = matrix @ vector
                score[ids == query] = -np.inf
                least = np.partition(score, -k)[-k] if len(score) > k else -np.inf
                at = np.flatnonzero((score >= least) & (ids != query))
                at = at[np.argsort(-score[at], kind="stable")][:k]
                found.append(pd.DataFrame({"query_id": query, "vec_id": ids[at], "score": score[at]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    keys = ["part", "x", "y"]
    pairs = queries.groupBy(keys).cogroup(stored.groupBy(keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = pairs.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
