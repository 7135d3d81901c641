"""Ranking without funnelling a whole table or group through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltaframe.workspace import run_folder


def global_rank(df: DataFrame, value: str, partitions: int | None = None) -> DataFrame:
    """Competition rank by ``value`` descending (1 + rows strictly larger),
    plus ``_total``, the sum of ``value`` over all rows.

    Rows are range-partitioned on the value, so equal values share a partition
    and partitions hold consecutive value ranges. Each partition ranks locally;
    the offset of a partition is the row count of all partitions holding larger
    values, computed from one small row per partition. The partitioned rows are
    stored once and read by both steps: boundaries are sampled, so partitioning
    twice could put a value in different partitions.
    """
    n = partitions or max(1, df.sparkSession.sparkContext.defaultParallelism)
    ranged = df.repartitionByRange(n, F.col(value).desc()).withColumn("_pid", F.spark_partition_id())
    folder = run_folder(df.sparkSession, "ranges")
    ranged.write.parquet(folder)
    ranged = df.sparkSession.read.parquet(folder)
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_s"))
    everything = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_pid",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_s").over(everything).alias("_total"),
    )
    local = ranged.withColumn("_local", F.rank().over(Window.partitionBy("_pid").orderBy(F.col(value).desc())))
    # One row per range partition: a fixed, small size, safe to broadcast.
    out = local.join(F.broadcast(offsets), "_pid")
    return out.withColumn("rank", (F.col("_local") + F.col("_offset")).cast("int")).drop("_pid", "_local", "_offset")


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, spread: str, salts: int = 64
) -> DataFrame:
    """The first ``k`` rows of each group by ``order`` (which must be a total
    order), numbered 1..k in ``rank``.

    Two stages: rows are first ranked within (group, salt), where the salt is a
    hash of the ``spread`` column, keeping k per salt; the final ranking sees
    at most ``salts * k`` rows per group, however large the group is.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(spread)), F.lit(salts)))
    w1 = Window.partitionBy(*group, "_salt").orderBy(*order)
    pre = salted.withColumn("_r", F.row_number().over(w1)).filter(F.col("_r") <= k)
    w2 = Window.partitionBy(*group).orderBy(*order)
    return pre.withColumn("rank", F.row_number().over(w2)).filter(F.col("rank") <= k).drop("_salt", "_r")
