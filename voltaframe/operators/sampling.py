"""Exact-size, repeatable stratified sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaframe.functions.hashing import uniform_from_md5
from voltaframe.operators.registry import fits_broadcast
from voltaframe.operators.running import running_totals


def stratified_sample(
    df: DataFrame, key: str, fraction: float, seed: str, identity: list[str], margin_sd: float = 8.0
) -> DataFrame:
    """Exactly ``max(1, round(fraction * n))`` distinct rows per key, chosen
    uniformly without replacement; the same seed gives the same rows.

    Every row gets a repeatable uniform draw ``u`` (MD5 of the seed and the
    row's ``identity`` columns); a key's sample is its rows with the smallest
    draws. Only rows with ``u`` under a per-key cutoff (the expected quantile plus
    a wide margin) are ranked, over as many tasks as they need. A key with too few rows under its cutoff, which is very unlikely,
    is ranked over all its rows, so the result is always exact.
    """
    u = uniform_from_md5(F.lit(seed), *[F.col(c) for c in identity])
    drawn = df.withColumn("_u", u)
    sizes = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    sizes = sizes.withColumn("_k", F.greatest(F.lit(1), F.round(F.col("_n") * fraction)).cast("long"))
    cutoff = (F.col("_k") + margin_sd * F.sqrt(F.col("_k")) + 10) / F.col("_n")
    sizes = sizes.withColumn("_cut", F.least(F.lit(1.0), cutoff))
    # One row per key: broadcast when the size check passes, so rows of a hot
    # key are not shuffled to one task for this join.
    joined = drawn.join(F.broadcast(sizes) if fits_broadcast(sizes) else sizes, key)
    under = joined.filter(F.col("_u") <= F.col("_cut"))
    found = under.groupBy(key).agg(F.count(F.lit(1)).alias("_c"))
    short = sizes.join(found, key, "left").filter(F.coalesce("_c", F.lit(0)) < F.col("_k"))
    fallback = joined.join(short.select(key), key, "left_semi")
    candidates = under.join(short.select(key), key, "left_anti").unionByName(fallback)
    ranked = running_totals(candidates.withColumn("_one", F.lit(1)), key, ["_u", *identity], ["_one"])
    return ranked.filter(F.col("_one_so_far") <= F.col("_k")).select(df.columns)
