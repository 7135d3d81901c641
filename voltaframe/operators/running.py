"""Running totals, and the medians and distribution distances built on them.

A window per group would sort a large group in one task. Here rows are spread over
range partitions by group and value, so a group takes as many tasks as it needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltaframe.workspace import run_folder


def running_totals(df: DataFrame, group: str, order: Sequence[str], sums: Sequence[str], partitions: int | None = None) -> DataFrame:
    """``df`` with ``<name>_so_far``, the sum up to and with each row of its group, and
    ``<name>_total``, for each name in ``sums``.

    ``order`` must tell the rows of a group apart. ``group`` may be a struct, in which
    NULL equals NULL. Rows are stored once, because range boundaries are sampled and
    could differ the next time. Each range sums up its own rows; what came before it in
    the group follows from one small row for each group and range.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = run_folder(spark, "running_totals")
    df.repartitionByRange(n, group, *order).withColumn("_range", F.spark_partition_id()).write.parquet(folder)
    rows = spark.read.parquet(folder)
    ranges = rows.groupBy(group, "_range").agg(*[F.sum(s).alias(f"_{s}") for s in sums])
    whole = Window.partitionBy(group)
    before = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = [F.coalesce(F.sum(f"_{s}").over(before), F.lit(0)).alias(f"_{s}_before") for s in sums]
    totals = [F.sum(f"_{s}").over(whole).alias(f"{s}_total") for s in sums]
    out = rows.join(ranges.select(group, "_range", *offsets, *totals), [group, "_range"])
    here = Window.partitionBy(group, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    for s in sums:
        out = out.withColumn(f"{s}_so_far", F.sum(s).over(here) + F.col(f"_{s}_before"))
    return out.drop("_range", *[f"_{s}_before" for s in sums])


def group_medians(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Exact median of ``value`` for each combination of ``keys`` (NULL is one), with the
    number of values, ``n``. The middle two of an even number are averaged; NULL values
    don't count, and a combination without others has no row."""
    counts = df.where(F.col(value).isNotNull()).groupBy(F.struct(*keys).alias("_group"), F.col(value).alias("_value"))
    placed = running_totals(counts.agg(F.count(F.lit(1)).alias("n")), "_group", ["_value"], ["n"])
    # A value covers the places from n_so_far - n + 1 to n_so_far of its group.
    low, high = F.floor((F.col("n_total") + 1) / 2), F.floor(F.col("n_total") / 2) + 1
    last, first = F.col("n_so_far"), F.col("n_so_far") - F.col("n") + 1
    middle = placed.where((last >= low) & (first <= high))
    found = middle.groupBy("_group").agg(
        ((F.min("_value") + F.max("_value")) / 2).alias(value), F.max("n_total").alias("n")
    )
    return found.select("_group.*", value, "n")


def drift_from_week_before(values: DataFrame, name: str, date: str, value: str) -> DataFrame:
    """How far the values of each ``name`` and ``date`` lie from those of the seven dates
    before: the greatest difference between the two shares of values up to any x.

    Dates without values of their own, or without any in the week before, have no row.
    """
    counts = values.where(F.col(value).isNotNull()).groupBy(name, date, value).agg(F.count(F.lit(1)).alias("_n"))
    # A date's values count for itself and for the week after it.
    days = F.explode(F.sequence(F.lit(0), F.lit(7))).alias("_later")
    spread = counts.select(name, date, value, "_n", days)
    group = F.struct(F.col(name), F.date_add(date, F.col("_later")).alias(date)).alias("_group")
    own = F.sum(F.when(F.col("_later") == 0, F.col("_n")).otherwise(0)).alias("own")
    week = F.sum(F.when(F.col("_later") > 0, F.col("_n")).otherwise(0)).alias("week")
    summed = running_totals(spread.groupBy(group, value).agg(own, week), "_group", [value], ["own", "week"])
    shares = summed.where("own_total > 0 and week_total > 0")
    apart = F.abs(F.col("own_so_far") / F.col("own_total") - F.col("week_so_far") / F.col("week_total"))
    found = shares.groupBy("_group").agg(
        F.max("own_total").alias("readings"), F.max("week_total").alias("baseline_readings"), F.max(apart).alias("distance")
    )
    return found.select("_group.*", "readings", "baseline_readings", "distance")
