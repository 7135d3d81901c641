"""Time-based windows over filled readings: rolling means, rates, regular grids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltaframe.operators import series
from voltaframe.operators.readings import READINGS
from voltaframe.operators.series import _T, SeriesSpec


def rolling_mean(filled: DataFrame, column: str, seconds: int, spec: SeriesSpec = READINGS,
                 parts: int | None = None) -> DataFrame:
    """Mean and count of non-NULL ``column`` over the preceding ``seconds``
    (rows of equal second included), per vehicle.

    Rows are bucketed by time (buckets much wider than the frame) and the
    range window runs per (vehicle, bucket); the rows of the last ``seconds``
    of each bucket are copied into the next bucket as context, so every frame
    is complete while no vehicle's rows meet in one task. Large tables need ``parts``
    partitions (see ``series.stored_parts``) to keep tasks small.
    """
    width = max(3600, 8 * seconds)
    rb = F.floor(F.col(_T) / width)
    base = filled.select(spec.key, _T, "source_file", "record_index", column).withColumn("_rb", rb)
    own = base.withColumn("_own", F.lit(True))
    edge = F.col(_T) - F.col("_rb") * width >= width - seconds
    context = base.filter(edge).withColumn("_rb", F.col("_rb") + 1).withColumn("_own", F.lit(False))
    both = own.unionByName(context)
    if parts:
        both = both.repartition(parts, spec.key, "_rb")
    w = Window.partitionBy(spec.key, "_rb").orderBy(F.col(_T)).rangeBetween(-seconds, 0)
    out = both.select(
        "*",
        F.avg(column).over(w).alias("_mean"),
        F.count(column).over(w).alias("_count"),
    ).filter(F.col("_own"))
    return out.drop("_rb")


def soc_rate(filled: DataFrame, spec: SeriesSpec = READINGS) -> DataFrame:
    """State-of-charge change in percent per hour against the previous reading."""
    nb = series.with_neighbors(filled, spec, [_T, "battery_soc_percent"], prev="_p", next="_n")
    p = F.col("_p")
    ok = p.isNotNull() & F.col("battery_soc_percent").isNotNull() & p["battery_soc_percent"].isNotNull() & (
        F.col(_T) > p[_T]
    )
    rate = F.when(ok, (F.col("battery_soc_percent") - p["battery_soc_percent"]) * 3600 / (F.col(_T) - p[_T]))
    return nb.select("source_file", "record_index", spec.key, F.col(_T).alias("unix_timestamp"),
                     rate.alias("soc_rate_per_hour"))


def regular_grid_hold(filled: DataFrame, step_s: int = 10, max_age_s: int = 600,
                      spec: SeriesSpec = READINGS) -> DataFrame:
    """Upsample onto grid points every ``step_s`` seconds, each taking the
    latest reading at or before it if that is under ``max_age_s`` old.

    A reading is the latest one for the grid points from its own second up to
    just before the next reading's second (none if the next reading shares its
    second), capped by the age limit; those points are generated with
    ``sequence`` and exploded, so each reading emits at most
    ``max_age_s / step_s`` rows and no reading is compared with another.
    """
    nb = series.with_neighbors(filled, spec, [_T], prev="_p", next="_n")
    t = F.col(_T)
    first = F.ceil(t / step_s) * step_s
    limit = t + (max_age_s - 1)
    last = F.when(F.col("_n").isNull(), limit).otherwise(F.least(F.col("_n")[_T] - 1, limit))
    last = F.floor(last / step_s) * step_s
    rows = nb.filter(last >= first).select(
        spec.key,
        t.alias("_rt"),
        "speed_kmh",
        "battery_soc_percent",
        "vehicle_status",
        F.explode(F.sequence(first.cast("long"), last.cast("long"), F.lit(step_s).cast("long"))).alias("_g"),
    )
    return rows.select(
        spec.key,
        F.timestamp_seconds(F.col("_g")).alias("grid_time"),
        "speed_kmh",
        "battery_soc_percent",
        "vehicle_status",
        (F.col("_g") - F.col("_rt")).alias("age_s"),
    )
