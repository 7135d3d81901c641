"""Fleet snapshots and summaries over filled readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaframe.functions.stats import correlation
from voltaframe.operators.readings import READINGS
from voltaframe.operators.registry import fits_broadcast, load_registry, typed_registry
from voltaframe.operators.series import SeriesSpec


def latest_state(filled: DataFrame, spec: SeriesSpec = READINGS) -> DataFrame:
    """Each vehicle's last reading in series order plus its last known position.

    ``max_by`` over the series position is a mergeable aggregate: partial
    results per task are combined, so the busiest vehicle costs no more than
    any other.
    """
    ordk = spec.order_struct()
    last = F.struct(
        F.col(spec.time).alias("timestamp"),
        "speed_kmh",
        "battery_soc_percent",
        "battery_temp_celsius",
        "vehicle_status",
    )
    has_pos = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    pos = F.struct(F.col("latitude"), F.col("longitude"), F.col(spec.time).alias("t"))
    agg = filled.groupBy(spec.key).agg(
        F.max_by(last, ordk).alias("_l"), F.max_by(pos, F.when(has_pos, ordk)).alias("_p")
    )
    return agg.select(
        spec.key,
        "_l.*",
        F.col("_p.latitude").alias("last_latitude"),
        F.col("_p.longitude").alias("last_longitude"),
        F.col("_p.t").alias("position_time"),
    )


def pack_energy_remaining(latest: DataFrame, registry: DataFrame) -> DataFrame:
    """Remaining pack energy from the latest state of charge and the registered
    capacity (only when the vehicle's entries agree on one capacity)."""
    reg = typed_registry(registry).filter(F.col("vehicle_id").isNotNull())
    cap = reg.groupBy("vehicle_id").agg(
        F.count_distinct("battery_capacity").alias("_n"), F.max("battery_capacity").alias("_c")
    )
    cap = cap.select("vehicle_id", F.when(F.col("_n") == 1, F.col("_c")).alias("capacity_kwh"))
    out = latest.select("vehicle_id", F.col("battery_soc_percent").alias("soc")).join(cap, "vehicle_id")
    return out.withColumn("energy_kwh", F.col("soc") / 100 * F.col("capacity_kwh"))


def rollup_by_pack(filled: DataFrame, registry: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """Readings, vehicles and mean temperature by chemistry and form factor,
    with subtotals per chemistry and a grand total (``rollup``). The registry
    is broadcast when it passes the size check."""
    reg = load_registry(registry).select("vehicle_id", "battery_type", "form_factor")
    if broadcast is None:
        broadcast = fits_broadcast(reg)
    joined = filled.select("vehicle_id", "battery_temp_celsius").join(
        F.broadcast(reg) if broadcast else reg, "vehicle_id"
    )
    out = joined.rollup("battery_type", "form_factor").agg(
        F.grouping_id().alias("_g"),
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("vehicle_id").alias("vehicles"),
        F.avg("battery_temp_celsius").alias("avg_temp"),
    )
    level = F.when(F.col("_g") == 0, 2).when(F.col("_g") == 1, 1).otherwise(0).cast("int")
    return out.select(level.alias("level"), "battery_type", "form_factor", "readings", "vehicles", "avg_temp")


def geo_grid_density(filled: DataFrame, cell_deg: float = 0.01) -> DataFrame:
    lat, lon = F.col("latitude"), F.col("longitude")
    pos = filled.filter(lat.isNotNull() & lon.isNotNull() & ~((lat == 0) & (lon == 0)))
    scale = round(1 / cell_deg)
    return pos.groupBy(
        F.floor(lat * scale).cast("long").alias("lat_cell"), F.floor(lon * scale).cast("long").alias("lon_cell")
    ).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("vehicle_id").alias("vehicles"),
        F.count(F.when(F.col("vehicle_status") == "driving", 1)).alias("driving"),
    )


def speed_histogram(filled: DataFrame, width: int = 10) -> DataFrame:
    s = F.col("speed_kmh")
    return filled.filter(s.isNotNull()).groupBy(
        "vehicle_status", (F.floor(s / width) * width).cast("int").alias("bin_start")
    ).agg(F.count(F.lit(1)).alias("readings"))


def status_counts_hourly(filled: DataFrame, spec: SeriesSpec = READINGS) -> DataFrame:
    return filled.groupBy(F.date_trunc("hour", F.col(spec.time)).alias("hour"), "vehicle_status").agg(
        F.count(F.lit(1)).alias("readings"), F.count_distinct("vehicle_id").alias("vehicles")
    )


def resample_minute(filled: DataFrame, spec: SeriesSpec = READINGS) -> DataFrame:
    return filled.groupBy(spec.key, F.date_trunc("minute", F.col(spec.time)).alias("minute")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("speed_kmh").alias("speed_avg"),
        F.max("speed_kmh").alias("speed_max"),
        F.min("battery_soc_percent").alias("soc_min"),
        F.max("battery_soc_percent").alias("soc_max"),
        F.avg("battery_temp_celsius").alias("temp_avg"),
    )


def health_features(filled: DataFrame, checks: DataFrame) -> DataFrame:
    """Per-check usage features: statistics of all filled readings of the
    check's vehicle. Readings are reduced to one row per vehicle first, so the
    join with the checks only sees that small table."""
    per = filled.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("battery_temp_celsius").alias("avg_temp"),
        F.max("battery_temp_celsius").alias("max_temp"),
        F.avg(F.abs("battery_current")).alias("mean_abs_current"),
        F.avg("battery_voltage").alias("avg_voltage"),
        F.count(F.when(F.col("vehicle_status") == "driving", 1)).alias("_driving"),
    )
    out = checks.select("check_id", "vehicle_id", "odometer_km", "soh_percent").join(per, "vehicle_id", "left")
    readings = F.coalesce(F.col("readings"), F.lit(0)).cast("long")
    return out.select(
        "check_id",
        "vehicle_id",
        readings.alias("readings"),
        "avg_temp",
        "max_temp",
        "mean_abs_current",
        "avg_voltage",
        F.when(readings > 0, F.col("_driving") / readings).alias("share_driving"),
        "odometer_km",
        "soh_percent",
    )


def voltage_soc_correlation(rows: DataFrame, min_rows: int = 3) -> DataFrame:
    v, s = F.col("battery_voltage"), F.col("battery_soc_percent")
    both = rows.filter(v.isNotNull() & s.isNotNull())
    agg = both.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("n"),
        correlation(v, s).alias("pearson_r"),
    )
    return agg.filter(F.col("n") >= min_rows)


def health_trend(checks: DataFrame) -> DataFrame:
    """Least-squares trend of measured state of health over time, per vehicle."""
    c = checks.filter(F.col("soh_percent").isNotNull())
    x = F.unix_micros(F.col("checked_at")) / F.lit(86_400_000_000)
    y = F.col("soh_percent")
    agg = c.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("checks"),
        F.count_distinct("checked_at").alias("_times"),
        F.covar_pop(x, y).alias("_cov"),
        F.var_pop(x).alias("_var"),
        F.max_by(y, F.struct("checked_at", "check_id")).alias("last_soh"),
    )
    return agg.filter((F.col("checks") >= 2) & (F.col("_times") >= 2)).select(
        "vehicle_id", "checks", (F.col("_cov") / F.col("_var") * 365).alias("slope_per_year"), "last_soh"
    )
