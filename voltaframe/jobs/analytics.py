"""Jobs over filled readings: trips, charging, energy, distance, fleet views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaframe.functions.time import parse_utc_time
from voltaframe.jobs.readings import _raw, filled, filled_stage
from voltaframe.operators import daily, fleet, quality, readings, resample, series, sessions
from voltaframe.operators.asof import last_before
from voltaframe.operators.ranking import global_rank, top_k_per_group
from voltaframe.operators.sampling import stratified_sample
from voltaframe.operators.series import _T
from voltaframe.sources.tables import read_table
from voltaframe.workspace import pin_utc

# The pair integrals need only the next reading's time and speed.
DAILY_FIELDS = [_T, "speed_kmh"]


def drive_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.drive_sessions(filled_stage(spark, data_dir)).select(
        "vehicle_id", "start_time", "end_time", "readings", "duration_s", "max_speed", "distance_km",
        "soc_start", "soc_end",
    )


def charging_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.charging_sessions(filled_stage(spark, data_dir)).select(
        "vehicle_id", "start_time", "end_time", "readings", "soc_start", "soc_end", "energy_kwh"
    )


def temperature_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.temperature_excursions(filled_stage(spark, data_dir)).select(
        "vehicle_id", "start_time", "end_time", "readings", "max_temp"
    )


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = readings.series_rows(_raw(spark, data_dir))
    rows = series.materialize(rows, readings.READINGS, series.stored_parts(rows))
    parts = [sessions.stuck_runs(rows, c) for c in ("battery_voltage", "battery_soc_percent", "battery_temp_celsius")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sensor_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.sensor_gaps(readings.series_rows(_raw(spark, data_dir)))


def _paired(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.with_next(filled_stage(spark, data_dir), DAILY_FIELDS)


def distance_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.distance_daily(_paired(spark, data_dir))


def energy_throughput_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.energy_daily(_paired(spark, data_dir))


def status_time_per_vehicle_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.status_time(_paired(spark, data_dir))


def gps_distance_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.gps_distance_daily(daily.position_pairs(filled_stage(spark, data_dir)))


def gps_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.gps_jumps(daily.position_pairs(filled_stage(spark, data_dir))).select(
        "vehicle_id", "source_file", "record_index", "from_time", "to_time", "distance_km", "implied_kmh"
    )


def vehicle_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per vehicle and UTC day of filled readings: the daily integrals
    from one aggregation over the paired readings, and the day's count of
    records dropped by validation."""
    raw = _raw(spark, data_dir)
    paired = daily.with_next(filled_stage(spark, data_dir), DAILY_FIELDS)
    key = ["vehicle_id", "reading_date"]
    report = daily.daily_report(paired)
    # Copies are identical rows, so filtering before de-duplication gives the
    # same rows while only the dropped ones are shuffled.
    dropped = (
        quality.distinct_records(quality.quarantine(raw))
        .select("vehicle_id", F.to_date(parse_utc_time("timestamp")).alias("reading_date"))
        .filter(F.col("vehicle_id").isNotNull() & F.col("reading_date").isNotNull())
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("dropped_rows"))
    )
    out = report.join(dropped, key, "left")
    return out.select(
        *key, "readings", "distance_km", "charged_kwh", "discharged_kwh", "driving_s", "max_temp", "min_soc",
        F.coalesce("dropped_rows", F.lit(0)).cast("long").alias("dropped_rows"),
    )


def fleet_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    r = vehicle_daily_report(spark, data_dir)
    out = r.groupBy("reading_date").agg(
        F.count(F.lit(1)).alias("active_vehicles"),
        F.sum("readings").alias("readings"),
        F.sum("distance_km").alias("distance_km"),
        F.sum("charged_kwh").alias("charged_kwh"),
        F.sum("discharged_kwh").alias("discharged_kwh"),
        F.sum("dropped_rows").alias("dropped_rows"),
    )
    total = F.col("readings") + F.col("dropped_rows")
    return out.withColumn("drop_share", F.when(total > 0, F.col("dropped_rows") / total))


def rank_vehicles_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    totals = distance_daily(spark, data_dir).groupBy("vehicle_id").agg(F.sum("distance_km").alias("total_km"))
    ranked = global_rank(totals, "total_km")
    return ranked.select(
        "vehicle_id", "total_km", "rank",
        F.when(F.col("_total") != 0, F.col("total_km") / F.col("_total")).alias("pct_of_fleet"),
    )


def top_hottest_vehicles_daily(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    f = filled(spark, data_dir).filter(F.col("battery_temp_celsius").isNotNull())
    per = f.groupBy(F.to_date("event_time").alias("reading_date"), "vehicle_id").agg(
        F.max("battery_temp_celsius").alias("max_temp")
    )
    top = top_k_per_group(per, ["reading_date"], [F.col("max_temp").desc(), F.col("vehicle_id").asc()], k, "vehicle_id")
    return top.select("reading_date", F.col("rank").cast("int").alias("rank"), "vehicle_id", "max_temp")


def fleet_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.latest_state(filled(spark, data_dir))


def pack_energy_remaining(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = fleet.latest_state(filled(spark, data_dir))
    return fleet.pack_energy_remaining(latest, read_table(spark, data_dir, "vehicle_registry")).select(
        "vehicle_id", "soc", "capacity_kwh", "energy_kwh"
    )


def fleet_rollup_by_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.rollup_by_pack(filled(spark, data_dir), read_table(spark, data_dir, "vehicle_registry"))


def geo_grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.geo_grid_density(filled(spark, data_dir))


def speed_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.speed_histogram(filled(spark, data_dir))


def status_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.status_counts_hourly(filled(spark, data_dir))


def resample_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.resample_minute(filled(spark, data_dir))


def rolling_speed_mean_5min(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = readings.series_rows(_raw(spark, data_dir))
    out = resample.rolling_mean(readings.fill_readings(rows), "speed_kmh", 300, parts=series.stored_parts(rows))
    return out.select(
        "source_file", "record_index", "vehicle_id", F.col(_T).alias("unix_timestamp"),
        F.col("_mean").alias("speed_mean_5min"), F.col("_count").alias("speed_count_5min"),
    )


def soc_rate_of_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return resample.soc_rate(filled_stage(spark, data_dir))


def regular_grid_hold(spark: SparkSession, data_dir: str) -> DataFrame:
    return resample.regular_grid_hold(filled_stage(spark, data_dir))


def _health_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    pin_utc(spark)
    return read_table(spark, data_dir, "health_checks")


def soc_at_health_check(spark: SparkSession, data_dir: str) -> DataFrame:
    f = filled_stage(spark, data_dir)
    checks = _health_checks(spark, data_dir).select("check_id", "vehicle_id", "checked_at")
    out = last_before(
        f, checks, "vehicle_id", "event_time", "checked_at",
        ["battery_soc_percent", "battery_voltage", "battery_temp_celsius"],
        ["source_file", "record_index"],
    )
    return out.select(
        "check_id", "vehicle_id", "checked_at",
        F.col("_asof._time").alias("reading_time"),
        F.col("_asof.battery_soc_percent").alias("battery_soc_percent"),
        F.col("_asof.battery_voltage").alias("battery_voltage"),
        F.col("_asof.battery_temp_celsius").alias("battery_temp_celsius"),
        (F.unix_seconds("checked_at") - F.unix_seconds("_asof._time")).alias("age_s"),
    )


def health_check_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.health_features(filled(spark, data_dir), _health_checks(spark, data_dir))


def health_trend_per_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.health_trend(_health_checks(spark, data_dir))


def voltage_soc_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.voltage_soc_correlation(readings.series_rows(_raw(spark, data_dir)))


def approx_speed_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of filled speed per vehicle from a
    mergeable quantile sketch (rank error about 1/accuracy of n)."""
    f = filled(spark, data_dir).filter(F.col("speed_kmh").isNotNull())
    q = F.percentile_approx("speed_kmh", [0.5, 0.9, 0.99], accuracy)
    out = f.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("vehicle_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def approx_active_vehicles_hourly(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Distinct vehicles per UTC hour from HyperLogLog sketches (exact for small
    counts, about 1% relative error for large ones)."""
    rows = readings.series_rows(_raw(spark, data_dir))
    out = rows.groupBy(F.date_trunc("hour", "event_time").alias("hour")).agg(
        F.hll_sketch_agg("vehicle_id", lg_k).alias("_s"), F.count(F.lit(1)).alias("readings")
    )
    return out.select("hour", F.hll_sketch_estimate("_s").alias("active_vehicles"), "readings")


def sample_readings_per_vehicle(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                                seed: str = "0") -> DataFrame:
    rows = readings.series_rows(_raw(spark, data_dir))
    picked = stratified_sample(rows, "vehicle_id", fraction, seed, ["source_file", "record_index"])
    return picked.select("source_file", "record_index", "vehicle_id", "timestamp", "speed_kmh",
                         "battery_soc_percent")

