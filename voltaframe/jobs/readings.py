"""Jobs over raw readings: validation, quality profiles, time parsing, fills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaframe.contract import HOLD_SIGNALS, RAW_COLUMNS, VEHICLE_CONTRACT
from voltaframe.functions.status import operating_state
from voltaframe.functions.time import parse_utc_time
from voltaframe.operators import quality, readings, registry, series
from voltaframe.operators.readings import READINGS
from voltaframe.plans import clean as clean_plan
from voltaframe.sources.tables import read_table
from voltaframe.workspace import pin_utc, run_folder


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    pin_utc(spark)
    return read_table(spark, data_dir, "telemetry_raw")


def validate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose every signal is NULL or within its inclusive bounds."""
    return quality.validate(_raw(spark, data_dir)).select(*RAW_COLUMNS)


def quarantine_invalid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw records that validation drops, with the broken fields;
    written to a quarantine table, which is returned."""
    # Copies are identical rows, so filtering before de-duplication gives the
    # same rows while only the dropped ones are shuffled.
    rows = quality.distinct_records(quality.quarantine(_raw(spark, data_dir)))
    out = rows.select("source_file", "record_index", "vehicle_id", "timestamp", "failed_fields")
    target = run_folder(spark, "quarantine_invalid_readings")
    out.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def null_invalid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = quality.null_invalid_cells(quality.distinct_records(_raw(spark, data_dir)))
    return rows.select("source_file", "record_index", *VEHICLE_CONTRACT.names)


def enforce_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = quality.missing_required(quality.distinct_records(_raw(spark, data_dir)))
    return rows.select("source_file", "record_index", "missing_fields")


def mask_signal_nulls(spark: SparkSession, data_dir: str, p: float = 0.1, seed: str = "0") -> DataFrame:
    rows = quality.mask_nulls(quality.distinct_records(_raw(spark, data_dir)), p=p, seed=seed)
    return rows.select("source_file", "record_index", *VEHICLE_CONTRACT.names)


def bound_violation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.bound_violation_summary(quality.distinct_records(_raw(spark, data_dir)))


def null_rate_by_vehicle_column(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_rates(quality.distinct_records(_raw(spark, data_dir)))


def dedupe_raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dedupe_readings(_raw(spark, data_dir))


def conflicting_duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = readings.with_event_time(quality.distinct_records(_raw(spark, data_dir)))
    return quality.conflicting_duplicates(rows)


def parse_reading_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed UTC time and whole epoch seconds per distinct record."""
    rows = quality.distinct_records(_raw(spark, data_dir))
    ts = parse_utc_time("timestamp")
    return rows.select(
        "source_file",
        "record_index",
        ts.alias("timestamp"),
        F.unix_seconds(ts).alias("unix_timestamp"),
        ts.isNotNull().alias("parse_ok"),
    )


def label_operating_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """State label of every distinct raw record, unvalidated, so faults show."""
    rows = quality.distinct_records(_raw(spark, data_dir))
    return rows.select("source_file", "record_index", operating_state().alias("vehicle_status"))


def neighbor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = readings.series_rows(_raw(spark, data_dir))
    out = series.with_neighbors(rows, READINGS, ["_t", "speed_kmh"], prev="p", next="n")
    return out.select(
        "source_file",
        "record_index",
        "vehicle_id",
        F.col("_t").alias("t"),
        F.col("p.speed_kmh").alias("prev_speed"),
        F.col("p._t").alias("prev_t"),
        F.col("n.speed_kmh").alias("next_speed"),
        F.col("n._t").alias("next_t"),
    )


def fill_speed_linear(spark: SparkSession, data_dir: str, limit_s: int = 10) -> DataFrame:
    rows = readings.series_rows(_raw(spark, data_dir))
    out = series.fill(rows, READINGS, linear=["speed_kmh"], limit_s=limit_s, kinds=True)
    return out.select(
        "source_file",
        "record_index",
        "vehicle_id",
        F.col("_t").alias("t"),
        "speed_kmh",
        F.col("speed_kmh_fill_kind").alias("fill_kind"),
    )


def _hold_job(spark: SparkSession, data_dir: str, ties: str) -> DataFrame:
    rows = readings.series_rows(_raw(spark, data_dir))
    out = series.with_hold(rows, READINGS, HOLD_SIGNALS, ties=ties)
    return out.select("source_file", "record_index", "vehicle_id", *HOLD_SIGNALS)


def fill_signals_hold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold the battery signals forward; rows with equal time are one instant."""
    return _hold_job(spark, data_dir, "peers")


def fill_signals_hold_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold the battery signals forward without replacing measured values."""
    return _hold_job(spark, data_dir, "rows")


def filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Internal form of the filled readings (keeps the series partitioning)."""
    return readings.filled_readings(_raw(spark, data_dir))


def filled_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The filled readings checkpointed, for jobs that run further series
    windows on them (each of which reads its input twice)."""
    rows = readings.series_rows(_raw(spark, data_dir))
    return series.materialize(readings.fill_readings(rows), readings.READINGS, series.stored_parts(rows))


def fill_by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.public_filled(filled(spark, data_dir))


def fill_linear_across_runs(spark: SparkSession, data_dir: str, max_gap_s: int = 60) -> DataFrame:
    rows = readings.series_rows(_raw(spark, data_dir))
    out = series.fill_across_runs(rows, READINGS, "speed_kmh", max_gap_s)
    return out.select("source_file", "record_index", "vehicle_id", F.col("_t").alias("t"), "speed_kmh")


def clean_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the cleaned table in full (plus the time quarantine) and return it."""
    raw = _raw(spark, data_dir)
    reg = read_table(spark, data_dir, "vehicle_registry")
    base = run_folder(spark, "clean_telemetry")
    return clean_plan.write_clean(spark, raw, reg, f"{base}/cleaned", f"{base}/quarantine_time")


def enrich_with_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    reg = read_table(spark, data_dir, "vehicle_registry")
    return registry.enrich(raw, reg).select(*RAW_COLUMNS, *registry.REGISTRY_COLUMNS[1:])


def load_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    pin_utc(spark)
    return registry.load_registry(read_table(spark, data_dir, "vehicle_registry"))


def registry_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    pin_utc(spark)
    return registry.duplicate_keys(read_table(spark, data_dir, "vehicle_registry"))


def unregistered_vehicle_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = readings.with_event_time(quality.distinct_records(_raw(spark, data_dir)))
    return registry.unregistered_keys(rows, read_table(spark, data_dir, "vehicle_registry"))
