"""Episodes in a vehicle's series: trips, charging sessions, hot periods,
frozen sensors and reporting gaps.

All are gaps-and-islands problems solved with :func:`series.with_runs`, which
labels runs across time buckets, followed by a group-by on the run label. The
group-by uses only mergeable aggregates (count, min/max, min_by/max_by, sum),
so a long run of the busiest vehicle is combined map-side, never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaframe.operators import series
from voltaframe.operators.readings import READINGS
from voltaframe.operators.series import _T, SeriesSpec

RUN = "_run"


def _first_last_non_null(col: str, spec: SeriesSpec):
    ordk = spec.order_struct()
    known = F.when(F.col(col).isNotNull(), ordk)
    return F.min_by(F.col(col), known), F.max_by(F.col(col), known)


def _within_run(next_col: str, max_gap_s: int):
    """True when the next row continues the same run."""
    n = F.col(next_col)
    return n.isNotNull() & n["__m"] & ((n[_T] - F.col(_T)) <= max_gap_s)


def drive_sessions(filled: DataFrame, max_gap_s: int = 300, spec: SeriesSpec = READINGS) -> DataFrame:
    """Trips: maximal runs of readings with filled speed above 1 km/h, each
    next reading at most ``max_gap_s`` later."""
    runs = series.with_runs(
        filled,
        spec,
        member=F.col("speed_kmh") > 1,
        breaks=lambda p: (F.col(_T) - p[_T]) > max_gap_s,
        fields=["speed_kmh"],
        next="_n",
    ).filter(F.col(RUN).isNotNull())
    pair = F.when(
        _within_run("_n", max_gap_s),
        (F.col("_n")[_T] - F.col(_T)) / 3600 * (F.col("speed_kmh") + F.col("_n.speed_kmh")) / 2,
    )
    soc_first, soc_last = _first_last_non_null("battery_soc_percent", spec)
    out = runs.groupBy(spec.key, RUN).agg(
        F.min(spec.time).alias("start_time"),
        F.max(spec.time).alias("end_time"),
        F.count(F.lit(1)).alias("readings"),
        (F.max(_T) - F.min(_T)).alias("duration_s"),
        F.max("speed_kmh").alias("max_speed"),
        F.coalesce(F.sum(pair), F.lit(0.0)).alias("distance_km"),
        soc_first.alias("soc_start"),
        soc_last.alias("soc_end"),
    )
    return out.drop(RUN)


def charging_sessions(filled: DataFrame, max_gap_s: int = 300, spec: SeriesSpec = READINGS) -> DataFrame:
    """Maximal runs of 'charging' readings; energy from the earlier reading's
    filled voltage and current over each consecutive pair (NULLs add 0)."""
    runs = series.with_runs(
        filled,
        spec,
        member=F.col("vehicle_status") == "charging",
        breaks=lambda p: (F.col(_T) - p[_T]) > max_gap_s,
        next="_n",
    ).filter(F.col(RUN).isNotNull())
    energy = F.when(
        _within_run("_n", max_gap_s),
        F.coalesce(
            F.col("battery_voltage") * F.col("battery_current") * (F.col("_n")[_T] - F.col(_T)) / 3_600_000,
            F.lit(0.0),
        ),
    )
    soc_first, soc_last = _first_last_non_null("battery_soc_percent", spec)
    out = runs.groupBy(spec.key, RUN).agg(
        F.min(spec.time).alias("start_time"),
        F.max(spec.time).alias("end_time"),
        F.count(F.lit(1)).alias("readings"),
        soc_first.alias("soc_start"),
        soc_last.alias("soc_end"),
        F.coalesce(F.sum(energy), F.lit(0.0)).alias("energy_kwh"),
    )
    return out.drop(RUN)


def temperature_excursions(
    filled: DataFrame, threshold: float = 35.0, max_gap_s: int = 300, spec: SeriesSpec = READINGS
) -> DataFrame:
    """Maximal runs of readings with filled pack temperature above ``threshold``."""
    runs = series.with_runs(
        filled,
        spec,
        member=F.col("battery_temp_celsius") > threshold,
        breaks=lambda p: (F.col(_T) - p[_T]) > max_gap_s,
    ).filter(F.col(RUN).isNotNull())
    out = runs.groupBy(spec.key, RUN).agg(
        F.min(spec.time).alias("start_time"),
        F.max(spec.time).alias("end_time"),
        F.count(F.lit(1)).alias("readings"),
        F.max("battery_temp_celsius").alias("max_temp"),
    )
    return out.drop(RUN)


def stuck_runs(rows: DataFrame, column: str, min_rows: int = 20, spec: SeriesSpec = READINGS) -> DataFrame:
    """Runs of at least ``min_rows`` consecutive non-NULL, exactly equal values
    of ``column`` (rows where it is NULL are skipped, not run breakers)."""
    kept = rows.filter(F.col(column).isNotNull())
    runs = series.with_runs(
        kept,
        spec,
        member=F.lit(True),
        breaks=lambda p: p[column] != F.col(column),
        fields=[column],
    )
    out = runs.groupBy(spec.key, RUN).agg(
        F.first(column).alias("value"),
        F.count(F.lit(1)).alias("run_rows"),
        F.min(spec.time).alias("start_time"),
        F.max(spec.time).alias("end_time"),
    )
    return out.filter(F.col("run_rows") >= min_rows).select(
        spec.key,
        F.lit(column).alias("column_name"),
        F.col(f"{RUN}.source_file").alias("start_source_file"),
        F.col(f"{RUN}.record_index").alias("start_record_index"),
        "value",
        "run_rows",
        "start_time",
        "end_time",
    )


def sensor_gaps(rows: DataFrame, min_gap_s: int = 60, spec: SeriesSpec = READINGS) -> DataFrame:
    """Periods longer than ``min_gap_s`` between consecutive distinct reading
    seconds of a vehicle. Only the last row of a second sees a later second
    next, so each gap is reported once."""
    nb = series.with_neighbors(rows, spec, [_T], prev="_p", next="_n")
    gap = F.col("_n")[_T] - F.col(_T)
    return nb.filter(gap > min_gap_s).select(
        spec.key,
        F.timestamp_seconds(F.col(_T)).alias("gap_start"),
        F.timestamp_seconds(F.col("_n")[_T]).alias("gap_end"),
        gap.alias("gap_s"),
    )
