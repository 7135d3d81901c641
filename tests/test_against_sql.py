"""Each job against an independent DuckDB statement of what it returns, on
the smallest tables and on the tables with odd rows (NULLs, copies, repeated
keys)."""

import os

import pytest

from tests.compare import duck, rows_equal, spark_rows
from voltaframe.jobs import analytics, analytics_sql, ingest, ingest_sql, readings, readings_sql

TABLES = ["telemetry_raw", "vehicle_registry", "health_checks", "landing_files", "ingest_log", "landing_payloads"]

CASES = {
    "validate_readings": (readings.validate_readings, readings_sql.VALIDATE_READINGS),
    "parse_reading_time": (readings.parse_reading_time, readings_sql.PARSE_READING_TIME),
    "label_operating_state": (readings.label_operating_state, readings_sql.LABEL_OPERATING_STATE),
    "neighbor_readings": (readings.neighbor_readings, readings_sql.NEIGHBOR_READINGS),
    "fill_speed_linear": (readings.fill_speed_linear, readings_sql.FILL_SPEED_LINEAR),
    "fill_signals_hold": (readings.fill_signals_hold, readings_sql.FILL_SIGNALS_HOLD),
    "fill_signals_hold_rows": (readings.fill_signals_hold_rows, readings_sql.FILL_SIGNALS_HOLD_ROWS),
    "fill_by_contract": (readings.fill_by_contract, readings_sql.FILLED_READINGS),
    "quarantine_invalid_readings": (readings.quarantine_invalid_readings, readings_sql.QUARANTINE_INVALID_READINGS),
    "null_invalid_cells": (readings.null_invalid_cells, readings_sql.NULL_INVALID_CELLS),
    "enforce_required_fields": (readings.enforce_required_fields, readings_sql.ENFORCE_REQUIRED_FIELDS),
    "mask_signal_nulls": (readings.mask_signal_nulls, readings_sql.MASK_SIGNAL_NULLS),
    "bound_violation_summary": (readings.bound_violation_summary, readings_sql.BOUND_VIOLATION_SUMMARY),
    "null_rate_by_vehicle_column": (readings.null_rate_by_vehicle_column, readings_sql.NULL_RATE_BY_VEHICLE_COLUMN),
    "dedupe_raw_readings": (readings.dedupe_raw_readings, readings_sql.DEDUPE_RAW_READINGS),
    "conflicting_duplicate_readings": (readings.conflicting_duplicate_readings, readings_sql.CONFLICTING_DUPLICATE_READINGS),
    "clean_telemetry": (readings.clean_telemetry, readings_sql.CLEAN_TELEMETRY),
    "enrich_with_registry": (readings.enrich_with_registry, readings_sql.ENRICH_WITH_REGISTRY),
    "load_registry": (readings.load_registry, readings_sql.LOAD_REGISTRY),
    "registry_duplicate_keys": (readings.registry_duplicate_keys, readings_sql.REGISTRY_DUPLICATE_KEYS),
    "unregistered_vehicle_readings": (readings.unregistered_vehicle_readings, readings_sql.UNREGISTERED_VEHICLE_READINGS),
    "list_pending_files": (ingest.list_pending_files, ingest_sql.LIST_PENDING_FILES),
    "late_file_arrivals": (ingest.late_file_arrivals, ingest_sql.LATE_FILE_ARRIVALS),
    "ingest_lag_by_vehicle": (ingest.ingest_lag_by_vehicle, ingest_sql.INGEST_LAG_BY_VEHICLE),
    "file_inventory_reconcile": (ingest.file_inventory_reconcile, ingest_sql.FILE_INVENTORY_RECONCILE),
}
for _name in [n for n in dir(analytics_sql) if n.isupper() and not n.startswith("_") and n != "W"]:
    _job = getattr(analytics, _name.lower(), None)
    if _job is not None:
        CASES[_name.lower()] = (_job, getattr(analytics_sql, _name))


def _folders(root):
    out = [f"{root}/sf0.001"]
    odd = os.path.join(os.path.dirname(root.rstrip("/")), "odd") if not os.path.isdir(f"{root}/odd") else f"{root}/odd"
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, name):
    job, sql = CASES[name]
    for folder in _folders(data_root):
        got = spark_rows(job(spark, folder))
        cols, expected = duck(folder, sql, TABLES)
        ok, msg = rows_equal(got, expected)
        assert ok, f"{folder}: {msg}"
        assert job(spark, folder).columns == cols
