"""Jobs over the landing folder, the ingest log and the table lifecycle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaframe.contract import RAW_COLUMNS, VEHICLE_CONTRACT, Contract, Field
from voltaframe.operators import files
from voltaframe.operators.readings import series_rows
from voltaframe.plans import ingest as ingest_plan
from voltaframe.plans import raw_table, tables
from voltaframe.plans.clean import CLEANED_COLUMNS, clean, write_clean
from voltaframe.sources import landing
from voltaframe.sources.stored import StoredTable
from voltaframe.sources.tables import read_table, table_path
from voltaframe.workspace import pin_utc, run_folder


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    pin_utc(spark)
    return read_table(spark, data_dir, name)


def scan_landing_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.scan_payloads(_t(spark, data_dir, "landing_payloads"))


def corrupt_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads that are not one complete JSON array, written to a quarantine
    table with their text; returns path and length in characters."""
    bad = landing.corrupt_payloads(_t(spark, data_dir, "landing_payloads"))
    target = run_folder(spark, "corrupt_landing_files")
    bad.select("file_path", "payload").write.mode("overwrite").parquet(target)
    stored = spark.read.parquet(target)
    return stored.select("file_path", F.length("payload").cast("long").alias("payload_chars"))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.schema_drift(_t(spark, data_dir, "landing_payloads"))


def list_pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.pending_files(_t(spark, data_dir, "landing_files"), _t(spark, data_dir, "ingest_log"))


def late_file_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.late_arrivals(_t(spark, data_dir, "landing_files"))


def ingest_lag_by_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.ingest_lag(_t(spark, data_dir, "landing_files"), _t(spark, data_dir, "ingest_log"))


def file_inventory_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.reconcile(
        _t(spark, data_dir, "landing_files"), _t(spark, data_dir, "ingest_log"), _t(spark, data_dir, "telemetry_raw")
    )


def _ingest(spark: SparkSession, data_dir: str, job: str) -> tuple[ingest_plan.IngestPaths, DataFrame]:
    """Run the streaming ingest of the landing payloads not yet committed."""
    pin_utc(spark)
    base = run_folder(spark, job)
    paths = ingest_plan.IngestPaths(
        raw=f"{base}/raw_appended", log=f"{base}/ingest_log", quarantine=f"{base}/quarantine",
        checkpoint=f"{base}/checkpoint",
    )
    stream = landing.table_stream(
        spark, data_dir, table_path("", "landing_payloads").lstrip("/"), landing.PAYLOAD_SCHEMA
    )
    prior = read_table(spark, data_dir, "ingest_log")
    ingest_plan.run_ingest(spark, stream, paths, prior)
    return paths, ingest_plan.appended_rows(spark, paths)


def ingest_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the readings of uncommitted landing files to the raw table and
    log them; returns the rows this run appended."""
    _, appended = _ingest(spark, data_dir, "ingest_new_files")
    return appended


def ingest_then_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest (awaited; a failure raises and nothing is cleaned), then rebuild
    the cleaned table from the raw table plus the appended rows."""
    paths, appended = _ingest(spark, data_dir, "ingest_then_clean")
    raw = read_table(spark, data_dir, "telemetry_raw").select(*RAW_COLUMNS).unionByName(appended)
    base = paths.raw.rsplit("/", 1)[0]
    reg = read_table(spark, data_dir, "vehicle_registry")
    return write_clean(spark, raw, reg, f"{base}/cleaned", f"{base}/quarantine_time")


def export_json_by_vehicle(spark: SparkSession, data_dir: str, max_records: int = 4000) -> DataFrame:
    raw = _t(spark, data_dir, "telemetry_raw")
    return tables.export_json_by_key(spark, raw, run_folder(spark, "export_json_by_vehicle"), max_records)


def write_cleaned_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _t(spark, data_dir, "telemetry_raw")
    reg = read_table(spark, data_dir, "vehicle_registry")
    target = run_folder(spark, "write_cleaned_partitioned")
    tables.write_partitioned_by_date(clean(raw, reg).cleaned, target)
    stored = spark.read.parquet(target)
    return stored.groupBy("reading_date").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("vehicle_id").alias("vehicles")
    )


def incremental_clean_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw table, ingest new files, then replace only the affected
    vehicles' rows; the merged table is written as a new version in one job."""
    raw = _t(spark, data_dir, "telemetry_raw").select(*RAW_COLUMNS)
    reg = read_table(spark, data_dir, "vehicle_registry")
    paths, appended = _ingest(spark, data_dir, "incremental_clean_merge")
    base = paths.raw.rsplit("/", 1)[0]
    before = write_clean(spark, raw, reg, f"{base}/cleaned_v1", f"{base}/quarantine_time_v1")
    merged = tables.merge_cleaned(before, raw.unionByName(appended), appended, reg)
    merged.write.mode("overwrite").parquet(f"{base}/cleaned_v2")
    return spark.read.parquet(f"{base}/cleaned_v2").select(*CLEANED_COLUMNS)


def upsert_vehicle_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the last series row per vehicle from new landing files into the
    stored latest-state table (built from the raw table); written as a new
    table version in one job."""
    raw = _t(spark, data_dir, "telemetry_raw")
    base = run_folder(spark, "upsert_vehicle_state")
    tables.last_series_row(series_rows(raw)).write.mode("overwrite").parquet(f"{base}/state_v1")
    stored = spark.read.parquet(f"{base}/state_v1")
    payloads = _t(spark, data_dir, "landing_payloads")
    log = read_table(spark, data_dir, "ingest_log")
    new = payloads.join(log.select("file_path"), "file_path", "left_anti")
    batch = tables.last_series_row(series_rows(landing.scan_payloads(new)))
    tables.merge_state(stored, batch).write.mode("overwrite").parquet(f"{base}/state_v2")
    return spark.read.parquet(f"{base}/state_v2")


def replace_reuploaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw table after files that were corrected and uploaded again gave way to
    their new payloads. The given table is taken over without a copy."""
    pin_utc(spark)
    base = run_folder(spark, "replace_reuploaded_files")
    table = StoredTable(spark, f"{base}/raw")
    table.adopt(table_path(data_dir, "telemetry_raw"))
    payloads, files, log = (read_table(spark, data_dir, n) for n in ("landing_payloads", "landing_files", "ingest_log"))
    return raw_table.replace_reuploads(table, payloads, files, log, f"{base}/quarantine")


def publish_cleaned_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest new files, store the cleaned table of before and after as two versions, and
    report per vehicle how they differ. Readers switch when the new version is complete."""
    pin_utc(spark)
    paths, appended = _ingest(spark, data_dir, "publish_cleaned_version")
    base = paths.raw.rsplit("/", 1)[0]
    raw = read_table(spark, data_dir, "telemetry_raw").select(*RAW_COLUMNS)
    reg = read_table(spark, data_dir, "vehicle_registry")
    before = write_clean(spark, raw, reg, f"{base}/cleaned", f"{base}/quarantine_time")
    after = write_clean(spark, raw.unionByName(appended), reg, f"{base}/cleaned", f"{base}/quarantine_time")
    return raw_table.version_changes(before, after)


def ingest_after_contract_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lasting raw table after an ingest by a contract that gained the text field
    ``firmware_version``. The rows stored before are taken over without a copy."""
    pin_utc(spark)
    base = run_folder(spark, "ingest_after_contract_change")
    table = StoredTable(spark, f"{base}/raw")
    table.adopt(table_path(data_dir, "telemetry_raw"))
    wider = Contract((*VEHICLE_CONTRACT.fields, Field("firmware_version", "string", nullable=True)))
    payloads, log = (read_table(spark, data_dir, n) for n in ("landing_payloads", "ingest_log"))
    rows = raw_table.ingest_payloads(table, payloads, log, f"{base}/quarantine", wider)
    return rows.select(*RAW_COLUMNS, "firmware_version")
