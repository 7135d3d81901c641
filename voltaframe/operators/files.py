"""Landing-folder bookkeeping: pending files, late uploads, ingest lag and the
reconciliation of listing, ingest log and raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NAME_TIME = r"_([0-9]{8}_[0-9]{6})_[0-9]+\.json$"


def pending_files(listing: DataFrame, log: DataFrame) -> DataFrame:
    """Listed files whose path was never committed (re-uploads of committed
    paths are not pending)."""
    return listing.join(log.select("file_path"), "file_path", "left_anti").select(
        "file_path", "vehicle_folder", "modified_at", "size_bytes"
    )


def late_arrivals(listing: DataFrame, min_lag_s: int = 3600) -> DataFrame:
    """Files uploaded more than ``min_lag_s`` after the time in their name."""
    stamp = F.regexp_extract(F.col("file_path"), _NAME_TIME, 1)
    created = F.try_to_timestamp(F.concat(stamp, F.lit(" +00:00")), F.lit("yyyyMMdd_HHmmss XXX"))
    out = listing.select("file_path", "vehicle_folder", created.alias("created_at"), "modified_at")
    out = out.filter(F.col("created_at").isNotNull()).withColumn(
        "lag_s", F.unix_seconds("modified_at") - F.unix_seconds("created_at")
    )
    return out.filter(F.col("lag_s") > min_lag_s)


def ingest_lag(listing: DataFrame, log: DataFrame) -> DataFrame:
    joined = listing.select("file_path", "vehicle_folder", "modified_at").join(
        log.select("file_path", "committed_at"), "file_path"
    )
    wait = (F.unix_micros("committed_at") - F.unix_micros("modified_at")) / 1_000_000
    w = joined.withColumn("wait_s", wait)
    return w.groupBy("vehicle_folder").agg(
        F.count(F.lit(1)).alias("files"),
        F.avg("wait_s").alias("mean_wait_s"),
        F.max("wait_s").cast("long").alias("max_wait_s"),
        F.count(F.when(F.col("wait_s") < 0, 1)).alias("reuploaded"),
    )


def reconcile(listing: DataFrame, log: DataFrame, raw: DataFrame) -> DataFrame:
    """One row per path seen anywhere, with presence flags, raw row counts and a
    status. The raw table is reduced to one row per file before joining."""
    per_record = raw.groupBy("source_file", "record_index").agg(F.count(F.lit(1)).alias("_n"))
    per_file = per_record.groupBy(F.col("source_file").alias("file_path")).agg(
        F.sum("_n").alias("raw_rows"), F.count("record_index").alias("distinct_records")
    )
    listed = listing.select("file_path").distinct().withColumn("in_listing", F.lit(True))
    logged = log.select("file_path").distinct().withColumn("in_log", F.lit(True))
    out = listed.join(logged, "file_path", "full").join(per_file, "file_path", "full")
    out = out.select(
        "file_path",
        F.coalesce("in_listing", F.lit(False)).alias("in_listing"),
        F.coalesce("in_log", F.lit(False)).alias("in_log"),
        F.coalesce("raw_rows", F.lit(0)).cast("long").alias("raw_rows"),
        F.coalesce("distinct_records", F.lit(0)).cast("long").alias("distinct_records"),
    ).withColumn("doubled", F.col("raw_rows") > F.col("distinct_records"))
    status = (
        F.when(F.col("in_listing") & ~F.col("in_log"), "pending")
        .when(F.col("in_log") & (F.col("raw_rows") == 0), "committed_empty")
        .when((F.col("raw_rows") > 0) & ~F.col("in_log"), "orphan_rows")
        .when(F.col("in_log") & ~F.col("in_listing"), "missing_file")
        .otherwise("ok")
    )
    return out.withColumn("status", status).filter(F.col("file_path").isNotNull())
