"""SQL statements of what the landing-folder jobs return, for DuckDB checks."""

LIST_PENDING_FILES = """
SELECT file_path, vehicle_folder, modified_at, size_bytes FROM landing_files
WHERE file_path NOT IN (SELECT file_path FROM ingest_log)"""

LATE_FILE_ARRIVALS = r"""
WITH c AS (
  SELECT *, try_strptime(regexp_extract(file_path, '_([0-9]{8}_[0-9]{6})_[0-9]+\.json$', 1), '%Y%m%d_%H%M%S') AS created_at
  FROM landing_files)
SELECT file_path, vehicle_folder, created_at, modified_at,
       CAST(epoch(modified_at) AS BIGINT) - CAST(epoch(created_at) AS BIGINT) AS lag_s
FROM c WHERE created_at IS NOT NULL AND CAST(epoch(modified_at) AS BIGINT) - CAST(epoch(created_at) AS BIGINT) > 3600"""

INGEST_LAG_BY_VEHICLE = """
WITH j AS (SELECT f.vehicle_folder, epoch(l.committed_at) - epoch(f.modified_at) AS wait_s
           FROM landing_files f JOIN ingest_log l USING (file_path))
SELECT vehicle_folder, count(*) AS files, avg(wait_s) AS mean_wait_s, CAST(max(wait_s) AS BIGINT) AS max_wait_s,
       count(*) FILTER (WHERE wait_s < 0) AS reuploaded
FROM j GROUP BY vehicle_folder"""

FILE_INVENTORY_RECONCILE = """
WITH paths AS (SELECT file_path FROM landing_files UNION SELECT file_path FROM ingest_log
               UNION SELECT source_file FROM telemetry_raw WHERE source_file IS NOT NULL),
raw AS (SELECT source_file AS file_path, count(*) AS raw_rows, count(DISTINCT record_index) AS distinct_records
        FROM telemetry_raw GROUP BY 1),
x AS (
  SELECT p.file_path, p.file_path IN (SELECT file_path FROM landing_files) AS in_listing,
         p.file_path IN (SELECT file_path FROM ingest_log) AS in_log,
         coalesce(raw.raw_rows, 0) AS raw_rows, coalesce(raw.distinct_records, 0) AS distinct_records
  FROM paths p LEFT JOIN raw USING (file_path))
SELECT *, raw_rows > distinct_records AS doubled,
       CASE WHEN in_listing AND NOT in_log THEN 'pending'
            WHEN in_log AND raw_rows = 0 THEN 'committed_empty'
            WHEN raw_rows > 0 AND NOT in_log THEN 'orphan_rows'
            WHEN in_log AND NOT in_listing THEN 'missing_file'
            ELSE 'ok' END AS status
FROM x"""
