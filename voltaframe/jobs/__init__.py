"""Ready-to-run jobs over a folder of fleet tables.

Each job takes a SparkSession and the folder holding the Parquet tables
(``telemetry_raw``, ``vehicle_registry``, ``landing_files``, ``ingest_log``,
``landing_payloads``, ``health_checks``) and returns a DataFrame. Jobs that
maintain tables write them under ``spark.checkpoint.dir``.
"""
