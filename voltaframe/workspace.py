"""Where jobs write their tables: a shared folder named by the session.

Jobs that write (tables, stored stages, quarantines, stream state) place their
output under the folder in ``spark.checkpoint.dir``, which on a cluster is
shared storage that survives the loss of any executor. Each run gets its own
sub-folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def storage_root(spark: SparkSession) -> str:
    """``spark.checkpoint.dir``, else the context's checkpoint folder, else a
    folder under the session's table storage (``spark.sql.warehouse.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/voltaframe-jobs"
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared storage root."""
    return f"{storage_root(spark)}/voltaframe/{job}-{uuid.uuid4().hex[:12]}"


def pin_utc(spark: SparkSession) -> None:
    """Readings are UTC; pin the session zone so dates and hours are UTC days."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
