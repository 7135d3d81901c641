"""Epoch-named output folders: idempotent writes and reads of earlier epochs."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EPOCH = "epoch"


def write_epoch(df: DataFrame, base: str, epoch: int, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{base}/{EPOCH}={epoch}")


def read_epochs(spark: SparkSession, base: str) -> DataFrame | None:
    """All epoch folders under ``base`` (with an ``epoch`` column), or None."""
    try:
        return spark.read.option("basePath", base).parquet(base)
    except Exception as err:  # nothing written yet
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def last_epoch(written: DataFrame) -> int:
    """Newest epoch folder among those read, also when it holds no rows."""
    return max(int(re.search(rf"/{EPOCH}=(\d+)/", file)[1]) for file in written.inputFiles())


def read_before(spark: SparkSession, base: str, epoch: int) -> DataFrame | None:
    df = read_epochs(spark, base)
    return None if df is None else df.filter(F.col(EPOCH) < epoch)


def read_at(spark: SparkSession, base: str, epoch: int) -> DataFrame | None:
    df = read_epochs(spark, base)
    return None if df is None else df.filter(F.col(EPOCH) == epoch)
