"""Behaviour that shows only on larger tables or on tables stored as folders."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from voltaframe.contract import VEHICLE_CONTRACT
from voltaframe.functions.quality import valid_row
from voltaframe.operators.ranking import global_rank
from voltaframe.streaming.epochs import write_epoch
from voltaframe.streaming.jobs import DriveSessions


def test_global_rank_is_exact_over_many_partitions(spark):
    n = 200_000
    rows = spark.range(0, n, 1, 16).select(F.pmod(F.col("id") * 7919, F.lit(n)).cast("double").alias("value"))
    assert global_rank(rows, "value", 12).where(F.col("rank") != n - F.col("value")).count() == 0


def test_bounds_reach_the_scan_and_reject_nan(spark, tmp_path, capsys):
    names = [f.name for f in VEHICLE_CONTRACT.fields if f.max is not None]
    rows = spark.createDataFrame([(float("nan"),), (None,), (0.0,)], f"{names[0]} double")
    for name in VEHICLE_CONTRACT.names:
        if name != names[0]:
            kind = VEHICLE_CONTRACT.schema()[name].dataType
            rows = rows.withColumn(name, F.lit(None).cast(kind))
    rows.write.parquet(f"{tmp_path}/readings")
    valid = spark.read.parquet(f"{tmp_path}/readings").where(valid_row(VEHICLE_CONTRACT))
    assert valid.where(F.isnan(names[0])).count() == 0
    valid.explain("formatted")
    assert f"LessThanOrEqual({names[0]}" in capsys.readouterr().out


def test_a_session_closed_in_the_last_epoch_is_reported_once(spark, tmp_path):
    kind = "vehicle_id string, first_time timestamp, last_time timestamp, readings long"
    session = spark.sql("SELECT 'V-1' AS vehicle_id, TIMESTAMP'2025-03-01' AS first_time, TIMESTAMP'2025-03-01' AS last_time, 1L AS readings")
    none = spark.createDataFrame([], kind)
    for epoch, (opened, closed) in enumerate([(session, none), (none, session)]):
        write_epoch(opened, f"{tmp_path}/open", epoch)
        write_epoch(closed, f"{tmp_path}/closed", epoch)
    assert DriveSessions(spark, str(tmp_path)).result().count() == 1
