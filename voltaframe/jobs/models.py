"""Model jobs: usage profiles, battery health, state-of-charge estimates and
anomalous readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaframe.jobs.analytics import _health_checks
from voltaframe.jobs.readings import _raw, filled
from voltaframe.operators import fleet, models, readings
from voltaframe.sources.tables import read_table
from voltaframe.workspace import run_folder


def cluster_usage_profiles(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """k-means (k=4) of vehicles on standardised usage shares, speed and
    temperature. The per-vehicle feature table is written once and read by
    every iteration, so iterations do not recompute the fills."""
    feats = models.usage_features(filled(spark, data_dir))
    z = models.standardise(feats, models.USAGE_FEATURES)
    target = run_folder(spark, "cluster_usage_profiles")
    z.write.mode("overwrite").parquet(target)
    points = spark.read.parquet(target)
    out = models.kmeans(points, [f"z_{f}" for f in models.USAGE_FEATURES], k, "vehicle_id")
    return out.select(
        "vehicle_id", "cluster", "share_driving", "share_charging", "share_parking",
        F.col("mean_speed"), F.col("mean_temp"),
    )


def predict_state_of_health(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = fleet.health_features(filled(spark, data_dir), _health_checks(spark, data_dir))
    target = run_folder(spark, "predict_state_of_health")
    feats.write.mode("overwrite").parquet(target)
    scored = models.predict_soh(spark.read.parquet(target))
    return scored.select("check_id", "vehicle_id", "soh_percent", "predicted_soh")


def estimate_soc_from_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = readings.series_rows(_raw(spark, data_dir))
    target = run_folder(spark, "estimate_soc_from_signals")
    rows.select("source_file", "record_index", "vehicle_id", "battery_voltage", "battery_current",
                "battery_temp_celsius", "battery_soc_percent").write.mode("overwrite").parquet(target)
    scored = models.estimate_soc(spark.read.parquet(target))
    return scored.select("source_file", "record_index", "vehicle_id",
                         F.col("battery_soc_percent").alias("measured_soc"), "estimated_soc")


def detect_anomalous_readings(spark: SparkSession, data_dir: str, threshold: float = 4.0) -> DataFrame:
    """Filled readings with a signal, or a combination of signals, that is unusual for
    their own vehicle, or with a voltage above the registered nominal."""
    out = models.anomaly_scores(filled(spark, data_dir), read_table(spark, data_dir, "vehicle_registry"), threshold)
    return out.select("source_file", "record_index", "vehicle_id", F.col("event_time").alias("timestamp"),
                      "max_abs_z", "distance", "reasons")
