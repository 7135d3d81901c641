"""Models on fleet data, trained and applied with Spark ML and DataFrame ops:
usage profiles by k-means, state of health and state of charge by least
squares, and per-vehicle anomaly scores."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltaframe.functions.stats import correlation
from voltaframe.operators.registry import fits_broadcast

USAGE_FEATURES = ["share_driving", "share_charging", "share_parking", "mean_speed", "mean_temp"]


def usage_features(filled: DataFrame) -> DataFrame:
    """Per vehicle: shares of driving, charging and parking readings, mean
    filled speed and temperature; vehicles with any NULL feature are left out."""
    n = F.count(F.lit(1))
    per = filled.groupBy("vehicle_id").agg(
        (F.count(F.when(F.col("vehicle_status") == "driving", 1)) / n).alias("share_driving"),
        (F.count(F.when(F.col("vehicle_status") == "charging", 1)) / n).alias("share_charging"),
        (F.count(F.when(F.col("vehicle_status") == "parking", 1)) / n).alias("share_parking"),
        F.avg("speed_kmh").alias("mean_speed"),
        F.avg("battery_temp_celsius").alias("mean_temp"),
    )
    return per.dropna(subset=USAGE_FEATURES)


def standardise(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add ``z_<f>`` z-scores (population deviation; a constant feature gives 0).
    The means and deviations are one aggregate row."""
    stats = df.agg(*[F.avg(f).alias(f"m_{f}") for f in features], *[F.stddev_pop(f).alias(f"s_{f}") for f in features]).first()
    out = df
    for f in features:
        m, s = stats[f"m_{f}"], stats[f"s_{f}"]
        z = F.lit(0.0) if not s else (F.col(f) - F.lit(m)) / F.lit(s)
        out = out.withColumn(f"z_{f}", z)
    return out


def _nearest(centres: list[list[float]], cols: Sequence[str]) -> Column:
    """Index of the nearest centre by squared Euclidean distance, ties to the
    lower index."""
    d = [sum((F.col(c) - F.lit(v)) ** 2 for c, v in zip(cols, centre)) for centre in centres]
    out = F.lit(len(centres) - 1)
    for i in range(len(centres) - 2, -1, -1):
        better = F.lit(True)
        for j in range(i + 1, len(centres)):
            better = better & (d[i] <= d[j])
        out = F.when(better, F.lit(i)).otherwise(out)
    return out


def kmeans(points: DataFrame, cols: Sequence[str], k: int, order_by: str) -> DataFrame:
    """Lloyd's k-means with the first ``k`` points by ``order_by`` as initial
    centres, iterated until assignments stop changing. Each iteration is one
    distributed aggregation; only the k centres travel to the driver. An empty
    cluster keeps its centre. ``points`` should be stored (not recomputed)."""
    first = points.orderBy(order_by).limit(k).select(*cols).collect()
    centres = [[float(r[c]) for c in cols] for r in first]
    changed = True
    while changed:
        assigned = points.withColumn("_c", _nearest(centres, cols))
        means = {r["_c"]: r for r in assigned.groupBy("_c").agg(*[F.avg(c).alias(c) for c in cols]).collect()}
        updated = [[float(means[i][c]) for c in cols] if i in means else centres[i] for i in range(len(centres))]
        changed = points.filter(_nearest(centres, cols) != _nearest(updated, cols)).limit(1).count() > 0
        centres = updated
    return points.withColumn("cluster", _nearest(centres, cols).cast("int"))


def fit_linear(train: DataFrame, features: Sequence[str], label: str) -> tuple:
    """Exact least squares (normal equations, aggregated across the cluster)."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="_x", handleInvalid="keep")
    model = LinearRegression(featuresCol="_x", labelCol=label, solver="normal", regParam=0.0).fit(
        assembler.transform(train)
    )
    return assembler, model


def predict_linear(assembler, model, df: DataFrame, out: str) -> DataFrame:
    return model.setPredictionCol(out).transform(assembler.transform(df)).drop("_x")


SOH_FEATURES = ["readings", "avg_temp", "max_temp", "mean_abs_current", "avg_voltage", "share_driving", "odometer_km"]


def predict_soh(features: DataFrame) -> DataFrame:
    """State of health from usage features, trained on checks whose id is not
    a multiple of 5. Missing feature values are replaced by the training
    median (odometer) or 0 (statistics of a vehicle without readings)."""
    train_rows = features.filter(F.col("soh_percent").isNotNull() & (F.col("check_id") % 5 != 0) & (F.col("readings") > 0))
    median = train_rows.agg(F.percentile_approx("odometer_km", 0.5)).first()[0]
    filled = features.withColumns(
        {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in SOH_FEATURES if c != "odometer_km"}
    ).withColumn("odometer_km", F.coalesce(F.col("odometer_km"), F.lit(float(median or 0.0))))
    train = filled.join(train_rows.select("check_id"), "check_id", "left_semi")
    assembler, model = fit_linear(train, SOH_FEATURES, "soh_percent")
    scored = predict_linear(assembler, model, filled, "predicted_soh")
    return scored.withColumn("predicted_soh", F.when(F.col("readings") > 0, F.col("predicted_soh")))


SOC_FEATURES = ["battery_voltage", "battery_current", "battery_temp_celsius"]


def estimate_soc(rows: DataFrame) -> DataFrame:
    """State of charge from pack voltage, current and temperature; trained on
    rows with a measured value whose record index is not a multiple of 5."""
    usable = rows.filter(F.col("battery_voltage").isNotNull() & F.col("battery_current").isNotNull()
                         & F.col("battery_temp_celsius").isNotNull())
    train = usable.filter(F.col("battery_soc_percent").isNotNull() & (F.col("record_index") % 5 != 0))
    assembler, model = fit_linear(train, SOC_FEATURES, "battery_soc_percent")
    return predict_linear(assembler, model, usable, "estimated_soc")


ANOMALY_SIGNALS = ["speed_kmh", "battery_voltage", "battery_current", "battery_soc_percent", "battery_temp_celsius"]


#: Squared distance that one in 100,000 readings passes if five signals are normal.
COMBINATION_LIMIT = 30.9


def signal_spread(rows: DataFrame, signals: Sequence[str] = ANOMALY_SIGNALS) -> DataFrame:
    """Per vehicle the means and deviations of its signals, and the inverse of their
    correlation matrix, from sums that combine where the readings lie. Only readings
    with all signals count; a signal that never changes has no part in the inverse."""
    whole = rows.dropna(subset=list(signals)).filter(F.col("vehicle_id").isNotNull())
    pairs = [F.coalesce(correlation(F.col(a), F.col(b)), F.lit(0.0)) for a in signals for b in signals]
    per = whole.groupBy("vehicle_id").agg(
        F.array(*[F.avg(c) for c in signals]).alias("_mean"),
        F.array(*[F.stddev_pop(c) for c in signals]).alias("_sd"),
        F.array(*pairs).alias("_corr"),
    )

    def invert(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            inverse = [np.linalg.pinv(np.array(m).reshape(len(signals), -1), rcond=1e-6, hermitian=True).ravel() for m in frame["_corr"]]
            yield frame.drop(columns="_corr").assign(_inverse=inverse)

    return per.mapInPandas(invert, "vehicle_id string, _mean array<double>, _sd array<double>, _inverse array<double>")


def anomaly_scores(rows: DataFrame, registry: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Readings unusual for their vehicle although within the fixed bounds.

    ``reasons`` names a signal that lies more than ``threshold`` deviations from the
    vehicle's mean, ``unusual_combination`` where the signals together are far from how
    they usually go together (``distance``, squared, by the vehicle's own correlations),
    and ``voltage_above_nominal`` where the voltage exceeds the registered one by 15 %.
    A reading that lacks a signal is judged by the others alone.
    """
    signals = ANOMALY_SIGNALS
    stats = signal_spread(rows)
    nominal = registry.filter(F.col("vehicle_id").isNotNull()).groupBy("vehicle_id").agg(F.max("nominal_voltage").alias("_nominal"))
    # One row per vehicle each: broadcast after the size check, so the readings
    # of a busy vehicle are not shuffled into one task.
    stats = F.broadcast(stats) if fits_broadcast(stats) else stats
    nominal = F.broadcast(nominal) if fits_broadcast(nominal) else nominal
    joined = rows.join(stats, "vehicle_id").join(nominal, "vehicle_id", "left")
    z = {c: F.when(F.col("_sd")[i] > 0, (F.col(c) - F.col("_mean")[i]) / F.col("_sd")[i]) for i, c in enumerate(signals)}
    scored = joined.withColumns({f"_z_{c}": v for c, v in z.items()})
    terms = [F.col(f"_z_{a}") * F.col(f"_z_{b}") * F.col("_inverse")[i * len(signals) + j]
             for i, a in enumerate(signals) for j, b in enumerate(signals)]
    scored = scored.withColumn("distance", sum(terms[1:], terms[0]))
    reasons = [F.when(F.abs(f"_z_{c}") > threshold, F.lit(f"{c}_outlier")) for c in signals]
    reasons.append(F.when(F.col("distance") > COMBINATION_LIMIT, F.lit("unusual_combination")))
    reasons.append(F.when(F.col("battery_voltage") > F.col("_nominal") * 1.15, F.lit("voltage_above_nominal")))
    scored = scored.withColumn("reasons", F.filter(F.array(*reasons), lambda x: x.isNotNull()))
    scored = scored.withColumn("max_abs_z", F.greatest(*[F.abs(f"_z_{c}") for c in signals]))
    return scored.filter(F.size("reasons") > 0)
