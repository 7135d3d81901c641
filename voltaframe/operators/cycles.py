"""Charge and discharge cycles of batteries by depth (rainflow counting)."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaframe.operators.readings import READINGS
from voltaframe.operators.series import BUCKET, SeriesSpec

BANDS = 10


def turning_points(values: np.ndarray) -> np.ndarray:
    """First and last value and every local extreme; equal neighbours count once."""
    values = values[np.r_[True, values[1:] != values[:-1]]] if len(values) else values
    if len(values) < 3:
        return values
    rises = np.diff(values) > 0
    return values[np.r_[True, rises[1:] != rises[:-1], True]]


def closed_cycles(values: np.ndarray) -> tuple[list[float], list[float]]:
    """Depths of all cycles that lie within a wider swing, and the points that are left.

    The order in which cycles are taken out does not matter, so the points left of
    consecutive stretches can be joined and counted on.
    """
    depths, left = [], []
    for point in turning_points(values).tolist():
        left.append(point)
        while len(left) >= 4:
            a, b, c, d = left[-4:]
            if not (min(a, d) <= min(b, c) and max(b, c) <= max(a, d)):
                break
            depths.append(abs(b - c))
            del left[-3:-1]
    return depths, left


def _by_band(depths: list[float], weight: float) -> np.ndarray:
    """Counts and summed depths of each band, side by side."""
    depth = np.array(depths, dtype=float)
    band = np.minimum(depth // 10, BANDS - 1).astype(int)
    return np.concatenate([np.bincount(band, minlength=BANDS), np.bincount(band, depth, BANDS)]) * weight


def cycle_depths(rows: DataFrame, column: str, spec: SeriesSpec = READINGS) -> DataFrame:
    """Per key and depth band of 10: ``cycles`` and ``full_equivalents`` of ``column`` (0 to 100).

    Each time bucket of a series is counted by itself. Only the few points that it leaves
    open go on to the count of the whole series, so no task holds a long series.
    """
    key = spec.key

    def stretch(at: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        ordered = frame.sort_values(spec.order_names, na_position="first")
        depths, left = closed_cycles(ordered[column].to_numpy())
        return pd.DataFrame({key: [at[0]], BUCKET: [at[1]], "closed": [_by_band(depths, 1.0)], "left": [left]})

    def whole(at: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        depths, left = closed_cycles(np.concatenate(list(frame.sort_values(BUCKET)["left"])))
        halves = np.abs(np.diff(left)).tolist()
        total = np.sum(list(frame["closed"]), axis=0) + _by_band(depths, 1.0) + _by_band(halves, 0.5)
        out = pd.DataFrame({key: at[0], "depth_band": np.arange(BANDS) * 10, "cycles": total[:BANDS]})
        out["full_equivalents"] = total[BANDS:] / 100
        return out[out["cycles"] > 0]

    known = rows.where(F.col(column).isNotNull()).select(key, BUCKET, *spec.order_names, column)
    parts = known.groupBy(key, BUCKET).applyInPandas(stretch, f"{key} string, {BUCKET} long, closed array<double>, left array<double>")
    return parts.groupBy(key).applyInPandas(whole, f"{key} string, depth_band int, cycles double, full_equivalents double")
