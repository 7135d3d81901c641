"""Stored tables, leases, corrected files, cycle counts and unusual combinations.

All readings and payloads are made up for the tests.
"""

import datetime as dt
import itertools
import random

import pytest

from tests.helpers import BASE, raw_frame
from voltaframe.operators import cycles, models, readings, series


def plain_cycles(values):
    """Closed cycles are taken out wherever they are found first."""
    points = [k for k, _ in itertools.groupby(values)]
    points = [p for i, p in enumerate(points) if i in (0, len(points) - 1) or (p - points[i - 1]) * (points[i + 1] - p) < 0]
    found, i = [], 0
    while i + 3 < len(points):
        a, b, c, d = points[i : i + 4]
        if min(a, d) <= min(b, c) and max(b, c) <= max(a, d):
            found.append((abs(b - c), 1.0))
            del points[i + 1 : i + 3]
            i = 0
        else:
            i += 1
    return found + [(abs(a - b), 0.5) for a, b in itertools.pairwise(points)]


@pytest.mark.parametrize("bucket_seconds", [7, 100, 86_400])
def test_cycle_depths_do_not_depend_on_time_buckets(spark, bucket_seconds):
    draw = random.Random(4)
    socs = {v: [draw.choice([None, *range(0, 101, 5)]) for _ in range(n)] for v, n in (("a", 400), ("b", 1), ("c", 3), ("d", 90))}
    socs["flat"] = [50] * 9
    rows = [{"vehicle_id": v, "sec": k, "i": k, "battery_soc_percent": x if x is None else float(x)} for v, xs in socs.items() for k, x in enumerate(xs)]
    spec = series.SeriesSpec("vehicle_id", "event_time", bucket_seconds=bucket_seconds)
    got = cycles.cycle_depths(readings.series_rows(raw_frame(spark, rows), spec=spec), "battery_soc_percent", spec)
    expected = {}
    for v, xs in socs.items():
        for depth, count in plain_cycles([x for x in xs if x is not None]):
            band = expected.setdefault((v, min(90, depth // 10 * 10)), [0, 0])
            band[0], band[1] = band[0] + count, band[1] + count * depth / 100
    found = {(r["vehicle_id"], r["depth_band"]): [r["cycles"], r["full_equivalents"]] for r in got.collect()}
    assert found.keys() == expected.keys()
    assert all(found[k] == pytest.approx(expected[k]) for k in found)


def test_an_unusual_combination_of_usual_values_is_flagged(spark):
    draw = random.Random(2)
    rows = []
    for k in range(3000):
        soc = draw.uniform(10, 90)
        rows.append((k, "V-1", BASE, draw.gauss(50, 5), 300 + soc + draw.gauss(0, 1), draw.gauss(0, 5), soc, draw.gauss(20, 2)))
    rows.append((-1, "V-1", BASE, 50.0, 380.0, 0.0, 20.0, 20.0))
    frame = spark.createDataFrame(rows, "record_index int, vehicle_id string, event_time timestamp, " + ", ".join(f"{c} double" for c in models.ANOMALY_SIGNALS))
    registry = spark.createDataFrame([("V-1", 400.0)], "vehicle_id string, nominal_voltage double")
    found = {r["record_index"]: r for r in models.anomaly_scores(frame, registry).collect()}
    assert found[-1]["reasons"] == ["unusual_combination"] and found[-1]["max_abs_z"] < 2.5
    assert len(found) < 10
