"""Looking ahead in a series costs one pass, and signals that never change have no correlation."""

import pytest

from tests.helpers import BASE, raw_frame
from voltaframe.operators import fleet, models, readings, series


@pytest.mark.parametrize("bucket_seconds", [7, 86_400])
def test_filling_across_runs_looks_back_from_the_end(spark, capsys, bucket_seconds):
    speeds = {0: 10.0, 5: None, 10: None, 20: 30.0, 21: None, 90: 50.0, 95: None}
    spec = series.SeriesSpec("vehicle_id", "event_time", bucket_seconds=bucket_seconds)
    rows = raw_frame(spark, [{"sec": t, "speed_kmh": v} for t, v in speeds.items()])
    out = series.fill_across_runs(readings.series_rows(rows, spec=spec), spec, "speed_kmh", 60)
    found = [r["speed_kmh"] for r in out.orderBy("_t").collect()]
    assert found == [10.0, 15.0, 20.0, 30.0, None, 50.0, None]
    out.explain()
    assert "unboundedfollowing" not in capsys.readouterr().out


def test_a_constant_signal_has_no_correlation(spark):
    rows = [{"vehicle_id": v, "sec": k, "i": k, "source_file": v, "battery_voltage": 300.0 + k * (v == "moves"), "battery_soc_percent": 50.0 + k}
            for v in ("moves", "flat") for k in range(5)]
    found = {r["vehicle_id"]: r["pearson_r"] for r in fleet.voltage_soc_correlation(raw_frame(spark, rows)).collect()}
    assert found == {"moves": pytest.approx(1.0), "flat": None}


def test_readings_with_a_constant_signal_are_judged_by_the_others(spark):
    rows = [(k, "V-1", BASE, 50.0 + k % 5, 300.0, 1.0 + k % 3, 40.0 + k % 7, 20.0) for k in range(200)]
    rows.append((-1, "V-1", BASE, 160.0, 300.0, 1.0, 40.0, 20.0))
    frame = spark.createDataFrame(rows, "record_index int, vehicle_id string, event_time timestamp, " + ", ".join(f"{c} double" for c in models.ANOMALY_SIGNALS))
    registry = spark.createDataFrame([("V-1", 400.0)], "vehicle_id string, nominal_voltage double")
    found = {r["record_index"]: r["reasons"] for r in models.anomaly_scores(frame, registry).collect()}
    assert list(found) == [-1] and "speed_kmh_outlier" in found[-1]
