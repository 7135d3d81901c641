"""Hand-worked cases for validation, gap fill and the state label."""

import math

import pytest

from tests.helpers import raw_frame
from voltaframe.operators import readings, series
from voltaframe.operators.readings import READINGS

NAN = float("nan")
INF = float("inf")


def _speeds(spark, pairs, bucket_seconds=3600):
    rows = raw_frame(spark, [{"sec": s, "speed_kmh": v} for s, v in pairs])
    spec = series.SeriesSpec(key="vehicle_id", time="event_time", bucket_seconds=bucket_seconds)
    prepared = readings.series_rows(rows, spec=spec)
    out = series.fill(prepared, spec, linear=["speed_kmh"], kinds=True)
    return [(r.speed_kmh, r.speed_kmh_fill_kind) for r in out.orderBy("event_time", "record_index").collect()]


@pytest.mark.parametrize(
    "case,expected",
    [
        ([(0, 10.0), (1, None), (4, 50.0)], [10, 20, 50]),
        ([(0, 0.0), (3, None), (9, 90.0)], [0, 30, 90]),
        ([(0, 10.0), (5, None), (10, 50.0)], [10, 10, 50]),
        ([(0, 10.0), (1, None), (2, None), (3, 40.0)], [10, None, None, 40]),
        ([(0, 10.0), (5, None), (10, None), (15, 40.0)], [10, 10, None, 40]),
        ([(0, None), (1, 10.0)], [None, 10]),
        ([(0, 10.0), (500, None)], [10, 10]),
        ([(0, 10.0), (0, None), (0, 50.0)], [10, 10, 50]),
        ([(0, None)], [None]),
        ([(0, 10.0), (1, 999.0), (2, None), (4, 50.0)], [10, 30, 50]),
    ],
)
@pytest.mark.parametrize("bucket_seconds", [1, 3600])
def test_linear_fill(spark, case, expected, bucket_seconds):
    got = [v for v, _ in _speeds(spark, case, bucket_seconds)]
    assert got == [None if e is None else pytest.approx(e) for e in expected]


def test_fill_kinds(spark):
    got = _speeds(spark, [(0, None), (1, 10.0), (2, None), (4, 50.0), (20, None)])
    assert [k for _, k in got] == ["none", "measured", "interpolated", "measured", "held"]


@pytest.mark.parametrize(
    "case,peers,rows",
    [
        ([(0, None), (1, 360.0), (2, None), (86400, None), (86401, 370.0)],
         [None, 360, 360, 360, 370], [None, 360, 360, 360, 370]),
        ([(0, 360.0), (1, None), (1, 370.0)], [360, 370, 370], [360, 360, 370]),
        ([(0, 360.0), (0, 370.0)], [370, 370], [360, 370]),
    ],
)
@pytest.mark.parametrize("bucket_seconds", [1, 3600])
def test_hold(spark, case, peers, rows, bucket_seconds):
    df = raw_frame(spark, [{"sec": s, "battery_voltage": v} for s, v in case])
    spec = series.SeriesSpec(key="vehicle_id", time="event_time", bucket_seconds=bucket_seconds)
    prepared = readings.series_rows(df, spec=spec)
    for ties, expected in (("peers", peers), ("rows", rows)):
        out = series.with_hold(prepared, spec, ["battery_voltage"], ties=ties)
        got = [r.battery_voltage for r in out.orderBy("event_time", "record_index").collect()]
        assert got == expected, ties


def test_range_filter(spark):
    kept = [0.0, 85.0, 170.0, None]
    dropped = [-0.01, 170.01, NAN, INF, -INF]
    df = raw_frame(spark, [{"sec": i, "speed_kmh": v} for i, v in enumerate(kept + dropped)])
    from voltaframe.operators.quality import quarantine, validate

    got = sorted((r.speed_kmh for r in validate(df).collect()), key=lambda v: (v is None, v or 0))
    assert got == [0.0, 85.0, 170.0, None]
    bad = [r.speed_kmh for r in quarantine(df).collect()]
    assert len(bad) == 5 and sum(1 for v in bad if isinstance(v, float) and math.isnan(v)) == 1


@pytest.mark.parametrize(
    "speed,labels",
    [
        (50.0, ["driving", "unknown", "recuperation", "unknown"]),
        (1.0, ["unknown", "unknown", "unknown", "unknown"]),
        (0.99, ["unknown", "parking", "charging", "unknown"]),
        (0.0, ["unknown", "parking", "charging", "unknown"]),
        (-0.99, ["unknown", "parking", "charging", "unknown"]),
        (-1.0, ["fault", "unknown", "unknown", "unknown"]),
        (None, ["unknown", "unknown", "unknown", "unknown"]),
    ],
)
def test_status(spark, speed, labels):
    from voltaframe.functions.status import operating_state

    currents = [-5.0, 0.0, 5.0, None]
    df = raw_frame(spark, [{"sec": i, "speed_kmh": speed, "battery_current": c} for i, c in enumerate(currents)])
    got = [r.s for r in df.select(operating_state().alias("s"), "record_index").orderBy("record_index").collect()]
    assert got == labels


def test_time_parsing(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from voltaframe.functions.time import parse_utc_time

    def micros(text):
        t = dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)
        return round(t.timestamp() * 1_000_000)

    # Made-up time strings covering accepted and rejected shapes.
    cases = {
        "2025-03-01 00:00:00": micros("2025-03-01 00:00:00"),
        " 2025-03-01T00:00:01Z ": micros("2025-03-01 00:00:01"),
        "2025-03-01 00:00:01.5": micros("2025-03-01 00:00:01.500000"),
        "2025-03-01T00:00:01.123456Z": micros("2025-03-01 00:00:01.123456"),
        "2025-02-30 00:00:00": None,
        "2025-03-01 24:00:00": None,
        "2025-03-01 00:00:00.1234567": None,
        "2025-03-01": None,
        "N/A": None,
        "": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = {r.s: r.m for r in df.select("s", F.unix_micros(parse_utc_time("s")).alias("m")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == cases


def test_gap_fill_needs_key(spark):
    df = raw_frame(spark, [{"sec": 0, "speed_kmh": 1.0}]).drop("vehicle_id")
    with pytest.raises(ValueError):
        series.fill(df, READINGS, linear=["speed_kmh"])


def test_contract_rejects_unknown_type():
    from voltaframe.contract import Field

    with pytest.raises(ValueError):
        Field("x", "struct")
