"""Properties of the bucketed series windows on generated series."""



from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import raw_frame
from voltaframe.operators import readings, series


def _brute_force(rows):
    """Reference fill over one vehicle's rows, in plain Python."""
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0], i))
    out = {}
    for pos, i in enumerate(order):
        t, v, h = rows[i]
        prev = order[pos - 1] if pos > 0 else None
        nxt = order[pos + 1] if pos + 1 < len(order) else None
        if v is not None:
            lin = v
        elif prev is None:
            lin = None
        else:
            t0, v0 = rows[prev][0], rows[prev][1]
            if nxt is not None and 0 < rows[nxt][0] - t0 < 10:
                t1, v1 = rows[nxt][0], rows[nxt][1]
                lin = None if v0 is None or v1 is None else v0 + ((t - t0) / (t1 - t0)) * (v1 - v0)
            else:
                lin = v0
        # hold with peers: last non-NULL among rows with time <= t
        peers = [j for j in order if rows[j][0] <= t and rows[j][2] is not None]
        held = rows[peers[-1]][2] if peers else None
        out[i] = (lin, held)
    return out


series_strategy = st.lists(
    st.tuples(
        st.integers(0, 40),
        st.one_of(st.none(), st.floats(0, 170, allow_nan=False)),
        st.one_of(st.none(), st.floats(0, 400, allow_nan=False)),
    ),
    min_size=1,
    max_size=25,
)


@settings(max_examples=15, deadline=None)
@given(rows=series_strategy, bucket=st.sampled_from([1, 7, 3600]))
def test_fill_matches_brute_force(spark, rows, bucket):
    df = raw_frame(spark, [{"sec": t, "speed_kmh": v, "battery_voltage": h, "i": i} for i, (t, v, h) in enumerate(rows)])
    spec = series.SeriesSpec(key="vehicle_id", time="event_time", bucket_seconds=bucket)
    out = series.fill(readings.series_rows(df, spec=spec), spec, linear=["speed_kmh"], hold=["battery_voltage"])
    got = {r.record_index: (r.speed_kmh, r.battery_voltage) for r in out.collect()}
    expected = _brute_force(rows)
    assert set(got) == set(expected)
    for i, (lin, held) in expected.items():
        g_lin, g_held = got[i]
        assert (g_lin is None) == (lin is None) and (lin is None or abs(g_lin - lin) < 1e-9)
        assert g_held == held


def test_bucket_size_does_not_change_results(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/sf0.001/telemetry_raw.parquet")
    results = []
    for bucket in (60, 3600, 10_000_000):
        spec = series.SeriesSpec(key="vehicle_id", time="event_time", bucket_seconds=bucket)
        filled = readings.filled_readings(raw, spec=spec)
        rows = filled.select("source_file", "record_index", "speed_kmh", "battery_voltage", "battery_current",
                             "battery_soc_percent", "battery_temp_celsius", "vehicle_status").collect()
        results.append(sorted(tuple(r) for r in rows))
    assert results[0] == results[1] == results[2]


def test_fill_keeps_rows_and_keys(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/sf0.001/telemetry_raw.parquet")
    rows = readings.series_rows(raw)
    filled = readings.fill_readings(rows)
    assert filled.count() == rows.count()
    a = {(r.source_file, r.record_index, r.vehicle_id) for r in rows.select("source_file", "record_index", "vehicle_id").collect()}
    b = {(r.source_file, r.record_index, r.vehicle_id) for r in filled.select("source_file", "record_index", "vehicle_id").collect()}
    assert a == b


def test_validation_is_idempotent(spark, data_root):
    from voltaframe.operators.quality import validate

    raw = spark.read.parquet(f"{data_root}/sf0.001/telemetry_raw.parquet")
    once = validate(raw)
    assert once.count() == validate(once).count()


