"""Small frames built inside tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from voltaframe.contract import RAW_COLUMNS

BASE = dt.datetime(2025, 3, 1, 0, 0, 0)


def raw_frame(spark: SparkSession, rows: list[dict]):
    """Raw readings from partial dicts; missing fields are NULL. ``sec`` gives
    the time as seconds after a fixed base; ``i`` the record position."""
    out = []
    for n, r in enumerate(rows):
        r = dict(r)
        if "sec" in r:
            r["timestamp"] = (BASE + dt.timedelta(seconds=r.pop("sec"))).strftime("%Y-%m-%d %H:%M:%S")
        r.setdefault("vehicle_id", "V-1")
        r.setdefault("source_file", "f.json")
        r["record_index"] = r.pop("i", n)
        out.append(tuple(r.get(c) for c in RAW_COLUMNS))
    schema = (
        "vehicle_id string, timestamp string, speed_kmh double, battery_voltage double, battery_current double, "
        "battery_soc_percent double, battery_temp_celsius double, latitude double, longitude double, "
        "source_file string, record_index int"
    )
    return spark.createDataFrame(out, schema)
