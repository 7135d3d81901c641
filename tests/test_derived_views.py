"""The cleaning stages on readings and a registry derived from the shared
``events`` and ``customer`` tables with integer arithmetic, against counts
worked out independently for those views."""

import pytest
from pyspark.sql import functions as F

from voltaframe.contract import REGISTRY_ATTRIBUTES
from voltaframe.functions.time import parse_utc_time
from voltaframe.operators import series
from voltaframe.operators.quality import validate
from voltaframe.operators.readings import fill_readings
from voltaframe.operators.registry import enrich

READINGS_VIEW = """
WITH mixed AS (
  SELECT event_id, user_id,
         ((event_id * 48271 + 11) % 2147483647) * ((event_id * 69621 + 7) % 2147483647) % 2147483647 AS r
  FROM events
), timed AS (
  SELECT event_id, user_id, r,
         CAST(SUM(CASE WHEN r % 41 = 0 THEN 0 WHEN r % 43 = 0 THEN 600 ELSE 1 + r % 5 END)
              OVER (PARTITION BY user_id ORDER BY event_id ROWS UNBOUNDED PRECEDING) AS INT) AS sec
  FROM mixed
)
SELECT event_id AS seq, printf('V-%03d', user_id + 1) AS vehicle_id,
       CAST(TIMESTAMP '2024-01-01 00:00:00' + sec * INTERVAL '1' SECOND AS STRING) AS timestamp,
       CAST(CASE WHEN r % 101 < 20 THEN NULL WHEN r % 7 < 2 THEN 0 ELSE r % 181 - 5 END AS DOUBLE) AS speed_kmh,
       CAST(CASE WHEN r % 103 < 20 THEN NULL ELSE r % 419 - 9 END AS DOUBLE) AS battery_voltage,
       CAST(CASE WHEN r % 107 < 21 THEN NULL WHEN r % 11 < 2 THEN 0 ELSE r % 83 - 41 END AS DOUBLE) AS battery_current,
       CAST(CASE WHEN r % 109 < 22 THEN NULL ELSE r % 211 - 5 END AS DOUBLE) / 2 AS battery_soc_percent,
       CAST(CASE WHEN r % 113 < 23 THEN NULL ELSE r % 251 - 85 END AS DOUBLE) / 4 AS battery_temp_celsius,
       CAST(CASE WHEN r % 127 < 25 THEN NULL ELSE r % 367 - 183 END AS DOUBLE) / 2 AS latitude,
       CAST(CASE WHEN r % 131 < 26 THEN NULL ELSE r % 733 - 366 END AS DOUBLE) / 2 AS longitude
FROM timed
"""

REGISTRY_VIEW = """
SELECT printf('V-%03d', c_custkey + 1) AS vehicle_id, c_name AS commercial_name,
       printf('%ds%dp', 90 + c_custkey % 20, 2 + c_custkey % 3) AS battery_pack_configuration,
       'lithium-ion' AS battery_type,
       CASE c_custkey % 3 WHEN 0 THEN 'pouch' WHEN 1 THEN 'prismatic' ELSE 'cylinder' END AS form_factor,
       CAST(70 + c_nationkey AS DOUBLE) AS battery_capacity,
       CAST(400 + 400 * (c_custkey % 2) AS DOUBLE) AS nominal_voltage,
       CAST((90 + c_custkey % 20) * (2 + c_custkey % 3) AS INT) AS number_of_cell
FROM customer WHERE c_custkey % 10 <> 9
"""

# sf: (validated, cleaned, interpolated to a value, held to a value, still NULL, driving, recuperation, charging, parking, unknown)
EXPECTED = {
    "sf0.001": (828, 776, 80, 28, 52, 200, 205, 89, 56, 226),
    "sf0.01": (8344, 7485, 754, 274, 510, 1978, 1977, 795, 428, 2307),
}


@pytest.mark.parametrize("sf", sorted(EXPECTED))
def test_clean_counts_on_derived_views(spark, data_root, sf):
    ansi = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        for t in ("events", "customer"):
            spark.read.parquet(f"{data_root}/{sf}/{t}.parquet").createOrReplaceTempView(t)
        rows = spark.sql(READINGS_VIEW)
        reg = spark.sql(REGISTRY_VIEW)
        valid = validate(rows)
        joined = enrich(valid, reg)
        timed = joined.withColumn("timestamp", parse_utc_time("timestamp"))
        spec = series.SeriesSpec(key="vehicle_id", time="timestamp", tiebreak=("seq", *REGISTRY_ATTRIBUTES),
                                 bucket_seconds=None)
        filled = fill_readings(series.prepare(timed, spec), spec=spec, kinds=True)
        got = filled.agg(
            F.count(F.lit(1)),
            F.count(F.when((F.col("speed_kmh_fill_kind") == "interpolated") & F.col("speed_kmh").isNotNull(), 1)),
            F.count(F.when((F.col("speed_kmh_fill_kind") == "held") & F.col("speed_kmh").isNotNull(), 1)),
            F.count(F.when(F.col("speed_kmh").isNull(), 1)),
            *[F.count(F.when(F.col("vehicle_status") == s, 1)) for s in
              ("driving", "recuperation", "charging", "parking", "unknown")],
        ).first()
        assert (valid.count(), *got) == EXPECTED[sf]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", ansi)
