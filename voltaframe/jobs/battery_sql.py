"""SQL statements of what the battery jobs return, for checking them with DuckDB."""

from voltaframe.jobs.readings_sql import FILLED_CTE, SERIES_ROWS

_W = "(PARTITION BY vehicle_id ORDER BY timestamp, source_file, record_index)"
_PAIRS = FILLED_CTE + f""",
p AS (SELECT *, lead(unix_timestamp) OVER {_W} - unix_timestamp AS dt, lead(speed_kmh) OVER {_W} AS s2 FROM filled)"""

CHARGE_CURVE_BY_SOC_BAND = _PAIRS + """
SELECT vehicle_id, CAST(least(floor(battery_soc_percent / 10) * 10, 90) AS INT) AS soc_band, CAST(sum(dt) AS BIGINT) AS seconds,
       sum(battery_voltage * battery_current / 1000 * dt) / sum(dt) AS mean_power_kw
FROM p WHERE dt > 0 AND dt <= 60 AND vehicle_status = 'charging' AND battery_voltage IS NOT NULL AND battery_soc_percent IS NOT NULL
GROUP BY ALL"""

_TIDY = "lower(regexp_replace({0}, '^\\s+|\\s+$', '', 'g')) AS {0}"
ENERGY_PER_KM_BY_PACK = _PAIRS + f""",
k AS (SELECT DISTINCT vehicle_id, {_TIDY.format("battery_type")}, {_TIDY.format("form_factor")} FROM vehicle_registry),
j AS (SELECT battery_type, form_factor, p.* EXCLUDE (timestamp) FROM p JOIN k USING (vehicle_id)
      WHERE dt > 0 AND dt <= 60 AND speed_kmh + s2 + battery_voltage + battery_current IS NOT NULL)
SELECT battery_type, form_factor, count(DISTINCT vehicle_id) AS vehicles, sum(dt / 3600 * (speed_kmh + s2) / 2) AS distance_km,
       sum(CASE WHEN battery_current < 0 THEN -battery_voltage * battery_current * dt / 3600000 ELSE 0 END) AS discharged_kwh,
       discharged_kwh / nullif(distance_km, 0) AS kwh_per_km
FROM j GROUP BY battery_type, form_factor"""

_SERIES = "(PARTITION BY vehicle_id ORDER BY event_time, source_file, record_index)"
INTERNAL_RESISTANCE_MONTHLY = SERIES_ROWS + f""",
d AS (SELECT vehicle_id, event_time, lead(t) OVER {_SERIES} - t AS dt, lead(battery_voltage) OVER {_SERIES} - battery_voltage AS dv,
             lead(battery_current) OVER {_SERIES} - battery_current AS di
      FROM series WHERE battery_voltage IS NOT NULL AND battery_current IS NOT NULL)
SELECT vehicle_id, CAST(date_trunc('month', event_time) AS DATE) AS month, count(*) AS pairs, sum(dv * di) / sum(di * di) AS resistance_ohm
FROM d WHERE dt > 0 AND dt < 10 AND di <> 0 GROUP BY ALL"""

CAPACITY_FROM_CHARGING = FILLED_CTE + f""",
s AS (SELECT f.*, r.battery_soc_percent AS soc, coalesce(f.battery_current > 0 AND coalesce(f.speed_kmh, 0) <= 1, false) AS m
      FROM filled f JOIN series r USING (source_file, record_index)),
b AS (SELECT *, lag(m) OVER {_W} AS pm, unix_timestamp - lag(unix_timestamp) OVER {_W} AS gap FROM s),
g AS (SELECT *, sum(CASE WHEN m AND NOT (coalesce(pm, false) AND gap <= 600) THEN 1 ELSE 0 END) OVER {_W} AS run FROM b),
o AS (SELECT *, row_number() OVER {_W} AS place FROM g WHERE m),
e AS (SELECT vehicle_id, run, min(place) FILTER (WHERE soc IS NOT NULL) AS a, max(place) FILTER (WHERE soc IS NOT NULL) AS z,
             arg_max(soc, place) - arg_min(soc, place) AS gain FROM o GROUP BY vehicle_id, run),
n AS (SELECT *, lead(unix_timestamp) OVER {_W} - unix_timestamp AS dt FROM o),
c AS (SELECT vehicle_id, run, gain, sum(battery_voltage * battery_current * dt / 3600000) AS kwh
      FROM n JOIN e USING (vehicle_id, run) WHERE place >= a AND place < z AND gain >= 10 GROUP BY ALL HAVING kwh > 0),
v AS (SELECT vehicle_id, count(*) AS charges, 100 * sum(kwh) / sum(gain) AS capacity_kwh FROM c GROUP BY vehicle_id),
q AS (SELECT vehicle_id, CASE WHEN count(DISTINCT battery_capacity) = 1 THEN max(battery_capacity) END AS registered_kwh
      FROM vehicle_registry GROUP BY vehicle_id),
h AS (SELECT vehicle_id, last(soh_percent ORDER BY checked_at, check_id) AS workshop_soh_percent
      FROM health_checks WHERE soh_percent IS NOT NULL GROUP BY vehicle_id)
SELECT vehicle_id, charges, capacity_kwh, registered_kwh, CASE WHEN registered_kwh > 0 THEN 100 * capacity_kwh / registered_kwh END AS estimated_soh_percent,
       workshop_soh_percent
FROM v LEFT JOIN q USING (vehicle_id) LEFT JOIN h USING (vehicle_id)"""

CELL_VOLTAGE_CONSISTENCY = f"""
WITH r AS (SELECT DISTINCT source_file, record_index, vehicle_id, battery_voltage AS v, battery_soc_percent AS soc FROM telemetry_raw
           WHERE battery_voltage > 0 AND isfinite(battery_voltage) AND battery_soc_percent BETWEEN 0 AND 100),
k AS (SELECT DISTINCT vehicle_id, {_TIDY.format("battery_type")},
             TRY_CAST(regexp_extract(lower(trim(battery_pack_configuration)), '^([0-9]+)s[0-9]+p$', 1) AS INT) AS cells_in_series
      FROM vehicle_registry),
c AS (SELECT vehicle_id, cells_in_series, battery_type, CAST(least(floor(soc / 10) * 10, 90) AS INT) AS soc_band, count(*) AS readings,
             median(v / cells_in_series) AS cell_voltage
      FROM r JOIN k USING (vehicle_id) WHERE cells_in_series > 0 GROUP BY ALL)
SELECT *, cell_voltage / median(cell_voltage) OVER (PARTITION BY battery_type, soc_band) AS peer_ratio FROM c"""

SIGNAL_DRIFT_DAILY = FILLED_CTE + """,
vals AS (UNPIVOT (SELECT CAST(timestamp AS DATE) AS d, speed_kmh, battery_voltage, battery_current, battery_soc_percent, battery_temp_celsius
               FROM filled) ON COLUMNS(* EXCLUDE d) INTO NAME signal VALUE x),
days AS (SELECT DISTINCT signal, d AS reading_date FROM vals),
pairs AS (SELECT signal, reading_date, x, vals.d = reading_date AS own
      FROM days JOIN vals USING (signal) WHERE vals.d BETWEEN reading_date - 7 AND reading_date),
shares AS (SELECT signal, reading_date, count(*) FILTER (own) OVER g AS readings, count(*) FILTER (NOT own) OVER g AS baseline_readings,
             count(*) FILTER (own) OVER u AS a, count(*) FILTER (NOT own) OVER u AS b
      FROM pairs WINDOW g AS (PARTITION BY signal, reading_date), u AS (PARTITION BY signal, reading_date ORDER BY x))
SELECT signal, reading_date, readings, baseline_readings, max(abs(a / readings - b / baseline_readings)) AS distance
FROM shares WHERE baseline_readings > 0 GROUP BY ALL"""
