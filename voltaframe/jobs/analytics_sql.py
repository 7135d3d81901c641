"""SQL statements of what the analytics jobs return, over the filled readings,
for checking the Spark jobs with DuckDB. Whole-series windows, no bucketing."""

from voltaframe.jobs.readings_sql import FILLED_CTE, SERIES_ROWS, VALID_ROW

W = "(PARTITION BY vehicle_id ORDER BY timestamp, source_file, record_index)"
_RUNNING = "(PARTITION BY vehicle_id ORDER BY timestamp, source_file, record_index ROWS UNBOUNDED PRECEDING)"
_FIRST_SOC = "first(battery_soc_percent ORDER BY timestamp, source_file, record_index) FILTER (WHERE battery_soc_percent IS NOT NULL)"
_LAST_SOC = "last(battery_soc_percent ORDER BY timestamp, source_file, record_index) FILTER (WHERE battery_soc_percent IS NOT NULL)"


def _runs(member: str) -> str:
    """Run labels for maximal runs of member rows, each at most 300 s apart."""
    return f""",
s AS (
  SELECT *, coalesce({member}, false) AS m,
         lag(coalesce({member}, false)) OVER {W} AS pm, lag(unix_timestamp) OVER {W} AS pt,
         lead(coalesce({member}, false)) OVER {W} AS nm, lead(unix_timestamp) OVER {W} AS nt,
         lead(speed_kmh) OVER {W} AS ns
  FROM filled),
r AS (
  SELECT *, sum(CASE WHEN m AND NOT (coalesce(pm, false) AND unix_timestamp - pt <= 300) THEN 1 ELSE 0 END)
            OVER {_RUNNING} AS run,
         coalesce(nm, false) AND nt - unix_timestamp <= 300 AS pair
  FROM s)"""


DRIVE_SESSIONS = FILLED_CTE + _runs("speed_kmh > 1") + f"""
SELECT vehicle_id, min(timestamp) AS start_time, max(timestamp) AS end_time, count(*) AS readings,
       max(unix_timestamp) - min(unix_timestamp) AS duration_s, max(speed_kmh) AS max_speed,
       coalesce(sum(CASE WHEN pair THEN (nt - unix_timestamp) / 3600 * (speed_kmh + ns) / 2 END), 0) AS distance_km,
       {_FIRST_SOC} AS soc_start, {_LAST_SOC} AS soc_end
FROM r WHERE m GROUP BY vehicle_id, run"""

CHARGING_SESSIONS = FILLED_CTE + _runs("vehicle_status = 'charging'") + f"""
SELECT vehicle_id, min(timestamp) AS start_time, max(timestamp) AS end_time, count(*) AS readings,
       {_FIRST_SOC} AS soc_start, {_LAST_SOC} AS soc_end,
       coalesce(sum(CASE WHEN pair THEN coalesce(battery_voltage * battery_current * (nt - unix_timestamp) / 3600000, 0) END), 0) AS energy_kwh
FROM r WHERE m GROUP BY vehicle_id, run"""

TEMPERATURE_EXCURSIONS = FILLED_CTE + _runs("battery_temp_celsius > 35") + """
SELECT vehicle_id, min(timestamp) AS start_time, max(timestamp) AS end_time, count(*) AS readings,
       max(battery_temp_celsius) AS max_temp
FROM r WHERE m GROUP BY vehicle_id, run"""

_PAIRS = FILLED_CTE + f""",
p AS (
  SELECT *, lead(unix_timestamp) OVER {W} - unix_timestamp AS dt, lead(speed_kmh) OVER {W} AS s2,
         CAST(timestamp AS DATE) AS reading_date
  FROM filled)"""

DISTANCE_DAILY = _PAIRS + """
SELECT vehicle_id, reading_date, count(*) AS pairs, sum(dt / 3600 * (speed_kmh + s2) / 2) AS distance_km,
       CAST(coalesce(sum(CASE WHEN (speed_kmh + s2) / 2 > 1 THEN dt END), 0) AS BIGINT) AS moving_s
FROM p WHERE dt > 0 AND dt <= 60 AND speed_kmh IS NOT NULL AND s2 IS NOT NULL
GROUP BY vehicle_id, reading_date"""

ENERGY_THROUGHPUT_DAILY = _PAIRS + """,
e AS (SELECT *, battery_voltage * battery_current * dt / 3600000 AS e FROM p
      WHERE dt > 0 AND dt <= 60 AND battery_voltage IS NOT NULL AND battery_current IS NOT NULL)
SELECT vehicle_id, reading_date, count(*) AS pairs, coalesce(sum(e) FILTER (WHERE e > 0), 0) AS charged_kwh,
       coalesce(-sum(e) FILTER (WHERE e < 0), 0) AS discharged_kwh
FROM e GROUP BY vehicle_id, reading_date"""

STATUS_TIME_PER_VEHICLE_DAY = _PAIRS + """
SELECT vehicle_id, reading_date, vehicle_status, count(*) AS readings,
       CAST(sum(coalesce(least(dt, 60), 0)) AS BIGINT) AS seconds
FROM p GROUP BY vehicle_id, reading_date, vehicle_status"""

_HAVERSINE = """2 * 6371.0088 * asin(least(1, sqrt(pow(sin((radians(lat2) - radians(latitude)) / 2), 2)
  + cos(radians(latitude)) * cos(radians(lat2)) * pow(sin((radians(lon2) - radians(longitude)) / 2), 2))))"""

_POSITION_PAIRS = FILLED_CTE + f""",
pos AS (SELECT * FROM filled WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)),
pp AS (
  SELECT *, lead(unix_timestamp) OVER {W} - unix_timestamp AS dt, lead(latitude) OVER {W} AS lat2,
         lead(longitude) OVER {W} AS lon2, lead(timestamp) OVER {W} AS to_time,
         lead(source_file) OVER {W} AS sf2, lead(record_index) OVER {W} AS ri2
  FROM pos),
pd AS (SELECT *, {_HAVERSINE} AS d FROM pp WHERE lat2 IS NOT NULL)"""

GPS_DISTANCE_DAILY = _POSITION_PAIRS + """
SELECT vehicle_id, CAST(timestamp AS DATE) AS reading_date, count(*) AS pairs, sum(d) AS gps_km
FROM pd WHERE dt > 0 AND dt <= 600 GROUP BY ALL"""

GPS_JUMPS = _POSITION_PAIRS + """
SELECT vehicle_id, sf2 AS source_file, ri2 AS record_index, timestamp AS from_time, to_time, d AS distance_km,
       CASE WHEN dt > 0 THEN d / (dt / 3600) END AS implied_kmh
FROM pd WHERE (dt > 0 AND d / (dt / 3600) > 300) OR (dt = 0 AND d > 0)"""

SENSOR_GAPS = SERIES_ROWS + """,
secs AS (SELECT DISTINCT vehicle_id, t FROM series),
g AS (SELECT vehicle_id, t, lead(t) OVER (PARTITION BY vehicle_id ORDER BY t) AS t2 FROM secs)
SELECT vehicle_id, to_timestamp(t)::TIMESTAMP AS gap_start, to_timestamp(t2)::TIMESTAMP AS gap_end, t2 - t AS gap_s
FROM g WHERE t2 - t > 60"""


def _stuck(col: str) -> str:
    return f"""
SELECT vehicle_id, '{col}' AS column_name, first(source_file ORDER BY event_time, source_file, record_index) AS start_source_file,
       first(record_index ORDER BY event_time, source_file, record_index) AS start_record_index, min({col}) AS value,
       count(*) AS run_rows, min(event_time) AS start_time, max(event_time) AS end_time
FROM (
  SELECT *, sum(CASE WHEN p IS NULL OR p <> {col} THEN 1 ELSE 0 END)
            OVER (PARTITION BY vehicle_id ORDER BY event_time, source_file, record_index ROWS UNBOUNDED PRECEDING) AS run
  FROM (SELECT *, lag({col}) OVER (PARTITION BY vehicle_id ORDER BY event_time, source_file, record_index) AS p
        FROM series WHERE {col} IS NOT NULL))
GROUP BY vehicle_id, run HAVING count(*) >= 20"""


STUCK_SENSOR_RUNS = SERIES_ROWS + "\n" + "\nUNION ALL".join(
    _stuck(c) for c in ("battery_voltage", "battery_soc_percent", "battery_temp_celsius")
)

_ORDER = "timestamp, source_file, record_index"

FLEET_LATEST_STATE = FILLED_CTE + f"""
SELECT vehicle_id, last(timestamp ORDER BY {_ORDER}) AS timestamp, last(speed_kmh ORDER BY {_ORDER}) AS speed_kmh,
       last(battery_soc_percent ORDER BY {_ORDER}) AS battery_soc_percent,
       last(battery_temp_celsius ORDER BY {_ORDER}) AS battery_temp_celsius,
       last(vehicle_status ORDER BY {_ORDER}) AS vehicle_status,
       last(latitude ORDER BY {_ORDER}) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS last_latitude,
       last(longitude ORDER BY {_ORDER}) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS last_longitude,
       last(timestamp ORDER BY {_ORDER}) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS position_time
FROM filled GROUP BY vehicle_id"""

RESAMPLE_MINUTE = FILLED_CTE + """
SELECT vehicle_id, date_trunc('minute', timestamp) AS minute, count(*) AS readings, avg(speed_kmh) AS speed_avg,
       max(speed_kmh) AS speed_max, min(battery_soc_percent) AS soc_min, max(battery_soc_percent) AS soc_max,
       avg(battery_temp_celsius) AS temp_avg
FROM filled GROUP BY ALL"""

STATUS_COUNTS_HOURLY = FILLED_CTE + """
SELECT date_trunc('hour', timestamp) AS hour, vehicle_status, count(*) AS readings, count(DISTINCT vehicle_id) AS vehicles
FROM filled GROUP BY ALL"""

SPEED_HISTOGRAM = FILLED_CTE + """
SELECT vehicle_status, CAST(floor(speed_kmh / 10) * 10 AS INTEGER) AS bin_start, count(*) AS readings
FROM filled WHERE speed_kmh IS NOT NULL GROUP BY ALL"""

GEO_GRID_DENSITY = FILLED_CTE + """
SELECT CAST(floor(latitude * 100) AS BIGINT) AS lat_cell, CAST(floor(longitude * 100) AS BIGINT) AS lon_cell,
       count(*) AS readings, count(DISTINCT vehicle_id) AS vehicles, count(*) FILTER (WHERE vehicle_status = 'driving') AS driving
FROM filled WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)
GROUP BY ALL"""

ROLLING_SPEED_MEAN_5MIN = FILLED_CTE + """
SELECT source_file, record_index, vehicle_id, unix_timestamp,
       avg(speed_kmh) OVER r AS speed_mean_5min, count(speed_kmh) OVER r AS speed_count_5min
FROM filled WINDOW r AS (PARTITION BY vehicle_id ORDER BY unix_timestamp RANGE BETWEEN 300 PRECEDING AND CURRENT ROW)"""

SOC_RATE_OF_CHANGE = FILLED_CTE + f"""
SELECT source_file, record_index, vehicle_id, unix_timestamp,
       CASE WHEN lag(unix_timestamp) OVER {W} IS NOT NULL AND battery_soc_percent IS NOT NULL
                 AND lag(battery_soc_percent) OVER {W} IS NOT NULL AND unix_timestamp > lag(unix_timestamp) OVER {W}
            THEN (battery_soc_percent - lag(battery_soc_percent) OVER {W}) * 3600 / (unix_timestamp - lag(unix_timestamp) OVER {W})
       END AS soc_rate_per_hour
FROM filled"""

SOC_AT_HEALTH_CHECK = FILLED_CTE + f"""
SELECT c.check_id, c.vehicle_id, c.checked_at::TIMESTAMP AS checked_at,
       last(f.timestamp ORDER BY f.{_ORDER.replace(', ', ', f.')}) AS reading_time,
       last(f.battery_soc_percent ORDER BY f.{_ORDER.replace(', ', ', f.')}) AS battery_soc_percent,
       last(f.battery_voltage ORDER BY f.{_ORDER.replace(', ', ', f.')}) AS battery_voltage,
       last(f.battery_temp_celsius ORDER BY f.{_ORDER.replace(', ', ', f.')}) AS battery_temp_celsius,
       CAST(floor(epoch(c.checked_at::TIMESTAMP)) AS BIGINT) - CAST(floor(epoch(last(f.timestamp ORDER BY f.{_ORDER.replace(', ', ', f.')}))) AS BIGINT) AS age_s
FROM health_checks c LEFT JOIN filled f ON f.vehicle_id = c.vehicle_id AND f.timestamp <= c.checked_at::TIMESTAMP
GROUP BY c.check_id, c.vehicle_id, c.checked_at"""

HEALTH_CHECK_FEATURES = FILLED_CTE + """,
per AS (
  SELECT vehicle_id, count(*) AS readings, avg(battery_temp_celsius) AS avg_temp, max(battery_temp_celsius) AS max_temp,
         avg(abs(battery_current)) AS mean_abs_current, avg(battery_voltage) AS avg_voltage,
         count(*) FILTER (WHERE vehicle_status = 'driving') AS driving
  FROM filled GROUP BY vehicle_id)
SELECT c.check_id, c.vehicle_id, coalesce(per.readings, 0) AS readings, avg_temp, max_temp, mean_abs_current, avg_voltage,
       CASE WHEN coalesce(per.readings, 0) > 0 THEN driving / per.readings END AS share_driving, c.odometer_km, c.soh_percent
FROM health_checks c LEFT JOIN per USING (vehicle_id)"""

HEALTH_TREND_PER_VEHICLE = """
SELECT vehicle_id, count(*) AS checks,
       covar_pop(epoch_us(checked_at) / 86400000000, soh_percent) / var_pop(epoch_us(checked_at) / 86400000000) * 365 AS slope_per_year,
       last(soh_percent ORDER BY checked_at, check_id) AS last_soh
FROM health_checks WHERE soh_percent IS NOT NULL
GROUP BY vehicle_id HAVING count(*) >= 2 AND count(DISTINCT checked_at) >= 2"""

VOLTAGE_SOC_CORRELATION = SERIES_ROWS + """
SELECT vehicle_id, count(*) AS n,
       CASE WHEN stddev_pop(battery_voltage) > 0 AND stddev_pop(battery_soc_percent) > 0 THEN corr(battery_voltage, battery_soc_percent) END AS pearson_r
FROM series WHERE battery_voltage IS NOT NULL AND battery_soc_percent IS NOT NULL
GROUP BY vehicle_id HAVING count(*) >= 3"""

TOP_HOTTEST_VEHICLES_DAILY = FILLED_CTE + """,
per AS (SELECT CAST(timestamp AS DATE) AS reading_date, vehicle_id, max(battery_temp_celsius) AS max_temp
        FROM filled WHERE battery_temp_celsius IS NOT NULL GROUP BY ALL),
rk AS (SELECT *, CAST(row_number() OVER (PARTITION BY reading_date ORDER BY max_temp DESC, vehicle_id ASC) AS INTEGER) AS rank FROM per)
SELECT reading_date, rank, vehicle_id, max_temp FROM rk WHERE rank <= 3"""

_DISTANCE_CTE = DISTANCE_DAILY.replace(FILLED_CTE, "")

RANK_VEHICLES_BY_DISTANCE = (
    _PAIRS
    + """,
dd AS (SELECT vehicle_id, reading_date, sum(dt / 3600 * (speed_kmh + s2) / 2) AS distance_km
       FROM p WHERE dt > 0 AND dt <= 60 AND speed_kmh IS NOT NULL AND s2 IS NOT NULL GROUP BY ALL),
tot AS (SELECT vehicle_id, sum(distance_km) AS total_km FROM dd GROUP BY vehicle_id)
SELECT vehicle_id, total_km, CAST(rank() OVER (ORDER BY total_km DESC) AS INTEGER) AS rank,
       total_km / sum(total_km) OVER () AS pct_of_fleet
FROM tot"""
)

PACK_ENERGY_REMAINING = FLEET_LATEST_STATE.replace("\nSELECT vehicle_id, last(timestamp", ",\nlatest AS (SELECT vehicle_id, last(timestamp", 1) + """),
cap AS (SELECT vehicle_id, CASE WHEN count(DISTINCT battery_capacity) = 1 THEN max(battery_capacity) END AS capacity_kwh
        FROM vehicle_registry WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id)
SELECT l.vehicle_id, l.battery_soc_percent AS soc, cap.capacity_kwh, l.battery_soc_percent / 100 * cap.capacity_kwh AS energy_kwh
FROM latest l JOIN cap USING (vehicle_id)"""

FLEET_ROLLUP_BY_PACK = FILLED_CTE + """,
reg AS (SELECT DISTINCT * FROM vehicle_registry WHERE vehicle_id IS NOT NULL),
j AS (SELECT f.vehicle_id, f.battery_temp_celsius, reg.battery_type, reg.form_factor FROM filled f JOIN reg USING (vehicle_id))
SELECT CAST(CASE grouping(battery_type, form_factor) WHEN 0 THEN 2 WHEN 1 THEN 1 ELSE 0 END AS INTEGER) AS level,
       battery_type, form_factor, count(*) AS readings, count(DISTINCT vehicle_id) AS vehicles, avg(battery_temp_celsius) AS avg_temp
FROM j GROUP BY ROLLUP (battery_type, form_factor)"""

REGULAR_GRID_HOLD = FILLED_CTE + f""",
nx AS (SELECT *, lead(unix_timestamp) OVER {W} AS t2 FROM filled),
rg AS (SELECT *, CAST(ceil(unix_timestamp / 10) * 10 AS BIGINT) AS g0,
              CAST(floor(CASE WHEN t2 IS NULL THEN unix_timestamp + 599 ELSE least(t2 - 1, unix_timestamp + 599) END / 10) * 10 AS BIGINT) AS g1
       FROM nx)
SELECT vehicle_id, to_timestamp(g)::TIMESTAMP AS grid_time, speed_kmh, battery_soc_percent, vehicle_status, g - unix_timestamp AS age_s
FROM rg, generate_series(g0, g1, 10) AS gs(g) WHERE g1 >= g0"""

_DAILY = _PAIRS + """,
dist AS (SELECT vehicle_id, reading_date, sum(dt / 3600 * (speed_kmh + s2) / 2) AS distance_km FROM p
         WHERE dt > 0 AND dt <= 60 AND speed_kmh IS NOT NULL AND s2 IS NOT NULL GROUP BY ALL),
en AS (SELECT vehicle_id, reading_date,
              coalesce(sum(battery_voltage * battery_current * dt / 3600000) FILTER (WHERE battery_voltage * battery_current * dt > 0), 0) AS charged_kwh,
              coalesce(-sum(battery_voltage * battery_current * dt / 3600000) FILTER (WHERE battery_voltage * battery_current * dt < 0), 0) AS discharged_kwh
       FROM p WHERE dt > 0 AND dt <= 60 AND battery_voltage IS NOT NULL AND battery_current IS NOT NULL GROUP BY ALL),
drv AS (SELECT vehicle_id, reading_date, sum(coalesce(least(dt, 60), 0)) AS driving_s FROM p
        WHERE vehicle_status = 'driving' GROUP BY ALL),
base AS (SELECT vehicle_id, reading_date, count(*) AS readings, max(battery_temp_celsius) AS max_temp,
                min(battery_soc_percent) AS min_soc FROM p GROUP BY ALL),
raw_parsed AS (
  SELECT DISTINCT ON (source_file, record_index) vehicle_id, source_file, record_index,
    CAST(CASE WHEN regexp_full_match(regexp_replace(timestamp, '^\\s+|\\s+$', '', 'g'),
              '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?Z?')
         THEN try_strptime(replace(regexp_replace(regexp_replace(timestamp, '^\\s+|\\s+$', '', 'g'), 'Z$', ''), 'T', ' '),
                           ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) END AS DATE) AS reading_date
  FROM telemetry_raw WHERE NOT (""" + VALID_ROW + """) ORDER BY source_file, record_index),
dropped AS (SELECT vehicle_id, reading_date, count(*) AS dropped_rows FROM raw_parsed
            WHERE vehicle_id IS NOT NULL AND reading_date IS NOT NULL GROUP BY ALL),
report AS (
  SELECT b.vehicle_id, b.reading_date, b.readings, coalesce(dist.distance_km, 0) AS distance_km,
         coalesce(en.charged_kwh, 0) AS charged_kwh, coalesce(en.discharged_kwh, 0) AS discharged_kwh,
         CAST(coalesce(drv.driving_s, 0) AS BIGINT) AS driving_s, b.max_temp, b.min_soc,
         coalesce(dropped.dropped_rows, 0) AS dropped_rows
  FROM base b LEFT JOIN dist USING (vehicle_id, reading_date) LEFT JOIN en USING (vehicle_id, reading_date)
  LEFT JOIN drv USING (vehicle_id, reading_date) LEFT JOIN dropped USING (vehicle_id, reading_date))"""

VEHICLE_DAILY_REPORT = _DAILY + "\nSELECT * FROM report"

FLEET_DAILY_KPIS = _DAILY + """
SELECT reading_date, count(*) AS active_vehicles, sum(readings) AS readings, sum(distance_km) AS distance_km,
       sum(charged_kwh) AS charged_kwh, sum(discharged_kwh) AS discharged_kwh, sum(dropped_rows) AS dropped_rows,
       sum(dropped_rows) / (sum(readings) + sum(dropped_rows)) AS drop_share
FROM report GROUP BY reading_date"""
