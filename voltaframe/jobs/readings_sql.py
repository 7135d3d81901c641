"""SQL statements of what the reading jobs return, for checking them with an
independent engine (DuckDB) over the same tables registered as views.

They restate each job's definition with plain window functions over the whole
series of a vehicle, without the bucketing the Spark jobs use.
"""

# Time strings: trimmed, checked against the accepted shape, parsed as UTC.
PARSED_READINGS = r"""
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(regexp_replace(timestamp, '^\s+|\s+$', '', 'g'),
              '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?')
         THEN try_strptime(replace(regexp_replace(regexp_replace(timestamp, '^\s+|\s+$', '', 'g'), 'Z$', ''), 'T', ' '),
                           ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S'])
    END AS event_time
  FROM telemetry_raw
)"""

VALID_ROW = """
  (speed_kmh IS NULL OR (NOT isnan(speed_kmh) AND speed_kmh BETWEEN 0 AND 170))
  AND (battery_voltage IS NULL OR (NOT isnan(battery_voltage) AND battery_voltage BETWEEN 0 AND 400))
  AND (battery_current IS NULL OR (NOT isnan(battery_current) AND battery_current BETWEEN -40 AND 40))
  AND (battery_soc_percent IS NULL OR (NOT isnan(battery_soc_percent) AND battery_soc_percent BETWEEN 0 AND 100))
  AND (battery_temp_celsius IS NULL OR (NOT isnan(battery_temp_celsius) AND battery_temp_celsius BETWEEN -20 AND 40))
  AND (latitude IS NULL OR (NOT isnan(latitude) AND latitude BETWEEN -90 AND 90))
  AND (longitude IS NULL OR (NOT isnan(longitude) AND longitude BETWEEN -180 AND 180))
"""

SERIES_ROWS = (
    "WITH "
    + PARSED_READINGS
    + """,
series AS (
  SELECT DISTINCT ON (source_file, record_index) *,
         CAST(floor(epoch_us(event_time) / 1000000) AS BIGINT) AS t
  FROM parsed
  WHERE vehicle_id IS NOT NULL AND event_time IS NOT NULL AND """
    + VALID_ROW
    + """
  ORDER BY source_file, record_index
)"""
)

SERIES_WINDOW = "(PARTITION BY vehicle_id ORDER BY event_time, source_file, record_index)"

VALIDATE_READINGS = "SELECT * FROM telemetry_raw WHERE " + VALID_ROW

PARSE_READING_TIME = (
    "WITH "
    + PARSED_READINGS
    + """
SELECT DISTINCT ON (source_file, record_index) source_file, record_index, event_time AS timestamp,
       CAST(floor(epoch_us(event_time) / 1000000) AS BIGINT) AS unix_timestamp,
       event_time IS NOT NULL AS parse_ok
FROM parsed ORDER BY source_file, record_index"""
)

NEIGHBOR_READINGS = (
    SERIES_ROWS
    + f"""
SELECT source_file, record_index, vehicle_id, t,
       lag(speed_kmh) OVER {SERIES_WINDOW} AS prev_speed, lag(t) OVER {SERIES_WINDOW} AS prev_t,
       lead(speed_kmh) OVER {SERIES_WINDOW} AS next_speed, lead(t) OVER {SERIES_WINDOW} AS next_t
FROM series"""
)

_LINEAR = """
CASE WHEN speed_kmh IS NOT NULL THEN speed_kmh
     WHEN prev_t IS NULL THEN NULL
     WHEN next_t - prev_t <> 0 AND next_t - prev_t < 10
       THEN prev_speed + ((t - prev_t) / (next_t - prev_t)) * (next_speed - prev_speed)
     ELSE prev_speed END"""

_LINEAR_KIND = """
CASE WHEN speed_kmh IS NOT NULL THEN 'measured'
     WHEN prev_t IS NULL THEN 'none'
     WHEN next_t - prev_t <> 0 AND next_t - prev_t < 10 THEN 'interpolated'
     ELSE 'held' END"""

FILL_SPEED_LINEAR = (
    SERIES_ROWS
    + f""",
nb AS (
  SELECT *, lag(speed_kmh) OVER {SERIES_WINDOW} AS prev_speed, lag(t) OVER {SERIES_WINDOW} AS prev_t,
         lead(speed_kmh) OVER {SERIES_WINDOW} AS next_speed, lead(t) OVER {SERIES_WINDOW} AS next_t
  FROM series)
SELECT source_file, record_index, vehicle_id, t, {_LINEAR} AS speed_kmh, {_LINEAR_KIND} AS fill_kind FROM nb"""
)

_HOLD_ROWS = "last_value({c} IGNORE NULLS) OVER (PARTITION BY vehicle_id ORDER BY event_time, source_file, record_index ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
_PEERS = "last_value(h_{c}) OVER (PARTITION BY vehicle_id, event_time ORDER BY source_file, record_index ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
_HOLD = ["battery_voltage", "battery_current", "battery_soc_percent", "battery_temp_celsius"]

FILL_SIGNALS_HOLD = (
    SERIES_ROWS
    + """,
h AS (SELECT *, """
    + ", ".join(_HOLD_ROWS.format(c=c) + f" AS h_{c}" for c in _HOLD)
    + """ FROM series)
SELECT source_file, record_index, vehicle_id, """
    + ", ".join(_PEERS.format(c=c) + f" AS {c}" for c in _HOLD)
    + " FROM h"
)

FILL_SIGNALS_HOLD_ROWS = (
    SERIES_ROWS
    + """
SELECT source_file, record_index, vehicle_id, """
    + ", ".join(_HOLD_ROWS.format(c=c) + f" AS {c}" for c in _HOLD)
    + " FROM series"
)

_STATUS = """
CASE WHEN {s} > 1 AND {c} < 0 THEN 'driving'
     WHEN {s} > 1 AND {c} > 0 THEN 'recuperation'
     WHEN {s} <= -1 AND {c} < 0 THEN 'fault'
     WHEN {s} < 1 AND {s} > -1 AND {c} > 0 THEN 'charging'
     WHEN {s} < 1 AND {s} > -1 AND {c} = 0 THEN 'parking'
     ELSE 'unknown' END"""

FILLED_CTE = (
    SERIES_ROWS
    + f""",
nb AS (
  SELECT *, lag(speed_kmh) OVER {SERIES_WINDOW} AS prev_speed, lag(t) OVER {SERIES_WINDOW} AS prev_t,
         lead(speed_kmh) OVER {SERIES_WINDOW} AS next_speed, lead(t) OVER {SERIES_WINDOW} AS next_t,
         """
    + ", ".join(_HOLD_ROWS.format(c=c) + f" AS h_{c}" for c in _HOLD)
    + f"""
  FROM series),
f AS (
  SELECT source_file, record_index, vehicle_id, event_time AS timestamp, t AS unix_timestamp,
         {_LINEAR} AS speed_kmh, """
    + ", ".join(_PEERS.format(c=c) + f" AS {c}" for c in _HOLD)
    + """, latitude, longitude
  FROM nb),
filled AS (SELECT *, """
    + _STATUS.format(s="speed_kmh", c="battery_current")
    + " AS vehicle_status FROM f)"
)

FILLED_READINGS = FILLED_CTE + "\nSELECT * FROM filled"

LABEL_OPERATING_STATE = (
    "SELECT DISTINCT ON (source_file, record_index) source_file, record_index, "
    + _STATUS.format(s="speed_kmh", c="battery_current")
    + " AS vehicle_status FROM telemetry_raw ORDER BY source_file, record_index"
)

_DISTINCT_RAW = "(SELECT DISTINCT ON (source_file, record_index) * FROM telemetry_raw ORDER BY source_file, record_index)"

_FIELDS = [
    ("speed_kmh", 0, 170),
    ("battery_voltage", 0, 400),
    ("battery_current", -40, 40),
    ("battery_soc_percent", 0, 100),
    ("battery_temp_celsius", -20, 40),
    ("latitude", -90, 90),
    ("longitude", -180, 180),
]


def _bad(c: str, lo: int, hi: int) -> str:
    return f"({c} IS NOT NULL AND (isnan({c}) OR {c} < {lo} OR {c} > {hi}))"


QUARANTINE_INVALID_READINGS = (
    "SELECT source_file, record_index, vehicle_id, timestamp, list_filter(["
    + ", ".join(f"CASE WHEN {_bad(c, lo, hi)} THEN '{c}' END" for c, lo, hi in _FIELDS)
    + f"], lambda x: x IS NOT NULL) AS failed_fields FROM {_DISTINCT_RAW} WHERE NOT ("
    + VALID_ROW
    + ")"
)

NULL_INVALID_CELLS = (
    "SELECT source_file, record_index, vehicle_id, timestamp, "
    + ", ".join(f"CASE WHEN {_bad(c, lo, hi)} THEN NULL ELSE {c} END AS {c}" for c, lo, hi in _FIELDS)
    + f" FROM {_DISTINCT_RAW}"
)

ENFORCE_REQUIRED_FIELDS = f"""
SELECT source_file, record_index,
       list_filter([CASE WHEN vehicle_id IS NULL THEN 'vehicle_id' END, CASE WHEN timestamp IS NULL THEN 'timestamp' END],
                   lambda x: x IS NOT NULL) AS missing_fields
FROM {_DISTINCT_RAW} WHERE vehicle_id IS NULL OR timestamp IS NULL"""

_U = "CAST(('0x' || substr(md5('0|' || source_file || '|' || CAST(record_index AS VARCHAR) || '|{c}'), 1, 8)) AS UBIGINT) / 4294967296.0"

MASK_SIGNAL_NULLS = (
    "SELECT source_file, record_index, vehicle_id, timestamp, "
    + ", ".join(f"CASE WHEN {_U.format(c=c)} < 0.1 THEN NULL ELSE {c} END AS {c}" for c, _, _ in _FIELDS)
    + f" FROM {_DISTINCT_RAW}"
)

BOUND_VIOLATION_SUMMARY = (
    "WITH "
    + PARSED_READINGS.replace("FROM telemetry_raw", f"FROM {_DISTINCT_RAW}")
    + ", u AS ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS field, CAST(event_time AS DATE) AS reading_date, "
        f"CASE WHEN {c} < {lo} THEN 1 ELSE 0 END AS below, "
        f"CASE WHEN NOT isnan({c}) AND {c} > {hi} THEN 1 ELSE 0 END AS above, "
        f"CASE WHEN isnan({c}) THEN 1 ELSE 0 END AS nan FROM parsed"
        for c, lo, hi in _FIELDS
    )
    + """)
SELECT field, reading_date, CAST(sum(below) AS BIGINT) AS below, CAST(sum(above) AS BIGINT) AS above,
       CAST(sum(nan) AS BIGINT) AS nan
FROM u GROUP BY ALL HAVING sum(below) + sum(above) + sum(nan) > 0"""
)

NULL_RATE_BY_VEHICLE_COLUMN = (
    f"WITH d AS {_DISTINCT_RAW}, u AS ("
    + " UNION ALL ".join(
        f"SELECT vehicle_id, '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls "
        f"FROM d GROUP BY vehicle_id"
        for c, _, _ in _FIELDS
    )
    + ") SELECT vehicle_id, column_name, rows, nulls, nulls / rows AS null_rate FROM u"
)

_NINE = "vehicle_id, timestamp, speed_kmh, battery_voltage, battery_current, battery_soc_percent, battery_temp_celsius, latitude, longitude"

DEDUPE_RAW_READINGS = f"""
SELECT source_file, record_index, {_NINE} FROM (
  SELECT *, row_number() OVER (PARTITION BY {_NINE} ORDER BY source_file, record_index) AS rn FROM telemetry_raw)
WHERE rn = 1"""

CONFLICTING_DUPLICATE_READINGS = (
    "WITH "
    + PARSED_READINGS.replace("FROM telemetry_raw", f"FROM {_DISTINCT_RAW}")
    + """
SELECT vehicle_id, event_time AS timestamp, count(*) AS rows,
       count(DISTINCT (speed_kmh, battery_voltage, battery_current, battery_soc_percent, battery_temp_celsius, latitude, longitude)) AS variants
FROM parsed WHERE vehicle_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT (speed_kmh, battery_voltage, battery_current, battery_soc_percent, battery_temp_celsius, latitude, longitude)) >= 2"""
)

_REG_ATTRS = "commercial_name, battery_pack_configuration, battery_type, form_factor, battery_capacity, nominal_voltage, number_of_cell"

ENRICH_WITH_REGISTRY = f"""
SELECT r.*, g.commercial_name, g.battery_pack_configuration, g.battery_type, g.form_factor, g.battery_capacity,
       g.nominal_voltage, g.number_of_cell
FROM telemetry_raw r JOIN vehicle_registry g ON r.vehicle_id = g.vehicle_id"""

LOAD_REGISTRY = f"""
WITH d AS (SELECT DISTINCT vehicle_id, {_REG_ATTRS} FROM vehicle_registry WHERE vehicle_id IS NOT NULL)
SELECT *, count(*) OVER (PARTITION BY vehicle_id) > 1 AS key_conflict FROM d"""

REGISTRY_DUPLICATE_KEYS = """
SELECT vehicle_id, count(*) AS entries,
       count(DISTINCT (commercial_name, battery_pack_configuration, battery_type, form_factor, battery_capacity, nominal_voltage, number_of_cell)) AS distinct_entries,
       list_filter([""" + ", ".join(
    f"CASE WHEN count(DISTINCT ROW({c})) > 1 THEN '{c}' END" for c in _REG_ATTRS.split(", ")
) + """], lambda x: x IS NOT NULL) AS conflicting_columns
FROM vehicle_registry WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id HAVING count(*) >= 2"""

UNREGISTERED_VEHICLE_READINGS = (
    "WITH "
    + PARSED_READINGS.replace("FROM telemetry_raw", f"FROM {_DISTINCT_RAW}")
    + r""",
keys AS (SELECT DISTINCT vehicle_id FROM vehicle_registry WHERE vehicle_id IS NOT NULL),
near AS (SELECT upper(regexp_replace(vehicle_id, '^\s+|\s+$', '', 'g')) AS tidy, min(vehicle_id) AS reg
         FROM keys GROUP BY 1 HAVING count(DISTINCT vehicle_id) = 1),
per AS (SELECT vehicle_id, count(*) AS rows, min(event_time) AS first_time, max(event_time) AS last_time
        FROM parsed WHERE vehicle_id IS NULL OR vehicle_id NOT IN (SELECT vehicle_id FROM keys) GROUP BY vehicle_id)
SELECT per.vehicle_id, rows, first_time, last_time, near.reg AS near_match
FROM per LEFT JOIN near ON upper(regexp_replace(per.vehicle_id, '^\s+|\s+$', '', 'g')) = near.tidy"""
)

_CLEAN_ORDER = (
    "(PARTITION BY vehicle_id ORDER BY event_time, source_file, record_index, commercial_name NULLS FIRST, "
    "battery_pack_configuration NULLS FIRST, battery_type NULLS FIRST, form_factor NULLS FIRST, "
    "battery_capacity NULLS FIRST, nominal_voltage NULLS FIRST, number_of_cell NULLS FIRST)"
)
_CLEAN_PEERS = "last_value(h_{c}) OVER (PARTITION BY vehicle_id, event_time ORDER BY source_file, record_index, commercial_name NULLS FIRST, battery_pack_configuration NULLS FIRST, battery_type NULLS FIRST, form_factor NULLS FIRST, battery_capacity NULLS FIRST, nominal_voltage NULLS FIRST, number_of_cell NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
_CLEAN_HOLD = "last_value({c} IGNORE NULLS) OVER (" + _CLEAN_ORDER[1:-1] + " ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"

CLEAN_TELEMETRY = (
    "WITH "
    + PARSED_READINGS
    + f""",
j AS (
  SELECT p.*, g.commercial_name, g.battery_pack_configuration, g.battery_type, g.form_factor, g.battery_capacity,
         g.nominal_voltage, g.number_of_cell, CAST(floor(epoch_us(p.event_time) / 1000000) AS BIGINT) AS t
  FROM parsed p JOIN vehicle_registry g ON p.vehicle_id = g.vehicle_id
  WHERE p.event_time IS NOT NULL AND {VALID_ROW.replace('speed_kmh', 'p.speed_kmh').replace('battery_', 'p.battery_').replace('latitude', 'p.latitude').replace('longitude', 'p.longitude')}),
nb AS (
  SELECT *, lag(speed_kmh) OVER {_CLEAN_ORDER} AS prev_speed, lag(t) OVER {_CLEAN_ORDER} AS prev_t,
         lead(speed_kmh) OVER {_CLEAN_ORDER} AS next_speed, lead(t) OVER {_CLEAN_ORDER} AS next_t, """
    + ", ".join(_CLEAN_HOLD.format(c=c) + f" AS h_{c}" for c in _HOLD)
    + f"""
  FROM j),
f AS (
  SELECT vehicle_id, event_time AS timestamp, {_LINEAR} AS speed_kmh, """
    + ", ".join(_CLEAN_PEERS.format(c=c) + f" AS {c}" for c in _HOLD)
    + f""", latitude, longitude, source_file, record_index, {_REG_ATTRS}, t AS unix_timestamp
  FROM nb)
SELECT *, """
    + _STATUS.format(s="speed_kmh", c="battery_current")
    + " AS vehicle_status FROM f"
)
