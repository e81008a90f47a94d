"""DuckDB SQL equivalents of the queries in ``plans.reports``."""

from __future__ import annotations

from skyledger.plans.payloads_sql import strip_whitespace

ZONE = "'Asia/Phnom_Penh'"
HAS_NAME = f"{strip_whitespace('location_name')} != ''"
HOURLY_VALUES = "temp_c, humidity, wind_kph, pressure_mb, precip_mm, condition_text"
DISPLAY_COLUMNS = f"fetched_at, observed_at, location_name, region, country, lat, lon, {HOURLY_VALUES}"
MEANS = """avg(temp_c) AS temp_c, avg(humidity) AS humidity, avg(wind_kph) AS wind_kph,
    avg(pressure_mb) AS pressure_mb, avg(precip_mm) AS precip_mm"""
LAST_CONDITION = "last(condition_text ORDER BY fetched_at, id) FILTER (condition_text IS NOT NULL) AS condition_text"
HAS_MEASURE = "coalesce(temp_c, humidity, wind_kph, pressure_mb, precip_mm) IS NOT NULL"


def hour_floor(timestamp: str, zone: str = "'UTC'") -> str:
    """Return SQL that truncates a timestamp to the local hour, using the previous UTC offset if it changed mid-hour."""
    local_ts = f"timezone({zone}, {timestamp})"
    hour_ago = f"({timestamp} - to_hours(1))"
    current_offset_floor = (
        f"({timestamp} - ({local_ts} - date_trunc('hour', {local_ts})))"
    )
    previous_local_ts = f"timezone({zone}, {hour_ago})"
    previous_offset_floor = f"({timestamp} - ({previous_local_ts} - date_trunc('hour', {previous_local_ts})))"
    return f"if(minute(timezone({zone}, {current_offset_floor})) = 0, {current_offset_floor}, {previous_offset_floor})"


def resolve_zone(setting: str) -> str:
    """Return SQL that resolves a time zone setting, using the default zone if NULL and UTC if unrecognised."""
    return f"""CASE WHEN {setting} IS NULL THEN {ZONE}
        WHEN {setting} IN (SELECT name FROM pg_timezone_names()) THEN {setting} ELSE 'UTC' END"""


def distinct_points_sql(source: str = "observations", order_by: str = "id DESC") -> str:
    """Return SQL that deduplicates observations, keeping the first row per key according to ``order_by``."""
    return f"""SELECT * FROM {source}
    QUALIFY row_number() OVER (PARTITION BY location_name, observed_at, fetched_at ORDER BY {order_by}) = 1"""


def report_points_sql(source: str = "observations", order_by: str = "id DESC") -> str:
    """Return SQL that selects deduplicated observations of named locations within a report day's window."""
    return f"""
    SELECT *, timezone({ZONE}, fetched_at)::DATE AS report_day, {hour_floor("fetched_at", ZONE)} AS hour_ts,
           hour(timezone({ZONE}, fetched_at))::INT AS hour_of_day
    FROM ({distinct_points_sql(source, order_by)}) WHERE hour_of_day >= 1 AND {HAS_NAME}"""


REPORT_POINTS = report_points_sql()

REPORT_HOURS = f"""
SELECT report_day, location_name, hour_ts, hour_of_day, {MEANS}, {LAST_CONDITION}, count(*) AS readings
FROM ({REPORT_POINTS}) GROUP BY ALL"""

_SCOPED_HOURS = f"SELECT * REPLACE (unnest([location_name, NULL]) AS location_name) FROM ({REPORT_HOURS})"

SCAN_OBSERVATIONS = f"SELECT id, {DISPLAY_COLUMNS} FROM observations"

HOURLY_MEANS = f"SELECT report_day, location_name, hour_ts, readings, {HOURLY_VALUES} FROM ({REPORT_HOURS})"

PUBLISH_DAY_REPORTS = f"""
WITH hours AS ({REPORT_HOURS}), slots AS (
    SELECT report_day, location_name, timezone({ZONE}, report_day::TIMESTAMP) + to_hours(slot) AS hour_ts,
           (slot % 24)::INT AS hour_of_day
    FROM (SELECT report_day, location_name, unnest(range(1, 25)) AS slot FROM hours GROUP BY report_day, location_name)
)
SELECT slots.*, {HOURLY_VALUES}, coalesce(readings, 0) AS readings
FROM slots LEFT JOIN hours USING (report_day, location_name, hour_ts)"""

DAY_REPORT = f"""
WITH latest AS (
    SELECT timezone({ZONE}, max(fetched_at))::DATE AS shown_day, TIMESTAMPTZ '2026-04-07 07:20:00Z' AS clock,
           timezone({ZONE}, shown_day::TIMESTAMP) + to_hours(1) AS opens,
           if(timezone({ZONE}, clock)::DATE = shown_day, clock, opens + to_hours(23)) AS closes
    FROM observations
), hours AS (
    SELECT location_name, hour_ts, {MEANS}, {LAST_CONDITION}
    FROM ({REPORT_POINTS}) JOIN latest ON report_day = shown_day WHERE fetched_at < closes GROUP BY ALL
), slots AS (
    SELECT location_name, unnest((SELECT generate_series(opens, closes, to_hours(1)) FROM latest)) AS hour_ts
    FROM (SELECT DISTINCT location_name FROM hours)
)
SELECT location_name, hour_ts, hour(timezone({ZONE}, hour_ts))::INT AS hour_of_day, {HOURLY_VALUES}
FROM slots LEFT JOIN hours USING (location_name, hour_ts)"""

RECENT_ROWS = f"""
SELECT (row_number() OVER (ORDER BY fetched_at DESC, id DESC))::INT AS position, id, {DISPLAY_COLUMNS}
FROM observations QUALIFY position <= 500"""

RECENT_ROWS_PER_LOCATION = f"""
SELECT (row_number() OVER (PARTITION BY location_name ORDER BY fetched_at DESC, id DESC))::INT AS position, id, {DISPLAY_COLUMNS}
FROM observations WHERE location_name != '' QUALIFY position <= 500"""

DEDUPE_POINTS = f"""
SELECT id, row_number() OVER (ORDER BY fetched_at, id) AS position, copies, {DISPLAY_COLUMNS}
FROM observations
JOIN (SELECT max(id) AS id, count(*) AS copies FROM observations GROUP BY location_name, observed_at, fetched_at)
USING (id)"""

AVAILABLE_DAYS = f"""
SELECT local_day, (row_number() OVER (ORDER BY local_day))::INT AS position, count(*) AS row_count,
       count(*) FILTER (hour(clock) >= 1) AS rows_in_window,
       min(local_day) OVER () AS first_day, max(local_day) OVER () AS last_day, local_day = last_day AS is_default
FROM (SELECT timezone({ZONE}, fetched_at) AS clock, clock::DATE AS local_day FROM observations) GROUP BY local_day"""

LOCATION_LIST = f"""
SELECT location_name, row_number() OVER (ORDER BY location_name) AS position, count(*) AS row_count,
       timezone({ZONE}, min(fetched_at))::DATE AS first_day, timezone({ZONE}, max(fetched_at))::DATE AS last_day
FROM observations WHERE {HAS_NAME} GROUP BY location_name"""

LOCAL_HOURLY_MEANS = f"""
WITH settings AS (
    SELECT location_query AS location_name, first(dashboard_tz ORDER BY location_id) AS setting
    FROM tracked_locations GROUP BY ALL
), zoned AS (
    SELECT *, {resolve_zone("setting")} AS zone FROM ({distinct_points_sql()}) LEFT JOIN settings USING (location_name)
)
SELECT location_name, {hour_floor("fetched_at", "zone")} AS hour_ts, zone,
       date_trunc('hour', timezone(zone, fetched_at)) AS local_hour, count(*) AS readings, {MEANS}, {LAST_CONDITION}
FROM zoned GROUP BY ALL"""

HEADLINE_TEXTS = """
    coalesce(printf('%.1f', temp_c), 'N/A') AS temp_text,
    coalesce(humidity::VARCHAR, 'N/A') AS humidity_text,
    coalesce(printf('%.1f', wind_kph), 'N/A') AS wind_text,
    coalesce(printf('%.1f', pressure_mb), 'N/A') AS pressure_text"""

HEADLINE_METRICS = f"""
SELECT report_day, location_name, id, fetched_at, {HEADLINE_TEXTS},
       row_number() OVER (PARTITION BY report_day ORDER BY fetched_at DESC, id DESC) = 1 AS newest_of_day
FROM ({REPORT_POINTS})
QUALIFY row_number() OVER (PARTITION BY report_day, location_name ORDER BY fetched_at DESC, id DESC) = 1"""

DAY_COVERAGE = f"""
SELECT report_day, location_name, len(covered)::INT AS covered_hours, 24 AS expected_hours,
       coalesce(array_to_string([slot FOR slot IN range(1, 24) IF slot NOT IN covered], ','), '') AS missing_hours
FROM (SELECT report_day, location_name, list(DISTINCT hour_of_day) AS covered FROM ({_SCOPED_HOURS}) GROUP BY ALL)"""

DAY_TEMP_RANGE = f"""
SELECT * EXCLUDE (pad), temp_min - pad AS axis_low, temp_max + pad AS axis_high
FROM (SELECT report_day, location_name, min(temp_c) AS temp_min, max(temp_c) AS temp_max,
             temp_max - temp_min < 1e-9 AS is_flat, if(is_flat, 1, greatest(0.5, 0.2 * (temp_max - temp_min))) AS pad
      FROM ({_SCOPED_HOURS}) GROUP BY report_day, location_name)"""

HOUR_OF_DAY_PROFILES = f"""
WITH hours AS ({_SCOPED_HOURS}), slots AS (
    SELECT report_day, location_name, count(*) FILTER (precip_mm > 0) = 0 AS is_dry,
           unnest(range(24))::INT AS hour_of_day
    FROM hours GROUP BY report_day, location_name
)
SELECT s.*, avg(precip_mm) AS precip_mm, count(precip_mm) AS locations, count(*) FILTER ({HAS_MEASURE}) AS samples
FROM slots s LEFT JOIN hours h
    ON s.report_day = h.report_day AND s.location_name IS NOT DISTINCT FROM h.location_name
    AND s.hour_of_day = h.hour_of_day
GROUP BY ALL"""

PRECIP_BY_HOUR = f"""
SELECT report_day, hour_of_day, precip_mm, locations, is_dry
FROM ({HOUR_OF_DAY_PROFILES}) WHERE location_name IS NULL"""

PRECIP_OR_SAMPLES = f"""
SELECT report_day, location_name, hour_of_day, if(is_dry, 'samples', 'precip') AS kind,
       if(is_dry, samples, precip_mm) AS value
FROM ({HOUR_OF_DAY_PROFILES}) WHERE NOT is_dry OR samples > 0"""

METRIC_SERIES = f"""
WITH grid AS ({PUBLISH_DAY_REPORTS}), lines AS (
    SELECT report_day, location_name, 'temp_c' AS measure, hour_ts, temp_c AS value, condition_text FROM grid
    UNION ALL
    SELECT report_day, location_name, 'humidity', hour_ts, humidity, NULL FROM grid
), counted AS (
    SELECT *, count(*) FILTER (value IS NULL)
        OVER (PARTITION BY report_day, location_name, measure ORDER BY hour_ts) AS gaps_so_far
    FROM lines
)
SELECT report_day, location_name, measure, hour_ts, value,
       CASE WHEN value IS NOT NULL THEN dense_rank()
           OVER (PARTITION BY report_day, location_name, measure, value IS NULL ORDER BY gaps_so_far)
       END::INT AS segment,
       condition_text
FROM counted"""

WIND_PRESSURE_POINTS = f"""
SELECT report_day, location_name, hour_ts, wind_kph, pressure_mb, condition_text
FROM ({REPORT_HOURS}) WHERE wind_kph IS NOT NULL AND pressure_mb IS NOT NULL"""


def _latest_n_per_day_sql(condition: str, limit: int) -> str:
    return f"""
    SELECT *, (row_number() OVER (PARTITION BY report_day ORDER BY fetched_at, id))::INT AS position
    FROM (SELECT * FROM ({REPORT_POINTS}) WHERE {condition}
          QUALIFY row_number() OVER (PARTITION BY report_day ORDER BY fetched_at DESC, id DESC) <= {limit})"""


MAP_POINTS = f"SELECT report_day, position, id, lat, lon FROM ({_latest_n_per_day_sql('lat IS NOT NULL AND lon IS NOT NULL', 100)})"

LATEST_ROWS = f"""
SELECT report_day, position, id, {DISPLAY_COLUMNS}, timezone({ZONE}, fetched_at) AS fetched_at_local FROM ({_latest_n_per_day_sql("true", 50)})"""
