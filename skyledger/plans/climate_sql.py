"""DuckDB reference queries for the exact (non-approximate) plans in ``plans.climate``."""

from __future__ import annotations

from skyledger.plans.reports_sql import (
    MEANS,
    HAS_NAME,
    WIND_PRESSURE_POINTS,
    ZONE,
    hour_floor,
)

IS_KNOWN_LOCATION = f"{HAS_NAME} AND location_name != 'Unknown'"

TIMED_ROWS = f"""
SELECT *, {hour_floor("observed_at")} AS hour_ts, timezone('UTC', observed_at)::DATE AS observed_day,
       timezone({ZONE}, observed_at)::DATE AS local_day
FROM observations WHERE observed_at IS NOT NULL"""

OBSERVED_HOURS = f"""
SELECT location_name, local_day, hour_ts, epoch(hour_ts)::BIGINT // 3600 AS slot, {MEANS}
FROM ({TIMED_ROWS}) GROUP BY ALL"""

DAILY_SUMMARY = f"""
WITH from_rows AS (
    SELECT location_name, local_day, count(*) AS readings, count(DISTINCT hour_ts)::INT AS covered_hours,
           min(temp_c) AS temp_min, max(temp_c) AS temp_max, max(wind_kph) AS wind_max,
           first(condition_text ORDER BY frequency DESC, condition_text) AS main_condition
    FROM (SELECT *, count(condition_text) OVER (PARTITION BY location_name, local_day, condition_text) AS frequency
          FROM ({TIMED_ROWS}))
    GROUP BY ALL
), from_hours AS (
    SELECT location_name, local_day, avg(temp_c) AS temp_mean, avg(humidity) AS humidity_mean,
           sum(precip_mm) AS precip_total
    FROM ({OBSERVED_HOURS}) GROUP BY ALL
)
SELECT location_name, local_day, readings, covered_hours, temp_min, temp_max, temp_mean, humidity_mean, wind_max,
       precip_total, main_condition
FROM from_rows JOIN from_hours USING (location_name, local_day)"""

REGIONAL_ROLLUP = f"""
WITH sites AS (
    SELECT observed_day, country, region, location_name, count(*) AS n, max(precip_mm) AS peak,
           avg(temp_c) AS mean, min(temp_c) AS low, max(temp_c) AS high
    FROM ({TIMED_ROWS}) GROUP BY ALL
)
SELECT observed_day, level, if(level = 'all', NULL, country) AS country, if(level = 'region', region, NULL) AS region,
       sum(n)::BIGINT AS readings, count(*) AS sites, count(*) FILTER (peak > 0) AS wet_sites,
       avg(mean) AS temp_mean, min(low) AS temp_min, max(high) AS temp_max
FROM (SELECT *, unnest(['region', 'country', 'all']) AS level FROM sites) GROUP BY 1, 2, 3, 4"""

ROLLING_DAY_STATS = f"""
WITH hours AS ({OBSERVED_HOURS})
SELECT h.location_name, h.hour_ts, count(past.temp_c)::INT AS temp_hours, avg(past.temp_c) AS temp_mean_24h,
       min(past.temp_c) AS temp_min_24h, max(past.temp_c) AS temp_max_24h, sum(past.precip_mm) AS precip_24h,
       h.pressure_mb, max(past.pressure_mb) FILTER (past.slot = h.slot - 3) AS pressure_3h_ago
FROM (SELECT *, unnest(generate_series(slot - 23, slot)) AS past_slot FROM hours) h
JOIN hours past ON past.location_name = h.location_name AND past.slot = h.past_slot
GROUP BY h.location_name, h.hour_ts, h.pressure_mb"""

INTERPOLATE_HOURLY_GAPS = f"""
WITH known AS (
    SELECT *, lag(temp_c) OVER series AS previous, slot - lag(slot) OVER series AS span
    FROM ({OBSERVED_HOURS}) WHERE temp_c IS NOT NULL WINDOW series AS (PARTITION BY location_name ORDER BY slot)
)
SELECT location_name, hour_ts, temp_c, false AS is_filled FROM known
UNION ALL
SELECT location_name, hour_ts - to_hours(back), (previous * back + temp_c * (span - back)) / span, true
FROM (SELECT *, unnest(range(1, span)) AS back FROM known WHERE span <= 7)"""

RAIN_EVENTS = f"""
WITH wet AS (
    SELECT *, count(*) OVER (PARTITION BY location_name ORDER BY slot RANGE 3 PRECEDING) = 1 AS is_start
    FROM ({OBSERVED_HOURS}) WHERE precip_mm > 0
)
SELECT location_name, started_at, max(hour_ts) + to_hours(1) AS ended_at, count(*) AS wet_hours,
       sum(precip_mm) AS total_mm, max(precip_mm) AS peak_mm
FROM (SELECT *, max(hour_ts) FILTER (is_start) OVER (PARTITION BY location_name ORDER BY slot) AS started_at FROM wet)
GROUP BY location_name, started_at"""

CONDITION_TRANSITIONS = f"""
WITH hours AS (
    SELECT location_name, hour_ts, lower(last(condition_text ORDER BY observed_at, id)) AS sky
    FROM ({TIMED_ROWS}) WHERE condition_text IS NOT NULL GROUP BY ALL
)
SELECT a.sky AS from_condition, b.sky AS to_condition, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY a.sky) AS probability
FROM hours a JOIN hours b ON b.location_name = a.location_name AND b.hour_ts = a.hour_ts + to_hours(1)
GROUP BY a.sky, b.sky"""

DAILY_EXTREMES = f"""
WITH entries AS (
    SELECT observed_day, location_name, observed_at, unnest(['hottest', 'coldest', 'windiest', 'wettest']) AS category,
           unnest([temp_c, temp_c, wind_kph, nullif(precip_mm, 0)]) AS value
    FROM ({TIMED_ROWS}) WHERE {IS_KNOWN_LOCATION}
), best AS (
    SELECT *, if(category = 'coldest', value, -value) AS score FROM entries WHERE value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY observed_day, category, location_name ORDER BY score, observed_at) = 1
)
SELECT observed_day, category,
       (row_number() OVER (PARTITION BY observed_day, category ORDER BY score, location_name))::INT AS position,
       location_name, value, observed_at
FROM best QUALIFY position <= 10"""

WIND_PRESSURE_FIT = f"""
SELECT location_name, points, wind_mean, pressure_mean, if(fits, r, NULL) AS correlation, if(fits, b, NULL) AS slope
FROM (SELECT location_name, count(*) AS points, avg(wind_kph) AS wind_mean, avg(pressure_mb) AS pressure_mean,
             corr(wind_kph, pressure_mb) AS r, regr_slope(wind_kph, pressure_mb) AS b,
             points >= 3 AND least(max(wind_kph) - min(wind_kph), max(pressure_mb) - min(pressure_mb)) >= 1e-9 AS fits
      FROM ({WIND_PRESSURE_POINTS}) GROUP BY location_name)"""
