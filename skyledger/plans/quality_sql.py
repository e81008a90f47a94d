"""DuckDB SQL equivalents of the queries in ``plans.quality``."""

from __future__ import annotations

from skyledger.plans.payloads_sql import (
    CLEAN_CURRENT_PAYLOADS,
    CURRENT_RESPONSES,
    UNNEST_HISTORY_HOURS,
)
from skyledger.plans.reports_sql import HOURLY_VALUES, hour_floor

POLL_RELIABILITY = f"""
WITH responses AS (SELECT *, floor(epoch(fetched_at) / 3600)::BIGINT AS slot FROM ({CURRENT_RESPONSES}))
SELECT location_id, scheduled_hours, ok_hours, failed_hours, scheduled_hours - ok_hours - failed_hours AS missed_hours,
       attempts, last_ok_at
FROM (SELECT location_id, (SELECT coalesce(max(slot) - min(slot) + 1, 0) FROM responses) AS scheduled_hours,
             count(DISTINCT slot) FILTER (verdict = 'ok') AS ok_hours, count(DISTINCT slot) - ok_hours AS failed_hours,
             count(ingest_seq) AS attempts, max(fetched_at) FILTER (verdict = 'ok') AS last_ok_at
      FROM tracked_locations LEFT JOIN responses USING (location_id) GROUP BY location_id)"""


def _latest_values_sql(records_sql: str, order_by: str) -> str:
    return f"""
    UNPIVOT (SELECT location_name, observed_at, temp_c, humidity::DOUBLE AS humidity, wind_kph, pressure_mb, precip_mm
             FROM ({records_sql})
             QUALIFY row_number() OVER (PARTITION BY location_name, observed_at ORDER BY {order_by}) = 1)
    ON temp_c, humidity, wind_kph, pressure_mb, precip_mm INTO NAME measure VALUE amount"""


CURRENT_VS_HISTORY = f"""
SELECT location_name, measure, count(*) AS pairs, count(*) FILTER (c.amount != h.amount) AS differing,
       avg(c.amount) AS current_mean, avg(h.amount) AS history_mean,
       avg(abs(c.amount - h.amount)) AS mean_abs_diff, max(abs(c.amount - h.amount)) AS max_abs_diff
FROM ({_latest_values_sql(CLEAN_CURRENT_PAYLOADS, "ingest_seq DESC")}) c
JOIN ({_latest_values_sql(UNNEST_HISTORY_HOURS, "request_seq DESC, hour_pos DESC")}) h
USING (location_name, observed_at, measure)
GROUP BY ALL"""

SHARED_NAME_COLLISIONS = f"""
SELECT location_name, count(DISTINCT location_id) AS places, count(*) AS records,
       count(DISTINCT observed_at) AS observed_times,
       count(DISTINCT observed_at) FILTER (location_id != winner) AS contested_times,
       count(*) FILTER (location_id != winner) AS records_lost
FROM (SELECT *, arg_max(location_id, ingest_seq) OVER (PARTITION BY location_name, observed_at) AS winner
      FROM ({CLEAN_CURRENT_PAYLOADS}) WHERE observed_at IS NOT NULL)
GROUP BY location_name HAVING places >= 2"""


def number_runs(
    source: str,
    partition_by: str,
    order_by: str,
    value_columns: str,
    break_condition: str = "false",
) -> str:
    """Return SQL that numbers runs of consecutive equal values. ``break_condition`` also starts a new run."""
    return f"""
    SELECT *, (sum(is_start::INT) OVER (PARTITION BY {partition_by} ORDER BY {order_by}))::INT AS run
    FROM (SELECT *, lag(row({value_columns})) OVER series IS DISTINCT FROM row({value_columns}) OR {break_condition} AS is_start
          FROM {source} WINDOW series AS (PARTITION BY {partition_by} ORDER BY {order_by}))"""


_TIMED_RECORDS = f"({CLEAN_CURRENT_PAYLOADS}) WHERE observed_at IS NOT NULL"

OBSERVATION_VERSIONS = f"""
SELECT location_name, observed_at, run AS version, min(ingest_seq) AS from_seq,
       lead(min(ingest_seq)) OVER (PARTITION BY location_name, observed_at ORDER BY run) AS to_seq,
       to_seq IS NULL AS is_current, count(*) AS records, {HOURLY_VALUES}
FROM ({number_runs(_TIMED_RECORDS, "location_name, observed_at", "ingest_seq", HOURLY_VALUES)})
GROUP BY location_name, observed_at, run, {HOURLY_VALUES}"""

OBSERVATION_GAPS = f"""
SELECT *, (epoch(gap_end) - epoch(gap_start))::BIGINT // 3600 AS missing_hours
FROM (SELECT location_name, hour_ts + to_hours(1) AS gap_start,
             lead(hour_ts) OVER (PARTITION BY location_name ORDER BY hour_ts) AS gap_end
      FROM (SELECT DISTINCT location_name, {hour_floor("observed_at")} AS hour_ts
            FROM observations WHERE observed_at IS NOT NULL))
WHERE gap_end > gap_start"""

REPORTING_LAG = """
SELECT location_name, untimed, backfilled, polled,
       lags[ceil(50 * polled / 100)::BIGINT] AS lag_p50, lags[ceil(95 * polled / 100)::BIGINT] AS lag_p95,
       lags[-1] AS lag_max, (max(last_fetch) OVER () - last_fetch) // 1000000 AS silent_seconds
FROM (SELECT location_name, count(*) FILTER (age IS NULL) AS untimed, count(*) FILTER (age = 0) AS backfilled,
             count(*) FILTER (age != 0) AS polled, max(epoch_us(fetched_at)) AS last_fetch,
             list(floor(age / 1000000)::BIGINT ORDER BY age) FILTER (age != 0) AS lags
      FROM (SELECT *, epoch_us(fetched_at) - epoch_us(observed_at) AS age FROM observations) GROUP BY ALL)"""

_TEMPERATURES = "observations WHERE observed_at IS NOT NULL AND temp_c IS NOT NULL"
_LONG_PAUSE = "observed_at > lag(observed_at) OVER series + to_hours(3)"

STUCK_SENSORS = f"""
SELECT location_name, min(observed_at) AS started_at, max(observed_at) AS ended_at, count(*) AS readings, temp_c
FROM ({number_runs(_TEMPERATURES, "location_name", "observed_at, id", "temp_c", _LONG_PAUSE)})
GROUP BY location_name, run, temp_c HAVING readings >= 6 AND ended_at >= started_at + to_hours(6)"""

TEMPERATURE_ANOMALIES = f"""
WITH centred AS (
    SELECT *, hour(timezone('UTC', observed_at)) AS hour_of_day, quantile_disc(temp_c, 0.5) OVER peers AS usual_temp_c
    FROM {_TEMPERATURES}
    WINDOW peers AS (PARTITION BY location_name, hour(timezone('UTC', observed_at))) QUALIFY count(*) OVER peers >= 5
)
SELECT id, location_name, observed_at, temp_c, usual_temp_c,
       quantile_disc(abs(temp_c - usual_temp_c), 0.5) OVER (PARTITION BY location_name, hour_of_day) AS usual_deviation
FROM centred QUALIFY abs(temp_c - usual_temp_c) > greatest(5, 5 * usual_deviation)"""
