"""DuckDB SQL equivalents of ``plans.steps``.

Results that depend on the text representation of JSON numbers are omitted because DuckDB formats them differently.
"""

from __future__ import annotations

from skyledger.plans import payloads_sql, reports_sql
from skyledger.plans.payloads_sql import double_of, timestamp_of, json_type_of, text_of
from skyledger.plans.reports_sql import HAS_MEASURE, DISPLAY_COLUMNS, ZONE, hour_floor
from skyledger.plans.views_sql import VIEW_AXES

NESTED_SECTIONS = f"""
SELECT section, {json_type_of("json_extract(doc, path)")} AS json_type, count(*) AS responses,
       count(*) FILTER (verdict = 'ok') AS usable
FROM (SELECT *, unnest(['location', 'current', 'condition']) AS section,
             unnest(['$.location', '$.current', '$.current.condition']) AS path
      FROM ({payloads_sql.CURRENT_RESPONSES}) WHERE verdict IN ('ok', 'bad_section'))
GROUP BY ALL"""

_OUT_OF_RANGE_VALUES = f"""
SELECT feed, seq, pos, field, {double_of("received")} AS value
FROM ({payloads_sql.RECEIVED_NUMBERS}) WHERE accepted IS NOT NULL AND kept IS NULL"""

NULL_OUT_OF_RANGE = f"{_OUT_OF_RANGE_VALUES} AND field NOT IN ('humidity', 'is_day')"

INT_DOMAINS = f"{_OUT_OF_RANGE_VALUES} AND field IN ('humidity', 'is_day')"

DEFAULT_LOCATION = f"""
SELECT feed, location_id, count(*) AS records, count(*) - count({text_of("place -> '$.name'")}) AS unnamed
FROM ({payloads_sql.RECEIVED_SECTIONS}) GROUP BY ALL"""

OBSERVED_AT_FALLBACK = f"""
SELECT ingest_seq, {timestamp_of("weather -> '$.last_updated_epoch'")} AS reading_time,
       {timestamp_of("place -> '$.localtime_epoch'")} AS location_time,
       coalesce(reading_time, location_time) AS observed_at
FROM ({payloads_sql.CURRENT_SECTIONS})"""

DROP_UNTIMED_HOURS = f"""
SELECT request_seq, count(*) AS hours, count(*) - count(observed_at) AS dropped
FROM ({payloads_sql.HISTORY_HOURS}) GROUP BY ALL"""

BACKFILL_RANGE = payloads_sql.BACKFILL_RANGES

LOCATION_SET = f"""
SELECT id, {DISPLAY_COLUMNS} FROM observations WHERE location_name IN (SELECT unnest(selected_locations) FROM report_requests)"""

IN_DAY_WINDOW = f"""
SELECT id, clock::DATE AS report_day, {hour_floor("fetched_at", ZONE)} AS hour_ts, hour(clock)::INT AS hour_of_day,
       clock AS fetched_at_local
FROM (SELECT *, timezone({ZONE}, fetched_at) AS clock FROM observations) WHERE hour(clock) >= 1"""

HOUR_AXIS = f"""
SELECT request_id, hour_ts, hour(timezone(zone, hour_ts))::INT AS hour_of_day
FROM (SELECT request_id, zone, unnest(axis) AS hour_ts FROM ({VIEW_AXES}))"""

DROP_EMPTY_HOURS = f"SELECT * FROM ({reports_sql.HOURLY_MEANS}) WHERE {HAS_MEASURE}"

SAMPLES_BY_HOUR = f"""
SELECT report_day, hour_of_day, count(*) AS samples
FROM ({reports_sql.REPORT_HOURS}) WHERE {HAS_MEASURE} GROUP BY ALL"""

DRY_DAY = f"SELECT DISTINCT report_day, location_name, is_dry FROM ({reports_sql.HOUR_OF_DAY_PROFILES})"

LATEST_OBSERVATION = f"""
SELECT report_day, id, {DISPLAY_COLUMNS} FROM ({reports_sql.REPORT_POINTS})
QUALIFY row_number() OVER (PARTITION BY report_day ORDER BY fetched_at DESC, id DESC) = 1"""
