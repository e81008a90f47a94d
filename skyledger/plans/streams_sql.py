"""DuckDB SQL equivalents of the final tables in ``plans.streams``, excluding the ``id`` column."""

from __future__ import annotations

from skyledger.plans.loads_sql import AFTER_ALL_HISTORY, VALUE_COLUMNS
from skyledger.plans.payloads_sql import CLEAN_CURRENT_PAYLOADS, CURRENT_RESPONSES
from skyledger.plans.reports_sql import LAST_CONDITION, MEANS, ZONE, hour_floor

STREAM_INGEST_CURRENT = f"""
SELECT ingest_seq AS last_seq, {VALUE_COLUMNS} FROM ({CLEAN_CURRENT_PAYLOADS})
QUALIFY observed_at IS NULL OR ingest_seq = max(ingest_seq) OVER (PARTITION BY location_name, observed_at)"""

STREAM_LATE_UPSERT = f"SELECT stored_id, last_seq, last_pos, {VALUE_COLUMNS} FROM ({AFTER_ALL_HISTORY}) WHERE stage > 0"

STREAM_HOURLY_MEANS = f"""
SELECT location_name, {hour_floor("fetched_at", ZONE)} AS hour_ts, count(*) AS readings, {MEANS}, {LAST_CONDITION}
FROM (SELECT *, ingest_seq AS id FROM ({CLEAN_CURRENT_PAYLOADS})) GROUP BY ALL"""

STREAM_LATEST_CONDITIONS = f"""
SELECT ingest_seq, {VALUE_COLUMNS} FROM ({CLEAN_CURRENT_PAYLOADS})
QUALIFY row_number() OVER (PARTITION BY location_name ORDER BY fetched_at DESC, ingest_seq DESC) = 1"""

STREAM_FEED_HEALTH = f"""
SELECT {hour_floor("fetched_at")} - to_hours(hours_in) AS window_start, count(*) AS attempts,
       count(*) FILTER (verdict = 'ok') AS ok, count(*) FILTER (verdict = 'no_response') AS no_response,
       count(*) FILTER (verdict = 'http_error') AS http_error, count(*) FILTER (verdict = 'malformed') AS malformed,
       count(*) FILTER (verdict = 'bad_section') AS bad_section, avg((verdict != 'ok')::INT) AS failure_rate
FROM (SELECT fetched_at, verdict, unnest([0, 1, 2]) AS hours_in FROM ({CURRENT_RESPONSES})) GROUP BY ALL"""

STREAM_SILENCE_ALERTS = f"""
SELECT location_id, silent_from, resumed_at, micros // 1000000 AS silent_seconds
FROM (SELECT location_id, fetched_at AS silent_from,
             lead(fetched_at) OVER (PARTITION BY location_id ORDER BY fetched_at) AS resumed_at,
             epoch_us(coalesce(resumed_at, (SELECT max(fetched_at) FROM current_payloads)))
                 - epoch_us(fetched_at) AS micros
      FROM (SELECT DISTINCT location_id, fetched_at FROM ({CURRENT_RESPONSES}) WHERE verdict = 'ok'))
WHERE micros > 3 * 3600e6"""
