"""DuckDB reference queries for ``plans.fetches``."""

from __future__ import annotations

from skyledger.plans.payloads_sql import PLAN_BACKFILL_REQUESTS
from skyledger.plans.reports_sql import hour_floor


def _last_attempts_sql(
    requests: str, archive: str, time_column: str, seq_column: str, max_attempts: int
) -> str:
    return f"""
    WITH answers AS (
        SELECT *, row_number() OVER (PARTITION BY location_id, {time_column} ORDER BY {seq_column}) AS attempts,
               http_status < 400 AND json_valid(body) AS works
        FROM (SELECT DISTINCT * FROM {archive})
    ), outcomes AS (
        SELECT location_id, {time_column}, least(min(attempts) FILTER (works), {max_attempts})::INT AS attempts
        FROM ({requests}) LEFT JOIN answers USING (location_id, {time_column}) GROUP BY ALL
    )
    SELECT outcomes.*, coalesce(works, false) AS succeeded, {seq_column}, http_status, body
    FROM outcomes LEFT JOIN answers USING (location_id, {time_column}, attempts)"""


_POLL_RESPONSES = (
    f"(SELECT *, {hour_floor('fetched_at')} AS poll_hour FROM current_payloads)"
)
_POLL_REQUESTS = f"""
SELECT location_id, unnest((SELECT list(DISTINCT poll_hour) FROM {_POLL_RESPONSES})) AS poll_hour FROM tracked_locations"""

FETCH_CURRENT_PAYLOADS = _last_attempts_sql(
    _POLL_REQUESTS, _POLL_RESPONSES, "poll_hour", "ingest_seq", 3
)

FETCH_HISTORY_PAYLOADS = f"""
SELECT * EXCLUDE (body), length(body)::INT AS body_chars,
       bool_and(succeeded) OVER (PARTITION BY location_id) AS location_complete
FROM ({_last_attempts_sql(PLAN_BACKFILL_REQUESTS, "history_payloads", "request_day", "request_seq", 2)})"""
