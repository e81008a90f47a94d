"""DuckDB reference queries for ``plans.loads``, excluding newly generated ids, which are implementation-specific."""

from __future__ import annotations

from skyledger.plans.payloads_sql import (
    CLEAN_CURRENT_PAYLOADS,
    PLAN_BACKFILL_REQUESTS,
    UNNEST_HISTORY_HOURS,
)
from skyledger.plans.reports_sql import report_points_sql

VALUE_COLUMNS = """fetched_at, observed_at, location_name, region, country, lat, lon,
    temp_c, wind_kph, humidity, pressure_mb, precip_mm, condition_text, is_day"""

_ISO_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)"
)


def _parse_timestamp(column: str) -> str:
    return f"CASE WHEN regexp_full_match({column}, '{_ISO_TIMESTAMP_PATTERN}') THEN try_cast({column} AS TIMESTAMPTZ) END"


CHECKED_STAGED_ROWS = f"""
SELECT * REPLACE ({_parse_timestamp("s.fetched_at")} AS fetched_at, {_parse_timestamp("s.observed_at")} AS observed_at),
       location_name IS NOT NULL AND {_parse_timestamp("s.fetched_at")} IS NOT NULL
           AND (s.observed_at IS NULL OR {_parse_timestamp("s.observed_at")} IS NOT NULL) AS accepted
FROM staged_rows s"""

_CURRENT = f"SELECT *, 1 AS stage, ingest_seq AS last_seq, 0 AS last_pos FROM ({CLEAN_CURRENT_PAYLOADS})"
_HISTORY = f"SELECT *, 2 AS stage, request_seq AS last_seq, hour_pos AS last_pos FROM ({UNNEST_HISTORY_HOURS})"
_PLANNED_HISTORY = (
    f"{_HISTORY} SEMI JOIN ({PLAN_BACKFILL_REQUESTS}) USING (location_id, request_day)"
)
_STAGED = f"SELECT *, 1 AS stage, load_seq AS last_seq, 0 AS last_pos FROM ({CHECKED_STAGED_ROWS}) WHERE accepted"


def _upsert_sql(*batches: str) -> str:
    """Return SQL for the observations after upserting ``batches`` in ascending ``stage`` order."""
    writes = " UNION ALL BY NAME ".join(
        ["SELECT *, 0 AS stage FROM observations", *batches]
    )
    return f"""
    SELECT *, if(observed_at IS NULL, id, max(id) OVER (PARTITION BY location_name, observed_at)) AS stored_id
    FROM ({writes})
    QUALIFY observed_at IS NULL OR 1 = row_number() OVER (
        PARTITION BY location_name, observed_at ORDER BY stage DESC, last_seq DESC, last_pos DESC)"""


AFTER_ALL_HISTORY = _upsert_sql(_HISTORY)

INGEST_CURRENT = (
    f"SELECT stored_id, last_seq, {VALUE_COLUMNS} FROM ({_upsert_sql(_CURRENT)})"
)

BACKFILL_HISTORY = f"SELECT stored_id, last_seq, last_pos, {VALUE_COLUMNS} FROM ({_upsert_sql(_PLANNED_HISTORY)})"

LOAD_STAGED_ROWS = (
    f"SELECT stored_id, last_seq, {VALUE_COLUMNS}, raw FROM ({_upsert_sql(_STAGED)})"
)

LOAD_TO_DATABASE = f"""
SELECT {VALUE_COLUMNS} FROM ({_STAGED})
QUALIFY observed_at IS NULL OR load_seq = max(load_seq) OVER (PARTITION BY location_name, observed_at)"""

REBUILD_OBSERVATIONS = f"""
WITH records AS (
    SELECT *, 'current' AS feed, fetched_at AS landed_at FROM ({_CURRENT})
    UNION ALL BY NAME
    SELECT *, 'history' AS feed
    FROM ({_HISTORY})
    JOIN (SELECT DISTINCT request_seq, fetched_at AS landed_at FROM history_payloads) USING (request_seq)
)
SELECT feed, last_seq, last_pos,
       if(observed_at IS NULL, 1, count(*) OVER (PARTITION BY location_name, observed_at)) AS writes, {VALUE_COLUMNS}
FROM records
QUALIFY observed_at IS NULL OR 1 = row_number() OVER (
    PARTITION BY location_name, observed_at ORDER BY landed_at DESC, stage DESC, last_seq DESC, last_pos DESC)"""

INGEST_AND_REPORT = f"""
SELECT report_day, count(*) AS readings, count(DISTINCT location_name) AS locations,
       count(DISTINCT hour_ts)::INT AS covered_hours,
       count(*) FILTER (stage = 1) AS from_current, count(*) FILTER (stage = 2) AS from_history,
       min(hourly_temp) AS temp_min, max(hourly_temp) AS temp_max, count(*) FILTER (precip_mm > 0) = 0 AS is_dry
FROM (SELECT *, avg(temp_c) OVER (PARTITION BY location_name, hour_ts) AS hourly_temp
      FROM ({report_points_sql(f"({_upsert_sql(_CURRENT, _PLANNED_HISTORY)})", "last_seq DESC NULLS LAST, id DESC")}))
GROUP BY report_day"""

CONCURRENT_FEED_LOADS = f"""
SELECT max(id) AS stored_id, location_name, observed_at, max(ingest_seq) AS current_seq, max(request_seq) AS history_seq
FROM (SELECT * FROM observations UNION ALL BY NAME {_CURRENT} UNION ALL BY NAME {_HISTORY})
GROUP BY location_name, observed_at, CASE WHEN observed_at IS NULL THEN [id, ingest_seq] END"""

_RECEIPTS = f"""
WITH placed AS (
    SELECT s.*, o.id AS stored_id, min(load_seq) OVER same_row AS first_seq, max(load_seq) OVER same_row AS last_seq
    FROM ({CHECKED_STAGED_ROWS}) s
    LEFT JOIN observations o ON o.location_name = s.location_name AND o.observed_at = if(accepted, s.observed_at, NULL)
    WINDOW same_row AS (PARTITION BY accepted, s.location_name, s.observed_at, if(s.observed_at IS NULL, load_seq, 0))
)
SELECT *, CASE WHEN accepted AND stored_id IS NULL THEN first_seq END AS inserted_by,
       CASE WHEN NOT accepted THEN 'rejected' WHEN inserted_by = load_seq THEN 'inserted' ELSE 'updated' END AS action
FROM placed"""

LOAD_RECEIPTS = f"""
SELECT load_seq, action, stored_id, inserted_by, accepted AND load_seq = last_seq AS survives FROM ({_RECEIPTS})"""

LOAD_BATCH_COUNTS = f"""
SELECT batch_id, count(*) FILTER (accepted) AS processed, count(*) FILTER (action = 'inserted') AS inserted,
       count(*) FILTER (action = 'updated') AS updated, count(*) FILTER (NOT accepted) AS rejected,
       min(observed_at) FILTER (accepted) AS first_observed_at, max(observed_at) FILTER (accepted) AS last_observed_at
FROM ({_RECEIPTS}) GROUP BY batch_id"""

_COMPARED_COLUMNS = "fetched_at region country lat lon temp_c wind_kph humidity pressure_mb precip_mm condition_text is_day".split()
_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN o.{column} IS DISTINCT FROM s.{column} THEN '{column}' END"
    for column in _COMPARED_COLUMNS
)
_NULLED_COUNT = " + ".join(
    f"(o.{column} IS NOT NULL AND s.{column} IS NULL)::INT"
    for column in _COMPARED_COLUMNS
)
_FILLED_COUNT = " + ".join(
    f"(o.{column} IS NULL AND s.{column} IS NOT NULL)::INT"
    for column in _COMPARED_COLUMNS
)

LOAD_CHANGE_FEED = f"""
SELECT o.id, s.last_seq AS load_seq, concat_ws(',', {_CHANGED_COLUMNS}) AS changed_columns,
       {_NULLED_COUNT} AS values_lost, {_FILLED_COUNT} AS values_gained, s.fetched_at < o.fetched_at AS moved_back
FROM observations o JOIN ({LOAD_STAGED_ROWS}) s ON s.stored_id = o.id
WHERE changed_columns != ''"""
