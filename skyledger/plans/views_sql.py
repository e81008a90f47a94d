"""DuckDB SQL equivalents of ``plans.views``."""

from __future__ import annotations

from skyledger.plans.reports_sql import (
    HOURLY_VALUES,
    LAST_CONDITION,
    MEANS,
    HAS_NAME,
    hour_floor,
    resolve_zone,
)

_VIEWS = f"SELECT *, {resolve_zone('tz_name')} AS zone, coalesce(location_filter, '') AS scope FROM report_requests"

_SCOPED_OBSERVATIONS = """
SELECT location_name AS scope, * FROM observations WHERE location_name != '' UNION ALL SELECT '', * FROM observations"""


def _build_windows_sql(views_query: str) -> str:
    return f"""
    SELECT *, timezone(zone, shown_day::TIMESTAMP) AS midnight, midnight + to_hours(1) AS window_start,
           least(midnight + to_hours(24),
                 if(timezone(zone, requested_at)::DATE = shown_day, requested_at, NULL)) AS cut,
           if(cut <= window_start, window_start + to_hours(1), cut) AS window_end,
           generate_series(window_start, window_end, to_minutes(15)) AS moments,
           list_sort(list_distinct([{hour_floor("moment", "zone")} FOR moment IN moments])) AS axis
    FROM ({views_query})"""


VIEW_AXES = _build_windows_sql(
    f"SELECT *, coalesce(report_day, timezone(zone, requested_at)::DATE) AS shown_day FROM ({_VIEWS})"
)

REPORT_WINDOWS = f"""
SELECT request_id, zone, shown_day, window_start, window_end,
       strftime(timezone(zone, window_end), '%H:%M') AS end_label,
       axis[-1] AS axis_last, len(axis)::INT AS expected_hours
FROM ({VIEW_AXES})"""

_RESOLVED_VIEWS = f"""
SELECT *, coalesce(report_day, timezone(zone, newest)::DATE) AS shown_day
FROM ({_VIEWS})
LEFT JOIN (SELECT scope, max(fetched_at) AS newest, bool_or({HAS_NAME}) AS has_names FROM loaded GROUP BY ALL)
    USING (scope)"""

_DISPLAYED_ROWS_CTES = f"""
loaded AS MATERIALIZED (
    SELECT * FROM (SELECT * FROM ({_SCOPED_OBSERVATIONS})
                   QUALIFY row_number() OVER (PARTITION BY scope ORDER BY fetched_at DESC, id DESC) <= 500)
    QUALIFY row_number() OVER (PARTITION BY scope, location_name, observed_at, fetched_at ORDER BY id DESC) = 1
), answered AS MATERIALIZED ({_build_windows_sql(_RESOLVED_VIEWS)}
), shown AS (
    SELECT request_id, loaded.*, {hour_floor("fetched_at", "zone")} AS hour_ts
    FROM answered JOIN loaded USING (scope)
    WHERE fetched_at >= window_start AND fetched_at < window_end
      AND CASE WHEN selected_locations IS NULL THEN {HAS_NAME} OR NOT has_names
               ELSE len(selected_locations) = 0 OR list_contains(selected_locations, location_name) END
)"""

DASHBOARD_VIEWS = f"""
WITH {_DISPLAYED_ROWS_CTES}
SELECT request_id,
       CASE WHEN newest IS NULL THEN 'no_rows' WHEN count(id) = 0 THEN 'empty_window' ELSE 'ok' END AS status,
       shown_day, count(id) AS rows_shown, count(DISTINCT location_name) AS locations_shown,
       count(DISTINCT hour_ts)::INT AS covered_hours, last(id ORDER BY fetched_at, id) AS latest_id
FROM answered LEFT JOIN shown USING (request_id) GROUP BY request_id, newest, shown_day"""

DASHBOARD_VIEW_GRIDS = f"""
WITH {_DISPLAYED_ROWS_CTES}, hours AS (
    SELECT request_id, location_name, hour_ts, {MEANS}, {LAST_CONDITION} FROM shown GROUP BY ALL
), slots AS (
    SELECT request_id, location_name, unnest(axis) AS hour_ts
    FROM (SELECT DISTINCT request_id, location_name FROM hours WHERE {HAS_NAME}) JOIN answered USING (request_id)
    UNION ALL
    SELECT request_id, location_name, hour_ts FROM hours QUALIFY NOT bool_or({HAS_NAME}) OVER (PARTITION BY request_id)
)
SELECT request_id, location_name, hour_ts, hour(timezone(zone, hour_ts))::INT AS hour_of_day, {HOURLY_VALUES}
FROM slots JOIN answered USING (request_id) LEFT JOIN hours USING (request_id, location_name, hour_ts)"""

CONDITIONS_AT_REQUEST = f"""
SELECT request_id, id AS observation_id, location_name, fetched_at,
       (epoch_us(requested_at) - epoch_us(fetched_at)) // 1000000 AS age_seconds, temp_c, condition_text
FROM ({_VIEWS}) v
ASOF LEFT JOIN (SELECT * FROM ({_SCOPED_OBSERVATIONS}) QUALIFY id = max(id) OVER (PARTITION BY scope, fetched_at)) o
    ON v.scope = o.scope AND v.requested_at >= o.fetched_at"""
