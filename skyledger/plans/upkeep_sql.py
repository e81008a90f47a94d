"""DuckDB SQL equivalents of ``plans.upkeep``."""

from __future__ import annotations

from skyledger.plans.loads_sql import LOAD_STAGED_ROWS
from skyledger.plans.payloads_sql import DECIMAL_PATTERN, double_of, integer_of, text_of
from skyledger.plans.reports_sql import HAS_MEASURE, MEANS, ZONE, hour_floor

COMPACT_OBSERVATION_TABLE = f"""
SELECT timezone('UTC', observed_at)::DATE AS observed_day, count(*) AS row_count,
       count(DISTINCT location_name) AS locations, count(*) FILTER (NOT {HAS_MEASURE}) AS empty_rows,
       min(id) AS min_id, max(id) AS max_id, max(fetched_at) AS last_fetched_at,
       coalesce(sum(length(raw)), 0)::BIGINT AS raw_chars
FROM observations GROUP BY ALL"""


def to_iso8601_sql(timestamp_expr: str) -> str:
    """Return a SQL expression that formats a timestamp as an ISO-8601 string in UTC."""
    return f"replace(strftime(timezone('UTC', {timestamp_expr}), '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '')"


EXPORT_FLAT_RECORDS = f"""
SELECT * REPLACE ({to_iso8601_sql("fetched_at")} AS fetched_at, {to_iso8601_sql("observed_at")} AS observed_at) FROM observations"""

_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?"
_CAST_EXPRESSIONS = {
    **{
        column: rf"""try_cast(CASE WHEN regexp_full_match(e.{column}, '{_TIMESTAMP_PATTERN}') THEN e.{column} || 'Z'
            WHEN regexp_full_match(e.{column}, '{_TIMESTAMP_PATTERN}(Z|[+-]\d\d(:?\d\d)?)') THEN e.{column} END AS TIMESTAMPTZ)"""
        for column in ("fetched_at", "observed_at")
    },
    **{
        column: f"CASE WHEN regexp_full_match(e.{column}, ' *{DECIMAL_PATTERN} *') THEN e.{column}::DOUBLE END"
        for column in (
            "lat",
            "lon",
            "temp_c",
            "humidity",
            "wind_kph",
            "pressure_mb",
            "precip_mm",
        )
    },
}

IMPORT_TEXT_EXPORT = f"""
SELECT * REPLACE ({", ".join(f"{expr} AS {column}" for column, expr in _CAST_EXPRESSIONS.items())}),
       timezone({ZONE}, {_CAST_EXPRESSIONS["fetched_at"]}) AS fetched_at_local,
       {" + ".join(f"(e.{column} IS NOT NULL AND {expr} IS NULL)::INT" for column, expr in _CAST_EXPRESSIONS.items())} AS nulled
FROM exported_rows e WHERE fetched_at_local IS NOT NULL"""

PROMOTE_RAW_FIELDS = f"""
SELECT id,
       CASE WHEN json_type(raw, '$.location.tz_id') = 'VARCHAR'
            THEN {text_of("raw -> '$.location.tz_id'")} END AS tz_id,
       {double_of("raw -> '$.current.uv'")} AS uv,
       {double_of("raw -> '$.current.gust_kph'")} AS gust_kph,
       try_cast({integer_of("raw -> '$.current.wind_degree'")} AS INT) AS wind_degree,
       try_cast({integer_of("raw -> '$.current.cloud'")} AS INT) AS cloud,
       try_cast({integer_of("raw -> '$.current.condition.code'")} AS INT) AS condition_code
FROM observations"""

REFRESH_HOURLY_MEANS = f"""
WITH old_rows AS (SELECT *, {hour_floor("fetched_at")} AS hour_ts FROM observations),
new_rows AS MATERIALIZED (SELECT *, {hour_floor("fetched_at")} AS hour_ts FROM ({LOAD_STAGED_ROWS})),
affected AS (
    SELECT location_name, hour_ts FROM old_rows WHERE id IN (SELECT stored_id FROM new_rows WHERE last_seq IS NOT NULL)
    UNION
    SELECT location_name, hour_ts FROM new_rows WHERE last_seq IS NOT NULL
)
SELECT location_name, hour_ts, coalesce(old_count, 0) AS rows_before, count(fetched_at) AS rows_after, {MEANS}
FROM affected
LEFT JOIN (SELECT location_name, hour_ts, count(*) AS old_count FROM old_rows GROUP BY ALL)
    USING (location_name, hour_ts)
LEFT JOIN new_rows USING (location_name, hour_ts)
GROUP BY ALL"""
