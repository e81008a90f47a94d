"""DuckDB SQL equivalents of the queries in ``plans.payloads``."""

from __future__ import annotations

WHITESPACE_PATTERN = r"[\pZ\t-\r\x1c-\x1f\x85]"
_NUMERIC_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"
DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def strip_whitespace(text: str) -> str:
    """Return SQL that trims leading and trailing whitespace."""
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def json_type_of(value: str) -> str:
    """Return SQL for the type name of a JSON value."""
    return f"""CASE WHEN json_type({value}) IN {_NUMERIC_TYPES} THEN 'number'
        WHEN json_type({value}) = 'VARCHAR' THEN 'string'
        ELSE lower(coalesce(json_type({value}), 'NULL')) END"""


def text_of(value: str) -> str:
    """Return SQL that casts a JSON value to a trimmed string, or NULL if it is blank or not a scalar."""
    content = strip_whitespace(f"(({value}) ->> '$')")
    return f"CASE WHEN json_type({value}) NOT IN ('OBJECT', 'ARRAY') THEN nullif({content}, '') END"


def double_of(value: str, pattern: str = DECIMAL_PATTERN) -> str:
    """Return SQL that casts a JSON value to a double. Strings that don't match ``pattern`` become NULL."""
    content = f"(({value}) ->> '$')"
    return f"""CASE
        WHEN json_type({value}) IN {_NUMERIC_TYPES} THEN {content}::DOUBLE
        WHEN json_type({value}) = 'BOOLEAN' THEN ({content} = 'true')::DOUBLE
        WHEN json_type({value}) = 'VARCHAR' AND regexp_full_match({strip_whitespace(content)}, '{pattern}')
            THEN {strip_whitespace(content)}::DOUBLE
    END"""


def integer_of(value: str) -> str:
    """Return SQL that truncates a JSON value to a whole number, typed as a double."""
    return "trunc(" + double_of(value, r"[+-]?\d+") + ")"


def timestamp_of(value: str) -> str:
    """Return SQL that converts a JSON value in epoch seconds to a timestamp."""
    return f"to_timestamp({_null_outside_range(integer_of(value), -62135596800, 253402300799)})"


def _null_outside_range(value: str, low: int, high: int) -> str:
    return f"CASE WHEN {value} BETWEEN {low} AND {high} THEN {value} END"


def _has_wrong_type(value: str, expected_type: str = "OBJECT") -> str:
    falsy_values = """('null', 'false', '0', '0.0', '""', '[]', '{}')"""
    return f"coalesce(json_type({value}) != '{expected_type}' AND ({value})::VARCHAR NOT IN {falsy_values}, false)"


# Field name -> (JSON expression, coercion function, valid minimum, valid maximum).
NUMERIC_FIELDS = {
    "lat": ("place -> '$.lat'", double_of, -90, 90),
    "lon": ("place -> '$.lon'", double_of, -180, 180),
    "temp_c": ("weather -> '$.temp_c'", double_of, -90, 65),
    "wind_kph": ("weather -> '$.wind_kph'", double_of, 0, 400),
    "humidity": ("weather -> '$.humidity'", integer_of, 0, 100),
    "pressure_mb": ("weather -> '$.pressure_mb'", double_of, 800, 1200),
    "precip_mm": ("weather -> '$.precip_mm'", double_of, 0, 500),
    "is_day": ("weather -> '$.is_day'", integer_of, 0, 1),
}
_VALIDATED_NUMBERS = {
    name: _null_outside_range(coerce(value), low, high)
    for name, (value, coerce, low, high) in NUMERIC_FIELDS.items()
}

_CLEANED_COLUMNS = f"""
    coalesce({text_of("place -> '$.name'")}, 'Unknown') AS location_name,
    {text_of("place -> '$.region'")} AS region,
    {text_of("place -> '$.country'")} AS country,
    {_VALIDATED_NUMBERS["lat"]} AS lat,
    {_VALIDATED_NUMBERS["lon"]} AS lon,
    {_VALIDATED_NUMBERS["temp_c"]} AS temp_c,
    {_VALIDATED_NUMBERS["wind_kph"]} AS wind_kph,
    ({_VALIDATED_NUMBERS["humidity"]})::INT AS humidity,
    {_VALIDATED_NUMBERS["pressure_mb"]} AS pressure_mb,
    {_VALIDATED_NUMBERS["precip_mm"]} AS precip_mm,
    {text_of("weather -> '$.condition.text'")} AS condition_text,
    ({_VALIDATED_NUMBERS["is_day"]})::INT AS is_day"""


def _triage_sql(table: str, bad_section_predicate: str) -> str:
    return f"""
    SELECT *, CASE
        WHEN http_status IS NULL THEN 'no_response'
        WHEN http_status >= 400 THEN 'http_error'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN {_has_wrong_type("doc -> '$.location'")} OR {bad_section_predicate} THEN 'bad_section'
        ELSE 'ok' END AS verdict
    FROM (SELECT *, (CASE WHEN json_valid(body) THEN body END)::JSON AS doc
          FROM (SELECT *, count(*) AS deliveries FROM {table} GROUP BY ALL))"""


_HOURS = "json_extract(doc, '$.forecast.forecastday[0].hour[*]')"

CURRENT_RESPONSES = _triage_sql(
    "current_payloads",
    _has_wrong_type("doc -> '$.current'")
    + " OR "
    + _has_wrong_type("doc -> '$.current.condition'"),
)

HISTORY_RESPONSES = _triage_sql(
    "history_payloads",
    f"""{_has_wrong_type("doc -> '$.forecast'")}
    OR {_has_wrong_type("doc -> '$.forecast.forecastday'", "ARRAY")}
    OR json_type(doc, '$.forecast.forecastday[0]') != 'OBJECT'
    OR {_has_wrong_type("doc -> '$.forecast.forecastday[0].hour'", "ARRAY")}
    OR list_bool_or([json_type(item) IS DISTINCT FROM 'OBJECT' OR {_has_wrong_type("json_extract(item, '$.condition')")}
                     FOR item IN {_HOURS}])""",
)

CURRENT_SECTIONS = f"""
SELECT ingest_seq, location_id, fetched_at, doc -> '$.location' AS place, doc -> '$.current' AS weather
FROM ({CURRENT_RESPONSES}) WHERE verdict = 'ok'"""

HISTORY_HOURS = f"""
SELECT *, {timestamp_of("weather -> '$.time_epoch'")} AS observed_at
FROM (SELECT request_seq, location_id, request_day, doc -> '$.location' AS place,
             unnest({_HOURS}) AS weather, (generate_subscripts({_HOURS}, 1) - 1)::INT AS hour_pos
      FROM ({HISTORY_RESPONSES}) WHERE verdict = 'ok')"""

RECEIVED_SECTIONS = f"""
SELECT 'current' AS feed, ingest_seq AS seq, 0 AS pos, location_id, place, weather FROM ({CURRENT_SECTIONS})
UNION ALL
SELECT 'history', request_seq, hour_pos, location_id, place, weather
FROM ({HISTORY_HOURS}) WHERE observed_at IS NOT NULL"""

TRIAGE_PAYLOADS = f"""
SELECT 'current' AS feed, ingest_seq AS seq, deliveries, verdict FROM ({CURRENT_RESPONSES})
UNION ALL
SELECT 'history', request_seq, deliveries, verdict FROM ({HISTORY_RESPONSES})"""

CLEAN_CURRENT_PAYLOADS = f"""
SELECT ingest_seq, location_id, fetched_at,
       coalesce({timestamp_of("weather -> '$.last_updated_epoch'")},
                {timestamp_of("place -> '$.localtime_epoch'")}) AS observed_at,
       {_CLEANED_COLUMNS}
FROM ({CURRENT_SECTIONS})"""

UNNEST_HISTORY_HOURS = f"""
SELECT request_seq, hour_pos, location_id, request_day, observed_at AS fetched_at, observed_at, {_CLEANED_COLUMNS}
FROM ({HISTORY_HOURS}) WHERE observed_at IS NOT NULL"""

_FIELD_SELECTS = " UNION ALL ".join(
    f"""SELECT feed, seq, pos, '{name}' AS field, ({value}) AS received, coalesce(json_type({value}), 'NULL') AS kind,
               {coerce(value)} AS accepted, {_VALIDATED_NUMBERS[name]} AS kept FROM sections"""
    for name, (value, coerce, _, _) in NUMERIC_FIELDS.items()
)
RECEIVED_NUMBERS = (
    f"WITH sections AS MATERIALIZED ({RECEIVED_SECTIONS}) {_FIELD_SELECTS}"
)

FIELD_REJECTION_REPORT = f"""
SELECT feed, field, count(kept) AS kept,
       count(kept) FILTER (kind IN ('VARCHAR', 'BOOLEAN')) AS converted,
       count(*) FILTER (kind = 'NULL') AS missing,
       count(*) FILTER (kind != 'NULL' AND accepted IS NULL) AS unparsable,
       count(accepted) - count(kept) AS out_of_range
FROM ({RECEIVED_NUMBERS}) GROUP BY ALL"""

PAYLOAD_SCHEMA_DRIFT = f"""
WITH RECURSIVE taken AS (
    SELECT * FROM ({CURRENT_RESPONSES}) WHERE verdict IN ('ok', 'bad_section')
), members AS (
    SELECT ingest_seq, fetched_at, NULL::VARCHAR AS path, doc AS node FROM taken
    UNION ALL
    SELECT ingest_seq, fetched_at, concat_ws('.', path, unnest(json_keys(node))), unnest(json_extract(node, '$.*'))
    FROM members WHERE json_type(node) = 'OBJECT'
)
SELECT path, {json_type_of("node")} AS json_type,
       count(DISTINCT ingest_seq) AS responses, responses / (SELECT count(*) FROM taken) AS share,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM members WHERE path IS NOT NULL GROUP BY 1, 2"""

_AUDITED_TEXTS = {
    "location_name": "location.name",
    "region": "location.region",
    "country": "location.country",
    "condition_text": "current.condition.text",
}
_AUDITED_NUMBERS = {
    name: f"{'location' if name in ('lat', 'lon') else 'current'}.{name}"
    for name in NUMERIC_FIELDS
}

RAW_COLUMN_DRIFT = " UNION ALL ".join(
    f"""
    SELECT id, '{column}' AS column_name, location_name,
           CASE WHEN {column} IS NULL THEN 'column_null' WHEN leaf IS NULL THEN 'raw_null' ELSE 'changed' END AS kind
    FROM (SELECT *, CASE WHEN json_type(raw, '$.{path}') IN {json_types} THEN (raw ->> '$.{path}')::{sql_type} END AS leaf
          FROM observations WHERE raw IS NOT NULL)
    WHERE {column} IS DISTINCT FROM leaf"""
    for paths, json_types, sql_type in (
        (_AUDITED_TEXTS, "('VARCHAR')", "VARCHAR"),
        (_AUDITED_NUMBERS, _NUMERIC_TYPES, "DOUBLE"),
    )
    for column, path in paths.items()
)

BACKFILL_RANGES = r"""
SELECT location_id, location_query,
       CASE WHEN start IS NULL OR start > DATE '2026-04-08' THEN DATE '2026-04-08' ELSE start END AS first_day,
       DATE '2026-04-08' AS last_day,
       CASE WHEN history_start IS NULL THEN 'default' WHEN start IS NULL THEN 'invalid'
            WHEN start > DATE '2026-04-08' THEN 'future' ELSE 'given' END AS start_rule
FROM (SELECT *, CASE WHEN history_start IS NULL THEN DATE '2026-03-01'
                     WHEN regexp_full_match(history_start, '\d{4}-\d\d-\d\d') THEN try_cast(history_start AS DATE)
                END AS start
      FROM tracked_locations)"""

PLAN_BACKFILL_REQUESTS = f"""
SELECT location_id, first_day + unnest(range(last_day - first_day + 1))::INT AS request_day, location_query, start_rule
FROM ({BACKFILL_RANGES})"""

BACKFILL_MISSING_DAYS = f"""
WITH hours AS (SELECT request_seq, count(DISTINCT observed_at) AS timed FROM ({HISTORY_HOURS}) GROUP BY ALL)
SELECT location_id, request_day,
       CASE WHEN count(request_seq) = 0 THEN 'not_requested' WHEN NOT bool_or(verdict = 'ok') THEN 'failed'
            WHEN coalesce(max(timed), 0) = 0 THEN 'empty' ELSE 'partial' END AS reason,
       count(request_seq) AS attempts, coalesce(max(timed), 0)::INT AS best_hours
FROM ({PLAN_BACKFILL_REQUESTS})
LEFT JOIN ({HISTORY_RESPONSES}) USING (location_id, request_day)
LEFT JOIN hours USING (request_seq)
GROUP BY location_id, request_day HAVING best_hours < 23"""
