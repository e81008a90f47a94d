"""Declared schemas, valid ranges and defaults."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

Columns = Mapping[str, str]

# Defaults for a payload's location name, a view's time zone and a location's backfill start date.
DEFAULT_LOCATION_NAME = "Unknown"
DEFAULT_TIMEZONE = "Asia/Phnom_Penh"
DEFAULT_HISTORY_START = date(2026, 3, 1)

# Limits on the most recent rows that the dashboard loads, plots on the map and lists in the detail table.
RECENT_ROWS_LIMIT = 500
MAP_POINTS_LIMIT = 100
DETAIL_ROWS_LIMIT = 50

TIMESTAMP_COLUMNS = ("fetched_at", "observed_at")
MEASURE_COLUMNS = ("temp_c", "humidity", "wind_kph", "pressure_mb", "precip_mm")

# Physically plausible ranges with inclusive bounds. Out-of-range values are stored as null.
VALID_RANGES = {
    "lat": (-90, 90),
    "lon": (-180, 180),
    "temp_c": (-90, 65),
    "wind_kph": (0, 400),
    "humidity": (0, 100),
    "pressure_mb": (800, 1200),
    "precip_mm": (0, 500),
    "is_day": (0, 1),
}

LOCATION_SCHEMA = {
    "location_name": "string",
    "region": "string",
    "country": "string",
    "lat": "double",
    "lon": "double",
}
WEATHER_SCHEMA = {
    "temp_c": "double",
    "wind_kph": "double",
    "humidity": "int",
    "pressure_mb": "double",
    "precip_mm": "double",
    "condition_text": "string",
    "is_day": "int",
}
READING_SCHEMA = {
    "fetched_at": "timestamp",
    "observed_at": "timestamp",
    **LOCATION_SCHEMA,
    **WEATHER_SCHEMA,
}
RECORD_SCHEMA = {**READING_SCHEMA, "raw": "string"}
OBSERVATION_SCHEMA = {"id": "bigint", **RECORD_SCHEMA}

# Unique key for observations. Rows with a null observed_at are exempt.
KEY_COLUMNS = ("location_name", "observed_at")

# Observation columns read by the dashboard.
REPORT_COLUMNS = (
    "id",
    "fetched_at",
    "observed_at",
    *LOCATION_SCHEMA,
    *MEASURE_COLUMNS,
    "condition_text",
)

TRACKED_LOCATION_SCHEMA = {
    "location_id": "bigint",
    "location_query": "string",
    "history_start": "string",
    "dashboard_tz": "string",
}
CURRENT_PAYLOAD_SCHEMA = {
    "ingest_seq": "bigint",
    "fetched_at": "timestamp",
    "location_id": "bigint",
    "http_status": "int",
    "body": "string",
}
HISTORY_PAYLOAD_SCHEMA = {
    "request_seq": "bigint",
    "fetched_at": "timestamp",
    "location_id": "bigint",
    "request_day": "date",
    "http_status": "int",
    "body": "string",
}
FLAT_RECORD_SCHEMA = {**RECORD_SCHEMA, "fetched_at": "string", "observed_at": "string"}
STAGED_ROW_SCHEMA = {"load_seq": "bigint", "batch_id": "bigint", **FLAT_RECORD_SCHEMA}
EXPORTED_ROW_SCHEMA = {
    "line_no": "bigint",
    **{name: "string" for name in REPORT_COLUMNS if name != "id"},
}
REPORT_REQUEST_SCHEMA = {
    "request_id": "bigint",
    "requested_at": "timestamp",
    "location_filter": "string",
    "tz_name": "string",
    "report_day": "date",
    "selected_locations": "array<string>",
}


def to_ddl(schema: Columns) -> str:
    """Convert a schema to a DDL string accepted by ``DataFrameReader.schema`` and ``CREATE TABLE``."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
