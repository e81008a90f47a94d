"""Cleaning rules shared by both feeds.

A reading consists of three JSON objects: the location, the weather, and the condition nested in the weather.
Cleaning coerces their twelve known leaf fields and sets out-of-range values to null. It never drops a row.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from skyledger.functions.json_values import JsonValue
from skyledger.functions.sql import text_literal, null_if_out_of_range
from skyledger.schema import DEFAULT_LOCATION_NAME, READING_SCHEMA, VALID_RANGES

# Per-section mappings from JSON field name to output column.
LOCATION_FIELD_MAP = {
    "name": "location_name",
    "region": "region",
    "country": "country",
    "lat": "lat",
    "lon": "lon",
}
WEATHER_FIELD_MAP = {
    name: name
    for name in ("temp_c", "wind_kph", "humidity", "pressure_mb", "precip_mm", "is_day")
}
CONDITION_FIELD_MAP = {"text": "condition_text"}


@dataclass(frozen=True)
class Section:
    """A JSON object and the mapping from its known fields to output columns."""

    value: JsonValue
    columns: Mapping[str, str]


def build_reading_sections(
    location: JsonValue, weather: JsonValue
) -> tuple[Section, Section, Section]:
    """Return the location, weather and condition sections of a reading."""
    return (
        Section(location, LOCATION_FIELD_MAP),
        Section(weather, WEATHER_FIELD_MAP),
        Section(weather["condition"], CONDITION_FIELD_MAP),
    )


def get_column_sources(*sections: Section) -> dict[str, JsonValue]:
    """Map each output column to its source JSON value in the given sections."""
    return {
        column: section.value[field]
        for section in sections
        for field, column in section.columns.items()
    }


def clean_sections(
    df: DataFrame, *sections: Section, default_name: str = DEFAULT_LOCATION_NAME
) -> DataFrame:
    """Add the sections' cleaned columns. A missing or blank location name falls back to ``default_name``."""

    def build_clean_expr(column: str) -> str:
        if column in VALID_RANGES:
            return f"CAST({null_if_out_of_range(column, *VALID_RANGES[column])} AS {READING_SCHEMA[column]}) AS {column}"
        return (
            f"coalesce({column}, {text_literal(default_name)}) AS {column}"
            if column == "location_name"
            else column
        )

    sources = get_column_sources(*sections)
    coerced = df.selectExpr(
        "*",
        *(
            f"{source.coerce(READING_SCHEMA[name])} AS {name}"
            for name, source in sources.items()
        ),
    )
    return coerced.selectExpr(
        f"* EXCEPT ({', '.join(sources)})", *map(build_clean_expr, sources)
    )


def merge_cleaned_fields(raw_map: str, cleaned_fields: Mapping[str, str]) -> str:
    """Return SQL that merges ``cleaned_fields`` into ``raw_map``. Cleaned values overwrite raw ones, even if null."""
    names = ", ".join(f"'{field}'" for field in cleaned_fields)
    entries = ", ".join(
        f"'{field}', CAST({value} AS variant)"
        for field, value in cleaned_fields.items()
    )
    return f"map_concat(map({entries}), map_filter({raw_map}, (member, _) -> member NOT IN ({names})))"
