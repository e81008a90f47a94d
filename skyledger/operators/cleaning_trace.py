"""Trace the effect of each cleaning rule, to explain a stored value or assess a rule change."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from skyledger.functions.json_values import JsonValue
from skyledger.functions.sql import aliased_columns
from skyledger.functions.times import from_epoch
from skyledger.operators.feeds import BODY, CURRENT, HISTORY, Feed
from skyledger.schema import READING_SCHEMA


def count_section_types(payloads: DataFrame) -> DataFrame:
    """Count total and usable current-conditions objects by section and JSON type."""
    sections = {
        "location": BODY["location"],
        "current": BODY["current"],
        "condition": BODY["current"]["condition"],
    }
    objects = CURRENT.triage(payloads).filter("verdict IN ('ok', 'bad_section')")
    json_types = aliased_columns(
        **{name: section.json_type() for name, section in sections.items()}
    )
    section_types = objects.select(CURRENT.seq, "verdict", *json_types).distinct()
    return (
        section_types.unpivot("verdict", list(sections), "section", "json_type")
        .groupBy("section", "json_type")
        .agg(*aliased_columns(responses="count(*)", usable="count_if(verdict = 'ok')"))
    )


def _explode_fields(
    feed: Feed,
    payloads: DataFrame,
    data_type: str,
    build_projection: Callable[[str, JsonValue], str],
) -> DataFrame:
    """Return one row per record and ``field`` of ``data_type``, with the columns from ``build_projection``."""
    fields = [
        f"struct('{name}' AS field, {build_projection(name, source)})"
        for name, source in feed.leaves().items()
        if READING_SCHEMA[name] == data_type
    ]
    records = feed.per_reading(
        payloads, f"{feed.seq} AS seq", "pos", f"array({', '.join(fields)}) AS fields"
    )
    return records.selectExpr(f"'{feed.name}' AS feed", "seq", "pos", "inline(fields)")


def spellings(feed: Feed, payloads: DataFrame, data_type: str) -> DataFrame:
    """Return each distinct raw JSON value for fields of ``data_type``, with its coerced value and record count."""

    def build_projection(_: str, source: JsonValue) -> str:
        return f"to_json({source.get()}) AS received, {source.coerce(data_type)} AS coerced"

    raw_values = _explode_fields(feed, payloads, data_type, build_projection).filter(
        "received != 'null'"
    )
    return raw_values.groupBy("feed", "field", "received", "coerced").agg(
        *aliased_columns(records="count(*)")
    )


def implausible_values(feed: Feed, payloads: DataFrame, data_type: str) -> DataFrame:
    """Return the numbers of ``data_type`` that parsed successfully but were stored as null for being out of range."""

    def build_projection(column: str, source: JsonValue) -> str:
        return f"if({column} IS NULL, {source.accepted(data_type)}, NULL) AS value"

    return _explode_fields(feed, payloads, data_type, build_projection).filter(
        "value IS NOT NULL"
    )


def unnamed_records(feed: Feed, payloads: DataFrame) -> DataFrame:
    """Count, per tracked location, the records that arrived without a name and were given the default one."""
    records = feed.per_reading(
        payloads,
        "location_id",
        f"{feed.location['name'].as_text()} IS NULL AS is_unnamed",
    )
    return records.groupBy(*aliased_columns(feed=f"'{feed.name}'"), "location_id").agg(
        *aliased_columns(records="count(*)", unnamed="count_if(is_unnamed)")
    )


def trace_timestamp_sources(payloads: DataFrame) -> DataFrame:
    """Return each current-conditions record's two epochs as timestamps, and the ``observed_at`` chosen from them."""
    return CURRENT.per_reading(
        payloads,
        "ingest_seq",
        f"{from_epoch('reading_epoch')} AS reading_time",
        f"{from_epoch('location_epoch')} AS location_time",
        "observed_at",
    )


def count_untimed_hours(payloads: DataFrame) -> DataFrame:
    """Count total hours and hours dropped for a missing timestamp, per usable non-empty history response."""
    received_hours = HISTORY.hours(HISTORY.triage(payloads).filter("verdict = 'ok'"))
    hours = received_hours.select("request_seq", "pos", "observed_at").distinct()
    return hours.groupBy("request_seq").agg(
        *aliased_columns(hours="count(*)", dropped="count_if(observed_at IS NULL)")
    )
