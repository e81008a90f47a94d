"""Parse, validate and flatten landed responses from the provider's two feeds.

A ``CURRENT`` response contains one reading, and a ``HISTORY`` response one per hour of a day. Each body
is parsed once, inside the JVM, and all later steps are projections.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame

from skyledger import schema
from skyledger.functions.json_values import JsonValue, with_pushdown_barrier
from skyledger.functions.sql import text_literal
from skyledger.functions.times import from_epoch
from skyledger.operators.cleaning import (
    clean_sections,
    get_column_sources,
    merge_cleaned_fields,
    build_reading_sections,
)
from skyledger.runtime import apply_required_settings, estimate_size_bytes
from skyledger.schema import DEFAULT_LOCATION_NAME, READING_SCHEMA, Columns

VALIDATION_STATUSES = ("ok", "no_response", "http_error", "malformed", "bad_section")

# Input of this size is read by only one or two tasks but takes seconds to clean, so it is repartitioned after parsing.
_UNSPLIT_BYTES = range(2**17, 2**24)

# Spark's parser ignores anything after the first JSON value. To detect trailing content, a body is parsed as
# the array [body, hash of body], whose second element is that hash only if the body is exactly one value.
_PARSED = JsonValue("parsed")
BODY = _PARSED[0]
BODY_IS_OBJECT = (
    f"({_PARSED[1].get('bigint')} <=> xxhash64(body) AND {BODY.is_object()})"
)

# Variants round numbers with an exponent or very many digits. For the audit copy, the rare body that has one is
# also parsed with those numbers as tagged strings, which are unquoted again after serializing to JSON.
_UNSAFE_NUMBER_PATTERN = r"-?(?:[\d.]{36}|\d[\d.]*+[eE])"
_UP_TO_UNSAFE_NUMBER_PATTERN = rf'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|(?!{_UNSAFE_NUMBER_PATTERN})[\d.-]++)*+)([\d.eE+-]++)'
_QUOTED_NUMBER_PATTERN = r'"\\u0000number (-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?)"'
_VERBATIM_EXPR = "CASE WHEN body RLIKE {} THEN try_parse_json(regexp_replace(body, {}, {})) END".format(
    *map(
        text_literal,
        (
            r"\d(?:[eE]|[\d.]{35})",
            _UP_TO_UNSAFE_NUMBER_PATTERN,
            r'$1"\\u0000number $2"',
        ),
    )
)
VERBATIM = JsonValue("verbatim")


def parse_bodies(payloads: DataFrame) -> DataFrame:
    """Add the variant column that ``BODY`` and ``BODY_IS_OBJECT`` refer to."""
    apply_required_settings(payloads.sparkSession)
    parse_expr = with_pushdown_barrier(
        "try_parse_json(concat('[', body, ',', xxhash64(body), ']'))"
    )
    return payloads.selectExpr("*", f"{parse_expr} AS parsed")


def _is_object_or_empty(value: JsonValue) -> str:
    return f"({value.is_object()} OR {value.is_empty()})"


class Feed(ABC):
    """Base class defining how one type of provider response is landed, validated and converted to records.

    ``columns`` is the schema of the landed files, and ``seq`` names the column that numbers responses in
    arrival order. ``location`` and ``weather`` are the paths to those sections in a row of ``readings``,
    and ``verbatim_weather`` extracts the weather section from ``VERBATIM``.
    """

    name: str
    seq: str
    columns: Columns
    location: JsonValue
    weather: JsonValue
    verbatim_weather: str

    def once(self, payloads: DataFrame) -> DataFrame:
        """Deduplicate by sequence number. Rows that share one are repeated deliveries of the same response."""
        return payloads.dropDuplicates([self.seq])

    def triage(self, payloads: DataFrame) -> DataFrame:
        """Add ``verdict``, one of ``VALIDATION_STATUSES``. Only section types are validated, not leaf values."""
        status_expr = f"""CASE
            WHEN http_status IS NULL THEN 'no_response'
            WHEN http_status >= 400 THEN 'http_error'
            WHEN NOT {BODY_IS_OBJECT} THEN 'malformed'
            WHEN NOT ({self._sections_are_sound()}) THEN 'bad_section'
            ELSE 'ok'
        END"""
        return parse_bodies(payloads).selectExpr("*", f"{status_expr} AS verdict")

    def for_loading(self, payloads: DataFrame) -> DataFrame:
        """Parse and validate responses so that ``rejects_of`` and ``records_of`` can use them without reparsing."""
        rejected_body_expr = "if(verdict = 'ok', NULL, body) AS body"
        validated = self.triage(payloads).selectExpr(
            "* EXCEPT (body)", rejected_body_expr, f"{_VERBATIM_EXPR} AS verbatim"
        )
        if payloads.isStreaming or estimate_size_bytes(payloads) not in _UNSPLIT_BYTES:
            return validated
        return validated.repartition(
            payloads.sparkSession.sparkContext.defaultParallelism, self.seq
        )

    def rejects_of(self, validated: DataFrame) -> DataFrame:
        """Return the deduplicated rejected responses with their landed columns and rejection ``reason``."""
        return self.once(
            validated.filter("verdict != 'ok'").selectExpr(
                *self.columns, "verdict AS reason"
            )
        )

    def readings(
        self, payloads: DataFrame, default_name: str = DEFAULT_LOCATION_NAME
    ) -> DataFrame:
        """Return one row per reading of each valid delivery, with both the raw sections and the cleaned columns.

        ``pos`` is the reading's position in its response, and ``landed_at`` is the response's fetch time.
        Streaming DataFrames are supported.
        """
        return self._readings_of(self.for_loading(payloads), default_name)

    def per_reading(self, payloads: DataFrame, *columns: str) -> DataFrame:
        """Select expressions from ``readings``, deduplicating repeated deliveries without shuffling the bodies."""
        projected = self.readings(payloads).selectExpr(
            f"{self.seq} AS _seq", "pos AS _pos", *columns
        )
        return projected.distinct().drop("_seq", "_pos")

    def leaves(self) -> dict[str, JsonValue]:
        """Map each cleaned column to the path of its raw value in a row of ``readings``."""
        return get_column_sources(*build_reading_sections(self.location, self.weather))

    def audit_objects(self) -> dict[str, str]:
        """Return map expressions for the audit copy's three objects: cleaned fields plus the others as received."""
        location, weather, condition = build_reading_sections(
            JsonValue(f"nvl({VERBATIM['location'].get()}, {self.location.get()})"),
            JsonValue(f"nvl({self.verbatim_weather}, {self.weather.get()})"),
        )
        condition_map = merge_cleaned_fields(
            condition.value.members(), condition.columns
        )
        cleaned_weather = {
            **weather.columns,
            "condition": f"to_variant_object({condition_map})",
        }
        return {
            "location": merge_cleaned_fields(
                location.value.members(), location.columns
            ),
            "current": merge_cleaned_fields(
                self._audited_members(weather.value), cleaned_weather
            ),
            "condition": condition_map,
        }

    def audit_json(self) -> str:
        """Return an expression that serializes a reading's audit copy to the JSON stored in ``raw``."""
        objects = self.audit_objects()
        json_expr = f"to_json(named_struct('location', {objects['location']}, 'current', {objects['current']}))"
        return (
            f"regexp_replace({json_expr}, {text_literal(_QUOTED_NUMBER_PATTERN)}, '$1')"
        )

    def records(
        self, payloads: DataFrame, default_name: str = DEFAULT_LOCATION_NAME
    ) -> DataFrame:
        """Return deduplicated flat records for the load step, keyed by ``feed``, ``seq`` and ``pos``."""
        return self.records_of(self.for_loading(payloads), default_name).distinct()

    def records_of(
        self, validated: DataFrame, default_name: str, *passthrough_columns: str
    ) -> DataFrame:
        """Build ``records`` from the output of ``for_loading``, keeping duplicates and any ``passthrough_columns``."""
        metadata_columns = (
            f"'{self.name}' AS feed",
            f"{self.seq} AS seq",
            "pos",
            "landed_at",
            "location_id",
            *passthrough_columns,
        )
        readings = self._readings_of(validated, default_name)
        return readings.selectExpr(
            *metadata_columns, *READING_SCHEMA, f"{self.audit_json()} AS raw"
        )

    def _readings_of(self, validated: DataFrame, default_name: str) -> DataFrame:
        accepted = validated.filter("verdict = 'ok'").withColumnRenamed(
            "fetched_at", "landed_at"
        )
        location, weather, condition = build_reading_sections(
            BODY["location"], self.weather
        )
        # The location is cleaned once per response, the other sections once per reading.
        with_location = clean_sections(accepted, location, default_name=default_name)
        return clean_sections(self._split(with_location), weather, condition)

    @abstractmethod
    def _audited_members(self, weather: JsonValue) -> str:
        """Return a map expression of the weather fields to include in the audit copy."""

    @abstractmethod
    def _sections_are_sound(self) -> str:
        """Return a predicate that checks every section of ``BODY`` is empty or has the expected type."""

    @abstractmethod
    def _split(self, responses: DataFrame) -> DataFrame:
        """Return one row per reading with ``pos``, ``fetched_at``, ``observed_at`` and the source column of ``weather``."""


class CurrentFeed(Feed):
    """The hourly polling feed. A missing reading timestamp falls back to the location's time, or stays null."""

    name = "current"
    seq = "ingest_seq"
    columns = schema.CURRENT_PAYLOAD_SCHEMA
    location = BODY["location"]
    weather = BODY["current"]
    verbatim_weather = VERBATIM["current"].get()

    def _audited_members(self, weather: JsonValue) -> str:
        return weather.members()

    def _sections_are_sound(self) -> str:
        sections = (BODY["location"], BODY["current"], BODY["current"]["condition"])
        return " AND ".join(map(_is_object_or_empty, sections))

    def _split(self, responses: DataFrame) -> DataFrame:
        with_epochs = responses.selectExpr(
            "*",
            f"{self.weather['last_updated_epoch'].as_integer()} AS reading_epoch",
            f"{self.location['localtime_epoch'].as_integer()} AS location_epoch",
        )
        observed_at = (
            f"coalesce({from_epoch('reading_epoch')}, {from_epoch('location_epoch')})"
        )
        return with_epochs.selectExpr(
            "*", "0 AS pos", "landed_at AS fetched_at", f"{observed_at} AS observed_at"
        )


class HistoryFeed(Feed):
    """The backfill feed. Only a response's first day is used, and hours without a timestamp are dropped.

    Each hour's timestamp is also used as its ``fetched_at``, so it falls in the correct report window.
    """

    name = "history"
    seq = "request_seq"
    columns = schema.HISTORY_PAYLOAD_SCHEMA
    location = JsonValue("location")
    weather = JsonValue("reading")
    verbatim_weather = f"get({VERBATIM['forecast']['forecastday'][0]['hour'].get('array<variant>')}, pos)"

    _days = BODY["forecast"]["forecastday"]
    _hours = _days[0]["hour"]

    def hours(self, responses: DataFrame) -> DataFrame:
        """Explode validated responses into one row per hour, adding ``pos``, ``reading`` and a nullable ``observed_at``."""
        with_location = responses.selectExpr(
            "*", f"{BODY['location'].get()} AS location"
        )
        hours = with_location.selectExpr(
            "*", f"posexplode({self._hours.get('array<variant>')}) AS (pos, reading)"
        )
        observed_at = from_epoch(self.weather["time_epoch"].as_integer())
        return hours.selectExpr(
            "*", f"{with_pushdown_barrier(observed_at)} AS observed_at"
        )

    def timed_hours(self, distinct: bool = True) -> str:
        """Return an expression counting a validated response's non-null hour timestamps, distinct by default."""
        hour_timestamp = from_epoch(JsonValue("hour.time_epoch").as_integer())
        timestamps = f"transform({self._hours.get('array<struct<time_epoch: variant>>')}, hour -> {hour_timestamp})"
        return f"coalesce(array_size(array_compact({f'array_distinct({timestamps})' if distinct else timestamps})), 0)"

    def _audited_members(self, weather: JsonValue) -> str:
        return f"map('last_updated_epoch', {weather['time_epoch'].get()})"

    def _sections_are_sound(self) -> str:
        # The cast returns null for a non-array value, and a null element for each non-object element.
        all_hours_valid = f"""forall(
            {self._hours.get("array<struct<condition: variant>>")},
            hour -> hour IS NOT NULL AND {_is_object_or_empty(JsonValue("hour.condition"))})"""
        days_valid = f"""if(
            {self._days[0].is_object()},
            coalesce({all_hours_valid}, {self._hours.is_empty()}),
            {self._days.is_empty()})"""
        return f"{_is_object_or_empty(BODY['location'])} AND {_is_object_or_empty(BODY['forecast'])} AND {days_valid}"

    def _split(self, responses: DataFrame) -> DataFrame:
        return (
            self.hours(responses)
            .filter("observed_at IS NOT NULL")
            .selectExpr("*", "observed_at AS fetched_at")
        )


CURRENT = CurrentFeed()
HISTORY = HistoryFeed()
FEEDS = {feed.name: feed for feed in (CURRENT, HISTORY)}
