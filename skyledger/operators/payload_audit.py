"""JSON payload audits: values rejected by cleaning, provider schema profiling, and checks on the ``raw`` column."""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame

from skyledger.functions.json_values import JsonValue, with_pushdown_barrier
from skyledger.functions.sql import aliased_columns, null_if_out_of_range
from skyledger.functions.text import strip_to_null
from skyledger.operators.cleaning import get_column_sources, build_reading_sections
from skyledger.operators.feeds import BODY, BODY_IS_OBJECT, Feed, parse_bodies
from skyledger.runtime import apply_required_settings
from skyledger.schema import READING_SCHEMA, VALID_RANGES
from skyledger.sources.scratch import materialize

_RAW = JsonValue("parsed_raw")

# Provider fields currently stored only in raw, with their target column types.
PROMOTED_FIELDS = {
    "tz_id": (_RAW["location"]["tz_id"], "string"),
    "uv": (_RAW["current"]["uv"], "double"),
    "gust_kph": (_RAW["current"]["gust_kph"], "double"),
    "wind_degree": (_RAW["current"]["wind_degree"], "int"),
    "cloud": (_RAW["current"]["cloud"], "int"),
    "condition_code": (_RAW["current"]["condition"]["code"], "int"),
}

# Maximum nesting depth accepted by Spark's JSON parser.
_MAX_JSON_DEPTH = 1000


def classify_responses(feed: Feed, payloads: DataFrame) -> DataFrame:
    """Deduplicate responses, adding a ``verdict`` and a ``deliveries`` count. Only unusable ones keep their body."""
    classified = feed.triage(payloads).selectExpr(
        "* EXCEPT (body)", "if(verdict = 'ok', NULL, body) AS body"
    )
    return classified.groupBy(*feed.columns, "verdict").agg(
        *aliased_columns(deliveries="count(*)")
    )


def build_audit_records(feed: Feed, payloads: DataFrame) -> DataFrame:
    """Return each record's ``raw`` JSON with the sorted keys of its three objects."""
    sections = feed.audit_objects()
    return feed.per_reading(
        payloads,
        f"'{feed.name}' AS feed",
        f"{feed.seq} AS seq",
        "pos AS hour_pos",
        f"{feed.audit_json()} AS raw",
        *(
            f"array_join(sort_array(map_keys({members})), ',') AS {name}_keys"
            for name, members in sections.items()
        ),
    )


def count_field_outcomes(feed: Feed, payloads: DataFrame) -> DataFrame:
    """Count the kept, missing, unparsable and out-of-range values received for each numeric field.

    ``converted`` counts the kept values that arrived as a string or boolean.
    """
    leaves = feed.leaves()

    def outcome_expr(field: str) -> str:
        leaf = leaves[field]
        return f"""CASE
            WHEN {field} IS NOT NULL THEN if({leaf.is_number()}, 'as_sent', 'converted')
            WHEN {leaf.is_missing()} THEN 'missing'
            WHEN {leaf.accepted(READING_SCHEMA[field])} IS NULL THEN 'unparsable'
            ELSE 'out_of_range'
        END AS {field}"""

    outcomes = feed.per_reading(
        payloads, f"'{feed.name}' AS feed", *map(outcome_expr, VALID_RANGES)
    )
    outcome_names = ("converted", "missing", "unparsable", "out_of_range")
    return (
        outcomes.unpivot("feed", list(VALID_RANGES), "field", "outcome")
        .groupBy("feed", "field")
        .agg(
            *aliased_columns(
                kept="count_if(outcome IN ('as_sent', 'converted'))",
                **{name: f"count_if(outcome = '{name}')" for name in outcome_names},
            )
        )
    )


def profile_json_fields(feed: Feed, payloads: DataFrame) -> DataFrame:
    """Profile each field path and JSON type in successful responses: its share and first and last seen times.

    Objects are traversed recursively; arrays are not expanded. Responses are first grouped by JSON schema,
    so only one document per schema has to be shuffled and traversed. Duplicate responses count once.
    """
    successful = parse_bodies(payloads.filter("http_status < 400")).filter(
        BODY_IS_OBJECT
    )
    # Ignore decimal precision and scale. The first regex alternative preserves quoted field names.
    schema_expr = rf"regexp_replace(schema_of_variant({BODY.get()}), r'(`[^`]*`)|\(\d+,\d+\)', '$1')"
    with_schema_hash = successful.select(
        "*", *aliased_columns(shape=f"sha2({schema_expr}, 256)")
    )
    # Put the sequence number and body in separate rows so that bodies are aggregated before the shuffle.
    stacked = with_schema_hash.selectExpr(
        "shape", "fetched_at", f"stack(2, {feed.seq}, NULL, NULL, body) AS (seq, body)"
    )
    responses = stacked.groupBy("shape", "seq").agg(
        *aliased_columns(body="min(body)", fetched_at="min(fetched_at)")
    )
    schema_stats = responses.groupBy("shape").agg(
        *aliased_columns(
            body="min(body)",
            responses="count(seq)",
            first_seen="min(fetched_at)",
            last_seen="max(fetched_at)",
        )
    )
    value = JsonValue("value")
    members = payloads.sparkSession.sql(
        f"""
        WITH RECURSIVE members MAX RECURSION LEVEL {_MAX_JSON_DEPTH + 1} AS (
            SELECT struct(shape, responses, first_seen, last_seen) AS source,
                   string(NULL) AS path, parse_json(body) AS value
            FROM {{shapes}}
            UNION ALL
            SELECT source, concat_ws('.', path, member), member_value
            FROM members LATERAL VIEW explode({value.members()}) AS member, member_value
        )
        SELECT * FROM members LIMIT ALL""",
        shapes=materialize(schema_stats, "shapes"),
    )
    # Field names containing dots can produce duplicate paths within a document.
    distinct_fields = members.selectExpr(
        "source.*", "path", f"{value.json_type()} AS json_type"
    ).distinct()
    profile = distinct_fields.groupBy("path", "json_type").agg(
        *aliased_columns(
            responses="sum(responses)",
            first_seen="min(first_seen)",
            last_seen="max(last_seen)",
        )
    )
    total_responses = (
        profile.filter("path IS NULL").selectExpr("max(responses)").scalar()
    )
    return profile.filter("path IS NOT NULL").select(
        "path",
        "json_type",
        "responses",
        (profile.responses / total_responses).alias("share"),
        "first_seen",
        "last_seen",
    )


def _with_parsed_raw(observations: DataFrame) -> DataFrame:
    apply_required_settings(observations.sparkSession)
    return observations.select(
        "*", *aliased_columns(parsed_raw=with_pushdown_barrier("try_parse_json(raw)"))
    )


def detect_column_drift(observations: DataFrame) -> DataFrame:
    """Find stored values that differ from their source field in ``raw``. Fields of the wrong JSON type count as null."""
    leaves = get_column_sources(
        *build_reading_sections(_RAW["location"], _RAW["current"])
    )

    def raw_value_expr(column: str) -> str:
        leaf = leaves[column]
        if READING_SCHEMA[column] == "string":
            return f"{leaf.string_only()} AS raw_{column}"
        return f"if({leaf.is_number()}, {leaf.get('double')}, NULL) AS raw_{column}"

    def comparison_expr(column: str) -> str:
        return f"""'{column}', CASE
            WHEN {column} <=> raw_{column} THEN NULL
            WHEN {column} IS NULL THEN 'column_null'
            WHEN raw_{column} IS NULL THEN 'raw_null'
            ELSE 'changed'
        END"""

    with_raw_values = _with_parsed_raw(
        observations.filter("raw IS NOT NULL")
    ).selectExpr("id", *leaves, *map(raw_value_expr, leaves))
    comparisons = with_raw_values.selectExpr(
        "id",
        "location_name",
        f"stack({len(leaves)}, {', '.join(map(comparison_expr, leaves))}) AS (column_name, kind)",
    )
    return comparisons.filter("kind IS NOT NULL").select(
        "id", "column_name", "location_name", "kind"
    )


def promote_fields(observations: DataFrame) -> DataFrame:
    """Add ``PROMOTED_FIELDS`` as columns. Numbers are coerced as in cleaning, but bounded only by their data type."""

    def coerce_expr(leaf: JsonValue, data_type: str) -> str:
        if data_type == "string":
            return strip_to_null(leaf.string_only())
        if data_type == "int":
            return f"try_cast({leaf.as_integer()} AS int)"
        return null_if_out_of_range(
            leaf.as_double(), -sys.float_info.max, sys.float_info.max
        )

    field_exprs = {name: coerce_expr(*field) for name, field in PROMOTED_FIELDS.items()}
    return _with_parsed_raw(observations).select(
        *observations.columns, *aliased_columns(**field_exprs)
    )
