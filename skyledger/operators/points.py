"""Filtering, deduplication and ordering of observations for reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from skyledger.functions.sql import aliased_columns, over, struct, text_literal
from skyledger.functions.text import is_blank
from skyledger.functions.times import local_day, local_hour_of_day
from skyledger.functions.zones import zone_literal
from skyledger.operators.ordering import (
    coalesce_for_top_n,
    number_rows,
    top_n_per_group,
)
from skyledger.operators.skew import apply_by_group_size, skew_safe_join
from skyledger.schema import DEFAULT_LOCATION_NAME, RECENT_ROWS_LIMIT

# Reports order rows by fetch time. The id breaks ties, which makes this a total order.
CHRONOLOGICAL_ORDER = ("fetched_at", "id")
NEWEST_FIRST = "fetched_at DESC, id DESC"

# Deduplication key: rows that match on these columns (null-safe) represent the same point.
POINT_KEY = ("fetched_at", "location_name", "observed_at")

HAS_NAME = f"NOT {is_blank('location_name')}"
HAS_COORDINATES = "lat IS NOT NULL AND lon IS NOT NULL"
IS_KNOWN_LOCATION = (
    f"{HAS_NAME} AND location_name != {text_literal(DEFAULT_LOCATION_NAME)}"
)


def filter_by_location(rows: DataFrame, location: str | None) -> DataFrame:
    """Filter by exact location name. ``None`` or an empty string keeps all rows."""
    return rows.filter(col("location_name") == location) if location else rows


def filter_by_locations(
    rows: DataFrame, locations: Sequence[str] | DataFrame
) -> DataFrame:
    """Filter by a list of names or a DataFrame with a ``location_name`` column. An empty selection keeps all rows."""
    if isinstance(locations, DataFrame):
        return rows if locations.isEmpty() else semi_join_locations(rows, locations)
    return (
        rows.filter(col("location_name").isin(list(locations))) if locations else rows
    )


def semi_join_locations(rows: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the rows whose ``location_name`` appears in ``locations``."""
    distinct_names = locations.select("location_name").distinct()
    return skew_safe_join(
        rows, distinct_names, ["location_name"], "left_semi"
    ).selectExpr(*rows.columns)


def get_latest_rows(rows: DataFrame, count: int = RECENT_ROWS_LIMIT) -> DataFrame:
    """Return the latest ``count`` rows overall, with a 1-based ``position``.

    A first pass reads only the fetch times to find the cutoff, so that the scan of all other
    columns can skip older files.
    """
    latest_times = (
        coalesce_for_top_n(rows.select("fetched_at"), count)
        .orderBy(desc("fetched_at"))
        .limit(count)
    )
    candidates = rows.filter(
        col("fetched_at") >= latest_times.selectExpr("min(fetched_at)").scalar()
    )
    latest = (
        coalesce_for_top_n(candidates, count)
        .orderBy(*map(desc, CHRONOLOGICAL_ORDER))
        .limit(count)
    )
    return latest.select(
        *aliased_columns(position=f"row_number() {over([], NEWEST_FIRST)}"), "*"
    )


def get_latest_rows_per_location(
    rows: DataFrame, count: int = RECENT_ROWS_LIMIT
) -> DataFrame:
    """Like ``get_latest_rows``, but per location. Excludes the empty name, which can't be used as a location filter."""
    latest = top_n_per_group(
        rows.filter("location_name != ''"),
        ["location_name"],
        NEWEST_FIRST,
        count,
        "position",
    )
    return latest.select("position", *rows.columns)


def distinct_points(rows: DataFrame) -> DataFrame:
    """Deduplicate on ``POINT_KEY``, keeping the row with the highest id."""
    return top_n_per_group(rows, POINT_KEY, "id DESC", 1, "copy").drop("copy")


def deduplicate_table_points(rows: DataFrame) -> DataFrame:
    """Apply ``distinct_points`` to a whole table. Unique rows with ``observed_at``, the usual case, aren't shuffled."""
    timestamped = apply_by_group_size(
        rows.filter("observed_at IS NOT NULL"),
        POINT_KEY,
        lambda df: df,
        distinct_points,
        1,
    )
    return timestamped.unionByName(distinct_points(rows.filter("observed_at IS NULL")))


def deduplicate_points_with_counts(rows: DataFrame) -> DataFrame:
    """Deduplicate like ``distinct_points``, adding each point's row count as ``copies``."""
    non_key_columns = [column for column in rows.columns if column not in POINT_KEY]
    deduplicated = rows.groupBy(*POINT_KEY).agg(
        *aliased_columns(
            kept=f"max_by({struct(non_key_columns)}, id)", copies="count(*)"
        )
    )
    return deduplicated.select(*POINT_KEY, "kept.*", "copies")


def with_chronological_position(rows: DataFrame) -> DataFrame:
    """Add a 1-based ``position`` column in chronological order."""
    return number_rows(rows, CHRONOLOGICAL_ORDER, "position")


def get_day_options(observations: DataFrame, zone: str | None = None) -> DataFrame:
    """Return the day picker options: local days with data, numbered in order, with the date range and default day."""
    zone = zone_literal(zone)
    days = observations.groupBy(
        *aliased_columns(local_day=local_day("fetched_at", zone))
    ).agg(
        *aliased_columns(
            row_count="count(*)",
            rows_in_window=f"count_if({local_hour_of_day('fetched_at', zone)} >= 1)",
        )
    )
    # These unpartitioned windows process only one row per calendar day.
    return days.selectExpr(
        "local_day",
        "row_number() OVER (ORDER BY local_day) AS position",
        "row_count",
        "rows_in_window",
        "min(local_day) OVER () AS first_day",
        "max(local_day) OVER () AS last_day",
        "local_day = max(local_day) OVER () AS is_default",
    )


def get_location_options(observations: DataFrame, zone: str | None = None) -> DataFrame:
    """Return the location picker options: non-blank names, numbered in code point order, with their date ranges."""
    zone = zone_literal(zone)
    locations = observations.groupBy("location_name").agg(
        *aliased_columns(
            row_count="count(*)",
            first_day=local_day("min(fetched_at)", zone),
            last_day=local_day("max(fetched_at)", zone),
        )
    )
    numbered = number_rows(locations.filter(HAS_NAME), ["location_name"], "position")
    return numbered.select(
        "location_name", "position", "row_count", "first_day", "last_day"
    )
