"""Hourly means per location, and the gap-filled grid used by the charts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from skyledger.functions.sql import aliased_columns, over, struct
from skyledger.functions.times import (
    epoch_hour,
    local_hour_of_day,
    local_hour_start,
    time_bucket,
    to_local_timestamp_ntz,
)
from skyledger.functions.zones import resolve_zone, zone_literal
from skyledger.operators.ordering import top_n_per_group
from skyledger.operators.points import (
    CHRONOLOGICAL_ORDER,
    HAS_NAME,
    distinct_points,
    deduplicate_table_points,
)
from skyledger.operators.windows import ReportGrouping, filter_to_report_days
from skyledger.schema import MEASURE_COLUMNS

HOUR_KEY = ["location_name", "hour_ts"]
HOURLY_VALUES = (*MEASURE_COLUMNS, "condition_text")

# Precipitation is an hourly rate, so it is averaged like the other measures rather than summed.
MEANS = {measure: f"avg({measure})" for measure in MEASURE_COLUMNS}

# Since 1980, every time zone's UTC offset has been a multiple of 15 minutes.
_QUARTER_HOUR_OFFSETS_SINCE = "TIMESTAMP '1980-01-01 00:00:00Z'"


def _condition_sort_key(order: Sequence[str]) -> str:
    # max_by skips rows whose ordering value is null.
    return f"if(condition_text IS NULL, NULL, {struct(order)})"


def hourly_means(
    df: DataFrame, keys: Sequence[str] = (), order: Sequence[str] = CHRONOLOGICAL_ORDER
) -> DataFrame:
    """Compute the ``readings`` count, measure means and latest non-null condition per ``keys``, location and ``hour_ts``."""
    # This is a sort-based aggregate, which is fastest with the highest-cardinality key first.
    means = df.groupBy(*HOUR_KEY, *keys).agg(
        *aliased_columns(
            readings="count(*)",
            **MEANS,
            condition_text=f"max_by(condition_text, {_condition_sort_key(order)})",
        )
    )
    return means.selectExpr(*keys, *HOUR_KEY, "readings", *HOURLY_VALUES)


def get_report_points(observations: DataFrame, zone: str | None = None) -> DataFrame:
    """Return the deduplicated points of named locations that fall within any day's report window."""
    return filter_to_report_days(
        deduplicate_table_points(observations).filter(HAS_NAME), zone
    )


def get_latest_point_candidates(
    observations: DataFrame,
    limit: int,
    predicate: str = "true",
    zone: str | None = None,
) -> DataFrame:
    """Return a subset of ``get_report_points`` that includes each day's latest ``limit`` rows matching ``predicate``.

    Pruning first keeps the rest of the table out of the deduplication shuffle. The row with the highest id
    in each second is always retained by deduplication, so it is safe to drop everything before the day's
    last ``limit`` seconds in which that row matches the predicate.
    """
    report_rows = filter_to_report_days(observations.filter(HAS_NAME), zone)
    seconds = report_rows.groupBy(
        "report_day", *aliased_columns(since="unix_seconds(fetched_at)")
    ).agg(*aliased_columns(is_sure=f"max_by({predicate}, id)"))
    latest_seconds = top_n_per_group(
        seconds.filter("is_sure"), ["report_day"], "since DESC", limit, "place"
    )
    # At most one row per calendar day is broadcast.
    cutoffs = broadcast(
        latest_seconds.filter(f"place = {limit}").select("report_day", "since")
    )
    candidates = report_rows.join(cutoffs, "report_day", "left").filter(
        "since IS NULL OR unix_seconds(fetched_at) >= since"
    )
    return distinct_points(candidates.drop("since"))


def aggregate_report_hours(
    observations: DataFrame, zone: str | None = None
) -> DataFrame:
    """Compute the hourly means for every report day."""
    return hourly_means(get_report_points(observations, zone), ["report_day"])


def aggregate_observed_hours(observations: DataFrame) -> DataFrame:
    """Compute measure means and the maximum longitude per location and UTC epoch ``hour`` of ``observed_at``.

    The result has at most one row per location and hour regardless of polling frequency. Windows
    partitioned by location are therefore safe from skew here, unlike windows over the raw readings.
    """
    timestamped = observations.filter("observed_at IS NOT NULL")
    return timestamped.groupBy(
        "location_name", *aliased_columns(hour=epoch_hour("observed_at"))
    ).agg(*aliased_columns(**MEANS, lon="max(lon)"))


def trailing_hours_window(start_hours_ago: int, end_hours_ago: int) -> str:
    """Return a per-location window for ``aggregate_observed_hours``. A range frame stops missing hours from widening it."""
    return over(
        ["location_name"],
        "hour",
        f"RANGE BETWEEN {start_hours_ago} PRECEDING AND {end_hours_ago} PRECEDING",
    )


def fill_hourly_grid(hourly: DataFrame, grouping: ReportGrouping) -> DataFrame:
    """Expand each location's hourly means to its report's full time axis. Gaps are null, not interpolated.

    A location has at most one day of hours per report, so they are collected into a map and looked up
    without a join. Blank location names are not gap-filled.
    """
    value_columns = (*HOURLY_VALUES, "readings")
    hour_maps = hourly.groupBy(*grouping.keys, "location_name").agg(
        *aliased_columns(
            hours=f"map_from_entries(collect_list(struct(hour_ts, {struct(value_columns)})))"
        )
    )
    grid_hours = (
        f"array_union(if({HAS_NAME}, {grouping.axis}, array()), map_keys(hours))"
    )
    grid = hour_maps.select("*", *aliased_columns(hour_ts=f"explode({grid_hours})"))
    return grid.selectExpr("*", "hours[hour_ts] AS cell").selectExpr(
        *grouping.keys,
        "location_name",
        "hour_ts",
        f"{local_hour_of_day('hour_ts', grouping.zone)} AS hour_of_day",
        *(f"cell.{column}" for column in HOURLY_VALUES),
        "coalesce(cell.readings, 0) AS readings",
    )


def compute_local_hourly_means(
    observations: DataFrame, locations: DataFrame
) -> DataFrame:
    """Compute hourly means over all history, in the time zone of the first tracked location that queries each name.

    Rows are pre-aggregated into 15-minute buckets before the join to the time zone settings. These buckets
    align with hour boundaries in any zone, and they reduce a hot key to few rows before the join.
    """
    zones = locations.groupBy(*aliased_columns(location_name="location_query")).agg(
        *aliased_columns(setting="min_by(dashboard_tz, location_id)")
    )
    bucket_expr = f"if(fetched_at < {_QUARTER_HOUR_OFFSETS_SINCE}, unix_seconds(fetched_at), {time_bucket('fetched_at', 900)} * 900)"
    buckets = (
        deduplicate_table_points(observations)
        .groupBy("location_name", *aliased_columns(quarter=bucket_expr))
        .agg(
            *aliased_columns(
                readings="count(*)",
                **{f"{measure}_sum": f"sum({measure})" for measure in MEASURE_COLUMNS},
                **{
                    f"{measure}_count": f"count({measure})"
                    for measure in MEASURE_COLUMNS
                },
                last_condition=f"max({_condition_sort_key([*CHRONOLOGICAL_ORDER, 'condition_text'])})",
            )
        )
    )
    with_zone = buckets.join(
        zones.select("*", *aliased_columns(own_zone=resolve_zone("setting"))),
        "location_name",
        "left",
    ).select(
        "*",
        *aliased_columns(
            zone=f"coalesce(own_zone, {zone_literal(None)})",
            hour_ts=local_hour_start("timestamp_seconds(quarter)", "zone"),
        ),
    )
    return with_zone.groupBy("location_name", "hour_ts", "zone").agg(
        *aliased_columns(
            local_hour=to_local_timestamp_ntz("hour_ts", "zone"),
            readings="sum(readings)",
            **{
                measure: f"try_divide(sum({measure}_sum), sum({measure}_count))"
                for measure in MEASURE_COLUMNS
            },
            condition_text="max(last_condition).condition_text",
        )
    )
