"""Build the data for each dashboard panel, for any number of reports at once.

The charts use hourly means, so every location and hour has equal weight. The headline, coverage, map
and detail table use the unaggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.functions.sql import aliased_columns, over, struct
from skyledger.functions.text import format_decimal
from skyledger.functions.times import local_hour_of_day, to_local_timestamp_ntz
from skyledger.operators.ordering import top_n_per_group
from skyledger.operators.points import (
    CHRONOLOGICAL_ORDER,
    HAS_COORDINATES,
    NEWEST_FIRST,
)
from skyledger.operators.skew import skew_safe_join
from skyledger.operators.windows import ReportGrouping, axis_slot
from skyledger.schema import (
    DETAIL_ROWS_LIMIT,
    MAP_POINTS_LIMIT,
    MEASURE_COLUMNS,
    REPORT_COLUMNS,
)

# Maps each headline column to its source measure and number of decimal places.
HEADLINE_METRIC_FORMATS = {
    "temp_text": ("temp_c", 1),
    "humidity_text": ("humidity", 0),
    "wind_text": ("wind_kph", 1),
    "pressure_text": ("pressure_mb", 1),
}

# The temperature axis is padded by a fraction of its range, subject to a minimum, or by a fixed amount if flat.
AXIS_PAD_RATIO = 0.2
AXIS_MIN_PAD = 0.5
AXIS_FLAT_PAD = 1.0

# Means of equal values can differ because of floating-point rounding.
FLAT_TOLERANCE = 1e-9

HAS_MEASURE = f"coalesce({', '.join(MEASURE_COLUMNS)}) IS NOT NULL"
IS_DRY = "count_if(precip_mm > 0) = 0"


def with_overall_scope(df: DataFrame) -> DataFrame:
    """Emit each row twice: once with its ``location_name``, and once with null to represent all locations."""
    return df.selectExpr(
        "* EXCEPT (location_name)",
        "explode(array(location_name, NULL)) AS location_name",
    )


def get_latest_row_per_report(df: DataFrame, grouping: ReportGrouping) -> DataFrame:
    """Return the latest row for each report. Its nulls are not filled from older rows."""
    value_columns = [
        column
        for column in REPORT_COLUMNS
        if column in df.columns and column not in grouping.keys
    ]
    latest = df.groupBy(*grouping.keys).agg(
        *aliased_columns(
            newest=f"max_by({struct(value_columns)}, {struct(CHRONOLOGICAL_ORDER)})"
        )
    )
    return latest.select(*grouping.keys, "newest.*")


def build_headline(df: DataFrame, grouping: ReportGrouping) -> DataFrame:
    """Format the four headline metrics from each report's latest row."""
    measures = [measure for measure, _ in HEADLINE_METRIC_FORMATS.values()]
    latest = get_latest_row_per_report(
        df.select(*grouping.keys, *CHRONOLOGICAL_ORDER, *measures), grouping
    )
    format_exprs = {
        name: format_decimal(measure, decimals)
        for name, (measure, decimals) in HEADLINE_METRIC_FORMATS.items()
    }
    return latest.select(
        *grouping.keys, "id", "fetched_at", *aliased_columns(**format_exprs)
    )


def build_location_headlines(df: DataFrame, grouping: ReportGrouping) -> DataFrame:
    """Build a headline per report and location. ``newest_of_day`` flags the report's overall headline."""
    latest_ids = df.groupBy(*grouping.keys).agg(
        *aliased_columns(newest_id=f"max({struct(CHRONOLOGICAL_ORDER)}).id")
    )
    headlines = skew_safe_join(
        build_headline(df, grouping.per_location()), latest_ids, grouping.keys
    )
    return headlines.selectExpr(
        "* EXCEPT (newest_id)", "id = newest_id AS newest_of_day"
    )


def compute_coverage(df: DataFrame, grouping: ReportGrouping) -> DataFrame:
    """Count the hours with data on each report's axis, and list the missing local hours before its last slot."""
    # Use a bitmask with one bit per axis slot, so a report's rows reduce to a single integer before the shuffle.
    slot = axis_slot("hour_ts", grouping.first_hour)
    bitmasks = df.groupBy(*grouping.keys).agg(
        *aliased_columns(bits=f"bit_or(shiftleft(1, {slot}))")
    )
    missing_hours = f"filter({grouping.axis}, (hour, slot) -> slot < {grouping.slots} - 1 AND getbit(bits, slot) = 0)"
    return bitmasks.select(
        *grouping.keys,
        *aliased_columns(
            covered_hours="bit_count(bits)",
            expected_hours=grouping.slots,
            missing_hours=f"array_join(transform({missing_hours}, hour -> {local_hour_of_day('hour', grouping.zone)}), ',')",
        ),
    )


def compute_temp_range(hourly: DataFrame, grouping: ReportGrouping) -> DataFrame:
    """Compute each report's min and max hourly mean temperature and padded axis bounds, or nulls if it has no temperatures."""
    extremes = hourly.groupBy(*grouping.keys).agg(
        *aliased_columns(temp_min="min(temp_c)", temp_max="max(temp_c)")
    )
    pad = f"if(is_flat, {AXIS_FLAT_PAD}, greatest({AXIS_MIN_PAD}, (temp_max - temp_min) * {AXIS_PAD_RATIO}))"
    return extremes.select(
        "*",
        *aliased_columns(
            is_flat=f"temp_max - temp_min < {FLAT_TOLERANCE}",
            axis_low=f"temp_min - {pad}",
            axis_high=f"temp_max + {pad}",
        ),
    )


def build_hour_of_day_profile(hourly: DataFrame, grouping: ReportGrouping) -> DataFrame:
    """Return one row per report and local hour of day on its axis.

    ``precip_mm`` averages the non-null hourly means, ``locations`` counts them, and ``samples`` counts the
    location-hours with any measure. ``is_dry`` is true if none of the report's hours has precipitation.
    """
    by_hour = hourly.groupBy(
        *grouping.keys,
        *aliased_columns(hour_of_day=local_hour_of_day("hour_ts", grouping.zone)),
    ).agg(
        *aliased_columns(
            precip_mm="avg(precip_mm)",
            locations="count(precip_mm)",
            samples=f"count_if({HAS_MEASURE})",
        )
    )
    hour_maps = by_hour.groupBy(*grouping.keys).agg(
        *aliased_columns(
            hours="map_from_entries(collect_list(struct(hour_of_day, struct(precip_mm, locations, samples))))",
            is_dry=IS_DRY,
        )
    )
    axis_hours = f"array_distinct(transform({grouping.axis}, hour -> {local_hour_of_day('hour', grouping.zone)}))"
    return hour_maps.select(
        "*", *aliased_columns(hour_of_day=f"explode({axis_hours})")
    ).select(
        *grouping.keys,
        "hour_of_day",
        *aliased_columns(
            precip_mm="hours[hour_of_day].precip_mm",
            locations="coalesce(hours[hour_of_day].locations, 0)",
            samples="coalesce(hours[hour_of_day].samples, 0)",
        ),
        "is_dry",
    )


def build_bar_chart(hourly: DataFrame, grouping: ReportGrouping) -> DataFrame:
    """Build the bar chart data: precipitation for every hour, or the non-zero hourly sample counts on a dry day."""
    bars = build_hour_of_day_profile(hourly, grouping).filter(
        "NOT is_dry OR samples > 0"
    )
    return bars.select(
        *grouping.keys,
        "hour_of_day",
        *aliased_columns(
            kind="if(is_dry, 'samples', 'precip')",
            value="if(is_dry, double(samples), precip_mm)",
        ),
    )


def build_metric_lines(grid: DataFrame, grouping: ReportGrouping) -> DataFrame:
    """Unpivot the grid into temperature and humidity series, keeping gaps. ``segment`` numbers each non-null run."""
    series_keys = [*grouping.keys, "location_name", "measure"]
    points = grid.selectExpr(
        *grouping.keys,
        "location_name",
        "hour_ts",
        "stack(2, 'temp_c', temp_c, condition_text, 'humidity', humidity, NULL) AS (measure, value, condition_text)",
    )
    series_window = over(series_keys, "hour_ts")
    with_segment_starts = points.select(
        "*",
        *aliased_columns(
            resumes=f"value IS NOT NULL AND lag(value) {series_window} IS NULL"
        ),
    )
    segment_expr = f"if(value IS NULL, NULL, int(count_if(resumes) {series_window}))"
    return with_segment_starts.select(
        *series_keys,
        "hour_ts",
        "value",
        *aliased_columns(segment=segment_expr),
        "condition_text",
    )


def build_wind_pressure_scatter(
    hourly: DataFrame, grouping: ReportGrouping
) -> DataFrame:
    """Build the scatter chart data from the location-hours with non-null wind and pressure."""
    complete = hourly.filter("wind_kph IS NOT NULL AND pressure_mb IS NOT NULL")
    return complete.select(
        *grouping.keys,
        "location_name",
        "hour_ts",
        "wind_kph",
        "pressure_mb",
        "condition_text",
    )


def get_map_points(
    df: DataFrame, grouping: ReportGrouping, limit: int = MAP_POINTS_LIMIT
) -> DataFrame:
    """Return map points for each report's latest ``limit`` rows with coordinates, numbered oldest first."""
    return _get_latest_n_per_report(df.filter(HAS_COORDINATES), grouping, limit).select(
        *grouping.keys, "position", "id", "lat", "lon"
    )


def get_detail_rows(
    df: DataFrame, grouping: ReportGrouping, limit: int = DETAIL_ROWS_LIMIT
) -> DataFrame:
    """Return each report's latest ``limit`` rows with their local fetch time, numbered oldest first."""
    return _get_latest_n_per_report(df, grouping, limit).selectExpr(
        *grouping.keys,
        "position",
        *REPORT_COLUMNS,
        f"{to_local_timestamp_ntz('fetched_at', grouping.zone)} AS fetched_at_local",
    )


def _get_latest_n_per_report(
    df: DataFrame, grouping: ReportGrouping, limit: int
) -> DataFrame:
    latest = top_n_per_group(df, grouping.keys, NEWEST_FIRST, limit, "recency")
    return latest.select(
        "*",
        *aliased_columns(
            position=f"row_number() {over(grouping.keys, 'recency DESC')}"
        ),
    )
