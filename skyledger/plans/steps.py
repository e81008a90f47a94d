"""Individual cleaning and reporting steps, run over full tables to inspect each rule in isolation."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.sql import aliased_columns
from skyledger.functions.times import local_hour_of_day, to_local_timestamp_ntz
from skyledger.operators import (
    backfill,
    cleaning_trace,
    panels,
    points,
    table_checks,
    views,
    windows,
)
from skyledger.operators.feeds import CURRENT, HISTORY
from skyledger.operators.windows import ReportGrouping
from skyledger.plans.reports import hourly_means, scan_observations
from skyledger.plans.workspace import BACKFILL_DAY, Workspace
from skyledger.sources.inputs import apply_to_both_feeds, read_input, read_payloads


def nested_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the JSON types received for each of the three sections of a current-conditions response."""
    return cleaning_trace.count_section_types(read_payloads(spark, data_dir, CURRENT))


def coerce_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw coordinate or decimal measure with its parsed value."""
    return apply_to_both_feeds(
        spark, data_dir, partial(cleaning_trace.spellings, data_type="double")
    )


def coerce_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw ``humidity`` or ``is_day`` value with its parsed integer."""
    return apply_to_both_feeds(
        spark, data_dir, partial(cleaning_trace.spellings, data_type="int")
    )


def strip_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw name, region, country or condition with its cleaned string."""
    return apply_to_both_feeds(
        spark, data_dir, partial(cleaning_trace.spellings, data_type="string")
    )


def null_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coordinates and decimal measures that were nulled by the range check."""
    return apply_to_both_feeds(
        spark, data_dir, partial(cleaning_trace.implausible_values, data_type="double")
    )


def int_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``humidity`` and ``is_day`` values that were nulled by the range check after integer truncation."""
    return apply_to_both_feeds(
        spark, data_dir, partial(cleaning_trace.implausible_values, data_type="int")
    )


def default_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records assigned the default location name, per feed and tracked location."""
    return apply_to_both_feeds(spark, data_dir, cleaning_trace.unnamed_records)


def observed_at_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current-conditions record's two epochs as timestamps, with the resolved observation time."""
    return cleaning_trace.trace_timestamp_sources(
        read_payloads(spark, data_dir, CURRENT)
    )


def drop_untimed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hours dropped from each history response for lacking a parsable timestamp."""
    return cleaning_trace.count_untimed_hours(read_payloads(spark, data_dir, HISTORY))


def backfill_range(
    spark: SparkSession, data_dir: str, today: date = BACKFILL_DAY
) -> DataFrame:
    """Return each tracked location's backfill date range and the rule that set its start date."""
    return backfill.get_backfill_ranges(
        read_input(spark, data_dir, "tracked_locations"), today
    )


def ensure_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the observations into a catalog table and count its violations of each constraint."""
    table = Workspace(spark, data_dir, "ensure").copy_of_observations()
    table.compact()
    return table_checks.count_constraint_violations(spark.table(table.name))


def location_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter observations to the locations selected in any dashboard request."""
    selected_locations_df = read_input(spark, data_dir, "report_requests").selectExpr(
        "explode(selected_locations) AS location_name"
    )
    return points.filter_by_locations(
        scan_observations(spark, data_dir), selected_locations_df
    )


def in_day_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report day, hour and local time of each observation within a report day's window."""
    zone = ReportGrouping.every_day().zone
    return windows.filter_to_report_days(scan_observations(spark, data_dir)).select(
        "id",
        "report_day",
        "hour_ts",
        *aliased_columns(
            hour_of_day=local_hour_of_day("fetched_at", zone),
            fetched_at_local=to_local_timestamp_ntz("fetched_at", zone),
        ),
    )


def hour_axis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each dashboard view's time axis into one row per hour, labelled with the local hour of day."""
    view_windows_df = views.view_windows(read_input(spark, data_dir, "report_requests"))
    hours_df = view_windows_df.select(
        "*", *aliased_columns(hour_ts=f"explode({views.EVERY_VIEW.axis})")
    )
    return hours_df.select(
        "request_id",
        "hour_ts",
        *aliased_columns(hour_of_day=local_hour_of_day("hour_ts", "zone")),
    )


def drop_empty_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the hourly means to rows with at least one non-null measure."""
    return hourly_means(spark, data_dir).filter(panels.HAS_MEASURE)


def samples_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count locations with a non-null measure per report day and hour of day, omitting zero counts."""
    profile_df = panels.build_hour_of_day_profile(
        hourly_means(spark, data_dir), ReportGrouping.every_day()
    )
    return profile_df.filter("samples > 0").select(
        "report_day", "hour_of_day", "samples"
    )


def dry_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag report days with no precipitation, per location and overall."""
    scoped_df = panels.with_overall_scope(hourly_means(spark, data_dir))
    grouping = ReportGrouping.every_day().per_location()
    return scoped_df.groupBy(*grouping.keys).agg(*aliased_columns(is_dry=panels.IS_DRY))


def latest_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report day's latest observation across all locations, as shown in its headline."""
    report_rows_df = windows.filter_to_report_days(
        scan_observations(spark, data_dir).filter(points.HAS_NAME)
    )
    return panels.get_latest_row_per_report(report_rows_df, ReportGrouping.every_day())
