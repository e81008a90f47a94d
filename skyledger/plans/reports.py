"""Dashboard queries: filter options, the default report, and panel data for all days."""

from __future__ import annotations

from contextlib import nullcontext
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.jobs import reports
from skyledger.operators import hourly, panels, points
from skyledger.operators.windows import ReportGrouping, filter_to_report_days
from skyledger.plans.workspace import REPORT_TIME
from skyledger.schema import DETAIL_ROWS_LIMIT, MAP_POINTS_LIMIT, REPORT_COLUMNS
from skyledger.sources.database import DatabaseTable, in_process_database
from skyledger.sources.inputs import read_input
from skyledger.sources.scratch import ScratchFolder


def scan_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the observation columns the dashboard needs, pruning the large raw audit column."""
    return read_input(spark, data_dir, "observations").selectExpr(*REPORT_COLUMNS)


def _read_named_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read report-day rows for named locations without deduplicating, for metrics unaffected by duplicates."""
    return filter_to_report_days(
        scan_observations(spark, data_dir).filter(points.HAS_NAME)
    )


def hourly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's means and last known condition for every report-day hour with data."""
    return hourly.aggregate_report_hours(scan_observations(spark, data_dir))


def day_report(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Write all panels of the latest day's report for all locations, and return its gap-filled hourly grid."""
    output_dir = ScratchFolder(spark, "day-report") / "report"
    settings = reports.ReportSettings(row_cap=None, now=now)
    reports.write_day_report(
        read_input(spark, data_dir, "observations"), output_dir, settings
    )
    return (output_dir / "grid").read(reports.GRID)


def report_from_database(
    spark: SparkSession,
    data_dir: str,
    now: datetime = REPORT_TIME,
    url: str | None = None,
) -> DataFrame:
    """Copy the observations to a relational table, and return its default report for each location filter in use.

    If no JDBC ``url`` is given, use a database embedded in the Spark process.
    """
    output_dir = ScratchFolder(spark, "database-reports") / "grids"
    with nullcontext(url) if url else in_process_database(spark) as jdbc_url:
        table = DatabaseTable(spark, jdbc_url, "weather.observations")
        table.create()
        table.restore(read_input(spark, data_dir, "observations"))
        return reports.write_filter_grids(
            table, read_input(spark, data_dir, "report_requests"), output_dir, now
        )


def publish_day_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the gap-filled grid for every day and location, then read it back."""
    output_dir = ScratchFolder(spark, "published") / "day_reports"
    return reports.publish_day_reports(
        scan_observations(spark, data_dir), output_dir
    ).read()


def recent_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 500 observations (the dashboard's base query without a location filter)."""
    return points.get_latest_rows(scan_observations(spark, data_dir))


def recent_rows_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 500 observations per location (the dashboard's base query for each location filter)."""
    return points.get_latest_rows_per_location(scan_observations(spark, data_dir))


def dedupe_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate observations, adding each row's occurrence count and chronological position."""
    ranked_df = points.with_chronological_position(
        points.deduplicate_points_with_counts(scan_observations(spark, data_dir))
    )
    return ranked_df.selectExpr("id", "position", "copies", *REPORT_COLUMNS[1:])


def available_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day picker's options, bounds and default."""
    return points.get_day_options(read_input(spark, data_dir, "observations"))


def location_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location picker's sorted names, each with the date range of its data."""
    return points.get_location_options(read_input(spark, data_dir, "observations"))


def local_hourly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly means and last condition over all history, in each location's configured time zone."""
    locations_df = read_input(spark, data_dir, "tracked_locations")
    return hourly.compute_local_hourly_means(
        scan_observations(spark, data_dir), locations_df
    )


def headline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four headline metrics per location and day, formatted for the dashboard."""
    return panels.build_location_headlines(
        _read_named_report_rows(spark, data_dir), ReportGrouping.every_day()
    )


def day_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's hours with data and list the missing hours, per location and overall."""
    return panels.compute_coverage(
        panels.with_overall_scope(_read_named_report_rows(spark, data_dir)),
        ReportGrouping.every_day().per_location(),
    )


def day_temp_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's range of hourly mean temperatures and padded axis bounds, per location and overall."""
    scoped_df = panels.with_overall_scope(hourly_means(spark, data_dir))
    return panels.compute_temp_range(
        scoped_df, ReportGrouping.every_day().per_location()
    )


def precip_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's precipitation by hour of day across all locations, with the dry-day flag."""
    return panels.build_hour_of_day_profile(
        hourly_means(spark, data_dir), ReportGrouping.every_day()
    ).drop("samples")


def precip_or_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily bar chart data per location and overall: hourly precipitation, or sample counts on dry days."""
    return panels.build_bar_chart(
        panels.with_overall_scope(hourly_means(spark, data_dir)),
        ReportGrouping.every_day().per_location(),
    )


def metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build temperature and humidity series per location and day, numbering each contiguous segment."""
    grouping = ReportGrouping.every_day()
    return panels.build_metric_lines(
        hourly.fill_hourly_grid(hourly_means(spark, data_dir), grouping), grouping
    )


def wind_pressure_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's wind vs. pressure scatter plot points, labelled by condition."""
    return panels.build_wind_pressure_scatter(
        hourly_means(spark, data_dir), ReportGrouping.every_day()
    )


def map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return map points for each day's latest 100 observations that have coordinates."""
    candidates_df = hourly.get_latest_point_candidates(
        scan_observations(spark, data_dir), MAP_POINTS_LIMIT, points.HAS_COORDINATES
    )
    return panels.get_map_points(
        candidates_df, ReportGrouping.every_day(), MAP_POINTS_LIMIT
    )


def latest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's latest 50 observations for the detail table, oldest first, with local time."""
    candidates_df = hourly.get_latest_point_candidates(
        scan_observations(spark, data_dir), DETAIL_ROWS_LIMIT
    )
    return panels.get_detail_rows(
        candidates_df, ReportGrouping.every_day(), DETAIL_ROWS_LIMIT
    )
