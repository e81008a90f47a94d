"""Data quality checks for the feeds and the stored time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import feed_quality, series_quality
from skyledger.operators.feeds import CURRENT, HISTORY, Feed
from skyledger.schema import READING_SCHEMA
from skyledger.sources.inputs import read_input, read_payloads
from skyledger.sources.scratch import ScratchFolder


def _read_records(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return feed.per_reading(
        read_payloads(spark, data_dir, feed),
        f"{feed.seq} AS seq",
        "pos",
        "location_id",
        *READING_SCHEMA,
    )


def poll_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful, failed and missed hourly polls per tracked location."""
    locations_df = read_input(spark, data_dir, "tracked_locations")
    return feed_quality.compute_poll_reliability(
        locations_df, read_payloads(spark, data_dir, CURRENT)
    )


def current_vs_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare history values with the live readings that a backfill overwrites."""
    return feed_quality.compare_feeds(
        _read_records(spark, data_dir, CURRENT), _read_records(spark, data_dir, HISTORY)
    )


def shared_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names shared by multiple tracked locations and count the readings lost to key collisions."""
    return feed_quality.find_name_collisions(_read_records(spark, data_dir, CURRENT))


def observation_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the revision history that the upsert discards."""
    history_df = feed_quality.build_revision_history(
        _read_records(spark, data_dir, CURRENT)
    )
    return (ScratchFolder(spark, "versions") / "observation_versions").store(history_df)


def observation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each location's stored time series to identify backfill candidates."""
    return series_quality.find_outages(read_input(spark, data_dir, "observations"))


def reporting_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's observation-to-fetch lag and the time since its last fetch."""
    return series_quality.compute_reporting_lag(
        read_input(spark, data_dir, "observations")
    )


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of six hours or more in which a location reports exactly the same temperature."""
    return series_quality.stuck_sensors(read_input(spark, data_dir, "observations"))


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperatures that pass the range check but are outliers for their location and hour of day."""
    return series_quality.temperature_anomalies(
        read_input(spark, data_dir, "observations")
    )
