"""Location dimension and geospatial weather queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import places
from skyledger.sources.inputs import read_input
from skyledger.sources.scratch import ScratchFolder


def location_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 location dimension, which tracks region and country per name."""
    history_df = places.build_location_history(
        read_input(spark, data_dir, "observations")
    )
    return (ScratchFolder(spark, "dimension") / "location_versions").store(history_df)


def location_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group spelling variants and renamed locations to link time series split by the exact-name key."""
    return places.find_alias_groups(read_input(spark, data_dir, "observations"))


def nearest_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each location's three nearest neighbours within 100 km, for use as fallbacks or cross-checks."""
    return places.find_nearest_locations(read_input(spark, data_dir, "observations"))


def map_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate observations by day and one-degree grid cell so the map scales to large datasets."""
    return places.aggregate_daily_cells(read_input(spark, data_dir, "observations"))


def rain_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect rain systems as connected components of cells with precipitation, adjacent in space and time."""
    return places.detect_rain_systems(read_input(spark, data_dir, "observations"))
