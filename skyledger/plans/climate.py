"""Weather aggregations by day, region and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import climate, sketches
from skyledger.plans.reports import wind_pressure_points
from skyledger.sources.inputs import read_input
from skyledger.sources.scratch import ScratchFolder


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the daily climate table: temperatures, rain, peak wind and prevailing condition."""
    summaries = climate.daily_summary(read_input(spark, data_dir, "observations"))
    return (ScratchFolder(spark, "climate") / "daily_summary").store(summaries)


def regional_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily weather by region, by country and overall, weighting each location equally."""
    return climate.compute_regional_rollup(read_input(spark, data_dir, "observations"))


def rolling_day_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 24-hour temperature and rain statistics and 3-hour pressure tendency per location and hour."""
    return climate.compute_rolling_day_stats(
        read_input(spark, data_dir, "observations")
    )


def interpolate_hourly_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an hourly temperature series per location, interpolating and flagging short gaps."""
    return climate.interpolate_temperature_gaps(
        read_input(spark, data_dir, "observations")
    )


def rain_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect rain events per location, with their duration and total and peak precipitation."""
    return climate.detect_rain_events(read_input(spark, data_dir, "observations"))


def condition_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hour-to-hour transitions between sky conditions across all locations."""
    return climate.count_condition_transitions(
        read_input(spark, data_dir, "observations")
    )


def daily_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten hottest, coldest, windiest and wettest locations for each day."""
    return climate.rank_daily_extremes(read_input(spark, data_dir, "observations"))


def wind_pressure_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation and linear regression of wind speed against pressure for each location."""
    return climate.fit_wind_pressure_regression(wind_pressure_points(spark, data_dir))


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of each measure per country, for scaling charts and checking the valid ranges."""
    return sketches.estimate_measure_quantiles(
        read_input(spark, data_dir, "observations")
    )


def approx_active_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, trailing-week and cumulative distinct counts of reporting locations."""
    return sketches.estimate_active_locations(
        read_input(spark, data_dir, "observations")
    )


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample wind-pressure points deterministically, stratifying by condition so rare conditions are represented."""
    return sketches.sample_by_condition(wind_pressure_points(spark, data_dir))
