"""Models trained on older observations and evaluated on the most recent ones."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from skyledger.models.conditions import infer_conditions
from skyledger.models.day_types import cluster_days
from skyledger.models.rain import backtest_rain
from skyledger.models.temperature import backtest_temperature
from skyledger.sources.inputs import read_input

TRAINING_CUTOFF = datetime(2026, 4, 6, tzinfo=timezone.utc)


def forecast_temperature(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return six-hour temperature forecasts per location, with the actual and last known temperatures."""
    return backtest_temperature(read_input(spark, data_dir, "observations"), cutoff)


def predict_rain(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return the predicted probability of rain in the next hour per location, with the actual outcome."""
    return backtest_rain(read_input(spark, data_dir, "observations"), cutoff)


def infer_condition(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Infer the sky condition from the measures, to impute missing condition text and cross-check recent values."""
    return infer_conditions(read_input(spark, data_dir, "observations"), cutoff)


def cluster_weather_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each location-day to one of six weather clusters."""
    return cluster_days(read_input(spark, data_dir, "observations"))
