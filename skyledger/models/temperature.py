"""Forecast each location's temperature a few hours ahead.

A single linear model, shared by all locations, predicts the change from the last known hour. Its features are the
sun's position, derived from the longitude, and the location's median temperature change over the same hours of the
past week. That median is weighted more heavily when more days of history are available.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from skyledger.functions.sql import aliased_columns, over
from skyledger.functions.times import from_epoch_hour
from skyledger.models.features import clamp, split_train_test_by_time, with_features
from skyledger.operators.hourly import trailing_hours_window, aggregate_observed_hours
from skyledger.schema import VALID_RANGES
from skyledger.sources.scratch import materialize

LEAD_HOURS = 6
LOOKBACK_DAYS = 7

_SUN_ANGLE = "radians(pmod(hour, 24) * 15 + baseline_lon)"
_FEATURES = (
    f"sin({_SUN_ANGLE})",
    f"cos({_SUN_ANGLE})",
    f"trust * sin({_SUN_ANGLE})",
    f"trust * cos({_SUN_ANGLE})",
    "trust * usual_change",
)


def build_temperature_examples(observations: DataFrame) -> DataFrame:
    """Build features as of ``LEAD_HOURS`` earlier for each location-hour with a temperature at both times."""
    baseline_window = trailing_hours_window(LEAD_HOURS, LEAD_HOURS)
    with_baseline = aggregate_observed_hours(observations).select(
        "location_name",
        "hour",
        *aliased_columns(
            hour_ts=from_epoch_hour("hour"),
            actual_temp_c="temp_c",
            baseline_temp_c=f"max(temp_c) {baseline_window}",
            baseline_lon=f"max(lon) {baseline_window}",
        ),
    )
    lookback_frame = f"RANGE BETWEEN {24 * LOOKBACK_DAYS} PRECEDING AND 24 PRECEDING"
    same_hour_window = over(["location_name", "pmod(hour, 24)"], "hour", lookback_frame)
    examples = with_baseline.dropna(
        subset=["actual_temp_c", "baseline_temp_c"]
    ).selectExpr(
        "*",
        f"sort_array(collect_list(actual_temp_c - baseline_temp_c) {same_hour_window}) AS changes",
    )
    median = "(get(changes, int((size(changes) - 1) / 2)) + get(changes, int(size(changes) / 2))) / 2"
    shrinkage_weight = "size(changes) / (size(changes) + 2)"
    return examples.selectExpr(
        "* EXCEPT (changes)",
        f"{median} AS usual_change",
        f"{shrinkage_weight} AS trust",
    )


def backtest_temperature(observations: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on the hours before ``cutoff`` and forecast the later ones. With no training data, predict no change."""
    examples = with_features(
        materialize(build_temperature_examples(observations), "temperature"), _FEATURES
    )
    train_df, test_df = split_train_test_by_time(examples, cutoff)
    if train_df.isEmpty():
        scored = test_df.selectExpr("*", "0 AS prediction")
    else:
        labelled = train_df.selectExpr(
            "features", "actual_temp_c - baseline_temp_c AS label"
        )
        scored = (
            LinearRegression(solver="normal", regParam=0.01)
            .fit(labelled)
            .transform(test_df)
        )
    forecast = aliased_columns(
        predicted_temp_c=clamp("baseline_temp_c + prediction", *VALID_RANGES["temp_c"])
    )
    return scored.select(
        "location_name", "hour_ts", "actual_temp_c", "baseline_temp_c", *forecast
    )
