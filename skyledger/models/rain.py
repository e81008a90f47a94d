"""Predict each location's next-hour rain probability using logistic regression on the preceding hours."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from skyledger.functions.sql import aliased_columns
from skyledger.functions.times import from_epoch_hour
from skyledger.models.features import clamp, split_train_test_by_time, with_features
from skyledger.operators.hourly import trailing_hours_window, aggregate_observed_hours
from skyledger.sources.scratch import materialize

# Each feature is 0 in typical weather, so imputing nulls with 0 treats them as typical.
_FEATURES = (
    "int(was_wet)",
    "log1p(last_precip_mm)",
    "(last_humidity - 65) / 20",
    clamp("(last_pressure_mb - 1010) / 10", -3, 3),
    "int(was_wet_before)",
    "wet_share_24h",
)


def build_rain_examples(observations: DataFrame) -> DataFrame:
    """Build the label and lag features for each location-hour with precipitation data for it and the previous hour."""
    prev_hour_window = trailing_hours_window(1, 1)
    examples = aggregate_observed_hours(observations).select(
        "location_name",
        *aliased_columns(
            hour_ts=from_epoch_hour("hour"),
            was_wet=f"max(precip_mm) {prev_hour_window} > 0",
            is_wet="precip_mm > 0",
            last_precip_mm=f"max(precip_mm) {prev_hour_window}",
            last_humidity=f"max(humidity) {prev_hour_window}",
            last_pressure_mb=f"max(pressure_mb) {prev_hour_window}",
            was_wet_before=f"max(precip_mm) {trailing_hours_window(2, 2)} > 0",
            wet_share_24h=f"avg(int(precip_mm > 0)) {trailing_hours_window(24, 1)}",
        ),
    )
    return examples.dropna(subset=["was_wet", "is_wet"])


def backtest_rain(observations: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on the hours before ``cutoff`` and score the later ones.

    Falls back to a persistence forecast (same as the previous hour) unless the training set has both wet and dry hours.
    """
    examples = with_features(
        materialize(build_rain_examples(observations), "rain"), _FEATURES
    )
    train_df, test_df = split_train_test_by_time(examples, cutoff)
    if train_df.select("is_wet").distinct().count() < 2:
        scored = test_df.selectExpr("*", "double(was_wet) AS rain_probability")
    else:
        estimator = LogisticRegression(regParam=0.001, maxIter=30, tol=1e-4)
        model = estimator.fit(
            train_df.selectExpr("features", "double(is_wet) AS label")
        )
        scored = model.transform(test_df).withColumn(
            "rain_probability", vector_to_array("probability")[1]
        )
    return scored.select(
        "location_name", "hour_ts", "was_wet", "is_wet", "rain_probability"
    )
