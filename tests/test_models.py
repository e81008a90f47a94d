"""Tests for model accuracy on held-out data, absence of future data leakage, and behaviour without training data."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from skyledger.functions.sql import instant_literal
from skyledger.models.conditions import infer_conditions
from skyledger.models.day_types import cluster_days
from skyledger.models.rain import backtest_rain
from skyledger.models.temperature import backtest_temperature
from skyledger.plans import models
from skyledger.plans.models import TRAINING_CUTOFF
from skyledger.schema import MEASURE_COLUMNS
from skyledger.sources.inputs import read_input
from tests.builders import HOUR, NOON, observations, collect_sorted_tuples


@pytest.fixture(scope="module")
def stored(data_dir):
    return pd.read_parquet(f"{data_dir}/observations.parquet")


def examples(observations_pdf, measure, lag_hours):
    """Pair each hourly mean (``now``) with its lagged value (``before``) and return the training and held-out sets."""
    hour = observations_pdf.observed_at.dt.floor("h").rename("hour_ts")
    means = observations_pdf.groupby(["location_name", hour])[measure].mean().dropna()
    lagged = means.reset_index(name="before").assign(
        hour_ts=lambda pdf: pdf.hour_ts + lag_hours * HOUR
    )
    paired = means.reset_index(name="now").merge(lagged)
    return (
        paired[paired.hour_ts < TRAINING_CUTOFF],
        paired[paired.hour_ts >= TRAINING_CUTOFF],
    )


def test_temperature_forecast_beats_persistence_baseline(spark, data_dir, stored):
    forecasts = models.forecast_temperature(spark, data_dir).toArrow().to_pandas()
    scored = examples(stored, "temp_c", 6)[1].merge(
        forecasts, how="outer", validate="one_to_one"
    )
    assert np.allclose(
        scored[["now", "before"]], scored[["actual_temp_c", "baseline_temp_c"]]
    )
    assert scored.predicted_temp_c.between(-90, 65).all()
    assert (scored.predicted_temp_c - scored.now).abs().mean() <= 0.5 * (
        scored.before - scored.now
    ).abs().mean()


def test_rain_probability_beats_persistence_and_base_rate_baselines(
    spark, data_dir, stored
):
    training, held_out = examples(stored, "precip_mm", 1)
    predictions = models.predict_rain(spark, data_dir).toArrow().to_pandas()
    scored = held_out.merge(predictions, how="outer", validate="one_to_one")
    assert (
        scored[["now", "before"]].gt(0).values == scored[["is_wet", "was_wet"]].values
    ).all()
    assert scored.rain_probability.between(0, 1).all()

    def brier_score(probability):
        return ((probability - scored.is_wet.astype(float)) ** 2).mean()

    assert brier_score(scored.rain_probability) < 0.9 * brier_score(
        scored.was_wet.astype(float)
    )
    assert brier_score(scored.rain_probability) < 0.5 * brier_score(
        training.now.gt(0).mean()
    )


@pytest.mark.parametrize(
    ("backtest", "column", "lead"),
    [
        (backtest_temperature, "predicted_temp_c", 6),
        (backtest_rain, "rain_probability", 1),
    ],
)
def test_predictions_do_not_leak_future_readings(
    spark, data_dir, backtest, column, lead
):
    df = read_input(spark, data_dir, "observations")
    change_ts = TRAINING_CUTOFF + 8 * HOUR
    perturbed_df = df.selectExpr(
        *(
            f"if(observed_at >= {instant_literal(change_ts)}, {c} / 2 + 3, {c}) AS {c}"
            for c in (*MEASURE_COLUMNS, "lon")
        ),
        "location_name",
        "observed_at",
    )
    before, after = (
        collect_sorted_tuples(
            backtest(source_df, TRAINING_CUTOFF).where(
                f"hour_ts < {instant_literal(change_ts + lead * HOUR)}"
            ),
            "concat(location_name, hour_ts)",
            column,
        )
        for source_df in (df, perturbed_df)
    )
    assert dict(before) == pytest.approx(dict(after), abs=1e-6)


def test_condition_inference_beats_majority_class_baseline(spark, data_dir, stored):
    labels = stored.set_index("id").condition_text.str.lower()
    training_labels = labels[(stored.fetched_at < TRAINING_CUTOFF).values].dropna()
    inferred = models.infer_condition(spark, data_dir).toArrow().to_pandas()
    assert sorted(inferred.id) == sorted(labels.index.difference(training_labels.index))
    assert inferred.predicted_condition.isin(training_labels).all()

    labelled = inferred.dropna()
    accuracy = (labelled.predicted_condition == labelled.actual_condition).mean()
    assert (
        accuracy
        >= (labelled.actual_condition == training_labels.mode()[0]).mean() + 0.25
    )


def test_condition_inference_handles_high_cardinality_labels(run_plan):
    rng = np.random.default_rng(0)
    rows = [
        {
            "fetched_at": TRAINING_CUTOFF - timedelta(hours=index < 10_000),
            "temp_c": temp_c,
            "humidity": int(humidity),
            "wind_kph": wind_kph,
            "condition_text": f"sky {int(temp_c // 2)} {int(humidity // 3)}",
        }
        for index, (temp_c, humidity, wind_kph) in enumerate(
            rng.uniform(0, 60, (11_000, 3))
        )
    ]
    inferred = run_plan(models.infer_condition, observations=rows).toArrow().to_pandas()
    assert (inferred.predicted_condition == inferred.actual_condition).mean() >= 0.5


def test_day_type_clusters_are_compact(spark, data_dir):
    days = models.cluster_weather_days(spark, data_dir).toArrow().to_pandas()
    means = days[list(MEASURE_COLUMNS)]
    scaled = (means - means.mean()) / means.std(ddof=0)
    centroids = scaled.groupby(days.day_type).mean()
    assert list(centroids.sort_values("temp_c").index) == list(range(6))

    squared_distances = ((scaled.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == days.day_type).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(days)), days.day_type].sum()
        <= 0.5 * (scaled.values**2).sum()
    )


def test_models_handle_empty_training_set(spark):
    df = observations(
        spark,
        (
            {"observed_at": NOON + n * HOUR, "temp_c": n, "precip_mm": 1}
            for n in range(7)
        ),
    )
    assert collect_sorted_tuples(
        backtest_temperature(df, NOON), "predicted_temp_c"
    ) == [(0,)]
    assert set(collect_sorted_tuples(backtest_rain(df, NOON), "rain_probability")) == {
        (1,)
    }
    assert set(
        collect_sorted_tuples(infer_conditions(df, NOON), "predicted_condition")
    ) == {(None,)}
    assert cluster_days(df).isEmpty()


def test_models_handle_zero_variance_data(spark):
    weather = {**dict.fromkeys(MEASURE_COLUMNS, 1), "condition_text": "Fog"}
    df = observations(
        spark, ({"observed_at": NOON + n * HOUR, **weather} for n in range(80))
    )
    cutoff = NOON + timedelta(days=2)
    assert set(
        collect_sorted_tuples(backtest_temperature(df, cutoff), "predicted_temp_c")
    ) == {(1,)}
    assert set(
        collect_sorted_tuples(infer_conditions(df, cutoff), "predicted_condition")
    ) == {("fog",)}
    assert set(collect_sorted_tuples(cluster_days(df), "day_type")) == {(0,)}
