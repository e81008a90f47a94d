"""Tests that compare approximate aggregates with exact results."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from skyledger.operators import sketches
from skyledger.plans import climate, reports
from skyledger.schema import DEFAULT_TIMEZONE, MEASURE_COLUMNS
from tests.builders import collect_dicts, collect_sorted_tuples


@pytest.fixture(scope="module")
def stored(data_dir):
    return pd.read_parquet(f"{data_dir}/observations.parquet")


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir, stored):
    quantiles_by_key = {
        (row["country"], row["measure"]): row
        for row in collect_dicts(climate.approx_measure_quantiles(spark, data_dir))
    }
    for country, country_pdf in stored.groupby("country", dropna=False):
        for measure in MEASURE_COLUMNS:
            values = np.sort(country_pdf[measure].dropna())
            row = quantiles_by_key.pop((None if pd.isna(country) else country, measure))
            assert (row["value_count"], row["min_value"], row["max_value"]) == (
                len(values),
                values[0],
                values[-1],
            )
            for name, fraction in sketches.QUANTILES.items():
                ranks = np.flatnonzero(values == row[name]) + 1
                assert (
                    np.abs(ranks - fraction * len(values)).min()
                    <= 0.01 * len(values) + 1
                )
    assert not quantiles_by_key


def test_active_location_counts_are_exact_at_low_cardinality(spark, data_dir, stored):
    days = stored.fetched_at.dt.tz_convert(DEFAULT_TIMEZONE).dt.date
    names = stored.location_name
    assert collect_sorted_tuples(climate.approx_active_locations(spark, data_dir)) == [
        (
            day,
            (days == day).sum(),
            *(
                names[days.between(day - timedelta(n), day)].nunique()
                for n in (0, 6, 9999)
            ),
        )
        for day in sorted(set(days))
    ]


def test_active_location_estimates_are_accurate_at_high_cardinality_and_ignore_duplicates(
    spark,
):
    every_fourth_day = "timestamp_seconds(id % 3 * 4 * 86400) AS fetched_at"
    df = spark.range(300_000).selectExpr(
        "string(id) AS location_name", every_fourth_day
    )
    estimates = collect_sorted_tuples(
        sketches.estimate_active_locations(df).drop("row_count")
    )
    exact_counts = [(1e5, 1e5, 1e5), (1e5, 2e5, 2e5), (1e5, 2e5, 3e5)]
    assert [row[1:] for row in estimates] == [
        pytest.approx(counts, rel=0.05) for counts in exact_counts
    ]
    assert (
        collect_sorted_tuples(
            sketches.estimate_active_locations(df.union(df).repartition(5)).drop(
                "row_count"
            )
        )
        == estimates
    )


def test_stratified_sample_is_deterministic_and_representative(spark, data_dir):
    points_df = reports.wind_pressure_points(spark, data_dir)
    sample_df = climate.scatter_sample(spark, data_dir)
    assert collect_sorted_tuples(sample_df) == collect_sorted_tuples(
        sketches.sample_by_condition(points_df.repartition(5))
    )

    population_pdf, sample_pdf = (
        df.fillna("none", "condition_text").toArrow().to_pandas()
        for df in (points_df, sample_df)
    )
    assert len(
        sample_pdf.merge(population_pdf).drop_duplicates(["location_name", "hour_ts"])
    ) == len(sample_pdf)
    for condition, stratum in population_pdf.groupby("condition_text"):
        stratum_sample = sample_pdf[sample_pdf.condition_text == condition]
        assert sorted(stratum_sample.slot) == list(range(1, min(len(stratum), 200) + 1))
        assert stratum_sample.weight.sum() == pytest.approx(len(stratum))
        for column in ("hour_ts", "wind_kph", "pressure_mb"):
            cumulative_counts = [
                pdf[column].sort_values().searchsorted(stratum[column], "right")
                for pdf in (stratum_sample, stratum)
            ]
            assert (
                np.abs(
                    cumulative_counts[0] / len(stratum_sample)
                    - cumulative_counts[1] / len(stratum)
                ).max()
                <= 0.2
            )
