"""Approximate aggregations using fixed-size sketches, and stratified sampling for charts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.functions.sql import aliased_columns, over
from skyledger.functions.times import local_day
from skyledger.functions.zones import zone_literal
from skyledger.operators.ordering import top_n_per_group
from skyledger.schema import MEASURE_COLUMNS
from skyledger.sources.scratch import materialize

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# The sketch keeps 2 ** 14 hashes. Distinct counts are exact up to that size, with a 0.8% standard error above it.
DISTINCT_SKETCH_BITS = 14

POINTS_PER_CONDITION = 200


def estimate_measure_quantiles(observations: DataFrame) -> DataFrame:
    """Compute the exact count, min and max, and approximate ``QUANTILES``, per country and measure."""
    fractions = ", ".join(map(str, QUANTILES.values()))
    summary_exprs = {measure: f"""struct(
            count({measure}) AS value_count,
            double(min({measure})) AS min_value,
            percentile_approx(double({measure}), array({fractions}), {QUANTILE_ACCURACY}) AS quantiles,
            double(max({measure})) AS max_value)""" for measure in MEASURE_COLUMNS}
    per_country = observations.groupBy("country").agg(*aliased_columns(**summary_exprs))
    per_measure = per_country.unpivot(
        "country", list(MEASURE_COLUMNS), "measure", "summary"
    )
    return per_measure.filter("summary.value_count > 0").selectExpr(
        "country",
        "measure",
        "summary.value_count",
        "summary.min_value",
        *(
            f"summary.quantiles[{index}] AS {name}"
            for index, name in enumerate(QUANTILES)
        ),
        "summary.max_value",
    )


def estimate_active_locations(
    observations: DataFrame, zone: str | None = None
) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative distinct location counts by local fetch day.

    A single table scan builds a theta sketch per day, and longer windows are unions of those sketches.
    A sketch depends only on the set of names, so row order and duplicates don't affect it.
    """
    # Hash the names first because theta sketches ignore empty strings.
    daily_sketches = observations.groupBy(
        *aliased_columns(local_day=local_day("fetched_at", zone_literal(zone)))
    ).agg(
        *aliased_columns(
            row_count="count(*)",
            names=f"theta_sketch_agg(xxhash64(location_name), {DISTINCT_SKETCH_BITS})",
        )
    )

    def rolling_distinct_expr(lookback_days: str) -> str:
        window = over([], "unix_date(local_day)", f"RANGE {lookback_days} PRECEDING")
        return f"theta_sketch_estimate(theta_union_agg(names, {DISTINCT_SKETCH_BITS}) {window})"

    return daily_sketches.select(
        "local_day",
        "row_count",
        *aliased_columns(
            locations_day=rolling_distinct_expr("0"),
            locations_week=rolling_distinct_expr("6"),
            locations_to_date=rolling_distinct_expr("UNBOUNDED"),
        ),
    )


def sample_by_condition(
    points: DataFrame, sample_size: int = POINTS_PER_CONDITION
) -> DataFrame:
    """Sample up to ``sample_size`` chart points per condition. ``weight`` is the number of points each represents.

    The points with the lowest key hashes are selected, so the sample doesn't depend on row order.
    """
    points = materialize(points, "points")
    hash_order = "xxhash64(location_name, hour_ts), location_name, hour_ts"
    sampled = top_n_per_group(
        points, ["condition_text"], hash_order, sample_size, "slot"
    )
    condition_counts = points.groupBy(*aliased_columns(condition="condition_text")).agg(
        *aliased_columns(population="count(*)")
    )
    return sampled.join(
        condition_counts, sampled.condition_text.eqNullSafe(condition_counts.condition)
    ).selectExpr(
        "condition_text",
        "slot",
        "population",
        f"population / least(population, {sample_size}) AS weight",
        "location_name",
        "hour_ts",
        "wind_kph",
        "pressure_mb",
    )
