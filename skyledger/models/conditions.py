"""Infer the sky condition by majority vote among readings with similar measures.

Each measure is converted to its quantile rank in the training data, and the ranks are bit-packed into one integer.
A grid is a bitmask over that integer. Grids are refined greedily, one measure at a time, while cell purity improves.
All counts come from grouped aggregations, so there is no limit on the number of conditions.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from skyledger.functions.sql import instant_literal, aliased_columns
from skyledger.operators.skew import skew_safe_join
from skyledger.schema import MEASURE_COLUMNS, VALID_RANGES
from skyledger.sources.scratch import materialize

# Impute nulls with a sentinel just below the valid range, so a grid can separate them from real values.
_FEATURES = {
    name: f"double(nvl({name}, {VALID_RANGES[name][0] - 1}))"
    for name in (*MEASURE_COLUMNS, "is_day")
}
_RANK_BITS = 10
_BITS_PER_REFINEMENT = (1, 2, 4)
_MIN_GAIN = 1.01


def infer_conditions(observations: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on labelled rows fetched before ``cutoff`` and predict a lowercase condition for all other rows.

    Each row gets the majority label of its finest cell with training data, or null if there are no training rows.
    """
    is_training = (
        f"condition_text IS NOT NULL AND fetched_at < {instant_literal(cutoff)}"
    )
    labelled = observations.select(
        "*",
        *aliased_columns(
            actual_condition="lower(condition_text)", is_training=is_training
        ),
    )
    ranked = materialize(
        _with_quantile_ranks(labelled).select(
            "id", "actual_condition", "is_training", "ranks"
        ),
        "ranks",
    )
    train_df = ranked.filter("is_training")
    inference_df = ranked.filter("NOT is_training")

    grids = _refine_grids(train_df)
    majority_labels = (
        _count_labels_per_cell(train_df, grids)
        .groupBy("grid", "cell")
        .agg(
            *aliased_columns(
                majority="min_by(actual_condition, struct(-count, actual_condition))"
            )
        )
    )
    cell_predictions = skew_safe_join(
        _assign_grid_cells(inference_df, grids),
        majority_labels,
        ["grid", "cell"],
        "left",
    )
    return cell_predictions.groupBy("id", "actual_condition").agg(
        *aliased_columns(
            predicted_condition="max_by(majority, if(majority IS NULL, NULL, grid))"
        )
    )


def _with_quantile_ranks(df: DataFrame) -> DataFrame:
    """Add the bit-packed ``ranks`` column, finding each rank by binary search over the training quantiles."""
    percentiles = ", ".join(
        f"{step / 2**_RANK_BITS}D" for step in range(1, 2**_RANK_BITS)
    )
    quantiles = ", ".join(
        f"percentile_approx({expr}, array({percentiles})) AS {name}"
        for name, expr in _FEATURES.items()
    )
    strides = (
        f"array({', '.join(str(1 << bit) for bit in reversed(range(_RANK_BITS)))})"
    )
    ranks = (
        f"aggregate({strides}, 0, (rank, by) -> if(quantiles.{name}[rank + by - 1] < {expr}, rank + by, rank))"
        for name, expr in _FEATURES.items()
    )
    packed_ranks = " + ".join(
        f"shiftleft(bigint({rank}), {index * _RANK_BITS})"
        for index, rank in enumerate(ranks)
    )
    train_quantiles = (
        df.filter("is_training").selectExpr(f"struct({quantiles})").scalar()
    )
    return df.withColumn("quantiles", train_quantiles).select(
        "*", *aliased_columns(ranks=packed_ranks)
    )


def _refine_grids(train_df: DataFrame) -> list[int]:
    """Build successively finer grids from a single cell, taking the largest purity gain per bit at each step."""
    grids, rank_mask = [0], (1 << _RANK_BITS) - 1
    while True:
        candidates = {
            grids[-1] | (rank_mask ^ (~grids[-1] >> shift & rank_mask) >> bits) << shift
            for shift in range(0, len(_FEATURES) * _RANK_BITS, _RANK_BITS)
            for bits in _BITS_PER_REFINEMENT
        }
        purity = _compute_grid_purities(train_df, sorted({grids[-1], *candidates}))
        improved = sorted(
            grid for grid in purity if purity[grid] > purity[grids[-1]] * _MIN_GAIN
        )
        if not improved:
            return grids
        grids.append(
            max(
                improved,
                key=lambda grid: (purity[grid] - purity[grids[-1]])
                / (grid ^ grids[-1]).bit_count(),
            )
        )


def _compute_grid_purities(train_df: DataFrame, grids: list[int]) -> dict[int, float]:
    """Return, per grid, the expected number of rows whose label matches a random other row in the same cell."""
    cells = (
        _count_labels_per_cell(train_df, grids)
        .groupBy("grid", "cell")
        .agg(
            *aliased_columns(
                agreeing="sum(double(count) * (count - 1)) / greatest(sum(count) - 1, 1)"
            )
        )
    )
    return dict(
        cells.groupBy("grid")
        .agg(*aliased_columns(purity="round(sum(agreeing), 6)"))
        .collect()
    )


def _count_labels_per_cell(train_df: DataFrame, grids: list[int]) -> DataFrame:
    return (
        _assign_grid_cells(train_df, grids)
        .groupBy("grid", "cell", "actual_condition")
        .count()
    )


def _assign_grid_cells(df: DataFrame, grids: list[int]) -> DataFrame:
    exploded = df.select(
        "*",
        *aliased_columns(
            grid=f"explode(array({', '.join(f'{grid}L' for grid in grids)}))"
        ),
    )
    return exploded.select("*", *aliased_columns(cell="ranks & grid"))
