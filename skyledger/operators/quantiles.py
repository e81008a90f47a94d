"""Exact quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from skyledger.functions.sql import aliased_columns, over


def build_histogram(rows: DataFrame, keys: Sequence[str], value_expr: str) -> DataFrame:
    """Count the ``frequency`` of each distinct non-null value of ``value_expr``, grouped by ``keys``."""
    values = rows.select(*keys, *aliased_columns(value=value_expr)).filter(
        "value IS NOT NULL"
    )
    return values.groupBy(*keys, "value").agg(*aliased_columns(frequency="count(*)"))


def compute_exact_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    percentiles: Mapping[str, int],
    bucket_width: float,
) -> DataFrame:
    """Compute each group's ``total`` and its value at each rank ``ceil(total * percentile / 100)``.

    Takes the output of ``build_histogram``. Percentile 50 is the lower median. Spark's built-in ``percentile``
    would hold a group's values in one task's memory. Instead, values are counted in buckets to find the
    bucket containing each rank, and only those buckets are sorted.
    """
    bucketed = histogram.select(
        "*", *aliased_columns(band=f"floor(value / {bucket_width})")
    )
    ranks = {
        name: f"(total * {percentile} + 99) DIV 100"
        for name, percentile in percentiles.items()
    }

    buckets = (
        bucketed.groupBy(*keys, "band")
        .agg(*aliased_columns(size="sum(frequency)"))
        .select(
            "*",
            *aliased_columns(
                before=f"sum(size) {over(keys, 'band')} - size",
                total=f"sum(size) {over(keys)}",
            ),
        )
    )
    target_buckets = buckets.filter(
        " OR ".join(
            f"{rank} BETWEEN before + 1 AND before + size" for rank in ranks.values()
        )
    )

    cumulative_count = f"before + sum(frequency) {over([*keys, 'band'], 'value')}"
    ranked = bucketed.join(target_buckets, [*keys, "band"]).select(
        "*", *aliased_columns(reached=cumulative_count)
    )
    return ranked.groupBy(*keys, "total").agg(
        *aliased_columns(
            **{
                name: f"min(value) FILTER (WHERE reached >= {rank})"
                for name, rank in ranks.items()
            }
        )
    )
