"""Helpers for data skew, where a single hot key may account for a large share of all rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from skyledger.functions.sql import aliased_columns
from skyledger.sources.scratch import materialize

Transform = Callable[[DataFrame], DataFrame]

LARGE_GROUP_ROWS = 100_000


def apply_by_group_size(
    rows: DataFrame,
    keys: Sequence[str],
    transform_small: Transform,
    transform_large: Transform,
    size_threshold: int | None = None,
) -> DataFrame:
    """Apply one of two equivalent transforms to each group based on its size, and union the results.

    ``transform_small`` handles groups of up to ``size_threshold`` rows, by default as many as fit in one task.
    ``transform_large`` handles any number of larger groups. Sizing the groups shuffles only a hash of the keys.
    """
    hashed = rows.select("*", *aliased_columns(_group=f"xxhash64({', '.join(keys)})"))
    large_groups = (
        hashed.groupBy("_group")
        .count()
        .filter(f"count > {size_threshold or LARGE_GROUP_ROWS}")
    )
    if large_groups.isEmpty():
        return transform_small(rows)
    # Materialize the hashes so that Spark has size statistics to decide whether to broadcast them.
    large_group_hashes = materialize(large_groups.select("_group"), "large-groups")
    small_group_rows, large_group_rows = (
        skew_safe_join(hashed, large_group_hashes, ["_group"], how).drop("_group")
        for how in ("left_anti", "left_semi")
    )
    return transform_small(small_group_rows).unionByName(
        transform_large(large_group_rows)
    )


def skew_safe_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an equi-join in which adaptive query execution (AQE) can always split a hot key across tasks.

    Spark splits skewed partitions only if both sides come directly from a shuffle and nothing downstream
    relies on their partitioning. Joining rows to their own aggregate, or grouping by the key afterwards,
    silently disables this. Adding a redundant hash to the join keys forces a distinct partitioning that
    neither input has and no downstream operator can reuse. Spark still broadcasts a small ``lookup``.
    """
    key_hash = f"xxhash64({', '.join(keys)}) AS _key_hash"
    joined = rows.selectExpr("*", key_hash).join(
        lookup.selectExpr("*", key_hash), [*keys, "_key_hash"], how
    )
    return joined.drop("_key_hash")


def repartition_across_cores(rows: DataFrame) -> DataFrame:
    """Repartition a small DataFrame across all cores, for use before an operation with high fan-out."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)
