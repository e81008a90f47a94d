"""Feature engineering and train/test split helpers shared by the models."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.sql import instant_literal
from skyledger.functions.times import add_hours


def with_features(df: DataFrame, feature_exprs: Iterable[str]) -> DataFrame:
    """Assemble SQL expressions into a ``features`` vector column, replacing nulls with 0."""
    values = ", ".join(f"coalesce(double({expr}), 0D)" for expr in feature_exprs)
    return df.withColumn("features", array_to_vector(F.expr(f"array({values})")))


def split_train_test_by_time(
    examples: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split hourly examples into a training set (ending by ``cutoff``) and a test set (starting at or after it)."""
    cutoff_literal = instant_literal(cutoff)
    return examples.filter(
        f"{add_hours('hour_ts', 1)} <= {cutoff_literal}"
    ), examples.filter(f"hour_ts >= {cutoff_literal}")


def clamp(expr: str, low: float, high: float) -> str:
    """Return SQL that clamps ``expr`` to a range, limiting the effect of a faulty reading. Nulls are preserved."""
    return f"CASE WHEN {expr} < {low} THEN {low} WHEN {expr} > {high} THEN {high} ELSE {expr} END"
