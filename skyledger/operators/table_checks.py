"""Integrity checks and control totals for the observation table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.functions.sql import aliased_columns
from skyledger.functions.times import utc_day
from skyledger.operators.feeds import FEEDS
from skyledger.operators.hourly import get_report_points
from skyledger.operators.panels import HAS_MEASURE
from skyledger.schema import VALID_RANGES

REQUIRED_COLUMNS = ("id", "fetched_at", "location_name")


def count_constraint_violations(observations: DataFrame) -> DataFrame:
    """Count the rows violating each not-null, range and uniqueness constraint, which Parquet doesn't enforce."""
    row_checks = {
        **{
            f"{column}_is_null": f"count_if({column} IS NULL)"
            for column in REQUIRED_COLUMNS
        },
        **{
            f"{column}_out_of_range": f"count_if({column} NOT BETWEEN {low} AND {high})"
            for column, (low, high) in VALID_RANGES.items()
        },
    }

    def count_duplicates(check_name: str, *keys: str) -> DataFrame:
        key_counts = observations.select(*keys).dropna().groupBy(*keys).count()
        return key_counts.selectExpr(
            f"'{check_name}' AS check_name", "coalesce(sum(count - 1), 0) AS violations"
        )

    return (
        observations.agg(*aliased_columns(**row_checks))
        .unpivot([], list(row_checks), "check_name", "violations")
        .unionByName(count_duplicates("repeated_id", "id"))
        .unionByName(count_duplicates("repeated_key", "location_name", "observed_at"))
    )


def control_totals(observations: DataFrame) -> DataFrame:
    """Compute totals per UTC observation day to reconcile table copies. Rows without ``observed_at`` have a null day."""
    return observations.groupBy(
        *aliased_columns(observed_day=utc_day("observed_at"))
    ).agg(
        *aliased_columns(
            row_count="count(*)",
            locations="count(DISTINCT location_name)",
            empty_rows=f"count_if(NOT {HAS_MEASURE})",
            min_id="min(id)",
            max_id="max(id)",
            last_fetched_at="max(fetched_at)",
            raw_chars="coalesce(sum(length(raw)), 0)",
        )
    )


def summarise_report_days(stored_rows: DataFrame, zone: str | None = None) -> DataFrame:
    """Summarise volume, readings per feed and weather for each report day. Requires rows with provenance columns."""
    feed_count_exprs = {
        f"from_{feed}": f"count_if(last_feed = '{feed}')" for feed in FEEDS
    }
    hourly_stats = (
        get_report_points(stored_rows, zone)
        .groupBy("report_day", "location_name", "hour_ts")
        .agg(
            *aliased_columns(
                readings="count(*)",
                **feed_count_exprs,
                temp_c="avg(temp_c)",
                wet_readings="count_if(precip_mm > 0)",
            )
        )
    )
    return hourly_stats.groupBy("report_day").agg(
        *aliased_columns(
            readings="sum(readings)",
            locations="count(DISTINCT location_name)",
            covered_hours="int(count(DISTINCT hour_ts))",
            **{column: f"sum({column})" for column in feed_count_exprs},
            temp_min="min(temp_c)",
            temp_max="max(temp_c)",
            is_dry="sum(wet_readings) = 0",
        )
    )
