"""Time series quality checks for problems that row-level validation can't detect."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.functions.sql import aliased_columns, over
from skyledger.functions.times import (
    HOUR_MICROS,
    epoch_hour,
    from_epoch_hour,
    seconds_between,
)
from skyledger.operators.hourly import aggregate_observed_hours
from skyledger.operators.quantiles import compute_exact_quantiles, build_histogram
from skyledger.operators.runs import TIME_BLOCK_BITS, Runs
from skyledger.operators.skew import apply_by_group_size, skew_safe_join
from skyledger.sources.scratch import materialize

# Stuck sensor thresholds: minimum count and duration of equal readings, and maximum gap between consecutive ones.
STUCK_MIN_READINGS = 6
STUCK_MIN_HOURS = 6
STUCK_MAX_PAUSE_HOURS = 3

# An anomaly's distance from the median temperature exceeds both thresholds: degrees and median absolute deviations.
ANOMALY_DEGREES = 5
ANOMALY_DEVIATIONS = 5

_HAS_TIMED_TEMPERATURE = "observed_at IS NOT NULL AND temp_c IS NOT NULL"
_LAG_BAND_SECONDS = 4096
_TEMP_BAND_DEGREES = 0.25


def find_outages(observations: DataFrame) -> DataFrame:
    """Find each location's gaps: consecutive UTC hours with no readings between two hours that have readings."""
    observed_hours = aggregate_observed_hours(observations).select(
        "location_name",
        "hour",
        *aliased_columns(next_hour=f"lead(hour) {over(['location_name'], 'hour')}"),
    )
    return observed_hours.filter("next_hour > hour + 1").select(
        "location_name",
        *aliased_columns(
            gap_start=from_epoch_hour("hour + 1"),
            gap_end=from_epoch_hour("next_hour"),
            missing_hours="next_hour - hour - 1",
        ),
    )


def compute_reporting_lag(observations: DataFrame) -> DataFrame:
    """Compute each location's exact lag percentiles for polled readings and its staleness as of the table's last fetch."""
    lag_columns = aliased_columns(
        is_polled="fetched_at != observed_at",
        value=seconds_between("observed_at", "fetched_at"),
    )
    lag_counts = observations.groupBy("location_name", *lag_columns).agg(
        *aliased_columns(frequency="count(*)", latest="max(fetched_at)")
    )
    histogram = materialize(lag_counts, "lags")
    polled_lags = histogram.filter("is_polled").select(
        "location_name", "value", "frequency"
    )
    percentiles = {"lag_p50": 50, "lag_p95": 95, "lag_max": 100}
    totals = histogram.groupBy("location_name").agg(
        *aliased_columns(
            untimed="sum(if(is_polled IS NULL, frequency, 0))",
            backfilled="sum(if(NOT is_polled, frequency, 0))",
            polled="sum(if(is_polled, frequency, 0))",
            last_fetch="max(latest)",
        )
    )
    with_latest_fetch = totals.withColumn(
        "table_clock", histogram.selectExpr("max(latest)").scalar()
    )
    quantiles = compute_exact_quantiles(
        polled_lags, ["location_name"], percentiles, _LAG_BAND_SECONDS
    )
    return with_latest_fetch.join(quantiles, "location_name", "left").select(
        "location_name",
        "untimed",
        "backfilled",
        "polled",
        *percentiles,
        *aliased_columns(silent_seconds=seconds_between("last_fetch", "table_clock")),
    )


def stuck_sensors(observations: DataFrame) -> DataFrame:
    """Find periods in which a location repeatedly reports exactly the same temperature."""
    run_detector = Runs(
        ["location_name"],
        "unix_micros(observed_at)",
        ["temp_c"],
        TIME_BLOCK_BITS,
        tie_break="id",
        max_step=STUCK_MAX_PAUSE_HOURS * HOUR_MICROS,
        min_rows=STUCK_MIN_READINGS,
    )
    runs = run_detector.collapse(observations.filter(_HAS_TIMED_TEMPERATURE))
    return runs.filter(
        f"run_last - run_first >= {STUCK_MIN_HOURS * HOUR_MICROS}"
    ).selectExpr(
        "location_name",
        "timestamp_micros(run_first) AS started_at",
        "timestamp_micros(run_last) AS ended_at",
        "run_rows AS readings",
        "temp_c",
    )


def temperature_anomalies(observations: DataFrame, min_readings: int = 5) -> DataFrame:
    """Find temperature outliers per location and UTC hour of day using the median absolute deviation (MAD)."""
    group_keys = ["location_name", "hour_of_day"]
    deviation = "abs(temp_c - usual_temp_c)"
    median_inputs = {"usual_temp_c": "temp_c", "usual_deviation": deviation}

    def with_window_medians(rows: DataFrame) -> DataFrame:
        for name, value_expr in median_inputs.items():
            rows = rows.selectExpr(
                "*",
                f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {value_expr}) {over(group_keys)} AS {name}",
            )
        return rows.selectExpr("*", f"count(*) {over(group_keys)} AS total")

    def with_histogram_medians(rows: DataFrame) -> DataFrame:
        for name, value_expr in median_inputs.items():
            medians = compute_exact_quantiles(
                build_histogram(rows, group_keys, value_expr),
                group_keys,
                {name: 50},
                _TEMP_BAND_DEGREES,
            )
            rows = skew_safe_join(
                rows.drop("total"), materialize(medians, "medians"), group_keys
            )
        return rows

    readings = observations.filter(_HAS_TIMED_TEMPERATURE).select(
        "id",
        "location_name",
        "observed_at",
        "temp_c",
        *aliased_columns(hour_of_day=f"pmod({epoch_hour('observed_at')}, 24)"),
    )
    with_medians = apply_by_group_size(
        readings, group_keys, with_window_medians, with_histogram_medians
    ).filter(f"total >= {min_readings}")
    anomalies = with_medians.filter(
        f"{deviation} > greatest({ANOMALY_DEGREES}, {ANOMALY_DEVIATIONS} * usual_deviation)"
    )
    return anomalies.select(
        "id", "location_name", "observed_at", "temp_c", *median_inputs
    )
