"""Weather aggregations. Most start from hourly means, so that polling frequency does not bias the results."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.functions.sql import aliased_columns, over
from skyledger.functions.times import epoch_hour, from_epoch_hour, local_day, utc_day
from skyledger.functions.zones import zone_literal
from skyledger.operators.hourly import (
    MEANS,
    trailing_hours_window,
    aggregate_observed_hours,
)
from skyledger.operators.ordering import top_n_per_group
from skyledger.operators.panels import FLAT_TOLERANCE
from skyledger.operators.points import IS_KNOWN_LOCATION
from skyledger.operators.skew import skew_safe_join
from skyledger.sources.scratch import materialize

MAX_INTERPOLATION_GAP_HOURS = 6
MAX_DRY_HOURS_IN_EVENT = 2
EXTREMES_PER_DAY = 10
MIN_POINTS_FOR_FIT = 3

# Maps each category to its value expression and the sign that sorts its most extreme value first.
EXTREMES = {
    "hottest": ("temp_c", -1),
    "coldest": ("temp_c", 1),
    "windiest": ("wind_kph", -1),
    "wettest": ("if(precip_mm > 0, precip_mm, NULL)", -1),
}

_HAS_OBSERVED_AT = "observed_at IS NOT NULL"
_HOURLY_WINDOW = over(["location_name"], "hour")


def daily_summary(observations: DataFrame, zone: str | None = None) -> DataFrame:
    """Aggregate observations by location and local day, including the most frequent condition.

    Minimums and maximums come from individual readings. Means and the precipitation total come from hourly means.
    """
    day_keys = ["location_name", "local_day"]
    readings = observations.filter(_HAS_OBSERVED_AT).select(
        "*", *aliased_columns(local_day=local_day("observed_at", zone_literal(zone)))
    )
    hourly_stats = readings.groupBy(
        *day_keys, *aliased_columns(hour=epoch_hour("observed_at"))
    ).agg(
        *aliased_columns(
            readings="count(*)",
            temp_min="min(temp_c)",
            temp_max="max(temp_c)",
            wind_max="max(wind_kph)",
            **MEANS,
        )
    )
    daily_stats = hourly_stats.groupBy(*day_keys).agg(
        *aliased_columns(
            readings="sum(readings)",
            covered_hours="int(count(*))",
            temp_min="min(temp_min)",
            temp_max="max(temp_max)",
            temp_mean="avg(temp_c)",
            humidity_mean="avg(humidity)",
            wind_max="max(wind_max)",
            precip_total="sum(precip_mm)",
        )
    )
    condition_counts = (
        readings.filter("condition_text IS NOT NULL")
        .groupBy(*day_keys, "condition_text")
        .count()
    )
    main_conditions = condition_counts.groupBy(*day_keys).agg(
        *aliased_columns(
            main_condition="min_by(condition_text, struct(-count, condition_text))"
        )
    )
    return daily_stats.join(main_conditions, day_keys, "left")


def compute_regional_rollup(observations: DataFrame) -> DataFrame:
    """Roll up each UTC day by region, by country and overall. Each site (a name within a region) has equal weight."""
    group_keys = ["observed_day", "country", "region"]
    readings = observations.filter(_HAS_OBSERVED_AT).select(
        "*", *aliased_columns(observed_day=utc_day("observed_at"))
    )
    site_stats = readings.groupBy(*group_keys, "location_name").agg(
        *aliased_columns(
            readings="count(*)",
            is_wet="bool_or(precip_mm > 0)",
            temp_mean="avg(temp_c)",
            temp_min="min(temp_c)",
            temp_max="max(temp_c)",
        )
    )
    aggregations = {
        "readings": "sum(readings)",
        "sites": "count(*)",
        "wet_sites": "count_if(is_wet)",
        "temp_mean": "avg(temp_mean)",
        "temp_min": "min(temp_min)",
        "temp_max": "max(temp_max)",
    }
    level = "CASE WHEN grouping(country) = 1 THEN 'all' WHEN grouping(region) = 1 THEN 'country' ELSE 'region' END"
    rollup = site_stats.groupingSets(
        [group_keys, group_keys[:2], group_keys[:1]], *group_keys
    ).agg(*aliased_columns(level=level, **aggregations))
    return rollup.select("observed_day", "level", "country", "region", *aggregations)


def compute_rolling_day_stats(observations: DataFrame) -> DataFrame:
    """Compute rolling 24-hour temperature and precipitation stats and 3-hour lagged pressure per location and hour."""
    window_24h = trailing_hours_window(23, 0)
    return aggregate_observed_hours(observations).selectExpr(
        "location_name",
        f"{from_epoch_hour('hour')} AS hour_ts",
        f"int(count(temp_c) {window_24h}) AS temp_hours",
        f"avg(temp_c) {window_24h} AS temp_mean_24h",
        f"min(temp_c) {window_24h} AS temp_min_24h",
        f"max(temp_c) {window_24h} AS temp_max_24h",
        f"sum(precip_mm) {window_24h} AS precip_24h",
        "pressure_mb",
        f"max(pressure_mb) {trailing_hours_window(3, 3)} AS pressure_3h_ago",
    )


def interpolate_temperature_gaps(
    observations: DataFrame, max_gap_hours: int = MAX_INTERPOLATION_GAP_HOURS
) -> DataFrame:
    """Return each location's hourly temperatures, linearly interpolating gaps of up to ``max_gap_hours``."""
    hourly_temps = aggregate_observed_hours(
        observations.filter("temp_c IS NOT NULL")
    ).select(
        "*",
        *aliased_columns(
            span=f"lead(hour) {_HOURLY_WINDOW} - hour",
            rise=f"lead(temp_c) {_HOURLY_WINDOW} - temp_c",
        ),
    )
    exploded = hourly_temps.select(
        "*",
        *aliased_columns(
            step=f"explode(sequence(0, if(span - 1 <= {max_gap_hours}, span - 1, 0)))"
        ),
    )
    return exploded.select(
        "location_name",
        *aliased_columns(
            hour_ts=from_epoch_hour("hour + step"),
            temp_c="if(step = 0, temp_c, temp_c + rise * step / span)",
            is_filled="step > 0",
        ),
    )


def detect_rain_events(
    observations: DataFrame, max_dry_hours: int = MAX_DRY_HOURS_IN_EVENT
) -> DataFrame:
    """Sessionise each location's wet hours into events, allowing gaps of up to ``max_dry_hours`` (dry or missing)."""
    wet_hours = aggregate_observed_hours(observations).filter("precip_mm > 0")
    with_gap_flags = wet_hours.select(
        "*",
        *aliased_columns(
            after_a_break=f"hour - lag(hour) {_HOURLY_WINDOW} > {max_dry_hours + 1}"
        ),
    )
    with_event_ids = with_gap_flags.select(
        "*", *aliased_columns(event=f"count_if(after_a_break) {_HOURLY_WINDOW}")
    )
    events = with_event_ids.groupBy("location_name", "event").agg(
        *aliased_columns(
            started_at=from_epoch_hour("min(hour)"),
            ended_at=from_epoch_hour("max(hour) + 1"),
            wet_hours="count(*)",
            total_mm="sum(precip_mm)",
            peak_mm="max(precip_mm)",
        )
    )
    return events.drop("event")


def count_condition_transitions(observations: DataFrame) -> DataFrame:
    """Count transitions between the last conditions of consecutive hours, ignoring case, with their probabilities."""
    readings = observations.filter(f"{_HAS_OBSERVED_AT} AND condition_text IS NOT NULL")
    hourly_conditions = readings.groupBy(
        "location_name", *aliased_columns(hour=epoch_hour("observed_at"))
    ).agg(
        *aliased_columns(
            from_condition="lower(max_by(condition_text, struct(observed_at, id)))"
        )
    )
    transitions = hourly_conditions.select(
        "from_condition",
        *aliased_columns(
            to_condition=f"lead(from_condition) {_HOURLY_WINDOW}",
            span=f"lead(hour) {_HOURLY_WINDOW} - hour",
        ),
    )
    counts = (
        transitions.filter("span = 1")
        .groupBy("from_condition", "to_condition")
        .agg(*aliased_columns(transitions="count(*)"))
    )
    pair_counts = materialize(counts, "transitions")
    totals = pair_counts.groupBy("from_condition").agg(
        *aliased_columns(total="sum(transitions)")
    )
    with_totals = skew_safe_join(pair_counts, totals, ["from_condition"])
    return with_totals.selectExpr(
        "* EXCEPT (total)", "transitions / total AS probability"
    )


def rank_daily_extremes(
    observations: DataFrame, top_n: int = EXTREMES_PER_DAY
) -> DataFrame:
    """Rank the ``top_n`` most extreme locations per UTC day and category, with when each first reached its value."""
    readings = observations.filter(f"{_HAS_OBSERVED_AT} AND {IS_KNOWN_LOCATION}")
    daily_extremes = readings.groupBy(
        *aliased_columns(observed_day=utc_day("observed_at")), "location_name"
    ).agg(
        *aliased_columns(
            **{
                category: f"""min(struct({sign} * {value} AS score, observed_at, {value} AS value))
                    FILTER (WHERE {value} IS NOT NULL)"""
                for category, (value, sign) in EXTREMES.items()
            }
        )
    )
    unpivoted = daily_extremes.unpivot(
        ["observed_day", "location_name"], list(EXTREMES), "category", "record"
    )
    group_keys = ["observed_day", "category"]
    ranked = top_n_per_group(
        unpivoted.dropna(subset="record"),
        group_keys,
        "record.score, location_name",
        top_n,
        "position",
    )
    return ranked.select(
        *group_keys, "position", "location_name", "record.value", "record.observed_at"
    )


def fit_wind_pressure_regression(points: DataFrame) -> DataFrame:
    """Compute each location's wind-pressure correlation and the least-squares slope of wind on pressure.

    Both are null if there are too few points or either variable is constant.
    """
    can_fit = f"""count(*) >= {MIN_POINTS_FOR_FIT}
        AND max(wind_kph) - min(wind_kph) >= {FLAT_TOLERANCE}
        AND max(pressure_mb) - min(pressure_mb) >= {FLAT_TOLERANCE}"""
    covariance = f"if({can_fit}, covar_pop(wind_kph, pressure_mb), NULL)"
    return points.groupBy("location_name").agg(
        *aliased_columns(
            points="count(*)",
            wind_mean="avg(wind_kph)",
            pressure_mean="avg(pressure_mb)",
            correlation=f"try_divide({covariance}, sqrt(var_pop(wind_kph) * var_pop(pressure_mb)))",
            slope=f"try_divide({covariance}, var_pop(pressure_mb))",
        )
    )
