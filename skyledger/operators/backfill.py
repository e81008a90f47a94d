"""Plan backfill requests and find the days that are still missing."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from skyledger.functions.sql import date_literal, aliased_columns
from skyledger.functions.times import parse_date
from skyledger.operators.feeds import HISTORY
from skyledger.operators.skew import repartition_across_cores
from skyledger.schema import DEFAULT_HISTORY_START

REQUEST_KEY = ["location_id", "request_day"]

SHORTEST_DAY_HOURS = 23


def get_backfill_ranges(
    locations: DataFrame, today: date, default_start: date = DEFAULT_HISTORY_START
) -> DataFrame:
    """Return each location's ``first_day`` and ``last_day``. An invalid or future start date falls back to today."""
    last_day = date_literal(today)
    start = f"if(history_start IS NULL, {date_literal(default_start)}, {parse_date('history_start')})"
    start_rule = f"""CASE
        WHEN history_start IS NULL THEN 'default'
        WHEN start IS NULL THEN 'invalid'
        WHEN start > {last_day} THEN 'future'
        ELSE 'given'
    END"""
    return locations.select("*", *aliased_columns(start=start)).select(
        "location_id",
        "location_query",
        *aliased_columns(
            first_day=f"least(start, {last_day})",
            last_day=last_day,
            start_rule=start_rule,
        ),
    )


def plan_requests(
    locations: DataFrame, today: date, default_start: date = DEFAULT_HISTORY_START
) -> DataFrame:
    """Generate one history request per location and day, from the location's start date through today."""
    ranges = get_backfill_ranges(locations, today, default_start)
    days = repartition_across_cores(ranges).select(
        "*",
        *aliased_columns(step="explode(sequence(0, datediff(last_day, first_day)))"),
    )
    return days.selectExpr(
        "location_id",
        "date_add(first_day, step) AS request_day",
        "location_query",
        "start_rule",
    )


def filter_responses_in_range(payloads: DataFrame, ranges: DataFrame) -> DataFrame:
    """Keep the history responses whose request day is within their location's backfill range.

    Joining on ranges rather than individual requests keeps the right side of the join at one row per location.
    """
    in_range = payloads.request_day.between(ranges.first_day, ranges.last_day)
    return payloads.join(
        ranges, [payloads.location_id == ranges.location_id, in_range], "left_semi"
    )


def find_missing_days(requests: DataFrame, payloads: DataFrame) -> DataFrame:
    """Return the planned requests for which no single response has a full day of timestamped hours, with a reason."""
    responses = HISTORY.triage(payloads).select(
        *REQUEST_KEY,
        "request_seq",
        *aliased_columns(
            usable="verdict = 'ok'",
            hours=f"if(verdict = 'ok', {HISTORY.timed_hours()}, 0)",
        ),
    )
    response_stats = responses.groupBy(*REQUEST_KEY).agg(
        *aliased_columns(
            attempts="count(DISTINCT request_seq)",
            any_usable="bool_or(usable)",
            best_hours="max(hours)",
        )
    )
    reason = """CASE
        WHEN attempts IS NULL THEN 'not_requested'
        WHEN NOT any_usable THEN 'failed'
        WHEN best_hours = 0 THEN 'empty'
        ELSE 'partial'
    END"""
    progress = requests.join(response_stats, REQUEST_KEY, "left").select(
        *REQUEST_KEY,
        *aliased_columns(
            reason=reason,
            attempts="coalesce(attempts, 0)",
            best_hours="coalesce(best_hours, 0)",
        ),
    )
    return progress.filter(f"best_hours < {SHORTEST_DAY_HOURS}")
