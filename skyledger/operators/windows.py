"""Time windows and hourly axes for report days.

A report day runs from 1 hour to 24 hours after local midnight, measured in elapsed time even across
DST transitions. The axis includes the window's end, so a completed day has 24 slots, the last of which
is always empty.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from skyledger.functions.sql import aliased_columns
from skyledger.functions.times import (
    add_hours,
    format_local_time,
    local_day,
    local_day_start,
    local_hour_start,
    seconds_past_hour,
)
from skyledger.functions.zones import zone_literal

FULL_DAY_SLOTS = 24
OPEN_HOURS = FULL_DAY_SLOTS - 1


def window_start(day: str, zone: str) -> str:
    """Return SQL for the start timestamp of a report day."""
    return add_hours(local_day_start(day, zone), 1)


def axis_slot(hour: str, first_hour: str) -> str:
    """Return SQL for a local hour's 0-based axis index. An hour shortened by a clock change still counts as a slot."""
    return f"int(ceil((unix_seconds({hour}) - unix_seconds({first_hour})) / 3600))"


def with_window(views: DataFrame) -> DataFrame:
    """Add the window and axis bounds for ``shown_day`` in ``zone``, as of ``requested_at``.

    The current day's window is capped at ``requested_at`` but is never empty: if it has not started yet,
    it covers its first hour.
    """
    day_end = add_hours("window_start", OPEN_HOURS)
    is_today = f"{local_day('requested_at', 'zone')} = shown_day"
    end_expr = f"""CASE
        WHEN NOT {is_today} OR requested_at >= {day_end} THEN {day_end}
        WHEN requested_at > window_start THEN requested_at
        ELSE {add_hours("window_start", 1)}
    END"""
    return views.select(
        "*",
        *aliased_columns(
            window_start=window_start("shown_day", "zone"),
            window_end=end_expr,
            end_label=format_local_time("window_end", "zone"),
            axis_first=local_hour_start("window_start", "zone"),
            axis_last=local_hour_start("window_end", "zone"),
            expected_hours=f"{axis_slot('axis_last', 'axis_first')} + 1",
        ),
    )


def filter_to_report_days(rows: DataFrame, zone: str | None = None) -> DataFrame:
    """Keep rows fetched within a report day's full window, adding ``report_day`` and the local ``hour_ts``."""
    zone = zone_literal(zone)
    with_report_day = rows.select(
        "*",
        *aliased_columns(
            report_day=local_day(add_hours("fetched_at", -1), zone),
            hour_ts=local_hour_start("fetched_at", zone),
        ),
    )
    return with_report_day.filter(
        f"fetched_at < {add_hours(window_start('report_day', zone), OPEN_HOURS)}"
    )


@dataclass(frozen=True)
class ReportGrouping:
    """Defines how rows are grouped into reports, so the same operators work for one day, all days or all views.

    ``keys`` are the grouping columns that identify a report. ``zone``, ``first_hour`` (the start of the
    hourly axis) and ``slots`` (its length) are SQL expressions over those columns.
    """

    keys: tuple[str, ...]
    zone: str
    first_hour: str
    slots: str

    @property
    def axis(self) -> str:
        """SQL for the array of start timestamps of the hours on the axis."""
        start_seconds = f"unix_seconds({self.first_hour})"
        last_hour = add_hours(self.first_hour, f"{self.slots} - 1")

        def timestamp_sequence(step_seconds: int) -> str:
            return f"CAST(sequence({start_seconds}, unix_seconds({last_hour}), {step_seconds}) AS array<timestamp_ltz>)"

        # Hourly steps miss local hour boundaries after a clock change of less than an hour.
        local_hours = f"array_distinct(transform({timestamp_sequence(900)}, moment -> {local_hour_start('moment', self.zone)}))"
        return f"if({seconds_past_hour(last_hour, self.zone)} = 0, {timestamp_sequence(3600)}, slice({local_hours}, 1, {self.slots}))"

    @classmethod
    def every_day(cls, zone: str | None = None) -> ReportGrouping:
        """Create a grouping with one report per completed ``report_day``, as assigned by ``filter_to_report_days``."""
        zone = zone_literal(zone)
        first_hour = local_hour_start(window_start("report_day", zone), zone)
        return cls(("report_day",), zone, first_hour, str(FULL_DAY_SLOTS))

    def per_location(self) -> ReportGrouping:
        """Return a copy with ``location_name`` added to the grouping keys."""
        return replace(self, keys=(*self.keys, "location_name"))
