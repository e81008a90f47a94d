"""Tests for the daily report, its time window, and publishing."""

from __future__ import annotations

from datetime import date

import pytest

from skyledger.functions.text import format_decimal
from skyledger.operators import panels, points
from skyledger.operators.hourly import get_latest_point_candidates
from skyledger.operators.windows import ReportGrouping, filter_to_report_days
from skyledger.schema import REPORT_REQUEST_SCHEMA
from tests.builders import HOUR, NOON, at, observations, collect_sorted_tuples

LATER = at("2027-01-01")


def local(time_of_day):
    return at(f"2026-03-01 {time_of_day}+07:00")


@pytest.fixture
def night(spark):
    readings = [
        ("A", "00:30", 20.0, 9.0, "Mist"),
        ("A", "01:00", 24.0, 0.0, "Clear"),
        ("B", "01:10", 30.0, 4.0, "Rain"),
        ("A", "01:40", 26.0, 0.0, None),
        ("B", "03:05", None, None, "Fog"),
        (" ", "05:00", 1.0, None, None),
    ]
    columns = ("location_name", "fetched_at", "temp_c", "precip_mm", "condition_text")
    return observations(
        spark,
        (
            dict(zip(columns, (name, local(time), *rest)))
            for name, time, *rest in readings
        ),
    )


def test_points_are_deduplicated_by_name_and_both_timestamps(spark):
    base_row = {"fetched_at": NOON}
    null_observed_row = {"fetched_at": NOON, "observed_at": None}
    refetched_row = {"fetched_at": NOON + HOUR, "observed_at": NOON}
    df = observations(
        spark,
        [
            base_row,
            base_row,
            null_observed_row,
            null_observed_row,
            refetched_row,
            {**base_row, "location_name": "a"},
        ],
    )
    assert collect_sorted_tuples(points.distinct_points(df), "id") == [
        (2,),
        (4,),
        (5,),
        (6,),
    ]
    assert collect_sorted_tuples(
        points.deduplicate_points_with_counts(df), "id", "copies"
    ) == [(2, 2), (4, 2), (5, 1), (6, 1)]


def test_map_falls_back_to_older_points_when_deduplicated_rows_lack_coordinates(spark):
    geolocated_rows = [
        {"fetched_at": NOON + n * HOUR, "observed_at": None, "lat": 1, "lon": 1}
        for n in range(5)
    ]
    df = observations(
        spark,
        [*geolocated_rows, *({**row, "lat": None} for row in geolocated_rows[3:])],
    )
    candidates_df = get_latest_point_candidates(df, 2, points.HAS_COORDINATES)
    assert collect_sorted_tuples(candidates_df, "id") == [(2,), (3,), (6,), (7,)]
    assert collect_sorted_tuples(
        panels.get_map_points(candidates_df, ReportGrouping.every_day(), 2),
        "position",
        "id",
    ) == [(1, 2), (2, 3)]


def test_format_decimal_matches_python_float_formatting(spark):
    values_df = spark.range(-9000, 120_000, 5).selectExpr("id / 100 AS value")
    assert all(
        text == f"{value:.1f}"
        for value, text in collect_sorted_tuples(
            values_df, "value", format_decimal("value", 1)
        )
    )


@pytest.mark.parametrize("day", ["2026-03-08", "2026-11-01"])
def test_report_window_spans_23_hours_across_dst_transitions(spark, day):
    df = observations(
        spark, ({"fetched_at": at(day) + offset * HOUR} for offset in range(-10, 50))
    )
    assert (
        filter_to_report_days(df, "America/New_York")
        .filter(f"report_day = '{day}'")
        .count()
        == 23
    )
