"""Tests that run queries on small boundary-case inputs and compare them with hand-calculated results."""

from __future__ import annotations

import json
from datetime import date, timedelta

import pytest

from skyledger.plans import climate, places, quality, reports
from tests.builders import (
    HOUR,
    NOON,
    make_current_body,
    make_history_body,
    make_response,
    collect_sorted_tuples,
)

DAY = NOON.date()


def hour(offset):
    return NOON + offset * HOUR


def make_observation_series(column, values_by_hour, **extra_fields):
    """Build observations from a mapping of hours after noon to values of ``column``."""
    return [
        {"observed_at": hour(offset), column: value, **extra_fields}
        for offset, value in values_by_hour.items()
    ]


def make_staged_row(seq, batch_id, offset_hours=0, **values):
    timestamps = {
        "fetched_at": NOON.isoformat(),
        "observed_at": hour(offset_hours).isoformat(),
    }
    return {
        "load_seq": seq,
        "batch_id": batch_id,
        "location_name": "A",
        **timestamps,
        **values,
    }


def test_daily_summary_weights_hours_equally_and_ends_at_local_midnight(run_plan):
    rows = [
        *make_observation_series(
            "temp_c", {0: 10.0, 0.5: 20.0}, precip_mm=2.0, condition_text="rain"
        ),
        *make_observation_series(
            "temp_c",
            {4.9: 30.0, 4.95: None, 5: 7.0},
            precip_mm=1.0,
            condition_text="Sun",
        ),
    ]
    metric_columns = (
        "readings",
        "covered_hours",
        "temp_min",
        "temp_mean",
        "precip_total",
        "main_condition",
    )
    assert collect_sorted_tuples(
        run_plan(climate.daily_summary, observations=rows), "local_day", *metric_columns
    ) == [
        (DAY, 4, 2, 10, 22.5, 3, "Sun"),
        (DAY + timedelta(1), 1, 1, 7, 7, 1, "Sun"),
    ]


def test_regional_rollup_averages_sites_and_separates_null_regions_from_subtotals(
    run_plan,
):
    rows = [
        *make_observation_series(
            "temp_c", {0: 10.0, 1: 20.0}, country="X", region="R", precip_mm=0.0
        ),
        *make_observation_series(
            "temp_c", {0: 30.0}, country="X", location_name="B", precip_mm=0.1
        ),
    ]
    rollup_df = run_plan(climate.regional_rollup, observations=rows)
    assert collect_sorted_tuples(
        rollup_df, "level", "region", "readings", "sites", "wet_sites", "temp_mean"
    ) == [
        ("all", None, 3, 2, 1, 22.5),
        ("country", None, 3, 2, 1, 22.5),
        ("region", None, 1, 1, 1, 30),
        ("region", "R", 2, 1, 0, 15),
    ]


def test_rolling_stats_look_back_23_clock_hours(run_plan):
    rows = [
        {**row, "pressure_mb": 1000 + row["temp_c"]}
        for row in make_observation_series("temp_c", {0: 1, 21: 2, 23: 3, 24: 7})
    ]
    rolling_df = run_plan(climate.rolling_day_stats, observations=rows)
    assert collect_sorted_tuples(
        rolling_df, "hour_ts", "temp_hours", "temp_mean_24h", "pressure_3h_ago"
    )[2:] == [
        (hour(23), 3, 2, None),
        (hour(24), 3, 4, 1002),
    ]


def test_six_hour_gaps_are_interpolated_and_seven_hour_gaps_only_reported(run_plan):
    rows = make_observation_series("temp_c", {0: 0.0, 7.9: 14.0, 15: 1.0, 16: 1.0})
    interpolated_df = run_plan(
        climate.interpolate_hourly_gaps, observations=rows
    ).filter("is_filled")
    assert collect_sorted_tuples(interpolated_df, "hour_ts", "round(temp_c, 9)") == [
        (hour(offset), 2 * offset) for offset in range(1, 7)
    ]
    assert collect_sorted_tuples(
        run_plan(quality.observation_gaps, observations=rows)
    ) == [
        ("A", hour(1), hour(7), 6),
        ("A", hour(8), hour(15), 7),
    ]


def test_rain_event_spans_two_dry_hours_but_ends_after_three(run_plan):
    events_df = run_plan(
        climate.rain_events,
        observations=make_observation_series(
            "precip_mm", {0: 1.0, 1: 0.0, 3: 2.0, 7: 4.0}
        ),
    )
    assert collect_sorted_tuples(events_df) == [
        ("A", hour(0), hour(4), 2, 3, 2),
        ("A", hour(7), hour(8), 1, 4, 4),
    ]


def test_transitions_are_case_insensitive_and_do_not_span_gaps(run_plan):
    rows = make_observation_series(
        "condition_text", {0: "Fog", 0.5: "Sun", 1: "SUN", 2: "Rain", 4: "Sun"}
    )
    assert collect_sorted_tuples(
        run_plan(climate.condition_transitions, observations=rows)
    ) == [
        ("sun", "rain", 1, 0.5),
        ("sun", "sun", 1, 0.5),
    ]


def test_daily_extremes_rank_top_ten_known_locations_and_break_ties_by_code_point(
    run_plan,
):
    names = [*"abcdefghi", "Z", "É", " ", "Unknown"]
    rows = [
        row
        for name in names
        for row in make_observation_series(
            "wind_kph", {1: 9.0, 0: 9.0}, location_name=name, precip_mm=0.0
        )
    ]
    assert collect_sorted_tuples(
        run_plan(climate.daily_extremes, observations=rows)
    ) == [
        (DAY, "windiest", rank, name, 9, NOON)
        for rank, name in enumerate("Zabcdefghi", 1)
    ]


def test_wind_pressure_regression_requires_three_points(run_plan):
    linear_rows = [
        {
            "observed_at": hour(step),
            "pressure_mb": 1000.0 + step,
            "wind_kph": 9.0 - 2 * step,
        }
        for step in range(3)
    ]
    rows = [*linear_rows, *({**row, "location_name": "B"} for row in linear_rows[:2])]
    assert collect_sorted_tuples(
        run_plan(climate.wind_pressure_fit, observations=rows)
    ) == [
        pytest.approx(("A", 3, 7, 1001, -1, -2)),
        ("B", 2, 8, 1000.5, None, None),
    ]


def test_grid_cells_floor_coordinates_and_rain_systems_cross_the_antimeridian(run_plan):
    readings = [
        (0, 90.0, 179.5, 1.0),
        (1, 88.5, 180.0, 3.0),
        (3, 88.5, -180.0, 2.0),
        (2, -0.5, -0.5, 0.0),
    ]
    rows = [
        {"observed_at": hour(offset), "lat": lat, "lon": lon, "precip_mm": precip_mm}
        for offset, lat, lon, precip_mm in readings
    ]
    assert collect_sorted_tuples(
        run_plan(places.map_cells, observations=rows),
        "cell_lat",
        "cell_lon",
        "readings",
        "wet_share",
    ) == [
        (-1, -1, 1, 0),
        (88, -180, 2, 1),
        (89, 179, 1, 1),
    ]
    assert collect_sorted_tuples(run_plan(places.rain_systems, observations=rows)) == [
        (hour(0), 89, 179, hour(2), 2, 2, 3),
        (hour(3), 88, -180, hour(4), 1, 1, 2),
    ]


def test_aliases_are_grouped_transitively_by_normalized_name_and_coordinates(run_plan):
    locations = [
        ("Café Bay", None),
        (" café  bay", 1.0),
        ("Old", 1.0),
        ("Unknown", 1.0),
        ("Far", 2.0),
    ]
    rows = [
        {"observed_at": NOON, "location_name": name, "lat": lat, "lon": lat}
        for name, lat in locations
    ]
    groups_df = run_plan(places.location_alias_groups, observations=rows)
    assert collect_sorted_tuples(groups_df, "canonical_name", "group_names") == [
        *[(" café  bay", 3)] * 3,
        ("Far", 1),
    ]


def test_poll_reliability_counts_hours_and_ignores_duplicates(run_plan):
    failed_polls = [
        make_response(2, None, http_status=503),
        make_response(3, "<html>", fetched_at=hour(3.5)),
    ]
    polls = [
        *[make_response(1, make_current_body("A", NOON))] * 2,
        *failed_polls,
        make_response(4, {}, location_id=9),
    ]
    tracked_locations = [{"location_id": 1}, {"location_id": 2}]
    assert collect_sorted_tuples(
        run_plan(
            quality.poll_reliability,
            current_payloads=polls,
            tracked_locations=tracked_locations,
        )
    ) == [
        (1, 4, 1, 1, 2, 3, NOON),
        (2, 4, 0, 0, 4, 0, None),
    ]


def test_feed_and_location_comparisons_use_latest_records(run_plan):
    readings = [(1, NOON, 9), (2, NOON, 8), (2, NOON, 1), (1, hour(1), 5)]
    polls = [
        make_response(
            seq,
            make_current_body("A", observed_at, temp_c=temp_c),
            location_id=location_id,
        )
        for seq, (location_id, observed_at, temp_c) in enumerate(readings)
    ]
    history = [
        make_response(1, make_history_body("A", {NOON: 4, hour(1): 5, hour(2): 6}))
    ]
    comparison_df = run_plan(
        quality.current_vs_history, current_payloads=polls, history_payloads=history
    )
    assert collect_sorted_tuples(comparison_df) == [
        ("A", "temp_c", 2, 1, 3, 4.5, 1.5, 3)
    ]
    assert collect_sorted_tuples(
        run_plan(quality.shared_name_collisions, current_payloads=polls * 2)
    ) == [("A", 2, 4, 2, 1, 1)]


def test_metric_series_starts_new_segment_after_gap(run_plan):
    series_df = run_plan(
        reports.metric_series,
        observations=make_observation_series(
            "temp_c", {0: 1.0, 1: 2.0, 2: None, 3: 4.0}
        ),
    )
    rows = collect_sorted_tuples(series_df, "segment", "value")
    assert rows == [*[(None, None)] * 45, (1, 1), (1, 2), (2, 4)]
