"""End-to-end backfill tests using recorded responses. The invalid responses are synthetic."""

from __future__ import annotations

from datetime import date

from skyledger.plans.fetches import backfill_all_or_nothing, repeat_backfill
from tests.builders import (
    HOUR,
    NOON,
    make_history_body,
    make_response,
    collect_sorted_tuples,
)


def answer(seq, location_id, day, body, **overrides):
    return make_response(
        seq, body, location_id=location_id, request_day=date(2026, 4, day), **overrides
    )


def make_tracked_locations(count, history_start):
    return [
        {"location_id": location_id, "history_start": history_start}
        for location_id in range(1, count + 1)
    ]


def test_backfill_is_atomic_per_location(run_plan):
    responses = [
        answer(9, 1, 7, make_history_body("A", {NOON: 1, NOON + HOUR: 2})),
        answer(2, 1, 8, None, http_status=503),
        answer(3, 1, 8, make_history_body("A", {NOON: 3})),
        answer(4, 2, 7, make_history_body("B", {NOON: 4})),
        answer(5, 3, 7, {"location": "nowhere"}),
        answer(6, 3, 8, make_history_body("C", {NOON: 5})),
        answer(7, 4, 7, make_history_body("A", {NOON: 6})),
        answer(8, 4, 8, make_history_body("A", {})),
    ]
    runs_df = run_plan(
        backfill_all_or_nothing,
        tracked_locations=make_tracked_locations(4, "2026-04-07"),
        history_payloads=responses,
    )
    assert collect_sorted_tuples(runs_df) == [
        (1, True, 2, 4, None, None, 3, 2),
        (2, False, 2, 4, date(2026, 4, 8), "no_response", 0, 0),
        (3, False, 2, 2, date(2026, 4, 7), "bad_section", 0, 0),
        (4, True, 1, 2, None, None, 1, 0),
    ]


def test_backfill_rerun_upserts_revised_and_missing_rows(run_plan):
    hours = [NOON + offset * HOUR for offset in range(4)]
    responses = [
        answer(1, 1, 8, None, http_status=503),
        answer(2, 1, 8, make_history_body("A", dict(zip(hours, [0, 1, 2])))),
        answer(3, 1, 8, make_history_body("A", dict(zip(hours[1:], [1, 22, 3])))),
        answer(4, 2, 8, make_history_body("A", {hours[2]: 9})),
        answer(5, 2, 8, "<html>"),
    ]
    tables = {
        "tracked_locations": make_tracked_locations(2, "2026-04-08"),
        "observations": [{"id": 7, "observed_at": NOON}],
    }
    result_df = run_plan(repeat_backfill, history_payloads=responses, **tables)
    assert collect_sorted_tuples(
        result_df,
        "observed_at",
        "stored_id",
        "first_run",
        "last_run",
        "last_seq",
        "revised",
        "temp_c",
    ) == [
        (hours[0], 7, 1, 1, 2, False, 0),
        (hours[1], None, 1, 2, 3, False, 1),
        (hours[2], None, 1, 2, 3, True, 22),
        (hours[3], None, 2, 2, 3, False, 3),
    ]
