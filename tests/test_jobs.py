"""Tests for batch jobs: quarantine, restarts, table maintenance and CLI execution."""

from __future__ import annotations

import json

import pytest

from skyledger.jobs import full_run, upkeep
from skyledger.jobs.migration import migrate_export
from skyledger.operators.feeds import CURRENT, HISTORY
from skyledger.operators.table_checks import count_constraint_violations
from skyledger.plans.steps import ensure_table
from skyledger.schema import (
    EXPORTED_ROW_SCHEMA,
    STAGED_ROW_SCHEMA,
    TRACKED_LOCATION_SCHEMA,
)
from tests.builders import (
    HOUR,
    NOON,
    at,
    make_current_body,
    make_dataframe,
    make_history_body,
    observations,
    make_response,
    collect_sorted_tuples,
)


def make_staged_row(seq, fetched_at, observed_at=NOON, **overrides):
    timestamps = {
        "fetched_at": fetched_at.isoformat(),
        "observed_at": observed_at.isoformat(),
    }
    return {"load_seq": seq, "location_name": "A", **timestamps, **overrides}


@pytest.fixture
def landing(spark, folder):
    # The failed responses are synthetic.
    failed_responses = [
        make_response(2, "<html>"),
        make_response(2, "<html>"),
        make_response(3, None, http_status=None),
    ]
    valid_response = make_response(1, make_current_body("A", NOON, temp_c=1))
    (folder / "current").append(
        make_dataframe(spark, CURRENT.columns, [valid_response, *failed_responses])
    )
    return folder / "current"


def test_full_run_is_idempotent(spark, folder, landing, table, quarantine):
    history_response = make_response(
        1, make_history_body("A", {NOON: 2, NOON + HOUR: 3})
    )
    (folder / "history").append(
        make_dataframe(spark, HISTORY.columns, [history_response])
    )
    locations_df = make_dataframe(spark, TRACKED_LOCATION_SCHEMA, [{"location_id": 1}])
    for _ in range(2):
        daily_summary_df = full_run.ingest_and_report(
            locations_df,
            NOON.date(),
            landing,
            folder / "history",
            table,
            quarantine,
            folder / "days",
        )
        assert collect_sorted_tuples(
            daily_summary_df, "readings", "from_current", "from_history", "temp_min"
        ) == [(2, 0, 2, 2)]
        assert table.storage.snapshot().version == 2


def test_constraint_violations_are_counted(spark, data_dir):
    rows = [
        {"fetched_at": NOON, "temp_c": float("nan")},
        {"id": 1, "fetched_at": NOON, "humidity": 101},
        {},
        {},
    ]
    violations_df = count_constraint_violations(observations(spark, rows)).filter(
        "violations > 0"
    )
    assert dict(collect_sorted_tuples(violations_df)) == {
        "fetched_at_is_null": 2,
        "humidity_out_of_range": 1,
        "repeated_id": 1,
        "repeated_key": 1,
        "temp_c_out_of_range": 1,
    }
    assert set(collect_sorted_tuples(ensure_table(spark, data_dir), "violations")) == {
        (0,)
    }
