"""Tests for the relational table, using a database embedded in the Spark process."""

from __future__ import annotations

import json
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from skyledger.plans.reports import report_from_database
from skyledger.schema import STAGED_ROW_SCHEMA
from tests.builders import HOUR, NOON, at, make_dataframe, collect_sorted_tuples

# This wall-clock time falls in a DST gap in the JVM's time zone.
FETCHED_AT = "2026-03-29T02:30:00.000001+00:00"


def make_staged_df(spark, *rows):
    columns = ("load_seq", "location_name", "observed_at", "raw")
    return make_dataframe(
        spark,
        STAGED_ROW_SCHEMA,
        ({"fetched_at": FETCHED_AT, **dict(zip(columns, row))} for row in rows),
    )


def test_location_filters_return_latest_rows_without_sql_injection(run_plan):
    rows = [
        {"fetched_at": NOON + HOUR * step / 600, "temp_c": float(step >= 100)}
        for step in range(600)
    ]
    rows += [
        {"fetched_at": NOON, "location_name": name, "temp_c": 5.0}
        for name in ("A ", "O'Hare", " ")
    ]
    filters = [None, "", "A", "A ", "a", "O'Hare", " ", "x' OR 'x' = 'x", "?" * 40_000]
    requests = [
        {"request_id": request_id, "location_filter": name}
        for request_id, name in enumerate(filters)
    ]
    reports_df = run_plan(
        report_from_database, observations=rows, report_requests=requests
    )
    assert collect_sorted_tuples(
        reports_df.groupBy("location_filter", "rows_read").agg(
            count("*"), F.max("temp_c")
        )
    ) == [
        ("", 500, 24, 1),
        (" ", 1, 1, 5),
        ("A", 500, 24, 1),
        ("A ", 1, 24, 5),
        ("O'Hare", 1, 24, 5),
    ]
