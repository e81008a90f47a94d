"""Tests for streaming jobs with late data, duplicate deliveries, and micro-batches replayed after a failure."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from skyledger.operators.feeds import CURRENT
from skyledger.streaming.ingest import start_ingest
from skyledger.streaming.landing import LandingStream
from skyledger.streaming.live_tables import LatestConditions, LiveHourlyMeans
from skyledger.streaming.monitors import FeedHealth, SilenceAlerts
from tests.builders import (
    HOUR,
    NOON,
    make_current_body,
    make_dataframe,
    make_response,
    collect_sorted_tuples,
)


class FailsBeforeCheckpoint(LandingStream):
    """Stream that fails after writing a micro-batch but before checkpointing it, forcing a replay on restart."""

    def start(self, df, write_batch, mode="append"):
        def write_and_fail(batch):
            write_batch(batch)
            raise InterruptedError("stopped for the test")

        return super().start(df, write_and_fail, mode)


@pytest.fixture
def deliver(spark, folder):
    def land_and_run(start_query, *responses, replayed=False):
        stream_folders = (folder / "landing", folder / "checkpoint")
        stream_folders[0].append(make_dataframe(spark, CURRENT.columns, responses))
        if replayed:
            with pytest.raises(StreamingQueryException, match="stopped for the test"):
                start_query(FailsBeforeCheckpoint(*stream_folders)).awaitTermination()
        start_query(LandingStream(*stream_folders)).awaitTermination()

    return land_and_run


def reading(seq, offset_hours=0.0, observed_at=NOON, **weather):
    return make_response(
        seq,
        make_current_body("A", observed_at, **weather),
        fetched_at=NOON + offset_hours * HOUR,
    )


def make_failed_response(seq, offset_hours=0.0):
    return make_response(
        seq, None, http_status=503, fetched_at=NOON + offset_hours * HOUR
    )


def test_ingest_processes_responses_exactly_once_and_upserts_rows_of_any_age(
    deliver, table, quarantine
):
    def start_query(stream):
        return start_ingest(stream, CURRENT, table, quarantine)

    old_ts = NOON - timedelta(days=400)
    first_batch = [
        reading(5, temp_c=5),
        reading(6, observed_at=None),
        reading(7, observed_at=old_ts),
        make_failed_response(8),
    ]
    deliver(start_query, *first_batch, replayed=True)
    assert collect_sorted_tuples(table.read(), "id", "temp_c") == [
        (1, 5),
        (2, None),
        (3, None),
    ]

    deliver(
        start_query,
        *first_batch[1:],
        reading(4, temp_c=4),
        reading(9, observed_at=old_ts, temp_c=9),
    )
    assert collect_sorted_tuples(table.read(), "id", "temp_c") == [
        (1, 5),
        (2, None),
        (3, 9),
    ]
    assert collect_sorted_tuples(
        quarantine.read("current", {"ingest_seq": "bigint"})
    ) == [(8, "http_error")]


def test_hourly_means_include_late_responses_and_ignore_duplicates(deliver, folder):
    job = LiveHourlyMeans(folder, zone="Asia/Kolkata")
    early_response = reading(2, 0.25, temp_c=10, condition={"text": "Rain"})
    deliver(job.start, make_failed_response(0))
    deliver(job.start, early_response, reading(3, 72, temp_c=1), replayed=True)
    deliver(
        job.start, early_response, reading(9, 0, temp_c=20, condition={"text": "Fog"})
    )
    assert collect_sorted_tuples(
        job.table.read(), "hour_ts", "readings", "temp_c", "condition_text"
    ) == [
        (NOON - 0.5 * HOUR, 2, 15, "Rain"),
        (NOON + 71.5 * HOUR, 1, 1, None),
    ]


def test_latest_conditions_replace_entire_row_and_ignore_late_arrivals(deliver, folder):
    job = LatestConditions(folder)
    deliver(
        job.start,
        reading(1, 0, temp_c=1),
        reading(2, 1),
        make_response(3, make_current_body("B", None)),
        replayed=True,
    )
    deliver(job.start, reading(4, 0.5, temp_c=4))
    assert collect_sorted_tuples(
        job.table.read(), "location_name", "ingest_seq", "temp_c"
    ) == [("A", 2, None), ("B", 3, None)]
    assert sorted(job.table.snapshot().period_versions.values()) == [2, 3]


@pytest.mark.parametrize("period_hours", [1, 24])
def test_health_windows_span_partitions(deliver, folder, period_hours):
    job = FeedHealth(folder, period_hours)
    deliver(job.start, reading(1, 12.5), replayed=True)
    deliver(job.start, make_failed_response(2, 11.5), make_failed_response(2, 11.5))
    assert collect_sorted_tuples(
        job.table.read(), "window_start", "attempts", "failure_rate"
    ) == [
        (NOON + 9 * HOUR, 1, 1.0),
        (NOON + 10 * HOUR, 2, 0.5),
        (NOON + 11 * HOUR, 2, 0.5),
        (NOON + 12 * HOUR, 1, 0.0),
    ]


def test_late_responses_split_and_retract_silence_alerts(deliver, folder):
    job = SilenceAlerts(folder)

    def collect_alerts():
        return collect_sorted_tuples(
            job.alerts(), "silent_from", "resumed_at IS NULL", "silent_seconds / 3600"
        )

    deliver(
        job.start,
        reading(1, 0),
        reading(2, 3),
        reading(3, 11),
        make_failed_response(4, 15),
        replayed=True,
    )
    assert collect_alerts() == [
        (NOON + 3 * HOUR, False, 8),
        (NOON + 11 * HOUR, True, 4),
    ]
    deliver(job.start, reading(5, 7), reading(6, 12))
    assert collect_alerts() == [
        (NOON + 3 * HOUR, False, 4),
        (NOON + 7 * HOUR, False, 4),
    ]
    deliver(job.start, reading(7, 5), reading(8, 9))
    assert collect_alerts() == []
