"""Tests for fetching provider responses into the landing zone. No test accesses the network."""

from __future__ import annotations

import io
import os
import time
import urllib.error
import urllib.request
from datetime import date
from operator import itemgetter
from pathlib import Path

import pytest

from skyledger.jobs.fetch import (
    Fetcher,
    FetchReport,
    land_files,
    with_recorded_responses,
)
from skyledger.operators.backfill import plan_requests
from skyledger.operators.feeds import HISTORY
from skyledger.schema import TRACKED_LOCATION_SCHEMA
from skyledger.sources.folders import Folder
from skyledger.sources.provider import (
    ACCESS_KEY_VARIABLE,
    HttpTransport,
    ProviderClient,
    RecordedTransport,
)
from tests.builders import (
    NOON,
    make_dataframe,
    make_history_body,
    make_response,
    collect_sorted_tuples,
)

# The access key and URL are fake test values.
ACCESS_KEY = "made up/key"
PROVIDER = ProviderClient(
    HttpTransport("https://weather.example.invalid/v1/"), ACCESS_KEY
)


@pytest.fixture
def network(monkeypatch):
    """Mock urlopen and time.sleep. Return a queue for mock responses and a log of requests and sleeps."""
    mock_responses, calls = [], []

    def fake_urlopen(url, timeout):
        calls.append((url, timeout))
        mock_response = mock_responses.pop(0)
        if mock_response is None:
            raise TimeoutError(f"no answer from {url}")
        response = urllib.error.HTTPError(
            url, mock_response[0], "", {}, io.BytesIO(mock_response[1].encode())
        )
        if response.status >= 400:
            raise response
        return response

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    monkeypatch.setattr(
        time, "sleep", lambda seconds: calls.append(pytest.approx(seconds, abs=5))
    )
    return mock_responses, calls


def test_missing_access_key_fails_fast(monkeypatch):
    monkeypatch.delenv(ACCESS_KEY_VARIABLE, raising=False)
    with pytest.raises(ValueError, match=ACCESS_KEY_VARIABLE):
        ProviderClient(RecordedTransport())


def test_retry_delay_does_not_block_other_requests(network):
    mock_responses, calls = network
    mock_responses += [(503, "{}"), (200, "[]"), (200, "NaN")]
    requests = [
        {"location_query": query, "request_day": date(2026, 3, 1)}
        for query in ("1.5,2", None)
    ]
    get_summary = itemgetter("location_query", "attempt", "succeeded", "is_last")
    attempts = [
        get_summary(attempt) for attempt in PROVIDER.attempts("history", requests)
    ]

    assert attempts == [
        ("1.5,2", 1, False, False),
        (None, 1, True, True),
        ("1.5,2", 2, False, True),
    ]
    url = "https://weather.example.invalid/v1/history.json?key=made+up%2Fkey&q={}&dt=2026-03-01&hour=0-23"
    assert calls == [
        (url.format("1.5%2C2"), 30),
        (url.format("Phnom+Penh"), 30),
        120,
        (url.format("1.5%2C2"), 30),
    ]


@pytest.mark.parametrize(("retry_delay", "most_waiting"), [(0, 1), (120, 10)])
def test_retry_queue_is_bounded(network, monkeypatch, retry_delay, most_waiting):
    monkeypatch.setattr("skyledger.sources.provider.MAX_WAITING", 10, raising=False)
    requests = (
        {"location_id": location_id, "recorded": None} for location_id in range(100)
    )
    attempts, queue_sizes = [], [0]
    for attempt in ProviderClient(
        RecordedTransport(), ACCESS_KEY, retry_delay=retry_delay
    ).attempts("current", requests):
        attempts.append((attempt["location_id"], attempt["attempt"]))
        queue_sizes.append(
            queue_sizes[-1] + (attempt["attempt"] == 1) - attempt["is_last"]
        )
    assert max(queue_sizes) == most_waiting
    assert sorted(attempts, key=itemgetter(0)) == [
        (location_id, attempt) for location_id in range(100) for attempt in (1, 2, 3)
    ]


def test_access_key_is_redacted(network):
    network[0].extend([None, (403, f"{ACCESS_KEY} is not valid"), (200, "{} {}")])
    attempts = list(PROVIDER.attempts("current", [{"location_query": "A"}]))
    assert [attempt["http_status"] for attempt in attempts] == [None, 403, 200]
    assert not any(attempt["succeeded"] for attempt in attempts)
    assert "made" not in repr((attempts, PROVIDER))


def test_interrupted_fetch_resumes_without_duplicate_requests(
    spark, folder, monkeypatch
):
    body = make_history_body("A", {NOON: 1})
    recorded_df = make_dataframe(
        spark,
        HISTORY.columns,
        [make_response(day, body, request_day=date(2026, 3, day)) for day in (1, 3)],
    )
    planned_df = plan_requests(
        make_dataframe(spark, TRACKED_LOCATION_SCHEMA, [{"location_id": 1}]),
        date(2026, 3, 3),
    )
    requests_df = with_recorded_responses(HISTORY, planned_df, recorded_df)
    fetcher = Fetcher(
        HISTORY,
        ProviderClient(RecordedTransport(), ACCESS_KEY, retry_delay=0),
        folder / "landing",
        2,
        wave_size=2,
    )
    original_append = Folder.append

    def append_then_interrupt(landing, df):
        original_append(landing, df)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "append", append_then_interrupt)
        fetcher.fetch(requests_df)
    assert fetcher.fetch(requests_df) == FetchReport(requests=1, failed=0)
    assert fetcher.fetch(requests_df) == FetchReport(requests=0, failed=0)
    assert fetcher.fetch(requests_df, retry_failed=True) == FetchReport(
        requests=1, failed=1
    )

    landed_rows = collect_sorted_tuples(
        fetcher.landed(), "request_seq", "day(request_day)", "attempt"
    )
    assert [row[1:] for row in landed_rows] == [
        (1, 1),
        (2, 1),
        (2, 2),
        (3, 1),
        (2, 1),
        (2, 2),
    ]
    assert len({row[0] for row in landed_rows}) == 6
    assert HISTORY.records(fetcher.landing.read(HISTORY.columns)).count() == 2


def test_saved_files_are_ingested_once_in_mtime_order(folder):
    def write_response_file(name, mtime):
        path = Path(
            folder.path, "saved", "location_id=7", "request_day=2026-03-01", name
        )
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(f'{{\n"file": "{name}"}}')
        os.utime(path, (mtime, mtime))

    write_response_file("a.json", 200)
    write_response_file("b.json", 100)
    land_files(HISTORY, folder / "saved", folder / "landing")
    write_response_file("c.json", 50)
    land_files(HISTORY, folder / "saved", folder / "landing")
    landed_df = (folder / "landing").read(HISTORY.columns)
    assert collect_sorted_tuples(
        landed_df,
        "request_seq",
        "get_json_object(body, '$.file')",
        "location_id",
        "day(request_day)",
    ) == [
        (1, "b.json", 7, 1),
        (2, "a.json", 7, 1),
        (3, "c.json", 7, 1),
    ]
