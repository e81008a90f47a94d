"""End-to-end tests of the CLI commands on the smallest dataset."""

from __future__ import annotations

import json
from contextlib import nullcontext
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest

from skyledger import cli
from skyledger.jobs.upkeep import hourly_means_table
from skyledger.schema import OBSERVATION_SCHEMA, TRACKED_LOCATION_SCHEMA
from skyledger.sources.provider import ACCESS_KEY_VARIABLE
from skyledger.streaming.monitors import FeedHealth
from tests.builders import make_dataframe, collect_sorted_tuples


@pytest.fixture
def data(data_root):
    return lambda table: data_root / "sf0.001" / f"{table}.parquet"


@pytest.fixture
def run(folder, table, data, capsys):
    """Return a function that runs a CLI command with default options and parses its JSON output."""

    def run_command(command, fails=False, **overrides):
        defaults = {
            "table": table.storage.folder.path,
            "table-name": table.name,
            "locations": data("tracked_locations"),
            "landing": data("current_payloads"),
            "current": data("current_payloads"),
            "history": data("history_payloads"),
            "quarantine": (folder / "quarantine").path,
            "checkpoint": (folder / f"{command}-checkpoint").path,
            "output": (folder / command).path,
            "today": "2026-04-08",
        }
        options = {
            name: value
            for name, value in defaults.items()
            if name in cli.COMMANDS[command][1]
        }
        options |= {name.replace("_", "-"): value for name, value in overrides.items()}
        arguments = [
            f"--{name}" if value is True else f"--{name}={value}"
            for name, value in options.items()
        ]
        with pytest.raises(SystemExit, match="1") if fails else nullcontext():
            cli.main([command, *arguments])
        return json.loads(capsys.readouterr().out or "null")

    return run_command


def test_streams_ingest_fetched_and_saved_responses(run, folder, table, monkeypatch):
    # The access key and response are fake. The URL scheme is unsupported, so no request is sent.
    monkeypatch.setenv(ACCESS_KEY_VARIABLE, "made-up-key")
    landing_path = (folder / "landing").path
    fetch_report = run(
        "fetch",
        fails=True,
        landing=landing_path,
        url="nowhere://weather",
        retry_delay=0,
    )
    assert fetch_report["failed"] == fetch_report["requests"] > 0
    input_dir = Path((folder / "saved").create().path)
    (input_dir / "answer.json").write_text('{"location": {"name": "Harbor"}}')
    run("land-files", landing=landing_path, input=input_dir)
    assert run("triage", landing=landing_path) == {
        "ok": 1,
        "no_response": 3 * fetch_report["requests"],
    }

    run("stream-ingest", landing=landing_path)
    assert collect_sorted_tuples(table.read(), "location_name") == [("Harbor",)]
    run("stream-table", landing=landing_path, kind="feed-health")
    assert collect_sorted_tuples(
        FeedHealth(folder / "stream-table").table.read(), "sum(ok)"
    ) == [(3,)]


@pytest.fixture
def unreachable(spark, folder, monkeypatch):
    """Return CLI options for one location and an unreachable provider. The access key is fake."""
    monkeypatch.setenv(ACCESS_KEY_VARIABLE, "made-up-key")
    start_date = datetime.now(timezone.utc).date() - timedelta(days=5)
    (folder / "locations").write(
        make_dataframe(
            spark,
            TRACKED_LOCATION_SCHEMA,
            [{"location_id": 1, "history_start": str(start_date)}],
        )
    )
    paths = {
        "locations": (folder / "locations").path,
        "landing": (folder / "landing").path,
    }
    return {**paths, "url": "nowhere://weather", "retry_delay": 0}


def test_refetches_only_incomplete_days(run, unreachable):
    first_count, second_count = (
        run("fetch", fails=True, feed="history", **unreachable)["requests"]
        for _ in range(2)
    )
    assert first_count == 6 and second_count in (1, 2)
    assert run("fetch", feed="history", repeat="nothing", **unreachable) == {
        "requests": 0,
        "failed": 0,
    }


def test_failed_backfills_exit_with_error(run, unreachable):
    assert run("backfill-again", fails=True, **unreachable)["fetched"]["failed"] > 0
    assert run("backfill-whole", fails=True, **unreachable) == {
        "locations": 1,
        "failed": 1,
        "processed": 0,
    }


def test_query_and_job_row_counts_match(spark, run, data, folder):
    run("import-text", input=data("exported_rows"))
    imported_count = spark.read.parquet((folder / "import-text").path).count()
    assert run(
        "query", name="import_text_export", input=data("exported_rows").parent
    ) == {"rows": imported_count}
    action_counts = run("migrate", input=data("exported_rows"))
    assert (
        sum(action_counts.values()) - action_counts.get("rejected", 0) == imported_count
    )


@pytest.mark.parametrize(
    ("command", "complaint"),
    [("report", "no observation table"), ("backfill", "lacks the columns request_seq")],
)
def test_invalid_input_directory_exits_with_error(run, capsys, command, complaint):
    with pytest.raises(SystemExit, match="1"):
        run(command)
    assert complaint in capsys.readouterr().err
