"""Fetch jobs that replay archived responses instead of calling the live provider."""

from __future__ import annotations

import secrets
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.sql import aliased_columns, over, struct
from skyledger.functions.times import epoch_hour, from_epoch_hour
from skyledger.jobs.backfills import backfill_again, backfill_locations_atomically
from skyledger.jobs.fetch import Fetcher, plan_polls, with_recorded_responses
from skyledger.operators.backfill import plan_requests
from skyledger.operators.feeds import CURRENT, HISTORY, Feed
from skyledger.plans.workspace import BACKFILL_DAY, Workspace
from skyledger.schema import MEASURE_COLUMNS, READING_SCHEMA
from skyledger.sources.inputs import read_input, read_payloads
from skyledger.sources.provider import (
    ProviderClient,
    RecordedTransport,
    RepeatingTransport,
    Transport,
)
from skyledger.sources.scratch import ScratchFolder, materialize

# Recorded responses have no latency, so request batches can be much larger than with the live provider.
REPLAY_WAVE_SIZE = 50_000_000


def _build_replay_fetcher(
    spark: SparkSession, feed: Feed, transport: Transport
) -> Fetcher:
    # Replay transports don't validate the access key, so any value works.
    provider = ProviderClient(transport, access_key=secrets.token_hex(), retry_delay=0)
    return Fetcher(
        feed,
        provider,
        ScratchFolder(spark, "fetch") / "landing",
        wave_size=REPLAY_WAVE_SIZE,
    )


def _build_recorded_backfill_requests(
    workspace: Workspace, today: date, runs: int
) -> DataFrame:
    requests = plan_requests(workspace.read("tracked_locations"), today)
    return materialize(
        with_recorded_responses(
            HISTORY, requests, workspace.read("history_payloads"), runs
        ),
        "requests",
    )


def _fetch_last_attempts(
    feed: Feed, requests: DataFrame, archive: DataFrame
) -> DataFrame:
    fetcher = _build_replay_fetcher(requests.sparkSession, feed, RecordedTransport())
    fetcher.fetch(with_recorded_responses(feed, requests, archive))
    return fetcher.landed().filter("is_last")


def fetch_current_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll every tracked location for each hour in the archive and return the outcome of each poll."""
    poll_hour = from_epoch_hour(epoch_hour("fetched_at"))
    archive = read_payloads(spark, data_dir, CURRENT).select(
        "*", *aliased_columns(poll_hour=poll_hour)
    )
    polls = plan_polls(read_input(spark, data_dir, "tracked_locations"), archive)
    return _fetch_last_attempts(CURRENT, polls, archive).selectExpr(
        "location_id",
        "poll_hour",
        "attempt AS attempts",
        "succeeded",
        "answer_id AS ingest_seq",
        "http_status",
        "body",
    )


def fetch_history_payloads(
    spark: SparkSession, data_dir: str, today: date = BACKFILL_DAY
) -> DataFrame:
    """Run all backfill requests and return their outcomes, flagging locations where every request succeeded."""
    requests = plan_requests(read_input(spark, data_dir, "tracked_locations"), today)
    return _fetch_last_attempts(
        HISTORY, requests, read_payloads(spark, data_dir, HISTORY)
    ).selectExpr(
        "location_id",
        "request_day",
        "attempt AS attempts",
        "succeeded",
        "answer_id AS request_seq",
        "http_status",
        "length(body) AS body_chars",
        f"bool_and(succeeded) {over(['location_id'])} AS location_complete",
    )


def backfill_all_or_nothing(
    spark: SparkSession, data_dir: str, today: date = BACKFILL_DAY
) -> DataFrame:
    """Backfill each location atomically, loading none of its days if any fails, and return each run's outcome."""
    workspace = Workspace(spark, data_dir, "whole-backfill")
    requests = _build_recorded_backfill_requests(workspace, today, runs=1)
    fetcher = _build_replay_fetcher(spark, HISTORY, RepeatingTransport())
    return backfill_locations_atomically(
        requests, fetcher, workspace.copy_of_observations(), workspace.quarantine
    )


def repeat_backfill(
    spark: SparkSession, data_dir: str, today: date = BACKFILL_DAY
) -> DataFrame:
    """Run the backfill twice and return the rows written by either run, flagging those revised by the second."""
    workspace = Workspace(spark, data_dir, "repeated-backfill")
    requests = _build_recorded_backfill_requests(workspace, today, runs=2)
    fetcher = _build_replay_fetcher(spark, HISTORY, RepeatingTransport())
    table = workspace.copy_of_observations()
    weather_struct = struct([*MEASURE_COLUMNS, "condition_text"])

    def run_backfill() -> DataFrame:
        backfill_again(requests, fetcher, table, workspace.quarantine)
        return (
            workspace.loaded_rows(table)
            .filter("last_seq IS NOT NULL")
            .withColumnRenamed("last_seq", "request_seq")
        )

    first_run_rows = run_backfill().selectExpr(
        "id", "request_seq AS first_seq", f"{weather_struct} AS first_weather"
    )
    joined_runs = run_backfill().join(first_run_rows, "id", "left")
    # Materialize the ids without the response bodies so Spark can use their actual size to decide on a broadcast.
    response_ids = materialize(
        fetcher.landed().select("request_seq", "answer_id"), "answers"
    )
    return joined_runs.join(response_ids, "request_seq").select(
        "stored_id",
        *aliased_columns(
            first_run="if(first_seq IS NULL, 2, 1)",
            last_run="if(first_seq = request_seq, 1, 2)",
            last_seq="answer_id",
            last_pos="last_pos",
            revised=f"first_seq IS NOT NULL AND NOT first_weather <=> {weather_struct}",
        ),
        *READING_SCHEMA,
    )
