"""Streaming plans. Each replays a full archive in micro-batches, restarting the query between batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.feeds import CURRENT, HISTORY
from skyledger.plans.workspace import Workspace
from skyledger.schema import READING_SCHEMA
from skyledger.streaming.ingest import start_ingest
from skyledger.streaming.landing import replay
from skyledger.streaming.live_tables import LatestConditions, LiveHourlyMeans
from skyledger.streaming.monitors import FeedHealth, SilenceAlerts


def _replay_and_read_table(
    workspace: Workspace, job: LiveHourlyMeans | LatestConditions | FeedHealth
) -> DataFrame:
    replay(CURRENT, workspace.read("current_payloads"), workspace.folder, job.start)
    return job.table.read()


def stream_ingest_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream current-conditions responses into a new observation table and return its rows."""
    workspace = Workspace(spark, data_dir, "stream-ingest")
    table = workspace.observation_table()
    archive = workspace.read("current_payloads")
    replay(
        CURRENT,
        archive,
        workspace.folder,
        lambda df: start_ingest(df, CURRENT, table, workspace.quarantine),
    )
    return table.read(provenance=True).select("id", "last_seq", *READING_SCHEMA)


def stream_late_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observations inserted or updated by streaming history responses, with no late-data cutoff."""
    workspace = Workspace(spark, data_dir, "stream-history")
    table = workspace.copy_of_observations()
    archive = workspace.read("history_payloads")
    replay(
        HISTORY,
        archive,
        workspace.folder,
        lambda df: start_ingest(df, HISTORY, table, workspace.quarantine),
    )
    upserted_df = workspace.loaded_rows(table).filter("last_seq IS NOT NULL")
    return upserted_df.select(
        "id", "stored_id", "last_seq", "last_pos", *READING_SCHEMA
    )


def stream_hourly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live table of hourly means and last conditions per location."""
    workspace = Workspace(spark, data_dir, "stream-hourly")
    return _replay_and_read_table(
        workspace, LiveHourlyMeans(workspace.folder, workspace.period_hours)
    )


def stream_latest_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live table of the latest reading per location."""
    workspace = Workspace(spark, data_dir, "stream-latest")
    return _replay_and_read_table(workspace, LatestConditions(workspace.folder))


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live table of attempt counts and failure counts by type over a three-hour sliding window."""
    workspace = Workspace(spark, data_dir, "stream-health")
    return _replay_and_read_table(
        workspace, FeedHealth(workspace.folder, workspace.period_hours)
    )


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open and closed alerts for locations with no valid response for more than three hours."""
    workspace = Workspace(spark, data_dir, "stream-silence")
    job = SilenceAlerts(workspace.folder)
    replay(CURRENT, workspace.read("current_payloads"), workspace.folder, job.start)
    return job.alerts()
