"""End-to-end pipeline: hourly ingest, backfill and report."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from skyledger.jobs.loads import backfill_history, ingest_current
from skyledger.operators.table_checks import summarise_report_days
from skyledger.sources.folders import Folder
from skyledger.sources.observation_table import ObservationTable
from skyledger.sources.quarantine import Quarantine
from skyledger.sources.versioned import VersionedTable


def ingest_and_report(
    locations: DataFrame,
    today: date,
    current_landing: Folder,
    history_landing: Folder,
    table: ObservationTable,
    quarantine: Quarantine,
    output: Folder,
    zone: str | None = None,
) -> DataFrame:
    """Load both feeds into one table, then write and return a summary of every report day in it.

    Safe to rerun after an interruption: row-level provenance tracks what each feed has applied, so nothing is
    loaded twice and the hourly ingest doesn't undo the backfill.
    """
    ingest_current(current_landing, table, quarantine)
    backfill_history(locations, today, history_landing, table, quarantine)
    daily_summary = summarise_report_days(table.read(provenance=True), zone)
    summary_table = VersionedTable(
        output, dict(daily_summary.dtypes), None, ["report_day"]
    )
    summary_table.overwrite(daily_summary)
    return summary_table.read()
