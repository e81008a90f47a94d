"""Maintenance jobs for the observation table and its derived tables."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame

from skyledger.functions.sql import aliased_columns
from skyledger.functions.times import epoch_hour, from_epoch_hour
from skyledger.operators.flat_records import (
    text_export_rejects,
    to_flat_records,
    type_text_export,
)
from skyledger.operators.hourly import HOUR_KEY, MEANS
from skyledger.operators.payload_audit import promote_fields
from skyledger.operators.skew import skew_safe_join
from skyledger.operators.table_checks import count_constraint_violations, control_totals
from skyledger.runtime import run_concurrently
from skyledger.schema import FLAT_RECORD_SCHEMA, MEASURE_COLUMNS, to_ddl
from skyledger.sources.folders import Folder
from skyledger.sources.observation_table import ObservationTable
from skyledger.sources.quarantine import Quarantine
from skyledger.sources.scratch import spooled
from skyledger.sources.versioned import DEFAULT_PERIOD_HOURS, VersionedTable

HOURLY_MEAN_SCHEMA = {
    "location_name": "string",
    "hour_ts": "timestamp",
    "row_count": "bigint",
    **dict.fromkeys(MEASURE_COLUMNS, "double"),
}


def compact(table: ObservationTable, violations_folder: Folder) -> DataFrame:
    """Check the table's constraints, compact it for lookups by location, and return its control totals.

    Violation counts go to the new ``violations_folder``. Violations don't block compaction, which changes no rows.
    """
    violation_counts = count_constraint_violations(table.read())
    run_concurrently(lambda: violations_folder.write(violation_counts), table.compact)
    return control_totals(table.read())


def write_enriched_observations(observations: DataFrame, output: Folder) -> DataFrame:
    """Enrich observations with fields from their raw payloads, write them to a new folder, and read them back."""
    return output.store(promote_fields(observations))


def export_flat_records(observations: DataFrame, output: Folder) -> None:
    """Write observations to a new folder as JSON Lines, including null fields."""
    to_flat_records(observations).write.json(output.path, ignoreNullFields=False)


def read_flat_records(folder: Folder) -> DataFrame:
    """Read a JSON Lines export. The records can be reloaded by using ``id`` as their ``load_seq``."""
    return folder.spark.read.json(
        folder.path,
        schema=to_ddl({"id": "bigint", **FLAT_RECORD_SCHEMA}),
        mode="FAILFAST",
    )


def import_text_export(
    export_df: DataFrame,
    output: Folder,
    quarantine: Quarantine,
    zone: str | None = None,
) -> DataFrame:
    """Write an untyped export to a new folder as typed rows. Lines without a valid fetch time are quarantined."""
    quarantine.add("text_export", text_export_rejects(export_df), "line_no")
    return output.store(type_text_export(export_df, zone))


def hourly_means_table(
    folder: Folder, period_hours: int = DEFAULT_PERIOD_HOURS
) -> VersionedTable:
    """Return the table of means over all observations, grouped by location and UTC hour of ``fetched_at``."""
    return VersionedTable(folder, HOURLY_MEAN_SCHEMA, "hour_ts", HOUR_KEY, period_hours)


def build_hourly_means(
    hourly_table: VersionedTable,
    observations: DataFrame,
    metadata: Mapping[str, Any] | None = None,
) -> None:
    """Recompute and overwrite the entire hourly table."""
    hourly_table.overwrite(
        _aggregate_hourly_means(_with_fetch_hour(observations)), metadata
    )


def affected_hours(changes: DataFrame) -> DataFrame:
    """Return the distinct location-hours of changed rows, for both their current and previous fetch times."""
    fetch_times = changes.selectExpr(
        "location_name", "explode(array(fetched_at, previous_fetched_at)) AS fetched_at"
    )
    return (
        _with_fetch_hour(fetch_times.filter("fetched_at IS NOT NULL"))
        .select(*HOUR_KEY)
        .distinct()
    )


def refresh_hours(
    hourly_table: VersionedTable,
    observations: DataFrame,
    hours: DataFrame,
    metadata: Mapping[str, Any] | None = None,
) -> None:
    """Recompute the given location-hours from the loaded observations, and delete those with no remaining rows."""
    min_hour = hours.selectExpr("min(hour_ts)").scalar()
    recent = _with_fetch_hour(observations.filter(observations.fetched_at >= min_hour))
    hourly_table.merge(
        _aggregate_hourly_means(skew_safe_join(recent, hours, HOUR_KEY, "left_semi")),
        hours,
        hourly_table.periods_in(hours),
        metadata,
    )


def refresh_hourly_means(hourly_table: VersionedTable, table: ObservationTable) -> None:
    """Incrementally refresh the hourly table, recomputing only the hours affected by loads since the last refresh.

    Falls back to a full rebuild on the first run, or if the last processed source version is no longer available.
    """
    current = table.storage.snapshot()
    previous_metadata = hourly_table.snapshot().note
    observations = table.read(snapshot=current)
    metadata = {"source_version": current.version}
    previous = table.storage.snapshot(previous_metadata.get("source_version", 0))
    changed_periods = previous.period_versions.keys() & current.periods_since(
        previous.version
    )
    partitions_exist = all(
        table.storage.partition_folder(previous, period).exists()
        for period in changed_periods
    )
    if not previous.version or not partitions_exist:
        build_hourly_means(hourly_table, observations, metadata)
    elif previous.version < current.version:
        with spooled(
            affected_hours(table.changes_between(previous, current)), "hours"
        ) as hours:
            refresh_hours(hourly_table, observations, hours, metadata)


def _with_fetch_hour(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *aliased_columns(hour_ts=from_epoch_hour(epoch_hour("fetched_at")))
    )


def _aggregate_hourly_means(df: DataFrame) -> DataFrame:
    return df.groupBy(*HOUR_KEY).agg(*aliased_columns(row_count="count(*)", **MEANS))
