"""Observation table maintenance: compaction, export and import, derived tables and schema evolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.jobs import upkeep
from skyledger.jobs.migration import migrate_export
from skyledger.operators import payload_audit, upsert
from skyledger.operators.flat_records import STAGED_FEED, staged_records
from skyledger.operators.hourly import HOUR_KEY
from skyledger.plans.workspace import Workspace
from skyledger.runtime import run_concurrently
from skyledger.schema import MEASURE_COLUMNS


def compact_observation_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and compact the observation table, then return daily control totals from the result."""
    workspace = Workspace(spark, data_dir, "compact")
    return upkeep.compact(
        workspace.copy_of_observations(), workspace.folder / "violations"
    )


def export_flat_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export observations as JSON Lines with ISO-8601 timestamps and read the output back."""
    workspace = Workspace(spark, data_dir, "export")
    upkeep.export_flat_records(
        workspace.read("observations"), workspace.folder / "flat_records"
    )
    return upkeep.read_flat_records(workspace.folder / "flat_records")


def import_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import an untyped legacy export as a table of typed report rows."""
    workspace = Workspace(spark, data_dir, "import")
    return upkeep.import_text_export(
        workspace.read("exported_rows"),
        workspace.folder / "typed_rows",
        workspace.quarantine,
    )


def migrate_legacy_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a legacy export into the stored observations and return the outcome for each line."""
    workspace = Workspace(spark, data_dir, "migrate")
    table = workspace.copy_of_observations()
    return migrate_export(
        workspace.read("exported_rows"),
        table,
        workspace.quarantine,
        workspace.folder / "migration",
    )


def promote_raw_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write observations enriched with fields from the raw payload and return ``id`` with the new columns."""
    workspace = Workspace(spark, data_dir, "promote")
    enriched_df = upkeep.write_enriched_observations(
        workspace.read("observations"), workspace.folder / "observations"
    )
    return enriched_df.select("id", *payload_audit.PROMOTED_FIELDS)


def refresh_hourly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly means, refresh them incrementally for the staged rows and return the affected hours."""
    workspace = Workspace(spark, data_dir, "hourly")
    observations_df = workspace.read("observations")
    hourly_table = upkeep.hourly_means_table(
        workspace.folder / "hourly_means", workspace.period_hours
    )
    _, (changed_df, unchanged_df) = run_concurrently(
        lambda: upkeep.build_hourly_means(hourly_table, observations_df),
        lambda: upsert.dry_run_upsert(
            observations_df,
            staged_records(workspace.read("staged_rows")),
            [STAGED_FEED],
        ),
    )
    counts_before_df = hourly_table.read().selectExpr(
        *HOUR_KEY, "row_count AS rows_before"
    )
    hours_df = (workspace.folder / "affected_hours").store(
        upkeep.affected_hours(changed_df)
    )
    upkeep.refresh_hours(
        hourly_table,
        unchanged_df.unionByName(changed_df.drop("previous_fetched_at")),
        hours_df,
    )
    return (
        hours_df.join(counts_before_df, HOUR_KEY, "left")
        .join(hourly_table.read(), HOUR_KEY, "left")
        .selectExpr(
            *HOUR_KEY,
            "coalesce(rows_before, 0) AS rows_before",
            "coalesce(row_count, 0) AS rows_after",
            *MEASURE_COLUMNS,
        )
    )
