"""Merge a legacy installation's text export into the observation table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.functions.sql import aliased_columns, text_literal
from skyledger.operators.flat_records import clean_text_export, text_export_rejects
from skyledger.operators.skew import skew_safe_join
from skyledger.operators.table_checks import count_constraint_violations
from skyledger.runtime import run_concurrently
from skyledger.schema import KEY_COLUMNS, READING_SCHEMA
from skyledger.sources.folders import Folder
from skyledger.sources.observation_table import ObservationTable
from skyledger.sources.quarantine import Quarantine
from skyledger.sources.scratch import spooled

LEGACY_FEED = "text_export"

_VALUE_COLUMNS = [column for column in READING_SCHEMA if column != "is_day"]
_ACTION_EXPR = """CASE
    WHEN stored_id IS NOT NULL THEN 'already_stored'
    WHEN line_no < last_line THEN 'superseded'
    ELSE 'added'
END"""


def migrate_export(
    export_df: DataFrame,
    table: ObservationTable,
    quarantine: Quarantine,
    output: Folder,
    feed: str = LEGACY_FEED,
) -> DataFrame:
    """Insert export lines with new keys and return a report of each line's outcome. Existing rows are unchanged.

    Writes the report as ``lines`` and the merged table's ``violations`` to the new folder ``output``. Reruns are
    idempotent: they insert nothing and return the same report. Each additional export needs a unique ``feed`` name.
    """
    rejects = text_export_rejects(export_df)
    feed_literal = text_literal(feed)
    quarantine.add(feed, rejects, "line_no")
    lines = clean_text_export(export_df)
    existing = table.read(provenance=True).filter(f"NOT last_feed <=> {feed_literal}")
    last_line_per_key = (
        lines.filter("observed_at IS NOT NULL")
        .groupBy(*KEY_COLUMNS)
        .agg(*aliased_columns(last_line="max(line_no)"))
    )
    joined = skew_safe_join(
        lines,
        last_line_per_key.join(
            existing.selectExpr(*KEY_COLUMNS, "id AS stored_id"),
            list(KEY_COLUMNS),
            "left",
        ),
        KEY_COLUMNS,
        "left",
    )

    with spooled(
        joined.select("*", *aliased_columns(action=_ACTION_EXPR)), "lines"
    ) as classified:
        default_columns = aliased_columns(
            feed=feed_literal,
            seq="line_no",
            pos="0",
            is_day="int(NULL)",
            raw="string(NULL)",
        )
        table.load(
            classified.filter("action = 'added'").select(
                *_VALUE_COLUMNS, *default_columns
            ),
            [feed],
        )
        if not table.storage.snapshot().version:
            table.compact()
        merged = table.read(provenance=True)
        inserted_ids = merged.filter(f"last_feed = {feed_literal}").selectExpr(
            "last_seq AS line_no", "id"
        )
        report = classified.join(inserted_ids, "line_no", "left").select(
            "line_no", "action", "id", "stored_id", "out_of_range", *_VALUE_COLUMNS
        )
        report = report.unionByName(
            rejects.selectExpr("line_no", "'rejected' AS action"),
            allowMissingColumns=True,
        )
        saved_report, _ = run_concurrently(
            lambda: (output / "lines").store(report),
            lambda: (output / "violations").write(count_constraint_violations(merged)),
        )
    return saved_report
