"""Dry-run audit of a load: the outcome for each staged row, computed without applying the upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.functions.sql import aliased_columns, struct
from skyledger.operators import upsert
from skyledger.operators.flat_records import STAGED_FEED, check_staged, staged_records
from skyledger.operators.skew import skew_safe_join
from skyledger.operators.upsert import MATCH_KEY
from skyledger.schema import KEY_COLUMNS, READING_SCHEMA

_COMPARED_COLUMNS = [column for column in READING_SCHEMA if column not in KEY_COLUMNS]


def _classify_staged_rows(staged: DataFrame, observations: DataFrame) -> DataFrame:
    """Add each staged row's ``action``, plus its key's first and last write, serial number and ``stored_id``."""
    writes = upsert.get_latest_writes(staged_records(staged), [STAGED_FEED])
    numbered = upsert.number_writes(
        writes.select(
            *MATCH_KEY, "first", "last_feed", "last_seq", "writes", "fetched_at"
        )
    )
    batch_profile = upsert.profile_writes(numbered)
    numbered = numbered.drop("fetched_at")
    matches = upsert.match_stored(
        upsert.with_provenance(observations), numbered, batch_profile
    )
    key_metadata = numbered.join(matches, "serial", "left")
    joined = skew_safe_join(
        upsert.with_match_key(check_staged(staged)), key_metadata, MATCH_KEY, "left"
    )
    action_expr = """CASE
        WHEN reason IS NOT NULL THEN 'rejected'
        WHEN stored_id IS NULL AND seq = first.seq THEN 'inserted'
        ELSE 'updated'
    END"""
    return joined.select("*", *aliased_columns(action=action_expr))


def build_load_receipts(staged: DataFrame, observations: DataFrame) -> DataFrame:
    """Return each staged row's load action, its target row id, and whether it is the final write for its key."""
    accepted_row_exprs = {
        "id": f"coalesce(stored_id, {upsert.last_id(observations)} + serial)",
        "stored_id": "stored_id",
        "inserted_by": "if(stored_id IS NULL, first.seq, NULL)",
    }
    return _classify_staged_rows(staged, observations).selectExpr(
        "seq AS load_seq",
        "action",
        *(
            f"if(reason IS NULL, {expr}, NULL) AS {name}"
            for name, expr in accepted_row_exprs.items()
        ),
        "reason IS NULL AND seq = last_seq AS survives",
    )


def compute_batch_counts(staged: DataFrame, observations: DataFrame) -> DataFrame:
    """Return each batch's processed, inserted, updated and rejected counts, and the time range of its accepted rows."""
    return (
        _classify_staged_rows(staged, observations)
        .groupBy("batch_id")
        .agg(
            *aliased_columns(
                processed="count_if(action != 'rejected')",
                inserted="count_if(action = 'inserted')",
                updated="count_if(action = 'updated')",
                rejected="count_if(action = 'rejected')",
                first_observed_at="min(observed_at) FILTER (WHERE reason IS NULL)",
                last_observed_at="max(observed_at) FILTER (WHERE reason IS NULL)",
            )
        )
    )


def build_change_feed(staged: DataFrame, observations: DataFrame) -> DataFrame:
    """Return the stored rows that a load would change.

    Each row lists the changed columns, how many values are nulled or filled, and whether ``fetched_at`` decreases.
    """
    latest_staged = (
        staged_records(staged)
        .filter("observed_at IS NOT NULL")
        .groupBy(*KEY_COLUMNS)
        .agg(
            *aliased_columns(
                load_seq="max(seq)", new=f"max_by({struct(_COMPARED_COLUMNS)}, seq)"
            )
        )
    )
    stored = observations.selectExpr(
        *KEY_COLUMNS, "id", f"{struct(_COMPARED_COLUMNS)} AS old"
    )
    changed_column_exprs = ", ".join(
        f"if(old.{column} <=> new.{column}, NULL, '{column}')"
        for column in _COMPARED_COLUMNS
    )

    def count_values_only_in(side: str, other_side: str) -> str:
        return " + ".join(
            f"int({side}.{column} IS NOT NULL AND {other_side}.{column} IS NULL)"
            for column in _COMPARED_COLUMNS
        )

    return (
        stored.join(latest_staged, list(KEY_COLUMNS))
        .filter("NOT (old <=> new)")
        .select(
            "id",
            "load_seq",
            *aliased_columns(
                changed_columns=f"concat_ws(',', {changed_column_exprs})",
                values_lost=count_values_only_in("old", "new"),
                values_gained=count_values_only_in("new", "old"),
                moved_back="new.fetched_at < old.fetched_at",
            ),
        )
    )
