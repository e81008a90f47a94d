"""The observation table: one row per location and observation time, with stable ids."""

from __future__ import annotations

import itertools
import logging
import threading
from collections import Counter
from collections.abc import Collection, Sequence
from contextlib import ExitStack, suppress
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from skyledger.functions.sql import aliased_columns
from skyledger.operators import upsert
from skyledger.operators.ordering import spooled_in_order
from skyledger.operators.points import filter_by_location
from skyledger.runtime import cached
from skyledger.schema import OBSERVATION_SCHEMA
from skyledger.sources.catalog import register_table, split_table_name
from skyledger.sources.folders import Folder
from skyledger.sources.scratch import spooled
from skyledger.sources.versioned import DEFAULT_PERIOD_HOURS, Snapshot, VersionedTable

MAX_WRITE_ATTEMPTS = 5


class ConstraintViolationError(ValueError):
    """Raised when records are missing a required value. Nothing is written to the table."""


@dataclass(frozen=True)
class LoadReport:
    """Load metrics. ``processed`` counts input records, including updates; the other fields count table rows.

    A row is ``skipped`` if that record, or a later one from the same feed, was already applied (e.g. on a rerun).
    """

    processed: int = 0
    inserted: int = 0
    updated: int = 0
    skipped: int = 0


class ObservationTable:
    """The observation table stored in ``folder`` and registered in the catalog as ``name`` (``namespace.table``).

    Rows are partitioned by the timestamp in their key, so an update never moves a row, and a load reads
    and rewrites only the affected partitions. Loads on the same instance are prepared concurrently and
    committed serially. A load fails after ``MAX_WRITE_ATTEMPTS`` write conflicts with other applications.

    ``initial`` holds seed observations for a new table. They are written together with the first
    load, and ignored once the table exists.
    """

    def __init__(
        self,
        folder: Folder,
        name: str,
        period_hours: int = DEFAULT_PERIOD_HOURS,
        initial: DataFrame | None = None,
    ) -> None:
        split_table_name(name)
        self.name = name
        self.storage = VersionedTable(
            folder,
            upsert.STORED_ROW,
            upsert.KEY_TIME,
            ["location_name", "fetched_at"],
            period_hours,
        )
        self._initial = initial
        self._writer = threading.RLock()

    def register(self) -> None:
        """Create the namespace and the table if missing, and sync the catalog with storage."""
        register_table(self.name, self.storage, OBSERVATION_SCHEMA)

    def read(
        self, provenance: bool = False, snapshot: Snapshot | None = None
    ) -> DataFrame:
        """Read the given snapshot (the latest by default), optionally including the provenance columns."""
        df = self._rows(snapshot or self.storage.snapshot())
        return df if provenance else df.select(*OBSERVATION_SCHEMA)

    def covering(self, start_micros: int, end_micros: int) -> DataFrame:
        """Read only the partitions whose fetch time range overlaps ``[start_micros, end_micros)``."""
        snapshot = self.storage.snapshot()
        spans = snapshot.note.get("fetch_spans", {})
        periods = [
            period
            for period, (min_ts, max_ts) in spans.items()
            if min_ts < end_micros and max_ts >= start_micros
        ]
        return self._rows(snapshot, periods).select(*OBSERVATION_SCHEMA)

    def covering_newest(self, count: int, location: str | None = None) -> DataFrame:
        """Read enough partitions to include the ``count`` most recently fetched rows, optionally for one location."""
        snapshot = self.storage.snapshot()
        spans = snapshot.note.get("fetch_spans", {})
        periods = sorted(spans, key=lambda period: spans[period][1], reverse=True)
        num_periods = 2
        while True:
            df = filter_by_location(
                self._rows(snapshot, periods[:num_periods]), location
            ).select(*OBSERVATION_SCHEMA)
            if num_periods >= len(periods):
                return df
            newer_than_unread_df = df.filter(
                f"fetched_at > timestamp_micros({spans[periods[num_periods]][1]}L)"
            )
            if newer_than_unread_df.limit(count).count() == count:
                return df
            num_periods *= 4

    def load(
        self,
        records: DataFrame,
        feeds: Sequence[str],
        order: Sequence[str] = ("seq", "pos"),
        periods_per_write: int | None = None,
        deduplicate: bool = False,
    ) -> LoadReport:
        """Upsert records from the named feeds in the given order. An empty load does not create the table.

        A load is atomic by default. With ``periods_per_write`` it commits that many partitions at a time,
        so a long load keeps its progress if interrupted and shorter loads can commit in between.
        With ``deduplicate``, identical records are counted once.

        The records are materialized once, and the insert/update/skip decision uses only their keys. The other
        columns are shuffled only once, to their target partition.
        """
        with ExitStack() as stack:
            numbered_df = stack.enter_context(
                spooled(upsert.with_record_numbers(records, order), "records")
            )
            source_df = (
                upsert.deduplicate_records(numbered_df) if deduplicate else numbered_df
            )
            latest_df = upsert.get_latest_writes(
                source_df, feeds, order, upsert.STAND_INS
            )
            writes_df = stack.enter_context(
                spooled_in_order(latest_df, upsert.ID_ORDER, "serial")
            )
            profile = upsert.profile_writes(writes_df, self.storage.period)
            if profile.incomplete:
                raise ConstraintViolationError(
                    f"{profile.incomplete} records lack fetched_at, location_name or their number"
                )
            if not profile.records:
                return LoadReport()
            self.register()
            chunks = itertools.batched(
                sorted(profile.keys_by_period),
                periods_per_write or len(profile.keys_by_period),
            )
            row_counts = sum(
                (
                    self._write(writes_df, numbered_df, profile, periods)
                    for periods in chunks
                ),
                Counter(),
            )
        self.register()
        report = LoadReport(profile.records, **row_counts)
        logging.getLogger(__name__).info(
            "loaded %s into %s: %s", " and ".join(feeds), self.name, report
        )
        return report

    def compact(self) -> None:
        """Rewrite the table with files clustered by location and fetch time.

        Raises ``FileExistsError`` if a concurrent load commits first.
        """
        base = self.storage.snapshot()
        df = self._rows(base)
        self.storage.replace(
            base,
            df,
            note=self._measure(df, base.note.get("last_id", 0)),
            clustered=True,
        )
        self.register()

    def changes_between(self, old: Snapshot, new: Snapshot) -> DataFrame:
        """Return the rows written between two snapshots, with any overwritten fetch time as ``previous_fetched_at``."""
        periods = new.periods_since(old.version)
        previous_df = self._rows(old, periods).selectExpr(
            "id",
            "fetched_at AS previous_fetched_at",
            "struct(last_feed, last_seq) AS previous_writer",
        )
        joined_df = self._rows(new, periods).join(previous_df, "id", "left")
        return joined_df.filter(
            "NOT (previous_writer <=> struct(last_feed, last_seq))"
        ).drop("previous_writer")

    def _write(
        self,
        writes_df: DataFrame,
        numbered_df: DataFrame,
        profile: upsert.BatchProfile,
        periods: Sequence[str],
    ) -> Counter[str]:
        """Apply the writes for a range of partitions while holding this instance's write lock."""
        period_filter = expr(self.storage.period).between(periods[0], periods[-1])
        writes_df = writes_df.filter(period_filter)
        numbered_df = numbered_df.filter(period_filter)
        with self._writer:
            for _ in range(MAX_WRITE_ATTEMPTS - 1):
                # If another application committed first, retry the merge against the new snapshot.
                with suppress(FileExistsError):
                    return self._merge(writes_df, numbered_df, profile, periods)
            return self._merge(writes_df, numbered_df, profile, periods)

    def _merge(
        self,
        writes_df: DataFrame,
        numbered_df: DataFrame,
        profile: upsert.BatchProfile,
        periods: Sequence[str],
    ) -> Counter[str]:
        """Commit a new version if any rows change, and return the inserted, updated and skipped counts."""
        base = self.storage.snapshot()
        with cached(
            upsert.match_stored(self._rows(base, periods), writes_df, profile)
        ) as matches_df:
            matched, updated = self._count_matches(matches_df)
            inserted = (
                Counter({period: profile.keys_by_period[period] for period in periods})
                - matched
            )
            if changed_periods := inserted + updated:
                metadata = (
                    base.note if base.version else self._measure(self._rows(base))
                )
                changes_df = upsert.build_changed_rows(
                    writes_df, matches_df, profile, metadata["last_id"]
                )
                record_counts = [
                    profile.records_by_period[period] for period in periods
                ]
                partitioned_df = upsert.join_large_columns(
                    changes_df, numbered_df, self.storage.period, record_counts
                )
                existing_df = (
                    self.storage.read_in_portions(changed_periods, base)
                    if base.version
                    else self._rows(base)
                )
                bitmap_df = upsert.build_updated_id_bitmap(matches_df)
                use_broadcast = upsert.can_broadcast(bitmap_df, profile)
                unchanged_df = upsert.get_unchanged_rows(
                    existing_df, broadcast(bitmap_df) if use_broadcast else bitmap_df
                )
                # Rows read directly from their partition's files can be rewritten without a shuffle.
                if base.version and use_broadcast:
                    partitioned_df, unchanged_df = partitioned_df.unionByName(
                        unchanged_df
                    ), unchanged_df.limit(0)
                spans = dict(metadata["fetch_spans"])
                for period in changed_periods:
                    bounds = [*spans.get(period, ()), *profile.fetch_spans[period]]
                    spans[period] = [min(bounds), max(bounds)]
                new_metadata = {
                    "last_id": metadata["last_id"]
                    + sum(profile.keys_by_period.values()),
                    "fetch_spans": spans,
                }
                self.storage.replace(
                    base, unchanged_df, note=new_metadata, in_place=partitioned_df
                )
        return Counter(
            inserted=inserted.total(),
            updated=updated.total(),
            skipped=(matched - updated).total(),
        )

    def _measure(self, df: DataFrame, last_id: int = 0) -> dict[str, Any]:
        """Compute the commit metadata for ``df``: the highest id used and each partition's fetch time range."""
        by_period = df.groupBy(*aliased_columns(period=self.storage.period))
        stats = by_period.agg(
            *aliased_columns(last_id="max(id)", span=upsert.FETCH_SPAN)
        ).collect()
        return {
            "last_id": max([last_id, *(row.last_id for row in stats)]),
            "fetch_spans": {row.period: row.span for row in stats},
        }

    def _count_matches(
        self, matches_df: DataFrame
    ) -> tuple[Counter[str], Counter[str]]:
        """Count, per partition, the writes that match an existing key and how many of those are updates."""
        by_period = matches_df.groupBy(
            *aliased_columns(period=self.storage.period_of("stored_time"))
        )
        counts = by_period.agg(
            *aliased_columns(matched="count(*)", updated="count_if(is_update)")
        ).collect()
        return Counter({c.period: c.matched for c in counts}), Counter(
            {c.period: c.updated for c in counts}
        )

    def _rows(
        self, snapshot: Snapshot, periods: Collection[str] | None = None
    ) -> DataFrame:
        if snapshot.version == 0 and self._initial is not None:
            return upsert.with_provenance(self._initial)
        return self.storage.read(periods, snapshot)
