"""Versioned, copy-on-write Parquet tables.

Overwriting a partition in place breaks concurrent readers, and loses rows if the job fails
midway. Instead, each write puts the partitions that it replaces into a new version folder::

    version=00000007/period=2026-04-06/part-*.parquet
    version=00000008/period=2026-04-06/part-*.parquet
    version=00000008/period=2026-04-07/part-*.parquet

The latest commit metadata maps each partition to its version, so older folders don't need to be listed. A
version is committed with a single rename, which must be atomic on the file system, as for streaming checkpoints.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skyledger.functions.sql import aliased_columns
from skyledger.functions.times import epoch_hour, from_epoch_hour, time_bucket, utc_day
from skyledger.runtime import estimate_size_bytes, no_rows
from skyledger.schema import Columns, to_ddl
from skyledger.sources.folders import Folder

# Writes replace whole partitions, so very large tables need a shorter period.
DEFAULT_PERIOD_HOURS = 24

# Target input size for tasks that sort rows, which are many times larger in memory than on disk.
TARGET_SPLIT_BYTES = 8 * 2**20
_MAX_SCANS = 64

_COMMIT_METADATA_FILE = "_note.json"
_VERSION_ENTRY_PATTERN = re.compile(r"/version=(\d+)/(?:period=([^/]+)|_note\.json)$")


@dataclass(frozen=True)
class Snapshot:
    """A table as of one version. Version 0 is the table before its first write."""

    version: int
    period_versions: Mapping[str, int]
    note: Mapping[str, Any]

    def periods_since(self, version: int) -> list[str]:
        """Return the partitions written after ``version``."""
        return sorted(
            period
            for period, period_version in self.period_versions.items()
            if period_version > version
        )


class VersionedTable:
    """A table partitioned by the timestamp expression ``time_expr`` into periods of ``period_hours`` UTC hours.

    Without ``time_expr`` there is a single partition, which every write replaces. Files are sorted by
    ``sort_by``. An existing table keeps the period length that it was created with.
    """

    def __init__(
        self,
        folder: Folder,
        columns: Columns,
        time_expr: str | None,
        sort_by: Sequence[str],
        period_hours: int = DEFAULT_PERIOD_HOURS,
    ) -> None:
        self.folder = folder
        self.columns = columns
        self.sort_by = sort_by
        self.period_hours = self.snapshot().note.get("period_hours", period_hours)
        self.period = self.period_of(time_expr or "timestamp_seconds(0)")

    def period_of(self, time_expr: str) -> str:
        """Return SQL for a timestamp's partition value: the period's start date, or hour (e.g. ``2026-04-07T05``)."""
        start = from_epoch_hour(
            f"{time_bucket(time_expr, 3600 * self.period_hours)} * {self.period_hours}"
        )
        day = f"string({utc_day(start)})"
        if self.period_hours % 24 == 0:
            return day
        return f"concat({day}, 'T', lpad(pmod({epoch_hour(start)}, 24), 2, '0'))"

    def periods_in(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition values in ``df``. There is at most one per calendar hour."""
        return sorted(
            row.period
            for row in df.select(*aliased_columns(period=self.period))
            .distinct()
            .collect()
        )

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version`` (the latest by default). An expired version is treated as version 0."""
        version = self._newest_version() if version is None else version
        if not version or not self._version_folder(version).exists():
            return Snapshot(0, {}, {})
        metadata = json.loads(
            self._version_folder(version).read_note(_COMMIT_METADATA_FILE)
        )
        return Snapshot(version, metadata.pop("periods"), metadata)

    def partition_folder(self, snapshot: Snapshot, period: str) -> Folder:
        """Return the folder holding a partition's files in the given snapshot."""
        return (
            self._version_folder(snapshot.period_versions[period]) / f"period={period}"
        )

    def read(
        self, periods: Collection[str] | None = None, snapshot: Snapshot | None = None
    ) -> DataFrame:
        """Read the given partitions (all by default). Later writes don't affect the returned DataFrame."""
        snapshot = snapshot or self.snapshot()
        selected = (
            snapshot.period_versions.keys()
            if periods is None
            else snapshot.period_versions.keys() & set(periods)
        )
        spark = self.folder.spark
        if not selected:
            return no_rows(spark, self.columns)
        paths = [
            self.partition_folder(snapshot, period).path for period in sorted(selected)
        ]
        return spark.read.schema(to_ddl(self.columns)).parquet(*paths)

    def read_in_portions(
        self, periods: Collection[str], snapshot: Snapshot
    ) -> DataFrame:
        """Read partitions for an ``in_place`` rewrite, in splits small enough to sort in memory.

        Spark divides each scan among the cores, so large partitions are spread over several scans.
        """
        df = self.read(periods, snapshot)
        selected = sorted(snapshot.period_versions.keys() & set(periods))
        scan_bytes = (
            TARGET_SPLIT_BYTES * self.folder.spark.sparkContext.defaultParallelism
        )
        num_scans = min(
            math.ceil(estimate_size_bytes(df) / scan_bytes), len(selected), _MAX_SCANS
        )
        if num_scans <= 1:
            return df
        return reduce(
            DataFrame.union,
            (self.read(selected[i::num_scans], snapshot) for i in range(num_scans)),
        )

    def replace(
        self,
        base: Snapshot,
        df: DataFrame,
        periods: Collection[str] = (),
        note: Mapping[str, Any] | None = None,
        clustered: bool = False,
        in_place: DataFrame | None = None,
    ) -> None:
        """Commit the version after ``base``, replacing partitions that receive rows and dropping other ``periods``.

        Raises ``FileExistsError`` if another writer committed first, leaving that writer's version intact.
        Large partitions are split across tasks. ``clustered`` range-partitions the files by ``sort_by``,
        at the cost of a sampling pass. ``in_place`` holds additional rows to write without a shuffle.
        """
        if base.note.get("period_hours", self.period_hours) != self.period_hours:
            raise ValueError(
                f"{self.folder.path} has meanwhile been created with partitions of another length"
            )
        columns = [*self.columns, f"{self.period} AS period"]
        sort_cols = ["period", *self.sort_by]
        projected_df = df.selectExpr(*columns)
        output_df = (
            projected_df.repartitionByRange(*sort_cols)
            if clustered
            else projected_df.hint("rebalance", col("period"))
        )
        if in_place is not None:
            output_df = output_df.union(in_place.selectExpr(*columns))
        with self._version_folder(base.version + 1).creating() as staging:
            staging.write(
                output_df.sortWithinPartitions(*sort_cols), "period", lasting=True
            )
            dropped = set(periods)
            written = (
                name.removeprefix("period=") for name in staging.names("period=*")
            )
            period_versions = {
                period: version
                for period, version in base.period_versions.items()
                if period not in dropped
            }
            period_versions |= dict.fromkeys(written, base.version + 1)
            metadata = {
                **base.note,
                **(note or {}),
                "period_hours": self.period_hours,
                "periods": period_versions,
            }
            staging.write_note(_COMMIT_METADATA_FILE, json.dumps(metadata))
            # The rename alone wouldn't detect a conflicting commit that a retention policy has already deleted.
            if self._newest_version() != base.version:
                raise FileExistsError(
                    f"{self.folder.path} has changed since version {base.version}"
                )

    def overwrite(self, df: DataFrame, note: Mapping[str, Any] | None = None) -> None:
        """Replace the entire contents of the table with ``df``."""
        base = self.snapshot()
        self.replace(base, df, base.period_versions, note)

    def merge(
        self,
        df: DataFrame,
        keys_df: DataFrame,
        periods: Collection[str],
        note: Mapping[str, Any] | None = None,
    ) -> None:
        """Delete the existing rows that match ``keys_df`` on all of its columns, and insert ``df``.

        ``keys_df`` must contain every key in ``df``, and ``periods`` must cover both. Other partitions are unchanged.
        """
        if periods:
            base = self.snapshot()
            unchanged_df = self.read(periods, base).join(
                keys_df, keys_df.columns, "left_anti"
            )
            self.replace(
                base, unchanged_df.unionByName(df.select(*self.columns)), periods, note
            )

    def superseded_folders(self) -> list[str]:
        """List folders superseded by newer versions, which a retention policy can delete once they have no readers."""
        current = self.snapshot()
        live_versions = set(current.period_versions.values())
        folders = set()
        for entry in filter(
            None, map(_VERSION_ENTRY_PATTERN.search, self.folder.glob("version=*/*"))
        ):
            version, period = int(entry[1]), entry[2]
            if version >= current.version:
                continue
            if version not in live_versions:
                folders.add(self._version_folder(version).path)
            elif period and current.period_versions.get(period) != version:
                folders.add((self._version_folder(version) / f"period={period}").path)
        return sorted(folders)

    def _newest_version(self) -> int:
        return int((self.folder.last_name("version=*") or "0").removeprefix("version="))

    def _version_folder(self, version: int) -> Folder:
        return self.folder / f"version={version:08d}"


class BucketedTable(VersionedTable):
    """A table hash-partitioned by ``key``, for rows with no stable timestamp to partition on."""

    BUCKETS = 32

    def __init__(self, folder: Folder, columns: Columns, key: str) -> None:
        super().__init__(folder, columns, None, [key])
        self.period = f"string(pmod(xxhash64({key}), {self.BUCKETS}))"
