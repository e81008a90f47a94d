"""Streaming monitors for the provider's failure rate and for locations that have stopped reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import window
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.sql import aliased_columns, over
from skyledger.functions.times import add_hours, epoch_hour, seconds_between
from skyledger.operators.feeds import CURRENT, VALIDATION_STATUSES
from skyledger.runtime import cached
from skyledger.sources.folders import Folder
from skyledger.sources.versioned import (
    DEFAULT_PERIOD_HOURS,
    BucketedTable,
    VersionedTable,
)
from skyledger.streaming.landing import LandingStream
from skyledger.streaming.ledger import Ledger

HEALTH_WINDOW_HOURS = 3
SILENCE_HOURS = 3


class FeedHealth:
    """Counts attempts by validation status over a window of ``HEALTH_WINDOW_HOURS`` that slides hourly."""

    COLUMNS = {
        "window_start": "timestamp",
        **dict.fromkeys(("attempts", *VALIDATION_STATUSES), "bigint"),
        "failure_rate": "double",
    }
    _FACTS = {"ingest_seq": "bigint", "fetched_at": "timestamp", "verdict": "string"}

    def __init__(
        self, folder: Folder, period_hours: int = DEFAULT_PERIOD_HOURS
    ) -> None:
        time_col = "window_start"
        self.table = VersionedTable(
            folder / "feed_health", self.COLUMNS, time_col, [time_col], period_hours
        )
        self._ledger = Ledger(
            folder / "verdicts", self._FACTS, self.table.period_of("fetched_at")
        )

    def start(self, stream: LandingStream) -> StreamingQuery:
        """Start a query that recomputes the windows affected by each micro-batch."""
        return stream.start(
            CURRENT.triage(stream.read(CURRENT)).select(*self._FACTS), self._store
        )

    def _store(self, batch_df: DataFrame) -> None:
        with cached(batch_df):
            self._ledger.add(batch_df)
            windows_df = (
                _assign_sliding_windows(batch_df).select("window_start").distinct()
            )
            # A window can span multiple partitions.
            hours_sql = ", ".join(
                add_hours("window_start", hour) for hour in range(HEALTH_WINDOW_HOURS)
            )
            periods = self.table.periods_in(
                windows_df.select(
                    *aliased_columns(window_start=f"explode(array({hours_sql}))")
                )
            )
            if periods:
                counts_df = (
                    _assign_sliding_windows(self._ledger.read(periods).distinct())
                    .groupBy("window_start")
                    .agg(
                        *aliased_columns(
                            attempts="count(*)",
                            **{
                                status: f"count_if(verdict = '{status}')"
                                for status in VALIDATION_STATUSES
                            },
                            failure_rate="count_if(verdict != 'ok') / count(*)",
                        )
                    )
                )
                self.table.merge(
                    counts_df.join(windows_df, "window_start", "left_semi"),
                    windows_df,
                    periods,
                )


def _assign_sliding_windows(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "window_start",
        window("fetched_at", f"{HEALTH_WINDOW_HOURS} hours", "1 hour").start,
    )


class SilenceAlerts:
    """Alerts when a location has no valid response for more than ``SILENCE_HOURS``.

    Instead of individual responses, the stream stores each location's active intervals, in which no gap exceeds
    that threshold. A late response adds, extends or merges intervals, which can split, shorten or retract the
    alerts between them. A location's last alert stays open, measured against the latest fetch time seen.
    """

    _STRETCH = {
        "location_id": "bigint",
        "alive_from": "timestamp",
        "alive_to": "timestamp",
    }

    def __init__(self, folder: Folder) -> None:
        self.table = BucketedTable(
            folder / "stretches",
            {**self._STRETCH, "resumed_at": "timestamp"},
            "location_id",
        )

    def alerts(self) -> DataFrame:
        """Return all alerts. Open alerts' durations are computed at read time, so they need no rewrites."""
        snapshot = self.table.snapshot()
        gap_end = (
            f"coalesce(resumed_at, timestamp_micros({snapshot.note.get('clock', 0)}L))"
        )
        gaps_df = self.table.read(snapshot=snapshot).selectExpr(
            "location_id", "alive_to AS silent_from", "resumed_at"
        )
        return gaps_df.filter(
            f"{gap_end} > {add_hours('silent_from', SILENCE_HOURS)}"
        ).select(
            "*",
            *aliased_columns(silent_seconds=seconds_between("silent_from", gap_end)),
        )

    def start(self, stream: LandingStream) -> StreamingQuery:
        """Start a query that updates the alerts after each micro-batch."""
        responses_df = CURRENT.triage(stream.read(CURRENT))
        return stream.start(
            responses_df.selectExpr(
                "location_id", "fetched_at", "verdict = 'ok' AS usable"
            ),
            self._store,
        )

    def _store(self, batch_df: DataFrame) -> None:
        # A gap within one hour can't trigger an alert, so pre-aggregate to one row per location and hour.
        hourly_df = batch_df.groupBy(
            "location_id", *aliased_columns(hour=epoch_hour("fetched_at"))
        ).agg(
            *aliased_columns(
                alive_from="min(fetched_at) FILTER (WHERE usable)",
                alive_to="max(fetched_at) FILTER (WHERE usable)",
                clock="unix_micros(max(fetched_at))",
            )
        )
        with cached(hourly_df):
            max_ts = hourly_df.selectExpr("max(clock)").collect()[0][0]
            if max_ts is None:
                return
            base = self.table.snapshot()
            active_df = hourly_df.select(*self._STRETCH).dropna()
            intervals_df = (
                self.table.read(self.table.periods_in(active_df), base)
                .select(*self._STRETCH)
                .union(active_df)
            )
            resumed_at = f"lead(alive_from) {over(['location_id'], 'alive_from')}"
            merged_df = _merge_active_intervals(intervals_df).select(
                "*", *aliased_columns(resumed_at=resumed_at)
            )
            self.table.replace(
                base,
                merged_df,
                note={"clock": max(max_ts, base.note.get("clock", max_ts))},
            )


def _merge_active_intervals(intervals_df: DataFrame) -> DataFrame:
    order = "alive_from, alive_to"
    prev_max_end = f"max(alive_to) {over(['location_id'], order, 'ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING')}"
    flagged_df = intervals_df.select(
        "*",
        *aliased_columns(
            after_silence=f"alive_from > {add_hours(prev_max_end, SILENCE_HOURS)}"
        ),
    )
    numbered_df = flagged_df.select(
        "*",
        *aliased_columns(
            stretch=f"count_if(after_silence) {over(['location_id'], order)}"
        ),
    )
    return numbered_df.groupBy("location_id", "stretch").agg(
        *aliased_columns(alive_from="min(alive_from)", alive_to="max(alive_to)")
    )
