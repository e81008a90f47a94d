"""Dashboard tables that are updated incrementally from the response stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.sql import aliased_columns, struct
from skyledger.functions.times import local_hour_start
from skyledger.functions.zones import zone_literal
from skyledger.operators.feeds import CURRENT
from skyledger.operators.hourly import HOUR_KEY, HOURLY_VALUES, hourly_means
from skyledger.operators.skew import skew_safe_join
from skyledger.runtime import cached
from skyledger.schema import MEASURE_COLUMNS, READING_SCHEMA
from skyledger.sources.folders import Folder
from skyledger.sources.versioned import (
    DEFAULT_PERIOD_HOURS,
    BucketedTable,
    VersionedTable,
)
from skyledger.streaming.landing import LandingStream
from skyledger.streaming.ledger import Ledger

_ARRIVAL_ORDER = ("fetched_at", "ingest_seq")
_HOURLY_KEY_SCHEMA = {"location_name": "string", "hour_ts": "timestamp"}


class LiveHourlyMeans:
    """Maintains the reading count, means and latest condition per location and local hour of the fetch time."""

    COLUMNS = {
        **_HOURLY_KEY_SCHEMA,
        "readings": "bigint",
        **dict.fromkeys(MEASURE_COLUMNS, "double"),
        "condition_text": "string",
    }
    _FACTS = {
        **_HOURLY_KEY_SCHEMA,
        "ingest_seq": "bigint",
        **{name: READING_SCHEMA[name] for name in ("fetched_at", *HOURLY_VALUES)},
    }

    def __init__(
        self,
        folder: Folder,
        period_hours: int = DEFAULT_PERIOD_HOURS,
        zone: str | None = None,
    ) -> None:
        self.table = VersionedTable(
            folder / "hourly_means", self.COLUMNS, "hour_ts", HOUR_KEY, period_hours
        )
        self._ledger = Ledger(folder / "readings", self._FACTS, self.table.period)
        self._zone = zone_literal(zone)

    def start(self, stream: LandingStream) -> StreamingQuery:
        """Start a query that recomputes the location-hours affected by each micro-batch."""
        readings_df = CURRENT.readings(stream.read(CURRENT))
        with_hour_df = readings_df.select(
            "*", *aliased_columns(hour_ts=local_hour_start("fetched_at", self._zone))
        )
        return stream.start(with_hour_df.select(*self._FACTS), self._store)

    def _store(self, batch_df: DataFrame) -> None:
        with cached(batch_df):
            self._ledger.add(batch_df)
            periods = self.table.periods_in(batch_df)
            if periods:
                keys_df = batch_df.select(*HOUR_KEY).distinct()
                readings_df = skew_safe_join(
                    self._ledger.read(periods), keys_df, HOUR_KEY, "left_semi"
                ).distinct()
                self.table.merge(
                    hourly_means(readings_df, order=_ARRIVAL_ORDER), keys_df, periods
                )


class LatestConditions:
    """Maintains the latest reading per location, with all its columns. The streaming state is one row per location."""

    COLUMNS = {"ingest_seq": "bigint", **READING_SCHEMA}

    def __init__(self, folder: Folder) -> None:
        self.table = BucketedTable(
            folder / "latest_conditions", self.COLUMNS, "location_name"
        )

    def start(self, stream: LandingStream) -> StreamingQuery:
        """Start a query that upserts the latest reading for the locations in each micro-batch."""
        latest_df = (
            CURRENT.readings(stream.read(CURRENT))
            .groupBy("location_name")
            .agg(
                *aliased_columns(
                    newest=f"max_by({struct(self.COLUMNS)}, {struct(_ARRIVAL_ORDER)})"
                )
            )
        )
        return stream.start(latest_df.select("newest.*"), self._store, mode="update")

    def _store(self, batch_df: DataFrame) -> None:
        with cached(batch_df):
            self.table.merge(
                batch_df,
                batch_df.select("location_name"),
                self.table.periods_in(batch_df),
            )
