"""Fetch provider responses on the executors and write every raw attempt to the landing folder.

Spark may retry a task, so responses are only ever consumed from the landing folder. Landed files contain the
feed's columns, which the load jobs read, plus the ``OUTCOME_SCHEMA`` columns.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from enum import StrEnum

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.functions.sql import aliased_columns
from skyledger.functions.times import parse_date
from skyledger.operators.feeds import CURRENT, HISTORY, Feed
from skyledger.operators.ordering import number_rows, top_n_per_group
from skyledger.operators.skew import repartition_across_cores
from skyledger.schema import Columns, to_ddl
from skyledger.sources.folders import Folder
from skyledger.sources.provider import MAX_ATTEMPTS_BY_FEED, ProviderClient
from skyledger.sources.scratch import materialize

OUTCOME_SCHEMA = {
    "attempt": "int",
    "is_last": "boolean",
    "succeeded": "boolean",
    "answer_id": "bigint",
    "error": "string",
}

# Key columns that identify a request in each feed.
REQUEST_KEYS = {
    CURRENT: {"poll_hour": "timestamp", "location_id": "bigint"},
    HISTORY: {"request_day": "date", "location_id": "bigint"},
}

# Seconds from the start of a date in UTC until it has ended in every time zone.
_DAY_COMPLETE_AFTER_SECONDS = 36 * 3600

# Maximum number of requests, and of responses, that a task holds as Python objects at a time.
_BATCH_ROWS = 128

# Requests may include recorded response bodies, which make Spark's default 64 MB Arrow batches expensive.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000


class RefetchPolicy(StrEnum):
    """Which landed requests to fetch again. A day is unfinished if it was fetched before it ended."""

    NOTHING = "nothing"
    UNFINISHED = "unfinished"
    ALL = "all"


def plan_polls(locations: DataFrame, hours: DataFrame) -> DataFrame:
    """Build one request per tracked location and distinct ``poll_hour`` by exploding a single array of hours."""
    schedule = hours.selectExpr("collect_set(poll_hour)").scalar()
    return (
        repartition_across_cores(locations)
        .withColumn("schedule", schedule)
        .selectExpr("location_id", "location_query", "explode(schedule) AS poll_hour")
    )


def with_recorded_responses(
    feed: Feed, requests: DataFrame, payloads: DataFrame, num_runs: int = 1
) -> DataFrame:
    """Attach to each request the archived responses that a ``RecordedTransport`` can replay in ``num_runs`` runs."""
    join_keys = list(REQUEST_KEYS[feed])
    replayable = top_n_per_group(
        feed.once(payloads),
        join_keys,
        feed.seq,
        num_runs * MAX_ATTEMPTS_BY_FEED[feed.name],
        "attempt",
    )
    recordings = replayable.groupBy(*join_keys).agg(
        *aliased_columns(
            recorded=f"sort_array(collect_list(struct({feed.seq} AS answer_id, fetched_at, http_status, body)))"
        )
    )
    return requests.join(recordings, join_keys, "left")


@dataclass(frozen=True)
class FetchReport:
    """Counts of the requests made in a run and of those that failed on every attempt."""

    requests: int
    failed: int


@dataclass(frozen=True)
class Fetcher:
    """Fetches one feed into its landing folder, which must have no other writer.

    ``connections`` limits concurrent requests and defaults to one per cluster core. Responses are written
    in waves of ``wave_size`` requests, so an interrupted run loses at most one wave.
    """

    feed: Feed
    provider: ProviderClient
    landing: Folder
    connections: int | None = None
    wave_size: int = 20_000

    @property
    def columns(self) -> Columns:
        """The schema of the landed files."""
        return {**self.feed.columns, **REQUEST_KEYS[self.feed], **OUTCOME_SCHEMA}

    def landed(self) -> DataFrame:
        """Read all attempts from the landing folder."""
        return self.landing.read_if_present(self.columns)

    def last_seq(self) -> int:
        """Return the sequence number of the latest landed attempt, or 0 if there is none."""
        return _get_max_seq(self.feed, self.landed())

    def fetch(
        self,
        requests: DataFrame,
        retry_failed: bool = False,
        repeat: RefetchPolicy = RefetchPolicy.NOTHING,
    ) -> FetchReport:
        """Fetch new requests, those selected by ``repeat`` and, with ``retry_failed``, those that never succeeded."""
        key_columns = list(REQUEST_KEYS[self.feed])
        landed = self.landed()
        completed = landed.where("succeeded") if retry_failed else landed
        if repeat == RefetchPolicy.ALL:
            completed = completed.limit(0)
        elif repeat == RefetchPolicy.UNFINISHED and self.feed is HISTORY:
            completed = completed.where(
                f"unix_seconds(fetched_at) >= unix_date(request_day) * 86400L + {_DAY_COMPLETE_AFTER_SECONDS}"
            )
        last_seq = self.last_seq()
        seq_expr = f"{last_seq} + (position - 1) * {MAX_ATTEMPTS_BY_FEED[self.feed.name]} + attempt"

        pending = number_rows(
            requests.join(completed.select(*key_columns), key_columns, "left_anti"),
            key_columns,
            "position",
        )
        pending_count = pending.count()
        if pending_count > self.wave_size:
            # Materialize the positions so that each wave reads only its own range.
            pending = materialize(pending, "requests")
        # Requests that span at least one file per core are distributed well enough to skip the shuffle.
        skip_repartition = (
            pending_count <= self.wave_size
            and not self.connections
            and len(pending.inputFiles()) >= self._tasks
        )
        for offset in range(0, pending_count, self.wave_size):
            wave = pending.where(
                f"position > {offset} AND position <= {offset + self.wave_size}"
            )
            partitioned = (
                wave if skip_repartition else wave.repartition(self._tasks, "position")
            )
            attempts = self._attempts(partitioned, self.provider.attempts)
            self.landing.append(
                attempts.select(
                    *aliased_columns(**{self.feed.seq: seq_expr}), "*"
                ).drop("position")
            )
        failures = self.landed().where(
            f"{self.feed.seq} > {last_seq} AND is_last AND NOT succeeded"
        )
        return FetchReport(pending_count, failures.count())

    def fetch_until_failure(self, requests: DataFrame) -> DataFrame:
        """Try each location's requests once, in order, until one fails. Return the newly landed attempts."""
        last_seq = self.last_seq()
        numbered = number_rows(requests, list(REQUEST_KEYS[self.feed]), "position")
        sorted_requests = numbered.repartition(
            self._tasks, "location_id"
        ).sortWithinPartitions("location_id", "position")
        attempts = self._attempts(sorted_requests, self.provider.until_failure)
        self.landing.append(
            attempts.selectExpr(
                f"{last_seq} + position AS {self.feed.seq}", "* EXCEPT (position)"
            )
        )
        return self.landed().where(f"{self.feed.seq} > {last_seq}")

    @property
    def _tasks(self) -> int:
        return self.connections or self.landing.spark.sparkContext.defaultParallelism

    def _attempts(
        self,
        requests: DataFrame,
        fetch_fn: Callable[[str, Iterator[dict]], Iterator[dict]],
    ) -> DataFrame:
        columns = {
            "position": "bigint",
            **{
                name: dtype
                for name, dtype in self.columns.items()
                if name != self.feed.seq
            },
        }
        schema = StructType.fromDDL(to_ddl(columns))
        feed_name = self.feed.name
        arrow_schema = to_arrow_schema(schema)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = (
                batch.slice(offset, _BATCH_ROWS)
                for batch in batches
                for offset in range(0, len(batch), _BATCH_ROWS)
            )
            rows = (row for chunk in chunks for row in chunk.to_pylist())
            for responses in itertools.batched(fetch_fn(feed_name, rows), _BATCH_ROWS):
                yield pa.RecordBatch.from_pylist(responses, arrow_schema)

        if requests.sparkSession.conf.get(_BATCH_SETTING, None) is None:
            requests.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)
        return requests.mapInArrow(fetch_partition, schema)


def land_files(feed: Feed, source: Folder, landing: Folder) -> None:
    """Ingest ``*.json`` responses saved by another tool, oldest first, skipping files that have already landed.

    A file's modification time is used as its fetch time. Partition directories in its path, such as
    ``location_id=7`` or ``request_day=2026-04-06``, identify the request.
    """
    landed = landing.read_if_present({feed.seq: "bigint", "path": "string"})
    source_files = source.spark.read.load(
        source.path, "binaryFile", pathGlobFilter="*.json", recursiveFileLookup=True
    )
    new_files = number_rows(
        source_files.join(landed, "path", "left_anti"),
        ["modificationTime", "path"],
        "position",
    )
    responses = new_files.select(
        "path",
        *aliased_columns(
            **{feed.seq: f"{_get_max_seq(feed, landed)} + position"},
            fetched_at="modificationTime",
            location_id=r"try_cast(regexp_extract(path, r'/location_id=(\d+)/') AS bigint)",
            request_day=parse_date("regexp_extract(path, '/request_day=([^/]+)/')"),
            http_status="200",
            body="make_valid_utf8(string(content))",
        ),
    )
    landing.append(responses.select(*feed.columns, "path"))


def _get_max_seq(feed: Feed, landed: DataFrame) -> int:
    return landed.selectExpr(f"coalesce(max({feed.seq}), 0)").collect()[0][0]
