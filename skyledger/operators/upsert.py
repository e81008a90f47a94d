"""The upsert as set operations: what applying a batch of records in order does to the observation table.

The key is ``(location_name, observed_at)``, compared exactly. The last record *written* wins whole, even
with nulls or an older ``fetched_at``. A record without ``observed_at`` conflicts with no other.

A record is identified by ``feed``, ``seq`` and ``pos``. Each row remembers the highest ``seq`` that each
feed has applied to it, and ignores records that aren't beyond it. That makes every load repeatable and
makes the outcome independent of how a feed is cut into batches.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, xxhash64

from skyledger.functions.sql import aliased_columns, over, struct, text_literal
from skyledger.operators.ordering import number_rows
from skyledger.schema import OBSERVATION_SCHEMA, RECORD_SCHEMA, TIMESTAMP_COLUMNS
from skyledger.sources.scratch import materialize

# Which record last wrote a row, how many records of that load had its key, and how far each feed has got.
PROVENANCE = {
    "last_feed": "string",
    "last_seq": "bigint",
    "last_pos": "int",
    "writes": "bigint",
    "feed_seqs": "map<string, bigint>",
}
STORED_ROW = {**OBSERVATION_SCHEMA, **PROVENANCE}

# The one time of a row that no update changes.
KEY_TIME = "coalesce(observed_at, fetched_at)"

# The least and the greatest fetch time of some rows, in microseconds.
FETCH_SPAN = "array(unix_micros(min(fetched_at)), unix_micros(max(fetched_at)))"

# The key, extended so that an untimed record matches only an earlier delivery of itself.
MATCH_KEY = ["location_name", "key_time", "key_origin"]

# New rows get their ids in the order of their keys' first records.
ID_ORDER = ["first.seq", "first.pos", "first.feed"]

# The bulk of a record, on which no decision depends. A ``record_number`` can stand in for it until it is written.
_BULK = [
    column
    for column in RECORD_SCHEMA
    if column not in ("location_name", *TIMESTAMP_COLUMNS)
]
_VALUES = (*TIMESTAMP_COLUMNS, *_BULK)
STAND_INS = (*TIMESTAMP_COLUMNS, "record_number")

# How many records a task sorts and writes. They travel in runs, since neighbours are alike and compress well.
RECORDS_PER_TASK = 100_000
_RUN_LENGTH = 256

# Shares find their task by a hash. With so many tasks for each, few of them meet in one.
_TASKS_PER_SHARE = 4

# A batch whose keys take up no more than this is broadcast to the stored rows. A larger one is shuffled.
MAX_BROADCAST_BYTES = 128 * 2**20

# A generous size for a key and its bookkeeping, not counting the location name.
_KEY_OVERHEAD_BYTES = 100

# What a row of ``updated_ids`` takes up in a broadcast.
_ID_WORD_BYTES = 64


@dataclass(frozen=True)
class BatchProfile:
    """The few figures of a batch that decide what a load reads and how it joins."""

    keys_by_period: Mapping[str, int]
    records_by_period: Mapping[str, int]
    fetch_spans: Mapping[str, Sequence[int]]
    key_bytes: int
    incomplete: int

    @property
    def records(self) -> int:
        """How many records the batch has."""
        return sum(self.records_by_period.values())

    @property
    def is_small(self) -> bool:
        """Whether the batch's keys may be broadcast."""
        return self.key_bytes <= MAX_BROADCAST_BYTES

    def lookup(self, per_key: DataFrame) -> DataFrame:
        """A narrow DataFrame with at most one row per key of the batch, marked for broadcast if that is safe."""
        return broadcast(per_key) if self.is_small else per_key


def with_provenance(observations: DataFrame) -> DataFrame:
    """Rows in the stored shape. Provenance that they don't have is null."""
    present = set(observations.columns)
    return observations.selectExpr(
        *OBSERVATION_SCHEMA,
        *(
            name if name in present else f"CAST(NULL AS {kind}) AS {name}"
            for name, kind in PROVENANCE.items()
        ),
    )


def with_match_key(rows: DataFrame, feed: str = "feed", seq: str = "seq") -> DataFrame:
    """Add the columns of ``MATCH_KEY``. An untimed row of unknown origin gets a null, which matches nothing."""
    origin = f"if(observed_at IS NULL, concat({feed}, ':', {seq}), '')"
    return rows.select("*", *aliased_columns(key_time=KEY_TIME, key_origin=origin))


def with_record_numbers(records: DataFrame, order: Sequence[str]) -> DataFrame:
    """What a load needs of the records, with a ``record_number`` that holds once they are written down."""
    needed = dict.fromkeys(["feed", "seq", "pos", *order, *RECORD_SCHEMA])
    return records.select(
        *needed, *aliased_columns(record_number="monotonically_increasing_id()")
    )


def deduplicate_records(numbered: DataFrame) -> DataFrame:
    """One of each set of equal numbered records, without its bulk, of which only a hash is shuffled."""
    others = [
        column for column in numbered.columns if column not in (*_BULK, "record_number")
    ]
    return numbered.groupBy(*others, xxhash64(*_BULK)).agg(
        *aliased_columns(record_number="min(record_number)")
    )


def get_latest_writes(
    records: DataFrame,
    feeds: Sequence[str],
    order: Sequence[str] = ("seq", "pos"),
    values: Sequence[str] = _VALUES,
) -> DataFrame:
    """One row per key: the ``values`` of its last record under ``order``, its provenance, and who wrote it ``first``.

    This is an aggregate and not a window, so a key with many records shrinks before the shuffle.
    """
    progress = ", ".join(
        f"{name}, max(if(feed = {name}, seq, NULL))"
        for name in map(text_literal, feeds)
    )
    per_key = (
        with_match_key(records)
        .groupBy(*MATCH_KEY)
        .agg(
            *aliased_columns(
                last=f"max_by({struct([*values, 'feed', 'seq', 'pos'])}, {struct(order)})",
                first=f"min_by(struct(seq, pos, feed), {struct(order)})",
                writes="count(*)",
                feed_seqs=f"map({progress})",
            )
        )
    )
    return per_key.selectExpr(
        *MATCH_KEY,
        *(f"last.{column}" for column in values),
        *(f"last.{column} AS last_{column}" for column in ("feed", "seq", "pos")),
        "writes",
        "feed_seqs",
        "first",
    )


def profile_writes(writes: DataFrame, period: str = "''") -> BatchProfile:
    """Summarise the result of ``last_writes``. One row per table partition, ``period``, is collected."""
    per_period = writes.groupBy(*aliased_columns(period=period)).agg(
        *aliased_columns(
            keys="count(*)",
            key_bytes=f"sum(coalesce(octet_length(location_name), 0) + {_KEY_OVERHEAD_BYTES})",
            records="sum(writes)",
            incomplete="count_if(fetched_at IS NULL OR location_name IS NULL OR first.seq IS NULL)",
            fetch_span=FETCH_SPAN,
        )
    )
    parts = per_period.collect()
    return BatchProfile(
        keys_by_period={part.period: part["keys"] for part in parts},
        records_by_period={part.period: part.records for part in parts},
        fetch_spans={part.period: part.fetch_span for part in parts},
        key_bytes=sum(part.key_bytes for part in parts),
        incomplete=sum(part.incomplete for part in parts),
    )


def number_writes(writes: DataFrame) -> DataFrame:
    """Write the result of ``last_writes`` down, with a ``serial`` that counts from 1 in ``ID_ORDER``."""
    return number_rows(writes, ID_ORDER, "serial")


def last_id(observations: DataFrame) -> int:
    """The highest id in use, and at least 0."""
    return observations.selectExpr("greatest(max(id), 0)").collect()[0][0]


def match_stored(
    stored: DataFrame, writes: DataFrame, batch: BatchProfile
) -> DataFrame:
    """The numbered writes whose key is stored, reading only keys on both sides.

    A write ``is_update`` unless the stored row has already seen it or a later record of its feed.
    """
    keys = writes.selectExpr(
        *MATCH_KEY, "serial", "last_feed AS feed", "last_seq AS seq"
    )
    return (
        with_match_key(stored, "last_feed", "last_seq")
        .join(batch.lookup(keys), MATCH_KEY)
        .select(
            "serial",
            *aliased_columns(
                stored_id="id",
                stored_time="key_time",
                stored_seqs="feed_seqs",
                previous_fetched_at="fetched_at",
                is_update="(seq <= feed_seqs[feed]) IS NOT TRUE",
            ),
        )
    )


def build_changed_rows(
    writes: DataFrame, matches: DataFrame, batch: BatchProfile, after_id: int
) -> DataFrame:
    """The rows that numbered writes put into the table. A key keeps its id; new keys get ids above ``after_id``.

    ``previous_fetched_at`` is that of the overwritten row, and null for an insert.
    """
    carried = [
        column for column in (*STORED_ROW, "record_number") if column in writes.columns
    ]
    return (
        writes.join(batch.lookup(matches), "serial", "left")
        .filter("is_update IS NOT FALSE")
        .selectExpr(
            f"coalesce(stored_id, {after_id} + serial) AS id",
            *(column for column in carried if column != "feed_seqs"),
            "map_zip_with(coalesce(stored_seqs, map()), feed_seqs, (_, old, new) -> greatest(old, new)) AS feed_seqs",
            "previous_fetched_at",
        )
    )


def join_large_columns(
    changes: DataFrame, numbered: DataFrame, period: str, sizes: Sequence[int]
) -> DataFrame:
    """Whole stored rows from changed rows that hold ``STAND_INS``, dealt out by their table partition, ``period``.

    ``sizes`` are the partitions' numbers of records. A join would shuffle the bulk by number and then again by
    partition. With a window, both halves of a row meet in the task that writes it.
    """
    shares = math.ceil(max(sizes) / RECORDS_PER_TASK)
    cores = changes.sparkSession.sparkContext.defaultParallelism
    tasks = max(_TASKS_PER_SHARE * sum(sizes) // RECORDS_PER_TASK, cores)
    bulk = numbered.select(*STAND_INS, *aliased_columns(bulk=struct(_BULK)))
    halves = changes.unionByName(bulk, allowMissingColumns=True).select(
        "*",
        *aliased_columns(
            period=period,
            share=f"pmod(xxhash64(record_number DIV {_RUN_LENGTH}), {shares})",
        ),
    )
    met = halves.repartition(tasks, "period", "share").select(
        *changes.columns,
        *aliased_columns(
            own=f"any_value(bulk, true) {over(['record_number', 'period', 'share'])}"
        ),
    )
    return met.filter("id IS NOT NULL").select("*", "own.*").select(*STORED_ROW)


def build_updated_id_bitmap(matches: DataFrame) -> DataFrame:
    """The ids of the stored rows that writes update, as ``id_bits`` for each ``id_word`` of 64 consecutive ids."""
    words = matches.filter("is_update").groupBy(
        *aliased_columns(id_word="shiftright(stored_id, 6)")
    )
    return words.agg(
        *aliased_columns(id_bits="bit_or(shiftleft(1L, int(stored_id & 63)))")
    )


def can_broadcast(ids: DataFrame, batch: BatchProfile) -> bool:
    """Whether ``updated_ids`` may be broadcast. They can be few enough where the batch's keys are far too many."""
    return batch.is_small or ids.count() * _ID_WORD_BYTES <= MAX_BROADCAST_BYTES


def get_unchanged_rows(stored: DataFrame, ids: DataFrame) -> DataFrame:
    """The stored rows outside ``updated_ids``. They are found by id, which no skew in the key can unbalance."""
    return stored.join(
        ids,
        expr("shiftright(id, 6) = id_word AND getbit(id_bits, int(id & 63)) = 1"),
        "left_anti",
    )


def dry_run_upsert(
    observations: DataFrame, records: DataFrame, feeds: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """The changed and the unchanged rows after a load, for observations that are just a DataFrame."""
    stored = with_provenance(observations)
    numbered = number_writes(get_latest_writes(records, feeds))
    batch = profile_writes(numbered)
    matches = materialize(match_stored(stored, numbered, batch), "matches")
    kept = get_unchanged_rows(stored, batch.lookup(build_updated_id_bitmap(matches)))
    return build_changed_rows(numbered, matches, batch, last_id(observations)), kept
