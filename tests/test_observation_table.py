"""Tests for upsert semantics and the observation table's storage guarantees."""

from __future__ import annotations

import random
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest
from skyledger.operators import upsert
from skyledger.runtime import run_concurrently
from skyledger.schema import RECORD_SCHEMA
from skyledger.sources.folders import Folder
from skyledger.sources.observation_table import (
    MAX_WRITE_ATTEMPTS,
    ConstraintViolationError,
    LoadReport,
    ObservationTable,
)
from skyledger.sources.versioned import VersionedTable
from tests.builders import (
    HOUR,
    NOON,
    make_dataframe,
    observations,
    collect_sorted_tuples,
)

DAY = timedelta(days=1)


def record(seq, name="A", observed_at=NOON, feed="test", **values):
    key_fields = {
        "feed": feed,
        "seq": seq,
        "pos": 0,
        "location_name": name,
        "observed_at": observed_at,
    }
    return {**key_fields, "fetched_at": NOON, **values}


def load(table, *records, **options):
    df = make_dataframe(
        table.storage.folder.spark,
        {"feed": "string", "seq": "bigint", "pos": "int", **RECORD_SCHEMA},
        records,
    )
    return table.load(
        df, sorted({row["feed"] for row in records} or {"test"}), **options
    )


def test_last_write_wins_and_null_observed_at_never_conflicts(table):
    report = load(
        table,
        record(0, temp_c=20.0),
        record(1, fetched_at=NOON - HOUR),
        record(2, observed_at=None, temp_c=21.0),
        record(3, observed_at=None, temp_c=21.0),
        record(2**62, "a", temp_c=22.0),
    )
    assert report == LoadReport(processed=5, inserted=4, updated=0)
    assert collect_sorted_tuples(
        table.read(), "id", "location_name", "fetched_at", "temp_c"
    ) == [
        (1, "A", NOON - HOUR, None),
        (2, "A", NOON, 21),
        (3, "A", NOON, 21),
        (4, "a", NOON, 22),
    ]


@pytest.mark.parametrize("broadcast_bytes", [upsert.MAX_BROADCAST_BYTES, 0])
def test_out_of_order_batches_match_sequential_upserts(
    table, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(upsert, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(broadcast_bytes)
    timestamps = [None, NOON, NOON + HOUR, NOON - 40 * DAY]
    records = [
        record(seq, rng.choice("AAB "), rng.choice(timestamps), temp_c=float(seq))
        for seq in range(60)
    ]
    expected = {
        (row["location_name"], row["observed_at"] or row["seq"]): row["temp_c"]
        for row in records
    }

    rng.shuffle(records)
    previous_keys = set()
    for batch in (records[:25], records[20:45], records[40:] + records[:5]):
        load(table, *batch)
        current_keys = set(
            collect_sorted_tuples(table.read(), "id", "location_name", "observed_at")
        )
        assert previous_keys <= current_keys
        previous_keys = current_keys
    assert [
        temp_c for (temp_c,) in collect_sorted_tuples(table.read(), "temp_c")
    ] == sorted(expected.values())
    assert len({row_id for row_id, _, _ in previous_keys}) == len(expected)


def test_load_is_idempotent_even_after_overwrite_by_another_feed(table):
    first_batch = [record(5, temp_c=1.0), record(6, observed_at=None)]
    load(table, *first_batch)
    assert load(table, record(1, feed="other", temp_c=2.0)) == LoadReport(1, 0, 1)
    assert load(table, *first_batch) == LoadReport(2, skipped=2)
    assert table.storage.snapshot().version == 2
    assert collect_sorted_tuples(table.read(), "id", "temp_c") == [(1, 2), (2, None)]


def test_load_does_not_affect_other_partitions_or_active_readers(spark, table):
    load(table, record(1, temp_c=1.0), record(2, observed_at=NOON + DAY, temp_c=1.0))
    snapshot_df = table.read()
    load(table, record(3, temp_c=2.0))

    assert table.storage.snapshot().period_versions == {
        "2026-03-01": 2,
        "2026-03-02": 1,
    }
    assert table.storage.superseded_folders() == [
        f"{table.storage.folder.path}/version=00000001/period=2026-03-01"
    ]
    assert collect_sorted_tuples(snapshot_df, "temp_c") == [(1,), (1,)]
    assert collect_sorted_tuples(
        spark.table(table.name).drop("period")
    ) == collect_sorted_tuples(table.read())


def test_load_rewrites_only_affected_hourly_partitions(spark, table):
    hourly_table = ObservationTable(table.storage.folder, table.name, period_hours=1)
    load(hourly_table, record(1, observed_at=NOON - 3 * HOUR), record(2))
    load(hourly_table, record(3, observed_at=NOON + HOUR / 2))
    assert hourly_table.storage.snapshot().period_versions == {
        "2026-03-01T09": 1,
        "2026-03-01T12": 2,
    }
    assert spark.table(table.name).filter("period = '2026-03-01T12'").count() == 2


def test_empty_load_does_not_create_table(spark, table):
    assert load(table) == LoadReport(0, 0, 0)
    assert not table.storage.folder.exists()
    assert not spark.catalog.tableExists(table.name)


@pytest.mark.parametrize(
    "broken", [record(2, name=None), record(2, observed_at=None, fetched_at=None)]
)
def test_required_columns_are_enforced(table, broken):
    with pytest.raises(ConstraintViolationError):
        load(table, record(1), broken)
    assert table.read().isEmpty()


def test_seed_rows_keep_their_ids_and_are_loaded_only_once(spark, table):
    seed_df = observations(
        spark,
        [{"id": 70, "observed_at": NOON}, {"id": 90, "observed_at": NOON - 60 * DAY}],
    )
    load(
        ObservationTable(table.storage.folder, table.name, 7, seed_df),
        record(1, temp_c=5.0),
    )
    reopened_table = ObservationTable(table.storage.folder, table.name, 1, seed_df)
    load(reopened_table, record(2, "B"))

    assert reopened_table.storage.period_hours == 7
    assert collect_sorted_tuples(reopened_table.read(), "least(id, 91)", "temp_c") == [
        (70, 5),
        (90, None),
        (91, None),
    ]


def test_interrupted_load_keeps_committed_batches_and_can_resume(table, monkeypatch):
    records = [record(day, observed_at=NOON + day * DAY) for day in range(3)]
    original_write_note = Folder.write_note

    def fail_after_first_commit(staging_folder, name, text):
        if table.storage.snapshot().version:
            raise InterruptedError
        original_write_note(staging_folder, name, text)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "write_note", fail_after_first_commit)
        load(table, *records, periods_per_write=2)
    assert collect_sorted_tuples(table.read(), "id") == [(1,), (2,)]
    assert [path.name for path in Path(table.storage.folder.path).iterdir()] == [
        "version=00000001"
    ]

    assert load(table, *records, periods_per_write=2) == LoadReport(
        3, inserted=1, skipped=2
    )
    assert collect_sorted_tuples(table.read(), "observed_at") == [
        (NOON,),
        (NOON + DAY,),
        (NOON + 2 * DAY,),
    ]


def test_load_retries_merge_after_commit_conflict(table, monkeypatch):
    original_rename_to = Folder.rename_to

    def rename_after_concurrent_commit(staging_folder, target):
        monkeypatch.setattr(Folder, "rename_to", original_rename_to)
        load(
            table,
            record(1, feed="rival", temp_c=1.0),
            record(2, "B", feed="rival", temp_c=1.0),
        )
        original_rename_to(staging_folder, target)

    monkeypatch.setattr(Folder, "rename_to", rename_after_concurrent_commit)
    assert load(table, record(1, temp_c=2.0), record(2, "C", temp_c=2.0)) == LoadReport(
        2, 1, 1
    )
    assert collect_sorted_tuples(table.read(), "id", "location_name", "temp_c") == [
        (1, "A", 2),
        (2, "B", 1),
        (4, "C", 2),
    ]
    assert not list(Path(table.storage.folder.path).rglob("_draft*"))


def test_concurrent_loads_do_not_lose_rows_or_duplicate_keys(spark, table):
    run_concurrently(
        *(
            partial(load, table, record(1, feed=feed), record(2, feed, feed=feed))
            for feed in "xyz"
        )
    )
    rows = collect_sorted_tuples(spark.table(table.name), "location_name", "id")
    assert [name for name, _ in rows] == ["A", "x", "y", "z"]
    assert len({row_id for _, row_id in rows}) == 4


def test_load_rejects_name_registered_to_another_table(folder, table):
    table.register()
    conflicting_table = ObservationTable(folder / "elsewhere", table.name)
    with pytest.raises(ValueError, match="exists already"):
        load(conflicting_table, record(1))
    assert conflicting_table.read().isEmpty()


def test_stale_writer_cannot_reuse_archived_version_number(spark, folder):
    versioned_table = VersionedTable(folder / "table", {"id": "bigint"}, None, ["id"])
    stale_snapshot = versioned_table.snapshot()
    for row_count in (1, 2):
        versioned_table.overwrite(spark.range(row_count))
    [superseded_path] = versioned_table.superseded_folders()
    Path(superseded_path).rename(Path(folder.path, "archived"))
    with pytest.raises(FileExistsError):
        versioned_table.replace(stale_snapshot, spark.range(3))
    assert versioned_table.read().count() == 2


def test_merge_can_empty_a_partition(spark, folder):
    schema = {"at": "timestamp", "value": "int"}
    versioned_table = VersionedTable(folder / "table", schema, "at", ["at"])
    versioned_table.overwrite(
        make_dataframe(
            spark, schema, [{"at": NOON, "value": 1}, {"at": NOON + DAY, "value": 2}]
        )
    )
    delete_keys_df = make_dataframe(spark, {"at": "timestamp"}, [{"at": NOON}])
    versioned_table.merge(
        make_dataframe(spark, schema, []),
        delete_keys_df,
        versioned_table.periods_in(delete_keys_df),
    )
    assert collect_sorted_tuples(versioned_table.read()) == [(NOON + DAY, 2)]


def test_load_fails_after_max_write_attempts(table, monkeypatch):
    attempts = []

    def raise_commit_conflict(*args, **options):
        attempts.append(args)
        raise FileExistsError

    monkeypatch.setattr(VersionedTable, "replace", raise_commit_conflict)
    with pytest.raises(FileExistsError):
        load(table, record(1))
    assert len(attempts) == MAX_WRITE_ATTEMPTS


def test_snapshot_py4j_call_count_is_independent_of_version_count(
    spark, table, monkeypatch
):
    load(table, record(1))
    root = Path(table.storage.folder.path)
    client = spark.sparkContext._gateway._gateway_client
    calls = []
    metadata_json = (root / "version=00000001/_note.json").read_text()
    send = client.send_command
    monkeypatch.setattr(
        client,
        "send_command",
        lambda command, **kwargs: calls.append(command[0]) or send(command, **kwargs),
    )
    call_counts = []
    for versions in (range(2, 6), range(6, 5001)):
        for version in versions:
            (root / f"version={version:08d}").mkdir()
            (root / f"version={version:08d}/_note.json").write_text(metadata_json)
        calls.clear()
        assert table.storage.snapshot().version == versions[-1]
        call_counts.append(calls.count("c"))
    assert call_counts[0] == call_counts[1] > 0
