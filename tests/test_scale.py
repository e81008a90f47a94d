"""Tests for the physical plan properties that determine whether a job scales to very large tables."""

from __future__ import annotations

import re
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from skyledger.operators.hourly import aggregate_report_hours
from skyledger.operators.skew import skew_safe_join
from skyledger.plans import reports, steps
from skyledger.sources.folders import Folder
from skyledger.sources.scratch import ScratchFolder, spooled
from skyledger.sources.versioned import VersionedTable
from tests.builders import NOON, observations, collect_sorted_tuples


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def written_plans(plan_of, monkeypatch):
    """Capture the physical plan of every DataFrame written during the test."""
    plans, original_write = [], Folder.write

    def explain_and_write(folder, df, *partition_by, **options):
        plans.append(plan_of(df))
        original_write(folder, df, *partition_by, **options)

    monkeypatch.setattr(Folder, "write", explain_and_write)
    return plans


def get_shuffled_columns(physical_plan):
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", physical_plan)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_safe_join_splits_hot_key_unlike_plain_join(spark, settings, plan_of, how):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(50_000, numPartitions=8).selectExpr(
        "id", "if(id % 20 = 0, id, 0) AS key"
    )
    counts_df = skewed_df.groupBy("key").count().filter("count > 0")
    results, plans = [], []
    for joined_df in (
        skewed_df.join(counts_df, "key", how),
        skew_safe_join(skewed_df, counts_df, ["key"], how),
    ):
        sums_df = joined_df.groupBy("key").sum()
        results.append(sorted(sums_df.collect()))
        plans.append(plan_of(sums_df))
    assert results[0] == results[1]
    assert ["skew=true" in plan for plan in plans] == [False, True]


@pytest.mark.parametrize(
    "plan",
    [
        steps.nested_sections,
        steps.coerce_int,
        steps.default_location,
        steps.observed_at_fallback,
        steps.drop_untimed_hours,
    ],
)
def test_cleaning_rule_trace_does_not_shuffle_body_column(
    spark, data_dir, plan_of, plan
):
    shuffles = get_shuffled_columns(plan_of(plan(spark, data_dir)))
    assert shuffles and not any("body#" in columns for columns in shuffles)


def test_unique_rows_are_aggregated_before_shuffle(spark, data_dir, plan_of):
    physical_plan = plan_of(reports.hourly_means(spark, data_dir))
    assert (
        sum("temp_c#" in columns for columns in get_shuffled_columns(physical_plan))
        == 1
    )
    assert (
        physical_plan.count("IsNull(observed_at)")
        == physical_plan.count(", Partial")
        == 1
    )

    duplicates_df = observations(
        spark, [{"observed_at": NOON, "temp_c": temp_c} for temp_c in (1.0, 2.0)]
    )
    assert collect_sorted_tuples(
        aggregate_report_hours(duplicates_df), "readings", "temp_c"
    ) == [(1, 2)]


@pytest.mark.parametrize(("chosen", "used"), [(None, "ZSTD"), ("snappy", "SNAPPY")])
def test_table_and_landing_files_use_zstd_unless_codec_is_configured(
    spark, folder, request, chosen, used
):
    if chosen:
        spark.conf.set("spark.sql.parquet.compression.codec", chosen)
        request.addfinalizer(
            lambda: spark.conf.unset("spark.sql.parquet.compression.codec")
        )
    VersionedTable(folder / "table", {"id": "bigint"}, None, ["id"]).overwrite(
        spark.range(9)
    )
    (folder / "landing").append(spark.range(9))
    footers = [pq.read_metadata(path) for path in Path(folder.path).rglob("*.parquet")]
    assert sum(footer.num_rows for footer in footers) == 18
    assert {footer.row_group(0).column(0).compression for footer in footers} == {used}


def test_spooled_files_use_shared_scratch_dir_and_are_cleaned_up(spark):
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or Path(ScratchFolder(spark, "test").path).parent
    )
    with spooled(spark.range(3), "test") as df:
        files = [Path(urlparse(uri).path) for uri in df.inputFiles()]
        assert all(
            file.exists() and file.is_relative_to(urlparse(str(shared_dir)).path)
            for file in files
        )
    assert files and not any(file.exists() for file in files)
