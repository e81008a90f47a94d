"""Tests comparing skew-resistant operators with brute force, using small blocks to exercise every block boundary."""

from __future__ import annotations

import itertools
import math
import random
from datetime import timedelta

import pytest
from pyspark import TaskContext

from skyledger.operators import skew
from skyledger.operators.asof import join_as_of
from skyledger.operators.components import connected_components
from skyledger.operators.neighbours import find_nearest_neighbours
from skyledger.operators.ordering import number_rows, top_n_per_group
from skyledger.operators.quantiles import compute_exact_quantiles, build_histogram
from skyledger.operators.runs import Runs
from tests.builders import NOON, make_dataframe, collect_sorted_tuples


def make_dataframe_from_tuples(spark, rows, **schema):
    return make_dataframe(spark, schema, (dict(zip(schema, row)) for row in rows))


@pytest.mark.parametrize(
    ("block_bits", "max_step", "min_rows"),
    [(0, None, 1), (3, None, 1), (4, 3, 4), (20, 2, 2)],
)
def test_collapses_consecutive_rows_into_runs(
    spark, monkeypatch, block_bits, max_step, min_rows
):
    rng = random.Random(block_bits)
    rows, expected = [], []
    for key, length in (("long", 350), ("short", 300)):
        runs = []
        for position in sorted(rng.sample(range(-300, 300), length)):
            value = rng.choice([1, 1, 1, 1, 1, 2, None])
            rows.append((key, position, value))
            if (
                not runs
                or runs[-1][0] != value
                or position - runs[-1][1][-1] > (max_step or math.inf)
            ):
                runs.append((value, []))
            runs[-1][1].append(position)
        next_starts = [positions[0] for _, positions in runs[1:]] + [None]
        expected += [
            (
                key,
                run_number,
                positions[0],
                positions[-1],
                len(positions),
                next_start,
                value,
            )
            for run_number, ((value, positions), next_start) in enumerate(
                zip(runs, next_starts), 1
            )
            if len(positions) >= min_rows
        ]
    series_df = make_dataframe_from_tuples(
        spark, rows, key="string", position="bigint", value="int"
    )
    monkeypatch.setattr(skew, "LARGE_GROUP_ROWS", 300)
    result_df = Runs(
        ["key"], "position", ["value"], block_bits, max_step=max_step, min_rows=min_rows
    ).collapse(series_df)
    assert collect_sorted_tuples(result_df) == expected


@pytest.mark.parametrize("band_width", [0.01, 3, 1000])
def test_quantiles(spark, band_width):
    rng = random.Random(1)
    groups = {
        size: sorted(rng.randint(-40, 40) / 4 for _ in range(size))
        for size in (1, 2, 3, 20, 21, 500)
    }
    df = make_dataframe_from_tuples(
        spark,
        ((key, value) for key in groups for value in [*groups[key], None]),
        key="int",
        x="double",
    )
    percentiles = {"low": 1, "median": 50, "high": 95, "top": 100}
    result_df = compute_exact_quantiles(
        build_histogram(df, ["key"], "x"), ["key"], percentiles, band_width
    )
    assert collect_sorted_tuples(result_df) == [
        (
            size,
            size,
            *(
                values[math.ceil(size * percentile / 100) - 1]
                for percentile in percentiles.values()
            ),
        )
        for size, values in groups.items()
    ]


@pytest.mark.parametrize("block_seconds", [1, 7, 3600])
def test_as_of_join(spark, block_seconds):
    rng = random.Random(2)

    def generate_events(keys):
        return [
            (n, rng.choice(keys), NOON + timedelta(seconds=rng.randrange(200) / 2))
            for n in range(150)
        ]

    facts = generate_events("aaab")
    probes = generate_events("abc")
    schema = {"id": "int", "key": "string", "at": "timestamp"}
    facts_df = make_dataframe_from_tuples(spark, facts, **schema).selectExpr(
        "key", "at", "struct(at, id) AS fact"
    )
    joined_df = join_as_of(
        make_dataframe_from_tuples(spark, probes, **schema),
        facts_df,
        "key",
        block_seconds,
    )
    assert collect_sorted_tuples(joined_df, "id", "fact.id") == [
        (
            probe_id,
            max(
                (
                    (ts, fact_id)
                    for fact_id, key, ts in facts
                    if key == probe_key and ts <= probe_ts
                ),
                default=(0, None),
            )[1],
        )
        for probe_id, probe_key, probe_ts in probes
    ]


@pytest.mark.parametrize("edges_per_task", [12, 10_000])
def test_connected_components_of_long_chain_star_and_disjoint_pairs(
    spark, edges_per_task
):
    nodes = random.Random(3).sample(range(-5000, 5000), 420)
    chain = nodes[:300]
    star = [9999, *nodes[300:400]]
    pairs = list(itertools.batched(nodes[400:], 2))
    edges = [
        *itertools.pairwise(chain),
        *((node, 9999) for node in star),
        *pairs,
        *pairs,
    ]
    labels_df = connected_components(
        make_dataframe_from_tuples(spark, edges, source="bigint", target="bigint"),
        edges_per_task,
    )
    components = collect_sorted_tuples(
        labels_df.groupBy("component").agg({"node": "collect_list"}).drop("component")
    )
    assert sorted(sorted(members) for (members,) in components) == sorted(
        map(sorted, [chain, star, *pairs])
    )


def test_nearest_neighbours_in_dense_sparse_polar_and_antimeridian_regions(spark):
    rng = random.Random(4)

    def generate_cluster(lat, lon, stddev, count):
        offsets = ((rng.gauss(0, stddev), rng.gauss(0, stddev)) for _ in range(count))
        return [
            (min(90, lat + dlat), (lon + dlon + 180) % 360 - 180)
            for dlat, dlon in offsets
        ]

    points = (
        generate_cluster(0, 0, 0.0001, 80)
        + generate_cluster(0, 0, 2, 80)
        + generate_cluster(40, 180, 0.5, 40)
        + generate_cluster(20, 20, 20, 40)
    )
    points += [(0.3, 0.3)] * 30 + [(90, lon) for lon in range(0, 180, 30)]
    points += [(89.7, lon) for lon in range(-180, 180, 50)]
    points += [
        (-30, 180),
        (-30, -180),
        *itertools.product((50, 50.25, 50.5), (8, 8.25, 8.5)),
    ]
    points_by_name = {
        f"p{point_id}": point
        for point_id, point in zip(rng.sample(range(1000), len(points)), points)
    }

    def great_circle_km(*pair):
        angles = [map(math.radians, point) for point in pair]
        unit_vectors = [
            (
                math.cos(lat) * math.cos(lon),
                math.cos(lat) * math.sin(lon),
                math.sin(lat),
            )
            for lat, lon in angles
        ]
        return 2 * 6371 * math.asin(min(1, math.dist(*unit_vectors) / 2))

    expected = []
    for name, point in sorted(points_by_name.items()):
        candidates = sorted(
            (round(great_circle_km(point, points_by_name[other]), 6), other)
            for other in points_by_name
            if other != name
        )
        nearest = enumerate(candidates[:3], 1)
        expected += [
            (name, rank, other, pytest.approx(km, abs=1e-6))
            for rank, (km, other) in nearest
            if km <= 100
        ]
    rows = ((name, *map(float, point)) for name, point in points_by_name.items())
    locations_df = make_dataframe_from_tuples(
        spark, rows, location_name="string", lat="double", lon="double"
    )
    assert (
        collect_sorted_tuples(find_nearest_neighbours(locations_df, 3, 100)) == expected
    )


@pytest.mark.parametrize("count", [3, 1500])
def test_top_n_per_group(spark, count):
    df = spark.range(5000).selectExpr("id", "least(id % 5, 1) AS key")
    expected = [
        n
        for key in (0, 1)
        for n in [n for n in range(5000) if min(n % 5, 1) == key][-count:]
    ]
    assert collect_sorted_tuples(
        top_n_per_group(df, ["key"], "id DESC", count, "place"), "id"
    ) == [(n,) for n in sorted(expected)]


def test_row_numbers_are_correct_after_task_retries(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError("stopped for the test")

    df = spark.range(3000).selectExpr("id", "least(id % 7, 2) AS tie")
    numbered_df = number_rows(
        df.mapInArrow(fail_first_attempt, df.schema), ["tie", "id"], "position"
    )
    expected = sorted(range(3000), key=lambda row_id: (min(row_id % 7, 2), row_id))
    assert collect_sorted_tuples(numbered_df, "position", "id") == list(
        enumerate(expected, 1)
    )


def test_row_numbers_are_consecutive_across_range_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df = number_rows(
        spark.range(3000).selectExpr("-id AS key"), ["key"], "position"
    )
    assert set(collect_sorted_tuples(numbered_df, "position - key")) == {(3000,)}
