"""Tests comparing the HNSW and bit-sliced vector indexes with brute-force search."""

from __future__ import annotations

import math

import numpy as np
import pytest

from skyledger.llm import bit_slices, hnsw
from skyledger.llm.queries import exact_top_scores
from skyledger.llm.queries_sql import EXACT_TOP_SCORES
from tests.builders import collect_sorted_tuples
from tests.comparison import assert_tables_equal, run_sql
from tests.llm.corpus import embeddings

INVALID_VECTORS = [
    (900, None),
    (901, [1.0, None]),
    (902, [math.nan, 1.0]),
    (903, [-math.inf, 1.0]),
    (None, [1.0, 1.0]),
]


def brute_force_knn(vectors: np.ndarray, query_ids: range, k: int) -> list[tuple]:
    hits = []
    for query_id in query_ids:
        scores = vectors @ vectors[query_id]
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ]
        hits += [
            (query_id, rank, vec_id, scores[vec_id].item())
            for rank, vec_id in enumerate(ranked_ids[:k], 1)
        ]
    return hits


def test_hnsw_reaches_90_percent_recall_with_exact_scores(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(6000, 48)) * rng.lognormal(0, 0.2, (6000, 1))).astype(
        np.float32
    )
    vectors[::3] = vectors[0]
    embeddings_df = embeddings(spark, enumerate(vectors.tolist()))
    actual = collect_sorted_tuples(
        hnsw.find_nearest_neighbours(
            hnsw.build_index(embeddings_df),
            embeddings_df.filter("vec_id % 50 = 0"),
            k=20,
            beam=60,
        )
    )

    expected = brute_force_knn(vectors.astype(float), range(0, 6000, 50), 20)
    assert len(actual) == len({hit[::2] for hit in actual}) == len(expected)
    assert len(
        {hit[::2] for hit in actual} & {hit[::2] for hit in expected}
    ) >= 0.9 * len(expected)
    exact_scores = [
        vectors[query_id].astype(float) @ vectors[vec_id].astype(float)
        for query_id, _, vec_id, _ in actual
    ]
    assert [hit[3] for hit in actual] == pytest.approx(exact_scores, rel=1e-12)


def test_hnsw_handles_edge_case_vectors_ties_and_fewer_than_k_candidates(spark):
    valid_vectors = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (3, [2.0]),
        (2, [2.0, 0.0]),
        (4, [-1.0, 3.0]),
    ]
    embeddings_df = embeddings(
        spark, [*valid_vectors, *INVALID_VECTORS, (904, [0.0, 0.0]), (905, [])]
    )
    result_df = hnsw.find_nearest_neighbours(
        hnsw.build_index(embeddings_df, shard_rows=2),
        embeddings_df.filter("vec_id NOT IN (2, 3, 4)"),
        k=20,
    )
    assert collect_sorted_tuples(result_df) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1.0),
    ]


def test_bit_slices_match_brute_force_across_shards_blocks_and_ties(spark):
    rng = np.random.default_rng(2)
    vectors = np.vstack(
        [rng.normal(size=(400, 12)), rng.integers(-1, 2, (300, 12)) / 256]
    ).astype(np.float32)
    vectors[::3], vectors[50] = vectors[0], 0
    quantised_df = bit_slices.quantise_vectors(
        embeddings(
            spark,
            [*enumerate(vectors.tolist()), (7, vectors[7].tolist()), *INVALID_VECTORS],
        )
    )
    result_df = bit_slices.search_top_k(
        bit_slices.build_index(quantised_df, 250),
        quantised_df.filter("vec_id % 10 = 0"),
        5,
        block_rows=30,
    )
    assert collect_sorted_tuples(result_df) == brute_force_knn(
        np.floor(vectors.astype(float) * 256).astype(int), range(0, 700, 10), 5
    )


def test_bit_slices_are_exact_beyond_double_precision(spark):
    quantised_df = bit_slices.quantise_vectors(
        embeddings(
            spark, enumerate([[2.0**22, 1 / 256], [2.0**22], [2.0**22, 1 / 256], []])
        )
    )
    result_df = bit_slices.search_top_k(
        bit_slices.build_index(quantised_df), quantised_df.filter("vec_id = 0"), 5
    )
    assert collect_sorted_tuples(result_df) == [
        (0, 1, 2, 2**60 + 1),
        (0, 2, 1, 2**60),
        (0, 3, 3, 0),
    ]


def test_exact_top_scores_match_sql_on_realistic_and_edge_case_vectors(
    spark, data_dir, tmp_path
):
    edge_case_vectors = [
        (0, [0.5, -0.001]),
        (1, [0.5]),
        (2, [0.5, 0.0]),
        (50, []),
        (51, [0.0, 0.0]),
        *INVALID_VECTORS,
    ]
    embeddings(spark, edge_case_vectors).write.parquet(f"{tmp_path}/embeddings.parquet")
    for input_dir in (data_dir, str(tmp_path)):
        assert_tables_equal(
            exact_top_scores(spark, input_dir).toArrow(),
            run_sql(EXACT_TOP_SCORES, input_dir),
        )


def test_empty_index_returns_no_results(spark):
    empty_df = embeddings(spark, [])
    query_df = embeddings(spark, [(0, [1.0])])
    assert (
        collect_sorted_tuples(
            hnsw.find_nearest_neighbours(hnsw.build_index(empty_df), query_df, k=3)
        )
        == []
    )
    quantised_df = bit_slices.quantise_vectors(empty_df)
    assert (
        collect_sorted_tuples(
            bit_slices.search_top_k(
                bit_slices.build_index(quantised_df), quantised_df, k=3
            )
        )
        == []
    )
