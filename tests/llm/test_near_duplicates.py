"""Tests for MinHash signatures, similarities and near-duplicate clusters against reference implementations."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from skyledger.llm.near_duplicates import NearDuplicateDetector
from skyledger.llm.prob_minhash import (
    iter_shingle_bags,
    compute_signatures,
    similarity,
    similarity_upper_bounds,
)
from tests.builders import collect_sorted_tuples
from tests.llm.corpus import documents, replace_random_words, generate_text


def weights(text: str) -> dict[tuple, float]:
    words = text.lower().split()
    counts = Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def probability_jaccard(x: dict, y: dict) -> float:
    pair_counts = Counter(
        (x.get(shingle, 0), y.get(shingle, 0)) for shingle in x.keys() | y.keys()
    )
    return sum(
        count
        / sum(
            other_count * max(a / weight_x, b / weight_y)
            for (a, b), other_count in pair_counts.items()
        )
        for (weight_x, weight_y), count in pair_counts.items()
        if weight_x and weight_y
    )


def brute_force_clusters(texts: list[str]) -> list[tuple[int, int]]:
    labels = list(range(len(texts)))
    for (i, x), (j, y) in combinations(enumerate(map(weights, texts)), 2):
        if (
            labels[i] != labels[j]
            and x.keys() & y.keys()
            and probability_jaccard(x, y) >= 0.8 - 1e-9
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return list(enumerate(labels))


def test_signatures_approximate_exact_similarity_and_upper_bounds_hold():
    base = generate_text(0, 80)
    phrase = generate_text(1, 8)
    texts = [
        base,
        replace_random_words(base, 0, 2),
        f"{base} {phrase}",
        f"{base} {f'{phrase} ' * 30}",
        phrase,
        "one",
        "",
    ]
    bags = list(iter_shingle_bags(pa.array(texts), 5))
    signatures = compute_signatures(pa.array(texts), 5, 2000)
    bounds = similarity_upper_bounds(bags)
    for i, j in combinations(range(len(texts)), 2):
        expected = probability_jaccard(weights(texts[i]), weights(texts[j]))
        assert similarity(bags[i], bags[j]) == pytest.approx(expected)
        assert (signatures[i] == signatures[j]).mean() == pytest.approx(
            expected, abs=0.04
        )
        assert bounds[i, j] >= expected - 1e-9
    assert (compute_signatures(pa.array(texts[3:4]), 5, 2000)[0] == signatures[3]).all()


def test_clusters_match_brute_force_for_chains_loose_groups_and_boilerplate(spark):
    chain = [generate_text("chain", 120)]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], step, 2))
    loose_group = [
        replace_random_words(generate_text("loose", 100), n, 5 - n // 30)
        for n in range(150)
    ]
    boilerplate = [
        f"{generate_text('footer', 60)} {generate_text(n, 4 + n)}" for n in range(40)
    ]
    # These two share 80 of 100 shingles, which puts them exactly at the similarity threshold.
    threshold_pair = [" ".join(map(str, range(84))), " ".join(map(str, range(104)))]
    texts = [
        *chain,
        *loose_group,
        *boilerplate,
        *threshold_pair,
        *[generate_text("hot", 50)] * 110,
    ]
    assert collect_sorted_tuples(
        NearDuplicateDetector(block_texts=16).classes(documents(spark, texts))
    ) == brute_force_clusters(texts)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    long_text = generate_text("long", 150_000)
    texts = [
        None,
        "",
        " \n",
        "Two words",
        "two  WORDS",
        long_text,
        replace_random_words(long_text, 0, 50),
        "same",
        "same",
        "a",
        "b",
        "x",
        "x",
    ]
    docs_df = documents(
        spark, texts, doc_id=[1, 2, 3, 4, 5, 6, 7, 8, 8, 9, 9, None, None]
    )
    deduplicated_df = NearDuplicateDetector().keep_one(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "row") == [
        (doc_id, "extra") for doc_id in (None, None, 1, 4, 6, 8, 9)
    ]


def test_empty_input_returns_no_clusters(spark):
    assert (
        collect_sorted_tuples(NearDuplicateDetector().classes(documents(spark, [])))
        == []
    )
