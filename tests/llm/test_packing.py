"""Tests for histogram packing against worst-fit decreasing, and for packed sequences against the tokenizer."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skyledger.llm.packing import (
    assemble_sequences,
    tokenise_and_split,
    pack_pieces,
    plan_patterns,
)
from skyledger.llm.queries import resolve_vocabulary_path
from tests.builders import collect_dicts, collect_sorted_tuples
from tests.llm.corpus import documents, generate_text

CAPACITY, END, PAD = 100, 1, 50_256


@pytest.fixture(scope="module")
def vocabulary():
    return resolve_vocabulary_path("byte_bpe_50k.json")


def unpack_token_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


@settings(database=None, deadline=None)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 40)))
def test_packing_plan_matches_worst_fit_decreasing(histogram):
    pack_lengths = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        if pack_lengths and min(pack_lengths) + length <= 32:
            pack_lengths[pack_lengths.index(min(pack_lengths))] += length
        else:
            pack_lengths.append(length)
    patterns = plan_patterns(histogram, 32)
    planned_counts = Counter()
    for pattern in patterns:
        planned_counts.update(
            {length: repeats * pattern.count for length, repeats in pattern.runs}
        )
    assert planned_counts == histogram
    assert sorted(
        pattern.used for pattern in patterns for _ in range(pattern.count)
    ) == sorted(pack_lengths)


def test_sequences_contain_every_document_token_exactly_once(spark, vocabulary):
    rng = random.Random(0)
    fragments = [
        "a",
        "it",
        "'s",
        "'",
        " ",
        "  ",
        "\n",
        "\t",
        ".",
        ",",
        "é",
        " ",
        "　",
        "梦",
        "7",
        "<|endoftext|>",
    ]
    texts = [
        None,
        "",
        generate_text("long", 30_000),
        *["a short text"] * 300,
        *(generate_text(n, n % 70) for n in range(300)),
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(600)]
    packed_df = pack_pieces(
        tokenise_and_split(documents(spark, texts), vocabulary, CAPACITY, END), CAPACITY
    )
    sequences = {
        row["sequence_id"]: row
        for row in collect_dicts(assemble_sequences(packed_df, CAPACITY, PAD))
    }

    tokenizer = Tokenizer.from_file(str(vocabulary))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [END]
        for text in texts
    ]
    tokens_by_doc = defaultdict(list)
    for (
        doc_id,
        start,
        length,
        doc_tokens,
        _,
        sequence_id,
        offset,
    ) in collect_sorted_tuples(packed_df):
        assert (start, doc_tokens) == (
            len(tokens_by_doc[doc_id]),
            len(expected[doc_id]),
        )
        tokens_by_doc[doc_id] += unpack_token_ids(sequences[sequence_id]["ids"])[
            offset : offset + length
        ]
    assert list(tokens_by_doc.values()) == expected

    assert sorted(sequences) == list(range(len(sequences)))
    assert sum(map(len, expected)) > 0.99 * CAPACITY * len(sequences)
    for row in sequences.values():
        assert unpack_token_ids(row["ids"])[row["tokens"] :] == [PAD] * (
            CAPACITY - row["tokens"]
        )


def test_packs_null_and_duplicate_ids_and_does_not_pad_power_of_two_length(
    spark, vocabulary
):
    docs_df = documents(spark, ["a", "a", "b", "c"], doc_id=[1, 1, 1, None])
    packed_df = pack_pieces(
        tokenise_and_split(docs_df, vocabulary, CAPACITY, END), CAPACITY
    )
    assert collect_sorted_tuples(packed_df, "doc_id") == [(None,), (1,), (1,), (1,)]
    assert collect_sorted_tuples(packed_df, "sequence_id", "offset") == [
        (0, 0),
        (0, 2),
        (0, 4),
        (0, 6),
    ]
    assert collect_sorted_tuples(
        assemble_sequences(packed_df, CAPACITY, PAD), "length(ids) / 4"
    ) == [(8,)]


def test_empty_input_returns_no_pieces_and_invalid_input_raises(spark, vocabulary):
    assert (
        collect_sorted_tuples(
            pack_pieces(
                tokenise_and_split(documents(spark, []), vocabulary, CAPACITY, END),
                CAPACITY,
            )
        )
        == []
    )
    with pytest.raises(ValueError, match="1 to 100 tokens"):
        pack_pieces(
            spark.sql("SELECT 1 AS doc_id, 0 AS start, 101 AS length"), CAPACITY
        )
    with pytest.raises(ValueError, match="byte-level"):
        tokenise_and_split(
            documents(spark, []),
            resolve_vocabulary_path("word_bpe_49k.json"),
            CAPACITY,
            END,
        )
