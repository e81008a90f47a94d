"""Tests for the suffix array against brute-force search, and for the encoder against the SentencePiece library."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as formats

from skyledger.llm.queries import resolve_vocabulary_path
from skyledger.llm.sentence_pieces import PieceModel
from skyledger.llm.suffix_array import find_occurrences
from tests.llm.corpus import SYLLABLES, documents, generate_text, values

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  two  spaces ",
    "\n\ttab\r\n\x00",
    " " * 70,
    "=" * 99,
    "<s></s><0x41>",
    "梦想 😀🦜 ＡＢ é",
]


@pytest.fixture(scope="module")
def model_file():
    return resolve_vocabulary_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model(model_file):
    return PieceModel(model_file)


def altered(model_file, output_dir, mutate):
    model_proto = formats.ModelProto.FromString(model_file.read_bytes())
    mutate(model_proto)
    (output_dir / "altered.model").write_bytes(model_proto.SerializeToString())
    return output_dir / "altered.model"


def generate_random_piece_texts(processor, count):
    rng = random.Random(0)
    return [
        processor.decode(rng.choices(range(259, rng.choice([600, 32_000])), k=30))
        for _ in range(count)
    ]


@settings(database=None, deadline=None)
@given(
    st.lists(st.integers(0, 3), max_size=80),
    st.lists(st.lists(st.integers(1, 4), max_size=40), min_size=1),
)
def test_suffix_array_finds_every_occurrence(text, patterns):
    patterns.append([symbol or 1 for symbol in text[:40]])
    padded = np.array([pattern + [0] * (40 - len(pattern)) for pattern in patterns])
    expected = [
        (start, pattern_id)
        for start in range(len(text))
        for pattern_id, pattern in enumerate(patterns)
        if pattern and text[start : start + len(pattern)] == pattern
    ]
    assert sorted(zip(*find_occurrences(np.array(text, int), padded))) == expected


def test_bpe_ids_match_sentencepiece_and_round_trip(spark, model, model_file):
    processor = SentencePieceProcessor(model_file=str(model_file))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a" * 3000,
        *generate_random_piece_texts(processor, 2000),
    ]
    texts += [generate_text(0, 50_000, language) for language in SYLLABLES]
    docs_df = documents(spark, [*texts, None])
    assert values(docs_df, model.encode()) == [*processor.encode(texts), []]
    assert values(docs_df, model.decode(model.encode())) == [*texts, ""]


def test_unigram_ids_match_sentencepiece(spark, model_file, tmp_path):
    def convert_to_unigram_without_byte_fallback(model_proto):
        model_proto.trainer_spec.model_type, model_proto.trainer_spec.byte_fallback = (
            formats.TrainerSpec.UNIGRAM,
            False,
        )
        del model_proto.pieces[3:259]
        rng = random.Random(0)
        for piece in model_proto.pieces[3:]:
            piece.score = -rng.randrange(32, 128) / 8

    path = altered(model_file, tmp_path, convert_to_unigram_without_byte_fallback)
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_random_piece_texts(
            SentencePieceProcessor(model_file=str(model_file)), 300
        ),
    ]
    expected = SentencePieceProcessor(model_file=str(path)).encode(texts)
    assert values(documents(spark, texts), PieceModel(path).encode()) == expected


def test_round_trip_fails_only_for_literal_whitespace_marker(spark, model):
    results = values(
        documents(spark, ["a\u2581b", None, *EDGE_CASE_TEXTS]), model.encode_checked()
    )
    assert [row["round_trip"] for row in results] == [
        False,
        True,
        *[True] * len(EDGE_CASE_TEXTS),
    ]


def test_decode_handles_edge_case_ids_and_empty_input(spark, model):
    id_lists = [None, [], [1, 22557, 2], [22557, None, -1, 32_000], [3 + 0xFF]]
    ids_df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id int, ids array<int>"
    )
    assert values(ids_df, model.decode()) == ["", "", "Hello", "Hello" + " ⁇ " * 3, "�"]
    assert values(documents(spark, []), model.decode(model.encode())) == []


def test_rejects_models_with_user_defined_pieces(model_file, tmp_path):
    path = altered(
        model_file,
        tmp_path,
        lambda model_proto: model_proto.pieces.add(piece="<x>", type="USER_DEFINED"),
    )
    with pytest.raises(ValueError, match="no plain"):
        PieceModel(path)
