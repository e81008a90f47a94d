"""End-to-end tests for the corpus pipeline and predefined queries. The toxic text and secret token are synthetic."""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from skyledger.llm import queries
from tests.builders import collect_sorted_tuples
from tests.llm.corpus import documents, replace_random_words, generate_text

TOKEN = "0123abcd" * 5


def write_tables(spark, output_dir, texts, doc_ids, toxic_ids):
    languages = [None if i % 10 == 9 else "north" for i in range(len(texts))]
    documents(spark, texts, doc_id=doc_ids, lang=languages).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    labels = [(doc_id, int(doc_id in toxic_ids)) for doc_id in doc_ids[::2]]
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return str(output_dir)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    clean = [generate_text(n, 20 + 3 * n) for n in range(99)] + [
        generate_text("long", 20_000)
    ]
    toxic = [f"{generate_text(-n, 30)} stupid idiot" for n in range(1, 41)]
    edge_cases = [
        f'{generate_text("key", 60)} token = "{TOKEN}"',
        clean[50],
        replace_random_words(clean[60], 0, 1),
        "καλή σας μέρα",
        "",
        None,
    ]
    texts = [*clean, *toxic, *edge_cases]
    input_dir = write_tables(
        spark, tmp_path, [*texts, clean[0]], [*range(len(texts)), 0], range(100, 140)
    )

    tokenizer = Tokenizer.from_file(
        str(queries.resolve_vocabulary_path("byte_bpe_50k.json"))
    )
    tokens_by_doc = {}
    for doc_id, _, piece, checksum in collect_sorted_tuples(
        corpus_pipeline.run(spark, input_dir), "doc_id", "start", "ids", "ids_crc32"
    ):
        assert zlib.crc32(piece) == checksum
        tokens_by_doc[doc_id] = (
            tokens_by_doc.get(doc_id, []) + np.frombuffer(piece, "<u4").tolist()
        )
    decoded_texts = {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    }
    assert decoded_texts == {
        **dict(enumerate(clean)),
        140: edge_cases[0].replace(TOKEN, "<redacted>"),
    }


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert (
        collect_sorted_tuples(
            corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], []))
        )
        == []
    )


def test_secret_report_lists_all_spans_and_hashes_pattern_matches(spark, tmp_path):
    input_dir = write_tables(
        spark, tmp_path, [f"token={TOKEN} pwd='Zx9#Qw7!'", None], [0, 1], []
    )
    pattern_spans = "assign:0:46,hex:6:46"
    assert collect_sorted_tuples(queries.secret_spans(spark, input_dir)) == [
        (
            0,
            1,
            0,
            1,
            hashlib.sha256(pattern_spans.encode()).hexdigest(),
            f"{pattern_spans},literal:52:60",
        ),
        (1, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
    ]


@pytest.mark.parametrize(
    ("query", "table", "right", "fold", "least"),
    [
        (queries.predicted_languages, "documents", "lang = lang_pred", (1, 3), 0.98),
        (queries.toxicity_scores, "labels", "toxic = predicted", (0, 5), 0.9),
    ],
)
def test_held_out_accuracy_on_realistic_documents(
    spark, data_dir, query, table, right, fold, least
):
    joined_df = query(spark, data_dir).join(
        queries.read_table(spark, data_dir, table), "doc_id"
    )
    rows = collect_sorted_tuples(joined_df, "doc_id", "held_out", right)
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % fold[1] == fold[0])
        for doc_id, held_out, _ in rows
    )
    assert (
        np.mean([is_correct for _, held_out, is_correct in rows if held_out]) >= least
    )
