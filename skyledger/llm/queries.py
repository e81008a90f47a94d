"""Predefined queries over a directory containing ``documents``, ``labels`` and ``embeddings`` as ``NAME.parquet``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from skyledger.functions.sql import aliased_columns
from skyledger.llm import bit_slices, hnsw
from skyledger.llm.language_id import fit_language_model
from skyledger.llm.near_duplicates import NearDuplicateDetector
from skyledger.llm.packing import tokenise_and_split, pack_pieces
from skyledger.llm.secret_scan import KINDS, SECRET_PATTERNS, find_secrets
from skyledger.llm.sentence_pieces import PieceModel
from skyledger.llm.surrogates import pseudonymise
from skyledger.llm.toxicity import THRESHOLD, fit_toxicity_model

SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT = 1

# Spark redacts settings with "secret" in the name from its logs. If unset, anyone can recompute the surrogates.
SURROGATE_KEY_SETTING = "spark.skyledger.surrogates.secret"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_vocabulary_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours by inner product for every 20th vector, excluding itself."""
    vectors = read_table(spark, data_dir, "embeddings")
    return hnsw.find_nearest_neighbours(
        hnsw.build_index(vectors), vectors.filter("vec_id % 20 = 0"), k=20
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogates, returning the text and the replaced entities."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pseudonymised = pseudonymise(docs, spark.conf.get(SURROGATE_KEY_SETTING, ""))
    return pseudonymised.select(
        "*", *aliased_columns(n_entities="bigint(size(entities))")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out the labels of a fifth of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score().alias("score")
    )
    return scored.select("*", *aliased_columns(predicted=f"int(score >= {THRESHOLD})"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per secret pattern, a digest of those spans, and the spans of all findings.

    A pattern's span covers the full match, so for an assignment it includes the variable name.
    """

    def format_spans(findings_expr: str) -> str:
        kind_order = f"find_in_set(found.kind, '{','.join(KINDS)}') AS place"
        span = f"struct(found.match_start AS start, {kind_order}, found.end AS end, found.kind AS kind)"
        spans = f"sort_array(transform({findings_expr}, found -> {span}))"
        return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    scanned = read_table(spark, data_dir, "documents").select(
        "doc_id", find_secrets().alias("findings")
    )
    counts = {
        f"n_{kind}": f"bigint(size(filter(findings, found -> found.kind = '{kind}')))"
        for kind in SECRET_PATTERNS
    }
    pattern_spans = format_spans("filter(findings, found -> found.kind != 'literal')")
    return scanned.select(
        "doc_id",
        *aliased_columns(
            **counts,
            base_sha256=f"sha2({pattern_spans}, 256)",
            spans=format_spans("findings"),
        ),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's closest language and flag outliers, holding out a third of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, 3)
    prediction = fit_language_model(docs.filter(~held_out)).classify().alias("verdict")
    return docs.select("doc_id", held_out.alias("held_out"), prediction).select(
        "doc_id", "held_out", "verdict.*"
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the minimum id in its class of exact and near-duplicates."""
    return NearDuplicateDetector().classes(read_table(spark, data_dir, "documents"))


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check whether the text round-trips."""
    model = PieceModel(resolve_vocabulary_path("piece_bpe_32k.model"))
    docs = read_table(spark, data_dir, "documents")
    encoded = docs.select("doc_id", model.encode_checked().alias("encoded"))
    return encoded.selectExpr(
        "doc_id",
        "encoded.ids",
        "bigint(size(encoded.ids)) AS n_tokens",
        "encoded.round_trip",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    pieces = checksummed_pieces(read_table(spark, data_dir, "documents"))
    return pack_pieces(pieces.drop("ids"), SEQUENCE_LENGTH)


def exact_top_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 other vectors by inner product for every 50th vector, after quantising to steps of 1/256."""
    vectors = bit_slices.quantise_vectors(read_table(spark, data_dir, "embeddings"))
    return bit_slices.search_top_k(
        bit_slices.build_index(vectors), vectors.filter("vec_id % 50 = 0"), k=5
    )


def checksummed_pieces(docs: DataFrame) -> DataFrame:
    """Split documents into pieces of at most ``SEQUENCE_LENGTH`` byte-level BPE ids, each with a CRC-32 checksum."""
    pieces = tokenise_and_split(
        docs,
        resolve_vocabulary_path("byte_bpe_50k.json"),
        SEQUENCE_LENGTH,
        END_OF_DOCUMENT,
    )
    return pieces.selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens", "ids"
    )


def _in_fold(fold: int, num_folds: int) -> Column:
    return expr(f"nvl(crc32(string(doc_id)) % {num_folds} = {fold}, false)")
