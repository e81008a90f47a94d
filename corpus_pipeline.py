"""Build training sequences from raw documents: filter by language and toxicity, deduplicate, redact secrets, pack.

Each stage takes the Spark session, the previous stage's output, and the data directory. Every stage except the last
preserves its input columns, including any extra ones. Empty input produces empty output in every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from skyledger.llm.language_id import fit_language_model
from skyledger.llm.near_duplicates import NearDuplicateDetector
from skyledger.llm.packing import pack_pieces
from skyledger.llm.queries import SEQUENCE_LENGTH, checksummed_pieces, read_table
from skyledger.llm.secret_scan import redact_secrets
from skyledger.llm.toxicity import THRESHOLD, fit_toxicity_model
from skyledger.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the languages in the ``lang`` column.

    A null or incorrect ``lang`` alone does not drop a document. Duplicate rows are all kept or all dropped.
    """
    return docs.filter(~fit_language_model(docs).classify()["rejected"])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as more likely toxic than not by a model trained on the ``labels`` table.

    Null and empty texts get the lowest score. If there are no toxic labels, all documents are kept.
    """
    return docs.filter(
        fit_toxicity_model(docs, read_table(spark, sf_dir, "labels")).score()
        < THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest ID. Rows with a null ID are always kept.

    Null, empty and blank texts are treated as duplicates of each other.
    """
    return NearDuplicateDetector().keep_one(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets with a placeholder and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    return docs.withColumn("text", redact_secrets()).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its IDs and position in a sequence. Null text is treated as empty."""
    return pack_pieces(checksummed_pieces(docs), SEQUENCE_LENGTH)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("secret_scan", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
