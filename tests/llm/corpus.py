"""Helpers for building small test corpora. All words, names, numbers and credentials in them are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "north": "th ing er an wh ou st ly ed sh ea nd".split(),
    "south": "ción ra do ue os ll mi ga ja ez bo ñ".split(),
    "east": "ско ва ни ли ет пр го да жи ре бы ть".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row digest score rank start length offset place bucket kind identity ids runs shard block directory file "
    "notices piece toxic entities sequence_id _key_hash"
).split()


def generate_text(seed: object, words: int, language: str = "north") -> str:
    """Generate the given number of random words in one of the synthetic languages."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(words)
    )


def replace_random_words(text: str, seed: object, num_replacements: int) -> str:
    """Replace randomly chosen words in the text with "one" or "two"."""
    rng = random.Random(str(seed))
    words = text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = rng.choice(["one", "two"])
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns named after the operators' internal columns to expose name collisions."""
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def documents(
    spark: SparkSession, texts: Iterable[str | None], **columns: Iterable
) -> DataFrame:
    """Build a documents DataFrame with conflicting extra columns. Ids are sequential from 0 unless provided."""
    texts = list(texts)
    ids = pa.array(columns.pop("doc_id", range(len(texts))), pa.int64())
    string_columns = {
        name: pa.array(list(values), pa.string())
        for name, values in {"text": texts, **columns}.items()
    }
    return with_conflicting_columns(
        spark.createDataFrame(pa.table({"doc_id": ids, **string_columns}))
    )


def embeddings(
    spark: SparkSession, rows: Iterable[tuple[int | None, list | None]]
) -> DataFrame:
    """Build an embeddings DataFrame from (id, vector) pairs, with conflicting extra columns."""
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_conflicting_columns(spark.createDataFrame(table))


def values(docs_df: DataFrame, column) -> list:
    """Collect the values of a column expression, ordered by ``doc_id``."""
    return (
        docs_df.select("doc_id", column.alias("value"))
        .toArrow()
        .sort_by("doc_id")["value"]
        .to_pylist()
    )
