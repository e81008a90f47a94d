"""Top-k search over a sharded vector index.

Rows are hash-partitioned by id into shards, and queries into blocks, so duplicate vectors do not cause skew. Each
task searches one shard for one query block, which bounds its memory regardless of the number of rows or queries.
Nothing is broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, pmod, sequence, xxhash64

from skyledger.operators.ordering import top_n_per_group
from skyledger.sources.scratch import materialize

# One index shard, stored as flat arrays keyed by name.
Shard = Mapping[str, np.ndarray]
# Parallel arrays of query ids, matching vector ids and scores.
Hits = tuple[np.ndarray, np.ndarray, np.ndarray]

_MAX_TASKS = 100_000
_MIN_QUERIES_PER_BLOCK = 64


def filter_finite_vectors(df: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` (as doubles) from rows with a non-null id and only finite components."""
    typed_df = df.selectExpr(
        "CAST(vec_id AS bigint) AS vec_id",
        "CAST(embedding AS array<double>) AS embedding",
    )
    return typed_df.filter(
        "vec_id IS NOT NULL AND forall(embedding, x -> abs(x) < double('inf'))"
    )


def choose_partition_count(
    num_rows: int, max_rows: int, min_rows: int, target: int
) -> int:
    """Return enough partitions for at most ``max_rows`` each, or up to ``target`` if each still gets ``min_rows``."""
    return max(math.ceil(num_rows / max_rows), min(target, num_rows // min_rows), 1)


def build_shards(
    vectors: DataFrame,
    num_shards: int,
    build_fn: Callable[[np.ndarray, np.ndarray], Shard],
    shard_schema: str,
) -> DataFrame:
    """Build each shard from its ascending ids and their vectors, and materialize the index with one row per shard."""

    def build_shard(table: pa.Table) -> pa.Table:
        arrays = build_fn(*_to_deduplicated_matrix(table))
        columns = {
            name: pa.ListArray.from_arrays([0, array.size], array.ravel())
            for name, array in arrays.items()
        }
        return pa.table({"shard": table["shard"][:1], **columns})

    sharded_df = vectors.withColumn("shard", _share(num_shards)).repartitionById(
        min(num_shards, _MAX_TASKS), "shard"
    )
    return materialize(
        sharded_df.groupBy("shard").applyInArrow(
            build_shard, f"shard int, {shard_schema}"
        ),
        "index",
    )


def search_shards(
    index: DataFrame,
    queries: DataFrame,
    search_fn: Callable[[Shard, np.ndarray, np.ndarray], Hits],
    k: int,
    max_block_rows: int,
) -> DataFrame:
    """Search every shard for every query and merge the hits into the top ``k`` per query.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, which has the query embeddings' element type.
    Ties are broken by ascending ``vec_id``.
    """
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    target_blocks = math.ceil(
        index.sparkSession.sparkContext.defaultParallelism / num_shards
    )
    num_blocks = choose_partition_count(
        queries.count(), max_block_rows, _MIN_QUERIES_PER_BLOCK, target_blocks
    )
    num_tasks = min(num_shards * num_blocks, _MAX_TASKS)

    def group_by_tile(df: DataFrame, replica_col: str, num_replicas: int):
        replicated_df = df.withColumn(
            replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
        )
        tiled_df = replicated_df.withColumn(
            "task", expr(f"int((shard * {num_blocks}L + block) % {num_tasks})")
        )
        return tiled_df.repartitionById(num_tasks, "task").groupBy(
            "task", "shard", "block"
        )

    def search_tile(shard_table: pa.Table, query_block: pa.Table) -> pa.Table:
        score_type = query_block.schema.field("embedding").type.value_type
        schema = pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": score_type}
        )
        if not shard_table.num_rows or not query_block.num_rows:
            return schema.empty_table()
        arrays = shard_table.drop_columns(["task", "shard", "block"])
        shard = {
            name: arrays[name][0].values.to_numpy() for name in arrays.column_names
        }
        return pa.table(
            list(search_fn(shard, *_to_deduplicated_matrix(query_block))), schema=schema
        )

    score_sql_type = queries.schema["embedding"].dataType.elementType.simpleString()
    query_blocks_df = queries.withColumn("block", _share(num_blocks))
    tiles = group_by_tile(index, "block", num_blocks).cogroup(
        group_by_tile(query_blocks_df, "shard", num_shards)
    )
    hits_df = tiles.applyInArrow(
        search_tile, f"query_id bigint, vec_id bigint, score {score_sql_type}"
    )
    top_k_df = top_n_per_group(hits_df, ["query_id"], "score DESC, vec_id", k, "rank")
    return top_k_df.select("query_id", "rank", "vec_id", "score")


def resize_vectors(vectors: np.ndarray, dimensions: int) -> np.ndarray:
    """Zero-pad or truncate vectors to ``dimensions``, preserving inner products with vectors of that length."""
    return np.pad(
        vectors[:, :dimensions], ((0, 0), (0, max(dimensions - vectors.shape[1], 0)))
    )


def _share(num_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_partitions)).cast("int")


def _to_deduplicated_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted unique ids and their zero-padded vectors, keeping the lexicographically smallest vector per id."""
    embeddings = table["embedding"].combine_chunks()
    lengths = embeddings.value_lengths().to_numpy()
    values = embeddings.flatten().to_numpy()
    vectors = np.zeros((len(embeddings), max(lengths.max(), 1)), values.dtype)
    vectors[np.arange(vectors.shape[1]) < lengths[:, None]] = values
    ids = table["vec_id"].to_numpy()
    unique_ids, row_indices = np.unique(ids, return_index=True)
    if len(unique_ids) < len(ids):
        order = np.lexsort(vectors.T[::-1])
        row_indices = order[np.unique(ids[order], return_index=True)[1]]
    return unique_ids, vectors[row_indices]
