"""Approximate nearest neighbour search by inner product, with one HNSW graph per shard.

Based on Malkov and Yashunin, "Efficient and robust approximate nearest neighbor search using
Hierarchical Navigable Small World graphs" (2018). Node ids are assigned in random order and each layer holds a
prefix of the nodes in the layer below, so a layer is one flat array of neighbour ids. Inserts and queries
traverse the graph in vectorised batches.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from skyledger.llm.batches import lengths_to_offsets, concat_ranges
from skyledger.llm.shards import (
    Hits,
    Shard,
    build_shards,
    filter_finite_vectors,
    resize_vectors,
    search_shards,
    choose_partition_count,
)

INDEX_COLUMNS = (
    "vec_ids array<bigint>, id_offsets array<bigint>, vectors array<double>, "
    "layer_shapes array<bigint>, neighbours array<int>"
)

_NO_NODE = -1
_BATCH_SIZE = 256
_EXPANSIONS_PER_STEP = 4
_MIN_SHARD_ROWS = 500


def build_index(
    df: DataFrame, links: int = 16, beam: int = 80, shard_rows: int = 16_384
) -> DataFrame:
    """Index ``embedding`` by ``vec_id``. The result has one row per shard and can be stored as Parquet.

    Each new node gets ``links`` neighbours, selected from the top ``beam`` search candidates. Rows with a null id
    are dropped, as are vectors that are null, empty, zero or have null or non-finite components. Duplicate ids
    keep only their smallest vector. Identical vectors share a node, so duplicates cannot displace other
    neighbours. Shorter vectors are zero-padded. Other columns are ignored.
    """
    vectors = _filter_valid_vectors(df)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_shards = choose_partition_count(
        vectors.count(), shard_rows, _MIN_SHARD_ROWS, parallelism
    )
    return build_shards(
        vectors,
        num_shards,
        partial(_build_shard, links=links, beam=beam),
        INDEX_COLUMNS,
    )


def find_nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    beam: int = 160,
    block_rows: int = 16_384,
) -> DataFrame:
    """Find the approximate top ``k`` rows by inner product for each query, excluding the query's own id.

    Queries follow the same schema and validation rules as indexed rows. A wider ``beam`` improves recall; shards
    with at most ``beam`` nodes are searched exhaustively. Returns ``query_id``, ``rank``, ``vec_id`` and the exact
    ``score``, with ties broken by the smaller id. The result is empty if the index or the queries are empty.
    """
    return search_shards(
        index,
        _filter_valid_vectors(queries),
        partial(_search_shard, k=k, beam=max(beam, k + 1)),
        k,
        block_rows,
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    return filter_finite_vectors(df).filter("exists(embedding, x -> x != 0)")


def _build_shard(ids: np.ndarray, vectors: np.ndarray, links: int, beam: int) -> Shard:
    unique_vectors, row_to_node = np.unique(vectors, axis=0, return_inverse=True)
    permutation = np.random.default_rng(0).permutation(len(unique_vectors))
    unique_vectors = unique_vectors[permutation]
    row_to_node = np.argsort(permutation)[row_to_node]
    layers = _build_layers(_to_scaled_float32(unique_vectors), links, beam)
    return {
        "vec_ids": ids[np.argsort(row_to_node, kind="stable")],
        "id_offsets": lengths_to_offsets(np.bincount(row_to_node)),
        "vectors": unique_vectors,
        "layer_shapes": np.array([layer.shape for layer in layers], np.int64),
        "neighbours": np.concatenate([layer.ravel() for layer in layers]),
    }


def _to_scaled_float32(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Convert to float32 for graph traversal, scaling first so that products cannot overflow."""
    return (vectors / np.abs(vectors).max(axis=axis, keepdims=True)).astype(np.float32)


def _build_layers(points: np.ndarray, links: int, beam: int) -> list[np.ndarray]:
    """Build each layer's adjacency lists, ordered from the top layer to the base layer that holds all nodes."""
    layers = [np.full((len(points), 2 * links), _NO_NODE, np.int32)]
    while len(layers[0]) >= 2 * links:
        layers.insert(0, np.full((len(layers[0]) // links, links), _NO_NODE, np.int32))

    num_inserted = 1
    while num_inserted < len(points):
        # Nodes in the same batch cannot link to each other, so keep batches small relative to the graph.
        level_end = min(len(layer) for layer in layers if len(layer) > num_inserted)
        new_nodes = np.arange(
            num_inserted,
            min(num_inserted + 1 + min(num_inserted // 8, _BATCH_SIZE), level_end),
        )
        entry_points = np.zeros(len(new_nodes), np.int32)
        for layer in layers:
            should_insert = len(layer) > num_inserted
            candidates = _search_layer(
                points,
                layer[:num_inserted],
                points[new_nodes],
                entry_points,
                beam if should_insert else 1,
            )
            if should_insert:
                neighbours = _select_diverse_neighbours(
                    points, new_nodes, candidates, links
                )
                layer[new_nodes, : neighbours.shape[1]] = neighbours
                _add_reverse_links(points, layer, new_nodes, neighbours)
            entry_points = candidates[:, 0]
        num_inserted += len(new_nodes)

    # Link each node to its successor so that every node stays reachable regardless of pruning.
    successors = np.roll(np.arange(len(points), dtype=np.int32), -1)
    successors[(layers[-1] == successors[:, None]).any(axis=1)] = _NO_NODE
    layers[-1] = np.column_stack([layers[-1], successors])
    return layers


def _search_layer(
    points: np.ndarray,
    layer: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam: int,
) -> np.ndarray:
    """Run a best-first search on one layer and return each query's top ``beam`` nodes by descending score."""
    nodes = np.full((len(queries), beam), _NO_NODE, np.int32)
    scores = np.full(nodes.shape, -np.inf, np.float32)
    nodes[:, 0], scores[:, 0] = entry_points, np.einsum(
        "ij,ij->i", queries, points[entry_points]
    )
    unexpanded = nodes != _NO_NODE
    visited = np.zeros((len(queries), len(layer) + 1), bool)
    visited[:, _NO_NODE] = visited[np.arange(len(queries)), entry_points] = True
    num_expansions = min(_EXPANSIONS_PER_STEP, beam)

    while len(active := np.flatnonzero(unexpanded.any(axis=1))):
        rows = active[:, None]
        slots = np.argpartition(
            np.where(unexpanded[active], -scores[active], np.inf), num_expansions - 1
        )[:, :num_expansions]
        neighbours = np.where(
            unexpanded[rows, slots, None], layer[nodes[rows, slots]], _NO_NODE
        )
        unexpanded[rows, slots] = False
        is_new = np.empty(neighbours.shape, bool)
        for i in range(num_expansions):
            is_new[:, i] = ~visited[rows, neighbours[:, i]]
            visited[rows, neighbours[:, i]] = True
        neighbours = neighbours.reshape(len(active), -1)
        is_new = is_new.reshape(len(active), -1)
        neighbour_scores = np.full(neighbours.shape, -np.inf, np.float32)
        repeated_queries = queries[active].repeat(is_new.sum(axis=1), axis=0)
        neighbour_scores[is_new] = np.einsum(
            "ij,ij->i", repeated_queries, points.take(neighbours[is_new], axis=0)
        )

        top_idx = np.argpartition(
            -np.hstack([scores[active], neighbour_scores]), beam - 1
        )[:, :beam]
        top_idx += np.arange(len(active))[:, None] * (beam + neighbours.shape[1])
        for current, added in (
            (nodes, np.where(is_new, neighbours, _NO_NODE)),
            (scores, neighbour_scores),
            (unexpanded, is_new),
        ):
            current[active] = np.hstack([current[active], added]).take(top_idx)
    return np.take_along_axis(nodes, np.argsort(-scores, kind="stable"), axis=1)


def _select_diverse_neighbours(
    points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, max_neighbours: int
) -> np.ndarray:
    """Select each node's neighbours, preferring candidates closer to it than to any neighbour already selected."""
    scores = np.where(
        candidates == _NO_NODE,
        -np.inf,
        np.einsum("ij,ikj->ik", points[nodes], points[candidates]),
    )
    order = np.argsort(-scores, kind="stable")
    candidates = np.take_along_axis(candidates, order, axis=1)
    scores = np.take_along_axis(scores, order, axis=1)
    candidate_vectors = points[candidates]
    dominates = (
        candidate_vectors @ candidate_vectors.transpose(0, 2, 1) > scores[:, None, :]
    )
    is_dominated = candidates == _NO_NODE
    for rank in range(candidates.shape[1] - 1):
        is_dominated[:, rank + 1 :] |= (
            dominates[:, rank, rank + 1 :] & ~is_dominated[:, rank, None]
        )
    return np.take_along_axis(
        candidates, np.argsort(is_dominated, kind="stable")[:, :max_neighbours], axis=1
    )


def _add_reverse_links(
    points: np.ndarray, layer: np.ndarray, new_nodes: np.ndarray, neighbours: np.ndarray
) -> None:
    """Add reverse links. Overflowing adjacency lists are pruned to 75% of capacity to keep pruning infrequent."""
    max_degree = layer.shape[1]
    targets = neighbours.T.ravel()
    sources = np.tile(new_nodes, neighbours.shape[1])
    order = np.argsort(targets, kind="stable")[np.count_nonzero(targets == _NO_NODE) :]
    nodes, first_idx, row = np.unique(
        targets[order], return_index=True, return_inverse=True
    )
    adjacency = np.hstack(
        [layer[nodes], np.full((len(nodes), max_degree // 2), _NO_NODE, np.int32)]
    )
    slot = (
        np.count_nonzero(adjacency != _NO_NODE, axis=1)[row]
        + np.arange(len(row))
        - first_idx[row]
    )
    in_bounds = slot < adjacency.shape[1]
    adjacency[row[in_bounds], slot[in_bounds]] = sources[order][in_bounds]
    overflows = adjacency[:, max_degree] != _NO_NODE
    pruned_degree = max_degree * 3 // 4
    if overflows.any():
        adjacency[overflows, :pruned_degree] = _select_diverse_neighbours(
            points, nodes[overflows], adjacency[overflows], pruned_degree
        )
        adjacency[overflows, pruned_degree:] = _NO_NODE
    layer[nodes] = adjacency[:, :max_degree]


def _search_shard(
    shard: Shard, query_ids: np.ndarray, queries: np.ndarray, k: int, beam: int
) -> Hits:
    shapes = shard["layer_shapes"].reshape(-1, 2)
    flat_layers = np.split(
        shard["neighbours"], lengths_to_offsets(shapes.prod(axis=1))[1:-1]
    )
    *upper_layers, base_layer = (
        flat.reshape(shape) for flat, shape in zip(flat_layers, shapes)
    )
    vectors = shard["vectors"].reshape(len(base_layer), -1)
    points = _to_scaled_float32(vectors)
    scaled_queries = resize_vectors(
        _to_scaled_float32(queries, axis=1), points.shape[1]
    )
    queries = resize_vectors(queries, points.shape[1])

    hits = []
    for start in range(0, len(queries), _BATCH_SIZE):
        batch = slice(start, start + _BATCH_SIZE)
        entry_points = np.zeros(len(queries[batch]), np.int32)
        for layer in upper_layers:
            entry_points = _search_layer(
                points, layer, scaled_queries[batch], entry_points, 1
            )[:, 0]
        candidates = _search_layer(
            points, base_layer, scaled_queries[batch], entry_points, beam
        )
        hits.append(
            _rerank_candidates(
                shard, vectors, query_ids[batch], queries[batch], candidates, k
            )
        )
    return tuple(map(np.concatenate, zip(*hits)))


def _rerank_candidates(
    shard: Shard,
    vectors: np.ndarray,
    query_ids: np.ndarray,
    queries: np.ndarray,
    candidates: np.ndarray,
    k: int,
) -> Hits:
    """Compute exact candidate scores, summing components in order, and keep the top ``k`` rows per query."""
    query_idx = np.nonzero(candidates != _NO_NODE)[0]
    nodes = candidates[candidates != _NO_NODE]
    scores = sum(
        queries[query_idx, axis] * vectors[nodes, axis]
        for axis in range(vectors.shape[1])
    )
    id_counts = np.minimum(np.diff(shard["id_offsets"])[nodes], k + 1)
    ids = shard["vec_ids"][concat_ranges(shard["id_offsets"][nodes], id_counts)]
    hit_query_ids = query_ids[query_idx].repeat(id_counts)
    scores = scores.repeat(id_counts)
    order = np.lexsort((ids, -scores, hit_query_ids))
    order = order[ids[order] != hit_query_ids[order]]
    top_idx = order[
        np.arange(len(order))
        - np.searchsorted(hit_query_ids[order], hit_query_ids[order])
        < k
    ]
    return hit_query_ids[top_idx], ids[top_idx], scores[top_idx]
