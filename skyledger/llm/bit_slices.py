"""Exact top-k inner product search over a bit-sliced index.

Each shard stores one bitmap over its rows per vector component and bit position. Query scores are also
accumulated as bitmaps, 64 rows per machine word, and the top rows are selected by scanning from the most significant
slice downward, as in Rinfret, O'Neil and O'Neil, "Bit-sliced index arithmetic" (SIGMOD 2001).
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from skyledger.llm.shards import (
    Hits,
    Shard,
    build_shards,
    filter_finite_vectors,
    resize_vectors,
    search_shards,
)

INDEX_COLUMNS = "vec_ids array<bigint>, lowest array<bigint>, slices array<bigint>"

_MAGNITUDE_BITS = 62
_LONG = np.iinfo(np.int64)


def quantise_vectors(df: DataFrame, scale: float = 256) -> DataFrame:
    """Return ``vec_id`` and ``embedding``, with each component quantised to the integer ``floor(scale * x)``.

    Drops rows with a null id or vector, and vectors with a component that is null, non-finite or exceeds 62 bits
    after scaling. Zero and empty vectors are kept. Other columns are ignored.
    """
    valid_df = filter_finite_vectors(df).filter(
        f"forall(embedding, x -> abs({scale}D * x) < {1 << _MAGNITUDE_BITS}D)"
    )
    return valid_df.selectExpr(
        "vec_id", f"transform(embedding, x -> floor({scale}D * x)) AS embedding"
    )


def build_index(quantised: DataFrame, shard_rows: int = 32_768) -> DataFrame:
    """Index the output of ``quantise_vectors``. The index has one row per shard and can be stored as Parquet.

    Rows are deduplicated by id, keeping the vector that sorts first. Shorter vectors are zero-padded.
    """
    return build_shards(
        quantised,
        max(math.ceil(quantised.count() / shard_rows), 1),
        _build_shard,
        INDEX_COLUMNS,
    )


def search_top_k(
    index: DataFrame, queries: DataFrame, k: int, block_rows: int = 8192
) -> DataFrame:
    """Find the ``k`` rows with the highest inner product for each quantised query, excluding the query's own id.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``, with ties broken by the smaller id. Scores are clamped
    to the signed 64-bit range. The result is empty if the index is empty or there are no queries.
    """
    return search_shards(index, queries, partial(_search_shard, k=k), k, block_rows)


def _build_shard(ids: np.ndarray, vectors: np.ndarray) -> Shard:
    """Build a shard, storing each component as an offset from its shard minimum so that the slices are unsigned."""
    minimums = vectors.min(axis=0)
    deltas = np.ascontiguousarray((vectors - minimums).T)
    bit_width = max(int(deltas.max()).bit_length(), 1)
    slices = np.stack(
        [
            _pack_bitmap(deltas & (1 << bit_index) != 0)
            for bit_index in range(bit_width)
        ],
        axis=1,
    )
    return {"vec_ids": ids, "lowest": minimums, "slices": slices.view(np.int64)}


def _search_shard(
    shard: Shard, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> Hits:
    ids, minimums = shard["vec_ids"], shard["lowest"]
    slices = (
        shard["slices"]
        .view(np.uint64)
        .reshape(len(minimums), -1, math.ceil(len(ids) / 64))
    )
    # For a negative weight, measure the component down from its maximum representable value by inverting its slices.
    slices_by_sign = np.stack([slices, ~slices])
    component_bounds = [
        (minimum, minimum + (1 << slices.shape[1]) - 1) for minimum in minimums.tolist()
    ]

    hits = []
    for query_id, weights in zip(query_ids, resize_vectors(queries, len(minimums))):
        sum_slices = _weighted_sum(slices_by_sign, weights)
        base_score = sum(
            weight * bounds[weight < 0]
            for weight, bounds in zip(weights.tolist(), component_bounds)
        )
        for row in _select_top_k_rows(
            sum_slices, _pack_bitmap(ids != query_id), k
        ).tolist():
            bits = (sum_slices[:, row // 64] >> (row % 64) & 1).tolist()
            score = base_score + sum(
                bit << bit_index for bit_index, bit in enumerate(bits)
            )
            hits.append((query_id, ids[row], min(max(score, _LONG.min), _LONG.max)))
    return tuple(np.array(hits, np.int64).reshape(-1, 3).T)


def _weighted_sum(slices_by_sign: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the bit slices of the weighted sum, least significant first, using shift-and-add multiplication."""
    bit_width, num_words = slices_by_sign.shape[2:]
    component, shift = np.nonzero(
        np.abs(weights)[:, None] >> np.arange(_MAGNITUDE_BITS + 1) & 1
    )
    sign = (weights[component] < 0).astype(np.intp)
    sum_slices, carries = [], []
    while len(sum_slices) < shift.max(initial=0) + bit_width or carries:
        bit_index = len(sum_slices) - shift
        in_range = (bit_index >= 0) & (bit_index < bit_width)
        addends = np.concatenate(
            [
                slices_by_sign[
                    sign[in_range], component[in_range], bit_index[in_range]
                ],
                *carries,
            ]
        )
        carries = []
        while len(addends) > 1:
            addends, carry = _carry_save_add(addends)
            carries.append(carry)
        sum_slices.append(
            addends[0] if len(addends) else np.zeros(num_words, np.uint64)
        )
    return np.stack(sum_slices)


def _carry_save_add(addends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce bitmaps at one bit position, three at a time, to a sum at that position and a carry into the next."""
    if len(addends) == 2:
        return addends[:1] ^ addends[1:], addends[:1] & addends[1:]
    num_triples = len(addends) // 3
    a = addends[:num_triples]
    b = addends[num_triples : 2 * num_triples]
    c = addends[2 * num_triples : 3 * num_triples]
    carry = a & b
    a ^= b
    carry |= a & c
    c ^= a
    return addends[2 * num_triples :], carry


def _select_top_k_rows(
    sum_slices: np.ndarray, candidates: np.ndarray, k: int
) -> np.ndarray:
    """Return the row indices of the ``k`` highest-scoring candidates, breaking ties by the lower row index."""
    selected = np.zeros_like(candidates)
    tied = candidates
    for bit_slice in sum_slices[::-1]:
        tentative = selected | (tied & bit_slice)
        if np.bitwise_count(tentative).sum() > k:
            tied = tied & bit_slice
        else:
            selected, tied = tentative, tied & ~bit_slice
    return np.concatenate([_rows(selected), _rows(tied)])[:k]


def _pack_bitmap(mask: np.ndarray) -> np.ndarray:
    packed = np.zeros((*mask.shape[:-1], 8 * math.ceil(mask.shape[-1] / 64)), np.uint8)
    packed[..., : math.ceil(mask.shape[-1] / 8)] = np.packbits(
        mask, axis=-1, bitorder="little"
    )
    return packed.view("<u8")


def _rows(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.unpackbits(bitmap.view(np.uint8), bitorder="little").view(bool)
    )
