"""Weighted word shingles, their probability Jaccard similarity, and signatures that estimate it.

The signature is ProbMinHash1a from Ertl, "ProbMinHash: a class of locality-sensitive hash algorithms for the
(probability) Jaccard similarity" (2020). Each shingle is modelled as a Poisson process with its weight as the rate,
and each arrival is assigned to a random register. A register keeps the shingle with the earliest arrival, so the
per-register collision probability of two texts equals their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm import batches
from skyledger.llm.batches import (
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_start_mask,
    substring_hashes,
)

CHUNK_BYTES = 1 << 18

_HASH_BITS = 64 - (batches.CHUNK_ROWS - 1).bit_length()
_STREAM_STEP = np.uint64(0x9E3779B97F4A7C15)
_ARRIVALS_PER_BATCH = 4096
_SHINGLES_PER_BATCH = 4096


class ShingleBag(NamedTuple):
    """A text's distinct shingle hashes in ascending order, with weights that sum to 1."""

    shingles: np.ndarray
    weights: np.ndarray


def iter_shingle_bags(texts: pa.Array, words: int) -> Iterator[ShingleBag]:
    """Yield a shingle bag for each text, in input order."""
    for chunk in batches.iter_chunks(texts, CHUNK_BYTES):
        shingles, weights, offsets = _weighted_shingles(chunk, words)
        yield from (
            ShingleBag(shingles[start:end], weights[start:end])
            for start, end in pairwise(offsets)
        )


def similarity(first: ShingleBag, second: ShingleBag) -> float:
    """Compute the exact probability Jaccard similarity, which equals the Jaccard index if no shingle repeats."""
    indices = np.searchsorted(second.shingles, first.shingles).clip(
        max=len(second.shingles) - 1
    )
    is_shared = second.shingles[indices] == first.shingles
    x = first.weights[is_shared]
    y = second.weights[indices[is_shared]]
    order = np.argsort(y / x)
    x, y = x[order], y[order]
    return float((1 / ((1 - x.sum() + x.cumsum()) / x + (1 - y.cumsum()) / y)).sum())


def similarity_upper_bounds(bags: list[ShingleBag]) -> np.ndarray:
    """Compute a matrix of pairwise similarity upper bounds from the weight each bag shares with the other."""
    text_ids = offsets_to_segment_ids(
        lengths_to_offsets([len(bag.shingles) for bag in bags])
    )
    shingles, weights = (np.concatenate(arrays) for arrays in zip(*bags))
    order = np.argsort(shingles)
    is_run_start = run_start_mask(shingles[order])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    order = order[is_shared]
    columns = is_run_start[is_shared].cumsum() - 1

    shared_weights = np.zeros((len(bags), len(bags)))
    batch_starts = np.flatnonzero(run_start_mask(columns // _SHINGLES_PER_BATCH))
    for start, end in pairwise([*batch_starts, len(order)]):
        matrix = np.zeros((len(bags), columns[end - 1] - columns[start] + 1))
        matrix[text_ids[order[start:end]], columns[start:end] - columns[start]] = (
            weights[order[start:end]]
        )
        shared_weights += matrix @ np.sign(matrix).T
    products = shared_weights * shared_weights.T
    return products / np.where(
        products > 0, shared_weights + shared_weights.T - products, 1
    )


def compute_signatures(texts: pa.Array, words: int, num_registers: int) -> np.ndarray:
    """Compute the signature of each text in a chunk: the earliest-arriving shingle in each register."""
    shingles, weights, offsets = _weighted_shingles(texts, words)
    text_ids = offsets_to_segment_ids(offsets)
    elapsed = np.zeros(len(shingles))
    min_times = np.full(len(texts) * num_registers, np.inf)
    signatures = np.zeros(len(texts) * num_registers, np.uint64)
    num_draws = 0
    while len(shingles):
        # When few shingles remain, draw several arrivals for each per iteration.
        draws = np.arange(
            num_draws,
            num_draws + 1 + _ARRIVALS_PER_BATCH // len(shingles),
            dtype=np.uint64,
        )[:, None]
        random_bits = mix64(shingles + draws * _STREAM_STEP)
        wait_times = -np.log(((random_bits >> 32).view(np.int64) + 0.5) * 0.5**32)
        wait_times[0] += elapsed
        cumulative_waits = wait_times.cumsum(axis=0) if len(draws) > 1 else wait_times
        arrival_times = (cumulative_waits / weights).ravel()
        register_ids = (
            text_ids * num_registers
            + ((random_bits & 0xFFFFFFFF) * num_registers >> 32).view(np.int64)
        ).ravel()
        np.minimum.at(min_times, register_ids, arrival_times)
        min_indices = np.flatnonzero(min_times[register_ids] == arrival_times)
        signatures[register_ids[min_indices]] = shingles[min_indices % len(shingles)]

        # Drop a shingle once its arrival time reaches the maximum over its text's registers, as it can't update any.
        stop_times = min_times.reshape(-1, num_registers).max(axis=1)
        active = np.flatnonzero(arrival_times[-len(shingles) :] < stop_times[text_ids])
        shingles = shingles[active]
        weights = weights[active]
        text_ids = text_ids[active]
        elapsed = cumulative_waits[-1][active]
        num_draws += len(draws)
    return signatures.reshape(-1, num_registers)


def band_keys(texts: pa.Array, words: int, bands: int, band_size: int) -> pa.Array:
    """Compute one LSH bucket key per signature band for each text in a chunk."""
    registers = compute_signatures(texts, words, bands * band_size).reshape(
        len(texts), bands, band_size
    )
    keys = np.arange(bands, dtype=np.uint64)
    for i in range(band_size):
        keys = mix64(keys * _STREAM_STEP + registers[:, :, i])
    return pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * bands, keys.view(np.int64).ravel()
    )


def _weighted_shingles(
    texts: pa.Array, words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a chunk's shingle bags as flat arrays with offsets. A text that is too short or empty is one shingle."""
    data, offsets = batches.to_utf8(batches.pad_texts(pc.utf8_lower(texts), "", " "))
    boundaries = np.flatnonzero(np.diff(data > ord(" "), prepend=False))
    word_hashes = substring_hashes(data, boundaries[::2], boundaries[1::2])
    word_offsets = np.searchsorted(boundaries[::2], offsets)
    widths = np.minimum(np.diff(word_offsets), words)
    counts = np.diff(word_offsets) - widths + 1
    starts = concat_ranges(word_offsets[:-1], counts)
    hashes = substring_hashes(word_hashes, starts, starts + widths.repeat(counts))

    keys = np.sort(
        np.arange(len(texts), dtype=np.uint64).repeat(counts) << _HASH_BITS
        | hashes >> 64 - _HASH_BITS
    )
    run_starts = np.flatnonzero(run_start_mask(keys))
    keys, weights = keys[run_starts], 1 + np.log(np.diff(run_starts, append=len(keys)))
    text_ids = (keys >> _HASH_BITS).view(np.int64)
    return (
        keys & (1 << _HASH_BITS) - 1,
        weights / np.bincount(text_ids, weights)[text_ids],
        lengths_to_offsets(np.bincount(text_ids)),
    )
