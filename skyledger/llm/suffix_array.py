"""Find all occurrences of many short patterns in a text using a suffix array."""

from __future__ import annotations

import numpy as np

from skyledger.llm.batches import concat_ranges, run_start_mask


def find_occurrences(
    text: np.ndarray, patterns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and pattern index of every match, as two parallel arrays.

    Symbols are positive integers and each pattern is a zero-padded row. Empty patterns never match, and no match
    spans a zero in the text.
    """
    depth = patterns.shape[1]
    present = np.zeros(max(text.max(initial=0), patterns.max(initial=0)) + 1, bool)
    present[0] = present[text] = True
    text = np.append(text, np.zeros(depth, text.dtype))
    suffixes = build_suffix_array((present.cumsum() - 1)[text], depth)

    lengths = np.count_nonzero(patterns, axis=1)
    low = np.zeros(len(patterns), np.intp)
    high = len(suffixes) * (present[patterns].all(axis=1) & (lengths > 0))
    for offset in range(depth):
        # Suffixes in a pattern's range share the prefix matched so far, so they are sorted by their next symbol.
        active = np.flatnonzero((lengths > offset) & (low < high))
        symbols = patterns[active, offset]
        low[active] = _lower_bound(
            text[offset:], suffixes, low[active], high[active], symbols
        )
        high[active] = _lower_bound(
            text[offset:], suffixes, low[active], high[active], symbols + 1
        )
    return suffixes[concat_ranges(low, high - low)], np.arange(len(patterns)).repeat(
        high - low
    )


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix start positions, sorted by at least the first ``depth`` symbols of each suffix.

    Uses a variant of prefix doubling in which each pass packs as many ranks as fit into a 63-bit sort key.
    """
    ranks, prefix_length = text.astype(np.int64), 1
    while True:
        bits = max(int(ranks.max()).bit_length(), 1)
        ranks_per_key = min(63 // bits, -(-depth // prefix_length))
        keys = np.zeros(len(text), np.int64)
        for i in range(ranks_per_key):
            shifted_ranks = ranks[i * prefix_length :]
            keys <<= bits
            keys[: len(shifted_ranks)] |= shifted_ranks
        order = np.argsort(keys)
        prefix_length = prefix_length * ranks_per_key
        if prefix_length >= depth:
            return order
        ranks[order] = run_start_mask(keys[order]).cumsum()


def _lower_bound(
    text: np.ndarray,
    suffixes: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    symbols: np.ndarray,
) -> np.ndarray:
    """Find the first suffix in each range whose symbol is at least the target, using vectorised binary search."""
    while len(active := np.flatnonzero(low < high)):
        mid = (low[active] + high[active]) // 2
        is_less = text[suffixes[mid]] < symbols[active]
        low[active], high[active] = np.where(is_less, mid + 1, low[active]), np.where(
            is_less, high[active], mid
        )
    return low
