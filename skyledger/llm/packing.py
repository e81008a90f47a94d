"""Pack documents into training sequences using shortest-pack-first histogram packing.

Planning uses only the histogram of piece lengths, as in Krell, Kosec, Perez and Fitzgibbon, "Efficient sequence
packing without cross-contamination" (2021), so its cost doesn't depend on the size of the corpus. Each piece is
then assigned to a slot by its rank among pieces of the same length.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator, Mapping
from os import PathLike
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from skyledger.functions.sql import aliased_columns, over
from skyledger.llm.tokens import ID_BYTES, tokenise_to_segments
from skyledger.sources.scratch import materialize

_SLOT_COLUMNS = (
    "length",
    "_first_rank",
    "_end_rank",
    "_repeats",
    "_first_sequence",
    "_first_offset",
)
_MIN_BUCKETS = 64
_PIECES_PER_BUCKET = 100_000


class PackingPattern(NamedTuple):
    """A layout shared by ``count`` sequences of ``used`` tokens, run-length encoded as (piece length, repeats)."""

    used: int
    runs: tuple[tuple[int, int], ...]
    count: int

    def extended(self, length: int, count: int) -> PackingPattern:
        """Return a pattern for ``count`` of these sequences, with a piece of ``length`` appended to each."""
        *previous_runs, (last_length, repeats) = self.runs
        runs = (
            (*previous_runs, (length, repeats + 1))
            if last_length == length
            else (*self.runs, (length, 1))
        )
        return PackingPattern(self.used + length, runs, count)


def tokenise_and_split(
    docs: DataFrame, tokenizer_file: str | PathLike[str], capacity: int, end_id: int
) -> DataFrame:
    """Tokenise each full text, append ``end_id``, and split only the documents that exceed ``capacity``.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (little-endian unsigned 32-bit integers).
    A null or empty text produces just ``end_id``. Every row is treated as a document, even if its id is null or
    duplicated. Other columns are ignored.
    """
    segments = docs.select(
        "doc_id",
        tokenise_to_segments("text", tokenizer_file, end_id, capacity).alias("runs"),
    )
    doc_tokens = (
        f"(size(runs) - 1L) * {capacity} + length(element_at(runs, -1)) div {ID_BYTES}"
    )
    with_token_counts = segments.select("*", *aliased_columns(doc_tokens=doc_tokens))
    return with_token_counts.selectExpr(
        "doc_id", "doc_tokens", "posexplode(runs) AS (run, ids)"
    ).select(
        "doc_id",
        *aliased_columns(
            start=f"run * {capacity}L", length=f"length(ids) div {ID_BYTES}"
        ),
        "doc_tokens",
        "ids",
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id``, contiguous from 0, and an ``offset`` within that sequence.

    Requires ``doc_id``, ``start`` and a ``length`` from 1 to ``capacity``. Other columns are preserved, but existing
    assignments are overwritten. The result doesn't depend on partitioning. Empty input returns no rows.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    histogram = dict(pieces.groupBy("length").count().take(capacity + 1))
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must hold 1 to {capacity} tokens")

    # Each length adds at most three patterns, and each pattern has fewer than sqrt(2 * capacity) distinct lengths.
    slots = pa.Table.from_pylist(
        list(_iter_slots(plan_patterns(histogram, capacity))),
        pa.schema(dict.fromkeys(_SLOT_COLUMNS, pa.int64())),
    )
    num_buckets = max(
        _MIN_BUCKETS, math.ceil(max(histogram.values(), default=0) / _PIECES_PER_BUCKET)
    )
    with_slots = _rank_within_length(pieces, num_buckets).join(
        broadcast(pieces.sparkSession.createDataFrame(slots)), "length"
    )
    return with_slots.filter("_rank >= _first_rank AND _rank < _end_rank").select(
        "piece.*",
        *aliased_columns(
            sequence_id="_first_sequence + (_rank - _first_rank) div _repeats",
            offset="_first_offset + (_rank - _first_rank) % _repeats * length",
        ),
    )


def assemble_sequences(
    packed_pieces: DataFrame, capacity: int, pad_id: int
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, unpadded ``tokens`` count and piece ``offsets``.

    Sequences are padded to ``capacity`` unless their length is already a power of two.
    """
    sequences = packed_pieces.groupBy("sequence_id").agg(
        *aliased_columns(
            pieces="sort_array(collect_list(struct(offset, ids)))", tokens="sum(length)"
        )
    )
    concatenated_ids = (
        "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids))"
    )
    padded_size = f"int(if(bit_count(tokens) = 1, tokens, {capacity})) * {ID_BYTES}"
    pad_hex = pad_id.to_bytes(ID_BYTES, "little").hex()
    return sequences.select(
        "sequence_id",
        *aliased_columns(
            ids=f"rpad({concatenated_ids}, {padded_size}, X'{pad_hex}')",
            offsets="pieces.offset",
        ),
        "tokens",
    )


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Pack pieces, longest first, into the currently shortest sequences, opening new ones when none has room."""
    patterns: list[PackingPattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if patterns and patterns[0].used + length <= capacity:
                shortest = heapq.heappop(patterns)
                count = min(remaining, shortest.count)
                heapq.heappush(patterns, shortest.extended(length, count))
                if count < shortest.count:
                    heapq.heappush(
                        patterns, shortest._replace(count=shortest.count - count)
                    )
                remaining -= count
            else:
                # Only the new sequence has room for this length, so fill it with as many pieces as fit in one step.
                repeats = min(remaining, capacity // length)
                count, remaining = divmod(remaining, repeats)
                heapq.heappush(
                    patterns,
                    PackingPattern(length * repeats, ((length, repeats),), count),
                )
    return sorted(patterns, reverse=True)


def _iter_slots(patterns: list[PackingPattern]) -> Iterator[dict[str, int]]:
    """Yield the range of piece ranks and the starting sequence and offset for each run of each pattern."""
    next_rank, sequence_id = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.runs:
            first_rank = next_rank[length]
            next_rank[length] += repeats * pattern.count
            yield dict(
                zip(
                    _SLOT_COLUMNS,
                    (
                        length,
                        first_rank,
                        next_rank[length],
                        repeats,
                        sequence_id,
                        offset,
                    ),
                )
            )
            offset += length * repeats
        sequence_id += pattern.count


def _rank_within_length(pieces: DataFrame, num_buckets: int) -> DataFrame:
    """Assign each ``piece`` a zero-based ``_rank`` within its ``length``, using hash buckets to avoid skew."""
    keys = ["length", "_share"]
    bucketed = pieces.select(
        "length",
        *aliased_columns(
            _share=f"pmod(xxhash64(doc_id, start), {num_buckets})", piece="struct(*)"
        ),
    )
    offset_expr = f"sum(count) {over(['length'], '_share')} - count"
    bucket_offsets = (
        bucketed.groupBy(*keys)
        .count()
        .select(*keys, *aliased_columns(_earlier=offset_expr))
    )
    rank_expr = (
        f"_earlier + row_number() {over(keys, 'piece.doc_id, piece.start, piece')} - 1"
    )
    return bucketed.join(bucket_offsets.hint("shuffle_hash"), keys).select(
        "length", "piece", *aliased_columns(_rank=rank_expr)
    )
