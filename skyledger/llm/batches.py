"""Vectorised text processing within a task, using flat arrays and offsets.

Tasks process texts in bounded chunks, so memory usage depends on the chunk size or the longest single text,
never on the partition size.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable
from dataclasses import dataclass
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 4096

ChunkFunction = Callable[[pa.Array], pa.Array]

# Several copies of a batch exist across the JVM and Python, so Spark's default of 64 MB is expensive for text.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000
_HASH_BASE = 0x9E3779B97F4A7C15
_MAX_CACHE_BYTES = 1 << 23


def whole_text(text: Column | str = "text") -> Column:
    """Normalise a text column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def map_texts(
    text: Column | str,
    make_chunk_fn: Callable[[], ChunkFunction],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
    chunk_rows: int = CHUNK_ROWS,
) -> Column:
    """Map each text to one result. Each task calls ``make_chunk_fn`` once and applies its result to every chunk.

    Only the text column is sent to Python. The UDF is marked non-deterministic solely to stop the optimiser from
    re-evaluating it for each reference.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chunk_fn = None
        for batch in batches:
            chunk_fn = chunk_fn or make_chunk_fn()
            yield from map(chunk_fn, iter_chunks(batch, chunk_bytes, chunk_rows))

    limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(
        _with_memory_release(process_batches), result_type
    ).asNondeterministic()(whole_text(text))


def map_batches(
    df: DataFrame, func: Callable[[Iterator], Iterator], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` over text rows, limiting the batch size and releasing unused memory afterwards."""
    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(_with_memory_release(func), schema)


def _with_memory_release(
    func: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Wrap ``func`` to return freed memory to the OS when it finishes, so idle workers don't stay at peak usage."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from func(batches)
        pa.default_memory_pool().release_unused()
        if sys.platform == "linux" and (
            malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
        ):
            malloc_trim(0)

    return run


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the user has already configured it."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def iter_chunks(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES, max_rows: int = CHUNK_ROWS
) -> Iterator[pa.Array]:
    """Yield consecutive slices within the byte and row limits. A text longer than ``max_bytes`` gets its own slice."""
    offsets = to_utf8(texts)[1]
    start = 0
    while start < len(texts):
        byte_limit_end = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        )
        end = min(max(byte_limit_end, start + 1), start + max_rows)
        yield texts.slice(start, end - start)
        start = end


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in a flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def to_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' UTF-8 bytes, and the per-text offsets."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = texts.buffers()
    offset_dtype = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(offset_buffer, offset_dtype, texts.offset + len(texts) + 1)[
        texts.offset :
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets. The inverse of ``to_utf8``."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of the texts' code points, and the per-text offsets."""
    code_points = np.frombuffer(
        to_utf8(texts)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    return code_points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def from_code_points(code_points: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from code points and offsets. The inverse of ``to_code_points``."""
    byte_widths = (
        np.ones(len(code_points), np.uint8)
        + (code_points >= 0x80)
        + (code_points >= 0x800)
        + (code_points >= 0x10000)
    )
    return from_utf8(
        code_points.astype("<u4").tobytes().decode("utf-32-le").encode(),
        lengths_to_offsets(byte_widths)[offsets],
    )


def pad_texts(texts: pa.Array, prefix: str, suffix: str) -> pa.Array:
    """Add a fixed prefix and suffix to each text."""
    prefix_scalar, suffix_scalar, separator = (
        pa.scalar(part, texts.type) for part in (prefix, suffix, "")
    )
    return pc.binary_join_element_wise(prefix_scalar, texts, suffix_scalar, separator)


def letter_mask(code_points: np.ndarray) -> np.ndarray:
    """Return a mask of the code points that are Unicode letters."""
    lookup = np.zeros(int(code_points.max(initial=0)) + 1, bool)
    lookup[:128] = True
    lookup[code_points[code_points >= 128]] = True
    candidates = np.flatnonzero(lookup)
    lookup[candidates] = [chr(code_point).isalpha() for code_point in candidates]
    return lookup.take(code_points)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def substring_hashes(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a position-independent 64-bit hash of each ``values[start:end]`` using polynomial prefix sums."""
    powers = np.cumprod(np.full(len(values) + 1, _HASH_BASE, np.uint64))
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values + np.uint64(1)) * powers[:-1], out=prefix_sums[1:])
    inverse_power = np.uint64(pow(_HASH_BASE, -len(values), 1 << 64))
    return mix64(
        (prefix_sums[ends] - prefix_sums[starts])
        * powers[len(values) - starts]
        * inverse_power
    )


@dataclass(frozen=True)
class Words:
    """Texts split into dictionary-encoded words, so that each distinct word is processed once per chunk."""

    distinct: pa.Array
    sequence: np.ndarray
    text_offsets: np.ndarray

    @classmethod
    def cut(cls, texts: pa.Array, word_start_mask: np.ndarray) -> Words:
        """Split at the start of every text and before each byte flagged in ``word_start_mask``."""
        data, offsets = to_utf8(texts)
        is_boundary = np.append(word_start_mask, True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = from_utf8(data, boundaries).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(boundaries, offsets),
        )

    def texts(self) -> pa.Array:
        """Reconstruct the texts by concatenating their words."""
        data, offsets = to_utf8(self.distinct.take(self.sequence))
        return from_utf8(data, offsets[self.text_offsets])

    def expand(
        self, values: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand one segment of values per distinct word into a flat array for all texts, with per-text offsets."""
        lengths = np.diff(offsets)[self.sequence]
        return (
            values[concat_ranges(offsets[self.sequence], lengths)],
            lengths_to_offsets(lengths)[self.text_offsets],
        )


class WordEncoder:
    """Encodes texts as ids word by word, with a bounded word cache shared across chunks."""

    def __init__(self, encode: ChunkFunction, chunk_bytes: int) -> None:
        self._encode = encode
        self._bytes_at_once = chunk_bytes
        self._known = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of ids for all texts, and the per-text offsets."""
        # Frequent words tend to appear early, so evict the most recently added words first.
        num_cached = int(np.searchsorted(to_utf8(self._known)[1][1:], _MAX_CACHE_BYTES))
        dict_encoded = pa.concat_arrays(
            [self._known[:num_cached], words.distinct]
        ).dictionary_encode()
        uncached_chunks = iter_chunks(
            dict_encoded.dictionary[num_cached:],
            self._bytes_at_once,
            self._bytes_at_once,
        )
        self._known, self._ids = dict_encoded.dictionary, pa.concat_arrays(
            [self._ids[:num_cached], *map(self._encode, uncached_chunks)]
        )
        ids_per_word = self._ids.take(dict_encoded.indices[num_cached:])
        return words.expand(
            ids_per_word.flatten().to_numpy(),
            lengths_to_offsets(ids_per_word.value_lengths().to_numpy()),
        )
