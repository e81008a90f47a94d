"""SentencePiece encoding and decoding, using a suffix array to build the segmentation lattice.

The distinct words in each chunk of texts are concatenated and indexed. Each piece is located by binary search, and
its occurrences become lattice edges, which are sorted by position and relaxed. In a unigram model, an edge's weight
is its piece's score. BPE has no such scores, but its encoding is the unique path on which no merge would cross the
boundary between adjacent pieces (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023), so each edge is
either valid or invalid. Both produce the same ids as the SentencePiece library, which is used only to load the model
and normalise text.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise
from os import PathLike
from pathlib import Path
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as formats

from skyledger.llm import batches
from skyledger.llm.batches import WordEncoder, Words, lengths_to_offsets, run_start_mask
from skyledger.llm.suffix_array import find_occurrences

SPACE_MARK = "▁"

_CHUNK_BYTES = 1 << 22
_LATTICE_BYTES = 3 << 17
_DECODED_ROWS = 256
_UNKNOWN_PENALTY = 10
_NO_MERGE_RANK = np.iinfo(np.int32).max


class PieceModel:
    """A unigram or BPE SentencePiece model. Rejects models with user-defined pieces or pieces that span words."""

    def __init__(self, model_file: str | PathLike[str]) -> None:
        self._serialized = Path(model_file).read_bytes()
        model = formats.ModelProto.FromString(self._serialized)
        types = formats.ModelProto.SentencePiece
        texts = [
            entry.piece.replace(SPACE_MARK, " ") * (entry.type == types.NORMAL)
            for entry in model.pieces
        ]
        is_bpe = model.trainer_spec.model_type == formats.TrainerSpec.BPE
        if (
            not (is_bpe or model.trainer_spec.model_type == formats.TrainerSpec.UNIGRAM)
            or any(
                entry.type in (types.USER_DEFINED, types.UNUSED)
                for entry in model.pieces
            )
            or any(" " in text.lstrip(" ") for text in texts)
        ):
            raise ValueError(
                f"{model_file} is no plain unigram or BPE model with pieces inside words"
            )

        self._unknown = next(
            piece_id
            for piece_id, entry in enumerate(model.pieces)
            if entry.type == types.UNKNOWN
        )
        self._adds_space = model.normalizer_spec.add_dummy_prefix
        self._lengths = np.array([len(text) for text in texts])
        self._symbols = np.zeros((len(texts), self._lengths.max()), np.uint32)
        symbol_mask = np.arange(self._symbols.shape[1]) < self._lengths[:, None]
        self._symbols[symbol_mask] = batches.to_code_points(pa.array(texts))[0] + 1
        self._scores = np.array([entry.score for entry in model.pieces])
        self._merges = _MergeHistory(texts, self._scores) if is_bpe else None
        self._scores[self._unknown] = (
            self._scores[self._lengths > 0].min() - _UNKNOWN_PENALTY
        )
        self._lengths[self._unknown] = 1

        byte_ids = {
            int(entry.piece[1:-1], 16): i
            for i, entry in enumerate(model.pieces)
            if entry.type == types.BYTE
        }
        self._byte_ids = np.array(
            [byte_ids[byte] for byte in sorted(byte_ids)], np.int32
        )
        surfaces = [text.encode() for text in texts]
        surfaces[self._unknown] = model.trainer_spec.unk_surface.encode()
        for byte, piece_id in byte_ids.items():
            surfaces[piece_id] = bytes([byte])
        self._surfaces = pa.array(surfaces)

    def encode(self, text: Column | str = "text") -> Column:
        """Encode the full text as token ids, without control ids. Null or empty text yields an empty array.

        Out-of-vocabulary characters use byte fallback, or the unknown id if the model has no byte pieces.
        """
        return batches.map_texts(text, self._encoder, "array<int>", _CHUNK_BYTES)

    def encode_checked(self, text: Column | str = "text") -> Column:
        """Return a struct of the token ``ids`` and a ``round_trip`` flag that is true if they decode to the input.

        Unlike chaining ``encode`` and ``decode``, this uses only one Python worker per task.
        """

        def check_round_trip(
            texts: pa.Array, encode: batches.ChunkFunction
        ) -> pa.Array:
            ids = encode(texts)
            round_trip = pc.equal(self._decode(ids), texts.cast(pa.binary()))
            return pa.StructArray.from_arrays([ids, round_trip], ["ids", "round_trip"])

        schema = "ids array<int>, round_trip boolean"
        return batches.map_texts(
            text,
            lambda: partial(check_round_trip, encode=self._encoder()),
            schema,
            _CHUNK_BYTES,
        )

    def decode(self, ids: Column | str = "ids") -> Column:
        """Decode token ids to text. A null or empty array yields an empty string.

        Control ids produce no output. Null and out-of-vocabulary ids are treated as the unknown id, and invalid UTF-8
        bytes become U+FFFD. Any U+2581 marker in the original text is decoded as a space.
        """

        def decode_batches(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in arrays:
                yield from (
                    self._decode(batch.slice(i, _DECODED_ROWS))
                    for i in range(0, len(batch), _DECODED_ROWS)
                )

        batches.limit_arrow_batch_size(SparkSession.active())
        return make_valid_utf8(arrow_udf(decode_batches, "binary")(ids).cast("string"))

    def _encoder(self) -> batches.ChunkFunction:
        normaliser = SentencePieceProcessor(model_proto=self._serialized)
        return partial(
            _encode,
            normaliser=normaliser,
            encoder=WordEncoder(self._encode_words, _LATTICE_BYTES),
        )

    def _decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        data, id_offsets = batches.to_utf8(self._surfaces.take(ids))
        offsets = id_offsets[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        starts = offsets[:-1][np.diff(offsets) > 0]
        first_ids = ids[np.searchsorted(id_offsets, starts, side="right") - 1]
        prefixes = starts[
            (self._symbols[first_ids, 0] == ord(" ") + 1) & self._adds_space
        ]
        return batches.from_utf8(
            np.delete(data, prefixes), offsets - np.searchsorted(prefixes, offsets)
        ).view(pa.binary())

    def _encode_words(self, words: pa.Array) -> pa.Array:
        codes, offsets = batches.to_code_points(words)
        delimited = np.insert(codes + 1, offsets[1:], 0)
        positions, piece = find_occurrences(delimited, self._symbols)
        valid = self._merges.can_build(piece) if self._merges else slice(None)
        start = lengths_to_offsets(delimited > 0)[positions[valid]]
        piece = piece[valid]
        is_oov = np.ones(len(codes), bool)
        is_oov[start[self._lengths[piece] == 1]] = False
        start = np.append(start, np.flatnonzero(is_oov))
        start, piece = self._best_path(
            start, np.append(piece, np.full(is_oov.sum(), self._unknown)), len(codes)
        )

        is_unknown = piece == self._unknown
        if len(self._byte_ids):
            oov_codes = codes[start[is_unknown]]
            data, byte_offsets = batches.to_utf8(
                batches.from_code_points(oov_codes, np.arange(len(oov_codes) + 1))
            )
            repeats = np.ones(len(piece), np.intp)
            repeats[is_unknown] = np.diff(byte_offsets)
            ids = piece.repeat(repeats)
            ids[ids == self._unknown] = self._byte_ids[data]
        else:
            repeats = ~is_unknown | run_start_mask(piece) | np.isin(start, offsets)
            ids = piece[repeats]
        return pa.ListArray.from_arrays(
            lengths_to_offsets(repeats)[np.searchsorted(start, offsets)],
            ids.astype(np.int32),
        )

    def _best_path(
        self, start: np.ndarray, piece: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the best path by relaxing edges in order of end position, vectorised across independent segments."""
        end = start + self._lengths[piece]
        num_crossing = (
            np.bincount(start + 1, minlength=size + 1)
            - np.bincount(end, minlength=size + 1)
        ).cumsum()
        is_boundary = num_crossing == 0
        step = end - np.maximum.accumulate(np.arange(size + 1) * is_boundary)[start]
        order = np.argsort(step.astype(np.min_scalar_type(step.max())), kind="stable")
        start = start[order]
        end = end[order]
        piece = piece[order]
        ranks = self._merges and self._merges.ranks_by_place(start, end, piece, size)

        best_score = np.full(size + 1, -np.inf)
        last_edge = np.zeros(size + 1, np.intp)
        for low, high in pairwise(lengths_to_offsets(np.bincount(step)[1:])):
            edges = np.arange(low, high)
            interior = ~is_boundary[start[edges]]
            if self._merges:
                splits = start[edges[interior]]
                interior[interior] = self._merges.bridged(
                    piece[last_edge[splits]], piece[edges[interior]], splits, ranks
                )
                edges = edges[~interior]
            else:
                path_scores = (
                    np.where(interior, best_score[start[edges]], 0)
                    + self._scores[piece[edges]]
                )
                ranking = np.lexsort((start[edges], -path_scores, end[edges]))
                best = ranking[run_start_mask(end[edges][ranking])]
                edges = edges[best]
                best_score[end[edges]] = path_scores[best]
            last_edge[end[edges]] = edges

        on_path = np.zeros(size + 1, bool)
        positions = np.flatnonzero(is_boundary)[1:]
        while len(positions):
            on_path[positions] = True
            positions = start[last_edge[positions]]
            positions = positions[~is_boundary[positions]]
        return start[last_edge[on_path]], piece[last_edge[on_path]]


def _encode(
    texts: pa.Array, normaliser: SentencePieceProcessor, encoder: WordEncoder
) -> pa.Array:
    texts = pa.array(
        (normaliser.normalize(text.as_py()).replace(SPACE_MARK, " ") for text in texts),
        pa.string(),
    )
    is_space = batches.to_utf8(texts)[0] == ord(" ")
    ids, offsets = encoder(Words.cut(texts, is_space & ~np.roll(is_space, 1)))
    return pa.ListArray.from_arrays(offsets, ids)


class _MergeHistory:
    """BPE merge steps for each piece in isolation: the next merge's rank and the widths of the first and last parts."""

    def __init__(self, texts: list[str], scores: np.ndarray) -> None:
        self._depth = max(map(len, texts))
        self._rank = np.unique(-scores, return_inverse=True)[1].astype(np.int32)
        self._buildable = np.ones(len(texts), bool)
        ranks = dict(zip(texts, self._rank.tolist()))
        steps = np.tile(
            np.array([_NO_MERGE_RANK, 1, 1], np.int32), (len(texts), self._depth, 1)
        )
        for piece_id, text in enumerate(texts):
            parts, history = list(text), []
            while parts:
                merges = [
                    (ranks.get(left + right, _NO_MERGE_RANK), i)
                    for i, (left, right) in enumerate(pairwise(parts))
                ]
                rank, pos = min(merges, default=(_NO_MERGE_RANK, 0))
                history.append((rank, len(parts[0]), len(parts[-1])))
                if rank == _NO_MERGE_RANK:
                    steps[piece_id, : len(history)], self._buildable[piece_id] = (
                        history,
                        len(parts) == 1,
                    )
                    break
                parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        self._next_rank = steps[:, :, 0].flatten()
        self._first_width, self._last_width = (
            steps[:, :, side].astype(np.int16).ravel() for side in (1, 2)
        )

    def can_build(self, pieces: np.ndarray) -> np.ndarray:
        """Return a mask of the pieces reachable by merging their own characters. Other pieces are never emitted."""
        return self._buildable[pieces]

    def ranks_by_place(
        self, start: np.ndarray, end: np.ndarray, piece: np.ndarray, size: int
    ) -> np.ndarray:
        """Return the lattice's ranks indexed by length and start. The last row is a sentinel for longer spans."""
        ranks = np.full(((end - start).max() + 2, size), _NO_MERGE_RANK, np.int32)
        ranks[end - start, start] = self._rank[piece]
        return ranks

    def bridged(
        self, left: np.ndarray, right: np.ndarray, splits: np.ndarray, ranks: np.ndarray
    ) -> np.ndarray:
        """Flag adjacent pairs where a merge would cross the boundary while both pieces are built. Leftmost wins ties."""
        result = np.zeros(len(splits), bool)
        pair_idx = np.arange(len(splits))
        left = left * self._depth
        right = right * self._depth
        while len(pair_idx):
            left_width = self._last_width[left]
            cross_rank = ranks[
                np.minimum(left_width + self._first_width[right], len(ranks) - 1),
                splits - left_width,
            ]
            left_rank = self._next_rank[left]
            right_rank = self._next_rank[right]
            merged = (cross_rank < left_rank) & (cross_rank <= right_rank)
            result[pair_idx] = merged
            active = np.flatnonzero(
                ~merged & (np.minimum(left_rank, right_rank) < _NO_MERGE_RANK)
            )
            left = left + (left_rank <= right_rank)
            right = right + (left_rank > right_rank)
            pair_idx = pair_idx[active]
            splits = splits[active]
            left = left[active]
            right = right[active]
        return result
