"""Deobfuscate leetspeak, spaced-out letters and elongated words with a noisy channel model.

Each input character is a column of a lattice, whose arcs are its candidate decodings: the character itself, a
lookalike letter, or a deletion (epsilon). The Viterbi algorithm selects the path that minimises the channel cost
plus the cost under a character 5-gram model trained on the corpus itself. All costs are in nats.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm import batches
from skyledger.llm.batches import (
    Words,
    letter_mask,
    to_code_points,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_start_mask,
)

# Maps digits, symbols and Cyrillic or Greek homoglyphs to the Latin letters they substitute for.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "eéè",
    "4": "aä",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "(": "c",
    "€": "e",
    "£": "l",
    "а": "a",
    "е": "e",
    "і": "i",
    "о": "o",
    "р": "p",
    "с": "c",
    "ѕ": "s",
    "у": "y",
    "х": "x",
    "ο": "o",
}
# Characters inserted between the letters of a word, including the soft hyphen and zero-width characters.
SEPARATORS = " .-_*~/\xad\u200b\u200c\u200d\u2060\ufeff"
MASK, MASKED_LETTERS = "*", "aeiou"

LOOKALIKE_COST = 2.5
STRAY_SYMBOL_COST = 2.0
MASK_COST = 3.0
SEPARATOR_COST = 1.0
DOUBLED_LETTER_COST = 6.0
ELONGATION_COST = 1.0

CHUNK_BYTES = 1 << 21

_NGRAM_ORDER = 5
_SYMBOL_BITS = 12
_STATE_BITS = _SYMBOL_BITS * (_NGRAM_ORDER - 1)
_TABLE_BITS = 21
_SMOOTHING = 5.0
_EPSILON_CODE = 0xFFFFFFFF
_BEAM_THRESHOLD = 30.0
_MAX_PATH_LENGTH = 512
_COLUMNS_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class CharacterModel:
    """Character n-gram language model that stores within-word counts in a fixed-size hash table."""

    counts: np.ndarray

    def restored(self, text: Column | str = "text") -> Column:
        """Return the full text, lowercased and deobfuscated. Null input yields an empty string."""
        return batches.map_texts(
            text,
            lambda: lambda texts: self.restore(texts).texts(),
            "string",
            CHUNK_BYTES,
        )

    def restore(self, texts: pa.Array) -> Words:
        """Deobfuscate the words in a chunk, decoding each distinct word once."""
        words = _split_words(texts)
        codes, offsets = to_code_points(batches.pad_texts(words.distinct, "", "\n"))
        decoded = codes.copy()
        for columns, lattice in _build_lattices(codes, offsets):
            decoded[columns] = self._best_paths(lattice)
        decoded[offsets[1:] - 1] = _EPSILON_CODE
        keep_mask = decoded != _EPSILON_CODE
        return replace(
            words,
            distinct=batches.from_code_points(
                decoded[keep_mask], lengths_to_offsets(keep_mask)[offsets]
            ),
        )

    def word_costs(self, words: pa.Array) -> np.ndarray:
        """Return the negative log probability of each lowercase word or phrase."""
        ngrams, word_ids = _extract_ngrams(words)
        return np.bincount(word_ids, self._costs(ngrams), len(words))

    def _costs(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the cost of each n-gram's last symbol, interpolating each order with the next lower one."""
        probs = np.full(len(ngrams), 0.5**_SYMBOL_BITS)
        for ngram_slots, context_slots in _iter_hash_slots(ngrams):
            context_counts = self.counts.take(context_slots)
            probs = (
                np.minimum(self.counts.take(ngram_slots), context_counts)
                + _SMOOTHING * probs
            ) / (context_counts + _SMOOTHING)
        return -np.log(probs)

    def _best_paths(self, lattice: _Lattice) -> np.ndarray:
        """Run batched Viterbi decoding and return each column's output code. A state is the last four symbols."""
        path = np.arange(len(lattice.path_offsets) - 1)
        column, state, cost = (
            lattice.path_offsets[:-1],
            np.zeros(len(path), np.uint64),
            np.zeros(len(path)),
        )
        backpointer, history = path, []
        while len(path):
            fan_out = lattice.arc_offsets[column + 1] - lattice.arc_offsets[column]
            arc = concat_ranges(lattice.arc_offsets[column], fan_out)
            path, column, state, backpointer = (
                values.repeat(fan_out) for values in (path, column, state, backpointer)
            )
            symbol = lattice.symbols[arc]
            is_epsilon = lattice.meant[arc] == _EPSILON_CODE
            ngram = state << _SYMBOL_BITS | symbol
            cost = (
                cost.repeat(fan_out)
                + lattice.costs[arc]
                + np.where(is_epsilon | (ngram == 0), 0, self._costs(ngram))
            )
            cost[is_epsilon & (state == 0)] = np.inf
            finished = column + 1 == lattice.path_offsets[path + 1]
            state = (
                np.where(
                    is_epsilon, state, (ngram & (1 << _STATE_BITS) - 1) * (symbol != 0)
                )
                * ~finished
            )

            min_cost = np.full(len(lattice.path_offsets), np.inf)
            np.minimum.at(min_cost, path, cost)
            key = path.astype(np.uint64) << _STATE_BITS | state
            order = np.lexsort((cost, key))
            best = order[
                run_start_mask(key[order])
                & (cost <= min_cost[path] + _BEAM_THRESHOLD)[order]
            ]
            history.append(
                (
                    backpointer[best],
                    column[best],
                    arc[best],
                    np.flatnonzero(finished[best]),
                )
            )
            backpointer = np.flatnonzero(~finished[best])
            active = best[backpointer]
            path, column, state, cost = (
                path[active],
                column[active] + 1,
                state[active],
                cost[active],
            )

        decoded = np.zeros(lattice.path_offsets[-1], np.uint32)
        selected = np.zeros(0, np.intp)
        for backpointer, column, arc, finished in reversed(history):
            selected = np.concatenate([selected, finished])
            decoded[column[selected]] = lattice.meant[arc[selected]]
            selected = backpointer[selected]
        return decoded


def fit_character_model(docs: DataFrame) -> CharacterModel:
    """Count the letter n-grams of every word in the ``text`` column. Empty input yields a uniform model."""

    def count_partition_ngrams(
        arrow_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << _TABLE_BITS, np.int64)
        for batch in arrow_batches:
            for texts in batches.iter_chunks(batch["text"], CHUNK_BYTES):
                words = _split_words(texts)
                ngrams, word_ids = _extract_ngrams(words.distinct)
                encoded = pa.array(ngrams).dictionary_encode()
                totals = np.bincount(
                    encoded.indices.to_numpy(), np.bincount(words.sequence)[word_ids]
                ).astype(np.int64)
                for slots in _iter_hash_slots(encoded.dictionary.to_numpy()):
                    np.add.at(table, np.concatenate(slots), np.tile(totals, 2))
        used_slots = np.flatnonzero(table)
        yield pa.record_batch({"slot": used_slots, "grams": table[used_slots]})

    partial_counts = batches.map_batches(
        docs.select(batches.whole_text().alias("text")),
        count_partition_ngrams,
        "slot bigint, grams bigint",
    )
    totals = partial_counts.groupBy("slot").agg(F.sum("grams").alias("grams")).toArrow()
    counts = np.zeros(1 << _TABLE_BITS, np.float32)
    counts[totals["slot"].to_numpy()] = totals["grams"].to_numpy()
    return CharacterModel(counts)


@dataclass(frozen=True)
class _Lattice:
    """A batch of paths to decode, each a range of consecutive columns with their candidate arcs."""

    path_offsets: np.ndarray
    arc_offsets: np.ndarray
    meant: np.ndarray
    symbols: np.ndarray
    costs: np.ndarray


def _split_words(texts: pa.Array) -> Words:
    """Split into lowercase words with trailing whitespace. Runs of three or more single characters form one word."""
    texts = pc.utf8_lower(texts)
    data, offsets = batches.to_utf8(texts)
    is_boundary = np.append(True, data <= ord(" "))
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    trimmed = pc.ascii_trim(batches.from_utf8(data, boundaries), " \t\r\n.,;:?\"')")
    is_single_char = pc.utf8_length(trimmed).to_numpy() == 1
    is_single_char[1:] |= (
        is_single_char[:-1]
        & (pc.utf8_length(pc.ascii_rtrim(trimmed, "!")).to_numpy() == 1)[1:]
    )
    interior_idx = (
        np.flatnonzero(is_single_char[:-2] & is_single_char[1:-1] & is_single_char[2:])
        + 1
    )
    is_boundary[boundaries[interior_idx]] = is_boundary[
        boundaries[interior_idx + 1]
    ] = False
    return Words.cut(texts, is_boundary[:-1])


def _symbols(codes: np.ndarray) -> np.ndarray:
    """Map letters to the model's alphabet and all other characters to 0, the word boundary symbol."""
    return ((1 + codes % ((1 << _SYMBOL_BITS) - 1)) * letter_mask(codes)).astype(
        np.uint64
    )


def _extract_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams ending at each letter or end-of-word boundary, along with their word indices."""
    codes, offsets = to_code_points(batches.pad_texts(words, "", "\n"))
    symbols = _symbols(codes)
    ngrams = symbols.copy()
    follows_letter = symbols[:-1] != 0
    for _ in range(_NGRAM_ORDER - 1):
        ngrams[1:] = (ngrams[:-1] << _SYMBOL_BITS) * follows_letter | symbols[1:]
    return ngrams[ngrams != 0], offsets_to_segment_ids(offsets)[ngrams != 0]


def _iter_hash_slots(ngrams: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hash table slots of the n-grams and their contexts for each order, starting with unigrams."""

    def hash_to_slot(key: np.ndarray, salt: int) -> np.ndarray:
        return (
            (key << 4 | salt) * np.uint64(0x9E3779B97F4A7C15) >> (64 - _TABLE_BITS)
        ).view(np.int64)

    for order in range(1, _NGRAM_ORDER + 1):
        suffix = ngrams & (1 << _SYMBOL_BITS * order) - 1
        yield hash_to_slot(suffix, order), hash_to_slot(
            suffix >> _SYMBOL_BITS, order + _NGRAM_ORDER
        )


def _build_lattices(
    codes: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, _Lattice]]:
    """Yield size-bounded (columns, lattice) batches for the words that have more than one candidate decoding.

    Words longer than ``_MAX_PATH_LENGTH`` characters are decoded in segments of that length.
    """
    word_ids = offsets_to_segment_ids(offsets)
    literal_costs, candidates = _channel_candidates(codes, offsets, word_ids)
    is_ambiguous = np.zeros(len(offsets), bool)
    for positions, _, _ in candidates:
        is_ambiguous[word_ids[positions]] = True
    columns = np.flatnonzero(is_ambiguous[word_ids])

    positions = np.concatenate([columns, *(pos for pos, _, _ in candidates)])
    order = np.argsort(positions, kind="stable")
    output_codes = np.concatenate(
        [
            codes[columns],
            *(np.full(len(pos), code, np.uint32) for pos, code, _ in candidates),
        ]
    )[order]
    costs = np.concatenate(
        [
            literal_costs[columns],
            *(np.full(len(pos), cost) for pos, _, cost in candidates),
        ]
    )[order]
    symbols = _symbols(np.where(output_codes == _EPSILON_CODE, 0, output_codes))
    arc_offsets = np.append(
        np.flatnonzero(run_start_mask(positions[order])), len(positions)
    )

    path_starts = np.flatnonzero(
        (columns - offsets[word_ids[columns]]) % _MAX_PATH_LENGTH == 0
    )
    path_offsets = np.append(path_starts, len(columns))
    batch_offsets = np.append(
        np.flatnonzero(run_start_mask(path_starts // _COLUMNS_PER_BATCH)),
        len(path_starts),
    )
    for first, last in zip(batch_offsets, batch_offsets[1:]):
        begin = path_offsets[first]
        end = path_offsets[last]
        local_offsets = path_offsets[first : last + 1] - begin
        yield columns[begin:end], _Lattice(
            local_offsets, arc_offsets[begin : end + 1], output_codes, symbols, costs
        )


def _channel_candidates(
    codes: np.ndarray, offsets: np.ndarray, word_ids: np.ndarray
) -> tuple[np.ndarray, list[tuple[np.ndarray, int, float]]]:
    """Return the channel cost of leaving each character unchanged, and candidate edits as (columns, code, cost)."""
    is_latin = (codes >= ord("a")) & (codes <= ord("z"))
    is_letter = letter_mask(codes)
    is_lookalike = np.isin(codes, [ord(symbol) for symbol in LOOKALIKES], kind="table")
    # Require a Latin letter in the word, so numbers and words in other scripts are not treated as obfuscated.
    is_lookalike &= (np.diff(lengths_to_offsets(is_latin)[offsets]) > 0)[word_ids]
    lookalike_idx = np.flatnonzero(is_lookalike)
    candidates = [
        (
            lookalike_idx[codes[lookalike_idx] == ord(symbol)],
            ord(letter),
            LOOKALIKE_COST,
        )
        for symbol, replacements in LOOKALIKES.items()
        for letter in replacements
    ]

    is_word_char = is_letter | is_lookalike
    prefix_counts = lengths_to_offsets(is_word_char)
    sep_idx = np.flatnonzero(
        np.isin(codes, [ord(separator) for separator in SEPARATORS], kind="table")
    )
    sep_idx = sep_idx[
        (prefix_counts[sep_idx] > prefix_counts[offsets[word_ids[sep_idx]]])
        & (prefix_counts[sep_idx] < prefix_counts[offsets[word_ids[sep_idx] + 1]])
    ]
    candidates.append((sep_idx, _EPSILON_CODE, SEPARATOR_COST))
    candidates += [
        (sep_idx[codes[sep_idx] == ord(MASK)], ord(letter), MASK_COST)
        for letter in MASKED_LETTERS
    ]

    # Every word ends in a newline, so a repeated run cannot cross words or overrun the array.
    repeats = np.flatnonzero(is_word_char & ~run_start_mask(codes))
    is_elongated = (codes[repeats + 1] == codes[repeats]) | (
        codes[repeats - 2] == codes[repeats]
    )
    candidates += [
        (repeats[is_elongated], _EPSILON_CODE, ELONGATION_COST),
        (repeats[~is_elongated], _EPSILON_CODE, DOUBLED_LETTER_COST),
    ]

    is_stray_symbol = (
        is_lookalike & ~is_letter & (codes != ord("!")) & (codes != ord("("))
    )
    return is_stray_symbol * np.float32(STRAY_SYMBOL_COST), candidates
