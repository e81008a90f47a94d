"""Tokenise full texts with a byte-level BPE vocabulary from the ``tokenizers`` library."""

from __future__ import annotations

import json
from functools import partial
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from tokenizers import Tokenizer

from skyledger.llm.batches import (
    WordEncoder,
    Words,
    from_utf8,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
    to_utf8,
)

ID_BYTES = 4

_SPACES, _PUNCTUATION = " \n", ".,"
_CHUNK_BYTES = 1 << 22
_WORD_BYTES_PER_BATCH = 1 << 13


def tokenise_to_segments(
    text: Column | str,
    tokenizer_file: str | PathLike[str],
    end_id: int,
    run_length: int,
) -> Column:
    """Tokenise the full text, append ``end_id`` and split the ids into an array of ``run_length``-token segments.

    Each segment is a binary value of little-endian uint32 ids, and only the last may be shorter. Null or empty text
    yields only ``end_id``. The ids match the library's output, but each task encodes a distinct word only once.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    if not _is_plain_byte_level(config):
        raise ValueError(f"{tokenizer_file} is no plain byte-level BPE vocabulary")
    sizes = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    sizes |= {
        token["id"]: len(token["content"].encode()) for token in config["added_tokens"]
    }
    token_bytes = np.bincount(list(sizes), list(sizes.values())).astype(np.int32)

    def create_encoder():
        encode = partial(
            _encode_words,
            tokenizer=Tokenizer.from_str(tokenizer_json),
            token_bytes=token_bytes,
        )
        return partial(
            _encode_segments,
            encoder=WordEncoder(encode, _WORD_BYTES_PER_BATCH),
            end_id=end_id,
            run_length=run_length,
        )

    return map_texts(text, create_encoder, "array<binary>", _CHUNK_BYTES)


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether tokens reproduce the input bytes exactly and never cross a ``_word_end_mask`` boundary."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        not any(config[step] for step in ("normalizer", "truncation", "padding"))
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"] or token["rstrip"] for token in config["added_tokens"]
        )
        and not any(
            set(token["content"]) & set(_SPACES + _PUNCTUATION)
            for token in config["added_tokens"]
        )
    )


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of whitespace after a known non-whitespace character and punctuation after a letter in a-z."""
    ends_non_space = (data > ord(" ")) & (data < 0x7F)
    ends_non_space[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_letter = (data >= ord("a")) & (data <= ord("z"))
    is_space, is_punct = (
        np.any([data == ord(char) for char in chars], axis=0)
        for chars in (_SPACES, _PUNCTUATION)
    )
    return is_space & np.roll(ends_non_space, 1) | is_punct & np.roll(is_letter, 1)


def _encode_words(
    words: pa.Array, tokenizer: Tokenizer, token_bytes: np.ndarray
) -> pa.Array:
    """Encode words, first concatenating those the tokenizer would split anyway, which halves its run time."""
    data, offsets = to_utf8(words)
    splits = offsets[1:-1]
    parts = from_utf8(
        data, np.concatenate([[0], splits[~_word_end_mask(data)[splits]], [len(data)]])
    ).to_pylist()
    (encoding,) = tokenizer.encode_batch_fast(
        [parts], is_pretokenized=True, add_special_tokens=False
    )
    ids = np.array(encoding.ids, np.int32)
    return pa.ListArray.from_arrays(
        np.searchsorted(lengths_to_offsets(token_bytes[ids]), offsets), ids
    )


def _encode_segments(
    texts: pa.Array, encoder: WordEncoder, end_id: int, run_length: int
) -> pa.Array:
    ids, offsets = encoder(Words.cut(texts, _word_end_mask(to_utf8(texts)[0])))
    ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
    offsets = offsets + np.arange(len(offsets))
    num_segments = -(-np.diff(offsets) // run_length)
    starts = (
        offsets[:-1].repeat(num_segments)
        + concat_ranges(np.zeros_like(num_segments), num_segments) * run_length
    )
    byte_offsets = (np.append(starts, len(ids)) * ID_BYTES).astype(np.int32)
    values = pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
    )
    return pa.ListArray.from_arrays(lengths_to_offsets(num_segments), values)
