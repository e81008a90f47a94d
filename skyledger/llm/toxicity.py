"""Toxicity scoring for deobfuscated text.

The classifier is a noisy-OR model over whole-word and prefix features ("cues"): each feature present in a text
independently makes it toxic with some probability. The weights are sparse, so length alone does not make a text
toxic. A final calibration step learns how features reinforce each other and how much to discount them in long texts.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, xxhash64

from skyledger.llm import batches
from skyledger.llm.batches import (
    Words,
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_start_mask,
)
from skyledger.llm.deobfuscation import CHUNK_BYTES, CharacterModel, fit_character_model
from skyledger.sources.scratch import spooled

THRESHOLD = 0.5

_STEM_LENGTHS = range(3, 9)
_MIN_LIKELIHOOD_RATIO = 4.0
_SPARSITY_PRIOR = 2.0
_EM_ITERATIONS = 400
_NEGLIGIBLE_RATE = 0.02
_SHORT_TEXT = 100
_LABEL_NOISE_COST = 7.0


class Calibration(NamedTuple):
    """Parameters that map summed feature rates to a text-level rate. The defaults are the identity mapping."""

    log_scale: float = 0.0
    reinforcement: float = 1.0
    dilution: float = 0.0

    def rate(self, evidence: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return each text's calibrated rate from its summed feature rates (``evidence``) and word count."""
        return (
            np.exp(self.log_scale)
            * evidence**self.reinforcement
            / (1 + words / _SHORT_TEXT) ** self.dilution
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR classifier. A text is non-toxic with probability ``exp(-(base rate + calibrated feature rate))``."""

    characters: CharacterModel
    cues: np.ndarray
    rates: np.ndarray
    base_rate: float
    calibration: Calibration = Calibration()

    def score(self, text: Column | str = "text") -> Column:
        """Return each text's toxicity probability. Texts with no features, including null or empty, score lowest."""
        return batches.map_texts(text, lambda: self._scores, "double", CHUNK_BYTES)

    def _scores(self, texts: pa.Array) -> pa.Array:
        evidence, word_counts = _sum_feature_rates(
            self.characters.restore(texts), self.cues, self.rates
        )
        return pa.array(
            -np.expm1(-self.base_rate - self.calibration.rate(evidence, word_counts))
        )


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 30_000
) -> ToxicityModel:
    """Fit a toxicity model on documents (``doc_id``, ``text``) and labels (``doc_id``, ``toxic`` 0 or 1).

    The character model is fitted on all documents. The classifier is fitted on the deobfuscated texts of at most
    ``max_examples`` labelled ids, sampled by hash. Null labels and labels with no matching document are ignored and
    don't count towards that limit. Texts are deduplicated, and treated as toxic if any of their labels is toxic.
    If there are no toxic examples, every score is 0. Other columns are ignored.
    """
    character_model = fit_character_model(docs)
    valid_labels = labels.selectExpr("doc_id", "int(toxic) AS toxic").filter(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(
        xxhash64("doc_id"), "doc_id", "toxic"
    ).limit(max_examples)
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    deduplicated_docs = labelled_docs.groupBy("text").agg(
        (F.max("toxic") == 1).alias("toxic")
    )

    with spooled(
        deduplicated_docs.select(character_model.restored().alias("text"), "toxic"),
        "examples",
    ) as examples:
        num_examples, num_toxic = examples.selectExpr(
            "count(*)", "count_if(toxic)"
        ).first()
        if not num_toxic:
            return ToxicityModel(
                character_model, np.zeros(0, np.int64), np.zeros(0), 0.0
            )
        cues, doc_freqs = _select_features(examples, num_toxic / (num_examples + 1))
        features_col = batches.map_texts(
            "text", lambda: partial(_encode_feature_lists, cues=cues), "array<int>"
        )
        toxic_features = (
            examples.filter("toxic")
            .select(features_col.alias("cues"))
            .orderBy("cues")
            .toArrow()["cues"]
        )
        rates, base_rate = _fit_rates(
            toxic_features.combine_chunks(), doc_freqs, num_examples
        )
        cues, rates = cues[rates > _NEGLIGIBLE_RATE], rates[rates > _NEGLIGIBLE_RATE]
        return ToxicityModel(
            character_model,
            cues,
            rates,
            base_rate,
            _calibrate(examples, cues, rates, base_rate),
        )


def _select_features(
    examples: DataFrame, toxic_fraction: float
) -> tuple[np.ndarray, np.ndarray]:
    """Select toxic-associated features by likelihood ratio. Return their sorted hashes and document frequencies."""

    def count_features(
        arrow_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrow_batches:
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
            for texts in batches.iter_chunks(batch["text"], CHUNK_BYTES):
                text_ids, cue_ids, cues = _extract_features(_split(texts))
                toxic_freqs, doc_freqs = (
                    np.bincount(ids, minlength=len(cues))
                    for ids in (cue_ids[is_toxic[text_ids]], cue_ids)
                )
                yield pa.record_batch(
                    {"cue": cues, "toxic": toxic_freqs, "texts": doc_freqs}
                )
                is_toxic = is_toxic[len(texts) :]

    partial_counts = batches.map_batches(
        examples, count_features, "cue bigint, toxic bigint, texts bigint"
    )
    totals = partial_counts.groupBy("cue").agg(
        F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts")
    )
    log_likelihood_ratio = (
        f"toxic * ln(toxic / texts / {toxic_fraction}D)"
        f" + (texts - toxic) * nvl(ln((1 - toxic / texts) / {1 - toxic_fraction}D), 0)"
    )
    candidates = totals.filter(f"toxic > texts * {toxic_fraction}D").withColumn(
        "evidence", expr(log_likelihood_ratio)
    )
    table = (
        candidates.filter(f"evidence >= {_MIN_LIKELIHOOD_RATIO}")
        .select("cue", "texts")
        .toArrow()
        .sort_by("cue")
    )
    return table["cue"].to_numpy(), table["texts"].to_numpy()


def _fit_rates(
    toxic_features: pa.ListArray, doc_freqs: np.ndarray, num_examples: int
) -> tuple[np.ndarray, float]:
    """Fit rates by expectation maximisation. Non-toxic texts only contribute counts, so they needn't be collected.

    Each feature gets a pseudocount of ``_SPARSITY_PRIOR`` non-toxic texts, which drives the rate towards zero for
    features that only co-occur with stronger ones.
    """
    text_ids = pc.list_parent_indices(toxic_features).to_numpy()
    cue_ids = toxic_features.flatten().to_numpy().astype(np.intp)
    rates = np.full(len(doc_freqs), 0.1)
    base_rate = 0.1
    for _ in range(_EM_ITERATIONS):
        inverse_probs = -1 / np.expm1(
            -base_rate - np.bincount(text_ids, rates[cue_ids], len(toxic_features))
        )
        rates = (
            rates
            * np.bincount(cue_ids, inverse_probs[text_ids], len(rates))
            / (doc_freqs + _SPARSITY_PRIOR)
        )
        base_rate = (base_rate * inverse_probs.sum() + 0.1) / (
            num_examples + _SPARSITY_PRIOR
        )
        is_active = rates[cue_ids] > 1e-9
        text_ids = text_ids[is_active]
        cue_ids = cue_ids[is_active]
    return rates, float(base_rate)


def _calibrate(
    examples: DataFrame, cues: np.ndarray, rates: np.ndarray, base_rate: float
) -> Calibration:
    """Grid-search the maximum a posteriori calibration, with a prior centred on the identity mapping."""

    def compute_stats(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            _sum_feature_rates(_split(texts), cues, rates), ["evidence", "words"]
        )

    stats = examples.select(
        batches.map_texts(
            "text", lambda: compute_stats, "evidence double, words bigint"
        ),
        "toxic",
    )
    with_cues = (
        stats.toDF("text", "toxic").select("text.*", "toxic").filter("evidence > 0")
    )
    evidence, word_counts, is_toxic = (
        column.to_numpy() for column in with_cues.toArrow().columns
    )

    def compute_loss(calibration: Calibration) -> float:
        rate = base_rate + calibration.rate(evidence, word_counts)
        l2_penalty = np.square(np.subtract(calibration, Calibration())).sum()
        return round(
            np.where(
                is_toxic, -np.log(-np.expm1(-rate)), np.minimum(rate, _LABEL_NOISE_COST)
            ).sum()
            + l2_penalty,
            6,
        )

    grid = itertools.product(
        np.arange(-2, 3.1, 0.25), np.arange(1, 3.1, 0.25), np.arange(0, 1.1, 0.25)
    )
    return min((Calibration(*map(float, params)) for params in grid), key=compute_loss)


def _sum_feature_rates(
    words: Words, cues: np.ndarray, rates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the summed rates of each text's distinct features, and each text's word count."""
    text_ids, cue_ids, _ = _extract_features(words, cues)
    word_counts = np.diff(words.text_offsets)
    return (
        np.bincount(text_ids, rates[cue_ids], len(word_counts)).astype(float),
        word_counts,
    )


def _split(texts: pa.Array) -> Words:
    return Words.cut(texts, batches.to_utf8(texts)[0] <= ord(" "))


def _encode_feature_lists(texts: pa.Array, cues: np.ndarray) -> pa.Array:
    text_ids, cue_ids, _ = _extract_features(_split(texts), cues)
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(text_ids, minlength=len(texts))),
        cue_ids.astype(np.int32),
    )


def _extract_features(
    words: Words, cues: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct (text, feature) index pairs as two arrays, plus the vocabulary ``cues`` (default: all found)."""
    code_points, offsets = batches.to_code_points(
        batches.pad_texts(words.distinct, "", " ")
    )
    boundaries = np.flatnonzero(
        np.diff(batches.letter_mask(code_points), prepend=False)
    )
    starts, ends = boundaries[::2], boundaries[1::2]
    lengths = np.column_stack(
        [ends - starts, *(np.full(len(starts), length) for length in _STEM_LENGTHS)]
    )
    run_ids, length_ids = np.nonzero(lengths <= lengths[:, :1])
    hashes = batches.substring_hashes(
        code_points, starts[run_ids], starts[run_ids] + lengths[run_ids, length_ids]
    )
    hashes = pa.array((hashes + (length_ids == 0)).view(np.int64))

    cues = hashes.unique().to_numpy() if cues is None else cues
    cue_ids = pc.index_in(hashes, pa.array(cues)).fill_null(-1).to_numpy()
    word_ids = (np.searchsorted(offsets, starts, side="right") - 1)[
        run_ids[cue_ids >= 0]
    ]
    cue_ids, text_offsets = words.expand(
        cue_ids[cue_ids >= 0],
        lengths_to_offsets(np.bincount(word_ids, minlength=len(words.distinct))),
    )
    packed_pairs = np.sort(offsets_to_segment_ids(text_offsets) << 32 | cue_ids)
    packed_pairs = packed_pairs[run_start_mask(packed_pairs)]
    return packed_pairs >> 32, packed_pairs & 0xFFFFFFFF, cues
