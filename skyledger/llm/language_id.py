"""Nearest-centroid language identification with multiple centroids per language.

Each text is encoded as an L2-normalised TF-IDF vector of hashed letter n-grams. Each language's examples are
clustered by spherical k-means, so its scripts and registers get separate centroids. A text is assigned the language
of the centroid with the highest cosine similarity, and is rejected if that similarity is too low for its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, broadcast, col, xxhash64

from skyledger.llm.batches import (
    letter_mask,
    iter_chunks,
    to_code_points,
    map_batches,
    map_texts,
    lengths_to_offsets,
    pad_texts,
    whole_text,
)
from skyledger.operators.ordering import top_n_per_group

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean"

_FEATURE_BITS = 14
_NUM_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 3
_CHUNK_BYTES, _CHUNK_ROWS = 1 << 17, 64
_OVERSAMPLING_FACTOR = 1.25
_KMEANS_ITERATIONS = 10
_MIN_CLUSTER_SIZE = 10
_MINOR_CLUSTER_FRACTION = 0.25
_LENGTH_BANDS = 8


@dataclass(frozen=True)
class LanguageModel:
    """Centroids, each with its language label and that language's expected cosine similarity by text length."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    usual_cosines: list[tuple[list[float], list[float]]]

    def classify(
        self, text: Column | str = "text", least_closeness: float = 0.4
    ) -> Column:
        """Classify the full text, returning a struct of ``lang_pred``, cosine similarity ``score`` and ``rejected``.

        A text is rejected if its score is below ``least_closeness`` times the expected score for its language and
        length; the nearest language is still reported. Null texts and texts without letters are rejected as ``und``
        with score 0. Ties go to the language that sorts first. A model fitted on no examples predicts ``und`` for
        every text and rejects only those without letters.
        """
        predict = partial(self._judge, least_closeness=least_closeness)
        return map_texts(
            text, lambda: predict, PREDICTION_SCHEMA, _CHUNK_BYTES, _CHUNK_ROWS
        )

    def _judge(self, texts: pa.Array, least_closeness: float) -> pa.Array:
        counts = _count_ngrams(texts)
        sizes = counts.sum(axis=1)
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        rejected = sizes == 0
        if self.languages:
            # Round off floating-point noise, which depends on how the matrix product is blocked.
            cosines = (
                _tfidf_vectors(counts, self.idf).astype(np.float64) @ self.centroids.T
            ).round(9)
            nearest = cosines.argmax(axis=1)
            scores = cosines.max(axis=1).clip(0, 1)
            for centroid in np.unique(nearest):
                mask = (nearest == centroid) & (sizes > 0)
                expected_scores = np.interp(
                    np.sqrt(sizes[mask]), *self.usual_cosines[centroid]
                )
                labels[mask], rejected[mask] = (
                    self.languages[centroid],
                    scores[mask] < least_closeness * expected_scores,
                )
        columns = [pa.array(labels, pa.string()), pa.array(scores), pa.array(rejected)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "rejected"])


def fit_language_model(
    examples: DataFrame, max_centroids: int = 4, texts_per_language: int = 800
) -> LanguageModel:
    """Fit up to ``max_centroids`` centroids per language from the ``text`` and ``lang`` columns.

    Document frequencies cover all examples. Centroids are fitted on at most ``texts_per_language`` distinct texts
    per language, sampled by hash. Rows with a null language or no letters are dropped. Other columns are ignored.
    """
    labelled = examples.filter("lang IS NOT NULL").select(
        "lang", whole_text().alias("text")
    )
    labelled = labelled.filter(col("text").rlike(r"\p{L}"))
    idf = _compute_idf(labelled)

    vector_schema = "features array<int>, weights array<float>, size bigint"
    vector = map_texts(
        "text",
        lambda: partial(_sparse_vectors, idf=idf),
        vector_schema,
        _CHUNK_BYTES,
        _CHUNK_ROWS,
    )
    vectors = _sample_per_language(labelled, texts_per_language).select(
        "lang", "draw", vector.alias("vector")
    )
    by_language = vectors.select("lang", "draw", "vector.*").groupBy("lang")
    cluster_schema = "lang string, centroid array<float>, share double, root_sizes array<double>, cosines array<double>"
    clusters = (
        by_language.applyInArrow(
            lambda group: _fit_spherical_kmeans(group, max_centroids), cluster_schema
        )
        .toArrow()
        .sort_by("lang")
    )

    centroids = (
        pc.list_flatten(clusters["centroid"])
        .to_numpy()
        .reshape(-1, _NUM_FEATURES)
        .astype(np.float64)
    )
    is_valid = _valid_cluster_mask(
        centroids, clusters["lang"].to_numpy(), clusters["share"].to_numpy()
    )
    valid_clusters = (
        clusters.drop_columns("centroid").filter(pa.array(is_valid)).to_pydict()
    )
    return LanguageModel(
        idf,
        centroids[is_valid],
        valid_clusters["lang"],
        list(zip(valid_clusters["root_sizes"], valid_clusters["cosines"])),
    )


def _compute_idf(labelled: DataFrame) -> np.ndarray:
    """Compute smoothed IDF weights. Each task aggregates into one array, whose last entry is its document count."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(_NUM_FEATURES + 1, np.int64)
        for batch in batches:
            doc_freqs[-1] += len(batch)
            for texts in iter_chunks(batch["text"], _CHUNK_BYTES, _CHUNK_ROWS):
                doc_freqs[:-1] += np.count_nonzero(_count_ngrams(texts), axis=0)
        nonzero_idx = np.flatnonzero(doc_freqs)
        yield pa.record_batch({"feature": nonzero_idx, "texts": doc_freqs[nonzero_idx]})

    partial_counts = map_batches(
        labelled.select("text"), count_doc_freqs, "feature bigint, texts bigint"
    )
    totals = (
        partial_counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    )
    doc_freqs = np.bincount(
        totals["feature"].to_numpy(), totals["texts"].to_numpy(), _NUM_FEATURES + 1
    )
    return (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32)


def _sample_per_language(labelled: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` distinct texts per language, taking those with the lowest hashes.

    Rows are pre-filtered by a hash threshold based on an approximate distinct count, so few extra texts are shuffled.
    """
    hashed = labelled.withColumn("draw", xxhash64("text") / 2.0**64 + 0.5)
    threshold_col = (
        _OVERSAMPLING_FACTOR * sample_size / approx_count_distinct("draw")
    ).alias("last_draw")
    thresholds = (
        hashed.groupBy("lang")
        .agg(threshold_col)
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .toArrow()
    )
    if len(thresholds) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {MAX_LANGUAGES} values, so it can hardly name languages"
        )
    candidates = hashed.join(
        broadcast(labelled.sparkSession.createDataFrame(thresholds)), "lang"
    ).filter("draw <= last_draw")
    return top_n_per_group(
        candidates.select("lang", "draw", "text").distinct(),
        ["lang"],
        "draw",
        sample_size,
        "place",
    )


def _fit_spherical_kmeans(rows: pa.Table, max_centroids: int) -> pa.Table:
    """Fit spherical k-means on one language's sample, initialised from the mean and long, dissimilar texts."""
    rows = rows.sort_by("draw")
    vectors = np.zeros((len(rows), _NUM_FEATURES), np.float32)
    row_idx = np.arange(len(rows)).repeat(
        pc.list_value_length(rows["features"]).to_numpy()
    )
    vectors[row_idx, pc.list_flatten(rows["features"]).to_numpy()] = pc.list_flatten(
        rows["weights"]
    ).to_numpy()
    sqrt_sizes = np.sqrt(rows["size"].to_numpy())

    centroids = _l2_normalise(vectors.sum(axis=0, keepdims=True))
    too_short = sqrt_sizes < np.median(sqrt_sizes)
    while len(centroids) < min(max_centroids, len(rows) // _MIN_CLUSTER_SIZE):
        centroids = np.vstack(
            [
                centroids,
                vectors[np.argmin((vectors @ centroids.T).max(axis=1) + too_short)],
            ]
        )
    for _ in range(_KMEANS_ITERATIONS):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        membership = (nearest == np.unique(nearest)[:, None]).astype(np.float32)
        centroids = _l2_normalise(membership @ vectors)

    # Use leave-one-out similarity within each cluster, since an unseen text does not contribute to any centroid.
    cluster_sums = membership @ vectors
    cluster_ids = membership.argmax(axis=0)
    dot_products = (vectors @ cluster_sums.T)[np.arange(len(rows)), cluster_ids] - 1
    cosines = (
        dot_products
        / np.sqrt(
            np.maximum(
                (cluster_sums**2).sum(axis=1)[cluster_ids] - 2 * dot_products - 1, 1
            )
        )
    ).clip(0, 1)
    bands = np.array_split(
        np.argsort(sqrt_sizes, kind="stable"), min(_LENGTH_BANDS, len(rows))
    )
    curve = [
        [0.0, *(float(np.median(values[band])) for band in bands)]
        for values in (sqrt_sizes, cosines)
    ]
    return pa.table(
        {
            "lang": rows["lang"][: len(centroids)],
            "centroid": list(centroids),
            "share": membership.mean(axis=1, dtype=np.float64),
            "root_sizes": [curve[0]] * len(centroids),
            "cosines": [curve[1]] * len(centroids),
        }
    )


def _valid_cluster_mask(
    centroids: np.ndarray, languages: np.ndarray, cluster_fractions: np.ndarray
) -> np.ndarray:
    """Return a mask excluding minor clusters closer to another language's mean, as they are likely mislabelled."""
    if not len(centroids):
        return np.zeros(0, bool)
    labels, label_ids = np.unique(languages, return_inverse=True)
    means = _l2_normalise(
        ((label_ids == np.arange(len(labels))[:, None]) * cluster_fractions) @ centroids
    )
    return ((centroids @ means.T).argmax(axis=1) == label_ids) | (
        cluster_fractions >= _MINOR_CLUSTER_FRACTION
    )


def _count_ngrams(texts: pa.Array) -> np.ndarray:
    """Count the hashed n-grams in each text. A run of non-letter characters is a single word boundary."""
    codes, offsets = to_code_points(
        pad_texts(pc.utf8_lower(texts), " " * (_MAX_NGRAM_LENGTH - 1), " ")
    )
    is_letter = letter_mask(codes)
    symbols = codes * is_letter
    # N-grams end on a letter or on the boundary after one; unigrams end only on a letter.
    is_ngram_end = is_letter | np.roll(is_letter, 1)
    row_offsets = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << _FEATURE_BITS, np.diff(offsets)
    )
    hashes = np.zeros(len(codes), np.uint32)
    flat_indices = []
    for length in range(1, _MAX_NGRAM_LENGTH + 1):
        hashes = (
            np.roll(hashes ^ (hashes >> 15), 1) + symbols + np.uint32(length)
        ) * np.uint32(0x9E3779B1)
        flat_indices.append(
            (row_offsets | (hashes >> (32 - _FEATURE_BITS)))[
                is_letter if length == 1 else is_ngram_end
            ]
        )
    return np.bincount(
        np.concatenate(flat_indices), minlength=len(texts) * _NUM_FEATURES
    ).reshape(len(texts), _NUM_FEATURES)


def _tfidf_vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return L2-normalised TF-IDF vectors, using square-root TF so that a repeated line cannot dominate."""
    return _l2_normalise(np.sqrt(counts.astype(np.float32)) * idf)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.square(vectors).sum(axis=1, keepdims=True))
    return vectors / np.where(norms > 0, norms, 1)


def _sparse_vectors(texts: pa.Array, idf: np.ndarray) -> pa.Array:
    counts = _count_ngrams(texts)
    offsets = lengths_to_offsets(np.count_nonzero(counts, axis=1))
    features = pa.ListArray.from_arrays(offsets, np.nonzero(counts)[1].astype(np.int32))
    weights = pa.ListArray.from_arrays(offsets, _tfidf_vectors(counts, idf)[counts > 0])
    return pa.StructArray.from_arrays(
        [features, weights, counts.sum(axis=1)], ["features", "weights", "size"]
    )
