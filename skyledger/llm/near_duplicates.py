"""Group near-duplicate documents into classes using ProbMinHash LSH banding and exact verification.

Two texts are connected by an edge if they share a band and their exact similarity meets the threshold. Classes are
the connected components of this graph, computed without materializing all candidate pairs of a bucket:

1. Deduplicate identical texts.
2. Verify each bucket member against the bucket's anchor, its minimum id. This resolves a group of near-duplicates
   of any size with one comparison per member.
3. In buckets that still span several classes, prune texts with too much unique shingle weight to meet the threshold
   with any other text. This eliminates buckets whose members share only boilerplate.
4. Compare the remaining texts in tiles of bounded size, skipping pairs within the bucket's largest class. Only this
   step is quadratic in bucket size, for texts whose similarities all fall just below the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2, struct, unhex

from skyledger.functions.sql import aliased_columns
from skyledger.llm.batches import iter_chunks, map_batches, map_texts, whole_text
from skyledger.llm.prob_minhash import (
    CHUNK_BYTES,
    iter_shingle_bags,
    band_keys,
    similarity,
    similarity_upper_bounds,
)
from skyledger.operators.components import connected_components
from skyledger.operators.skew import skew_safe_join
from skyledger.sources.scratch import materialize, spooled

_EDGE_SCHEMA = "source bigint, target bigint"
_FLOAT_TOLERANCE = 1e-9
_BLOCK_BYTES = 1 << 21


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Finds texts whose probability Jaccard similarity is at least ``threshold``.

    Shingles are n-grams of ``words`` lower-cased, whitespace-separated words; a shorter text is a single shingle. A
    shingle that occurs n times has weight 1 + ln n. With the default bands, the false negative rate for a pair exactly
    at the threshold is 5 in 100,000. A tile holds two blocks of about ``block_texts`` texts each.
    """

    threshold: float = 0.8
    words: int = 5
    bands: int = 25
    band_size: int = 5
    block_texts: int = 192

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return each ``doc_id`` with its ``class_id``, the minimum id in its connected component.

        Null, empty and blank texts form one class. Duplicate ids count once, using the text with the smallest digest.
        Rows with a null id are excluded and other columns are ignored. Empty input returns no rows.
        """
        texts = docs.select(
            col("doc_id").cast("bigint"), whole_text().alias("text")
        ).filter("doc_id IS NOT NULL")
        with ExitStack() as stack:

            def spool(df: DataFrame, label: str) -> DataFrame:
                return stack.enter_context(spooled(df, label))

            sketches = spool(self._sketches(texts), "sketches")
            distinct_sketches = sketches.groupBy("digest", "buckets").agg(
                F.min("doc_id").alias("doc_id")
            )
            members = spool(_find_candidate_buckets(distinct_sketches), "buckets")
            candidates = spool(_deduplicate_by_doc_id(texts, members), "candidates")

            edges = spool(self._anchor_links(members, candidates), "links")
            unresolved = spool(
                _find_unresolved_buckets(members, connected_components(edges)), "mixed"
            )
            if not unresolved.isEmpty():
                remaining_candidates = spool(
                    self._without_loners(
                        candidates.join(unresolved, "doc_id", "left_semi")
                    ),
                    "hopeful",
                )
                edges = edges.unionByName(
                    self._tile_links(unresolved, remaining_candidates)
                )
            return materialize(
                _assign_class_ids(sketches, connected_components(edges)), "classes"
            )

    def keep_one(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to the row with the minimum id in each class. All columns and all null-id rows are kept."""
        deduplicated = _deduplicate_by_doc_id(
            docs, self.classes(docs).filter("doc_id = class_id")
        )
        return deduplicated.union(docs.filter("doc_id IS NULL"))

    def _sketches(self, texts: DataFrame) -> DataFrame:
        compute_band_keys = partial(
            band_keys, words=self.words, bands=self.bands, band_size=self.band_size
        )
        with_digest = texts.withColumn("digest", _digest("text"))
        with_buckets = with_digest.withColumn(
            "buckets",
            map_texts("text", lambda: compute_band_keys, "array<bigint>", CHUNK_BYTES),
        )
        return with_buckets.groupBy("doc_id").agg(
            *aliased_columns(digest="min(digest)", buckets="min_by(buckets, digest)")
        )

    def _anchor_links(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Return an edge for each anchor-member pair that meets the threshold. Each pair is verified once."""

        def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                scores = map(
                    similarity,
                    iter_shingle_bags(batch["text"], self.words),
                    iter_shingle_bags(batch["anchor_text"], self.words),
                )
                yield batch.select(["source", "target"]).filter(
                    self._reached(np.fromiter(scores, float))
                )

        pairs = (
            members.filter("doc_id != anchor")
            .select("doc_id", "anchor")
            .distinct()
            .join(texts, "doc_id")
        )
        text_pairs = skew_safe_join(
            pairs,
            texts.selectExpr("doc_id AS anchor", "text AS anchor_text"),
            ["anchor"],
        )
        return map_batches(
            text_pairs.withColumnsRenamed({"anchor": "source", "doc_id": "target"}),
            verify_pairs,
            _EDGE_SCHEMA,
        )

    def _without_loners(self, texts: DataFrame) -> DataFrame:
        """Prune texts whose total shared shingle weight, an upper bound on similarity, is below the threshold."""

        def explode_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                doc_ids = batch["doc_id"].to_numpy()
                for chunk in iter_chunks(batch["text"]):
                    shingles, weights = zip(*iter_shingle_bags(chunk, self.words))
                    shingle_doc_ids = doc_ids[: len(chunk)].repeat(
                        list(map(len, shingles))
                    )
                    doc_ids = doc_ids[len(chunk) :]
                    columns = [
                        shingle_doc_ids,
                        np.concatenate(shingles).view(np.int64),
                        np.concatenate(weights),
                    ]
                    yield pa.record_batch(columns, ["doc_id", "shingle", "weight"])

        by_shingle = map_batches(
            texts, explode_shingles, "doc_id bigint, shingle bigint, weight double"
        ).groupBy("shingle")
        unshared_shingles = by_shingle.agg(
            *aliased_columns(
                texts="count(*)", doc_id="min(doc_id)", weight="min(weight)"
            )
        ).filter("texts = 1")
        shared_weights = unshared_shingles.groupBy("doc_id").agg(
            *aliased_columns(shared="1 - sum(weight)")
        )
        return texts.join(
            shared_weights.filter(~self._reached(col("shared"))), "doc_id", "left_anti"
        )

    def _tile_links(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Split each bucket into blocks, and compare each block outside its largest class with every other block."""
        with_sizes = members.join(
            texts.selectExpr("doc_id", "octet_length(text) AS bytes"), "doc_id"
        )
        load_expr = (
            f"sum(least(greatest(1 / {self.block_texts}, bytes / {_BLOCK_BYTES}), 1))"
        )
        class_loads = with_sizes.groupBy("bucket", "component").agg(
            *aliased_columns(load=load_expr)
        )
        layouts = class_loads.groupBy("bucket").agg(
            *aliased_columns(
                largest="max_by(component, struct(load, component))",
                inner_blocks="ceil(max(load))",
                outer_blocks="ceil(sum(load) - max(load))",
            )
        )
        # Floating-point sums may round differently on a task retry, so materialize one layout for all members to read.
        layouts = materialize(layouts.filter("outer_blocks > 0"), "layouts")
        block_assignments = skew_safe_join(with_sizes, layouts, ["bucket"]).selectExpr(
            "bucket",
            "doc_id",
            "component",
            "if(component = largest, outer_blocks + pmod(xxhash64(doc_id), inner_blocks),"
            " pmod(xxhash64(doc_id), outer_blocks)) AS block",
            "explode(sequence(0, outer_blocks + if(component = largest, 0, inner_blocks) - 1)) AS partner",
        )
        tile_members = block_assignments.filter("partner != block").select(
            "bucket",
            "doc_id",
            "component",
            *aliased_columns(
                low="least(block, partner)", high="greatest(block, partner)"
            ),
        )
        tiles = tile_members.join(texts, "doc_id").groupBy("bucket", "low", "high")
        return tiles.applyInArrow(
            lambda tile: self._spanning_links(tile), _EDGE_SCHEMA
        ).distinct()

    def _spanning_links(self, tile: pa.Table) -> pa.Table:
        """Return a spanning forest of verified edges between the tile's components."""
        bags = list(iter_shingle_bags(tile["text"].combine_chunks(), self.words))
        candidate_mask = np.triu(self._reached(similarity_upper_bounds(bags)), 1)
        components = tile["component"].to_numpy()
        labels, edges = components.copy(), []
        for i in np.flatnonzero(candidate_mask.any(axis=1)):
            for j in np.flatnonzero(candidate_mask[i] & (labels != labels[i])):
                if labels[i] != labels[j] and self._reached(
                    similarity(bags[i], bags[j])
                ):
                    labels[labels == labels[j]] = labels[i]
                    edges.append((components[i], components[j]))
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["source", "target"]
        )

    def _reached(
        self, score: float | np.ndarray | Column
    ) -> bool | np.ndarray | Column:
        return score >= self.threshold - _FLOAT_TOLERANCE


def _digest(text_column: str) -> Column:
    return unhex(sha2(whole_text(text_column), 256))


def _deduplicate_by_doc_id(docs: DataFrame, selected_ids: DataFrame) -> DataFrame:
    """Return the row with the smallest text digest for each ``doc_id`` in ``selected_ids``."""
    ids = selected_ids.select("doc_id").distinct().hint("shuffle_hash")
    rows = docs.select("doc_id", struct("*").alias("row")).join(
        ids, "doc_id", "left_semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(_digest("row.text"))
    )
    return rows.withColumn("place", row_number).filter("place = 1").select("row.*")


def _find_candidate_buckets(distinct_sketches: DataFrame) -> DataFrame:
    """Return the members of buckets with multiple texts, with the bucket's ``size`` and minimum id as ``anchor``."""
    members = distinct_sketches.selectExpr("explode(buckets) AS bucket", "doc_id")
    candidate_buckets = (
        members.groupBy("bucket")
        .agg(*aliased_columns(size="count(*)", anchor="min(doc_id)"))
        .filter("size > 1")
    )
    return skew_safe_join(members, candidate_buckets, ["bucket"])


def _find_unresolved_buckets(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return each member and its ``component`` for buckets where a non-anchor pair could still merge components."""
    labelled = members.filter("size > 2").join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    labelled = labelled.select(
        "bucket", "doc_id", *aliased_columns(component="nvl(component, doc_id)")
    )
    bucket_flags = labelled.groupBy("bucket").agg(
        *aliased_columns(mixed="min(component) != max(component)")
    )
    return skew_safe_join(
        labelled, bucket_flags.filter("mixed").select("bucket"), ["bucket"]
    )


def _assign_class_ids(sketches: DataFrame, components: DataFrame) -> DataFrame:
    class_ids = components.groupBy("component").agg(F.min("node").alias("class_id"))
    representatives = sketches.groupBy("digest").agg(F.min("doc_id").alias("node"))
    by_digest = representatives.join(
        skew_safe_join(components, class_ids, ["component"]), "node", "left"
    )
    classes = by_digest.selectExpr("digest", "nvl(class_id, node) AS class_id")
    return skew_safe_join(
        sketches.select("doc_id", "digest"), classes, ["digest"]
    ).select("doc_id", "class_id")
