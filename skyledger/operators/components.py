"""Connected components by iterative graph contraction.

Each iteration splits the edges into partitions of bounded size and finds the components within each one.
A node that appears in several partitions is then merged into the neighbour with the lowest hash, reseeded
every iteration, as in Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
This shrinks the graph by a constant factor per iteration regardless of its shape, so long chains converge
in a logarithmic number of iterations and the edges of a high-degree node are spread over many tasks.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from skyledger.functions.sql import aliased_columns
from skyledger.operators.skew import skew_safe_join
from skyledger.runtime import register_pickle_by_value
from skyledger.sources.scratch import materialize

EDGES_PER_TASK = 500_000

register_pickle_by_value(__name__)


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in the ``(source, target)`` edges with a representative node of its ``component``.

    Self-loops are ignored.
    """
    contractions = []
    for seed in itertools.count():
        edges = materialize(edges.where("source != target"), "edges")
        num_partitions = math.ceil(edges.count() / edges_per_task)
        local_roots = _find_local_components(edges, num_partitions)
        if num_partitions <= 1:
            break
        local_roots = materialize(local_roots, "stars")
        assignments = local_roots.groupBy("node").agg(
            *aliased_columns(
                component=f"min_by(root, struct(xxhash64(root, {seed}), root))"
            )
        )
        contractions.append(assignments)
        edges = _contract_edges(local_roots, assignments)

    labels = local_roots.withColumnRenamed("root", "component")
    for assignments in reversed(contractions):
        final_labels = labels.selectExpr("node AS component", "component AS final")
        labels = skew_safe_join(
            assignments, final_labels, ["component"], "left"
        ).selectExpr("node", "nvl(final, component) AS component")
    return labels


def _contract_edges(local_roots: DataFrame, assignments: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their assigned components and deduplicate the result."""
    partly_relabelled = (
        local_roots.join(assignments, "node")
        .selectExpr("component AS other", "root AS node")
        .distinct()
    )
    relabelled = skew_safe_join(partly_relabelled, assignments, ["node"])
    return relabelled.selectExpr(
        "least(other, component) AS source", "greatest(other, component) AS target"
    ).distinct()


def _find_local_components(edges: DataFrame, num_partitions: int) -> DataFrame:
    """Return the ``root`` of each ``node`` within each partition. Range partitioning keeps nearby ids together."""
    node_type = edges.schema["source"].dataType.simpleString()
    partitioned = (
        edges.repartitionByRange(num_partitions, "source", "target")
        if num_partitions > 1
        else edges.coalesce(1)
    )
    return partitioned.mapInPandas(
        _union_find_partition, f"node {node_type}, root {node_type}"
    )


def _union_find_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    frames = list(batches)
    if not frames:
        return
    edges = pd.concat(frames)
    codes, nodes = pd.factorize(
        pd.concat([edges["source"], edges["target"]]), sort=True
    )
    source, target = np.split(codes, 2)
    root = np.arange(len(nodes))
    while (root[source] != root[target]).any():
        np.minimum.at(
            root,
            np.maximum(root[source], root[target]),
            np.minimum(root[source], root[target]),
        )
        while (root != root[root]).any():
            root = root[root]
    yield pd.DataFrame({"node": nodes, "root": nodes[root]})
