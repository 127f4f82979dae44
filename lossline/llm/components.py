"""Connected components of an edge list, using randomised contraction (Bögeholz, Brand and Todor, 2020).

Edges are hashed into partitions of bounded size, and each task finds the components of its own partition. Every node
is then contracted into its local root with the lowest priority value, with priorities re-randomised on each iteration.
This shrinks any graph by a constant factor, so the edges fit in one partition after a logarithmic number of iterations.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, min_by, pmod, xxhash64

from lossline.llm.arrays import mix
from lossline.operators.joins import salted_join
from lossline.runtime.scratch import stage

EDGES_PER_TASK = 500_000


def find_component_roots(
    left: np.ndarray, right: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Return the smallest node in each node's component. Nodes are numbered from 0."""
    roots = np.arange(n_nodes)
    while (unmerged := roots[left] != roots[right]).any():
        endpoint_roots = roots[left[unmerged]], roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _find_local_roots(edges: DataFrame, n_partitions: int, iteration: int) -> DataFrame:
    """Within each partition, map every node to the node with the lowest priority value in its local component."""

    def find_partition_roots(partition: pa.Table) -> pa.Table:
        endpoints = np.concatenate(
            [partition["a"].to_numpy(), partition["b"].to_numpy()]
        )
        endpoint_priorities = (
            mix(mix(endpoints) + iteration) if n_partitions > 1 else endpoints
        )
        priorities, first_idx, node_idx = np.unique(
            endpoint_priorities, return_index=True, return_inverse=True
        )
        roots = find_component_roots(*node_idx.reshape(2, -1), len(first_idx))
        return pa.table(
            {
                "node": endpoints[first_idx],
                "root": endpoints[first_idx][roots],
                "priority": priorities[roots],
            }
        )

    partitioned = edges.withColumn("part", pmod(xxhash64("a", "b"), lit(n_partitions)))
    return partitioned.groupBy("part").applyInArrow(
        find_partition_roots, "node bigint, root bigint, priority bigint"
    )


def _replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root. Nodes missing from ``roots`` are unchanged."""
    joined = salted_join(
        df, roots.selectExpr(f"node AS {column}", "root AS renamed"), [column], "left"
    )
    return stage(joined.withColumn(column, coalesce("renamed", column)).drop("renamed"))


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` of the edges (``a``, ``b``) with its ``root``, the smallest node in its component."""
    contractions = []
    edges = stage(edges.where("a != b").select("a", "b").distinct())
    while (n_partitions := math.ceil(edges.count() / edges_per_task)) > 1:
        local_roots = stage(_find_local_roots(edges, n_partitions, len(contractions)))
        contractions.append(
            stage(
                local_roots.groupBy("node").agg(
                    min_by("root", "priority").alias("root")
                )
            )
        )
        star_edges = local_roots.where("node != root").selectExpr(
            "node AS a", "root AS b"
        )
        contracted = _replace_with_roots(
            _replace_with_roots(star_edges, "a", contractions[-1]),
            "b",
            contractions[-1],
        )
        edges = stage(
            contracted.where("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
    roots = _find_local_roots(edges, 1, len(contractions)).drop("priority")
    if not contractions:
        return roots
    for contraction in reversed(contractions):
        roots = _replace_with_roots(contraction, "root", roots)
    min_nodes = (
        roots.groupBy("root")
        .agg(F.min("node").alias("least"))
        .selectExpr("root AS node", "least AS root")
    )
    return _replace_with_roots(roots, "root", min_nodes).select("node", "root")
