"""Connected components by alternating star contractions (Kiveris et al., 2014).

Before each round, every task contracts a bounded partition of the edges in memory. This shortens
long chains and solves small graphs without any distributed rounds.
"""

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from battedball.llm import tasks
from battedball.operators.joins import skew_safe_join

EDGES_PER_TASK = 1_000_000


def connected_components(
    links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node, root`` for every non-root node; a component's root is its smallest node.

    ``links`` is an undirected edge list with two non-null integer columns.
    """
    edges = _orient_edges(links)
    while True:
        num_partitions = max(math.ceil(edges.count() / links_per_task), 1)
        contracted = tasks.map_batches(
            edges.repartition(num_partitions), _contract_partition, "a BIGINT, b BIGINT"
        )
        edges = _orient_edges(contracted)
        if num_partitions == 1 or _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = [
        F.greatest(*edges.columns).alias("node"),
        F.least(*edges.columns).alias("root"),
    ]
    return tasks.materialize(
        edges.select(endpoints).filter("node != root").distinct(), "links"
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return tasks.materialize(
        edges.groupBy("node").agg(F.min("root").alias("least")), "least-neighbours"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    joined = skew_safe_join(edges, min_neighbours, ["root"], "left")
    return _orient_edges(
        joined.select("node", F.coalesce("least", "root").alias("root"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = _find_min_neighbours(edges)
    return _orient_edges(
        skew_safe_join(edges, min_neighbours, ["node"])
        .select("root", "least")
        .union(min_neighbours)
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node has at most one root and no root has a root of its own."""
    occurrences = edges.select("node").union(edges.select("root").distinct())
    return occurrences.groupBy("node").count().filter("count > 1").isEmpty()


def _contract_partition(batches: tasks.Batches) -> Iterator[list]:
    endpoints = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not endpoints:
        return
    nodes, node_indices = np.unique(
        np.concatenate(endpoints, axis=1), return_inverse=True
    )
    left, right = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while np.any(left != right):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while np.any(roots[roots] != roots):
            roots = roots[roots]
        left, right = roots[left], roots[right]
    yield [nodes, nodes[roots]]
