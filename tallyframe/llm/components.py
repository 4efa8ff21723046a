"""Compute connected components of arbitrarily large graphs by alternating star contractions."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.arrays import coalesce_batches
from tallyframe.operators.skew import broadcast_if_small
from tallyframe.workspace import materialize

EDGES_PER_TASK = 500_000


def find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in the component of each node from 0 to `num_nodes - 1`."""
    parent = np.arange(num_nodes)
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        left, right = parent[left], parent[right]
    return parent


def _contract_to_stars(
    batches: Iterator[pa.RecordBatch], at_once: int
) -> Iterator[pa.RecordBatch]:
    """Replace each chunk of edges with one edge from each non-root node to its local root."""
    for edges in coalesce_batches(batches, at_once):
        endpoints = np.concatenate([edges["node"].to_numpy(), edges["root"].to_numpy()])
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        roots = nodes[find_component_roots(len(nodes), *node_indices.reshape(2, -1))]
        yield pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each `node` connected to another, with the smallest node of its component as `root`.

    `edges` has two bigint columns. In each iteration, tasks contract their edges to stars, and each
    star is reassigned to the smallest root found for its centre. The number of iterations is
    logarithmic in the longest path, and no task needs to hold all the edges of a component.
    """
    contract = partial(_contract_to_stars, at_once=2 * edges_per_task)
    oriented = edges.toDF("a", "b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    pending = materialize(oriented.filter("node != root"))
    num_partitions = pending.count() // edges_per_task + 1
    pending = pending.coalesce(num_partitions)
    while True:
        stars = materialize(pending.mapInArrow(contract, "node BIGINT, root BIGINT"))
        assignments = materialize(
            stars.selectExpr("explode(array(node, root)) AS node", "root")
            .groupBy("node")
            .agg(
                F.min("root").alias("root"), F.expr("min(root) < max(root) AS disputed")
            )
        )
        root_updates = assignments.filter("disputed").selectExpr(
            "node AS root", "root AS new_root"
        )
        if root_updates.isEmpty():
            return assignments.drop("disputed")
        pending = (
            stars.join(root_updates, "root", "left")
            .selectExpr("node", "coalesce(new_root, root) AS root")
            .repartition(num_partitions, "node")
            .sortWithinPartitions("node")
        )


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `component_id`, the smallest `first_id` in the connected component of each `node`.

    Also adds the component's `root` node, which is null for isolated nodes.
    """
    roots = connected_components(edges)
    members = materialize(nodes.select("node", "first_id").join(roots, "node"))
    component_ids = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labelled = members.drop("first_id").join(broadcast_if_small(component_ids), "root")
    return nodes.join(labelled, "node", "left").withColumn(
        "component_id", F.coalesce("component_id", "first_id")
    )
