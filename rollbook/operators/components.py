"""Connected components by randomised contraction.

The method follows Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
Each pass merges every node into its neighbour with the lowest hash, which shrinks any graph by a
constant factor on average. The number of passes is therefore logarithmic in the graph's size
rather than proportional to its diameter.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from rollbook.operators.joins import skew_join
from rollbook.operators.tasks import TASK_ROWS, runs_in_tasks
from rollbook.sources.workspace import materialize


def links_to_lowest(rows: DataFrame, node: str, keys: Sequence[str]) -> DataFrame:
    """Build an edge from each node ``b`` to the lowest node ``a`` with the same non-null ``keys``.

    This connects all nodes that share a key using one edge per row instead of one per pair.
    """
    min_nodes = (
        rows.groupBy(*keys)
        .agg(F.min(node).alias("a"), F.max(node).alias("_highest"))
        .filter(col("a") < col("_highest"))
    )
    edges = skew_join(rows, min_nodes, keys).select("a", col(node).alias("b"))
    return edges.filter(col("a") < col("b"))


def connected_components(raw_edges: DataFrame, task_rows: int = TASK_ROWS) -> DataFrame:
    """Label each non-isolated ``node`` with ``component``, the lowest node ID reachable from it.

    ``raw_edges`` must have two integer columns. The graph is contracted until at most
    ``task_rows`` edges remain, then labelled in a single task.
    """
    edges = _normalise_edges(raw_edges)
    contractions = []
    while edges.count() > task_rows:
        contraction = materialize(_lowest_neighbours(edges, seed=len(contractions)))
        edges = _normalise_edges(
            _relabel(_relabel(edges, contraction, "a"), contraction, "b")
        )
        contractions.append(contraction)

    grouped_edges = edges.coalesce(1).groupBy(lit(True))
    labels = materialize(
        grouped_edges.applyInArrow(label_small_graph, "node long, component long")
    )
    if not contractions:
        return labels
    for contraction in reversed(contractions):
        labels = materialize(_relabel(contraction, labels, "component"))
    min_nodes = labels.groupBy("component").agg(F.min("node")).toDF("node", "component")
    return materialize(_relabel(labels, min_nodes, "component"))


def _normalise_edges(raw_edges: DataFrame) -> DataFrame:
    endpoints = [col(name).cast("bigint") for name in raw_edges.columns]
    edges = raw_edges.select(
        least(*endpoints).alias("a"), greatest(*endpoints).alias("b")
    )
    return materialize(edges.filter(col("a") < col("b")).distinct())


def _lowest_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""

    def hash_node(node: str) -> Column:
        return xxhash64(lit(seed), node)

    min_hash_endpoint = when(hash_node("a") <= hash_node("b"), col("a")).otherwise(
        col("b")
    )
    return (
        edges.select(
            explode(array("a", "b")).alias("node"), min_hash_endpoint.alias("offer")
        )
        .groupBy("node")
        .agg(min_by("offer", hash_node("offer")).alias("component"))
    )


def _relabel(rows: DataFrame, labels: DataFrame, column: str) -> DataFrame:
    """Replace each node in ``column`` with its component from ``labels``, if it has one."""
    lookup = labels.select(col("node").alias(column), col("component").alias("_label"))
    joined = skew_join(rows, lookup, [column], "left")
    return joined.withColumn(column, coalesce("_label", column)).select(*rows.columns)


@runs_in_tasks
def label_small_graph(edges: pa.Table) -> pa.Table:
    """Label each ``node`` with its ``component``, given edges (``a``, ``b``) that fit in memory.

    Uses union-find: hooks each edge's higher root onto its lower root until the endpoints of every
    edge share a root.
    """
    endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    a, b = np.split(node_indices, 2)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return pa.table({"node": nodes, "component": nodes[root]})
