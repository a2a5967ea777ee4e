"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.llm.tasks import Batches, map_batches
from rankflow.operators.joins import join_dimension
from rankflow.sources.scratch import materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list (``a``, ``b``) with its ``component``, identified by its smallest node ID.

    That root node has no output row. The number of iterations is logarithmic in component size, and no step collects
    a node's full adjacency list.
    """
    edges_df = pairs_df.selectExpr("greatest(a, b) AS node", "least(a, b) AS component")
    while True:
        rebalanced_df = edges_df.distinct().hint("rebalance", "component")
        edges_df = materialize(
            map_batches(rebalanced_df, _contract_edges, "node long, component long"),
            "components",
        )
        if _has_converged(edges_df):
            return edges_df
        edges_df = _small_star(_large_star(edges_df))


def _contract_edges(batches: Batches) -> Batches:
    """Contract each batch's edges into star graphs with a local union-find, which avoids most global iterations."""
    for batch in batches:
        nodes, endpoints = np.unique(
            np.concatenate([batch["node"], batch["component"]]), return_inverse=True
        )
        endpoints = endpoints.reshape(2, -1)
        parent = np.arange(len(nodes))
        while np.ptp(roots := parent[endpoints], axis=0).any():
            np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
            while (parent != parent[parent]).any():
                parent = parent[parent]
        leaves = np.flatnonzero(parent != np.arange(len(nodes)))
        yield pa.record_batch(
            {"node": nodes[leaves], "component": nodes[parent[leaves]]}
        )


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every node is either a leaf (one edge, to a smaller node) or a root (only larger neighbours)."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, 1, component, 0) AS (node, downwards)"
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.sum("downwards").alias("downwards"), F.count("*").alias("edges")
    )
    return degrees_df.filter("downwards > 0 AND edges > 1").isEmpty()


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("component").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    joined_df = join_dimension(
        edges_df,
        _min_neighbours(edges_df).withColumnRenamed("node", "component"),
        "component",
    )
    return joined_df.selectExpr("node", "coalesce(lowest, component) AS component")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    relinked_df = join_dimension(
        edges_df, _min_neighbours(edges_df), "node"
    ).selectExpr("explode(array(node, component)) AS node", "lowest")
    return relinked_df.filter("node != lowest").withColumnRenamed("lowest", "component")
