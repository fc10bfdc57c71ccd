"""Connected components.

The graph is reduced by randomized contraction (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020): every node merges into the neighbor with the lowest hash. Each iteration
removes a roughly constant fraction of the nodes regardless of topology, and uses only aggregations
and many-to-one joins, so it handles both long paths and high-degree nodes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from hearthmap.operators.joins import lookup
from hearthmap.scratch import materialize
from hearthmap.session import register_pickle_by_value

register_pickle_by_value(__name__)

# At or below this edge count, finishing in memory is faster than another contraction pass.
MAX_EDGES_PER_TASK = 200_000


def connected_components(
    edges: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Given edges ``(a, b)`` between ids, return each ``node`` with its ``component`` (the minimum id) and ``size``.

    Nodes with no edge to another node are omitted.
    """
    contractions = []
    edges = _distinct_edges(edges)
    while edges.count() > max_edges_per_task:
        node_to_root = materialize(_contract_nodes(edges, seed=len(contractions)))
        contractions.append(node_to_root)
        for endpoint in "ab":
            edges = (
                lookup(
                    edges, node_to_root.withColumnRenamed("node", endpoint), endpoint
                )
                .drop(endpoint)
                .withColumnRenamed("root", endpoint)
            )
        edges = _distinct_edges(edges)

    roots = materialize(
        edges.groupBy().applyInPandas(_union_find_roots, "node bigint, root bigint")
    )
    for node_to_root in reversed(contractions):
        resolved = lookup(
            node_to_root,
            roots.selectExpr("node AS root", "root AS final"),
            "root",
            "left",
        )
        roots = materialize(
            resolved.selectExpr("node", "coalesce(final, root) AS root")
        )
    components = roots.groupBy("root").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return lookup(roots, components, "root").drop("root")


def _distinct_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _contract_nodes(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the ``root`` it merges into, which may be the node itself."""
    min_hash_endpoint = f"if(xxhash64(a, {seed}) < xxhash64(b, {seed}), a, b)"
    candidate_roots = edges.selectExpr(
        "explode(array(a, b)) AS node", f"{min_hash_endpoint} AS root"
    )
    return candidate_roots.groupBy("node").agg(
        expr(f"min_by(root, xxhash64(root, {seed})) AS root")
    )


def _union_find_roots(edges: pd.DataFrame) -> pd.DataFrame:
    """Find each node's root with vectorized union-find over a bounded number of edges."""
    nodes, endpoint_indices = np.unique(
        np.concatenate([edges["a"], edges["b"]]), return_inverse=True
    )
    a, b = endpoint_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return pd.DataFrame({"node": nodes, "root": nodes[root]})
