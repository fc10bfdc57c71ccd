"""Exact k-nearest-neighbor search by cosine similarity, using a random projection tree with distance pruning.

The tree splits the unit vectors at the medians of random projections until every leaf is small (Dasgupta
and Freund, 2008). Each query vector first searches its own leaf, which gives an upper bound on the distance to
its neighbors. It then searches the other leaves within that radius; no other leaf can hold a closer vector.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    percentile_approx,
    sqrt,
    xxhash64,
)

from hearthmap.operators.joins import repartition_across_cores, lookup
from hearthmap.operators.ranking import top_k
from hearthmap.scratch import materialize
from hearthmap.session import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_VECTORS_PER_LEAF = 512

# The query vectors of each leaf are hashed into batches of roughly this size.
VECTORS_PER_BATCH = 4096

# Distances within this tolerance count as ties, so a vector with enough exact duplicates skips the second pass.
TIE_TOLERANCE = 1e-7

AXES = ("along", "across")


def find_most_similar(
    items: DataFrame, k: int, leaf_vectors: int = MAX_VECTORS_PER_LEAF
) -> DataFrame:
    """For each item (``id``, ``group``, ``vector``), find the ``k`` most similar items in other groups, or all if fewer.

    Returns ``id``, ``similar_id``, ``similarity`` and ``rank``.
    """
    items = items.withColumn(
        "length",
        expr("sqrt(aggregate(vector, 0D, (total, v) -> total + double(v) * v))"),
    )
    items = materialize(
        items.selectExpr("id", "group", "transform(vector, v -> v / length) AS vector")
    )
    candidates, splits_by_level = _build_projection_tree(
        _limit_candidates_across_groups(items, ["vector"], k), leaf_vectors
    )
    # Add a few fallback candidates to every leaf so that the first pass already yields a full neighbor list.
    fallback_pdf = pd.DataFrame(
        _limit_candidates_across_groups(items, [], k).take(2 * k), columns=items.columns
    )

    def select_top_neighbors(pairs: DataFrame) -> DataFrame:
        deduplicated = pairs.groupBy("id", "similar_id").agg(
            F.max("similarity").alias("similarity")
        )
        return top_k(deduplicated, ["id"], [desc("similarity"), "similar_id"], k)

    own_leaf_queries = _route_to_leaves(
        items.withColumn("reach", lit(0.0)), splits_by_level
    ).where("is_home")
    initial_neighbors = materialize(
        select_top_neighbors(
            _search_leaves(own_leaf_queries, candidates, fallback_pdf, k)
        )
    )
    search_radii = initial_neighbors.groupBy("id").agg(
        (sqrt(2 - 2 * F.min("similarity")) - TIE_TOLERANCE).alias("reach")
    )
    other_leaf_queries = _route_to_leaves(
        items.join(search_radii.where("reach > 0"), "id"), splits_by_level
    ).where("NOT is_home")
    return select_top_neighbors(
        initial_neighbors.drop("rank").union(
            _search_leaves(other_leaf_queries, candidates, fallback_pdf, k)
        )
    )


def _limit_candidates_across_groups(
    items: DataFrame, keys: list[str], k: int
) -> DataFrame:
    """Keep at most ``2 * k`` items per value of ``keys``, with ``k`` outside any given group if that many exist."""
    return top_k(top_k(items, [*keys, "group"], ["id"], k), keys, ["id"], 2 * k).drop(
        "rank"
    )


def _build_projection_tree(
    candidates: DataFrame, leaf_vectors: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the candidates with their leaf ``node``, and each level's splits. A node is split on two axes at once."""
    candidates = materialize(candidates.withColumn("node", lit(0).cast("bigint")))
    splits_by_level = []
    while True:
        # A tiny id-based jitter separates vectors that differ only by rounding error.
        projected = candidates.withColumns(
            {
                axis: _random_projection(axis) + 1e-28 * xxhash64("node", "id")
                for axis in AXES
            }
        )
        medians = (
            percentile_approx(axis, 0.5, 100).alias(f"{axis}_cut") for axis in AXES
        )
        nodes = projected.groupBy("node").agg(count("*").alias("size"), *medians)
        splits = materialize(nodes.where(f"size > {leaf_vectors}"))
        if splits.isEmpty():
            return candidates, splits_by_level
        splits_by_level.append(splits)
        child_node = "if(size IS NULL, node, xxhash64(node, along > along_cut, across > across_cut)) AS node"
        candidates = materialize(
            lookup(projected, splits, "node", "left").selectExpr(
                "id", "group", "vector", child_node
            )
        )


def _route_to_leaves(queries: DataFrame, splits_by_level: list[DataFrame]) -> DataFrame:
    """Replicate each query to every leaf ``node`` within its radius ``reach``; ``is_home`` marks its own leaf."""
    queries = queries.selectExpr(
        "id", "group", "vector", "reach", "0L AS node", "true AS is_home"
    )
    for splits in splits_by_level:
        routed = lookup(queries, splits, "node", "left")
        for axis in AXES:
            sides = f"if(abs({axis}) <= reach, array(false, true), array({axis} > 0))"
            routed = routed.withColumn(
                axis, _random_projection(axis) - col(f"{axis}_cut")
            )
            routed = routed.withColumn(f"{axis}_side", explode(expr(sides)))
        queries = routed.selectExpr(
            *queries.columns[:-2],
            "if(size IS NULL, node, xxhash64(node, along_side, across_side)) AS node",
            "is_home AND along_side <=> (along > 0) AND across_side <=> (across > 0) AS is_home",
        )
    return materialize(queries) if splits_by_level else queries


def _random_projection(axis: str) -> Column:
    """Project ``vector`` onto a pseudorandom unit vector seeded by its node and ``axis``."""
    signed_components = (
        f"transform(vector, (v, i) -> if(xxhash64(node, '{axis}', i) < 0, -v, v))"
    )
    return expr(
        f"aggregate({signed_components}, 0D, (total, v) -> total + v) / sqrt(size(vector))"
    )


def _search_leaves(
    queries: DataFrame, candidates: DataFrame, fallback_pdf: pd.DataFrame, k: int
) -> DataFrame:
    """Return each query's top ``k`` neighbors among the candidates in its leaf and the fallback candidates."""
    batch_counts = queries.groupBy("node").agg(
        ceil(count("*") / VECTORS_PER_BATCH).alias("lots")
    )
    salted_queries = lookup(queries, batch_counts, "node").selectExpr(
        *candidates.columns, "pmod(xxhash64(id), lots) AS lot", "true AS asks"
    )
    replicated_candidates = lookup(candidates, batch_counts, "node").selectExpr(
        *candidates.columns, "explode(sequence(0, lots - 1))", "false"
    )
    schema = candidates.selectExpr("id", "id AS similar_id", "0D AS similarity").schema
    batches = repartition_across_cores(
        salted_queries.union(replicated_candidates), "node", "lot"
    ).groupBy("node", "lot")
    return batches.applyInPandas(
        lambda batch: _top_k_in_batch(batch, fallback_pdf, k), schema
    )


def _top_k_in_batch(
    batch: pd.DataFrame, fallback_pdf: pd.DataFrame, k: int
) -> pd.DataFrame:
    queries = batch[batch["asks"]]
    candidates = pd.concat([batch[~batch["asks"]], fallback_pdf]).drop_duplicates("id")
    similarities = np.stack(queries["vector"]) @ np.stack(candidates["vector"]).T
    group_codes = pd.factorize(pd.concat([queries["group"], candidates["group"]]))[0]
    similarities[group_codes[: len(queries), None] == group_codes[len(queries) :]] = (
        -np.inf
    )

    num_neighbors = min(k, len(candidates))
    query_idx = np.arange(len(queries)).repeat(num_neighbors)
    neighbor_idx = np.argpartition(-similarities, num_neighbors - 1, axis=1)[
        :, :num_neighbors
    ].ravel()
    pairs = pd.DataFrame(
        {
            "id": queries["id"].to_numpy()[query_idx],
            "similar_id": candidates["id"].to_numpy()[neighbor_idx],
        }
    )
    return pairs.assign(similarity=similarities[query_idx, neighbor_idx].clip(max=1))[
        np.isfinite(similarities[query_idx, neighbor_idx])
    ]
