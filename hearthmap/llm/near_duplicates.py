"""Near-duplicate detection using similarity sketches, LSH banding and exact verification on full shingle sets.

1. Documents with identical shingle sets are collapsed into one *node*, so exact duplicates add no further cost.
2. Nodes whose sketches match in a band share a *bucket*.
3. Each node is verified against the most central node of each of its buckets. This is linear in the
   bucket size, and resolves all two-node buckets and all groups centered on a single text.
4. Nodes in buckets that still span multiple groups go through an exact search for edges between those
   groups. A passage quoted by many documents generates no candidate pairs there, and in a large cluster
   of near duplicates a node stops searching once one edge connects it to the rest.
5. The connected components of the verified edges are the near-duplicate groups.

Buckets are never truncated, collected into a single task or expanded into all pairs.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, struct, when, xxhash64

from hearthmap.llm.arrays import to_arrow_lists, to_arrow_struct, distinct
from hearthmap.llm.frames import broadcast_if_small, per_text, text_steps, working_name
from hearthmap.llm.set_links import (
    find_cross_group_edges,
    compute_parity_bitmaps,
    verify_candidate_pairs,
)
from hearthmap.llm.sketches import (
    compute_band_keys,
    min_bands_required,
    compute_similarity_sketches,
)
from hearthmap.llm.words import Words
from hearthmap.operators.components import connected_components
from hearthmap.operators.joins import lookup
from hearthmap.scratch import materialize

PROFILE_SCHEMA = (
    "size bigint, digest binary, parity array<bigint>, buckets array<bigint>"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching settings. Two documents match if the Jaccard similarity of their shingle sets is at least ``percent``.

    The number of bands is chosen so that the false negative rate for a pair exactly at the threshold is at
    most ``miss_rate``; it is far lower for more similar pairs. Pairs below the threshold never match.
    """

    percent: int = 80
    shingle_words: int = 5
    band_size: int = 6
    miss_rate: float = 1e-6

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be above 0 and at most 100")

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles, after ASCII lowercasing, and the per-text offsets."""
        return distinct(*Words(texts, lower=True).shingles(self.shingle_words))

    def profiles(self, texts: pa.Array) -> pa.Array:
        """Return the size, digest, parity bitmap and LSH bucket keys of each text's shingle set."""
        shingles, offsets = self.shingle_sets(texts)
        n_bands = min_bands_required(self.percent / 100, self.band_size, self.miss_rate)
        band_keys = compute_band_keys(
            compute_similarity_sketches(shingles, offsets, n_bands * self.band_size),
            self.band_size,
        )
        digests = [
            hashlib.sha256(shingles[start:end]).digest()[:16]
            for start, end in pairwise(offsets.tolist())
        ]
        return to_arrow_struct(
            size=np.diff(offsets),
            digest=pa.array(digests, pa.binary()),
            parity=compute_parity_bitmaps(shingles, offsets),
            buckets=to_arrow_lists(
                band_keys.ravel(), np.arange(len(offsets)) * n_bands
            ),
        )


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the lowest id in the document's connected component, and the document with that
    id is kept. A text with fewer words than a shingle forms a single shingle, and long texts are never
    truncated. Null, empty or wordless texts match nothing and are kept, as are rows with a null id,
    whose component is null. Duplicate rows get the same result, and rows that share only an id are
    evaluated on their own texts. Other columns are ignored, and empty input yields an empty result.
    """
    return _assign_duplicate_groups(docs, config).drop("text_hash")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``find_near_duplicate_groups`` marks as kept, with the input schema unchanged.

    Kept rows with the same non-null id and the same text are deduplicated, unless the text has no words.
    """
    assignments = _assign_duplicate_groups(docs, config).filter(
        "doc_id IS NOT NULL AND n_shingles > 0"
    )
    key_counts = assignments.groupBy("doc_id", "text_hash", "kept").count()
    unique_docs = _filter_by_doc_keys(
        docs, key_counts.filter("NOT kept OR count > 1"), "left_anti"
    )
    duplicate_keys = key_counts.filter("kept AND count > 1")
    if duplicate_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        _filter_by_doc_keys(docs, duplicate_keys, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _assign_duplicate_groups(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    docs = docs.select("doc_id", "text")
    with text_steps(docs.sparkSession):
        profile = per_text(config.profiles, PROFILE_SCHEMA).alias("profile")
        profiles = docs.select("doc_id", xxhash64("text").alias("text_hash"), profile)
        # Materialize so that the generated node ids stay stable if later stages are recomputed.
        profiles = materialize(
            profiles.selectExpr(
                "monotonically_increasing_id() AS node",
                "doc_id",
                "text_hash",
                "profile.*",
            )
        )
        is_matchable = expr("doc_id IS NOT NULL AND size > 0")
        representative = F.min(struct("doc_id", "text_hash", "node")).alias("first")
        nodes = materialize(
            profiles.filter(is_matchable)
            .groupBy("digest")
            .agg(representative)
            .select("digest", "first.*")
        )

        edges = _find_duplicate_edges(
            docs, lookup(profiles, nodes.select("node"), "node", "left_semi"), config
        )
        components = materialize(
            lookup(connected_components(edges).drop("size"), nodes, "node")
        )
        min_doc_ids = components.groupBy("component").agg(
            F.min("doc_id").alias("lowest")
        )
        groups = lookup(
            nodes,
            lookup(components, min_doc_ids, "component").select("node", "lowest"),
            "node",
            "left",
        )
        groups = groups.selectExpr("digest", "coalesce(lowest, doc_id) AS lowest")
        assignments = lookup(
            profiles.select("doc_id", "text_hash", "size", "digest"),
            groups,
            "digest",
            "left",
        )
        assignments = assignments.withColumn(
            "component_id", when(is_matchable, col("lowest")).otherwise(col("doc_id"))
        )
        output_exprs = (
            "doc_id",
            "text_hash",
            "size AS n_shingles",
            "component_id",
            "doc_id <=> component_id AS kept",
        )
        return materialize(assignments.selectExpr(*output_exprs), lasting=True)


def _find_duplicate_edges(
    docs: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return verified edges ``(a, b)`` that connect, possibly transitively, all matching nodes that share a bucket."""
    memberships = _find_shared_buckets(nodes)
    centrality = memberships.groupBy("node").agg(F.sum("members").alias("centrality"))
    candidates = materialize(
        lookup(nodes.drop("buckets", "digest"), centrality, "node")
    )
    shingle_sets = _compute_shingle_sets(docs, candidates, config)

    ranks = candidates.selectExpr(
        "node", "struct(centrality, doc_id, text_hash, node) AS rank"
    )
    pivots = (
        lookup(memberships, ranks, "node")
        .groupBy("bucket")
        .agg(F.max("rank")["node"].alias("b"))
    )
    candidate_pairs = (
        lookup(memberships, pivots, "bucket")
        .selectExpr("node AS a", "b")
        .filter("a != b")
        .distinct()
    )
    pivot_edges = verify_candidate_pairs(candidate_pairs, shingle_sets, config.percent)

    leaders = lookup(
        pivot_edges.selectExpr("explode(array(a, b)) AS member", "b AS node"),
        ranks,
        "node",
    )
    leaders = leaders.groupBy(col("member").alias("node")).agg(
        F.max("rank")["node"].alias("leader")
    )
    node_groups = lookup(memberships.filter("members > 2"), leaders, "node", "left")
    node_groups = materialize(
        node_groups.selectExpr("bucket", "node", "coalesce(leader, node) AS group")
    )
    multi_group_buckets = (
        node_groups.groupBy("bucket")
        .agg((F.min("group") != F.max("group")).alias("divided"))
        .filter("divided")
    )
    unresolved_nodes = (
        lookup(node_groups, multi_group_buckets, "bucket", "left_semi")
        .select("node", "group")
        .distinct()
    )
    return pivot_edges.union(
        find_cross_group_edges(unresolved_nodes, shingle_sets, config.percent)
    )


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return one row per ``node`` and ``bucket``, for buckets with at least two ``members``."""
    memberships = nodes.select("node", explode("buckets").alias("bucket"))
    shared_buckets = (
        memberships.groupBy("bucket")
        .agg(count("*").alias("members"))
        .filter("members > 1")
    )
    return materialize(lookup(memberships.hint("merge"), shared_buckets, "bucket"))


def _compute_shingle_sets(
    docs: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Recompute the candidates' shingle sets, which is cheaper than storing the sets of all documents."""

    def shingle_batch(texts: pa.Array) -> pa.Array:
        shingles, offsets = config.shingle_sets(texts)
        return to_arrow_lists(shingles.view(np.int64), offsets)

    candidate_docs = (
        _filter_by_doc_keys(docs, candidates, "left_semi")
        .distinct()
        .withColumn("text_hash", xxhash64("text"))
    )
    candidate_docs = lookup(candidate_docs, candidates, ["doc_id", "text_hash"])
    return materialize(
        candidate_docs.select(
            "node",
            "size",
            "parity",
            per_text(shingle_batch, "array<bigint>").alias("elements"),
        )
    )


def _filter_by_doc_keys(docs: DataFrame, doc_keys: DataFrame, how: str) -> DataFrame:
    """Semi-join or anti-join the documents with ``doc_keys`` on ``doc_id`` and ``text_hash``."""
    doc_id_col = working_name("doc_id")
    text_hash_col = working_name("text_hash")
    join_condition = col("doc_id").eqNullSafe(col(doc_id_col)) & xxhash64(
        "text"
    ).eqNullSafe(col(text_hash_col))
    return docs.join(
        broadcast_if_small(doc_keys.select("doc_id", "text_hash")).toDF(
            doc_id_col, text_hash_col
        ),
        join_condition,
        how,
    )
