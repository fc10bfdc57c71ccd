"""K-means in exact integer arithmetic, accelerated by a LAESA pivot table (Micó, Oncina and Vidal, 1994).

Each vector's distances to a few fixed *pivots* are precomputed and stored with it. By the triangle inequality,
the difference between a vector's and a centroid's distances to any pivot is a lower bound on their distance. In
each iteration, centroids are searched in ascending order of lower bound and pruned once the bound exceeds the best
distance so far. Exact distances are computed only for unpruned centroids, and the result matches brute-force search.

The vectors are never shuffled. Each iteration scans the materialized table and shuffles only one partial sum per
task and cluster.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    concat,
    floor,
    forall,
    format_string,
    greatest,
    isnotnull,
    lit,
    raise_error,
    sha2,
    size,
    transform,
    when,
)

from hearthmap.llm.arrays import to_arrow_binary, to_utf8_buffer
from hearthmap.scratch import materialize

PIVOT_TABLE_SCHEMA = "vec_id bigint, vector binary, to_pivots binary"
COMPONENT = np.dtype("<i4")
DISTANCE = np.dtype("<f8")

# Approximate limit on the number of lower bounds or vector components a task holds in memory at once.
MAX_BLOCK_CELLS = 2**20

# Lower bounds are floating point, so they are reduced by this fraction of the distances they are derived from.
# The margin is far larger than their rounding error.
FLOAT_TOLERANCE = 1e-12


@dataclass(frozen=True)
class KMeansConfig:
    """Parameters for vector quantization and k-means clustering.

    Each component ``x`` is quantized to the integer ``floor(scale * x)``. Pivots are selected from a sample of
    ``pivot_sample`` vectors; they affect performance but never the result.
    """

    clusters: int = 8
    rounds: int = 10
    dimensions: int = 64
    scale: int = 1024
    seed: int = 3
    pivots: int = 16
    pivot_sample: int = 512

    def __post_init__(self):
        if (
            min(self.clusters, self.dimensions, self.scale, self.pivots) < 1
            or self.rounds < 0
        ):
            raise ValueError(
                "clusters, dimensions, scale and pivots must be positive, and rounds not negative"
            )


class ClusteringResult(NamedTuple):
    """Per-cluster centroids, sizes and inertias, plus the ``cluster`` and ``distance`` of each ``vec_id``."""

    centroids: list[list[int]]
    sizes: list[int]
    inertias: list[int]
    assignments: DataFrame


def cluster_vectors(
    vectors_df: DataFrame, config: KMeansConfig = KMeansConfig()
) -> ClusteringResult:
    """Cluster rows of ``vec_id`` and ``embedding`` by squared Euclidean distance.

    Centroids are initialized to the vectors with the lowest SHA-256 of ``<seed>:<vec_id>``. Each iteration assigns
    every vector to its nearest centroid, breaking ties by lowest index, and updates each centroid to the floor of
    its cluster's mean. Empty clusters keep their centroid. A final assignment pass follows the last iteration.

    Vectors that are null, have the wrong dimension, or contain a null or non-finite component are dropped. The job
    fails if a component is large enough for a distance to overflow 64 bits. Duplicate rows are all counted. During
    initialization, null ids sort last and duplicate ids are ordered by vector. With fewer vectors than clusters,
    there is one cluster per vector, and empty input yields no clusters. Other columns are ignored.
    """
    quantized_df = _quantize_vectors(vectors_df, config)
    sample_key = sha2(concat(lit(f"{config.seed}:"), col("vec_id").cast("string")), 256)
    sample_rows = quantized_df.orderBy(sample_key.asc_nulls_last(), "vector").take(
        max(config.clusters, config.pivot_sample)
    )
    sample = np.array([row.vector for row in sample_rows], np.int64).reshape(
        -1, config.dimensions
    )
    pivots = select_pivots(sample, config.pivots)
    centroids = sample[: config.clusters]
    pivot_df = materialize(
        quantized_df.mapInArrow(
            partial(_with_pivot_distances, pivots), PIVOT_TABLE_SCHEMA
        ),
        lasting=True,
    )

    totals = _aggregate_clusters(pivot_df, centroids, pivots)
    for _ in range(config.rounds):
        sizes, sums = totals[:, :1], totals[:, 2:]
        new_centroids = np.where(
            sizes > 0, sums // np.maximum(sizes, 1), centroids
        ).astype(np.int64)
        if np.array_equal(new_centroids, centroids):
            break
        centroids = new_centroids
        totals = _aggregate_clusters(pivot_df, centroids, pivots)
    assignments_df = pivot_df.mapInArrow(
        partial(_assign_clusters, centroids, pivots),
        "vec_id bigint, cluster int, distance bigint",
    )
    return ClusteringResult(
        centroids.tolist(), totals[:, 0].tolist(), totals[:, 1].tolist(), assignments_df
    )


def select_pivots(sample: np.ndarray, max_pivots: int) -> np.ndarray:
    """Greedily select up to ``max_pivots`` distinct vectors, each maximizing the total distance to earlier pivots."""
    pivot_indices = []
    distance_sums = np.zeros(len(sample))
    while len(pivot_indices) < max_pivots and np.isfinite(distance_sums).any():
        pivot_indices.append(distance_sums.argmax())
        distances = compute_pivot_distances(sample, sample[pivot_indices[-1:]])[:, 0]
        distance_sums += np.where(distances > 0, distances, -np.inf)
    return sample[pivot_indices]


def compute_pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from every vector to every pivot."""
    return np.sqrt(
        np.stack([_squared_norms(vectors - pivot) for pivot in pivots], axis=1)
    )


def find_nearest_centroids(
    vectors: np.ndarray,
    vector_pivot_dists: np.ndarray,
    centroids: np.ndarray,
    centroid_pivot_dists: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return each vector's nearest centroid and squared distance, plus the number of exact distances computed."""
    lower_bounds = np.zeros((len(vectors), len(centroids)))
    for vector_dists, centroid_dists in zip(
        vector_pivot_dists.T, centroid_pivot_dists.T, strict=True
    ):
        np.maximum(
            lower_bounds,
            np.abs(vector_dists[:, None] - centroid_dists),
            out=lower_bounds,
        )
    lower_bounds -= FLOAT_TOLERANCE * (
        vector_pivot_dists.max(axis=1, keepdims=True) + centroid_pivot_dists.max()
    )

    nearest = np.zeros(len(vectors), np.int32)
    min_dists = np.full(len(vectors), np.iinfo(np.int64).max)
    active, num_computed = np.arange(len(vectors)), 0
    for next_centroids in np.argsort(lower_bounds, axis=1).T:
        active = active[
            lower_bounds[active, next_centroids[active]] <= np.sqrt(min_dists[active])
        ]
        if not len(active):
            break
        candidates = next_centroids[active]
        exact_dists = _squared_norms(vectors[active] - centroids[candidates])
        is_better = (exact_dists < min_dists[active]) | (
            (exact_dists == min_dists[active]) & (candidates < nearest[active])
        )
        nearest[active[is_better]], min_dists[active[is_better]] = (
            candidates[is_better],
            exact_dists[is_better],
        )
        num_computed += len(active)
    return nearest, min_dists, num_computed


def _squared_norms(differences: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", differences, differences)


def _quantize_vectors(vectors_df: DataFrame, config: KMeansConfig) -> DataFrame:
    typed_df = vectors_df.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS x"
    )
    # Spark sorts NaN above infinity, so this check also rejects NaN.
    is_finite = (array_min("x") > -math.inf) & (array_max("x") < math.inf)
    valid_df = typed_df.filter(
        (size("x") == config.dimensions) & forall("x", isnotnull) & is_finite
    )
    limit = (math.isqrt((2**63 - 1) // config.dimensions) // 2 - 1) / config.scale
    overflow_error = raise_error(
        format_string(f"vector %s has a component beyond {limit:.0f}", "vec_id")
    )
    quantized = transform("x", lambda component: floor(component * config.scale))
    is_in_range = greatest(-array_min("x"), array_max("x")) <= limit
    return valid_df.select(
        "vec_id", when(is_in_range, quantized).otherwise(overflow_error).alias("vector")
    )


def _with_pivot_distances(
    pivots: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        vectors = batch["vector"].flatten().to_numpy().reshape(len(batch), -1)
        matrices = {
            "vector": vectors.astype(COMPONENT),
            "to_pivots": compute_pivot_distances(vectors, pivots).astype(DISTANCE),
        }
        row_offsets = np.arange(len(batch) + 1)
        packed = {
            name: to_arrow_binary(matrix.ravel(), row_offsets * matrix.shape[1])
            for name, matrix in matrices.items()
        }
        yield pa.record_batch({"vec_id": batch["vec_id"], **packed})


def _iter_assigned_blocks(
    centroids: np.ndarray, pivots: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the ids, vectors, nearest centroids and squared distances for each block of the pivot table."""
    rows_per_block = max(1, MAX_BLOCK_CELLS // max(centroids.shape))
    for batch in filter(len, batches):
        centroid_pivot_dists = compute_pivot_distances(centroids, pivots)
        for start in range(0, len(batch), rows_per_block):
            block = batch.slice(start, rows_per_block)
            vectors = (
                np.frombuffer(to_utf8_buffer(block["vector"])[0], COMPONENT)
                .reshape(len(block), -1)
                .astype(np.int64)
            )
            vector_pivot_dists = np.frombuffer(
                to_utf8_buffer(block["to_pivots"])[0], DISTANCE
            ).reshape(len(block), -1)
            nearest, distances, _ = find_nearest_centroids(
                vectors, vector_pivot_dists, centroids, centroid_pivot_dists
            )
            yield block["vec_id"], vectors, nearest, distances


def _assign_clusters(
    centroids: np.ndarray, pivots: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for ids, _, nearest, distances in _iter_assigned_blocks(centroids, pivots, batches):
        yield pa.record_batch(
            {"vec_id": ids, "cluster": nearest, "distance": distances}
        )


def _aggregate_clusters(
    pivot_df: DataFrame, centroids: np.ndarray, pivots: np.ndarray
) -> np.ndarray:
    """Return one row of arbitrary-precision integers per cluster: its size, inertia and component-wise vector sum."""
    shape = len(centroids), 2 + centroids.shape[1]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_totals = np.zeros(shape, object)
        for _, vectors, nearest, distances in _iter_assigned_blocks(
            centroids, pivots, batches
        ):
            for cluster in np.unique(nearest):
                in_cluster = nearest == cluster
                block_totals = [
                    int(in_cluster.sum()),
                    sum(distances[in_cluster].tolist()),
                    *vectors[in_cluster].sum(axis=0).tolist(),
                ]
                partial_totals[cluster] += np.array(block_totals, object)
        cells = np.flatnonzero(partial_totals)
        yield pa.record_batch(
            {
                "cell": cells,
                "total": pa.array(
                    partial_totals.ravel()[cells].tolist(), pa.decimal128(38, 0)
                ),
            }
        )

    totals = np.zeros(shape, object)
    totals_df = (
        pivot_df.mapInArrow(aggregate_partition, "cell bigint, total decimal(38)")
        .groupBy("cell")
        .sum("total")
    )
    for cell, total in totals_df.collect():
        totals.flat[cell] = int(total)
    return totals
