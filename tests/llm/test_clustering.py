"""Tests for k-means with pivot-based pruning, compared against a brute-force search over all centroids."""

import hashlib
import math
import random
from math import inf, nan

import numpy as np
import pyarrow.parquet as pq
import pytest

from hearthmap.llm.clustering import (
    KMeansConfig,
    cluster_vectors,
    find_nearest_centroids,
    compute_pivot_distances,
    select_pivots,
)
from hearthmap.llm.queries import embedding_clusters
from tests.support import assert_same_rows, make_df, get_physical_plan, sample_dir


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_k_means(rows, config):
    """Return the final centroids and an (id, cluster, squared distance) row for each valid vector."""
    valid_vectors = [
        (vec_id, [math.floor(config.scale * x) for x in vector])
        for vec_id, vector in rows
        if len(vector or []) == config.dimensions
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    init_candidates = sorted(
        (vec_id is None, digest(f"{config.seed}:{vec_id}"), vector)
        for vec_id, vector in valid_vectors
    )
    centroids = [vector for *_, vector in init_candidates[: config.clusters]]

    def find_nearest(vector):
        distances = [
            sum((a - b) ** 2 for a, b in zip(vector, centroid, strict=True))
            for centroid in centroids
        ]
        return distances.index(min(distances)), min(distances)

    for _ in range(config.rounds):
        members = [[] for _ in centroids]
        for _, vector in valid_vectors:
            members[find_nearest(vector)[0]].append(vector)
        means = (
            [sum(axis) // len(axis) for axis in zip(*vectors, strict=True)]
            for vectors in members
        )
        centroids = [
            mean or centroid for mean, centroid in zip(means, centroids, strict=True)
        ]
    return centroids, [
        (vec_id, *find_nearest(vector)) for vec_id, vector in valid_vectors
    ]


def assert_matches_reference(spark, rows, config):
    vectors_df = make_df(
        spark, "vec_id bigint, embedding array<double>", rows
    ).repartition(3)
    result = cluster_vectors(
        vectors_df.selectExpr("*", "1 AS cluster", "2 AS vector", "3 AS x"), config
    )
    centroids, assignments = reference_k_means(rows, config)
    distances = [
        [row[2] for row in assignments if row[1] == cluster]
        for cluster in range(len(centroids))
    ]
    assert result[:3] == (
        centroids,
        list(map(len, distances)),
        list(map(sum, distances)),
    )
    assert_same_rows(result.assignments, assignments)


def searched(vectors, centroids):
    pivots = select_pivots(vectors[:512], 16)
    nearest_indices, min_distances, num_computed = find_nearest_centroids(
        vectors,
        compute_pivot_distances(vectors, pivots),
        centroids,
        compute_pivot_distances(centroids, pivots),
    )
    distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert (nearest_indices == distances.argmin(axis=1)).all() and (
        min_distances == distances.min(axis=1)
    ).all()
    return num_computed


def test_pruning_skips_most_distance_computations_on_clustered_data():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-1000, 1000, (64, 32))
    vectors = centroids[rng.integers(0, 64, 2000)] + rng.integers(-50, 50, (2000, 32))
    assert searched(vectors, centroids) < 2 * len(vectors)


@pytest.mark.parametrize("step", [1, 3_333_331])
def test_pruning_preserves_ties_when_bound_equals_min_distance(step):
    collinear_vectors = np.arange(-30, 31)[:, None] * np.array([step, step, step])
    searched(
        collinear_vectors, np.random.default_rng(1).permutation(collinear_vectors[::2])
    )


def test_handles_ties_duplicates_and_invalid_vectors(spark):
    rng = random.Random(0)
    rows = [
        (index % 90 - 9, [rng.randint(-4, 4) / 4, rng.choice([-0.3, -0.0, 0.6])])
        for index in range(150)
    ]
    rows += [(vec_id, [0.5, 0.5]) for vec_id in range(200, 300)] + [
        (None, [9.0, -9.0]),
        (2**62, [1e-300, -1e-300]),
    ]
    rows += enumerate(
        [
            None,
            [],
            [1.0],
            [1.0] * 3,
            [1.0, None],
            [None, None],
            [nan, 1e300],
            [inf, 0.0],
            [0.0, -inf],
        ]
    )
    assert_matches_reference(
        spark, rows, KMeansConfig(clusters=7, rounds=4, dimensions=2, scale=2, pivots=3)
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(None, [1.0]), (4, [3.0]), (4, [2.0]), (4, [2.0])]]
)
def test_fewer_vectors_than_clusters(spark, rows):
    assert_matches_reference(spark, rows, KMeansConfig(dimensions=1))


def test_sums_beyond_int64_are_exact_and_distance_overflow_raises(spark):
    config = KMeansConfig(clusters=1, rounds=1, dimensions=1, scale=1)
    assert_matches_reference(
        spark,
        [(vec_id, [(-1) ** vec_id * 1.5e9 + vec_id]) for vec_id in range(60)],
        config,
    )
    with pytest.raises(Exception, match="vector 7 has a component beyond"):
        assert_matches_reference(spark, [(7, [1e30])], config)


def test_clusters_sample_embeddings_without_shuffle(spark):
    table = pq.read_table(f"{sample_dir('sf0.01')}/embeddings.parquet")
    centroids, assignments = reference_k_means(
        zip(*table.select(["vec_id", "embedding"]).to_pydict().values()), KMeansConfig()
    )
    inertias = [
        sum(distance for _, cluster, distance in assignments if cluster == cluster_id)
        for cluster_id in range(8)
    ]
    digests = [digest(",".join(map(str, centroid))) for centroid in centroids]
    result_df = embedding_clusters(spark, sample_dir("sf0.01"))
    assert_same_rows(
        result_df,
        [
            (*row, inertias[row[1]], sum(inertias), digests[row[1]])
            for row in assignments
        ],
    )
    assert "Exchange" not in get_physical_plan(result_df)
