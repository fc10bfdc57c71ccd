"""Isolation forest (Liu, Ting and Zhou, 2008): points isolated by few random splits are anomalies."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from hearthmap.llm.arrays import run_starts

# A split may fall this far outside its node's value range. This lets a feature that is nearly constant
# in the sample isolate points with large deviations, without isolating those with small ones.
MARGIN = 0.1
MAX_DEPTH = 24


@dataclass(frozen=True)
class IsolationForest:
    """All trees as flat node arrays, roots first. A point moves to ``child``, or ``child + 1`` if above ``split``."""

    trees: int
    feature: np.ndarray
    split: np.ndarray
    child: np.ndarray
    path_length: np.ndarray
    usual_length: float

    @classmethod
    def grow(
        cls, points: np.ndarray, trees: int, points_per_tree: int, seed: int
    ) -> IsolationForest:
        """Fit each tree on its own random subsample of the points. Features should be scaled to roughly [0, 1]."""
        rng = np.random.default_rng(seed)
        sample_size = min(points_per_tree, len(points))
        samples = points[
            np.concatenate(
                [
                    rng.choice(len(points), sample_size, replace=False)
                    for _ in range(trees)
                ]
            )
        ]
        node_ids = np.repeat(np.arange(trees), sample_size)
        level_offset = 0
        n_nodes = trees
        levels = []
        for depth in range(MAX_DEPTH + 1):
            node_sizes = np.bincount(node_ids, minlength=n_nodes)
            is_internal = (node_sizes > 1) & (depth < MAX_DEPTH)
            order = np.argsort(node_ids, kind="stable")[
                np.repeat(is_internal, node_sizes)
            ]
            samples = samples[order]
            node_ids = node_ids[order]
            feature = rng.integers(points.shape[1], size=n_nodes)
            values = samples[np.arange(len(node_ids)), feature[node_ids]]
            starts = run_starts(node_ids, [0])
            min_values = np.minimum.reduceat(values, starts)
            max_values = np.maximum.reduceat(values, starts)
            split = np.full(n_nodes, np.inf)
            split[is_internal] = rng.uniform(min_values - MARGIN, max_values + MARGIN)
            left_child = 2 * (np.cumsum(is_internal) - 1)
            child = level_offset + np.where(
                is_internal, n_nodes + left_child, np.arange(n_nodes)
            )
            levels.append(
                (
                    feature,
                    split,
                    child,
                    depth + average_path_length(node_sizes),
                    node_sizes * ~is_internal,
                )
            )
            node_ids = left_child[node_ids] + (values > split[node_ids])
            level_offset = level_offset + n_nodes
            n_nodes = 2 * is_internal.sum()
        *node_arrays, path_length, leaf_sizes = map(
            np.concatenate, zip(*levels, strict=True)
        )
        return cls(
            trees,
            *node_arrays,
            path_length,
            float(path_length @ leaf_sizes) / max(trees * sample_size, 1),
        )

    def anomaly(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores, ``2 ** -(mean path length / usual_length)``: about 0.5 for inliers, near 1 for outliers."""
        if not self.usual_length:
            return np.full(len(points), 0.5)
        node_ids = np.tile(np.arange(self.trees), (len(points), 1))
        for _ in range(MAX_DEPTH):
            node_ids = self.child[node_ids] + (
                np.take_along_axis(points, self.feature[node_ids], axis=1)
                > self.split[node_ids]
            )
        return 2 ** -(self.path_length[node_ids].mean(axis=1) / self.usual_length)


def average_path_length(node_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of additional splits needed to isolate a point in a node of each size."""
    clipped_sizes = np.maximum(node_sizes, 2)
    return np.where(
        node_sizes > 2,
        2
        * (
            np.log(clipped_sizes - 1)
            + np.euler_gamma
            - (clipped_sizes - 1) / clipped_sizes
        ),
        node_sizes == 2,
    )
