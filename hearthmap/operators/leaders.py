"""Greedy radius-based (leader) clustering of map points, which avoids grid boundary artifacts.

The algorithm is sequential: a market's points are processed in ascending id order, and each unassigned
point becomes a *leader* and is assigned all unassigned points within the radius. A market that fits in one
task is processed directly. A larger one is partitioned into tiles, each of which confirms the leaders that
do not depend on points outside it. Their points are removed and the pass repeats on larger, shifted tiles,
which gives exactly the sequential result. Two or three passes are typical. If ids correlate with position, so
that each tile depends on the previous one, the tiles soon exceed the market's extent. From then on, each pass
resolves one task's worth of points plus all points assigned to their leaders.
"""

from __future__ import annotations

from functools import reduce
from itertools import count, product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, floor, lit

from hearthmap.functions.geo import BASE_MAP_SIZE_PX
from hearthmap.operators.joins import repartition_across_cores, lookup
from hearthmap.operators.ranking import top_k
from hearthmap.operators.skew import split_by_group_size
from hearthmap.scratch import materialize
from hearthmap.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Maximum number of points one task processes, either a whole market or the lowest ids of a tile.
MAX_POINTS_PER_TASK = 100_000

# Cells are slightly wider than the radius, so all of a point's neighbors lie in the surrounding 3x3 cells.
CELL_MARGIN = 1.001
NEIGHBOR_OFFSETS = tuple(product((-1, 0, 1), repeat=2))

# Initial tile width in cells, its growth factor per pass, and a cap large enough to cover any map.
TILE_CELLS = 96
TILE_GROWTH_FACTOR = 4
MAX_TILE_CELLS = 2**40

POINT_CELL_COLUMNS = ("market", "id", "x", "y", "_cell_x", "_cell_y")
UNDECIDED = -1


def assign_leaders(
    points: DataFrame,
    radius: float,
    max_task_points: int = MAX_POINTS_PER_TASK,
    tile_cells: int = TILE_CELLS,
) -> DataFrame:
    """Cluster points (``market``, ``id``, ``x``, ``y``), returning ``market``, ``id``, ``leader_id``, ``point_count``."""

    def cluster_market(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("id")
        leader_idx = _greedy_leader_indices(
            pdf["x"].to_numpy(), pdf["y"].to_numpy(), radius
        )
        return pdf[["market", "id"]].assign(
            leader_id=pdf["id"].to_numpy()[leader_idx],
            point_count=np.bincount(leader_idx)[leader_idx],
        )

    small, large = split_by_group_size(points, ["market"], max_task_points)
    small_assigned = _apply_per_market(
        small,
        cluster_market,
        "market string, id bigint, leader_id bigint, point_count bigint",
    )
    if large is None:
        return small_assigned
    large_assigned = _assign_leaders_by_tile(
        large, radius, max_task_points, tile_cells
    ).select("market", "id", "leader_id")
    cluster_sizes = large_assigned.groupBy("leader_id").agg(
        F.count("*").alias("point_count")
    )
    return small_assigned.unionByName(
        lookup(large_assigned, cluster_sizes, "leader_id")
    )


def build_leader_tree(
    points: DataFrame,
    radius_px: float,
    max_zoom: int,
    max_task_points: int = MAX_POINTS_PER_TASK,
    tile_cells: int = TILE_CELLS,
) -> DataFrame:
    """Cluster points (``market``, ``id``, ``x``, ``y`` on the unit map) at every zoom from ``max_zoom`` to 0.

    Each zoom level merges the previous level's nodes into weighted centroids. Returns ``market``,
    ``zoom``, ``node_id``, ``parent_id``, ``point_count``, ``x`` and ``y``.
    """
    schema = "market string, zoom int, node_id bigint, parent_id bigint, point_count bigint, x double, y double"

    def make_tree_builder(first_zoom: int):
        return lambda nodes: _build_local_tree(nodes, radius_px, first_zoom, max_zoom)

    def to_level(nodes: DataFrame, zoom: int, parent_expr: str) -> DataFrame:
        return nodes.selectExpr(
            "market", str(zoom), "id", parent_expr, "point_count", "x", "y"
        )

    levels = []
    nodes = points.withColumn("point_count", lit(1).cast("bigint"))
    for zoom in range(max_zoom, -1, -1):
        small, large = split_by_group_size(nodes, ["market"], max_task_points)
        levels.append(_apply_per_market(small, make_tree_builder(zoom), schema))
        if large is None:
            break
        assigned = _assign_leaders_by_tile(
            large, _normalized_radius(radius_px, zoom), max_task_points, tile_cells
        )
        if zoom < max_zoom:
            levels.append(to_level(assigned, zoom + 1, "leader_id"))
        nodes = materialize(
            assigned.groupBy("market", col("leader_id").alias("id")).agg(
                F.sum("point_count").alias("point_count"),
                *(
                    expr(f"sum({axis} * point_count) / sum(point_count) AS {axis}")
                    for axis in "xy"
                ),
            )
        )
    else:
        levels.append(to_level(nodes, 0, "NULL"))
    return reduce(DataFrame.union, levels)


def _apply_per_market(rows: DataFrame, func, schema: str) -> DataFrame:
    return (
        repartition_across_cores(rows, "market")
        .groupBy("market")
        .applyInPandas(func, schema)
    )


def _normalized_radius(radius_px: float, zoom: int) -> float:
    return radius_px / (BASE_MAP_SIZE_PX * 2**zoom)


def _assign_leaders_by_tile(
    points: DataFrame, radius: float, max_task_points: int, tile_cells: int
) -> DataFrame:
    """Add ``leader_id`` to each point using tiled passes, which scale to markets of any size."""
    points = points.withColumns(
        {f"_cell_{axis}": floor(col(axis) / (radius * CELL_MARGIN)) for axis in "xy"}
    )
    leaders_by_pass = []
    unassigned = points
    for pass_index in count():
        width = min(tile_cells * TILE_GROWTH_FACTOR**pass_index, MAX_TILE_CELLS)
        tiled = _assign_tiles(unassigned, width, shift=width // 3)
        leaders_by_pass.append(
            materialize(_find_confirmed_leaders(tiled, radius, max_task_points))
        )
        unassigned = materialize(
            _with_leader(unassigned, leaders_by_pass[-1], radius).where(
                "leader_id IS NULL"
            )
        )
        if unassigned.isEmpty():
            return materialize(
                _with_leader(points, reduce(DataFrame.union, leaders_by_pass), radius)
            )


def _assign_tiles(points: DataFrame, tile_cells: int, shift: int) -> DataFrame:
    """Assign each point to its tile and replicate it, flagged ``_outside``, to the tiles adjacent to its cell."""

    def tile_expr(dx: int, dy: int) -> str:
        return f"array(floor((_cell_x + {shift + dx}) / {tile_cells}), floor((_cell_y + {shift + dy}) / {tile_cells}))"

    corner_tiles = ", ".join(tile_expr(dx, dy) for dx, dy in product((-1, 1), repeat=2))
    return points.withColumn(
        "_tile", expr(f"explode(array_distinct(array({corner_tiles})))")
    ).selectExpr(
        *POINT_CELL_COLUMNS,
        "_tile[0] AS _tile_x",
        "_tile[1] AS _tile_y",
        f"_tile != {tile_expr(0, 0)} AS _outside",
    )


def _find_confirmed_leaders(
    tiled: DataFrame, radius: float, max_task_points: int
) -> DataFrame:
    """Run one pass over each tile's lowest ids. Higher ids cannot affect them and are deferred to a later pass."""
    tile_key = ["market", "_tile_x", "_tile_y"]

    def find_tile_leaders(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("id")
        leader_idx = _greedy_leader_indices(
            pdf["x"].to_numpy(), pdf["y"].to_numpy(), radius, pdf["_outside"].to_numpy()
        )
        return pdf.loc[leader_idx == np.arange(len(pdf)), list(POINT_CELL_COLUMNS)]

    batch = repartition_across_cores(
        top_k(tiled, tile_key, ["id"], max_task_points), *tile_key
    )
    return batch.groupBy(tile_key).applyInPandas(
        find_tile_leaders, tiled.select(*POINT_CELL_COLUMNS).schema
    )


def _with_leader(points: DataFrame, leaders: DataFrame, radius: float) -> DataFrame:
    """Set ``leader_id`` to the lowest leader id within the radius. Leaders are over a radius apart, so each cell has few."""
    cell_key = ["market", "_cell_x", "_cell_y"]
    neighbor_cells = ", ".join(
        f"struct(_cell_x + {dx} AS _cell_x, _cell_y + {dy} AS _cell_y)"
        for dx, dy in NEIGHBOR_OFFSETS
    )
    leaders_by_cell = (
        leaders.selectExpr(
            "market", "struct(id, x, y) AS _leader", f"inline(array({neighbor_cells}))"
        )
        .groupBy(*cell_key)
        .agg(collect_list("_leader").alias("_leaders"))
    )
    in_radius = f"filter(_leaders, l -> (l.x - x) * (l.x - x) + (l.y - y) * (l.y - y) <= {radius * radius}D)"
    assigned = lookup(points, leaders_by_cell, cell_key, "left").withColumn(
        "leader_id", expr(f"array_min({in_radius}).id")
    )
    return assigned.drop("_leaders")


def _greedy_leader_indices(
    x: np.ndarray, y: np.ndarray, radius: float, is_outside: np.ndarray | None = None
) -> np.ndarray:
    """Process the points in order and return the index of each point's leader.

    A tile contains only part of a market, so an unassigned point flagged in ``is_outside`` may or may not be a
    leader. It stays ``UNDECIDED``, and that state propagates transitively to later unassigned points in its radius.
    The loop skips isolated points and assigns all of a leader's members in one vectorized step.
    """
    cell_order, starts, ends = _neighbor_cell_ranges(x, y, radius * CELL_MARGIN)
    is_uncertain = np.zeros(len(x), bool) if is_outside is None else is_outside.copy()
    is_isolated = (ends - starts).sum(axis=1) == 1
    leader_idx = np.where(is_isolated & ~is_uncertain, np.arange(len(x)), UNDECIDED)
    pending_buffer = bytearray(~is_isolated)
    is_pending = np.frombuffer(pending_buffer, bool)
    index = -1
    while (index := pending_buffer.find(True, index + 1)) >= 0:
        neighbors = np.concatenate(
            [
                cell_order[start:end]
                for start, end in zip(starts[index], ends[index], strict=True)
            ]
        )
        dx = x[neighbors] - x[index]
        dy = y[neighbors] - y[index]
        neighbors = neighbors[
            (dx * dx + dy * dy <= radius * radius) & is_pending[neighbors]
        ]
        if is_uncertain[index]:
            is_uncertain[neighbors] = True
            is_pending[index] = False
        else:
            leader_idx[neighbors] = index
            is_pending[neighbors] = False
    return leader_idx


def _neighbor_cell_ranges(
    x: np.ndarray, y: np.ndarray, cell_size: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return point indices sorted by cell, and the start and end of the three ranges covering each point's 3x3 cells."""
    column, row = (np.floor(values / cell_size).astype(np.int64) for values in (x, y))
    stride = np.ptp(row) + 3
    cell = (column - column.min()) * stride + row
    cell_order = np.argsort(cell)
    centers = cell[:, None] + stride * np.arange(-1, 2)
    return (
        cell_order,
        np.searchsorted(cell[cell_order], centers - 1),
        np.searchsorted(cell[cell_order], centers + 2),
    )


def _build_local_tree(
    nodes: pd.DataFrame, radius_px: float, first_zoom: int, max_zoom: int
) -> pd.DataFrame:
    """Build all remaining levels for a market that fits in one task, given its nodes at zoom ``first_zoom + 1``."""
    nodes = nodes.sort_values("id")
    ids, weights, x, y = (
        nodes[column].to_numpy() for column in ("id", "point_count", "x", "y")
    )
    levels = []
    for zoom in range(first_zoom, -1, -1):
        leader_idx = _greedy_leader_indices(x, y, _normalized_radius(radius_px, zoom))
        if zoom < max_zoom:
            levels.append(
                (np.full(len(ids), zoom + 1), ids, ids[leader_idx], weights, x, y)
            )
        leaders, labels = np.unique(leader_idx, return_inverse=True)
        totals = np.bincount(labels, weights)
        x = np.bincount(labels, weights * x) / totals
        y = np.bincount(labels, weights * y) / totals
        ids = ids[leaders]
        weights = totals.astype(np.int64)
    levels.append((np.full(len(ids), 0), ids, ids, weights, x, y))

    columns = map(np.concatenate, zip(*levels, strict=True))
    tree = pd.DataFrame(
        dict(
            zip(
                ["zoom", "node_id", "parent_id", "point_count", "x", "y"],
                columns,
                strict=True,
            )
        )
    )
    parent_ids = tree["parent_id"].astype("Int64").mask(tree["zoom"] == 0)
    return tree.assign(market=nodes["market"].iloc[0], parent_id=parent_ids)
