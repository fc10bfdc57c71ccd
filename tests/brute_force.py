"""Brute-force reference implementations used to verify the distributed algorithms."""

from __future__ import annotations

import math
from collections import defaultdict


def metres(a: tuple[float, float], b: tuple[float, float]) -> int:
    """Return the haversine distance between two (lat, lng) points, rounded to the nearest metre."""
    lat_a, lng_a, lat_b, lng_b = map(math.radians, (*a, *b))
    lng_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lng_a - lng_b) / 2) ** 2
    return math.floor(
        2
        * 6_371_000
        * math.asin(math.sqrt(min(1, math.sin((lat_a - lat_b) / 2) ** 2 + lng_term)))
        + 0.5
    )


def components(edges) -> dict[int, set[int]]:
    """Map each node to its connected component using breadth-first search, ignoring self-loops."""
    neighbors = defaultdict(set)
    for a, b in edges:
        if a != b:
            neighbors[a].add(b)
            neighbors[b].add(a)
    component_by_node = {}
    for start in neighbors:
        if start not in component_by_node:
            members, frontier = {start}, {start}
            while (
                frontier := set().union(*(neighbors[node] for node in frontier))
                - members
            ):
                members |= frontier
            component_by_node |= dict.fromkeys(members, members)
    return component_by_node


def radius_groups(
    points: dict[int, tuple[float, float]], radius: float
) -> dict[int, list[int]]:
    """Greedily cluster points by radius in ascending id order, and map each leader to its members."""
    groups, unassigned = {}, sorted(points)
    while unassigned:
        leader = points[unassigned[0]]
        groups[unassigned[0]] = [
            point_id
            for point_id in unassigned
            if math.dist(leader, points[point_id]) <= radius
        ]
        unassigned = [
            point_id
            for point_id in unassigned
            if math.dist(leader, points[point_id]) > radius
        ]
    return groups


def radius_tree(points: dict[int, tuple[float, float]], max_zoom: int) -> list[tuple]:
    """Return the cluster hierarchy for a 50-pixel radius as (zoom, node, parent, count, x, y) rows."""
    rows, counts = [], dict.fromkeys(points, 1)
    for zoom in range(max_zoom, -1, -1):
        groups = radius_groups(points, 50 / (512 * 2**zoom))
        if zoom < max_zoom:
            rows += [
                (zoom + 1, n, leader, counts[n], *points[n])
                for leader, nodes in groups.items()
                for n in nodes
            ]
        totals = {
            leader: sum(counts[n] for n in nodes) for leader, nodes in groups.items()
        }
        points = {
            leader: tuple(
                sum(points[n][axis] * counts[n] for n in nodes) / totals[leader]
                for axis in (0, 1)
            )
            for leader, nodes in groups.items()
        }
        counts = totals
    return rows + [(0, node, None, counts[node], *points[node]) for node in points]


def greedy_set_cover(sets: dict[tuple, set], target_percent: int) -> list[tuple]:
    """Return (step, set key, gain, covered, total) rows, recomputing every set's marginal gain at each step."""
    total, covered, selections = len(set().union(*sets.values())), set(), []
    while 100 * len(covered) < target_percent * total:
        best_key = min(
            sets, key=lambda set_key: (-len(sets[set_key] - covered), set_key)
        )
        gain = len(sets[best_key] - covered)
        covered |= sets[best_key]
        selections.append((len(selections) + 1, *best_key, gain, len(covered), total))
    return selections
