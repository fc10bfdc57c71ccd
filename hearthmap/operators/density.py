"""Proximity graphs and density-based clustering of points.

In a grid cube whose diagonal equals the radius, all points are within the radius of each other.
The cube's lowest id, its *hub*, can therefore represent all of them, regardless of their number.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    inline,
    lit,
    size,
    struct,
)

from hearthmap.functions.geo import radius_to_chord_limit, position
from hearthmap.operators.components import connected_components
from hearthmap.operators.joins import lookup
from hearthmap.operators.nearby import any_within, nearest
from hearthmap.operators.ranking import first_per_key
from hearthmap.scratch import materialize


def proximity_edges(
    points: DataFrame, radius_m: int, on: Sequence[str] = ()
) -> DataFrame:
    """Return sparse edges ``(a, b)`` with the same connectivity as all pairs within the radius that match on ``on``."""
    members = _with_hub(points, radius_m, on)
    locations = members.select("hub", "lat", "lng", *on)
    if on:
        multi_hub_keys = (
            locations.groupBy(*on)
            .agg(expr("min(hub) < max(hub) AS several"))
            .filter("several")
        )
        locations = lookup(locations, multi_hub_keys, on, "left_semi")
    hub_edges = _hub_edges(materialize(locations.distinct()), radius_m, on)
    return members.selectExpr("hub AS a", "id AS b").unionByName(hub_edges)


def dbscan_clusters(sites: DataFrame, radius_m: int, min_sites: int) -> DataFrame:
    """Cluster distinct points with an ``id`` using DBSCAN, adding ``role`` and ``group_id``.

    A site is 'core' if at least ``min_sites`` sites, including itself, are within the radius. Core sites within
    the radius of each other form a cluster, identified by their lowest id. Any other site within the radius of
    a core site is 'border' and joins the nearest core site's cluster. The rest are 'noise'.
    """
    members = _with_hub(sites, radius_m)
    point_cols = ["id", "hub", "lat", "lng"]
    in_dense_cell = col("hub_size") >= min_sites
    candidates = members.filter(~in_dense_cell).select(point_cols)
    neighbors = members.withColumnRenamed("id", "neighbor")
    # A core site's list has exactly min_sites entries; any other site's list contains all of its neighbors.
    neighbor_lists = materialize(
        nearest(candidates, neighbors, point_cols, "neighbor", radius_m, min_sites)
        .groupBy(point_cols)
        .agg(collect_list(struct("rank", "neighbor")).alias("closest"))
    )
    is_core = size("closest") == min_sites
    cores = (
        members.filter(in_dense_cell)
        .select(point_cols)
        .union(neighbor_lists.filter(is_core).select(point_cols))
    )

    components = connected_components(_hub_edges(cores, radius_m)).withColumnRenamed(
        "node", "hub"
    )
    cores = lookup(cores, components, "hub", "left").selectExpr(
        "id", "coalesce(component, hub) AS component"
    )
    group_ids = cores.groupBy("component").agg(F.min("id").alias("group_id"))
    groups = materialize(lookup(cores, group_ids, "component").drop("component"))

    non_core_pairs = neighbor_lists.filter(~is_core).select("id", inline("closest"))
    borders = first_per_key(
        non_core_pairs.join(groups.withColumnRenamed("id", "neighbor"), "neighbor"),
        ["id"],
        ["rank"],
    )
    roles = groups.withColumn("role", lit("core")).union(
        borders.selectExpr("id", "group_id", "'border'")
    )
    return (
        members.select(sites.columns)
        .join(roles, "id", "left")
        .fillna({"role": "noise"})
    )


def _hub_edges(points: DataFrame, radius_m: int, on: Sequence[str] = ()) -> DataFrame:
    """Return one edge ``(a, b)`` per pair of hubs that have points within the radius. Expects distinct points."""
    probes = points.withColumnRenamed("hub", "a")
    sites = points.withColumnRenamed("hub", "b")
    return any_within(probes, sites, ["a"], radius_m, on=on, per=["b"]).filter("a < b")


def _with_hub(points: DataFrame, radius_m: int, on: Sequence[str] = ()) -> DataFrame:
    """Add ``hub`` and ``hub_size``: the lowest id and the number of points in each point's grid cube."""
    cell_size = radius_to_chord_limit(radius_m) / math.sqrt(3)
    cell_cols = {
        f"_{axis}": expr(f"floor(_at.{axis} / {cell_size}D)") for axis in "xyz"
    }
    binned = points.withColumn("_at", position()).withColumns(cell_cols)
    hubs = binned.groupBy(*on, *cell_cols).agg(
        F.min("id").alias("hub"), count("*").alias("hub_size")
    )
    return materialize(
        lookup(binned, hubs, [*on, *cell_cols]).select(
            *points.columns, "hub", "hub_size"
        )
    )
