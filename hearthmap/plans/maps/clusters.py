"""Precomputed place clusters for every market, so that a page does not have to load all places."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from hearthmap.functions.display import short_count
from hearthmap.functions.geo import (
    is_located,
    lng_to_mercator_x,
    lat_to_mercator_y,
    map_size_px,
)
from hearthmap.operators.clusters import (
    CELL_KEY,
    CLUSTER_RADIUS_PX,
    MAX_CLUSTER_ZOOM,
    build_cell_pyramid,
    with_expansion_zoom,
)
from hearthmap.operators.joins import lookup
from hearthmap.operators.leaders import assign_leaders, build_leader_tree
from hearthmap.operators.markets import filter_zip_scope
from hearthmap.sources.inputs import Inputs


def cluster_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every market's grid clusters at every zoom level, with their position and count label."""
    label = when(col("point_count") > 1, short_count("point_count"))
    pyramid = build_cell_pyramid(_mapped_places(Inputs(spark, data_dir)))
    return pyramid.select(
        *CELL_KEY, "point_count", "node_id", "lat", "lng", label.alias("label")
    )


def cluster_expansion_zoom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the zoom level at which each grid cluster splits when clicked, and its number of children."""
    clusters = with_expansion_zoom(
        build_cell_pyramid(_mapped_places(Inputs(spark, data_dir)))
    )
    return clusters.select(*CELL_KEY, "point_count", "expansion_zoom", "child_count")


def radius_clusters(
    spark: SparkSession, data_dir: str, radius_px: float = CLUSTER_RADIUS_PX
) -> DataFrame:
    """Cluster places by radius at their market's initial zoom, which avoids grid boundary artifacts.

    If a market's initial zoom exceeds ``MAX_CLUSTER_ZOOM``, each of its places is a single-point cluster.
    """
    inputs = Inputs(spark, data_dir)
    places = lookup(
        _mapped_places(inputs),
        inputs["markets"].selectExpr("market", "floor(zoom) AS zoom"),
        "market",
    )
    is_clustered = col("zoom") <= MAX_CLUSTER_ZOOM
    map_size = map_size_px(col("zoom"))
    pixel_points = places.filter(is_clustered).select(
        "market",
        "id",
        (lng_to_mercator_x() * map_size).alias("x"),
        (lat_to_mercator_y() * map_size).alias("y"),
    )
    singletons = places.filter(~is_clustered).selectExpr(
        "market", "id", "id AS leader_id", "1L AS point_count"
    )
    return assign_leaders(pixel_points, radius_px).unionByName(singletons)


def radius_cluster_hierarchy(
    spark: SparkSession, data_dir: str, radius_px: float = CLUSTER_RADIUS_PX
) -> DataFrame:
    """Build every market's radius cluster tree, where each zoom level merges the clusters of the next higher zoom."""
    points = _mapped_places(Inputs(spark, data_dir)).select(
        "market", "id", lng_to_mercator_x().alias("x"), lat_to_mercator_y().alias("y")
    )
    return build_leader_tree(points, radius_px, MAX_CLUSTER_ZOOM)


def _mapped_places(inputs: Inputs) -> DataFrame:
    return filter_zip_scope(inputs["places"].filter(is_located()), inputs["zip_areas"])
