"""Map clustering on a hierarchical grid, and marker styling for clusters and single points.

A cell's width in pixels equals the cluster radius. Zooming out one level halves both cell
coordinates, so every cell has exactly one parent cell at the next lower zoom.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    max_by,
    min_by,
    sequence,
    shiftright,
    struct,
    when,
)

from hearthmap.functions.display import short_count
from hearthmap.functions.geo import lng_to_mercator_x, lat_to_mercator_y, map_size_px
from hearthmap.operators.joins import repartition_across_cores

CLUSTER_RADIUS_PX = 50
MAX_CLUSTER_ZOOM = 15

# Cluster marker styles as (minimum point count, radius, color), and their stroke width.
CLUSTER_STYLES = ((2, 20, "#00CED1"), (8, 30, "#00A8AA"), (20, 40, "#007B7D"))
CLUSTER_STROKE = 2.0

# Single-point marker styles as (radius, stroke width).
KEY_POINT_STYLE = (11, 3.0)
POINT_STYLE = (8, 1.5)

# Leaf cells are partitioned by their ancestor this many zoom levels up.
PARTITION_ZOOM_LEVELS = 7

CELL_KEY = ("market", "zoom", "cell_x", "cell_y")


def with_cell(places: DataFrame, zoom: Column) -> DataFrame:
    """Add ``zoom``, rounded down, and the ``cell_x`` and ``cell_y`` at that zoom for each place with coordinates."""
    map_width = map_size_px(col("zoom"))
    return places.withColumn("zoom", floor(zoom).cast("int")).withColumns(
        {
            "cell_x": floor(lng_to_mercator_x() * map_width / CLUSTER_RADIUS_PX),
            "cell_y": floor(lat_to_mercator_y() * map_width / CLUSTER_RADIUS_PX),
        }
    )


def cluster_points(places: DataFrame, zoom: Column) -> DataFrame:
    """Aggregate the places in each cell into one node. Above ``MAX_CLUSTER_ZOOM``, each place is its own node.

    Returns ``market``, ``node_id`` (the minimum id), ``point_count`` and the mean ``lat`` and ``lng``.
    For a single-place node, ``name``, ``color`` and ``is_key`` describe that place.
    """
    return (
        with_cell(places, zoom)
        .groupBy(
            *CELL_KEY, when(col("zoom") > MAX_CLUSTER_ZOOM, col("id")).alias("_alone")
        )
        .agg(
            F.min("id").alias("node_id"),
            count("*").alias("point_count"),
            *(avg(column).alias(column) for column in ("lat", "lng")),
            *(
                min_by(column, "id").alias(column)
                for column in ("name", "color", "is_key")
            ),
        )
        .drop("_alone")
    )


def as_single_points(places: DataFrame) -> DataFrame:
    """Convert each place to its own node, for maps with clustering disabled."""
    return places.withColumns(
        {"node_id": col("id"), "point_count": lit(1).cast("bigint")}
    )


def split_map_layers(nodes: DataFrame) -> DataFrame:
    """Style each node, setting ``kind`` ('cluster' or 'point'), ``radius``, ``stroke``, ``color`` and ``label``."""

    def build_style(
        kind: str, radius: int, stroke: float, color: Column | str, label: Column | None
    ) -> Column:
        fields = {
            "kind": kind,
            "radius": radius,
            "stroke": stroke,
            "color": color,
            "label": label,
        }
        return struct(*(lit(value).alias(name) for name, value in fields.items()))

    point_color = col("color")
    count_label = short_count("point_count")
    style = when(
        col("is_key"), build_style("point", *KEY_POINT_STYLE, point_color, col("name"))
    )
    style = style.otherwise(build_style("point", *POINT_STYLE, point_color, None))
    for min_count, radius, color in CLUSTER_STYLES:
        cluster_style = build_style(
            "cluster", radius, CLUSTER_STROKE, color, count_label
        )
        style = when(col("point_count") >= min_count, cluster_style).otherwise(style)
    return nodes.withColumn("_style", style).selectExpr(
        "* EXCEPT (color, _style)", "_style.*"
    )


def build_cell_pyramid(places: DataFrame) -> DataFrame:
    """Return each market's non-empty cells at every cluster zoom level.

    Includes ``point_count``, ``node_id``, the mean ``lat`` and ``lng``, and ``children``: the number of non-empty
    child cells or, at the maximum zoom, of places. Places are aggregated once, at the maximum zoom, then rolled up.
    """
    leaves = (
        with_cell(places, lit(MAX_CLUSTER_ZOOM))
        .groupBy("market", col("cell_x").alias("leaf_x"), col("cell_y").alias("leaf_y"))
        .agg(
            count("*").alias("n"),
            F.min("id").alias("id"),
            F.sum("lat").alias("lat"),
            F.sum("lng").alias("lng"),
        )
    )
    quadrant = (
        "2 * getbit(leaf_x, greatest(up - 1, 0)) + getbit(leaf_y, greatest(up - 1, 0))"
    )
    # Co-locate neighboring leaves so that their shared ancestors are partially aggregated before the shuffle.
    partitioned_leaves = repartition_across_cores(
        leaves,
        "market",
        shiftright("leaf_x", PARTITION_ZOOM_LEVELS),
        shiftright("leaf_y", PARTITION_ZOOM_LEVELS),
    )
    return (
        partitioned_leaves.withColumn(
            "up", explode(sequence(lit(0), lit(MAX_CLUSTER_ZOOM)))
        )
        .selectExpr(
            "*",
            f"{MAX_CLUSTER_ZOOM} - up AS zoom",
            "leaf_x >> up AS cell_x",
            "leaf_y >> up AS cell_y",
        )
        .groupBy(*CELL_KEY)
        .agg(
            F.sum("n").alias("point_count"),
            F.min("id").alias("node_id"),
            expr("sum(lat) / sum(n) AS lat"),
            expr("sum(lng) / sum(n) AS lng"),
            expr(
                f"if(zoom = {MAX_CLUSTER_ZOOM}, sum(n), bit_count(bit_or(1 << ({quadrant})))) AS children"
            ),
        )
    )


def with_expansion_zoom(pyramid: DataFrame) -> DataFrame:
    """Return the pyramid's clusters with the ``expansion_zoom`` at which each splits and its ``child_count`` there.

    A cluster's minimum id and point count are constant across zooms until it splits, so together they form its key.
    """
    cluster_window = Window.partitionBy("node_id", "point_count")
    return pyramid.filter("point_count > 1").withColumns(
        {
            "expansion_zoom": F.max("zoom").over(cluster_window) + 1,
            "child_count": max_by("children", "zoom").over(cluster_window),
        }
    )
