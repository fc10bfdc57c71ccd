"""GeoJSON exports: features per market, a FeatureCollection per page, and features split into map tiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    from_json,
    lit,
    nullif,
    sort_array,
    struct,
    to_json,
)

from hearthmap.functions import evaluate_once
from hearthmap.operators.joins import ESTIMATED_ROW_BYTES, with_join_hint, lookup
from hearthmap.scratch import hadoop_path, materialize
from hearthmap.sources.exports import Export
from hearthmap.sources.tables import KEEP_NULLS_OPTIONS

# The properties of a full place feature, and the subset included in tiles.
PLACE_PROPERTIES = (
    "id",
    "name",
    "category",
    "chain",
    "rating",
    "address",
    "yelp_url",
    "waymo_url",
    "redfin_url",
    "zip",
    "color",
    "is_key AS isKey",
)
TILE_PROPERTIES = ("id", "name", "category")

# Tiles in the same *cell* share a partition. A cell is a tile at this zoom, about as wide as a large city.
REGION_ZOOM = 8

# A partition's region is the largest square of cells, among these side lengths, that stays within the place limit.
# If none does, it is a single cell.
REGION_SIDES = (1, 2, 4, 8, 16, 32)
MAX_PLACES_PER_REGION = 200_000

TILE_SCHEMA = "tile_x bigint, tile_y bigint, feature string"


def point_feature(properties: Sequence[str]) -> Column:
    """Build a GeoJSON point feature, longitude first. The geometry is null if either coordinate is missing."""
    point = "if(lng IS NULL OR lat IS NULL, NULL, struct('Point' AS type, array(lng, lat) AS coordinates))"
    return expr(
        f"struct('Feature' AS type, {point} AS geometry, struct({', '.join(properties)}) AS properties)"
    )


def export_geojson(features: DataFrame, export: Export) -> DataFrame:
    """Overwrite an export with features partitioned by market, and return them read back as flat rows.

    The output has one feature per line, so no market has to fit in memory or be written by a single task.
    """
    lines = features.select(
        "market", point_feature(PLACE_PROPERTIES).alias("feature")
    ).select("market", "feature.*")
    stored_df = export.replace(lines, "json", ["market"])
    # An empty market name is read back from its partition directory as null.
    flat_df = stored_df.fillna({"market": ""}).selectExpr(
        "market",
        "geometry.coordinates[0] AS lng",
        "geometry.coordinates[1] AS lat",
        "properties.*",
    )
    return flat_df.withColumnRenamed("isKey", "is_key")


def feature_collections(features: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build one ``geojson`` document per key, with features sorted by id. The keys must paginate each market."""
    sorted_features = sort_array(
        collect_list(struct("id", point_feature(PLACE_PROPERTIES).alias("feature")))
    )
    collection = struct(
        lit("FeatureCollection").alias("type"),
        sorted_features["feature"].alias("features"),
    )
    return features.groupBy(*keys).agg(
        count("*").alias("feature_count"),
        to_json(collection, KEEP_NULLS_OPTIONS).alias("geojson"),
    )


def export_tiles(
    tiled_df: DataFrame, export: Export, region_places: int = MAX_PLACES_PER_REGION
) -> DataFrame:
    """Overwrite an export with the features of places that have ``zoom``, ``tile_x`` and ``tile_y`` columns.

    One file per tile would create millions of small files. Instead, tiles are written to sorted Parquet files
    partitioned by zoom and region, so ``read_tile`` can find one using partition paths and file statistics.
    Regions are larger where places are sparse, so the partition count scales with the number of places, not the area.
    Returns each feature's tile, ``id``, ``lng`` and ``lat`` as read back from the export.
    """
    sort_cols = ["zoom", "region", "tile_x", "tile_y", "id"]
    with_region_df = _with_region(tiled_df, region_places)
    feature_json = to_json(point_feature(TILE_PROPERTIES), KEEP_NULLS_OPTIONS)

    def sort_and_serialize(places: DataFrame) -> DataFrame:
        sorted_df = places.repartitionByRange(*sort_cols).sortWithinPartitions(
            *sort_cols
        )
        return sorted_df.select(
            "tile_x", "tile_y", feature_json.alias("feature"), "zoom", "region"
        )

    export_df = with_region_df.select(*sort_cols[:-1], "lng", "lat", *TILE_PROPERTIES)
    stored_df = export.replace(
        export_df, "parquet", ["zoom", "region"], arrange=sort_and_serialize
    )
    parsed = from_json(
        "feature",
        "geometry struct<coordinates: array<double>>, properties struct<id: bigint>",
    )
    return stored_df.withColumn("feature", evaluate_once(parsed)).selectExpr(
        "zoom",
        "tile_x",
        "tile_y",
        "feature.properties.id",
        "feature.geometry.coordinates[0] AS lng",
        "feature.geometry.coordinates[1] AS lat",
    )


def _with_region(tiled_df: DataFrame, region_places: int) -> DataFrame:
    """Add the ``region`` name: its origin cell, followed by its side length if it spans more than one cell."""
    axes = {"cell_x": "tile_x", "cell_y": "tile_y"}
    scale = F.pow(2.0, REGION_ZOOM - col("zoom"))
    with_cell_df = tiled_df.withColumns(
        {axis: floor(col(tile) * scale) for axis, tile in axes.items()}
    )
    cell_keys = ["zoom", *axes]
    origin = [expr(f"{axis} - {axis} % side") for axis in axes]
    regions = materialize(
        with_cell_df.groupBy(*cell_keys)
        .count()
        .withColumn("side", explode(lit(list(REGION_SIDES))))
        .withColumn(
            "places", F.sum("count").over(Window.partitionBy("zoom", "side", *origin))
        )
        .filter(f"side = 1 OR places <= {region_places:d}")
        .groupBy(*cell_keys)
        .agg(F.max("side").alias("side"))
        .select(
            *cell_keys, concat_ws("_", *origin, nullif("side", lit(1))).alias("region")
        )
    )
    # Take the zoom from the regions side of the join: if it were a constant, Spark would drop the sort order on write.
    region_lookup = with_join_hint(
        regions.withColumn("_zoom", col("zoom")), regions.count() * ESTIMATED_ROW_BYTES
    )
    return (
        lookup(with_cell_df, region_lookup, cell_keys)
        .drop(*cell_keys)
        .withColumnRenamed("_zoom", "zoom")
    )


def read_tile(export: Export, zoom: int, tile_x: int, tile_y: int) -> DataFrame:
    """Read one tile's features as JSON strings, listing only the partition for its zoom and region."""
    cell = [(index << REGION_ZOOM) >> zoom for index in (tile_x, tile_y)]
    for side in REGION_SIDES:
        region = "_".join(str(index - index % side) for index in cell) + (
            f"_{side}" if side > 1 else ""
        )
        partition_dir = f"{export.path}/zoom={zoom:d}/region={region}"
        file_system, path = hadoop_path(export.spark, partition_dir)
        if file_system.exists(path):
            tiles = export.spark.read.schema(TILE_SCHEMA).parquet(partition_dir)
            return tiles.filter(f"tile_x = {tile_x:d} AND tile_y = {tile_y:d}").select(
                "feature"
            )
    return export.spark.createDataFrame([], "feature string")
