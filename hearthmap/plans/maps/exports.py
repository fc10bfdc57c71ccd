"""GeoJSON exports for the map pages."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, sequence

from hearthmap.functions.geo import (
    is_located,
    lng_to_mercator_x,
    lat_to_mercator_y,
    tile_index,
)
from hearthmap.functions.links import DEFAULT_LINK_BUILDER, LinkBuilder
from hearthmap.operators.joins import lookup, cross_join_options
from hearthmap.operators.markets import filter_zip_scope
from hearthmap.operators.places import (
    MAX_PLACES_PER_PAGE,
    category_buttons,
    explode_category_filters,
    place_features,
)
from hearthmap.operators.sequences import with_running_totals
from hearthmap.sources.exports import Export
from hearthmap.sources.geojson import export_geojson, export_tiles, feature_collections
from hearthmap.sources.inputs import Inputs
from hearthmap.sources.tables import Outputs


def export_place_geojson(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    links: LinkBuilder = DEFAULT_LINK_BUILDER,
) -> DataFrame:
    """Export every market's places as GeoJSON point features, and return them as read back from the files.

    Publishes ``place_features``, partitioned by market. A rerun overwrites the partitions whose features changed.
    """
    inputs = Inputs(spark, data_dir)
    places = filter_zip_scope(inputs["places"], inputs["zip_areas"])
    features = place_features(
        places, inputs["markets"], inputs["category_groups"], links
    )
    exported = export_geojson(
        features, Export(Outputs(spark, output_dir), "place_features")
    )
    return exported.selectExpr("market", "id", "* EXCEPT (market, id)")


def page_feature_collections(
    spark: SparkSession,
    data_dir: str,
    page_size: int = MAX_PLACES_PER_PAGE,
    links: LinkBuilder = DEFAULT_LINK_BUILDER,
) -> DataFrame:
    """Build one GeoJSON FeatureCollection per market, category filter and page.

    A market's places are ordered by id and split into pages of ``page_size``, so none are dropped. Page 1 is
    shown on initial load and exists for every filter, even when empty. Later pages exist only if they have features.
    """
    inputs = Inputs(spark, data_dir)
    markets = inputs["markets"]
    buttons = category_buttons(inputs["category_groups"])
    places = filter_zip_scope(inputs["places"], inputs["zip_areas"])
    numbered = with_running_totals(places, ["market"], ["id"], {"place": lit(1)})
    paginated = numbered.withColumn("page", expr(f"(place - 1) DIV {page_size:d} + 1"))
    visible_places = lookup(
        explode_category_filters(paginated), buttons, "category_filter", "left_semi"
    )
    collection_key = ["market", "category_filter", "page"]
    collections = feature_collections(
        place_features(visible_places, markets, inputs["category_groups"], links),
        collection_key,
    )
    first_pages = cross_join_options(markets.select("market"), buttons).withColumn(
        "page", lit(1).cast("bigint")
    )
    empty_geojson = json.dumps(
        {"type": "FeatureCollection", "features": []}, separators=(",", ":")
    )
    return first_pages.join(collections, collection_key, "full").fillna(
        {"feature_count": 0, "geojson": empty_geojson}
    )


def export_map_tiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_zoom: int = 11,
    max_zoom: int = 14,
) -> DataFrame:
    """Export all located places as map tiles, so that a page loads only its viewport, and return the tile index.

    Publishes ``place_tiles``, which ``geojson.read_tile`` reads one tile at a time. A rerun overwrites changed data.
    """
    zoom = col("zoom")
    tiled_places = (
        Inputs(spark, data_dir)
        .spread("places")
        .filter(is_located())
        .withColumn("zoom", explode(sequence(lit(min_zoom), lit(max_zoom))))
        .withColumns(
            {
                "tile_x": tile_index(lng_to_mercator_x(), zoom),
                "tile_y": tile_index(lat_to_mercator_y(), zoom),
            }
        )
    )
    features = export_tiles(
        tiled_places, Export(Outputs(spark, output_dir), "place_tiles")
    )
    return features.groupBy("zoom", "tile_x", "tile_y").agg(
        count("*").alias("feature_count"),
        F.min("id").alias("min_id"),
        F.min("lng").alias("west"),
        F.min("lat").alias("south"),
        F.max("lng").alias("east"),
        F.max("lat").alias("north"),
    )
