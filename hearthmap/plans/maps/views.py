"""Initial viewport of each market's map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    when,
)

from hearthmap.functions.geo import (
    BASE_MAP_SIZE_PX,
    ZIP_RADIUS_M,
    distance_m,
    is_located,
    mercator_y_to_lat,
    mercator_x_to_lng,
    lng_to_mercator_x,
    lat_to_mercator_y,
    map_size_px,
)
from hearthmap.operators.clusters import MAX_CLUSTER_ZOOM
from hearthmap.operators.joins import lookup
from hearthmap.operators.markets import mapped_zips
from hearthmap.sources.inputs import Inputs


def fit_market_views(
    spark: SparkSession,
    data_dir: str,
    width: int = 1280,
    height: int = 720,
    max_distance_m: int = ZIP_RADIUS_M,
) -> DataFrame:
    """Fit each market's initial center and zoom to its places, and count the places outside its stored viewport.

    The ``width`` by ``height`` pixel viewport is centered on the places' bounding box at the highest zoom that
    shows them all, capped at ``MAX_CLUSTER_ZOOM``. Places more than ``max_distance_m`` from their zip are excluded
    as outliers, so that they do not stretch the viewport. A market without places keeps its stored viewport.
    """
    inputs = Inputs(spark, data_dir)
    markets = inputs["markets"].select("market", "center_lat", "center_lng", "zoom")
    zips = mapped_zips(inputs["zip_areas"]).selectExpr(
        "zip", "market", "lat AS zip_lat", "lng AS zip_lng"
    )
    places = lookup(
        inputs["places"].filter(is_located()).drop("market"),
        lookup(zips, markets, "market"),
        "zip",
    )
    # Use offsets from the stored center, wrapped to the shorter direction, so the antimeridian never splits a market.
    x_offset = lng_to_mercator_x() - lng_to_mercator_x("center_lng")
    offsets = {
        "x": x_offset - bround(x_offset),
        "y": lat_to_mercator_y() - lat_to_mercator_y("center_lat"),
    }
    points = places.filter(
        distance_m("lat", "lng", "zip_lat", "zip_lng") <= max_distance_m
    ).withColumns(offsets)

    viewport_px = {"x": width, "y": height}
    off_screen_flags = (
        F.abs(axis) * map_size_px(col("zoom")) > pixels / 2
        for axis, pixels in viewport_px.items()
    )
    bounding_boxes = points.groupBy("market").agg(
        count("*").alias("place_count"),
        count_if(greatest(*off_screen_flags)).alias("off_screen"),
        *(
            expr(f"(min({axis}) + max({axis})) / 2 AS middle_{axis}")
            for axis in viewport_px
        ),
        *(expr(f"max({axis}) - min({axis}) AS span_{axis}") for axis in viewport_px),
    )
    axis_zooms = (
        expr(f"log2(try_divide({pixels:d}, span_{axis} * {BASE_MAP_SIZE_PX}))")
        for axis, pixels in viewport_px.items()
    )
    fitted_view = {
        "center_lat": mercator_y_to_lat(
            lat_to_mercator_y("center_lat") + col("middle_y")
        ),
        "center_lng": mercator_x_to_lng(
            lng_to_mercator_x("center_lng") + col("middle_x")
        ),
        "zoom": when(col("place_count") > 0, least(*axis_zooms, lit(MAX_CLUSTER_ZOOM))),
    }
    views = markets.join(bounding_boxes, "market", "left").fillna(
        0, ["place_count", "off_screen"]
    )
    view_cols = (
        coalesce(value, name).alias(name) for name, value in fitted_view.items()
    )
    return views.select("market", "place_count", *view_cols, "off_screen")
