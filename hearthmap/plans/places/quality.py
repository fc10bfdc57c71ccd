"""Data quality checks for places that would be missing or incorrect on the map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, isnull, trim

from hearthmap.functions.geo import distance_m, is_located
from hearthmap.functions.numbers import MAX_RATING
from hearthmap.functions.text import is_filled
from hearthmap.operators.joins import lookup
from hearthmap.operators.markets import with_zip_market
from hearthmap.operators.nearby import nearest
from hearthmap.sources.inputs import Inputs


def place_quality_audit(
    spark: SparkSession, data_dir: str, max_distance_m: int = 50_000
) -> DataFrame:
    """Count failures of each quality check per market; places with a missing or unknown zip get a null market."""
    inputs = Inputs(spark, data_dir)
    zips = inputs["zip_areas"].selectExpr(
        "zip", "market", "lat AS zip_lat", "lng AS zip_lng"
    )
    places = lookup(
        inputs["places"].withColumnRenamed("market", "stored_market"),
        zips,
        "zip",
        "left",
    )
    places = lookup(
        places,
        inputs["category_groups"].selectExpr("category", "true AS is_group"),
        "category",
        "left",
    )
    failure_conditions = {
        "no_name": ~is_filled(trim("name")),
        "not_located": ~is_located(),
        "far_from_zip": is_located()
        & (distance_m("lat", "lng", "zip_lat", "zip_lng") > max_distance_m),
        "bad_rating": ~col("rating").between(0, MAX_RATING),
        "unknown_category": isnull("is_group"),
        "no_link": ~is_filled("yelp_url"),
        "wrong_market": expr(
            "market IS NOT NULL AND stored_market IS DISTINCT FROM market"
        ),
    }
    counts = (
        count_if(condition).alias(name)
        for name, condition in failure_conditions.items()
    )
    return places.groupBy("market").agg(count("*").alias("place_count"), *counts)


def misfiled_places(
    spark: SparkSession, data_dir: str, radius_m: int = 25_000
) -> DataFrame:
    """Find places whose nearest zip centroid does not match their stored zip."""
    inputs = Inputs(spark, data_dir)
    places = (
        inputs["places"]
        .filter(is_located())
        .selectExpr("id", "zip AS stored_zip", "lat", "lng")
    )
    zip_areas = inputs["zip_areas"]
    mismatched = nearest(
        places, zip_areas, ["id", "stored_zip"], "zip", radius_m
    ).filter("stored_zip IS DISTINCT FROM zip")
    return with_zip_market(mismatched, zip_areas).selectExpr(
        "id",
        "stored_zip",
        "zip AS nearest_zip",
        "market AS nearest_market",
        "distance_m",
    )
