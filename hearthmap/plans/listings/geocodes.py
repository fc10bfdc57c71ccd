"""Geocode listings, and detect and repair unreliable coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, struct, trim, when

from hearthmap.functions.geo import distance_m, is_located
from hearthmap.functions.text import is_filled, match_key, non_empty
from hearthmap.operators.geocoding import FOUND, geocode_join
from hearthmap.operators.joins import lookup
from hearthmap.operators.ranking import first_per_key, latest_page_first
from hearthmap.scratch import materialize
from hearthmap.sources.inputs import Inputs
from hearthmap.sources.responses import geocode_answers, read_geocode_hits
from hearthmap.sources.tables import Outputs

# A point farther than this from its zip's center is assumed to be in another town.
OUTLIER_DISTANCE_M = 50_000


def geocode_listing_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add coordinates to incoming listings, with a reason for each one left unmatched so it can be retried.

    ``outcome`` is 'found', 'no_hit', 'failed', 'not_asked' or 'no_address'.
    """
    inputs = Inputs(spark, data_dir)
    address = when(is_filled(trim("address")), col("address"))
    feed = inputs["listing_feed"].select("feed_id", address.alias("address")).distinct()
    return geocode_join(feed, inputs.spread("geocode_pages")).selectExpr(
        "feed_id",
        "if(address IS NULL, 'no_address', outcome) AS outcome",
        "request_id",
        "hit_count",
        "lat",
        "lng",
    )


def locate_stored_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill coordinates for stored listings without valid ones, such as merged rows, and fill missing area names.

    Each listing's ``outcome`` is 'kept', 'no_address', 'no_hit', 'unusable' or 'geocoded'; only 'geocoded' updates
    its coordinates. Writes ``home_listings``, and listings still without valid coordinates to ``unlocated_listings``.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    existing = outputs.current("home_listings", inputs["home_listings"])
    outcome = (
        when(~is_filled(match_key("address")), "no_address")
        .when(col("outcome") != FOUND, "no_hit")
        .when(~is_located(), "unusable")
        .otherwise("geocoded")
    )
    listing_columns = ["listing_id", "zip", "address"]
    attempts = geocode_join(
        existing.filter(~is_located()).select(listing_columns),
        inputs.spread("geocode_pages"),
    )
    attempts = materialize(
        attempts.select(
            *listing_columns,
            outcome.alias("outcome"),
            struct("lat", "lng").alias("hit"),
        )
    )
    outputs.table("unlocated_listings").replace(
        attempts.filter("outcome != 'geocoded'").drop("hit")
    )

    hits = attempts.filter("outcome = 'geocoded'").select("listing_id", "hit")
    areas = inputs["zip_areas"].selectExpr("zip", "struct(neighborhood, city) AS area")
    backfilled = lookup(
        lookup(existing, hits, "listing_id", "left"), areas, "zip", "left"
    ).withColumns(
        {
            **{axis: coalesce(f"hit.{axis}", axis) for axis in ("lat", "lng")},
            **{
                name: coalesce(non_empty(name), f"area.{name}", name)
                for name in ("neighborhood", "city")
            },
        }
    )
    written = outputs.table("home_listings").replace(
        backfilled.select(existing.columns)
    )
    with_outcome = lookup(
        written, attempts.select("listing_id", "outcome"), "listing_id", "left"
    ).fillna({"outcome": "kept"})
    return with_outcome.select(
        "listing_id", "lat", "lng", "neighborhood", "city", "outcome"
    )


def geocode_outliers(
    spark: SparkSession, data_dir: str, far_m: int = OUTLIER_DISTANCE_M
) -> DataFrame:
    """Flag incoming listings whose geocode is 'unusable' or 'far' from their zip, before they appear on the map."""
    inputs = Inputs(spark, data_dir)
    geocoded = geocode_join(_feed_with_centers(inputs), inputs.spread("geocode_pages"))
    problem = when(isnull("distance_m"), "unusable").when(
        col("distance_m") > far_m, "far"
    )
    return (
        _with_distance(geocoded.filter(col("outcome") == FOUND))
        .select("feed_id", "zip", "lat", "lng", "distance_m", problem.alias("problem"))
        .filter("problem IS NOT NULL")
    )


def repair_geocodes(
    spark: SparkSession, data_dir: str, far_m: int = OUTLIER_DISTANCE_M
) -> DataFrame:
    """Propose replacements for geocodes that are invalid or too far from their zip, without calling the geocoder.

    The response that returned the bad coordinates often includes other hits. Returns the best-ranked
    one within ``far_m`` of the zip's center, with its ``hit_rank``.
    """
    inputs = Inputs(spark, data_dir)
    responses = geocode_answers(inputs.spread("geocode_pages")).filter(
        "size(entries) > 0"
    )
    latest = first_per_key(
        responses.withColumn("asked", match_key("q")), ["asked"], latest_page_first()
    )
    feed = _feed_with_centers(inputs).withColumn("asked", match_key("address"))
    hits = _with_distance(
        lookup(feed, read_geocode_hits(latest, "asked", "request_id"), "asked")
    )
    best_hits = first_per_key(
        hits.filter(col("distance_m") <= far_m), ["feed_id"], ["hit_rank"]
    )
    return best_hits.filter("hit_rank > 0").select(
        "feed_id", "zip", "request_id", "hit_rank", "lat", "lng", "distance_m"
    )


def _feed_with_centers(inputs: Inputs) -> DataFrame:
    centers = inputs["zip_areas"].selectExpr("zip", "lat AS zip_lat", "lng AS zip_lng")
    return lookup(
        inputs["listing_feed"].select("feed_id", "zip", "address").distinct(),
        centers,
        "zip",
    )


def _with_distance(points: DataFrame) -> DataFrame:
    """Add ``distance_m``, the distance from the zip's center, or null if the coordinates are missing or invalid."""
    return points.withColumn(
        "distance_m", when(is_located(), distance_m("lat", "lng", "zip_lat", "zip_lng"))
    )
