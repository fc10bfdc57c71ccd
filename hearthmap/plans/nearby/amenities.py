"""Amenities near each home for sale. Searches cross zip and market boundaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from hearthmap.functions.geo import is_located
from hearthmap.operators.joins import lookup, cross_join_options
from hearthmap.operators.listings import filter_featured_listings, filter_for_sale
from hearthmap.operators.nearby import count_within, nearest
from hearthmap.operators.places import filter_well_rated_places
from hearthmap.operators.ranking import top_k
from hearthmap.sources.inputs import Inputs

SHORT_WALK_M = 500
WALK_M = 1000
DRIVE_M = 5000


def home_amenity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the well-rated places of each category within walking distance of every home for sale.

    Places are deduplicated by name, category and coordinates before counting.
    """
    inputs = Inputs(spark, data_dir)
    homes = _located_homes_for_sale(inputs)
    amenities = (
        _well_rated_amenities(inputs)
        .groupBy("name", "category", "lat", "lng")
        .agg(F.max("rating").alias("best_rating"))
    )
    counts = count_within(
        homes,
        amenities,
        ["listing_id"],
        [SHORT_WALK_M, WALK_M],
        "best_rating",
        per=["category"],
    )
    return _expand_to_all_categories(homes, counts, inputs).fillna(
        0, [f"within_{SHORT_WALK_M}m", f"within_{WALK_M}m"]
    )


def home_nearest_by_category(
    spark: SparkSession, data_dir: str, radius_m: int = DRIVE_M
) -> DataFrame:
    """Find the nearest well-rated place of each category for every home for sale."""
    inputs = Inputs(spark, data_dir)
    homes = _located_homes_for_sale(inputs)
    nearest_places = nearest(
        homes,
        _well_rated_amenities(inputs),
        ["listing_id"],
        "id",
        radius_m,
        per=["category"],
    )
    named_places = lookup(
        nearest_places, inputs["places"].select("id", "name"), "id", "left"
    ).selectExpr(
        "listing_id", "category", "id AS place_id", "name AS place_name", "distance_m"
    )
    return _expand_to_all_categories(homes, named_places, inputs)


def home_nearest_key_chains(
    spark: SparkSession, data_dir: str, radius_m: int = DRIVE_M
) -> DataFrame:
    """Compute the distance from each featured home to the nearest store of each of its market's key chains."""
    inputs = Inputs(spark, data_dir)
    key_chains = inputs["markets"].selectExpr(
        "market", "explode(array_distinct(key_chains)) AS chain"
    )
    home_chain_pairs = lookup(
        _featured_homes(inputs).drop("price"), key_chains, "market"
    )
    stores = (
        inputs["places"]
        .filter(is_located())
        .selectExpr(
            "id AS place_id",
            "lat",
            "lng",
            "explode(array_distinct(array(chain, name))) AS chain",
        )
    )
    stores = lookup(stores, key_chains.select("chain").distinct(), "chain", "left_semi")
    probe_key = ["market", "listing_id", "chain"]
    return nearest(
        home_chain_pairs,
        stores,
        probe_key,
        "place_id",
        radius_m,
        on=["chain"],
        many_probes=True,
    ).drop("rank")


def rank_homes_by_amenities(
    spark: SparkSession, data_dir: str, top_n: int = 10, radius_m: int = WALK_M
) -> DataFrame:
    """Return each market's top featured homes, ranked by proximity to well-rated amenities.

    Each category with a well-rated place in range adds ``radius_m`` minus the nearest one's distance to the score.
    Ties are broken by lowest price.
    """
    inputs = Inputs(spark, data_dir)
    homes = _featured_homes(inputs)
    probes = homes.select("listing_id", "lat", "lng")
    scores = (
        nearest(
            probes,
            _well_rated_amenities(inputs),
            ["listing_id"],
            "id",
            radius_m,
            per=["category"],
        )
        .groupBy("listing_id")
        .agg(
            F.sum(radius_m - col("distance_m")).alias("score"),
            count("*").cast("int").alias("categories_near"),
        )
    )
    scored_homes = homes.join(scores, "listing_id", "left").fillna(
        0, ["score", "categories_near"]
    )
    top_homes = top_k(
        scored_homes, ["market"], [desc("score"), "price", "listing_id"], top_n
    )
    return top_homes.select(
        "market", "rank", "listing_id", "price", "score", "categories_near"
    )


def _located_homes_for_sale(inputs: Inputs) -> DataFrame:
    return (
        filter_for_sale(inputs["home_listings"])
        .filter(is_located())
        .select("listing_id", "lat", "lng")
    )


def _featured_homes(inputs: Inputs) -> DataFrame:
    featured = filter_featured_listings(inputs["home_listings"], inputs["zip_areas"])
    return featured.filter(is_located()).select(
        "market", "listing_id", "price", "lat", "lng"
    )


def _well_rated_amenities(inputs: Inputs) -> DataFrame:
    return filter_well_rated_places(
        inputs["places"].filter(is_located()), inputs["category_groups"]
    )


def _expand_to_all_categories(
    homes: DataFrame, results: DataFrame, inputs: Inputs
) -> DataFrame:
    """Return one row per home and category, with nulls where ``results`` has no match."""
    home_category_pairs = cross_join_options(
        homes.select("listing_id"), inputs["category_groups"].select("category")
    )
    return home_category_pairs.join(results, ["listing_id", "category"], "left")
