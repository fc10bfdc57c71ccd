"""Deduplication and entity resolution for places."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    min_by,
    posexplode,
    regexp_replace,
    struct,
    when,
)

from hearthmap.functions.geo import is_located
from hearthmap.functions.text import is_filled, match_key
from hearthmap.operators import keys
from hearthmap.operators.components import connected_components
from hearthmap.operators.density import proximity_edges
from hearthmap.operators.joins import lookup
from hearthmap.operators.places import PLACE_KEY
from hearthmap.operators.similar_text import find_similar_texts
from hearthmap.scratch import materialize
from hearthmap.sources.inputs import Inputs
from hearthmap.sources.tables import Outputs

CONTACT_COLUMNS = ("yelp_url", "phone", "address")


def unique_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys that would violate a unique constraint on name, zip and category."""
    return keys.unique_key_violations(Inputs(spark, data_dir)["places"], PLACE_KEY)


def repair_duplicate_places(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate places on name, zip and category, merging their contact data.

    Keeps the oldest row (lowest id) and backfills a missing URL, phone or address from the oldest
    duplicate that has one. Overwrites the ``places`` table only if the result passes the uniqueness check.
    """
    outputs = Outputs(spark, output_dir)
    places = outputs.current("places", Inputs(spark, data_dir).spread("places"))
    contact_aggs = [
        min_by(name, when(is_filled(name), col("id"))).alias(name)
        for name in CONTACT_COLUMNS
    ]
    duplicate_groups = materialize(
        places.filter(keys.is_key_complete(PLACE_KEY))
        .groupBy(*PLACE_KEY)
        .agg(
            F.min("id").alias("kept_id"),
            count("*").alias("merged_rows"),
            struct(*contact_aggs).alias("contact"),
        )
        .filter("merged_rows > 1")
    )
    deduplicated = (
        lookup(places, duplicate_groups, PLACE_KEY, "left")
        .filter("kept_id IS NULL OR kept_id = id")
        .withColumns(
            {name: coalesce(f"contact.{name}", name) for name in CONTACT_COLUMNS}
        )
        .select(places.columns)
    )
    stored_places = outputs.table("places").replace(
        deduplicated, check=lambda df: keys.require_unique(df, PLACE_KEY)
    )
    places_with_counts = lookup(
        stored_places,
        duplicate_groups.selectExpr("kept_id AS id", "merged_rows"),
        "id",
        "left",
    ).fillna({"merged_rows": 1})
    return places_with_counts.select("id", *PLACE_KEY, *CONTACT_COLUMNS, "merged_rows")


def fuzzy_place_duplicates(
    spark: SparkSession, data_dir: str, min_similarity: float = 0.8
) -> DataFrame:
    """Find all near-duplicate place names within a zip, such as typos, which the unique key does not catch."""
    names = Inputs(spark, data_dir)["places"].select(
        "zip", match_key("name").alias("name")
    )
    pairs = find_similar_texts(names, "zip", "name", min_similarity)
    return pairs.withColumnsRenamed({"text_a": "name_a", "text_b": "name_b"})


def resolve_business_entities(
    spark: SparkSession, data_dir: str, radius_m: int = 100
) -> DataFrame:
    """Group the place rows that refer to the same business, across zips, categories and manually entered duplicates.

    Rows match on directory URL, or on name or phone number within ``radius_m``. The radius is needed
    because branches of a chain share both. The entity id is the lowest place id in the connected component.
    """
    places = Inputs(spark, data_dir)["places"]
    places_with_url = places.filter(is_filled("yelp_url")).selectExpr(
        "yelp_url", "id AS b"
    )
    url_edges = lookup(
        places_with_url,
        places_with_url.groupBy("yelp_url").agg(F.min("b").alias("a")),
        "yelp_url",
    ).drop("yelp_url")

    match_keys = posexplode(
        array(match_key("name"), regexp_replace("phone", "[^0-9]", ""))
    )
    keyed_places = (
        places.filter(is_located())
        .select("id", "lat", "lng", match_keys.alias("kind", "clue"))
        .filter("clue != ''")
    )
    nearby_edges = proximity_edges(keyed_places, radius_m, on=["kind", "clue"])

    entities = connected_components(
        url_edges.unionByName(nearby_edges)
    ).withColumnRenamed("node", "id")
    return places.join(entities, "id", "left").selectExpr(
        "id", "coalesce(component, id) AS entity_id", "coalesce(size, 1) AS entity_size"
    )
