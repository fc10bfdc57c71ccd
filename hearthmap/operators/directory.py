"""Business directory operators: route requests, build ingest searches and normalize entries into places."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    lit,
    split,
    when,
)

from hearthmap.functions.links import DEFAULT_LINK_BUILDER, LinkBuilder
from hearthmap.functions.numbers import (
    MIN_RATING,
    leading_number,
    non_zero,
    rated_at_least,
)
from hearthmap.functions.text import is_filled, concat_non_empty, default_if_empty
from hearthmap.operators.joins import lookup, cross_join_options
from hearthmap.operators.markets import filter_zip_scope, mapped_zips
from hearthmap.operators.ranking import top_k

# Request modes, their row limits, and the default categories for an area search.
AREA_MODE = "area"
LOOKUP_MODE = "lookup"
INVALID_MODE = "invalid"
AREA_LIMIT = 50
LOOKUP_LIMIT = 1
DEFAULT_CATEGORIES = "restaurants,food"

# The ingest runs one search per mapped zip and category group.
SEARCH_KEY = ("zip", "category")


def request_mode() -> Column:
    """Classify a request as an area search if it has a zip, else a lookup if it has a name, else invalid."""
    return (
        when(is_filled("zip"), AREA_MODE)
        .when(is_filled("name"), LOOKUP_MODE)
        .otherwise(INVALID_MODE)
    )


def route_business_requests(requests: DataFrame) -> DataFrame:
    """Set each request's ``mode``, ``row_limit``, ``categories`` and ``rating_min``, applying defaults."""
    mode = col("mode")
    return requests.withColumn("mode", request_mode()).withColumns(
        {
            "row_limit": when(mode == AREA_MODE, AREA_LIMIT).when(
                mode == LOOKUP_MODE, LOOKUP_LIMIT
            ),
            "categories": when(
                mode == AREA_MODE, default_if_empty("categories", DEFAULT_CATEGORIES)
            ),
            "rating_min": coalesce(non_zero(leading_number("rating")), lit(MIN_RATING)),
        }
    )


def build_ingest_searches(
    zip_areas: DataFrame, groups: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return one row per ingest search: ``market``, ``zip``, any ``extra_cols`` of the zip, and ``category``."""
    return cross_join_options(
        mapped_zips(zip_areas).select("market", "zip", *extra_cols),
        groups.select("category"),
    )


def filter_ingest_pages(
    pages: DataFrame, zip_areas: DataFrame, groups: DataFrame
) -> DataFrame:
    """Keep the pages that belong to ingest searches, adding ``market`` and the array of ``searched`` categories.

    The array has one element unless several groups search for the same aliases.
    """
    searched = groups.groupBy(col("aliases").alias("categories")).agg(
        collect_list("category").alias("searched")
    )
    requests = pages.select(
        "request_id", "fetched_at", "zip", "categories", "status", "body"
    )
    return filter_zip_scope(lookup(requests, searched, "categories"), zip_areas)


def explode_searched_categories(pages: DataFrame) -> DataFrame:
    """Return one row per ingest page and searched ``category``."""
    return pages.withColumn("category", explode("searched")).drop("searched")


def match_category_groups(businesses: DataFrame, groups: DataFrame) -> DataFrame:
    """Return one row per business and ``category`` that have at least one alias in common."""
    group_aliases = groups.select("category", split("aliases", ",").alias("_wanted"))
    by_alias = group_aliases.withColumn("_alias", explode(array_distinct("_wanted")))
    matches = lookup(
        businesses.withColumn("_alias", explode(array_distinct("aliases"))),
        by_alias,
        "_alias",
    )
    # Keep only the match on the first shared alias, which deduplicates without a shuffle.
    return matches.filter("_alias = get(array_intersect(_wanted, aliases), 0)").drop(
        "_alias", "_wanted"
    )


def filter_min_rating(
    businesses: DataFrame, min_rating: Column | float = MIN_RATING
) -> DataFrame:
    """Keep businesses rated at least ``min_rating``. Unrated businesses are always dropped."""
    return businesses.filter(rated_at_least("rating", min_rating))


def well_rated_entries(min_rating: Column | float = MIN_RATING) -> Column:
    """Return a page's ``entries`` rated at least ``min_rating``, or an empty array if ``entries`` is null."""
    return coalesce(
        F.filter("entries", lambda entry: rated_at_least(entry["rating"], min_rating)),
        array(),
    )


def well_rated_urls() -> Column:
    """Return the distinct, non-empty URLs of a page's well-rated entries."""
    return array_distinct(F.filter(well_rated_entries()["url"], is_filled))


def top_rated_per_search(
    matches: DataFrame, search_key: Sequence[str], limit: int = AREA_LIMIT
) -> DataFrame:
    """Return the top-rated businesses per search with their ``rank``, breaking ties by lowest id."""
    return top_k(matches, search_key, [desc("rating"), "business_id"], limit)


def normalize_businesses(
    hits: DataFrame, links: LinkBuilder = DEFAULT_LINK_BUILDER
) -> DataFrame:
    """Convert directory entries to place rows without an id, preserving any other columns.

    The ``zip``, ``market`` and ``category`` of ``hits`` describe the search, not the business itself.
    """
    return hits.withColumns(
        {
            "lat": col("coordinates.latitude"),
            "lng": col("coordinates.longitude"),
            "yelp_url": col("url"),
            "waymo_url": links.ride("location.address1", "location.city"),
            "phone": default_if_empty("phone", ""),
            "address": concat_non_empty(
                ", ", "location.address1", "location.city", "location.state"
            ),
            "chain": lit(None).cast("string"),
            "redfin_url": lit(None).cast("string"),
        }
    ).drop("url", "coordinates", "location")
