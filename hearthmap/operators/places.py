"""Key and schema of the places table, and the filters and formatting used by map pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    count,
    desc,
    explode,
    lit,
    rank,
    when,
)

from hearthmap.functions.display import SEPARATOR, star_rating
from hearthmap.functions.geo import is_located
from hearthmap.functions.links import DEFAULT_LINK_BUILDER, LinkBuilder
from hearthmap.functions.numbers import MAX_RATING, MIN_RATING, nan_as_null
from hearthmap.functions.text import non_empty, default_if_empty
from hearthmap.operators.chains import with_key_flag
from hearthmap.operators.joins import lookup
from hearthmap.operators.ranking import top_k

# The same business may be stored under several zips and categories, but only once per combination.
PLACE_KEY = ("name", "zip", "category")

# Columns missing from older place tables, with their defaults.
ADDED_COLUMN_DEFAULTS = {
    "market": "CA",
    "chain": None,
    "redfin_url": None,
    "category": None,
}

# The per-page place limit, the match-all filter value, and the display defaults for a place without a category group.
MAX_PLACES_PER_PAGE = 500
ALL_CATEGORIES = "all"
OTHER_CATEGORY = "Other"
DEFAULT_COLOR = "#00CED1"


def evolve_places_schema(places: DataFrame) -> DataFrame:
    """Add any missing columns from ``ADDED_COLUMN_DEFAULTS``; existing columns keep their values."""
    existing_cols = {column.lower() for column in places.columns}
    return places.withColumns(
        {
            name: lit(default).cast("string")
            for name, default in ADDED_COLUMN_DEFAULTS.items()
            if name not in existing_cols
        }
    )


def count_by_market_and_category(places: DataFrame) -> DataFrame:
    """Return ``place_count`` per market and category, and the category's ``rank`` in its market; ties share a rank."""
    counts = places.groupBy("market", "category").agg(count("*").alias("place_count"))
    return counts.withColumn(
        "rank", rank().over(Window.partitionBy("market").orderBy(desc("place_count")))
    )


def limit_places_per_market(
    places: DataFrame, max_places: int | None = MAX_PLACES_PER_PAGE
) -> DataFrame:
    """Return the ``max_places`` places with the lowest ids for each market's page; None disables the limit."""
    return (
        places
        if max_places is None
        else top_k(places, ["market"], ["id"], max_places).drop("rank")
    )


def filter_category(places: DataFrame, category: str) -> DataFrame:
    """Filter places by an exact match on the stored category; 'all' keeps every place."""
    return (
        places
        if category == ALL_CATEGORIES
        else places.filter(col("category") == category)
    )


def category_buttons(groups: DataFrame) -> DataFrame:
    """Return the ``category_filter`` of every button on a page: one per category group, plus 'all'."""
    all_button = groups.sparkSession.range(1).select(
        lit(ALL_CATEGORIES).alias("category_filter")
    )
    return all_button.union(
        groups.select("category").filter(col("category") != ALL_CATEGORIES)
    )


def explode_category_filters(places: DataFrame) -> DataFrame:
    """Explode each place into one row per matching ``category_filter``: 'all' and its stored category."""
    return places.withColumn(
        "category_filter",
        explode(array_distinct(array(lit(ALL_CATEGORIES), "category"))),
    )


def filter_known_categories(places: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the places whose category exactly matches one in ``groups``."""
    return lookup(places, groups.select("category"), "category", "left_semi")


def filter_well_rated_places(places: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the well-rated places in a known category. Ratings above ``MAX_RATING`` are excluded as invalid."""
    return filter_known_categories(
        places.filter(col("rating").between(MIN_RATING, MAX_RATING)), groups
    )


def attach_category_color(places: DataFrame, groups: DataFrame) -> DataFrame:
    """Add the ``color`` of the place's category, or the default color."""
    return lookup(
        places, groups.select("category", "color"), "category", "left"
    ).fillna({"color": DEFAULT_COLOR})


def place_features(
    places: DataFrame,
    markets: DataFrame,
    groups: DataFrame,
    links: LinkBuilder = DEFAULT_LINK_BUILDER,
) -> DataFrame:
    """Prepare places for the map by filling in display defaults and adding ``color`` and ``is_key``.

    Coordinates are set to null for places without a valid location.
    """
    has_location = is_located()
    return attach_category_color(with_key_flag(places, markets), groups).withColumns(
        {
            "lat": when(has_location, col("lat")),
            "lng": when(has_location, col("lng")),
            "category": default_if_empty("category", OTHER_CATEGORY),
            "rating": nan_as_null("rating"),
            "redfin_url": links.area("redfin_url", "zip"),
            **{
                column: default_if_empty(column, "")
                for column in ("chain", "yelp_url", "waymo_url")
            },
        }
    )


def build_popup_cards(
    places: DataFrame, links: LinkBuilder = DEFAULT_LINK_BUILDER
) -> DataFrame:
    """Return the text and links for each place's popup; hidden links are null."""
    return places.select(
        "id",
        "name",
        concat_ws(
            SEPARATOR,
            default_if_empty("category", OTHER_CATEGORY),
            star_rating("rating"),
        ).alias("meta"),
        default_if_empty("address", "").alias("address"),
        links.area("redfin_url", "zip").alias("area_link"),
        non_empty("yelp_url").alias("directory_link"),
        non_empty("waymo_url").alias("ride_link"),
    )
