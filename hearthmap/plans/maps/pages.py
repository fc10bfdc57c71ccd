"""Jobs that build the contents of every market's map page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from hearthmap.functions.display import format_with_unit
from hearthmap.functions.geo import is_located
from hearthmap.functions.links import DEFAULT_LINK_BUILDER, LinkBuilder
from hearthmap.operators.chains import with_key_flag
from hearthmap.operators.clusters import (
    as_single_points,
    cluster_points,
    split_map_layers,
)
from hearthmap.operators.joins import cross_join_options
from hearthmap.operators.listings import (
    MIN_FEATURED_PRICE,
    filter_featured_listings,
    build_listing_cards,
    mark_mappable,
)
from hearthmap.operators.markets import filter_zip_scope
from hearthmap.operators.places import (
    ALL_CATEGORIES,
    MAX_PLACES_PER_PAGE,
    attach_category_color,
    limit_places_per_market,
    category_buttons,
    filter_category,
    filter_known_categories,
    explode_category_filters,
    build_popup_cards,
)
from hearthmap.operators.sampling import proportional_sample
from hearthmap.sources.inputs import Inputs


def neighborhood_map(
    spark: SparkSession,
    data_dir: str,
    category: str = ALL_CATEGORIES,
    zoom: float | None = None,
    page_places: int | None = MAX_PLACES_PER_PAGE,
) -> DataFrame:
    """Compute the styled clusters and individual markers for every market's map.

    The page limit is applied before the category filter, and places are clustered only when the
    filter is 'all'. ``zoom`` defaults to each market's initial zoom.
    """
    places = filter_category(
        _page_markers(Inputs(spark, data_dir), page_places), category
    )
    if category == ALL_CATEGORIES:
        nodes = cluster_points(places, col("zoom") if zoom is None else lit(zoom))
    else:
        nodes = as_single_points(places)
    return split_map_layers(nodes).select(
        "market",
        "node_id",
        "kind",
        "point_count",
        "lat",
        "lng",
        "radius",
        "stroke",
        "color",
        "label",
    )


def category_map_layers(
    spark: SparkSession, data_dir: str, page_places: int | None = MAX_PLACES_PER_PAGE
) -> DataFrame:
    """Compute the unclustered markers for each market and category filter."""
    inputs = Inputs(spark, data_dir)
    markers = filter_known_categories(
        _page_markers(inputs, page_places), inputs["category_groups"]
    )
    return split_map_layers(as_single_points(markers)).select(
        "market",
        "category",
        "id",
        "lat",
        "lng",
        "color",
        "is_key",
        "radius",
        "stroke",
        "label",
    )


def _page_markers(inputs: Inputs, page_places: int | None) -> DataFrame:
    """Apply the page limit, then return the located places with their color, key chain flag and market zoom."""
    loaded_places = limit_places_per_market(
        filter_zip_scope(inputs["places"], inputs["zip_areas"]), page_places
    )
    flagged_places = with_key_flag(
        loaded_places.filter(is_located()), inputs["markets"], "zoom"
    )
    return attach_category_color(flagged_places, inputs["category_groups"])


def badge_counts(
    spark: SparkSession, data_dir: str, page_places: int = MAX_PLACES_PER_PAGE
) -> DataFrame:
    """Compute the badge counts per market and category filter, and the number of places hidden by the page limit."""
    inputs = Inputs(spark, data_dir)
    places = filter_zip_scope(inputs["places"], inputs["zip_areas"])
    badge_key = ["market", "category_filter"]

    def count_by_filter(df: DataFrame, count_col: str) -> DataFrame:
        return (
            explode_category_filters(df)
            .groupBy(*badge_key)
            .agg(count("*").alias(count_col))
        )

    counts = (
        cross_join_options(
            inputs["markets"].select("market"),
            category_buttons(inputs["category_groups"]),
        )
        .join(
            count_by_filter(limit_places_per_market(places, page_places), "shown"),
            badge_key,
            "left",
        )
        .join(count_by_filter(places, "stored"), badge_key, "left")
        .fillna(0)
        .withColumn("loaded", expr("max(shown) OVER (PARTITION BY market)"))
    )
    return counts.select(
        *badge_key,
        "loaded",
        "shown",
        expr("stored - shown AS hidden"),
        format_with_unit("shown", "businesses").alias("badge"),
        format_with_unit("loaded", "places").alias("header"),
    )


def sample_map_places(
    spark: SparkSession, data_dir: str, size: int = MAX_PLACES_PER_PAGE, seed: int = 0
) -> DataFrame:
    """Sample each market's located places, stratified by category, for a more representative page load."""
    inputs = Inputs(spark, data_dir)
    places = filter_zip_scope(
        inputs["places"].filter(is_located()), inputs["zip_areas"]
    )
    return proportional_sample(
        places.select("market", "id", "category"), "market", "category", size, seed
    )


def place_cards(
    spark: SparkSession, data_dir: str, links: LinkBuilder = DEFAULT_LINK_BUILDER
) -> DataFrame:
    """Build every place's popup card: the category line with its star rating, the address and the links."""
    return build_popup_cards(Inputs(spark, data_dir)["places"], links)


def homes_for_sale_panel(
    spark: SparkSession, data_dir: str, min_price: int = MIN_FEATURED_PRICE
) -> DataFrame:
    """Build every market's list of featured homes, with their card text and map markers."""
    inputs = Inputs(spark, data_dir)
    return featured_homes(inputs["home_listings"], inputs["zip_areas"], min_price)


def featured_homes(
    listings: DataFrame, zip_areas: DataFrame, min_price: int = MIN_FEATURED_PRICE
) -> DataFrame:
    """Return the card and marker columns for each market's featured listings."""
    return mark_mappable(
        build_listing_cards(filter_featured_listings(listings, zip_areas, min_price))
    ).select(
        "market",
        "listing_id",
        "title",
        "price_text",
        "facts",
        "link",
        "show_link",
        "has_marker",
        "lat",
        "lng",
    )
