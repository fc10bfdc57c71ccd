"""Filter and format stored listings of homes for sale, and overwrite them by zip."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    isnull,
    lit,
    substring_index,
    when,
)

from hearthmap.functions import evaluate_once
from hearthmap.functions.display import dollars, home_facts
from hearthmap.functions.numbers import non_zero
from hearthmap.functions.text import is_filled, match_key, non_empty, default_if_empty
from hearthmap.operators.joins import lookup
from hearthmap.operators.markets import filter_zip_scope
from hearthmap.operators.ranking import first_per_key

# The status of a home for sale, the class assigned to every listing, and the minimum price of a featured home.
ACTIVE_STATUS = "active"
LISTING_CLASS = "RPOI"
MIN_FEATURED_PRICE = 750_000

# Fallback card link for a listing without a URL.
PLACEHOLDER_LINK = "#"

# A home is identified by its zip and its address, normalized for case and whitespace.
HOME_KEY = ("zip", "address_key")


def with_address_key(listings: DataFrame) -> DataFrame:
    """Add ``address_key``, which is null where the address is null or blank."""
    return listings.withColumn(
        "address_key", evaluate_once(non_empty(match_key("address")))
    )


def with_rejection_reason(feed: DataFrame) -> DataFrame:
    """Add ``address_key`` and a rejection ``reason``, which is null if the row has a zip, address and positive price."""
    reason = (
        when(isnull("zip"), "no_zip")
        .when(isnull("address_key"), "no_address")
        .when(expr("price IS NULL OR price <= 0"), "no_price")
    )
    return with_address_key(feed).withColumn("reason", reason)


def filter_valid_offers(feed: DataFrame) -> DataFrame:
    """Return the feed rows that have a zip, an address and a positive price, with ``address_key`` added."""
    return with_rejection_reason(feed).filter("reason IS NULL").drop("reason")


def latest_per_home(feed: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest feed row for each home, by ``received_at`` rather than ingestion order."""
    return first_per_key(
        feed, [*HOME_KEY, *extra_keys], [desc("received_at"), desc("feed_id")]
    )


def filter_for_sale(listings: DataFrame) -> DataFrame:
    """Return the listings whose status is exactly 'active'."""
    return listings.filter(col("mls_status") == ACTIVE_STATUS)


def filter_featured_listings(
    listings: DataFrame, zip_areas: DataFrame, min_price: int = MIN_FEATURED_PRICE
) -> DataFrame:
    """Return the listings featured on a market's page: active, in a mapped zip and priced at least ``min_price``."""
    return filter_zip_scope(
        filter_for_sale(listings).filter(col("price") >= min_price), zip_areas
    )


def mark_mappable(listings: DataFrame) -> DataFrame:
    """Add ``has_marker``. Listings without usable coordinates are kept, with ``lat`` and ``lng`` set to null."""
    has_marker = non_zero("lat").isNotNull() & non_zero("lng").isNotNull()
    return listings.withColumns(
        {
            "has_marker": has_marker,
            "lat": when(has_marker, col("lat")),
            "lng": when(has_marker, col("lng")),
        }
    )


def build_listing_cards(listings: DataFrame) -> DataFrame:
    """Add the card's ``title``, ``price_text``, ``facts``, ``link`` and ``show_link``."""
    return listings.withColumns(
        {
            "title": coalesce(non_empty("address"), default_if_empty("name", "")),
            "price_text": dollars("price"),
            "facts": home_facts("beds", "baths", "sqft"),
            "link": default_if_empty("redfin_url", PLACEHOLDER_LINK),
            "show_link": is_filled("redfin_url"),
        }
    )


def street(address: Column | str = "address") -> Column:
    """Return the part of an address before its first comma."""
    return substring_index(address, ",", 1)


def build_property_rows(feed: DataFrame) -> DataFrame:
    """Add the ``name``, ``class`` and ``mls_status`` columns of a stored listing to feed rows."""
    return feed.withColumns(
        {
            "name": street(),
            "class": lit(LISTING_CLASS),
            "mls_status": lit(ACTIVE_STATUS),
        }
    )


def delete_by_zip(listings: DataFrame, zips: DataFrame) -> DataFrame:
    """Remove the listings in the given zips. Listings with a null zip are kept."""
    return lookup(listings, zips.select("zip"), "zip", "left_anti")


def replace_zip_scope(
    listings: DataFrame, rows: DataFrame, zips: DataFrame
) -> DataFrame:
    """Replace all listings in the given zips with ``rows``. A zip with no new rows ends up empty."""
    return delete_by_zip(listings, zips).unionByName(rows.select(*listings.columns))
