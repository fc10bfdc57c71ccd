"""Schemas of the input tables. Zip codes are always strings, to preserve leading zeros."""

from pyspark.sql.types import StructType

CATEGORY_GROUPS_SCHEMA = "category string, aliases string, color string"

CHAIN_NAMES_SCHEMA = "chain string, priority int"

MARKETS_SCHEMA = (
    "market string, center_lat double, center_lng double, zoom double, key_chains array<string>, "
    "video_query string, video_limit int, slots array<struct<lng: double, lat: double>>"
)

ZIP_AREAS_SCHEMA = "zip string, market string, mapped boolean, neighborhood string, city string, lat double, lng double"

BUSINESSES_SCHEMA = (
    "business_id bigint, name string, aliases array<string>, zip string, rating double, url string, phone string, "
    "coordinates struct<latitude: double, longitude: double>, "
    "location struct<address1: string, city: string, state: string>"
)

PLACES_SCHEMA = (
    "id bigint, name string, lat double, lng double, zip string, rating double, yelp_url string, waymo_url string, "
    "phone string, address string, market string, chain string, redfin_url string, category string"
)

BUSINESS_PAGES_SCHEMA = (
    "request_id bigint, fetched_at timestamp, zip string, categories string, rating string, name string, "
    "lat string, lng string, status int, body string"
)

PARSED_BUSINESS_PAGES_SCHEMA = BUSINESS_PAGES_SCHEMA.replace(
    "body string", "body variant"
)

HOME_LISTINGS_SCHEMA = (
    "listing_id bigint, name string, class string, address string, neighborhood string, city string, zip string, "
    "lat double, lng double, price bigint, beds int, baths double, sqft int, mls_status string, redfin_url string"
)

LISTING_FEED_SCHEMA = (
    "feed_id bigint, received_at timestamp, address string, price bigint, beds int, baths double, sqft int, "
    "zip string, redfin_url string"
)

GEOCODE_PAGES_SCHEMA = (
    "request_id bigint, fetched_at timestamp, q string, status int, body string"
)

VIDEO_CATALOG_SCHEMA = (
    "video_id string, title string, channel string, lang string, kind string, thumb_medium string, "
    "thumb_default string, published string"
)

VIDEO_PAGES_SCHEMA = "request_id bigint, fetched_at timestamp, q string, max_results string, page_token string, status int, body string"

SCHEMAS_BY_TABLE = {
    "category_groups": CATEGORY_GROUPS_SCHEMA,
    "chain_names": CHAIN_NAMES_SCHEMA,
    "markets": MARKETS_SCHEMA,
    "zip_areas": ZIP_AREAS_SCHEMA,
    "businesses": BUSINESSES_SCHEMA,
    "places": PLACES_SCHEMA,
    "business_pages": BUSINESS_PAGES_SCHEMA,
    "home_listings": HOME_LISTINGS_SCHEMA,
    "listing_feed": LISTING_FEED_SCHEMA,
    "geocode_pages": GEOCODE_PAGES_SCHEMA,
    "video_catalog": VIDEO_CATALOG_SCHEMA,
    "video_pages": VIDEO_PAGES_SCHEMA,
}

# The surrogate key column of each table whose ids are generated by the jobs.
ID_COLUMNS = {"places": "id", "home_listings": "listing_id"}


def columns(schema: str) -> list[str]:
    """Return the column names of a DDL schema string."""
    return StructType.fromDDL(schema).names
