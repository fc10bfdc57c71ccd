"""Ingest directory businesses into the places table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, get, isnull, size, when

from hearthmap.functions.links import DEFAULT_LINK_BUILDER, LinkBuilder
from hearthmap.functions.numbers import nan_as_null
from hearthmap.operators.chains import infer_chain
from hearthmap.operators.directory import (
    SEARCH_KEY,
    filter_min_rating,
    filter_ingest_pages,
    match_category_groups,
    normalize_businesses,
    explode_searched_categories,
    top_rated_per_search,
    well_rated_entries,
)
from hearthmap.operators.joins import lookup
from hearthmap.operators.keys import (
    insert_ignore_duplicates,
    filter_new_keys,
    with_new_ids,
)
from hearthmap.operators.markets import filter_zip_scope, mapped_zips
from hearthmap.operators.places import PLACE_KEY
from hearthmap.operators.ranking import first_per_key, latest_page_first
from hearthmap.scratch import materialize
from hearthmap.sources import schemas
from hearthmap.sources.inputs import Inputs
from hearthmap.sources.key_index import BucketedKeyIndex
from hearthmap.sources.parsed_pages import PARSED_PAGES_TABLE, parse_new_pages
from hearthmap.sources.responses import (
    business_answers,
    filter_failed_pages,
    deduplicate_pages,
    read_business_pages,
)
from hearthmap.sources.tables import Outputs, Table, fingerprint

# Sort columns for arrival order: by request, then by position on the page.
ARRIVAL_ORDER = ("request_id", "pos")

KEY_BUCKETS_TABLE = "place_key_buckets"

ADDED_PLACE_COLUMNS = (
    "market",
    "zip",
    "category",
    "name",
    "lat",
    "lng",
    "rating",
    "yelp_url",
    "waymo_url",
    "phone",
    "address",
)


def parse_ingest_responses(inputs: Inputs, *fields: str) -> DataFrame:
    """Parse and deduplicate the pages of ingest searches, keeping the given business fields (all by default)."""
    pages = filter_ingest_pages(
        inputs.spread("business_pages"), inputs["zip_areas"], inputs["category_groups"]
    )
    return deduplicate_pages(business_answers(pages, *fields))


def explode_businesses(responses: DataFrame) -> DataFrame:
    """Explode parsed ingest pages into one row per business, with its search key and source page."""
    return read_business_pages(
        explode_searched_categories(responses),
        "request_id",
        "fetched_at",
        "market",
        *SEARCH_KEY,
    )


def ingest_places_from_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    infer_chains: bool = False,
    links: LinkBuilder = DEFAULT_LINK_BUILDER,
) -> DataFrame:
    """Insert well-rated businesses from saved directory responses into the places table and return the new rows.

    Each business is stored under the zip and category that were searched. Existing keys are skipped,
    so the job is idempotent; new rows are deduplicated by key, keeping the first to arrive.
    Writes the tables ``places`` and ``failed_ingest_pages``.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    seed_places = inputs.spread("places")
    table = outputs.seeded("places", seed_places)
    new_places = extract_new_places(
        inputs, outputs, table.read(seed_places.schema), links
    )
    return _append_places(new_places, table, inputs, infer_chains).select(
        *ARRIVAL_ORDER, *ADDED_PLACE_COLUMNS
    )


def extract_new_places(
    inputs: Inputs, outputs: Outputs, existing: DataFrame, links: LinkBuilder
) -> DataFrame:
    """Build full rows for places in the saved responses but not in ``existing``. Writes ``failed_ingest_pages``."""
    responses = materialize(parse_ingest_responses(inputs))
    outputs.table("failed_ingest_pages").replace(filter_failed_pages(responses))
    candidates = filter_min_rating(explode_businesses(responses)).drop("fetched_at")
    return normalize_businesses(
        _build_insert_rows(
            candidates, ARRIVAL_ORDER, responses.select("zip"), existing, outputs
        ),
        links,
    )


def _build_insert_rows(
    candidates: DataFrame,
    order_by: Sequence[str],
    zips: DataFrame,
    existing: DataFrame,
    outputs: Outputs,
) -> DataFrame:
    """Return the first candidate per new key, with an id never used in ``places``. Uses the key index if it exists."""
    places = outputs.table("places")
    if not (places.exists() and outputs.table(KEY_BUCKETS_TABLE).exists()):
        return insert_ignore_duplicates(
            existing, candidates, PLACE_KEY, order_by, zips, places.highest_id()
        )
    new_rows = BucketedKeyIndex(
        outputs.table(KEY_BUCKETS_TABLE), places, PLACE_KEY
    ).first_claims(candidates, order_by)
    return with_new_ids(new_rows, "id", places.highest_id(), [*PLACE_KEY, *order_by])


def ingest_places_by_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int | None = None,
    links: LinkBuilder = DEFAULT_LINK_BUILDER,
) -> DataFrame:
    """Index the keys of the places table, ingest the saved responses against that index, and return the new rows.

    Writes the bucketed table ``place_key_buckets``; ``buckets`` defaults to a count derived from its size.
    Later batch ingests in the same output directory shuffle only their incoming rows, not the existing keys.
    Otherwise behaves like ``ingest_places_from_pages``.
    """
    outputs = Outputs(spark, output_dir)
    places = outputs.seeded("places", Inputs(spark, data_dir).spread("places"))
    BucketedKeyIndex(
        outputs.table(KEY_BUCKETS_TABLE), places, PLACE_KEY, buckets
    ).catch_up()
    return ingest_places_from_pages(spark, data_dir, outputs.folder, links=links)


def pages_fingerprint(inputs: Inputs) -> str:
    """Return a fingerprint of the page ingest's inputs, which changes when pages arrive or settings change."""
    requests = (
        inputs["business_pages"].select("request_id", "fetched_at", "status").distinct()
    )
    return fingerprint(requests, inputs["zip_areas"], inputs["category_groups"])


def ingest_places_from_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    infer_chains: bool = False,
    links: LinkBuilder = DEFAULT_LINK_BUILDER,
) -> DataFrame:
    """Run every zip-by-category search on the business catalog, insert the results, and return the new rows.

    Each search keeps its top 50 businesses rated 4 or higher. Existing keys are skipped; new rows
    are deduplicated by key, keeping the best ranked. Writes the table ``places``.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    businesses = filter_zip_scope(
        filter_min_rating(inputs["businesses"]), inputs["zip_areas"]
    )
    candidates = top_rated_per_search(
        match_category_groups(businesses, inputs["category_groups"]).drop("aliases"),
        SEARCH_KEY,
    )
    seed_places = inputs.spread("places")
    zips = mapped_zips(inputs["zip_areas"]).select("zip")
    table = outputs.seeded("places", seed_places)
    new_places = _build_insert_rows(
        candidates, ["rank"], zips, table.read(seed_places.schema), outputs
    )
    return _append_places(
        normalize_businesses(new_places, links), table, inputs, infer_chains
    ).select("business_id", *ADDED_PLACE_COLUMNS)


def _append_places(
    new_places: DataFrame, places: Table, inputs: Inputs, infer_chains: bool
) -> DataFrame:
    """Append the rows using the places schema, and return them with their lineage columns still attached."""
    if infer_chains:
        new_places = infer_chain(
            new_places.drop("chain"), inputs["chain_names"]
        ).withColumnRenamed("inferred_chain", "chain")
    new_places = materialize(new_places)
    places.append(new_places.select(schemas.columns(schemas.PLACES_SCHEMA)))
    return new_places


def flatten_business_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten all saved directory responses into a typed table with one row per business returned.

    Writes the result to ``business_hits``, and failed or unparseable pages to ``failed_business_pages``.
    """
    outputs = Outputs(spark, output_dir)
    pages = Inputs(spark, data_dir).spread("business_pages")
    pages = pages.selectExpr(
        "request_id", "fetched_at", "zip AS searched_zip", "status", "body"
    )
    responses = materialize(deduplicate_pages(business_answers(pages)))
    outputs.table("failed_business_pages").replace(filter_failed_pages(responses))
    coordinate_exprs = ["coordinates.latitude AS lat", "coordinates.longitude AS lng"]
    hits = read_business_pages(
        responses, "request_id", "fetched_at", "searched_zip"
    ).selectExpr(
        *ARRIVAL_ORDER,
        "fetched_at",
        "searched_zip",
        "name",
        "rating",
        "url",
        "phone",
        *coordinate_exprs,
        "location.*",
    )
    return outputs.table("business_hits").replace(hits)


def store_parsed_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally parse and persist new directory pages, and return a summary of every stored page.

    Writes ``parsed_business_pages``, whose ``body`` is a variant holding the full response. If that table is in the
    data directory, batch jobs read it instead of the raw text and parse only the pages that have arrived since.
    """
    table = Outputs(spark, output_dir).table(PARSED_PAGES_TABLE)
    parse_new_pages(Inputs(spark, data_dir).as_delivered("business_pages"), table)
    return business_answers(
        table.read(schemas.PARSED_BUSINESS_PAGES_SCHEMA), "name", "rating"
    ).select(
        "request_id",
        isnull("problem").alias("readable"),
        array_size("entries").alias("businesses"),
        size(well_rated_entries()).alias("well_rated"),
        get("entries", 0)["name"].alias("first_name"),
    )


def upsert_place_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    links: LinkBuilder = DEFAULT_LINK_BUILDER,
) -> DataFrame:
    """Upsert the latest directory ratings, which the insert-only ingest never updates, and return a change report.

    An existing place gets its latest rating even if it is low; a new place is inserted only if it
    is well rated. Each row's ``action`` is 'updated', 'unchanged', 'unseen' or 'inserted', and its
    ``id`` is the one it had before the upsert, if any. Writes the table ``places``.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    existing = outputs.current("places", inputs.spread("places"))
    rated_businesses = explode_businesses(parse_ingest_responses(inputs)).filter(
        "name IS NOT NULL AND rating IS NOT NULL"
    )
    latest = materialize(
        first_per_key(rated_businesses, PLACE_KEY, [*latest_page_first(), "pos"])
    )

    old_rating = nan_as_null("rating")
    new_rating = col("sighted")
    action = (
        when(new_rating.isNull(), "unseen")
        .when(new_rating.eqNullSafe(old_rating), "unchanged")
        .otherwise("updated")
    )
    updated = lookup(
        existing, latest.selectExpr(*PLACE_KEY, "rating AS sighted"), PLACE_KEY, "left"
    ).withColumns(
        {
            "old_rating": old_rating,
            "action": action,
            "rating": coalesce(new_rating, "rating"),
        }
    )
    new_places = filter_new_keys(filter_min_rating(latest), existing, PLACE_KEY)
    table = outputs.table("places")
    inserted = normalize_businesses(
        with_new_ids(new_places, "id", table.highest_id(), PLACE_KEY), links
    )
    table.replace(
        updated.select(existing.columns).union(inserted.select(existing.columns))
    )

    changes = updated.select(
        "id", *PLACE_KEY, "old_rating", nan_as_null("rating").alias("rating"), "action"
    )
    return changes.union(
        new_places.selectExpr("NULL", *PLACE_KEY, "NULL", "rating", "'inserted'")
    )
