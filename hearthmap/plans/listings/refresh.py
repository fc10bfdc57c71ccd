"""Sync the stored listings with the listing feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from hearthmap.functions.text import match_key
from hearthmap.operators.changes import changed_groups, group_digests
from hearthmap.operators.geocoding import FOUND, geocode_join
from hearthmap.operators.joins import lookup
from hearthmap.operators.keys import is_key_complete, filter_new_keys, with_new_ids
from hearthmap.operators.listings import (
    ACTIVE_STATUS,
    HOME_KEY,
    build_property_rows,
    delete_by_zip,
    latest_per_home,
    filter_valid_offers,
    replace_zip_scope,
    with_address_key,
    with_rejection_reason,
)
from hearthmap.operators.markets import filter_zip_scope, mapped_zips
from hearthmap.operators.ranking import first_per_key
from hearthmap.scratch import materialize
from hearthmap.sources import schemas
from hearthmap.sources.inputs import Inputs
from hearthmap.sources.layout import MarketSortedLayout
from hearthmap.sources.listing_files import (
    TASK_BYTES,
    read_drop_folder,
    read_listing_seed,
)
from hearthmap.sources.rewrites import rewrite_files
from hearthmap.sources.tables import WriteLabel, Outputs

# Columns of a stored listing that a feed row can update.
OFFER_COLUMNS = ("price", "beds", "baths", "sqft", "mls_status")


def refresh_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Geocode the feed, atomically overwrite each market's listings with it, and return the updated table.

    If any address has no geocode hit, its whole market is skipped and the address is reported in
    ``missed_addresses``. Otherwise all listings in the market's mapped zips are replaced by its feed rows.
    Deletes and inserts are a single write to ``home_listings``, so a crash never leaves a market empty.
    A market that already matches the feed keeps its rows and ids, and its files are not rewritten.
    """
    inputs = Inputs(spark, data_dir)
    listings, _ = replace_market_listings(
        inputs["listing_feed"], inputs, Outputs(spark, output_dir)
    )
    return listings.drop("listing_id")


def refresh_listings_from_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    drop_dir: str | None = None,
) -> DataFrame:
    """Overwrite each market's listings with the homes in a drop folder, and return the updated table.

    ``drop_dir`` (default: ``listing_drops`` in the data directory) is searched recursively for CSV and JSON files.
    Rows are deduplicated to the latest per home, so a redelivered file has no effect. Otherwise behaves
    like ``refresh_listings``. New rows are returned with their source ``feed_id`` instead of a ``listing_id``.
    """
    raw_feed = read_drop_folder(spark, drop_dir or f"{data_dir}/listing_drops")
    homes = latest_per_home(
        raw_feed.withColumn("address_key", match_key("address"))
    ).drop("address_key")
    listings, incoming = replace_market_listings(
        homes, Inputs(spark, data_dir), Outputs(spark, output_dir)
    )
    output_columns = [
        column
        for column in schemas.columns(schemas.HOME_LISTINGS_SCHEMA)[1:]
        if column not in ("name", "class")
    ]
    retained = listings.filter("NOT inserted").selectExpr(
        "listing_id", "bigint(NULL) AS feed_id", *output_columns
    )
    return retained.union(incoming.selectExpr("NULL", "feed_id", *output_columns))


def replace_market_listings(
    feed: DataFrame, inputs: Inputs, outputs: Outputs
) -> tuple[DataFrame, DataFrame]:
    """Run a refresh and return the stored listings with an ``inserted`` flag, along with the accepted feed rows."""
    zip_areas = inputs["zip_areas"]
    feed = filter_zip_scope(feed, zip_areas, "neighborhood", "city")
    # Duplicate feed rows are all inserted, so each needs a unique tiebreaker for id generation.
    geocoded = geocode_join(feed, inputs.spread("geocode_pages")).withColumn(
        "serial", monotonically_increasing_id()
    )
    feed_metrics = Observation()
    geocoded = materialize(geocoded.observe(feed_metrics, count("*").alias("rows")))
    missed_addresses = outputs.table("missed_addresses").replace(
        geocoded.filter(col("outcome") != FOUND)
        .select("market", "zip", "feed_id", "address", "outcome")
        .distinct()
    )
    incoming = build_property_rows(
        filter_new_keys(geocoded, missed_addresses, ["market"])
    )

    table = outputs.table("home_listings")
    existing = outputs.current("home_listings", inputs["home_listings"])
    zips = refreshed_zips = filter_new_keys(
        mapped_zips(zip_areas), missed_addresses, ["market"]
    )
    if table.exists():
        versions = filter_zip_scope(existing, refreshed_zips), incoming
        old_digests, new_digests = (
            group_digests(rows.select("market", *existing.columns[1:]), ["market"])
            for rows in versions
        )
        zips = materialize(
            lookup(
                refreshed_zips,
                changed_groups(old_digests, new_digests),
                "market",
                "left_semi",
            )
        )
    new_rows = with_new_ids(
        _filter_by_zips(incoming, zips),
        "listing_id",
        table.highest_id(),
        ["feed_id", "serial"],
    )
    layout = MarketSortedLayout(
        zip_areas, max(existing.count(), feed_metrics.get["rows"])
    )
    replace_rows = partial(replace_zip_scope, rows=new_rows, zips=zips)
    listings = rewrite_files(
        table, existing, partial(_filter_by_zips, zips=zips), replace_rows, layout
    )
    flagged = lookup(
        listings, refreshed_zips.selectExpr("zip", "true AS inserted"), "zip", "left"
    )
    return flagged.fillna({"inserted": False}), incoming


def _filter_by_zips(rows: DataFrame, zips: DataFrame) -> DataFrame:
    return lookup(rows, zips.select("zip"), "zip", "left_semi")


def merge_listing_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest record for each incoming home into the stored listings, instead of replacing whole zips.

    Each row's ``action`` is 'updated', 'unchanged', 'inserted' or 'kept', and its ``listing_id`` is the
    one it had before the upsert, if any. Inserted homes are not yet geocoded.
    Writes the tables ``home_listings`` and ``rejected_feed_rows``.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    feed = inputs["listing_feed"]
    existing = outputs.current("home_listings", inputs["home_listings"])
    outputs.table("rejected_feed_rows").replace(
        with_rejection_reason(feed).filter("reason IS NOT NULL").distinct()
    )
    offers = materialize(
        build_property_rows(latest_per_home(filter_valid_offers(feed)))
    )

    homes = with_address_key(existing)
    update_exprs = {
        column: coalesce(f"offer.{column}", column) for column in OFFER_COLUMNS
    }
    is_unchanged = struct(
        *(value.alias(column) for column, value in update_exprs.items())
    ) == struct(*OFFER_COLUMNS)
    action = (
        when(isnull("offer"), "kept")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    updated = lookup(
        homes,
        offers.select(*HOME_KEY, struct(*OFFER_COLUMNS).alias("offer")),
        HOME_KEY,
        "left",
    )
    updated = updated.withColumns({**update_exprs, "action": action})
    new_homes = filter_new_keys(offers, homes, HOME_KEY).withColumn(
        "action", lit("inserted")
    )

    inserted = with_new_ids(
        new_homes, "listing_id", outputs.table("home_listings").highest_id(), HOME_KEY
    )
    merged = updated.unionByName(inserted, allowMissingColumns=True)
    outputs.table("home_listings").replace(merged.select(existing.columns))
    changes = updated.unionByName(new_homes, allowMissingColumns=True)
    return changes.select("listing_id", "zip", "address", *OFFER_COLUMNS, "action")


def listing_refresh_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a refresh: which homes in mapped zips it would add, remove, reactivate or reprice."""
    inputs = Inputs(spark, data_dir)

    def read_keyed_homes(table_name: str) -> DataFrame:
        return with_address_key(inputs[table_name]).filter(is_key_complete(HOME_KEY))

    existing = first_per_key(
        read_keyed_homes("home_listings"), HOME_KEY, [desc("listing_id")]
    )
    existing = existing.selectExpr(
        *HOME_KEY, "listing_id", "mls_status AS old_status", "price AS old_price"
    )
    incoming = latest_per_home(read_keyed_homes("listing_feed")).selectExpr(
        *HOME_KEY, "feed_id", "price AS new_price"
    )
    change_type = (
        when(isnull("listing_id"), "new")
        .when(isnull("feed_id"), "removed")
        .when(~col("old_status").eqNullSafe(ACTIVE_STATUS), "reactivated")
        .when(expr("old_price IS DISTINCT FROM new_price"), "repriced")
        .otherwise("unchanged")
    )
    return filter_zip_scope(
        existing.join(incoming, list(HOME_KEY), "full"), inputs["zip_areas"]
    ).select(
        "market",
        *HOME_KEY,
        "old_status",
        "old_price",
        "new_price",
        change_type.alias("change_type"),
    )


def purge_unmapped_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete listings in known but unmapped zips from ``home_listings``, and return the remaining rows.

    The table is sorted by market and zip, and only the files that contain a deleted listing are rewritten.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    existing = outputs.current("home_listings", inputs["home_listings"])
    zips = inputs["zip_areas"].filter("NOT mapped")
    layout = MarketSortedLayout(inputs["zip_areas"], existing.count())
    filter_unmapped = partial(_filter_by_zips, zips=zips)
    delete_unmapped = partial(delete_by_zip, zips=zips)
    remaining = rewrite_files(
        outputs.table("home_listings"),
        existing,
        filter_unmapped,
        delete_unmapped,
        layout,
    )
    return remaining.select("listing_id", "address", "zip", "price", "mls_status")


def load_listing_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_format: str = "csv",
    load_id: str = "",
    task_bytes: int = TASK_BYTES,
) -> DataFrame:
    """Append the raw CSV or JSON drop files in ``data_dir`` to ``loaded_listings``, and return the full table.

    Rows are not deduplicated. Passing a ``load_id`` makes the load idempotent.
    CSV files larger than ``task_bytes`` are split across multiple tasks.
    """
    raw_feed = read_listing_seed(spark, data_dir, file_format, task_bytes)
    rows = raw_feed.select(lit(file_format).alias("file_format"), "*")
    table = Outputs(spark, output_dir).table("loaded_listings")
    table.append(rows, WriteLabel(load_id) if load_id else None)
    return table.read(f"file_format string, {schemas.LISTING_FEED_SCHEMA}").drop(
        "received_at"
    )
