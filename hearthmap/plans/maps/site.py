"""End-to-end job that refreshes and publishes the site."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct, to_json

from hearthmap.functions.links import DEFAULT_LINK_BUILDER, LinkBuilder
from hearthmap.operators.joins import lookup
from hearthmap.operators.markets import filter_zip_scope
from hearthmap.operators.places import place_features
from hearthmap.plans.directory.ingest import pages_fingerprint, extract_new_places
from hearthmap.plans.listings.refresh import replace_market_listings
from hearthmap.plans.maps.pages import featured_homes
from hearthmap.plans.videos.pins import market_video_pins
from hearthmap.scratch import materialize
from hearthmap.sources import schemas
from hearthmap.sources.exports import Export
from hearthmap.sources.folders import optimize_small_file_reads
from hearthmap.sources.geojson import PLACE_PROPERTIES, point_feature
from hearthmap.sources.inputs import Inputs
from hearthmap.sources.responses import (
    filter_failed_pages,
    geocode_answers,
    deduplicate_pages,
    video_answers,
)
from hearthmap.sources.tables import KEEP_NULLS_OPTIONS, WriteLabel, Outputs


def refresh_and_publish_site(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    links: LinkBuilder = DEFAULT_LINK_BUILDER,
) -> DataFrame:
    """Ingest businesses, refresh the listings and publish every market's bundle; return the counts per bundle.

    A bundle is the partition ``site/market=<market>``, with JSON Lines layers ``places``, ``homes``, ``videos`` and
    ``summary``; a rerun overwrites it if it has changed. Stages are idempotent and skip input that was already
    applied, so an interrupted run is safe to retry and later runs pick up new data.
    Writes ``places``, ``home_listings``, ``site_added_places``, ``missed_addresses`` and the failed pages of each
    service: ``failed_ingest_pages``, ``failed_geocode_pages`` and ``failed_video_pages``.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    markets = inputs["markets"]
    zip_areas = inputs["zip_areas"]
    site_export = Export(outputs, "site")
    site_export.finish_swap()
    places, added_places = _ingest_places(inputs, outputs, links)
    listings, _ = replace_market_listings(inputs["listing_feed"], inputs, outputs)
    for name, parse in (
        ("geocode_pages", geocode_answers),
        ("video_pages", video_answers),
    ):
        outputs.table(f"failed_{name}").replace(
            deduplicate_pages(filter_failed_pages(parse(inputs[name])))
        )

    features = place_features(
        filter_zip_scope(places, zip_areas), markets, inputs["category_groups"], links
    )
    layers = (
        _serialize_layer("places", features, point_feature(PLACE_PROPERTIES)),
        _serialize_layer("homes", featured_homes(listings, zip_areas)),
        _serialize_layer("videos", market_video_pins(spark, data_dir, links)),
        _serialize_layer(
            "summary",
            _build_market_summaries(
                markets,
                added_places,
                outputs.table("missed_addresses").read("market string"),
            ),
        ),
    )
    json_lines = materialize(reduce(DataFrame.union, layers))
    published = site_export.replace(
        json_lines, "text", ["market"], subfolders=["layer"]
    )
    with optimize_small_file_reads(spark):
        return materialize(_bundle_counts(published), lasting=True)


def _ingest_places(
    inputs: Inputs, outputs: Outputs, links: LinkBuilder
) -> tuple[DataFrame, DataFrame]:
    """Ingest the current pages unless already applied, and return all places and the places this ingest added."""
    places_table = outputs.seeded("places", inputs.spread("places"))
    added_table = outputs.table("site_added_places")
    label = WriteLabel("site ingest", pages_fingerprint(inputs))
    if not places_table.has_label(label):
        existing_places = places_table.read(schemas.PLACES_SCHEMA)
        places_table.append(
            added_table.replace(
                extract_new_places(inputs, outputs, existing_places, links)
            ).select(existing_places.columns),
            label,
        )
    return places_table.read(schemas.PLACES_SCHEMA), added_table.read(
        schemas.PLACES_SCHEMA
    )


def _build_market_summaries(
    markets: DataFrame, added_places: DataFrame, missed_addresses: DataFrame
) -> DataFrame:
    summaries = markets.select("market")
    for count_col, df in (
        ("added_places", added_places),
        ("missed_addresses", missed_addresses),
    ):
        summaries = lookup(
            summaries,
            df.groupBy("market").agg(count("*").alias(count_col)),
            "market",
            "left",
        )
    return summaries.fillna(0).withColumn("refreshed", col("missed_addresses") == 0)


def _serialize_layer(
    name: str, rows: DataFrame, payload: Column | None = None
) -> DataFrame:
    payload = struct(*rows.drop("market").columns) if payload is None else payload
    return rows.select(
        "market",
        lit(name).alias("layer"),
        to_json(payload, KEEP_NULLS_OPTIONS).alias("value"),
    )


def _bundle_counts(json_lines: DataFrame) -> DataFrame:
    # Take the max of each field separately: a max over the whole struct would force a sort-based aggregation.
    summary = expr(
        "if(layer = 'summary', from_json(value, 'added_places bigint, refreshed boolean'), NULL)"
    )
    # An empty market name is read back as a null partition value.
    return (
        json_lines.fillna({"market": ""})
        .groupBy("market")
        .agg(
            F.max(summary["added_places"]).alias("added_places"),
            expr("count_if(layer = 'places') AS place_count"),
            F.max(summary["refreshed"]).alias("refreshed"),
            expr("count_if(layer = 'homes') AS home_count"),
            expr("count_if(layer = 'videos') AS video_count"),
        )
    )
