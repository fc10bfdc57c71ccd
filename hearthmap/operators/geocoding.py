"""Join listings with stored geocoder responses."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    get,
    isnotnull,
    lit,
    size,
    when,
)

from hearthmap.functions import evaluate_once
from hearthmap.functions.text import match_key
from hearthmap.operators.joins import lookup
from hearthmap.operators.ranking import first_per_key, latest_page_first
from hearthmap.sources.responses import geocode_answers, parse_hit_coordinates

# Geocoding outcomes for an address, from best to worst.
FOUND = "found"
NO_HIT = "no_hit"
FAILED = "failed"
NOT_REQUESTED = "not_asked"


class GeocodeMissError(LookupError):
    """Raised when the geocoder has no hit for a listing."""


def page_outcomes(pages: DataFrame) -> DataFrame:
    """Return each geocoder page's address key (``asked``), ``outcome``, ``hit_count`` and top hit coordinates."""
    outcome = (
        when(isnotnull("problem"), FAILED)
        .when(size("entries") > 0, FOUND)
        .otherwise(NO_HIT)
    )
    return geocode_answers(pages.filter("q IS NOT NULL")).select(
        evaluate_once(match_key("q")).alias("asked"),
        "request_id",
        "fetched_at",
        outcome.alias("outcome"),
        array_size("entries").alias("hit_count"),
        *parse_hit_coordinates(get("entries", 0)),
    )


def geocode_join(
    listings: DataFrame, pages: DataFrame, on_miss: Literal["flag", "error"] = "flag"
) -> DataFrame:
    """Add ``outcome`` and, from the address's latest page with a hit, ``request_id``, ``hit_count``, ``lat``, ``lng``.

    Pages are deduplicated by address first, so repeated requests for an address do not fan out the join.
    With ``on_miss='error'``, eagerly raises ``GeocodeMissError`` if any listing has no hit.
    """
    priority_order = [
        array_position(lit([FOUND, NO_HIT, FAILED]), col("outcome")),
        *latest_page_first(),
    ]
    is_found = col("outcome") == FOUND
    best_outcomes = (
        first_per_key(page_outcomes(pages), ["asked"], priority_order)
        .withColumns(
            {
                column: when(is_found, col(column))
                for column in ("request_id", "hit_count")
            }
        )
        .drop("fetched_at")
    )
    geocoded = lookup(
        listings.withColumn("asked", match_key("address")),
        best_outcomes,
        "asked",
        "left",
    )
    geocoded = geocoded.fillna({"outcome": NOT_REQUESTED}).drop("asked")
    if on_miss == "error" and (
        miss := geocoded.filter(~is_found).select("address", "outcome").first()
    ):
        raise GeocodeMissError(f"no coordinates for {miss.address!r}: {miss.outcome}")
    return geocoded
