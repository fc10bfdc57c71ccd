"""Build replies to logged directory requests from their saved responses or from the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lower,
    size,
    split,
    when,
)

from hearthmap.functions.geo import is_located, position
from hearthmap.functions.numbers import decimal_number, nan_as_null
from hearthmap.operators.directory import (
    AREA_MODE,
    INVALID_MODE,
    LOOKUP_MODE,
    filter_min_rating,
    route_business_requests,
    top_rated_per_search,
    well_rated_entries,
)
from hearthmap.operators.joins import containing, lookup
from hearthmap.operators.nearby import cube_of, neighbor_cubes, nearest
from hearthmap.scratch import materialize
from hearthmap.sources.inputs import Inputs
from hearthmap.sources.responses import (
    business_answers,
    deduplicate_pages,
    reply_status,
)
from hearthmap.sources.tables import Outputs


def answer_business_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the site's reply to every logged directory request: routing, defaults, errors and rating filter.

    An area search returns only the businesses that meet its minimum rating; a name lookup returns
    all of them. Writes the table ``business_replies``, which also includes the returned entries.
    """
    pages = route_business_requests(
        business_answers(Inputs(spark, data_dir).spread("business_pages"))
    )
    is_success = col("reply_status") == 200
    entries = coalesce("entries", array())
    returned_entries = when(
        col("mode") == AREA_MODE, well_rated_entries(col("rating_min"))
    ).otherwise(entries)
    request_columns = [
        "request_id",
        "mode",
        "row_limit",
        "categories",
        "rating_min",
        "reply_status",
    ]
    replies = pages.withColumn(
        "reply_status", reply_status(col("mode") != INVALID_MODE)
    ).select(
        *request_columns,
        when(is_success, size(entries)).alias("received"),
        when(is_success, returned_entries).alias("businesses"),
    )
    written = (
        Outputs(spark, output_dir)
        .table("business_replies")
        .replace(deduplicate_pages(replies))
    )
    return written.selectExpr(
        *request_columns,
        "received",
        "array_size(businesses.name) AS returned",
        "get(businesses.name, 0) AS first_name",
    )


def search_area_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 top-rated catalog businesses in the requested zip and categories for each logged area search.

    A search's top 50 is a subset of the union of each alias's top 50, and a minimum rating only truncates
    that list. The catalog is therefore ranked once, regardless of a zip's size or how often it is searched.
    """
    inputs = Inputs(spark, data_dir)
    search_key = ["zip", "categories"]
    requests = _requests_by_mode(inputs, AREA_MODE).select(
        "request_id", *search_key, "rating_min"
    )

    rated = inputs["businesses"].filter(nan_as_null("rating").isNotNull())
    business_aliases = rated.selectExpr(
        "zip",
        "business_id",
        "name",
        "rating",
        "explode(array_distinct(aliases)) AS alias",
    )
    top_by_alias = top_rated_per_search(business_aliases, ["zip", "alias"]).drop("rank")
    requested_aliases = (
        requests.select(search_key)
        .distinct()
        .withColumn("alias", explode(split("categories", ",")))
    )
    matches = (
        lookup(requested_aliases, top_by_alias, ["zip", "alias"])
        .drop("alias")
        .distinct()
    )

    results = lookup(
        requests.distinct(), top_rated_per_search(matches, search_key), search_key
    )
    return filter_min_rating(results, col("rating_min")).select(
        "request_id", "rank", "business_id", "name", "rating"
    )


def best_match_near(
    spark: SparkSession, data_dir: str, radius_m: int = 5000
) -> DataFrame:
    """Return the nearest catalog business whose name contains the search term for each logged name lookup.

    Names are matched first, only in grid cells near a request and only against the terms requested there.
    The nearest-neighbor search then runs on those matches alone.
    """
    inputs = Inputs(spark, data_dir)
    coordinates = [
        decimal_number(coordinate).alias(coordinate) for coordinate in ("lat", "lng")
    ]
    lookups = _requests_by_mode(inputs, LOOKUP_MODE).select(
        "request_id", lower("name").alias("term"), *coordinates
    )
    requests = materialize(lookups.distinct())
    query_points = requests.filter(is_located())
    businesses = inputs.spread("businesses").selectExpr(
        "business_id",
        "lower(name) AS text",
        "coordinates.latitude AS lat",
        "coordinates.longitude AS lng",
    )

    cell_terms = query_points.withColumn("at", position()).select(
        "term", explode(neighbor_cubes("at", radius_m)).alias("cube")
    )
    business_cells = (
        businesses.filter(is_located())
        .withColumn("at", position())
        .withColumn("cube", cube_of("at", radius_m))
    )
    cell_terms = materialize(cell_terms.distinct())
    matches = containing(
        lookup(business_cells, cell_terms.select("cube").distinct(), "cube"),
        cell_terms,
        "text",
        "term",
        on=["cube"],
    )
    nearest_matches = nearest(
        query_points, matches, ["request_id"], "business_id", radius_m, on=["term"]
    )

    named_matches = lookup(
        nearest_matches,
        inputs["businesses"].selectExpr("business_id", "name AS business_name"),
        "business_id",
    )
    return requests.select("request_id").join(
        named_matches.select(
            "request_id", "business_id", "business_name", "distance_m"
        ),
        "request_id",
        "left",
    )


def _requests_by_mode(inputs: Inputs, mode: str) -> DataFrame:
    return route_business_requests(inputs["business_pages"]).filter(col("mode") == mode)
