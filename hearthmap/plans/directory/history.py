"""Change tracking for the directory across ingest runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_intersect,
    collect_list,
    desc,
    explode,
    flatten,
    isnotnull,
    size,
)

from hearthmap.functions.text import is_filled
from hearthmap.operators.directory import (
    AREA_LIMIT,
    SEARCH_KEY,
    explode_searched_categories,
    well_rated_urls,
)
from hearthmap.operators.joins import lookup
from hearthmap.operators.places import PLACE_KEY
from hearthmap.operators.ranking import first_per_key, latest_page_first, top_k
from hearthmap.operators.sequences import value_periods, with_previous
from hearthmap.plans.directory.ingest import parse_ingest_responses
from hearthmap.scratch import materialize
from hearthmap.sources.inputs import Inputs
from hearthmap.sources.responses import (
    business_answers,
    filter_valid_pages,
    read_business_pages,
)


def business_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each business's rating history from all saved responses, as contiguous validity periods (SCD Type 2).

    Businesses are keyed by url. Observations with the same timestamp are deduplicated by keeping the first
    entry of the highest ``request_id``.
    """
    responses = business_answers(
        Inputs(spark, data_dir).spread("business_pages"), "url", "rating"
    )
    hits = read_business_pages(responses, "request_id", "fetched_at").filter(
        is_filled("url") & isnotnull("rating")
    )
    observations = first_per_key(
        hits, ["url", "fetched_at"], [desc("request_id"), "pos"]
    )
    return value_periods(
        materialize(observations.drop("request_id", "pos")),
        ["url"],
        "fetched_at",
        "rating",
    )


def search_result_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each valid page of a search with the previous one, to show how often the search is worth rerunning.

    Counts the well-rated businesses that ``entered``, ``dropped`` and ``stayed``.
    """
    pages = explode_searched_categories(
        filter_valid_pages(
            parse_ingest_responses(Inputs(spark, data_dir), "rating", "url")
        )
    )
    results = materialize(
        pages.select(
            *SEARCH_KEY, "fetched_at", "request_id", well_rated_urls().alias("urls")
        )
    )
    return (
        with_previous(results, SEARCH_KEY, ["fetched_at", "request_id"], ["urls"])
        .filter("previous IS NOT NULL")
        .withColumn(
            "stayed", size(array_intersect("urls", "previous.urls")).cast("bigint")
        )
        .selectExpr(
            *SEARCH_KEY,
            "request_id",
            "previous.request_id AS previous_request_id",
            "size(urls) - stayed AS entered",
            "size(previous.urls) - stayed AS dropped",
            "stayed",
        )
    )


def vanished_places(
    spark: SparkSession, data_dir: str, missed_pages: int = 2
) -> DataFrame:
    """Find stored places that their search no longer returns, and which have probably closed.

    A place must be missing from its search's latest ``missed_pages`` pages, none of which may have
    been truncated at the result limit. ``last_seen`` is when the search last returned its name, or null if never.
    """
    inputs = Inputs(spark, data_dir)
    responses = explode_searched_categories(
        parse_ingest_responses(inputs, "name")
    ).filter("entries IS NOT NULL")
    pages = materialize(
        responses.selectExpr(
            *SEARCH_KEY, "fetched_at", "request_id", "entries.name AS names"
        )
    )
    recent_names = (
        top_k(pages, SEARCH_KEY, latest_page_first(), missed_pages)
        .filter(size("names") < AREA_LIMIT)
        .groupBy(*SEARCH_KEY)
        .agg(collect_list("names").alias("recent"))
        .filter(size("recent") == missed_pages)
        .select(*SEARCH_KEY, array_compact(flatten("recent")).alias("names"))
    )
    missing_places = lookup(inputs["places"], recent_names, SEARCH_KEY).filter(
        "NOT array_contains(names, name)"
    )
    observations = pages.withColumn("name", explode("names"))
    last_seen = observations.groupBy(*PLACE_KEY).agg(
        F.max("fetched_at").alias("last_seen")
    )
    return lookup(missing_places, last_seen, PLACE_KEY, "left").select(
        "id", *PLACE_KEY, "last_seen"
    )
