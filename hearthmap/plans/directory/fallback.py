"""Fallback results from the site's stored places for failed directory searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, split

from hearthmap.functions.numbers import MAX_RATING
from hearthmap.operators.directory import (
    AREA_MODE,
    AREA_LIMIT,
    SEARCH_KEY,
    filter_min_rating,
    match_category_groups,
    route_business_requests,
)
from hearthmap.operators.joins import lookup
from hearthmap.operators.markets import backfill_market
from hearthmap.operators.ranking import top_k
from hearthmap.scratch import materialize
from hearthmap.sources.inputs import Inputs
from hearthmap.sources.key_index import FileSkippingIndex
from hearthmap.sources.layout import write_lookup_layout
from hearthmap.sources.tables import Outputs

RESULT_SCHEMA = "id bigint, name string, zip string, category string, rating double"


def answer_failed_searches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the top-rated stored places for area searches that got an error or no response from the directory.

    A search whose status is not 200 gets up to 50 places that are in its zip, belong to a category group sharing an alias
    with it, and meet its minimum rating. Ratings above ``MAX_RATING`` are invalid and excluded; ties go to the lowest id.

    If no job has committed ``places`` yet, it is backfilled and written in a lookup-optimized layout. The ``place_files``
    index maps each zip and category to its data files, so a run reads only the files needed for the failed searches.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    places = outputs.table("places")
    if not places.exists():
        write_lookup_layout(
            backfill_market(inputs["places"], inputs["zip_areas"]),
            places,
            inputs["places"].count(),
        )

    query_cols = ["zip", "categories"]
    rating_order = [desc("rating"), "id"]
    failed_requests = route_business_requests(
        inputs.as_delivered("business_pages").filter("NOT status <=> 200")
    )
    requests = materialize(
        failed_requests.filter(col("mode") == AREA_MODE)
        .select("request_id", *query_cols, "rating_min")
        .distinct()
    )
    searches = (
        requests.select(query_cols)
        .distinct()
        .withColumn("aliases", split("categories", ","))
    )
    lookup_keys = match_category_groups(searches, inputs["category_groups"]).drop(
        "aliases"
    )
    stored_places = FileSkippingIndex(
        outputs.table("place_files"), places, SEARCH_KEY, "zip"
    ).find(lookup_keys, RESULT_SCHEMA)

    # A search's top k is a subset of its category groups' top k, so a large zip is ranked once however often it is queried.
    top_places = top_k(
        stored_places.filter(col("rating") <= MAX_RATING),
        SEARCH_KEY,
        rating_order,
        AREA_LIMIT,
    ).drop("rank")
    results = lookup(
        requests,
        top_k(
            lookup(lookup_keys, top_places, SEARCH_KEY),
            query_cols,
            rating_order,
            AREA_LIMIT,
        ),
        query_cols,
    )
    output_cols = "request_id", "rank", "id", "name", "category", "rating"
    return filter_min_rating(results, col("rating_min")).select(*output_cols)
