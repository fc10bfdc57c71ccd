"""Coverage and cost metrics for directory ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    size,
    struct,
)

from hearthmap.functions.numbers import rated_at_least
from hearthmap.functions.periods import week_start
from hearthmap.functions.text import is_filled
from hearthmap.operators.directory import (
    AREA_LIMIT,
    SEARCH_KEY,
    build_ingest_searches,
    match_category_groups,
    explode_searched_categories,
    top_rated_per_search,
    well_rated_entries,
    well_rated_urls,
)
from hearthmap.operators.joins import lookup
from hearthmap.operators.markets import filter_zip_scope, with_zip_market
from hearthmap.operators.ranking import first_per_key, latest_page_first
from hearthmap.operators.set_cover import greedy_cover
from hearthmap.plans.directory.ingest import parse_ingest_responses
from hearthmap.scratch import materialize
from hearthmap.sources.inputs import Inputs
from hearthmap.sources.responses import (
    business_answers,
    filter_valid_pages,
    deduplicate_pages,
    read_business_pages,
)
from hearthmap.sources.tables import Outputs

# Log2 of the HyperLogLog bucket count (lgConfigK); 14 gives a standard error of 0.8%.
SKETCH_BITS = 14


def ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the status of every zip-by-category search, plus a grand total, to show which need a rerun.

    ``outcome`` and ``submitted`` come from a search's latest page. ``submitted`` counts the well-rated
    businesses submitted to the table, whether or not they were new.
    """
    inputs = Inputs(spark, data_dir)
    pages = explode_searched_categories(
        parse_ingest_responses(inputs, "rating")
    ).withColumns(
        {
            "outcome": expr("if(problem IS NULL, 'ok', 'failed')"),
            "submitted": size(well_rated_entries()).cast("bigint"),
        }
    )
    search_stats = pages.groupBy(*SEARCH_KEY).agg(
        count("*").alias("attempts"),
        count("problem").alias("failures"),
        F.max(struct("fetched_at", "request_id", "outcome", "submitted")).alias(
            "latest"
        ),
    )
    count_cols = ["attempts", "failures", "submitted"]
    report = materialize(
        build_ingest_searches(inputs["zip_areas"], inputs["category_groups"])
        .join(search_stats, list(SEARCH_KEY), "left")
        .selectExpr(
            "market",
            *SEARCH_KEY,
            "latest.outcome",
            "attempts",
            "failures",
            "latest.submitted",
        )
        .fillna({"outcome": "not_run", **dict.fromkeys(count_cols, 0)})
    )
    grand_total = report.selectExpr(
        "'total' AS outcome",
        *(f"coalesce(sum({name}), 0) AS {name}" for name in count_cols),
    )
    return report.unionByName(grand_total, allowMissingColumns=True)


def search_limit_losses(
    spark: SparkSession, data_dir: str, limit: int = AREA_LIMIT
) -> DataFrame:
    """Per search, count the well-rated catalog businesses truncated by the result limit or missing from ``places``.

    For searches that exceed the limit, ``cutoff_rating`` is the rating of the last business within it.
    """
    inputs = Inputs(spark, data_dir)
    category_groups = inputs["category_groups"]
    stored_urls = (
        inputs["places"]
        .filter(is_filled("yelp_url"))
        .selectExpr("yelp_url AS url", "true AS is_stored")
        .distinct()
    )
    businesses = lookup(
        filter_zip_scope(inputs["businesses"], inputs["zip_areas"]),
        stored_urls,
        "url",
        "left",
    )
    matches = materialize(
        match_category_groups(businesses, category_groups).select(
            *SEARCH_KEY,
            "business_id",
            "rating",
            "is_stored",
            rated_at_least("rating").alias("qualifies"),
        )
    )
    counts = matches.groupBy(*SEARCH_KEY).agg(
        count("*").alias("matches"),
        count_if("qualifies").alias("qualified"),
        expr("count_if(qualifies AND is_stored IS NULL) AS not_stored"),
    )
    cutoff_rows = top_rated_per_search(
        matches.filter("qualifies"), SEARCH_KEY, limit
    ).filter(f"rank = {limit}")
    return (
        build_ingest_searches(inputs["zip_areas"], category_groups)
        .join(counts, list(SEARCH_KEY), "left")
        .fillna(0, ["matches", "qualified", "not_stored"])
        .join(cutoff_rows, list(SEARCH_KEY), "left")
        .selectExpr(
            "market",
            *SEARCH_KEY,
            "matches",
            "qualified",
            f"greatest(qualified - {limit}, 0) AS lost",
            f"if(qualified > {limit}, rating, NULL) AS cutoff_rating",
            "not_stored",
        )
    )


def plan_covering_searches(
    spark: SparkSession, data_dir: str, percent: int = 90
) -> DataFrame:
    """Select a small set of searches per market that covers ``percent`` of its well-rated businesses, to save API calls.

    A search covers the businesses on its latest valid page. Each step selects the search with the highest marginal gain.
    """
    pages = explode_searched_categories(
        filter_valid_pages(
            parse_ingest_responses(Inputs(spark, data_dir), "rating", "url")
        )
    )
    results = pages.select(
        "market",
        *SEARCH_KEY,
        "fetched_at",
        "request_id",
        well_rated_urls().alias("urls"),
    )
    members = first_per_key(results, SEARCH_KEY, latest_page_first()).withColumn(
        "url", explode("urls")
    )
    return greedy_cover(members, "market", SEARCH_KEY, "url", percent)


def approx_businesses_seen(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate how many distinct businesses the directory returned per market and week, per market and overall.

    Persists one HyperLogLog sketch per market and week to ``weekly_business_sketches``. All totals are merged from
    these sketches, and any other range of weeks or set of markets can be rolled up without rescanning the pages.
    """
    inputs = Inputs(spark, data_dir)
    pages = with_zip_market(inputs.spread("business_pages"), inputs["zip_areas"])
    hits = read_business_pages(
        deduplicate_pages(business_answers(pages, "url")), "market", "fetched_at"
    )
    weekly_sketches = (
        hits.filter(is_filled("url"))
        .groupBy("market", week_start("fetched_at").alias("week_start"))
        .agg(
            count("*").alias("hits"), hll_sketch_agg("url", SKETCH_BITS).alias("sketch")
        )
    )
    sketches = (
        Outputs(spark, output_dir)
        .table("weekly_business_sketches")
        .replace(weekly_sketches)
    )
    rollup_aggs = [
        expr("coalesce(sum(hits), 0) AS hits"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("businesses"),
    ]
    return (
        sketches.select(
            "market",
            "week_start",
            "hits",
            hll_sketch_estimate("sketch").alias("businesses"),
        )
        .unionByName(
            sketches.groupBy("market").agg(*rollup_aggs), allowMissingColumns=True
        )
        .unionByName(sketches.agg(*rollup_aggs), allowMissingColumns=True)
    )
