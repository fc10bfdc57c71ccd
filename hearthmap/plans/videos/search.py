"""Serve video searches from saved responses or from the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, posexplode, size, when

from hearthmap.functions import evaluate_once
from hearthmap.functions.numbers import whole_number
from hearthmap.functions.text import is_filled, non_empty, default_if_empty, words
from hearthmap.operators.joins import lookup
from hearthmap.operators.listings import filter_for_sale, street
from hearthmap.operators.page_chains import FIRST_TOKEN, number_pages
from hearthmap.operators.ranking import first_per_key, latest_page_first
from hearthmap.operators.sequences import with_running_totals
from hearthmap.operators.videos import (
    MAX_PAGE_SIZE,
    successful_searches,
    market_queries,
    normalize_video_requests,
    page_offset,
    paginate_results,
    filter_playable,
    search_terms,
    search_videos,
)
from hearthmap.scratch import materialize
from hearthmap.sources.inputs import Inputs
from hearthmap.sources.responses import (
    deduplicate_pages,
    read_video_pages,
    reply_status,
    select_thumbnail,
    video_answers,
)


def answer_video_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the site's response to each logged video search: validation, defaults, errors and flattened videos.

    A response without videos yields one row with ``pos`` -1.
    """
    requests = normalize_video_requests(Inputs(spark, data_dir).spread("video_pages"))
    is_valid = is_filled("q")
    pages = video_answers(requests.withColumn("body", when(is_valid, col("body"))))
    responses = deduplicate_pages(
        pages.withColumn("reply_status", reply_status(is_valid))
    )
    response_columns = ["reply_status", "max_results", "page_token"]
    videos = read_video_pages(
        responses, "request_id", *response_columns, "next_page_token", keep_empty=True
    ).fillna({"pos": -1})
    return videos.select(
        "request_id",
        "pos",
        *response_columns,
        "video_id",
        "title",
        "channel",
        "thumb",
        "published",
        "next_page_token",
    )


def search_market_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the catalog videos whose titles share the most words with each market's query."""
    inputs = Inputs(spark, data_dir)
    queries = market_queries(inputs["markets"])
    ranked = search_videos(queries, inputs.spread("video_catalog"))
    top_results = lookup(queries, ranked, "terms").filter("rank <= depth")
    return lookup(top_results, inputs["video_catalog"], "video_id").select(
        "market",
        "rank",
        "video_id",
        "score",
        "title",
        select_thumbnail("thumb_medium", "thumb_default").alias("thumb"),
    )


def page_video_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested page of catalog results and the next page token for each logged video search.

    A token is the last rank returned so far. A malformed page size or token yields no rows.
    """
    inputs = Inputs(spark, data_dir)
    requests = normalize_video_requests(inputs["video_pages"]).select(
        "request_id",
        search_terms("q").alias("terms"),
        whole_number("max_results").alias("size"),
        page_offset().alias("offset"),
    )
    is_in_range = f"size BETWEEN 1 AND {MAX_PAGE_SIZE} AND offset < {inputs['video_catalog'].count()}"
    requests = materialize(requests.filter(is_in_range).distinct())
    # Fetch one extra result to detect whether there is a next page.
    ranked = search_videos(
        requests.selectExpr("terms", "offset + size + 1 AS depth"),
        inputs.spread("video_catalog"),
    )
    pages = paginate_results(requests, materialize(ranked))
    return pages.select("request_id", "rank", "video_id", "score", "next_page_token")


def stitch_video_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each query's full result list by following the page tokens through its latest saved pages.

    Videos repeated on later pages are deduplicated, keeping the first occurrence.
    """
    responses = successful_searches(
        Inputs(spark, data_dir).spread("video_pages")
    ).select(
        "q",
        default_if_empty("page_token", FIRST_TOKEN).alias("token"),
        non_empty("next_page_token").alias("next_token"),
        col("entries.id.videoId").alias("video_ids"),
        "fetched_at",
        "request_id",
    )
    pages = materialize(first_per_key(responses, ["q", "token"], latest_page_first()))
    numbered_pages = pages.join(number_pages(pages), ["q", "token"])
    results = numbered_pages.select(
        "q", "page_no", posexplode("video_ids").alias("pos", "video_id")
    ).filter("video_id != ''")
    order_by = ["page_no", "pos"]
    first_occurrences = materialize(first_per_key(results, ["q", "video_id"], order_by))
    ranked = with_running_totals(first_occurrences, ["q"], order_by, {"rank": lit(1)})
    return ranked.selectExpr("q", "int(rank) AS rank", "video_id", "page_no")


def listing_video_matches(
    spark: SparkSession, data_dir: str, min_words: int = 3
) -> DataFrame:
    """Match homes for sale to catalog videos whose title contains their street address as an exact phrase.

    Title n-grams are joined to address prefixes of ``min_words`` words to find candidate address lengths.
    The title is sliced to those lengths at each match, and the slices are joined to the full addresses.
    """
    inputs = Inputs(spark, data_dir)
    homes = (
        filter_for_sale(inputs["home_listings"])
        .select("listing_id", evaluate_once(words(street())).alias("words"))
        .filter(size("words") >= min_words)
    )
    prefixes = homes.selectExpr(
        f"array_join(slice(words, 1, {min_words}), ' ') AS opening",
        "size(words) AS length",
    )
    titles = filter_playable(inputs.spread("video_catalog")).select(
        "video_id", evaluate_once(words("title")).alias("words")
    )
    ngrams = expr(
        f"transform(words, (word, i) -> array_join(slice(words, i + 1, {min_words}), ' '))"
    )
    title_ngrams = titles.select("video_id", posexplode(ngrams).alias("pos", "opening"))
    # Force sort-merge joins: Spark estimates sizes from the compressed files, before tokenization, and would broadcast.
    candidates = (
        lookup(title_ngrams, prefixes.distinct().hint("merge"), "opening")
        .join(titles.hint("merge"), "video_id")
        .selectExpr(
            "video_id", "array_join(slice(words, pos + 1, length), ' ') AS street"
        )
    )
    streets = homes.selectExpr("listing_id", "array_join(words, ' ') AS street")
    return lookup(streets, candidates.distinct().hint("merge"), "street").select(
        "listing_id", "video_id", "street"
    )
