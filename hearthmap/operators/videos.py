"""Video search operators: request normalization, ranking, pagination and placement on a market's map."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    first,
    get,
    lag,
    last,
    lead,
    row_number,
    sort_array,
    when,
)

from hearthmap.functions import evaluate_once
from hearthmap.functions.numbers import whole_number
from hearthmap.functions.text import is_filled, non_empty, default_if_empty, words
from hearthmap.operators.joins import lookup
from hearthmap.operators.keyword_search import rank_by_shared_words
from hearthmap.sources.responses import filter_valid_pages, video_answers

# The resource kind to search for, the tie-breaking language, and the default and maximum page sizes.
VIDEO_KIND = "video"
PREFERRED_LANGUAGE = "en"
DEFAULT_PAGE_SIZE = "6"
MAX_PAGE_SIZE = 50


def normalize_video_requests(requests: DataFrame) -> DataFrame:
    """Fill missing page sizes with the default and convert empty page tokens to null."""
    return requests.fillna({"max_results": DEFAULT_PAGE_SIZE}).withColumn(
        "page_token", non_empty("page_token")
    )


def page_offset() -> Column:
    """Parse the page token (the last rank returned) into a result offset; null if malformed."""
    return whole_number(default_if_empty("page_token", "0"))


def successful_searches(pages: DataFrame) -> DataFrame:
    """Return the parsed pages of searches with a non-empty query and a valid response."""
    return filter_valid_pages(video_answers(pages.filter(is_filled("q"))))


def market_first_pages(pages: DataFrame, markets: DataFrame) -> DataFrame:
    """Return the parsed, valid first result pages for the markets' video queries."""
    queries = markets.selectExpr("video_query AS q").distinct()
    return lookup(
        filter_valid_pages(video_answers(pages.filter(~is_filled("page_token")))),
        queries,
        "q",
        "left_semi",
    )


def filter_playable(catalog: DataFrame) -> DataFrame:
    """Filter the catalog to videos, excluding playlists and channels."""
    return catalog.filter(col("kind") == VIDEO_KIND)


def search_terms(query: Column | str) -> Column:
    """Normalize a query to its sorted distinct words, so that equivalent queries compare equal."""
    return array_join(sort_array(array_distinct(words(query))), " ")


def market_queries(markets: DataFrame) -> DataFrame:
    """Return each market's video query as ``market``, ``terms`` and ``depth``."""
    return markets.select(
        "market",
        search_terms("video_query").alias("terms"),
        col("video_limit").alias("depth"),
    )


def search_videos(queries: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rank the catalog for queries (``terms``, ``depth``), returning ``terms``, ``rank``, ``video_id`` and ``score``.

    The score is the number of query words in the title. Ties prefer English, then the lower id.
    """
    titles = filter_playable(catalog).select(
        (~col("lang").eqNullSafe(PREFERRED_LANGUAGE)).alias("is_foreign"),
        "video_id",
        evaluate_once(array_distinct(words("title"))).alias("words"),
    )
    return rank_by_shared_words(queries, titles, ["is_foreign", "video_id"]).drop(
        "is_foreign"
    )


def paginate_results(requests: DataFrame, ranked: DataFrame) -> DataFrame:
    """Join each request (``terms``, ``offset``, ``size``) to its page of ranked results and add ``next_page_token``.

    The token is the last rank on the page, or null on the final page. ``ranked`` is read twice.
    """
    result_counts = ranked.groupBy("terms").agg(F.max("rank").alias("_ranked"))
    pages = lookup(requests, result_counts, "terms").filter("offset < _ranked")
    page_ranks = pages.selectExpr(
        "* EXCEPT (_ranked)",
        "if(offset + size < _ranked, string(offset + size), NULL) AS next_page_token",
        "explode(sequence(offset + 1, offset + size)) AS rank",
    )
    return lookup(page_ranks, ranked, ["terms", "rank"])


def assign_slots(videos: DataFrame, markets: DataFrame) -> DataFrame:
    """Add ``lng`` and ``lat`` from the market's slot at the video's ``pos``, falling back to the market center."""
    coordinates = coalesce(
        get("slots", "pos"), expr("struct(center_lng AS lng, center_lat AS lat)")
    )
    joined = lookup(
        videos, markets.select("market", "slots", "center_lng", "center_lat"), "market"
    )
    return joined.select(
        *videos.columns,
        coordinates["lng"].alias("lng"),
        coordinates["lat"].alias("lat"),
    )


def with_playlist_neighbors(videos: DataFrame) -> DataFrame:
    """Add ``prev_video_id``, ``next_video_id`` and ``counter``, treating each market's single page as a circular playlist."""
    position_window = Window.partitionBy("market").orderBy("pos")
    playlist_window = position_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    position = row_number().over(position_window)
    playlist_size = count("*").over(playlist_window)
    prev_id = lag("video_id").over(position_window)
    next_id = lead("video_id").over(position_window)
    return videos.withColumns(
        {
            "prev_video_id": when(position > 1, prev_id).otherwise(
                last("video_id").over(playlist_window)
            ),
            "next_video_id": when(position < playlist_size, next_id).otherwise(
                first("video_id").over(playlist_window)
            ),
            "counter": concat_ws(" / ", position, playlist_size),
        }
    )
