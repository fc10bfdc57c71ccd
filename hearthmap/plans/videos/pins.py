"""Video pins for each market's map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, desc

from hearthmap.functions.links import DEFAULT_LINK_BUILDER, LinkBuilder
from hearthmap.operators.joins import lookup
from hearthmap.operators.ranking import first_per_key, latest_page_first, top_k
from hearthmap.operators.videos import (
    assign_slots,
    market_first_pages,
    with_playlist_neighbors,
)
from hearthmap.scratch import materialize
from hearthmap.sources.inputs import Inputs
from hearthmap.sources.responses import deduplicate_pages, read_video_pages


def market_video_pins(
    spark: SparkSession, data_dir: str, links: LinkBuilder = DEFAULT_LINK_BUILDER
) -> DataFrame:
    """Assign the videos from each market's latest successful search to map slots, linked as a looping playlist."""
    inputs = Inputs(spark, data_dir)
    markets = inputs["markets"]
    latest_pages = first_per_key(
        market_first_pages(inputs.spread("video_pages"), markets),
        ["q"],
        latest_page_first(),
    )
    videos = read_video_pages(
        lookup(markets.selectExpr("market", "video_query AS q"), latest_pages, "q"),
        "market",
    )
    pins = with_playlist_neighbors(assign_slots(videos, markets)).withColumn(
        "embed_url", links.embed("video_id")
    )
    player_columns = ["embed_url", "prev_video_id", "next_video_id", "counter"]
    return pins.select(
        "market", "pos", "video_id", "title", "thumb", "lng", "lat", *player_columns
    )


def video_channel_leaders(
    spark: SparkSession, data_dir: str, top: int = 5
) -> DataFrame:
    """Rank channels by how often their videos appear in each market's map pins, with their share of all pins."""
    inputs = Inputs(spark, data_dir)
    markets = inputs["markets"]
    pages = deduplicate_pages(market_first_pages(inputs.spread("video_pages"), markets))
    channel_counts = materialize(
        read_video_pages(pages, "q")
        .filter("video_id != '' AND channel != ''")
        .groupBy("q", "channel")
        .agg(
            count("*").alias("appearances"), count_distinct("video_id").alias("videos")
        )
    )
    totals = channel_counts.groupBy("q").agg(F.sum("appearances").alias("pins"))
    top_channels = top_k(
        channel_counts, ["q"], [desc("appearances"), "channel"], top
    ).join(totals, "q")
    return lookup(
        markets.selectExpr("market", "video_query AS q"), top_channels, "q"
    ).selectExpr(
        "market",
        "rank",
        "channel",
        "appearances",
        "videos",
        "appearances / pins AS pin_share",
    )
