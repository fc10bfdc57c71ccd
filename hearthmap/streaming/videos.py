"""Streaming aggregation of video search results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr

from hearthmap.operators.videos import successful_searches
from hearthmap.sources.inputs import Inputs
from hearthmap.sources.responses import read_video_pages
from hearthmap.sources.tables import Outputs
from hearthmap.streaming.runner import CATCH_UP_TRIGGER, Pace
from hearthmap.streaming.upserts import materialize_aggregate


def stream_video_library(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain ``video_library``: one row per video returned by any search, with its latest metadata.

    Each page is exploded into one fact for the request and one for each (query, video) pair.
    Facts are deduplicated before they are counted, so the state store holds one key per request and
    per pair, rather than a growing list of queries for each popular video.
    """
    pages_df = successful_searches(
        Inputs(spark, data_dir).stream("video_pages", pace.files_per_batch)
    )
    request_fact_expr = (
        "struct(true AS is_sighting, string(request_id) AS fact, '' AS about, entries)"
    )
    query_fact_expr = "struct(false AS is_sighting, q AS fact, entry.id.videoId AS about, array(entry) AS entries)"
    explode_expr = f"inline(array_append(transform(entries, entry -> {query_fact_expr}), {request_fact_expr}))"
    facts_df = pages_df.selectExpr(
        "request_id", "fetched_at", explode_expr
    ).dropDuplicates(["is_sighting", "fact", "about"])
    sighting_expr = "if(is_sighting, struct(fetched_at, request_id, -pos AS precedence, title, channel, thumb), NULL)"
    library_df = (
        read_video_pages(facts_df, "is_sighting", "request_id", "fetched_at")
        .filter("video_id != ''")
        .withColumn("seen", expr(sighting_expr))
        .groupBy("video_id")
        .agg(
            F.max("seen").alias("latest"),
            F.min("seen.fetched_at").alias("first_seen"),
            count_if("is_sighting").alias("sightings"),
            expr("count_if(NOT is_sighting) AS queries"),
        )
        .selectExpr(
            "video_id",
            "latest.title",
            "latest.channel",
            "latest.thumb",
            "first_seen",
            "latest.fetched_at AS last_seen",
            "sightings",
            "queries",
        )
    )
    return materialize_aggregate(
        library_df, Outputs(spark, output_dir), "video_library", ["video_id"], pace
    )
