"""Streaming jobs that track prices and geocoding results for incoming listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    max_by,
    min_by,
    struct,
    unix_micros,
    xxhash64,
)

from hearthmap.functions.periods import MINUTE, SECOND
from hearthmap.functions.text import match_key
from hearthmap.operators.as_of import as_of_join_forward
from hearthmap.operators.geocoding import FOUND, page_outcomes
from hearthmap.operators.joins import lookup
from hearthmap.operators.listings import HOME_KEY, filter_valid_offers
from hearthmap.operators.sequences import with_previous
from hearthmap.scratch import materialize
from hearthmap.sources.inputs import Inputs
from hearthmap.sources.layout import ROWS_PER_KEY_PARTITION
from hearthmap.sources.tables import WriteLabel, Outputs
from hearthmap.streaming.history import AppendLog, TimeSpan
from hearthmap.streaming.runner import CATCH_UP_TRIGGER, Pace, run_stream
from hearthmap.streaming.upserts import UpsertTable

PRICE_RECORDS_SCHEMA = (
    "zip string, address_key string, versions bigint, first_price bigint, current_price bigint, "
    "updated_at timestamp, price_cuts bigint, largest_cut bigint"
)
GEOCODED_LISTINGS_SCHEMA = "feed_id bigint, outcome string, request_id bigint, wait_seconds bigint, lat double, lng double"


def stream_listing_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
    folder_rows: int = ROWS_PER_KEY_PARTITION,
) -> DataFrame:
    """Maintain ``listing_prices``: each home's first price, current price and price cut statistics.

    An out-of-order row can change which offers count as price cuts. All offers are therefore logged in ``price_offers``,
    partitioned by zip with about ``folder_rows`` rows per partition, and each micro-batch recomputes the affected homes.
    """
    outputs = Outputs(spark, output_dir)
    prices_table = UpsertTable(
        outputs.table("listing_prices"), HOME_KEY, PRICE_RECORDS_SCHEMA
    )
    feed_df = Inputs(spark, data_dir).stream("listing_feed", pace.files_per_batch)
    offers_df = filter_valid_offers(feed_df).select(
        *HOME_KEY, "received_at", "feed_id", "price"
    )
    offer_log = AppendLog(
        outputs.table("price_offers"),
        offers_df.schema,
        xxhash64(*HOME_KEY),
        "zip",
        folder_rows,
    )

    def process_batch(batch_df: DataFrame, _: WriteLabel) -> None:
        history_df = offer_log.around(offer_log.append(batch_df))
        prices_table.upsert(
            _aggregate_price_records(materialize(history_df.distinct()))
        )

    run_stream(offers_df, outputs, "listing_prices", process_batch, pace)
    return prices_table.read()


def _aggregate_price_records(offers_df: DataFrame) -> DataFrame:
    order_cols = ["received_at", "feed_id"]
    price_cut = expr("greatest(previous.price - price, 0)")
    return (
        with_previous(offers_df, HOME_KEY, order_cols, ["price"])
        .groupBy(*HOME_KEY)
        .agg(
            count("*").alias("versions"),
            min_by("price", struct(*order_cols)).alias("first_price"),
            max_by("price", struct(*order_cols)).alias("current_price"),
            F.max("received_at").alias("updated_at"),
            count_if(price_cut > 0).alias("price_cuts"),
            F.max(price_cut).alias("largest_cut"),
        )
    )


def stream_geocode_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
    wait_minutes: int = 60,
) -> DataFrame:
    """Maintain ``geocoded_listings``: each listing joined to the first geocoder hit within ``wait_minutes`` after it.

    A listing is marked 'timed_out' until a matching hit arrives, however late it is logged. Both streams are appended
    to ``geocode_events``, and each micro-batch recomputes only the listings for its addresses and time range.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    max_wait_micros = wait_minutes * MINUTE
    results_table = UpsertTable(
        outputs.table("geocoded_listings"), ["feed_id"], GEOCODED_LISTINGS_SCHEMA
    )
    listings_df = inputs.stream("listing_feed", pace.files_per_batch).select(
        match_key("address").alias("asked"),
        col("received_at").alias("moment"),
        "feed_id",
    )
    hits_df = page_outcomes(
        inputs.stream("geocode_pages", pace.files_per_batch)
    ).filter(col("outcome") == FOUND)
    hits_df = hits_df.selectExpr(
        "asked", "fetched_at AS moment", "request_id", "lat", "lng"
    )
    events_df = listings_df.unionByName(hits_df, allowMissingColumns=True)
    event_log = AppendLog(
        outputs.table("geocode_events"), events_df.schema, unix_micros("moment")
    )

    def process_batch(batch_df: DataFrame, _: WriteLabel) -> None:
        appended_df = event_log.append(batch_df)
        span = TimeSpan.of(appended_df, "moment", "moment")
        addresses_df = appended_df.select("asked").distinct()
        history_df = event_log.between(
            span.start - max_wait_micros, span.end + max_wait_micros
        )
        related_df = lookup(
            history_df, addresses_df, "asked", "left_semi", nulls_match=True
        )
        affected_listings_df = related_df.filter(
            isnotnull("feed_id") & (event_log.position <= span.end)
        ).select(listings_df.columns)
        candidate_hits_df = related_df.filter(isnull("feed_id")).select(hits_df.columns)
        matched_df = as_of_join_forward(
            affected_listings_df.distinct(),
            candidate_hits_df,
            "asked",
            "moment",
            "request_id",
            max_wait_micros,
        )
        results_table.upsert(
            matched_df.selectExpr(
                "feed_id",
                "if(reply IS NULL, 'timed_out', 'geocoded') AS outcome",
                "reply.request_id",
                f"(unix_micros(reply.moment) - unix_micros(moment)) DIV {SECOND} AS wait_seconds",
                "reply.lat",
                "reply.lng",
            )
        )

    run_stream(events_df, outputs, "geocoded_listings", process_batch, pace)
    return results_table.read()
