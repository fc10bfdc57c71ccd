"""Asking price statistics: quantiles, weekly trends and outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    map_from_arrays,
    percentile_approx,
)

from hearthmap.functions.periods import WEEK, add_micros, week_start
from hearthmap.operators.joins import lookup
from hearthmap.operators.listings import (
    MIN_FEATURED_PRICE,
    filter_for_sale,
    latest_per_home,
    filter_valid_offers,
)
from hearthmap.operators.markets import with_zip_market
from hearthmap.operators.medians import exact_median
from hearthmap.scratch import materialize
from hearthmap.sources.inputs import Inputs

PERCENTILES = (10, 25, 50, 75, 90, 99)

# Accuracy for percentile_approx: the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def listing_price_outliers(
    spark: SparkSession, data_dir: str, deviations: float = 6, min_listings: int = 5
) -> DataFrame:
    """Flag stored listings whose price per square foot is an outlier for their zip.

    Uses the median absolute deviation (``zip_mad``), which is robust to the outliers themselves.
    """
    listings = Inputs(spark, data_dir)["home_listings"].filter(
        "zip IS NOT NULL AND price > 0 AND sqft > 0"
    )
    listings = listings.selectExpr(
        "listing_id", "zip", "price / sqft AS price_per_sqft"
    )
    medians = exact_median(listings, ["zip"], "price_per_sqft", "zip_median").filter(
        f"count >= {min_listings}"
    )
    with_median = lookup(listings, materialize(medians.drop("count")), "zip")
    with_median = with_median.withColumn(
        "gap", expr("abs(price_per_sqft - zip_median)")
    )
    mad_by_zip = exact_median(with_median, ["zip"], "gap", "zip_mad").filter(
        "zip_mad > 0"
    )
    outliers = lookup(with_median, mad_by_zip, "zip").filter(
        col("gap") > deviations * col("zip_mad")
    )
    side_expr = "if(price_per_sqft > zip_median, 'high', 'low') AS side"
    return outliers.selectExpr(*listings.columns, "zip_median", "zip_mad", side_expr)


def weekly_asking_prices(
    spark: SparkSession, data_dir: str, weeks_on_offer: int = 4
) -> DataFrame:
    """Compute weekly snapshots of each market's inventory and median asking price as of every Monday.

    A home counts as active for ``weeks_on_offer`` weeks after its last feed row, at its latest price per snapshot.
    """
    inputs = Inputs(spark, data_dir)
    offers = with_zip_market(
        filter_valid_offers(inputs["listing_feed"]), inputs["zip_areas"]
    )
    weekly_offers = offers.withColumn(
        "ahead", expr(f"explode(sequence(1L, {weeks_on_offer}))")
    ).withColumn("as_of", add_micros(week_start("received_at"), col("ahead") * WEEK))
    snapshot_key = ["market", "as_of"]
    active_homes = materialize(
        latest_per_home(weekly_offers, "as_of").select(*snapshot_key, "price")
    )
    featured_counts = active_homes.groupBy(*snapshot_key).agg(
        count_if(col("price") >= MIN_FEATURED_PRICE).alias("featured_homes")
    )
    medians = exact_median(active_homes, snapshot_key, "price", "median_price")
    return medians.join(featured_counts, snapshot_key).selectExpr(
        *snapshot_key, "count AS homes", "median_price", "featured_homes"
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate asking-price quantiles per market and overall, to show where the featured-home threshold falls."""
    inputs = Inputs(spark, data_dir)
    homes = with_zip_market(
        filter_for_sale(inputs["home_listings"]).filter("price > 0"),
        inputs["zip_areas"],
    )
    quantiles = percentile_approx(
        "price", [pct / 100 for pct in PERCENTILES], QUANTILE_ACCURACY
    )
    by_percentile = explode(map_from_arrays(lit(list(PERCENTILES)), "prices")).alias(
        "pct", "price"
    )
    market_stats = homes.rollup("market").agg(
        count("*").alias("homes"), quantiles.alias("prices")
    )
    return market_stats.select("market", "homes", by_percentile).select(
        "market", "pct", "homes", "price"
    )
