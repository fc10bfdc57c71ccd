"""Estimate home values from comparable sales and from a regression model."""

from __future__ import annotations

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    lit,
    log,
    log1p,
    percentile_approx,
    when,
)

from hearthmap.functions.geo import is_located
from hearthmap.functions.numbers import non_zero
from hearthmap.operators.joins import lookup
from hearthmap.operators.listings import filter_for_sale
from hearthmap.operators.medians import exact_median
from hearthmap.operators.nearby import nearest
from hearthmap.scratch import materialize
from hearthmap.sources.inputs import Inputs
from hearthmap.sources.tables import Outputs

# Grid cell sizes in degrees. Price levels are estimated for each grid in turn, and then per zip.
AREA_DEGREES = {"region": 0.5, "district": 0.05}

# Shrinkage strength: the parent area's price level has the weight of this many homes in the smaller area.
PRIOR_HOMES = 2

# Scale of the Cauchy loss: a log-price residual of this size gets half weight, and a data entry error almost none.
# The loss is minimized by iteratively reweighted least squares, with weights from the previous fit's residuals.
ERROR_SCALE = 0.25
REFIT_ITERATIONS = 2

# Baseline in dollars per square foot, used when there is no training data.
FALLBACK_PRICE_PER_SQFT = 300


def home_comparables(
    spark: SparkSession, data_dir: str, comparables: int = 5, radius_m: int = 2000
) -> DataFrame:
    """Return the nearest sold homes of similar size for each home for sale, with the price each implies.

    A comparable's square footage must be within 20% of that of the home for sale.
    """
    listings = (
        Inputs(spark, data_dir)["home_listings"]
        .filter(is_located())
        .filter("price > 0 AND sqft > 0")
    )
    homes = filter_for_sale(listings).selectExpr(
        "listing_id", "bigint(sqft) AS own_sqft", "lat", "lng"
    )
    sold = listings.filter("mls_status = 'sold'").withColumnRenamed(
        "listing_id", "comparable_id"
    )

    def is_similar_size(candidate: Column) -> Column:
        return 5 * F.abs(candidate["sqft"] - col("own_sqft")) <= col("own_sqft")

    # Same-size units in one building share their comparables, so deduplicate them before the search.
    query_key = ["lat", "lng", "own_sqft"]
    query_points = homes.select(query_key).distinct()
    neighbors = nearest(
        query_points,
        sold,
        query_key,
        "comparable_id",
        radius_m,
        comparables,
        traits=["sqft"],
        accept=is_similar_size,
    )
    priced_neighbors = lookup(
        neighbors,
        sold.select("comparable_id", "price", "sqft"),
        "comparable_id",
        "left",
    )
    return lookup(homes, priced_neighbors, query_key).selectExpr(
        "listing_id",
        "rank",
        "comparable_id",
        "distance_m",
        "price / sqft * own_sqft AS implied_price",
    )


def estimate_home_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout_one_in: int = 5,
) -> DataFrame:
    """Train a price model on size, room counts and location, and predict prices for unpriced listings.

    The model starts from the local price per square foot and adjusts it with a regression on size and
    room counts. Priced listings whose id is a multiple of ``holdout_one_in`` are held out from training
    and also scored. Writes the tables ``price_estimates`` and ``price_estimate_error``.
    """
    outputs = Outputs(spark, output_dir)
    role_expr = (
        "CASE WHEN price IS NULL OR price <= 0 THEN 'unpriced' "
        f"WHEN listing_id % {holdout_one_in} = 0 THEN 'holdout' ELSE 'training' END"
    )
    grid_cells = {
        area: when(
            is_located(),
            expr(f"xxhash64(floor(lat / {degrees}D), floor(lng / {degrees}D))"),
        )
        for area, degrees in AREA_DEGREES.items()
    }
    listings = (
        Inputs(spark, data_dir)["home_listings"]
        .filter("sqft > 0")
        .withColumns({"role": expr(role_expr), **grid_cells})
    )
    listings = listings.withColumn(
        "observed", expr("if(role = 'training', ln(price / sqft), NULL)")
    )

    predictions = _with_size_correction(_with_area_level(listings)).filter(
        "role != 'training'"
    )
    estimates = outputs.table("price_estimates").replace(
        predictions.selectExpr(
            "listing_id",
            "role",
            "price",
            "exp(level + correction) * sqft AS estimated_price",
        )
    )
    errors = estimates.filter("role = 'holdout'").selectExpr(
        "role", "abs(estimated_price - price) / price AS error"
    )
    outputs.table("price_estimate_error").replace(
        exact_median(errors, ["role"], "error", "median_relative_error")
    )
    return estimates


def _with_area_level(listings: DataFrame) -> DataFrame:
    """Add ``level``, the median log price per square foot, smoothed hierarchically from global down to zip level."""
    training_rows = listings.filter("observed IS NOT NULL")
    approx_median = percentile_approx("observed", 0.5)
    global_level = coalesce(
        training_rows.agg(approx_median).scalar(),
        lit(math.log(FALLBACK_PRICE_PER_SQFT)),
    )
    listings = listings.withColumn("level", global_level)
    for area in (*AREA_DEGREES, "zip"):
        area_stats = training_rows.groupBy(area).agg(
            approx_median.alias("local"), count("*").alias("homes")
        )
        smoothed_level = expr(
            f"coalesce((homes * local + {PRIOR_HOMES} * level) / (homes + {PRIOR_HOMES}), level)"
        )
        listings = (
            lookup(listings, area_stats, area, "left")
            .withColumn("level", smoothed_level)
            .drop("local", "homes")
        )
    return listings


def _with_size_correction(listings: DataFrame) -> DataFrame:
    """Add ``correction``, the log-price residual from the area's level as predicted from size and room counts."""
    features = [log("sqft")]
    for room_count in map(non_zero, ("beds", "baths")):
        is_valid = coalesce((room_count > 0) & (room_count < math.inf), lit(False))
        features += [
            when(is_valid, log1p(log1p(room_count))).otherwise(0.0),
            is_valid.cast("double"),
        ]
    listings = materialize(
        listings.select(
            "listing_id",
            "role",
            "price",
            "sqft",
            "level",
            "observed",
            array(*features).alias("traits"),
        )
    ).withColumns(
        {"features": array_to_vector(col("traits")), "label": expr("observed - level")}
    )

    has_label = col("label").isNotNull()
    predictions = listings.withColumn("correction", lit(0.0))
    if listings.filter(has_label).isEmpty():
        return predictions
    estimator = LinearRegression(
        solver="normal", regParam=0.001, weightCol="weight", predictionCol="correction"
    )
    weight = 1 / (1 + F.pow(expr("label - correction") / ERROR_SCALE, 2))
    for _ in range(REFIT_ITERATIONS):
        training_rows = predictions.filter(has_label).select(
            "features", "label", weight.alias("weight")
        )
        predictions = estimator.fit(training_rows).transform(listings)
    return predictions
