"""Summary statistics and category coverage gaps per zip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, count_distinct, explode, expr, lit

from hearthmap.functions.geo import is_located
from hearthmap.functions.numbers import valid_rating_or_null
from hearthmap.functions.text import non_empty
from hearthmap.operators.directory import SEARCH_KEY, build_ingest_searches
from hearthmap.operators.joins import lookup
from hearthmap.operators.keys import filter_new_keys
from hearthmap.operators.listings import filter_for_sale
from hearthmap.operators.markets import filter_zip_scope, mapped_zips
from hearthmap.operators.medians import exact_median
from hearthmap.operators.nearby import nearest
from hearthmap.operators.places import filter_well_rated_places
from hearthmap.scratch import materialize
from hearthmap.sources.inputs import Inputs


def zip_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate places and homes for sale per mapped zip, per market and overall.

    ``businesses`` is a distinct count of directory URLs, so it is not additive across rollup levels.
    """
    inputs = Inputs(spark, data_dir)
    zip_areas = inputs["zip_areas"]
    group_cols = ["market", "zip"]
    places = _expand_rollup_levels(filter_zip_scope(inputs["places"], zip_areas))
    homes = _expand_rollup_levels(
        filter_zip_scope(filter_for_sale(inputs["home_listings"]), zip_areas)
    )
    summaries = [
        places.groupBy(*group_cols).agg(
            count("*").alias("place_count"),
            count_distinct(non_empty("yelp_url")).alias("businesses"),
            avg(valid_rating_or_null("rating")).alias("mean_rating"),
        ),
        homes.groupBy(*group_cols).agg(count("*").alias("active_homes")),
        exact_median(
            homes.filter("price > 0"), group_cols, "price", "median_price"
        ).drop("count"),
    ]

    grand_total_row = spark.sql("SELECT NULL AS market, NULL AS zip")
    profiles = (
        _expand_rollup_levels(mapped_zips(zip_areas))
        .select(group_cols)
        .union(grand_total_row)
        .distinct()
    )
    for summary in summaries:
        profiles = lookup(profiles, summary, group_cols, "left", nulls_match=True)
    level_sql = "CASE WHEN market IS NULL THEN 'all' WHEN zip IS NULL THEN 'market' ELSE 'zip' END AS level"
    return profiles.fillna(0, ["place_count", "businesses", "active_homes"]).selectExpr(
        level_sql, "*"
    )


def _expand_rollup_levels(rows: DataFrame) -> DataFrame:
    """Replicate each row per rollup level: zip, market (null zip) and grand total (null market and zip)."""
    exploded = rows.withColumn("depth", explode(lit([0, 1, 2])))
    return exploded.withColumns(
        {
            "market": expr("if(depth > 0, market, NULL)"),
            "zip": expr("if(depth > 1, zip, NULL)"),
        }
    )


def category_gaps(
    spark: SparkSession, data_dir: str, radius_m: int = 25_000
) -> DataFrame:
    """Find mapped zips with no well-rated place in a category, with the nearest alternative and active home count."""
    inputs = Inputs(spark, data_dir)
    category_groups = inputs["category_groups"]
    well_rated_places = filter_well_rated_places(inputs["places"], category_groups)
    gaps = materialize(
        filter_new_keys(
            build_ingest_searches(inputs["zip_areas"], category_groups, "lat", "lng"),
            well_rated_places,
            SEARCH_KEY,
        )
    )
    alternatives = nearest(
        gaps,
        well_rated_places.filter(is_located()),
        SEARCH_KEY,
        "id",
        radius_m,
        on=["category"],
    )
    home_counts = filter_for_sale(inputs["home_listings"]).groupBy("zip").count()
    return (
        gaps.join(
            alternatives.select(*SEARCH_KEY, "id", "distance_m"),
            list(SEARCH_KEY),
            "left",
        )
        .join(home_counts, "zip", "left")
        .selectExpr(
            "market",
            *SEARCH_KEY,
            "id AS nearest_place_id",
            "distance_m",
            "coalesce(count, 0) AS active_homes",
        )
    )
