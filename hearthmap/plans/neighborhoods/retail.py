"""Business co-location and retail district detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, try_divide

from hearthmap.functions.geo import is_located
from hearthmap.operators.density import dbscan_clusters
from hearthmap.operators.joins import cross_join_options
from hearthmap.operators.nearby import any_within
from hearthmap.operators.places import filter_known_categories
from hearthmap.scratch import materialize
from hearthmap.sources.inputs import Inputs


def category_colocation(
    spark: SparkSession, data_dir: str, radius_m: int = 200
) -> DataFrame:
    """Measure co-location between business categories, to show which errands can be combined.

    For each ordered pair of categories, returns the share of the first one's sites with the other within ``radius_m``.
    A site is a distinct (category, lat, lng), regardless of how many places share it.
    """
    inputs = Inputs(spark, data_dir)
    categories = inputs["category_groups"].select("category")
    site_key = ["category", "lat", "lng"]
    pair_key = ["category", "other_category"]
    sites = materialize(
        filter_known_categories(inputs["places"].filter(is_located()), categories)
        .select(site_key)
        .distinct()
    )
    neighbors = any_within(
        sites,
        sites.withColumnRenamed(*pair_key),
        site_key,
        radius_m,
        per=["other_category"],
    )
    return (
        cross_join_options(categories, categories.withColumnRenamed(*pair_key))
        .filter("category != other_category")
        .join(
            sites.groupBy("category").agg(count("*").alias("sites")), "category", "left"
        )
        .join(
            neighbors.groupBy(pair_key).agg(count("*").alias("sites_with_neighbor")),
            pair_key,
            "left",
        )
        .fillna(0)
        .withColumn("neighbor_share", try_divide("sites_with_neighbor", "sites"))
    )


def retail_districts(
    spark: SparkSession, data_dir: str, radius_m: int = 100, min_sites: int = 5
) -> DataFrame:
    """Detect walkable shopping districts by clustering sites with DBSCAN.

    A site is a point with at least one place. Its ``role`` is 'core' if at least ``min_sites`` sites lie within
    the radius, 'border' if a core site does, and 'noise' otherwise.
    """
    located_places = Inputs(spark, data_dir)["places"].filter(is_located())
    sites = located_places.groupBy("lat", "lng").agg(
        F.min("id").alias("id"), count("*").alias("place_count")
    )
    districts = dbscan_clusters(sites, radius_m, min_sites)
    return districts.selectExpr(
        "id AS site_id", "role", "group_id AS district_id", "place_count"
    )
