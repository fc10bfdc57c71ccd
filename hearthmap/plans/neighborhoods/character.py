"""Similarity search and clustering of zips by their distribution of place categories."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, sort_array

from hearthmap.operators.joins import lookup
from hearthmap.operators.markets import filter_zip_scope
from hearthmap.operators.places import filter_known_categories
from hearthmap.operators.similar_vectors import find_most_similar
from hearthmap.scratch import materialize
from hearthmap.sources.inputs import Inputs

# With fewer places than this, a zip's category distribution is mostly noise.
MIN_PLACES = 20

# K-means can converge to a poor local optimum, so try up to this many seeds while unexplained variance is too high.
KMEANS_STARTS = 5
MAX_UNEXPLAINED_VARIANCE = 0.5


def similar_neighborhoods(
    spark: SparkSession, data_dir: str, top: int = 5, min_places: int = MIN_PLACES
) -> DataFrame:
    """Find each mapped zip's most similar zips in other markets, by cosine similarity of their category counts."""
    zip_vectors = _category_counts_by_zip(Inputs(spark, data_dir), min_places)
    similar_zips = find_most_similar(
        zip_vectors.selectExpr("zip AS id", "market AS group", "counts AS vector"), top
    )
    return similar_zips.selectExpr(
        "id AS zip", "similar_id AS similar_zip", "rank", "similarity"
    )


def neighborhood_types(
    spark: SparkSession, data_dir: str, num_types: int = 5, min_places: int = MIN_PLACES
) -> DataFrame:
    """Cluster mapped zips into types by k-means on their category shares, with each zip's distance to its centroid."""
    zip_vectors = materialize(
        _category_counts_by_zip(Inputs(spark, data_dir), min_places)
    )
    zip_vectors = zip_vectors.withColumn(
        "shares", expr("transform(counts, n -> n / place_count)")
    )
    if len(zip_vectors.select("shares").distinct().take(2)) < 2:
        return zip_vectors.selectExpr(
            "zip", "place_count", "0 AS type_id", "0D AS distance"
        )
    zip_vectors = zip_vectors.withColumn("features", array_to_vector(col("shares")))
    clustered = _fit_best_kmeans(zip_vectors, num_types).transform(zip_vectors)
    centroids = clustered.groupBy("type_id").agg(
        vector_to_array(Summarizer.mean(col("features"))).alias("mean")
    )
    distance_sql = "sqrt(aggregate(zip_with(shares, mean, (a, b) -> (a - b) * (a - b)), 0D, (a, b) -> a + b))"
    return lookup(clustered, centroids, "type_id").selectExpr(
        "zip", "place_count", "type_id", f"{distance_sql} AS distance"
    )


def _category_counts_by_zip(inputs: Inputs, min_places: int) -> DataFrame:
    """Return each mapped zip's place ``counts`` per category, ordered by category, and their sum as ``place_count``."""
    category_groups = inputs["category_groups"]
    return (
        filter_zip_scope(
            filter_known_categories(inputs["places"], category_groups),
            inputs["zip_areas"],
        )
        .groupBy("market", "zip", "category")
        .count()
        .groupBy("market", "zip")
        .agg(
            expr("map_from_entries(collect_list((category, count))) AS mix"),
            F.sum("count").alias("place_count"),
        )
        .filter(col("place_count") >= min_places)
        .withColumn(
            "categories",
            category_groups.agg(sort_array(collect_list("category"))).scalar(),
        )
        .selectExpr(
            "market",
            "zip",
            "transform(categories, name -> coalesce(mix[name], 0)) AS counts",
            "place_count",
        )
    )


def _fit_best_kmeans(zip_vectors: DataFrame, num_clusters: int) -> KMeansModel:
    variances, zip_count = zip_vectors.agg(
        Summarizer.variance(col("features")), count("*")
    ).first()
    acceptable_cost = (
        MAX_UNEXPLAINED_VARIANCE * variances.toArray().sum() * (zip_count - 1)
    )
    models = []
    for seed in range(KMEANS_STARTS):
        models.append(
            KMeans(k=num_clusters, seed=seed, predictionCol="type_id").fit(zip_vectors)
        )
        if models[-1].summary.trainingCost <= acceptable_cost:
            break
    return min(models, key=lambda model: model.summary.trainingCost)
