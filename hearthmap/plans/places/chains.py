"""Chain detection and statistics for places and the directory catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_distinct, lit, when

from hearthmap.functions.numbers import valid_rating_or_null
from hearthmap.functions.text import match_key, non_empty
from hearthmap.operators.chains import flag_key_chains, infer_chain
from hearthmap.operators.joins import lookup
from hearthmap.operators.markets import mapped_zips, with_zip_market
from hearthmap.scratch import materialize
from hearthmap.sources.inputs import Inputs

INDEPENDENT_LABEL = "(independent)"


def infer_place_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer chains from place names, and flag key chain places before and after the inference.

    ``was_key`` uses only the stored chain. ``is_key`` falls back to the inferred chain when none is stored.
    """
    inputs = Inputs(spark, data_dir)
    key_chains_by_zip = lookup(
        mapped_zips(inputs["zip_areas"]), inputs["markets"], "market"
    ).select("zip", "key_chains")
    places = lookup(
        infer_chain(inputs["places"], inputs["chain_names"]),
        key_chains_by_zip,
        "zip",
        "left",
    )
    backfilled = flag_key_chains(places, "was_key").withColumn(
        "chain", coalesce(non_empty("chain"), "inferred_chain")
    )
    return flag_key_chains(backfilled).select(
        "id", "inferred_chain", "was_key", "is_key"
    )


def chain_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each chain's presence and mean rating with the independent businesses of every market."""
    inputs = Inputs(spark, data_dir)
    businesses = infer_chain(
        with_zip_market(inputs["businesses"], inputs["zip_areas"]),
        inputs["chain_names"],
    )
    chain_stats = businesses.groupBy(
        "market", coalesce("inferred_chain", lit(INDEPENDENT_LABEL)).alias("chain")
    ).agg(
        count("*").alias("stores"),
        count_distinct("zip").alias("zips"),
        avg(valid_rating_or_null("rating")).alias("mean_rating"),
    )
    market_window = Window.partitionBy("market")
    rating = col("mean_rating")
    independents_rating = F.max(when(col("chain") == INDEPENDENT_LABEL, rating)).over(
        market_window
    )
    return chain_stats.select(
        "market",
        "chain",
        "stores",
        "zips",
        (col("stores") / F.sum("stores").over(market_window)).alias("market_share"),
        "mean_rating",
        (rating / independents_rating).alias("rating_ratio"),
    )


def discover_unlisted_chains(
    spark: SparkSession, data_dir: str, one_in: int = 1000, min_stores: int = 3
) -> DataFrame:
    """Find frequent business names that are missing from the chain list, with their exact store counts.

    A name is reported if it has at least ``min_stores`` stores and accounts for at least ``1 / one_in``
    of the businesses outside known chains.
    """
    inputs = Inputs(spark, data_dir)
    name_counts = (
        inputs["businesses"]
        .groupBy(match_key("name").alias("name_key"))
        .agg(count("*").alias("stores"))
    )
    names_with_chain = materialize(
        infer_chain(name_counts, inputs["chain_names"], "name_key")
    )
    unlisted = names_with_chain.filter(
        "name_key != '' AND inferred_chain IS NULL"
    ).drop("inferred_chain")
    total_stores = unlisted.agg(F.sum("stores")).scalar()
    return unlisted.filter(
        (col("stores") >= min_stores) & (col("stores") * one_in >= total_stores)
    )
