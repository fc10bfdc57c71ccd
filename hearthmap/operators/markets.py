"""Derive each row's market from its zip, since a stored ``market`` may be stale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from hearthmap.operators.joins import lookup


def mapped_zips(zip_areas: DataFrame) -> DataFrame:
    """Return the zips that are ingested, refreshed and displayed. The rest are only used for the market backfill."""
    return zip_areas.filter("mapped")


def with_zip_market(
    rows: DataFrame, zip_areas: DataFrame, *extra_cols: str
) -> DataFrame:
    """Inner join to ``zip_areas`` on zip, taking ``market`` and any ``extra_cols`` from it."""
    return lookup(
        rows.drop("market", *extra_cols),
        zip_areas.select("zip", "market", *extra_cols),
        "zip",
    )


def filter_zip_scope(
    rows: DataFrame, zip_areas: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return the rows in a mapped zip, with that zip's ``market`` and any ``extra_cols``."""
    return with_zip_market(rows, mapped_zips(zip_areas), *extra_cols)


def backfill_market(rows: DataFrame, zip_areas: DataFrame) -> DataFrame:
    """Overwrite ``market`` from ``zip_areas`` where the zip matches; unmatched rows keep their value."""
    joined = lookup(
        rows, zip_areas.selectExpr("zip", "market AS zip_market"), "zip", "left"
    )
    return joined.withColumn("market", coalesce("zip_market", "market")).drop(
        "zip_market"
    )
