"""Repair common errors in zips and coordinates, validating coordinate repairs against the zip's center."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnull, struct, when

from hearthmap.functions.geo import ZIP_RADIUS_M, distance_m, is_located
from hearthmap.operators.joins import lookup

POSITION_COLUMNS = ("zip", "lat", "lng")
ZIP_DIGITS = 5

# Candidate (latitude, longitude) expressions for a stored point, in the order they are tried.
COORDINATE_VARIANTS = {
    "kept": ("lat", "lng"),
    "swapped": ("lng", "lat"),
    "lng_sign": ("lat", "(-lng)"),
    "lat_sign": ("(-lat)", "lng"),
}


def repair_positions(
    rows: DataFrame, zip_areas: DataFrame, radius_m: int = ZIP_RADIUS_M
) -> DataFrame:
    """Repair ``zip``, ``lat`` and ``lng``, and add their ``old`` values, ``zip_action`` and ``point_action``.

    A zip found in ``zip_areas`` is 'kept'. Any other is 'repaired' if it matches after stripping its suffix and spaces
    and restoring leading zeros; otherwise it is 'unknown' and the point is 'unchecked'. A point is set to the first of
    its ``COORDINATE_VARIANTS`` within ``radius_m`` of the zip's center, or left 'unrepaired' if there is none.
    """
    stripped_zip = "trim(substring_index(zip, '-', 1))"
    normalized_zip = expr(
        f"lpad({stripped_zip}, greatest(length({stripped_zip}), {ZIP_DIGITS}), '0')"
    )
    areas = zip_areas.select("zip", struct(*POSITION_COLUMNS))
    joined = lookup(rows, areas.toDF("zip", "_own"), "zip", "left").withColumn(
        "_mended", normalized_zip
    )
    joined = lookup(joined, areas.toDF("_mended", "_meant"), "_mended", "left")
    joined = joined.withColumns(
        {"_area": coalesce("_own", "_meant"), "old": struct(*POSITION_COLUMNS)}
    )

    def build_point(action: str, lat: str = "lat", lng: str = "lng") -> Column:
        return expr(f"named_struct('action', '{action}', 'lat', {lat}, 'lng', {lng})")

    point = when(isnull("_area"), build_point("unchecked"))
    for action, coords in COORDINATE_VARIANTS.items():
        is_valid = is_located(*coords) & (
            distance_m(*coords, "_area.lat", "_area.lng") <= radius_m
        )
        point = point.when(is_valid, build_point(action, *coords))
    output_cols = {
        "zip": coalesce("_area.zip", "zip"),
        "lat": col("_point.lat"),
        "lng": col("_point.lng"),
        "zip_action": expr("nvl2(_own, 'kept', nvl2(_meant, 'repaired', 'unknown'))"),
        "point_action": col("_point.action"),
    }
    repaired = joined.withColumn(
        "_point", point.otherwise(build_point("unrepaired"))
    ).withColumns(output_cols)
    return repaired.drop("_own", "_mended", "_meant", "_area", "_point")


def is_repaired() -> Column:
    """Return whether ``repair_positions`` changed a row."""
    return (col("zip_action") == "repaired") | col("point_action").isin(
        *COORDINATE_VARIANTS.keys() - {"kept"}
    )


def has_invalid_position() -> Column:
    """Return whether a row still lacks a known zip or coordinates near that zip's center."""
    return ~col("point_action").isin(*COORDINATE_VARIANTS)
