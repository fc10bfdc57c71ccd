"""Geospatial expressions: coordinates, distances and the Web Mercator projection."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    atan,
    degrees,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    pmod,
    radians,
    sinh,
    sqrt,
    tan,
    when,
)

from hearthmap.functions import as_column

EARTH_RADIUS_M = 6_371_000.0

# Up to this chord length, a three-term Taylor series gives the arcsine to full precision and is much faster.
MAX_SERIES_CHORD_M = 40_000

# Web Mercator's latitude limit, and the map width in pixels at zoom 0.
MAX_MAP_LATITUDE = 85.051129
BASE_MAP_SIZE_PX = 512

# A point farther than this from its ZIP code's center is considered outside that ZIP code.
ZIP_RADIUS_M = 50_000


def is_located(lat: str = "lat", lng: str = "lng") -> Column:
    """Check that both coordinates are in range and neither is null, NaN or 0. Never returns null."""
    return expr(
        f"{lat} IS NOT NULL AND {lat} >= -90 AND {lat} <= 90 AND {lat} != 0 AND "
        f"{lng} IS NOT NULL AND {lng} >= -180 AND {lng} <= 180 AND {lng} != 0"
    )


def position(lat: str = "lat", lng: str = "lng") -> Column:
    """Convert to Earth-centered ``(x, y, z)`` in meters, avoiding special cases at the antimeridian and poles."""
    parallel_radius = f"{EARTH_RADIUS_M}D * cos(radians({lat}))"
    return expr(
        f"struct({parallel_radius} * cos(radians({lng})) AS x, {parallel_radius} * sin(radians({lng})) AS y, "
        f"{EARTH_RADIUS_M}D * sin(radians({lat})) AS z)"
    )


def chord_distance(a: Column, b: Column) -> Column:
    """Return the Euclidean distance between two positions in meters, a lower bound on the great-circle distance."""
    dx, dy, dz = (a[axis] - b[axis] for axis in "xyz")
    return sqrt(dx * dx + dy * dy + dz * dz)


def chord_to_great_circle_m(chord_m: Column) -> Column:
    """Convert a chord length to great-circle distance, rounded to the nearest meter."""
    diameter = 2 * EARTH_RADIUS_M
    sine = chord_m * (1 / diameter)
    sine_squared = sine * sine
    series_approx = chord_m * (1 + sine_squared * (1 / 6 + sine_squared * (3 / 40)))
    arc_m = when(chord_m < MAX_SERIES_CHORD_M, series_approx).otherwise(
        asin(least(sine, lit(1.0))) * diameter
    )
    return floor(arc_m + 0.5)


def radius_to_chord_limit(radius_m: int) -> float:
    """Return the chord length below which the rounded great-circle distance is at most ``radius_m``."""
    diameter = 2 * EARTH_RADIUS_M
    return diameter * math.sin(min((radius_m + 0.5) / diameter, math.pi / 2))


def distance_m(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Return the haversine distance between two points, rounded to the nearest meter; null if any input is null."""
    haversine = (
        f"pow(sin(radians({lat_a} - {lat_b}) / 2), 2) + "
        f"cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lng_a} - {lng_b}) / 2), 2)"
    )
    has_coordinates = expr(f"{lat_a} + {lng_a} + {lat_b} + {lng_b} IS NOT NULL")
    return when(
        has_coordinates,
        expr(
            f"floor({2 * EARTH_RADIUS_M}D * asin(sqrt(least({haversine}, 1))) + 0.5D)"
        ),
    )


def lng_to_mercator_x(lng: Column | str = "lng") -> Column:
    """Project longitude to normalized Web Mercator x, from 0 (west) to 1 (east)."""
    return as_column(lng) / 360 + 0.5


def lat_to_mercator_y(lat: Column | str = "lat") -> Column:
    """Project latitude to normalized Web Mercator y, from 0 (north) to 1 (south)."""
    clamped_lat = greatest(lit(-MAX_MAP_LATITUDE), least(lit(MAX_MAP_LATITUDE), lat))
    return 0.5 - log(tan(radians(clamped_lat) / 2 + math.pi / 4)) / (2 * math.pi)


def mercator_x_to_lng(x: Column) -> Column:
    """Invert ``lng_to_mercator_x``, returning a longitude in [-180, 180). Out-of-range x values wrap around."""
    return pmod(x, lit(1.0)) * 360 - 180


def mercator_y_to_lat(y: Column) -> Column:
    """Invert ``lat_to_mercator_y``."""
    return degrees(atan(sinh((0.5 - y) * 2 * math.pi)))


def map_size_px(zoom: Column | int) -> Column:
    """Return the width of the world map in pixels at a zoom level."""
    return F.pow(2.0, zoom) * BASE_MAP_SIZE_PX


def tile_index(mercator_coord: Column, zoom: Column) -> Column:
    """Return the tile column or row that contains a normalized Web Mercator x or y coordinate."""
    tiles_per_axis = F.pow(2.0, zoom)
    return greatest(
        lit(0), floor(least(mercator_coord * tiles_per_axis, tiles_per_axis - 1))
    )
