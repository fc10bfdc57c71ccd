"""Numeric parsing and rating validation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import isnan, lit, nanvl, regexp_extract, when

from hearthmap.functions import as_column

# Ratings use a five-point scale; a business needs at least four to be listed.
MIN_RATING = 4.0
MAX_RATING = 5

NUMBER_PATTERN = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def leading_number(text: Column | str) -> Column:
    """Parse the number at the start of the text ('4.5abc' gives 4.5); null if there is none."""
    return regexp_extract(text, rf"\A\s*({NUMBER_PATTERN})", 1).try_cast("double")


def decimal_number(text: Column | str) -> Column:
    """Parse the entire text as a double; null if it is not a number."""
    return regexp_extract(text, rf"\A\s*({NUMBER_PATTERN})\s*\z", 1).try_cast("double")


def whole_number(text: Column | str) -> Column:
    """Parse a string of ASCII digits as a bigint; null for any other text or on overflow."""
    return regexp_extract(text, r"\A([0-9]+)\z", 1).try_cast("bigint")


def nan_as_null(number: Column | str) -> Column:
    """Replace NaN with null."""
    return nanvl(number, lit(None))


def non_zero(number: Column | str) -> Column:
    """Replace 0 and NaN with null, since the sources use them to mean 'unknown'."""
    number = as_column(number)
    return when((number != 0) & ~isnan(number), number)


def rated_at_least(
    rating: Column | str, minimum: Column | float = MIN_RATING
) -> Column:
    """Check that the rating is at least ``minimum``. NaN fails, even though Spark orders it above all numbers."""
    rating = as_column(rating)
    return (rating >= minimum) & ~isnan(rating)


def valid_rating_or_null(rating: Column | str) -> Column:
    """Replace out-of-range ratings with null so that averages ignore them."""
    rating = as_column(rating)
    return when((rating > 0) & (rating <= MAX_RATING), rating)
