"""Display formatting for cards, markers and badges."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    concat_ws,
    floor,
    format_number,
    greatest,
    least,
    lit,
    repeat,
    signum,
    when,
)

from hearthmap.functions import as_column
from hearthmap.functions.numbers import MAX_RATING, non_zero

SEPARATOR = " · "
FULL_STAR = "★"
EMPTY_STAR = "☆"

# Number format that shows only as many decimal places as the value needs.
COMPACT_NUMBER_FORMAT = "0." + "#" * 20


def format_one_decimal(number: Column | str) -> Column:
    """Format a number to one decimal place, rounding its exact binary value half away from zero.

    Spark's formatter rounds half to even. The only exact ties in binary are odd multiples of 0.25,
    so these are shifted slightly away from zero first.
    """
    number = as_column(number)
    tie_adjustment = when(F.abs(number) % 0.5 == 0.25, signum(number) * 0.01).otherwise(
        0.0
    )
    return _format_number(number + tie_adjustment, "0.0")


def star_rating(rating: Column | str) -> Column:
    """Format a rating like '4.5 ★★★★☆'; null if it is null, 0 or not finite."""
    rating = as_column(rating)
    num_full_stars = greatest(lit(0), least(rating, lit(MAX_RATING))).cast("int")
    stars = concat(
        repeat(lit(FULL_STAR), num_full_stars),
        repeat(lit(EMPTY_STAR), MAX_RATING - num_full_stars),
    )
    return when(
        (rating != 0) & (F.abs(rating) < float("inf")),
        concat_ws(" ", format_one_decimal(rating), stars),
    )


def dollars(price: Column | str) -> Column:
    """Format a price like '$1,250,000'; an empty string if it is missing or 0."""
    return coalesce(concat(lit("$"), format_number(non_zero(price), 0)), lit(""))


def home_facts(beds: Column | str, baths: Column | str, sqft: Column | str) -> Column:
    """A line such as '4 bd · 2.5 ba · 3,120 sqft', without the parts that are unknown."""
    return concat_ws(
        SEPARATOR,
        format_with_unit(non_zero(beds), "bd"),
        format_with_unit(_format_number(non_zero(baths), COMPACT_NUMBER_FORMAT), "ba"),
        format_with_unit(format_number(non_zero(sqft), 0), "sqft"),
    )


def format_with_unit(amount: Column | str, unit: str) -> Column:
    """Append the unit to the amount; null if the amount is null."""
    return concat(as_column(amount).cast("string"), lit(f" {unit}"))


def short_count(count: Column | str) -> Column:
    """Abbreviate a count to fit a cluster marker: '999', '1.2k' or '12k'. Rounds half up."""
    count = as_column(count)
    thousands = when(count < 10_000, floor((count + 50) / 100) / 10).otherwise(
        floor((count + 500) / 1000)
    )
    return when(count < 1000, count.cast("string")).otherwise(
        concat(_format_number(thousands, "0.#"), lit("k"))
    )


def _format_number(number: Column, pattern: str) -> Column:
    return call_function("format_number", number, lit(pattern))
