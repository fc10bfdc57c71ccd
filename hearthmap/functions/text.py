"""Text cleaning, normalization and tokenization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat_ws,
    isnotnull,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    transform,
    trim,
    when,
)

from hearthmap.functions import as_column

WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def non_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def is_filled(text: Column | str) -> Column:
    """Check that the text is neither null nor empty. Never returns null."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def default_if_empty(text: Column | str, default: str) -> Column:
    """Replace null or empty text with ``default``."""
    return coalesce(non_empty(text), lit(default))


def concat_non_empty(separator: str, *parts: Column | str) -> Column:
    """Concatenate the parts with ``separator``, skipping null and empty values."""
    return concat_ws(separator, *map(non_empty, parts))


def match_key(text: Column | str) -> Column:
    """Normalize a name or address for matching: collapse repeated spaces, trim and lowercase."""
    return lower(trim(regexp_replace(text, " {2,}", " ")))


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase alphanumeric words, preserving their order.

    Tokenization comes first because lowercasing can expand a letter into a letter and a combining mark.
    """
    return transform(
        regexp_extract_all(text, lit(WORD_PATTERN), 0), lambda word: lower(word)
    )


def grams(text: Column | str, n: int) -> Column:
    """Return the distinct character n-grams of ``n`` code points; an empty array if the text is shorter."""
    if n == 0:
        return when(isnotnull(text), lit([""]))
    return array_distinct(regexp_extract_all(text, lit(f"(?s)(?=(.{{{n}}}))."), 1))
