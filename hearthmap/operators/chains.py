"""Infer chains from place names and flag the key chains that each market highlights."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, contains, expr, lit, lower, when

from hearthmap.operators.joins import (
    MAX_INLINE_ROWS,
    containing,
    collect_if_small,
    lookup,
)
from hearthmap.operators.ranking import first_per_key


def infer_chain(
    rows: DataFrame,
    chain_names: DataFrame,
    name_col: str = "name",
    inline_chains: int = MAX_INLINE_ROWS,
) -> DataFrame:
    """Add ``inferred_chain``: the first chain, in priority order, that is a case-insensitive substring of the name.

    A small chain list is inlined as an expression to avoid a shuffle. A large one is joined to the distinct names.
    """
    collected_chains = collect_if_small(
        chain_names.select("priority", "chain"), inline_chains
    )
    rows = rows.withColumn("_name", lower(name_col))
    if collected_chains is not None:
        match_exprs = [
            when(contains("_name", lower(lit(chain))), chain)
            for _, chain in sorted(collected_chains)
        ]
        return rows.withColumn(
            "inferred_chain", coalesce(*match_exprs, lit(None).cast("string"))
        ).drop("_name")

    terms = chain_names.selectExpr(
        "priority", "chain AS inferred_chain", "lower(chain) AS _term"
    )
    matches = containing(rows.select("_name").distinct(), terms, "_name", "_term")
    best_matches = first_per_key(
        matches, ["_name"], ["priority", "inferred_chain"]
    ).select("_name", "inferred_chain")
    return lookup(rows, best_matches, "_name", "left").drop("_name")


def flag_key_chains(places: DataFrame, flag_col: str = "is_key") -> DataFrame:
    """Flag places whose ``chain`` or ``name`` exactly matches an entry in the row's ``key_chains`` array."""
    is_key = expr(
        "array_contains(key_chains, chain) OR array_contains(key_chains, name)"
    )
    return places.withColumn(flag_col, coalesce(is_key, lit(False)))


def with_key_flag(
    places: DataFrame, markets: DataFrame, *market_cols: str
) -> DataFrame:
    """Join each place to its market, adding ``is_key`` and any extra ``market_cols``."""
    joined = lookup(
        places, markets.select("market", "key_chains", *market_cols), "market"
    )
    return flag_key_chains(joined).drop("key_chains")
