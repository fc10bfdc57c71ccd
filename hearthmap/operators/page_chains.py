"""Follow pagination tokens from a query's first page to its last."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    col,
    collect_list,
    element_at,
    lit,
    map_contains_key,
    map_from_entries,
    map_keys,
    posexplode,
    struct,
    try_element_at,
    when,
)

from hearthmap.operators.joins import lookup
from hearthmap.operators.skew import split_by_group_size
from hearthmap.scratch import materialize

# Sentinel token for a query's first page.
FIRST_TOKEN = ""

# Maximum number of pages per query to traverse within a single row.
MAX_PAGES_PER_ROW = 500


def number_pages(
    links: DataFrame, max_pages_per_row: int = MAX_PAGES_PER_ROW
) -> DataFrame:
    """Return ``q``, ``token`` and a 1-based ``page_no`` for the pages reachable from each query's first page.

    ``links`` has one row per (``q``, ``token``) with its ``next_token``. A chain ends at a null
    token, a missing page or a cycle.
    """
    short_chains, long_chains = split_by_group_size(
        links.select("q", "token", "next_token"), ["q"], max_pages_per_row
    )
    numbered = _number_by_traversal(short_chains)
    return (
        numbered
        if long_chains is None
        else numbered.unionByName(_number_by_pointer_doubling(long_chains))
    )


def _number_by_traversal(links: DataFrame) -> DataFrame:
    def extend_path(path: Column, _: Column) -> Column:
        next_token = try_element_at("links", element_at(path, -1))
        has_next = map_contains_key("links", next_token) & ~array_contains(
            path, next_token
        )
        return when(has_next, array_append(path, next_token)).otherwise(path)

    path = aggregate(map_keys("links"), array(lit(FIRST_TOKEN)), extend_path)
    return (
        links.groupBy("q")
        .agg(
            map_from_entries(collect_list(struct("token", "next_token"))).alias("links")
        )
        .filter(map_contains_key("links", FIRST_TOKEN))
        .select("q", posexplode(path).alias("pos", "token"))
        .selectExpr("q", "token", "pos + 1 AS page_no")
    )


def _number_by_pointer_doubling(links: DataFrame) -> DataFrame:
    """Number pages by pointer doubling: each iteration doubles the resolved prefix of every chain."""
    page_key = ["q", "token"]
    reached = links.filter(col("token") == FIRST_TOKEN).selectExpr(
        *page_key, "1 AS page_no"
    )
    jumps = links.filter("next_token IS NOT NULL")
    stride = 1
    previous_count = 0
    while (reached_count := reached.count()) > previous_count:
        next_pages = lookup(reached, jumps, page_key).selectExpr(
            "q", "next_token", f"page_no + {stride}"
        )
        reached = materialize(
            reached.union(next_pages)
            .groupBy(*page_key)
            .agg(F.min("page_no").alias("page_no"))
        )
        first_hops = jumps.selectExpr("q", "token AS origin", "next_token AS token")
        jumps = materialize(
            lookup(first_hops, jumps, page_key).selectExpr(
                "q", "origin AS token", "next_token"
            )
        )
        stride, previous_count = 2 * stride, reached_count
    return lookup(reached, links, page_key, "left_semi")
