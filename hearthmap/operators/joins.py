"""Skew-tolerant joins.

A join side is broadcast only when it is known to be small, and shuffled otherwise. The choice is mostly
left to Spark, which compares file and shuffle sizes with the session's broadcast threshold.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    concat,
    contains,
    explode,
    expr,
    from_json,
    inline,
    left,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from hearthmap.functions.text import grams
from hearthmap.scratch import materialize
from hearthmap.session import task_count

# Maximum number of rows to inline into a query plan as a literal.
MAX_INLINE_ROWS = 256

# Maximum measured size to broadcast, and the estimated size of a row excluding its strings.
BROADCAST_BYTES = 48 * 2**20
ESTIMATED_ROW_BYTES = 64

# Terms are joined on a prefix (anchor): the long length if the term is long enough, else at most the short length.
LONG_ANCHOR_LENGTH = 12
SHORT_ANCHOR_LENGTH = 3


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``rows`` with a ``table`` that has few rows per key, in a way that lets Spark split hot keys.

    Adaptive query execution splits a skewed join only if its shuffles are not shared with an
    upstream or downstream aggregation. Null-safe equality ensures this, because it partitions
    by derived expressions rather than the bare join keys.
    """
    keys = [on] if isinstance(on, str) else list(on)
    right_keys = {key: f"_their_{key}" for key in keys}
    if not nulls_match:
        table = table.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    condition = expr(
        " AND ".join(f"{key} <=> {right_key}" for key, right_key in right_keys.items())
    )
    return rows.join(table.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def with_join_hint(table: DataFrame, measured_bytes: int | None) -> DataFrame:
    """Hint a broadcast join if the measured size is small enough, and a sort-merge join otherwise.

    Intended for joins with exploded rows, where Spark's size estimate reflects the data before the explode.
    """
    return table.hint(
        "broadcast" if (measured_bytes or 0) <= BROADCAST_BYTES else "merge"
    )


def collect_if_small(
    table: DataFrame, limit: int = MAX_INLINE_ROWS
) -> list[Row] | None:
    """Collect all rows of ``table``, or return None if it has more than ``limit``."""
    rows = table.take(limit + 1)
    return rows if len(rows) <= limit else None


def cross_join_options(rows: DataFrame, options: DataFrame) -> DataFrame:
    """Cross join ``rows`` with a table of options, such as the categories.

    A small table is inlined as a literal and a larger one is passed as a scalar subquery; neither needs a
    shuffle. A table above the broadcast limit is split into chunks, and the rows are replicated to each chunk.
    """
    collected = collect_if_small(options)
    if collected is None:
        size = options.agg(
            F.sum(octet_length(to_json(struct(*options.columns))) + ESTIMATED_ROW_BYTES)
        ).first()[0]
        if size > BROADCAST_BYTES:
            return _cross_join_in_chunks(
                rows,
                options,
                max(size // BROADCAST_BYTES + 1, task_count(rows.sparkSession)),
            )
        entries = options.agg(collect_list(struct(*options.columns))).scalar()
    else:
        entries = from_json(
            lit(json.dumps([row.asDict() for row in collected])),
            ArrayType(options.schema),
        )
    return (
        rows.withColumn("_entries", entries)
        .select("*", inline("_entries"))
        .drop("_entries")
    )


def _cross_join_in_chunks(
    rows: DataFrame, options: DataFrame, num_chunks: int
) -> DataFrame:
    chunked = options.withColumn(
        "_part", pmod(F.hash(*options.columns), lit(num_chunks))
    )
    replicated = rows.withColumn(
        "_part", explode(sequence(lit(0), lit(num_chunks - 1)))
    )
    return lookup(replicated, chunked.hint("merge"), "_part").drop("_part")


def semi_join_on_column(
    rows: DataFrame, other: DataFrame, column: str, inline_limit: int = MAX_INLINE_ROWS
) -> DataFrame:
    """Keep the rows whose ``column`` value occurs in ``other``. A small value set is pushed down as an IN filter."""
    values = other.select(column).distinct()
    collected = collect_if_small(values, inline_limit)
    if collected is None:
        return lookup(rows, materialize(values), column, "left_semi")
    return rows.filter(col(column).isin([value for (value,) in collected]))


def containing(
    rows: DataFrame, terms: DataFrame, text: str, term: str, on: Sequence[str] = ()
) -> DataFrame:
    """Join each row with the ``terms`` that are substrings of its text and match it on the ``on`` columns.

    Candidate pairs come from matching the text's n-grams to term prefixes, which makes this an equi-join.
    """
    anchor = left(
        term,
        when(F.length(term) >= LONG_ANCHOR_LENGTH, LONG_ANCHOR_LENGTH).otherwise(
            SHORT_ANCHOR_LENGTH
        ),
    )
    anchored = terms.filter(f"{term} IS NOT NULL").withColumn("_anchor", anchor)
    lengths, size = anchored.agg(
        collect_set(F.length("_anchor")),
        F.sum(octet_length(term) + ESTIMATED_ROW_BYTES),
    ).first()
    ngrams = concat(
        *(grams(text, length) for length in sorted(lengths) or [SHORT_ANCHOR_LENGTH])
    )
    pairs = lookup(
        rows.withColumn("_anchor", explode(ngrams)),
        with_join_hint(anchored, size),
        [*on, "_anchor"],
    )
    return pairs.filter(contains(text, term)).drop("_anchor")


def repartition_across_cores(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by ``keys`` before compute-heavy work, for which Spark's size-based planning creates too few tasks."""
    return rows.repartition(task_count(rows.sparkSession), *keys)
