"""Skew handling: separate groups that fit in one task from those that must be distributed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hearthmap.operators.joins import lookup
from hearthmap.scratch import materialize


def split_by_group_size(
    rows: DataFrame, keys: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into groups with at most ``max_rows`` rows and larger groups (None if there are none)."""
    skewed_keys = (
        rows.groupBy(*keys).count().filter(f"count > {max_rows}").drop("count")
    )
    if skewed_keys.isEmpty():
        return rows, None
    skewed_keys = materialize(skewed_keys)
    return (
        lookup(rows, skewed_keys, keys, "left_anti", nulls_match=True),
        materialize(lookup(rows, skewed_keys, keys, "left_semi", nulls_match=True)),
    )
