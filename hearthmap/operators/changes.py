"""Change detection using per-group digests, without shuffling or comparing the rows themselves."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    count,
    expr,
    isnull,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import AtomicType


def group_digests(rows: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Compute an order-independent ``digest`` per group that reflects all column values and duplicate rows.

    The digest is a sum of hashes, so partial aggregation reduces any group to one row per task before the shuffle.
    """
    # xxhash64 skips nulls, so also hash each column's null flag and serialize nested values as JSON.
    atomic_cols = {
        field.name for field in rows.schema if isinstance(field.dataType, AtomicType)
    }
    hash_inputs = (
        name if name in atomic_cols else to_json(struct(name)) for name in rows.columns
    )
    hash_sum = F.sum(
        xxhash64(*hash_inputs, *map(isnull, rows.columns)).cast("decimal(28)")
    )
    return rows.groupBy(*keys).agg(concat_ws(":", count("*"), hash_sum).alias("digest"))


def changed_groups(old_digests: DataFrame, new_digests: DataFrame) -> DataFrame:
    """Return the keys whose digests differ or that appear in only one input. Key comparison is null-safe."""
    grouped = old_digests.unionByName(new_digests).groupBy(
        old_digests.drop("digest").columns
    )
    return (
        grouped.agg(expr("count(*) = 1 OR min(digest) != max(digest) AS _changed"))
        .filter("_changed")
        .drop("_changed")
    )
