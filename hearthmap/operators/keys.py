"""Unique key constraints and surrogate ids. As in SQL, a key containing a null never conflicts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

from hearthmap.operators.joins import lookup
from hearthmap.operators.ranking import first_per_key

# Number of hash buckets in which new ids are assigned independently.
ID_BUCKETS = 65_536


class DuplicateKeyError(ValueError):
    """Raised when a table violates a unique key constraint."""


def is_key_complete(key: Sequence[str]) -> Column:
    """Return whether all key columns are non-null."""
    return expr(" AND ".join(f"{column} IS NOT NULL" for column in key))


def unique_key_violations(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the duplicated keys with their ``row_count``, ``min_id`` and ``max_id``."""
    return (
        rows.filter(is_key_complete(key))
        .groupBy(*key)
        .agg(
            count("*").alias("row_count"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
        .filter("row_count > 1")
    )


def require_unique(rows: DataFrame, key: Sequence[str]) -> None:
    """Raise ``DuplicateKeyError`` unless the key is unique."""
    violation = unique_key_violations(rows, key).first()
    if violation:
        raise DuplicateKeyError(
            f"({', '.join(key)}) is not unique, for example {violation}"
        )


def find_duplicate_rows(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows that share their key with a lower id, adding the key's lowest id as ``kept_id``."""
    canonical_ids = unique_key_violations(rows, key).selectExpr(
        *key, "min_id AS kept_id"
    )
    return lookup(rows, canonical_ids, key).filter("id != kept_id")


def filter_new_keys(
    batch: DataFrame, target: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of ``batch`` whose key is not in ``target``."""
    return lookup(batch, target.select(*key).distinct(), key, "left_anti")


def insert_ignore_duplicates(
    target: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    scope: DataFrame | None = None,
    max_id: int | None = None,
) -> DataFrame:
    """Return the rows of ``batch`` to insert into ``target``, each with a new ``id``. Existing rows are never updated.

    ``scope`` may list the batch's values for part of the key, so that only matching target keys are shuffled.
    New ids are greater than ``max_id``, which defaults to the current maximum id in ``target``.
    """
    existing = (
        target
        if scope is None
        else lookup(target, scope.distinct(), scope.columns, "left_semi")
    )
    max_id = highest_id(target) if max_id is None else max_id
    return with_new_ids(
        first_claims(existing, batch, key, order_by), "id", max_id, [*key, *order_by]
    )


def first_claims(
    target: DataFrame, batch: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row by ``order_by`` for each key of ``batch`` that is not in ``target``.

    ``key`` and ``order_by`` together must uniquely identify the batch's rows. Existing keys are ranked ahead
    of the batch rows, so one shuffle deduplicates both within the batch and against the target.
    """
    null_key_discriminators = {
        f"_own_{column}": when(~is_key_complete(key), col(column))
        for column in order_by
    }
    existing_keys = target.filter(is_key_complete(key)).select(
        *key, lit(True).alias("_stored")
    )
    candidates = batch.withColumns(null_key_discriminators).unionByName(
        existing_keys, allowMissingColumns=True
    )
    deduplicated = first_per_key(
        candidates, [*key, *null_key_discriminators], [desc("_stored"), *order_by]
    )
    return deduplicated.filter("_stored IS NULL").select(batch.columns)


def highest_id(rows: DataFrame, id_column: str = "id") -> int:
    """Return the maximum id, or 0 if there is none."""
    return rows.agg(F.max(id_column)).first()[0] or 0


def with_new_ids(
    rows: DataFrame, id_column: str, max_id: int, unique_key: Sequence[str]
) -> DataFrame:
    """Assign each row a unique id greater than ``max_id``.

    ``unique_key`` must uniquely identify the rows. It determines a row's hash bucket and its offset in
    that bucket, so the ids are deterministic regardless of partitioning and task retries.
    """
    offset = (
        row_number()
        .over(Window.partitionBy("_lane").orderBy(*unique_key))
        .cast("bigint")
        - 1
    )
    return (
        rows.withColumn("_lane", pmod(xxhash64(*unique_key), lit(ID_BUCKETS)))
        .withColumn(id_column, offset * ID_BUCKETS + col("_lane") + (max_id + 1))
        .drop("_lane")
    )
