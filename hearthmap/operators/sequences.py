"""Skew-tolerant window computations over ordered groups.

A plain window processes each group in a single task, which works for all but the largest groups.
Those are range-partitioned into blocks of roughly equal size instead. Windows then run within each
block, and one summary row per block carries state across block boundaries. Detecting large groups
takes an extra pass over the input, so inputs that are expensive to compute should be materialized
first. Pass ``task_rows=None`` to skip that pass when no group is known to be large.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lag,
    lead,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from hearthmap.operators.joins import lookup
from hearthmap.operators.skew import split_by_group_size
from hearthmap.scratch import materialize

# Maximum size of a group that is sorted in a single task.
MAX_ROWS_PER_TASK = 250_000


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
    task_rows: int | None = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Add ``previous``: a struct of ``order_by`` and ``value_cols`` from the group's preceding row, or null."""
    record = struct(*order_by, *value_cols)
    block_keys = [*keys, "_block"]

    def add_previous(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        return df.withColumn(
            "previous",
            lag(record).over(Window.partitionBy(*partition_cols).orderBy(*order_by)),
        )

    small_groups, blocks = _split_large_groups(rows, keys, order_by, task_rows)
    if blocks is None:
        return add_previous(small_groups, keys)
    boundary_records = (
        blocks.groupBy(block_keys)
        .agg(F.max(record).alias("_last"))
        .withColumn(
            "_handed_over",
            lag("_last").over(Window.partitionBy(*keys).orderBy("_block")),
        )
    )
    joined = lookup(
        add_previous(blocks, block_keys), boundary_records, block_keys, nulls_match=True
    )
    return add_previous(small_groups, keys).union(
        joined.select(*rows.columns, coalesce("previous", "_handed_over"))
    )


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
    task_rows: int | None = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Add one column per entry in ``amounts`` with its cumulative sum within the group, including the current row."""
    block_keys = [*keys, "_block"]

    def add_running_totals(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        running_window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return df.withColumns(
            {
                name: F.sum(amount).over(running_window)
                for name, amount in amounts.items()
            }
        )

    small_groups, blocks = _split_large_groups(rows, keys, order_by, task_rows)
    if blocks is None:
        return add_running_totals(small_groups, keys)
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        blocks.groupBy(block_keys)
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            *block_keys,
            struct(
                *(F.sum(name).over(preceding_window).alias(name) for name in amounts)
            ).alias("_offset"),
        )
    )
    joined = lookup(
        add_running_totals(blocks, block_keys), offsets, block_keys, nulls_match=True
    )
    total_exprs = (f"{name} + coalesce(_offset.{name}, 0)" for name in amounts)
    return add_running_totals(small_groups, keys).union(
        joined.selectExpr(*rows.columns, *total_exprs)
    )


def value_periods(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    task_rows: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Collapse each group's observations into validity periods of constant ``value_col`` (SCD Type 2).

    Values must be non-null and timestamps unique within a group. Returns ``keys``, ``version`` (1-based),
    ``value_col``, ``valid_from``, ``valid_to`` (null for the last period) and ``observations``.
    """
    block_keys = [*keys, "_block"]

    def build_periods(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        time_window = Window.partitionBy(*partition_cols).orderBy(time_col)
        is_changed = ~lag(value_col).over(time_window).eqNullSafe(col(value_col))
        return (
            df.withColumns(
                {"_changed": is_changed, "_next": lead(time_col).over(time_window)}
            )
            .withColumn("version", count_if("_changed").over(time_window).cast("int"))
            .groupBy(*partition_cols, "version", value_col)
            .agg(
                F.min(time_col).alias("valid_from"),
                max_by("_next", time_col).alias("valid_to"),
                count("*").alias("observations"),
            )
        )

    small_groups, blocks = _split_large_groups(
        rows.select(*keys, time_col, value_col), keys, [time_col], task_rows
    )
    if blocks is None:
        return build_periods(small_groups, keys)
    return build_periods(small_groups, keys).union(
        _merge_block_periods(
            materialize(build_periods(blocks, block_keys)), keys, value_col
        )
    )


def _merge_block_periods(
    block_periods: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Merge per-block periods into per-group periods.

    A block's first period extends the previous block's last period if both have the same value.
    """
    block_keys = [*keys, "_block"]
    block_window = Window.partitionBy(*keys).orderBy("_block")
    boundaries = (
        block_periods.groupBy(block_keys)
        .agg(
            count("*").alias("_pieces"),
            F.min("valid_from").alias("_start"),
            min_by(value_col, "version").alias("_first"),
            max_by(value_col, "version").alias("_last"),
        )
        .withColumn(
            "_continues",
            lag("_last").over(block_window).eqNullSafe(col("_first")).cast("int"),
        )
        .select(
            *block_keys,
            (
                F.sum(expr("_pieces - _continues")).over(block_window) - col("_pieces")
            ).alias("_offset"),
            lead("_start").over(block_window).alias("_next_start"),
        )
    )
    return (
        lookup(block_periods, boundaries, block_keys, nulls_match=True)
        .groupBy(*keys, expr("int(_offset + version)"), value_col)
        .agg(
            F.min("valid_from"),
            max_by(coalesce("valid_to", "_next_start"), "valid_from"),
            F.sum("observations"),
        )
    )


def _split_large_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    task_rows: int | None,
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of small groups and the rows of large groups with a ``_block`` id (None if there are none).

    Range boundaries are sampled, so the blocks are materialized to keep their assignment stable.
    """
    if task_rows is None:
        return rows, None
    small_groups, large_groups = split_by_group_size(rows, keys, task_rows)
    if large_groups is None:
        return small_groups, None
    return small_groups, materialize(
        large_groups.repartitionByRange(*keys, *order_by).withColumn(
            "_block", spark_partition_id()
        )
    )
