"""Greedy set cover within each group.

The greedy algorithm selects one set at a time, but it can be parallelized. Marginal gains never
increase, so a set that outranks every set it shares an uncovered item with is guaranteed to be
selected with its current gain. For large groups, each iteration selects all such sets at once until
the remainder fits in one task. Sorting the selections by gain restores the sequential order. A group
terminates early once the selections guaranteed to come first reach its target coverage.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, lit

from hearthmap.operators.joins import repartition_across_cores, lookup
from hearthmap.operators.ranking import first_per_key
from hearthmap.operators.sequences import with_running_totals
from hearthmap.operators.skew import split_by_group_size
from hearthmap.scratch import materialize
from hearthmap.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Maximum number of (set, item) pairs in a group that is solved in a single task.
MAX_MEMBERS_PER_TASK = 200_000


def greedy_cover(
    members: DataFrame,
    group_col: str,
    set_key: Sequence[str],
    item_col: str,
    percent: int,
    max_task_members: int = MAX_MEMBERS_PER_TASK,
) -> DataFrame:
    """Select sets by highest marginal gain until they cover ``percent`` of their group's items.

    ``members`` holds distinct (``group_col``, ``set_key``, ``item_col``) rows; ties go to the lowest
    ``set_key``. Returns ``group_col``, ``step``, ``set_key``, ``gained``, ``covered`` and ``total``.
    """
    set_cols = [group_col, *set_key]
    gain_order = [desc("gained"), *set_key]
    members = materialize(members.select(*set_cols, item_col))
    totals = materialize(
        members.groupBy(group_col).agg(count_distinct(item_col).alias("total"))
    )
    schema = members.selectExpr(*set_cols, "0L AS gained").schema

    selections = []
    confirmed_sets = members.sparkSession.createDataFrame([], schema)
    while True:
        small_groups, large_groups = split_by_group_size(
            members, [group_col], max_task_members
        )
        grouped = repartition_across_cores(
            lookup(small_groups, totals, group_col), group_col
        ).groupBy(group_col)
        selections.append(
            grouped.applyInPandas(
                lambda pdf: _lazy_greedy_cover(pdf, set_cols, item_col, percent), schema
            )
        )
        if large_groups is None:
            break
        gains = materialize(
            large_groups.groupBy(*set_cols).agg(count("*").alias("gained"))
        )
        large_groups = lookup(
            large_groups,
            _groups_at_target_coverage(
                confirmed_sets, gains, totals, group_col, percent
            ),
            group_col,
            "left_anti",
        )
        items_by_best_set = first_per_key(
            lookup(large_groups, gains, set_cols), [group_col, item_col], gain_order
        ).groupBy(*gains.columns)
        selections.append(
            materialize(items_by_best_set.count().where("count = gained").drop("count"))
        )
        confirmed_sets = confirmed_sets.union(selections[-1])
        covered = lookup(large_groups, selections[-1], set_cols, "left_semi")
        members = materialize(
            lookup(large_groups, covered, [group_col, item_col], "left_anti")
        )

    selected_sets = materialize(reduce(DataFrame.union, selections))
    steps = with_running_totals(
        selected_sets,
        [group_col],
        gain_order,
        {"step": lit(1), "covered": col("gained")},
    )
    return (
        lookup(steps, totals, group_col)
        .where(f"100 * (covered - gained) < {percent} * total")
        .selectExpr(
            group_col, "int(step) AS step", *set_key, "gained", "covered", "total"
        )
    )


def _groups_at_target_coverage(
    selected_sets: DataFrame,
    remaining_gains: DataFrame,
    totals: DataFrame,
    group_col: str,
    percent: int,
) -> DataFrame:
    """Return the groups whose target coverage is met by selected sets with a higher gain than any remaining set."""
    max_remaining_gain = remaining_gains.groupBy(group_col).agg(
        F.max("gained").alias("best_open")
    )
    leading_sets = (
        lookup(selected_sets, max_remaining_gain, group_col)
        .where("gained > best_open")
        .groupBy(group_col)
    )
    coverage = lookup(
        leading_sets.agg(F.sum("gained").alias("covered")), totals, group_col
    )
    return coverage.where(f"100 * covered >= {percent} * total").select(group_col)


def _lazy_greedy_cover(
    members: pd.DataFrame, set_cols: list[str], item_col: str, percent: int
) -> pd.DataFrame:
    """Solve one size-bounded group to its target coverage, recomputing a set's gain only at the top of the heap."""
    uncovered_by_set = defaultdict(set)
    for *set_id, item in members[[*set_cols, item_col]].itertuples(index=False):
        uncovered_by_set[tuple(set_id)].add(item)
    heap = sorted((-len(items), set_id) for set_id, items in uncovered_by_set.items())
    covered, selections = set(), []
    while heap and 100 * len(covered) < percent * members["total"].iloc[0]:
        neg_cached_gain, set_id = heapq.heappop(heap)
        items = uncovered_by_set[set_id] = uncovered_by_set[set_id] - covered
        if len(items) == -neg_cached_gain:
            covered |= items
            selections.append((*set_id, len(items)))
        elif items:
            heapq.heappush(heap, (-len(items), set_id))
    return pd.DataFrame(selections, columns=[*set_cols, "gained"])
