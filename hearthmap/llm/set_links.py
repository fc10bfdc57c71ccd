"""Exact Jaccard similarity join over sets of hashes.

``sets`` is a materialized table of ``node``, ``size``, ``parity`` and the distinct ``elements``. Two sets
share an edge if their Jaccard similarity is at least ``percent`` / 100. Every filter in this module uses
a proven bound, so there are no false negatives.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    avg,
    bit_xor,
    ceil,
    col,
    count,
    count_distinct,
    dense_rank,
    desc,
    explode,
    expr,
    least,
    lit,
    max_by,
    pmod,
    rank,
    row_number,
    size,
    struct,
    xxhash64,
)

from hearthmap.llm.arrays import to_arrow_lists, parent_indices
from hearthmap.llm.frames import broadcast_if_small
from hearthmap.operators.components import connected_components
from hearthmap.operators.joins import lookup
from hearthmap.scratch import materialize

PARITY_WORDS = 8

# The sets containing an element are salted into slices of about this size to spread the join across tasks.
SLICE_SETS = 1024

# The settings below affect performance only, never the result. An element in more than CROWD_SETS sets is a hot key.
# Each set probing a hot key first tries one candidate from each of NUM_CANDIDATE_BUCKETS hash buckets.
CROWD_SETS = 64
NUM_CANDIDATE_BUCKETS = 3

# Pruning repeats while the group count drops below PRUNING_RATIO times its previous value, unless a full search
# needs at most FEW_MEETINGS comparisons.
PRUNING_RATIO = 0.9
FEW_MEETINGS = 100_000

# A hot key is split on an additional element if its sets average at most MAX_EXTENSIONS remaining elements and
# the split saves at least SPLIT_COST_RATIO of its comparisons.
MAX_EXTENSIONS = 64
SPLIT_COST_RATIO = 0.5


def compute_parity_bitmaps(elements: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a 512-bit bitmap per set, where each element flips one bit (Sandes, Teodoro and Melo, 2020).

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
    """
    num_bits = 64 * PARITY_WORDS
    flip_counts = np.bincount(
        parent_indices(offsets) * num_bits + (elements % num_bits).view(np.int64),
        minlength=(len(offsets) - 1) * num_bits,
    )
    return to_arrow_lists(
        np.packbits(flip_counts & 1).view(np.int64),
        np.arange(len(offsets)) * PARITY_WORDS,
    )


def verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Return the node pairs ``(a, b)`` that meet the Jaccard threshold.

    Elements are fetched only for pairs that pass the cheap size and parity filters.
    """
    for side in "ab":
        pairs = lookup(
            pairs,
            sets.selectExpr(f"node AS {side}", f"struct(size, parity) AS {side}_set"),
            side,
        )
    pairs = pairs.filter(
        _meets_jaccard_threshold(
            _overlap_upper_bound("a_set", "b_set"),
            expr("a_set.size + b_set.size"),
            percent,
        )
    )
    return _confirmed(pairs.select("a", "b"), sets, percent)


def find_cross_group_edges(
    memberships: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Return enough edges ``(a, b)`` to connect the groups exactly as the full edge set would.

    ``memberships`` assigns each ``node`` to a ``group``.

    Uses prefix filtering (Xiao et al., 2008): with elements sorted from rarest to most common, similar
    sets must share an element in their prefixes. For each element, the group that contains it most
    often is indexed but does not probe, so sets within a large group are never compared with each other.

    Texts generated from one template make every element a hot key, even though few of them are similar.
    Such keys are split repeatedly on the next element their sets would have to share, for as long as
    that reduces the number of comparisons.

    One edge is enough to merge two groups. For the remaining hot keys, each set therefore first checks
    only its best candidates, and the groups this connects are merged. This repeats while the group
    count drops fast enough. The full search then runs between the groups that are still disconnected.
    """
    ranked_elements = _rank_elements_by_frequency(
        lookup(sets, broadcast_if_small(memberships), "node"), percent
    )
    entries = _filter_cross_group_entries(
        ranked_elements.filter(_passes_prefix_filter(percent)), percent
    )
    entries = materialize(lookup(entries, sets.select("node", "parity"), "node"))
    while (
        _count_groups_to_merge(entries)
        and (refined_entries := _split_hot_keys(entries, ranked_elements, percent))
        is not None
    ):
        entries = refined_entries
    links, group_limit = [], math.inf
    while 0 < (num_groups := _count_groups_to_merge(entries)) < group_limit:
        links.append(
            _confirmed(
                _select_best_candidate_pairs(_crowded(entries), percent), sets, percent
            )
        )
        if links[-1].isEmpty():
            break
        entries = materialize(
            _filter_cross_group_entries(
                _merge_connected_groups(entries, links[-1]), percent
            )
        )
        group_limit = PRUNING_RATIO * num_groups
    pairs = _meetings(entries, "explode(sequence(0, slices - 1))", percent).filter(
        "major OR x.node < y.node"
    )
    return reduce(
        DataFrame.union,
        links,
        _confirmed(_normalize_pairs(pairs, "x.node", "y.node"), sets, percent),
    )


def _filter_cross_group_entries(entries: DataFrame, percent: int) -> DataFrame:
    """Keep the index entries that could produce an edge between two groups.

    Adds ``holders``, the number of entries for the element, and ``major``, whether the entry belongs to
    the element's most frequent group.
    """
    group_stats = entries.groupBy("element", "group").agg(
        count("*").alias("count"), F.min("size").alias("size")
    )
    element_stats = group_stats.groupBy("element").agg(
        F.max(struct("count", "group"))["group"].alias("major"),
        F.sum("count").alias("holders"),
        count("*").alias("groups"),
        F.min("size").alias("smallest"),
    )
    entries = lookup(
        entries.drop("major", "holders"), element_stats.filter("groups > 1"), "element"
    )
    entries = entries.filter(
        _meets_jaccard_threshold(
            col("room").cast("bigint"), expr("size + smallest"), percent
        )
    )
    return entries.withColumn("major", expr("group = major")).drop("groups", "smallest")


def _crowded(entries: DataFrame) -> DataFrame:
    return entries.filter(col("holders") > CROWD_SETS)


def _count_groups_to_merge(entries: DataFrame) -> int:
    """Count the groups that probe hot keys, or return 0 if a full search of those keys is already cheap."""
    num_groups, num_comparisons = (
        _crowded(entries)
        .filter("NOT major")
        .agg(count_distinct("group"), F.sum("holders"))
        .first()
    )
    return num_groups if (num_comparisons or 0) > FEW_MEETINGS else 0


def _meetings(entries: DataFrame, searched_slices: str, percent: int) -> DataFrame:
    """Pair each probing set ``x`` with the sets ``y`` of other groups in ``searched_slices`` that pass the overlap bounds."""
    entries = entries.withColumn("slices", ceil(col("holders") / SLICE_SETS))
    entries = entries.withColumn(
        "own_slice", expr("pmod(xxhash64(node, element), slices)")
    )
    entry_sql = "struct(node, group, size, room, parity)"
    index_side = entries.selectExpr(
        "element", "own_slice AS slice", "major", f"{entry_sql} AS y"
    )
    probe_side = entries.filter("NOT major").selectExpr(
        "element", f"{searched_slices} AS slice", f"{entry_sql} AS x"
    )
    pairs = lookup(probe_side.hint("merge"), index_side, ["element", "slice"]).filter(
        "x.group != y.group"
    )
    max_overlap = least("x.room", "y.room", _overlap_upper_bound("x", "y"))
    return pairs.filter(
        _meets_jaccard_threshold(max_overlap, expr("x.size + y.size"), percent)
    )


def _select_best_candidate_pairs(entries: DataFrame, percent: int) -> DataFrame:
    """Pair each probing set with its best candidate per hash bucket, searching only its own slices."""
    bucket = pmod(xxhash64("y.node"), lit(NUM_CANDIDATE_BUCKETS))
    similarity_score = _overlap_upper_bound("x", "y") / expr("x.size + y.size")
    candidates_by_bucket = _meetings(entries, "own_slice", percent).groupBy(
        col("x.node").alias("a"), bucket
    )
    return _normalize_pairs(
        candidates_by_bucket.agg(max_by("y.node", similarity_score).alias("b")),
        "a",
        "b",
    )


def _normalize_pairs(pairs: DataFrame, first: str, other: str) -> DataFrame:
    return pairs.selectExpr(
        f"least({first}, {other}) AS a", f"greatest({first}, {other}) AS b"
    ).distinct()


def _merge_connected_groups(entries: DataFrame, links: DataFrame) -> DataFrame:
    """Relabel the entries so that groups connected by ``links`` share one group ID."""
    memberships = materialize(entries.select("node", "group").distinct())
    for side in "ab":
        links = (
            lookup(links, memberships.withColumnRenamed("node", side), side)
            .drop(side)
            .withColumnRenamed("group", side)
        )
    components = materialize(
        connected_components(links).selectExpr("node AS group", "component")
    )
    memberships = lookup(memberships, components, "group", "left").selectExpr(
        "node", "coalesce(component, group) AS group"
    )
    return lookup(entries.drop("group"), materialize(memberships), "node")


def _rank_elements_by_frequency(sets: DataFrame, percent: int) -> DataFrame:
    """Rank each set's shared elements from rarest to most common.

    Elements that occur in exactly the same sets, such as the shingles around one word, are collapsed into
    one entry keyed by a hash of those sets. ``room`` is the maximum overlap from an entry onward, ``rest``
    is the maximum overlap after it, and ``further`` is the number of entries after it.
    """
    elements = sets.select("node", "group", "size", explode("elements").alias("single"))
    frequencies = elements.groupBy("single").agg(
        count("*").alias("count"), bit_xor(xxhash64("node")).alias("element")
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "element")
    rank_columns = {
        "room": count("*").over(frequency_window),
        "rest": rank().over(frequency_window) - 1,
        "further": dense_rank().over(frequency_window) - 1,
        "turn": row_number().over(frequency_window),
    }
    ranked_elements = lookup(
        elements.hint("merge"), frequencies.filter("count > 1"), "single"
    ).withColumns(rank_columns)
    return materialize(
        ranked_elements.filter("turn = room").drop("single", "count", "turn")
    )


def _passes_prefix_filter(percent: int) -> Column:
    return col("room") * 100 >= percent * col("size")


def _split_hot_keys(
    entries: DataFrame, ranked_elements: DataFrame, percent: int
) -> DataFrame | None:
    """Split hot keys into composite keys, or return None if no split saves enough comparisons.

    Two similar sets either share a later element or already overlap enough. Each entry is therefore replaced
    by one entry per later element, plus a sentinel entry for the case where no later element is shared. Only
    the replacements that pass the prefix filter are kept.
    """
    num_comparisons = F.sum(expr("if(major, 0, holders)"))
    hot_keys = (
        _crowded(entries)
        .groupBy("element")
        .agg(num_comparisons.alias("before"), avg("further").alias("further"))
    )
    hot_keys = materialize(
        hot_keys.filter(
            f"further <= {MAX_EXTENSIONS} AND before > {CROWD_SETS**2}"
        ).drop("further")
    )
    if hot_keys.isEmpty():
        return None
    hot_entries = lookup(entries, hot_keys, "element", "left_semi").withColumnRenamed(
        "element", "crowd"
    )
    extensions = lookup(
        hot_entries,
        ranked_elements.selectExpr(
            "node", "struct(element, room, rest, further) AS next"
        ),
        "node",
    )
    sentinel_entries = hot_entries.withColumn(
        "next", expr("struct(0L AS element, 0L AS room, 0 AS rest, 0 AS further)")
    )
    extended_columns = {
        "element": xxhash64("crowd", "next.element"),
        "room": expr("room - rest + next.room"),
    }
    extended_columns |= {name: col("next")[name] for name in ("rest", "further")}
    split_entries = (
        extensions.filter("next.room <= rest")
        .union(sentinel_entries)
        .withColumns(extended_columns)
        .drop("next")
    )
    split_entries = materialize(
        _filter_cross_group_entries(
            materialize(split_entries.filter(_passes_prefix_filter(percent))), percent
        )
    )
    costs = hot_keys.toDF("crowd", "before").join(
        split_entries.groupBy("crowd").agg(num_comparisons.alias("after")),
        "crowd",
        "left",
    )
    keys_to_split = materialize(
        costs.filter(f"coalesce(after, 0) <= {1 - SPLIT_COST_RATIO} * before").select(
            "crowd"
        )
    )
    if keys_to_split.isEmpty():
        return None
    unsplit_entries = lookup(
        entries, keys_to_split.toDF("element"), "element", "left_anti"
    )
    return materialize(
        unsplit_entries.unionByName(
            lookup(split_entries, keys_to_split, "crowd", "left_semi").drop("crowd")
        )
    )


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    pairs = materialize(pairs)
    for side in "ba":
        pairs = lookup(
            pairs.hint("merge"),
            sets.selectExpr(f"node AS {side}", f"elements AS {side}_elements"),
            side,
        )
    overlap = size(array_intersect("a_elements", "b_elements")).cast("bigint")
    total_size = size("a_elements").cast("bigint") + size("b_elements")
    return materialize(
        pairs.filter(_meets_jaccard_threshold(overlap, total_size, percent)).select(
            "a", "b"
        )
    )


def _overlap_upper_bound(first: str, other: str) -> Column:
    """Return an upper bound on the intersection size of two sets, based on their sizes and parity bitmaps."""
    hamming_distance_sql = " + ".join(
        f"bit_count({first}.parity[{word}] ^ {other}.parity[{word}])"
        for word in range(PARITY_WORDS)
    )
    return expr(
        f"least({first}.size, {other}.size, ({first}.size + {other}.size - ({hamming_distance_sql})) DIV 2)"
    )


def _meets_jaccard_threshold(
    overlap: Column, total_size: Column, percent: int
) -> Column:
    return overlap * (100 + percent) >= total_size * percent
