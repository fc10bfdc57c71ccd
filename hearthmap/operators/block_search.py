"""Top-k search by word overlap, pruned with per-block score bounds (block-max WAND; Ding and Suel, 2011).

A document's ranking score, ``points``, is by default the number of words it shares with the query. With a weighting,
it is the sum of those words' weights plus a per-document bonus. Documents are searched in tie-break order, in batches
(``wave``) that grow by a factor of four. After each wave, a query's threshold (``floor``) is the points of its k-th
best document, which later documents must exceed. Within a wave, documents with similar lengths and words are grouped
into blocks. Each posting list in a block stores the maximum word count and bonus of its documents, giving an upper
bound on their points. Only posting lists and blocks whose bound exceeds the threshold are scored.

Queries are therefore joined to a block's posting lists rather than to individual documents, and return few extra rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from hearthmap.operators.joins import repartition_across_cores, lookup
from hearthmap.operators.sequences import with_running_totals
from hearthmap.scratch import materialize
from hearthmap.session import register_pickle_by_value

register_pickle_by_value(__name__)

DOCS_PER_BLOCK = 16_384

# A block's queries are split into slices of about this many requested results, including a fixed overhead per query.
MAX_RESULTS_PER_SLICE = 1_000_000
RESULTS_PER_QUERY = 200

# Sentinel threshold for a query that has fewer than k results so far.
NO_SCORE_THRESHOLD = -(2**62)

RESULTS_SCHEMA = "terms string, depth bigint, place bigint, score int, points bigint"


class TermWeighting(NamedTuple):
    """Term weights and a document bonus. Both are integers, so sums do not depend on evaluation order.

    ``words`` has one row per ``word`` with a non-negative ``weight``; missing words default to 0.
    ``bonus`` is a non-null expression over a document's tie-break columns.
    """

    words: DataFrame
    bonus: Column


def top_k_candidates_by_block(
    queries: DataFrame,
    documents: DataFrame,
    tiebreak_cols: Sequence[str],
    block_documents: int = DOCS_PER_BLOCK,
    weighting: TermWeighting | None = None,
) -> DataFrame:
    """Return a superset of each query's top ``depth`` documents, ranked by points and then ``tiebreak_cols``.

    Both inputs have a ``words`` array without duplicates, and a match must share at least one word. Queries are keyed
    by ``terms`` and documents by ``tiebreak_cols``. Returns ``terms``, ``depth``, the tie-break columns and ``score``,
    the number of shared words.
    """
    bonus = weighting.bonus if weighting else lit(0)
    blocked_docs = _assign_blocks(
        documents.withColumn("_bonus", bonus.cast("bigint")),
        tiebreak_cols,
        block_documents,
    )
    postings = materialize(
        blocked_docs.selectExpr(
            "wave",
            "block",
            "place",
            "_bonus AS bonus",
            "size(words) AS length",
            "explode(words) AS word",
        )
        .groupBy("wave", "block", "word")
        .agg(
            F.max("length").alias("most"),
            F.max("bonus").alias("bonus"),
            collect_list(struct("place", "bonus")).alias("holders"),
        )
    )
    queries = materialize(
        _with_word_weights(queries, weighting).withColumn(
            "floor", lit(NO_SCORE_THRESHOLD)
        )
    )
    estimated_results = queries.agg(
        F.sum(least("depth", lit(block_documents)) + RESULTS_PER_QUERY)
    ).first()[0]
    num_slices = math.ceil((estimated_results or 1) / MAX_RESULTS_PER_SLICE)
    found = None
    # Wave sizes grow by a factor of four, so there are at most 32 waves.
    for wave, max_bonus in sorted(
        blocked_docs.groupBy("wave").max("_bonus").take(32)
    ) or [(0, 0)]:
        active_queries = queries.filter(
            _total("words.weight", lit(max_bonus)) > col("floor")
        )
        wave_results = materialize(
            _search_wave(
                active_queries, postings.filter(col("wave") == wave), num_slices
            )
        )
        found = wave_results if found is None else found.union(wave_results)
        queries = materialize(_with_score_thresholds(queries.drop("floor"), found))
    candidates = lookup(found, queries.select("terms", "floor"), "terms").filter(
        "points >= floor"
    )
    pairs = lookup(candidates, blocked_docs.select("place", *tiebreak_cols), "place")
    return pairs.select("terms", "depth", *tiebreak_cols, "score")


def visits(queries: DataFrame, postings: DataFrame) -> DataFrame:
    """Pair each query with every ``block`` whose upper bound exceeds its threshold, and the ``words`` to score there."""
    query_words = queries.selectExpr(
        "terms",
        "depth",
        "floor",
        "array_max(words.weight) AS heaviest",
        "inline(words)",
    )
    matched_postings = lookup(
        query_words.hint("merge"),
        postings.select("word", "block", "most", "bonus"),
        "word",
    )
    return (
        matched_postings.filter("most * heaviest + bonus > floor")
        .groupBy("terms", "depth", "floor", "block")
        .agg(
            sort_array(collect_list(struct("weight", "word")), asc=False).alias(
                "words"
            ),
            F.max("most").alias("most"),
            F.max("bonus").alias("bonus"),
        )
        .filter(
            _total(F.slice("words.weight", 1, col("most")), col("bonus")) > col("floor")
        )
        .drop("most", "bonus")
    )


def _total(weights: Column | str, bonus: Column) -> Column:
    return aggregate(weights, bonus.cast("bigint"), lambda acc, weight: acc + weight)


def _with_word_weights(
    queries: DataFrame, weighting: TermWeighting | None
) -> DataFrame:
    """Convert each query's ``words`` to an array of ``(weight, word)`` structs."""
    if weighting is None:
        unit_weights_expr = "transform(words, word -> named_struct('weight', 1L, 'word', word)) AS words"
        return queries.selectExpr("terms", "depth", unit_weights_expr)
    query_words = lookup(
        queries.selectExpr("terms", "depth", "explode(words) AS word"),
        weighting.words,
        "word",
        "left",
    )
    weighted_word = struct(expr("coalesce(bigint(weight), 0L) AS weight"), "word")
    return query_words.groupBy("terms", "depth").agg(
        collect_list(weighted_word).alias("words")
    )


def _assign_blocks(
    documents: DataFrame, tiebreak_cols: Sequence[str], block_documents: int
) -> DataFrame:
    """Add each document's ``place`` (its row number in tie-break order), ``wave`` and ``block``."""
    ranked = with_running_totals(
        documents.withColumn("_all", lit(True)),
        ["_all"],
        tiebreak_cols,
        {"place": lit(1)},
    )
    preceding_blocks = f"(place - 1) DIV {block_documents:d}"
    wave = expr(
        f"if({preceding_blocks} = 0, 0, (length(bin({preceding_blocks})) + 1) DIV 2)"
    )
    clustering_order = ["wave", size("words"), "words", "place"]
    clustered = with_running_totals(
        materialize(ranked.withColumn("wave", wave)),
        ["_all"],
        clustering_order,
        {"seat": lit(1)},
    )
    return materialize(
        clustered.withColumn("block", expr(f"(seat - 1) DIV {block_documents:d}"))
    )


def _with_score_thresholds(queries: DataFrame, found: DataFrame) -> DataFrame:
    """Add ``floor``, the points of each query's ``depth``-th best result so far.

    Results are pre-aggregated, so a window partition holds only one row per distinct points value.
    """
    cumulative_count = F.sum("count").over(
        Window.partitionBy("terms").orderBy(desc("points"))
    )
    histogram = (
        found.groupBy("terms", "depth", "points")
        .count()
        .withColumn("reaching", cumulative_count)
    )
    thresholds = (
        histogram.filter("reaching >= depth")
        .groupBy("terms")
        .agg(F.max("points").alias("floor"))
    )
    return queries.join(thresholds, "terms", "left").withColumn(
        "floor", coalesce("floor", lit(NO_SCORE_THRESHOLD))
    )


def _search_wave(queries: DataFrame, postings: DataFrame, num_slices: int) -> DataFrame:
    query_blocks = materialize(
        visits(queries, postings).withColumn(
            "slice", pmod(xxhash64("terms"), lit(num_slices))
        )
    )
    posting_keys = (
        query_blocks.select("block", "slice", explode("words.word"))
        .toDF("block", "slice", "word")
        .distinct()
    )
    posting_lists = lookup(
        posting_keys,
        postings.select("block", "word", "holders").hint("merge"),
        ["block", "word"],
    )
    query_blocks = query_blocks.withColumns(
        {"weights": col("words.weight"), "words": col("words.word")}
    )
    query_groups, posting_groups = (
        repartition_across_cores(df, "block", "slice").groupBy("block", "slice")
        for df in (query_blocks, posting_lists)
    )
    return query_groups.cogroup(posting_groups).applyInArrow(
        _top_k_in_block, RESULTS_SCHEMA
    )


def _top_k_in_block(queries: pa.Table, postings: pa.Table) -> pa.Table:
    """Return each query's top documents within one block, keeping only those above its threshold."""
    posting_lists = postings["holders"].combine_chunks()
    posting_ranks, posting_bonuses = (
        field.to_numpy() for field in posting_lists.flatten().flatten()
    )
    doc_ranks, first_indices, doc_indices = np.unique(
        posting_ranks, return_index=True, return_inverse=True
    )
    bonuses = posting_bonuses[first_indices]
    docs_by_word = dict(
        zip(
            postings["word"].to_pylist(),
            np.split(doc_indices, posting_lists.offsets.to_numpy()[1:-1]),
            strict=True,
        )
    )
    results = []
    for query in queries.select(["words", "weights", "depth", "floor"]).to_pylist():
        points = bonuses.copy()
        match_counts = np.bincount(
            np.concatenate([docs_by_word[word] for word in query["words"]])
        )
        for word, weight in zip(query["words"], query["weights"], strict=True):
            points[docs_by_word[word]] += weight
        candidates = np.flatnonzero(
            (match_counts > 0) & (points[: len(match_counts)] > query["floor"])
        )
        candidates = candidates[_top_k_indices(points[candidates], query["depth"])]
        results.append(
            (
                doc_ranks[candidates],
                match_counts[candidates].astype(np.int32),
                points[candidates],
            )
        )
    query_rows = queries.select(["terms", "depth"]).take(
        np.repeat(np.arange(len(results)), [len(result[0]) for result in results])
    )
    columns = [
        query_rows["terms"],
        query_rows["depth"].cast(pa.int64()),
        *map(np.concatenate, zip(*results, strict=True)),
    ]
    return pa.table(columns, names=["terms", "depth", "place", "score", "points"])


def _top_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` largest values, breaking ties by lowest index."""
    if len(values) <= k:
        return np.arange(len(values))
    kth_largest = np.partition(values, -k)[-k]
    return np.concatenate(
        [np.flatnonzero(values > kth_largest), np.flatnonzero(values == kth_largest)]
    )[:k]
