"""Exact top-k keyword search for a batch of queries.

A document's score is the number of words it shares with a query, and a fixed document order
breaks ties. Joining queries and documents on words is fine for rare words, but a word such as
'home' would pair almost every query with almost every document. For such *common* words, a truncated
posting list per word combination is enough: a document that shares only these words with a query ranks
below all earlier documents that also contain them. The cost then grows with the number of queries plus
the number of documents, not with their product.

Texts with many common words have too many combinations, and queries with a large ``depth`` need posting
lists that are too long. Both fall back to ``block_search``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    col,
    concat,
    count,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    size,
    split,
    transform,
    when,
)

from hearthmap.operators.block_search import (
    DOCS_PER_BLOCK,
    TermWeighting,
    top_k_candidates_by_block,
)
from hearthmap.operators.joins import (
    ESTIMATED_ROW_BYTES,
    repartition_across_cores,
    with_join_hint,
    lookup,
)
from hearthmap.operators.ranking import MAX_MAP_SIDE_K, top_k
from hearthmap.scratch import materialize

# A word is common if joining on it would produce more than this many pairs per row that contains it.
MAX_PAIRS_PER_ROW = 32

# Word combinations are indexed only for texts with at most this many common words.
MAX_COMBINATION_WORDS = 10


def rank_by_shared_words(
    queries: DataFrame, documents: DataFrame, tiebreakers: Sequence[str], **kwargs
) -> DataFrame:
    """Return each query's top ``depth`` documents among those that share a word with it.

    Takes the same arguments as ``generate_candidates``. Returns ``terms``, the ``tiebreakers``, ``score`` and ``rank``.
    """
    scored, max_depth = generate_candidates(queries, documents, tiebreakers, **kwargs)
    return (
        top_k(scored, ["terms"], [desc("score"), *tiebreakers], max_depth)
        .filter("rank <= depth")
        .drop("depth")
    )


def generate_candidates(
    queries: DataFrame,
    documents: DataFrame,
    tiebreakers: Sequence[str],
    pairs_per_row: float = MAX_PAIRS_PER_ROW,
    combined_words: int = MAX_COMBINATION_WORDS,
    block_documents: int = DOCS_PER_BLOCK,
    weighting: TermWeighting | None = None,
) -> tuple[DataFrame, int]:
    """Pair each query with candidate documents that are guaranteed to include its top ``depth`` results.

    Documents rank by their number of shared words, ``score``, or by an optional ``weighting`` whose bonus is
    non-increasing in ``tiebreakers`` order. ``queries`` has ``terms`` (distinct, space-separated words) and ``depth``.
    ``documents`` has ``words`` (distinct) and the ``tiebreakers`` columns, which uniquely identify a document.
    Returns the pairs (``terms``, ``depth``, the ``tiebreakers`` and ``score``) and the maximum depth.
    """
    queries = (
        queries.filter("terms != '' AND depth > 0")
        .groupBy("terms")
        .agg(F.max("depth").alias("depth"))
    )
    query_words = queries.withColumn("word", explode(split("terms", " ")))
    doc_words = documents.select(*tiebreakers, explode("words").alias("word"))
    vocabulary = materialize(
        query_words.groupBy("word")
        .agg(
            count("*").cast("double").alias("askers"),
            F.max("depth").alias("deepest"),
            F.sum(octet_length("terms") + ESTIMATED_ROW_BYTES).alias("bytes"),
        )
        .join(doc_words.groupBy("word").agg(count("*").alias("holders")), "word")
        .withColumn(
            "excess_pairs",
            expr(f"askers * holders - {pairs_per_row} * (askers + holders)"),
        )
    )
    totals = vocabulary.selectExpr(
        "coalesce(max(deepest), 1)", "sum(excess_pairs) > 0", "sum(bytes)"
    )
    max_depth, too_many_pairs, query_bytes = totals.first()
    if not too_many_pairs:
        pairs = lookup(
            doc_words,
            with_join_hint(
                lookup(query_words, vocabulary, "word", "left_semi"), query_bytes
            ),
            "word",
        )
        return _count_shared_words(pairs, tiebreakers), max_depth

    vocabulary = vocabulary.selectExpr("word", "excess_pairs > 0 AS is_common")
    queries = _with_word_lists(query_words, vocabulary, ["terms", "depth"])
    documents = _with_word_lists(doc_words, vocabulary, tiebreakers)
    is_indexable = size("common") <= combined_words
    queries = queries.withColumn(
        "listed", is_indexable & expr(f"depth <= {MAX_MAP_SIDE_K} OR size(common) = 0")
    )
    documents = documents.withColumn("listed", is_indexable)
    depth, all_indexed = queries.selectExpr(
        "max(if(listed AND size(common) > 0, depth, 1))", "min(listed)"
    ).first()
    pairs = _score_indexed_pairs(queries, documents, tiebreakers, depth)
    fallback_docs = documents.filter(
        "NOT listed" if all_indexed else "size(common) > 0"
    )
    if not fallback_docs.isEmpty():
        pairs = pairs.union(
            _score_unindexed_pairs(
                queries, fallback_docs, tiebreakers, block_documents, weighting
            )
        )
    return (
        pairs.groupBy("terms", "depth", *tiebreakers).agg(
            F.max("score").alias("score")
        ),
        max_depth,
    )


def _count_shared_words(pairs: DataFrame, tiebreakers: Sequence[str]) -> DataFrame:
    return pairs.groupBy("terms", "depth", *tiebreakers).agg(
        count("*").cast("int").alias("score")
    )


def _with_word_lists(
    postings: DataFrame, vocabulary: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return one row per ``key`` with its ``rare`` and ``common`` words, limited to the shared vocabulary."""
    return materialize(
        lookup(postings, vocabulary, "word", "left")
        .groupBy(*key)
        .agg(
            expr("collect_list(word) FILTER (WHERE NOT is_common) AS rare"),
            expr("sort_array(collect_list(word) FILTER (WHERE is_common)) AS common"),
        )
    )


def _score_indexed_pairs(
    queries: DataFrame, documents: DataFrame, tiebreakers: Sequence[str], depth: int
) -> DataFrame:
    """Score all pairs that share a rare word, plus the top remaining pairs where both sides are indexed (``listed``).

    Queries probe an inverted index whose keys consist of a prefix and words. An 'all:' posting list contains
    every document with a rare word; a 'best:' list contains the first ``depth`` with a combination of common words.
    """
    combination_keys = when(
        col("listed"), _prefix_index_keys("best:", _combinations("common"))
    ).otherwise(array())
    probe_key = explode(
        concat(_prefix_index_keys("all:", "rare"), combination_keys)
    ).alias("list")
    probes = queries.select(
        "terms", "depth", concat("rare", "common").alias("asked"), probe_key
    )

    def build_postings(df: DataFrame, index_keys: Column) -> DataFrame:
        return df.select(
            *tiebreakers,
            concat("rare", "common").alias("held"),
            explode(index_keys).alias("list"),
        )

    rare_postings = build_postings(
        documents, _prefix_index_keys("all:", "rare")
    ).withColumn("rank", lit(0))
    candidates = repartition_across_cores(
        top_k(documents.filter("listed"), ["common"], tiebreakers, depth), *tiebreakers
    )
    common_postings = top_k(
        build_postings(candidates, combination_keys), ["list"], tiebreakers, depth
    )
    # Both sides are exploded, so Spark underestimates their size. Force a sort-merge join to avoid a broadcast.
    return (
        lookup(probes, rare_postings.union(common_postings).hint("merge"), "list")
        .filter("rank <= depth")
        .select(
            "terms",
            "depth",
            *tiebreakers,
            size(array_intersect("asked", "held")).alias("score"),
        )
    )


def _score_unindexed_pairs(
    queries: DataFrame,
    documents: DataFrame,
    tiebreakers: Sequence[str],
    block_size: int,
    weighting: TermWeighting | None,
) -> DataFrame:
    """Score the top pairs where at least one side is not indexed (``listed``), using common words only.

    Word prefixes prevent indexed queries from matching indexed documents. Queries that differ only in rare words
    are deduplicated into a single search.
    """
    indexed = _prefix_index_keys("listed:", "common")
    unindexed = _prefix_index_keys("unlisted:", "common")
    tagged_docs = documents.select(
        *tiebreakers, when(col("listed"), indexed).otherwise(unindexed).alias("words")
    )
    tagged_queries = queries.withColumn(
        "words", when(col("listed"), unindexed).otherwise(concat(indexed, unindexed))
    )
    tagged_queries = tagged_queries.filter("size(common) > 0").withColumn(
        "alike", array_join("words", " ")
    )
    searches = tagged_queries.groupBy(col("alike").alias("terms"), "words").agg(
        F.max("depth").alias("depth")
    )
    if weighting:
        tagged_word = expr("explode(array('listed:' || word, 'unlisted:' || word))")
        weighting = weighting._replace(
            words=weighting.words.withColumn("word", tagged_word)
        )
    candidates = top_k_candidates_by_block(
        searches, tagged_docs, tiebreakers, block_size, weighting
    )
    candidates = candidates.selectExpr("terms AS alike", *tiebreakers, "score")
    return lookup(tagged_queries, candidates, "alike").select(
        "terms", "depth", *tiebreakers, "score"
    )


def _prefix_index_keys(prefix: str, keys: Column | str) -> Column:
    return transform(keys, lambda key: concat(lit(prefix), key))


def _combinations(words_col: str) -> Column:
    """Return every non-empty subset of a short, sorted word array as a space-separated string."""
    masks = (
        f"filter(sequence(0, shiftleft(1, size({words_col})) - 1), mask -> mask > 0)"
    )
    return expr(
        f"transform({masks}, mask -> array_join(filter({words_col}, (word, i) -> getbit(mask, i) = 1), ' '))"
    )
