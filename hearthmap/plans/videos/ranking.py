"""Learn the video service's ranking from its saved result pages.

The model is a linear pairwise ranker. Each video returned for a query should score below the one ranked
just above it, and above sampled negatives: titles that contain a query term but were not returned. There
are two kinds of features: term overlap between title and query, with non-negative weights, and
query-independent video features such as ``standing``, a relevance prior from other queries. For a model of
this form, the keyword search's candidate set is guaranteed to contain the top videos, so the whole catalog
is ranked without scoring every video.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    date_diff,
    desc,
    explode,
    expr,
    lit,
    log,
    log1p,
    pmod,
    rint,
    signum,
    size,
    sort_array,
    split,
    struct,
    substring,
    when,
    xxhash64,
)

from hearthmap.functions.text import words
from hearthmap.operators.block_search import TermWeighting
from hearthmap.operators.joins import lookup
from hearthmap.operators.keyword_search import generate_candidates
from hearthmap.operators.ranking import top_k
from hearthmap.operators.sequences import with_previous, with_running_totals
from hearthmap.operators.videos import (
    PREFERRED_LANGUAGE,
    successful_searches,
    market_queries,
    page_offset,
    filter_playable,
    search_terms,
)
from hearthmap.scratch import materialize
from hearthmap.sources.inputs import Inputs
from hearthmap.sources.responses import deduplicate_pages, read_video_pages
from hearthmap.sources.tables import Outputs

WORD_FEATURES = ("shared_words", "shared_rarity")
VIDEO_FEATURES = ("standing", "is_english", "title_length", "year")
FEATURES = (*WORD_FEATURES, *VIDEO_FEATURES)

# Weights equivalent to plain keyword search: the baseline, and the fallback when there is no training data.
KEYWORD_WEIGHTS = {
    **dict.fromkeys(FEATURES, 0.0),
    "shared_words": 1.0,
    "is_english": 0.5,
}

# Publish dates are measured in years from this date, which is also the default for a missing date.
REFERENCE_DATE = "2024-01-01"

# Scale factor for the search's fixed-point scores. Differences below 1 / SCORE_SCALE are treated as ties.
SCORE_SCALE = 10**9


def learn_video_ranking(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout_one_in: int = 5,
    num_negatives: int = 2,
) -> DataFrame:
    """Train a model of the video service's ranking and use it to rank each market's keyword matches offline.

    Adjacent videos in a saved ranking form a training pair. For each query term, a returned video is
    also paired with ``num_negatives`` titles sampled from all catalog titles that contain the term.
    One in ``holdout_one_in`` queries is held out from training. Writes ``video_ranking_model``: the weights,
    and the pairwise accuracy of both the model and the keyword baseline on the holdout queries.
    """
    inputs = Inputs(spark, data_dir)
    is_holdout = _draw(holdout_one_in, "terms") == 0
    relevance = materialize(_relevance_from_ranks(inputs.spread("video_pages")))
    videos = materialize(
        _build_video_features(
            inputs.spread("video_catalog"), relevance.filter(~is_holdout)
        )
    )
    postings_by_word = videos.select(explode("words").alias("word")).groupBy("word")
    idf = materialize(
        postings_by_word.agg(log(lit(videos.count()) / count("*")).alias("rarity"))
    )

    examples = materialize(
        _build_pairwise_examples(relevance, videos, idf, is_holdout, num_negatives)
    )
    weights = _fit_feature_weights(examples.filter(~is_holdout))
    Outputs(spark, output_dir).table("video_ranking_model").replace(
        examples.filter(is_holdout).agg(
            count("*").alias("held_out_contests"),
            _pairwise_accuracy(weights).alias("accuracy"),
            _pairwise_accuracy(KEYWORD_WEIGHTS).alias("keyword_accuracy"),
            struct(
                *(lit(weight).alias(name) for name, weight in weights.items())
            ).alias("weights"),
        )
    )

    queries = market_queries(inputs["markets"])
    documents = videos.select(
        (-_score(weights, VIDEO_FEATURES)).alias("handicap"), "video_id", "words"
    )
    word_weight = weights["shared_words"] + weights["shared_rarity"] * col("rarity")
    weighting = TermWeighting(
        idf.select("word", _to_fixed_point(word_weight).alias("weight")),
        _to_fixed_point(-col("handicap")),
    )
    candidates, max_depth = generate_candidates(
        queries, documents, ["handicap", "video_id"], weighting=weighting
    )
    scored = _with_features(candidates, queries, videos, idf).withColumn(
        "score", _score(weights)
    )
    ranked = top_k(
        scored.select("terms", "video_id", "score"),
        ["terms"],
        [desc("score"), "video_id"],
        max_depth,
    )
    top_results = lookup(queries, ranked, "terms").filter("rank <= depth")
    return lookup(top_results, inputs["video_catalog"], "video_id").select(
        "market", "rank", "video_id", "score", "title"
    )


def _relevance_from_ranks(pages: DataFrame) -> DataFrame:
    """Compute relevance (``merit``) per query and returned video: 1 at the top, log-discounted by mean rank."""
    responses = successful_searches(pages).withColumns(
        {"terms": search_terms("q"), "offset": page_offset()}
    )
    return (
        read_video_pages(deduplicate_pages(responses), "terms", "offset")
        .dropna(subset=["video_id", "offset"])
        .groupBy("terms", "video_id")
        .agg(expr("1 / log2(2 + avg(double(offset) + pos)) AS merit"))
    )


def _build_video_features(catalog: DataFrame, relevance: DataFrame) -> DataFrame:
    """Build each video's ``words`` and features. ``standing`` is mean relevance, smoothed with one extra zero."""
    relevance_totals = relevance.groupBy("video_id").agg(
        F.sum("merit").alias("merits"), count("*").alias("queries")
    )
    days = date_diff(
        substring("published", 1, 10).try_cast("date"), lit(REFERENCE_DATE)
    )
    return (
        filter_playable(catalog)
        .join(relevance_totals, "video_id", "left")
        .fillna({"merits": 0, "queries": 0, "title": ""})
        .withColumn("words", array_distinct(words("title")))
        .select(
            "video_id",
            "words",
            "merits",
            "queries",
            expr("merits / (queries + 1) AS standing"),
            col("lang")
            .eqNullSafe(PREFERRED_LANGUAGE)
            .cast("double")
            .alias("is_english"),
            log1p(size("words")).alias("title_length"),
            coalesce(days / 365, lit(0.0)).alias("year"),
        )
    )


def _build_video_pairs(
    relevance: DataFrame, videos: DataFrame, num_negatives: int
) -> DataFrame:
    """Return distinct pairs of a returned video (``home``) and an adjacent result or sampled negative (``away``)."""
    ranked = with_previous(relevance, ["terms"], ["merit", "video_id"], []).filter(
        "previous IS NOT NULL"
    )
    adjacent_pairs = ranked.selectExpr(
        "terms", "video_id AS home", "previous.video_id AS away"
    )

    postings = videos.select(
        explode("words").alias("word"), col("video_id").alias("away")
    )
    query_words = relevance.selectExpr(
        "terms", "video_id AS home", "explode(split(terms, ' ')) AS word"
    )
    postings = materialize(
        lookup(postings, query_words.select("word").distinct(), "word", "left_semi")
    )
    numbered_postings = with_running_totals(
        postings, ["word"], ["away"], {"ticket": lit(1)}
    )
    sample_expr = f"transform(array_repeat(0, {num_negatives:d}), (_, turn) -> 1 + pmod(xxhash64(terms, home, turn), count))"
    samples = lookup(query_words, postings.groupBy("word").count(), "word").withColumn(
        "ticket", explode(expr(sample_expr))
    )
    return adjacent_pairs.union(
        lookup(samples, numbered_postings, ["word", "ticket"]).select(
            adjacent_pairs.columns
        )
    ).distinct()


def _build_pairwise_examples(
    relevance: DataFrame,
    videos: DataFrame,
    idf: DataFrame,
    is_holdout: Column,
    num_negatives: int,
) -> DataFrame:
    """Return one row per pair of keyword matches, with feature differences (more relevant minus less relevant)."""
    pairs = _build_video_pairs(relevance, videos, num_negatives)
    pair_members = pairs.selectExpr(
        "*", "stack(2, home, 1, away, -1) AS (video_id, sign)"
    )
    pair_members = lookup(
        pair_members, relevance, ["terms", "video_id"], "left"
    ).fillna({"merit": 0})

    # Leave the query's own relevance label out of the standing feature to avoid target leakage.
    includes_own_label = ~is_holdout & (col("merit") > 0)
    relevance_prior = when(
        includes_own_label, expr("(merits - merit) / queries")
    ).otherwise(col("standing"))
    return (
        _with_features(pair_members, relevance, videos, idf)
        .withColumn("standing", relevance_prior)
        .filter("shared_words > 0")
        .groupBy(pairs.columns)
        .agg(
            count("*").alias("matches"),
            *(expr(f"sum(sign * {name}) AS {name}") for name in (*FEATURES, "merit")),
        )
        .filter("matches = 2 AND merit != 0")
        .selectExpr(
            "terms", *(f"signum(merit) * {name} AS {name}" for name in FEATURES)
        )
    )


def _with_features(
    pairs: DataFrame, queries: DataFrame, videos: DataFrame, idf: DataFrame
) -> DataFrame:
    """Add all features to rows with ``terms`` and ``video_id``."""
    query_words = (
        queries.select("terms")
        .distinct()
        .withColumn("word", explode(split("terms", " ")))
    )
    idf_by_query = (
        lookup(query_words, idf, "word", "left")
        .groupBy("terms")
        .agg(sort_array(collect_list(struct("word", "rarity"))).alias("asked"))
    )
    overlap_expr = "filter(asked, entry -> array_contains(words, entry.word))"
    return lookup(lookup(pairs, idf_by_query, "terms"), videos, "video_id").withColumns(
        {
            "shared_words": expr(f"double(size({overlap_expr}))"),
            "shared_rarity": expr(
                f"aggregate({overlap_expr}, 0D, (total, entry) -> total + entry.rarity)"
            ),
        }
    )


def _fit_feature_weights(examples: DataFrame) -> dict[str, float]:
    """Fit a logistic regression on each example and its negation, constraining word weights to be non-negative."""
    if examples.isEmpty():
        return KEYWORD_WEIGHTS
    training_df = examples.withColumn("label", explode(lit([0.0, 1.0]))).withColumn(
        "features",
        array_to_vector(
            array(*(expr(f"(2 * label - 1) * {name}") for name in FEATURES))
        ),
    )
    lower_bounds = Matrices.dense(
        1,
        len(FEATURES),
        [0.0 if name in WORD_FEATURES else -math.inf for name in FEATURES],
    )
    estimator = LogisticRegression(
        fitIntercept=False,
        regParam=0.01,
        tol=1e-4,
        lowerBoundsOnCoefficients=lower_bounds,
    )
    return dict(
        zip(
            FEATURES,
            estimator.fit(training_df).coefficients.toArray().tolist(),
            strict=True,
        )
    )


def _draw(num_buckets: Column | int, *hash_columns: str) -> Column:
    return pmod(xxhash64(*hash_columns), lit(num_buckets)).cast("int")


def _score(weights: dict[str, float], features: Sequence[str] = FEATURES) -> Column:
    return sum(col(name) * weights[name] for name in features)


def _to_fixed_point(score: Column) -> Column:
    return rint(score * SCORE_SCALE).cast("bigint")


def _pairwise_accuracy(weights: dict[str, float]) -> Column:
    """Return the fraction of correctly ordered pairs, counting a tie as 0.5."""
    return avg((signum(_score(weights)) + 1) / 2)
