"""Collocation mining: find phrases whose parts co-occur far more often than expected by chance."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, explode, expr, lit, sequence, size, split

from hearthmap.llm.phrase_graph import build_graph, count_phrases
from hearthmap.operators.joins import lookup
from hearthmap.operators.ranking import top_k
from hearthmap.scratch import materialize, short_lived_steps

# Score of a phrase whose parts are statistically independent.
INDEPENDENCE_SCORE = 1000


@dataclass(frozen=True)
class CollocationConfig:
    """Thresholds for collocation mining.

    Reports the ``top`` phrases per language that have 2 to ``max_words`` words and at least ``min_count``
    occurrences. A phrase is dropped as subsumed if a longer qualifying phrase contains it and accounts for at
    least ``absorbed_percent`` percent of its occurrences.
    """

    min_count: int = 100
    max_words: int = 5
    absorbed_percent: int = 100
    top: int = 2000


def mine_collocations(
    docs_df: DataFrame, config: CollocationConfig = CollocationConfig()
) -> DataFrame:
    """Rank phrases per ``lang`` across all documents, returning the ``score_phrases`` columns plus ``rank``.

    ASCII letters are lowercased. Text is split into segments at ``.,;:!?`` and line breaks, then tokenized on
    spaces and tabs; phrases never span segments. Overlapping occurrences are all counted. Score ties are broken by
    descending frequency, then by UTF-8 byte order.

    A null language is treated as 'und', null or empty texts contribute no words, and long texts are not truncated.
    Duplicate rows are all counted, other columns are ignored, and empty input yields an empty result.
    """
    with short_lived_steps(docs_df.sparkSession):
        graph = build_graph(docs_df, config.max_words)
        counts_df = materialize(
            count_phrases(graph, config.max_words, config.min_count), lasting=True
        )
    scored_df = score_phrases(counts_df, config.absorbed_percent)
    return top_k(
        scored_df, ["lang"], [desc("score"), desc("count"), "phrase"], config.top
    )


def score_phrases(counts_df: DataFrame, absorbed_percent: int) -> DataFrame:
    """Score the multi-word phrases that are not subsumed by a longer phrase.

    Each two-way split of a phrase scores ``floor(1000 * count * total_words / (head_count * rest_count))``. The
    phrase's ``score`` is the minimum over its splits, with ties going to the earliest, so a phrase scores highly
    only if its parts are strongly associated at every split point.
    """
    phrases_df = counts_df.withColumn("words", split("phrase", " ")).filter(
        "size(words) > 1"
    )
    # Counts never increase with phrase length, so it is enough to check superphrases that are one word longer.
    subphrase_expr = "explode(transform(array(1, 2), start -> array_join(slice(words, start, size(words) - 1), ' ')))"
    superphrase_counts_df = phrases_df.filter("size(words) > 2").selectExpr(
        "lang", f"{subphrase_expr} AS phrase", "count"
    )
    superphrase_counts_df = superphrase_counts_df.groupBy("lang", "phrase").agg(
        F.max("count").alias("around")
    )
    candidates_df = lookup(
        phrases_df, superphrase_counts_df, ["lang", "phrase"], "left"
    )
    splits_df = candidates_df.filter(
        f"around IS NULL OR 100 * around < {absorbed_percent:d} * count"
    )
    splits_df = splits_df.withColumn(
        "cut", explode(sequence(lit(1), size("words") - 1))
    ).hint("merge")
    for count_col, slice_args in (
        ("head_count", "1, cut"),
        ("rest_count", "cut + 1, size(words)"),
    ):
        splits_df = splits_df.withColumn(
            "part", expr(f"array_join(slice(words, {slice_args}), ' ')")
        )
        splits_df = lookup(
            splits_df, counts_df.toDF("lang", "part", count_col), ["lang", "part"]
        )
    splits_df = lookup(
        splits_df,
        counts_df.filter("phrase = ''").selectExpr("lang", "count AS total_words"),
        "lang",
    )
    score_expr = f"({INDEPENDENCE_SCORE}BD * count * total_words) DIV (1BD * head_count * rest_count) AS score"
    min_score_split = expr(
        f"min(struct({score_expr}, cut, head_count, rest_count)) AS weakest"
    )
    scored_df = splits_df.groupBy("lang", "phrase", "count", "total_words").agg(
        min_score_split
    )
    return scored_df.selectExpr("* EXCEPT (weakest)", "weakest.*")
