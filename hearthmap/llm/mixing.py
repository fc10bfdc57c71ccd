"""Mix sources to target weights by Poisson resampling, using only built-in Spark functions.

A source's sampling rate is its share of the budget divided by its size. The number of copies of each
document is Poisson distributed with that mean. It is drawn by inverse transform sampling from a hash of
the document, so tasks need no coordination and retries are deterministic.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    ceil,
    col,
    exp,
    explode,
    greatest,
    inline,
    lit,
    octet_length,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from hearthmap.llm.frames import broadcast_if_small, working_name
from hearthmap.operators.joins import lookup
from hearthmap.scratch import materialize

# Larger means are split into equal parts whose samples are summed, so that exp(-mean) never underflows.
MAX_POISSON_MEAN = 16
# At MAX_POISSON_MEAN, the probability of a higher count is far below the resolution of the uniform variate.
MAX_POISSON_TERMS = 80


def compute_temperature_weights(
    docs: DataFrame, temperature: float, size: Column | None = None
) -> DataFrame:
    """Weight each source by ``size ** (1 / temperature)``. A temperature of 1 keeps the mix; higher values flatten it."""
    return _compute_source_sizes(docs, size).select(
        "source", F.pow("size", 1 / temperature).alias("weight")
    )


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | DataFrame,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Return the sampling ``rate`` for each ``source`` with a positive size and weight."""
    if isinstance(weights, Mapping):
        entries = (
            struct(lit(source).cast("string"), lit(float(weight)))
            for source, weight in weights.items()
        )
        weights_array = array(*entries).cast(
            "array<struct<source string, weight double>>"
        )
        weights = docs.sparkSession.range(1).select(inline(weights_array))
    valid_weights = (
        weights.filter("weight > 0 AND NOT isnan(weight)")
        .groupBy("source")
        .agg(F.sum("weight").alias("weight"))
    )
    sources = materialize(
        lookup(
            _compute_source_sizes(docs, size).filter("size > 0"),
            valid_weights,
            "source",
            nulls_match=True,
        )
    )
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    rate = col("weight") / lit(total_weight) * lit(total_size) * epochs / col("size")
    return sources.select("source", rate.cast("double").alias("rate"))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | DataFrame,
    epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Upsample or downsample each ``source`` to match its weight, then shuffle the documents globally.

    ``weights`` is a mapping or a DataFrame of ``source`` and ``weight``. Shares are measured in documents,
    or in the unit of ``size``, such as characters. The expected output size is ``epochs`` times the total
    size of the weighted sources. The result has one row per copy, sorted by ``shuffle_key``, with
    ``copy`` numbering a document's copies from 0. Both overwrite existing columns of the same name.

    A null source is treated as a regular source, and a null size counts as 0. Sources without a positive
    size and weight are dropped and the remaining weights are renormalized. Null, empty and very long
    texts pass through unchanged. Sampling depends on ``seed``, ``doc_id``, ``source`` and ``text``, null or
    not, so duplicate rows are all counted and get the same number of copies. Their copies tie on
    ``shuffle_key``; tied rows are all kept, adjacent and in unspecified order. Empty input yields an empty result.
    """
    if epochs < 0:
        raise ValueError("epochs must not be negative")
    source_col, rate_col, hash_col = map(working_name, ("source", "rate", "draw"))
    rates = broadcast_if_small(
        compute_sampling_rates(docs, weights, epochs, size), octet_length("source")
    ).toDF(source_col, rate_col)
    docs_with_rates = docs.join(rates, col("source").eqNullSafe(col(source_col)))
    docs_with_rates = docs_with_rates.withColumn(
        hash_col, xxhash64(lit(seed), "doc_id", "source", "text")
    )
    copy_indices = sequence(lit(-1), sample_poisson(col(rate_col), col(hash_col)) - 1)
    copies = docs_with_rates.withColumn("copy", explode(array_remove(copy_indices, -1)))
    return (
        copies.withColumn("shuffle_key", xxhash64("copy", hash_col))
        .drop(source_col, rate_col, hash_col)
        .orderBy("shuffle_key")
    )


def sample_poisson(mean: Column, row_hash: Column) -> Column:
    """Return a Poisson sample with the given mean, derived deterministically from ``row_hash``."""
    n_parts = greatest(ceil(mean / MAX_POISSON_MEAN), lit(1))

    def add_partial_sample(acc: Column, part_index: Column) -> Column:
        uniform = shiftrightunsigned(xxhash64(row_hash, part_index), 16) / 2.0**48
        return acc + poisson_quantile(mean / n_parts, uniform)

    return aggregate(sequence(lit(1), n_parts), lit(0), add_partial_sample)


def poisson_quantile(mean: Column, uniform: Column) -> Column:
    """Return the smallest count whose CDF exceeds ``uniform``. ``mean`` must be at most ``MAX_POISSON_MEAN``."""

    def make_state(count: Column, probability: Column, remaining: Column) -> Column:
        return struct(
            count.alias("count"), probability.alias("chance"), remaining.alias("left")
        )

    def update_state(state: Column, count: Column) -> Column:
        next_state = make_state(
            count, state["chance"] * mean / count, state["left"] - state["chance"]
        )
        return when(state["left"] >= state["chance"], next_state).otherwise(state)

    counts = sequence(lit(1), lit(MAX_POISSON_TERMS))
    return aggregate(
        counts,
        make_state(lit(0), exp(-mean), uniform),
        update_state,
        lambda state: state["count"],
    )


def _compute_source_sizes(docs: DataFrame, size: Column | None) -> DataFrame:
    return docs.groupBy("source").agg(
        F.sum(lit(1) if size is None else size).alias("size")
    )
