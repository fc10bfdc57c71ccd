"""Exact Jaccard similarity self-join on trigram sets, using prefix filtering.

Each text's trigrams are sorted in one global order, rarest first. Similar texts differ in only a few
trigrams, so their first shared trigram falls in a short prefix of both, and only texts with overlapping
prefixes are compared (Bayardo, Ma and Srikant, "Scaling up all pairs similarity search", 2007). In a large
group, even a text's rarest trigrams can be frequent. The join key is then the triple of the first three
shared trigrams, which fall in a prefix of both texts for the same reason. A long text would produce too many
triples, so its trigrams are hashed into classes and only combined within a class: among the first
2c + 1 shared trigrams, one of c classes contains at least three (Wang et al., "Local similarity search for
unstructured text", 2016). The number of signatures is therefore linear in the text length.

Any fixed order yields the exact result, so approximate trigram frequencies are sufficient. Most
candidate pairs are then pruned by a 64-bit fingerprint in which each trigram flips one bit: the Hamming
distance between two fingerprints is a lower bound on the size of the sets' symmetric difference.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    count,
    explode,
    expr,
    from_json,
    get,
    greatest,
    least,
    lit,
    pmod,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    transform,
    xxhash64,
)

from hearthmap.functions import evaluate_once
from hearthmap.functions.text import grams
from hearthmap.operators.joins import repartition_across_cores, lookup
from hearthmap.scratch import materialize

NGRAM_SIZE = 3

# Trigram frequencies are counted in NGRAM_BUCKETS hash buckets and expressed per PARTS texts.
NGRAM_BUCKETS = 2**14
PARTS = 100_000

# A trigram's sort key is its frequency followed by this many bits of its hash.
HASH_BITS = 40

# A trigram expected in more than this many texts of its group is too frequent to be a join key on its own.
RARE_NGRAM_MAX_TEXTS = 200

# The number of trigram classes doubles whenever a text has more than this many trigrams per class.
NGRAMS_PER_CLASS = 48

# Tolerance that prevents floating-point error from tightening a bound.
EPSILON = 1e-9


def find_similar_texts(
    rows: DataFrame,
    group_col: str,
    text: str,
    threshold: float,
    rare_gram_texts: int = RARE_NGRAM_MAX_TEXTS,
) -> DataFrame:
    """Find all pairs of distinct texts within a group whose trigram Jaccard similarity is at least ``threshold``.

    Returns ``group_col``, ``text_a``, ``text_b`` (the greater in code point order) and ``similarity``.
    """
    texts = rows.selectExpr(group_col, f"{text} AS text").filter(
        f"{group_col} IS NOT NULL AND length(text) >= {NGRAM_SIZE}"
    )
    texts = materialize(
        repartition_across_cores(texts.distinct(), group_col, "text").withColumn(
            "grams", grams("text", NGRAM_SIZE)
        )
    )
    frequency_cutoffs = texts.groupBy(group_col).agg(
        (rare_gram_texts * PARTS / count("*")).alias("rare_up_to")
    )
    encoded_texts = materialize(
        lookup(texts, frequency_cutoffs, group_col, "left")
        .select(
            group_col,
            "text",
            "rare_up_to",
            F.size("grams").alias("size"),
            _sort_ngrams_by_frequency(texts).alias("keys"),
        )
        .withColumn(
            "bits",
            expr("aggregate(keys, 0L, (bits, key) -> bits ^ (1L << int(key % 64)))"),
        )
    )

    def build_join_side(name: str, shared: float, smallest_pair: str) -> DataFrame:
        signatures = _with_signatures(encoded_texts, shared, smallest_pair, threshold)
        return signatures.selectExpr(
            group_col,
            "signature",
            f"text AS {name}",
            f"size AS {name}_size",
            f"bits AS {name}_bits",
        )

    # The smaller set of a pair must share a larger fraction of its trigrams, so its prefix is shorter.
    smaller = build_join_side("small", 2 * threshold / (1 + threshold), "size")
    larger = build_join_side(
        "large", threshold, f"ceil({threshold}D * size - {EPSILON})"
    )
    max_diff_ratio = (1 - threshold) / (1 + threshold)
    ngrams_a = grams("text_a", NGRAM_SIZE)
    ngrams_b = grams("text_b", NGRAM_SIZE)
    return (
        larger.join(smaller.hint("merge"), ["signature", group_col])
        .filter(
            f"bit_count(small_bits ^ large_bits) <= {max_diff_ratio}D * (small_size + large_size) + {EPSILON}"
        )
        .filter(f"small_size >= {threshold}D * large_size - {EPSILON}")
        .filter(
            "small_size < large_size OR (small_size = large_size AND small < large)"
        )
        .groupBy(
            group_col,
            least("small", "large").alias("text_a"),
            greatest("small", "large").alias("text_b"),
        )
        .agg(F.max(expr("small_size + large_size")).alias("sizes"))
        .withColumn(
            "shared", evaluate_once(F.size(array_intersect(ngrams_a, ngrams_b)))
        )
        .selectExpr(
            group_col, "text_a", "text_b", "shared / (sizes - shared) AS similarity"
        )
        .filter(col("similarity") >= threshold)
    )


def _sort_ngrams_by_frequency(texts: DataFrame) -> Column:
    """Return an expression that maps ``grams`` to sort keys in ascending order of estimated frequency."""

    def hash_bucket(ngram: Column | str) -> Column:
        return pmod(F.hash(ngram), lit(NGRAM_BUCKETS))

    bucket_counts = (
        texts.select(explode("grams").alias("gram"))
        .groupBy(hash_bucket("gram"))
        .count()
    )
    counts = dict(bucket_counts.take(NGRAM_BUCKETS))
    num_texts = max(texts.count(), 1)
    frequencies = [
        min(-(-counts.get(index, 0) * PARTS // num_texts), PARTS)
        for index in range(NGRAM_BUCKETS)
    ]
    frequency_table = from_json(lit(json.dumps(frequencies)), "array<bigint>")

    def sort_key(ngram: Column) -> Column:
        hashed = shiftrightunsigned(xxhash64(ngram), 64 - HASH_BITS)
        return shiftleft(get(frequency_table, hash_bucket(ngram)), HASH_BITS) + hashed

    return sort_array(transform("grams", sort_key))


def _with_signatures(
    texts: DataFrame, shared: float, smallest_pair: str, threshold: float
) -> DataFrame:
    """Explode each text into one row per ``signature`` (join key).

    ``shared`` is the minimum fraction of a text's trigrams that any match must contain. The smaller set of a pair
    determines whether triples are used and the number of classes. Its size ranges from ``smallest_pair`` to
    ``size``, so signatures are generated for every configuration in that range.
    """
    triple_size_cutoff = 2 / threshold + EPSILON
    # A low threshold needs larger classes to guarantee that a pair shares three trigrams within one class.
    ngrams_per_class = max(NGRAMS_PER_CLASS, math.ceil(6 / threshold))

    def log2_num_classes(size: str) -> str:
        return f"if({size} <= {ngrams_per_class}, 0, length(bin(({size} - 1) DIV {ngrams_per_class})))"

    max_unshared = f"int(size - ceil({shared}D * size - {EPSILON}))"
    is_rare = f"key >> {HASH_BITS} <= rare_up_to"
    single_keys = f"filter(slice(keys, 1, {max_unshared} + 1), key -> {is_rare} OR {smallest_pair} <= {triple_size_cutoff})"
    frequent_keys = f"filter(slice(keys, 1, {max_unshared} + 2 * classes + 1), key -> NOT ({is_rare}))"
    class_counts = f"transform(sequence({log2_num_classes(smallest_pair)}, {log2_num_classes('size')}), times -> shiftleft(1, times))"
    # Triples are unnecessary if every trigram that could be the first shared one is rare.
    needs_triples = f"size > {triple_size_cutoff} AND get(keys, {max_unshared}) >> {HASH_BITS} > rare_up_to"
    class_keys = f"filter({frequent_keys}, key -> key % classes = class)"
    keys_by_class = f"flatten(transform({class_counts}, classes -> transform(sequence(0, classes - 1), class -> {class_keys})))"
    triples = (
        "flatten(transform(own, (first, i) -> flatten(transform(slice(own, i + 2, size(own)), (second, j) -> "
        "transform(slice(own, i + j + 3, size(own)), third -> xxhash64(first, second, third))))))"
    )
    signatures = f"concat({single_keys}, if({needs_triples}, flatten(transform({keys_by_class}, own -> {triples})), array()))"
    return texts.withColumn("signature", explode(expr(signatures)))
