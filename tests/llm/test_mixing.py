"""Tests for source mixing by Poisson resampling."""

import math
from collections import Counter
from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import avg, col, length, lit, variance

from hearthmap.llm.mixing import (
    mix_sources,
    sample_poisson,
    poisson_quantile,
    compute_sampling_rates,
    compute_temperature_weights,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import assert_same_rows, get_physical_plan


@pytest.fixture
def corpus(spark):
    source_expr = "CASE WHEN id < 9000 THEN 'web' WHEN id < 9900 THEN 'books' WHEN id < 9990 THEN 'code' END AS source"
    return spark.range(10_000).selectExpr(
        "id AS doc_id", "repeat('x', if(id < 9000, 1, 10)) AS text", source_expr
    )


def quantile(mean, uniform):
    probabilities = (
        math.exp(-mean) * mean**count / math.factorial(count) for count in range(99)
    )
    return sum(cdf <= uniform for cdf in accumulate(probabilities))


def test_copies_match_reference_sampling_from_hashes(corpus):
    weights = {"web": 0.5, "books": 0.3, "code": 0.175, None: 0.025}
    hashes_expr = "transform(array(1L, 2L), part -> xxhash64(xxhash64(7, doc_id, source, text), part))"
    rows = corpus.selectExpr("doc_id", "source", hashes_expr).collect()
    source_counts = Counter(row.source for row in rows)
    expected = []
    for doc_id, source, hashes in rows:
        rate = weights[source] * len(rows) / source_counts[source]
        part_hashes = hashes[: math.ceil(rate / 16)]
        count = sum(
            quantile(rate / len(part_hashes), (part_hash % 2**64 >> 16) / 2**48)
            for part_hash in part_hashes
        )
        expected += [(doc_id, copy) for copy in range(count)]
    assert_same_rows(
        mix_sources(corpus, weights, seed=7).select("doc_id", "copy"), expected
    )


def test_tied_copies_of_duplicate_rows_are_preserved_and_adjacent(spark):
    docs_df = documents(spark, [(i % 20, "text") for i in range(60)], "source")
    ordered_rows = (
        mix_sources(docs_df, {"extra": 1}, epochs=3)
        .select("shuffle_key", "doc_id", "copy")
        .collect()
    )
    assert {len(list(group)) for _, group in groupby(ordered_rows)} == {3}


def test_poisson_quantile_inverts_cdf(spark):
    cases = [
        (mean, step / 97) for mean in (0.0, 0.2, 1.0, 7.5, 16.0) for step in range(97)
    ]
    cases_df = spark.createDataFrame(cases, "mean double, uniform double")
    result_df = cases_df.select("*", poisson_quantile(col("mean"), col("uniform")))
    assert_same_rows(result_df, [(*case, quantile(*case)) for case in cases])


@pytest.mark.parametrize("mean", [0.3, 2.0, 900.0])
def test_poisson_samples_have_expected_mean_and_variance(spark, mean):
    counts_df = spark.range(4000).select(
        sample_poisson(lit(mean), col("id")).alias("n")
    )
    sample_mean, sample_variance = counts_df.agg(avg("n"), variance("n")).first()
    assert sample_mean == pytest.approx(mean, abs=4 * math.sqrt(mean / 4000))
    assert sample_variance == pytest.approx(mean, rel=0.15)


def test_sampling_rates_split_budget_across_eligible_sources(corpus):
    weights = {"web": 1, "books": 3, "code": 0, "absent": 5}
    assert_same_rows(
        compute_sampling_rates(corpus, weights), [("web", 0.275), ("books", 8.25)]
    )
    assert_same_rows(
        compute_sampling_rates(corpus, weights, 2, length("text")),
        [("web", 1.0), ("books", 3.0)],
    )
    assert {
        round(rate, 9)
        for _, rate in compute_sampling_rates(
            corpus, compute_temperature_weights(corpus, 1)
        ).collect()
    } == {1}


def test_mix_matches_weights_and_is_shuffled_without_python_udfs(corpus):
    mixed_df = mix_sources(corpus, {"web": 0.4, "books": 0.3, "code": 0.2, None: 0.1})
    rows = mixed_df.collect()
    assert "Python" not in get_physical_plan(mixed_df)
    assert [row.shuffle_key for row in rows] == sorted(row.shuffle_key for row in rows)
    for sample in (rows, rows[:2000]):
        proportions = {
            source: count / len(sample)
            for source, count in Counter(row.source for row in sample).items()
        }
        assert proportions == pytest.approx(
            {"web": 0.4, "books": 0.3, "code": 0.2, None: 0.1}, abs=0.04
        )
    counts = Counter(row.doc_id for row in rows)
    assert {(row.doc_id, row["copy"]) for row in rows} == {
        (doc_id, n) for doc_id in counts for n in range(counts[doc_id])
    }


def test_mix_depends_on_seed_not_partitioning(corpus):
    def collect_doc_ids(docs_df, seed):
        return (
            mix_sources(docs_df, {"books": 1, "code": 1}, seed=seed)
            .select("doc_id")
            .collect()
        )

    assert (
        collect_doc_ids(corpus, 1)
        == collect_doc_ids(corpus.repartition(7), 1)
        != collect_doc_ids(corpus, 2)
    )


def test_mix_preserves_edge_case_rows_and_columns(spark):
    docs_df = documents(
        spark, EDGE_CASE_ROWS, "source", "rate", "weight", "size", "copy", "shuffle_key"
    )
    mixed_df = mix_sources(docs_df, compute_temperature_weights(docs_df, 2), epochs=20)
    assert mixed_df.columns == docs_df.columns
    assert_same_rows(
        mixed_df.filter("copy = 0 AND rate = 'extra'").select("doc_id", "text"),
        EDGE_CASE_ROWS,
    )
    assert (
        mix_sources(docs_df.limit(0), {"extra": 1}).count()
        == mix_sources(docs_df, {}).count()
        == 0
    )
