"""Tests for similarity sketches, and for near-duplicate grouping against a brute-force all-pairs comparison."""

import random
from itertools import accumulate

import numpy as np
import pytest

from hearthmap.llm import set_links
from hearthmap.llm.arrays import lengths_to_offsets, mix64
from hearthmap.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from hearthmap.llm.sketches import EMPTY_BIN, compute_similarity_sketches
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    brute_force_groups,
    documents,
    apply_random_edits,
    prose,
)
from tests.support import assert_same_rows


def build_sketches(sets, size):
    return compute_similarity_sketches(
        mix64(np.concatenate(sets)), lengths_to_offsets(list(map(len, sets))), size
    )


def make_numbered_words(start, end):
    return " ".join(f"w{i}" for i in range(start, end))


def test_sketch_fills_all_bins_and_union_is_elementwise_minimum():
    sets = [
        np.arange(1),
        np.arange(1, 4),
        np.arange(4, 3000),
        np.arange(4),
        np.arange(3000),
        np.arange(0),
    ]
    singleton, small, large, small_union, full_union, empty = build_sketches(sets, 64)
    assert EMPTY_BIN not in singleton and set(empty) == {EMPTY_BIN}
    assert (small_union == np.minimum(singleton, small)).all() and (
        full_union == np.minimum(small_union, large)
    ).all()


@pytest.mark.parametrize("third", [1, 10, 500])
def test_sketch_match_rate_concentrates_around_jaccard_similarity(third):
    left, right = (
        build_sketches(
            [
                10_000 * trial + np.arange(start, start + 2 * third)
                for trial in range(300)
            ],
            128,
        )
        for start in (0, third)
    )
    match_rates = (left == right).mean(axis=1)
    assert match_rates.mean() == pytest.approx(1 / 3, abs=0.01)
    assert match_rates.std() < 1.15 * (2 / 9 / 128) ** 0.5


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(85), SimilarityConfig(80, band_size=2)],
    ids=["usual", "crowded"],
)
def test_groups_match_brute_force(spark, configure, similarity):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    texts = [
        *(
            apply_random_edits(prose(150, seed=1), 1 + seed % 4, seed)
            for seed in range(300)
        ),
        *accumulate(
            range(25),
            lambda text, seed: apply_random_edits(text, 2, seed),
            initial=prose(160, seed=2),
        ),
        *(f"{prose(80, seed=3)} {prose(2 + seed % 30, seed)}" for seed in range(150)),
        *[prose(50, seed=6), prose(50, seed=6).upper().replace(" ", "\n\t")] * 40,
        *(
            make_numbered_words(0, 21),
            make_numbered_words(0, 24),
            make_numbered_words(100, 188),
            make_numbered_words(100, 203),
            "one two three",
            "É",
            "é",
        ),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *((1000 + i * 7919 % 1009, text) for i, text in enumerate(texts)),
    ]
    docs_df = documents(spark, rows, "component_id", "size", "node", "text_hash")
    assert_same_rows(
        find_near_duplicate_groups(docs_df, similarity),
        brute_force_groups(rows, similarity.percent),
    )


def test_variants_without_original_are_grouped_with_few_comparisons(spark, monkeypatch):
    original_confirmed = set_links._confirmed
    comparison_counts = []

    def spy_confirmed(pairs_df, sets_df, percent):
        comparison_counts.append(pairs_df.count())
        return original_confirmed(pairs_df, sets_df, percent)

    monkeypatch.setattr(set_links, "_confirmed", spy_confirmed)
    monkeypatch.setattr(set_links, "SLICE_SETS", 128)
    monkeypatch.setattr(set_links, "FEW_MEETINGS", 0)
    monkeypatch.setattr("hearthmap.operators.joins.BROADCAST_BYTES", -1)
    rows = [
        (
            doc_id,
            apply_random_edits(make_numbered_words(0, 300), 1 + doc_id % 5, doc_id),
        )
        for doc_id in range(700)
    ]
    assert_same_rows(
        find_near_duplicate_groups(documents(spark, rows), SimilarityConfig(85)),
        brute_force_groups(rows, 85),
    )
    assert sum(comparison_counts) < 8 * len(rows)


def test_templated_documents_are_grouped_exactly_with_few_candidate_pairs(
    spark, monkeypatch
):
    original_meetings = set_links._meetings
    candidate_counts = []
    rng = random.Random(0)

    def spy_meetings(entries_df, *args):
        candidate_counts.append(
            entries_df.selectExpr("coalesce(sum(if(major, 0, holders)), 0)").first()[0]
        )
        return original_meetings(entries_df, *args)

    for name, value in (
        ("_meetings", spy_meetings),
        ("CROWD_SETS", 16),
        ("FEW_MEETINGS", 20_000),
    ):
        monkeypatch.setattr(set_links, name, value)
    templated_docs = (
        [
            f"{make_numbered_words(24 * n, 24 * n + 24)} slot{rng.randrange(20)}"
            for n in range(5)
        ]
        for _ in range(1200)
    )
    rows = [
        (doc_id, " ".join([*parts, make_numbered_words(900, 904)]))
        for doc_id, parts in enumerate(templated_docs)
    ]
    expected = brute_force_groups(rows, 85)
    assert_same_rows(
        find_near_duplicate_groups(documents(spark, rows), SimilarityConfig(85)),
        expected,
    )
    assert (
        100 < sum(is_kept for *_, is_kept in expected) < 1100
        and sum(candidate_counts) < len(rows) ** 2 / 20
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = prose(300, seed=7)
    docs_df = documents(
        spark,
        [*EDGE_CASE_ROWS, (71, text), (70, apply_random_edits(text, 2, 1)), (71, text)],
        "kept",
        "text_hash",
    )
    expected = [
        *EDGE_CASE_ROWS[:-3],
        *EDGE_CASE_ROWS[-2:],
        (70, apply_random_edits(text, 2, 1)),
    ]
    assert_same_rows(
        drop_near_duplicates(docs_df), [(*row, "extra", "extra") for row in expected]
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0
