"""Tests for quality rule statistics, the isolation forest and threshold calibration."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from hearthmap.llm import quality_rules
from hearthmap.llm.isolation_forest import IsolationForest
from hearthmap.llm.quality_rules import (
    DEFAULT_THRESHOLD,
    fit_quality_rules,
    compute_rule_statistics,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    junk,
    prose,
    split_words,
)
from tests.support import assert_same_rows, make_df

ROWS = [
    (doc_id, (junk if doc_id % 10 == 0 else prose)(20 + doc_id % 150, doc_id))
    for doc_id in range(600)
]


def plain_counts(text):
    words = split_words(text)
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    num_repeated_words = len(
        {
            start + k
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(5)
        }
    )
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 10 or 100 * num_repeated_words > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        base_failed,
    )


def labels(spark, rows):
    return make_df(spark, "doc_id bigint, quality int", rows)


@pytest.fixture(scope="module")
def rules(spark):
    label_rows = [(doc_id, int(doc_id % 10 != 0)) for doc_id in range(300)]
    return fit_quality_rules(
        documents(spark, ROWS, "label", "shares"),
        labels(spark, [*label_rows, (None, 0), (1, None)]),
    )


def test_rule_counts_match_reference():
    rng = random.Random(0)
    texts = [
        "".join(
            rng.choices(["a ", "a ", "é# ", "\n", "a\n", "\r"], k=rng.randrange(30))
        )
        for _ in range(2000)
    ]
    boundary_text = " ".join(map(str, [*range(45), *range(5)]))
    for chunk in (
        texts,
        [text or "" for text in EDGE_CASE_TEXTS],
        [""],
        [boundary_text, boundary_text.replace(" 20", "")],
    ):
        counts, _ = compute_rule_statistics(pa.array(chunk))
        assert list(zip(*counts.values(), strict=True)) == list(
            map(plain_counts, chunk)
        )
    assert counts["base_failed"].tolist() == [False, True]


def test_anomaly_score_increases_with_distance_even_for_constant_features():
    points = np.column_stack(
        [np.random.default_rng(0).normal(0.3, 0.03, 1000), np.zeros(1000)]
    )
    forest = IsolationForest.grow(points, trees=100, points_per_tree=256, seed=0)
    center, near_y, far_y, far_x = forest.anomaly(
        np.array([[0.3, 0], [0.3, 0.005], [0.3, 0.5], [0.9, 0]])
    )
    assert center <= near_y < 0.6 < 0.8 < min(far_y, far_x)


def test_anomaly_scores_match_recursive_tree_traversal():
    points = np.random.default_rng(1).random((40, 3)).round(1)[[*range(40), 0, 0, 0, 1]]
    forest = IsolationForest.grow(points, trees=5, points_per_tree=len(points), seed=2)

    def path_length(point, node, samples):
        if forest.child[node] == node:
            n = len(samples)
            return (
                2 * (math.log(n - 1) + np.euler_gamma - (n - 1) / n)
                if n > 2
                else n == 2
            )
        feature = forest.feature[node]
        split = forest.split[node]
        child_samples = [
            sample
            for sample in samples
            if (sample[feature] > split) == (point[feature] > split)
        ]
        return 1 + path_length(
            point, forest.child[node] + (point[feature] > split), child_samples
        )

    query_points = np.vstack([points, [[2, 2, 2], [0.5, -1, 0.5]]])
    mean_path_lengths = np.array(
        [
            sum(path_length(point, root, points) for root in range(5)) / 5
            for point in query_points
        ]
    )
    assert forest.anomaly(query_points) == pytest.approx(
        2 ** -(mean_path_lengths / mean_path_lengths[: len(points)].mean())
    )


def test_threshold_minimizes_misclassifications_regardless_of_join_strategy(
    spark, monkeypatch
):
    label_by_id = {
        doc_id: int(doc_id % 10 != 0) ^ (doc_id % 17 == 0) for doc_id in range(300)
    }
    fitted = fit_quality_rules(
        documents(spark, ROWS), labels(spark, label_by_id.items())
    )
    scored_rows = (
        fitted.judge(documents(spark, ROWS[:300])).filter("NOT base_failed").collect()
    )
    error_counts = [
        sum(
            (row.anomaly < step / 1000) != label_by_id[row.doc_id]
            for row in scored_rows
        )
        for step in range(1002)
    ]
    best_thresholds = [
        step / 1000
        for step, count in enumerate(error_counts)
        if count == min(error_counts)
    ]
    assert min(error_counts) > 0 and fitted.limit == pytest.approx(
        best_thresholds[len(best_thresholds) // 2]
    )

    monkeypatch.setattr(quality_rules, "BROADCAST_BYTES", 0)
    refitted = fit_quality_rules(
        documents(spark, ROWS), labels(spark, label_by_id.items())
    )
    assert refitted.limit == fitted.limit and np.array_equal(
        refitted.forest.split, fitted.forest.split
    )


def test_fit_and_filter_leave_session_config_unchanged(spark):
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    original_conf = spark.conf.getAll
    docs_df = documents(spark, ROWS[:20])
    fit_quality_rules(docs_df, labels(spark, [])).filter(docs_df).count()
    assert spark.conf.getAll == original_conf


def test_calibrated_threshold_separates_unlabeled_junk_from_prose(spark, rules):
    assert rules.limit != DEFAULT_THRESHOLD
    assert_same_rows(
        rules.filter(documents(spark, ROWS[300:])),
        [row for row in ROWS[300:] if row[0] % 10],
    )


def test_scores_edge_case_rows(spark, rules):
    scored_df = rules.judge(
        documents(spark, EDGE_CASE_ROWS, "N_WORDS", "kept", "found")
    )
    assert scored_df.filter("base_failed AND kept OR found != 'extra'").count() == 0
    assert_same_rows(
        scored_df.drop("kept", "anomaly", "found"),
        [(*row, *plain_counts(row[1])) for row in EDGE_CASE_ROWS],
    )


@pytest.mark.parametrize(
    "rows",
    [[], ROWS[1:2], [row for row in ROWS if row[0] % 10]],
    ids=["empty", "one", "clean"],
)
def test_keeps_clean_documents_when_fitted_without_labels(spark, rows):
    docs_df = documents(spark, rows)
    assert_same_rows(
        fit_quality_rules(docs_df, labels(spark, [])).filter(docs_df), rows
    )
