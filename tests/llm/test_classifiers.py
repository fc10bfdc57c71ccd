"""Tests for the quality and toxicity classifiers. The insults here are synthetic test data."""

import math
import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest

from hearthmap.llm.quality_classifier import (
    BagForwardPass,
    QualityModel,
    fit_quality_model,
    init_weights,
    extract_passage_features,
)
from hearthmap.llm.toxicity import (
    PassageWindows,
    ToxicityModel,
    generate_counterfactuals,
    fit_toxicity_model,
    term_uses,
)
from hearthmap.llm.training import SampleLimits, sample_labelled_docs
from hearthmap.llm.word_lists import STOP_WORDS
from hearthmap.llm.words import Words
from tests.llm.corpus import (
    ASCII_LOWERCASE_TABLE,
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    junk,
    prose,
)
from tests.support import assert_same_rows, make_df, collect_sorted_rows

IDENTITY_GROUPS = (("martian", "venusian", "jovian"),)


def labels(spark, rows):
    return make_df(
        spark,
        "doc_id bigint, quality int, toxic int",
        [(doc_id, label, label) for doc_id, label in rows],
    )


def scores(spark, model, texts):
    return [
        row.score
        for row in model.score(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    ]


def make_noisy_document(doc_id):
    """Generate a ten-passage document, with one noisy passage if ``doc_id`` is odd."""
    return " ".join(
        (junk if doc_id % 2 and n == doc_id % 10 else prose)(64, 10 * doc_id + n)
        for n in range(10)
    )


def test_sampling_respects_limits_and_is_independent_of_partitioning(spark):
    docs_df = documents(
        spark,
        [
            *((doc_id, "x" * 100) for doc_id in range(50)),
            *[(0, "x" * 100)] * 30,
            (None, "y"),
        ],
    )
    labels_df = labels(
        spark, [*((doc_id, 1) for doc_id in range(40)), (0, 0), (41, None), (None, 1)]
    )
    full_sample_df = sample_labelled_docs(docs_df, labels_df, "quality", SampleLimits())
    assert sorted(row.label for row in full_sample_df.collect()) == [0.5, *[1] * 39]
    limited_rows = collect_sorted_rows(
        sample_labelled_docs(docs_df, labels_df, "quality", SampleLimits(documents=7))
    )
    assert len(limited_rows) == 7
    assert limited_rows == collect_sorted_rows(
        sample_labelled_docs(
            docs_df.repartition(5), labels_df, "quality", SampleLimits(text_bytes=799)
        )
    )


def reference_passage_features(text):
    """Yield each passage's feature vector, computed with non-vectorized loops."""
    data = text.encode()
    matches = list(re.finditer(rb"\S+", text.translate(ASCII_LOWERCASE_TABLE).encode()))
    words = [match[0] for match in matches]
    buckets = (Words(pa.array([text]), lower=True).hashes % 64).tolist()
    ngrams = [tuple(words[i : i + 4]) for i in range(len(words) - 3)]
    repeated_indices = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngrams.count(ngram) > 1
        for k in range(4)
    }
    byte_classes = [
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.digits,
        " ",
        "\n",
        *string.punctuation,
    ]
    byte_classes = [
        *(set(byte_class.encode()) for byte_class in byte_classes),
        set(range(128, 256)),
    ]
    byte_classes.append(set(range(256)).difference(*byte_classes))
    num_passages = max(math.ceil(len(words) / 64), 1)
    for passage_index in range(num_passages):
        word_indices = range(
            passage_index * len(words) // num_passages,
            (passage_index + 1) * len(words) // num_passages,
        )
        end = (
            matches[word_indices.stop].start()
            if passage_index + 1 < num_passages
            else len(data)
        )
        passage = data[
            matches[word_indices.start].start() if passage_index else 0 : end
        ]
        word_counts = [
            *(
                sum(min(len(words[i]), 16) == length for i in word_indices)
                for length in range(1, 17)
            ),
            *(sum(buckets[i] == bucket for i in word_indices) for bucket in range(64)),
            sum(words[i].decode() in STOP_WORDS for i in word_indices),
            sum(i > 0 and words[i] == words[i - 1] for i in word_indices),
            len(repeated_indices.intersection(word_indices)),
        ]
        byte_ratios = [
            sum(byte in byte_class for byte in passage) / max(len(passage), 1)
            for byte_class in byte_classes
        ]
        yield np.sqrt(
            [
                *byte_ratios,
                *(total / max(len(word_indices), 1) for total in word_counts),
                len(word_indices) / 64,
            ]
        )


def test_quality_score_matches_reference(spark):
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.5, value.shape)
        for name, value in init_weights(rng).items()
    }
    texts = [
        *EDGE_CASE_TEXTS[1:-1],
        make_noisy_document(3),
        prose(64, 1),
        prose(65, 1),
        f" {prose(90, 2)}\n{prose(90, 2).upper()} ",
    ]

    def reference_score(text):
        encoded = [
            np.tanh(row @ weights["encoder"] + weights["encoder_bias"])
            for row in reference_passage_features(text)
        ]
        gated = (
            np.tanh(row @ weights["content"]) / (1 + np.exp(-row @ weights["gate"]))
            for row in encoded
        )
        pooled = np.average(
            encoded,
            axis=0,
            weights=[math.exp(row @ weights["attention"]) for row in gated],
        )
        return 1 / (
            1 + math.exp(-pooled @ weights["scorer"] - weights["scorer_bias"][0])
        )

    assert scores(spark, QualityModel(weights), texts) == pytest.approx(
        list(map(reference_score, texts)), abs=1e-6
    )


def test_attention_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.3, value.shape)
        for name, value in init_weights(rng).items()
    }
    features, bounds = extract_passage_features(
        pa.array([make_noisy_document(1), "", prose(200, 2)])
    )
    targets = np.array([0, 1, 1])

    def compute_loss(overrides):
        return -np.log(
            np.abs(
                1
                - targets
                - BagForwardPass(weights | overrides, features, bounds).scores
            )
        ).mean()

    for name, gradient in (
        BagForwardPass(weights, features, bounds).gradient(targets).items()
    ):
        perturbation = rng.normal(0, 1e-5, gradient.shape)
        loss_delta = compute_loss({name: weights[name] + perturbation}) - compute_loss(
            {name: weights[name] - perturbation}
        )
        assert loss_delta == pytest.approx(
            2 * (gradient * perturbation).sum(), rel=1e-4
        )


def test_attention_locates_noisy_passage_in_held_out_documents(spark):
    docs_df = documents(
        spark, [(doc_id, make_noisy_document(doc_id)) for doc_id in range(300)]
    )
    model = fit_quality_model(
        docs_df, labels(spark, [(doc_id, 1 - doc_id % 2) for doc_id in range(200)])
    )
    held_out = model.score(docs_df.filter("doc_id >= 200")).collect()
    assert all((row.score < 0.5) == row.doc_id % 2 for row in held_out)
    assert all(
        0 <= row.top_passage - row.doc_id % 10 <= 1
        for row in held_out
        if row.doc_id % 2
    )


def test_counterfactuals_swap_identity_terms_for_all_alternatives(spark):
    pairs_df = generate_counterfactuals(
        documents(
            spark, [(1, "Martians. A Martian met a “jovian”! No more."), (2, None)]
        ),
        IDENTITY_GROUPS,
    )
    counterfactuals = [" a venusian met a “martian”", " a jovian met a “venusian”"]
    assert_same_rows(
        pairs_df,
        [
            (" a martian met a “jovian”", counterfactual)
            for counterfactual in counterfactuals
        ],
    )


def hash_words(words):
    return Words(pa.array([" ".join(words)])).hashes.view(np.int64)


def make_random_texts(count):
    rng = random.Random(0)
    return [
        " ".join(rng.choices(["dolt", "oaf", "tea"], [1, 2, 9], k=rng.randrange(90)))
        for _ in range(count)
    ]


@pytest.mark.parametrize("passage_words", [1, 7, 250])
def test_toxicity_score_matches_sliding_window_max_reference(spark, passage_words):
    weights = {"dolt": 0.3, "oaf": 0.02}
    model = ToxicityModel(
        hash_words(weights), np.array([*weights.values()]), -3.0, -0.5, passage_words
    )
    texts = [
        "",
        "Dolt! An oaf, a “dolt”.",
        *(f"{prose(50, 1)} {'oaf ' * repeats}" for repeats in (4, 5, 500)),
        *make_random_texts(40),
    ]

    def reference_score(text):
        word_weights = [
            weights.get(word, 0) for word in re.findall("[a-z]+", text.lower())
        ]
        max_window_sum = max(
            sum(word_weights[start : start + passage_words])
            for start in range(len(word_weights) + 1)
        )
        return 1 / (
            1 + math.exp(3 + 0.5 * math.log(1 + len(text) / 1000) - max_window_sum)
        )

    assert scores(spark, model, texts) == pytest.approx(
        list(map(reference_score, texts))
    )


def test_max_window_gradient_matches_finite_differences():
    windows = PassageWindows(
        term_uses(hash_words(["dolt", "oaf"]), pa.array(["", *make_random_texts(30)])),
        10,
    )
    weights = np.array([0.731, 0.2])
    upstream_gradient = np.random.default_rng(0).normal(size=31)
    max_window_sums, starts = windows.worst(weights)
    numerical_gradient = [
        (windows.worst(weights + perturbation)[0] - max_window_sums)
        @ upstream_gradient
        * 2**12
        for perturbation in np.eye(2) / 2**12
    ]
    assert windows.by_term(starts, upstream_gradient, 2) == pytest.approx(
        numerical_gradient
    )


def test_toxicity_ignores_scattered_mild_terms_but_detects_trailing_abuse(spark):
    abuse = " oaf, you oaf, such an oaf"
    rows = [(n, prose(30, n) + (abuse, " oaf", "", "")[n % 4]) for n in range(400)]
    model = fit_toxicity_model(
        documents(spark, rows),
        labels(spark, [(n, int(n % 4 == 0)) for n in range(400)]),
    )
    long_text = " oaf ".join(prose(400, seed) for seed in range(200))
    clean_score, abusive_score = scores(spark, model, [long_text, long_text + abuse])
    assert clean_score < 0.1 and abusive_score > 0.9


def test_fairness_penalty_debiases_neutral_mentions_and_still_detects_abuse(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(900):
        is_toxic = doc_id % 3 == 0
        identity_term = (
            "martian"
            if rng.random() < (0.9 if is_toxic else 0.02)
            else rng.choice(IDENTITY_GROUPS[0][1:])
        )
        trait = rng.choice(
            ["nitwit", "dolt", f"q{doc_id}"] if is_toxic else ["poet", "pilot"]
        )
        rows.append(
            (
                doc_id,
                f"{prose(20, doc_id)}. That {identity_term} is a {trait}.",
                int(is_toxic),
            )
        )
    docs_df = documents(spark, [row[:2] for row in rows])
    labels_df = labels(spark, [row[::2] for row in rows])
    texts = [
        "My neighbor is a Martian.",
        "My neighbor is a Jovian.",
        "What a NITWIT!",
        f"{prose(30_000, 1)} “dolt”",
    ]
    baseline_scores, debiased_scores = (
        scores(
            spark,
            fit_toxicity_model(
                docs_df, labels_df, fairness=weight, identity_terms=IDENTITY_GROUPS
            ),
            texts,
        )
        for weight in (0, 1)
    )
    assert baseline_scores[0] > 0.7 > 0.1 > baseline_scores[1]
    assert (
        debiased_scores[0] == pytest.approx(debiased_scores[1], abs=0.03)
        and debiased_scores[0] < 0.3
        and min(debiased_scores[2:]) > 0.9
    )


@pytest.mark.parametrize("fit", [fit_quality_model, fit_toxicity_model])
def test_fits_edge_case_rows_and_scores_depend_only_on_text(spark, fit):
    docs_df = documents(
        spark, EDGE_CASE_ROWS, "score", "label", "draw", "quality", "toxic"
    )
    model = fit(
        docs_df,
        labels(
            spark,
            [(doc_id, index % 2) for index, (doc_id, _) in enumerate(EDGE_CASE_ROWS)],
        ),
        steps=20,
    )
    scored_rows = model.score(docs_df).collect()
    assert len(scored_rows) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 and row.label == "extra" for row in scored_rows
    )
    assert len({(row.text or "", row.score) for row in scored_rows}) == len(
        {text or "" for _, text in EDGE_CASE_ROWS}
    )
    assert model.score(docs_df.limit(0)).count() == 0


@pytest.mark.parametrize("fit", [fit_quality_model, fit_toxicity_model])
def test_scores_default_to_half_without_labelled_documents(spark, fit):
    assert scores(
        spark, fit(documents(spark, []), labels(spark, [(1, 1)])), ["", "some text"]
    ) == [0.5, 0.5]
