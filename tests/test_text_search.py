"""Tests for keyword search, name similarity and substring matching against brute-force references."""

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import col

from hearthmap.operators import block_search, similar_text
from hearthmap.operators.chains import infer_chain
from hearthmap.operators.keyword_search import rank_by_shared_words, generate_candidates
from hearthmap.operators.similar_text import find_similar_texts
from tests.support import (
    assert_same_rows,
    make_df,
    collect_sorted_rows,
    count_shuffled_rows,
)


@pytest.mark.parametrize(
    ("limits", "deepest"),
    [
        pytest.param({"pairs_per_row": 10_000}, 12, id="no common words"),
        pytest.param({"pairs_per_row": 4}, 12, id="common words"),
        pytest.param(
            {"pairs_per_row": 4, "combined_words": 2},
            12,
            id="texts with too many to combine",
        ),
        pytest.param({"pairs_per_row": 4}, 1100, id="a very deep query"),
        pytest.param(
            {"pairs_per_row": 4, "combined_words": 2, "block_documents": 50},
            90,
            id="many small blocks",
        ),
    ],
)
def test_keyword_ranking(spark, limits, deepest):
    rng = random.Random(0)
    vocabulary = [f"w{n}" for n in range(60)]

    def sample_words(upper_bound):
        return sorted(
            set(
                rng.choices(
                    vocabulary,
                    [1 / n for n in range(1, 61)],
                    k=rng.randrange(upper_bound),
                )
            )
        )

    documents = [(n, sample_words(12)) for n in range(1600)]
    depths = {" ".join(sample_words(7)): rng.randrange(12) for _ in range(70)} | {
        "w0 w1 w2": deepest,
        "absent": 3,
    }
    queries_df = make_df(
        spark, "terms string, depth int", [*depths.items(), ("w0 w1 w2", 1)]
    )
    result_df = rank_by_shared_words(
        queries_df,
        make_df(spark, "id int, words array<string>", documents),
        ["id"],
        **limits,
    )
    assert_same_rows(result_df, reference_ranking(depths, documents))


def reference_ranking(depths, documents):
    for terms, depth in depths.items():
        scored = sorted(
            (-len(set(terms.split()) & set(words)), doc_id)
            for doc_id, words in documents
        )
        yield from (
            (terms, doc_id, -score, rank)
            for rank, (score, doc_id) in enumerate(scored[:depth], 1)
            if score
        )


def test_shuffle_scales_linearly_with_twelve_frequent_words_and_depth_2000(spark):
    rng = random.Random(2)
    vocabulary = [f"w{n}" for n in range(30)]
    for size in (2500, 10_000):
        documents = [(doc_id, rng.sample(vocabulary, 12)) for doc_id in range(size)]
        depths = {
            " ".join(rng.sample(vocabulary, 12)): 7 if i % 25 else 2000
            for i in range(size // 25)
        }
        queries_df = make_df(spark, "terms string, depth int", depths.items())
        spark.sparkContext.setJobGroup(f"search {size}", "")
        documents_df = make_df(spark, "id int, words array<string>", documents)
        result_df = rank_by_shared_words(
            queries_df, documents_df, ["id"], pairs_per_row=8
        )
        assert_same_rows(result_df, reference_ranking(depths, documents))
    assert count_shuffled_rows(spark, "search 10000") < min(
        4.4 * count_shuffled_rows(spark, "search 2500"), 400 * 10_000 / 5
    )


def test_weighted_candidates_include_top_k_with_few_false_positives(spark):
    rng = random.Random(3)
    vocabulary = [f"w{n}" for n in range(30)]
    weights = {word: rng.randrange(9) for word in vocabulary[1:]} | {"rare": 40}
    documents = [
        (rng.randrange(12), n, rng.sample(vocabulary, rng.randint(3, 14)))
        for n in range(1200)
    ]
    documents += [(11, 1200, ["rare"]), (-99, 1201, ["unasked"]), (0, 1202, [])]
    depths = {
        " ".join(rng.sample(vocabulary, rng.randint(8, 13))): rng.randint(1, 9)
        for _ in range(40)
    }
    depths |= {"w0": 3, f"rare {' '.join(vocabulary[:12])}": 4}
    weighting = block_search.TermWeighting(
        make_df(spark, "word string, weight int", weights.items()), -col("handicap")
    )
    queries_df = make_df(spark, "terms string, depth int", depths.items())
    documents_df = make_df(
        spark, "handicap int, id int, words array<string>", documents
    )
    limits = {"pairs_per_row": 4, "combined_words": 2, "block_documents": 300}
    candidates_df, _ = generate_candidates(
        queries_df, documents_df, ["handicap", "id"], weighting=weighting, **limits
    )

    candidates = set(collect_sorted_rows(candidates_df.select("terms", "id")))
    for terms, depth in depths.items():
        matches = (
            (penalty, n, set(words) & set(terms.split()))
            for penalty, n, words in documents
        )
        ranked = sorted(
            (penalty - sum(weights.get(word, 0) for word in shared), penalty, n)
            for penalty, n, shared in matches
            if shared
        )
        assert {(terms, doc_id) for *_, doc_id in ranked[:depth]} <= candidates
    assert len(candidates) < 2 * sum(depths.values())


def test_prunes_blocks_that_cannot_exceed_score_threshold(spark, monkeypatch):
    visit_dfs = []
    original_visits = block_search.visits
    monkeypatch.setattr(
        block_search,
        "visits",
        lambda *args: visit_dfs.append(original_visits(*args)) or visit_dfs[-1],
    )
    words_by_id = {0: "ab", 1: "bc", 150: "abc"}
    rows = [
        (doc_id, list(words_by_id.get(doc_id, ["ab", "ac", "b"][doc_id % 3])))
        for doc_id in range(160)
    ]
    queries_df = make_df(
        spark, "terms string, depth int, words array<string>", [("abc", 2, list("abc"))]
    )
    result_df = block_search.top_k_candidates_by_block(
        queries_df, make_df(spark, "id int, words array<string>", rows), ["id"], 10
    )
    assert_same_rows(result_df.select("id", "score"), [(0, 2), (1, 2), (150, 3)])
    assert [df.count() for df in visit_dfs] == [1, 0, 1]


@pytest.mark.parametrize(
    ("threshold", "rare_gram_texts"), [(0.8, 1000), (0.8, 30), (0.8, 0), (0.5, 0)]
)
def test_similar_texts_match_brute_force_jaccard(spark, threshold, rare_gram_texts):
    rng = random.Random(1)
    texts = {"aaa", "aaaa", "abab", "baba", "ab", ""}
    for length in [*range(3, 14), *range(20, 70, 3)] * 2:
        chars = rng.choices("abcdé🏡 ", k=length)
        for _ in range(6):
            texts.add("".join(chars))
            chars.insert(
                rng.choice([0, len(chars), rng.randrange(len(chars))]),
                rng.choice("abx"),
            )
    trigrams = {
        text: {text[i : i + 3] for i in range(len(text) - 2)}
        for text in sorted(texts)
        if len(text) > 2
    }
    pairs = [
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in combinations(trigrams, 2)
    ]
    expected = [("z", *pair) for pair in pairs if pair[2] >= threshold]
    assert any(pair[3] == threshold for pair in expected)

    rows = [(group, text) for text in texts for group in ("z", "z", None)] + [
        ("other", "aaa"),
        ("z", None),
    ]
    result_df = find_similar_texts(
        make_df(spark, "zip string, name string", rows),
        "zip",
        "name",
        threshold,
        rare_gram_texts,
    )
    assert_same_rows(result_df, expected)


def test_matches_long_names_in_one_group_without_all_pairs_comparison(
    spark, monkeypatch
):
    signature_dfs = []
    with_signatures = similar_text._with_signatures
    monkeypatch.setattr(
        similar_text,
        "_with_signatures",
        lambda *args: signature_dfs.append(with_signatures(*args)) or signature_dfs[-1],
    )
    rng, texts = random.Random(4), set()
    for _ in range(300):
        base_text = "".join(
            rng.choices("abcdefghij", k=rng.choice([52, 60, 100, 120, 230]))
        )
        texts |= {base_text, base_text[: -rng.randint(1, len(base_text) // 4)]}
    trigrams = {
        text: {text[i : i + 3] for i in range(len(text) - 2)} for text in sorted(texts)
    }
    pairs = [
        ("z", a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in combinations(trigrams, 2)
    ]
    expected = [pair for pair in pairs if pair[3] >= 0.8]

    names_df = make_df(
        spark, "zip string, name string", [("z", text) for text in texts]
    )
    assert_same_rows(
        find_similar_texts(names_df, "zip", "name", 0.8, rare_gram_texts=0), expected
    )
    left_df, right_df = (
        df.selectExpr("signature", f"text AS {alias}")
        for df, alias in zip(signature_dfs, "ab", strict=True)
    )
    assert (
        200 < len(expected)
        and left_df.join(right_df, "signature").select("a", "b").distinct().count()
        < len(pairs) / 4
    )


@pytest.mark.parametrize("inline_chains", [100, 2])
def test_infer_chain_follows_priority_for_short_and_long_chain_lists(
    spark, inline_chains
):
    chains = [
        ("Yard", 5),
        ("Orbo Yard", 6),
        ("Elvo", 1),
        ("D.V.Q.", 2),
        ("QX", 2),
        ("Ñ", 9),
    ]
    expected = [
        ("ORBO YARD", "Yard"),
        ("Yard by Velvonne", "Elvo"),
        ("qx at d.v.q.", "D.V.Q."),
        ("DaVaQa", None),
        ("Doña", "Ñ"),
        ("", None),
        (None, None),
    ]
    names_df = make_df(spark, "name string", [row[:1] for row in expected])
    result_df = infer_chain(
        names_df,
        make_df(spark, "chain string, priority int", chains),
        inline_chains=inline_chains,
    )
    assert_same_rows(result_df, expected)
