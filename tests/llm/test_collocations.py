"""Tests for the phrase graph and collocation mining against brute-force n-gram counts."""

import random
import re
import tracemalloc
from collections import Counter

import duckdb
import pyarrow as pa
import pytest

from hearthmap.llm.arrays import rebatch_by_bytes
from hearthmap.llm.collocations import (
    CollocationConfig,
    mine_collocations,
    score_phrases,
)
from hearthmap.llm.phrase_graph import (
    build_graph,
    build_compact_paths,
    build_long_text_paths,
    count_phrases,
)
from hearthmap.llm.queries import top_collocations
from hearthmap.specs import load_spec_sql
from tests.llm.corpus import ASCII_LOWERCASE_TABLE, EDGE_CASE_TEXTS
from tests.support import assert_same_rows, make_df, sample_dir


def reference_ngram_counts(rows, max_words):
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").translate(ASCII_LOWERCASE_TABLE)
        ):
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            for start in range(len(words)):
                for end in range(start, min(start + max_words, len(words)) + 1):
                    counts["und" if lang is None else lang, words[start:end]] += 1
    return counts


def reference_collocations(rows, config):
    counts = reference_ngram_counts(rows, config.max_words)
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= config.min_count
    }
    subsumed = {
        (lang, words[start:end])
        for (lang, words), count in candidates.items()
        for start in range(len(words))
        for end in range(start + 2, len(words) + bool(start))
        if 100 * count >= config.absorbed_percent * counts[lang, words[start:end]]
    }
    scored = []
    for lang, words in candidates.keys() - subsumed:
        count, total = counts[lang, words], counts[lang, ()]
        splits = (
            (split, counts[lang, words[:split]], counts[lang, words[split:]])
            for split in range(1, len(words))
        )
        weakest_split = min(
            (1000 * count * total // (left * right), split, left, right)
            for split, left, right in splits
        )
        scored.append((lang, " ".join(words), count, total, *weakest_split))
    ranks = Counter()
    for row in sorted(scored, key=lambda row: (-row[4], -row[2], row[1].encode())):
        ranks[row[0]] += 1
        if ranks[row[0]] <= config.top:
            yield *row, ranks[row[0]]


@pytest.fixture(scope="module")
def rows():
    """Return synthetic (lang, text) rows over a small vocabulary with shared prefixes and control characters."""
    rng = random.Random(0)
    fragments = [
        *["a "] * 9,
        *["b "] * 4,
        "A\t",
        "a\x01 ",
        "ab ",
        "É ",
        "é\xa0 ",
        "￿ ",
        "😀 ",
        ". ",
        "!\r\n",
        ",",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(900)]
    texts += ["Once upon a time there was a king; the end"] * 60 + [
        "upon a time",
        "a " * 3000,
        *EDGE_CASE_TEXTS,
    ]
    return [(rng.choice(["en", "en", "de", "", "und", None]), text) for text in texts]


def documents(spark, rows):
    return (
        make_df(spark, "lang string, text string", rows)
        .repartition(3)
        .selectExpr("*", "1 AS words", "2 AS count")
    )


def test_unary_paths_are_compacted_until_branch_or_segment_end():
    texts = [
        "A b c d e f. a b c d e f,a b\tc d  x\n",
        "p q r s t!p q r s;hi.hi\n",
        "hi\n",
    ]
    assert_same_rows(
        pa.table(
            build_compact_paths(pa.array(["en", "en", "de"]), pa.array(texts), order=3)
        ),
        [
            ("en", "a b c d ", 3, 0),
            ("en", "c d e f ", 2, 2),
            ("en", "c d x ", 1, 1),
            ("en", "p q r s ", 2, 1),
            ("en", "r s t ", 1, 1),
            ("en", "hi ", 2, 2),
            ("de", "hi ", 1, 1),
        ],
    )


def test_long_segment_is_fully_counted_with_peak_memory_below_input_size():
    repeats = 1_000_000
    text = pa.py_buffer(b"One two three four five six seven " * repeats + b"\n")
    tracemalloc.start()
    try:
        graph = pa.Table.from_batches(
            build_long_text_paths(pa.array(["en"]), text, 5, 2**18)
        ).to_pylist()
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        sum(path["weight"] * (len(path["words"].split()) - 4) for path in graph)
        == 7 * repeats - 4
    )
    assert sum(path["ends"] for path in graph) == 1
    assert peak_bytes < len(text)


@pytest.mark.parametrize(
    ("order", "min_count", "block_bytes"), [(5, 1, 2**22), (5, 7, 300), (2, 40, 1)]
)
def test_phrase_counts_match_reference_for_any_block_size(
    spark, configure, many_tasks, rows, order, min_count, block_bytes
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    counts = reference_ngram_counts(rows, order).items()
    expected = [
        (lang, " ".join(words), count)
        for (lang, words), count in counts
        if count >= min_count
    ]
    graph_df = build_graph(documents(spark, rows), order, block_bytes)
    assert_same_rows(count_phrases(graph_df, order, min_count), expected)


@pytest.mark.parametrize(
    ("order", "min_count", "stretch_bytes"), [(5, 7, 300), (3, 1, 9), (2, 40, 1)]
)
def test_phrase_counts_match_reference_for_any_text_chunk_size(
    spark, configure, many_tasks, rows, order, min_count, stretch_bytes
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    # Each chunk builds its own graph, so skip the longest texts at the smallest chunk sizes.
    rows = [row for row in rows if len(row[1] or "") <= 5000 * stretch_bytes]
    counts = reference_ngram_counts(rows, order).items()
    expected = [
        (lang, " ".join(words), count)
        for (lang, words), count in counts
        if count >= min_count
    ]
    graph_df = build_graph(documents(spark, rows), order, stretch_bytes=stretch_bytes)
    assert not graph_df.filter("weight < 0").isEmpty()
    assert_same_rows(count_phrases(graph_df, order, min_count), expected)


@pytest.mark.parametrize(
    "rules",
    [
        CollocationConfig(min_count=3),
        CollocationConfig(5, max_words=4, absorbed_percent=60, top=25),
    ],
)
def test_collocations_match_reference(spark, rows, rules):
    assert_same_rows(
        mine_collocations(documents(spark, rows), rules),
        reference_collocations(rows, rules),
    )


def test_scores_are_exact_beyond_64_bits(spark):
    total = 10**16 + 1
    left_count = 10**15 + 3
    right_count = 7 * 10**14 - 1
    count = 3 * 10**14 + 7
    counts = [
        ("en", "", total),
        ("en", "a", left_count),
        ("en", "b", right_count),
        ("en", "a b", count),
    ]
    scored_df = score_phrases(
        make_df(spark, "lang string, phrase string, count bigint", counts), 100
    )
    assert_same_rows(
        scored_df.select("score"),
        [(1000 * count * total // (left_count * right_count),)],
    )


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", " . ")]])
def test_input_without_words_returns_no_collocations(spark, rows):
    assert (
        mine_collocations(
            documents(spark, rows), CollocationConfig(min_count=1)
        ).collect()
        == []
    )


@pytest.mark.parametrize("batch_rows", [1, 2, 100])
def test_rebatching_is_independent_of_input_batch_size(batch_rows):
    batches = pa.table(
        {"text": ["abc", None, "", "x" * 20, "ab", "cd", "e"]}
    ).to_batches(batch_rows)
    blocks = [block["text"].tolist() for block in rebatch_by_bytes(batches, "text", 6)]
    assert blocks == [["abc", None, ""], ["x" * 20], ["ab", "cd"], ["e"]]


def test_top_collocations_match_spec_sql_on_sample_data(spark):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir('sf0.1')}/documents.parquet").create_view(
            "documents"
        )
        expected = pa.table(connection.sql(load_spec_sql(top_collocations)))
    result_df = top_collocations(spark, sample_dir("sf0.1"))
    assert result_df.columns == expected.column_names and len(expected) > 100
    assert_same_rows(result_df, expected)
