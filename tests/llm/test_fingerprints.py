"""Tests for locally consistent parsing and the fingerprints derived from it."""

from functools import reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest

from hearthmap.llm.arrays import GOLDEN_GAMMA, mix64
from hearthmap.llm.fingerprints import (
    MIN_INFORMATIVE_BYTES,
    compute_fingerprints,
    fingerprint_similarity,
    parse,
    with_fingerprint,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, apply_random_edits, prose
from tests.support import assert_same_rows, make_df


def extract_phrases(text, offset=0):
    """Return (level, hash, start, end) for each phrase, with positions relative to ``offset``."""
    return {
        (level, phrase_hash, start - offset, end - offset)
        for level, (hashes, bounds, _) in enumerate(parse(pa.array([text])))
        for phrase_hash, start, end in zip(hashes, bounds, bounds[1:], strict=False)
    }


@pytest.mark.parametrize("offset", [1, 2, 3, 50, 1001])
def test_interior_phrases_are_shift_invariant(offset):
    passage = prose(3000, seed=1)
    shifted_phrases = extract_phrases(
        prose(500, seed=2)[:offset] + passage + prose(100, seed=3), offset
    )
    missing_phrases = extract_phrases(passage) - shifted_phrases
    assert np.bincount([level for level, *_ in missing_phrases]).max() <= 8


def reference_levels(text):
    """Yield the (hash, length) phrases of each level using a non-vectorized reference parser."""

    def hash64(value):
        return int(mix64(np.array([value % 2**64], np.uint64))[0])

    def reduce_label(label, prev_label):
        bit = (
            0
            if prev_label is None
            else next(bit for bit in range(64) if (label ^ prev_label) >> bit & 1)
        )
        return 2 * bit + (label >> bit & 1)

    level = [(byte, 1) for byte in text.encode()]
    while len(level) > 1:
        runs = [list(run) for _, run in groupby(level, key=lambda phrase: phrase[0])]
        labels = hashes = [
            (run[0][0] + (len(run) - 1) * int(GOLDEN_GAMMA)) % 2**64 for run in runs
        ]
        for _ in range(4):
            labels = list(map(reduce_label, labels, [None, *labels]))
        local_maxima = [
            i
            for i in range(2, len(hashes) - 1)
            if labels[i - 1] < labels[i] > labels[i + 1]
        ]
        level = []
        for start, end in pairwise([0, *local_maxima, len(hashes)]):
            phrase_hash = reduce(
                lambda acc, x: hash64(hash64(acc) + x), hashes[start:end]
            )
            level.append(
                (
                    phrase_hash,
                    sum(length for run in runs[start:end] for _, length in run),
                )
            )
        yield level


@pytest.mark.parametrize(
    "text", ["ab", "aaab", "é😀" * 9 + "x" * 30, prose(400, 1)], ids=range(4)
)
def test_parse_matches_reference(text):
    levels = parse(pa.array([text]))
    actual = [
        list(zip(hashes.tolist(), np.diff(bounds).tolist(), strict=True))
        for hashes, bounds, _ in levels
    ]
    assert actual == list(reference_levels(text))


def test_similarity_is_exact_without_size_limit(spark):
    text = prose(1000, seed=1)
    edited_text = apply_random_edits(prose(1000, seed=1), 30, seed=3)
    left, right = (
        {phrase_hash for level in reference_levels(doc) for phrase_hash, _ in level}
        for doc in (text, edited_text)
    )
    pair_df = with_fingerprint(
        make_df(spark, "text string, b string", [(text, edited_text)]), size=None, b="b"
    )
    assert_same_rows(
        pair_df.select(fingerprint_similarity("fingerprint", "b", size=None)),
        [(len(left & right) / len(left | right),)],
    )


def test_each_level_at_least_halves_phrase_count():
    sizes = [
        len(level.names)
        for level in parse(pa.array([prose(2000, 1) + "ab" * 500 + "z" * 500]))
    ]
    assert sizes[-1] == 1 and all(
        2 * upper <= lower for lower, upper in zip(sizes, sizes[1:], strict=False)
    )


def test_different_texts_get_different_fingerprints():
    texts = [
        "",
        "a",
        "aa",
        "aaa",
        "ab",
        "ba",
        "aab",
        "abb",
        "abab",
        "ababab",
        "\0",
        "\0\0",
        "a ",
        "A",
    ]
    assert len(set(compute_fingerprints(pa.array(texts)).tolist())) == len(texts)


def test_fingerprint_depends_only_on_text(spark):
    result_df = with_fingerprint(
        documents(spark, EDGE_CASE_ROWS, "fingerprint", "names")
    )
    assert_same_rows(
        result_df,
        [
            (*row, compute_fingerprints(pa.array([row[1] or ""]))[0].as_py(), "extra")
            for row in EDGE_CASE_ROWS
        ],
    )
    assert with_fingerprint(documents(spark, [])).count() == 0


def test_similarity_approximates_phrase_jaccard_index(spark):
    def informative_hashes(text):
        return {
            phrase_hash
            for _, phrase_hash, start, end in extract_phrases(text or "")
            if end - start >= MIN_INFORMATIVE_BYTES
        }

    text = prose(1000, seed=1)
    unrelated_text = prose(1000, seed=2)
    variants = [
        text,
        "Hello. " + text,
        apply_random_edits(text, 30, seed=3),
        text[:2500] + unrelated_text[:2500],
        unrelated_text,
        None,
    ]
    pairs_df = make_df(
        spark,
        "text string, b string",
        [(None, ""), *((text, variant) for variant in variants)],
    )
    pairs_df = with_fingerprint(pairs_df, b="b")
    empty_similarity, *estimates = (
        row[0]
        for row in pairs_df.select(fingerprint_similarity("fingerprint", "b")).collect()
    )
    exact = [
        len(informative_hashes(text) & hashes) / len(informative_hashes(text) | hashes)
        for hashes in map(informative_hashes, variants)
    ]
    assert estimates == pytest.approx(exact, abs=0.1) and estimates == sorted(
        estimates, reverse=True
    )
    assert (
        empty_similarity == estimates[0] == 1
        and estimates[-1] == 0
        and estimates[-2] < 0.05
    )
