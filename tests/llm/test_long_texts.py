"""Tests that chunked processing of very long texts matches unchunked results and bounds peak memory."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from hearthmap.llm import arrays
from hearthmap.llm.fingerprints import compute_fingerprint_chunked, compute_fingerprints
from hearthmap.llm.quality_classifier import (
    QualityModel,
    init_weights,
    extract_passage_features,
)
from hearthmap.llm.quality_rules import compute_rule_statistics
from hearthmap.llm.words import ChunkedText, Words
from tests.llm.corpus import EDGE_CASE_TEXTS, junk, prose

MB = 2**20


def statistics(texts):
    counts, ratios = compute_rule_statistics(texts)
    return [*(int(values[0]) for values in counts.values()), *ratios[0].tolist()]


def quality(texts):
    rng = np.random.default_rng(0)
    model = QualityModel(
        {
            name: rng.normal(0, 0.3, value.shape)
            for name, value in init_weights(rng).items()
        }
    )
    return list(model._score(texts)[0].as_py().values())


def fingerprint(texts):
    return compute_fingerprints(texts).to_pylist()


def features(texts):
    return extract_passage_features(texts)[0].sum(axis=1).tolist()


def expected_without_chunking(analysis, texts):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(arrays, "CHUNK_BYTES", 2**40)
        return pytest.approx(analysis(texts), abs=2e-9)


def make_long_text(size):
    """Generate synthetic lines, most of them numbered, so that some lines and many n-grams repeat far apart."""
    rng = random.Random(0)
    lines = [
        (prose if seed % 9 else junk)(rng.randrange(12), seed) + " É" * (seed % 3)
        for seed in range(20_000)
    ]
    return "\n".join(
        f"{rng.choice(lines)} {line_number % 7 and line_number}"
        for line_number in range(size // 30)
    )[:size]


def test_oversized_text_gets_its_own_chunk():
    texts = ["a", None, "x" * 101, "y" * 500, "b", "c"]
    chunks = [
        chunk.to_pylist() for chunk in arrays.iter_text_chunks(pa.array(texts), 100)
    ]
    assert chunks == [["a", ""], ["x" * 101], ["y" * 500], ["b", "c"]]


@pytest.mark.parametrize("piece_bytes", [1, 2, 7, 64])
def test_results_are_independent_of_chunk_boundaries(piece_bytes):
    rng = random.Random(piece_bytes)
    fragments = ["a ", "a ", "A", "b\n", "é", "abab", " " * 9]
    for text in [
        *EDGE_CASE_TEXTS[2:-2],
        *("".join(rng.choices(fragments, k=rng.randint(1, 90))) for _ in range(30)),
    ]:
        texts = pa.array([text])
        assert (
            compute_fingerprint_chunked(text.encode(), None, piece_bytes)
            == compute_fingerprints(texts, None)[0].as_py()
        )
        chunked = ChunkedText(texts[0].as_buffer(), 3, True, piece_bytes)
        unchunked = Words(texts, lower=True)
        assert chunked.echoes.tolist() == unchunked.echoes().tolist()
        assert chunked.repeated.tolist() == unchunked.in_repeated_window(3).tolist()


@pytest.mark.parametrize("analysis", [statistics, quality, features, fingerprint])
def test_edge_case_long_texts_match_unchunked_results(analysis):
    for text in (
        " " * MB,
        "#" * MB,
        "a\n" * MB,
        f"{' ' * MB}x{'é' * MB} one two\n",
        make_long_text(2 * MB),
    ):
        texts = pa.array([text])
        assert analysis(texts) == expected_without_chunking(analysis, texts)


@pytest.mark.parametrize(
    ("analysis", "peak_mb"), [(statistics, 250), (quality, 250), (fingerprint, 60)]
)
def test_50_mb_text_stays_within_peak_memory_limit(analysis, peak_mb):
    texts = pa.array([make_long_text(50 * MB)])
    tracemalloc.start()
    try:
        actual, (_, peak_bytes) = analysis(texts), tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert texts.nbytes >= 50 * MB and peak_bytes < peak_mb * MB
    assert actual == expected_without_chunking(analysis, texts)
