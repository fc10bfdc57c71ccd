"""Quality filtering with two fixed rules and an isolation forest over common text quality statistics.

Manual thresholds on each statistic need tuning for every corpus. The forest instead learns the joint
distribution of the statistics for good documents. The only remaining threshold, on the anomaly
score, is calibrated on labelled documents.
"""

from __future__ import annotations

import io
import string
from collections import Counter
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, xxhash64

from hearthmap.llm.arrays import (
    to_arrow_lists,
    to_arrow_struct,
    make_byte_table,
    distinct,
    byte_mask,
    hash_spans,
    get_oversized_text,
    segment_sums,
)
from hearthmap.llm.frames import per_text, text_steps, with_struct_fields
from hearthmap.llm.isolation_forest import IsolationForest
from hearthmap.llm.training import flatten_lists, average_labels
from hearthmap.llm.word_lists import STOP_WORDS
from hearthmap.llm.words import IS_LETTER, ChunkedText, Words
from hearthmap.operators.joins import BROADCAST_BYTES, ESTIMATED_ROW_BYTES, lookup
from hearthmap.scratch import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW_WORDS = 5

IS_SYMBOL = make_byte_table(b"#*$%&|<>")
IS_PUNCTUATION = make_byte_table(string.punctuation.encode())
IS_UPPERCASE = make_byte_table(string.ascii_uppercase.encode())
IS_DIGIT = make_byte_table(string.digits.encode())

# Isolation forest features, as fractions of a document's words; mean length is a fraction of LONG_WORD_LENGTH bytes.
RATIO_FEATURES = (
    "with_symbol",
    "ending_in_symbol",
    "with_punctuation",
    "without_letter",
    "with_digit",
    "in_capitals",
    "stop_words",
    "echoes",
    "repeated",
    "mean_length",
)
LONG_WORD_LENGTH = 20

# Scores are binned at this width for calibration. The default threshold applies when the labels cannot determine one.
SCORE_BIN_WIDTH = 0.001
DEFAULT_THRESHOLD = 0.7

VERDICT_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, anomaly double"
)


@dataclass(frozen=True)
class QualityRules:
    """A fitted isolation forest and the anomaly score threshold at or above which a document is rejected."""

    forest: IsolationForest
    limit: float = DEFAULT_THRESHOLD

    def judge(self, docs: DataFrame) -> DataFrame:
        """Add full-text counts, ``base_failed``, ``anomaly`` and the ``kept`` flag, without a shuffle.

        The counts are ``n_words``, code points in those words (``word_chars``), characters in
        ``#*$%&|<>`` (``n_symbols``), non-blank lines that duplicate an earlier line (``n_dup_lines``) and
        words in five-word windows that occur more than once (``n_repeat_words``). A text fails the base rules
        if it has fewer than 10 words or over 20% of them are repeated, in which case it is always rejected.

        Null or empty text has no words and fails. Very long texts are processed in full, chunk by chunk, using about
        20 bytes of memory per word. Other columns (including nulls) and duplicate rows are preserved, existing
        columns with the output names are overwritten, and empty input stays empty.
        """
        return with_struct_fields(docs, per_text(self._judge, VERDICT_SCHEMA))

    def filter(self, docs: DataFrame) -> DataFrame:
        """Return the rows that ``judge`` would mark as ``kept``, without adding columns."""
        return docs.filter(per_text(self._judge, VERDICT_SCHEMA)["kept"])

    def _judge(self, texts: pa.Array) -> pa.Array:
        counts, ratios = compute_rule_statistics(texts)
        anomaly = self.forest.anomaly(ratios)
        return to_arrow_struct(
            **counts,
            kept=~counts["base_failed"] & (anomaly < self.limit),
            anomaly=anomaly,
        )


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    trees: int = 100,
    docs_per_tree: int = 256,
    seed: int = 0,
) -> QualityRules:
    """Fit the isolation forest and calibrate its threshold on the documents that pass the base rules.

    The forest is trained on a sample of at most ``trees * docs_per_tree`` documents labelled 1 (good) by
    ``doc_id``, falling back to unlabelled documents if there are none. The threshold minimizes misclassifications
    over all labelled documents, taking the middle candidate on ties. It keeps its default unless both classes
    are present. Null ids and labels count as unlabelled, and conflicting labels are averaged.
    With fewer than two training documents, only the base rules reject.

    Unlabelled texts are featurized only if needed for training, or if the labels are too large to broadcast,
    since filtering to the labelled texts would then shuffle every text. The result is the same either way.
    """

    def featurize(texts: pa.Array) -> pa.Array:
        counts, ratios = compute_rule_statistics(texts)
        ratio_lists = to_arrow_lists(
            ratios.ravel(), np.arange(len(texts) + 1) * len(RATIO_FEATURES)
        )
        return to_arrow_struct(base_failed=counts["base_failed"], shares=ratio_lists)

    def featurize_and_filter(df: DataFrame) -> DataFrame:
        statistics = per_text(
            featurize, "base_failed boolean, shares array<float>"
        ).alias("found")
        return (
            materialize(df.select("doc_id", statistics))
            .select("doc_id", "found.*")
            .filter("NOT base_failed")
        )

    with text_steps(docs.sparkSession):
        docs, doc_labels = docs.select("doc_id", "text"), materialize(
            average_labels(labels, label)
        )
        can_broadcast = doc_labels.count() * ESTIMATED_ROW_BYTES <= BROADCAST_BYTES
        candidate_docs = (
            lookup(docs, broadcast(doc_labels), "doc_id", "left_semi")
            if can_broadcast
            else docs
        )
        labelled_docs = materialize(
            lookup(featurize_and_filter(candidate_docs), doc_labels, "doc_id")
        )
        good_docs = labelled_docs.filter("label >= 0.5")
        training_docs = (
            lookup(featurize_and_filter(docs), doc_labels, "doc_id", "left_anti")
            if good_docs.isEmpty()
            else good_docs
        )
        sample = training_docs.orderBy(xxhash64(lit(seed), "doc_id", "shares")).limit(
            trees * docs_per_tree
        )
        features = _to_feature_matrix(sample.select("shares").toArrow()["shares"])
        rules = QualityRules(IsolationForest.grow(features, trees, docs_per_tree, seed))
        return (
            _calibrate_threshold(rules, labelled_docs) if len(features) > 1 else rules
        )


def compute_rule_statistics(
    texts: pa.Array,
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return per-text counts, including ``base_failed``, and a matrix with one row of ``RATIO_FEATURES`` per text."""
    if data := get_oversized_text(texts):
        totals = _compute_totals_chunked(ChunkedText(data, WINDOW_WORDS))
    else:
        words = Words(texts)
        totals = _compute_totals(
            words, words.echoes(), words.in_repeated_window(WINDOW_WORDS)
        )
        totals["duplicate_lines"] = _count_duplicate_lines(words)
    n_words = totals["words"]
    n_repeat_words = totals["repeated"]
    counts = {
        "n_words": n_words,
        "word_chars": pc.utf8_length(texts).to_numpy() - totals["spaces"],
        "n_symbols": totals["symbols"],
        "n_dup_lines": totals["duplicate_lines"],
        "n_repeat_words": n_repeat_words,
        "base_failed": (n_words < MIN_WORDS)
        | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words),
    }
    ratios = (
        np.column_stack([totals[name] for name in RATIO_FEATURES])
        / np.maximum(n_words, 1)[:, None]
    )
    return counts, ratios.astype(np.float32)


def _compute_totals(
    words: Words, echoes: np.ndarray, repeated: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute the per-text statistics that are additive across chunks."""

    def any_per_word(mask: np.ndarray) -> np.ndarray:
        return np.logical_or.reduceat(mask, words.starts)

    data = words.data
    is_symbol = byte_mask(data, IS_SYMBOL)
    is_inner_uppercase = byte_mask(data, IS_UPPERCASE).copy()
    is_inner_uppercase[words.starts] = False
    per_word = {
        "with_symbol": any_per_word(is_symbol),
        "ending_in_symbol": is_symbol[words.starts + words.lengths - 1],
        "with_punctuation": any_per_word(byte_mask(data, IS_PUNCTUATION)),
        "without_letter": ~any_per_word(byte_mask(data, IS_LETTER)),
        "with_digit": any_per_word(byte_mask(data, IS_DIGIT)),
        "in_capitals": any_per_word(is_inner_uppercase),
        "stop_words": words.among(STOP_WORDS),
        "echoes": echoes,
        "repeated": repeated,
        "mean_length": np.minimum(words.lengths, LONG_WORD_LENGTH) / LONG_WORD_LENGTH,
    }
    return {
        "words": words.counts,
        "spaces": np.diff(words.byte_bounds)
        - segment_sums(words.lengths, words.bounds),
        "symbols": np.diff(
            np.searchsorted(np.flatnonzero(is_symbol), words.byte_bounds)
        ),
        **{name: segment_sums(per_word[name], words.bounds) for name in RATIO_FEATURES},
    }


def _compute_totals_chunked(text: ChunkedText) -> dict[str, np.ndarray]:
    totals = Counter()
    for _, word_slice, words in text.pieces():
        totals.update(
            _compute_totals(words, text.echoes[word_slice], text.repeated[word_slice])
        )
    lines = (
        line.removesuffix(b"\n") for line in io.BytesIO(text.data) if not line.isspace()
    )
    hashes = np.fromiter(map(hash, lines), np.int64)
    hashes.sort()
    return {
        **totals,
        "duplicate_lines": np.array([np.count_nonzero(hashes[1:] == hashes[:-1])]),
    }


def _count_duplicate_lines(words: Words) -> np.ndarray:
    newlines = np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n"))
    starts = np.sort(np.concatenate([words.byte_bounds[:-1], newlines + 1]))
    ends = np.sort(np.concatenate([words.byte_bounds[1:], newlines]))
    has_words = np.searchsorted(words.starts, starts) < np.searchsorted(
        words.starts, ends
    )
    starts, ends = starts[has_words], ends[has_words]
    offsets = np.searchsorted(starts, words.byte_bounds)
    _, distinct_offsets = distinct(
        hash_spans(words.data, starts, ends - starts), offsets
    )
    return np.diff(offsets - distinct_offsets)


def _to_feature_matrix(shares: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return flatten_lists(shares)[0].reshape(-1, len(RATIO_FEATURES))


def _calibrate_threshold(rules: QualityRules, labelled_docs: DataFrame) -> QualityRules:
    """Choose the threshold from a histogram of the anomaly scores of all labelled rows."""

    def compute_score_bins(shares: pa.Array) -> pa.Array:
        chunks = np.array_split(_to_feature_matrix(shares), 1 + len(shares) // 512)
        return pa.array(
            (
                np.concatenate(list(map(rules.forest.anomaly, chunks)))
                / SCORE_BIN_WIDTH
            ).astype(np.int32)
        )

    grouped_by_bin = labelled_docs.select(
        arrow_udf(compute_score_bins, "int")("shares").alias("step"), "label"
    ).groupBy("step")
    histogram = grouped_by_bin.agg(
        F.sum("label").alias("good"), F.sum(1 - col("label")).alias("bad")
    ).toArrow()
    good_counts, bad_counts = (
        np.bincount(
            histogram["step"], histogram[column], round(1 / SCORE_BIN_WIDTH) + 1
        )
        for column in ("good", "bad")
    )
    if not (good_counts.any() and bad_counts.any()):
        return rules
    errors = good_counts.sum() - np.cumsum(good_counts) + np.cumsum(bad_counts)
    best_bins = np.flatnonzero(errors <= errors.min() + 1e-6)
    return replace(
        rules, limit=float(best_bins[len(best_bins) // 2] + 1) * SCORE_BIN_WIDTH
    )
