"""A toxicity classifier with counterfactual logit pairing (Garg et al., 2019).

The classifier is a sparse logistic regression on the words and word prefixes of a text's highest-scoring passage,
found with a sliding window over the whole text. Every term occurrence in that passage counts. Weights are
non-negative, so benign words cannot offset abuse, and incidental matches far apart in a long text do not accumulate.
In labelled data, some identity terms occur mostly in abusive text, so a plain classifier learns to flag the terms
themselves. To reduce this bias, each labelled sentence that contains an identity term is rewritten with other
identity terms substituted, and any change in its score is penalized.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    expr,
    greatest,
    inline,
    lit,
    log,
    size,
    sort_array,
    xxhash64,
)

from hearthmap.llm.arrays import (
    to_arrow_binary,
    to_arrow_lists,
    lengths_to_offsets,
    distinct,
    hash_spans,
    index_in,
    parent_indices,
    concat_ranges,
    segment_sums,
    to_utf8_buffer,
)
from hearthmap.llm.frames import per_text, text_steps
from hearthmap.llm.training import (
    SampleLimits,
    Weights,
    descend,
    flatten_lists,
    sample_labelled_docs,
    sigmoid,
)
from hearthmap.llm.word_lists import IDENTITY_TERMS
from hearthmap.llm.words import Words

# Lengths, in bytes, of the word prefixes used as approximate stems.
STEM_LENGTHS = (4, 6, 8)

PASSAGE_WORDS = 250

# Weights are summed in fixed point, as multiples of this unit, so a score never depends on other texts in the batch.
WEIGHT_UNIT = 2.0**-26

# Feature selection thresholds: the number of toxic documents containing a term, and its G statistic against the label.
MIN_SUPPORT = 2
MIN_EVIDENCE = 13.0

# L2 penalty on term weights, in units of one document's loss. It is scaled up by the term's share of non-toxic uses.
REGULARIZATION = 0.01

# L2 penalty on the length weight, and the character count at which the length feature starts to matter.
LENGTH_REGULARIZATION = 10.0
REFERENCE_LENGTH = 1000

ASCII_PUNCTUATION_TO_SPACE = bytes(
    value if value > 127 or chr(value).isalnum() else 32 for value in range(256)
)
# UTF-8 encodings of the Latin-1 symbols and the General Punctuation block.
UNICODE_PUNCTUATION_PATTERNS = re.compile(rb"\xc2[\x80-\xbf]"), re.compile(
    rb"\xe2[\x80\x81][\x80-\xbf]"
)
SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: vocabulary term hashes, their weights, and a length-dependent baseline logit."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float
    length_weight: float
    passage_words: int = PASSAGE_WORDS

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a document-level toxicity ``score`` from 0 to 1 (higher is more likely toxic), without a shuffle.

        The score depends only on the text. Null or empty text scores like text with no vocabulary terms, and long
        text is never truncated. Other columns, including their nulls, and duplicate rows are preserved. An
        existing ``score`` column is replaced, and empty input gives empty output.
        """
        return docs.withColumn("score", per_text(self._score, "double"))

    def _score(self, texts: pa.Array) -> pa.Array:
        passage_scores, _ = PassageWindows(
            term_uses(self.terms, texts), self.passage_words
        ).worst(self.weights)
        baseline = self.bias + self.length_weight * _log_scaled_length(
            pc.utf8_length(texts)
        )
        return pa.array(sigmoid(baseline + passage_scores))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    miss_cost: float = 2.0,
    fairness: float = 1.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    bound: SampleLimits = SampleLimits(),
    steps: int = 600,
    passage_words: int = PASSAGE_WORDS,
) -> ToxicityModel:
    """Fit the model on a sample, limited by ``bound``, of documents labelled 1 (toxic) or 0 by ``doc_id``.

    A false negative costs ``miss_cost`` times as much as a false positive. A text is scored by its
    highest-scoring window of ``passage_words`` words; on a tie, the first window is used for training.
    ``fairness`` weights the mean squared logit difference of counterfactual pairs against the mean cross-entropy.
    ``identity_terms`` are groups of interchangeable lower-case words. Rows with a null id or label are
    ignored, duplicates count once, and conflicting labels are averaged. With no labelled documents,
    the model scores everything 0.5.
    """
    if not 0 < passage_words < 2**31:
        raise ValueError("passage_words must be a positive 32-bit number")
    with text_steps(docs.sparkSession):
        sample = sample_labelled_docs(docs, labels, label, bound)
        terms, purity = _select_discriminative_terms(sample)
        encode_terms = partial(per_text, partial(term_uses, terms), "array<bigint>")

        def sorted_term_ids(column: str) -> Column:
            return sort_array(
                F.transform(column, lambda occurrence: occurrence % 2**32)
            )

        rows = (
            sample.withColumns({"uses": encode_terms(), "length": F.length("text")})
            .drop("text")
            .toArrow()
            .sort_by("draw")
        )
        pairs = generate_counterfactuals(sample, identity_terms)
        for transform in (encode_terms, sorted_term_ids):
            pairs = pairs.withColumns(
                {column: transform(column) for column in pairs.columns}
            )
        diff_cols = {
            "lost": _multiset_difference("sentence", "swapped"),
            "gained": _multiset_difference("swapped", "sentence"),
        }
        term_diffs = pairs.withColumns(diff_cols).groupBy(*diff_cols)
        term_diffs = term_diffs.count().withColumn(
            "draw", xxhash64("lost", size("lost"), "gained")
        )
        term_diffs = term_diffs.toArrow().sort_by("draw")

    windows = PassageWindows(rows["uses"], passage_words)
    targets = rows["label"].to_numpy()
    removed, added = (
        _TermCountMatrix(term_diffs[column], len(terms))
        for column in ("lost", "gained")
    )
    counts = term_diffs["count"].to_numpy()
    pair_weights = fairness * len(targets) * counts / max(counts.sum(), 1)
    log_lengths = _log_scaled_length(rows["length"])
    sample_weights = 1 + (miss_cost - 1) * targets

    def compute_gradients(params: Weights) -> Weights:
        weights = params["weights"]
        bias = params["bias"]
        length_weight = params["length"]
        passage_scores, starts = windows.worst(weights)
        errors = sample_weights * (
            sigmoid(bias + length_weight * log_lengths + passage_scores) - targets
        )
        pair_grads = (
            2 * pair_weights * (removed.totals(weights) - added.totals(weights))
        )
        term_grads = (
            windows.by_term(starts, errors, len(terms))
            + removed.by_term(pair_grads)
            - added.by_term(pair_grads)
        )
        return {
            "weights": term_grads + REGULARIZATION * weights / purity**2,
            "bias": errors.sum() + REGULARIZATION * bias,
            "length": errors @ log_lengths + LENGTH_REGULARIZATION * length_weight,
        }

    fitted = descend(
        {"weights": np.zeros(len(terms)), "bias": 0.0, "length": 0.0},
        compute_gradients,
        steps,
        0.2,
        "weights",
    )
    nonzero = fitted["weights"] > 0
    return ToxicityModel(
        terms[nonzero],
        fitted["weights"][nonzero],
        fitted["bias"],
        fitted["length"],
        passage_words,
    )


def generate_counterfactuals(
    docs: DataFrame, identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
) -> DataFrame:
    """Pair each lower-cased ``sentence`` containing an identity term with each of its ``swapped`` variants."""
    term_positions = {
        term: (group, index)
        for group in identity_terms
        for index, term in enumerate(group)
    }
    identity_pattern = re.compile(
        rf"\b(?:{'|'.join(map(re.escape, term_positions))})\b"
    )

    def iter_swaps(text: str) -> Iterator[tuple[str, str]]:
        for sentence in SENTENCE_PATTERN.findall(text.lower()):
            matches, fragments = [
                term_positions[term] for term in identity_pattern.findall(sentence)
            ], identity_pattern.split(sentence)
            for shift in range(1, max((len(group) for group, _ in matches), default=0)):
                replacements = [
                    group[(index + shift) % len(group)] for group, index in matches
                ]
                yield sentence, "".join(
                    map(str.__add__, fragments, [*replacements, ""])
                )

    def build_pairs(texts: pa.Array) -> pa.Array:
        words = _normalize_words(texts)
        mention_counts = segment_sums(words.among(term_positions), words.bounds)
        pairs = [
            list(iter_swaps(text.as_py())) if count else []
            for text, count in zip(texts, mention_counts, strict=True)
        ]
        return pa.array(
            pairs,
            pa.list_(pa.struct({"sentence": pa.string(), "swapped": pa.string()})),
        )

    return docs.select(
        inline(per_text(build_pairs, "array<struct<sentence string, swapped string>>"))
    )


def term_uses(known: np.ndarray, texts: pa.Array) -> pa.Array:
    """Return each text's occurrences of the ``known`` terms in order, packed as ``word_position * 2**32 + term_id``."""
    words, occurrences = _normalize_words(texts), []
    for term_hashes, positions in _iter_term_hashes(words):
        term_ids = index_in(term_hashes, known)
        matches = np.flatnonzero(term_ids >= 0)
        occurrences.append(positions[matches] << 32 | term_ids[matches])
    occurrences = np.sort(np.concatenate(occurrences))
    text_starts = words.bounds << 32
    offsets = np.searchsorted(occurrences, text_starts)
    return to_arrow_lists(occurrences - text_starts[parent_indices(offsets)], offsets)


class PassageWindows:
    """Windows of ``words`` words starting at each ``term_uses`` occurrence. No other window can score higher."""

    def __init__(self, column: pa.Array | pa.ChunkedArray, words: int):
        occurrences, self.bounds = flatten_lists(column)
        self.numbers, self.text = occurrences % 2**32, parent_indices(self.bounds)
        positions = self.text << 32 | occurrences >> 32
        self.ends = np.searchsorted(positions, positions + words)

    def worst(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's maximum window score and, for texts with occurrences, that window's start index."""
        prefix_sums = lengths_to_offsets(
            np.rint(weights / WEIGHT_UNIT).astype(np.int64)[self.numbers]
        )
        window_scores = prefix_sums[self.ends] - prefix_sums[:-1]
        max_scores = np.zeros(len(self.bounds) - 1, np.int64)
        np.maximum.at(max_scores, self.text, window_scores)
        starts = np.flatnonzero(window_scores == max_scores[self.text])
        return (
            max_scores * WEIGHT_UNIT,
            starts[np.diff(self.text[starts], prepend=-1) > 0],
        )

    def by_term(
        self, starts: np.ndarray, text_values: np.ndarray, term_count: int
    ) -> np.ndarray:
        """Sum ``text_values`` by term, once per occurrence in the windows that begin at ``starts``."""
        indices = concat_ranges(starts, self.ends[starts] - starts)
        return np.bincount(
            self.numbers[indices], text_values[self.text[indices]], term_count
        )


class _TermCountMatrix:
    """A sparse term count matrix, stored as one list of term ids per row."""

    def __init__(self, column: pa.ChunkedArray, term_count: int):
        self.numbers, self.bounds = flatten_lists(column)
        self.term_count = term_count

    def totals(self, weights: np.ndarray) -> np.ndarray:
        return segment_sums(weights[self.numbers], self.bounds)

    def by_term(self, row_values: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.numbers, np.repeat(row_values, np.diff(self.bounds)), self.term_count
        )


def _multiset_difference(left_col: str, right_col: str) -> Column:
    """Return the multiset difference ``left_col - right_col`` of two sorted array columns."""

    def with_occurrence_index(column: str) -> str:
        return f"transform({column}, (term, place) -> struct(term, place - array_position({column}, term) AS use))"

    return expr(
        f"array_except({with_occurrence_index(left_col)}, {with_occurrence_index(right_col)}).term"
    )


def _log_scaled_length(lengths: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.log1p(lengths.to_numpy() / REFERENCE_LENGTH)


def _select_discriminative_terms(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms significantly over-represented in toxic documents, and each term's smoothed toxic rate."""
    base_rate = sample.agg(avg("label")).first()[0]
    if base_rate in (None, 0, 1):
        return np.zeros(0, np.int64), np.zeros(0)
    doc_terms = per_text(_distinct_terms, "array<bigint>")
    counts = sample.select(explode(doc_terms).alias("term"), "label").groupBy("term")
    counts = counts.agg(F.sum("label").alias("toxic"), F.count("*").alias("documents"))
    toxic_count = col("toxic")
    doc_count = col("documents")
    g_statistic = 2 * sum(
        count * log(greatest(count, lit(1e-9)) / (doc_count * rate))
        for count, rate in (
            (toxic_count, base_rate),
            (doc_count - toxic_count, 1 - base_rate),
        )
    )
    selected = counts.filter(
        (toxic_count >= MIN_SUPPORT)
        & (toxic_count > doc_count * base_rate)
        & (g_statistic >= MIN_EVIDENCE)
    )
    terms, purity = (
        selected.select("term", (toxic_count + base_rate) / (doc_count + 2))
        .toArrow()
        .sort_by("term")
        .columns
    )
    return terms.to_numpy(), purity.to_numpy()


def _distinct_terms(texts: pa.Array) -> pa.Array:
    words = _normalize_words(texts)
    term_hashes, positions = map(
        np.concatenate, zip(*_iter_term_hashes(words), strict=True)
    )
    order = np.argsort(positions, kind="stable")
    return to_arrow_lists(
        *distinct(term_hashes[order], np.searchsorted(positions[order], words.bounds))
    )


def _iter_term_hashes(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(hashes, word_positions)`` for whole words, then for the prefixes of each stem length."""
    yield words.hashes.view(np.int64), np.arange(len(words.hashes))
    for length in STEM_LENGTHS:
        positions = np.flatnonzero(words.lengths > length)
        stem_hashes = (
            hash_spans(
                words.data, words.starts[positions], np.full(len(positions), length)
            )
            + 1
        )
        yield stem_hashes.view(np.int64), positions


def _normalize_words(texts: pa.Array) -> Words:
    """Lower-case the texts, replace punctuation with spaces and tokenize."""
    data, offsets = to_utf8_buffer(pc.utf8_lower(texts))
    data = data.translate(ASCII_PUNCTUATION_TO_SPACE)
    for byte_width, pattern in enumerate(UNICODE_PUNCTUATION_PATTERNS, 2):
        data = pattern.sub(b" " * byte_width, data)
    return Words(to_arrow_binary(np.frombuffer(data, np.uint8), offsets))
