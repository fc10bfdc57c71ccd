"""A quality classifier using attention-based multiple-instance learning (Ilse, Tomczak and Welling, 2018).

Each document is a bag of passages, and only the bag is labelled. A small network encodes each passage,
gated attention assigns the passages weights, and their weighted mean is scored. The model therefore
learns which passages matter, and a single bad passage can give a long document a low score.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hearthmap.llm.arrays import (
    CHUNK_BYTES,
    to_arrow_binary,
    to_arrow_lists,
    to_arrow_struct,
    lengths_to_offsets,
    get_oversized_text,
    parent_indices,
    concat_ranges,
    slices,
    segment_sums,
    to_utf8_buffer,
)
from hearthmap.llm.frames import per_text, text_steps, with_struct_fields
from hearthmap.llm.training import (
    SampleLimits,
    Weights,
    descend,
    flatten_lists,
    sample_labelled_docs,
    sigmoid,
)
from hearthmap.llm.word_lists import STOP_WORDS
from hearthmap.llm.words import NON_ASCII, ChunkedText, Words

PASSAGE_WORDS = 64

# Passage features: normalized histograms of these byte classes (plus "other"), word lengths and word hash buckets;
# the fractions of stop words, repeated words and repeated phrases; and the length relative to PASSAGE_WORDS.
BYTE_CLASSES = (
    *(
        chars.encode()
        for chars in (
            string.ascii_lowercase,
            string.ascii_uppercase,
            string.digits,
            " ",
            "\n",
        )
    ),
    *(char.encode() for char in string.punctuation),
    NON_ASCII,
)
BYTE_CLASS_TABLE = bytes(
    next(
        (index for index, byte_class in enumerate(BYTE_CLASSES) if value in byte_class),
        len(BYTE_CLASSES),
    )
    for value in range(256)
)
NUM_WORD_LENGTH_BINS = 16
NUM_WORD_BUCKETS = 64
PHRASE_WORDS = 4
NUM_FEATURES = len(BYTE_CLASSES) + 1 + NUM_WORD_LENGTH_BINS + NUM_WORD_BUCKETS + 4

ENCODING_SIZE = 24
ATTENTION_SIZE = 12
BATCH_SIZE = 64
WEIGHT_DECAY = 1e-4

# Fraction of a document's features replaced by the batch mean in training, so each signal is learned independently.
DROPOUT = 0.25


@dataclass(frozen=True)
class QualityModel:
    """Fitted weights for the passage encoder, attention layer and scorer."""

    weights: Weights

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the full text is good quality, without a shuffle.

        Also adds ``n_passages`` and ``top_passage``, the zero-based index of the first passage with maximum attention.
        The score depends only on the text. Null or empty text is treated as one blank passage. Very long texts are
        scored in full, chunk by chunk, using about 20 bytes of memory per word. Other columns (including nulls) and
        duplicate rows are preserved, existing columns with these three names are overwritten, and empty input stays empty.
        """
        return with_struct_fields(
            docs,
            per_text(
                self._score, "score double, n_passages bigint, top_passage bigint"
            ),
        )

    def _score(self, texts: pa.Array) -> pa.Array:
        if data := get_oversized_text(texts):
            return self._score_in_pieces(data)
        features, offsets = extract_passage_features(texts)
        forward = BagForwardPass(self.weights, features.astype(np.float64), offsets)
        top_passage = (
            np.lexsort((-forward.attention, forward.owner))[offsets[:-1]] - offsets[:-1]
        )
        return to_arrow_struct(
            score=forward.scores.round(9),
            n_passages=np.diff(offsets),
            top_passage=top_passage,
        )

    def _score_in_pieces(self, data: pa.Buffer) -> pa.Array:
        """Score a long text in chunks. The scorer is linear, so each passage reduces to its attention and score logits."""
        forward_passes = (
            BagForwardPass(
                self.weights, rows.astype(np.float64), lengths_to_offsets([len(rows)])
            )
            for rows in _iter_long_text_features(data)
        )
        attention_logits, logits = np.hstack(
            [
                (forward.strength, forward.encoded @ self.weights["scorer"])
                for forward in forward_passes
            ]
        )
        logit = (
            np.average(
                logits, weights=np.exp(attention_logits - attention_logits.max())
            )
            + self.weights["scorer_bias"]
        )
        return to_arrow_struct(
            score=sigmoid(logit).round(9),
            n_passages=[len(logits)],
            top_passage=[attention_logits.argmax()],
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    bound: SampleLimits = SampleLimits(documents=10_000, text_bytes=24 * 2**20),
    steps: int = 1500,
    seed: int = 0,
) -> QualityModel:
    """Fit the model on a sample, capped by ``bound``, of the documents labelled 1 (good) or 0 by ``doc_id``.

    Rows with a null id or label are ignored, duplicates count once, and conflicting labels are
    averaged. If no documents are labelled, the model scores everything 0.5.
    """

    def featurize(texts: pa.Array) -> pa.Array:
        features, offsets = extract_passage_features(texts)
        return to_arrow_lists(features.ravel(), offsets * NUM_FEATURES)

    with text_steps(docs.sparkSession):
        sample = sample_labelled_docs(docs, labels, label, bound)
        sample = sample.select(
            "draw", "label", per_text(featurize, "array<float>").alias("passages")
        ).toArrow()
    values, offsets = flatten_lists(sample["passages"])
    features, offsets, targets = (
        values.reshape(-1, NUM_FEATURES),
        offsets // NUM_FEATURES,
        sample["label"].to_numpy(),
    )
    order = np.argsort(sample["draw"].to_numpy())
    rng = np.random.default_rng(seed)

    def compute_batch_gradient(weights: Weights) -> Weights:
        batch = order[rng.integers(len(order), size=BATCH_SIZE)]
        counts = offsets[batch + 1] - offsets[batch]
        passages = features[concat_ranges(offsets[batch], counts)]
        dropout_mask = np.repeat(
            rng.random((len(batch), NUM_FEATURES)) < DROPOUT, counts, axis=0
        )
        forward = BagForwardPass(
            weights,
            np.where(dropout_mask, passages.mean(axis=0), passages),
            lengths_to_offsets(counts),
        )
        grads = forward.gradient(targets[batch])
        return {
            name: grad + WEIGHT_DECAY * weights[name] for name, grad in grads.items()
        }

    return QualityModel(
        descend(
            init_weights(rng),
            compute_batch_gradient,
            steps if len(order) else 0,
            rate=0.01,
        )
    )


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts evenly into passages of at most ``PASSAGE_WORDS``; return their feature rows and per-text offsets."""
    if data := get_oversized_text(texts):
        features = np.concatenate(list(_iter_long_text_features(data)))
        return features, lengths_to_offsets([len(features)])
    words = Words(texts, lower=True)
    return _compute_features(
        texts, words, words.echoes(), words.in_repeated_window(PHRASE_WORDS)
    )


def _iter_long_text_features(data: pa.Buffer) -> Iterator[np.ndarray]:
    """Yield the feature rows of a very long text in chunks. Each passage is featurized as a separate text."""
    text = ChunkedText(data, PHRASE_WORDS, lower=True)
    num_passages = max(-(-len(text.echoes) // PASSAGE_WORDS), 1)
    word_offsets = np.arange(num_passages + 1) * len(text.echoes) // num_passages
    split_points = []
    for start, word_slice, words in text.pieces():
        first, end = np.searchsorted(
            word_offsets[1:-1], [word_slice.start, word_slice.stop]
        )
        split_points.append(
            start + words.starts[word_offsets[1 + first : 1 + end] - word_slice.start]
        )
    byte_offsets = np.concatenate([[0], *split_points, [len(data)]])
    for first, end in slices(byte_offsets, CHUNK_BYTES):
        passages = to_arrow_binary(
            np.frombuffer(data, np.uint8), byte_offsets[first : end + 1]
        )
        word_slice = slice(word_offsets[first], word_offsets[end])
        yield _compute_features(
            passages,
            Words(passages, lower=True),
            text.echoes[word_slice],
            text.repeated[word_slice],
        )[0]


def _compute_features(
    texts: pa.Array,
    words: Words,
    is_repeated_word: np.ndarray,
    in_repeated_phrase: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    passage_counts = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
    offsets = lengths_to_offsets(passage_counts)
    text_indices = parent_indices(offsets)
    first_words = (
        words.bounds[text_indices]
        + concat_ranges(0, passage_counts)
        * words.counts[text_indices]
        // passage_counts[text_indices]
    )
    word_offsets = np.append(first_words, len(words.starts))
    byte_offsets = np.append(words.starts, len(words.data))[word_offsets]
    byte_offsets[offsets] = words.byte_bounds

    passage_lengths = np.diff(word_offsets)
    word_masks = words.among(STOP_WORDS), is_repeated_word, in_repeated_phrase
    fractions = (
        _category_fractions(
            np.frombuffer(
                to_utf8_buffer(texts)[0].translate(BYTE_CLASS_TABLE), np.uint8
            ),
            len(BYTE_CLASSES) + 1,
            byte_offsets,
        ),
        _category_fractions(
            np.minimum(words.lengths, NUM_WORD_LENGTH_BINS) - 1,
            NUM_WORD_LENGTH_BINS,
            word_offsets,
        ),
        _category_fractions(
            (words.hashes % NUM_WORD_BUCKETS).view(np.int64),
            NUM_WORD_BUCKETS,
            word_offsets,
        ),
        *(
            segment_sums(mask, word_offsets) / np.maximum(passage_lengths, 1)
            for mask in word_masks
        ),
        passage_lengths / PASSAGE_WORDS,
    )
    return np.sqrt(np.column_stack(fractions), dtype=np.float32), offsets


def init_weights(rng: np.random.Generator) -> Weights:
    """Initialize the hidden layers randomly, and the scorer and biases to zero."""

    def init_layer(*shape: int) -> np.ndarray:
        return rng.normal(scale=shape[0] ** -0.5, size=shape)

    return {
        "encoder": init_layer(NUM_FEATURES, ENCODING_SIZE),
        "encoder_bias": np.zeros(ENCODING_SIZE),
        "content": init_layer(ENCODING_SIZE, ATTENTION_SIZE),
        "gate": init_layer(ENCODING_SIZE, ATTENTION_SIZE),
        "attention": init_layer(ATTENTION_SIZE),
        "scorer": np.zeros(ENCODING_SIZE),
        "scorer_bias": np.zeros(1),
    }


class BagForwardPass:
    """A forward pass over a batch of documents, each a bag of one or more passages."""

    def __init__(self, weights: Weights, features: np.ndarray, offsets: np.ndarray):
        self.weights = weights
        self.features = features
        self.bounds = offsets
        self.owner = parent_indices(offsets)
        self.encoded = np.tanh(features @ weights["encoder"] + weights["encoder_bias"])
        self.content = np.tanh(self.encoded @ weights["content"])
        self.gate = sigmoid(self.encoded @ weights["gate"])
        self.strength = (self.content * self.gate) @ weights["attention"]
        exp_logits = np.exp(
            self.strength - np.maximum.reduceat(self.strength, offsets[:-1])[self.owner]
        )
        self.attention = exp_logits / segment_sums(exp_logits, offsets)[self.owner]
        self.pooled = segment_sums(self.attention[:, None] * self.encoded, offsets)
        self.scores = sigmoid(self.pooled @ weights["scorer"] + weights["scorer_bias"])

    def gradient(self, targets: np.ndarray) -> Weights:
        """Return the gradient of the mean cross-entropy loss with respect to the weights."""
        weights = self.weights
        grad_logit = (self.scores - targets) / len(targets)
        grad_pooled = np.outer(grad_logit, weights["scorer"])[self.owner]
        grad_attention_logits = self.attention * (
            grad_pooled * (self.encoded - self.pooled[self.owner])
        ).sum(axis=1)
        grad_gated = np.outer(grad_attention_logits, weights["attention"])
        grad_content = grad_gated * self.gate * (1 - self.content**2)
        grad_gate = grad_gated * self.content * self.gate * (1 - self.gate)
        grad_encoded = self.attention[:, None] * grad_pooled
        grad_encoded += (
            grad_content @ weights["content"].T + grad_gate @ weights["gate"].T
        )
        grad_preactivation = grad_encoded * (1 - self.encoded**2)
        return {
            "encoder": self.features.T @ grad_preactivation,
            "encoder_bias": grad_preactivation.sum(axis=0),
            "content": self.encoded.T @ grad_content,
            "gate": self.encoded.T @ grad_gate,
            "attention": grad_attention_logits @ (self.content * self.gate),
            "scorer": grad_logit @ self.pooled,
            "scorer_bias": grad_logit.sum(keepdims=True),
        }


def _category_fractions(
    categories: np.ndarray, num_categories: int, offsets: np.ndarray
) -> np.ndarray:
    """Return the fraction of values in each category for every list delimited by ``offsets``."""
    counts = np.zeros((len(offsets) - 1) * num_categories, np.int64)
    chunk_size = 2 * CHUNK_BYTES
    for start in range(0, len(categories), chunk_size):
        flat_indices = (
            parent_indices(np.clip(offsets, start, start + chunk_size)) * num_categories
            + categories[start : start + chunk_size]
        )
        counts += np.bincount(flat_indices, minlength=len(counts))
    return counts.reshape(-1, num_categories) / np.maximum(np.diff(offsets), 1)[:, None]
