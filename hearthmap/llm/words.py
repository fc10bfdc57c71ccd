"""Vectorized tokenization of text batches into flat arrays. Words and shingles are compared by 64-bit hash."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from hearthmap.llm.arrays import (
    CHUNK_BYTES,
    GOLDEN_GAMMA,
    lengths_to_offsets,
    make_byte_table,
    byte_mask,
    hash_spans,
    index_in,
    mix64,
    parent_indices,
    concat_ranges,
    to_utf8_buffer,
)

NON_ASCII = bytes(range(128, 256))
IS_NON_SPACE = make_byte_table(
    bytes(range(256)).translate(None, string.whitespace.encode())
)
IS_LETTER = make_byte_table(string.ascii_letters.encode() + NON_ASCII)
WHITESPACE_PATTERN = re.compile(rb"\s")


class Words:
    """A batch of texts tokenized on space, tab, line feed, vertical tab, form feed and carriage return.

    ``starts`` and ``lengths`` give each word's byte span in ``data``, and ``bounds`` holds each text's word offsets.
    If ``lower`` is set, ASCII letters are lower-cased first.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        data, self.byte_bounds = to_utf8_buffer(texts)
        self.data = data.lower() if lower else data
        in_word = np.pad(byte_mask(data, IS_NON_SPACE), 1)
        is_boundary = in_word[1:] != in_word[:-1]
        is_boundary[self.byte_bounds] = True
        self.starts = np.flatnonzero(is_boundary & in_word[1:])
        self.lengths = np.flatnonzero(is_boundary & in_word[:-1]) - self.starts
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)
        self.hashes = hash_spans(self.data, self.starts, self.lengths)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return ``width``-word shingle hashes and per-text offsets. A shorter, non-empty text gives one shingle."""
        pad_offsets = (width - 1) * np.arange(len(self.bounds))
        padded = np.zeros(len(self.hashes) + pad_offsets[-1] + width, np.uint64)
        padded[concat_ranges((self.bounds + pad_offsets)[:-1], self.counts)] = (
            self.hashes
        )
        window_hashes = np.zeros(len(padded) - width, np.uint64)
        for offset in range(width):
            window_hashes *= GOLDEN_GAMMA
            window_hashes += padded[offset : offset - width]
        counts = np.maximum(self.counts - width + 1, self.counts > 0)
        return mix64(
            window_hashes[concat_ranges((self.bounds + pad_offsets)[:-1], counts)]
        ), lengths_to_offsets(counts)

    def in_repeated_window(self, width: int) -> np.ndarray:
        """Return a mask of the words covered by a ``width``-word shingle that occurs more than once in its text."""
        shingles, offsets = self.shingles(width)
        keys = shingles + parent_indices(offsets).view(np.uint64)
        sorted_keys = np.sort(keys)
        is_duplicate = (
            index_in(keys, sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]]) >= 0
        )
        duplicate_starts = concat_ranges(self.bounds[:-1], np.diff(offsets))[
            is_duplicate
        ]
        covered = np.zeros(len(self.hashes), bool)
        for offset in range(width):
            covered[duplicate_starts + offset] = True
        return covered

    def echoes(self) -> np.ndarray:
        """Return a mask of the words that equal the previous word in the same text."""
        equals_previous = np.zeros(len(self.hashes) + 1, bool)
        equals_previous[1:-1] = self.hashes[1:] == self.hashes[:-1]
        equals_previous[self.bounds] = False
        return equals_previous[:-1]

    def among(self, vocabulary: Iterable[str]) -> np.ndarray:
        """Return a mask of the words that are in ``vocabulary``."""
        return (
            index_in(self.hashes, Words(pa.array([" ".join(vocabulary)])).hashes) >= 0
        )


class ChunkedText:
    """A single very long text, processed in chunks of about ``chunk_bytes`` that end on word boundaries.

    Masks that need context across chunks are precomputed from an eight-byte hash per word: ``echoes`` marks words that
    equal the previous word, and ``repeated`` marks words in a ``width``-word shingle that occurs more than once.
    """

    def __init__(
        self,
        data: pa.Buffer,
        width: int,
        lower: bool = False,
        chunk_bytes: int = CHUNK_BYTES,
    ):
        self.data = data
        self.lower = lower
        self.piece_bytes = chunk_bytes
        hashes = np.concatenate([words.hashes for _, _, words in self.pieces()])
        self.echoes = np.zeros(len(hashes), bool)
        self.echoes[1:] = hashes[1:] == hashes[:-1]
        self.repeated = self._in_repeated_window(hashes, width)

    def pieces(self) -> Iterator[tuple[int, slice, Words]]:
        """Yield each chunk's byte offset, its slice of word indices in the full text, and its words."""
        start = word_offset = 0
        while start < len(self.data):
            next_space = WHITESPACE_PATTERN.search(self.data, start + self.piece_bytes)
            end = next_space.end() if next_space else len(self.data)
            words = Words(pa.array([self.data[start:end].to_pybytes()]), self.lower)
            yield start, slice(word_offset, word_offset + len(words.starts)), words
            start = end
            word_offset = word_offset + len(words.starts)

    def _in_repeated_window(self, hashes: np.ndarray, width: int) -> np.ndarray:
        """Return a mask of the words in duplicate shingles. Overwrites ``hashes`` in place with shingle hashes."""
        window_hashes = hashes[: max(len(hashes) - width + 1, 0)]
        block_size = self.piece_bytes
        blocks = {
            start: window_hashes[start : start + block_size]
            for start in range(0, len(window_hashes), block_size)
        }
        for start, block in blocks.items():
            combined = np.zeros_like(block)
            for offset in range(start, start + width):
                combined = (
                    combined * GOLDEN_GAMMA + hashes[offset : offset + len(block)]
                )
            block[:] = combined
        duplicates = _find_duplicates(window_hashes)
        covered = np.zeros(len(hashes), bool)
        for start, block in blocks.items() if len(duplicates) else ():
            duplicate_starts = start + np.flatnonzero(
                duplicates.take(np.searchsorted(duplicates, block), mode="clip")
                == block
            )
            for offset in range(width):
                covered[duplicate_starts + offset] = True
        return covered


def _find_duplicates(values: np.ndarray) -> np.ndarray:
    """Return the sorted, distinct values that occur more than once."""
    sorted_values = np.sort(values)
    is_duplicate = sorted_values[1:] == sorted_values[:-1]
    is_duplicate[1:] &= ~is_duplicate[:-1]
    return sorted_values[1:][is_duplicate]
