"""Encode texts as token IDs using a tokenizer file from the ``tokenizers`` library.

A byte-level tokenizer never merges across word boundaries, and most words in a corpus are repeats.
Texts are therefore split into words, and the library is called only for words missing from the
worker's cache. The token IDs are identical to encoding each text whole, at a fraction of the cost.
"""

from __future__ import annotations

import codecs
import os
import string
from collections.abc import Callable
from itertools import chain, count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, models, pre_tokenizers

from hearthmap.llm.arrays import (
    to_arrow_binary,
    lengths_to_offsets,
    make_byte_table,
    byte_mask,
    concat_ranges,
    slices,
    segment_sums,
    iter_text_chunks,
    to_utf8_buffer,
)

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# Bytes of text per ``Encoder.encode`` call, and the size limit in bytes of an encoder's word cache.
BATCH_BYTES = 2**23
REMEMBERED_BYTES = 2**23

# Pass the library short strings in small batches, because it uses many times the input size in memory.
STRING_BYTES = 2**9
BYTES_PER_CALL = 2**16

IS_ALPHANUMERIC = make_byte_table((string.ascii_letters + string.digits).encode())
IS_VISIBLE_ASCII = make_byte_table(bytes(range(0x21, 0x7F)))
SPACE = make_byte_table(b" ")
LINE_FEED = make_byte_table(b"\n")
# UTF-8 lead bytes for U+00C0 to U+07FF, a range that contains no whitespace.
IS_TWO_BYTE_LEAD = make_byte_table(bytes(range(0xC3, 0xE0)))

# Words of Latin or Cyrillic letters, which the pre-tokenizer is known not to split.
PLAIN_WORD_PATTERN = (
    r"^ ?[A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{24F}\x{400}-\x{481}]+$"
)


def read_tokenizer(path: str | None = None) -> str:
    """Return the contents of a tokenizer file, defaulting to the byte-level BPE file in ``$TOKENIZER_DIR``."""
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    ).read_text(encoding="utf-8")


def make_encoder_getter(
    spark: SparkSession, end_id: int, path: str | None = None
) -> Callable[[], Encoder]:
    """Return a function that lazily creates one encoder per worker, so its word cache is reused across tasks."""
    broadcast_state = spark.sparkContext.broadcast({"definition": read_tokenizer(path)})

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = Encoder(
                broadcast_state.value["definition"], end_id
            )
        return broadcast_state.value["encoder"]

    return get_encoder


class Encoder:
    """Encodes texts without adding special tokens and appends ``end_id`` to each."""

    def __init__(self, definition: str, end_id: int):
        # Disable the library's parallelism by default, since each Spark task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.unsplit = Tokenizer(self.tokenizer.model)
        vocabulary = self.tokenizer.get_vocab()
        self.end_id = end_id
        self.id_type = np.dtype(
            "<u2" if max(end_id, *vocabulary.values()) < 2**16 else "<u4"
        )
        self.by_words = _respects_word_boundaries(self.tokenizer, vocabulary)
        added_token_chars = "".join(
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        )
        self.marks = make_byte_table(
            string.punctuation.encode().translate(None, added_token_chars.encode())
        )
        self.words = pa.array([], pa.binary())
        self.word_ids = np.zeros(0, self.id_type)
        self.word_bounds = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of one or more texts and the offsets that delimit each text."""
        token_ids, offsets = (
            self._encode_by_words(texts) if self.by_words else self._encode_each(texts)
        )
        return np.insert(token_ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    def _encode_each(
        self, texts: pa.Array, tokenizer: Tokenizer | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        id_chunks = [np.zeros(0, self.id_type)]
        token_counts = []
        for chunk in iter_text_chunks(texts, BYTES_PER_CALL):
            encodings = (tokenizer or self.tokenizer).encode_batch_fast(
                chunk.tolist(), add_special_tokens=False
            )
            ids_per_text = [encoding.ids for encoding in encodings]
            id_chunks.append(
                np.fromiter(chain.from_iterable(ids_per_text), self.id_type)
            )
            token_counts += map(len, ids_per_text)
        return np.concatenate(id_chunks), lengths_to_offsets(
            np.array(token_counts, np.int64)
        )

    def _encode_plain(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words that need no pre-tokenization directly with the model, packed into NUL-delimited strings."""
        data, offsets = to_utf8_buffer(pc.binary_join_element_wise(words, "", "\0"))
        byte_level_text, _ = codecs.charmap_decode(
            data, "strict", _build_byte_alphabet()
        )
        packed_words = pa.array(
            [
                byte_level_text[offsets[start] : offsets[end]]
                for start, end in slices(offsets, STRING_BYTES)
            ],
            "str",
        )
        token_ids, _ = self._encode_each(packed_words, self.unsplit)
        is_delimiter = token_ids == self.unsplit.token_to_id(_build_byte_alphabet()[0])
        return token_ids[~is_delimiter], np.append(
            0, np.flatnonzero(is_delimiter) - np.arange(len(words))
        )

    def _encode_by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, text_offsets = zip(
            *(_pretokenize(chunk, self.marks) for chunk in iter_text_chunks(texts)),
            strict=True,
        )
        dictionary_array = pc.dictionary_encode(pa.concat_arrays(words))
        cache_indices = self._numbers(dictionary_array.dictionary)
        starts = self.word_bounds[cache_indices]
        token_counts = (
            self.word_bounds[cache_indices + 1] - self.word_bounds[cache_indices]
        )
        id_chunks, tokens_per_text = [], []
        index_chunks = np.split(
            dictionary_array.indices.to_numpy(), np.cumsum(list(map(len, words)))[:-1]
        )
        for word_indices, offsets in zip(index_chunks, text_offsets, strict=True):
            lengths = token_counts[word_indices]
            id_chunks.append(
                self.word_ids[concat_ranges(starts[word_indices], lengths)]
            )
            tokens_per_text.append(segment_sums(lengths, offsets))
        return np.concatenate(id_chunks), lengths_to_offsets(
            np.concatenate(tokens_per_text)
        )

    def _numbers(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and caching any misses. ``words`` must be distinct."""
        if self.words.nbytes > REMEMBERED_BYTES:
            # Evict the newest third of the cache, since frequent words tend to be cached first.
            self.words = self.words[: 2 * len(self.words) // 3]
            self.word_bounds = self.word_bounds[: len(self.words) + 1]
            self.word_ids = self.word_ids[: self.word_bounds[-1]]
        input_indices = pc.index_in(self.words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        is_plain = pc.match_substring_regex(
            words.take(cache_misses).cast("str"), PLAIN_WORD_PATTERN
        ).to_numpy(False)
        for indices, encode in (
            (cache_misses[is_plain], self._encode_plain),
            (cache_misses[~is_plain], self._encode_each),
        ):
            token_ids, offsets = encode(words.take(indices).cast("str"))
            cache_indices[indices] = len(self.words) + np.arange(len(indices))
            self.words = pa.concat_arrays([self.words, words.take(indices)])
            self.word_bounds = np.concatenate(
                [self.word_bounds, len(self.word_ids) + offsets[1:]]
            )
            self.word_ids = np.concatenate([self.word_ids, token_ids])
        return cache_indices


def _pretokenize(
    texts: pa.Array, punctuation_table: bytes
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words: at the start of whitespace, after a lone line feed, and before word-ending punctuation."""
    data, offsets = to_utf8_buffer(texts)
    padded = b"\0\0" + data + b"\0"
    is_visible, is_lead_byte, is_line_feed = (
        byte_mask(padded, table)
        for table in (IS_VISIBLE_ASCII, IS_TWO_BYTE_LEAD, LINE_FEED)
    )
    is_boundary = (is_visible[1:-1] | is_lead_byte[:-2]) & (
        byte_mask(padded, SPACE) | is_line_feed
    )[2:]
    is_boundary[1:] |= (
        is_boundary[:-1] & is_line_feed[2:-1] & (is_visible | is_lead_byte)[3:]
    )
    is_boundary |= (
        byte_mask(padded, IS_ALPHANUMERIC)[1:-1]
        & byte_mask(padded, punctuation_table)[2:]
    )
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return to_arrow_binary(
        np.frombuffer(data, np.uint8), word_offsets
    ), np.searchsorted(word_offsets, offsets)


def _build_byte_alphabet() -> str:
    """Return the byte-level BPE alphabet: visible bytes map to themselves, the rest to code points from U+0100 upward."""
    fallback_code_points = count(256)
    return "".join(
        chr(
            value
            if chr(value).isprintable() and value != 32
            else next(fallback_code_points)
        )
        for value in range(256)
    )


def _respects_word_boundaries(tokenizer: Tokenizer, vocabulary: dict[str, int]) -> bool:
    """Return whether the tokenizer is plain byte-level BPE whose tokens never span a word boundary or a NUL byte."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    alphabet = _build_byte_alphabet()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and vocabulary.keys() >= set(alphabet)
        and "".join(vocabulary).count(alphabet[0]) == 1
        and isinstance(model, models.BPE)
        and not (
            model.dropout
            or model.continuing_subword_prefix
            or model.end_of_word_suffix
            or model.ignore_merges
        )
        and all(
            set(token.content).isdisjoint(" \n")
            and not (
                token.content.isalpha()
                or token.lstrip
                or token.rstrip
                or token.single_word
            )
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
