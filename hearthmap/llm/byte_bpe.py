"""Byte-level BPE encoding and decoding from a token rank file (Sennrich et al., 2016; Radford et al., 2019).

The ``tokenizers`` library operates on characters, so each byte is mapped to a printable character, and the ranks are
converted to a vocabulary and merge list in that alphabet. The library then pre-tokenizes and merges the texts in each
Arrow batch. Decoding inverts the byte mapping. A token may contain only part of a character, so bytes are
concatenated before they are decoded as text.
"""

from __future__ import annotations

import base64
import codecs
import os
from collections.abc import Callable, Mapping
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr, make_valid_utf8
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from hearthmap.llm.arrays import (
    to_arrow_binary,
    to_arrow_lists,
    to_arrow_struct,
    lengths_to_offsets,
    make_byte_table,
    byte_mask,
    parent_indices,
    release_memory,
    slices,
    iter_text_chunks,
    to_utf8_buffer,
)
from hearthmap.llm.frames import with_struct_fields

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern; merges never cross its matches. It matches English contractions, runs of letters, digits
# or other symbols with an optional leading space, and whitespace.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

TOKEN_ID_DTYPE = np.dtype("<u4")

# Each distinct word is encoded once per chunk, and the tokenizer receives about BYTES_PER_CALL bytes at a time.
CHUNK_BYTES = 2**23
BYTES_PER_CALL = 2**13

ASCII_SPACE = b" \t\n\x0b\x0c\r"
IS_ASCII_SPACE = make_byte_table(ASCII_SPACE)
# ASCII whitespace plus the UTF-8 lead bytes of all other whitespace characters.
IS_SPACE_LEAD_BYTE = make_byte_table(ASCII_SPACE + b"\xc2\xe1\xe2\xe3")
IS_CONTINUATION_BYTE = make_byte_table(bytes(range(0x80, 0xC0)))

REPLACEMENT_CHAR_BYTES = "\N{REPLACEMENT CHARACTER}".encode()


def encode_texts(
    docs: DataFrame, ranks_path: str | None = None, offsets: bool = False
) -> DataFrame:
    """Tokenize ``text`` without a shuffle, adding ``n_tokens`` and ``token_ids`` (packed little-endian uint32).

    With ``offsets``, ``token_starts`` and ``token_ends`` give each token's span in code points; tokens that
    share a character each span the entire character. Special tokens in the input are encoded as ordinary text.

    Null or empty text has no tokens, and long text is never truncated. Ties between equal pairs merge leftmost
    first. Other columns (including nulls) and duplicate rows are preserved, existing columns with the output
    names are overwritten, and empty input gives empty output.
    """
    get_codec = _make_codec_getter(docs.sparkSession, ranks_path)

    def encode(texts: pa.Array) -> pa.Array:
        encoded = pa.concat_arrays(
            [
                get_codec().encode(chunk, offsets)
                for chunk in iter_text_chunks(texts, CHUNK_BYTES)
            ]
        )
        release_memory()
        return encoded

    schema = (
        "n_tokens bigint, token_ids binary"
        + ", token_starts array<int>, token_ends array<int>" * offsets
    )
    return with_struct_fields(
        docs, arrow_udf(encode, schema)(col("text").cast("string"))
    )


def decode_tokens(
    rows: DataFrame, ranks_path: str | None = None, per_token: bool = False
) -> DataFrame:
    """Decode ``token_ids`` without a shuffle, adding ``decoded_bytes`` and ``decoded_text``.

    The bytes are lossless, so consecutive rows can be concatenated. If the ids start or end mid-character, the text
    contains U+FFFD; out-of-vocabulary ids also decode to U+FFFD. With ``per_token``, ``token_texts`` lists the
    text that each token contributes, and a character split across tokens is assigned to the last of them.

    Null or empty ids decode to empty text, and an incomplete trailing id is ignored. Other columns (including nulls)
    and duplicate rows are preserved, existing columns with the output names are overwritten, and empty input gives
    empty output.
    """
    get_codec = _make_codec_getter(rows.sparkSession, ranks_path)

    def decode(packed_ids: pa.Array) -> pa.Array:
        decoded = pa.concat_arrays(
            [
                get_codec().decode(chunk, per_token)
                for chunk in iter_text_chunks(packed_ids)
            ]
        )
        release_memory()
        return decoded

    complete_ids = expr(
        f"substring(token_ids, 1, length(token_ids) - length(token_ids) % {TOKEN_ID_DTYPE.itemsize})"
    )
    schema = "decoded_bytes binary" + ", token_texts array<string>" * per_token
    decoded_df = with_struct_fields(rows, arrow_udf(decode, schema)(complete_ids))
    return decoded_df.withColumn(
        "decoded_text", make_valid_utf8(col("decoded_bytes").cast("string"))
    )


class ByteCodec:
    """Encodes and decodes chunks of texts within a task."""

    def __init__(self, definition: str):
        # Each Spark task has a single core, so disable the tokenizer's parallelism by default.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        codepoint_to_byte = {
            ord(char): byte for byte, char in enumerate(build_byte_alphabet())
        }
        vocab_items = self.tokenizer.get_vocab().items()
        id_to_bytes = {
            token_id: token.translate(codepoint_to_byte).encode("latin-1")
            for token, token_id in vocab_items
        }
        # The extra last entry is the fallback for all ids above the vocabulary range.
        self.token_bytes = pa.array(
            [
                id_to_bytes.get(token_id, REPLACEMENT_CHAR_BYTES)
                for token_id in range(max(id_to_bytes) + 2)
            ],
            pa.binary(),
        )
        self.token_lengths = pc.binary_length(self.token_bytes).to_numpy()

    def encode(self, texts: pa.Array, offsets: bool = False) -> pa.Array:
        """Encode non-null texts into a struct array of the fields that ``encode_texts`` adds."""
        data, byte_offsets = to_utf8_buffer(texts)
        word_starts = _find_word_starts(data, byte_offsets)
        words = pc.dictionary_encode(
            to_arrow_binary(np.frombuffer(data, np.uint8), word_starts)
        )
        packed, word_offsets = to_utf8_buffer(
            self._encode_words(words.dictionary).take(words.indices)
        )
        ids = np.frombuffer(packed, TOKEN_ID_DTYPE)
        id_offsets = (
            word_offsets[np.searchsorted(word_starts, byte_offsets)]
            // TOKEN_ID_DTYPE.itemsize
        )
        spans = self._spans(data, ids, id_offsets) if offsets else {}
        return to_arrow_struct(
            n_tokens=np.diff(id_offsets),
            token_ids=to_arrow_binary(ids, id_offsets),
            **spans,
        )

    def decode(self, packed_ids: pa.Array, per_token: bool = False) -> pa.Array:
        """Decode each list of ids to bytes and, with ``per_token``, to the text that each token contributes."""
        packed, packed_offsets = to_utf8_buffer(packed_ids)
        id_offsets = packed_offsets // TOKEN_ID_DTYPE.itemsize
        tokens = self.token_bytes.take(
            np.minimum(np.frombuffer(packed, TOKEN_ID_DTYPE), len(self.token_bytes) - 1)
        )
        data, token_offsets = to_utf8_buffer(tokens)
        fields = {
            "decoded_bytes": to_arrow_binary(
                np.frombuffer(data, np.uint8), token_offsets[id_offsets]
            )
        }
        if per_token:
            token_texts = [
                _decode_incrementally(tokens[start:end].tolist())
                for start, end in pairwise(id_offsets.tolist())
            ]
            fields["token_texts"] = pa.array(token_texts, pa.list_(pa.string()))
        return to_arrow_struct(**fields)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return the packed ids of each word. Token lengths sum to the word's byte length, which locates its end."""
        byte_offsets = lengths_to_offsets(pc.binary_length(words).to_numpy())
        strings = words.cast(pa.string())
        id_batches = [np.zeros(0, TOKEN_ID_DTYPE)]
        for start, end in slices(byte_offsets, BYTES_PER_CALL):
            (encoding,) = self.tokenizer.encode_batch_fast(
                [strings[start:end].tolist()], is_pretokenized=True
            )
            id_batches.append(np.array(encoding.ids, TOKEN_ID_DTYPE))
        ids = np.concatenate(id_batches)
        return to_arrow_binary(
            ids,
            np.searchsorted(lengths_to_offsets(self.token_lengths[ids]), byte_offsets),
        )

    def _spans(
        self, data: bytes, ids: np.ndarray, id_offsets: np.ndarray
    ) -> dict[str, pa.Array]:
        """Compute each token's character span from the characters that contain its first and last bytes."""
        cumulative_chars = np.cumsum(
            ~byte_mask(data, IS_CONTINUATION_BYTE), dtype=np.int32
        )
        token_offsets = lengths_to_offsets(self.token_lengths[ids])
        starts = cumulative_chars[token_offsets[:-1]] - 1
        ends = cumulative_chars[token_offsets[1:] - 1]
        text_starts = starts[id_offsets[parent_indices(id_offsets)]]
        return {
            "token_starts": to_arrow_lists(starts - text_starts, id_offsets),
            "token_ends": to_arrow_lists(ends - text_starts, id_offsets),
        }


def build_byte_alphabet() -> str:
    """Map each byte to a character: itself if printable and not a space, else the next unused one from U+0100."""
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return "".join(
        chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte)
        for byte in range(256)
    )


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read a file with one Base64 token and its rank per line. Defaults to the rank file in ``TOKENIZER_DIR``."""
    lines = (
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE))
        .read_bytes()
        .splitlines()
    )
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, filter(None, lines))
    }


def build_tokenizer(ranks: Mapping[bytes, int]) -> Tokenizer:
    """Build a BPE tokenizer that repeatedly merges the lowest-ranked adjacent pair. Ranks are also the token ids."""
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary needs a token for every byte")
    alphabet = build_byte_alphabet()

    def bytes_to_unicode(token: bytes) -> str:
        return token.decode("latin-1").translate(alphabet)

    merge_candidates = (
        _find_last_merge(token, ranks) for token in sorted(ranks, key=ranks.get)
    )
    merges = [
        tuple(map(bytes_to_unicode, parts))
        for parts in merge_candidates
        if len(parts) == 2
    ]
    vocabulary = {bytes_to_unicode(token): rank for token, rank in ranks.items()}
    tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
    byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    regex_splitter = pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated")
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([regex_splitter, byte_level])
    return tokenizer


def _find_last_merge(token: bytes, ranks: Mapping[bytes, int]) -> list[bytes]:
    """Return the pair whose merge produces the token, or a different number of parts if no merge produces it.

    A token's bytes merge in the same order in context as they do in isolation, so the pair is unique.
    """
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        candidates = [
            (ranks[left + right], i)
            for i, (left, right) in enumerate(pairwise(parts))
            if left + right in ranks
        ]
        if not candidates:
            break
        _, merge_index = min(candidates)
        parts[merge_index : merge_index + 2] = [
            parts[merge_index] + parts[merge_index + 1]
        ]
    return parts


def _find_word_starts(data: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Find each text start and the last whitespace before non-whitespace, where ``SPLIT_PATTERN`` always splits."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (
        byte_mask(data, IS_ASCII_SPACE)[:-1] & ~byte_mask(data, IS_SPACE_LEAD_BYTE)[1:]
    )
    is_boundary[text_offsets[1:] - 1] = False
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _decode_incrementally(tokens: list[bytes]) -> list[str]:
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    return [
        decoder.decode(token, final=position == len(tokens))
        for position, token in enumerate(tokens, 1)
    ]


@cache
def _build_tokenizer_json(ranks_path: str | None) -> str:
    return build_tokenizer(read_ranks(ranks_path)).to_str()


def _make_codec_getter(
    spark: SparkSession, ranks_path: str | None
) -> Callable[[], ByteCodec]:
    """Return a function that lazily builds and caches one codec per worker. Only the driver needs the rank file."""
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": _build_tokenizer_json(ranks_path)}
    )

    def get_codec() -> ByteCodec:
        if "codec" not in broadcast_state.value:
            broadcast_state.value["codec"] = ByteCodec(
                broadcast_state.value["definition"]
            )
        return broadcast_state.value["codec"]

    return get_codec
