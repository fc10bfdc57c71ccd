"""Tests for byte-level BPE: parity with tiktoken ids and ``tokenizers`` offsets, and round trips."""

import base64
import hashlib
import os
import random
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken

from hearthmap.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteCodec,
    build_tokenizer,
    decode_tokens,
    encode_texts,
    read_ranks,
)
from hearthmap.llm.queries import token_round_trips
from tests.llm.corpus import EDGE_CASE_ROWS, documents, unpacked
from tests.support import assert_same_rows, make_df, get_physical_plan, sample_dir

SINGLE_BYTES = [bytes([value]) for value in range(256)]
EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x0c\x1c\x85\xa0   　​\0aZ1½é¡.'…あ語😀",
    "'s",
    "'ll",
    "  ",
    " the",
]


def make_reference_encoder(ranks):
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@cache
def codec_and_plain_encoder(name="byte_bpe_50k"):
    ranks = read_ranks(f"{os.environ['TOKENIZER_DIR']}/{name}.tiktoken")
    return ByteCodec(build_tokenizer(ranks).to_str()), make_reference_encoder(ranks)


def make_random_texts(fragments, count):
    rng = random.Random(0)
    return ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(count)]


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("name", ["byte_bpe_50k", "byte_bpe_multi_50k"])
def test_token_ids_match_tiktoken_and_round_trip(name):
    codec, reference_encode = codec_and_plain_encoder(name)
    characters = [
        chr(code_point)
        for code_point in range(0x32400)
        if not 0xD800 <= code_point < 0xE000
    ]
    # A contraction becomes its own pre-token after a letter or digit, but not after a symbol.
    texts = make_random_texts(EDGE_CASE_FRAGMENTS, 20_000) + [
        "'s".join(characters[start::500]) for start in range(500)
    ]
    ids = codec.encode(pa.array(texts)).field("token_ids")
    assert list(map(unpacked, ids.tolist())) == list(map(reference_encode, texts))
    assert codec.decode(ids).field("decoded_bytes").tolist() == [
        text.encode() for text in texts
    ]


@pytest.mark.parametrize("seed", range(5))
def test_merges_match_tiktoken_for_random_rank_order(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"aab ", k=rng.randint(2, 6))) for _ in range(150)
    )
    ranks = {token: rank for rank, token in enumerate([*SINGLE_BYTES, *tokens])}
    texts = make_random_texts(["a", "aa", "b", "ab", " "], 3000)
    ids = (
        ByteCodec(build_tokenizer(ranks).to_str())
        .encode(pa.array(texts))
        .field("token_ids")
    )
    assert list(map(unpacked, ids.tolist())) == list(
        map(make_reference_encoder(ranks), texts)
    )


def test_offsets_match_tokenizers_library_on_full_text():
    codec = codec_and_plain_encoder()[0]
    texts = make_random_texts(EDGE_CASE_FRAGMENTS, 3000)
    for text, row in zip(
        texts, codec.encode(pa.array(texts), offsets=True).tolist(), strict=True
    ):
        assert (
            list(zip(row["token_starts"], row["token_ends"], strict=True))
            == codec.tokenizer.encode(text).offsets
        )


def test_decode_reassembles_or_replaces_split_multibyte_characters(spark):
    a, emoji_prefix, emoji_suffix, b = codec_and_plain_encoder()[1]("a😀b")
    expected = [
        (
            pack_token_ids([a, emoji_prefix, emoji_suffix, b]),
            "a😀b".encode(),
            ["a", "", "😀", "b"],
            "a😀b",
        ),
        (pack_token_ids([a, emoji_prefix]), b"a\xf0\x9f\x98", ["a", "�"], "a�"),
        (pack_token_ids([emoji_suffix, b]), b"\x80b", ["�", "b"], "�b"),
        (pack_token_ids([2**32 - 1, a]) + b"\1", "�a".encode(), ["�", "a"], "�a"),
        (b"", b"", [], ""),
        (None, b"", [], ""),
    ]
    tokens_df = make_df(spark, "token_ids binary", [row[:1] for row in expected])
    assert_same_rows(decode_tokens(tokens_df, per_token=True), expected)


def test_edge_case_rows_round_trip_and_preserve_other_columns(spark):
    reference_encode = codec_and_plain_encoder()[1]
    docs_df = documents(
        spark, EDGE_CASE_ROWS, "token_ids", "token_ends", "decoded_text", "note"
    )
    result_df = decode_tokens(encode_texts(docs_df, offsets=True))
    select_exprs = (
        "doc_id",
        "text",
        "note",
        "token_ids",
        "coalesce(array_max(token_ends), 0)",
        "decoded_text",
    )
    expected = [
        (
            *row,
            "extra",
            pack_token_ids(reference_encode(text := row[1] or "")),
            len(text),
            text,
        )
        for row in EDGE_CASE_ROWS
    ]
    assert_same_rows(result_df.selectExpr(*select_exprs), expected)
    assert decode_tokens(encode_texts(docs_df.limit(0))).collect() == []
    null_text_df = encode_texts(documents(spark, [(1, None)]), offsets=True)
    assert_same_rows(
        decode_tokens(null_text_df).select("n_tokens", "token_starts", "decoded_text"),
        [(0, [], "")],
    )


def test_rejects_rank_file_with_missing_byte(spark, tmp_path):
    lines = (
        b"%s %d\n" % (base64.b64encode(token), rank)
        for rank, token in enumerate(SINGLE_BYTES[1:])
    )
    (tmp_path / "ranks").write_bytes(b"".join(lines))
    with pytest.raises(ValueError, match="every byte"):
        encode_texts(documents(spark, []), str(tmp_path / "ranks"))


def test_sample_documents_round_trip_without_shuffle(spark):
    reference_encode = codec_and_plain_encoder()[1]
    expected = []
    for row in pq.read_table(f"{sample_dir('sf0.01')}/documents.parquet").to_pylist():
        ids = reference_encode(row["text"])
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (pack_token_ids(ids), row["text"].encode())
        )
        expected.append((row["doc_id"], len(ids), *digests))
    result_df = token_round_trips(spark, sample_dir("sf0.01"))
    assert (
        "Exchange" not in get_physical_plan(result_df)
        and get_physical_plan(result_df).count("encode(") == 1
    )
    assert_same_rows(result_df, expected)
