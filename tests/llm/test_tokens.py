"""Tests for tokenization with a word-level cache and for reading and writing token files."""

import os
import random
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from hearthmap.llm import tokenizer
from hearthmap.llm.token_files import (
    SUCCESS_MARKER,
    read_token_files,
    write_token_files,
)
from hearthmap.llm.tokenizer import Encoder, read_tokenizer
from hearthmap.session import unless_configured
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    token_ids,
    unpacked,
)
from tests.support import assert_same_rows

FRAGMENTS = [
    *" \n\t\r,.'!-1aAsé日😀 \u0085 ́×\x1c",
    "  ",
    "\n\n",
    "'ll",
    "word",
    " word",
    "<|endoftext|>",
]


def encoded(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


def test_word_level_encoding_matches_full_text_encoding(monkeypatch):
    monkeypatch.setattr(tokenizer, "REMEMBERED_BYTES", 50_000)
    rng = random.Random(0)
    encoder = Encoder(read_tokenizer(), 7)
    assert encoder.by_words
    random_batches = (
        ["".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(4000)]
        for _ in range(5)
    )
    for texts in ([""], EDGE_CASE_TEXTS, EDGE_CASE_TEXTS, *random_batches):
        assert encoded(encoder, texts) == [token_ids(text, 7) for text in texts]


def test_other_tokenizer_type_falls_back_to_full_text_encoding():
    tokenizer_json = read_tokenizer(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    encoder = Encoder(tokenizer_json, 70_000)
    reference = Tokenizer.from_str(tokenizer_json)
    expected = [
        [*reference.encode(text or "", add_special_tokens=False).ids, 70_000]
        for text in EDGE_CASE_TEXTS
    ]
    assert not encoder.by_words and encoded(encoder, EDGE_CASE_TEXTS) == expected


def test_token_files_round_trip_all_documents_in_order(spark, tmp_path, many_tasks):
    rows = [*EDGE_CASE_ROWS, *((100 + i, prose(i, i)) for i in range(200))]
    output_dir = f"{tmp_path}/token files"
    write_token_files(
        documents(spark, rows, "start", "n_tokens", "shard"), output_dir, end_id=2
    )
    stored = read_token_files(spark, output_dir).orderBy("start").collect()
    actual = [(row.doc_id, unpacked(row.token_ids)) for row in stored]
    assert sorted(actual, key=str) == sorted(
        ((doc_id, token_ids(text, 2)) for doc_id, text in rows), key=str
    )
    assert [row.doc_id for row in stored] == [
        None,
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]
    assert [row.n_tokens for row in stored] == [len(ids) for _, ids in actual]
    assert [row.start for row in stored] == list(
        accumulate((row.n_tokens for row in stored[:-1]), initial=0)
    )

    shards = spark.read.parquet(f"{output_dir}/manifest").orderBy("base").collect()
    all_tokens = np.concatenate(
        [np.memmap(f"{output_dir}/{shard.name}.tokens", "<u2", "r") for shard in shards]
    )
    starts = [
        shard.base + np.memmap(f"{output_dir}/{shard.name}.offsets", "<u8", "r")[:-1]
        for shard in shards
    ]
    assert len(shards) > 1 and all_tokens.tolist() == [
        token for _, ids in actual for token in ids
    ]
    assert np.concatenate(starts).tolist() == [row.start for row in stored]


def test_orphaned_files_are_ignored_and_committed_corpus_is_not_overwritten(
    spark, tmp_path
):
    (tmp_path / "0000000-lost.tokens").write_bytes(b"half")
    write_token_files(documents(spark, [(1, "one")]), str(tmp_path), end_id=2)
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, [(2, "two")]), str(tmp_path), end_id=2)
    assert_same_rows(
        read_token_files(spark, str(tmp_path)).drop("token_ids"), [(1, 0, 2)]
    )


def test_corpus_is_never_duplicated_and_reads_require_success_marker(spark, tmp_path):
    docs = documents(spark, [(1, "one")])
    with unless_configured(
        spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    ):
        write_token_files(docs, str(tmp_path), end_id=2)
        with pytest.raises(FileExistsError):
            write_token_files(docs, str(tmp_path), end_id=2)
    (tmp_path / SUCCESS_MARKER).unlink()
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, str(tmp_path))
    write_token_files(docs, str(tmp_path), end_id=2)
    assert read_token_files(spark, str(tmp_path)).count() == 1


def test_empty_input_writes_empty_corpus(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), end_id=2)
    assert read_token_files(spark, str(tmp_path)).count() == 0
