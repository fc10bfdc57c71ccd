"""Tests for the LLM queries and corpus pipeline on sample data and edge cases."""

import hashlib
import html
import re
import runpy
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from hearthmap.llm import queries
from hearthmap.llm.secret_scan import SecretRule
from hearthmap.sources.tables import Outputs
from tests.llm.corpus import EDGE_CASE_ROWS, brute_force_groups, token_ids
from tests.llm.test_quality_rules import plain_counts
from tests.llm.test_secret_scan import plain_scan
from tests.support import (
    SimulatedCrash,
    make_arrow_table,
    assert_same_rows,
    make_df,
    collect_sorted_rows,
    sample_dir,
)


def table(name, *columns, scale="sf0.001"):
    return sorted(
        collect_sorted_rows(
            pq.read_table(f"{sample_dir(scale)}/{name}.parquet", columns=list(columns))
        )
    )


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.fixture
def sample():
    return sample_dir("sf0.001")


@pytest.fixture
def texts():
    return dict(table("documents", "doc_id", "text"))


def test_mixing_weights_sources_by_sqrt_of_size(spark, tmp_path):
    rows = (
        {"doc_id": doc_id, "source": "small" if doc_id < 400 else "large"}
        for doc_id in range(4000)
    )
    pq.write_table(
        make_arrow_table(rows, queries.SCHEMAS["documents"]),
        tmp_path / "documents.parquet",
    )
    counts = (
        queries.mixed_documents(spark, str(tmp_path))
        .groupBy("source")
        .count()
        .collect()
    )
    assert dict(counts) == pytest.approx({"small": 1000, "large": 3000}, rel=0.1)


def test_packed_piece_checksums_match_token_ids(spark, sample, texts):
    ids = {doc_id: token_ids(text, 0) for doc_id, text in texts.items()}
    pieces = queries.packed_pieces(spark, sample).collect()
    assert all(
        piece.ids_crc32 == checksum(ids[piece.doc_id][piece.start :][: piece.length])
        for piece in pieces
    )
    assert sum(piece.length for piece in pieces) == sum(map(len, ids.values()))


def test_token_index_lists_every_document(spark, sample, texts):
    ids = [token_ids(text, 2) for text in texts.values()]
    expected = zip(
        texts,
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(checksum, ids),
        strict=False,
    )
    assert_same_rows(queries.token_file_index(spark, sample), expected)


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold"),
    [
        (queries.quality_scores, "quality", 5, 0),
        (queries.toxicity_scores, "toxic", 3, 1),
    ],
)
def test_classifiers_are_accurate_on_holdout_without_label_leakage(
    spark, tmp_path, query, label, folds, fold
):
    true_labels = dict(table("labels", "doc_id", label, scale="sf0.1"))
    holdout_ids = {
        doc_id
        for doc_id in true_labels
        if zlib.crc32(str(doc_id).encode()) % folds == fold
    }
    flipped_labels = (
        {"doc_id": doc_id, label: value ^ (doc_id in holdout_ids)}
        for doc_id, value in true_labels.items()
    )
    pq.write_table(
        make_arrow_table(flipped_labels, queries.SCHEMAS["labels"]),
        tmp_path / "labels.parquet",
    )
    (tmp_path / "documents.parquet").symlink_to(
        f"{sample_dir('sf0.1')}/documents.parquet"
    )
    rows = [
        row
        for row in query(spark, str(tmp_path)).collect()
        if row.held_out and row.doc_id in true_labels
    ]
    assert {row.doc_id for row in rows} == holdout_ids
    for value, min_recall in ((0, 0.98), (1, 0.9)):
        assert (
            np.mean(
                [
                    row.predicted == value
                    for row in rows
                    if true_labels[row.doc_id] == value
                ]
            )
            >= min_recall
        )


def test_extracted_articles_match_article_element_text(spark):
    expected = []
    for page_id, url, page in table("pages", "page_id", "url", "html", scale="sf0.1"):
        parts = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", part)).split())
                    for part in parts
                ),
            )
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_articles(spark, sample_dir("sf0.1")), expected)


def test_secret_findings_are_counted_and_hashed(spark, sample, texts):
    expected = []
    for doc_id, findings in zip(texts, map(plain_scan, texts.values()), strict=True):
        spans = ",".join(f"{kind}:{start}:{end}" for kind, start, end in findings)
        counts = (spans.count(kind) for kind in ("assign", "access", "hex"))
        expected.append(
            (doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        )
    assert_same_rows(queries.secret_findings(spark, sample), expected)


def test_quality_verdicts_match_labels(spark, sample, texts):
    verdicts = {
        row.doc_id: row for row in queries.quality_verdicts(spark, sample).collect()
    }
    assert all(
        verdicts[doc_id][1:7] == plain_counts(text) for doc_id, text in texts.items()
    )
    for doc_id, is_high_quality in table("labels", "doc_id", "quality"):
        assert verdicts[doc_id].kept == (
            is_high_quality and not verdicts[doc_id].base_failed
        )


def test_duplicate_groups_match_brute_force(spark, sample, texts):
    assert_same_rows(
        queries.duplicate_groups(spark, sample),
        brute_force_groups(list(texts.items()), 85),
    )


def test_resumed_pipeline_applies_every_stage(
    spark, sample, texts, tmp_path, stop_after
):
    with stop_after(1), pytest.raises(SimulatedCrash):
        corpus_pipeline.run(spark, sample, str(tmp_path))
    pieces = corpus_pipeline.run(spark, sample, str(tmp_path)).collect()
    tables = [
        Outputs(spark, str(tmp_path)).table(name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        stage.version == 1 and stage.read().filter("n_chars != length(text)").isEmpty()
        for stage in tables
    )
    filtered, deduped, masked, mixed = (
        collect_sorted_rows(stage.read().select("doc_id", "text")) for stage in tables
    )
    assert set(filtered) < set(texts.items()) and not any(
        plain_counts(text)[-1] for _, text in filtered
    )
    assert dict(deduped).keys() == {
        doc_id for doc_id, *_, is_kept in brute_force_groups(filtered, 80) if is_kept
    }
    assert (
        set(deduped) - set(masked)
        == {row for row in deduped if plain_scan(row[1])}
        != set()
    )
    assert len(masked) == len(deduped) and not any(
        plain_scan(text) for _, text in masked
    )
    assert set(mixed) < set(masked) and len(set(mixed)) < len(mixed)
    assert sum(piece.length for piece in pieces) == sum(
        len(token_ids(text, 0)) for _, text in mixed
    )


def test_rerun_ingests_new_documents_and_scans_incrementally(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("secret_scan", corpus_pipeline.mask_secrets)]
    )
    pq.write_table(
        make_arrow_table([], queries.SCHEMAS["labels"]), tmp_path / "labels.parquet"
    )

    def run_pipeline(*texts):
        rows = ({"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts))
        pq.write_table(
            make_arrow_table(rows, queries.SCHEMAS["documents"]),
            tmp_path / "documents.parquet",
        )
        return corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").select(
            "doc_id", "text"
        )

    assert_same_rows(run_pipeline("old"), [(0, "old")])
    for _ in range(2):
        # This is a fake credential used only for testing.
        assert_same_rows(
            run_pipeline("old", f"new token={'z' * 12}"),
            [(0, "old"), (1, "new [REDACTED]")],
        )
    outputs = Outputs(spark, f"{tmp_path}/out")
    assert (
        outputs.table("secret_scan").version
        == outputs.table("secret_ledger").read().count()
        == 2
    )


def test_rerun_applies_new_rule_without_rescanning_existing_rules(
    spark, sample, tmp_path, monkeypatch
):
    copy_stage = ("copy", lambda spark, docs, folder: docs)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [copy_stage, *corpus_pipeline.STAGES[2:4]]
    )
    assert (
        not corpus_pipeline.run(spark, sample, str(tmp_path))
        .filter("text LIKE '% with %'")
        .isEmpty()
    )
    monkeypatch.setattr(
        corpus_pipeline,
        "SECRET_RULES",
        (*corpus_pipeline.SECRET_RULES, SecretRule("word", " with(?= )")),
    )
    assert (
        corpus_pipeline.run(spark, sample, str(tmp_path))
        .filter("text LIKE '% with %'")
        .isEmpty()
    )
    outputs = Outputs(spark, str(tmp_path))
    assert [outputs.table(name).version for name, _ in corpus_pipeline.STAGES] == [
        1,
        2,
        2,
    ]
    rescans = outputs.table("secret_ledger").read(after_version=1)
    assert_same_rows(rescans.selectExpr("size(rule_versions)").distinct(), [(1,)])


def test_run_without_output_dir_deletes_unmasked_files(
    spark, sample, texts, monkeypatch
):
    unmasked_files = []

    def mask_secrets_spy(spark, docs, folder):
        unmasked_files.extend(
            Path(file.removeprefix("file://")) for file in docs.inputFiles()
        )
        return corpus_pipeline.mask_secrets(spark, docs, folder)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("copy", lambda spark, docs, folder: docs), ("mask", mask_secrets_spy)],
    )
    assert corpus_pipeline.run(spark, sample).count() == len(texts)
    assert unmasked_files and not any(map(Path.exists, unmasked_files))


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_every_stage_handles_edge_cases_and_empty_input(spark, sample, name, stage):
    schema = f"{queries.SCHEMAS['documents']}, kept string, findings string, copy string, start string"
    docs = make_df(
        spark,
        schema,
        [(*row, None, None, None, *["extra"] * 4) for row in EDGE_CASE_ROWS],
    )
    result = stage(spark, docs, sample)
    assert result.collect() and (name == "packing" or result.dtypes == docs.dtypes[:5])
    assert not stage(spark, docs.limit(0), sample).collect()


def test_job_runs_from_cli(spark, sample, texts, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "sys.argv",
        ["llm", "document_fingerprints", sample, "--save", f"{tmp_path}/out"],
    )
    runpy.run_module("hearthmap.llm", run_name="__main__")
    assert spark.read.parquet(f"{tmp_path}/out").select(
        "fingerprint"
    ).distinct().count() == len(set(texts.values()))
