"""Tests for secret scanning and the scan ledger. All credentials in this file are fake."""

import random
import re

import pytest

from hearthmap.llm.secret_scan import (
    BASE_RULES,
    SecretRule,
    update_ledger,
    redact_secrets,
    scan_secrets,
)
from hearthmap.scratch import materialize
from hearthmap.sources.tables import MERGED_AT_ONCE, Table
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.support import assert_same_rows, make_df, get_physical_plan

HEX = "0123456789abcdef"
ACCESS = "AKIAMADEUPMADEUP00"
FRAGMENTS = [
    *"=: \"'\né😀aF",
    "token",
    "PassWord",
    "api_key",
    "ſecret",
    "token=",
    HEX,
    HEX[1:],
    ACCESS,
    ACCESS[:-1],
]
REFERENCE_RULES = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
)


@pytest.fixture
def ledger(spark, tmp_path):
    return Table(spark, str(tmp_path))


def plain_scan(text):
    findings = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


def test_findings_match_reference_scan_without_python_udfs(spark, ledger):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(16))) for _ in range(1500)]
    texts += [
        f"token=secret = {'z' * 20}",
        f"{prose(50_000, 1)} {HEX}",
        f"é{HEX}" * 20_000,
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts), *enumerate(texts[:50])]
    docs = documents(spark, rows, "blob_id", "findings", "rule_versions", "found")
    scanned = scan_secrets(docs, ledger, BASE_RULES)
    actual = scanned.collect()
    assert (
        scanned.columns == docs.columns
        and len(actual) == len(rows)
        and "Python" not in get_physical_plan(scanned)
    )
    assert all(
        [tuple(finding) for finding in row.findings] == plain_scan(row.text)
        for row in actual
    )


def test_default_rules_detect_additional_secret_types(spark, ledger):
    texts = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\nTWFkZSB1cA==\n-----END RSA PRIVATE KEY-----",
        "web_token": f"eyJ{'x' * 10}.eyJ{'y' * 10}.{'z' * 20}",
        "url_password": "://user:made-up@",
        "bearer": f"Bearer {'z' * 30}",
        "prefixed_token": f"ghp_{'z' * 36}",
    }
    scanned = scan_secrets(
        documents(spark, [(0, f"see {text} here") for text in texts.values()]), ledger
    )
    assert_same_rows(
        scanned.selectExpr("inline(findings)"),
        [(kind, 4, 4 + len(text)) for kind, text in texts.items()],
    )


def test_private_keys_are_fully_redacted(spark, ledger):
    begin = "-----BEGIN RSA PRIVATE KEY-----"
    end = "-----END RSA PRIVATE KEY-----"
    body = "TWFkZSB1cA/+" * 5
    headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n"
    escaped = body.replace("/", r"\/")
    cases = {
        rf'{{"key": "{begin}\n{body}\nTQ==\n{end}\n", "id": 1}}': r'{"key": "*\n", "id": 1}',
        f"a\n{begin}\n{headers}\n{body}\n{end}\nb": "a\n*\nb",
        f"> {begin}\n> {body}\n> {end}": "> *",
        f"{begin}\n{headers}\n{body}\r\n{body}\nTWFk\n\nThat was the key.": "*\n\nThat was the key.",
        rf'"{begin}\n{escaped}\nTW", and {begin} {body} TQ== or so': '"*", and * or so',
        f"It starts with {begin} and goes on.": "It starts with * and goes on.",
        begin + f"\n{body}" * 20_000: "*",
        begin + " -" * 50_000 + end: "*",
    }
    masked = redact_secrets(documents(spark, enumerate(cases)), ledger, mask="*")
    assert_same_rows(masked, enumerate(cases.values()))


def test_only_new_blobs_and_changed_rules_are_scanned(spark, ledger):
    def make_history_df(*rows):
        return make_df(spark, "path string, commit int, text string", rows)

    def scan_and_count_rules(versions, rules):
        return sorted(
            len(row.rule_versions)
            for row in update_ledger(versions, ledger, rules).collect()
        )

    old_rows = [
        ("a.py", 1, f"key {HEX}"),
        ("a.py", 2, "clean"),
        ("b.py", 2, f"key {HEX}"),
    ]
    versions = make_history_df(
        *old_rows, ("c.py", 3, f"key {HEX}"), ("a.py", 3, ACCESS)
    )
    stricter_rules = (*BASE_RULES[:2], SecretRule("hex", "[0-9a-f]{32,}"))
    assert scan_and_count_rules(make_history_df(*old_rows), BASE_RULES) == [3, 3]
    assert scan_and_count_rules(make_history_df(*old_rows), BASE_RULES) == []
    assert scan_and_count_rules(versions, BASE_RULES) == [3]
    assert scan_and_count_rules(versions, stricter_rules) == [1, 1, 1]
    for rules, expected in (
        (stricter_rules, []),
        (BASE_RULES, [("a.py", 1), ("b.py", 2), ("c.py", 3)]),
    ):
        flagged = (
            scan_secrets(versions, ledger, rules)
            .filter("size(findings) > 0")
            .select("path", "commit")
        )
        assert_same_rows(flagged, [*expected, ("a.py", 3)])
    assert ledger.version == 3


def test_redaction_masks_overlapping_findings_once(spark, ledger):
    cases = {
        f"é token={HEX}zz 😀 {ACCESS}": "é * 😀 *",
        f"{HEX}{ACCESS} end": "** end",
        HEX: "*",
    }
    docs = documents(
        spark, [*EDGE_CASE_ROWS, *((0, text) for text in cases)], "blob_id", "clean"
    )
    expected = [*EDGE_CASE_ROWS, *((0, text) for text in cases.values())]
    assert_same_rows(
        redact_secrets(docs, ledger, mask="*"),
        [(*row, "extra", "extra") for row in expected],
    )


def test_findings_too_large_to_broadcast_are_joined_without_shuffling_text(
    spark, ledger, monkeypatch, capsys
):
    monkeypatch.setattr("hearthmap.operators.joins.BROADCAST_BYTES", -1)
    docs = materialize(
        documents(spark, [(1, f"key {HEX}"), (2, f"key {HEX}"), (3, None)])
    )
    counts = scan_secrets(docs, ledger).selectExpr("doc_id", "size(findings)")
    counts.explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert shuffle_inputs and not any("text#" in columns for columns in shuffle_inputs)
    assert_same_rows(counts, [(1, 1), (2, 1), (3, 0)])
    assert_same_rows(
        redact_secrets(docs, ledger, mask="*"), [(1, "key *"), (2, "key *"), (3, None)]
    )


def test_ledger_compaction_preserves_findings(spark, ledger):
    docs = documents(spark, [(1, f"key {HEX}")])
    first_run = update_ledger(docs, ledger, BASE_RULES)
    for _ in range(MERGED_AT_ONCE - 1):
        ledger.append(first_run.limit(0))
    assert_same_rows(
        scan_secrets(docs, ledger, BASE_RULES).selectExpr("inline(findings)"),
        [("hex", 4, 20)],
    )
    assert len(ledger.folders()) == 1


def test_empty_input_does_not_update_ledger(spark, ledger):
    assert scan_secrets(documents(spark, []), ledger).count() == ledger.version == 0
