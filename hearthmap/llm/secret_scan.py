"""Incremental secret scanning with a ledger of scanned blobs, using only built-in Spark functions.

Each file version is identified by the SHA-256 of its content, and each rule by a hash of its
definition. The ledger records which rule versions have run on each blob and what they found.
A run scans only the (blob, rule version) pairs missing from the ledger, so unchanged and duplicate
content is not rescanned, and changing a rule reruns only that rule. The ledger stores match
positions, never the secrets themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_join,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    element_at,
    expr,
    flatten,
    inline,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    rlike,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from hearthmap.llm.frames import broadcast_if_small, working_name
from hearthmap.operators.joins import lookup
from hearthmap.scratch import materialize
from hearthmap.sources.tables import Table

LEDGER_SCHEMA = (
    "blob_id binary, rule_versions array<string>, "
    "found array<struct<rule_version string, start bigint, end bigint, byte_start bigint, byte_end bigint>>"
)
BLOB_ID_BYTES = 32
FINDING_BYTES = 80


@dataclass(frozen=True)
class SecretRule:
    """A rule that detects one kind of secret as the leftmost non-overlapping matches of a Java regex.

    The pattern must never match the empty string. A match is dropped if its capture ``group``
    (by default the whole match) has fewer than ``min_length`` characters.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    @property
    def version(self) -> str:
        """A hash of the rule definition, which changes whenever any field does."""
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]


# Credential assignments, cloud access key IDs and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
        2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# A PEM private key is matched through its END line, regardless of content. Without an END line, the match covers any
# headers and then all Base64-like lines, which may be separated by escapes and quotes as in source code.
KEY_LABEL_PATTERN = r"[A-Z0-9 ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
KEY_SEPARATOR_PATTERN = r"""(?:[\s"']|\\++[nr]?)*+"""
TERMINATED_KEY_PATTERN = rf"[^-]*+(?:-(?!----[BE])[^-]*+)*+-----END {KEY_LABEL_PATTERN}"
KEY_HEADER_PATTERN = r"(?:Proc-Type|DEK-Info|Version|Comment): [^\r\n\\]*+"
KEY_LINE_PATTERN = (
    r"""(?:[A-Za-z0-9+/=]{16,}+|[A-Za-z0-9+/=]++(?:(?<==)|(?=[\r\n\\"']|$)))"""
)
UNTERMINATED_KEY_PATTERN = f"(?:{KEY_SEPARATOR_PATTERN}{KEY_HEADER_PATTERN})*+(?:{KEY_SEPARATOR_PATTERN}{KEY_LINE_PATTERN})*+"

# The base rules plus PEM private keys, JSON Web Tokens, URL passwords, bearer tokens and tokens with a known prefix.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        f"-----BEGIN {KEY_LABEL_PATTERN}(?:{TERMINATED_KEY_PATTERN}|{UNTERMINATED_KEY_PATTERN})",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
    SecretRule("url_password", r"://[^\s:/@]{1,128}+:[^\s/@]{3,256}+@"),
    SecretRule("bearer", r"Bearer [A-Za-z0-9._~+/-]{24,}=*"),
    SecretRule(
        "prefixed_token", r"gh[pousr]_\w{36,}|xox[abprs]-[\w-]{20,}|sk_live_\w{24,}"
    ),
)


def scan_secrets(
    file_versions: DataFrame, ledger: Table, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> DataFrame:
    """Update the ledger and return each row with its ``blob_id`` and the ``findings`` in its ``text``.

    Each input row is one version of one path, identified by its other columns. These pass through
    unless they are named ``blob_id`` or ``findings``. A finding has a ``kind``, a ``start`` and an
    exclusive ``end``, as zero-based code point offsets. Findings are sorted by start, then by rule order.

    Null text is treated as the empty blob, which has no findings. Long texts are not truncated.
    Duplicate rows are scanned once and all receive the findings. Empty input appends nothing to the
    ledger and returns an empty result.
    """
    update_ledger(file_versions, ledger, rules)
    finding = struct("kind", "start", "end").alias("finding")
    sorted_findings = sort_array(collect_set(struct("start", "rank", finding)))[
        "finding"
    ]
    findings_col = working_name("found")
    joined = _join_on_blob_id(
        file_versions,
        _get_current_findings(ledger, rules)
        .groupBy("blob_id")
        .agg(sorted_findings.alias(findings_col)),
        "blob_id",
    )
    return joined.withColumn("findings", coalesce(findings_col, array())).drop(
        findings_col
    )


def redact_secrets(
    file_versions: DataFrame,
    ledger: Table,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Scan like ``scan_secrets`` and replace each finding in ``text`` with ``mask``.

    Overlapping findings are merged into a single mask. All rows and all other columns are preserved.
    Text without findings, including null text, is returned unchanged.
    """
    update_ledger(file_versions, ledger, rules)
    preceding_window = (
        Window.partitionBy("blob_id")
        .orderBy("byte_start", "rank")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    findings = _get_current_findings(ledger, rules).withColumn(
        "reached", F.max("byte_end").over(preceding_window)
    )
    clean_span_sql = "CASE WHEN reached IS NULL OR reached <= byte_start THEN array(coalesce(reached, 0), byte_start) END"
    clean_spans = expr(
        f"array_append(sort_array(collect_list({clean_span_sql})), array(max(byte_end), {2**31 - 2}))"
    )
    spans_col = working_name("clean")
    hash_col = working_name("address")
    spans_by_blob = findings.groupBy("blob_id").agg(
        clean_spans.cast("array<array<int>>").alias(spans_col)
    )
    joined = _join_on_blob_id(file_versions, spans_by_blob, hash_col).drop(hash_col)

    def apply_mask(text_bytes: Column) -> Column:
        clean_segments = transform(
            spans_col,
            lambda span: substring(text_bytes, span[0] + 1, span[1] - span[0]).cast(
                "string"
            ),
        )
        return array_join(clean_segments, mask)

    # Pass the bytes as a lambda argument so they are copied once per text instead of once per span.
    redacted = transform(array(col("text").cast("binary")), apply_mask)[0]
    return joined.withColumn(
        "text", when(col(spans_col).isNull(), col("text")).otherwise(redacted)
    ).drop(spans_col)


def update_ledger(
    file_versions: DataFrame, ledger: Table, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> DataFrame:
    """Run each rule on the blobs it has not scanned, append the results in one commit and return the new rows."""
    if len({rule.kind for rule in rules}) != len(rules) or not rules:
        raise ValueError("expected one or more rules, each of its own kind")
    ledger.compact()
    current_rule_versions = array(*(lit(rule.version) for rule in rules))
    blobs = file_versions.select(
        unhex(_content_hash()).alias("blob_id"), coalesce("text", lit("")).alias("text")
    )
    scan_history = (
        ledger.read(LEDGER_SCHEMA)
        .groupBy("blob_id")
        .agg(flatten(collect_set("rule_versions")).alias("seen"))
    )
    pending = lookup(
        blobs.select("blob_id").distinct(), scan_history, "blob_id", "left"
    )
    pending = pending.select(
        "blob_id",
        array_except(current_rule_versions, coalesce("seen", array())).alias(
            "rule_versions"
        ),
    )
    pending = materialize(pending.filter("size(rule_versions) > 0"))
    if pending.isEmpty():
        return ledger.read(LEDGER_SCHEMA).limit(0)

    if ledger.exists():
        blobs = lookup(
            blobs,
            broadcast_if_small(pending.select("blob_id"), BLOB_ID_BYTES),
            "blob_id",
            "left_semi",
        )
    blobs_to_scan = blobs.dropDuplicates(["blob_id"]).join(pending, "blob_id")
    matches = flatten(array_compact(array(*map(_match_lengths, rules))))
    scanned = materialize(
        blobs_to_scan.select("blob_id", "rule_versions", matches.alias("matches"))
    )
    return ledger.append(
        scanned.drop("matches").join(
            _compute_match_positions(scanned), "blob_id", "left"
        )
    )


def _content_hash() -> Column:
    return sha2(coalesce("text", lit("")), 256)


def _match_lengths(rule: SecretRule) -> Column:
    """Return the lengths of each match and the gap before it, or null if the rule is not pending or has no matches."""
    pattern = lit(rule.pattern)
    segments = arrays_zip(
        split("text", pattern).alias("before"),
        regexp_extract_all("text", pattern, 0).alias("match"),
        regexp_extract_all("text", pattern, rule.group).alias("secret"),
    )

    def measure_segment(segment: Column) -> Column:
        return struct(
            lit(rule.version).alias("rule_version"),
            (F.length(segment["secret"]) >= rule.min_length).alias("counts"),
            F.length(segment["before"]).alias("gap"),
            F.length(segment["match"]).alias("length"),
            octet_length(segment["before"]).alias("byte_gap"),
            octet_length(segment["match"]).alias("byte_length"),
        )

    return when(
        array_contains("rule_versions", rule.version) & rlike("text", pattern),
        transform(segments, measure_segment),
    )


def _compute_match_positions(scanned: DataFrame) -> DataFrame:
    """Convert gap and match lengths to positions using running sums per blob and rule version."""
    matches = scanned.select("blob_id", posexplode("matches")).select(
        "blob_id", "pos", "col.*"
    )
    running_window = Window.partitionBy("blob_id", "rule_version").orderBy("pos")
    for prefix in ("", "byte_"):
        length = col(f"{prefix}length")
        end = F.sum(col(f"{prefix}gap") + length).over(running_window)
        matches = matches.withColumns(
            {f"{prefix}start": end - length, f"{prefix}end": end}
        )
    findings = collect_list(
        struct("rule_version", "start", "end", "byte_start", "byte_end")
    ).alias("found")
    return matches.filter("counts").groupBy("blob_id").agg(findings)


def _get_current_findings(ledger: Table, rules: Sequence[SecretRule]) -> DataFrame:
    """Return one row per finding of a current rule, with the rule's ``kind`` and its ``rank`` in ``rules``."""
    rank = array_position(
        lit([rule.version for rule in rules]), col("rule_version")
    ).cast("int")
    findings = (
        ledger.read(LEDGER_SCHEMA)
        .select("blob_id", inline("found"))
        .withColumn("rank", rank)
        .filter("rank > 0")
    )
    return findings.withColumn(
        "kind", element_at(lit([rule.kind for rule in rules]), col("rank"))
    )


def _join_on_blob_id(
    file_versions: DataFrame, arrays_by_blob: DataFrame, hash_col: str
) -> DataFrame:
    """Add each row's content hash as ``hash_col`` and left join ``arrays_by_blob`` on it.

    ``arrays_by_blob`` must have ``blob_id`` followed by one array column. The hash is computed before
    the join, so the text is shuffled only if the caller uses it downstream.
    """
    join_key = working_name("blob")
    array_col = arrays_by_blob.columns[1]
    lookup_table = broadcast_if_small(
        arrays_by_blob, BLOB_ID_BYTES + FINDING_BYTES * size(array_col)
    ).toDF(join_key, array_col)
    hashed = file_versions.withColumn(hash_col, _content_hash())
    return hashed.join(
        lookup_table, unhex(hash_col).eqNullSafe(col(join_key)), "left"
    ).drop(join_key)
