"""Five-stage pipeline from raw documents to packed training sequences. Each stage is materialized before the next.

Stages use small Arrow batches unless the session already configures a limit. ``run`` restores the setting when it
finishes. A stage that is called directly has to leave it set, because its result is evaluated lazily.
"""

from __future__ import annotations

import hashlib
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from hearthmap.llm.frames import SMALL_BATCH_CONF
from hearthmap.llm.mixing import mix_sources, compute_temperature_weights
from hearthmap.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from hearthmap.llm.packing import POOL_BYTES, pack_documents
from hearthmap.llm.quality_rules import fit_quality_rules
from hearthmap.llm.queries import MIXING_TEMPERATURE, with_ids_checksum, read_table
from hearthmap.llm.secret_scan import DEFAULT_RULES, redact_secrets
from hearthmap.llm.tokenizer import read_tokenizer
from hearthmap.scratch import materialize, short_lived_steps
from hearthmap.session import unless_configured
from hearthmap.sources.tables import WriteLabel, Outputs, Table, fingerprint

# Every stage except the last returns exactly these columns and ignores any others. Empty input gives empty output.
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

FOREST_PARAMS = {"trees": 100, "docs_per_tree": 256, "seed": 0}
SIMILARITY = SimilarityConfig(percent=80, shingle_words=5)
SECRET_RULES = DEFAULT_RULES
PACKING_PARAMS = {
    "windows": (128, 256, 512, 1024),
    "end_id": 0,
    "workers": 8,
    "pool_bytes": POOL_BYTES,
}


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    The rules are calibrated on the ``labels`` table. Long texts are not truncated, duplicate rows get the same
    result, and nulls in other columns are ignored.
    """
    _configure_small_batches(spark)
    docs = docs.select(*COLUMNS)
    return fit_quality_rules(
        docs, read_table(spark, sf_dir, "labels"), **FOREST_PARAMS
    ).filter(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each cluster of near-duplicates, linked by an 80% overlap of five-word shingles.

    Long texts are not truncated, and duplicate rows are kept once. Rows with a null id or no words are all kept.
    """
    return drop_near_duplicates(docs.select(*COLUMNS), SIMILARITY)


def mask_secrets(
    spark: SparkSession, docs: DataFrame, sf_dir: str, ledger: Table | None = None
) -> DataFrame:
    """Redact all secrets in the full text and recompute ``n_chars``. All rows are kept, and null text stays null.

    Duplicate texts are scanned once, and texts recorded in a previous run's ``ledger`` are not rescanned.
    """
    redacted_df = redact_secrets(
        docs.select(*COLUMNS),
        ledger or Outputs(spark).table("secret_ledger"),
        SECRET_RULES,
    )
    return redacted_df.withColumn(
        "n_chars", coalesce(length("text").cast("bigint"), "n_chars")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its document count.

    Upsampled copies keep their ``doc_id`` and text unchanged. A null source is treated like any other
    source, and duplicate rows are sampled identically.
    """
    docs = docs.select(*COLUMNS)
    return mix_sources(
        docs, compute_temperature_weights(docs, MIXING_TEMPERATURE)
    ).select(*COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates and null ids, into sequences of at most 1,024 tokens.

    Returns one row per segment. Null or empty text yields only the end token, and long text is split into segments.
    """
    _configure_small_batches(spark)
    return with_ids_checksum(pack_documents(docs, **PACKING_PARAMS))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's result as a Parquet table in ``output_dir``.

    If the directory holds a previous run, stages with unchanged settings and input are skipped and the rest are
    recomputed; its ledger avoids rescanning known texts with the same rule. Note that the directory also contains
    the unredacted texts. Without ``output_dir``, intermediate results are deleted once the final one is written.
    """
    with unless_configured(spark, SMALL_BATCH_CONF):
        return _run_stages(spark, sf_dir, output_dir)


def _run_stages(spark: SparkSession, sf_dir: str, output_dir: str | None) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    if output_dir is None:
        with short_lived_steps(spark):
            for stage_number, (_, stage) in enumerate(STAGES, 1):
                docs = materialize(
                    stage(spark, docs, sf_dir), lasting=stage_number == len(STAGES)
                )
        return docs

    store = Outputs(spark, output_dir)
    lineage_hash = fingerprint(docs, read_table(spark, sf_dir, "labels"))
    for name, stage in STAGES:
        lineage_hash = hashlib.sha256(
            repr((lineage_hash, name, _get_stage_settings().get(name))).encode()
        ).hexdigest()
        if stage is mask_secrets:
            stage = partial(stage, ledger=store.table("secret_ledger"))
        table = store.table(name)
        label = WriteLabel("pipeline", lineage_hash)
        docs = (
            table.read()
            if table.has_label(label)
            else table.replace(stage(spark, docs, sf_dir), label)
        )
    return docs


def _configure_small_batches(spark: SparkSession) -> None:
    for key, value in SMALL_BATCH_CONF.items():
        spark.conf.set(key, spark.conf.get(key, value))


def _get_stage_settings() -> dict[str, object]:
    """Return the settings that each stage's result depends on, in addition to its input."""
    return {
        "quality_rules": FOREST_PARAMS,
        "near_dedup": SIMILARITY,
        "secret_scan": SECRET_RULES,
        "source_mixing": MIXING_TEMPERATURE,
        "packing": (PACKING_PARAMS, read_tokenizer()),
    }
