"""Queries that apply the operators to the tables in a data directory, using production settings."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    get,
    length,
    lit,
    sha2,
    size,
    transform,
)

from hearthmap.llm.byte_bpe import decode_tokens, encode_texts
from hearthmap.llm.clustering import KMeansConfig, cluster_vectors
from hearthmap.llm.collocations import CollocationConfig, mine_collocations
from hearthmap.llm.fingerprints import with_fingerprint
from hearthmap.llm.html_text import extract_main_text
from hearthmap.llm.mixing import mix_sources, compute_temperature_weights
from hearthmap.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from hearthmap.llm.packing import pack_documents
from hearthmap.llm.quality_classifier import fit_quality_model
from hearthmap.llm.quality_rules import fit_quality_rules
from hearthmap.llm.secret_scan import BASE_RULES, scan_secrets
from hearthmap.llm.token_files import read_token_files, write_token_files
from hearthmap.llm.toxicity import fit_toxicity_model
from hearthmap.llm.training import assign_fold
from hearthmap.scratch import new_scratch_path
from hearthmap.sources.inputs import scan_table
from hearthmap.sources.tables import Outputs

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<double>",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}

MIXING_TEMPERATURE = 2.0


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return scan_table(spark, f"{folder}/{name}.parquet", SCHEMAS[name])


def mixed_documents(
    spark: SparkSession, data_dir: str, temperature: float = MIXING_TEMPERATURE
) -> DataFrame:
    """Return one shuffled epoch of the corpus, with large sources downsampled and small ones upsampled."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, compute_temperature_weights(docs, temperature))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 1,024 tokens; return each piece's position and token id checksum."""
    return with_ids_checksum(
        pack_documents(read_table(spark, data_dir, "documents"))
    ).drop("token_ids")


def with_ids_checksum(pieces: DataFrame) -> DataFrame:
    """Add ``ids_crc32`` to packed pieces so that a data loader can verify their token ids."""
    position_columns = (
        "doc_tokens",
        "sequence_id",
        "offset",
        "window",
        "step_id",
        "worker",
        "doc_row",
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        *position_columns,
        "token_ids",
    )


def token_file_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files, then read back each document's position, length and checksum."""
    token_dir = output_dir or new_scratch_path(spark, "tokens")
    write_token_files(read_table(spark, data_dir, "documents"), token_dir, end_id=2)
    return (
        read_token_files(spark, token_dir)
        .withColumn("ids_crc32", crc32("token_ids"))
        .drop("token_ids")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out a fifth from training. Scores of 0.3 or more count as good."""
    return _score_with_holdout(
        spark, data_dir, fit_quality_model, assign_fold("doc_id", 5) == 0, threshold=0.3
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, holding out a third from training. Scores of 0.7 or more count as toxic."""
    return _score_with_holdout(
        spark,
        data_dir,
        fit_toxicity_model,
        assign_fold("doc_id", 3) == 1,
        threshold=0.7,
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    articles = extract_main_text(read_table(spark, data_dir, "pages"))
    return articles.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def secret_findings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of the base rule findings.

    The scan ledger is stored in ``output_dir``, so later runs with the same directory scan incrementally.
    """
    ledger = Outputs(spark, output_dir).table("secret_ledger")
    scanned = scan_secrets(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), ledger
    )
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column | str) -> Column:
        return array_join(
            transform(
                findings,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return scanned.select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans("findings").alias("spans"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fingerprint for each document that can identify it even after an edit."""
    return with_fingerprint(read_table(spark, data_dir, "documents")).select(
        "doc_id", "fingerprint"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics, anomaly score and ``kept`` flag."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return (
        fit_quality_rules(docs, read_table(spark, data_dir, "labels"))
        .judge(docs)
        .drop("text")
    )


def duplicate_groups(
    spark: SparkSession, data_dir: str, percent: int = 85
) -> DataFrame:
    """Return each document's near-duplicate group and whether it is retained after deduplication."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilarityConfig(percent)
    )


def token_round_trips(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Encode and decode every document; return the token count and digests of the token ids and decoded bytes."""
    encoded = encode_texts(read_table(spark, data_dir, "documents"), ranks_path)
    return decode_tokens(encoded, ranks_path).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded_bytes, 256) AS decoded_sha256",
    )


def embedding_clusters(
    spark: SparkSession, data_dir: str, settings: KMeansConfig = KMeansConfig()
) -> DataFrame:
    """Return each embedding's cluster and squared distance, with cluster and total inertia and a centroid digest."""
    clustering = cluster_vectors(read_table(spark, data_dir, "embeddings"), settings)
    digests = [
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in clustering.centroids
    ]
    return clustering.assignments.withColumns(
        {
            "cluster_inertia": get(
                lit(clustering.inertias).cast("array<bigint>"), "cluster"
            ),
            "inertia": lit(sum(clustering.inertias)).cast("bigint"),
            "centroid_sha256": get(lit(digests).cast("array<string>"), "cluster"),
        }
    )


def top_collocations(
    spark: SparkSession, data_dir: str, rules: CollocationConfig = CollocationConfig()
) -> DataFrame:
    """Return the top collocations per language, with counts of the phrase (``a``), its parts (``l``, ``r``) and all words (``n``)."""
    phrases = mine_collocations(read_table(spark, data_dir, "documents"), rules)
    count_exprs = "count AS a", "head_count AS l", "rest_count AS r", "total_words AS n"
    return phrases.selectExpr(
        "lang", "bigint(rank) AS rank", "phrase", *count_exprs, "score"
    )


def _score_with_holdout(
    spark: SparkSession, folder: str, fit: Callable, held_out: Column, threshold: float
) -> DataFrame:
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit(docs, read_table(spark, folder, "labels").filter(~held_out))
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", coalesce(held_out, lit(False)).alias("held_out"), "score", predicted
    )
