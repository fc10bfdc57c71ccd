"""Utilities for sampling a bounded labelled training set and fitting small models to it."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    xxhash64,
)

from hearthmap.llm.arrays import lengths_to_offsets
from hearthmap.operators.joins import lookup
from hearthmap.scratch import materialize

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class SampleLimits:
    """Upper limits on a training sample's document count and total text size."""

    documents: int = 20_000
    text_bytes: int = 64 * 2**20


def assign_fold(doc_id: Column | str, num_folds: int) -> Column:
    """Return a document's fold: the CRC-32 of its id as a string, modulo ``num_folds``."""
    return (
        crc32(
            (col(doc_id) if isinstance(doc_id, str) else doc_id)
            .cast("string")
            .cast("binary")
        )
        % num_folds
    )


def average_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one ``label`` from 0 to 1 per ``doc_id``, ignoring nulls and averaging conflicting labels."""
    valid_labels = labels.select(
        "doc_id", col(label_col).cast("double").alias("label")
    ).dropna()
    return valid_labels.groupBy("doc_id").agg(avg("label").alias("label"))


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, limits: SampleLimits
) -> DataFrame:
    """Sample labelled documents in hash order up to ``limits``, returning ``draw`` (the hash), ``text`` and ``label``.

    Text is never truncated, duplicate rows count once, and the sample is independent of partitioning and row order.
    """
    hashed_docs = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    hashed_docs = hashed_docs.withColumn("draw", xxhash64("doc_id", "text"))
    sizes = hashed_docs.select(
        "doc_id", "draw", octet_length("text").alias("size")
    ).distinct()
    sampled = lookup(
        sizes.filter(col("size") <= limits.text_bytes),
        average_labels(labels, label_col),
        "doc_id",
    )
    sampled = sampled.orderBy("draw").limit(limits.documents)
    sampled = sampled.withColumn("so_far", F.sum("size").over(Window.orderBy("draw")))
    sampled = sampled.filter(col("so_far") <= limits.text_bytes).select("draw", "label")
    return materialize(
        hashed_docs.join(broadcast(sampled), "draw")
        .select("draw", "text", "label")
        .distinct()
    )


def flatten_lists(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the offsets of an Arrow list column."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().to_numpy()
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def descend(
    weights: Weights,
    gradient_fn: Callable[[Weights], Weights],
    steps: int,
    rate: float,
    non_negative_key: str = "",
) -> Weights:
    """Run Adam (Kingma and Ba, 2015) with learning rate decay, clipping ``weights[non_negative_key]`` at zero."""
    weights = dict(weights)
    first_moments, second_moments = (dict.fromkeys(weights, 0.0) for _ in range(2))
    for step in range(1, steps + 1):
        step_size = (
            rate
            * min(1, 2 * (1 - step / (steps + 1)))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, grad in gradient_fn(weights).items():
            first_moments[name] = 0.9 * first_moments[name] + 0.1 * grad
            second_moments[name] = 0.99 * second_moments[name] + 0.01 * grad**2
            updated = weights[name] - step_size * first_moments[name] / (
                np.sqrt(second_moments[name]) + 1e-10
            )
            weights[name] = (
                np.maximum(updated, 0) if name == non_negative_key else updated
            )
    return weights
