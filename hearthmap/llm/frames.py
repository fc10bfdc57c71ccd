"""Shared DataFrame helpers for the text operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from hearthmap.llm.arrays import release_memory, iter_text_chunks
from hearthmap.operators.joins import ESTIMATED_ROW_BYTES, with_join_hint
from hearthmap.scratch import materialize, short_lived_steps
from hearthmap.session import unless_configured

# Spark's default Arrow batch size suits narrow rows, but text tasks hold several copies of each batch in memory.
# This setting does not affect results.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "7m"}


@contextmanager
def text_steps(spark: SparkSession) -> Iterator[None]:
    """Enter ``short_lived_steps`` with small Arrow batches by default, restoring the session config on exit."""
    with short_lived_steps(spark), unless_configured(spark, SMALL_BATCH_CONF):
        yield


def text_udf(function: Callable[..., pa.Array], returns: str) -> Callable[..., Column]:
    """Create an Arrow UDF for text columns that releases memory after each batch."""

    def apply_and_release_memory(*texts: pa.Array) -> pa.Array:
        result = function(*texts)
        release_memory()
        return result

    return arrow_udf(apply_and_release_memory, returns)


def per_text(
    function: Callable[[pa.Array], pa.Array], returns: str, text: str = "text"
) -> Column:
    """Return a column that applies ``function`` to small chunks of whole texts, with nulls as empty strings."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([function(chunk) for chunk in iter_text_chunks(texts)])

    return text_udf(apply_in_chunks, returns)(col(text).cast("string"))


def working_name(purpose: str) -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"{purpose}_{uuid.uuid4().int}"


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Flatten a struct into top-level columns, overwriting existing columns with the same names."""
    temp_col = working_name("fields")
    rows = rows.withColumn(temp_col, struct_col)
    return rows.withColumns(
        {field: col(temp_col)[field] for field in rows.schema[temp_col].dataType.names}
    ).drop(temp_col)


def broadcast_if_small(df: DataFrame, extra_bytes: Column | int = 0) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if it is small, to avoid shuffling the texts.

    ``extra_bytes`` is the size of each row beyond the baseline estimate, which covers a few numeric columns.
    """
    materialized_df = materialize(df)
    return with_join_hint(
        materialized_df,
        materialized_df.agg(
            F.sum(ESTIMATED_ROW_BYTES + coalesce(lit(extra_bytes), lit(0)))
        ).first()[0],
    )
