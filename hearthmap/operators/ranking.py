"""Select the top-k rows of each group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from hearthmap.operators.sequences import with_running_totals
from hearthmap.scratch import materialize
from hearthmap.session import task_count

# Up to this k, Spark applies the per-group limit map-side, before the shuffle.
MAX_MAP_SIDE_K = 1000

# Every task may still emit its top rows for a hot key. If their total could exceed MAX_GATHERED_ROWS,
# the key is salted into SALT_BUCKETS buckets and each bucket is limited first.
MAX_GATHERED_ROWS = 250_000
SALT_BUCKETS = 256


def top_k(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group by ``order_by``, numbered from 1 in ``rank_col``."""
    if k > MAX_MAP_SIDE_K:
        ranked = with_running_totals(
            materialize(rows), keys, order_by, {rank_col: lit(1)}
        )
        return ranked.filter(f"{rank_col} <= {k}").withColumn(
            rank_col, col(rank_col).cast("int")
        )

    def limit_per_group(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn(rank_col, row_number).filter(f"{rank_col} <= {k}")

    if k * task_count(rows.sparkSession) > MAX_GATHERED_ROWS:
        rows = limit_per_group(
            rows.withColumn("_salt", spark_partition_id() % SALT_BUCKETS),
            *keys,
            "_salt",
        ).drop("_salt")
    return limit_per_group(rows, *keys)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group by ``order_by``."""
    return top_k(rows, keys, order_by, 1, "_place").drop("_place")


def latest_page_first() -> list[Column]:
    """Return the sort order for saved pages, latest first. Pages can arrive late, so the id only breaks ties."""
    return [desc("fetched_at"), desc("request_id")]
