"""Stratified sampling with an exact sample size and proportional allocation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

from hearthmap.operators.joins import lookup
from hearthmap.operators.ranking import top_k
from hearthmap.operators.sequences import with_running_totals
from hearthmap.scratch import materialize


def proportional_sample(
    rows: DataFrame, group_col: str, stratum_col: str, sample_size: int, seed: int
) -> DataFrame:
    """Sample ``sample_size`` rows from each group, or all rows if it has fewer, and add ``stratum_size``.

    Each stratum gets a proportional quota, rounded so that the quotas sum to the sample size. Rows are selected
    by a hash of their ``id``, so the sample depends on the seed but not on row order.
    """
    strata = materialize(
        rows.groupBy(group_col, stratum_col).agg(count("*").alias("stratum_size"))
    )
    totals = strata.groupBy(group_col).agg(F.sum("stratum_size").alias("total"))
    cumulative = lookup(
        with_running_totals(
            strata, [group_col], [stratum_col], {"up_to": col("stratum_size")}
        ),
        totals,
        group_col,
    )

    def cumulative_quota(cumulative_count: str) -> str:
        return f"(({cumulative_count}) * least({sample_size}, total) + total DIV 2) DIV total"

    quota = f"{cumulative_quota('up_to')} - {cumulative_quota('up_to - stratum_size')}"
    quotas = cumulative.selectExpr(
        group_col, stratum_col, "stratum_size", f"{quota} AS quota"
    )
    ranked = top_k(
        rows.withColumn("draw", xxhash64("id", lit(seed))),
        [group_col, stratum_col],
        ["draw", "id"],
        sample_size,
    )
    sampled = lookup(ranked, quotas, [group_col, stratum_col], nulls_match=True).filter(
        "rank <= quota"
    )
    return sampled.select(*rows.columns, "stratum_size")
