"""Exact medians for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, percentile_approx

from hearthmap.operators.joins import lookup

# Accuracy of the quantile sketch, whose relative rank error is at most 1 / accuracy.
SKETCH_ACCURACY = 10_000

# Half-width of the band around the median, as a multiple of that rank error.
RANK_ERROR_MULTIPLIER = 4


def exact_median(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Return the ``count`` of each group's non-null values and their exact median as ``output_col``.

    Spark's built-in median holds all values of a group in one task's memory. Here a quantile sketch first
    finds a narrow band containing the median. Values are clamped to that band, which does not change the
    median, so only the counts of the few remaining distinct values need sorting.
    ``rows`` is read twice.
    """
    values = rows.selectExpr(*keys, f"double({value_col}) AS _value").filter(
        "_value IS NOT NULL"
    )
    margin = RANK_ERROR_MULTIPLIER / accuracy
    bands = values.groupBy(*keys).agg(
        percentile_approx("_value", [0.5 - margin, 0.5 + margin], accuracy).alias(
            "_band"
        )
    )
    counts = (
        lookup(values, bands, keys, nulls_match=True)
        .groupBy(
            *keys, expr("greatest(_band[0], least(_band[1], _value))").alias("_value")
        )
        .agg(count("*").alias("_count"))
    )
    window = Window.partitionBy(*keys)
    return (
        counts.withColumns(
            {
                "_up_to": F.sum("_count").over(window.orderBy("_value")),
                "_total": F.sum("_count").over(window),
            }
        )
        .filter("2 * _up_to >= _total AND 2 * (_up_to - _count) <= _total")
        .groupBy(*keys)
        .agg(
            F.max("_total").alias("count"),
            expr("(min(_value) + max(_value)) / 2").alias(output_col),
        )
    )
