"""A forward as-of join."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    desc,
    explode,
    floor,
    isnull,
    last,
    struct,
    unix_micros,
)

from hearthmap.operators.joins import lookup
from hearthmap.operators.ranking import first_per_key


def as_of_join_forward(
    left: DataFrame,
    right: DataFrame,
    key: str,
    time_col: str,
    tiebreak_col: str,
    tolerance_us: int,
) -> DataFrame:
    """Add ``reply`` to each left row: the first right row with the same key, 0 to ``tolerance_us`` microseconds later.

    Avoids a many-to-many join. Both sides are deduplicated by key and timestamp, then merged in time order
    within time buckets of ``tolerance_us``, so a hot key is spread over as many tasks as it has buckets.
    """
    time_bucket = floor(unix_micros(time_col) / tolerance_us)
    left_keys = (
        left.filter(f"{key} IS NOT NULL")
        .select(key, time_col, time_bucket.alias("_stretch"))
        .distinct()
    )
    current_and_previous_bucket = explode(array(time_bucket, time_bucket - 1))
    candidates = first_per_key(right, [key, time_col], [tiebreak_col]).select(
        key,
        time_col,
        current_and_previous_bucket.alias("_stretch"),
        struct(*right.columns).alias("_offer"),
    )
    latest_first_window = Window.partitionBy(key, "_stretch").orderBy(
        desc(time_col), isnull("_offer")
    )
    matched = (
        candidates.unionByName(left_keys, allowMissingColumns=True)
        .withColumn("reply", last("_offer", ignorenulls=True).over(latest_first_window))
        .filter(
            f"_offer IS NULL AND unix_micros(reply.{time_col}) - unix_micros({time_col}) <= {tolerance_us}"
        )
    )
    return lookup(left, matched.select(key, time_col, "reply"), [key, time_col], "left")
