"""Repair invalid zips and coordinates that prevent stored places and homes from appearing on the map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from hearthmap.functions.geo import ZIP_RADIUS_M
from hearthmap.operators.keys import is_key_complete
from hearthmap.operators.places import PLACE_KEY
from hearthmap.operators.positions import (
    POSITION_COLUMNS,
    has_invalid_position,
    is_repaired,
    repair_positions,
)
from hearthmap.scratch import materialize
from hearthmap.sources.inputs import Inputs
from hearthmap.sources.rewrites import rewrite_files
from hearthmap.sources.schemas import ID_COLUMNS
from hearthmap.sources.tables import WriteLabel, Outputs, fingerprint, union_all

ACTION_COLUMNS = ("zip_action", "point_action")


def repair_zips_and_points(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    radius_m: int = ZIP_RADIUS_M,
) -> DataFrame:
    """Repair malformed zips and swapped or sign-flipped coordinates in ``places`` and ``home_listings``.

    Returns every row of both tables after the repair, with the actions taken. Only files containing a repaired row are
    rewritten, in one commit per table, and the job is idempotent. The old values are first appended to
    ``position_repairs``. Also writes ``broken_positions``, the rows that could not be repaired, and
    ``repair_collisions``, the place keys that are no longer unique because different zips now have the same value.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    source_dfs = {name: outputs.current(name, inputs[name]) for name in ID_COLUMNS}

    def apply_repairs(df: DataFrame) -> DataFrame:
        return repair_positions(df, inputs["zip_areas"], radius_m)

    def select_report_columns(name: str, df: DataFrame, *columns: str) -> DataFrame:
        return df.select(
            lit(name).alias("source"),
            col(ID_COLUMNS[name]).alias("id"),
            *POSITION_COLUMNS,
            *columns,
        )

    def repair_table(name: str, df: DataFrame) -> DataFrame:
        def find_affected_rows(subset: DataFrame) -> DataFrame:
            return apply_repairs(subset).filter(is_repaired())

        return rewrite_files(
            outputs.table(name),
            df,
            find_affected_rows,
            lambda subset: apply_repairs(subset).select(df.columns),
        )

    report = materialize(
        union_all(
            [
                select_report_columns(name, apply_repairs(df), "old", *ACTION_COLUMNS)
                for name, df in source_dfs.items()
            ]
        )
    )
    audit_log = outputs.table("position_repairs")
    repairs = report.filter(is_repaired())
    for name in source_dfs:
        table_repairs = repairs.filter(col("source") == name)
        audit_log.compact()
        audit_log.append(table_repairs, WriteLabel(name, fingerprint(table_repairs)))
    written_dfs = {name: repair_table(name, df) for name, df in source_dfs.items()}

    reason = expr(
        "if(zip_action = 'unknown', 'unknown_zip', 'no_point_near_zip') AS reason"
    )
    outputs.table("broken_positions").replace(
        report.filter(has_invalid_position()).select(
            "source", "id", *POSITION_COLUMNS, reason
        )
    )
    outputs.table("repair_collisions").replace(
        _find_key_collisions(written_dfs["places"], audit_log.read(repairs.schema))
    )
    positions = union_all(
        [select_report_columns(name, df) for name, df in written_dfs.items()]
    )
    return positions.join(
        report.select("source", "id", *ACTION_COLUMNS), ["source", "id"]
    )


def _find_key_collisions(places: DataFrame, audit_log: DataFrame) -> DataFrame:
    """Return the keys whose rows had more than one distinct zip before any repair."""
    original_zips = (
        audit_log.filter("source = 'places' AND zip_action = 'repaired'")
        .groupBy("id")
        .agg(F.min("old.zip").alias("was"))
    )
    joined = (
        places.filter(is_key_complete(PLACE_KEY))
        .join(original_zips, "id", "left")
        .withColumn("was", coalesce("was", "zip"))
    )
    key_stats = joined.groupBy(*PLACE_KEY).agg(
        count("*").alias("row_count"),
        expr("count_if(was != zip) AS repaired_rows"),
        expr("min(was) != max(was) AS collides"),
    )
    return key_stats.filter("collides").drop("collides")
