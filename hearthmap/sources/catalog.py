"""Spark catalog helpers: metadata-only table renames and schema changes, and bucketed reads and writes."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from hearthmap.scratch import hadoop_path


def register_external_table(spark: SparkSession, name: str, path: str) -> None:
    """Register Parquet files as an external table, so the catalog never moves or deletes them."""
    spark.catalog.createTable(
        name, _qualify_path(spark, path), "parquet", mergeSchema="true"
    )
    if any(column.isPartition for column in spark.catalog.listColumns(name)):
        spark.catalog.recoverPartitions(name)


def rename_table(spark: SparkSession, old_name: str, new_name: str) -> None:
    """Rename a table unless it is already renamed. Spark raises an error if both names exist or neither does."""
    if old_name != new_name and (
        spark.catalog.tableExists(old_name) or not spark.catalog.tableExists(new_name)
    ):
        spark.sql(
            "ALTER TABLE IDENTIFIER(:old) RENAME TO IDENTIFIER(:new)",
            {"old": old_name, "new": new_name},
        )


def add_missing_columns(
    spark: SparkSession, name: str, defaults: Mapping[str, str | None]
) -> None:
    """Add any missing string columns to a table in a single statement.

    The default applies to existing rows and to rows inserted later without a value.
    """
    existing_columns = {column.lower() for column in spark.table(name).columns}
    column_definitions = [
        f"{column} string DEFAULT {'NULL' if default is None else repr(default)}"
        for column, default in defaults.items()
        if column.lower() not in existing_columns
    ]
    if column_definitions:
        spark.sql(
            f"ALTER TABLE IDENTIFIER(:name) ADD COLUMNS ({', '.join(column_definitions)})",
            {"name": name},
        )


def write_buckets(
    rows: DataFrame, path: str, key: Sequence[str], num_buckets: int
) -> None:
    """Write ``rows`` to a new directory, bucketed and sorted by ``key``, with one file per bucket."""
    with _temp_table_name(rows.sparkSession) as name:
        writer = (
            rows.repartition(num_buckets, *key)
            .write.bucketBy(num_buckets, *key)
            .sortBy(*key)
        )
        writer.saveAsTable(name, "parquet", path=_qualify_path(rows.sparkSession, path))


def read_buckets(
    spark: SparkSession, path: str, schema: str, key: Sequence[str], num_buckets: int
) -> DataFrame:
    """Read the output of ``write_buckets`` as a bucketed table, so joins on ``key`` do not shuffle it."""
    with _temp_table_name(spark) as name:
        bucket_spec = f"CLUSTERED BY ({', '.join(key)}) SORTED BY ({', '.join(key)}) INTO {num_buckets:d} BUCKETS"
        spark.sql(
            f"CREATE TABLE {name} ({schema}) USING parquet {bucket_spec} LOCATION {_qualify_path(spark, path)!r}"
        )
        return spark.table(name).select("*")


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark only supports bucketing for named tables. Dropping an external table leaves its files and query plans intact.
    """
    name = f"hearthmap_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _qualify_path(spark: SparkSession, path: str) -> str:
    """Fully qualify ``path``, since the catalog resolves relative paths against its warehouse directory."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.makeQualified(jvm_path).toString()
