"""Readers for a job's input tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hearthmap.sources import schemas
from hearthmap.sources.parsed_pages import PARSED_PAGES_TABLE, read_all_pages
from hearthmap.sources.tables import Table


def scan_table(
    spark: SparkSession, path: str, schema: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read Parquet with an explicit schema, optionally selecting only the given columns."""
    df = spark.read.schema(schema).parquet(path)
    return df.select(*columns) if columns else df


class Inputs:
    """An input directory with one ``<table>.parquet`` file or directory per table.

    If a job has committed a newer ``<table>`` to the same directory, that version is read instead,
    so jobs can be chained by sharing one directory for input and output. Likewise, business directory
    pages that a job has already parsed and stored there are returned in parsed form.
    """

    def __init__(self, spark: SparkSession, input_dir: str):
        self.spark = spark
        self.folder = input_dir

    def __getitem__(self, name: str) -> DataFrame:
        if (
            name == "business_pages"
            and (
                parsed := Table(self.spark, f"{self.folder}/{PARSED_PAGES_TABLE}")
            ).exists()
        ):
            return read_all_pages(self.as_delivered(name), parsed)
        return self.as_delivered(name)

    def as_delivered(self, name: str) -> DataFrame:
        """Read a table with exactly its declared schema."""
        committed_table = Table(self.spark, f"{self.folder}/{name}")
        if committed_table.exists():
            return committed_table.read(schemas.SCHEMAS_BY_TABLE[name])
        return scan_table(
            self.spark, f"{self.folder}/{name}.parquet", schemas.SCHEMAS_BY_TABLE[name]
        )

    def spread(self, name: str) -> DataFrame:
        """Read a table with enough partitions for expensive per-row work, such as parsing or rewriting.

        A table with no more partitions than cores is repartitioned by its id. Larger tables are left unchanged.
        """
        df = self[name]
        parallelism = self.spark.sparkContext.defaultParallelism
        return (
            df.repartition(parallelism, df.columns[0])
            if df.rdd.getNumPartitions() <= parallelism
            else df
        )

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Read a table as a file stream, oldest files first."""
        reader = self.spark.readStream.schema(schemas.SCHEMAS_BY_TABLE[name])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        # A glob pattern lets the path match either a single file or a landing directory.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")
