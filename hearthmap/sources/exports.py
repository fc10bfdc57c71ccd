"""Export files to a stable path for consumers outside Spark, such as a web server.

An export is published by partition, such as one directory per market. Each partition's digest is stored, and a run
writes only the partitions whose digest has changed. It writes them to a staging directory, commits a manifest of
pending swaps, and then swaps them in one at a time. Readers therefore see each partition complete, in either its old
or its new version, and at most one partition is missing at any time.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, lit

from hearthmap.functions.text import non_empty
from hearthmap.operators.changes import changed_groups, group_digests
from hearthmap.operators.joins import lookup
from hearthmap.scratch import hadoop_path, materialize
from hearthmap.sources.folders import (
    has_files,
    optimize_small_file_reads,
    write_partitioned,
)
from hearthmap.sources.tables import WriteLabel, Outputs

# Marks a directory as an export. An existing directory without this file is never modified.
MARKER_FILE = "_EXPORT"

EXPORT_WRITER = "export"
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class Export:
    """A job's output directory ``name``, which contains only the latest run's rows."""

    def __init__(self, outputs: Outputs, name: str):
        self.spark = outputs.spark
        self.path = f"{outputs.folder}/{name}"
        self._aside = f"{outputs.folder}/_exports/{name}"
        self._digests = outputs.table(f"_exports/{name}/digests")

    def replace(
        self,
        rows: DataFrame,
        file_format: str,
        partition_columns: Sequence[str],
        subfolders: Sequence[str] = (),
        arrange: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Overwrite the export with ``rows``, partitioned by ``partition_columns`` and ``subfolders``, and read it back.

        ``rows`` is evaluated twice. ``arrange`` transforms the rows to be written into the output rows. Partitions
        that are replaced or become empty are archived under ``_exports``, for rollback or a retention policy.
        """
        if self._exists(self.path) and not self._exists(f"{self.path}/{MARKER_FILE}"):
            raise FileExistsError(f"{self.path} holds something other than an export")
        self.finish_swap()
        path_columns = [*partition_columns, *subfolders]
        arrange = arrange or (lambda df: df.hint("rebalance", *path_columns))
        # Partition paths store every value as a string and treat an empty string as null.
        partition_keys = {
            f"{column}_name": non_empty(col(column).cast("string"))
            for column in partition_columns
        }
        keyed_df = rows.withColumns(partition_keys)
        digests = group_digests(keyed_df, list(partition_keys))
        if self._exists(self.path):
            digests = materialize(digests)
            with optimize_small_file_reads(self.spark):
                changed = materialize(
                    changed_groups(
                        self._published(partition_columns).toDF(*digests.columns),
                        digests,
                    )
                )
            pending_df = (
                None
                if changed.isEmpty()
                else lookup(
                    keyed_df, changed, partition_keys, "left_semi", nulls_match=True
                )
            )
        else:
            changed = digests.drop("digest").limit(0)
            pending_df = keyed_df

        if pending_df is not None:
            run_id = f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"
            staging_path = f"{self._aside}/{run_id}.new"
            write_partitioned(
                arrange(pending_df.drop(*partition_keys)),
                staging_path,
                file_format,
                path_columns,
            )
            self._touch(f"{staging_path}/{MARKER_FILE}")
            combined = digests.unionByName(
                changed.withColumn("changed", lit(True)), allowMissingColumns=True
            )
            manifest = (
                combined.groupBy(*partition_keys)
                .agg(F.max("digest"), F.max("changed"))
                .toDF(*partition_columns, "digest", "changed")
            )
            self._digests.replace(manifest, WriteLabel(EXPORT_WRITER, run_id))
            self.finish_swap()
        output_df = arrange(rows)
        with optimize_small_file_reads(self.spark):
            stored_df = self.spark.read.load(
                self.path, file_format, output_df.schema
            ).select(output_df.columns)
        return stored_df if has_files(stored_df) else output_df.limit(0)

    def finish_swap(self) -> None:
        """Publish the latest run's staged partitions, resuming the swap if it was interrupted."""
        run_prefix = f"{self._aside}/{self._digests.last_step(EXPORT_WRITER)}"
        if not self._exists(f"{run_prefix}.new") or self._exists(
            f"{run_prefix}.swapped"
        ):
            return
        if not self._exists(self.path):
            self._move(f"{run_prefix}.new", self.path)
            return
        format_partition_dir = (
            self.spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString
        )
        changed = self._digests.read().filter("changed").drop("changed")
        # Remove empty partitions last, because their rows may have moved to other partitions.
        for *values, digest in changed.orderBy(
            asc_nulls_last("digest")
        ).toLocalIterator():
            partition = "/".join(map(format_partition_dir, changed.columns, values))
            is_staged = self._exists(f"{run_prefix}.new/{partition}")
            if (is_staged or digest is None) and self._exists(
                f"{self.path}/{partition}"
            ):
                self._move(
                    f"{self.path}/{partition}", f"{run_prefix}.replaced/{partition}"
                )
            if is_staged:
                self._move(f"{run_prefix}.new/{partition}", f"{self.path}/{partition}")
        self._touch(f"{run_prefix}.swapped")

    def _published(self, partition_columns: Sequence[str]) -> DataFrame:
        """List the published partitions without opening their files, with each stored ``digest`` or an empty string."""
        partition_schema = ", ".join(f"{column} string" for column in partition_columns)
        files = self.spark.read.load(
            self.path, "binaryFile", f"{BINARY_FILE_SCHEMA}, {partition_schema}"
        )
        stored_digests = self._digests.read(f"{partition_schema}, digest string")
        if not has_files(files):
            return stored_digests.limit(0)
        return lookup(
            files.select(*partition_columns).distinct(),
            stored_digests,
            partition_columns,
            "left",
            nulls_match=True,
        ).fillna({"digest": ""})

    def _exists(self, path: str) -> bool:
        file_system, jvm_path = hadoop_path(self.spark, path)
        return file_system.exists(jvm_path)

    def _touch(self, path: str) -> None:
        file_system, jvm_path = hadoop_path(self.spark, path)
        file_system.create(jvm_path).close()

    def _move(self, source: str, target: str) -> None:
        file_system, destination = hadoop_path(self.spark, target)
        file_system.mkdirs(destination.getParent())
        if not file_system.rename(hadoop_path(self.spark, source)[1], destination):
            raise OSError(f"could not move {source} to {target}")
