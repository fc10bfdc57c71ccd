"""Secondary indexes on a table's keys, for cheap duplicate checks on insert and file skipping on lookup.

Each entry records the file containing its row, and is valid only while the table lists that file. Before each use,
an index ingests any data directories it has not yet seen. The table therefore remains the source of truth: other jobs
can append to it or rewrite it without knowing about the index, and a refresh costs only as much as they wrote.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from hearthmap.operators.joins import collect_if_small, lookup, semi_join_on_column
from hearthmap.operators.keys import first_claims, is_key_complete
from hearthmap.operators.ranking import first_per_key
from hearthmap.scratch import materialize
from hearthmap.sources.catalog import read_buckets, write_buckets
from hearthmap.sources.layout import ROWS_PER_KEY_PARTITION, HashPartitionedLayout
from hearthmap.sources.tables import (
    WriteLabel,
    Layout,
    Table,
    source_file_path,
    union_all,
)

# The writer ID whose last step lists the data directories that have been indexed.
INDEX_WRITER = "indexed folders"
ROWS_PER_BUCKET = 2_000_000

# A lookup that matches more files than this scans the table instead of filtering by file.
MOST_LISTED_FILES = 10_000


class KeyIndex:
    """An index on the string columns ``key`` of ``source_table``, stored in ``index``. Keys with nulls are excluded."""

    def __init__(self, index: Table, source_table: Table, key: Sequence[str]):
        self.index = index
        self.indexed = source_table
        self.key = list(key)
        self.key_schema = ", ".join(f"{column} string" for column in key)
        self.schema = f"{self.key_schema}, _source string, _file string"

    def catch_up(self) -> None:
        """Index the table's new data directories, or rebuild the index if even the oldest one is new."""
        indexed_dirs = json.loads(self.index.last_step(INDEX_WRITER) or "[]")
        source_dirs = list(self.indexed.replaced_files())
        new_dirs = [
            source_dir for source_dir in source_dirs if source_dir not in indexed_dirs
        ]
        if not new_dirs:
            return
        label = WriteLabel(INDEX_WRITER, json.dumps(source_dirs))
        rebuild = source_dirs[0] in new_dirs
        if rebuild:
            self.index.replace(self._entries(source_dirs), label, self._layout(rebuild))
        else:
            self.index.compact(self._layout(rebuild), self.schema)
            self.index.append(self._entries(new_dirs), label, self._layout(rebuild))

    def _entries(self, source_dirs: Sequence[str]) -> DataFrame:
        keys_by_source = (
            (lit(source), self.indexed.read_folder(source, self.key_schema))
            for source in source_dirs
        )
        entry_dfs = [
            keys.withColumns({"_source": source, "_file": source_file_path()})
            for source, keys in keys_by_source
        ]
        return union_all(entry_dfs).filter(is_key_complete(self.key))

    def _current(self, entries: DataFrame) -> DataFrame:
        """Keep the entries whose file the table still lists. Stale entries are removed during compaction."""
        replaced_by_dir = self.indexed.replaced_files()
        stale_files = [file for files in replaced_by_dir.values() for file in files]
        return entries.filter(
            col("_source").isin(list(replaced_by_dir)) & ~col("_file").isin(stale_files)
        )

    def _layout(self, rebuild: bool) -> Layout:
        raise NotImplementedError


class PartitionedKeyIndex(KeyIndex):
    """An index partitioned by one key column. Suited to small batches, which read only their own partitions."""

    def __init__(
        self,
        index: Table,
        source_table: Table,
        key: Sequence[str],
        filed_by: str,
        folder_rows: int = ROWS_PER_KEY_PARTITION,
    ):
        super().__init__(index, source_table, key)
        self.folders = HashPartitionedLayout(
            filed_by, filed_by, folder_rows, self._current
        )

    def first_claims(
        self, batch: DataFrame, order: Sequence[str], scope: DataFrame
    ) -> DataFrame:
        """Return the batch's first row by ``order`` for each new key, plus all rows with an incomplete key.

        ``scope`` must contain all of the batch's values for the index's partition column, and be cheap to read.
        """
        existing_keys = semi_join_on_column(
            self._filed_with(scope), scope, self.folders.column
        )
        return first_claims(existing_keys, batch, self.key, order)

    def _filed_with(self, scope: DataFrame) -> DataFrame:
        self.catch_up()
        return self._current(self.folders.read_for(scope, self.index, self.schema))

    def _layout(self, rebuild: bool) -> Layout:
        return self.folders


class FileSkippingIndex(PartitionedKeyIndex):
    """An index on a non-unique key, such as zip and category, with one entry per key and file.

    Parquet statistics can skip row groups only after a file is opened. This index avoids opening irrelevant files.
    """

    def find(self, lookup_keys: DataFrame, schema: str) -> DataFrame:
        """Return each row whose key is in ``lookup_keys`` once, read with ``schema``. Keys with nulls never match."""
        lookup_keys = materialize(
            lookup_keys.select(self.key).filter(is_key_complete(self.key)).distinct()
        )
        matching_files = (
            lookup(self._filed_with(lookup_keys), lookup_keys, self.key, "left_semi")
            .select("_file")
            .distinct()
        )
        files = collect_if_small(matching_files, MOST_LISTED_FILES)
        rows = self.indexed.read(schema)
        if files == []:
            return rows.limit(0)
        if files:
            in_matching_file = source_file_path().isin([file for (file,) in files])
            rows = union_all(
                [
                    part.filter(in_matching_file)
                    for _, part in self.indexed.parts(schema)
                ]
            )
        for column in self.key:
            if values := collect_if_small(lookup_keys.select(column).distinct()):
                rows = rows.filter(col(column).isin([value for (value,) in values]))
        return lookup(rows, lookup_keys, self.key, "left_semi")

    def _entries(self, source_dirs: Sequence[str]) -> DataFrame:
        return super()._entries(source_dirs).distinct()


class BucketedKeyIndex(KeyIndex):
    """An index bucketed by the full key. Suited to large batches, which join to it without shuffling the index."""

    def __init__(
        self,
        index: Table,
        source_table: Table,
        key: Sequence[str],
        buckets: int | None = None,
    ):
        super().__init__(index, source_table, key)
        self.buckets = buckets

    def first_claims(self, batch: DataFrame, order: Sequence[str]) -> DataFrame:
        """Return the batch's first row by ``order`` for each new key, plus all rows with an incomplete key."""
        self.catch_up()
        buckets = self.index.note("buckets")
        # Wrap the key in a struct: if the batch were partitioned by the key columns, Spark might shuffle the index
        # to match it instead.
        new_df = first_per_key(
            batch.filter(is_key_complete(self.key)), [struct(*self.key)], order
        )
        for data_dir in self.index.folders():
            existing_keys = self._current(
                read_buckets(
                    batch.sparkSession, data_dir, self.schema, self.key, buckets
                )
            )
            new_df = new_df.join(existing_keys.hint("merge"), self.key, "left_anti")
        return new_df.unionByName(batch.filter(~is_key_complete(self.key))).select(
            batch.columns
        )

    def _layout(self, rebuild: bool) -> Layout:
        if not rebuild:
            return _BucketedLayout(self.key, self.index.note("buckets"), self._current)
        estimated_buckets = (
            self.indexed.read(self.key_schema).count() // ROWS_PER_BUCKET
        )
        buckets = self.buckets or max(
            estimated_buckets, self.index.spark.sparkContext.defaultParallelism
        )
        return _BucketedLayout(self.key, buckets, self._current)


class _BucketedLayout(Layout):
    name = "buckets"

    def __init__(
        self,
        key: Sequence[str],
        buckets: int,
        arrange: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(arrange)
        self.key = key
        self.buckets = buckets

    def write(self, rows: DataFrame, output_dir: str) -> dict:
        write_buckets(self.arrange(rows).distinct(), output_dir, self.key, self.buckets)
        return {"layout": self.name, "buckets": self.buckets}
