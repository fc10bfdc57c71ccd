"""Append-only logs that let a micro-batch read only the history it can affect."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros
from pyspark.sql.types import StructType

from hearthmap.operators.joins import semi_join_on_column
from hearthmap.sources.layout import ROWS_PER_KEY_PARTITION, HashPartitionedLayout
from hearthmap.sources.tables import WriteLabel, Layout, Table

# Maximum number of batch keys to push down into the scan. More keys would hit most Parquet pages anyway.
MAX_PUSHDOWN_KEYS = 1024


@dataclass(frozen=True)
class TimeSpan:
    """The time range of a micro-batch, in microseconds since the epoch."""

    start: int
    end: int

    @classmethod
    def of(cls, rows: DataFrame, start_col: str, end_col: str) -> TimeSpan:
        """Return the range from the minimum ``start_col`` to the maximum ``end_col``, or (0, 0) for empty input."""
        start, end = rows.agg(
            unix_micros(F.min(start_col)), unix_micros(F.max(end_col))
        ).first()
        return cls(start or 0, end or 0)


class AppendLog:
    """An append-only table for a stream, compacted regularly and sorted by ``position``.

    ``position`` is a numeric sort key, either an epoch time or a key hash. Parquet keeps page-level min/max
    statistics for numbers but not for timestamps, so reads can skip irrelevant pages. A batch with many keys would
    hit most pages, so the log can also be hash-partitioned on one key column (``filed_by``), such as the zip.
    """

    def __init__(
        self,
        table: Table,
        schema: StructType | str,
        position: Column,
        filed_by: str | None = None,
        folder_rows: int = ROWS_PER_KEY_PARTITION,
    ):
        self.table = table
        self.schema = f"{schema if isinstance(schema, str) else schema.toNullable().toDDL()}, _position bigint"
        self.position = position
        self.filed_by = filed_by
        self.folder_rows = folder_rows

    def append(self, rows: DataFrame, label: WriteLabel | None = None) -> DataFrame:
        """Append the rows and return them as stored."""
        self.table.compact(self._layout(self._merge))
        return self.table.append(
            rows.withColumn("_position", self.position), label, self._layout()
        ).drop("_position")

    def between(self, start: int, end: int) -> DataFrame:
        """Return the rows whose position is between ``start`` and ``end``, inclusive."""
        return (
            self._placed()
            .filter(col("_position").between(start, end))
            .drop("_position")
        )

    def around(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose position matches that of a row in ``keys_df``."""
        candidates_df = (
            self._layout().read_for(keys_df, self.table, self.schema)
            if self.filed_by
            else self._placed()
        )
        positions_df = keys_df.select(self.position.alias("_position"))
        return semi_join_on_column(
            candidates_df, positions_df, "_position", MAX_PUSHDOWN_KEYS
        ).drop("_position")

    def _placed(self) -> DataFrame:
        return self.table.read(self.schema)

    def _layout(
        self, transform: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> Layout:
        if self.filed_by:
            return HashPartitionedLayout(
                self.filed_by, "_position", self.folder_rows, transform
            )
        # Sort within partitions so that a hot position does not skew a single task.
        return Layout(lambda rows: transform(rows).sortWithinPartitions("_position"))

    def _merge(self, df: DataFrame) -> DataFrame:
        """Return the rows to retain during compaction. The default keeps all of them."""
        return df
