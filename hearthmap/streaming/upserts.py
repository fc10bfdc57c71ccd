"""Output tables that support row-level upserts from a stream."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit, xxhash64

from hearthmap.operators.ranking import first_per_key
from hearthmap.sources.tables import WriteLabel, Outputs, Table
from hearthmap.streaming.history import AppendLog
from hearthmap.streaming.runner import Pace, run_stream


class UpsertTable(AppendLog):
    """A merge-on-read table with one row per key. Batches append only their changes; reads take the latest version.

    Rows are looked up by ``key``, or by the subset of key columns in ``found_by`` if provided.
    ``partition_options`` are passed to ``AppendLog`` to configure its subdirectory layout.
    """

    def __init__(
        self,
        table: Table,
        key: Sequence[str],
        schema: str,
        found_by: Sequence[str] = (),
        **partition_options,
    ):
        super().__init__(
            table,
            f"{schema}, _version int, _removed boolean",
            xxhash64(*(found_by or key)),
            **partition_options,
        )
        self.key = key

    def upsert(
        self,
        rows: DataFrame,
        removed_keys: DataFrame | None = None,
        label: WriteLabel | None = None,
    ) -> None:
        """Upsert ``rows`` and delete ``removed_keys`` in a single idempotent write."""
        changes_df = rows.withColumn("_removed", lit(False))
        if removed_keys is not None:
            changes_df = changes_df.unionByName(
                removed_keys.withColumn("_removed", lit(True)), allowMissingColumns=True
            )
        self.append(
            changes_df.withColumn("_version", lit(self.table.version + 1)), label
        )

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally restricted to a lookup by ``keys``."""
        versions_df = self._placed() if keys is None else self.around(keys)
        if len(self.table.folders()) > 1:
            versions_df = self._merge(versions_df)
        return versions_df.filter("NOT _removed").drop(
            "_version", "_removed", "_position"
        )

    def _merge(self, versions_df: DataFrame) -> DataFrame:
        return first_per_key(versions_df, self.key, [desc("_version")])


def materialize_aggregate(
    aggregate_df: DataFrame,
    outputs: Outputs,
    table_name: str,
    key: Sequence[str],
    trigger: Pace,
) -> DataFrame:
    """Upsert a streaming aggregate into ``table_name`` and return the table's rows once the stream stops."""
    table = UpsertTable(
        outputs.table(table_name), key, aggregate_df.schema.toNullable().toDDL()
    )
    run_stream(
        aggregate_df,
        outputs,
        table_name,
        lambda batch_df, _: table.upsert(batch_df),
        trigger,
    )
    return table.read()
