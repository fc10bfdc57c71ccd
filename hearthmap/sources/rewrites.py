"""Copy-on-write table updates that rewrite only the files containing affected rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hearthmap.operators.joins import collect_if_small
from hearthmap.sources.tables import (
    DEFAULT_LAYOUT,
    WriteLabel,
    Layout,
    Table,
    source_file_path,
    union_all,
)

# Once this many files have been replaced, the whole table is rewritten. Once it has this many parts,
# all but the first are rewritten.
MOST_REPLACED_FILES = 10_000
MOST_PARTS = 16

Transform = Callable[[DataFrame], DataFrame]


def rewrite_files(
    table: Table,
    stored: DataFrame,
    filter_affected: Transform,
    transform: Transform,
    layout: Layout = DEFAULT_LAYOUT,
    label: WriteLabel | None = None,
) -> DataFrame:
    """Apply ``transform`` to a table in a single write, and return all of its stored rows.

    ``filter_affected`` selects the rows that ``transform`` updates or deletes. It only needs the columns it filters
    on, and Spark identifies the source files of those rows. ``transform`` then receives all rows in those files, and
    may also insert rows. If ``layout`` is named, files not yet using it are migrated. All other files are unchanged.

    ``stored`` holds the current rows, or the initial rows if the table is new. If there is nothing to change and
    no label to record, nothing is written.
    """
    if not table.exists():
        return table.replace(transform(stored), label, layout)
    parts = table.parts(stored.schema)
    part_dfs = []
    parts_to_rewrite = []
    for part_index, (metadata, df) in enumerate(parts):
        part_dfs.append(df.withColumn("_file", source_file_path()))
        if (layout.name and metadata.get("layout") != layout.name) or (
            part_index and len(table.folders()) >= MOST_PARTS
        ):
            parts_to_rewrite.append(part_dfs[-1])
    df = union_all(part_dfs)
    if len(parts_to_rewrite) == len(parts) and (label or not df.isEmpty()):
        # The whole table needs rewriting, so skip finding the affected files.
        files = None
    else:
        affected_files_df = union_all(
            [part.select("_file") for part in (filter_affected(df), *parts_to_rewrite)]
        ).distinct()
        file_rows = collect_if_small(
            affected_files_df,
            MOST_REPLACED_FILES
            - sum(len(metadata.get("replaced", ())) for metadata, _ in parts),
        )
        files = None if file_rows is None else [file for (file,) in file_rows]
    updated_df = transform(
        (df if files is None else df.filter(col("_file").isin(files))).drop("_file")
    )
    if label or files != [] or not updated_df.isEmpty():
        table.replace(updated_df, label, layout, files=files)
    return table.read(stored.schema)
