"""Partitioned writes and reads with low per-partition overhead, for very large numbers of partitions."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from functools import partial
from itertools import chain, groupby
from pathlib import Path

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, lit, struct, to_json

from hearthmap.scratch import hadoop_path
from hearthmap.session import register_pickle_by_value, task_count, unless_configured
from hearthmap.sources.tables import KEEP_NULLS_OPTIONS

register_pickle_by_value(__name__)

# Line-delimited formats and their file extensions.
LINE_FORMAT_EXTENSIONS = {"text": "txt", "json": "json"}

# Readers of sorted Parquet files skip pages using their statistics, so small pages keep lookups cheap.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}

# Spark's partition directory naming: the characters it escapes, and the placeholder for null or ''.
PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_partitioned(
    rows: DataFrame, output_dir: str, file_format: str, keys: Sequence[str]
) -> None:
    """Write the rows to a new directory, partitioned by ``keys`` in the same layout as ``partitionBy``.

    On a local file system, Hadoop without its native library spawns a ``chmod`` process for every directory, file
    and checksum file, which takes far longer than writing a small file. In that case the tasks write line-delimited
    formats directly.
    """
    file_system, path = hadoop_path(rows.sparkSession, output_dir)
    if (
        file_format not in LINE_FORMAT_EXTENSIONS
        or file_system.getUri().getScheme() != "file"
    ):
        rows.write.save(
            output_dir,
            file_format,
            partitionBy=list(keys),
            **KEEP_NULLS_OPTIONS,
            **SMALL_PAGE_OPTIONS,
        )
        return
    data_cols = rows.drop(*keys).columns
    text = (
        to_json(struct(*data_cols), KEEP_NULLS_OPTIONS)
        if file_format == "json"
        else concat_ws("", *data_cols)
    )
    lines = rows.sortWithinPartitions(*keys).select(
        *(col(key).cast("string") for key in keys),
        concat(text, lit("\n")).cast("binary").alias("_line"),
    )
    root = file_system.makeQualified(path).toUri().getPath()
    lines.fillna("").mapInArrow(
        partial(_write_lines, root, keys, LINE_FORMAT_EXTENSIONS[file_format]),
        "unused int",
    ).collect()


def optimize_small_file_reads(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily list many directories per task instead of one, and lower the file open cost from its 4 MB default."""
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            task_count(spark)
        ),
        "spark.sql.files.openCostInBytes": "64k",
    }
    return unless_configured(spark, settings)


def has_files(rows: DataFrame) -> bool:
    """Return whether the DataFrame has input files. ``inputFiles`` would fetch every name from the JVM one by one."""
    return len(rows._jdf.inputFiles()) > 0


def _write_lines(
    root: str, keys: Sequence[str], ending: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write this task's file in each of its partition directories. Writes are atomic, and a retry overwrites them."""
    task_context = TaskContext.get()
    temp_path = Path(f"{root}.draft-{task_context.taskAttemptId()}")
    columns = (
        [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        for batch in batches
    )
    rows = chain.from_iterable(zip(*batch, strict=True) for batch in columns)
    for partition_values, group in groupby(rows, lambda row: row[:-1]):
        partition_dir = Path(root, *map(_partition_dir_name, keys, partition_values))
        partition_dir.mkdir(parents=True, exist_ok=True)
        with temp_path.open("wb") as file:
            file.writelines(row[-1] for row in group)
        temp_path.replace(
            partition_dir / f"part-{task_context.partitionId():05d}.{ending}"
        )
    return iter(())


def _partition_dir_name(key: str, value: str) -> str:
    escaped = PARTITION_ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", value)
    return f"{key}={escaped or HIVE_DEFAULT_PARTITION}"
