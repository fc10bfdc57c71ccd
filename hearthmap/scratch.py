"""Materialize intermediate results in a shared scratch directory so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

SCRATCH_DIR_SETTING = "spark.checkpoint.dir"

_temp_paths: ContextVar[list[str] | None] = ContextVar("short_lived", default=None)


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(SCRATCH_DIR_SETTING, None) or sc.getCheckpointDir()
    if scratch_dir:
        return scratch_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SCRATCH_DIR_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hearthmap-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new unique path under the scratch directory."""
    return f"{get_scratch_dir(spark)}/hearthmap-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def materialize(rows: DataFrame, lasting: bool = False) -> DataFrame:
    """Compute ``rows`` once, write them to a new scratch path and return a DataFrame that reads from it.

    This truncates the lineage and gives the planner accurate size statistics for choosing
    broadcast joins. The files are deleted when the application ends or, unless ``lasting`` is set,
    when the enclosing ``short_lived_steps`` block exits.
    """
    spark = rows.sparkSession
    scratch_path = new_scratch_path(spark, "step")
    rows.write.parquet(scratch_path)
    if (cleanup_paths := _temp_paths.get()) is not None and not lasting:
        cleanup_paths.append(scratch_path)
    else:
        file_system, jvm_path = hadoop_path(spark, scratch_path)
        file_system.deleteOnExit(jvm_path)
    return spark.read.schema(rows.schema).parquet(scratch_path)


@contextmanager
def short_lived_steps(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the files that ``materialize`` wrote in the block, so long-running streams do not leak them."""
    cleanup_paths: list[str] = []
    token = _temp_paths.set(cleanup_paths)
    try:
        yield
    finally:
        _temp_paths.reset(token)
        for scratch_path in cleanup_paths:
            file_system, jvm_path = hadoop_path(spark, scratch_path)
            file_system.delete(jvm_path, True)
