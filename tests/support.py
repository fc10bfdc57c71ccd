"""Test helpers for comparing results, building small input datasets and inspecting query plans."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthmap.sources import schemas
from hearthmap.specs import load_spec_sql, with_views
from hearthmap.streaming.runner import Pace

START_TIME = datetime(2025, 1, 6, tzinfo=UTC)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor such as 'sf0.01'."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from START_TIME (a Monday at midnight UTC)."""
    return START_TIME + timedelta(**offset)


def make_arrow_table(rows: Iterable[dict], schema: str) -> pa.Table:
    """Build an Arrow table from dicts and a DDL schema, filling missing columns with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a small DataFrame from tuples and a DDL schema."""
    names = StructType.fromDDL(schema).names
    return spark.createDataFrame(
        make_arrow_table((dict(zip(names, row, strict=True)) for row in rows), schema),
        schema,
    )


def write_inputs(
    data_dir: Path, skip: Iterable[str] = (), **tables: Iterable[dict]
) -> str:
    """Write every input table not in `skip` as Parquet. Tables that are not provided are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in schemas.SCHEMAS_BY_TABLE.keys() - set(skip):
        pq.write_table(
            make_arrow_table(tables.get(name, ()), schemas.SCHEMAS_BY_TABLE[name]),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


class Landing:
    """An input directory whose streaming tables start empty and receive one file at a time."""

    def __init__(self, root: Path, streaming_tables: list[str], **tables: list[dict]):
        self.folder = write_inputs(root / "in", skip=streaming_tables, **tables)
        self.output = str(root / "out")
        self.files = 0
        for name in streaming_tables:
            Path(self.folder, f"{name}.parquet").mkdir()

    def land(self, name: str, rows: list[dict]) -> None:
        self.files += 1
        staging_path = Path(self.folder, f"{name}.parquet", ".landing")
        pq.write_table(
            make_arrow_table(rows, schemas.SCHEMAS_BY_TABLE[name]), staging_path
        )
        os.utime(staging_path, (self.files, self.files))
        staging_path.rename(staging_path.with_name(f"{self.files}.parquet"))

    def run(self, job, spark, **options):
        return job(spark, self.folder, self.output, Pace(files_per_batch=1), **options)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL with the input tables registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(statement))


def query(statement: str, data_dir: str) -> list[tuple]:
    """Run DuckDB SQL against the input tables and shared views, and return the sorted rows."""
    return collect_sorted_rows(run_sql(with_views(statement), data_dir))


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as plain tuples in a deterministic order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = (
        [_normalize_value(value) for value in column.to_pylist()]
        for column in table.columns
    )
    return sorted(zip(*columns, strict=True), key=_row_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that the rows are equal as multisets, with a tolerance for floating-point summation order."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = (
        collect_sorted_rows(expected)
        if isinstance(expected, DataFrame | pa.Table)
        else sorted(expected, key=_row_sort_key)
    )
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} should be {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows should be {len(expected_rows)}"


def assert_matches_spec(result: DataFrame, job: Callable, data_dir: str) -> None:
    """Assert that the result has the same columns and rows as the job's SQL spec."""
    expected = run_sql(load_spec_sql(job), data_dir)
    assert (
        result.columns == expected.column_names
    ), f"{result.columns} should be {expected.column_names}"
    assert_same_rows(result, expected)


def get_physical_plan(rows: DataFrame) -> str:
    """Return the physical plan as a string. It is only final once the DataFrame has been collected."""
    return rows._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(spark: SparkSession, job_group: str) -> int:
    """Return the number of rows a job group read from files, based on task metrics."""
    return sum(stage.inputRecords() for stage in _get_stages(spark, job_group))


def count_shuffled_rows(spark: SparkSession, job_group: str) -> int:
    """Return the number of shuffle records written by a job group."""
    return sum(stage.shuffleWriteRecords() for stage in _get_stages(spark, job_group))


def collect_plan_nodes(rows: DataFrame) -> list:
    """Execute the query and return the nodes of its final physical plan in pre-order."""
    rows.collect()
    return get_subtree_nodes(rows._jdf.queryExecution().executedPlan())


def get_subtree_nodes(node) -> list:
    """Return a plan node and all its descendants, unwrapping adaptive plans and query stages."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return get_subtree_nodes(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return get_subtree_nodes(node.plan())
    children = (node.children().apply(i) for i in range(node.children().size()))
    return [
        node,
        *(descendant for child in children for descendant in get_subtree_nodes(child)),
    ]


def list_data_files(directory: Path | str) -> dict[Path, int]:
    """Recursively list the data files in a directory, mapped to their modification times."""
    return {file: file.stat().st_mtime_ns for file in Path(directory).rglob("part-*")}


def _get_stages(spark: SparkSession, job_group: str) -> list:
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [
        context.statusStore().lastStageAttempt(stage_id)
        for stage_id in filter(tracker.getStageInfo, stage_ids)
    ]


def _normalize_value(value):
    return (
        value.replace(tzinfo=UTC)
        if isinstance(value, datetime) and value.tzinfo is None
        else value
    )


def _row_sort_key(row: tuple) -> tuple:
    non_floats = (value for value in row if not isinstance(value, float))
    exact_keys = [
        str(value.timestamp() if isinstance(value, datetime) else value)
        for value in non_floats
    ]
    return (
        exact_keys,
        [f"{value:.6f}" for value in row if isinstance(value, float)],
        [value is None for value in row],
    )


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-11, abs_tol=1e-11) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
