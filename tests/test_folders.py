"""Tests that partitioned writes match Spark's output without needing a task or an extra file per partition."""

from uuid import uuid4

import pytest

from hearthmap.operators.changes import group_digests
from hearthmap.sources.exports import Export
from hearthmap.sources.folders import write_partitioned
from hearthmap.sources.tables import KEEP_NULLS_OPTIONS, Outputs
from tests.support import assert_same_rows, list_data_files, make_df


def read_folder_lines(output_dir):
    files = list_data_files(output_dir)
    return sorted(
        (file.parent.relative_to(output_dir), line)
        for file in files
        for line in file.read_bytes().splitlines(True)
    )


@pytest.mark.parametrize("file_format", ["text", "json"])
def test_partition_paths_and_contents_match_spark_writer(
    spark, tmp_path, configure, file_format
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    markets = [
        None,
        "",
        "007",
        "..",
        "".join(map(chr, range(1, 64))),
        "".join(map(chr, range(64, 128))),
    ]
    values = [None, "", "twice", "twice", 'Café "Ñ"\n\\']
    df = make_df(
        spark,
        "market string, value string",
        [(market, value) for market in markets for value in values],
    )
    df.coalesce(1).write.save(
        str(tmp_path / "wanted"),
        file_format,
        partitionBy="market",
        **KEEP_NULLS_OPTIONS
    )
    write_partitioned(
        df.repartition(2), str(tmp_path / "new 5%/found"), file_format, ["market"]
    )
    assert read_folder_lines(tmp_path / "new 5%/found") == read_folder_lines(
        tmp_path / "wanted"
    )


def test_many_partitions_use_few_tasks_and_one_file_each(spark, tmp_path):
    df = spark.range(300).selectExpr(
        "string(id) AS market", "'places' AS layer", "string(id) AS value"
    )
    job_group = uuid4().hex
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup(job_group, "many markets")
    exported_df = Export(Outputs(spark, str(tmp_path)), "site").replace(
        df, "text", ["market"], ["layer"]
    )
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    assert (
        max(stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage)
        < 300
    )
    assert len(list(tmp_path.glob("site/market=*/layer=places/*"))) == 300
    assert_same_rows(exported_df, df)


def test_digest_changes_when_value_moves_to_another_column(spark):
    rows = [
        ("x", None, None),
        (None, "x", None),
        ("x", "", None),
        (None, None, ["x", None]),
        (None, None, [None, "x"]),
    ]
    dfs = (make_df(spark, "a string, b string, c array<string>", [row]) for row in rows)
    assert len({group_digests(df, []).first().digest for df in dfs}) == len(rows)
