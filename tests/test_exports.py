"""Tests that exports rewrite only changed partitions and stay readable after a crash at any point."""

from itertools import count
from pathlib import Path

import pytest

from hearthmap.plans.maps.exports import export_map_tiles, export_place_geojson
from hearthmap.sources.exports import Export
from hearthmap.sources.tables import Outputs
from tests.awkward import generate_edge_case_tables
from tests.support import (
    SimulatedCrash,
    assert_matches_spec,
    assert_same_rows,
    list_data_files,
    make_df,
    write_inputs,
)

OLD = [
    ("same", "1"),
    ("007", "1"),
    ("a/b: 5%", "1"),
    (None, "1"),
    ("gone", "1"),
    ("twice", "1"),
]
NEW_ROWS = [
    ("same", "1"),
    ("007", "1"),
    ("a/b: 5%", "2"),
    (None, "2"),
    ("added", "2"),
    ("twice", "1"),
    ("twice", "1"),
]


def publish(spark, output_dir, rows):
    df = make_df(spark, "market string, value string", rows)
    return Export(Outputs(spark, str(output_dir)), "site").replace(
        df, "text", ["market"]
    )


def read_published_files(output_dir):
    """Return the contents of each market partition as a web server would see them."""
    return {
        partition.name: "".join(map(Path.read_text, list_data_files(partition)))
        for partition in output_dir.glob("site/market=*")
    }


def test_only_changed_partitions_are_written_and_rerun_is_noop(spark, tmp_path):
    assert_same_rows(publish(spark, tmp_path, OLD), OLD)
    before = list_data_files(tmp_path / "site")
    assert_same_rows(publish(spark, tmp_path, NEW_ROWS), NEW_ROWS)
    unchanged = before.items() & list_data_files(tmp_path / "site").items()
    assert {file.parent.name for file, _ in unchanged} == {"market=same", "market=007"}
    all_files = list_data_files(tmp_path)
    assert_same_rows(publish(spark, tmp_path, NEW_ROWS[::-1]), NEW_ROWS)
    assert list_data_files(tmp_path) == all_files


def test_missing_partition_is_restored_and_export_can_be_emptied_and_repopulated(
    spark, tmp_path
):
    publish(spark, tmp_path, OLD)
    (tmp_path / "site/market=same").rename(tmp_path / "lost")
    for rows in (OLD, [], NEW_ROWS):
        assert_same_rows(publish(spark, tmp_path, rows), rows)


def test_crash_leaves_at_most_one_partition_unavailable(spark, tmp_path, monkeypatch):
    publish(spark, tmp_path / "wanted", NEW_ROWS)
    publish(spark, tmp_path, OLD)
    old = read_published_files(tmp_path)
    new = read_published_files(tmp_path / "wanted")
    original_move = Export._move

    def move_then_crash(*args):
        original_move(*args)
        raise SimulatedCrash

    monkeypatch.setattr(Export, "_move", move_then_crash)
    for num_crashes in count():
        try:
            publish(spark, tmp_path, NEW_ROWS)
            break
        except SimulatedCrash:
            current = read_published_files(tmp_path)
            assert len((old.keys() & new.keys()) - current.keys()) <= 1
            assert all(
                content in (old.get(partition), new.get(partition))
                for partition, content in current.items()
            )
    assert num_crashes == 8 and read_published_files(tmp_path) == new


def test_interrupted_swap_does_not_corrupt_next_run_with_different_rows(
    spark, tmp_path, stop_after
):
    publish(spark, tmp_path, OLD)
    with stop_after(writes=1), pytest.raises(SimulatedCrash):
        publish(spark, tmp_path, NEW_ROWS)
    assert_same_rows(
        publish(spark, tmp_path, OLD[:3] + NEW_ROWS[3:]), OLD[:3] + NEW_ROWS[3:]
    )


@pytest.mark.parametrize(
    ("job", "name", "units"),
    [(export_place_geojson, "place_features", 1), (export_map_tiles, "place_tiles", 4)],
)
def test_new_place_rewrites_only_affected_partitions(
    spark, awkward_dir, tmp_path, job, name, units
):
    job(spark, awkward_dir, str(tmp_path))
    before = list_data_files(tmp_path / name)
    tables = generate_edge_case_tables()
    tables["places"].append(
        {"id": 1, "name": "New", "zip": "20001", "lat": -16.8, "lng": 179.999}
    )
    input_dir = write_inputs(tmp_path / "later", **tables)
    assert_matches_spec(job(spark, input_dir, str(tmp_path)), job, input_dir)
    rewritten = {
        file.parent
        for file, _ in list_data_files(tmp_path / name).items() - before.items()
    }
    assert len(rewritten) == units < len({file.parent for file in before})
