"""Tests that table layouts limit the data read or rewritten by lookups, inserts and updates."""

import random
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hearthmap.operators.curves import hilbert_cells
from hearthmap.operators.keys import first_claims
from hearthmap.operators.places import PLACE_KEY
from hearthmap.plans.listings.refresh import purge_unmapped_listings, refresh_listings
from hearthmap.plans.places.migration import lookup_stored_places
from hearthmap.sources import rewrites, schemas
from hearthmap.sources.inputs import Inputs
from hearthmap.sources.key_index import BucketedKeyIndex, PartitionedKeyIndex
from hearthmap.sources.layout import find_places
from hearthmap.sources.rewrites import rewrite_files
from hearthmap.sources.tables import (
    MERGED_AT_ONCE,
    Outputs,
    Table,
    source_file_path,
    union_all,
)
from tests.support import (
    assert_matches_spec,
    assert_same_rows,
    at,
    list_data_files,
    make_df,
    get_subtree_nodes,
    collect_plan_nodes,
    get_physical_plan,
    collect_sorted_rows,
    count_scanned_rows,
    sample_dir,
    write_inputs,
)


@pytest.mark.parametrize("levels", [0, 1, 5])
def test_hilbert_curve_is_continuous_and_visits_each_cell_once(levels):
    cells = hilbert_cells(levels)
    assert sorted(cells) == [(x, y) for x in range(2**levels) for y in range(2**levels)]
    assert all(
        abs(x - next_x) + abs(y - next_y) == 1
        for (x, y), (next_x, next_y) in pairwise(cells)
    )


def test_each_lookup_type_skips_most_row_groups(spark, tmp_path):
    result_df = lookup_stored_places(spark, sample_dir("sf0.1"), str(tmp_path))
    table = Table(spark, f"{tmp_path}/places")
    footers = map(pq.read_metadata, list_data_files(tmp_path))
    row_groups = [
        footer.row_group(i).to_dict()
        for footer in footers
        for i in range(footer.num_row_groups)
    ]
    row_group_stats = [
        {column["path_in_schema"]: column["statistics"] for column in group["columns"]}
        for group in row_groups
    ]
    category_lookups = [
        ("category", name)
        for name, *_ in collect_sorted_rows(
            Inputs(spark, sample_dir("sf0.1"))["category_groups"]
        )
    ]
    top_lookups = [
        (row.lookup_by, row[row.lookup_by])
        for row in result_df.dropDuplicates(["lookup_by"]).collect()
    ]
    for col_name, value in category_lookups + top_lookups:
        candidate_count = sum(
            stats[col_name]["has_min_max"]
            and stats[col_name]["min"] <= value <= stats[col_name]["max"]
            for stats in row_group_stats
        )
        assert col_name == "market" or candidate_count < 0.45 * len(row_groups), (
            col_name,
            value,
        )
    for col_name, value in top_lookups:
        spark.sparkContext.setJobGroup(f"lookup by {col_name}", "")
        match_count = len(find_places(table, col_name, value, ["id"]).collect())
        assert (
            0
            < match_count
            <= count_scanned_rows(spark, f"lookup by {col_name}")
            < 0.4 * sum(group["num_rows"] for group in row_groups)
        )


def test_partitioned_index_scans_only_partitions_for_batch_zips(spark, tmp_path):
    outputs = Outputs(spark, str(tmp_path))
    zips = random.Random(0).sample(range(5000), 300)
    stored_df = spark.range(20_000).selectExpr(
        "id", "string(id) AS name", "string(id % 5000) AS zip", "'Gym' AS category"
    )
    index = PartitionedKeyIndex(
        outputs.table("keys"),
        outputs.seeded("places", stored_df),
        PLACE_KEY,
        "zip",
        folder_rows=20,
    )
    batch_rows = [
        (name, str(number), "Gym", 1)
        for number in zips
        for name in (str(number), "new")
    ]
    batch_df = make_df(
        spark, "name string, zip string, category string, turn int", batch_rows
    )

    insertable_df = index.first_claims(batch_df, ["turn"], scope=batch_df)
    scans = (
        node
        for node in collect_plan_nodes(insertable_df)
        if node.nodeName().startswith("Scan parquet")
    )
    (scan,) = (node for node in scans if "name" in node.requiredSchema().toDDL())
    index_rows = pq.read_table(
        index.index.folders()[0], ignore_prefixes=[".", "_SUCCESS"]
    ).to_pylist()
    batch_partitions = {row["_folder"] for row in index_rows if int(row["zip"]) in zips}
    assert (
        "dynamicpruning" in scan.partitionFilters().toString()
        and len({row["_folder"] for row in index_rows}) > 1000
    )
    assert scan.metrics().apply("numPartitions").value() == len(batch_partitions) <= 300
    assert scan.metrics().apply("numOutputRows").value() == sum(
        row["_folder"] in batch_partitions for row in index_rows
    )
    assert_same_rows(insertable_df, [row for row in batch_rows if row[0] == "new"])


def test_bucketed_index_avoids_shuffling_stored_keys_and_matches_unindexed_result(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("hearthmap.sources.tables.MERGED_AT_ONCE", 2)
    outputs = Outputs(spark, f"{tmp_path}/it's here")
    source_df = Inputs(spark, awkward_dir)["places"]
    places = outputs.seeded("places", source_df.filter("id % 5 = 0"))
    index = BucketedKeyIndex(outputs.table("keys"), places, PLACE_KEY, buckets=3)
    for condition in ("id % 5 = 1", "false", "id % 5 = 2"):
        index.catch_up()
        places.append(source_df.filter(condition))

    insertable_df = index.first_claims(source_df, ["id"])
    joins = [
        node
        for node in collect_plan_nodes(insertable_df)
        if node.nodeName().endswith("Join")
    ]
    index_side_nodes = [
        node.nodeName() for join in joins for node in get_subtree_nodes(join.right())
    ]
    assert len(joins) == len(index.index.folders()) == 3
    assert not any("Exchange" in name for name in index_side_nodes), get_physical_plan(
        insertable_df
    )
    assert_same_rows(
        insertable_df, first_claims(places.read(), source_df, PLACE_KEY, ["id"])
    )
    assert not spark.catalog.listTables(pattern="hearthmap*")


def get_file_by_row(table, schema):
    """Map each row's first column value to the path of the file containing the row."""
    return dict(
        collect_sorted_rows(
            union_all(
                [df.select(df[0], source_file_path()) for _, df in table.parts(schema)]
            )
        )
    )


def write_multi_market_inputs(data_dir, feed=lambda row: row, unmapped=()):
    """Write inputs for 20 markets of two zips each, with 100 geocoded feed rows and one stored listing per zip."""
    market_by_zip = {f"{number:02d}": f"market {number % 20}" for number in range(40)}
    home = {"received_at": at(), "address": "1 Oak St", "price": 5}
    return write_inputs(
        data_dir,
        zip_areas=[
            {"zip": code, "market": market, "mapped": code not in unmapped}
            for code, market in market_by_zip.items()
        ],
        home_listings=[
            {"listing_id": number, "zip": code}
            for number, code in enumerate([*market_by_zip, None])
        ],
        listing_feed=filter(
            None,
            (feed({"feed_id": n, "zip": f"{n % 40:02d}", **home}) for n in range(4000)),
        ),
        geocode_pages=[
            {
                "request_id": 1,
                "fetched_at": at(),
                "q": "1 Oak St",
                "status": 200,
                "body": "[{}]",
            }
        ],
    )


def test_single_market_change_rewrites_only_its_files(spark, tmp_path):
    def run_job(job, name, **overrides):
        data_dir = write_multi_market_inputs(tmp_path / name, **overrides)
        result_df = job(spark, data_dir, f"{tmp_path}/out")
        return (
            result_df,
            data_dir,
            get_file_by_row(
                Table(spark, f"{tmp_path}/out/home_listings"),
                schemas.HOME_LISTINGS_SCHEMA,
            ),
        )

    def assert_few_files_changed(before, after):
        rewritten_files = set(before.values()) - set(after.values())
        assert len(set(before.values())) >= 16 and 0 < len(rewritten_files) <= 2
        assert all(
            after[listing_id] == file
            for listing_id, file in before.items()
            if file not in rewritten_files
        )

    *_, initial_files = run_job(refresh_listings, "first")
    refreshed_df, data_dir, files_after_refresh = run_job(
        refresh_listings, "second", feed=lambda row: row["zip"] != "07" and row
    )
    assert_matches_spec(refreshed_df, refresh_listings, data_dir)
    assert (
        refreshed_df.filter("zip = '07'").isEmpty()
        and len(files_after_refresh.keys() - initial_files.keys()) == 100
    )
    assert min(files_after_refresh.keys() - initial_files.keys()) > max(initial_files)
    assert_few_files_changed(initial_files, files_after_refresh)

    remaining_df, _, files_after_purge = run_job(
        purge_unmapped_listings, "third", unmapped=["13"]
    )
    assert (
        remaining_df.filter("zip = '13'").isEmpty()
        and len(files_after_purge) == len(files_after_refresh) - 100
    )
    assert_few_files_changed(files_after_refresh, files_after_purge)
    files_before_rerun = list_data_files(f"{tmp_path}/out/home_listings")
    run_job(purge_unmapped_listings, "fourth", unmapped=["13"])
    assert list_data_files(f"{tmp_path}/out/home_listings") == files_before_rerun


def test_interleaved_rewrites_and_appends_bound_part_count_and_survive_table_move(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(rewrites, "MOST_PARTS", 4)
    table = Table(spark, f"{tmp_path}/a table")
    table.replace(spark.range(0, 100, 1, 10))

    def delete_ids(*ids):
        condition = f"id IN ({', '.join(map(str, ids))})"
        stored_df = table.read("id bigint")
        rewrite_files(
            table,
            stored_df,
            lambda df: df.filter(condition),
            lambda df: df.filter(f"NOT {condition}"),
        )

    for number in range(MERGED_AT_ONCE):
        table.append(spark.range(100 + number, 101 + number, 1, 1))
        if number == 0:
            delete_ids(5)
    table.compact()
    for number in (15, 6):
        delete_ids(number)
        assert len(table.folders()) <= 4
    scans = [
        node
        for node in collect_plan_nodes(table.parts("id bigint")[0][1])
        if node.nodeName().startswith("Scan")
    ]
    assert [scan.metrics().apply("numFiles").value() for scan in scans] == [8]
    table = Table(spark, str(Path(table.root).rename(tmp_path / "moved")))
    assert table.read().count() == 105
    monkeypatch.setattr(rewrites, "MOST_REPLACED_FILES", 6)
    delete_ids(25, 35, 45, 55, 65)
    assert len(table.folders()) == 1
    assert_same_rows(
        table.read(),
        [(n,) for n in range(108) if n not in (5, 6, 15, 25, 35, 45, 55, 65)],
    )
